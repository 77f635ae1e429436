"""Resolving canonical fields from JSON records that spell keys in several ways.

A field takes the first alias key that exists with a non-null value. Keys match
exactly and case-sensitively, so `id` and `Id` stay apart; `''`, `0` and
`false` count as present. Everything here is a VARIANT path lookup evaluated
inside the JVM.

Each helper has two forms: `*_sql` builds Spark SQL text over column names
(one expression parse per column, cheap to build), and the plain form returns
that text as a Column. Arguments name columns: `value` a VARIANT column,
`vtype` the matching value-type column (see `value_type`) and `text`, if there
is one, a column that has the value cast to a string already. Reading a VARIANT
costs far more than reading a string, so callers that look at a value more than
once should have that column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def q(name: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def _path(key: str) -> str:
    escaped = key.replace("\\", "\\\\").replace("'", "\\'").replace('"', '\\"')
    return f"'$[\"{escaped}\"]'"


def get_sql(v: str, key: str) -> str:
    return f"try_variant_get({q(v)}, {_path(key)}, 'variant')"


def members(value: str, keys: list[str], kind: str) -> Column:
    """Struct(k0, k1, ...) of what an object has under some keys, cast to `kind`; NULL where it has nothing.

    The keys are numbered because some differ in case alone, which Spark's names don't tell apart."""
    named, numbered = (", ".join(f"{name}: {kind}" for name in names) for names in (map(q, keys), [f"k{i}" for i in range(len(keys))]))
    return F.try_variant_get(value, F.lit("$"), f"struct<{named}>").cast(f"struct<{numbered}>")


def first_present(choices: list[tuple[Column, Column]]) -> Column:
    """The second column of the first pair whose first one isn't NULL."""
    out = F.when(choices[0][0].isNotNull(), choices[0][1])
    for given, value in choices[1:]:
        out = out.when(given.isNotNull(), value)
    return out


def present_sql(expr: str) -> str:
    return f"({expr} IS NOT NULL AND NOT is_variant_null({expr}))"


def resolve_sql(v: str, alias_list: list[str], part: str = "value") -> str:
    """First alias present with a non-null value: its value, alias name, or struct of both."""
    branches = []
    for key in alias_list:
        g = get_sql(v, key)
        lit = "'" + key.replace("'", "\\'") + "'"
        out = {"value": g, "alias": lit,
               "struct": f"named_struct('alias', {lit}, 'value', {g})"}[part]
        branches.append(f"WHEN {present_sql(g)} THEN {out}")
    return "CASE " + " ".join(branches) + " END"


def resolve(v: str, alias_list: list[str]) -> Column:
    """Struct(alias, value) of the first alias present with a non-null value, else NULL."""
    return F.expr(resolve_sql(v, alias_list, "struct"))


def value_type_sql(value: str) -> str:
    x = q(value)
    return (f"CASE WHEN {x} IS NULL THEN NULL ELSE CASE substr(schema_of_variant({x}), 1, 3) "
            "WHEN 'VOI' THEN NULL WHEN 'STR' THEN 'string' WHEN 'BOO' THEN 'boolean' "
            "WHEN 'OBJ' THEN 'object' WHEN 'ARR' THEN 'array' ELSE 'number' END END")


def value_type(value: str) -> Column:
    """'string', 'number', 'boolean', 'object' or 'array' of a VARIANT value; NULL for null."""
    return F.expr(value_type_sql(value))


def string_sql(value: str, text: str | None = None) -> str:
    return q(text) if text else f"try_variant_get({q(value)}, '$', 'string')"


def _double(value: str, text: str | None = None) -> str:
    return f"try_cast({q(text)} AS DOUBLE)" if text else f"try_variant_get({q(value)}, '$', 'double')"


def number_text_sql(value: str, text: str | None = None) -> str:
    """Integral numbers as plain digits, others as their shortest plain decimal text.

    Doubles print in Java's shortest round-trip form, `d.dddEn` when they are
    very large or small; its digits are then moved to where the exponent says.
    """
    s = string_sql(value, text)
    plain = f"regexp_replace({s}, '\\\\.0$', '')"
    parts = (f"named_struct('sign', if({s} LIKE '-%', '-', ''), 'first', regexp_extract({s}, '([0-9])\\\\.', 1), "
             f"'rest', regexp_replace(regexp_extract({s}, '\\\\.([0-9]+)E', 1), '^0$', ''), "
             f"'e', CAST(regexp_extract({s}, 'E(-?[0-9]+)', 1) AS INT))")
    moved = ("p.sign || CASE WHEN p.e < 0 THEN '0.' || repeat('0', -p.e - 1) || p.first || p.rest "
             "WHEN length(p.rest) <= p.e THEN p.first || rpad(p.rest, p.e, '0') "
             "ELSE p.first || left(p.rest, p.e) || '.' || substr(p.rest, p.e + 1) END")
    far = f"element_at(transform(array({parts}), p -> {moved}), 1)"
    return (f"CASE WHEN schema_of_variant({q(value)}) IN ('DOUBLE', 'FLOAT') THEN "
            f"CASE WHEN {s} LIKE '%E%' THEN {far} ELSE {plain} END ELSE {s} END")


def value_text_sql(value: str, vtype: str, text: str | None = None) -> str:
    t, s = q(vtype), string_sql(value, text)
    return (f"CASE {t} WHEN 'string' THEN {s} WHEN 'number' THEN {number_text_sql(value, text)} "
            f"WHEN 'boolean' THEN {s} WHEN 'object' THEN to_json({q(value)}) "
            f"WHEN 'array' THEN to_json({q(value)}) END")


def value_text(value: str, vtype: str, text: str | None = None) -> Column:
    """Text of a value: strings unchanged, numbers as plain text, booleans
    'true'/'false', objects and arrays as compact JSON."""
    return F.expr(value_text_sql(value, vtype, text))


def key_problem_sql(value: str, vtype: str, text: str | None = None) -> str:
    t, s = q(vtype), string_sql(value, text)
    return (f"CASE WHEN {q(value)} IS NULL OR {t} IS NULL THEN 'missing' "
            f"WHEN {t} = 'string' AND {s} = '' THEN 'empty' "
            f"WHEN {t} = 'number' AND {_double(value, text)} = 0 THEN 'zero' "
            f"WHEN {t} = 'boolean' AND {s} = 'false' THEN 'zero' END")


def key_problem(value: str, vtype: str, text: str | None = None) -> Column:
    """Why a resolved identifier is unusable: 'missing', 'empty', 'zero', or NULL when usable."""
    return F.expr(key_problem_sql(value, vtype, text))


def truthy_text(value: str, vtype: str, text: str | None = None) -> Column:
    """Text of a value that is present and truthy (not '', 0 or false), else NULL."""
    return F.expr(f"CASE WHEN ({key_problem_sql(value, vtype, text)}) IS NULL THEN {value_text_sql(value, vtype, text)} END")


def truthiness(value: str, vtype: str) -> Column:
    """Truth value of a JSON value: a string is true unless empty, a number
    unless zero, an object or array unless empty; absent or null is false."""
    t = q(vtype)
    return F.expr(f"CASE WHEN {t} IS NULL THEN false "
                  f"WHEN {t} = 'boolean' THEN try_variant_get({q(value)}, '$', 'boolean') "
                  f"WHEN {t} = 'string' THEN {string_sql(value)} != '' "
                  f"WHEN {t} = 'number' THEN {_double(value)} != 0 "
                  f"ELSE to_json({q(value)}) NOT IN ('{{}}', '[]') END")
