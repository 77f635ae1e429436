"""Parsing dates, timestamps and numbers out of resolved JSON values.

Sources write the same value in many ways; only well-formed values are
accepted and everything else becomes NULL. All parsing stays in JVM
expressions, built as SQL text over column names (see `fields`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bosun.functions.fields import q, string_sql

_DATE_PREFIX = r"^\\d{4}-\\d{2}-\\d{2}"
# yyyy-MM-dd, optionally 'T' or one space and HH:mm[:ss[.f{1,6}]], then
# optionally Z or a ±HH:mm offset. No white space around it.
_TS_RE = (r"^\\d{4}-\\d{2}-\\d{2}"
          r"([T ]\\d{2}:\\d{2}(:\\d{2}(\\.\\d{1,6})?)?(Z|[+-]\\d{2}:\\d{2})?)?\\z")
# An optionally signed decimal number with optional fraction and exponent,
# white space allowed around it.
_NUM_RE = r"^\\s*[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?\\s*$"


def string_of_sql(value: str, vtype: str, text: str | None = None) -> str:
    return f"CASE WHEN {q(vtype)} = 'string' THEN {string_sql(value, text)} END"


def date_text_sql(text: str) -> str:
    """Date written by the first 10 characters when they read yyyy-MM-dd with a
    real calendar date; whatever follows is ignored, no zone shift."""
    return f"CASE WHEN {text} RLIKE '{_DATE_PREFIX}' THEN try_cast(substr({text}, 1, 10) AS DATE) END"


def timestamp_text_sql(text: str) -> str:
    """UTC instant of an ISO timestamp text; no zone means UTC.

    Spark's cast reads more forms than are accepted, so the shape is checked
    first. The cast needs seconds wherever a zone follows.
    """
    return (f"CASE WHEN {text} RLIKE '{_TS_RE}' THEN try_cast(CASE WHEN length({text}) = 10 OR substr({text}, 17, 1) = ':' THEN {text} "
            f"ELSE concat(substr({text}, 1, 16), ':00', substr({text}, 17)) END AS TIMESTAMP) END")


def finite_sql(double: str) -> str:
    """A double, NULL if it is NaN or infinite. The filter has it computed once."""
    return f"get(filter(array({double}), d -> abs(d) < double('inf')), 0)"


def numeric_text_sql(text: str) -> tuple[str, str]:
    """(double, exact decimal(38,18)) SQL of a numeric text; NULL when not a finite number."""
    number = f"CASE WHEN {text} RLIKE '{_NUM_RE}' THEN {text} END"
    return finite_sql(f"try_cast({number} AS DOUBLE)"), f"try_cast({number} AS DECIMAL(38,18))"


def parse_date_text(text: str) -> Column:
    return F.expr(date_text_sql(q(text)))


def parse_timestamp_text(text: str) -> Column:
    return F.expr(timestamp_text_sql(q(text)))


def clean_date(value: str, vtype: str, text: str | None = None) -> Column:
    """Calendar date of a resolved value; only strings can hold one."""
    return F.expr(date_text_sql(f"({string_of_sql(value, vtype, text)})"))


def clean_timestamp(value: str, vtype: str, text: str | None = None) -> Column:
    """UTC instant of a resolved value; only strings can hold one."""
    return F.expr(timestamp_text_sql(f"({string_of_sql(value, vtype, text)})"))


def clean_number(value: str, vtype: str, text: str | None = None) -> tuple[Column, Column]:
    """(double, exact decimal) of a resolved value.

    JSON numbers are taken as they are, true is 1 and false 0, strings must
    read as a signed decimal number; NaN and infinities are not numbers. The
    exact decimal is NULL when the value is too large for decimal(38,18)
    while the double still reads it.
    """
    v, t, s = q(value), q(vtype), string_sql(value, text)
    sd, sx = numeric_text_sql(s)
    nd = finite_sql(f"try_cast({s} AS DOUBLE)" if text else f"try_variant_get({v}, '$', 'double')")
    nx = f"try_cast({s} AS DECIMAL(38,18))" if text else f"try_variant_get({v}, '$', 'decimal(38,18)')"
    b = f"{s} = 'true'"
    double = (f"CASE {t} WHEN 'number' THEN {nd} WHEN 'boolean' THEN CASE WHEN {b} THEN 1D ELSE 0D END "
              f"WHEN 'string' THEN {sd} END")
    exact = (f"CASE {t} WHEN 'number' THEN {nx} "
             f"WHEN 'boolean' THEN CAST(CASE WHEN {b} THEN 1 ELSE 0 END AS DECIMAL(38,18)) "
             f"WHEN 'string' THEN {sx} END")
    return F.expr(double), F.expr(exact)


def round_to(exact: Column, double: Column, precision: int, scale: int) -> tuple[Column, Column]:
    """(value rounded half away from zero into decimal(p,s), overflow flag)."""
    rounded = F.round(exact, scale).try_cast(f"decimal({precision},{scale})")
    overflow = double.isNotNull() & rounded.isNull()
    return rounded, overflow
