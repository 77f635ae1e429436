"""Landing-level inspection: payload shapes, alias resolution, key problems and
value parsing, as long tables one can count and set aside."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bosun import params
from bosun.functions.cleaning import clean_number, parse_date_text, parse_timestamp_text
from bosun.functions.fields import key_problem, value_text
from bosun.operators.normalize import alias_col, field_col, resolved_records, type_col
from bosun.sources.feeds import parse_landings


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# Cross-check SQL (DuckDB) for payload shapes: the same rules stated with
# DuckDB's own JSON reader, one SELECT per landed feed.
PAYLOAD_SHAPES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{feed}' AS feed, _seq, min(_batch_id) AS _batch_id,
       CASE WHEN NOT coalesce(json_valid(any_value(payload)), false) THEN 'invalid'
            ELSE CASE json_type(any_value(payload))
                   WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
                   WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END END AS kind,
       CASE WHEN coalesce(json_valid(any_value(payload)), false) AND json_type(any_value(payload)) = 'OBJECT'
            THEN len(list_distinct(json_keys(any_value(payload))))::INTEGER END AS n_fields
FROM {feed} GROUP BY _seq""" for feed in params.ALL_FEEDS)


def parse_landed_payloads(feeds: dict[str, DataFrame]) -> DataFrame:
    """One row per landing (feed, _seq) with the JSON shape of its payload and,
    for objects, the number of distinct top-level keys."""
    frames = []
    for feed, df in feeds.items():
        p = parse_landings(df)
        frames.append(p.select(
            F.lit(feed).alias("feed"), "_seq", "_batch_id", F.col("_kind").alias("kind"),
            F.when(F.col("_kind") == "object",
                   F.size(F.array_distinct(F.json_object_keys("payload")))).cast("int").alias("n_fields")))
    return _union(frames).dropDuplicates(["feed", "_seq"])


def alias_values(feeds: dict[str, DataFrame], fields: dict[str, list[str]] | None = None) -> DataFrame:
    """Long table of present field values of object landings.

    Columns: feed, _seq, _batch_id, field (first alias of the group), alias
    (the key used), value (VARIANT), value_type, value_text. `fields`
    restricts the groups per feed. Exact copies are not collapsed here.
    """
    frames = []
    for feed, df in feeds.items():
        groups = [g[0] for g in params.ALIASES[feed]]
        if fields is not None:
            groups = [g for g in groups if g in fields.get(feed, [])]
            if not groups:
                continue
        alias_groups = [g for g in params.ALIASES[feed] if g[0] in groups]
        rec = resolved_records(df, feed, with_alias=True, groups=alias_groups)
        items = [F.struct(F.lit(g).alias("field"),
                          F.col(alias_col(g)).alias("alias"),
                          F.col(field_col(g)).alias("value"),
                          F.col(type_col(g)).alias("value_type")) for g in groups]
        long = rec.select(F.lit(feed).alias("feed"), "_seq", "_batch_id", F.inline(F.array(*items)))
        long = long.where(F.col("alias").isNotNull())
        frames.append(long.withColumn("value_text", value_text("value", "value_type")))
    return _union(frames)


def resolve_json_aliases(feeds: dict[str, DataFrame]) -> DataFrame:
    """One row per (feed, _seq, field) whose alias group has a present value."""
    return (alias_values(feeds)
            .select("feed", "_seq", "field", "alias", "value_type", "value_text")
            .dropDuplicates(["feed", "_seq", "field"]))


def drop_missing_key(feeds: dict[str, DataFrame]) -> DataFrame:
    """Landings whose identifier is unusable: not_object, missing, empty or zero."""
    frames = []
    for feed, df in feeds.items():
        if feed not in params.ID_FIELD:
            continue
        field = params.ID_FIELD[feed]
        p = resolved_records(df, feed, objects_only=False, groups=[params.aliases(feed, field)])
        reason = (F.when(F.col("_kind") != "object", F.lit("not_object"))
                  .otherwise(key_problem(field_col(field), type_col(field))))
        frames.append(p.select(F.lit(feed).alias("feed"), "_seq", "_batch_id", reason.alias("reason"))
                      .where(F.col("reason").isNotNull()))
    return _union(frames).dropDuplicates(["feed", "_seq"])


def _only(feeds: dict[str, DataFrame], spec: dict[str, list[str]]) -> dict[str, DataFrame]:
    return {f: df for f, df in feeds.items() if f in spec}


def clean_dates(feeds: dict[str, DataFrame]) -> DataFrame:
    """Every present date field parsed to a calendar date (NULL when unreadable)."""
    long = alias_values(_only(feeds, params.DATE_FIELDS), params.DATE_FIELDS)
    parsed = F.when(F.col("value_type") == "string", parse_date_text("value_text"))
    return (long.select("feed", "_seq", "field", F.col("value_text").alias("raw_text"), parsed.alias("parsed"))
            .dropDuplicates(["feed", "_seq", "field"]))


def clean_timestamps(feeds: dict[str, DataFrame]) -> DataFrame:
    """Every present timestamp field parsed to a UTC instant (NULL when unreadable)."""
    long = alias_values(_only(feeds, params.TIMESTAMP_FIELDS), params.TIMESTAMP_FIELDS)
    parsed = F.when(F.col("value_type") == "string", parse_timestamp_text("value_text"))
    return (long.select("feed", "_seq", "field", F.col("value_text").alias("raw_text"), parsed.alias("parsed"))
            .dropDuplicates(["feed", "_seq", "field"]))


def clean_numbers(feeds: dict[str, DataFrame]) -> DataFrame:
    """Every present numeric field parsed to a finite double (NULL when unreadable)."""
    long = alias_values(_only(feeds, params.NUMBER_FIELDS), params.NUMBER_FIELDS)
    double, _ = clean_number("value", "value_type")
    return (long.select("feed", "_seq", "field", "value_type", F.col("value_text").alias("raw_text"),
                        double.alias("parsed"))
            .dropDuplicates(["feed", "_seq", "field"]))


def parse_failure_report(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per (feed, field): present values, unparsable ones, distinct bad texts and the first bad text."""
    parts = [clean_dates(feeds).select("feed", "field", "raw_text", F.col("parsed").isNull().alias("bad")),
             clean_timestamps(feeds).select("feed", "field", "raw_text", F.col("parsed").isNull().alias("bad")),
             clean_numbers(feeds).select("feed", "field", "raw_text", F.col("parsed").isNull().alias("bad"))]
    rows = _union(parts)
    bad_text = F.when(F.col("bad"), F.col("raw_text"))
    return rows.groupBy("feed", "field").agg(
        F.count(F.lit(1)).alias("present_values"),
        F.count_if(F.col("bad")).alias("unparsable_values"),
        F.count_distinct(bad_text).alias("distinct_bad"),
        F.min(bad_text).alias("first_bad_text"))
