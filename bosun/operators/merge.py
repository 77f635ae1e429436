"""Keyed upserts and append-only stores over ordered landings.

A load applies landings in arrival order. Rather than replaying runs one by
one, each stored row is computed in one grouped pass: per key, frozen columns
come from the first applied landing (`min_by`) and mutable ones from the last
(`max_by`), NULLs included. Both aggregate partially before the shuffle, so a
key that lands very often costs no more than a rare one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bosun.functions import rules
from bosun.operators.sequence import by_month, fill_once
from bosun.operators.tables import MERGED, arrival_order


def upsert(landings: DataFrame, entity: str) -> DataFrame:
    """The stored table after applying every landing of `entity` in arrival order."""
    e = MERGED[entity]
    order = arrival_order(entity)
    aggs = []
    if e.frozen:
        aggs.append(F.min_by(F.struct(*e.frozen), order).alias("_fz"))
    if e.mutable:
        aggs.append(F.max_by(F.struct(*e.mutable), order).alias("_mu"))
    merged = landings.groupBy(*e.key).agg(*aggs)
    cols = {k: F.col(k) for k in e.key}
    cols.update({c: F.col(f"_fz.{c}") for c in e.frozen})
    cols.update({c: F.col(f"_mu.{c}") for c in e.mutable})
    if entity == "parts":
        cols["below_minimum"] = rules.below_minimum(F.col("_mu.quantity"), F.col("_mu.min_quantity"))
    return merged.select(*[cols[c].alias(c) for c in e.columns])


def upsert_onto(stored: DataFrame, landings: DataFrame, entity: str) -> DataFrame:
    """Apply new landings on top of a stored table: stored rows count as applied
    before every new landing, so they keep frozen columns and lose mutable ones."""
    e = MERGED[entity]
    base = stored.select(*e.columns)
    if entity == "parts":
        base = base.drop("below_minimum")
    base = base.withColumn("_batch_id", F.lit(-1).cast("bigint")).withColumn("_seq", F.lit(-1).cast("bigint"))
    if entity == "maintenance_jobs":
        base = base.withColumn("_source", F.lit("active"))
    cols = base.columns
    return upsert(base.unionByName(landings.select(*cols)), entity)


def append_first(landings: DataFrame, key: list[str], columns: list[str]) -> DataFrame:
    """Append-only store: per key the first landing in arrival order wins all columns."""
    order = F.struct(F.col("_batch_id"), F.col("_seq"))
    first = landings.groupBy(*key).agg(F.min_by(F.struct(*[c for c in columns if c not in key],
                                                          F.col("_batch_id").alias("_insert_batch")), order)
                                       .alias("_first"))
    return first.select(*key, "_first.*")


def append_rest_violations(accepted_violations: DataFrame) -> DataFrame:
    """Stored violations: the first recorded violation per crew member and day stands."""
    cols = ["crew_member_id", "period_date", "rest_hours_actual", "rest_hours_required", "deficit_hours", "severity"]
    return append_first(accepted_violations, ["crew_member_id", "period_date"], cols).select(*cols)


def append_running_hours(accepted_readings: DataFrame) -> DataFrame:
    """Stored readings with deltas filled once per load run.

    The first landing per (component, time) is stored; after each run, every
    stored reading without a delta that has an earlier stored reading gets its
    hours minus the latest earlier one's; filled deltas never change. A delta
    too large for its column stays NULL and is tried again after later runs.
    """
    cols = ["component_id", "recorded_at", "vessel_id", "hours_value"]
    landings = by_month(accepted_readings.select(*cols, "_batch_id", "_seq"), "component_id", "recorded_at")
    of_reading = Window.partitionBy("component_id", "_month", "recorded_at").orderBy("_batch_id", "_seq")
    stored = landings.withColumn("_place", F.row_number().over(of_reading)).where("_place = 1")
    stored = stored.select(*cols, F.col("_batch_id").alias("_insert_batch"), "_month")
    filled = fill_once(stored, "component_id", "recorded_at", "_insert_batch", "hours_value", "decimal(8,2)")
    return filled.select(*cols, F.col("_delta").alias("delta_hours"))
