"""Counter readings: recomputed deltas, latest readings, stale stored deltas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bosun.operators.sequence import with_previous


def running_hours_delta(stored: DataFrame) -> DataFrame:
    """Every stored reading's increase over its component's previous reading
    (by time, whatever the vessel); NULL for the first; resets go negative."""
    seq = with_previous(stored.select("component_id", "recorded_at", "vessel_id", "hours_value"),
                        "component_id", "recorded_at", ["hours_value"])
    delta = (F.col("hours_value").cast("decimal(11,2)") - F.col("_prev.hours_value")).cast("decimal(11,2)")
    return seq.select("component_id", "recorded_at", "vessel_id", "hours_value", delta.alias("delta"))


def _last_reading() -> list[Column]:
    """Time and hours of a group's last reading. Plain values are summed up by hash; whole rows would be sorted for it."""
    return [F.max("recorded_at").alias("recorded_at"), F.max_by("hours_value", "recorded_at").alias("hours_value")]


def latest_reading(stored: DataFrame) -> DataFrame:
    """The most recent stored reading of each (vessel, component) pair."""
    return stored.groupBy("vessel_id", "component_id").agg(*_last_reading())


def deltas_since(stored: DataFrame, start) -> DataFrame:
    """Recomputed deltas of the readings recorded at or after `start` only.

    The ordered look-back runs over the recent readings plus, per component,
    the single latest earlier reading (a grouped aggregate), not over the
    whole history.
    """
    recent = stored.where(F.col("recorded_at") >= start).select(
        "component_id", "recorded_at", "vessel_id", "hours_value", F.lit(True).alias("_recent"))
    before = (stored.where(F.col("recorded_at") < start)
              .groupBy("component_id").agg(*_last_reading())
              .select("component_id", "recorded_at", F.lit(None).cast("string").alias("vessel_id"), "hours_value",
                      F.lit(False).alias("_recent")))
    seq = with_previous(recent.unionByName(before), "component_id", "recorded_at", ["hours_value"])
    delta = (F.col("hours_value").cast("decimal(11,2)") - F.col("_prev.hours_value")).cast("decimal(11,2)")
    return seq.where(F.col("_recent")).select("component_id", "recorded_at", "vessel_id", "hours_value",
                                               delta.alias("delta"))


def stale_delta_report(stored: DataFrame) -> DataFrame:
    """Stored deltas that differ from freshly recomputed ones (a NULL on one side counts)."""
    fresh = running_hours_delta(stored).select("component_id", "recorded_at",
                                                            F.col("delta").alias("recomputed_delta"))
    j = stored.join(fresh, ["component_id", "recorded_at"])
    differs = ~F.col("delta_hours").eqNullSafe(F.col("recomputed_delta"))
    return j.where(differs).select(
        "component_id", "recorded_at", "vessel_id", F.col("delta_hours").alias("stored_delta"),
        "recomputed_delta",
        (F.col("delta_hours") - F.col("recomputed_delta")).cast("decimal(12,2)").alias("difference"))


def running_rate_quantiles(stored: DataFrame, components: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of hourly running rates per component type.

    rate = delta / hours since the predecessor, for non-negative deltas with a
    strictly earlier predecessor; `percentile_approx` merges per-partition
    sketches, so no group is gathered in one place.
    """
    seq = with_previous(stored.select("component_id", "recorded_at", "vessel_id", "hours_value"),
                        "component_id", "recorded_at", ["hours_value"])
    delta = F.col("hours_value") - F.col("_prev.hours_value")
    elapsed_h = (F.unix_micros("recorded_at") - F.unix_micros(F.col("_prev.recorded_at"))) / F.lit(3.6e9)
    rates = (seq.where(F.col("_prev").isNotNull() & (delta >= 0) & (elapsed_h > 0))
             .select("component_id", (delta.cast("double") / elapsed_h).alias("rate")))
    typed = rates.join(components.select("component_id", "component_type"), "component_id")
    q = F.percentile_approx("rate", [0.5, 0.9, 0.99], accuracy)
    return (typed.groupBy("component_type").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("component_type", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def daily_reporting_components(stored: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per UTC day: estimated distinct reporting components (HyperLogLog++) and exact readings."""
    return (stored.groupBy(F.to_date("recorded_at").alias("day"))
            .agg(F.approx_count_distinct("component_id", relative_error).alias("components"),
                 F.count(F.lit(1)).alias("readings")))
