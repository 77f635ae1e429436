"""Ordered look-backs within a key (e.g. a component's readings by time) that
stay balanced when one key holds a large share of all rows.

Windows run per key and calendar month. A month's first row takes its
predecessor from a summary with one row per key and month. A key with a long
or dense history is thus spread over many tasks, whatever the span of its times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bosun.session import ensure_checkpoint_dir

NEAREST = 4
#: Up to so many keys are sent to every task, which spares the rows of all other keys a shuffle.
FEW_KEYS = 100_000


def _month(ts: str) -> Column:
    return (F.year(ts) * 12 + F.month(ts)).alias("_month")


def with_previous(df: DataFrame, key: str, ts: str, cols: list[str]) -> DataFrame:
    """Add `_prev`: struct(ts, *cols) of the row with the latest earlier `ts`
    within the same key, NULL for the key's first row. `ts` must be unique per key."""
    d = df.withColumn("_month", _month(ts))
    row = F.struct(ts, *cols)
    d = d.withColumn("_lag", F.lag(row).over(Window.partitionBy(key, "_month").orderBy(ts)))
    # Plain values are summed up by hash; whole rows would be sorted for it.
    last = d.groupBy(key, "_month").agg(F.max(ts).alias(ts), *[F.max_by(c, ts).alias(c) for c in cols]).select(key, "_month", row.alias("_last"))
    carry = last.select(key, "_month", F.lag("_last").over(Window.partitionBy(key).orderBy("_month")).alias("_carry"))
    d = d.join(carry, [key, "_month"], "left")
    return d.withColumn("_prev", F.coalesce("_lag", "_carry")).drop("_lag", "_carry", "_month")


def by_month(df: DataFrame, key: str, ts: str) -> DataFrame:
    """Rows with `_month`, those of one key and month together in one task."""
    return df.withColumn("_month", _month(ts)).repartition(key, "_month")


def fill_once(df: DataFrame, key: str, ts: str, batch: str, value: str, kind: str) -> DataFrame:
    """Add `_delta` as a store that fills it once, after each load run, would hold it.

    Rows come from `by_month` and are stored by run `batch`. After each run every row without a delta
    takes its `value` less that of the latest earlier row stored by then, if
    there is one and the difference fits into the type `kind`. It keeps what
    it has taken; a difference that doesn't fit is tried again after the next
    runs. `ts` must be unique per key.

    Most rows find that earlier row in their own month. Only the others meet the months before."""
    ensure_checkpoint_dir(df.sparkSession)
    months = Window.partitionBy(key, "_month").orderBy(ts)
    row, near = F.struct(F.col(batch).alias("run"), F.col(value).alias("value")), [f"_near{k}" for k in range(1, NEAREST + 1)]
    d = df.withColumns({"_least": F.min(batch).over(months.rowsBetween(Window.unboundedPreceding, -1)), "_place": F.row_number().over(months),
                        "_end": F.lead(ts).over(months).isNull(), **{name: F.lag(row, k).over(months) for k, name in enumerate(near, 1)}})
    # A row with an earlier one by its own run takes its delta after that run.
    d = d.withColumn("_delta", F.when(F.col("_least") <= F.col(batch), _less_nearest(near, batch, value, kind)))
    kept = F.col("_end") | F.col("_delta").isNull()
    d = d.withColumn("_near", F.when(kept, F.array(*near))).drop(*near).checkpoint()
    # The first rows of a month find their nearest neighbours among the last rows of the months before.
    by_key = Window.partitionBy(key).orderBy("_month")
    ends = d.where("_end").select(key, "_month", F.least("_least", batch).alias("_first"), F.slice(F.concat(F.array(row), "_near"), 1, NEAREST).alias("_last"))
    before = F.flatten(F.filter(F.array(*[F.lag("_last", k).over(by_key) for k in range(1, NEAREST + 1)]), lambda m: m.isNotNull()))
    carry = ends.select(key, "_month", F.min("_first").over(by_key.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"),
                        F.slice(F.filter(before, lambda r: r.isNotNull()), 1, NEAREST).alias("_before"))
    rest = d.where("_delta is null").join(carry, [key, "_month"], "left")
    rest = rest.withColumns({name: F.coalesce(F.get("_near", F.lit(k - 1)), F.get("_before", F.lit(k) - F.col("_place"))) for k, name in enumerate(near, 1)})
    # The run after which the row first has an earlier one; NULL if it never has.
    earliest = F.least("_least", "_carry")
    rest = rest.withColumn("_run", F.when(earliest.isNotNull(), F.greatest(batch, earliest)))
    rest = rest.withColumn("_delta", _less_nearest(near, "_run", value, kind)).select(*df.columns, "_run", "_delta").checkpoint()
    found = _first_that_fits(rest.where("_run is not null and _delta is null"), d, key, ts, batch, value, kind)
    rest = rest.join(found, [key, ts], "left").withColumn("_delta", F.coalesce("_delta", "_found"))
    columns = [c for c in df.columns if c != "_month"] + ["_delta"]
    return d.where("_delta is not null").select(*columns).unionByName(rest.select(*columns))


def _less_nearest(near: list[str], run: str, value: str, kind: str) -> Column:
    """`value` less that of the first neighbour stored by `run`; NULL if there is none or the difference doesn't fit."""
    found = F.coalesce(*[F.when(F.col(f"{name}.run") <= F.col(run), F.col(f"{name}.value")) for name in near])
    return (F.col(value) - found).try_cast(kind)


def _first_that_fits(open_rows: DataFrame, rows: DataFrame, key: str, ts: str, batch: str, value: str, kind: str) -> DataFrame:
    """The lasting delta of rows whose nearest neighbours didn't settle it: key, `ts`, `_found`.

    For each run, a row looks up the latest earlier row that the run stored:
    on its own day among the rows themselves, before that in summaries by day
    and by month. A search thus meets one row for each run and day of its
    month and each run and month before, however dense the readings are."""
    keys = open_rows.select(F.col(key).alias("_key")).distinct()
    few = keys.limit(FEW_KEYS + 1).count() <= FEW_KEYS
    last = F.max_by(F.struct(F.col(ts).alias("ts"), F.col(value).alias("value")), F.col(ts)).alias("last")
    rows = rows.select(F.col(key).alias("_key"), F.col("_month").alias("_in"), F.to_date(ts).alias("_day"), F.col(batch).alias("_stored"), ts, value)
    rows = rows.join(F.broadcast(keys) if few else keys, "_key", "left_semi")
    days = rows.groupBy("_key", "_in", "_day", "_stored").agg(last)
    months = days.groupBy("_key", "_in", "_stored").agg(F.max_by("last", "last.ts").alias("last"))
    single = rows.select("_key", "_day", "_stored", F.struct(F.col(ts).alias("ts"), F.col(value).alias("value")).alias("last"))
    asked = open_rows.select(key, ts, "_month", F.to_date(ts).alias("_on"), F.col(batch).alias("_own"), F.col(value).alias("_value"))
    same = asked[key] == F.col("_key")
    met = (asked.join(single, same & (F.col("_on") == F.col("_day")) & (F.col("last.ts") < F.col(ts))).drop("_day")
           .unionByName(asked.join(days, same & (F.col("_month") == F.col("_in")) & (F.col("_day") < F.col("_on"))).drop("_in", "_day"))
           .unionByName(asked.join(months, same & (F.col("_in") < F.col("_month"))).drop("_in")))
    run = F.greatest("_own", "_stored")
    of_row = Window.partitionBy(key, ts).orderBy("_at")
    met = met.groupBy(key, ts, "_value", run.alias("_at")).agg(F.max_by("last", "last.ts").alias("last"))
    met = met.withColumn("_latest", F.max("last").over(of_row))
    fits = (F.col("_value") - F.col("_latest.value")).try_cast(kind)
    return met.withColumn("_fits", fits).where("_fits is not null").groupBy(key, ts).agg(F.min_by("_fits", "_at").alias("_found"))
