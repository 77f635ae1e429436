"""The stored tables a full load over a set of landed batches produces,
computed in one pass per table instead of replaying runs one by one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bosun.operators import merge
from bosun.operators.quality import accepted, quarantine
from bosun.operators.tables import ENTITY_ORDER, FEED_OF, STORED_NAME


def restrict(feeds: dict[str, DataFrame], max_batch: int | None = None,
             only_batch: int | None = None) -> dict[str, DataFrame]:
    """Landed feeds limited to runs up to `max_batch`, or to one run."""
    out = {}
    for name, df in feeds.items():
        if max_batch is not None:
            df = df.where(F.col("_batch_id") <= F.lit(max_batch))
        if only_batch is not None:
            df = df.where(F.col("_batch_id") == F.lit(only_batch))
        out[name] = df
    return out


def stored_table(table: str, checked: dict[str, DataFrame]) -> DataFrame:
    """One stored table after loading every checked landing in arrival order."""
    entity = next(e for e, name in STORED_NAME.items() if name == table)
    rows = accepted(checked[entity])
    if entity == "running_hours":
        return merge.append_running_hours(rows)
    return merge.append_rest_violations(rows) if entity == "rest_hours" else merge.upsert(rows, entity)


def load_audit(feeds: dict[str, DataFrame], checked: dict[str, DataFrame], entities=ENTITY_ORDER) -> DataFrame:
    """Per (run, entity): raw landings, normalised rows, rejected and loaded rows."""
    frames = []
    for entity in entities:
        raw = (feeds[FEED_OF[entity]].groupBy("_batch_id")
               .agg(F.count_distinct("_seq").alias("raw_landings")))
        norm = (checked[entity].where(~F.array_contains("_rules", "overflow"))
                .groupBy("_batch_id")
                .agg(F.count_distinct("_seq").alias("normalised_rows"),
                     F.count_distinct(F.when(F.size("_rules") > 0, F.col("_seq"))).alias("rejected_rows")))
        j = raw.join(norm, "_batch_id", "left").select(
            "_batch_id", F.lit(entity).alias("entity"), "raw_landings",
            F.coalesce("normalised_rows", F.lit(0)).alias("normalised_rows"),
            F.coalesce("rejected_rows", F.lit(0)).alias("rejected_rows"))
        frames.append(j.withColumn("loaded_rows", F.col("normalised_rows") - F.col("rejected_rows")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def totals(audit: DataFrame) -> DataFrame:
    """Audit summed over runs, per entity."""
    return audit.groupBy("entity").agg(*[F.sum(c).cast("bigint").alias(c) for c in
                                         ("raw_landings", "normalised_rows", "rejected_rows", "loaded_rows")])


__all__ = ["restrict", "stored_table", "load_audit", "totals", "quarantine", "STORED_NAME"]
