"""Constraint checks: which normalised landings the stored tables must reject.

Rules: 'overflow' (a value did not fit its stored type), 'not_null' (a
reading without time, a violation without date), 'vessel_fk', 'component_fk'
and 'crew_fk' (the parent was not carried by any accepted landing of the same
or an earlier run). Parents are summarised as "first accepted run per id", a
small table joined to the children, so run order is honoured without
replaying runs one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bosun.operators.tables import ENTITY_ORDER, MERGED, OnDemand, normalised


def _rule(cond: Column, name: str) -> Column:
    return F.when(cond, F.lit(name))


def _rules(*rules: Column) -> Column:
    return F.filter(F.array(*rules), lambda r: r.isNotNull())


def first_accepted(checked: DataFrame, key: str, known: DataFrame | None = None) -> DataFrame:
    """Per id, the earliest run in which an accepted landing carried it.

    `known` holds ids already stored before these landings (run -1)."""
    ids = checked.where(F.size("_rules") == 0).select(key, "_batch_id")
    if known is not None:
        ids = ids.unionByName(known.select(key).withColumn("_batch_id", F.lit(-1).cast("bigint")))
    return (ids.groupBy(key).agg(F.min("_batch_id").alias("_first_batch"))
            .withColumnRenamed(key, f"_p_{key}"))


def _fk_broken(df: DataFrame, parents: DataFrame, col: str, parent_key: str) -> tuple[DataFrame, Column]:
    joined = df.join(parents, df[col] == parents[f"_p_{parent_key}"], "left")
    broken = F.col(col).isNotNull() & (F.col("_first_batch").isNull() | (F.col("_first_batch") > F.col("_batch_id")))
    return joined, broken


PARENTS = {"vessels": (), "components": ("vessels",), "crew_members": ("vessels",), "running_hours": ("vessels", "components"),
           "rest_hours": ("crew_members",)}
PARENT_KEY = {"vessels": ("vessel_id", "vessel_fk"), "components": ("component_id", "component_fk"), "crew_members": ("crew_member_id", "crew_fk")}
_REQUIRED = {"running_hours": "recorded_at", "rest_hours": "period_date"}


def check_rows(entity: str, rows: DataFrame, first_runs: dict[str, DataFrame]) -> DataFrame:
    """Normalised landings of one entity with `_rules`, the array of rules each breaks.

    `first_runs` has the first accepted run of every parent id (see `first_accepted`)."""
    rules = [_rule(F.col("_overflow"), "overflow")]
    if entity in _REQUIRED:
        rules.append(_rule(F.col(_REQUIRED[entity]).isNull(), "not_null"))
    helpers = ["_overflow"]
    for parent in PARENTS.get(entity, ("vessels",)):
        key, rule = PARENT_KEY[parent]
        rows, broken = _fk_broken(rows, first_runs[parent], key, key)
        if parent == "components":
            broken = broken | F.col(key).isNull()
        rows = rows.withColumn(f"_{rule}", broken).drop(f"_p_{key}", "_first_batch")
        rules.append(_rule(F.col(f"_{rule}"), rule))
        helpers.append(f"_{rule}")
    return rows.withColumn("_rules", _rules(*rules)).drop(*helpers)


def check_entity(entity: str, feeds: dict[str, DataFrame], checked: dict[str, DataFrame], as_of=None,
                 stored: dict[str, DataFrame] | None = None) -> DataFrame:
    """Checked landings of one entity (see `check_rows`), read from its feed.

    `checked` has its parents' checked landings. Overflowing landings are
    included (the normalisers would drop them), with the 'overflow' rule.
    `as_of` None freezes statuses at each landing's run. `stored` gives the
    tables of earlier loads, whose ids count as parents.
    """
    first_runs = {parent: first_accepted(checked[parent], PARENT_KEY[parent][0], (stored or {}).get(parent))
                  for parent in PARENTS.get(entity, ("vessels",))}
    return check_rows(entity, normalised(entity, feeds, as_of, keep_overflow=True), first_runs)


def check_landings(feeds: dict[str, DataFrame], as_of=None, entities=ENTITY_ORDER,
                   stored: dict[str, DataFrame] | None = None) -> dict[str, DataFrame]:
    """Checked landings of the given entities, by name (see `check_entity`)."""
    out = OnDemand(lambda entity: check_entity(entity, feeds, out, as_of, stored))
    return {e: out[e] for e in entities}


def accepted(checked: DataFrame) -> DataFrame:
    """Landings that break no rule, without the rule column."""
    return checked.where(F.size("_rules") == 0).drop("_rules")


def quarantine(checked: dict[str, DataFrame]) -> DataFrame:
    """One row per (entity, _seq, rule) broken."""
    frames = [df.select(F.lit(e).alias("entity"), "_seq", "_batch_id", F.explode("_rules").alias("rule"))
              for e, df in checked.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.dropDuplicates(["entity", "_seq", "rule"])


def constraint_check(feeds: dict[str, DataFrame]) -> DataFrame:
    """Normalised landings that break the stored tables' rules."""
    return quarantine(check_landings(feeds))


__all__ = ["check_landings", "accepted", "quarantine", "constraint_check", "first_accepted", "MERGED"]
