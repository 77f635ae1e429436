"""Load jobs: full history, missed runs, one daily run, one module, dry run,
deletion, change summaries and point-in-time reconstruction.

Loads write to a `FleetStore`. It records which landings it has applied, so every
load takes exactly what the store lacks, and a stopped load is finished by running it again.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bosun.operators import kpi as K
from bosun.operators.quality import PARENTS, accepted, check_landings
from bosun.operators.tables import ENTITY_ORDER, MERGED, STORED_NAME, arrival_order
from bosun.plans import history as H
from bosun.plans.fleet_store import FleetStore
from bosun.plans.store import TableStore

STORED_TABLES = tuple(STORED_NAME[entity] for entity in ENTITY_ORDER)


def full_history_load(feeds: dict[str, DataFrame], store: FleetStore, kpi_date: _dt.date, entities=ENTITY_ORDER) -> DataFrame:
    """Load every landed run that the store lacks for the given modules; return counts per entity.

    Run again, it takes only what has landed since, and what a stopped load had left over. A module that
    fails is reported with a warning and doesn't stop the others; it has NULL counts if it was never
    loaded. With all ten modules loaded, the KPI snapshot is refreshed too.
    """
    catch_up_load(feeds, store, kpi_date, entities)
    return store.totals(entities)


def catch_up_load(feeds: dict[str, DataFrame], store: FleetStore, kpi_date: _dt.date, entities=ENTITY_ORDER) -> DataFrame:
    """Give each module exactly the landed runs that it lacks and refresh the KPI snapshot; return the audit rows of these runs."""
    applied = store.catch_up(feeds, entities)
    if all(store.exists(f"tables/{t}") for t in STORED_TABLES):
        store.refresh_snapshot(kpi_date)
    return applied


def dry_run_validation(feeds: dict[str, DataFrame]) -> DataFrame:
    """Read, normalise and check every landing as a full load would; write nothing."""
    checked = check_landings(feeds)
    return H.totals(H.load_audit(feeds, checked)).select(
        "entity", "raw_landings", "normalised_rows", "rejected_rows")


def daily_delta_load(feeds: dict[str, DataFrame], store: FleetStore, batch_id: int, kpi_date: _dt.date) -> DataFrame:
    """Apply one run's landings on top of what the store holds and refresh the KPI snapshot; return the run's audit rows."""
    return catch_up_load(H.restrict(feeds, only_batch=batch_id), store, kpi_date).where(F.col("_batch_id") == F.lit(batch_id))


def lineage(entity: str) -> list[str]:
    """The parents, in load order, whose ids an entity's landings are checked against, and those parents' own."""
    parents = PARENTS.get(entity, ("vessels",))
    found = {p for parent in parents for p in (*lineage(parent), parent)}
    return [e for e in ENTITY_ORDER if e in found]


def single_module_load(feeds: dict[str, DataFrame], store: FleetStore, entity: str, kpi_date: _dt.date,
                       others: dict[str, DataFrame]) -> DataFrame:
    """Load one module and refresh the KPI snapshot, for which `others` has the other stored tables. Returns the module's audit rows."""
    applied = store.catch_up(feeds, [entity])
    name = STORED_NAME[entity]
    store.refresh_snapshot(kpi_date, {**{t: others[t] for t in STORED_TABLES if t != name}, name: store.table(name)})
    return applied


def cascade_delete(tables: dict[str, DataFrame], store: TableStore, vessel_id: str) -> DataFrame:
    """Remove a vessel and its dependants from the stored tables, detaching its crew;
    write the surviving tables to `store` and return per-table counts."""
    of_vessel = F.col("vessel_id").eqNullSafe(F.lit(vessel_id))
    gone_components = tables["components"].where(of_vessel).select("component_id")
    counts = []
    for name in STORED_TABLES:
        table = tables[name]
        if name == "crew_members":
            left = table.withColumn("vessel_id", F.when(~of_vessel, F.col("vessel_id")))
        elif name == "rest_hours_violations":
            left = table
        else:
            left = table.where(~of_vessel)
        if name == "running_hours_snapshots":
            left = left.join(gone_components, "component_id", "left_anti")
        detached = table.where(of_vessel).count() if name == "crew_members" else 0
        before, after = table.count(), store.write(name, left.select(*table.columns)).count()
        counts.append((name, before, before - after, detached, after))
    return store.spark.createDataFrame(
        counts, "table_name string, rows_before bigint, rows_deleted bigint, rows_detached bigint, rows_after bigint")


def batch_change_summary(checked: dict[str, DataFrame]) -> DataFrame:
    """Per (table, run): keys inserted, changed or re-sent unchanged by that run.

    `checked` holds each entity's checked landings (`check_landings`)."""
    frames = []
    for entity, e in MERGED.items():
        rows = accepted(checked[entity])
        order = arrival_order(entity)
        per_run = rows.groupBy(*e.key, "_batch_id").agg(
            *([F.min_by(F.struct(*e.frozen), order).alias("_fz")] if e.frozen else []),
            F.max_by(F.struct(*e.mutable), order).alias("_mu"))
        w = Window.partitionBy(*e.key).orderBy("_batch_id")
        first_fz = F.first("_fz").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)) \
            if e.frozen else F.lit(None)
        per_run = per_run.withColumn("_state", F.struct(first_fz.alias("fz"), F.col("_mu").alias("mu")))
        per_run = per_run.withColumn("_before", F.lag("_state").over(w))
        kind = (F.when(F.col("_before").isNull(), "inserted")
                .when(~F.col("_state").eqNullSafe(F.col("_before")), "updated").otherwise("unchanged"))
        frames.append(per_run.select(F.lit(entity).alias("entity"), "_batch_id", kind.alias("_kind")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.groupBy("entity", "_batch_id").agg(
        F.count_if(F.col("_kind") == "inserted").alias("inserted_keys"),
        F.count_if(F.col("_kind") == "updated").alias("updated_keys"),
        F.count_if(F.col("_kind") == "unchanged").alias("unchanged_keys"))


def table_state_as_of_batch(feeds: dict[str, DataFrame], table: str, batch_id: int) -> DataFrame:
    """A stored table exactly as it stood right after run `batch_id`."""
    entity = next(e for e, name in STORED_NAME.items() if name == table)
    return H.stored_table(table, check_landings(H.restrict(feeds, max_batch=batch_id), entities=[entity]))
