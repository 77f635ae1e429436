"""bosun: fleet-operations analytics on Spark.

Landed JSON feeds about vessels, machinery counters, maintenance, certificates,
crew, rest hours, voyages, spare parts and QHSE reports are parsed, normalised,
checked and merged into stored tables, from which per-vessel KPIs, alerts and
reports are computed as plain Spark DataFrames.
"""

__version__ = "0.1.0"
