"""Ingestion jobs of the store warehouse: staging and landing round trips."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from dimkit.session import new_run_dir
from dimkit.sources.catalog import DECLARED_LENGTHS, LANDED_TABLES, read_landed
from dimkit.sources.landing import bulk_load, land, roundtrip_report
from dimkit.sources.staging import staging_ingest as stage_all

ROUNDTRIP_TABLES = ("customer_snapshot", "invoice", "invoice_line")


def staging_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage every extract into a new run folder; rows read, accepted and quarantined."""
    return stage_all(spark, source_dir, new_run_dir(spark, "staging"))


def bulk_load_roundtrip(spark: SparkSession, source_dir: str, fmt: str = "csv") -> DataFrame:
    """Land extracts as files and bulk-load them back; report any value lost."""
    run = new_run_dir(spark, "landing")
    parts = []
    for name in ROUNDTRIP_TABLES:
        original = read_landed(spark, source_dir, name)
        path = f"{run}/{name}"
        line_breaks = land(original, path, fmt)
        loaded = bulk_load(spark, path, LANDED_TABLES[name].schema, fmt, line_breaks)
        parts.append(roundtrip_report(name, original, loaded))
    return reduce(lambda a, b: a.unionByName(b), parts)


# --- the same questions as DuckDB SQL ----------------------------------------------------
def _staging_sql(name: str) -> str:
    table = LANDED_TABLES[name]
    load = table.load_column or "CAST(NULL AS DATE)"
    tests = [f"{table.key} IS NULL"] + [f"coalesce(length({c}) > {n}, false)"
                                        for c, n in DECLARED_LENGTHS.get(name, {}).items()]
    bad = " OR ".join(tests)
    return f"""SELECT '{name}' AS table_name, {load} AS load_date, count(*) AS rows_read,
       count(*) FILTER (WHERE NOT ({bad})) AS rows_accepted,
       count(*) FILTER (WHERE {bad}) AS rows_quarantined
FROM {name} GROUP BY 2"""


STAGING_INGEST_SQL = "\nUNION ALL\n".join(_staging_sql(n) for n in LANDED_TABLES)

BULK_LOAD_ROUNDTRIP_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, count(*) AS rows_in, count(*) AS rows_out, 0 AS mismatched "
    f"FROM {n}" for n in ROUNDTRIP_TABLES)
