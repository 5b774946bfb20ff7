"""A warehouse load in which no sale waits for its customer.

When nothing but the customer is missing, the load opens a placeholder version
for it, with a key but no attributes, and the line is bound to that. The first
load that holds the customer fills the placeholder in place, so the key and the
facts bound to it stay as they are.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimkit.functions.calendar import day_of, in_calendar
from dimkit.operators.keys import max_key
from dimkit.operators.scd2 import Scd2Spec, open_versions, prepare_staged
from dimkit.plans.store import (
    CALENDAR_DAYS, CALENDAR_FIRST_DAY, CUSTOMER_SPEC, STAR_SQL_CTES, Landed, staged_customers,
)
from dimkit.plans.warehouse import INCREMENTAL_SQL_CTES, STEPS, Warehouse, load_dates_of
from dimkit.session import new_run_dir

INFERRED_SPEC = replace(CUSTOMER_SPEC, carried=(*CUSTOMER_SPEC.carried, "is_inferred"))


def fill_placeholders(dim: DataFrame, staged: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Give placeholders the attributes of their staged row, in place; other versions stay."""
    rows = prepare_staged(staged, spec)
    values = [c for c in rows.columns if c != spec.key]
    new = rows.select(F.col(spec.key).alias("_key"), F.struct(*values).alias("_new"))
    filled = dim.filter("is_inferred = 'Y'").join(new, F.col(spec.key) == F.col("_key"), "left") \
        .withColumns({c: F.when(F.col("_key").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)) for c in values})
    return dim.filter("is_inferred = 'N'").unionByName(filled.select(*dim.columns))


class InferringWarehouse(Warehouse):
    """A warehouse whose customer dimension holds placeholders; ``is_inferred`` marks them.

    Those that a load opens are stored beside the dimension it wrote, before
    its facts are.
    """

    steps = (*STEPS[:-1], "placeholders", STEPS[-1])
    customer_spec = INFERRED_SPEC

    def dimension(self, name: str, load_date: dt.date) -> DataFrame:
        stored = super().dimension(name, load_date)
        runs = len(self.progress().get((load_date, "placeholders"), ()))
        if name != "customer_dim" or not runs:
            return stored
        paths = [self._run_path("placeholders", load_date, "placeholders", run) for run in range(runs)]
        # When the dimension is done again for late rows, it takes over the earlier placeholders.
        opened = self.spark.read.schema(stored.schema).parquet(*paths) \
                     .join(stored.select("customer_key"), "customer_key", "left_anti")
        return stored.unionByName(opened.select(*stored.columns))

    def _staged(self, accepted: DataFrame, load_date: dt.date) -> DataFrame:
        return super()._staged(accepted, load_date).withColumn("is_inferred", F.lit("N"))

    def _previous_dimension(self, name: str, load_date: dt.date) -> DataFrame | None:
        previous = super()._previous_dimension(name, load_date)
        if name != "customer_dim" or previous is None:
            return previous
        accepted, _ = staged_customers(self.landed.customer_snapshot)
        return fill_placeholders(previous, self._staged(accepted, load_date), self.customer_spec)

    def _step_placeholders(self, load_date: dt.date) -> None:
        """Open a version for every unknown customer that alone keeps a line from loading."""
        known = self.dimension("customer_dim", load_date)
        on_calendar = in_calendar(day_of("invoice_date"), CALENDAR_FIRST_DAY, CALENDAR_DAYS)
        unknown = self._resolved(load_date).filter(
            (F.col("reason") == "no_customer") & F.col("customer_id").isNotNull()
            & F.col("artist_key").isNotNull() & on_calendar).select("customer_id").distinct()
        empty = {c: F.lit(None).cast(known.schema[c].dataType)
                 for c in (*CUSTOMER_SPEC.attributes, CUSTOMER_SPEC.hash_column)}
        rows = unknown.withColumns(empty).withColumn("is_inferred", F.lit("Y"))
        open_versions(rows, self.customer_spec, load_date, self.source_id, self.loaded_at(load_date),
                      max_key(known, "customer_key")) \
            .write.mode("overwrite").parquet(self._run_path("placeholders", load_date, "placeholders"))


def inferred_member_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run all loads with placeholders; every customer version with its number of fact lines."""
    landed = Landed(spark, source_dir)
    warehouse = InferringWarehouse(spark, new_run_dir(spark, "inferred"), landed)
    dates = load_dates_of(landed)
    for d in dates:
        warehouse.run_load(d)
    lines = warehouse.fact().groupBy("customer_key").agg(F.count(F.lit(1)).alias("fact_lines"))
    return warehouse.dimension("customer_dim", dates[-1]).join(lines, "customer_key", "left").select(
        "customer_key", "customer_id", *CUSTOMER_SPEC.attributes, "row_hash", "is_inferred", "is_active",
        "eff_start_date", "eff_end_date", F.coalesce("fact_lines", F.lit(0)).alias("fact_lines"))


# --- the same question as DuckDB SQL ------------------------------------------------------
# A line loads with the first run at which all but its customer resolves. A customer's first
# version starts with the first such run, if that is earlier than its first snapshot.
INFERRED_MEMBER_LOAD_SQL = "WITH " + STAR_SQL_CTES + INCREMENTAL_SQL_CTES + """,
sold AS (
  SELECT c.e, c.invoice_line_id, h.customer_id
  FROM cand c JOIN hd h ON h.e = c.e AND h.invoice_id = c.invoice_id
  JOIN trk t ON t.track_id = c.track_id JOIN alb a ON a.album_id = t.album_id
  JOIN artist_dim ad ON ad.artist_id = a.artist_id AND ad.eff_start_date <= c.e
   AND (ad.eff_end_date IS NULL OR c.e < ad.eff_end_date)
  WHERE h.customer_id IS NOT NULL
    AND CAST(h.invoice_date AS DATE) BETWEEN DATE '2000-01-01' AND DATE '2099-12-31'
  QUALIFY row_number() OVER (PARTITION BY c.invoice_line_id ORDER BY c.e) = 1),
first_sale AS (SELECT customer_id, min(e) AS e FROM sold GROUP BY customer_id),
versions AS (
  SELECT d.customer_id, first_name, last_name, company_name, city, state, country, zip_code, employee_id, row_hash,
         'N' AS is_inferred, is_active,
         CASE WHEN row_number() OVER (PARTITION BY d.customer_id ORDER BY eff_start_date) = 1
              THEN least(eff_start_date, coalesce(f.e, eff_start_date)) ELSE eff_start_date END AS eff_start_date,
         eff_end_date
  FROM customer_dim d LEFT JOIN first_sale f ON f.customer_id = d.customer_id
  UNION ALL
  SELECT customer_id, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, 'Y', 'Y', e, NULL
  FROM first_sale WHERE customer_id NOT IN (SELECT customer_id FROM customer_dim))
SELECT v.*, (SELECT count(*) FROM sold s WHERE s.customer_id = v.customer_id AND s.e >= v.eff_start_date
             AND (v.eff_end_date IS NULL OR s.e < v.eff_end_date)) AS fact_lines
FROM versions v"""
