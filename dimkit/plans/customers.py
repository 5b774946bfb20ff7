"""Customer data kept in order: one master record per person, and erasure of deleted customers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimkit.plans.dimensions import customer_type1_upsert
from dimkit.plans.store import STAR_SQL_CTES, Landed, Star, headers
from dimkit.session import new_run_dir

PROFILE = ("first_name", "last_name", "company", "address", "city", "state", "country", "postal_code",
           "phone", "email")
# Columns that identify a person, by table.
PERSONAL_HISTORY = ("first_name", "last_name", "company_name", "city", "state", "zip_code", "row_hash")
PERSONAL_SNAPSHOT = ("first_name", "last_name", "company", "address", "city", "state", "postal_code",
                     "phone", "fax", "email")
PERSONAL_INVOICE = ("billing_address", "billing_city", "billing_state", "billing_postal_code")


def normal_email(email: str) -> Column:
    """An email in lower case without surrounding white space; NULL if nothing is left."""
    return F.nullif(F.lower(F.regexp_replace(email, r"^\s+|\s+$", "")), F.lit(""))


def master_of_accounts(accounts: DataFrame) -> DataFrame:
    """(customer_id, master_id): the smallest id among the accounts with the same normal email.

    An account without an email is a person of its own.
    """
    known = accounts.select("customer_id", normal_email("email").alias("person"))
    masters = known.filter("person is not null").groupBy("person").agg(F.min("customer_id").alias("master_id"))
    return known.join(masters, "person", "left") \
                .select("customer_id", F.coalesce("master_id", "customer_id").alias("master_id"))


def master_records(accounts: DataFrame, masters: DataFrame, invoices: DataFrame) -> DataFrame:
    """One row per person: the profile of the account changed last, and all purchases.

    ``accounts`` has one row per customer_id with its profile, first_loaded and
    last_changed; ``masters`` is the cross-reference; ``invoices`` has one row
    per invoice. Purchases are summed per account first, so that a person with
    very many invoices is not a join key of each.
    """
    bought = invoices.groupBy("customer_id").agg(F.count(F.lit(1)).alias("invoices"),
                                                 F.sum("total").alias("billed"))
    survivor = F.max(F.struct("last_changed", -F.col("customer_id"), *PROFILE)).alias("survivor")
    return accounts.join(masters, "customer_id").join(bought, "customer_id", "left").groupBy("master_id").agg(
        F.count(F.lit(1)).alias("accounts"), survivor, F.min("first_loaded").alias("first_loaded"),
        F.coalesce(F.sum("invoices"), F.lit(0)).alias("invoices"),
        F.sum("billed").cast("decimal(20,2)").alias("billed")) \
        .select("master_id", "accounts", *[f"survivor.{c}" for c in PROFILE], "first_loaded", "invoices", "billed")


def customer_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge accounts of the same person; writes the cross-reference and the master records."""
    run = new_run_dir(spark, "customer_master")
    accounts = customer_type1_upsert(spark, source_dir)
    master_of_accounts(accounts).write.parquet(f"{run}/cross_reference")
    masters = spark.read.parquet(f"{run}/cross_reference")
    invoices = headers(Landed(spark, source_dir).invoice)
    master_records(accounts, masters, invoices).write.parquet(f"{run}/master")
    return spark.read.parquet(f"{run}/master")


def deleted_customers(snapshot: DataFrame) -> DataFrame:
    """Ids that earlier loads hold but the latest load does not."""
    last = snapshot.agg(F.max("load_date").alias("last"))
    return snapshot.filter("customer_id is not null").groupBy("customer_id") \
        .agg(F.max("load_date").alias("seen")).join(F.broadcast(last), F.col("seen") < F.col("last")) \
        .select("customer_id")


def erase(rows: DataFrame, deleted: DataFrame, personal: Sequence[str], flag: str | None = None) -> DataFrame:
    """Blank the ``personal`` columns of deleted customers' rows; all rows and other columns stay.

    ``flag`` names a column to add, 'Y' for erased rows. Erasing again changes nothing.
    """
    marks = deleted.select(F.col("customer_id").alias("_deleted"))
    gone = F.col("_deleted").isNotNull()
    out = rows.join(marks, F.col("customer_id") == F.col("_deleted"), "left") \
        .withColumns({c: F.when(~gone, F.col(c)) for c in personal})
    if flag:
        out = out.withColumn(flag, F.when(gone, "Y").otherwise("N"))
    return out.drop("_deleted")


def erase_deleted_customers(spark: SparkSession, history: DataFrame, landed: Landed, target: str) -> None:
    """Write the history, the customer snapshots and the invoices under ``target`` without the
    personal data of customers deleted at the source."""
    erase(landed.customer_snapshot, deleted_customers(landed.customer_snapshot), PERSONAL_SNAPSHOT) \
        .write.mode("overwrite").parquet(f"{target}/customer_snapshot.parquet")
    deleted = deleted_customers(landed.customer_snapshot)
    erase(landed.invoice, deleted, PERSONAL_INVOICE).write.mode("overwrite").parquet(f"{target}/invoice.parquet")
    erase(history, deleted, PERSONAL_HISTORY, "is_erased") \
        .write.mode("overwrite").parquet(f"{target}/customer_dim")


def customer_erasure(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer history after erasing deleted customers from it and from staging."""
    star, target = Star(spark, source_dir), new_run_dir(spark, "customer_erasure")
    erase_deleted_customers(spark, star.customer_dim, star.landed, target)
    return spark.read.parquet(f"{target}/customer_dim").drop("source_id", "date_to_warehouse")


# --- the same questions as DuckDB SQL ----------------------------------------------------
# One row per customer with its last accepted values, the load that first held it and the
# load that last changed it.
CUSTOMER_MASTER_SQL = r"""
WITH snap AS (SELECT DISTINCT * FROM customer_snapshot WHERE customer_id IS NOT NULL),
accepted AS (SELECT * FROM snap QUALIFY count(*) OVER (PARTITION BY load_date, customer_id) = 1),
steps AS (
  SELECT *, row(first_name, last_name, company, address, city, state, country, postal_code, phone, fax, email,
                support_rep_id)::VARCHAR AS profile FROM accepted),
moved AS (
  SELECT *, lag(profile) OVER w AS before, min(load_date) OVER (PARTITION BY customer_id) AS first_loaded
  FROM steps WINDOW w AS (PARTITION BY customer_id ORDER BY load_date)),
account AS (
  SELECT *, load_date AS last_changed, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS mail
  FROM moved WHERE before IS NULL OR before <> profile
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY load_date DESC) = 1),
person AS (
  SELECT *, CASE WHEN coalesce(mail, '') = '' THEN customer_id
                 ELSE min(customer_id) OVER (PARTITION BY mail) END AS master_id FROM account),
hdr AS (SELECT * FROM invoice QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY extract_date DESC) = 1),
bought AS (SELECT master_id, count(*) AS invoices, sum(total) AS billed
           FROM hdr JOIN person USING (customer_id) GROUP BY master_id)
SELECT master_id, count(*) OVER m AS accounts, first_name, last_name, company, address, city, state, country,
       postal_code, phone, email, min(first_loaded) OVER m AS first_loaded, coalesce(invoices, 0) AS invoices, billed
FROM person LEFT JOIN bought USING (master_id)
WINDOW m AS (PARTITION BY master_id)
QUALIFY row_number() OVER (PARTITION BY master_id ORDER BY last_changed DESC, customer_id) = 1"""

CUSTOMER_ERASURE_SQL = "WITH " + STAR_SQL_CTES + """,
gone AS (SELECT customer_id FROM customer_snapshot WHERE customer_id IS NOT NULL GROUP BY customer_id
         HAVING max(load_date) < (SELECT max(load_date) FROM customer_snapshot))
SELECT customer_key, d.customer_id, CASE WHEN g.customer_id IS NULL THEN first_name END AS first_name,
       CASE WHEN g.customer_id IS NULL THEN last_name END AS last_name,
       CASE WHEN g.customer_id IS NULL THEN company_name END AS company_name,
       CASE WHEN g.customer_id IS NULL THEN city END AS city,
       CASE WHEN g.customer_id IS NULL THEN state END AS state, country,
       CASE WHEN g.customer_id IS NULL THEN zip_code END AS zip_code, employee_id,
       CASE WHEN g.customer_id IS NULL THEN row_hash END AS row_hash, is_active, eff_start_date, eff_end_date,
       CASE WHEN g.customer_id IS NULL THEN 'N' ELSE 'Y' END AS is_erased
FROM customer_dim d LEFT JOIN gone g ON d.customer_id = g.customer_id"""
