"""Dimension jobs of the store warehouse and the queries over dimension history.

The ``*_dim_scd2`` jobs apply the snapshots load by load. Each writes the current
versions and those it closed to its own folder (``<dir>/load_date=YYYY-MM-DD``),
and the next load starts from what is stored, so no lineage grows across loads.
Reports that only need the final history use the one-pass ``backfill`` plan
instead, which gives the same rows.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimkit.functions.compare import NULL_UNSAFE, differs
from dimkit.functions.hashing import row_hash as fingerprint
from dimkit.operators.changes import merge_upsert
from dimkit.operators.dedup import accept_snapshot, conflicting_keys, rejected_rows
from dimkit.operators.keys import audit_columns
from dimkit.operators.scd2 import Scd2Spec, as_of_versions, in_force, read_dimension, write_load
from dimkit.plans.store import (
    ARTIST_SPEC, CUSTOMER_SPEC, SOURCE_TAG, STAR_SQL_CTES, Landed, Star, staged_artists,
    staged_customers,
)
from dimkit.session import new_run_dir


def load_dates(df: DataFrame, column: str = "load_date") -> list[dt.date]:
    """The distinct load dates of a snapshot table, ascending (one per load run)."""
    return [r[0] for r in df.select(column).distinct().orderBy(column).collect()
            if r[0] is not None]


def build_history(spark: SparkSession, snapshot: DataFrame, key: str, stage, spec: Scd2Spec,
                  out_dir: str, *, source_id: str = SOURCE_TAG) -> DataFrame:
    """Apply every load of ``snapshot`` in date order, writing its changes per load.

    ``stage`` turns snapshot rows into accepted rows in dimension names.
    Rows rejected at staging are written to ``<out_dir>_rejected``.
    """
    accepted, _ = stage(snapshot)
    rejected_rows(snapshot, key).write.mode("overwrite").parquet(f"{out_dir}_rejected")
    bad = conflicting_keys(snapshot, key) if spec.expire_missing else None
    dim, folders = None, []
    for d in load_dates(snapshot):
        staged = accepted.filter(F.col("load_date") == F.lit(d)).drop("load_date")
        rejected = bad.filter(F.col("load_date") == F.lit(d)) if bad is not None else None
        folders.append(f"{out_dir}/load_date={d.isoformat()}")
        write_load(dim, staged, spec, d, folders[-1], source_id=source_id, rejected_keys=rejected)
        dim = read_dimension(spark, folders)
    return dim


def customer_history(spark: SparkSession, source_dir: str, spec: Scd2Spec = CUSTOMER_SPEC,
                     job: str = "customer_dim") -> DataFrame:
    landed = Landed(spark, source_dir)
    return build_history(spark, landed.customer_snapshot, "customer_id", staged_customers, spec,
                         new_run_dir(spark, job))


def artist_history(spark: SparkSession, source_dir: str, spec: Scd2Spec = ARTIST_SPEC,
                   job: str = "artist_dim") -> DataFrame:
    landed = Landed(spark, source_dir)
    return build_history(spark, landed.artist_snapshot, "artist_id", staged_artists, spec,
                         new_run_dir(spark, job))


# --- the dimension jobs -------------------------------------------------------

def customer_dim_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer history, change found by a SHA-256 fingerprint of seven columns."""
    return customer_history(spark, source_dir).select(*CUSTOMER_SPEC.columns)


def artist_dim_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Artist history, comparing names null-safely."""
    return artist_history(spark, source_dir).select(*ARTIST_SPEC.columns)


def artist_dim_scd2_null_unsafe(spark: SparkSession, source_dir: str) -> DataFrame:
    """Artist history with SQL ``<>``: changes to or from a NULL name go unseen."""
    spec = dataclasses.replace(ARTIST_SPEC, compare=NULL_UNSAFE)
    return artist_history(spark, source_dir, spec, "artist_dim_null_unsafe").select(
        "artist_key", "artist_id", "artist_name", "is_current", "eff_start_date", "eff_end_date")


def customer_dim_scd2_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer history comparing the seven tracked columns null-safely, no fingerprint."""
    spec = dataclasses.replace(CUSTOMER_SPEC, hash_column=None)
    return customer_history(spark, source_dir, spec, "customer_dim_columns").select(
        "customer_key", "customer_id", *CUSTOMER_SPEC.attributes, "is_active",
        "eff_start_date", "eff_end_date")


def customer_dim_expire_missing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer history treating each snapshot as complete: missing keys are closed."""
    spec = dataclasses.replace(CUSTOMER_SPEC, expire_missing=True)
    return customer_history(spark, source_dir, spec, "customer_dim_expire").select(
        "customer_key", "customer_id", *CUSTOMER_SPEC.attributes, "row_hash", "is_active",
        "eff_start_date", "eff_end_date")


def customer_dim_hybrid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer history with the support rep overwritten in place (Type 1)."""
    spec = dataclasses.replace(CUSTOMER_SPEC, type1=("employee_id",))
    return customer_history(spark, source_dir, spec, "customer_dim_hybrid").select(
        "customer_key", "customer_id", "employee_id", "row_hash", "is_active",
        "eff_start_date", "eff_end_date")


def scd2_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole customer history from all snapshots in one pass."""
    return Star(spark, source_dir).customer_dim.select(
        "customer_key", "customer_id", "row_hash", "is_active", "eff_start_date", "eff_end_date")


# --- staging-level dimension queries --------------------------------------------

def row_hash(spark: SparkSession, source_dir: str) -> DataFrame:
    """The change fingerprint of every landed customer row, repeats kept."""
    snap = Landed(spark, source_dir).customer_snapshot
    tracked = ["first_name", "last_name", "company", "city", "state", "country", "postal_code"]
    return snap.select("load_date", "customer_id", *tracked, fingerprint(tracked).alias("row_hash"))


def _prev_load_table(spark: SparkSession, dates: list[dt.date]) -> DataFrame:
    """(load_date, prev_load) for every load after the first: one row per load run."""
    pairs = list(zip(dates[1:], dates[:-1]))
    return spark.createDataFrame(pairs, "load_date date, prev_load date")


def _change_detect_all(spark: SparkSession, accepted: DataFrame, dim: DataFrame,
                       spec: Scd2Spec, dates: list[dt.date]) -> DataFrame:
    """Change classes of every load after the first against the dimension as it
    stood after the previous load: the versions in force on the previous load
    date are exactly the current versions after that load."""
    prev = F.broadcast(_prev_load_table(spark, dates))
    staged = accepted.join(prev, "load_date")
    before = (dim.join(prev, in_force(F.col("prev_load"), spec))
                 .select("load_date", *[c for c in dim.columns]))
    key = spec.key
    compared = [spec.hash_column] if spec.hash_column else list(spec.tracked)
    s_cols = [F.col(c).alias(f"s_{c}") for c in [key, *spec.attributes]]
    if spec.hash_column:
        s_cols.append(fingerprint(list(spec.tracked)).alias(f"s_{spec.hash_column}"))
    s = staged.select(F.col("load_date").alias("s_load"), *s_cols, F.lit(True).alias("_stg"))
    c = before.select(F.col("load_date").alias("c_load"),
                      *[F.col(x).alias(f"c_{x}") for x in [key, *compared]],
                      F.lit(True).alias("_cur"))
    j = c.join(s, (F.col("c_load") == F.col("s_load")) & (F.col(f"c_{key}") == F.col(f"s_{key}")),
               "full_outer")
    if spec.hash_column:
        change = differs([F.col(f"c_{spec.hash_column}")], [F.col(f"s_{spec.hash_column}")])
    else:
        change = differs([F.col(f"c_{x}") for x in compared], [F.col(f"s_{x}") for x in compared],
                         spec.compare)
    ctype = (F.when(F.col("_cur").isNull(), F.lit("new"))
              .when(F.col("_stg").isNull(), F.lit("absent"))
              .when(change, F.lit("changed")).otherwise(F.lit("unchanged")))
    return j.select(F.coalesce("s_load", "c_load").alias("load_date"),
                    F.coalesce(f"s_{key}", f"c_{key}").alias(key), ctype.alias("change_type"))


def customer_change_detect(spark: SparkSession, source_dir: str) -> DataFrame:
    """New, changed, unchanged and absent customers of every load after the first."""
    star = Star(spark, source_dir, keyed=False)
    snap = star.landed.customer_snapshot
    accepted, _ = staged_customers(snap)
    return _change_detect_all(spark, accepted, star.customer_dim, CUSTOMER_SPEC, load_dates(snap))


def artist_change_detect(spark: SparkSession, source_dir: str) -> DataFrame:
    """New, changed, unchanged and absent artists of every load after the first."""
    star = Star(spark, source_dir, keyed=False)
    snap = star.landed.artist_snapshot
    accepted, _ = staged_artists(snap)
    return _change_detect_all(spark, accepted, star.artist_dim, ARTIST_SPEC, load_dates(snap))


def snapshot_change_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per dimension and load: keys inserted, changed, unchanged, absent; rows rejected."""
    star = Star(spark, source_dir, keyed=False)
    parts = []
    for name, snap, key, stage, dim, spec in (
            ("customer", star.landed.customer_snapshot, "customer_id", staged_customers,
             star.customer_dim, CUSTOMER_SPEC),
            ("artist", star.landed.artist_snapshot, "artist_id", staged_artists,
             star.artist_dim, ARTIST_SPEC)):
        dates = load_dates(snap)
        accepted, rejected = stage(snap)
        later = _change_detect_all(spark, accepted, dim, spec, dates)
        first = accepted.filter(F.col("load_date") == F.lit(dates[0])) \
                        .select("load_date", key, F.lit("new").alias("change_type"))
        classes = later.unionByName(first)
        counts = classes.groupBy("load_date").agg(*[
            F.count_if(F.col("change_type") == F.lit(t)).alias(f"{t}_keys")
            for t in ("new", "changed", "unchanged", "absent")])
        rej = rejected.groupBy("load_date").agg(F.sum("rows").alias("rejected_rows"))
        all_loads = snap.select("load_date").distinct()
        parts.append(all_loads.join(counts, "load_date", "left").join(rej, "load_date", "left")
                     .select(F.lit(name).alias("dimension"), "load_date",
                             *[F.coalesce(F.col(f"{t}_keys"), F.lit(0)).cast("long")
                               .alias(f"{t}_keys")
                               for t in ("new", "changed", "unchanged", "absent")],
                             F.coalesce(F.col("rejected_rows"), F.lit(0)).cast("long")
                             .alias("rejected_rows")))
    return parts[0].unionByName(parts[1])


def customer_type1_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per customer, overwritten in place by each load (Type 1), written per load."""
    snap = Landed(spark, source_dir).customer_snapshot
    accepted, _ = accept_snapshot(snap, "customer_id")
    compare = [c for c in accepted.columns if c not in ("load_date", "customer_id")]
    out_dir = new_run_dir(spark, "customer_type1")
    target = None
    for d in load_dates(snap):
        src = accepted.filter(F.col("load_date") == F.lit(d)).drop("load_date")
        merged = merge_upsert(target, src, "customer_id", compare, d)
        path = f"{out_dir}/load_date={d.isoformat()}"
        merged.write.mode("overwrite").parquet(path)
        target = spark.read.parquet(path)
    return target


def audit_columns_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lineage stamped on the versions a first customer load inserts."""
    snap = Landed(spark, source_dir).customer_snapshot
    accepted, _ = staged_customers(snap)
    first = load_dates(snap)[0]
    inserted = accepted.filter(F.col("load_date") == F.lit(first)).select("customer_id")
    loaded_at = dt.datetime.combine(first, dt.time())
    return audit_columns(inserted, SOURCE_TAG, loaded_at, defaults={"is_active": "Y"}) \
        .select("customer_id", "source_id", "date_to_warehouse", "is_active")


# --- queries over the final history ---------------------------------------------

AS_OF_DAY = dt.date(2023, 1, 15)


def customer_dim_as_of(spark: SparkSession, source_dir: str,
                       as_of: dt.date = AS_OF_DAY) -> DataFrame:
    """The customer dimension as it stood on one day."""
    dim = Star(spark, source_dir, keyed=False).customer_dim
    return as_of_versions(dim, CUSTOMER_SPEC, as_of).select(
        "customer_id", *CUSTOMER_SPEC.attributes, "eff_start_date")


def surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version's surrogate key, for both dimensions."""
    star = Star(spark, source_dir)
    c = star.customer_dim.select(F.lit("customer").alias("dimension"),
                                 F.col("customer_id").alias("natural_id"), "eff_start_date",
                                 F.col("customer_key").alias("surrogate_key"))
    a = star.artist_dim.select(F.lit("artist").alias("dimension"),
                               F.col("artist_id").alias("natural_id"), "eff_start_date",
                               F.col("artist_key").alias("surrogate_key"))
    return c.unionByName(a)


def dimension_version_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many natural keys have one, two, three ... versions, per dimension."""
    star = Star(spark, source_dir, keyed=False)
    out = []
    for name, dim, spec in (("customer", star.customer_dim, CUSTOMER_SPEC),
                            ("artist", star.artist_dim, ARTIST_SPEC)):
        per_key = dim.groupBy(spec.key).agg(
            F.count(F.lit(1)).alias("versions"),
            F.max(F.when(F.col(spec.flag) == "Y", 1).otherwise(0)).alias("has_current"))
        out.append(per_key.groupBy("versions").agg(
            F.count(F.lit(1)).alias("keys"), F.sum("has_current").cast("long").alias("current_keys"))
            .select(F.lit(name).alias("dimension"), "versions", "keys", "current_keys"))
    return out[0].unionByName(out[1])


HISTORY_CHECKS = ("overlap", "gap", "bad_interval", "open_expired", "closed_current",
                  "not_last_current")


def history_audit(dim: DataFrame, spec: Scd2Spec, name: str) -> DataFrame:
    """Interval checks of one dimension's versions; every count is 0 when sound."""
    w = Window.partitionBy(spec.key).orderBy(spec.start)
    start, end, flag = F.col(spec.start), F.col(spec.end), F.col(spec.flag)
    prev_end = F.lag(spec.end).over(w)
    is_first = F.lag(spec.start).over(w).isNull()
    is_last = F.lead(spec.start).over(w).isNull()
    v = dim.select(start.alias("_s"), end.alias("_e"), flag.alias("_f"),
                   prev_end.alias("_pe"), is_first.alias("_first"), is_last.alias("_last"))
    s, e, f, pe = F.col("_s"), F.col("_e"), F.col("_f"), F.col("_pe")
    # The previous version is open (NULL end) or ends after this start: overlap.
    overlap = ~F.col("_first") & (pe.isNull() | (s < pe))
    gap = ~F.col("_first") & pe.isNotNull() & (s > pe)
    checks = {
        "overlap": overlap,
        "gap": gap,
        "bad_interval": e.isNotNull() & (e < s),
        "open_expired": (f == "N") & e.isNull(),
        "closed_current": (f == "Y") & e.isNotNull(),
        "not_last_current": (f == "Y") & ~F.col("_last"),
    }
    counts = v.agg(*[F.count_if(c).alias(k) for k, c in checks.items()])
    stack = ", ".join(f"'{k}', `{k}`" for k in HISTORY_CHECKS)
    return counts.selectExpr(f"stack({len(HISTORY_CHECKS)}, {stack}) as (check_name, violations)") \
                 .select(F.lit(name).alias("dimension"), "check_name",
                         F.col("violations").cast("long"))


def scd2_history_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contiguous, non-overlapping intervals with one open current version, per key."""
    star = Star(spark, source_dir, keyed=False)
    return history_audit(star.customer_dim, CUSTOMER_SPEC, "customer").unionByName(
        history_audit(star.artist_dim, ARTIST_SPEC, "artist"))


def country_migration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers moving between countries, from consecutive versions."""
    dim = Star(spark, source_dir, keyed=False).customer_dim
    w = Window.partitionBy("customer_id").orderBy("eff_start_date")
    moves = dim.select("customer_id", "eff_start_date", F.col("country").alias("to_country"),
                       F.lag("country").over(w).alias("from_country"),
                       F.lag("eff_start_date").over(w).alias("_prev_start"))
    moves = moves.filter(F.col("_prev_start").isNotNull()
                         & ~F.col("from_country").eqNullSafe(F.col("to_country")))
    return (moves.groupBy("from_country", "to_country",
                          F.year("eff_start_date").alias("year"))
                 .agg(F.count(F.lit(1)).alias("moves"),
                      F.countDistinct("customer_id").alias("customers")))


# --- the same questions as DuckDB SQL ----------------------------------------------------
# Written independently of the Spark plans above, over views named like the
# landed extracts; the tests compare each job with its statement.
CUSTOMER_DIM_SCD2_SQL = "WITH " + STAR_SQL_CTES + "SELECT * FROM customer_dim"

ARTIST_DIM_SCD2_SQL = "WITH " + STAR_SQL_CTES + "SELECT * FROM artist_dim"

SCD2_BACKFILL_SQL = "WITH " + STAR_SQL_CTES + """
SELECT customer_key, customer_id, row_hash, is_active, eff_start_date, eff_end_date
FROM customer_dim"""

ROW_HASH_SQL = """
SELECT load_date, customer_id, first_name, last_name, company, city, state, country, postal_code,
       sha256(concat_ws('|', coalesce(first_name, ''), coalesce(last_name, ''),
              coalesce(company, ''), coalesce(city, ''), coalesce(state, ''),
              coalesce(country, ''), coalesce(postal_code, ''))) AS row_hash
FROM customer_snapshot"""

SURROGATE_KEYS_SQL = "WITH " + STAR_SQL_CTES + """
SELECT 'customer' AS dimension, customer_id AS natural_id, eff_start_date,
       customer_key AS surrogate_key FROM customer_dim
UNION ALL
SELECT 'artist', artist_id, eff_start_date, artist_key FROM artist_dim"""

CUSTOMER_DIM_AS_OF_SQL = "WITH " + STAR_SQL_CTES + """
SELECT customer_id, first_name, last_name, company_name, city, state, country, zip_code,
       employee_id, eff_start_date
FROM customer_dim
WHERE eff_start_date <= DATE '2023-01-15'
  AND (eff_end_date IS NULL OR DATE '2023-01-15' < eff_end_date)"""

DIMENSION_VERSION_STATS_SQL = "WITH " + STAR_SQL_CTES + """,
per_key AS (
  SELECT 'customer' AS dimension, customer_id AS k, count(*) AS versions,
         max(CASE WHEN is_active = 'Y' THEN 1 ELSE 0 END) AS has_current
  FROM customer_dim GROUP BY customer_id
  UNION ALL
  SELECT 'artist', artist_id, count(*), max(CASE WHEN is_current = 'Y' THEN 1 ELSE 0 END)
  FROM artist_dim GROUP BY artist_id)
SELECT dimension, versions, count(*) AS keys, sum(has_current) AS current_keys
FROM per_key GROUP BY dimension, versions"""

COUNTRY_MIGRATION_SQL = "WITH " + STAR_SQL_CTES + """,
steps AS (
  SELECT customer_id, eff_start_date, country AS to_country,
         lag(country) OVER (PARTITION BY customer_id ORDER BY eff_start_date) AS from_country,
         lag(eff_start_date) OVER (PARTITION BY customer_id ORDER BY eff_start_date) AS prev_start
  FROM customer_dim)
SELECT from_country, to_country, CAST(year(eff_start_date) AS INTEGER) AS year,
       count(*) AS moves, count(DISTINCT customer_id) AS customers
FROM steps
WHERE prev_start IS NOT NULL AND from_country IS DISTINCT FROM to_country
GROUP BY from_country, to_country, year(eff_start_date)"""

_LOAD_PAIRS_SQL = """,
cust_loads AS (SELECT DISTINCT load_date FROM customer_snapshot),
cust_prev AS (
  SELECT load_date, lag(load_date) OVER (ORDER BY load_date) AS prev_load FROM cust_loads),
art_loads AS (SELECT DISTINCT load_date FROM artist_snapshot),
art_prev AS (
  SELECT load_date, lag(load_date) OVER (ORDER BY load_date) AS prev_load FROM art_loads)"""

CUSTOMER_CHANGE_DETECT_SQL = "WITH " + STAR_SQL_CTES + _LOAD_PAIRS_SQL + """,
staged AS (
  SELECT a.load_date, a.customer_id, a.row_hash
  FROM cust_acc a JOIN cust_prev p ON a.load_date = p.load_date
  WHERE p.prev_load IS NOT NULL),
before AS (
  SELECT p.load_date, d.customer_id, d.row_hash
  FROM cust_prev p JOIN customer_dim d
    ON d.eff_start_date <= p.prev_load
   AND (d.eff_end_date IS NULL OR p.prev_load < d.eff_end_date)
  WHERE p.prev_load IS NOT NULL)
SELECT coalesce(s.load_date, b.load_date) AS load_date,
       coalesce(s.customer_id, b.customer_id) AS customer_id,
       CASE WHEN b.customer_id IS NULL THEN 'new'
            WHEN s.customer_id IS NULL THEN 'absent'
            WHEN s.row_hash <> b.row_hash THEN 'changed'
            ELSE 'unchanged' END AS change_type
FROM staged s FULL OUTER JOIN before b
  ON s.load_date = b.load_date AND s.customer_id = b.customer_id"""

ARTIST_CHANGE_DETECT_SQL = "WITH " + STAR_SQL_CTES + _LOAD_PAIRS_SQL + """,
staged AS (
  SELECT a.load_date, a.artist_id, a.artist_name
  FROM art_acc a JOIN art_prev p ON a.load_date = p.load_date
  WHERE p.prev_load IS NOT NULL),
before AS (
  SELECT p.load_date, d.artist_id, d.artist_name
  FROM art_prev p JOIN artist_dim d
    ON d.eff_start_date <= p.prev_load
   AND (d.eff_end_date IS NULL OR p.prev_load < d.eff_end_date)
  WHERE p.prev_load IS NOT NULL)
SELECT coalesce(s.load_date, b.load_date) AS load_date,
       coalesce(s.artist_id, b.artist_id) AS artist_id,
       CASE WHEN b.artist_id IS NULL THEN 'new'
            WHEN s.artist_id IS NULL THEN 'absent'
            WHEN s.artist_name IS DISTINCT FROM b.artist_name THEN 'changed'
            ELSE 'unchanged' END AS change_type
FROM staged s FULL OUTER JOIN before b
  ON s.load_date = b.load_date AND s.artist_id = b.artist_id"""

SCD2_HISTORY_AUDIT_SQL = "WITH " + STAR_SQL_CTES + """,
v AS (
  SELECT 'customer' AS dimension, customer_id AS k, eff_start_date AS s, eff_end_date AS e,
         is_active AS f FROM customer_dim
  UNION ALL
  SELECT 'artist', artist_id, eff_start_date, eff_end_date, is_current FROM artist_dim),
o AS (
  SELECT *, lag(e) OVER (PARTITION BY dimension, k ORDER BY s) AS pe,
         lag(s) OVER (PARTITION BY dimension, k ORDER BY s) AS ps,
         lead(s) OVER (PARTITION BY dimension, k ORDER BY s) AS ns
  FROM v),
c AS (
  SELECT dimension,
         count(*) FILTER (WHERE ps IS NOT NULL AND (pe IS NULL OR s < pe)) AS overlap,
         count(*) FILTER (WHERE ps IS NOT NULL AND pe IS NOT NULL AND s > pe) AS gap,
         count(*) FILTER (WHERE e IS NOT NULL AND e < s) AS bad_interval,
         count(*) FILTER (WHERE f = 'N' AND e IS NULL) AS open_expired,
         count(*) FILTER (WHERE f = 'Y' AND e IS NOT NULL) AS closed_current,
         count(*) FILTER (WHERE f = 'Y' AND ns IS NOT NULL) AS not_last_current
  FROM o GROUP BY dimension)
SELECT dimension, check_name, violations FROM c
UNPIVOT (violations FOR check_name IN (overlap, gap, bad_interval, open_expired,
                                       closed_current, not_last_current))"""

AUDIT_COLUMNS_SQL = "WITH " + STAR_SQL_CTES + """
SELECT customer_id, 'MUSIC_STORE_DB' AS source_id,
       CAST(load_date AS TIMESTAMP) AS date_to_warehouse, 'Y' AS is_active
FROM cust_acc WHERE load_date = (SELECT min(load_date) FROM customer_snapshot)"""

CUSTOMER_DIM_SCD2_COLUMNS_SQL = "WITH " + STAR_SQL_CTES + """,
col_starts AS (
  SELECT * FROM (
    SELECT *,
      lag(load_date) OVER w AS prev_load,
      (lag(first_name) OVER w IS DISTINCT FROM first_name
       OR lag(last_name) OVER w IS DISTINCT FROM last_name
       OR lag(company_name) OVER w IS DISTINCT FROM company_name
       OR lag(city) OVER w IS DISTINCT FROM city
       OR lag(state) OVER w IS DISTINCT FROM state
       OR lag(country) OVER w IS DISTINCT FROM country
       OR lag(zip_code) OVER w IS DISTINCT FROM zip_code) AS moved
    FROM cust_acc WINDOW w AS (PARTITION BY customer_id ORDER BY load_date)) s
  WHERE prev_load IS NULL OR moved)
SELECT row_number() OVER (ORDER BY load_date, customer_id) AS customer_key,
       customer_id, first_name, last_name, company_name, city, state, country, zip_code,
       employee_id,
       CASE WHEN lead(load_date) OVER (PARTITION BY customer_id ORDER BY load_date) IS NULL
            THEN 'Y' ELSE 'N' END AS is_active,
       load_date AS eff_start_date,
       lead(load_date) OVER (PARTITION BY customer_id ORDER BY load_date) AS eff_end_date
FROM col_starts"""

ARTIST_DIM_SCD2_NULL_UNSAFE_SQL = "WITH " + STAR_SQL_CTES + """,
art_first AS (
  SELECT *, first_value(artist_name) OVER (PARTITION BY artist_id ORDER BY load_date)
              AS first_name,
         row_number() OVER (PARTITION BY artist_id ORDER BY load_date) AS rn
  FROM art_acc),
kept AS (SELECT * FROM art_first
         WHERE rn = 1 OR (first_name IS NOT NULL AND artist_name IS NOT NULL)),
unsafe_starts AS (
  SELECT * FROM (
    SELECT *, lag(artist_name) OVER w AS prev_name, lag(load_date) OVER w AS prev_load
    FROM kept WINDOW w AS (PARTITION BY artist_id ORDER BY load_date)) s
  WHERE prev_load IS NULL OR prev_name <> artist_name)
SELECT row_number() OVER (ORDER BY load_date, artist_id) AS artist_key, artist_id, artist_name,
       CASE WHEN lead(load_date) OVER (PARTITION BY artist_id ORDER BY load_date) IS NULL
            THEN 'Y' ELSE 'N' END AS is_current,
       load_date AS eff_start_date,
       lead(load_date) OVER (PARTITION BY artist_id ORDER BY load_date) AS eff_end_date
FROM unsafe_starts"""

CUSTOMER_DIM_HYBRID_SQL = "WITH " + STAR_SQL_CTES + """,
marked AS (
  SELECT a.*, max(CASE WHEN s.customer_id IS NOT NULL THEN a.load_date END)
                OVER (PARTITION BY a.customer_id ORDER BY a.load_date
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version_start
  FROM cust_acc a LEFT JOIN cust_starts s
    ON a.customer_id = s.customer_id AND a.load_date = s.load_date),
reps AS (
  SELECT customer_id, version_start, first(employee_id ORDER BY load_date DESC) AS employee_id
  FROM marked GROUP BY customer_id, version_start)
SELECT d.customer_key, d.customer_id, r.employee_id, d.row_hash, d.is_active,
       d.eff_start_date, d.eff_end_date
FROM customer_dim d JOIN reps r
  ON d.customer_id = r.customer_id AND d.eff_start_date = r.version_start"""

CUSTOMER_DIM_EXPIRE_MISSING_SQL = "WITH " + STAR_SQL_CTES + """,
loads AS (SELECT DISTINCT load_date FROM customer_snapshot),
rejected AS (
  SELECT DISTINCT load_date, customer_id FROM cust_rows
  QUALIFY count(*) OVER (PARTITION BY load_date, customer_id) > 1),
firsts AS (SELECT customer_id, min(load_date) AS first_load FROM cust_acc GROUP BY customer_id),
events AS (
  SELECT f.customer_id, l.load_date, a.row_hash, a.customer_id IS NOT NULL AS acc
  FROM firsts f JOIN loads l ON l.load_date >= f.first_load
  LEFT JOIN cust_acc a ON a.customer_id = f.customer_id AND a.load_date = l.load_date
  LEFT JOIN rejected r ON r.customer_id = f.customer_id AND r.load_date = l.load_date
  WHERE r.customer_id IS NULL),
ordered AS (
  SELECT *, lag(acc) OVER w AS prev_acc, lag(row_hash) OVER w AS prev_hash
  FROM events WINDOW w AS (PARTITION BY customer_id ORDER BY load_date)),
bounds AS (
  SELECT * FROM ordered
  WHERE (acc AND (prev_acc IS NULL OR NOT prev_acc OR prev_hash <> row_hash))
     OR (NOT acc AND prev_acc)),
versions AS (
  SELECT customer_id, load_date AS eff_start_date, acc,
         lead(load_date) OVER (PARTITION BY customer_id ORDER BY load_date) AS eff_end_date
  FROM bounds)
SELECT row_number() OVER (ORDER BY v.eff_start_date, v.customer_id) AS customer_key,
       v.customer_id, a.first_name, a.last_name, a.company_name, a.city, a.state, a.country,
       a.zip_code, a.employee_id, a.row_hash,
       CASE WHEN v.eff_end_date IS NULL THEN 'Y' ELSE 'N' END AS is_active,
       v.eff_start_date, v.eff_end_date
FROM versions v JOIN cust_acc a
  ON a.customer_id = v.customer_id AND a.load_date = v.eff_start_date
WHERE v.acc"""

CUSTOMER_TYPE1_UPSERT_SQL = """
WITH acc AS (
  SELECT * FROM (SELECT DISTINCT * FROM customer_snapshot WHERE customer_id IS NOT NULL) d
  QUALIFY count(*) OVER (PARTITION BY load_date, customer_id) = 1),
marked AS (
  SELECT *,
    lag(load_date) OVER w IS NULL
    OR lag(first_name) OVER w IS DISTINCT FROM first_name
    OR lag(last_name) OVER w IS DISTINCT FROM last_name
    OR lag(company) OVER w IS DISTINCT FROM company
    OR lag(address) OVER w IS DISTINCT FROM address
    OR lag(city) OVER w IS DISTINCT FROM city
    OR lag(state) OVER w IS DISTINCT FROM state
    OR lag(country) OVER w IS DISTINCT FROM country
    OR lag(postal_code) OVER w IS DISTINCT FROM postal_code
    OR lag(phone) OVER w IS DISTINCT FROM phone
    OR lag(fax) OVER w IS DISTINCT FROM fax
    OR lag(email) OVER w IS DISTINCT FROM email
    OR lag(support_rep_id) OVER w IS DISTINCT FROM support_rep_id AS written,
    min(load_date) OVER (PARTITION BY customer_id) AS first_loaded,
    row_number() OVER (PARTITION BY customer_id ORDER BY load_date DESC) AS newest
  FROM acc WINDOW w AS (PARTITION BY customer_id ORDER BY load_date)),
changed AS (
  SELECT customer_id, max(load_date) AS last_changed FROM marked WHERE written
  GROUP BY customer_id)
SELECT m.customer_id, first_name, last_name, company, address, city, state, country,
       postal_code, phone, fax, email, support_rep_id, first_loaded, c.last_changed
FROM marked m JOIN changed c ON m.customer_id = c.customer_id
WHERE newest = 1"""

SNAPSHOT_CHANGE_COUNTS_SQL = "WITH " + STAR_SQL_CTES + _LOAD_PAIRS_SQL + """,
c_staged AS (
  SELECT a.load_date, a.customer_id, a.row_hash FROM cust_acc a
  JOIN cust_prev p ON a.load_date = p.load_date WHERE p.prev_load IS NOT NULL),
c_before AS (
  SELECT p.load_date, d.customer_id, d.row_hash FROM cust_prev p JOIN customer_dim d
    ON d.eff_start_date <= p.prev_load AND (d.eff_end_date IS NULL OR p.prev_load < d.eff_end_date)
  WHERE p.prev_load IS NOT NULL),
c_class AS (
  SELECT coalesce(s.load_date, b.load_date) AS load_date,
         CASE WHEN b.customer_id IS NULL THEN 'new' WHEN s.customer_id IS NULL THEN 'absent'
              WHEN s.row_hash <> b.row_hash THEN 'changed' ELSE 'unchanged' END AS t
  FROM c_staged s FULL OUTER JOIN c_before b
    ON s.load_date = b.load_date AND s.customer_id = b.customer_id
  UNION ALL
  SELECT load_date, 'new' FROM cust_acc
  WHERE load_date = (SELECT min(load_date) FROM cust_loads)),
a_staged AS (
  SELECT a.load_date, a.artist_id, a.artist_name FROM art_acc a
  JOIN art_prev p ON a.load_date = p.load_date WHERE p.prev_load IS NOT NULL),
a_before AS (
  SELECT p.load_date, d.artist_id, d.artist_name FROM art_prev p JOIN artist_dim d
    ON d.eff_start_date <= p.prev_load AND (d.eff_end_date IS NULL OR p.prev_load < d.eff_end_date)
  WHERE p.prev_load IS NOT NULL),
a_class AS (
  SELECT coalesce(s.load_date, b.load_date) AS load_date,
         CASE WHEN b.artist_id IS NULL THEN 'new' WHEN s.artist_id IS NULL THEN 'absent'
              WHEN s.artist_name IS DISTINCT FROM b.artist_name THEN 'changed'
              ELSE 'unchanged' END AS t
  FROM a_staged s FULL OUTER JOIN a_before b
    ON s.load_date = b.load_date AND s.artist_id = b.artist_id
  UNION ALL
  SELECT load_date, 'new' FROM art_acc
  WHERE load_date = (SELECT min(load_date) FROM art_loads)),
c_conf AS (SELECT load_date, customer_id FROM cust_rows GROUP BY load_date, customer_id
           HAVING count(*) > 1),
c_rej AS (
  SELECT s.load_date, count(*) AS n FROM customer_snapshot s
  LEFT JOIN c_conf c ON s.load_date = c.load_date AND s.customer_id = c.customer_id
  WHERE s.customer_id IS NULL OR c.customer_id IS NOT NULL
  GROUP BY s.load_date),
a_conf AS (SELECT load_date, artist_id FROM art_rows GROUP BY load_date, artist_id
           HAVING count(*) > 1),
a_rej AS (
  SELECT s.load_date, count(*) AS n FROM artist_snapshot s
  LEFT JOIN a_conf c ON s.load_date = c.load_date AND s.artist_id = c.artist_id
  WHERE s.artist_id IS NULL OR c.artist_id IS NOT NULL
  GROUP BY s.load_date)
SELECT 'customer' AS dimension, l.load_date,
       (SELECT count(*) FROM c_class c WHERE c.load_date = l.load_date AND t = 'new') AS new_keys,
       (SELECT count(*) FROM c_class c WHERE c.load_date = l.load_date AND t = 'changed')
         AS changed_keys,
       (SELECT count(*) FROM c_class c WHERE c.load_date = l.load_date AND t = 'unchanged')
         AS unchanged_keys,
       (SELECT count(*) FROM c_class c WHERE c.load_date = l.load_date AND t = 'absent')
         AS absent_keys,
       coalesce((SELECT n FROM c_rej r WHERE r.load_date = l.load_date), 0) AS rejected_rows
FROM cust_loads l
UNION ALL
SELECT 'artist', l.load_date,
       (SELECT count(*) FROM a_class c WHERE c.load_date = l.load_date AND t = 'new'),
       (SELECT count(*) FROM a_class c WHERE c.load_date = l.load_date AND t = 'changed'),
       (SELECT count(*) FROM a_class c WHERE c.load_date = l.load_date AND t = 'unchanged'),
       (SELECT count(*) FROM a_class c WHERE c.load_date = l.load_date AND t = 'absent'),
       coalesce((SELECT n FROM a_rej r WHERE r.load_date = l.load_date), 0)
FROM art_loads l"""
