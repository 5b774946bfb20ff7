"""Data checks over landed extracts and the loaded star.

Every check is an aggregate over whole tables: counts per table, column or
relationship, never a sample. Keys and constraints the source declares but
cannot enforce (primary keys, foreign keys, text lengths) are checked here
as data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimkit.functions.calendar import day_of
from dimkit.operators.dedup import latest_per_key
from dimkit.plans.store import ARTIST_SPEC, CUSTOMER_SPEC, STAR_SQL_CTES, Landed
from dimkit.plans.warehouse import INCREMENTAL_SQL_CTES, load_dates_of, run_all_loads
from dimkit.sources.catalog import DECLARED_LENGTHS, LANDED_TABLES, LOAD_DATES


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


# --- star keys ----------------------------------------------------------------------

def key_audit(date_dim: DataFrame, time_dim: DataFrame, customer_dim: DataFrame,
              artist_dim: DataFrame, fact: DataFrame) -> DataFrame:
    """NULL and duplicate keys, orphan fact keys, and natural keys without
    exactly one current version. Returns (check_name, table_name, violations)."""
    parts = []
    for table, df, key in (("date_dim", date_dim, "date_key"), ("time_dim", time_dim, "time_key"),
                           ("customer_dim", customer_dim, "customer_key"),
                           ("artist_dim", artist_dim, "artist_key"),
                           ("sales_fact", fact, "invoice_line_id")):
        name = f"{table}.{key}"
        parts.append(df.filter(F.col(key).isNull()).agg(F.count(F.lit(1)).alias("violations"))
                     .select(F.lit("null_key").alias("check_name"), F.lit(name).alias("table_name"),
                             "violations"))
        dup = (df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
                 .filter(F.col("n") > 1).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("violations")))
        parts.append(dup.select(F.lit("duplicate_key").alias("check_name"),
                                F.lit(name).alias("table_name"), "violations"))
    for col, dim, key in (("customer_key", customer_dim, "customer_key"),
                          ("artist_key", artist_dim, "artist_key"),
                          ("date_key", date_dim, "date_key")):
        orphans = fact.join(dim.select(key).distinct().withColumnRenamed(key, "_k"),
                            F.col(col) == F.col("_k"), "left_anti")
        parts.append(orphans.agg(F.count(F.lit(1)).alias("violations"))
                     .select(F.lit("orphan_key").alias("check_name"),
                             F.lit(f"sales_fact.{col}").alias("table_name"), "violations"))
    for table, dim, spec in (("customer_dim", customer_dim, CUSTOMER_SPEC),
                             ("artist_dim", artist_dim, ARTIST_SPEC)):
        per = dim.groupBy(spec.key).agg(F.count_if(F.col(spec.flag) == "Y").alias("cur"))
        parts.append(per.filter(F.col("cur") != 1).agg(F.count(F.lit(1)).alias("violations"))
                     .select(F.lit("current_not_one").alias("check_name"),
                             F.lit(f"{table}.{spec.key}").alias("table_name"), "violations"))
    return _union(parts).withColumn("violations", F.col("violations").cast("long"))


def star_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key checks of the star as left by the full load."""
    wh = run_all_loads(spark, source_dir)
    last = load_dates_of(wh.landed)[-1]
    return key_audit(spark.read.parquet(wh._path("date_dim")),
                     spark.read.parquet(wh._path("time_dim")),
                     wh.dimension("customer_dim", last), wh.dimension("artist_dim", last),
                     wh.fact())


# --- landed extracts -------------------------------------------------------------------

_PROFILED = ("artist_snapshot", "customer_snapshot", "album", "track", "invoice", "genre")


def staging_quality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per text column: NULLs, empty and blank-padded values, longest value and
    values over the declared length (characters, not bytes)."""
    landed = Landed(spark, source_dir)
    parts = []
    for table in _PROFILED:
        df = getattr(landed, table)
        limits = DECLARED_LENGTHS.get(table, {})
        text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
        aggs = []
        for c in text_cols:
            v = F.col(c)
            stripped = F.regexp_replace(v, r"^\s+|\s+$", "")
            aggs += [F.count_if(v.isNull()).alias(f"{c}__nulls"),
                     F.count_if(v == "").alias(f"{c}__empties"),
                     F.count_if(v.isNotNull() & (v != stripped)).alias(f"{c}__padded"),
                     F.max(F.char_length(v)).alias(f"{c}__max_chars"),
                     (F.count_if(F.char_length(v) > limits[c]) if c in limits
                      else F.lit(0).cast("long")).alias(f"{c}__over_length")]
        wide = df.agg(*aggs)
        stack = ", ".join(
            f"'{c}', `{c}__nulls`, `{c}__empties`, `{c}__padded`, `{c}__max_chars`, "
            f"`{c}__over_length`" for c in text_cols)
        parts.append(wide.selectExpr(
            f"stack({len(text_cols)}, {stack}) as "
            "(column_name, nulls, empties, padded, max_chars, over_length)")
            .select(F.lit(table).alias("table_name"), "column_name",
                    F.col("nulls").cast("long"), F.col("empties").cast("long"),
                    F.col("padded").cast("long"), F.col("max_chars").cast("int"),
                    F.col("over_length").cast("long")))
    return _union(parts)


def duplicate_profile(df: DataFrame, table: str, key: str, load: str | None) -> DataFrame:
    """Rows, distinct rows, distinct and NULL keys, and keys with conflicting
    rows, per load (or over the whole table when ``load`` is None)."""
    group = [F.col(load).alias("load_date")] if load else [F.lit(None).cast("date")
                                                           .alias("load_date")]
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_row = per_row.select(*group, F.col(key).alias("_key"), "_copies")
    per_key = (per_row.groupBy("load_date", "_key")
               .agg(F.count(F.lit(1)).alias("_variants"), F.sum("_copies").alias("_rows")))
    return per_key.groupBy("load_date").agg(
        F.sum("_rows").cast("long").alias("rows"),
        F.sum("_variants").cast("long").alias("distinct_rows"),
        F.count_if(F.col("_key").isNotNull()).alias("distinct_keys"),
        F.coalesce(F.sum(F.when(F.col("_key").isNull(), F.col("_rows"))), F.lit(0))
         .cast("long").alias("null_keys"),
        F.count_if(F.col("_key").isNotNull() & (F.col("_variants") > 1)).alias("conflicting_keys"),
    ).select(F.lit(table).alias("table_name"), "load_date", "rows", "distinct_rows",
             "distinct_keys", "null_keys", "conflicting_keys")


def duplicate_rows_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated and conflicting rows in every landed extract, per table and load."""
    landed = Landed(spark, source_dir)
    parts = []
    for name in ("artist_snapshot", "customer_snapshot", "album", "track", "invoice",
                 "invoice_line", "genre"):
        table = LANDED_TABLES[name]
        df = getattr(landed, name)
        parts.append(duplicate_profile(df, name, table.key, table.load_column))
        if name in ("invoice", "invoice_line"):
            parts.append(duplicate_profile(df, f"{name}_all", table.key, None))
    return _union(parts)


def orphan_reference_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """References between landed tables that point at nothing, per relationship."""
    landed = Landed(spark, source_dir)
    latest_invoice = latest_per_key(landed.invoice.filter(F.col("invoice_id").isNotNull()),
                                    "invoice_id", "extract_date")
    latest_line = latest_per_key(landed.invoice_line.filter(F.col("invoice_line_id").isNotNull()),
                                 "invoice_line_id", "extract_date")
    tracks = landed.track.dropDuplicates(["track_id"])
    albums = landed.album.dropDuplicates(["album_id"])
    rels = [
        ("invoice.customer_id", latest_invoice, "customer_id",
         landed.customer_snapshot.select("customer_id")),
        ("invoice_line.invoice_id", latest_line, "invoice_id", landed.invoice.select("invoice_id")),
        ("invoice_line.track_id", latest_line, "track_id", landed.track.select("track_id")),
        ("track.album_id", tracks, "album_id", landed.album.select("album_id")),
        ("track.genre_id", tracks, "genre_id", landed.genre.select("genre_id")),
        ("album.artist_id", albums, "artist_id", landed.artist_snapshot.select("artist_id")),
    ]
    parts = []
    for name, child, ref, parent in rels:
        parent_keys = parent.filter(F.col(parent.columns[0]).isNotNull()).distinct() \
                            .withColumnRenamed(parent.columns[0], "_p").withColumn("_hit", F.lit(1))
        j = child.select(F.col(ref).alias("_ref")).join(parent_keys, F.col("_ref") == F.col("_p"),
                                                         "left")
        parts.append(j.agg(
            F.count(F.lit(1)).alias("children"),
            F.count_if(F.col("_ref").isNull()).alias("null_refs"),
            F.count_if(F.col("_ref").isNotNull() & F.col("_hit").isNull()).alias("orphans"))
            .select(F.lit(name).alias("relationship"), "children", "null_refs", "orphans"))
    return _union(parts)


def expected_load(day: F.Column, load_dates: tuple[str, ...] = LOAD_DATES) -> F.Column:
    """The first load date strictly after ``day`` (NULL when none is)."""
    expr = F.lit(None).cast("date")
    for d in sorted(load_dates, reverse=True):
        expr = F.when(day < F.lit(d).cast("date"), F.lit(d).cast("date")).otherwise(expr)
    return expr


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Header and line rows landed by a later load than the first after the sale."""
    landed = Landed(spark, source_dir)
    inv = landed.invoice.withColumn("_exp", expected_load(day_of("invoice_date")))
    late = F.coalesce(F.col("extract_date") > F.col("_exp"), F.lit(False))
    headers = inv.groupBy("extract_date").agg(F.count(F.lit(1)).alias("rows"),
                                              F.count_if(late).alias("late_rows")) \
                 .select(F.lit("invoice").alias("table_name"), "extract_date", "rows", "late_rows")
    latest = latest_per_key(landed.invoice.filter(F.col("invoice_id").isNotNull()),
                            "invoice_id", "extract_date") \
        .select(F.col("invoice_id").alias("_hid"),
                expected_load(day_of("invoice_date")).alias("_exp"))
    lines = landed.invoice_line.join(latest, F.col("invoice_id") == F.col("_hid"), "left")
    line_counts = lines.groupBy("extract_date").agg(F.count(F.lit(1)).alias("rows"),
                                                    F.count_if(late).alias("late_rows")) \
        .select(F.lit("invoice_line").alias("table_name"), "extract_date", "rows", "late_rows")
    return headers.unionByName(line_counts)



# --- the same questions as DuckDB SQL ----------------------------------------------------
# Generated from the declared schemas: one SELECT per table (and column), stacked.
def _text_columns(name: str) -> list[str]:
    return [f.name for f in LANDED_TABLES[name].schema.fields
            if isinstance(f.dataType, T.StringType)]


STAGING_QUALITY_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name,
       count(*) FILTER (WHERE {c} IS NULL) AS nulls,
       count(*) FILTER (WHERE {c} = '') AS empties,
       count(*) FILTER (WHERE {c} <> regexp_replace({c}, '^\\s+|\\s+$', '', 'g')) AS padded,
       CAST(max(length({c})) AS INTEGER) AS max_chars,
       {f"count(*) FILTER (WHERE length({c}) > {DECLARED_LENGTHS[t][c]})"
        if c in DECLARED_LENGTHS.get(t, {}) else "0"} AS over_length
FROM {t}"""
    for t in _PROFILED for c in _text_columns(t))


def _duplicate_sql(name: str, suffix: str = "", whole: bool = False) -> str:
    table = LANDED_TABLES[name]
    load = "CAST(NULL AS DATE)" if whole or not table.load_column else table.load_column
    cols = ", ".join(table.columns)
    return f"""SELECT '{name}{suffix}' AS table_name, ld AS load_date, sum(copies) AS rows,
       count(*) AS distinct_rows, count(DISTINCT k) AS distinct_keys,
       coalesce(sum(copies) FILTER (WHERE k IS NULL), 0) AS null_keys,
       (SELECT count(*) FROM (
          SELECT ld2, k2 FROM (SELECT {load} AS ld2, {table.key} AS k2, {cols}
                               FROM {name} GROUP BY ALL) v
          WHERE k2 IS NOT NULL GROUP BY ld2, k2 HAVING count(*) > 1) c
        WHERE c.ld2 IS NOT DISTINCT FROM g.ld) AS conflicting_keys
FROM (SELECT {load} AS ld, {table.key} AS k, count(*) AS copies FROM {name}
      GROUP BY {load}, {cols}) g
GROUP BY ld"""


DUPLICATE_ROWS_REPORT_SQL = "\nUNION ALL\n".join(
    [_duplicate_sql(n) for n in ("artist_snapshot", "customer_snapshot", "album", "track",
                                 "invoice", "invoice_line", "genre")]
    + [_duplicate_sql("invoice", "_all", True), _duplicate_sql("invoice_line", "_all", True)])

ORPHAN_REFERENCE_REPORT_SQL = """
WITH inv AS (SELECT * FROM invoice WHERE invoice_id IS NOT NULL
             QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY extract_date DESC) = 1),
lin AS (SELECT * FROM invoice_line WHERE invoice_line_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY invoice_line_id ORDER BY extract_date DESC) = 1),
trk AS (SELECT * FROM track QUALIFY row_number() OVER (PARTITION BY track_id) = 1),
alb AS (SELECT * FROM album QUALIFY row_number() OVER (PARTITION BY album_id) = 1)
SELECT 'invoice.customer_id' AS relationship, count(*) AS children,
       count(*) FILTER (WHERE customer_id IS NULL) AS null_refs,
       count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN
                        (SELECT customer_id FROM customer_snapshot
                         WHERE customer_id IS NOT NULL)) AS orphans
FROM inv
UNION ALL
SELECT 'invoice_line.invoice_id', count(*), count(*) FILTER (WHERE invoice_id IS NULL),
       count(*) FILTER (WHERE invoice_id IS NOT NULL AND invoice_id NOT IN
                        (SELECT invoice_id FROM invoice WHERE invoice_id IS NOT NULL))
FROM lin
UNION ALL
SELECT 'invoice_line.track_id', count(*), count(*) FILTER (WHERE track_id IS NULL),
       count(*) FILTER (WHERE track_id IS NOT NULL AND track_id NOT IN
                        (SELECT track_id FROM track WHERE track_id IS NOT NULL))
FROM lin
UNION ALL
SELECT 'track.album_id', count(*), count(*) FILTER (WHERE album_id IS NULL),
       count(*) FILTER (WHERE album_id IS NOT NULL AND album_id NOT IN
                        (SELECT album_id FROM album WHERE album_id IS NOT NULL))
FROM trk
UNION ALL
SELECT 'track.genre_id', count(*), count(*) FILTER (WHERE genre_id IS NULL),
       count(*) FILTER (WHERE genre_id IS NOT NULL AND genre_id NOT IN
                        (SELECT genre_id FROM genre WHERE genre_id IS NOT NULL))
FROM trk
UNION ALL
SELECT 'album.artist_id', count(*), count(*) FILTER (WHERE artist_id IS NULL),
       count(*) FILTER (WHERE artist_id IS NOT NULL AND artist_id NOT IN
                        (SELECT artist_id FROM artist_snapshot WHERE artist_id IS NOT NULL))
FROM alb"""

_EXPECTED_LOAD_SQL = ("CASE " + " ".join(
    f"WHEN CAST({{d}} AS DATE) < DATE '{d}' THEN DATE '{d}'" for d in LOAD_DATES) + " END")

LATE_ARRIVAL_REPORT_SQL = f"""
WITH hdr AS (SELECT * FROM invoice WHERE invoice_id IS NOT NULL
             QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY extract_date DESC) = 1)
SELECT 'invoice' AS table_name, extract_date, count(*) AS rows,
       count(*) FILTER (WHERE extract_date > {_EXPECTED_LOAD_SQL.format(d='invoice_date')})
         AS late_rows
FROM invoice GROUP BY extract_date
UNION ALL
SELECT 'invoice_line', l.extract_date, count(*),
       count(*) FILTER (WHERE l.extract_date > {_EXPECTED_LOAD_SQL.format(d='h.invoice_date')})
FROM invoice_line l LEFT JOIN hdr h ON l.invoice_id = h.invoice_id
GROUP BY l.extract_date"""

STAR_KEY_AUDIT_SQL = "WITH " + STAR_SQL_CTES + INCREMENTAL_SQL_CTES + """,
clock AS (SELECT CAST(i AS INTEGER) AS time_key FROM range(1440) r(i)),
keyed AS (
  SELECT 'date_dim.date_key' AS t, CAST(date_key AS BIGINT) AS k FROM date_dim
  UNION ALL SELECT 'time_dim.time_key', time_key FROM clock
  UNION ALL SELECT 'customer_dim.customer_key', customer_key FROM customer_dim
  UNION ALL SELECT 'artist_dim.artist_key', artist_key FROM artist_dim
  UNION ALL SELECT 'sales_fact.invoice_line_id', invoice_line_id FROM inc_fact),
counted AS (SELECT t, k, count(*) AS n FROM keyed GROUP BY t, k),
tables AS (SELECT DISTINCT t FROM keyed)
SELECT 'null_key' AS check_name, t AS table_name,
       (SELECT count(*) FROM keyed x WHERE x.t = tables.t AND x.k IS NULL) AS violations
FROM tables
UNION ALL
SELECT 'duplicate_key', t,
       (SELECT coalesce(sum(n), 0) FROM counted c WHERE c.t = tables.t AND c.k IS NOT NULL
          AND c.n > 1)
FROM tables
UNION ALL
SELECT 'orphan_key', 'sales_fact.customer_key', count(*) FROM inc_fact f
WHERE f.customer_key NOT IN (SELECT customer_key FROM customer_dim)
UNION ALL
SELECT 'orphan_key', 'sales_fact.artist_key', count(*) FROM inc_fact f
WHERE f.artist_key NOT IN (SELECT artist_key FROM artist_dim)
UNION ALL
SELECT 'orphan_key', 'sales_fact.date_key', count(*) FROM inc_fact f
WHERE f.date_key NOT IN (SELECT date_key FROM date_dim)
UNION ALL
SELECT 'current_not_one', 'customer_dim.customer_id', count(*) FROM (
  SELECT customer_id FROM customer_dim GROUP BY customer_id
  HAVING count(*) FILTER (WHERE is_active = 'Y') <> 1) x
UNION ALL
SELECT 'current_not_one', 'artist_dim.artist_id', count(*) FROM (
  SELECT artist_id FROM artist_dim GROUP BY artist_id
  HAVING count(*) FILTER (WHERE is_current = 'Y') <> 1) x"""
