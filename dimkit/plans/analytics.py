"""Approximate and market-basket analytics over the landed sales.

The approximate queries use Spark's mergeable sketches (HyperLogLog++ for
distinct counts, the Greenwald-Khanna summary behind ``percentile_approx``),
whose partial results combine map-side, so each group costs a fixed-size
summary per task however many rows it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimkit.functions.calendar import day_of
from dimkit.plans.store import Landed, headers, lines

# Relative standard deviation asked of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Accuracy of percentile_approx: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10000
PERCENTILES = (0.5, 0.9, 0.99)


def approx_monthly_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct buying customers per month and billing country."""
    inv = Landed(spark, source_dir).invoice.filter(
        F.col("customer_id").isNotNull() & F.col("invoice_date").isNotNull())
    return (inv.groupBy(F.trunc(day_of("invoice_date"), "month").alias("month"),
                        "billing_country")
               .agg(F.approx_count_distinct("customer_id", DISTINCT_RSD).alias("approx_buyers")))


def approx_total_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of invoice totals per year."""
    h = headers(Landed(spark, source_dir).invoice).filter(
        F.col("total").isNotNull() & F.col("invoice_date").isNotNull())
    probs = F.array(*[F.lit(p) for p in PERCENTILES])
    per_year = h.groupBy(F.year("invoice_date").alias("year")).agg(
        F.percentile_approx("total", probs, PERCENTILE_ACCURACY).alias("_values"))
    return per_year.select(
        "year", F.posexplode(F.col("_values")).alias("_i", "value")
    ).select("year", F.element_at(probs, F.col("_i") + 1).alias("p"),
             F.col("value").cast("decimal(10,2)"))


def heavy_hitter_tracks(spark: SparkSession, source_dir: str,
                        share: float = 0.01) -> DataFrame:
    """Tracks on at least ``share`` of all lines, with their line counts.

    One aggregation pass over the lines: per-track counts are combined
    map-side, so the shuffle carries one partial count per track and task;
    the threshold is then applied to that per-track table. The counts are
    exact, which is within any stated error.
    """
    ln = lines(Landed(spark, source_dir).invoice_line).filter(F.col("track_id").isNotNull())
    per_track = ln.groupBy("track_id").agg(F.count(F.lit(1)).alias("approx_lines"))
    total = per_track.agg(F.sum("approx_lines").alias("_n"))
    return (per_track.join(F.broadcast(total), F.col("approx_lines") >= F.lit(share) * F.col("_n"))
                     .select("track_id", "approx_lines"))


def baskets(invoice_line: DataFrame) -> DataFrame:
    """Distinct (invoice, track) pairs of the latest lines with a track."""
    return (lines(invoice_line).filter(F.col("track_id").isNotNull())
            .select("invoice_id", "track_id").distinct())


def copurchase_pairs(basket: DataFrame, min_support: int) -> DataFrame:
    """Pairs of different tracks bought together on at least ``min_support`` invoices.

    A pair's support never exceeds either track's own support, so tracks
    below ``min_support`` are removed before pairing (the apriori rule); the
    pairing itself is an equi-join on the invoice, whose baskets are small.
    """
    support = basket.groupBy("track_id").agg(F.count(F.lit(1)).alias("_support"))
    frequent = support.filter(F.col("_support") >= min_support)
    kept = basket.join(frequent.select("track_id"), "track_id", "left_semi")
    a = kept.select("invoice_id", F.col("track_id").alias("track_a"))
    b = kept.select(F.col("invoice_id").alias("_inv"), F.col("track_id").alias("track_b"))
    pairs = (a.join(b, (F.col("invoice_id") == F.col("_inv"))
                    & (F.col("track_a") < F.col("track_b")))
              .groupBy("track_a", "track_b").agg(F.count(F.lit(1)).alias("support"))
              .filter(F.col("support") >= min_support))
    sa = frequent.select(F.col("track_id").alias("_ta"), F.col("_support").alias("_sa"))
    sb = frequent.select(F.col("track_id").alias("_tb"), F.col("_support").alias("_sb"))
    return (pairs.join(sa, F.col("track_a") == F.col("_ta"))
                 .join(sb, F.col("track_b") == F.col("_tb"))
                 .select("track_a", "track_b", "support",
                         (F.col("support") / F.col("_sa")).cast("double").alias("conf_a_to_b"),
                         (F.col("support") / F.col("_sb")).cast("double").alias("conf_b_to_a")))


COPURCHASE_MIN_SUPPORT = 20


def track_copurchase_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Market-basket pairs with support and confidence in both directions."""
    return copurchase_pairs(baskets(Landed(spark, source_dir).invoice_line),
                            COPURCHASE_MIN_SUPPORT)


def customer_duplicate_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of customer ids in the latest load sharing a normalised email.

    Rows are first reduced to distinct (email, id) and (email, id, name)
    tuples; pairs come from an equi-join on the email, and the same-name flag
    from a second equi-join on (email, name).
    """
    snap = Landed(spark, source_dir).customer_snapshot
    last = snap.agg(F.max("load_date").alias("_last"))
    rows = (snap.join(F.broadcast(last), F.col("load_date") == F.col("_last"))
                .filter(F.col("customer_id").isNotNull() & F.col("email").isNotNull())
                .select("customer_id",
                        F.lower(F.regexp_replace("email", r"^\s+|\s+$", "")).alias("email"),
                        F.lower(F.regexp_replace("first_name", r"^\s+|\s+$", "")).alias("_first"),
                        F.lower(F.regexp_replace("last_name", r"^\s+|\s+$", ""))
                        .alias("_last_name")))
    ids = rows.select("email", "customer_id").distinct()
    pairs = (ids.select("email", F.col("customer_id").alias("id_a"))
                .join(ids.select(F.col("email").alias("_e"), F.col("customer_id").alias("id_b")),
                      (F.col("email") == F.col("_e")) & (F.col("id_a") < F.col("id_b")))
                .select("id_a", "id_b", "email"))
    names = rows.select("email", "customer_id", "_first", "_last_name").distinct()
    same = (names.select("email", F.col("customer_id").alias("_a"), "_first", "_last_name")
                 .join(names.select(F.col("email").alias("_e"), F.col("customer_id").alias("_b"),
                                    F.col("_first").alias("_f2"),
                                    F.col("_last_name").alias("_l2")),
                       (F.col("email") == F.col("_e")) & (F.col("_a") < F.col("_b"))
                       & (F.col("_first") == F.col("_f2"))
                       & (F.col("_last_name") == F.col("_l2")))
                 .select(F.col("_a").alias("id_a"), F.col("_b").alias("id_b"),
                         F.lit(True).alias("_same")).distinct())
    return (pairs.join(same, ["id_a", "id_b"], "left")
                 .select("id_a", "id_b", "email",
                         F.when(F.col("_same"), F.lit("Y")).otherwise(F.lit("N"))
                         .alias("same_name")))


# --- the same questions as DuckDB SQL ----------------------------------------------------
TRACK_COPURCHASE_PAIRS_SQL = """
WITH lin AS (SELECT * FROM invoice_line
             QUALIFY row_number() OVER (PARTITION BY invoice_line_id
                                        ORDER BY extract_date DESC) = 1),
b AS (SELECT DISTINCT invoice_id, track_id FROM lin WHERE track_id IS NOT NULL),
s AS (SELECT track_id, count(*) AS n FROM b GROUP BY track_id)
SELECT x.track_id AS track_a, y.track_id AS track_b, count(*) AS support,
       CAST(count(*) AS DOUBLE) / sa.n AS conf_a_to_b,
       CAST(count(*) AS DOUBLE) / sb.n AS conf_b_to_a
FROM b x JOIN b y ON x.invoice_id = y.invoice_id AND x.track_id < y.track_id
JOIN s sa ON sa.track_id = x.track_id JOIN s sb ON sb.track_id = y.track_id
GROUP BY x.track_id, y.track_id, sa.n, sb.n
HAVING count(*) >= 20"""

CUSTOMER_DUPLICATE_CANDIDATES_SQL = r"""
WITH r AS (
  SELECT customer_id,
         lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email,
         lower(regexp_replace(first_name, '^\s+|\s+$', '', 'g')) AS f,
         lower(regexp_replace(last_name, '^\s+|\s+$', '', 'g')) AS l
  FROM customer_snapshot
  WHERE load_date = (SELECT max(load_date) FROM customer_snapshot)
    AND customer_id IS NOT NULL AND email IS NOT NULL)
SELECT a.customer_id AS id_a, b.customer_id AS id_b, a.email,
       CASE WHEN bool_or(coalesce(a.f = b.f AND a.l = b.l, false)) THEN 'Y' ELSE 'N' END
         AS same_name
FROM r a JOIN r b ON a.email = b.email AND a.customer_id < b.customer_id
GROUP BY a.customer_id, b.customer_id, a.email"""

# Exact answers that the approximate queries are checked against.
EXACT_MONTHLY_BUYERS_SQL = """
SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month, billing_country,
       count(DISTINCT customer_id) AS buyers
FROM invoice WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL
GROUP BY 1, 2"""

EXACT_TRACK_LINES_SQL = """
WITH lin AS (SELECT * FROM invoice_line
             QUALIFY row_number() OVER (PARTITION BY invoice_line_id
                                        ORDER BY extract_date DESC) = 1)
SELECT track_id, count(*) AS lines, sum(count(*)) OVER () AS total
FROM lin WHERE track_id IS NOT NULL GROUP BY track_id"""

EXACT_YEAR_TOTALS_SQL = """
WITH hdr AS (SELECT * FROM invoice
             QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY extract_date DESC) = 1)
SELECT CAST(year(invoice_date) AS INTEGER) AS year, total FROM hdr
WHERE total IS NOT NULL AND invoice_date IS NOT NULL"""
