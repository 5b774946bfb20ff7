"""Stored summaries of the line-grain fact: the dashboards' cube and composer royalties."""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimkit.operators.scd2 import current_versions
from dimkit.plans.store import CUSTOMER_SPEC, STAR_SQL_CTES, Star
from dimkit.session import new_run_dir

PERIOD_LEVELS = ([], ["year_num"], ["year_num", "quarter_num"])


def summary_cube(sales: DataFrame) -> DataFrame:
    """Sales by period, country and genre with all subtotals: twelve groupings in one pass.

    ``sales`` holds one row per year_num, quarter_num, country, genre_id and
    customer_id with lines and revenue. ``all_countries`` and ``all_genres``
    tell a subtotal from the group of rows whose country or genre is NULL.
    """
    sets = [[F.col(c) for c in [*period, *country, *genre]]
            for period in PERIOD_LEVELS for country in ([], ["country"]) for genre in ([], ["genre_id"])]
    keys = ("year_num", "quarter_num", "country", "genre_id")
    level = F.when(F.grouping("year_num") == 1, "all").when(F.grouping("quarter_num") == 1, "year") \
             .otherwise("quarter")

    def covers_all(column: str) -> F.Column:
        return F.when(F.grouping(column) == 1, "Y").otherwise("N")

    return sales.groupingSets(sets, *keys).agg(
        level.alias("period_level"), covers_all("country").alias("all_countries"),
        covers_all("genre_id").alias("all_genres"), F.sum("lines").alias("lines"),
        F.countDistinct("customer_id").alias("customers"),
        F.sum("revenue").cast("decimal(31,2)").alias("revenue")) \
        .select("period_level", "year_num", "quarter_num", "all_countries", "country", "all_genres",
                "genre_id", "lines", "customers", "revenue")


def sales_summary_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the dashboards' summary table.

    Lines are summed per customer, quarter and genre before anything is joined or
    grouped again, so a customer with very many lines is a few rows from then on.
    """
    star = Star(spark, source_dir, keyed=False)
    by_customer = star.fact_lines.groupBy(
        "customer_id", F.year("invoice_date").alias("year_num"),
        F.quarter("invoice_date").alias("quarter_num"), "genre_id") \
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("line_amount").alias("revenue"))
    # The fact binds the current version, of which there is one per customer.
    countries = current_versions(star.customer_dim, CUSTOMER_SPEC).select("customer_id", "country")
    path = f"{new_run_dir(spark, 'sales_summary')}/cube"
    summary_cube(by_customer.join(countries, "customer_id")).write.parquet(path)
    return spark.read.parquet(path)


def composers_of(track: DataFrame) -> DataFrame:
    """(track_id, composer, composers): one row per composer of a track, with their number.

    Names are separated by commas, without surrounding spaces; empty and
    repeated ones are dropped. A track without any name has composer NULL.
    """
    names = F.array_distinct(F.filter(F.transform(F.split("composer", ","), lambda n: F.trim(n)), lambda n: n != ""))
    listed = track.select("track_id", F.coalesce(names, F.array().cast("array<string>")).alias("names"))
    return listed.select("track_id", F.greatest(F.size("names"), F.lit(1)).alias("composers"),
                         F.explode_outer("names").alias("composer"))


@F.udf(T.DecimalType(31, 6))
def _exact_total(parts):
    """The sum of amount / composers, rounded once to 6 decimals, halves away from zero."""
    total = sum((Fraction(part["amount"]) / part["composers"] for part in parts), Fraction())
    millionths = int(abs(total) * 10 ** 6 + Fraction(1, 2))
    return Decimal(millionths if total >= 0 else -millionths).scaleb(-6)


def royalties(track_sales: DataFrame, composers: DataFrame) -> DataFrame:
    """Share sales per track and quarter equally among the track's composers.

    ``track_sales`` holds one row per track_id and quarter with lines and amount.
    Amounts shared by equally many composers are added up before they are
    divided, so a row's exact sum has one term per number of composers.
    """
    by_number = track_sales.join(composers, "track_id").groupBy("composer", "quarter", "composers").agg(
        F.count(F.lit(1)).alias("tracks"), F.sum("lines").alias("lines"), F.sum("amount").alias("amount"))
    return by_number.groupBy("composer", "quarter").agg(
        F.sum("tracks").alias("tracks"), F.sum("lines").alias("lines"),
        _exact_total(F.collect_list(F.struct("composers", "amount"))).alias("royalty_base"))


def composer_royalties(spark: SparkSession, source_dir: str) -> DataFrame:
    """Royalty statement per composer and calendar quarter of the sale."""
    star = Star(spark, source_dir, keyed=False)
    quarter = F.trunc(F.to_date("invoice_date"), "quarter")
    track_sales = star.fact_lines.filter(F.col("line_amount").isNotNull()) \
        .groupBy("track_id", quarter.alias("quarter")) \
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("line_amount").alias("amount"))
    return royalties(track_sales, composers_of(star.tracks))


# --- the same questions as DuckDB SQL ----------------------------------------------------
SALES_SUMMARY_CUBE_SQL = "WITH " + STAR_SQL_CTES + """,
sold AS (
  SELECT year(f.invoice_date) AS y, quarter(f.invoice_date) AS q, c.country, f.genre_id, f.customer_id,
         f.line_amount
  FROM fact_lines f JOIN customer_dim c USING (customer_key))
SELECT CASE WHEN grouping(y) = 1 THEN 'all' WHEN grouping(q) = 1 THEN 'year' ELSE 'quarter' END AS period_level,
       y AS year_num, q AS quarter_num, CASE WHEN grouping(country) = 1 THEN 'Y' ELSE 'N' END AS all_countries,
       country, CASE WHEN grouping(genre_id) = 1 THEN 'Y' ELSE 'N' END AS all_genres, genre_id,
       count(*) AS lines, count(DISTINCT customer_id) AS customers, sum(line_amount) AS revenue
FROM sold
GROUP BY GROUPING SETS ((), (country), (genre_id), (country, genre_id),
  (y), (y, country), (y, genre_id), (y, country, genre_id),
  (y, q), (y, q, country), (y, q, genre_id), (y, q, country, genre_id))"""

COMPOSER_ROYALTIES_SQL = "WITH " + STAR_SQL_CTES + """,
named AS (SELECT track_id, list_distinct(list_filter(list_transform(string_split(composer, ','),
                 lambda n: trim(n, ' ')), lambda n: n <> '')) AS names FROM trk),
shares AS (
  SELECT track_id, unnest(CASE WHEN coalesce(len(names), 0) = 0 THEN [NULL] ELSE names END) AS composer,
         greatest(coalesce(len(names), 0), 1) AS n FROM named)
SELECT s.composer, CAST(date_trunc('quarter', f.invoice_date) AS DATE) AS quarter,
       count(DISTINCT f.track_id) AS tracks, count(*) AS lines,
       round(sum(CAST(f.line_amount AS DECIMAL(38,12)) / s.n), 6) AS royalty_base
FROM fact_lines f JOIN shares s USING (track_id) WHERE f.line_amount IS NOT NULL
GROUP BY ALL"""
