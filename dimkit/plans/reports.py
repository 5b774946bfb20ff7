"""Sales reports over the star.

Each report is a function of (session, source folder) returning a lazy
DataFrame. The star's plans come from ``store.Star``; the calendar and clock
are fixed-size tables and are broadcast, every other join is left to
adaptive execution (broadcast when a side proves small at runtime, a
skew-split sort-merge join otherwise).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimkit.functions.calendar import day_of, hour_minute_key
from dimkit.operators.ranking import global_positions, top_k_per_group
from dimkit.operators.scd2 import point_in_time
from dimkit.plans.store import (
    ARTIST_SPEC, CUSTOMER_SPEC, FIRST_DESIGN_FACT_SQL_CTE, STAR_SQL_CTES, Star, current_versions,
    first_design_fact, resolved_headers, track_bridge,
)


def _amount() -> F.Column:
    return F.col("unit_price") * F.col("quantity")


# --- star queries ----------------------------------------------------------------

def star_latest_sales(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The k latest sales of the first-design fact, joined to date, artist and
    customer dimensions on surrogate keys (any version), ties broken by line id."""
    star = Star(spark, source_dir)
    # Every fact key comes from its dimension, so the k latest rows can be
    # taken first and only those joined to names.
    latest = first_design_fact(star).orderBy(F.col("date_dim_key").desc(),
                                             F.col("invoice_line_id").desc()).limit(k)
    d = star.date_dim.select(F.col("date_key").alias("date_dim_key"), "full_date", "year_num",
                             "quarter_name")
    a = star.artist_dim.select("artist_key", "artist_name")
    c = star.customer_dim.select(
        "customer_key", F.concat(F.col("first_name"), F.lit(" "), F.col("last_name"))
        .alias("customer_name"), "country")
    return (latest.join(d, "date_dim_key").join(a, "artist_key").join(c, "customer_key")
                  .orderBy(F.col("full_date").desc(), F.col("invoice_line_id").desc())
                  .select("invoice_line_id", "full_date", "year_num", "quarter_name",
                          "artist_name", "customer_name", "country", "total_sale_amt"))


def calendar_rollup(fact_dates: DataFrame, attributes: list[str]) -> DataFrame:
    """Lines, invoices and line-amount revenue per calendar attribute(s)."""
    return fact_dates.groupBy(*attributes).agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("invoice_id").alias("invoices"),
        F.sum("line_amount").alias("revenue"))


def calendar_rollup_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales by day of the week (Sunday 0 .. Saturday 6)."""
    return calendar_rollup(Star(spark, source_dir, keyed=False).fact_with_dates(),
                           ["weekday_num", "weekday_abbr"])


def weekend_vs_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekend against weekday sales per year."""
    f = Star(spark, source_dir, keyed=False).fact_with_dates()
    return f.groupBy("year_num", "is_weekend").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("line_amount").alias("revenue"),
        (F.sum("line_amount") / F.count("line_amount")).cast("double").alias("avg_line_amount"))


def daily_revenue_moving_average(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily revenue, zero on days without sales, with a trailing 7-day mean.

    The day series comes from the calendar, so the windows run over at most
    one row per calendar day, whatever the data size.
    """
    star = Star(spark, source_dir, keyed=False)
    daily = star.fact_with_dates().groupBy(F.col("full_date").alias("day")) \
                .agg(F.sum("line_amount").alias("revenue"), F.first("full_date").alias("_sold"))
    calendar = star.date_dim.select(F.col("full_date").alias("day"))
    every = Window.partitionBy(F.lit(0))
    series = (calendar.join(daily, "day", "left")
              .withColumns({"_lo": F.min("_sold").over(every), "_hi": F.max("_sold").over(every)})
              .filter(F.col("day").between(F.col("_lo"), F.col("_hi")))
              .withColumn("revenue", F.coalesce(F.col("revenue"),
                                                F.lit(0).cast("decimal(31,2)"))))
    trailing = Window.orderBy("day").rowsBetween(-6, 0)
    return series.select("day", "revenue",
                         F.avg(F.col("revenue").cast("double")).over(trailing).alias("avg_7d"))


def running_revenue_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue with a running total restarting each calendar year."""
    f = Star(spark, source_dir, keyed=False).fact_with_dates()
    monthly = f.groupBy(F.col("first_day_of_month").alias("month"), "year_num") \
               .agg(F.sum("line_amount").alias("revenue"))
    ytd = Window.partitionBy("year_num").orderBy("month") \
                .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select("month", "year_num", "revenue",
                          F.sum("revenue").over(ytd).alias("ytd_revenue"))


def _with_genre_names(per: DataFrame, star: Star) -> DataFrame:
    """Sums per genre with its name. Summing lines by name as well would sort them all."""
    return per.join(star.landed.genre.select("genre_id", F.col("name").alias("genre_name")), "genre_id", "left")


def sales_by_genre_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue and units per genre, reached through the track."""
    star = Star(spark, source_dir, keyed=False)
    per = star.fact_with_dates().groupBy(F.col("first_day_of_month").alias("month"), "genre_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("long").alias("units"),
        F.sum("line_amount").alias("revenue"))
    return _with_genre_names(per, star).select("month", "genre_id", "genre_name", "lines", "units", "revenue")


def genre_year_over_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue growth per genre against the previous calendar year."""
    star = Star(spark, source_dir, keyed=False)
    yearly = _with_genre_names(star.fact_with_dates().groupBy("genre_id", "year_num").agg(
        F.sum("line_amount").alias("revenue")), star)
    w = Window.partitionBy("genre_id").orderBy("year_num")
    prior = F.when(F.lag("year_num").over(w) == F.col("year_num") - 1, F.lag("revenue").over(w))
    out = yearly.withColumn("prior_revenue", prior)
    growth = F.when(F.col("prior_revenue").isNull() | (F.col("prior_revenue") == 0), F.lit(None)) \
              .otherwise(((F.col("revenue") - F.col("prior_revenue")).cast("double")
                          / F.col("prior_revenue").cast("double")))
    return out.select("genre_id", "year_num", "genre_name", "revenue", "prior_revenue",
                      growth.cast("double").alias("growth"))


def _artist_year(star: Star) -> DataFrame:
    f = star.fact_lines.withColumn("year_num", (F.col("date_key") / 10000).cast("int"))
    per = f.groupBy("artist_id", "year_num").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("long").alias("units"),
        F.countDistinct("customer_id").alias("buyers"),
        F.sum("line_amount").alias("revenue"))
    names = current_versions(star.artist_dim, ARTIST_SPEC).select("artist_id", "artist_name")
    return per.join(names, "artist_id", "left")


def sales_by_artist_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, units and distinct buyers per artist and year."""
    return _artist_year(Star(spark, source_dir, keyed=False)).select(
        "artist_id", "year_num", "artist_name", "lines", "units", "buyers", "revenue")


def top_artists_per_year(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """The k highest-revenue artists of each year (ties by artist id)."""
    per = _artist_year(Star(spark, source_dir, keyed=False))
    ranked = top_k_per_group(per, ["year_num"],
                             [F.col("revenue").desc_nulls_last(), F.col("artist_id").asc()],
                             k, spread_by="artist_id")
    return ranked.select("year_num", F.col("rank").cast("int"), "artist_id", "artist_name",
                         "revenue")


def top_tracks(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The k best-selling tracks by units (ties by track id).

    Fact lines are summed per track before the track is matched to its album
    and artist, so a hot track is a single row in those joins.
    """
    star = Star(spark, source_dir, keyed=False)
    sold = resolved_headers(star.landed, star.headers, star.customer_dim) \
        .filter(F.col("h_has_customer") & F.col("h_date_ok"))
    known = track_bridge(star.landed.track, star.landed.album, star.artist_dim) \
        .filter(F.col("b_has_album") & F.col("b_has_artist"))
    per = (star.lines.join(sold, F.col("invoice_id") == F.col("h_invoice_id"), "left_semi")
           .groupBy("track_id").agg(F.sum("quantity").cast("long").alias("units"),
                                    F.sum(_amount()).alias("revenue"))
           .join(known, "track_id", "left_semi"))
    top = per.orderBy(F.col("units").desc_nulls_last(), F.col("track_id").asc()).limit(k)
    w = Window.orderBy(F.col("units").desc_nulls_last(), F.col("track_id").asc())
    names = star.tracks.select("track_id", F.col("name").alias("track_name"))
    return (top.withColumn("rank", F.row_number().over(w).cast("int"))
               .join(names, "track_id", "left")
               .select("rank", "track_id", "track_name", "units", "revenue"))


def sales_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales by hour of day through the minute-grain clock."""
    star = Star(spark, source_dir, keyed=False)
    f = star.fact_lines.withColumn("time_key", hour_minute_key("invoice_date"))
    clock = star.time_dim.select("time_key", "hour_num")
    midnight = F.col("invoice_date") == day_of("invoice_date").cast("timestamp_ntz")
    return f.join(F.broadcast(clock), "time_key").groupBy("hour_num").agg(
        F.countDistinct("invoice_id").alias("invoices"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("line_amount").alias("revenue"),
        F.count_if(midnight).alias("midnight_lines"))


# --- point in time ---------------------------------------------------------------

def customer_at_sale(star: Star) -> DataFrame:
    """Each sale line with the customer version in force on the sale day.

    Covers lines whose header has a customer and a date. The version is looked
    up once per customer and day and reaches the lines through their invoice,
    so a customer with a large share of all sales is one row a day in the
    lookup and never a join key of the lines.
    """
    h = _known_headers(star).select("invoice_id", "customer_id",
                                    day_of("invoice_date").alias("sale_date"))
    versions = point_in_time(h.select("customer_id", "sale_date").distinct(), "customer_id",
                             "sale_date", star.customer_dim, CUSTOMER_SPEC,
                             ["customer_key", "city", "country", "employee_id"])
    return star.lines.join(h.join(versions, ["customer_id", "sale_date"]), "invoice_id")


def point_in_time_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sale line with the customer version in force on the day of sale."""
    pit = customer_at_sale(Star(spark, source_dir))
    return pit.select("invoice_line_id", "customer_id", "sale_date",
                      F.col("v_customer_key").alias("customer_key"),
                      F.col("v_eff_start_date").alias("version_start"),
                      F.col("v_city").alias("city"), F.col("v_country").alias("country"))


def artist_lines(star: Star) -> DataFrame:
    """Latest lines with a dated header and an artist reached through track and album."""
    h = star.headers.filter(F.col("invoice_date").isNotNull()) \
                    .select(F.col("invoice_id").alias("_hid"), "invoice_date")
    t = star.tracks.select(F.col("track_id").alias("_tid"), F.col("album_id").alias("_alb"))
    a = star.albums.select(F.col("album_id").alias("_aid"), "artist_id") \
                   .filter(F.col("artist_id").isNotNull())
    return (star.lines.join(h, F.col("invoice_id") == F.col("_hid"))
                .join(t, F.col("track_id") == F.col("_tid"))
                .join(a, F.col("_alb") == F.col("_aid"))
                .drop("_hid", "_tid", "_alb", "_aid")
                .withColumn("sale_date", day_of("invoice_date")))


def point_in_time_artist(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sale line with the artist name in force on the day of sale."""
    star = Star(spark, source_dir, keyed=False)
    pit = point_in_time(artist_lines(star), "artist_id", "sale_date", star.artist_dim,
                        ARTIST_SPEC, ["artist_name"])
    return pit.select("invoice_line_id", "artist_id", "sale_date",
                      F.col("v_eff_start_date").alias("version_start"),
                      F.col("v_artist_name").alias("artist_name"))


def revenue_by_customer_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines and revenue attributed to each customer version by sale day."""
    star = Star(spark, source_dir, keyed=False)
    pit = customer_at_sale(star).filter(F.col("v_eff_start_date").isNotNull())
    per = pit.groupBy("customer_id", F.col("v_eff_start_date").alias("eff_start_date")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(_amount()).alias("revenue"))
    versions = star.customer_dim.select("customer_id", "eff_start_date",
                                        "eff_end_date", "city", "country")
    return versions.join(per, ["customer_id", "eff_start_date"], "left").select(
        "customer_id", "eff_start_date", "eff_end_date", "city", "country",
        F.coalesce(F.col("lines"), F.lit(0)).cast("long").alias("lines"),
        F.coalesce(F.col("revenue"), F.lit(0).cast("decimal(31,2)")).alias("revenue"))


def support_rep_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per support representative as assigned on the day of sale."""
    pit = customer_at_sale(Star(spark, source_dir, keyed=False))
    return pit.groupBy(F.col("v_employee_id").alias("employee_id"),
                       F.year("sale_date").alias("year_num")).agg(
        F.countDistinct("customer_id").alias("customers"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(_amount()).alias("revenue"))


def sales_by_quarter_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per quarter and the customer's country at the time of sale.

    Sales are summed per customer and day before the country is looked up.
    """
    star = Star(spark, source_dir, keyed=False)
    daily = star.fact_with_dates() \
        .groupBy("customer_id", "full_date", "year_num", "quarter_name") \
        .agg(F.count(F.lit(1)).alias("_lines"), F.sum("line_amount").alias("_revenue"))
    pit = point_in_time(daily, "customer_id", "full_date", star.customer_dim, CUSTOMER_SPEC,
                        ["country"])
    return pit.groupBy("year_num", "quarter_name", F.col("v_country").alias("country")).agg(
        F.sum("_lines").alias("lines"),
        F.countDistinct("customer_id").alias("customers"),
        F.sum("_revenue").cast("decimal(31,2)").alias("revenue"))


# --- customers ---------------------------------------------------------------------

def _known_headers(star: Star) -> DataFrame:
    return star.headers.filter(F.col("customer_id").isNotNull()
                               & F.col("invoice_date").isNotNull())


def lifetime_values(star: Star) -> DataFrame:
    """Per customer: first and last purchase, invoices, lines, spend and billed total.

    Lines are first reduced to one row per invoice, so the customer-level
    aggregation works on invoice-grain rows.
    """
    per_invoice = star.lines.groupBy("invoice_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum(_amount()).alias("_spend"))
    h = _known_headers(star).select("invoice_id", "customer_id", "invoice_date", "total")
    j = h.join(per_invoice, "invoice_id", "left")
    return j.groupBy("customer_id").agg(
        F.min("invoice_date").alias("first_purchase"),
        F.max("invoice_date").alias("last_purchase"),
        F.count(F.lit(1)).alias("invoices"),
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("long").alias("lines"),
        F.sum("_spend").cast("decimal(31,2)").alias("spend"),
        F.sum("total").alias("billed"))


def customer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lifetime purchase summary per customer."""
    return lifetime_values(Star(spark, source_dir, keyed=False))


RFM_REFERENCE_DAY = dt.date(2025, 1, 1)


def customer_rfm(spark: SparkSession, source_dir: str,
                 reference_day: dt.date = RFM_REFERENCE_DAY) -> DataFrame:
    """Recency, frequency and monetary quintile scores (5 best).

    Each score is floor(5 * (position - 1) / n) + 1 over the customers sorted
    by the measure with customer id breaking ties; positions come from an
    exact distributed ranking, not a single-task window.
    """
    clv = lifetime_values(Star(spark, source_dir, keyed=False)).filter(F.col("spend").isNotNull())
    base = clv.select("customer_id", "invoices", "spend",
                      F.datediff(F.lit(reference_day), day_of("last_purchase"))
                      .cast("int").alias("recency_days"))
    total = base.count()
    cid = F.col("customer_id").asc()
    r = global_positions(base, [F.col("recency_days").desc(), cid], "_rp")
    f = global_positions(r, [F.col("invoices").asc(), cid], "_fp")
    m = global_positions(f, [F.col("spend").asc(), cid], "_mp")

    def score(pos: str) -> F.Column:
        return (F.floor(F.lit(5) * (F.col(pos) - 1) / F.lit(max(total, 1))) + 1).cast("int")
    out = m.select("customer_id", "recency_days", "invoices", "spend",
                   score("_rp").alias("r_score"), score("_fp").alias("f_score"),
                   score("_mp").alias("m_score"))
    return out.withColumn("rfm", F.concat(F.col("r_score").cast("string"),
                                          F.col("f_score").cast("string"),
                                          F.col("m_score").cast("string")))


def monthly_active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active and new customers, invoices and billed revenue per month."""
    h = _known_headers(Star(spark, source_dir, keyed=False)) \
        .withColumn("month", F.trunc(day_of("invoice_date"), "month"))
    first = h.groupBy("customer_id").agg(F.min("month").alias("month")) \
             .groupBy("month").agg(F.count(F.lit(1)).alias("new_customers"))
    per = h.groupBy("month").agg(
        F.countDistinct("customer_id").alias("active_customers"),
        F.count(F.lit(1)).alias("invoices"),
        F.sum("total").alias("revenue"))
    return per.join(first, "month", "left").select(
        "month", "active_customers",
        F.coalesce(F.col("new_customers"), F.lit(0)).cast("long").alias("new_customers"),
        "invoices", "revenue")


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each first-purchase quarter's customers buying in later quarters."""
    h = _known_headers(Star(spark, source_dir, keyed=False)) \
        .select("customer_id", F.trunc(day_of("invoice_date"), "quarter").alias("quarter"))
    active = h.distinct()
    cohort = active.groupBy("customer_id").agg(F.min("quarter").alias("cohort_quarter"))
    sizes = cohort.groupBy("cohort_quarter").agg(F.count(F.lit(1)).alias("cohort_size"))
    offset = (F.months_between(F.col("quarter"), F.col("cohort_quarter")) / 3).cast("int")
    per = (active.join(cohort, "customer_id")
                 .groupBy("cohort_quarter", offset.alias("quarter_offset"))
                 .agg(F.count(F.lit(1)).alias("active")))
    return per.join(sizes, "cohort_quarter").select(
        "cohort_quarter", "quarter_offset", "cohort_size", "active",
        (F.col("active") / F.col("cohort_size")).cast("double").alias("retention"))


def basket_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoices, units and revenue by the number of lines on an invoice."""
    star = Star(spark, source_dir, keyed=False)
    ids = star.headers.select("invoice_id")
    per_invoice = (star.lines.join(ids, "invoice_id", "left_semi")
                   .groupBy("invoice_id").agg(
                       F.count(F.lit(1)).alias("line_count"),
                       F.sum("quantity").alias("units"),
                       F.sum(_amount()).alias("amount")))
    return per_invoice.groupBy("line_count").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum("units").cast("long").alias("total_units"),
        F.sum("amount").cast("decimal(31,2)").alias("revenue"),
        (F.sum("units") / F.count(F.lit(1))).cast("double").alias("avg_units"))


def invoice_total_reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoices whose header total disagrees with their lines, or lack lines or a total."""
    star = Star(spark, source_dir, keyed=False)
    per = star.lines.groupBy("invoice_id").agg(
        F.sum(F.when(F.col("quantity").isNotNull(), _amount())).alias("line_total"),
        F.count(F.lit(1)).alias("line_count"))
    h = star.headers.select("invoice_id", F.col("total").alias("header_total"))
    j = h.join(per, "invoice_id", "left").withColumn(
        "line_count", F.coalesce(F.col("line_count"), F.lit(0)).cast("long"))
    status = (F.when(F.col("header_total").isNull(), F.lit("null_total"))
               .when(F.col("line_count") == 0, F.lit("no_lines"))
               .when(F.col("line_total").isNull()
                     | (F.col("line_total") != F.col("header_total")), F.lit("mismatch")))
    return j.withColumn("status", status).filter(F.col("status").isNotNull()).select(
        "invoice_id", "header_total", F.col("line_total").cast("decimal(31,2)"), "line_count",
        (F.col("header_total") - F.col("line_total")).alias("difference"), "status")


def fact_source_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per sale month: landed lines and amounts, and how many the fact loaded or rejected.

    One pass over the resolved lines, which carry both the fact test and the
    header's sale time; lines without a header or a sale time fall in the
    NULL month.
    """
    resolved = Star(spark, source_dir, keyed=False).resolved
    loaded = F.col("reason").isNull()
    return resolved.groupBy(F.trunc(day_of("invoice_date"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("source_lines"),
        F.sum("line_amount").cast("decimal(31,2)").alias("source_amount"),
        F.count_if(loaded).alias("fact_lines"),
        F.sum(F.when(loaded, F.col("line_amount"))).cast("decimal(31,2)").alias("fact_amount"),
        F.count_if(~loaded).alias("rejected_lines"))


# --- the same questions as DuckDB SQL ----------------------------------------------------
# Independent statements over views named like the landed extracts, built on
# the star's common table expressions; the tests compare each report with its
# statement.
_W = "WITH " + STAR_SQL_CTES

_FD = " fact_lines f JOIN date_dim d ON f.date_key = d.date_key "

_SALE_CTE = """,
sale AS (
  SELECT l.invoice_line_id, l.unit_price, l.quantity, h.customer_id,
         CAST(h.invoice_date AS DATE) AS sale_date
  FROM lin l JOIN hdr h ON l.invoice_id = h.invoice_id
  WHERE h.customer_id IS NOT NULL AND h.invoice_date IS NOT NULL)"""

_IN_FORCE = ("v.eff_start_date <= {d} AND (v.eff_end_date IS NULL OR {d} < v.eff_end_date)")

STAR_LATEST_SALES_SQL = _W + FIRST_DESIGN_FACT_SQL_CTE + """
SELECT r.invoice_line_id, d.full_date, d.year_num, d.quarter_name, a.artist_name,
       c.first_name || ' ' || c.last_name AS customer_name, c.country, r.total_sale_amt
FROM design_fact r JOIN date_dim d ON r.date_dim_key = d.date_key
JOIN artist_dim a ON r.artist_key = a.artist_key
JOIN customer_dim c ON r.customer_key = c.customer_key
ORDER BY d.full_date DESC, r.invoice_line_id DESC LIMIT 10"""

CALENDAR_ROLLUP_WEEKDAY_SQL = _W + f"""
SELECT d.weekday_num, d.weekday_abbr, count(*) AS lines, count(DISTINCT f.invoice_id) AS invoices,
       sum(f.line_amount) AS revenue
FROM {_FD} GROUP BY d.weekday_num, d.weekday_abbr"""

WEEKEND_VS_WEEKDAY_SQL = _W + f"""
SELECT d.year_num, d.is_weekend, count(*) AS lines, sum(f.line_amount) AS revenue,
       CAST(sum(f.line_amount) AS DOUBLE) / count(f.line_amount) AS avg_line_amount
FROM {_FD} GROUP BY d.year_num, d.is_weekend"""

DAILY_REVENUE_MOVING_AVERAGE_SQL = _W + f""",
daily AS (SELECT d.full_date AS day, sum(f.line_amount) AS revenue FROM {_FD} GROUP BY 1),
span AS (SELECT min(day) AS lo, max(day) AS hi FROM daily),
series AS (
  SELECT c.full_date AS day, coalesce(x.revenue, 0) AS revenue
  FROM date_dim c JOIN span s ON c.full_date BETWEEN s.lo AND s.hi
  LEFT JOIN daily x ON x.day = c.full_date)
SELECT day, revenue,
       avg(CAST(revenue AS DOUBLE)) OVER (ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
         AS avg_7d
FROM series"""

RUNNING_REVENUE_MONTHLY_SQL = _W + f""",
m AS (SELECT d.first_day_of_month AS month, d.year_num, sum(f.line_amount) AS revenue
      FROM {_FD} GROUP BY 1, 2)
SELECT month, year_num, revenue,
       sum(revenue) OVER (PARTITION BY year_num ORDER BY month
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ytd_revenue
FROM m"""

SALES_BY_GENRE_MONTH_SQL = _W + f"""
SELECT d.first_day_of_month AS month, f.genre_id, max(g.name) AS genre_name, count(*) AS lines,
       sum(f.quantity) AS units, sum(f.line_amount) AS revenue
FROM {_FD} LEFT JOIN genre g ON g.genre_id = f.genre_id
GROUP BY 1, 2"""

GENRE_YEAR_OVER_YEAR_SQL = _W + f""",
y AS (SELECT f.genre_id, d.year_num, max(g.name) AS genre_name, sum(f.line_amount) AS revenue
      FROM {_FD} LEFT JOIN genre g ON g.genre_id = f.genre_id GROUP BY 1, 2)
SELECT a.genre_id, a.year_num, a.genre_name, a.revenue, b.revenue AS prior_revenue,
       CASE WHEN b.revenue IS NULL OR b.revenue = 0 THEN NULL
            ELSE CAST(a.revenue - b.revenue AS DOUBLE) / CAST(b.revenue AS DOUBLE) END AS growth
FROM y a LEFT JOIN y b
  ON a.genre_id IS NOT DISTINCT FROM b.genre_id AND b.year_num = a.year_num - 1"""

_ARTIST_YEAR_CTE = """,
ay AS (
  SELECT f.artist_id, CAST(f.date_key // 10000 AS INTEGER) AS year_num, ca.artist_name,
         count(*) AS lines, sum(f.quantity) AS units, count(DISTINCT f.customer_id) AS buyers,
         sum(f.line_amount) AS revenue
  FROM fact_lines f LEFT JOIN cur_art ca ON ca.artist_id = f.artist_id
  GROUP BY 1, 2, 3)"""

SALES_BY_ARTIST_YEAR_SQL = _W + _ARTIST_YEAR_CTE + " SELECT * FROM ay"

TOP_ARTISTS_PER_YEAR_SQL = _W + _ARTIST_YEAR_CTE + """
SELECT year_num, rank, artist_id, artist_name, revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY year_num
                               ORDER BY revenue DESC NULLS LAST, artist_id) AS rank
  FROM ay) r
WHERE rank <= 5"""

TOP_TRACKS_SQL = _W + """,
pt AS (SELECT track_id, sum(quantity) AS units, sum(line_amount) AS revenue
       FROM fact_lines GROUP BY 1),
rk AS (SELECT *, row_number() OVER (ORDER BY units DESC NULLS LAST, track_id) AS rank FROM pt)
SELECT rk.rank, rk.track_id, t.name AS track_name, rk.units, rk.revenue
FROM rk LEFT JOIN trk t ON t.track_id = rk.track_id WHERE rk.rank <= 10"""

SALES_BY_HOUR_SQL = _W + """
SELECT CAST(hour(invoice_date) AS INTEGER) AS hour_num, count(DISTINCT invoice_id) AS invoices,
       count(*) AS lines, sum(line_amount) AS revenue,
       count(*) FILTER (WHERE invoice_date = CAST(CAST(invoice_date AS DATE) AS TIMESTAMP))
         AS midnight_lines
FROM fact_lines GROUP BY 1"""

POINT_IN_TIME_CUSTOMER_SQL = _W + _SALE_CTE + f"""
SELECT s.invoice_line_id, s.customer_id, s.sale_date, v.customer_key,
       v.eff_start_date AS version_start, v.city, v.country
FROM sale s LEFT JOIN customer_dim v
  ON v.customer_id = s.customer_id AND {_IN_FORCE.format(d='s.sale_date')}"""

POINT_IN_TIME_ARTIST_SQL = _W + f""",
al AS (
  SELECT l.invoice_line_id, a.artist_id, CAST(h.invoice_date AS DATE) AS sale_date
  FROM lin l JOIN hdr h ON l.invoice_id = h.invoice_id
  JOIN trk t ON l.track_id = t.track_id JOIN alb a ON t.album_id = a.album_id
  WHERE h.invoice_date IS NOT NULL AND a.artist_id IS NOT NULL)
SELECT al.invoice_line_id, al.artist_id, al.sale_date, v.eff_start_date AS version_start,
       v.artist_name
FROM al LEFT JOIN artist_dim v
  ON v.artist_id = al.artist_id AND {_IN_FORCE.format(d='al.sale_date')}"""

REVENUE_BY_CUSTOMER_VERSION_SQL = _W + _SALE_CTE + f"""
SELECT v.customer_id, v.eff_start_date, v.eff_end_date, v.city, v.country,
       count(s.invoice_line_id) AS lines,
       coalesce(sum(s.unit_price * s.quantity), 0) AS revenue
FROM customer_dim v LEFT JOIN sale s
  ON v.customer_id = s.customer_id AND {_IN_FORCE.format(d='s.sale_date')}
GROUP BY v.customer_key, v.customer_id, v.eff_start_date, v.eff_end_date, v.city, v.country"""

SUPPORT_REP_REVENUE_SQL = _W + _SALE_CTE + f"""
SELECT v.employee_id, CAST(year(s.sale_date) AS INTEGER) AS year_num,
       count(DISTINCT s.customer_id) AS customers, count(*) AS lines,
       sum(s.unit_price * s.quantity) AS revenue
FROM sale s LEFT JOIN customer_dim v
  ON v.customer_id = s.customer_id AND {_IN_FORCE.format(d='s.sale_date')}
GROUP BY 1, 2"""

SALES_BY_QUARTER_COUNTRY_SQL = _W + f"""
SELECT d.year_num, d.quarter_name, v.country, count(*) AS lines,
       count(DISTINCT f.customer_id) AS customers, sum(f.line_amount) AS revenue
FROM {_FD} LEFT JOIN customer_dim v
  ON v.customer_id = f.customer_id AND {_IN_FORCE.format(d='d.full_date')}
GROUP BY 1, 2, 3"""

_CLV_CTE = """,
kh AS (SELECT * FROM hdr WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL),
pl AS (SELECT invoice_id, count(*) AS n, sum(unit_price * quantity) AS spend
       FROM lin GROUP BY invoice_id),
clv AS (
  SELECT kh.customer_id, min(kh.invoice_date) AS first_purchase,
         max(kh.invoice_date) AS last_purchase, count(*) AS invoices,
         coalesce(sum(pl.n), 0) AS lines, sum(pl.spend) AS spend, sum(kh.total) AS billed
  FROM kh LEFT JOIN pl ON kh.invoice_id = pl.invoice_id GROUP BY kh.customer_id)"""

CUSTOMER_LIFETIME_VALUE_SQL = _W + _CLV_CTE + " SELECT * FROM clv"

CUSTOMER_RFM_SQL = _W + _CLV_CTE + """,
base AS (
  SELECT customer_id, invoices, spend,
         CAST(date_diff('day', CAST(last_purchase AS DATE), DATE '2025-01-01') AS INTEGER)
           AS recency_days
  FROM clv WHERE spend IS NOT NULL),
scored AS (
  SELECT *,
    CAST(floor(5 * (row_number() OVER (ORDER BY recency_days DESC, customer_id) - 1)
               / count(*) OVER ()) + 1 AS INTEGER) AS r_score,
    CAST(floor(5 * (row_number() OVER (ORDER BY invoices, customer_id) - 1)
               / count(*) OVER ()) + 1 AS INTEGER) AS f_score,
    CAST(floor(5 * (row_number() OVER (ORDER BY spend, customer_id) - 1)
               / count(*) OVER ()) + 1 AS INTEGER) AS m_score
  FROM base)
SELECT customer_id, recency_days, invoices, spend, r_score, f_score, m_score,
       CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm
FROM scored"""

MONTHLY_ACTIVE_CUSTOMERS_SQL = _W + _CLV_CTE + """,
km AS (SELECT *, CAST(date_trunc('month', invoice_date) AS DATE) AS month FROM kh),
firsts AS (SELECT customer_id, min(month) AS m FROM km GROUP BY 1),
news AS (SELECT m, count(*) AS n FROM firsts GROUP BY 1)
SELECT km.month, count(DISTINCT km.customer_id) AS active_customers,
       coalesce(max(news.n), 0) AS new_customers, count(*) AS invoices, sum(km.total) AS revenue
FROM km LEFT JOIN news ON news.m = km.month GROUP BY km.month"""

COHORT_RETENTION_SQL = _W + _CLV_CTE + """,
act AS (SELECT DISTINCT customer_id, CAST(date_trunc('quarter', invoice_date) AS DATE) AS q
        FROM kh),
coh AS (SELECT customer_id, min(q) AS cq FROM act GROUP BY 1),
sz AS (SELECT cq, count(*) AS n FROM coh GROUP BY 1)
SELECT c.cq AS cohort_quarter,
       CAST(((year(a.q) - year(c.cq)) * 12 + month(a.q) - month(c.cq)) // 3 AS INTEGER)
         AS quarter_offset,
       s.n AS cohort_size, count(*) AS active, CAST(count(*) AS DOUBLE) / s.n AS retention
FROM act a JOIN coh c ON a.customer_id = c.customer_id JOIN sz s ON s.cq = c.cq
GROUP BY 1, 2, 3"""

BASKET_SIZE_DISTRIBUTION_SQL = _W + """,
pi AS (SELECT l.invoice_id, count(*) AS line_count, sum(l.quantity) AS units,
              sum(l.unit_price * l.quantity) AS amount
       FROM lin l WHERE l.invoice_id IN (SELECT invoice_id FROM hdr) GROUP BY 1)
SELECT line_count, count(*) AS invoices, sum(units) AS total_units, sum(amount) AS revenue,
       CAST(sum(units) AS DOUBLE) / count(*) AS avg_units
FROM pi GROUP BY 1"""

INVOICE_TOTAL_RECONCILE_SQL = _W + """,
pl2 AS (SELECT invoice_id,
               sum(CASE WHEN quantity IS NOT NULL THEN unit_price * quantity END) AS line_total,
               count(*) AS line_count
        FROM lin GROUP BY 1),
x AS (SELECT h.invoice_id, h.total AS header_total, p.line_total,
             coalesce(p.line_count, 0) AS line_count
      FROM hdr h LEFT JOIN pl2 p ON h.invoice_id = p.invoice_id),
y AS (SELECT *, header_total - line_total AS difference,
             CASE WHEN header_total IS NULL THEN 'null_total'
                  WHEN line_count = 0 THEN 'no_lines'
                  WHEN line_total IS NULL OR line_total <> header_total THEN 'mismatch'
             END AS status
      FROM x)
SELECT * FROM y WHERE status IS NOT NULL"""

FACT_SOURCE_RECONCILIATION_SQL = _W + """,
src AS (
  SELECT l.invoice_line_id, l.unit_price * l.quantity AS amount,
         CAST(date_trunc('month', h.invoice_date) AS DATE) AS month
  FROM lin l LEFT JOIN hdr h ON l.invoice_id = h.invoice_id),
loaded AS (SELECT invoice_line_id, line_amount FROM fact_lines)
SELECT s.month, count(*) AS source_lines, sum(s.amount) AS source_amount,
       count(f.invoice_line_id) AS fact_lines, sum(f.line_amount) AS fact_amount,
       count(*) - count(f.invoice_line_id) AS rejected_lines
FROM src s LEFT JOIN loaded f ON f.invoice_line_id = s.invoice_line_id
GROUP BY s.month"""
