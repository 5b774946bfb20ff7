"""The music store's star: dimension specs, staging and the fact plans.

Everything here is a lazy DataFrame plan over the landed extracts; only the few
most frequent keys are collected. ``Landed`` reads the seven extracts with their declared schemas.
The star has a calendar, a clock, two Type 2 dimensions (customers by a
fingerprint of seven columns, artists by name) and a line-grain sales fact.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimkit.functions.calendar import date_key, day_of, in_calendar
from dimkit.operators.dedup import accept_snapshot, latest_per_key, one_per_key
from dimkit.operators.generate import DEFAULT_DAYS, DEFAULT_FIRST_DAY, date_dim, time_dim
from dimkit.operators.scd2 import Scd2Spec, backfill, current_versions
from dimkit.sources.catalog import read_landed

# The tag stamped on every dimension version this warehouse loads.
SOURCE_TAG = "MUSIC_STORE_DB"

CUSTOMER_SPEC = Scd2Spec(
    key="customer_id",
    tracked=("first_name", "last_name", "company_name", "city", "state", "country", "zip_code"),
    carried=("employee_id",),
    surrogate="customer_key",
    flag="is_active",
    hash_column="row_hash",
)

ARTIST_SPEC = Scd2Spec(
    key="artist_id",
    tracked=("artist_name",),
    surrogate="artist_key",
    flag="is_current",
)

# Snapshot column -> dimension column, for columns whose names differ.
CUSTOMER_RENAMES = {"company": "company_name", "postal_code": "zip_code",
                    "support_rep_id": "employee_id"}
ARTIST_RENAMES = {"name": "artist_name"}

CALENDAR_FIRST_DAY = DEFAULT_FIRST_DAY
CALENDAR_DAYS = DEFAULT_DAYS


class Landed:
    """The landed extracts of one source folder, read on first use."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def _read(self, name: str) -> DataFrame:
        return read_landed(self.spark, self.source_dir, name)

    @cached_property
    def genre(self) -> DataFrame:
        return self._read("genre")

    @cached_property
    def artist_snapshot(self) -> DataFrame:
        return self._read("artist_snapshot")

    @cached_property
    def customer_snapshot(self) -> DataFrame:
        return self._read("customer_snapshot")

    @cached_property
    def album(self) -> DataFrame:
        return self._read("album")

    @cached_property
    def track(self) -> DataFrame:
        return self._read("track")

    @cached_property
    def invoice(self) -> DataFrame:
        return self._read("invoice")

    @cached_property
    def invoice_line(self) -> DataFrame:
        return self._read("invoice_line")

    @cached_property
    def frequent_customers(self) -> list[int]:
        return frequent_keys(self.invoice, "customer_id")

    @cached_property
    def frequent_tracks(self) -> list[int]:
        return frequent_keys(self.invoice_line, "track_id")


# --- staging -------------------------------------------------------------------

def _rename(df: DataFrame, renames: dict[str, str]) -> DataFrame:
    return df.withColumnsRenamed({k: v for k, v in renames.items() if k in df.columns})


def staged_customers(snapshot: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted customer rows per load, in dimension names, and rejected-row counts."""
    accepted, rejected = accept_snapshot(snapshot, "customer_id")
    cols = ["load_date", "customer_id", *CUSTOMER_SPEC.attributes]
    return _rename(accepted, CUSTOMER_RENAMES).select(*cols), rejected


def staged_artists(snapshot: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted artist rows per load, in dimension names, and rejected-row counts."""
    accepted, rejected = accept_snapshot(snapshot, "artist_id")
    cols = ["load_date", "artist_id", *ARTIST_SPEC.attributes]
    return _rename(accepted, ARTIST_RENAMES).select(*cols), rejected


def _through(df: DataFrame, last_load: dt.date | str | None) -> DataFrame:
    if last_load is None:
        return df
    return df.filter(F.col("load_date") <= F.lit(last_load).cast("date"))


def customer_dim(landed: Landed, last_load: dt.date | str | None = None,
             keyed: bool = True) -> DataFrame:
    """Customer history after every load up to ``last_load`` (all loads by default)."""
    accepted, _ = staged_customers(_through(landed.customer_snapshot, last_load))
    return backfill(accepted, CUSTOMER_SPEC, source_id=SOURCE_TAG, keyed=keyed)


def artist_dim(landed: Landed, last_load: dt.date | str | None = None,
             keyed: bool = True) -> DataFrame:
    """Artist history after every load up to ``last_load`` (all loads by default)."""
    accepted, _ = staged_artists(_through(landed.artist_snapshot, last_load))
    return backfill(accepted, ARTIST_SPEC, source_id=SOURCE_TAG, keyed=keyed)


def calendar(spark: SparkSession) -> DataFrame:
    return date_dim(spark, CALENDAR_FIRST_DAY, CALENDAR_DAYS)


def clock(spark: SparkSession) -> DataFrame:
    return time_dim(spark, "minute")


# --- sales -----------------------------------------------------------------------

# Header columns the star and its reports read; projecting them before the
# per-key reduction keeps the billing address columns out of the scan.
HEADER_COLUMNS = ("invoice_id", "customer_id", "invoice_date", "total", "extract_date")


def headers(invoice: DataFrame, columns: tuple[str, ...] = HEADER_COLUMNS) -> DataFrame:
    """One invoice header per invoice_id: its latest extract."""
    return latest_per_key(invoice.select(*columns), "invoice_id", "extract_date")


def lines(invoice_line: DataFrame) -> DataFrame:
    """One invoice line per invoice_line_id: its latest extract."""
    return latest_per_key(invoice_line, "invoice_line_id", "extract_date")


def tracks(track: DataFrame) -> DataFrame:
    return one_per_key(track, "track_id")


def albums(album: DataFrame) -> DataFrame:
    return one_per_key(album, "album_id")


def line_amount() -> F.Column:
    """unit_price * quantity: decimal(21,2), NULL when quantity is NULL."""
    return (F.col("unit_price") * F.col("quantity")).alias("line_amount")


# A key with a large share of all rows is spread over so many tasks when it is looked up.
SPREAD = 16


def frequent_keys(rows: DataFrame, key: str) -> list[int]:
    """Up to 100 keys of ``rows``, with every one that holds a hundredth of them or more.

    The counts come from a sketch of fixed size, so no list of all keys is built.
    """
    top = rows.filter(F.col(key).isNotNull()).agg(F.expr(f"approx_top_k({key}, 100, 10000)")).first()[0]
    return [entry["item"] for entry in top or ()]


def copied_for_parts(table: DataFrame, key: str, frequent: list[int]) -> DataFrame:
    """``table`` with ``_copy``: a row for each part of a frequent key, one row for any other key."""
    parts = F.when(F.col(key).isin(frequent), F.sequence(F.lit(0), F.lit(SPREAD - 1))).otherwise(F.array(F.lit(0)))
    return table.withColumn("_copy", F.explode(parts))


def spread_lookup(rows: DataFrame, key: str, by: str, table: DataFrame, table_key: str,
                  frequent: list[int], where: F.Column | bool = True) -> DataFrame:
    """Left join of ``rows`` with the row of ``table`` that has their key and meets ``where``.

    The rows of a ``frequent`` key are dealt over ``SPREAD`` parts by the hash of ``by``,
    and each part finds its own copy of the key's row, so no task gets such a key whole.
    Which keys are frequent never changes the result.
    """
    part = F.pmod(F.xxhash64(by), F.lit(SPREAD)).cast("int")
    spread = F.when(F.col(key).isNull() | F.col(key).isin(frequent), part).otherwise(0)
    return rows.withColumn("_part", spread) \
        .join(copied_for_parts(table, table_key, frequent),
              (F.col(key) == F.col(table_key)) & (F.col("_part") == F.col("_copy")) & where, "left") \
        .drop("_part", "_copy")


REJECT_REASONS = ("no_header", "no_customer", "bad_date", "no_track", "no_album", "no_artist")


def track_bridge(track: DataFrame, album: DataFrame, artists: DataFrame) -> DataFrame:
    """Per track: album, album artist and the artist's current surrogate key.

    The bridge is built at track grain (a dimension-sized table) so the large
    line table joins it once, on track_id.
    """
    t = tracks(track).select("track_id", F.col("album_id").alias("b_album_id"),
                             F.col("genre_id").alias("b_genre_id"))
    a = albums(album).select(F.col("album_id").alias("_a_album_id"),
                             F.col("artist_id").alias("b_artist_id"), F.lit(True).alias("_album"))
    cur = current_versions(artists, ARTIST_SPEC).select(
        F.col("artist_id").alias("_c_artist_id"), F.col("artist_key").alias("b_artist_key"),
        F.lit(True).alias("_artist"))
    return (t.join(a, F.col("b_album_id") == F.col("_a_album_id"), "left")
             .join(cur, F.col("b_artist_id") == F.col("_c_artist_id"), "left")
             .select("track_id", "b_album_id", "b_genre_id", "b_artist_id", "b_artist_key",
                     F.col("_album").isNotNull().alias("b_has_album"),
                     F.col("_artist").isNotNull().alias("b_has_artist")))


def resolved_headers(landed: Landed, invoice_headers: DataFrame, customers: DataFrame) -> DataFrame:
    """Headers with the current customer key, the date key and a calendar test."""
    cur = current_versions(customers, CUSTOMER_SPEC).select(
        F.col("customer_id").alias("_c_customer_id"), F.col("customer_key").alias("h_customer_key"),
        F.lit(True).alias("h_has_customer"))
    h = invoice_headers.select(
        F.col("invoice_id").alias("h_invoice_id"), F.col("customer_id").alias("h_customer_id"),
        F.col("invoice_date").alias("h_invoice_date"), F.col("total").alias("h_total"),
        F.lit(True).alias("h_present"))
    return (spread_lookup(h, "h_customer_id", "h_invoice_id", cur, "_c_customer_id", landed.frequent_customers)
             .drop("_c_customer_id")
             .withColumn("h_date_ok", in_calendar(day_of("h_invoice_date"),
                                                  CALENDAR_FIRST_DAY, CALENDAR_DAYS)))


def resolve_lines(landed: Landed, line_rows: DataFrame, invoice_headers: DataFrame,
                  customers: DataFrame, artists: DataFrame) -> DataFrame:
    """Every line with its resolved keys and the first reason it fails, if any.

    Left joins only, so each line appears once whatever it resolves to: first
    the header (shuffle join on invoice_id), then the track bridge, with the
    lines of a hot track spread over several tasks.
    """
    rh = resolved_headers(landed, invoice_headers, customers)
    bridge = track_bridge(landed.track, landed.album, artists)
    j = spread_lookup(line_rows.join(rh, F.col("invoice_id") == F.col("h_invoice_id"), "left"),
                      "track_id", "invoice_line_id", bridge.withColumnRenamed("track_id", "_b_track_id"), "_b_track_id",
                      landed.frequent_tracks)
    reason = (F.when(F.col("h_present").isNull(), "no_header")
               .when(F.col("h_has_customer").isNull(), "no_customer")
               .when(~F.col("h_date_ok"), "bad_date")
               .when(F.col("_b_track_id").isNull(), "no_track")
               .when(~F.col("b_has_album"), "no_album")
               .when(~F.col("b_has_artist"), "no_artist"))
    return j.select(
        "invoice_line_id", "invoice_id", "track_id", "unit_price", "quantity", "extract_date",
        F.col("h_customer_id").alias("customer_id"),
        F.col("h_customer_key").alias("customer_key"),
        F.col("b_artist_id").alias("artist_id"),
        F.col("b_artist_key").alias("artist_key"),
        F.col("b_album_id").alias("album_id"),
        F.col("b_genre_id").alias("genre_id"),
        F.col("h_invoice_date").alias("invoice_date"),
        date_key("h_invoice_date").alias("date_key"),
        line_amount(),
        F.col("h_total").alias("total_sale_amt"),
        reason.alias("reason"))


LINE_FACT_COLUMNS = ["invoice_line_id", "invoice_id", "customer_id", "customer_key", "artist_id",
                     "artist_key", "track_id", "date_key", "line_amount", "total_sale_amt"]


def line_fact(resolved: DataFrame) -> DataFrame:
    """The line-grain fact: resolved lines that pass every test."""
    return resolved.filter(F.col("reason").isNull()).select(*LINE_FACT_COLUMNS)


def rejected_lines(resolved: DataFrame) -> DataFrame:
    """Lines the fact drops, with the first failing test."""
    return resolved.filter(F.col("reason").isNotNull()).select(
        "invoice_line_id", "invoice_id", "reason")


class Star:
    """Lazy plans of the star built from one source folder.

    Dimensions come from the one-pass backfill of all snapshots; the fact
    binds each line to the current versions after the last load. A star
    built with ``keyed=False`` leaves surrogate keys NULL, for reports that
    never read them.
    """

    def __init__(self, spark: SparkSession, source_dir: str, keyed: bool = True):
        self.spark = spark
        self.landed = Landed(spark, source_dir)
        self.keyed = keyed

    @cached_property
    def customer_dim(self) -> DataFrame:
        return customer_dim(self.landed, keyed=self.keyed)

    @cached_property
    def artist_dim(self) -> DataFrame:
        return artist_dim(self.landed, keyed=self.keyed)

    @cached_property
    def date_dim(self) -> DataFrame:
        return calendar(self.spark)

    @cached_property
    def time_dim(self) -> DataFrame:
        return clock(self.spark)

    @cached_property
    def headers(self) -> DataFrame:
        return headers(self.landed.invoice)

    @cached_property
    def lines(self) -> DataFrame:
        return lines(self.landed.invoice_line)

    @cached_property
    def tracks(self) -> DataFrame:
        return tracks(self.landed.track)

    @cached_property
    def albums(self) -> DataFrame:
        return albums(self.landed.album)

    @cached_property
    def resolved(self) -> DataFrame:
        return resolve_lines(self.landed, self.lines, self.headers, self.customer_dim, self.artist_dim)

    @cached_property
    def fact(self) -> DataFrame:
        return line_fact(self.resolved)

    @cached_property
    def fact_lines(self) -> DataFrame:
        """Fact rows with the line's own columns (quantity, price, sale time, genre)."""
        return self.resolved.filter(F.col("reason").isNull()).drop("reason")

    @cached_property
    def rejected(self) -> DataFrame:
        return rejected_lines(self.resolved)

    def fact_with_dates(self) -> DataFrame:
        """Fact rows (with line columns) joined to the calendar, a fixed-size
        table that is broadcast."""
        return self.fact_lines.join(F.broadcast(self.date_dim), "date_key")


def first_design_fact(star: Star) -> DataFrame:
    """The fact as first designed: header total on every line, and the line's
    track id matched directly against album ids (one hop, no track table).

    Inner joins drop lines whose header, album, current customer, current
    artist or calendar day is missing.
    """
    cur_c = current_versions(star.customer_dim, CUSTOMER_SPEC).select(
        F.col("customer_id").alias("_cid"), "customer_key")
    cur_a = current_versions(star.artist_dim, ARTIST_SPEC).select(
        F.col("artist_id").alias("_aid"), "artist_key")
    h = star.headers.select(F.col("invoice_id").alias("_hid"), F.col("customer_id").alias("_hc"),
                            "invoice_date", "total")
    alb = star.albums.select(F.col("album_id").alias("_alb"), F.col("artist_id").alias("_alb_art"))
    cal = star.date_dim.select(F.col("date_key").alias("date_dim_key"))
    return (star.lines.select("invoice_line_id", "invoice_id", "track_id")
            .join(h, F.col("invoice_id") == F.col("_hid"))
            .join(alb, F.col("track_id") == F.col("_alb"))
            .join(cur_c, F.col("_hc") == F.col("_cid"))
            .join(cur_a, F.col("_alb_art") == F.col("_aid"))
            .join(F.broadcast(cal), date_key("invoice_date") == F.col("date_dim_key"))
            .select("invoice_line_id", "customer_key", "artist_key", "invoice_id", "date_dim_key",
                    F.col("total").alias("total_sale_amt"),
                    F.col("invoice_id").alias("source_id")))


# --- the star as DuckDB SQL --------------------------------------------------------
# Common table expressions stating the star independently of the Spark plans,
# over views named like the landed extracts: the customer and artist histories
# by their one-pass rule (a version starts where an accepted load's tracked
# values differ from the key's previous accepted load), surrogate keys as the
# row number in (start, natural key) order, and the line-grain fact. The
# tests compare the Spark jobs with queries built on them.
STAR_SQL_CTES = """
cust_rows AS (SELECT DISTINCT * FROM customer_snapshot WHERE customer_id IS NOT NULL),
cust_acc AS (
  SELECT load_date, customer_id, first_name, last_name, company AS company_name, city, state,
         country, postal_code AS zip_code, support_rep_id AS employee_id,
         sha256(concat_ws('|', coalesce(first_name, ''), coalesce(last_name, ''),
                coalesce(company, ''), coalesce(city, ''), coalesce(state, ''),
                coalesce(country, ''), coalesce(postal_code, ''))) AS row_hash
  FROM cust_rows
  QUALIFY count(*) OVER (PARTITION BY load_date, customer_id) = 1),
cust_starts AS (
  SELECT * FROM (
    SELECT *, lag(row_hash) OVER (PARTITION BY customer_id ORDER BY load_date) AS prev_hash,
              lag(load_date) OVER (PARTITION BY customer_id ORDER BY load_date) AS prev_load
    FROM cust_acc) s
  WHERE prev_load IS NULL OR prev_hash <> row_hash),
customer_dim AS (
  SELECT row_number() OVER (ORDER BY load_date, customer_id) AS customer_key,
         customer_id, first_name, last_name, company_name, city, state, country, zip_code,
         employee_id, row_hash,
         CASE WHEN lead(load_date) OVER (PARTITION BY customer_id ORDER BY load_date) IS NULL
              THEN 'Y' ELSE 'N' END AS is_active,
         load_date AS eff_start_date,
         lead(load_date) OVER (PARTITION BY customer_id ORDER BY load_date) AS eff_end_date,
         'MUSIC_STORE_DB' AS source_id, CAST(load_date AS TIMESTAMP) AS date_to_warehouse
  FROM cust_starts),
art_rows AS (SELECT DISTINCT * FROM artist_snapshot WHERE artist_id IS NOT NULL),
art_acc AS (
  SELECT load_date, artist_id, name AS artist_name FROM art_rows
  QUALIFY count(*) OVER (PARTITION BY load_date, artist_id) = 1),
art_starts AS (
  SELECT * FROM (
    SELECT *, lag(artist_name) OVER (PARTITION BY artist_id ORDER BY load_date) AS prev_name,
              lag(load_date) OVER (PARTITION BY artist_id ORDER BY load_date) AS prev_load
    FROM art_acc) s
  WHERE prev_load IS NULL OR prev_name IS DISTINCT FROM artist_name),
artist_dim AS (
  SELECT row_number() OVER (ORDER BY load_date, artist_id) AS artist_key, artist_id, artist_name,
         CASE WHEN lead(load_date) OVER (PARTITION BY artist_id ORDER BY load_date) IS NULL
              THEN 'Y' ELSE 'N' END AS is_current,
         load_date AS eff_start_date,
         lead(load_date) OVER (PARTITION BY artist_id ORDER BY load_date) AS eff_end_date,
         'MUSIC_STORE_DB' AS source_id, CAST(load_date AS TIMESTAMP) AS date_to_warehouse
  FROM art_starts),
hdr AS (SELECT * FROM invoice
        QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY extract_date DESC) = 1),
lin AS (SELECT * FROM invoice_line
        QUALIFY row_number() OVER (PARTITION BY invoice_line_id ORDER BY extract_date DESC) = 1),
trk AS (SELECT * FROM track QUALIFY row_number() OVER (PARTITION BY track_id) = 1),
alb AS (SELECT * FROM album QUALIFY row_number() OVER (PARTITION BY album_id) = 1),
cur_cust AS (SELECT customer_id, customer_key FROM customer_dim WHERE is_active = 'Y'),
cur_art AS (SELECT artist_id, artist_key, artist_name FROM artist_dim WHERE is_current = 'Y'),
fact_lines AS (
  SELECT l.invoice_line_id, l.invoice_id, h.customer_id, cc.customer_key, a.artist_id,
         ca.artist_key, l.track_id,
         CAST(year(h.invoice_date) * 10000 + month(h.invoice_date) * 100
              + day(h.invoice_date) AS INTEGER) AS date_key,
         l.unit_price * l.quantity AS line_amount, h.total AS total_sale_amt,
         l.quantity, l.unit_price, h.invoice_date, t.genre_id, t.album_id
  FROM lin l
  JOIN hdr h ON l.invoice_id = h.invoice_id
  JOIN cur_cust cc ON h.customer_id = cc.customer_id
  JOIN trk t ON l.track_id = t.track_id
  JOIN alb a ON t.album_id = a.album_id
  JOIN cur_art ca ON a.artist_id = ca.artist_id
  WHERE CAST(h.invoice_date AS DATE) BETWEEN DATE '2000-01-01' AND DATE '2099-12-31'),
date_dim AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS full_date,
         CAST(dayofweek(d) AS INTEGER) AS weekday_num, strftime(d, '%a') AS weekday_abbr,
         CAST(year(d) AS INTEGER) AS year_num, 'Q' || quarter(d) AS quarter_name,
         CAST(date_trunc('month', d) AS DATE) AS first_day_of_month,
         CASE WHEN dayofweek(d) IN (0, 6) THEN 'Y' ELSE 'N' END AS is_weekend
  FROM (SELECT CAST(DATE '2000-01-01' + INTERVAL (i) DAY AS DATE) AS d
        FROM range(36525) r(i)) g)
"""

# The first-design fact (one-hop track-to-album match, header total on every
# line) as common table expressions following STAR_SQL_CTES.
FIRST_DESIGN_FACT_SQL_CTE = """,
design_fact AS (
  SELECT l.invoice_line_id, cc.customer_key, ca.artist_key, h.invoice_id,
         CAST(year(h.invoice_date) * 10000 + month(h.invoice_date) * 100
              + day(h.invoice_date) AS INTEGER) AS date_dim_key,
         h.total AS total_sale_amt, h.invoice_id AS source_id
  FROM lin l JOIN hdr h ON l.invoice_id = h.invoice_id
  JOIN alb a ON l.track_id = a.album_id
  JOIN cur_cust cc ON h.customer_id = cc.customer_id
  JOIN cur_art ca ON a.artist_id = ca.artist_id
  WHERE CAST(h.invoice_date AS DATE) BETWEEN DATE '2000-01-01' AND DATE '2099-12-31')"""
