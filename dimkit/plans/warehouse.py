"""The warehouse load: one run per load date, resumable and rerun-safe.

Folder layout under the warehouse root:

* ``date_dim``, ``time_dim``: overwritten by every run;
* ``customer_dim/load_date=D/run=R``, ``artist_dim/load_date=D/run=R``: the versions
  current after load D, and those that it closed; the last run counts. The
  dimension is made of the current versions of its last load and what all loads closed;
* ``sales_fact/load_date=D/run=R``: lines first loaded then, partitioned by sale
  year inside; a line id that is already stored is skipped;
* ``sales_fact_waiting/load_date=D/run=R``: all lines that could not be resolved so
  far, whole, with the first failing test; the next run tries them again;
* ``sales_fact_files/load_date=D/run=R``: line files with no row later than D.
  Later runs do not read them again;
* ``_progress``: one row per completed step of a load, with the number of rows
  that had landed.

A stopped run is resumed by running the same load date again: completed steps
are skipped, and an interrupted one writes its own folder again. What a
completed step wrote is never changed. A load date earlier than the latest
completed one is refused before anything is written.

Files may land after the load of their date. When a load runs again, or the next
one runs, more rows have landed than the progress rows say. Sales of late files,
and lines whose header came late, are then loaded; stored facts stay as they
are. Late snapshot rows change the dimensions from their load on, but every
version keeps the key it has, and new ones are numbered after the largest key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimkit.functions.calendar import ntz_literal
from dimkit.operators.dedup import latest_per_key
from dimkit.operators.keys import dense_keys, max_key
from dimkit.operators.scd2 import (
    Scd2Spec, apply_load, default_loaded_at, read_dimension, write_load, write_versions,
)
from dimkit.plans.sales import read_if_exists, year_of_key
from dimkit.plans.store import (
    ARTIST_SPEC, CUSTOMER_SPEC, HEADER_COLUMNS, SOURCE_TAG, STAR_SQL_CTES, Landed, calendar, clock,
    resolve_lines,
    staged_artists, staged_customers,
)
from dimkit.session import new_run_dir
from dimkit.sources.catalog import INVOICE_LINE
from dimkit.sources.tables import write_partitioned

STEPS = ("date_dim", "time_dim", "customer_dim", "artist_dim", "sales_fact")
DIMENSION_STEPS = ("customer_dim", "artist_dim")

PROGRESS_SCHEMA = "load_date date, step string, landed_rows long"

FACT_COLUMNS = ["invoice_line_id", "invoice_id", "customer_id", "customer_key", "artist_id",
                "artist_key", "date_key", "line_amount", "total_sale_amt", "loaded_on"]

# Where a stored row came from: its invoice in the source, and the time of its load.
LINEAGE_COLUMNS = ["source_id", "date_to_warehouse"]

# The stored fact; given explicitly so that a load that appended no rows still
# reads as an empty table.
FACT_SCHEMA = T.StructType([
    T.StructField("invoice_line_id", T.LongType()), T.StructField("invoice_id", T.LongType()),
    T.StructField("customer_id", T.LongType()), T.StructField("customer_key", T.LongType()),
    T.StructField("artist_id", T.LongType()), T.StructField("artist_key", T.LongType()),
    T.StructField("date_key", T.IntegerType()), T.StructField("line_amount", T.DecimalType(21, 2)),
    T.StructField("total_sale_amt", T.DecimalType(10, 2)),
    T.StructField("loaded_on", T.DateType()), T.StructField("source_id", T.LongType()),
    T.StructField("date_to_warehouse", T.TimestampNTZType()), T.StructField("year", T.IntegerType()),
])


# Lines a run could not resolve: the whole landed line and the first failing test.
REJECTED_SCHEMA = T.StructType(INVOICE_LINE.schema.fields
                               + [T.StructField("reason", T.StringType())])


class LoadStopped(Exception):
    """Raised when a run is asked to stop after a given step."""


class Warehouse:
    """A star stored under one root folder, loaded one load date at a time.

    ``loaded_at`` gives the load time that all rows of a load date are stamped with,
    in whichever run they are written.
    """

    steps = STEPS
    customer_spec = CUSTOMER_SPEC

    def __init__(self, spark: SparkSession, root: str, landed: Landed,
                 source_id: str = SOURCE_TAG, loaded_at: Callable[[dt.date], dt.datetime] = default_loaded_at):
        self.spark = spark
        self.root = root.rstrip("/")
        self.landed = landed
        self.source_id = source_id
        self.loaded_at = loaded_at
        self._done: dict[tuple[dt.date, str], list[int]] | None = None

    # --- progress ---------------------------------------------------------------
    def _path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def progress(self, refresh: bool = False) -> dict[tuple[dt.date, str], list[int]]:
        """For each completed (load date, step), the landed rows known to each of its runs."""
        if self._done is None or refresh:
            self._done = {}
            if read_if_exists(self.spark, self._path("_progress")) is not None:
                for r in self.spark.read.schema(PROGRESS_SCHEMA).parquet(self._path("_progress")).collect():
                    self._done.setdefault((r["load_date"], r["step"]), []).append(r["landed_rows"] or 0)
        return self._done

    def _mark(self, load_date: dt.date, step: str, landed_rows: int) -> None:
        row = self.spark.createDataFrame([(load_date, step, landed_rows)], PROGRESS_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(self._path("_progress"))
        self.progress().setdefault((load_date, step), []).append(landed_rows)

    def completed_loads(self, step: str) -> list[dt.date]:
        return sorted(d for d, s in self.progress() if s == step)

    def _run_path(self, table: str, load_date: dt.date, step: str, run: int | None = None) -> str:
        """The folder of one run of a step; by default the run that comes next."""
        run = len(self.progress().get((load_date, step), ())) if run is None else run
        return self._path(table, f"load_date={load_date.isoformat()}", f"run={run}")

    # --- reading stored tables ------------------------------------------------------
    def dimension(self, name: str, load_date: dt.date) -> DataFrame:
        """A dimension as the load of a date left it."""
        return read_dimension(self.spark, [self._run_path(name, d, name, len(self.progress()[d, name]) - 1)
                                           for d in self.completed_loads(name) if d <= load_date])

    def _previous_dimension(self, name: str, load_date: dt.date) -> DataFrame | None:
        earlier = [d for d in self.completed_loads(name) if d < load_date]
        return self.dimension(name, earlier[-1]) if earlier else None

    def _fact_runs(self, table: str) -> list[str]:
        """A table's folders of all completed runs of the fact step, in the order of the loads."""
        return [self._run_path(table, d, "sales_fact", run) for d in self.completed_loads("sales_fact")
                for run in range(len(self.progress()[d, "sales_fact"]))]

    def fact(self, before: dt.date | None = None, lineage: bool = False) -> DataFrame | None:
        """Stored fact rows, optionally only those loaded before a date, or with their lineage columns."""
        runs = self._fact_runs("sales_fact")
        if not runs:
            return None
        # Each folder is a table of its own, so that its year partitions are found.
        stored = self.spark.read.schema(FACT_SCHEMA).option("basePath", self._path("sales_fact")) \
                     .parquet(*runs).select(*FACT_COLUMNS, *(LINEAGE_COLUMNS if lineage else ()))
        return stored if before is None else stored.filter(F.col("loaded_on") < F.lit(before))

    def waiting_lines(self) -> DataFrame | None:
        """Lines that no load could resolve so far, with the first failing test."""
        runs = self._fact_runs("sales_fact_waiting")
        return self.spark.read.schema(REJECTED_SCHEMA).parquet(runs[-1]) if runs else None

    # --- the load -------------------------------------------------------------------
    def check_order(self, load_date: dt.date) -> None:
        for name in DIMENSION_STEPS:
            done = self.completed_loads(name)
            if done and load_date < done[-1]:
                raise ValueError(f"load date {load_date} is earlier than the latest completed "
                                 f"{name} load {done[-1]}; refusing to load out of order")

    def run_load(self, load_date: dt.date | str, stop_after: str | None = None) -> None:
        """Run (or resume) the load of one date; optionally stop after a step."""
        load_date = load_date if isinstance(load_date, dt.date) else \
            dt.date.fromisoformat(load_date)
        self.progress(refresh=True)
        self.check_order(load_date)
        snapshots = self._snapshot_rows()
        for d in self._loads_to_redo(load_date, snapshots):
            for step in DIMENSION_STEPS:
                self._run_step(d, step, _rows_up_to(d, snapshots))
        due = _rows_up_to(load_date, snapshots)
        sales = due + self._sales_rows()
        for step in self.steps:
            landed_rows = {"date_dim": 0, "time_dim": 0}.get(step, due if step in DIMENSION_STEPS else sales)
            self._run_step(load_date, step, landed_rows)
            if step == stop_after:
                raise LoadStopped(f"stopped after {step} of {load_date}")

    def _run_step(self, load_date: dt.date, step: str, landed_rows: int) -> None:
        """Run a step, unless it has been completed with so many landed rows."""
        if max(self.progress().get((load_date, step), [-1])) < landed_rows:
            getattr(self, f"_step_{step}")(load_date)
            self._mark(load_date, step, landed_rows)

    def _snapshot_rows(self) -> dict[dt.date, int]:
        """Landed snapshot rows of both dimensions by load date."""
        dates = self.landed.customer_snapshot.select("load_date") \
                    .union(self.landed.artist_snapshot.select("load_date"))
        return {r["load_date"]: r["count"]
                for r in dates.dropna().groupBy("load_date").count().collect()}

    def _sales_rows(self) -> int:
        """All landed rows that can make a line resolve; counted from the files' footers."""
        tables = (self.landed.invoice, self.landed.invoice_line, self.landed.track, self.landed.album)
        return sum(table.count() for table in tables)

    def _loads_to_redo(self, load_date: dt.date, snapshots: dict[dt.date, int]) -> list[dt.date]:
        """Loads before ``load_date`` whose dimensions miss snapshot rows landed since, in order.

        A date whose whole snapshot landed after a later load is among them.
        """
        done = self.progress()
        outgrown = {d for (d, step), known in done.items()
                    if step in DIMENSION_STEPS and d <= load_date and max(known) < _rows_up_to(d, snapshots)}
        skipped = {d for d in snapshots
                   if outgrown and d < max(outgrown) and (d, DIMENSION_STEPS[0]) not in done}
        return sorted((outgrown | skipped) - {load_date})

    def _step_date_dim(self, load_date: dt.date) -> None:
        calendar(self.spark).write.mode("overwrite").parquet(self._path("date_dim"))

    def _step_time_dim(self, load_date: dt.date) -> None:
        clock(self.spark).write.mode("overwrite").parquet(self._path("time_dim"))

    def _apply(self, name: str, spec: Scd2Spec, staged: DataFrame, load_date: dt.date) -> None:
        previous, path = self._previous_dimension(name, load_date), self._run_path(name, load_date, name)
        completed = self.completed_loads(name)
        if not completed or completed[-1] < load_date:
            write_load(previous, staged, spec, load_date, path, source_id=self.source_id,
                       loaded_at=self.loaded_at(load_date))
            return
        # The load is done again, and its versions may have keys already.
        result = apply_load(previous, staged, spec, load_date, source_id=self.source_id,
                            loaded_at=self.loaded_at(load_date))
        keyed = keep_keys(result, self.dimension(name, completed[-1]), spec, load_date)
        write_versions(keyed, spec, load_date, path)

    def _staged(self, accepted: DataFrame, load_date: dt.date) -> DataFrame:
        return accepted.filter(F.col("load_date") == F.lit(load_date)).drop("load_date")

    def _step_customer_dim(self, load_date: dt.date) -> None:
        accepted, _ = staged_customers(self.landed.customer_snapshot)
        self._apply("customer_dim", self.customer_spec, self._staged(accepted, load_date), load_date)

    def _step_artist_dim(self, load_date: dt.date) -> None:
        accepted, _ = staged_artists(self.landed.artist_snapshot)
        self._apply("artist_dim", ARTIST_SPEC, self._staged(accepted, load_date), load_date)

    def _unread_lines(self) -> DataFrame | None:
        """Lines of all files that no completed run has finished with."""
        runs = self._fact_runs("sales_fact_files")
        finished = {r["file"] for r in self.spark.read.schema("file string").parquet(*runs).collect()} \
            if runs else set()
        files = [f for f in self.landed.invoice_line.inputFiles() if f not in finished]
        return self.spark.read.schema(INVOICE_LINE.schema).parquet(*files) if files else None

    def _candidates(self, load_date: dt.date) -> DataFrame:
        """The latest landed row of every line up to a load that is not in the fact yet."""
        unread, waiting, stored = self._unread_lines(), self.waiting_lines(), self.fact()
        parts = [part.select(*INVOICE_LINE.columns) for part in (unread, waiting) if part is not None]
        landed = reduce(DataFrame.unionByName, parts) if parts else self.landed.invoice_line.limit(0)
        landed = landed.filter(F.col("extract_date") <= F.lit(load_date))
        if stored is not None:
            landed = landed.join(stored.select("invoice_line_id"), "invoice_line_id", "left_anti") \
                           .select(*INVOICE_LINE.columns)
        return latest_per_key(landed, "invoice_line_id", "extract_date")

    def _resolved(self, load_date: dt.date) -> DataFrame:
        """The candidates with the keys of the versions current after this load."""
        headers = latest_per_key(self.landed.invoice.filter(F.col("extract_date") <= F.lit(load_date))
                                 .select(*HEADER_COLUMNS), "invoice_id", "extract_date")
        return resolve_lines(self.landed, self._candidates(load_date), headers,
                             self.dimension("customer_dim", load_date), self.dimension("artist_dim", load_date))

    def _step_sales_fact(self, load_date: dt.date) -> None:
        """Append the candidates that resolve, and keep the others waiting."""
        def path(table: str) -> str:
            return self._run_path(table, load_date, "sales_fact")

        unread = self._unread_lines()
        # Both writes below read the resolved lines; keep them for the second.
        resolved = self._resolved(load_date).persist(StorageLevel.MEMORY_AND_DISK)
        loaded = resolved.filter(F.col("reason").isNull()).withColumns({
            "loaded_on": F.lit(load_date), "source_id": F.col("invoice_id"),
            "date_to_warehouse": ntz_literal(self.loaded_at(load_date)), "year": year_of_key()})
        write_partitioned(loaded.select(*FACT_SCHEMA.names), path("sales_fact"), "year")
        (resolved.filter(F.col("reason").isNotNull())
                 .select(*INVOICE_LINE.columns, "reason")
                 .write.mode("overwrite").parquet(path("sales_fact_waiting")))
        resolved.unpersist()
        files = self.spark.createDataFrame([], "file string") if unread is None else \
            unread.groupBy(F.input_file_name().alias("file")).agg(F.max("extract_date").alias("last")) \
                  .filter(F.col("last") <= F.lit(load_date)).select("file")
        files.write.mode("overwrite").parquet(path("sales_fact_files"))

    # --- reporting ----------------------------------------------------------------------
    def row_counts(self, load_date: dt.date) -> DataFrame:
        """Rows of each star table as left by the load of ``load_date``."""
        parts = [
            self.spark.read.parquet(self._path("date_dim")).agg(F.count(F.lit(1)).alias("n"))
                .select(F.lit("date_dim").alias("table_name"), "n"),
            self.spark.read.parquet(self._path("time_dim")).agg(F.count(F.lit(1)).alias("n"))
                .select(F.lit("time_dim").alias("table_name"), "n"),
            self.dimension("customer_dim", load_date).agg(F.count(F.lit(1)).alias("n"))
                .select(F.lit("customer_dim").alias("table_name"), "n"),
            self.dimension("artist_dim", load_date).agg(F.count(F.lit(1)).alias("n"))
                .select(F.lit("artist_dim").alias("table_name"), "n"),
        ]
        fact = self.fact(before=load_date + dt.timedelta(days=1))
        n_fact = (fact.agg(F.count(F.lit(1)).alias("n")) if fact is not None
                  else self.spark.createDataFrame([(0,)], "n long"))
        parts.append(n_fact.select(F.lit("sales_fact").alias("table_name"), "n"))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.select(F.lit(load_date).alias("load_date"), "table_name",
                          F.col("n").cast("long").alias("row_count"))


def keep_keys(dim: DataFrame, known: DataFrame, spec: Scd2Spec, load_date: dt.date) -> DataFrame:
    """Give the versions that a repeated load opens the keys they have in ``known``, the latest dimension.

    A version that now starts earlier, since the load's late rows hold its values
    already, keeps its key. Other versions are numbered after the largest known key.
    """
    values = F.col(spec.hash_column) if spec.hash_column else F.struct(*spec.tracked)
    older = dim.filter(F.col(spec.start) < F.lit(load_date))
    opened = dim.filter(F.col(spec.start) == F.lit(load_date))
    free = known.filter(F.col(spec.start) >= F.lit(load_date)).join(older, spec.surrogate, "left_anti")
    first = free.groupBy(F.col(spec.key).alias("_key")).agg(
        F.min_by(F.struct(F.col(spec.surrogate).alias("key"), F.col(spec.start).alias("start"),
                          values.alias("values")), spec.start).alias("_next"))
    same = (F.col("_next.start") == F.lit(load_date)) | F.col("_next.values").eqNullSafe(values)
    matched = opened.join(first, F.col(spec.key) == F.col("_key"), "left") \
        .withColumn(spec.surrogate, F.when(same, F.col("_next.key"))).select(*dim.columns)
    new = dense_keys(matched.filter(F.col(spec.surrogate).isNull()).drop(spec.surrogate), order=spec.key,
                     key=spec.surrogate, start=max(max_key(known, spec.surrogate), max_key(older, spec.surrogate)))
    return older.unionByName(matched.filter(F.col(spec.surrogate).isNotNull())).unionByName(new)


def _rows_up_to(load_date: dt.date, landed: dict[dt.date, int]) -> int:
    return sum(n for d, n in landed.items() if d <= load_date)


def load_dates_of(landed: Landed) -> list[dt.date]:
    """Every load run: the load dates of the snapshots and the extract dates of sales."""
    dates = (landed.customer_snapshot.select(F.col("load_date").alias("d"))
             .union(landed.artist_snapshot.select(F.col("load_date").alias("d")))
             .union(landed.invoice.select(F.col("extract_date").alias("d")))
             .union(landed.invoice_line.select(F.col("extract_date").alias("d")))
             .filter(F.col("d").isNotNull()).distinct().orderBy("d"))
    return [r["d"] for r in dates.collect()]


def run_all_loads(spark: SparkSession, source_dir: str, root: str | None = None) -> Warehouse:
    """Load every load date in order into a new (or given) warehouse folder."""
    landed = Landed(spark, source_dir)
    wh = Warehouse(spark, root or new_run_dir(spark, "warehouse"), landed)
    for d in load_dates_of(landed):
        wh.run_load(d)
    return wh


def _counts(wh: Warehouse, dates: list[dt.date]) -> DataFrame:
    out = None
    for d in dates:
        c = wh.row_counts(d)
        out = c if out is None else out.unionByName(c)
    return out


def star_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run every load in order; row counts of the five star tables after each load."""
    wh = run_all_loads(spark, source_dir)
    return _counts(wh, load_dates_of(wh.landed))


def star_load_restart(spark: SparkSession, source_dir: str) -> DataFrame:
    """The star load with each run stopped part-way and resumed, the last run
    repeated, and an out-of-order load refused; counts as for ``star_load``."""
    landed = Landed(spark, source_dir)
    wh = Warehouse(spark, new_run_dir(spark, "warehouse"), landed)
    dates = load_dates_of(landed)
    for i, d in enumerate(dates):
        try:
            wh.run_load(d, stop_after=STEPS[i % len(STEPS)])
        except LoadStopped:
            pass
        wh.run_load(d)
    wh.run_load(dates[-1])
    if len(dates) > 1:
        try:
            wh.run_load(dates[0])
        except ValueError:
            pass
        else:
            raise AssertionError("an out-of-order load was accepted")
    return _counts(wh, dates)


def star_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows of each star table after the last load, sorted by table name."""
    wh = run_all_loads(spark, source_dir)
    last = load_dates_of(wh.landed)[-1]
    return wh.row_counts(last).select("table_name", "row_count").orderBy("table_name")


def fact_incremental_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact after every load, each line bound to the versions current when it
    was first loaded and never rebound."""
    wh = run_all_loads(spark, source_dir)
    return wh.fact()


# --- the same questions as DuckDB SQL ----------------------------------------------------
# The incremental fact stated directly: for every run date e and every line
# landed by e (its latest extract up to e), resolve it against the header as
# of e and the versions in force on e; a line is loaded by the first run at
# which it resolves.
INCREMENTAL_SQL_CTES = """,
runs AS (SELECT DISTINCT load_date AS e FROM customer_snapshot
         UNION SELECT DISTINCT load_date FROM artist_snapshot
         UNION SELECT DISTINCT extract_date FROM invoice
         UNION SELECT DISTINCT extract_date FROM invoice_line),
cand AS (
  SELECT r.e, l.* FROM runs r JOIN invoice_line l ON l.extract_date <= r.e
  QUALIFY row_number() OVER (PARTITION BY r.e, l.invoice_line_id ORDER BY l.extract_date DESC) = 1),
hd AS (
  SELECT r.e, h.* FROM runs r JOIN invoice h ON h.extract_date <= r.e
  QUALIFY row_number() OVER (PARTITION BY r.e, h.invoice_id ORDER BY h.extract_date DESC) = 1),
resolved AS (
  SELECT c.e, c.invoice_line_id, c.invoice_id, h.customer_id, cd.customer_key, a.artist_id,
         ad.artist_key,
         CAST(year(h.invoice_date) * 10000 + month(h.invoice_date) * 100
              + day(h.invoice_date) AS INTEGER) AS date_key,
         c.unit_price * c.quantity AS line_amount, h.total AS total_sale_amt
  FROM cand c JOIN hd h ON h.e = c.e AND h.invoice_id = c.invoice_id
  JOIN customer_dim cd ON cd.customer_id = h.customer_id AND cd.eff_start_date <= c.e
   AND (cd.eff_end_date IS NULL OR c.e < cd.eff_end_date)
  JOIN trk t ON t.track_id = c.track_id
  JOIN alb a ON a.album_id = t.album_id
  JOIN artist_dim ad ON ad.artist_id = a.artist_id AND ad.eff_start_date <= c.e
   AND (ad.eff_end_date IS NULL OR c.e < ad.eff_end_date)
  WHERE CAST(h.invoice_date AS DATE) BETWEEN DATE '2000-01-01' AND DATE '2099-12-31'),
inc_fact AS (
  SELECT invoice_line_id, invoice_id, customer_id, customer_key, artist_id, artist_key, date_key,
         line_amount, total_sale_amt, e AS loaded_on
  FROM resolved
  QUALIFY row_number() OVER (PARTITION BY invoice_line_id ORDER BY e) = 1),
run_counts AS (
  SELECT r.e AS load_date, 'date_dim' AS table_name, 36525 AS row_count FROM runs r
  UNION ALL SELECT r.e, 'time_dim', 1440 FROM runs r
  UNION ALL SELECT r.e, 'customer_dim',
    (SELECT count(*) FROM customer_dim d WHERE d.eff_start_date <= r.e) FROM runs r
  UNION ALL SELECT r.e, 'artist_dim',
    (SELECT count(*) FROM artist_dim d WHERE d.eff_start_date <= r.e) FROM runs r
  UNION ALL SELECT r.e, 'sales_fact',
    (SELECT count(*) FROM inc_fact f WHERE f.loaded_on <= r.e) FROM runs r)"""

FACT_INCREMENTAL_APPEND_SQL = "WITH " + STAR_SQL_CTES + INCREMENTAL_SQL_CTES + \
    " SELECT * FROM inc_fact"

STAR_LOAD_SQL = "WITH " + STAR_SQL_CTES + INCREMENTAL_SQL_CTES + " SELECT * FROM run_counts"

STAR_LOAD_RESTART_SQL = STAR_LOAD_SQL

STAR_ROW_COUNTS_SQL = "WITH " + STAR_SQL_CTES + INCREMENTAL_SQL_CTES + """
SELECT table_name, row_count FROM run_counts WHERE load_date = (SELECT max(e) FROM runs)
ORDER BY table_name"""
