"""Type 2 slowly changing dimensions.

A dimension is a table of versions: surrogate key, natural key, attributes,
a current-version flag ('Y'/'N') and a half-open validity interval
``[start, end)`` with a NULL end while the version is open. ``Scd2Spec``
names those columns, so the same code keeps any dimension.

Two ways to compute a dimension, with the same result:

* ``apply_load`` applies one load's staged rows to the stored dimension with
  one full outer join on the natural key (the incremental, per-load job);
* ``backfill`` builds the history of many loads in one pass with window
  functions over each natural key's accepted rows (one shuffle on the key).

A dimension kept load by load is stored as one folder per load. ``write_load``
writes the versions current after the load and those that it closed, so closed
versions are written once. ``read_dimension`` puts the folders together.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimkit.functions.calendar import ntz_literal
from dimkit.functions.compare import NULL_SAFE, differs
from dimkit.functions.hashing import row_hash
from dimkit.operators.keys import dense_keys


@dataclass(frozen=True)
class Scd2Spec:
    """Column roles of one Type 2 dimension.

    ``tracked`` columns open a new version when they change; ``carried``
    columns are stored but never open one. With ``hash_column`` set, change is
    detected by a stored fingerprint of the tracked columns; otherwise the
    tracked columns are compared directly, null-safely or not (``compare``).
    ``type1`` names carried columns overwritten in place on the current
    version. ``expire_missing`` treats each load as complete, closing keys it
    does not contain.
    """

    key: str
    tracked: tuple[str, ...]
    carried: tuple[str, ...] = ()
    surrogate: str = "surrogate_key"
    flag: str = "is_current"
    start: str = "eff_start_date"
    end: str = "eff_end_date"
    hash_column: str | None = None
    compare: str = NULL_SAFE
    type1: tuple[str, ...] = ()
    expire_missing: bool = False
    lineage: bool = True

    @property
    def attributes(self) -> tuple[str, ...]:
        return self.tracked + self.carried

    @property
    def columns(self) -> list[str]:
        cols = [self.surrogate, self.key, *self.attributes]
        if self.hash_column:
            cols.append(self.hash_column)
        cols += [self.flag, self.start, self.end]
        if self.lineage:
            cols += ["source_id", "date_to_warehouse"]
        return cols


def _as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def default_loaded_at(load_date: dt.date) -> dt.datetime:
    """The load timestamp used when a run does not give one: the load day at 00:00."""
    return dt.datetime.combine(load_date, dt.time())


def prepare_staged(staged: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Project staged rows to key + attributes, adding the fingerprint if used."""
    cols = [F.col(spec.key), *[F.col(c) for c in spec.attributes]]
    if spec.hash_column:
        cols.append(row_hash(list(spec.tracked)).alias(spec.hash_column))
    return staged.select(*cols)


def _change(spec: Scd2Spec, old: str, new: str) -> Column:
    """Change test between the ``old``-prefixed and ``new``-prefixed tracked values."""
    if spec.hash_column:
        return differs([F.col(f"{old}{spec.hash_column}")], [F.col(f"{new}{spec.hash_column}")])
    return differs([F.col(f"{old}{c}") for c in spec.tracked],
                   [F.col(f"{new}{c}") for c in spec.tracked], spec.compare)


def empty_dimension(staged: DataFrame, spec: Scd2Spec) -> DataFrame:
    """An empty dimension whose attribute types follow the staged rows."""
    types = {f.name: f.dataType for f in prepare_staged(staged, spec).schema.fields}
    fields = [T.StructField(spec.surrogate, T.LongType())]
    fields += [T.StructField(c, types[c]) for c in [spec.key, *spec.attributes]]
    if spec.hash_column:
        fields.append(T.StructField(spec.hash_column, T.StringType()))
    fields += [T.StructField(spec.flag, T.StringType()), T.StructField(spec.start, T.DateType()),
               T.StructField(spec.end, T.DateType())]
    if spec.lineage:
        fields += [T.StructField("source_id", T.StringType()),
                   T.StructField("date_to_warehouse", T.TimestampNTZType())]
    return staged.sparkSession.createDataFrame([], T.StructType(fields))


def latest_start(dim: DataFrame, spec: Scd2Spec) -> dt.date | None:
    return dim.agg(F.max(spec.start)).first()[0]


def apply_load(dim: DataFrame | None, staged: DataFrame, spec: Scd2Spec,
               load_date: dt.date | str, *, source_id: str = "",
               loaded_at: dt.datetime | None = None,
               rejected_keys: DataFrame | None = None,
               keep_join: list | None = None) -> DataFrame:
    """The dimension after applying one load's accepted staged rows.

    ``staged`` holds at most one row per natural key, none NULL (see
    ``dedup.accept_snapshot``). Transitions, for load date d:

    * key staged, no current version: insert a version starting at d;
    * tracked values differ from the current version: close it ('N', end d)
      and open a new version starting at d;
    * equal tracked values, or key not staged: untouched (with
      ``expire_missing``, a current key not staged and not among
      ``rejected_keys`` is closed at d instead).

    New versions get surrogate keys after the largest existing one, ascending
    with the natural key. A load date earlier than the latest version start
    is refused; re-applying the same load changes nothing. When ``keep_join``
    is a list, the classified join is cached and appended to it, for the
    caller to release after writing the result (see ``write_load``).
    """
    load_date = _as_date(load_date)
    loaded_at = loaded_at or default_loaded_at(load_date)
    if dim is None:
        dim = empty_dimension(staged, spec)
    latest, top_key = dim.agg(F.max(spec.start), F.max(spec.surrogate)).first()
    if latest is not None and load_date < latest:
        raise ValueError(f"load date {load_date} is earlier than the latest version start "
                         f"{latest}; loads must be applied in date order")
    dim = dim.select(*spec.columns)
    s = prepare_staged(staged, spec)

    current = dim.filter(F.col(spec.flag) == "Y")
    history = dim.filter(F.col(spec.flag) != "Y")
    c = current.select(*[F.col(x).alias(f"c_{x}") for x in dim.columns])
    st = s.select(*[F.col(x).alias(f"s_{x}") for x in s.columns], F.lit(True).alias("_staged"))
    joined = c.join(st, F.col(f"c_{spec.key}") == F.col(f"s_{spec.key}"), "full_outer")
    if rejected_keys is not None:
        marks = rejected_keys.select(F.col(spec.key).alias("_rej_key")).distinct() \
                             .withColumn("_rejected", F.lit(True))
        joined = joined.join(marks, F.col(f"c_{spec.key}") == F.col("_rej_key"), "left") \
                       .drop("_rej_key")
    else:
        joined = joined.withColumn("_rejected", F.lit(None).cast("boolean"))

    in_cur = F.col(f"c_{spec.key}").isNotNull()
    in_stg = F.col("_staged").isNotNull()
    changed = in_cur & in_stg & _change(spec, "c_", "s_")
    closed = F.lit(False)
    if spec.expire_missing:
        closed = in_cur & ~in_stg & F.col("_rejected").isNull()
    classified = joined.withColumns({
        "_changed": changed, "_closed": closed, "_in_cur": in_cur, "_in_stg": in_stg})
    if keep_join is not None:
        # Every output branch and the key numbering read the classified join.
        classified = classified.persist(StorageLevel.MEMORY_AND_DISK)
        keep_join.append(classified)

    # Current versions that stay open, with Type 1 columns overwritten in place.
    keep = classified.filter(F.col("_in_cur") & ~F.col("_changed") & ~F.col("_closed"))
    kept_cols = []
    for x in dim.columns:
        if x in spec.type1:
            kept_cols.append(F.when(F.col("_in_stg"), F.col(f"s_{x}"))
                             .otherwise(F.col(f"c_{x}")).alias(x))
        else:
            kept_cols.append(F.col(f"c_{x}").alias(x))
    kept = keep.select(*kept_cols)

    expired = (classified.filter(F.col("_changed") | F.col("_closed"))
               .select(*[F.col(f"c_{x}").alias(x) for x in dim.columns])
               .withColumns({spec.flag: F.lit("N"), spec.end: F.lit(load_date)}))

    opening = classified.filter(F.col("_in_stg") & (~F.col("_in_cur") | F.col("_changed"))) \
                        .select(*[F.col(f"s_{x}").alias(x) for x in s.columns])
    opened = open_versions(opening, spec, load_date, source_id, loaded_at,
                           start_key=int(top_key or 0))
    return history.unionByName(kept).unionByName(expired).unionByName(opened)


def write_load(dim: DataFrame | None, staged: DataFrame, spec: Scd2Spec,
               load_date: dt.date | str, path: str, **options) -> None:
    """Apply one load and write what it leaves current and what it closed to ``path``.

    The join of current versions with the staged rows is computed once and
    cached while the key numbering and the writes read it, then released.
    """
    kept: list = []
    result = apply_load(dim, staged, spec, load_date, keep_join=kept, **options)
    try:
        write_versions(result, spec, load_date, path)
    finally:
        for df in kept:
            df.unpersist()


def write_versions(dim: DataFrame, spec: Scd2Spec, load_date: dt.date | str, path: str) -> None:
    """Write one load's folder from the dimension as the load left it."""
    dim.filter(F.col(spec.flag) == "Y").write.mode("overwrite").parquet(f"{path}/current")
    dim.filter((F.col(spec.flag) == "N") & (F.col(spec.end) == F.lit(_as_date(load_date)))) \
       .write.mode("overwrite").parquet(f"{path}/closed")


def read_dimension(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """The dimension after the last of its loads, whose folders are given in date order."""
    closed = spark.read.parquet(*[f"{folder}/closed" for folder in folders])
    return closed.unionByName(spark.read.parquet(f"{folders[-1]}/current"))


def open_versions(rows: DataFrame, spec: Scd2Spec, load_date: dt.date, source_id: str,
                  loaded_at: dt.datetime, start_key: int) -> DataFrame:
    """New current versions starting at ``load_date``, keyed after ``start_key``."""
    out = rows.withColumns({
        spec.flag: F.lit("Y"),
        spec.start: F.lit(load_date),
        spec.end: F.lit(None).cast("date"),
    })
    if spec.lineage:
        out = out.withColumns({
            "source_id": F.lit(source_id).cast("string"),
            "date_to_warehouse": ntz_literal(loaded_at),
        })
    out = dense_keys(out, order=spec.key, key=spec.surrogate, start=start_key)
    return out.select(*spec.columns)


def backfill(accepted: DataFrame, spec: Scd2Spec, *, load_column: str = "load_date",
             source_id: str = "", keyed: bool = True) -> DataFrame:
    """The dimension after applying every load of ``accepted`` in date order.

    ``accepted`` holds at most one row per (load, natural key). Per key, the
    accepted loads are walked in date order: a load whose tracked values
    differ from the key's previous accepted load opens a version, and a
    version ends where the next one starts. Keys missing from a load keep
    their version. Equals applying ``apply_load`` load by load (surrogate keys
    included) for specs without ``type1`` or ``expire_missing``, and with
    null-safe or fingerprint comparison; each version's load time is its
    start day at 00:00. With ``keyed=False`` the surrogate key is left NULL,
    which saves the key-numbering passes where a query needs no keys.
    """
    if spec.type1 or spec.expire_missing or (not spec.hash_column and spec.compare != NULL_SAFE):
        raise ValueError("backfill supports plain Type 2 specs; apply loads one by one instead")
    cols = [F.col(load_column).alias("_load"), F.col(spec.key),
            *[F.col(c) for c in spec.attributes]]
    if spec.hash_column:
        cols.append(row_hash(list(spec.tracked)).alias(spec.hash_column))
    s = accepted.select(*cols)
    by_key = Window.partitionBy(spec.key).orderBy("_load")
    compared = [spec.hash_column] if spec.hash_column else list(spec.tracked)
    prev = s.select("*", F.lag("_load").over(by_key).alias("_prev_load"),
                    *[F.lag(c).over(by_key).alias(f"p_{c}") for c in compared])
    if spec.hash_column:
        change = differs([F.col(f"p_{spec.hash_column}")], [F.col(spec.hash_column)])
    else:
        change = differs([F.col(f"p_{c}") for c in compared], [F.col(c) for c in compared])
    starts = prev.filter(F.col("_prev_load").isNull() | change) \
                 .select("_load", spec.key, *[c for c in s.columns if c not in ("_load", spec.key)])
    ends = F.lead("_load").over(Window.partitionBy(spec.key).orderBy("_load"))
    versions = starts.select(
        "*", F.col("_load").alias(spec.start), ends.alias(spec.end)).drop("_load")
    versions = versions.withColumn(
        spec.flag, F.when(F.col(spec.end).isNull(), F.lit("Y")).otherwise(F.lit("N")))
    if spec.lineage:
        versions = versions.withColumns({
            "source_id": F.lit(source_id).cast("string"),
            "date_to_warehouse": F.col(spec.start).cast("timestamp_ntz"),
        })
    if not keyed:
        return versions.withColumn(spec.surrogate, F.lit(None).cast("long")).select(*spec.columns)
    return dense_keys(versions, order=spec.key, key=spec.surrogate, group=spec.start) \
        .select(*spec.columns)


def current_versions(dim: DataFrame, spec: Scd2Spec) -> DataFrame:
    return dim.filter(F.col(spec.flag) == "Y")


def in_force(day: Column, spec: Scd2Spec, prefix: str = "") -> Column:
    """A version is in force on ``day`` when start <= day < end (NULL end: open)."""
    start, end = F.col(f"{prefix}{spec.start}"), F.col(f"{prefix}{spec.end}")
    return (start <= day) & (end.isNull() | (day < end))


def as_of_versions(dim: DataFrame, spec: Scd2Spec, as_of: dt.date | str) -> DataFrame:
    """The versions in force on one day: at most one per natural key."""
    return dim.filter(in_force(F.lit(_as_date(as_of)), spec))


def point_in_time(rows: DataFrame, row_key: str, day: str, dim: DataFrame, spec: Scd2Spec,
                  take: list[str], prefix: str = "v_") -> DataFrame:
    """Attach to each row the version in force on its ``day`` (NULLs when none).

    A left equi-join on the natural key with the validity test as a residual
    condition, so Spark plans a sort-merge (or broadcast) join on the key
    rather than a range join over all pairs.
    """
    v = dim.select(F.col(spec.key).alias("_v_key"), F.col(spec.start).alias("_v_start"),
                   F.col(spec.end).alias("_v_end"),
                   *[F.col(c).alias(f"{prefix}{c}") for c in take])
    d = F.col(day)
    cond = ((F.col(row_key) == F.col("_v_key")) & (F.col("_v_start") <= d)
            & (F.col("_v_end").isNull() | (d < F.col("_v_end"))))
    return rows.join(v, cond, "left").drop("_v_key", "_v_end") \
               .withColumnRenamed("_v_start", f"{prefix}{spec.start}")
