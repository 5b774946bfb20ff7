"""Surrogate keys and lineage columns.

Surrogate keys must be dense, start after the largest key already given and
follow a stated order. ``dense_keys`` numbers rows with
``ranking.global_positions``: range partitions, sorted and numbered in
parallel, each starting after the rows of the partitions before it. The
result equals ``row_number() over (order by group, order)``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimkit.functions.calendar import ntz_literal
from dimkit.operators.ranking import global_positions


def dense_keys(df: DataFrame, order: str, key: str, group: str | None = None,
               start: int = 0, ranges: int | None = None) -> DataFrame:
    """Append ``key`` = start + 1, 2, ... in (group, order) order.

    (group, order) must be unique. ``ranges`` defaults to the session's
    shuffle partition count.
    """
    by = [F.col(c).asc() for c in ([group] if group else []) + [order]]
    keyed = global_positions(df, by, "_position", ranges)
    return keyed.withColumn(key, F.col("_position") + F.lit(start)).drop("_position")


def max_key(df: DataFrame | None, key: str) -> int:
    """Largest key in a table, 0 when it is empty or absent (one scalar to the driver)."""
    if df is None:
        return 0
    value = df.agg(F.max(key)).first()[0]
    return int(value or 0)


def audit_columns(df: DataFrame, source_id: str, loaded_at: dt.datetime,
                  defaults: dict[str, object] | None = None) -> DataFrame:
    """Stamp the run's source tag and load time, and fill omitted columns.

    ``defaults`` maps a column name to the value it takes where the rows do
    not provide it (a missing column, or NULL in an existing one).
    """
    out = df.withColumns({
        "source_id": F.lit(source_id).cast("string"),
        "date_to_warehouse": ntz_literal(loaded_at),
    })
    for name, value in (defaults or {}).items():
        if name in out.columns:
            out = out.withColumn(name, F.coalesce(F.col(name), F.lit(value)))
        else:
            out = out.withColumn(name, F.lit(value))
    return out
