"""Change detection and in-place merges.

Both are one full outer join on the key with presence markers: a NULL key
cannot tell which side of an outer join is missing, so each side carries a
literal ``True`` column instead.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimkit.functions.compare import differs
from dimkit.operators.scd2 import Scd2Spec, _change, current_versions, prepare_staged

NEW, CHANGED, UNCHANGED, ABSENT = "new", "changed", "unchanged", "absent"


def change_detect(dim: DataFrame, staged: DataFrame, spec: Scd2Spec) -> DataFrame:
    """Class each staged and current key as new, changed, unchanged or absent.

    ``staged`` holds at most one row per key. Returns (key, change_type).
    """
    cur = current_versions(dim, spec)
    c_cols = [spec.key, *([spec.hash_column] if spec.hash_column else spec.tracked)]
    c = cur.select(*[F.col(x).alias(f"c_{x}") for x in c_cols], F.lit(True).alias("_cur"))
    s = prepare_staged(staged, spec)
    s = s.select(*[F.col(x).alias(f"s_{x}") for x in s.columns], F.lit(True).alias("_stg"))
    j = c.join(s, F.col(f"c_{spec.key}") == F.col(f"s_{spec.key}"), "full_outer")
    change_type = (F.when(F.col("_cur").isNull(), F.lit(NEW))
                    .when(F.col("_stg").isNull(), F.lit(ABSENT))
                    .when(_change(spec, "c_", "s_"), F.lit(CHANGED))
                    .otherwise(F.lit(UNCHANGED)))
    return j.select(F.coalesce(F.col(f"s_{spec.key}"), F.col(f"c_{spec.key}")).alias(spec.key),
                    change_type.alias("change_type"))


def merge_upsert(target: DataFrame | None, source: DataFrame, key: str,
                 compare: Sequence[str], load_date: dt.date,
                 first_col: str = "first_loaded", changed_col: str = "last_changed") -> DataFrame:
    """Type 1 merge: insert unmatched source keys, overwrite matched keys whose
    ``compare`` columns differ null-safely, keep everything else.

    ``source`` holds at most one row per key. The target carries the source
    columns plus the date a key was first inserted and last written.
    """
    cols = [c for c in source.columns]
    src = source.select(*[F.col(c).alias(f"s_{c}") for c in cols], F.lit(True).alias("_src"))
    if target is None:
        return src.select(*[F.col(f"s_{c}").alias(c) for c in cols],
                          F.lit(load_date).alias(first_col), F.lit(load_date).alias(changed_col))
    tgt = target.select(*[F.col(c).alias(f"t_{c}") for c in [*cols, first_col, changed_col]],
                        F.lit(True).alias("_tgt"))
    j = tgt.join(src, F.col(f"t_{key}") == F.col(f"s_{key}"), "full_outer")
    in_t, in_s = F.col("_tgt").isNotNull(), F.col("_src").isNotNull()
    changed = in_t & in_s & differs([F.col(f"t_{c}") for c in compare],
                                    [F.col(f"s_{c}") for c in compare])
    take_source = ~in_t | changed
    out = [F.when(take_source, F.col(f"s_{c}")).otherwise(F.col(f"t_{c}")).alias(c) for c in cols]
    out.append(F.when(~in_t, F.lit(load_date)).otherwise(F.col(f"t_{first_col}")).alias(first_col))
    out.append(F.when(take_source, F.lit(load_date))
                .otherwise(F.col(f"t_{changed_col}")).alias(changed_col))
    return j.select(*out)
