"""Change tests between a stored version and an arriving row."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_SAFE = "null_safe"
NULL_UNSAFE = "null_unsafe"


def differs(old: Sequence[Column], new: Sequence[Column], mode: str = NULL_SAFE) -> Column:
    """True when any pair of values differs.

    ``null_safe``: NULL against a value differs, NULL against NULL does not.
    ``null_unsafe``: SQL ``<>``, so a pair with a NULL side never differs.
    The result is never NULL.
    """
    if len(old) != len(new) or not old:
        raise ValueError("differs() needs two equally long, non-empty column lists")
    if mode == NULL_SAFE:
        tests = [~o.eqNullSafe(n) for o, n in zip(old, new)]
    elif mode == NULL_UNSAFE:
        tests = [F.coalesce(o != n, F.lit(False)) for o, n in zip(old, new)]
    else:
        raise ValueError(f"unknown comparison mode {mode!r}")
    return reduce(lambda a, b: a | b, tests)


def same(old: Sequence[Column], new: Sequence[Column]) -> Column:
    """Null-safe equality of all pairs."""
    return ~differs(old, new, NULL_SAFE)
