"""Change fingerprints of tracked columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_hash(columns: Sequence[str | Column], sep: str = "|", bits: int = 256) -> Column:
    """Lowercase hex SHA-2 of the columns' text joined by ``sep``.

    Each NULL becomes the empty string before joining, so NULL and '' give the
    same fingerprint and seven NULLs hash the text '||||||'. ``concat_ws`` alone
    would skip a NULL together with its separator, hence the ``coalesce``.
    """
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(""))
             for c in columns]
    return F.sha2(F.concat_ws(sep, *parts), bits)
