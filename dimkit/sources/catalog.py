"""Declared schemas of the store's landed extracts.

Every extract is read with its declared schema, never an inferred one, so a
changed source type fails the read instead of silently changing the tables
downstream. ``DECLARED_LENGTHS`` holds the source database's declared maximum
text lengths, in characters; staging holds rows to them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L = T.LongType()
_I = T.IntegerType()
_S = T.StringType()
_D = T.DateType()
_TS = T.TimestampNTZType()
_M = T.DecimalType(10, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


@dataclass(frozen=True)
class LandedTable:
    """One landed extract: its schema, natural key and the column naming its load."""

    name: str
    schema: T.StructType
    key: str
    load_column: str | None

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


GENRE = LandedTable("genre", _schema(("genre_id", _L), ("name", _S)), "genre_id", None)

ARTIST_SNAPSHOT = LandedTable(
    "artist_snapshot",
    _schema(("load_date", _D), ("artist_id", _L), ("name", _S)),
    "artist_id", "load_date")

CUSTOMER_SNAPSHOT = LandedTable(
    "customer_snapshot",
    _schema(("load_date", _D), ("customer_id", _L), ("first_name", _S), ("last_name", _S),
            ("company", _S), ("address", _S), ("city", _S), ("state", _S), ("country", _S),
            ("postal_code", _S), ("phone", _S), ("fax", _S), ("email", _S),
            ("support_rep_id", _L)),
    "customer_id", "load_date")

ALBUM = LandedTable(
    "album", _schema(("album_id", _L), ("title", _S), ("artist_id", _L)), "album_id", None)

TRACK = LandedTable(
    "track",
    _schema(("track_id", _L), ("name", _S), ("album_id", _L), ("media_type_id", _I),
            ("genre_id", _L), ("composer", _S), ("milliseconds", _I), ("bytes", _L),
            ("unit_price", _M)),
    "track_id", None)

INVOICE = LandedTable(
    "invoice",
    _schema(("invoice_id", _L), ("customer_id", _L), ("invoice_date", _TS),
            ("billing_address", _S), ("billing_city", _S), ("billing_state", _S),
            ("billing_country", _S), ("billing_postal_code", _S), ("total", _M),
            ("extract_date", _D)),
    "invoice_id", "extract_date")

INVOICE_LINE = LandedTable(
    "invoice_line",
    _schema(("invoice_line_id", _L), ("invoice_id", _L), ("track_id", _L), ("unit_price", _M),
            ("quantity", _I), ("extract_date", _D)),
    "invoice_line_id", "extract_date")

LANDED_TABLES: dict[str, LandedTable] = {
    t.name: t for t in (ARTIST_SNAPSHOT, CUSTOMER_SNAPSHOT, GENRE, ALBUM, INVOICE,
                        INVOICE_LINE, TRACK)
}

# Declared maximum lengths (characters) of the source's text columns, per table.
DECLARED_LENGTHS: dict[str, dict[str, int]] = {
    "artist_snapshot": {"name": 120},
    "customer_snapshot": {"first_name": 40, "last_name": 20, "company": 80, "address": 70,
                          "city": 40, "state": 40, "country": 40, "postal_code": 10,
                          "phone": 24, "fax": 24, "email": 60},
    "album": {"title": 160},
    "track": {},
    "genre": {"name": 120},
    "invoice": {"billing_address": 70, "billing_city": 40, "billing_state": 40,
                "billing_country": 40, "billing_postal_code": 10},
    "invoice_line": {},
}

# The load dates of the store's warehouse runs, in order.
LOAD_DATES = ("2021-01-01", "2022-01-01", "2023-07-01", "2025-01-01")


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one landed extract with its declared schema."""
    table = LANDED_TABLES[name]
    return spark.read.schema(table.schema).parquet(table_path(source_dir, name))
