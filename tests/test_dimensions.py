"""Dimension jobs and history queries against their SQL statements."""

from __future__ import annotations

import pytest

from dimkit.plans import dimensions as d
from tests.oracle import assert_same, duck

CASES = [
    (d.customer_dim_scd2, d.CUSTOMER_DIM_SCD2_SQL),
    (d.artist_dim_scd2, d.ARTIST_DIM_SCD2_SQL),
    (d.scd2_backfill, d.SCD2_BACKFILL_SQL),
    (d.row_hash, d.ROW_HASH_SQL),
    (d.surrogate_keys, d.SURROGATE_KEYS_SQL),
    (d.customer_dim_as_of, d.CUSTOMER_DIM_AS_OF_SQL),
    (d.dimension_version_stats, d.DIMENSION_VERSION_STATS_SQL),
    (d.country_migration, d.COUNTRY_MIGRATION_SQL),
    (d.customer_change_detect, d.CUSTOMER_CHANGE_DETECT_SQL),
    (d.artist_change_detect, d.ARTIST_CHANGE_DETECT_SQL),
    (d.scd2_history_audit, d.SCD2_HISTORY_AUDIT_SQL),
    (d.audit_columns_query, d.AUDIT_COLUMNS_SQL),
    (d.customer_dim_scd2_columns, d.CUSTOMER_DIM_SCD2_COLUMNS_SQL),
    (d.artist_dim_scd2_null_unsafe, d.ARTIST_DIM_SCD2_NULL_UNSAFE_SQL),
    (d.customer_dim_hybrid, d.CUSTOMER_DIM_HYBRID_SQL),
    (d.customer_dim_expire_missing, d.CUSTOMER_DIM_EXPIRE_MISSING_SQL),
    (d.customer_type1_upsert, d.CUSTOMER_TYPE1_UPSERT_SQL),
    (d.snapshot_change_counts, d.SNAPSHOT_CHANGE_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, sf_odd, job, sql):
    assert_same(job(spark, sf_odd), duck(sql, sf_odd))


@pytest.mark.parametrize("job,sql", CASES[:4], ids=[c[0].__name__ for c in CASES[:4]])
def test_matches_sql_on_small(spark, sf_small, job, sql):
    assert_same(job(spark, sf_small), duck(sql, sf_small))


def test_history_is_sound(spark, sf_odd):
    audit = d.scd2_history_audit(spark, sf_odd).collect()
    assert audit and all(r["violations"] == 0 for r in audit)


def test_variant_laws(spark, sf_odd):
    """Column comparison finds every fingerprint change; null-unsafe never adds versions."""
    hashed = d.customer_dim_scd2(spark, sf_odd).select("customer_id", "eff_start_date")
    columns = d.customer_dim_scd2_columns(spark, sf_odd).select("customer_id", "eff_start_date")
    assert hashed.exceptAll(columns).count() == 0
    safe = d.artist_dim_scd2(spark, sf_odd).count()
    unsafe = d.artist_dim_scd2_null_unsafe(spark, sf_odd).count()
    assert unsafe <= safe
