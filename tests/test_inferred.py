"""Loads with placeholder customers against their SQL."""

from __future__ import annotations

from dimkit.plans.inferred import INFERRED_MEMBER_LOAD_SQL, inferred_member_load
from tests.oracle import assert_same, duck


def test_placeholders_match_sql_and_have_keys_of_their_own(spark, sf_odd):
    got = inferred_member_load(spark, sf_odd).checkpoint()
    want = duck(INFERRED_MEMBER_LOAD_SQL, sf_odd)
    assert_same(got.drop("customer_key"), want)
    assert got.count() == got.filter("customer_key > 0").select("customer_key").distinct().count()
    assert (want.is_inferred == "Y").any() and want.fact_lines.sum() > 0
