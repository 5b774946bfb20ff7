"""Approximate, graph and basket analytics against exact or brute-force answers."""

from __future__ import annotations

import math

import numpy as np

from dimkit.plans import analytics
from dimkit.plans.store import Star
from tests.oracle import duck


def test_approx_buyers_within_error(spark, sf_odd):
    got = {(r["month"], r["billing_country"]): r["approx_buyers"]
           for r in analytics.approx_monthly_buyers(spark, sf_odd).collect()}
    exact = duck(analytics.EXACT_MONTHLY_BUYERS_SQL, sf_odd)
    assert len(got) == len(exact)
    for rec in exact.itertuples(index=False):
        country = None if rec.billing_country is None or (
            isinstance(rec.billing_country, float) and math.isnan(rec.billing_country)) \
            else rec.billing_country
        est = got[(rec.month.date() if hasattr(rec.month, "date") else rec.month, country)]
        assert abs(est - rec.buyers) <= max(0.05 * rec.buyers, 2)


def test_approx_quantiles_within_rank_error(spark, sf_odd):
    totals = duck(analytics.EXACT_YEAR_TOTALS_SQL, sf_odd)
    got = analytics.approx_total_quantiles(spark, sf_odd).collect()
    assert len(got) == 3 * totals["year"].nunique()
    for r in got:
        values = sorted(float(v) for v in totals[totals["year"] == r["year"]]["total"])
        n = len(values)
        target = math.ceil(r["p"] * n)
        positions = [i + 1 for i, v in enumerate(values) if abs(v - float(r["value"])) < 1e-9]
        assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9


def test_heavy_hitters_bounds(spark, sf_odd):
    exact = duck(analytics.EXACT_TRACK_LINES_SQL, sf_odd)
    total = int(exact["total"].iloc[0])
    counts = dict(zip(exact["track_id"], exact["lines"]))
    got = {r["track_id"]: r["approx_lines"]
           for r in analytics.heavy_hitter_tracks(spark, sf_odd).collect()}
    for track, lines in counts.items():
        if lines >= 0.01 * total:
            assert track in got
        if lines < 0.005 * total:
            assert track not in got
    for track, approx in got.items():
        assert abs(approx - counts[track]) <= 0.001 * total
