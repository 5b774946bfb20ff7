"""Prediction jobs on planted patterns that they have to find, and on the odd tables."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from dimkit.plans import forecast
from dimkit.plans.store import Star


def test_forecast_follows_trend_and_season():
    months = np.arange(60)
    series = 200 + 2 * months + 50 * np.sin(months * np.pi / 6) + np.random.default_rng(6).normal(0, 3, 60)
    guess, spread = forecast.project(series[:48])
    assert np.abs(guess - series[48:]).mean() < 0.7 * np.abs(series[36:48] - series[48:]).mean()
    assert (np.diff(spread) >= 0).all()
    assert forecast.project(np.array([4.0, 6.0]))[0].tolist() == [5.0] * 12
