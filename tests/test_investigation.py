"""Late money, alert excess, standings, expected goals, drift and cup goalscorers."""

import math
import os

import numpy as np
import pytest
from matchguard.operators import drift, goal_model, standings
from matchguard.plans import cup


def test_rates_with_extreme_goals():
    home, away = goal_model.fit_rates(np.array([0, 1, 2]), np.array([1, 2, 0]), np.array([1, 1, 300]), np.array([0, 40, 0]), np.array([0, 0, 900]))
    assert np.isfinite(home).all() and np.isfinite(away).all() and abs(away[2] - 3) < 0.1


def test_teams_above_counts_better_places_of_earlier_days():
    rng = np.random.default_rng(1)
    day, place, change = rng.integers(0, 37, 300), rng.integers(0, 9, 300), rng.integers(-1, 2, 300)
    expected = [change[(day <= d) & (place < p)].sum() for d, p in zip(day, place)]
    assert standings.teams_above(day, place, change).tolist() == expected
