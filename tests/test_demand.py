"""Periods of steady demand against every possible split. All rows are made up."""

from __future__ import annotations

import datetime as dt
from itertools import combinations
from math import log

import numpy as np
import pytest

from emporion.operators.demand import item_demand_changes, steady_periods

DAY = 86_400_000


def _best_split(views: list[int], penalty: float) -> list[tuple[int, int, int]]:
    """Tries all splits, fewer and earlier changes first."""
    best, found = None, None
    for n in range(len(views)):
        for cuts in combinations(range(1, len(views)), n):
            edges = [0, *cuts, len(views)]
            periods = [(a, b, sum(views[a:b])) for a, b in zip(edges, edges[1:])]
            total = sum(v * log(v / (b - a)) for a, b, v in periods if v) - penalty * n
            if best is None or total > best + 1e-9:
                best, found = total, periods
    return found


@pytest.mark.parametrize("penalty", [0.5, 2, 8])
def test_periods_equal_the_best_of_all_splits(penalty):
    random = np.random.default_rng(5)
    cases = [[3, 3, 0, 0, 3, 3, 0, 0, 3], [0, 0, 1], [1, 0, 0], [5], [1, 9, 1, 9, 1]]
    cases += [random.poisson(random.choice([0, 0.3, 4, 30], 10)).tolist() for _ in range(60)]
    cases = [x for x in cases if any(x)]
    for length, days in {(len(x), np.count_nonzero(x)) for x in cases}:
        own = np.array([x for x in cases if (len(x), np.count_nonzero(x)) == (length, days)])
        day = np.array([np.flatnonzero(x) for x in own])
        found = sorted(zip(*(x.tolist() for x in steady_periods(day, np.take_along_axis(own, day, 1), length, penalty))))
        assert found == [(i, *period) for i, x in enumerate(own.tolist()) for period in _best_split(x, penalty)]


def test_items_share_the_days_of_the_table(spark):
    rows = [(d * DAY + i, " View", 1) for d in range(10) for i in range(40 if d >= 6 else 2)]
    rows += [(3 * DAY, "view", 2), (4 * DAY, "addtocart", 3), (5 * DAY, "view", None), (None, "view", 4), (11 * DAY - 1, None, 2), (11 * DAY, "view", None)]
    found = item_demand_changes(spark.createDataFrame(rows, "timestamp long, event string, itemid long").repartition(3))
    first = dt.date(1970, 1, 1)
    day = [first + dt.timedelta(n) for n in range(12)]
    assert sorted(map(tuple, found.collect())) == [
        (1, day[0], day[5], 12, 2.0), (1, day[6], day[9], 160, 40.0), (1, day[10], day[11], 0, 0.0), (2, day[0], day[11], 1, 1 / 12)]


def test_no_events(spark):
    assert item_demand_changes(spark.createDataFrame([], "timestamp long, event string, itemid long")).count() == 0
