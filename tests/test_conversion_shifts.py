"""Stretches of steady conversion equal the best of all possible cuts."""

from __future__ import annotations

import itertools

import numpy as np

from shoplens import jobs
from shoplens.plans.shifts import steady_stretches

from .conftest import scale_dir


def all_cuts(visits: list[int], orders: list[int]) -> list[int]:
    """The best cut by trying every one."""
    days, found = len(visits), []
    for n in range(days):
        for later in itertools.combinations(range(1, days), n):
            starts = [0, *later]
            value = -2 * np.log(days) * n
            for first, end in zip(starts, [*later, days]):
                sold, seen = sum(orders[first:end]), sum(visits[first:end])
                value += sold * np.log(sold / seen) if sold else 0
            found.append((value, n, starts))
    best = max(value for value, _, _ in found)
    return min((n, starts) for value, n, starts in found if value >= best - 1e-6)[1]


def test_equals_the_best_of_all_cuts():
    rng = np.random.default_rng(5)
    for _ in range(60):
        days = int(rng.integers(1, 11))
        visits = rng.integers(1, 400, days)
        orders = rng.binomial(visits, np.where(np.arange(days) < days // 2, 0.02, 0.2))
        assert steady_stretches(visits, orders) == all_cuts(visits.tolist(), orders.tolist())
    # Days without orders and equal cuts.
    for orders in ([0, 0, 0, 0], [0, 9, 0, 9], [9, 0, 0, 9], [5, 5, 5, 5], [12, 1, 1, 12]):
        assert steady_stretches(np.full(4, 10), np.array(orders)) == all_cuts([10] * 4, orders)


def test_finds_planted_shifts_and_none_in_steady_days():
    rng = np.random.default_rng(8)
    visits = rng.integers(300, 500, 700)
    rate = np.repeat([0.03, 0.06, 0.045], [200, 300, 200])
    starts = steady_stretches(visits, rng.binomial(visits, rate))
    assert len(starts) == 3 and abs(starts[1] - 200) <= 3 and abs(starts[2] - 500) <= 12
    assert steady_stretches(visits, rng.binomial(visits, 0.05)) == [0]


def test_stretches_cover_each_channel_without_gaps(spark, duck_sf001):
    rows = jobs.conversion_shift_dates(spark, scale_dir("sf0.01")).collect()
    total = duck_sf001.execute("SELECT count(*) FROM website_sessions").fetchone()[0]
    assert sum(r.sessions for r in rows) == total
    channels = {}
    for row in sorted(rows, key=lambda r: r.start_date):
        assert row.start_date <= row.end_date
        last = channels.get((row.utm_source, row.utm_campaign))
        assert last is None or last < row.start_date
        channels[row.utm_source, row.utm_campaign] = row.end_date
