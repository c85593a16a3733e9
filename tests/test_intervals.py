"""Revenue intervals against all possible resamples, and against plain resampling of many orders."""

from itertools import product

import numpy as np
import pytest

from tests.fixtures import frames
from touchcredit.operators.intervals import LARGEST, channel_revenue_intervals, resampled_bounds


def within(low, high, sums):
    """Whether about 2.5 % of the sums lie beyond each bound."""
    near = 1e-9 * np.abs(sums).max()
    return (low <= high and (sums < low - near).mean() <= 0.05 and (sums <= low + near).mean() >= 0.005
            and (sums > high + near).mean() <= 0.05 and (sums >= high - near).mean() >= 0.005)


def test_intervals_match_all_resamples(spark):
    visits = [(f"s{i}", "u", "2026-11-01", "10:00", c, 0, 0, 0) for i, c in enumerate(["Radio", "Print", "Radio", "Fair"])]
    orders = [(str(i), "u", "2026-11-02", "10:00", r) for i, r in enumerate([10.0, 20.0, 400.0, 5.0, 0.0])]
    # Made-up credit: order 3 names an unknown session only, order 9 doesn't exist.
    credit = [("0", "s0", 0.5), ("0", "s2", 0.25), ("0", "s1", 0.25), ("1", "s1", 1.0), ("2", "s0", 1.0), ("3", "gone", 1.0),
              ("4", "s1", 1.0), ("9", "s3", 1.0)]
    s, _, c, cr = frames(spark, sessions=visits, conversions=orders, credit=credit)
    parts = {"Radio": [7.5, 0, 400, 0, 0], "Print": [2.5, 20, 0, 0, 0]}
    got = {r.channel_name: r for r in channel_revenue_intervals(cr, c, s).collect()}
    assert {k: (r.orders, r.ihc_revenue) for k, r in got.items()} == {"Radio": (2, 407.5), "Print": (3, 22.5)}
    for name, part in parts.items():
        sums = np.array([sum(x) for x in product(part, repeat=5)])
        assert within(got[name].low, got[name].high, sums)
    assert channel_revenue_intervals(cr.limit(0), c, s).count() == 0


@pytest.mark.parametrize("kind", ["equal", "even", "few large", "rare"])
def test_small_contributions_may_be_drawn_as_a_sum(kind):
    r, n = np.random.default_rng(7), 4000
    part = {"equal": np.full(n, 3.0), "even": r.uniform(0, 50, n), "few large": r.pareto(1.1, n),
            "rare": np.where(np.arange(n) < 500, r.exponential(9, n), 0)}[kind]
    given = np.sort(part[part > 0])[::-1]
    rest = given[LARGEST:]
    low, high = resampled_bounds(n, given[:LARGEST], len(rest), rest.sum(), (rest ** 2).sum())
    assert within(low, high, np.array([r.choice(part, n).sum() for _ in range(4000)]))
