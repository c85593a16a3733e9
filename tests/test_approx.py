"""Approximate queries against exact values, within their stated error bounds."""

import pytest

from tests import oracle
from touchcredit.plans import queries
from touchcredit.plans.sql import CONFORMED


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def root(request):
    return oracle.data_dir(request.param)


def test_journey_stats_within_two_percent(spark, root):
    rows, convs, users = oracle.duck(root).execute(
        CONFORMED + "SELECT count(*), count(DISTINCT conv_id), count(DISTINCT user_id) FROM j").fetchall()[0]
    r = queries.approx_journey_stats(spark, root).first()
    assert r.total_sessions == rows
    assert abs(r.approx_conversions - convs) <= 0.02 * convs
    assert abs(r.approx_users - users) <= 0.02 * users
    assert r.approx_sessions_per_journey == pytest.approx(rows / r.approx_conversions)
