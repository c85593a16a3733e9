import pytest

from tests.fixtures import CONVERSIONS, DAY, SESSIONS, frames
from touchcredit.operators import journeys as J
from touchcredit.operators.model import phase_shares, redistribute
from touchcredit.operators.touchpoints import format_touchpoints, position_journeys
from touchcredit.sources.conform import conform_session_sources


def _journeys(spark, **kw):
    s, k, c, _ = frames(spark, **kw)
    return J.build_journeys(c, s, k)


def test_journey_rows_hours_and_converting_session(spark):
    rows = {(r.conv_id, r.session_id): r for r in position_journeys(_journeys(spark)).collect()}
    assert set(rows) == {("c1", "s1"), ("c1", "s2"), ("c2", "s3")}
    assert rows[("c1", "s1")].time_to_conv == 12.25 and rows[("c1", "s1")].conversion == 0
    assert rows[("c1", "s2")].time_to_conv == 1.5 and rows[("c1", "s2")].conversion == 1
    assert rows[("c2", "s3")].conversion == 1
    assert rows[("c1", "s1")].cost == 4.0


def test_model_credit_of_the_small_journey(spark):
    out = {(r.conv_id, r.session_id): r.ihc
           for r in phase_shares(position_journeys(_journeys(spark))).collect()}
    assert out[("c1", "s1")] == pytest.approx(22 / 45)
    assert out[("c1", "s2")] == pytest.approx(23 / 45)
    assert out[("c2", "s3")] == pytest.approx(1.0)


def test_journey_stats(spark):
    r = J.journey_stats(_journeys(spark)).first()
    assert (r.total_conversions, r.total_sessions, r.unique_users) == (2, 3, 2)
    assert r.avg_sessions_per_journey == 1.5
    assert r.channels == ["Podcast", "Price Comparison"]
    assert r.date_range == "2026-10-04 to 2026-10-05"
    assert (r.total_revenue, r.avg_revenue_per_conversion) == (115.5, 57.75)


def test_no_conversions_gives_empty_journeys_and_null_stats(spark):
    j = _journeys(spark, conversions=[])
    assert j.count() == 0
    r = J.journey_stats(j).first()
    assert (r.total_conversions, r.total_sessions, r.channels) == (0, 0, [])
    assert r.avg_sessions_per_journey is None and r.total_revenue is None and r.date_range is None


def test_earlier_order_does_not_reset_lookback(spark):
    conv = CONVERSIONS + [("c3", "u1", DAY, "14:00:00", 50.0)]
    pairs = {(r.conv_id, r.session_id) for r in _journeys(spark, conversions=conv).collect()}
    assert {("c3", "s1"), ("c3", "s2")} <= pairs


def test_session_at_the_order_second_belongs_and_one_second_later_does_not(spark):
    same = [SESSIONS[0], ("s2", "u1", DAY, "09:45:00", "Direct", 0, 1, 1), SESSIONS[2]]
    rows = {(r.conv_id, r.session_id): r.time_to_conv for r in _journeys(spark, sessions=same).collect()}
    assert rows[("c1", "s2")] == 0.0
    later = [SESSIONS[0], ("s2", "u1", DAY, "09:45:01", "Direct", 0, 1, 1), SESSIONS[2]]
    assert ("c1", "s2") not in {(r.conv_id, r.session_id) for r in _journeys(spark, sessions=later).collect()}


def test_ties_in_time_are_broken_by_session_id(spark):
    tied = [("s1", "u1", DAY, "08:15:00", "Podcast", 1, 0, 1), SESSIONS[1], SESSIONS[2]]
    flags = {r.session_id: r.conversion for r in position_journeys(_journeys(spark, sessions=tied)).collect()
             if r.conv_id == "c1"}
    assert flags == {"s1": 0, "s2": 1}


def test_invalid_time_leaves_every_journey(spark):
    bad = [("s1", "u1", DAY, "bad", "Podcast", 1, 0, 1), SESSIONS[1], SESSIONS[2]]
    assert "s1" not in {r.session_id for r in _journeys(spark, sessions=bad).collect()}


@pytest.mark.parametrize("date,time,ok", [
    ("2026-11-27", "12:30", "2026-11-27 12:30:00"),
    ("2026-11-27", "04:52:05.837", "2026-11-27 04:52:05"),
    ("2026-02-29", "10:00:00", None),
    ("2026-11-27", "12:30:00\n", None),
    ("2026-11-27", "12:30\n", None),
    ("2026-11-27\n", "12:30:00", None),
    ("2026-11-27", "24:00:00", None),
    ("2026-11-27", "9:5:3", None),
    ("2026-11-27", "  08:15:00", None),
    ("27.11.2026", "10:00:00", None),
    ("2026-11-3", "10:00:00", None),
    ("", "10:00:00", None),
])
def test_moment_parsing(spark, date, time, ok):
    from touchcredit.functions.timestamps import parse_moment
    got = spark.createDataFrame([(date, time)], "d string, t string").select(
        parse_moment("d", "t").cast("string").alias("ts")).first().ts
    assert got == ok


def test_date_range_rules(spark):
    s, k, c, _ = frames(spark)
    assert J.filter_conversion_dates(c, "2024-02-01", None).count() == 2  # lone bound ignored
    assert J.filter_conversion_dates(c, DAY, DAY).count() == 2
    assert J.filter_conversion_dates(c, "2026-10-06", "2026-10-31").count() == 0
    with pytest.raises(ValueError):
        J.filter_conversion_dates(c, "2024-02-01", "2024-01-01")
    with pytest.raises(ValueError):
        J.filter_conversion_dates(c, "2024-1-01", "2024-01-31")


def test_null_flag_is_an_error_when_formatting(spark):
    s, k, c, _ = frames(spark, sessions=[("s1", "u1", DAY, "08:00:00", "Podcast", None, 0, 1)])
    with pytest.raises(Exception, match="NULL holder_engagement"):
        format_touchpoints(position_journeys(J.build_journeys(c, s, k))).collect()


def test_redistribution_example_of_four_sessions(spark):
    sessions = [
        ("a1", "u9", DAY, "01:00:00", "Paid", 1, 0, 0),
        ("a2", "u9", DAY, "02:00:00", "Direct", 1, 0, 0),
        ("a3", "u9", DAY, "03:00:00", "SEO - Brand", 0, 1, 0),
        ("a4", "u9", DAY, "04:00:00", "Paid", 0, 1, 0),
    ]
    s, k, c, _ = frames(spark, sessions=sessions, conversions=[("c9", "u9", DAY, "05:00:00", 10.0)])
    rows = {r.session_id: r for r in redistribute(phase_shares(position_journeys(J.build_journeys(c, s, k)))).collect()}
    expect = {"a1": (0.72, 1.0, 0.0, 0.573333), "a2": (0.0, 0.0, 0.0, 0.0),
              "a3": (0.16, 0.0, 0.0, 0.053333), "a4": (0.12, 0.0, 1.0, 0.373333)}
    for sid, (i, h, cl, ihc) in expect.items():
        r = rows[sid]
        assert (r.initializer_share, r.holder_share, r.closer_share) == pytest.approx((i, h, cl))
        assert r.ihc == pytest.approx(ihc, abs=1e-6)


def test_labels_match_exactly(spark):
    near = [SESSIONS[0], ("s2", "u1", DAY, "09:00:00", "Direct Traffic", 0, 1, 1), SESSIONS[2]]
    s, k, c, _ = frames(spark, sessions=near)
    base = {r.session_id: r.ihc for r in phase_shares(position_journeys(J.build_journeys(c, s, k))).collect()}
    moved = {r.session_id: r.ihc for r in redistribute(phase_shares(position_journeys(J.build_journeys(c, s, k)))).collect()}
    assert base == pytest.approx(moved)
    exact = [SESSIONS[0], ("s2", "u1", DAY, "09:00:00", "Direct", 0, 1, 1), SESSIONS[2]]
    s, k, c, _ = frames(spark, sessions=exact)
    out = {r.session_id: r.ihc for r in redistribute(phase_shares(position_journeys(J.build_journeys(c, s, k)))).collect()}
    assert out["s1"] == pytest.approx(2 / 3) and out["s2"] == pytest.approx(1 / 3)


def test_conformance_sets_aside_nulls_and_conflicts(spark):
    raw = spark.createDataFrame([
        ("s1", "u1", DAY, "10:00:00", "Organic", 1, 0, 1),
        ("s1", "u1", DAY, "10:00:00", "Organic", 1, 0, 1),   # verbatim repeat: kept once
        ("s2", "u1", DAY, "11:00:00", "Paid", 0, 1, 1),
        ("s2", "u1", DAY, "11:00:00", "paid", 0, 1, 1),      # re-export with another label
        ("s3", None, DAY, "12:00:00", "Social", 1, 1, 0),    # NULL user
    ], "session_id string, user_id string, event_date string, event_time string, channel_name string, "
       "holder_engagement int, closer_engagement int, impression_interaction int")
    kept, quarantine = conform_session_sources(raw)
    assert [r.session_id for r in kept.collect()] == ["s1"]
    reasons = sorted((r.session_id, r.channel_name, r.reason) for r in quarantine.collect())
    assert reasons == [("s2", "Paid", "conflicting_key"), ("s2", "paid", "conflicting_key"),
                       ("s3", "Social", "null_column")]
