"""Skew handling and plan shape: results must not depend on how work is split."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests import oracle
from touchcredit.operators import journeys as J
from touchcredit.operators import responses as S
from touchcredit.operators.model import phase_shares, redistribute
from touchcredit.operators.ordering import global_offsets, with_journey_positions
from touchcredit.operators.touchpoints import position_journeys
from touchcredit.plans import inputs
from touchcredit.plans.inputs import Inputs
from touchcredit.schemas import JOURNEY_ORDER
from touchcredit.sources import conform


def _sorted(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_hot_users_are_sliced_without_changing_journeys(spark):
    i = Inputs(spark, oracle.data_dir("sf0.001"))
    plain = J.build_journeys(i.conversions, i.sessions, i.costs)
    sliced = J.build_journeys(i.conversions, i.sessions, i.costs, hot_user_pairs=5)
    hot = J.hot_users(i.conversions, i.sessions, 5)
    assert hot.where("_session_slices > 1 AND _order_slices > 1").count() > 0
    cols = ["conv_id", "session_id", "time_to_conv", "cost"]
    assert _sorted(plain, cols) == _sorted(sliced, cols)


def test_a_user_with_many_orders_and_few_sessions_is_spread(spark):
    conv = spark.range(600).selectExpr("concat('c', id) AS conv_id", "'u' AS user_id", "'2024-01-02' AS conv_date",
                                       "'10:00:00' AS conv_time", "1.0D AS revenue")
    sess = spark.range(60).selectExpr(
        "concat('s', id) AS session_id", "'u' AS user_id", "'2024-01-01' AS event_date", "'10:00:00' AS event_time",
        "'Email' AS channel_name", "1 AS holder_engagement", "1 AS closer_engagement", "1 AS impression_interaction")
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled",
                                             "spark.sql.autoBroadcastJoinThreshold")}
    for k, v in zip(before, ("64", "false", "-1")):
        spark.conf.set(k, v)
    try:
        rows = J.build_journeys(conv, sess, None, hot_user_pairs=1000)
        tasks = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
        pairs = rows.select("conv_id", "session_id").distinct().count()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(tasks) == pairs == 36_000
    assert max(tasks) < 36_000 / 4


def test_positioned_rows_carry_only_what_scoring_needs(spark):
    rows = Inputs(spark, oracle.data_dir("sf0.001")).touchpoint_rows()
    assert len(rows.columns) == 8 and "session_costs" not in _plan(rows)


def test_positions_hold_when_one_journey_spans_many_partitions(spark):
    # One order with 3000 sessions, cut over 16 range partitions, plus small ones.
    rows = spark.range(3000).select(
        F.lit("c_big").alias("conv_id"), F.lit("2024-01-01").alias("event_date"),
        F.format_string("%02d:%02d:%02d", (F.col("id") / 3600).cast("int") % 24,
                        (F.col("id") / 60).cast("int") % 60, F.col("id") % 60).alias("event_time"),
        F.format_string("s%05d", F.col("id")).alias("session_id"),
    ).unionByName(spark.range(50).select(
        F.format_string("c%03d", F.col("id") % 7).alias("conv_id"), F.lit("2024-01-02").alias("event_date"),
        F.lit("10:00:00").alias("event_time"), F.format_string("t%03d", F.col("id")).alias("session_id"),
    ))
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = with_journey_positions(rows)
        assert got.select("_part").distinct().count() > 8
        w = Window.partitionBy("conv_id").orderBy(*JOURNEY_ORDER[1:])
        want = rows.select(
            "conv_id", "session_id", F.row_number().over(w).alias("position"),
            F.count(F.lit(1)).over(Window.partitionBy("conv_id")).alias("journey_length"),
            F.row_number().over(Window.orderBy(*JOURNEY_ORDER)).alias("global_position"),
        )
        cols = ["conv_id", "session_id", "position", "journey_length", "global_position"]
        assert _sorted(got, cols) == _sorted(want, cols)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_model_does_not_depend_on_partitioning(spark):
    i = Inputs(spark, oracle.data_dir("sf0.001"))
    base = {(r.conv_id, r.session_id): r.ihc for r in i.model_rows.collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = {(r.conv_id, r.session_id): r.ihc
                 for r in redistribute(phase_shares(Inputs(spark, oracle.data_dir("sf0.001")).positioned)).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert base.keys() == other.keys()
    assert all(abs(base[k] - other[k]) < 1e-12 for k in base)
    per_order = {}
    for (c, _), v in base.items():
        per_order[c] = per_order.get(c, 0.0) + v
    assert all(abs(v - 1.0) < 1e-9 for v in per_order.values())


def test_the_model_writes_journey_rows_once(spark, monkeypatch):
    written, checkpoint = [], type(spark.range(1)).checkpoint

    def counted(df, *args, **options):
        out = checkpoint(df, *args, **options)
        written.append(out.count())
        return out

    i = Inputs(spark, oracle.data_dir("sf0.001"))
    monkeypatch.setattr(type(spark.range(1)), "checkpoint", counted)
    rows = i.model_rows.count()
    assert sum(n >= rows for n in written) == 0


def test_the_model_leaves_journeys_in_the_tasks_of_their_join(spark):
    i = Inputs(spark, oracle.data_dir("sf0.001"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        journeys, model = i.model_journeys(), i.model_rows
        assert _plan(model).count("hashpartitioning") == _plan(journeys).count("hashpartitioning") > 0
        assert "rangepartitioning" not in _plan(model)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_the_model_credits_journeys_that_the_join_has_cut(spark):
    i = Inputs(spark, oracle.data_dir("sf0.001"))
    cut = J.build_journeys(i.conversions, i.sessions, None, hot_user_pairs=5, in_tasks=True)
    assert cut.where("_spread").count() > 0 and cut.where("NOT _spread").count() > 0
    assert cut.groupBy("conv_id").agg(F.countDistinct("_task").alias("n")).where("n > 1").count() > 0
    cols = ["conv_id", "session_id", "position", "journey_length", "conversion", "ihc"]
    got, want = (_sorted(redistribute(phase_shares(position_journeys(rows))), cols) for rows in (cut, i.touchpoint_rows()))
    assert [r[:5] for r in got] == [r[:5] for r in want]
    assert all(abs(a[5] - b[5]) < 1e-12 for a, b in zip(got, want))


@pytest.mark.parametrize("few", [0, 100])
def test_kept_tables_conform_like_others(spark, monkeypatch, few):
    monkeypatch.setattr(conform, "FEW_KEYS", few)
    raw = spark.createDataFrame(
        [("a", 1.0), ("a", 1.0), ("b", 1.0), ("b", 2.0), ("b", 2.0), ("c", None), ("c", None), (None, 3.0)],
        "session_id string, cost double")
    for keep in (False, True):
        kept, aside = conform.conform_session_costs(raw, keep)
        assert sorted(map(tuple, kept.collect())) == [("a", 1.0), ("c", None)]
        assert sorted(map(tuple, aside.collect()), key=str) == [
            ("b", 1.0, "conflicting_key"), ("b", 2.0, "conflicting_key"), (None, 3.0, "null_column")]


def test_tables_read_several_times_are_not_written_for_it(spark, monkeypatch):
    written, checkpoint = [], type(spark.range(1)).checkpoint

    def counted(df, *args, **options):
        out = checkpoint(df, *args, **options)
        written.append(out.count())
        return out

    monkeypatch.setattr(type(spark.range(1)), "checkpoint", counted)
    i = Inputs(spark, oracle.data_dir("sf0.001"), keep=True)
    rows = i.sessions.count()
    assert i.costs.count() and i.credit.count()
    assert sum(written) < rows / 10


@pytest.mark.parametrize("keep", [False, True])
def test_a_missing_cost_conflicts_with_a_known_one(spark, keep):
    costs = [("a", None), ("a", None), ("b", None), ("b", 1.0), ("c", 1.0), ("c", 1.0), ("d", 1.0), ("d", 2.0), ("e", 3.0)]
    out = conform.conform_session_costs(spark.createDataFrame(costs, "session_id string, cost double"), keep)
    assert _sorted(out.kept, ["session_id"]) == [("a",), ("c",), ("e",)]
    assert {tuple(r) for r in out.kept.collect()} == {("a", None), ("c", 1.0), ("e", 3.0)}
    conflicts = {(b, c, "conflicting_key") for b, c in [("b", None), ("b", 1.0), ("d", 1.0), ("d", 2.0)]}
    assert {tuple(r) for r in out.quarantine.collect()} == conflicts


def test_visits_after_a_period_are_not_read(spark):
    i = Inputs(spark, oracle.data_dir("sf0.001"), keep=True)
    rows = i.journeys("2026-11-01", "2026-11-10", costs=False)
    assert re.search(r"event_date#\d+ <= 2026-11-10", _plan(rows))
    every = i.journeys(costs=False).where("conv_date BETWEEN '2026-11-01' AND '2026-11-10'")
    assert _sorted(rows, ["conv_id", "session_id"]) == _sorted(every, ["conv_id", "session_id"]) != []


def test_an_audit_of_nulls_moves_marks_instead_of_values(spark):
    i = Inputs(spark, oracle.data_dir("sf0.001"))
    whole, marks = (J.raw_journeys(i.as_stored("conversions"), i.as_stored("session_sources"), marks=m) for m in (False, True))
    assert dict(marks.dtypes)["channel_name"] == "boolean" and whole.columns == marks.columns
    nulls = [F.count_if(F.col(c).isNull()) for c in whole.columns]
    assert whole.agg(*nulls).first() == marks.agg(*nulls).first()


def test_global_offsets_number_rows_in_order(spark):
    df = spark.range(1000).select(F.format_string("k%04d", (F.col("id") * 7919) % 1000).alias("k"), F.lit(2).alias("w"))
    got = sorted((r.k, r.offset) for r in global_offsets(df, ["k"], "w").collect())
    assert [o for _, o in got] == [2 * n for n in range(1000)]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_journey_join_is_an_equi_join_and_stays_in_the_jvm(spark):
    i = Inputs(spark, oracle.data_dir("sf0.001"))
    plan = _plan(i.journeys())
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_filters_and_columns_reach_the_scan(spark):
    i = Inputs(spark, oracle.data_dir("sf0.001"))
    plan = _plan(J.filter_conversion_dates(i.raw("conversions"), "2026-12-01", "2026-12-07"))
    assert "PushedFilters: [IsNotNull(conv_date), GreaterThanOrEqual(conv_date,2026-12-01)" in plan
    report = i.raw("session_sources").select("channel_name")
    assert "ReadSchema: struct<channel_name:string>" in _plan(report)


def test_bodies_are_parsed_once(spark):
    flat = S.flatten_responses(Inputs(spark, oracle.data_dir("sf0.001")).responses)
    assert flat._jdf.queryExecution().optimizedPlan().toString().count("parseJson(") == 1


def test_journeys_of_some_orders_move_only_their_buyers_sessions(spark, monkeypatch):
    i = Inputs(spark, oracle.data_dir("sf0.001"))
    some = i.conversions.where("pmod(hash(conv_id), 10) = 0").select("conv_id")
    few = i.journeys(only=some)
    monkeypatch.setattr(inputs, "FEW_USERS", 0)
    many = i.journeys(only=some)
    assert "LeftSemi" in _plan(few) and "LeftSemi" not in _plan(many)
    cols = ["conv_id", "session_id", "cost"]
    assert _sorted(few, cols) == _sorted(many, cols) != []
