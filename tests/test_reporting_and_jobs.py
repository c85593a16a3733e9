import csv
import json
import os
import time

import pytest
from pyspark.sql import functions as F

from tests.fixtures import CONVERSIONS, DAY, EVE, frames, write_warehouse
from touchcredit.operators import reporting as R
from touchcredit.operators.responses import filter_ok_responses, flatten_responses, response_rejects
from touchcredit.plans import jobs
from touchcredit.plans.inputs import Inputs
from touchcredit.plans.queries import scorer_credit
from touchcredit.schemas import SCHEMAS
from touchcredit.sources.store import table_path


def _report_rows(df):
    return {(r.channel_name, r.date): (r.cost, r.ihc, r.ihc_revenue) for r in df.collect()}


def test_report_of_two_credited_sessions(spark, scratch_dir):
    sessions = [("s1", "u1", DAY, "10:00:00", "Organic", 1, 0, 0), ("s2", "u1", DAY, "11:00:00", "Paid", 0, 1, 0)]
    s, k, c, cr = frames(spark, sessions=sessions, costs=[("s1", 30.0), ("s2", 60.0)],
                         conversions=[("c1", "u1", DAY, "12:00:00", 600.0)],
                         credit=[("c1", "s1", 0.25), ("c1", "s2", 0.75)])
    rep = R.with_kpis(R.channel_daily_report(s, k, cr, c))
    got = {(r.channel_name, r.date): (r.cost, r.ihc, r.ihc_revenue, r.CPO, r.ROAS) for r in rep.collect()}
    assert got == {("Organic", DAY): (30.0, 0.25, 150.0, 120.0, 5.0), ("Paid", DAY): (60.0, 0.75, 450.0, 80.0, 7.5)}


def test_cost_counts_once_per_credit_row_by_default(spark):
    conv = CONVERSIONS + [("c3", "u1", DAY, "14:00:00", 50.0)]
    credit = [("c1", "s1", 0.5), ("c1", "s2", 0.5), ("c3", "s1", 0.5), ("c3", "s2", 0.5)]
    s, k, c, cr = frames(spark, conversions=conv, credit=credit)
    per_row = _report_rows(R.channel_daily_report(s, k, cr, c))
    per_session = _report_rows(R.channel_daily_report(s, k, cr, c, R.PER_SESSION))
    assert per_row[("Podcast", EVE)][0] == 8.0
    assert per_session[("Podcast", EVE)][0] == 4.0


def test_uncredited_groups_stay_with_infinite_cpo(spark):
    s, k, c, cr = frames(spark, conversions=[])
    rep = R.with_kpis(R.channel_daily_report(s, k, cr, c)).collect()
    assert len(rep) == 4
    assert all(r.ihc == 0.0 and r.CPO == float("inf") and r.ROAS == 0.0 for r in rep)


def test_run_attribution_twice_changes_nothing(spark, scratch_dir):
    root = write_warehouse(spark, os.path.join(scratch_dir, "wh"))
    out = os.path.join(scratch_dir, "out")
    first = _report_rows(jobs.run_attribution(spark, root, output=out))
    credit_rows = Inputs(spark, root).raw("attribution_customer_journey").count()
    second = _report_rows(jobs.run_attribution(spark, root, output=out))
    assert Inputs(spark, root).raw("attribution_customer_journey").count() == credit_rows == 3
    assert first == second
    assert sum(v[1] for v in first.values()) == pytest.approx(2.0)
    assert len([f for f in os.listdir(out) if f.endswith(".csv")]) == 2


def test_rerun_does_not_rescore_credited_orders(spark, scratch_dir):
    root = write_warehouse(spark, os.path.join(scratch_dir, "wh"))
    jobs.run_attribution(spark, root)
    # An earlier session of u1 appears after the run.
    more = spark.createDataFrame([("s0", "u1", DAY, "09:00:00", "Email", 1, 0, 0)], SCHEMAS["session_sources"])
    more.write.mode("append").parquet(table_path(root, "session_sources"))
    jobs.run_attribution(spark, root)
    credit = Inputs(spark, root).credit.where("conv_id = 'c1'").collect()
    assert {r.session_id for r in credit} == {"s1", "s2"}
    assert sum(r.ihc for r in credit) == pytest.approx(1.0)


def test_invalid_range_is_rejected_before_any_write(spark, scratch_dir):
    root = write_warehouse(spark, os.path.join(scratch_dir, "wh"))
    with pytest.raises(ValueError):
        jobs.run_attribution(spark, root, start_date="2024-02-01", end_date="2024-01-01")
    assert Inputs(spark, root).raw("attribution_customer_journey").count() == 0


def test_upsert_keeps_other_rows_and_is_idempotent(spark, scratch_dir):
    stored = [("Organic", DAY, 1.0, 1.0, 1.0), ("Organic", "2023-12-31", 9.0, 9.0, 9.0), ("Email", DAY, 7.0, 0.0, 0.0)]
    root = write_warehouse(spark, os.path.join(scratch_dir, "wh"), report=stored)
    fresh = spark.createDataFrame([("Organic", DAY, 2.0, 0.5, 50.0), ("Paid", DAY, 3.0, 0.5, 60.0)],
                                  SCHEMAS["channel_reporting"])
    once = _report_rows(jobs.upsert_channel_report(spark, root, fresh))
    twice = _report_rows(jobs.upsert_channel_report(spark, root, fresh))
    assert once == twice == {
        ("Organic", DAY): (2.0, 0.5, 50.0), ("Paid", DAY): (3.0, 0.5, 60.0),
        ("Organic", "2023-12-31"): (9.0, 9.0, 9.0), ("Email", DAY): (7.0, 0.0, 0.0),
    }


def test_append_is_all_or_nothing(spark, scratch_dir):
    root = write_warehouse(spark, os.path.join(scratch_dir, "wh"), credit=[("c1", "s1", 1.0)])
    bad = spark.createDataFrame([("c2", "s3", 1.0), ("c1", "s1", 1.0)], SCHEMAS["attribution_customer_journey"])
    r = jobs.append_attribution(spark, root, bad).first()
    assert (r.outcome, r.conflicting_pairs, r.rows_after) == ("failed", 1, 1)
    good = spark.createDataFrame([("c2", "s3", 1.0)], SCHEMAS["attribution_customer_journey"])
    r = jobs.append_attribution(spark, root, good).first()
    assert (r.outcome, r.conflicting_pairs, r.rows_after) == ("appended", 0, 2)
    empty = spark.createDataFrame([], SCHEMAS["attribution_customer_journey"])
    assert jobs.append_attribution(spark, root, empty).first().outcome == "appended"


def _responses(spark):
    ok = json.dumps({"statusCode": 200, "value": [{"conversion_id": "c1", "session_id": "s1", "ihc": 0.5},
                                                  {"conversion_id": "c1", "session_id": "s2", "ihc": 0.5}]})
    rows = [
        (1, 1, 1, "2024-01-02 10:00:00", 1, ok, None),
        (1, 1, 1, "2024-01-02 10:00:00", 1, ok, None),                      # replayed copy
        (2, 1, 2, "2024-01-02 10:05:00", 1, '{"statusCode": 500, "value": []}', None),
        (3, 1, 3, "2024-01-02 10:06:00", 2, '{"statusCode": 200, "value": [', None),  # cut short
        (4, 1, 4, "2024-01-02 11:00:00", 3, None, "ConnectionError: reset (attempt 3 of 3)"),
        (5, 1, 5, "2024-01-02 11:30:00", 1, '{"statusCode": "200", "value": []}', None),
    ]
    return spark.createDataFrame(rows, "response_id long, run_id long, batch_id int, received_at string, "
                                       "attempts int, body string, error string").withColumn(
        "received_at", F.col("received_at").cast("timestamp_ntz"))


def test_response_acceptance_and_reasons(spark):
    r = _responses(spark)
    assert [(x.response_id, x.entries) for x in filter_ok_responses(r).collect()] == [(1, 2)]
    rejects = sorted((x.response_id, x.reason, x.status_code) for x in response_rejects(r).collect())
    assert rejects == [(2, "bad_status", 500), (3, "malformed", None), (4, "no_response", None), (5, "malformed", None)]
    assert flatten_responses(r).count() == 2


def test_run_records_set_aside_rows_once(spark, scratch_dir):
    sessions = [("s1", "u1", DAY, "10:00:00", "Organic", 1, 0, 1), ("s1", "u1", DAY, "10:00:00", "organic", 1, 0, 1),
                ("s2", "u1", DAY, "11:00:00", None, 0, 1, 1), ("s3", "u2", DAY, "12:00:00", "Social", 1, 1, 0)]
    root = write_warehouse(spark, os.path.join(scratch_dir, "wh"), sessions=sessions)
    jobs.run_attribution(spark, root)
    jobs.run_attribution(spark, root)
    q = jobs.record_quarantine(spark, root).collect()
    assert sorted((r.table_name, r.reason) for r in q) == [
        ("session_sources", "conflicting_key"), ("session_sources", "conflicting_key"),
        ("session_sources", "null_column")]
    assert all(json.loads(r.row)["session_id"] in ("s1", "s2") for r in q)


def test_statistics_job_warns_about_nulls(spark, scratch_dir, caplog):
    sessions = [("s1", "u1", DAY, "08:00:00", "Podcast", None, 0, 1), ("s3", "u2", DAY, "05:00:00", "Direct", 1, 1, 0)]
    root = write_warehouse(spark, os.path.join(scratch_dir, "wh"), sessions=sessions)
    with caplog.at_level("WARNING"):
        stats = jobs.run_journey_stats(spark, root).first()
    assert "holder_engagement has 1 NULL" in caplog.text
    assert stats.total_conversions == 1


def test_run_without_orders_still_writes_the_report(spark, scratch_dir):
    root = write_warehouse(spark, os.path.join(scratch_dir, "wh"), conversions=[])
    rows = jobs.run_attribution(spark, root, output=os.path.join(scratch_dir, "out")).collect()
    assert len(rows) == 4
    assert all(r.ihc == 0.0 and r.CPO == float("inf") for r in rows)
    assert Inputs(spark, root).raw("attribution_customer_journey").count() == 0


def test_append_can_skip_conflicts(spark, scratch_dir):
    root = write_warehouse(spark, os.path.join(scratch_dir, "wh"), credit=[("c1", "s1", 1.0)])
    rows = spark.createDataFrame([("c2", "s3", 1.0), ("c1", "s1", 1.0), ("c1", "s2", 0.5), ("c1", "s2", 0.4)],
                                 SCHEMAS["attribution_customer_journey"])
    r = jobs.append_attribution(spark, root, rows, on_conflict="ignore").first()
    assert (r.outcome, r.conflicting_pairs, r.rows_after) == ("appended", 2, 2)
    assert {(x.conv_id, x.session_id) for x in Inputs(spark, root).credit.collect()} == {("c1", "s1"), ("c2", "s3")}


def test_scan_reads_other_formats_by_column_name(spark, scratch_dir):
    from touchcredit.sources.store import scan_table
    root = os.path.join(scratch_dir, "csv")
    os.makedirs(root)
    with open(os.path.join(root, "session_costs.csv"), "w") as f:
        f.write("cost,session_id\n1.5,s1\n,s2\nn/a,s3\n")
    got = sorted((r.session_id, r.cost) for r in scan_table(spark, root, "session_costs", fmt="csv").collect())
    assert got == [("s1", 1.5), ("s2", None), ("s3", None)]


def test_offers_for_pairs_with_conflicting_rows_count_once(spark, scratch_dir):
    root = write_warehouse(spark, os.path.join(scratch_dir, "wh"), credit=[("c1", "s1", 0.2), ("c1", "s1", 0.3)])
    _responses(spark).write.parquet(table_path(root, "scorer_responses"))
    expected = [("c1", "s1", 0.5), ("c1", "s2", 0.5)]
    assert sorted(map(tuple, scorer_credit(spark, root).collect())) == expected
    for _ in range(2):  # loading the archive again changes nothing
        assert sorted(map(tuple, jobs.ingest_scorer_responses(spark, root).collect())) == expected
        assert Inputs(spark, root).raw("attribution_customer_journey").count() == 3
