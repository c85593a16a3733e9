"""Jobs that replace the stored credit of some orders, and the export of requests."""

import json
import os

import pytest

from tests.fixtures import write_warehouse
from touchcredit.plans import jobs
from touchcredit.plans.inputs import Inputs
from touchcredit.schemas import SCHEMAS
from touchcredit.sources import store
from touchcredit.sources.store import scan_table

CREDIT, OFFERS = "attribution_customer_journey", "scorer_credit_offers"


def visit(i, user, day, channel="Radio"):
    return (f"v{i}", user, f"2026-11-{day:02}", "08:00:00", channel, 0, 0, 0)


def order(i, user, day):
    return (str(i), user, f"2026-11-{day:02}", "20:00:00", 10.0 * i)


# Made-up customers: order 3 lies outside the period, order 4 has no visit before it.
TABLES = dict(
    sessions=[visit(1, "ann", 2), visit(2, "ann", 3, "Print"), visit(3, "bea", 5), visit(4, "cid", 20)],
    costs=[("v1", 1.0)], conversions=[order(1, "ann", 4), order(2, "bea", 6), order(3, "cid", 21), order(4, "dot", 5)],
    # Order 1 has set-aside rows, order 4 and the unknown order 9 keep what they have.
    credit=[("1", "v1", 0.9), ("1", "v2", 0.3), ("1", "v2", 0.4), ("3", "v4", 1.0), ("4", "v1", 0.5), ("9", "v1", 0.2)])


def stored(spark, root):
    store.finish_switch(spark, root, CREDIT)
    return sorted(tuple(r) for r in scan_table(spark, root, CREDIT).collect())


def sums(spark, root):
    out = {}
    for r in Inputs(spark, root).credit.collect():
        out[r.conv_id] = out.get(r.conv_id, 0) + r.ihc
    return {k: round(v, 9) for k, v in out.items()}


def test_backfill_replaces_all_credit_of_the_period(spark, scratch_dir):
    root = write_warehouse(spark, f"{scratch_dir}/wh", **TABLES)
    offers = [("1", "v3", 0.7, None, 1, 1), ("9", "v2", 0.1, None, 1, 2)]
    spark.createDataFrame(offers, SCHEMAS[OFFERS]).write.parquet(store.table_path(root, OFFERS))
    first = sorted(jobs.reattribute_period(spark, root, "2026-11-01", "2026-11-10", f"{scratch_dir}/out").collect())
    assert sums(spark, root) == {"1": 1.0, "2": 1.0, "3": 1.0, "4": 0.5, "9": 0.3}
    assert [r for r in stored(spark, root) if r[0] in "349"] == [("3", "v4", 1.0), ("4", "v1", 0.5), ("9", "v1", 0.2)]
    assert sum(f.endswith(".csv") for f in os.listdir(f"{scratch_dir}/out")) == 1
    again = stored(spark, root)
    assert sorted(jobs.reattribute_period(spark, root, "2026-11-01", "2026-11-10").collect()) == first
    assert stored(spark, root) == again


def test_backfill_checks_its_bounds_before_any_write(spark, scratch_dir):
    root = f"{scratch_dir}/nothing"
    for bounds in [(None, "2026-11-01"), ("2026-11-02", "2026-11-01"), ("2026-11-31", "2026-12-01"), (None, None)]:
        with pytest.raises(ValueError):
            jobs.reattribute_period(spark, root, *bounds)
    assert not os.path.exists(root)


def test_a_cut_backfill_ends_like_a_whole_one(spark, scratch_dir, monkeypatch):
    """The job dies at each of its moves in turn; the credit is then the old or the new one, and a rerun completes it."""
    whole = write_warehouse(spark, f"{scratch_dir}/whole", **TABLES)
    before = stored(spark, whole)
    jobs.reattribute_period(spark, whole, "2026-11-01", "2026-11-10")
    after, rename = stored(spark, whole), store._rename
    for step in (1, 2, 3):
        root, calls = write_warehouse(spark, f"{scratch_dir}/cut{step}", **TABLES), []

        def failing(*args):
            calls.append(args)
            if len(calls) == step:
                raise OSError("made up for the test")
            rename(*args)

        monkeypatch.setattr(store, "_rename", failing)
        with pytest.raises(OSError):
            jobs.reattribute_period(spark, root, "2026-11-01", "2026-11-10")
        monkeypatch.setattr(store, "_rename", rename)
        assert stored(spark, root) in (before, after)
        jobs.reattribute_period(spark, root, "2026-11-01", "2026-11-10")
        assert stored(spark, root) == after


def test_repair_mends_broken_orders_only(spark, scratch_dir):
    entries = [{"conversion_id": "2", "session_id": "v3", "ihc": 0.6}, {"conversion_id": "2", "session_id": "v4", "ihc": 0.4}]
    responses = [(1, 1, 1, None, 1, json.dumps({"statusCode": 200, "value": entries}), None), (2, 1, 2, None, 3, None, "down")]
    root = write_warehouse(spark, f"{scratch_dir}/wh", **TABLES, responses=responses)
    for _ in range(2):
        credit = {(r.conv_id, r.session_id): r.ihc for r in jobs.repair_scorer_credit(spark, root).collect()}
        # Order 1 lacked a row, a session of order 2 isn't in its journey; 4 and 9 have no journey.
        assert {k: v for k, v in credit.items() if k[0] in "2349"} == {
            ("2", "v3"): 1.0, ("3", "v4"): 1.0, ("4", "v1"): 0.5, ("9", "v1"): 0.2}
        assert credit["1", "v1"] + credit["1", "v2"] == pytest.approx(1.0)
    assert [r.reason for r in jobs.stored_rejects(spark, root).collect()] == ["no_response"]


def test_exported_touchpoints_read_back_unchanged(spark, scratch_dir):
    labels = [" Radio ", 'a "quoted"\nname', "Zürich\r\n  \\n", "", "tab\t"]
    sessions = [visit(i, "ann", 2 + i, label) for i, label in enumerate(labels)]
    root = write_warehouse(spark, f"{scratch_dir}/wh", sessions=sessions, costs=[], conversions=[order(1, "ann", 9)])
    path = f"{scratch_dir}/requests"
    for _ in range(2):
        rows = sorted(jobs.export_touchpoints(spark, root, path, batch_size=3).collect(), key=lambda r: r.session_id)
        assert [r.channel_label for r in rows] == labels and [r.position for r in rows] == [1, 2, 3, 1, 2]
        assert [r.conversion for r in rows] == [0, 0, 0, 0, 1]
    lines = [json.loads(r.value) for r in spark.read.text(path).collect()]
    assert sorted(len(x["customer_journeys"]) for x in lines) == [2, 3]
    assert all(set(x["redistribution_parameter"]) == {"initializer", "holder", "closer"} for x in lines)
    jobs.run_attribution(spark, root)
    assert jobs.export_touchpoints(spark, root, path).count() == 0 and spark.read.text(path).count() == 0
