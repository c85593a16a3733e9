"""Stored tables survive jobs that fail at any step of a replacement."""

import pytest

from tests.fixtures import write_warehouse
from touchcredit.plans import jobs
from touchcredit.schemas import SCHEMAS
from touchcredit.sources import store

CREDIT, REPORT = "attribution_customer_journey", "channel_reporting"


def credit(spark, *shares):
    return spark.createDataFrame([("1", f"s{i}", x) for i, x in enumerate(shares)], SCHEMAS[CREDIT])


def shares(spark, root):
    store.finish_switch(spark, root, CREDIT)
    return sorted(r.ihc for r in store.scan_table(spark, root, CREDIT).collect())


def test_appending_to_an_exported_file_keeps_its_rows(spark, scratch_dir):
    credit(spark, 0.9).toPandas().to_parquet(store.table_path(scratch_dir, CREDIT))
    store.append_rows(credit(spark, 0.1), scratch_dir, CREDIT)
    assert shares(spark, scratch_dir) == [0.1, 0.9]


@pytest.mark.parametrize("exported", [True, False])
def test_a_cut_append_adds_all_rows_or_none(spark, scratch_dir, monkeypatch, exported):
    """The job dies at each of its moves in turn, and is run again."""
    if exported:
        credit(spark, 0.9).toPandas().to_parquet(store.table_path(scratch_dir, CREDIT))
    else:
        store.write_new_table(credit(spark, 0.9), scratch_dir, CREDIT)
    rename = store._rename
    before, added = [0.9], [0.01 * k for k in range(1, 9)]
    for step in range(1, 5):
        calls = []

        def failing(*args):
            calls.append(args)
            if len(calls) == step:
                raise OSError("made up for the test")
            rename(*args)

        monkeypatch.setattr(store, "_rename", failing)
        try:
            store.append_rows(credit(spark, *added).repartition(8), scratch_dir, CREDIT)
        except OSError:
            monkeypatch.setattr(store, "_rename", rename)
            assert shares(spark, scratch_dir) == before
        else:
            break
    monkeypatch.setattr(store, "_rename", rename)
    assert shares(spark, scratch_dir) == sorted(before + added)


def test_a_run_cut_at_its_append_ends_like_a_whole_one(spark, scratch_dir, monkeypatch):
    for name in ("cut", "whole"):
        write_warehouse(spark, f"{scratch_dir}/{name}")
    rename = store._rename

    def failing(spark, source, target):
        if f"{CREDIT}.parquet/added" in target:
            raise OSError("made up for the test")
        rename(spark, source, target)

    monkeypatch.setattr(store, "_rename", failing)
    with pytest.raises(OSError):
        jobs.run_attribution(spark, f"{scratch_dir}/cut")
    monkeypatch.setattr(store, "_rename", rename)
    assert shares(spark, f"{scratch_dir}/cut") == []
    reports = [sorted(jobs.run_attribution(spark, f"{scratch_dir}/{name}").collect()) for name in ("cut", "whole")]
    assert reports[0] == reports[1]
    assert shares(spark, f"{scratch_dir}/cut") == pytest.approx(shares(spark, f"{scratch_dir}/whole"))


def test_a_reader_may_finish_the_switch_of_a_running_writer(spark, scratch_dir, monkeypatch):
    store.write_new_table(credit(spark, 0.9, 0.1), scratch_dir, CREDIT)
    rename = store._rename

    def watched(spark, source, target):
        rename(spark, source, target)
        if target.endswith(".old"):  # the moment at which the table's place is free
            monkeypatch.setattr(store, "_rename", rename)
            assert shares(spark, scratch_dir) == [0.5, 0.5]

    monkeypatch.setattr(store, "_rename", watched)
    store.replace_table(spark, scratch_dir, CREDIT, credit(spark, 0.5, 0.5))
    assert shares(spark, scratch_dir) == [0.5, 0.5]


def test_a_query_outlives_the_next_replacement(spark, scratch_dir):
    for share in (0.1, 0.2, 0.3):
        store.replace_table(spark, scratch_dir, CREDIT, credit(spark, share))
    old = next(p for p in store._replaced.values() if scratch_dir in p)
    assert [r.ihc for r in store.read_path(spark, old, CREDIT).collect()] == [0.2]


def test_external_run_without_orders_finishes(spark, scratch_dir):
    assert jobs.run_attribution_external(spark, scratch_dir, scorer=lambda request: "{}").count() == 0
