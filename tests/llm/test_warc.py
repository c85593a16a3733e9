import gzip
import hashlib
import heapq

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from touchcredit.llm.warc import index_runs, merge_index, merge_runs, records, url_key, write_archives

PAGE = "page_id long, url string, html string, record_type string"


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.integers(0, 9), max_size=8), max_size=9))
def test_merge_gives_sorted_order(runs):
    runs = [sorted((x, i, j) for j, x in enumerate(r)) for i, r in enumerate(runs)]
    assert list(merge_runs(runs)) == list(heapq.merge(*runs))


def test_url_keys():
    assert url_key("HTTPS://www.Example.com:80/a?b=1#c") == "com,example)/a?b=1"
    assert url_key(None) == ")/" and url_key("http://[bad") == "http://[bad"


def test_archives_keep_every_capture(spark, scratch_dir):
    long, odd = "é<p>\r\n\r\nWARC/1.1" * 100, "x" * 1000
    rows = [(1, "http://b.org/", long, ""), (2, "http://a.org/ x", long, ""), (3, None, long, None), (4, "http://a.org/", "short", ""),
            (5, "http://a.org/", "short", ""), (6, "http://a.org/", None, ""), (7, "http://a.org/", "", ""), (8, "http://c.org/", odd, "")]
    pages = spark.createDataFrame(rows, PAGE).withColumn("captured_at", F.timestamp_seconds(F.lit(100) - F.col("page_id")))
    write_archives(pages, f"{scratch_dir}/a")
    out = merge_index(index_runs(spark, f"{scratch_dir}/a")).collect()
    assert [(r.url_key, r.captured_at) for r in out] == sorted((r.url_key, r.captured_at) for r in out)
    got = {r.page_id: r for r in out}
    assert len(out) == len(got) == 8
    for page, _, html, _ in rows:
        payload = (html or "").encode()
        assert (got[page].payload_bytes, got[page].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
    assert {p: r.refers_to for p, r in got.items() if r.record_type == "revisit"} == {1: 3, 2: 3}


def test_empty_table_and_cut_archive(spark, scratch_dir):
    pages = spark.createDataFrame([], PAGE + ", captured_at timestamp")
    write_archives(pages, f"{scratch_dir}/none")
    assert merge_index(index_runs(spark, f"{scratch_dir}/none")).count() == 0
    record = b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    members = gzip.compress(record) + gzip.compress(record)
    assert [b for _, b in records(members)] == [b"hello", b"hello"]
    with pytest.raises(ValueError):
        list(records(gzip.compress(record[:-6])))
