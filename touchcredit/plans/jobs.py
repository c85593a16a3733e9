"""Jobs that change the stored tables under a warehouse root.

Every job reads its inputs conformed, validates its parameters before any
write, and can be run again after a stop or a crash: credit is only added for
orders (or pairs) that have none yet, and the report is recomputed from all
stored credit, never adjusted by deltas.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.operators import batches as B
from touchcredit.operators import reporting as R
from touchcredit.operators import responses as S
from touchcredit.operators.audits import credit_conservation_check, journey_null_audit, log_null_audit
from touchcredit.operators.journeys import check_date_range, journey_stats, raw_journeys
from touchcredit.operators.model import DEFAULT_RULES, phase_shares, redistribute
from touchcredit.operators.scoring import score_batches
from touchcredit.operators.touchpoints import format_touchpoints, position_journeys
from touchcredit.plans.inputs import Inputs
from touchcredit.schemas import (
    CHANNEL_REPORT, CONVERSIONS, CREDIT_OFFERS, INPUT_QUARANTINE, RESPONSE_INDEX, SCHEMAS, SESSION_SOURCES,
    STORED_CREDIT,
)
from touchcredit.session import materialize
from touchcredit.sources.archive import archive_responses, next_response_id
from touchcredit.sources.export import export_report_csv, export_requests, read_touchpoints
from touchcredit.sources.http import HttpScorer
from touchcredit.sources.store import (
    append_rows, conform_columns, finish_switch, read_path, replace_table, table_exists, table_path,
)
from touchcredit.sources.tables import ensure_tables

log = logging.getLogger(__name__)

PAIR = ["conv_id", "session_id"]


def run_journey_stats(spark: SparkSession, root: str) -> DataFrame:
    """Statistics job: audit raw journeys (warnings only), then summarise all journeys."""
    i = Inputs(spark, root)
    log_null_audit(journey_null_audit(raw_journeys(i.as_stored(CONVERSIONS), i.as_stored(SESSION_SOURCES), marks=True)))
    return journey_stats(i.journeys())


def append_attribution(spark: SparkSession, root: str, incoming: DataFrame,
                       on_conflict: str = "error") -> DataFrame:
    """Append credit rows to the stored credit.

    A conflicting pair is one already stored or offered twice in ``incoming``
    (rows with a NULL field are ignored). With ``on_conflict="error"`` any
    conflict means nothing is written; with ``"ignore"`` the conflicting pairs
    are skipped and the rest appended, which makes replays harmless. Returns
    one row: ``outcome``, ``conflicting_pairs``, ``rows_after``.
    """
    if on_conflict not in ("error", "ignore"):
        raise ValueError("on_conflict must be 'error' or 'ignore'")
    i = Inputs(spark, root)
    rows = materialize(incoming.select(*PAIR, "ihc").where(
        F.col("conv_id").isNotNull() & F.col("session_id").isNotNull() & F.col("ihc").isNotNull()
    ))
    stored = materialize(i.credit.select(*PAIR))
    offered_twice = rows.groupBy(*PAIR).count().where(F.col("count") > 1).select(*PAIR)
    already = rows.select(*PAIR).distinct().join(stored, PAIR, "left_semi")
    conflicting = materialize(offered_twice.unionByName(already).distinct())
    conflicts = conflicting.count()
    before = stored.count()
    if conflicts and on_conflict == "error":
        log.error("Credit not appended: %d conflicting pairs", conflicts)
        outcome, after = "failed", before
    else:
        clean = rows.join(conflicting, PAIR, "left_anti")
        added = clean.count()
        if added:
            append_rows(clean, root, STORED_CREDIT)
        outcome, after = "appended", before + added
    return spark.createDataFrame(
        [(outcome, conflicts, after)], "outcome string, conflicting_pairs bigint, rows_after bigint"
    )


def record_quarantine(spark: SparkSession, root: str, inputs: Inputs | None = None) -> DataFrame:
    """Append the input rows that conformance sets aside to ``input_quarantine``
    (table, reason, the row as JSON), each distinct row once across runs."""
    i = inputs or Inputs(spark, root)
    parts = [
        (SESSION_SOURCES, i._sessions.quarantine), (CONVERSIONS, i._conversions.quarantine),
        ("session_costs", i._costs.quarantine), (STORED_CREDIT, i._credit.quarantine),
    ]
    rows = None
    for name, q in parts:
        cols = [c for c in q.columns if c != "reason"]
        part = q.select(F.lit(name).alias("table_name"), "reason",
                        F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("row"))
        rows = part if rows is None else rows.unionByName(part)
    if table_exists(spark, root, INPUT_QUARANTINE):
        seen = read_path(spark, table_path(root, INPUT_QUARANTINE), INPUT_QUARANTINE)
        rows = rows.join(seen, ["table_name", "reason", "row"], "left_anti")
    rows = materialize(rows)
    if rows.take(1):
        append_rows(rows, root, INPUT_QUARANTINE)
    return read_path(spark, table_path(root, INPUT_QUARANTINE), INPUT_QUARANTINE) \
        if table_exists(spark, root, INPUT_QUARANTINE) else rows


def upsert_channel_report(spark: SparkSession, root: str, fresh: DataFrame) -> DataFrame:
    """Merge fresh report rows into the stored report (same key replaces, the rest stays)."""
    finish_switch(spark, root, CHANNEL_REPORT)
    stored = read_path(spark, table_path(root, CHANNEL_REPORT), CHANNEL_REPORT)
    replace_table(spark, root, CHANNEL_REPORT, R.merge_report(stored, fresh))
    return read_path(spark, table_path(root, CHANNEL_REPORT), CHANNEL_REPORT)


def refresh_report(spark: SparkSession, root: str, inputs: Inputs | None = None, credit: DataFrame | None = None) -> DataFrame:
    """Recompute the report over all sessions and all stored credit and upsert it.

    ``credit`` may be the stored credit, for callers that have read it already."""
    i = inputs or Inputs(spark, root)
    fresh = R.channel_daily_report(i.sessions, i.costs, i.credit if credit is None else credit, i.conversions)
    return upsert_channel_report(spark, root, fresh)


def model_credit(journeys: DataFrame, rules=DEFAULT_RULES) -> DataFrame:
    """(conv_id, session_id, ihc) from the built-in model with redistribution."""
    return redistribute(phase_shares(position_journeys(journeys)), rules).select(*PAIR, "ihc")


def _export_path(output: str | None) -> str | None:
    if output is None:
        return None
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{output.rstrip('/')}/channel_reporting-{stamp}-{int(time.time() * 1e6) % 1_000_000:06d}.csv"


def run_attribution(spark: SparkSession, root: str, output: str | None = None,
                    start_date: str | None = None, end_date: str | None = None,
                    rules=DEFAULT_RULES) -> DataFrame:
    """End-to-end batch run with the built-in model.

    Orders already credited, or outside the range (used only when both
    bounds are given), are skipped; the others get model credit, which is
    appended to the stored credit. The report is then recomputed over all
    sessions and all stored credit, whatever the range, upserted, and
    exported to a new CSV file under ``output``. Returns the stored report with
    CPO and ROAS.
    """
    bounds = check_date_range(start_date, end_date)
    ensure_tables(spark, root).collect()
    i = Inputs(spark, root, keep=True)
    record_quarantine(spark, root, i)
    todo = i.model_journeys(*(bounds or (None, None)), uncredited=True)
    append_rows(model_credit(todo, rules), root, STORED_CREDIT)
    return _finish_run(spark, root, output, i)


def _finish_run(spark: SparkSession, root: str, output: str | None, inputs: Inputs) -> DataFrame:
    """Refresh the stored report, export it to a new file if there is a folder for it, and return it with CPO and ROAS."""
    report = refresh_report(spark, root, inputs)
    path = _export_path(output)
    if path:
        export_report_csv(report, path)
    return R.with_kpis(report)


def replace_order_credit(spark: SparkSession, root: str, credit: DataFrame) -> None:
    """Replace everything stored about the credit of the orders in ``credit``, set-aside rows and
    streamed offers included; all other rows stay verbatim.

    ``credit`` must be whole orders. The credit table is replaced first, in one step. A job
    that dies before the offers log is replaced leaves offers for pairs that ``credit`` lacks; a rerun removes them.
    """
    orders = credit.select("conv_id").distinct()
    i = Inputs(spark, root)
    kept = i.raw(STORED_CREDIT).join(orders, "conv_id", "left_anti")
    replace_table(spark, root, STORED_CREDIT, kept.unionByName(credit.select(*PAIR, "ihc")))
    if i.has(CREDIT_OFFERS):
        offers = i.raw(CREDIT_OFFERS)
        if offers.join(orders, "conv_id", "left_semi").take(1):
            replace_table(spark, root, CREDIT_OFFERS, offers.join(orders, "conv_id", "left_anti"))


def reattribute_period(spark: SparkSession, root: str, start_date: str, end_date: str,
                       output: str | None = None, rules=DEFAULT_RULES) -> DataFrame:
    """Credit all orders of an inclusive date range afresh with the built-in model.

    Orders with a journey lose all their stored credit, whoever gave it; other credit stays. The
    report is then recomputed, stored and exported as in :func:`run_attribution`. Bounds are checked before any
    write. Running it again, also after a crash, ends with the same tables.
    """
    bounds = check_date_range(start_date, end_date)
    if bounds is None:
        raise ValueError("Both start_date and end_date are needed")
    ensure_tables(spark, root).collect()
    i = Inputs(spark, root, keep=True)
    credit = materialize(model_credit(i.model_journeys(*bounds), rules))
    if credit.take(1):
        replace_order_credit(spark, root, credit)
    return _finish_run(spark, root, output, i)


def repair_scorer_credit(spark: SparkSession, root: str, rules=DEFAULT_RULES) -> DataFrame:
    """Load the archived responses, then credit afresh every order whose credit is broken.

    An order is broken if its credit doesn't sum to one or names sessions outside its journey, as
    failed, cut and re-sent batches leave it. It gets the built-in model's credit as a whole; broken orders without
    a journey and all other credit stay. The stored report is refreshed. Returns the stored credit.
    """
    ensure_tables(spark, root).collect()
    credit = ingest_scorer_responses(spark, root)
    i = Inputs(spark, root, keep=True)
    broken = materialize(credit_conservation_check(credit, i.conversions, i.sessions).where("status = 'bad'").select("conv_id"))
    mended = materialize(model_credit(i.model_journeys(only=broken), rules))
    if mended.take(1):
        replace_order_credit(spark, root, mended)
    credit = i.credit
    refresh_report(spark, root, i, credit)
    return credit


def export_touchpoints(spark: SparkSession, root: str, path: str, start_date: str | None = None,
                       end_date: str | None = None, batch_size: int = B.BATCH_SIZE, rules=DEFAULT_RULES) -> DataFrame:
    """Write the scoring requests of all uncredited orders to ``path``, one JSON document per line, and read them back.

    An earlier export steps aside as a whole (see :func:`touchcredit.sources.export.export_requests`).
    """
    bounds = check_date_range(start_date, end_date)
    rows = Inputs(spark, root).touchpoint_rows(*(bounds or (None, None)), uncredited=True)
    batched = B.assign_batches(position_journeys(rows), batch_size)
    export_requests(B.build_requests(format_touchpoints(batched, "global_position", "batch_id"), rules), path)
    return read_touchpoints(spark, path)


def ingest_scorer_responses(spark: SparkSession, root: str) -> DataFrame:
    """Load the archived responses: record every response and whether it was accepted,
    append the first offer of every unseen pair to the stored credit, and
    return the stored credit afterwards. Replaying the archive changes nothing.

    A pair that the credit table holds only as conflicting rows counts as unseen.
    Another row there would conflict, too, so its offer goes to the offers log.
    """
    i = Inputs(spark, root)
    if not table_exists(spark, root, "scorer_responses"):
        return i.credit  # no response was ever archived
    responses = materialize(S.read_responses(i.responses))
    record_responses(spark, root, responses)
    # One look at the credit table tells which pairs it holds, and which of them with a single credit.
    stored = i.raw(STORED_CREDIT).groupBy(*PAIR).agg(
        (F.min("ihc") == F.max("ihc")).alias("_valid"), F.lit(True).alias("_stored"))
    new = S.first_offers(S.credit_offers(responses)).join(stored, PAIR, "left").where("_valid IS NOT TRUE").drop("_valid")
    if i.has(CREDIT_OFFERS):
        new = new.join(i.raw(CREDIT_OFFERS).select(*PAIR), PAIR, "left_anti")
    new = materialize(new)
    for table, rows in ((STORED_CREDIT, new.where("_stored IS NULL")), (CREDIT_OFFERS, new.where("_stored"))):
        if rows.take(1):
            append_rows(rows, root, table)
    return Inputs(spark, root).credit


def response_index(responses: DataFrame) -> DataFrame:
    """One row per response with whether it was accepted and why not: the response index rows."""
    read = responses if "entries" in responses.columns else S.read_responses(responses)
    return conform_columns(read.select(
        "response_id", "run_id", "batch_id", "received_at", "attempts", "accepted", "reason",
        F.when(F.col("reason") == S.BAD_STATUS, F.col("status_code")).alias("status_code"),
        "error",
        F.when(F.col("entries").isNull(), 0).otherwise(F.size("entries")).cast("long").alias("entries"),
    ), RESPONSE_INDEX)


def same_times(log: DataFrame, batch: DataFrame, margin: str = "0 seconds") -> DataFrame:
    """The part of a log in which copies of a batch's responses can be: those that arrived in the same span.

    Parquet keeps the least and greatest time of each file, so most files are skipped.
    """
    span = batch.agg(F.min("received_at").alias("lo"), F.max("received_at").alias("hi")).first()
    unknown = F.col("received_at").isNull()
    if span.lo is None:
        return log.where(unknown)
    room = F.expr(f"INTERVAL {margin}")
    lo, hi = (F.lit(str(t)).cast("timestamp_ntz") for t in span)
    return log.where(unknown | F.col("received_at").between(lo - room, hi + room))


def record_responses(spark: SparkSession, root: str, responses: DataFrame) -> DataFrame:
    """Append responses not yet in the response index; rejects are its non-accepted rows."""
    idx = response_index(responses)
    if table_exists(spark, root, RESPONSE_INDEX):
        seen = same_times(read_path(spark, table_path(root, RESPONSE_INDEX), RESPONSE_INDEX), responses)
        idx = idx.join(seen.select("response_id"), "response_id", "left_anti")
    idx = materialize(idx)
    if idx.take(1):
        append_rows(idx, root, RESPONSE_INDEX)
    return idx


def stored_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Rejected responses recorded so far, with reason, status code and error."""
    idx = read_path(spark, table_path(root, RESPONSE_INDEX), RESPONSE_INDEX)
    return idx.where(~F.col("accepted")).select(
        "response_id", "run_id", "batch_id", "attempts", "reason", "status_code", "error"
    )


def score_and_archive(spark: SparkSession, root: str, scorer: Callable[[str], str],
                      run_id: int | None = None, batch_size: int = B.BATCH_SIZE,
                      whole_journeys: bool = False, max_attempts: int = 3, retry_delay: float = 5.0,
                      concurrency: int = 16, start_date: str | None = None,
                      end_date: str | None = None, only_uncredited: bool = False,
                      inputs: Inputs | None = None) -> DataFrame:
    """Build journeys, cut batches, score each request and archive the responses.

    Returns the archive rows of this run (nothing is written when there is
    no batch).
    """
    bounds = check_date_range(start_date, end_date)
    i = inputs or Inputs(spark, root)
    rows = i.touchpoint_rows(*(bounds or (None, None)), uncredited=only_uncredited)
    if whole_journeys:
        batched, order = B.batch_whole_journeys(rows, batch_size), "batch_position"
    else:
        batched, order = B.assign_batches(position_journeys(rows), batch_size), "global_position"
    requests = B.build_requests(format_touchpoints(batched, order, "batch_id"), order=order)
    scored = score_batches(requests, scorer, max_attempts, retry_delay, concurrency)
    if run_id is None:
        run_id = _next_run_id(spark, root)
    first = next_response_id(spark, root)
    archive_responses(scored, root, run_id, first)
    if not table_exists(spark, root, "scorer_responses"):
        return spark.createDataFrame([], SCHEMAS["scorer_responses"])
    return Inputs(spark, root).responses.where(F.col("run_id") == run_id)


def http_scoring(spark: SparkSession, root: str, scorer: HttpScorer, max_attempts: int = 3,
                 retry_delay: float = 5.0, concurrency: int = 16) -> DataFrame:
    """Post every scoring request to a hosted scorer, archive the answers and return the log of calls.

    One row per attempt: ``batch_id``, ``attempt``, ``url``, ``touchpoints`` (the number posted), ``http_status``
    (NULL without an answer) and ``succeeded``.
    """
    batched = B.assign_batches(Inputs(spark, root).positioned)
    requests = B.build_requests(format_touchpoints(batched, "global_position", "batch_id"))
    scored = score_batches(requests, scorer, max_attempts, retry_delay, concurrency)
    archive_responses(scored, root, _next_run_id(spark, root), next_response_id(spark, root))
    posted = batched.groupBy("batch_id").agg(F.count(F.lit(1)).alias("touchpoints"))
    log = scored.select("batch_id", F.inline("calls")).join(posted, "batch_id")
    return log.select("batch_id", "attempt", F.lit(scorer.url).alias("url"), "touchpoints", "http_status", "succeeded")


def _next_run_id(spark: SparkSession, root: str) -> int:
    if not table_exists(spark, root, "scorer_responses"):
        return 1
    top = Inputs(spark, root).responses.agg(F.max("run_id")).first()[0]
    return (top or 0) + 1


def run_attribution_external(spark: SparkSession, root: str, scorer: Callable[[str], str],
                             output: str | None = None, start_date: str | None = None,
                             end_date: str | None = None, **scoring) -> DataFrame:
    """End-to-end run with an external scorer: score uncredited orders in
    batches, archive and load the responses, refresh and export the report.

    Journeys are kept whole within a request unless ``whole_journeys=False``
    is passed, which reproduces the plain 200-row cut.
    """
    check_date_range(start_date, end_date)
    scoring.setdefault("whole_journeys", True)
    ensure_tables(spark, root).collect()
    i = Inputs(spark, root, keep=True)
    record_quarantine(spark, root, i)
    score_and_archive(spark, root, scorer, start_date=start_date, end_date=end_date,
                      only_uncredited=True, inputs=i, **scoring)
    ingest_scorer_responses(spark, root)
    return _finish_run(spark, root, output, i)
