"""The channel and day report and the views derived from it.

The report groups *all* sessions by verbatim channel name and session date,
so case or spacing variants and malformed dates form groups of their own, and
groups without credit are kept with credit 0.

Cost can be counted two ways:

* ``per_attribution`` (default): the report is
  summed over the fan-out of sessions to credit rows, so a session credited to
  k orders counts its cost k times. This overstates spend;
* ``per_session``: each session's cost counts once.

Either way the credit rows are first reduced to one row per session (credit
count, credit, credited revenue) before meeting the sessions, so the fan-out is
never materialised and the shuffle carries at most one row per session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.functions.metrics import cost_per_order, return_on_ad_spend
from touchcredit.functions.timestamps import is_valid_date
from touchcredit.operators.journeys import attach_session_cost, check_date_range
from touchcredit.operators.ordering import global_offsets

PER_ATTRIBUTION = "per_attribution"
PER_SESSION = "per_session"
REPORT_KEY = ("channel_name", "date")
REPORT_COLUMNS = ("channel_name", "date", "cost", "ihc", "ihc_revenue")


def attributed_sessions(sessions: DataFrame, costs: DataFrame, credit: DataFrame,
                        conversions: DataFrame) -> DataFrame:
    """Every session once per credit row naming it (or once with NULL credit),
    with its cost and the credited order's revenue."""
    s = attach_session_cost(sessions.select("session_id", "channel_name", "event_date"), costs)
    c = credit.select("conv_id", "session_id", "ihc").join(
        conversions.select("conv_id", "revenue"), "conv_id", "left"
    )
    cols = ["session_id", "channel_name", "event_date", "cost", "conv_id", "ihc", "revenue"]
    # An inner join plus the uncredited sessions, rather than a left join: a
    # session credited by very many orders can then be split across tasks.
    credited = s.join(c, "session_id").select(*cols)
    uncredited = s.join(c.select("session_id").distinct(), "session_id", "left_anti").select(
        "session_id", "channel_name", "event_date", "cost",
        F.lit(None).cast("string").alias("conv_id"), F.lit(None).cast("double").alias("ihc"),
        F.lit(None).cast("double").alias("revenue"),
    )
    return credited.unionByName(uncredited)


def credit_per_session(credit: DataFrame, conversions: DataFrame) -> DataFrame:
    """Credit rows reduced to one row per session: rows, credit and credited revenue."""
    c = credit.select("conv_id", "session_id", "ihc").join(
        conversions.select("conv_id", "revenue"), "conv_id", "left"
    )
    return c.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("_credit_rows"),
        F.sum(F.coalesce(F.col("ihc"), F.lit(0.0))).alias("_ihc"),
        F.sum(F.coalesce(F.col("ihc") * F.col("revenue"), F.lit(0.0))).alias("_ihc_revenue"),
    )


def channel_daily_report(sessions: DataFrame, costs: DataFrame, credit: DataFrame,
                         conversions: DataFrame, cost_mode: str = PER_ATTRIBUTION) -> DataFrame:
    """Per (channel_name, date): cost, ihc and ihc_revenue over all sessions."""
    if cost_mode not in (PER_ATTRIBUTION, PER_SESSION):
        raise ValueError(f"cost_mode must be {PER_ATTRIBUTION!r} or {PER_SESSION!r}")
    s = attach_session_cost(sessions.select("session_id", "channel_name", "event_date"), costs)
    s = s.join(credit_per_session(credit, conversions), "session_id", "left")
    factor = (
        F.greatest(F.coalesce(F.col("_credit_rows"), F.lit(0)), F.lit(1))
        if cost_mode == PER_ATTRIBUTION else F.lit(1)
    )
    return s.groupBy(F.col("channel_name"), F.col("event_date").alias("date")).agg(
        F.sum(F.coalesce(F.col("cost"), F.lit(0.0)) * factor).alias("cost"),
        F.sum(F.coalesce(F.col("_ihc"), F.lit(0.0))).alias("ihc"),
        F.sum(F.coalesce(F.col("_ihc_revenue"), F.lit(0.0))).alias("ihc_revenue"),
    )


def with_kpis(report: DataFrame) -> DataFrame:
    """Add CPO and ROAS to report rows."""
    return report.withColumn("CPO", cost_per_order(F.col("cost"), F.col("ihc"))).withColumn(
        "ROAS", return_on_ad_spend(F.col("ihc_revenue"), F.col("cost"))
    )


def merge_report(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Fresh rows replace stored rows with the same key; other stored rows stay."""
    kept = stored.join(fresh.select(*REPORT_KEY), list(REPORT_KEY), "left_anti")
    return fresh.select(*REPORT_COLUMNS).unionByName(kept.select(*REPORT_COLUMNS))


def order_report(report: DataFrame) -> DataFrame:
    """Rank of each report row by date, then channel name, computed without a single-task sort."""
    ranked = global_offsets(report.withColumn("_one", F.lit(1)), ["date", "channel_name"], "_one")
    return ranked.select("channel_name", "date", (F.col("offset") + 1).alias("position"))


def stale_report_rows(stored: DataFrame, fresh: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Stored report rows that a fresh computation changes, misses or adds."""
    st = stored.select(*REPORT_KEY, *[F.col(c).alias(f"stored_{c}") for c in ("cost", "ihc", "ihc_revenue")],
                       F.lit(True).alias("_in_stored"))
    fr = fresh.select(*REPORT_KEY, *[F.col(c).alias(f"fresh_{c}") for c in ("cost", "ihc", "ihc_revenue")],
                      F.lit(True).alias("_in_fresh"))
    both = st.join(fr, list(REPORT_KEY), "full_outer")

    def differs(c: str):
        a, b = F.col(f"stored_{c}"), F.col(f"fresh_{c}")
        scale = F.greatest(F.abs(a), F.abs(b), F.lit(1.0))
        return ~a.eqNullSafe(b) & (a.isNull() | b.isNull() | (F.abs(a - b) > F.lit(tolerance) * scale))

    status = (
        F.when(F.col("_in_fresh").isNull(), F.lit("only_stored"))
        .when(F.col("_in_stored").isNull(), F.lit("only_fresh"))
        .when(differs("cost") | differs("ihc") | differs("ihc_revenue"), F.lit("changed"))
    )
    out = both.withColumn("status", status).where(F.col("status").isNotNull())
    return out.select(
        *REPORT_KEY, "status", "stored_cost", "fresh_cost", "stored_ihc", "fresh_ihc",
        "stored_ihc_revenue", "fresh_ihc_revenue",
    )


def touched_report_dates(new_credit: DataFrame, sessions: DataFrame) -> DataFrame:
    """Report keys of the sessions named by new credit pairs, with the number of pairs."""
    return (
        new_credit.select("conv_id", "session_id")
        .join(sessions.select("session_id", "channel_name", "event_date"), "session_id")
        .groupBy(F.col("channel_name"), F.col("event_date").alias("date"))
        .agg(F.count(F.lit(1)).alias("new_pairs"))
    )


def unattributed_spend(sessions: DataFrame, costs: DataFrame, credit: DataFrame) -> DataFrame:
    """Per (channel_name, date): sessions that no credit row names, and their cost."""
    uncredited = sessions.join(credit.select("session_id").distinct(), "session_id", "left_anti")
    s = attach_session_cost(uncredited.select("session_id", "channel_name", "event_date"), costs)
    return s.groupBy(F.col("channel_name"), F.col("event_date").alias("date")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum(F.coalesce(F.col("cost"), F.lit(0.0))).alias("cost"),
    )


def channel_period_summary(report: DataFrame, start_date: str, end_date: str) -> DataFrame:
    """Per channel totals over report rows whose valid date lies in the inclusive range."""
    bounds = check_date_range(start_date, end_date)
    rows = report
    if bounds is not None:
        lo, hi = bounds
        rows = report.where(F.col("date").between(lo, hi) & is_valid_date("date"))
    totals = rows.groupBy("channel_name").agg(
        F.sum("cost").alias("cost"), F.sum("ihc").alias("ihc"), F.sum("ihc_revenue").alias("ihc_revenue")
    )
    return with_kpis(totals)


def cost_double_count_audit(sessions: DataFrame, costs: DataFrame, credit: DataFrame,
                            conversions: DataFrame) -> DataFrame:
    """Per channel: cost counted per credit row against cost counted per session."""
    s = attach_session_cost(sessions.select("session_id", "channel_name"), costs)
    per = s.join(credit_per_session(credit, conversions), "session_id", "left")
    cost = F.coalesce(F.col("cost"), F.lit(0.0))
    rows = F.coalesce(F.col("_credit_rows"), F.lit(0))
    out = per.groupBy("channel_name").agg(
        F.sum(cost * F.greatest(rows, F.lit(1))).alias("cost_per_attribution"),
        F.sum(cost).alias("cost_per_session"),
        F.count_if(rows > 0).alias("credited_sessions"),
    )
    return out.select(
        "channel_name", "cost_per_attribution", "cost_per_session",
        (F.col("cost_per_attribution") - F.col("cost_per_session")).alias("excess"),
        "credited_sessions",
    )
