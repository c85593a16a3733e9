"""Read-only queries over a warehouse root: each takes ``(spark, root)`` and
returns a DataFrame without writing anything.

``root`` holds the tables as ``<root>/<name>.parquet``. Inputs are conformed
(see :mod:`touchcredit.sources.conform`) unless a query audits raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from touchcredit.operators import cohorts as H
from touchcredit.operators import comparison as K
from touchcredit.operators import intervals as V
from touchcredit.operators import journeys as J
from touchcredit.operators import labels as L
from touchcredit.operators import paths as P
from touchcredit.operators import reporting as R
from touchcredit.operators import responses as S
from touchcredit.operators import touchpoints as T
from touchcredit.operators.model import MODEL_COLUMNS
from touchcredit.plans.inputs import Inputs
from touchcredit.schemas import CONVERSIONS, EXPECTED_TABLES, SESSION_SOURCES

# Example ranges used by the range-limited queries.
ORDER_RANGE = ("2026-12-01", "2026-12-07")
SESSION_RANGE = ("2026-11-01", "2026-11-30")


# Conformed inputs and what they set aside.

def conform_session_sources(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).sessions


def session_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root)._sessions.quarantine


def conform_conversions(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).conversions


def conversion_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root)._conversions.quarantine


def conform_session_costs(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).costs


def cost_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root)._costs.quarantine


def conform_stored_credit(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).credit


def credit_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root)._credit.quarantine


def compose_timestamps(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return J.compose_timestamps(i.sessions, i.conversions)


def unify_channel_labels(spark: SparkSession, root: str) -> DataFrame:
    return L.unify_channel_labels(Inputs(spark, root).sessions)


# Journeys.

def build_journeys(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).journeys()


def filter_conversion_dates(spark: SparkSession, root: str) -> DataFrame:
    return J.filter_conversion_dates(Inputs(spark, root).conversions, *ORDER_RANGE)


def build_journeys_in_range(spark: SparkSession, root: str) -> DataFrame:
    j = Inputs(spark, root).journeys(*ORDER_RANGE)
    return j.select("conv_id", "session_id", "conv_date", "event_date", "time_to_conv")


def attach_session_cost(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return J.attach_session_cost(i.sessions.select("session_id", "channel_name", "event_date"), i.costs)


def journey_stats(spark: SparkSession, root: str) -> DataFrame:
    return J.journey_stats(Inputs(spark, root).journeys())


def approx_journey_stats(spark: SparkSession, root: str) -> DataFrame:
    return J.approx_journey_stats(Inputs(spark, root).journeys())


def conversion_revenue(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return J.conversion_revenue(i.conversions, i.sessions)


def order_journeys(spark: SparkSession, root: str) -> DataFrame:
    return T.order_journeys(Inputs(spark, root).positioned)


def flag_converting_session(spark: SparkSession, root: str) -> DataFrame:
    return T.flag_converting_session(Inputs(spark, root).positioned)


# Touchpoints and batches.

def format_touchpoints(spark: SparkSession, root: str) -> DataFrame:
    return T.format_touchpoints(Inputs(spark, root).positioned)


# Archived scorer responses.

def filter_ok_responses(spark: SparkSession, root: str) -> DataFrame:
    return S.filter_ok_responses(Inputs(spark, root).responses)


def response_rejects(spark: SparkSession, root: str) -> DataFrame:
    return S.response_rejects(Inputs(spark, root).responses)


def flatten_responses(spark: SparkSession, root: str) -> DataFrame:
    return S.flatten_responses(Inputs(spark, root).responses)


def response_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return S.response_conflicts(Inputs(spark, root).responses)


def scoring_run_summary(spark: SparkSession, root: str) -> DataFrame:
    return S.scoring_run_summary(Inputs(spark, root).responses)


def hourly_response_counts(spark: SparkSession, root: str) -> DataFrame:
    return S.hourly_response_counts(Inputs(spark, root).responses)


def credit_drift_by_run(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return K.credit_drift_by_run(i.responses, i.sessions)


def scorer_credit(spark: SparkSession, root: str) -> DataFrame:
    """Stored credit as it would be after loading the archived responses (nothing written)."""
    i = Inputs(spark, root)
    return S.ingest_credit(i.responses, i.credit)


def touched_report_dates(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    new = S.ingest_credit(i.responses, i.credit).join(
        i.credit.select("conv_id", "session_id"), ["conv_id", "session_id"], "left_anti"
    )
    return R.touched_report_dates(new, i.sessions)


# The built-in model.

def phase_attribution(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).model_shares.select(*MODEL_COLUMNS)


def redistribute_credit(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root).model_rows.select(*MODEL_COLUMNS)


def model_channel_report(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return R.channel_daily_report(i.sessions, i.costs, i.model_rows, i.conversions)


def removal_effect_attribution(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return P.removal_effect_attribution(i.sessions, i.conversions)


def conversion_paths(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root, keep=True)
    return P.conversion_paths(i.sessions, i.conversions)


# Reporting over stored credit.

def touch_rule_comparison(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return K.touch_rule_comparison(i.journeys(costs=False, only=i.credit), i.credit, i.sessions)


def attributed_sessions(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return R.attributed_sessions(i.sessions, i.costs, i.credit, i.conversions)


def channel_daily_report(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return R.channel_daily_report(i.sessions, i.costs, i.credit, i.conversions)


def channel_daily_report_per_session(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return R.channel_daily_report(i.sessions, i.costs, i.credit, i.conversions, R.PER_SESSION)


def channel_kpi_report(spark: SparkSession, root: str) -> DataFrame:
    return R.with_kpis(channel_daily_report(spark, root))


def order_report(spark: SparkSession, root: str) -> DataFrame:
    return R.order_report(Inputs(spark, root).report)


def stale_report_rows(spark: SparkSession, root: str) -> DataFrame:
    return R.stale_report_rows(Inputs(spark, root).report, channel_daily_report(spark, root))


def unattributed_spend(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return R.unattributed_spend(i.sessions, i.costs, i.credit)


def channel_period_summary(spark: SparkSession, root: str) -> DataFrame:
    return R.channel_period_summary(channel_daily_report(spark, root), *SESSION_RANGE)


def cost_double_count_audit(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return R.cost_double_count_audit(i.sessions, i.costs, i.credit, i.conversions)


def channel_revenue_intervals(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return V.channel_revenue_intervals(i.credit, i.conversions, i.sessions)


def acquisition_cohorts(spark: SparkSession, root: str) -> DataFrame:
    i = Inputs(spark, root)
    return H.acquisition_cohorts(i.sessions, i.costs, i.conversions)


def orders_to_score(spark: SparkSession, root: str, start_date: str | None = None,
                    end_date: str | None = None) -> DataFrame:
    journeys = Inputs(spark, root).journeys(start_date, end_date, uncredited=True)
    return journeys.groupBy("conv_id", "conv_date").agg(F.count(F.lit(1)).alias("sessions"))
