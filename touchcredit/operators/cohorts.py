"""What customers cost to win and what they spend, by the month and channel that won them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.operators.journeys import attach_session_cost, conversion_moments, session_moments

ANONYMOUS = "anonymous"  # the user id that all unknown visitors share


def _months(month: Column) -> Column:
    """A ``YYYY-MM`` text as a number of months."""
    return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int")


def _first_orders(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per customer: the first order's ``ordered_at`` and ``cohort_month``, and the ``channel_name`` of the
    earliest session, NULL if that is later than the order."""
    first = orders.groupBy("user_id").agg(F.min(F.struct("conv_datetime", "conv_id", "month")).alias("order"))
    visits = sessions.groupBy("user_id").agg(
        F.min(F.struct("session_datetime", "event_date", "event_time", "session_id", "channel_name")).alias("visit"))
    before = F.col("visit.session_datetime") <= F.col("order.conv_datetime")
    return first.join(visits, "user_id", "left").select(
        "user_id", F.col("order.conv_datetime").alias("ordered_at"), F.col("order.month").alias("cohort_month"),
        F.when(before, F.col("visit.channel_name")).alias("channel_name"))


def acquisition_cohorts(sessions: DataFrame, costs: DataFrame, conversions: DataFrame) -> DataFrame:
    """One row per cohort and month in which it ordered, month 0 being that of the first orders.

    A cohort is the customers whose first order fell in ``cohort_month`` and whose journey to it began on
    ``channel_name`` (NULL without a journey). ``customers`` and ``acquisition_cost``, the cost of the journeys to
    their first orders, describe the whole cohort; ``buyers``, ``orders`` and ``revenue`` the
    month; ``cumulative_revenue`` all months so far. Unknown visitors are no customer.

    Sessions and orders are reduced to rows per user, or joined to one row per user and then added
    up by cohort, so a busy user's rows can be split over tasks.
    """
    orders = conversion_moments(conversions).where((F.col("user_id") != ANONYMOUS) & F.col("conv_datetime").isNotNull())
    orders = orders.withColumn("month", F.substring("conv_date", 1, 7))
    visits = session_moments(sessions).where((F.col("user_id") != ANONYMOUS) & F.col("session_datetime").isNotNull())
    customers = _first_orders(orders, visits)
    cohort = ["cohort_month", "channel_name"]

    bought = orders.groupBy("user_id", "month").agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue"))
    bought = bought.join(customers, "user_id").select(
        *cohort, (_months(F.col("month")) - _months(F.col("cohort_month"))).alias("month_number"),
        F.lit(1).alias("buyers"), "orders", "revenue", F.lit(0.0).alias("cost"))
    spent = attach_session_cost(visits.select("session_id", "user_id", "session_datetime"), costs).where("cost IS NOT NULL")
    spent = spent.join(customers, "user_id").where("session_datetime <= ordered_at").select(
        *cohort, F.lit(0).alias("month_number"), F.lit(0).alias("buyers"), F.lit(0).cast("long").alias("orders"),
        F.lit(0.0).alias("revenue"), "cost")

    months = bought.unionByName(spent).groupBy(*cohort, "month_number").agg(
        *[F.sum(c).alias(c) for c in ("buyers", "orders", "revenue", "cost")])
    whole = Window.partitionBy(*cohort)
    return months.select(
        *cohort, "month_number",
        F.sum(F.when(F.col("month_number") == 0, F.col("buyers"))).over(whole).alias("customers"),
        F.sum("cost").over(whole).alias("acquisition_cost"), "buyers", "orders", "revenue",
        F.sum("revenue").over(whole.orderBy("month_number")).alias("cumulative_revenue"))
