"""How much of a channel's credited revenue may be chance.

The credited orders are resampled: as many are drawn, with replacement, as there are. A
channel's revenue over many resamples shows how far it would move with other customers of the
same kind. A few large orders can decide that, so the largest contributions to a channel
are drawn one by one. The many small ones only matter as a sum, which is close to normal.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchcredit.session import materialize

RESAMPLES = 10_000
# Contributions drawn one by one. Each of the others is at most 1/300 of the squares' sum, which keeps their
# sum's skewness below 0.06 and the bounds within about 0.2 % of the resamples.
LARGEST = 300


def resampled_bounds(orders: int, largest: np.ndarray, others: int, total: float, squares: float) -> tuple[float, float]:
    """The 2.5 % and 97.5 % points of a sum over ``orders`` draws with replacement from as many orders.

    ``largest`` are the largest contributions; ``others`` more have the sum ``total`` and the sum
    of squares ``squares``. All remaining orders contribute nothing.
    """
    draw = np.random.default_rng(1)
    k = len(largest)
    times = draw.multinomial(orders, [1 / orders] * k + [max(0.0, 1 - k / orders)], size=RESAMPLES)
    sums = times[:, :k] @ largest
    if others:
        mean = total / (orders - k)
        variance = max(0.0, squares / (orders - k) - mean * mean)
        sums += times[:, k] * mean + np.sqrt(times[:, k] * variance) * draw.standard_normal(RESAMPLES)
    low, high = np.quantile(sums, [0.025, 0.975], method="inverted_cdf")
    return float(low), float(high)


@F.pandas_udf(T.StructType().add("low", T.DoubleType()).add("high", T.DoubleType()))
def _bounds(n: pd.Series, largest: pd.Series, others: pd.Series, total: pd.Series, squares: pd.Series) -> pd.DataFrame:
    rows = [resampled_bounds(a, np.asarray(b), *c) for a, b, *c in zip(n, largest, others, total, squares)]
    return pd.DataFrame(rows, columns=["low", "high"], dtype="float64")


def channel_revenue_intervals(credit: DataFrame, conversions: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per channel: ``orders`` that credit it, ``ihc_revenue``, and ``low`` and ``high``, its 95 % interval.

    Resampled are all credited orders that exist. Credit for unknown sessions goes to no channel.
    """
    known = credit.join(conversions.select("conv_id", "revenue"), "conv_id")
    n = known.select("conv_id").distinct().agg(F.count(F.lit(1)).alias("n"))
    parts = materialize(
        known.join(sessions.select("session_id", "channel_name"), "session_id").groupBy("channel_name", "conv_id")
        .agg(F.sum(F.col("ihc") * F.col("revenue")).alias("part")))
    # Each task keeps its own largest parts before the shuffle, so a big channel sends few rows.
    by_size = Window.partitionBy("channel_name").orderBy(F.desc(F.abs("part")), "conv_id")
    largest = (parts.withColumn("rank", F.row_number().over(by_size)).where(F.col("rank") <= LARGEST)
               .groupBy("channel_name").agg(F.collect_list("part").alias("largest")))
    square = F.col("part") * F.col("part")
    totals = parts.groupBy("channel_name").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("part").alias("ihc_revenue"), F.sum(square).alias("squares"))

    def of_largest(value):
        return F.aggregate("largest", F.lit(0.0), lambda a, x: a + value(x))

    bounds = _bounds("n", "largest", F.col("orders") - F.size("largest"), F.col("ihc_revenue") - of_largest(lambda x: x),
                     F.col("squares") - of_largest(lambda x: x * x))
    return totals.join(largest, "channel_name").crossJoin(F.broadcast(n)).withColumn("bounds", bounds).select(
        "channel_name", "orders", "ihc_revenue", "bounds.low", "bounds.high")
