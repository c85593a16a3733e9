"""The built-in three-phase attribution model and credit redistribution.

This model is our own heuristic, used when no external scorer is supplied.
For a journey of n sessions in journey order i = 1..n, let w be
``impression_weight`` (default 0.5) on view-through impressions and 1
otherwise. Raw phase scores:

* initializer: w / i, so early sessions open the journey;
* holder: w x holder_engagement, or w for every session when no session in the
  journey has holder_engagement > 0;
* closer: w x closer_engagement, or w for the last session only when none has
  closer_engagement > 0.

A phase share is its raw score over the journey total of that phase; ``ihc``
is the weighted sum of the three shares (equal thirds by default), so each
share column and ``ihc`` sum to 1 per order.

Redistribution then moves, per phase, the share of *donor* sessions (on a
listed channel, exact text) in equal parts to *receivers*: other sessions in
the allowed direction whose share, rounded to nine places, exceeds the
phase's threshold. A donor with no receiver keeps its share; otherwise its
share becomes exactly 0. Both steps are running sums in journey order, done
with the skew-safe scans of :mod:`touchcredit.operators.ordering`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.operators.ordering import journey_scan
from touchcredit.operators.touchpoints import required_flag

PHASES = ("initializer", "holder", "closer")
EARLIER = "earlier_sessions_only"
LATER = "later_sessions_only"
ANY = "any_session"


@dataclass(frozen=True)
class PhaseRule:
    direction: str
    receive_threshold: float
    labels: tuple[str, ...]


# The redistribution rules sent with every scoring request, one per phase.
DEFAULT_RULES: dict[str, PhaseRule] = {
    "initializer": PhaseRule(EARLIER, 0.0, ("Direct", "Email_Newsletter")),
    "holder": PhaseRule(ANY, 0.0, ("Direct", "Email_Newsletter")),
    "closer": PhaseRule(LATER, 0.1, ("SEO - Brand",)),
}

DEFAULT_WEIGHTS = (1 / 3, 1 / 3, 1 / 3)


def _ihc(weights: tuple[float, float, float], cols: list[str]):
    if weights == DEFAULT_WEIGHTS:
        return (F.col(cols[0]) + F.col(cols[1]) + F.col(cols[2])) / 3.0
    return sum(F.lit(float(w)) * F.col(c) for w, c in zip(weights, cols))


def phase_shares(positioned: DataFrame, weights: tuple[float, float, float] = DEFAULT_WEIGHTS,
                 impression_weight: float = 0.5) -> DataFrame:
    """Add ``initializer_share``, ``holder_share``, ``closer_share`` and ``ihc``.

    ``positioned`` comes from :func:`touchcredit.operators.touchpoints.position_journeys`.
    """
    if impression_weight <= 0:
        raise ValueError("impression_weight must be positive")
    h, c, imp = (required_flag(n) for n in ("holder_engagement", "closer_engagement", "impression_interaction"))
    w = F.when(imp == 1, F.lit(float(impression_weight))).otherwise(F.lit(1.0))
    last = F.col("position") == F.col("journey_length")
    base = positioned.withColumn("_w", w)
    w = F.col("_w")
    scanned = journey_scan(base, {
        "_ri": w / F.col("position"),
        "_rh": w * h,
        "_rc": w * c,
        "_nh": (h > 0).cast("long"),
        "_nc": (c > 0).cast("long"),
        "_rw": w,
        "_rl": F.when(last, w).otherwise(F.lit(0.0)),
    }, running=False)
    any_h = F.col("_nh_total") > 0
    any_c = F.col("_nc_total") > 0
    shares = scanned.select(
        *positioned.columns,
        F.try_divide(w / F.col("position"), F.col("_ri_total")).alias("initializer_share"),
        F.try_divide(F.when(any_h, w * h).otherwise(w), F.when(any_h, F.col("_rh_total")).otherwise(F.col("_rw_total")))
        .alias("holder_share"),
        F.try_divide(
            F.when(any_c, w * c).otherwise(F.when(last, w).otherwise(F.lit(0.0))),
            F.when(any_c, F.col("_rc_total")).otherwise(F.col("_rl_total")),
        ).alias("closer_share"),
    )
    return shares.withColumn("ihc", _ihc(weights, [f"{p}_share" for p in PHASES]))


def redistribute(shares: DataFrame, rules: dict[str, PhaseRule] = DEFAULT_RULES,
                 weights: tuple[float, float, float] = DEFAULT_WEIGHTS) -> DataFrame:
    """Apply the per-phase redistribution rules to the output of :func:`phase_shares`."""
    for p in PHASES:
        if rules[p].direction not in (EARLIER, LATER, ANY):
            raise ValueError(f"Unknown direction for {p}: {rules[p].direction}")
    df = shares
    for p in PHASES:
        r = rules[p]
        donor = F.col("channel_name").isin(list(r.labels)) if r.labels else F.lit(False)
        df = df.withColumn(f"_d_{p}", F.coalesce(donor, F.lit(False)))
        df = df.withColumn(
            f"_e_{p}",
            (~F.col(f"_d_{p}") & (F.round(F.col(f"{p}_share"), 9) > F.lit(float(r.receive_threshold)))),
        )
    # Receivers each donor can reach.
    counted = journey_scan(df, {f"_n_{p}": F.col(f"_e_{p}").cast("long") for p in PHASES})
    for p in PHASES:
        upto, total = F.col(f"_n_{p}_upto"), F.col(f"_n_{p}_total")
        reach = {EARLIER: upto, LATER: total - upto, ANY: total}[rules[p].direction]
        counted = counted.withColumn(f"_r_{p}", reach)
        counted = counted.withColumn(
            f"_g_{p}",
            F.when(F.col(f"_d_{p}") & (F.col(f"_r_{p}") > 0), F.col(f"{p}_share") / F.col(f"_r_{p}"))
            .otherwise(F.lit(0.0)),
        )
    # What each receiver gets from the donors that can reach it.
    gifts = journey_scan(counted, {f"_gs_{p}": F.col(f"_g_{p}") for p in PHASES})
    out = []
    for p in PHASES:
        upto, total = F.col(f"_gs_{p}_upto"), F.col(f"_gs_{p}_total")
        received = {EARLIER: total - upto, LATER: upto, ANY: total}[rules[p].direction]
        out.append(
            F.when(F.col(f"_d_{p}") & (F.col(f"_r_{p}") > 0), F.lit(0.0))
            .when(F.col(f"_e_{p}"), F.col(f"{p}_share") + received)
            .otherwise(F.col(f"{p}_share"))
            .alias(f"{p}_share")
        )
    keep = [c for c in shares.columns if c not in {f"{p}_share" for p in PHASES} | {"ihc"}]
    result = gifts.select(*keep, *out)
    return result.withColumn("ihc", _ihc(weights, [f"{p}_share" for p in PHASES]))


MODEL_COLUMNS = ("conv_id", "session_id", "initializer_share", "holder_share", "closer_share", "ihc")
