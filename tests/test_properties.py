"""Random small journeys: the model against a brute-force version, and conservation."""

from collections import defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from touchcredit.operators import journeys as J
from touchcredit.operators import reporting as R
from touchcredit.operators.model import DEFAULT_RULES, PHASES, phase_shares, redistribute
from touchcredit.operators.touchpoints import position_journeys
from touchcredit.schemas import SCHEMAS

CHANNELS = ["Direct", "Email_Newsletter", "SEO - Brand", "Paid", "Social", "direct"]


def brute_force(sessions, conversions):
    """Journeys and model credit computed row by row."""
    out = {}
    for conv_id, user, cdate, ctime, _rev in conversions:
        rows = sorted((s for s in sessions if s[1] == user and (s[2], s[3]) <= (cdate, ctime)),
                      key=lambda s: (s[2], s[3], s[0]))
        if not rows:
            continue
        n = len(rows)
        w = [0.5 if s[7] == 1 else 1.0 for s in rows]
        h = [s[5] for s in rows]
        c = [s[6] for s in rows]
        raw = {
            "initializer": [w[i] / (i + 1) for i in range(n)],
            "holder": [w[i] * h[i] for i in range(n)] if max(h) > 0 else list(w),
            "closer": [w[i] * c[i] for i in range(n)] if max(c) > 0 else [w[i] if i == n - 1 else 0.0 for i in range(n)],
        }
        shares = {p: [x / sum(v) for x in v] for p, v in raw.items()}
        final = {}
        for p in PHASES:
            rule = DEFAULT_RULES[p]
            s = shares[p]
            donor = [rows[i][4] in rule.labels for i in range(n)]
            elig = [not donor[i] and round(s[i], 9) > rule.receive_threshold for i in range(n)]
            new = list(s)
            for d in range(n):
                if not donor[d]:
                    continue
                if rule.direction == "earlier_sessions_only":
                    recv = [i for i in range(d) if elig[i]]
                elif rule.direction == "later_sessions_only":
                    recv = [i for i in range(d + 1, n) if elig[i]]
                else:
                    recv = [i for i in range(n) if elig[i]]
                if recv:
                    new[d] = 0.0
                    for i in recv:
                        new[i] += s[d] / len(recv)
            final[p] = new
        for i, srow in enumerate(rows):
            out[(conv_id, srow[0])] = sum(final[p][i] for p in PHASES) / 3
    return out


session_rows = st.lists(
    st.tuples(st.sampled_from(["u1", "u2", "u3"]), st.integers(0, 5), st.sampled_from(CHANNELS),
              st.integers(0, 2), st.integers(0, 2), st.integers(0, 1)),
    min_size=1, max_size=14,
)
order_rows = st.lists(st.tuples(st.sampled_from(["u1", "u2", "u3"]), st.integers(0, 6),
                                st.floats(0, 500, allow_nan=False)), min_size=1, max_size=5)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(session_rows, order_rows)
def test_model_matches_brute_force_and_conserves_credit(spark, srows, orows):
    # Few distinct hours, so equal timestamps (ties) are common.
    sessions = [(f"s{k:02d}", u, "2024-01-01", f"{hour:02d}:00:00", ch, h, c, imp)
                for k, (u, hour, ch, h, c, imp) in enumerate(srows)]
    conversions = [(f"c{k}", u, "2024-01-01", f"{hour:02d}:00:00", rev) for k, (u, hour, rev) in enumerate(orows)]
    s = spark.createDataFrame(sessions, SCHEMAS["session_sources"])
    c = spark.createDataFrame(conversions, SCHEMAS["conversions"])
    k = spark.createDataFrame([(x[0], 1.0) for x in sessions], SCHEMAS["session_costs"])
    model = redistribute(phase_shares(position_journeys(J.build_journeys(c, s, k))))
    rows = model.collect()
    got = {(r.conv_id, r.session_id): r.ihc for r in rows}
    want = brute_force(sessions, conversions)
    assert got.keys() == want.keys()
    for key, v in want.items():
        assert got[key] == pytest.approx(v, abs=1e-12)
    per_order = defaultdict(lambda: [0.0, 0.0, 0.0, 0.0])
    for r in rows:
        for j, col in enumerate(["initializer_share", "holder_share", "closer_share", "ihc"]):
            assert r[col] >= -1e-15
            per_order[r.conv_id][j] += r[col]
    assert all(v == pytest.approx([1.0] * 4, abs=1e-9) for v in per_order.values())

    # Attributed revenue equals journey revenue, and per-session cost equals the input cost.
    credit = model.select("conv_id", "session_id", "ihc")
    rep = R.channel_daily_report(s, k, credit, c, R.PER_SESSION).collect()
    assert sum(r.cost for r in rep) == pytest.approx(float(len(sessions)))
    revenue = {x[0]: x[4] for x in conversions if any(key[0] == x[0] for key in want)}
    assert sum(r.ihc_revenue for r in rep) == pytest.approx(sum(revenue.values()), rel=1e-9, abs=1e-9)
