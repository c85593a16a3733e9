"""Removal effects against removing each channel by hand."""

import random

import pytest

from tests.fixtures import frames
from touchcredit.operators import paths as chains
from touchcredit.operators.paths import removal_effect_attribution, removal_effects


def rows(seed):
    """Made-up visits and orders of a few users, many in the same minute."""
    r = random.Random(seed)
    moment = lambda: (f"2026-11-0{r.randint(1, 3)}", f"1{r.randint(0, 2)}:00" + r.choice(["", ":00", ":00.5"]))
    sessions = [(f"s{i}", f"u{r.randint(0, 9)}", *moment(), r.choice("ABCDE"), 0, 0, 0) for i in range(60)]
    orders = [(str(i), f"u{r.randint(0, 11)}", *moment(), float(i)) for i in range(12)]
    sessions.append(("late", "u99", "2026-11-05", "10:00", "Only visits", 0, 0, 0))
    return sessions, orders


def paths(sessions, orders):
    seconds = lambda day, time: day + " " + (time + ":00" if len(time) == 5 else time)[:8]
    ordered = sorted(sessions, key=lambda s: (s[2], s[3], s[0]))
    out, used = [], set()
    for o in orders:
        journey = [s for s in ordered if s[1] == o[1] and seconds(s[2], s[3]) <= seconds(o[2], o[3])]
        used |= {s[0] for s in journey}
        if journey:
            out.append(([s[4] for s in journey], True, o[4]))
    for user in {s[1] for s in sessions}:
        rest = [s[4] for s in ordered if s[1] == user and s[0] not in used]
        if rest:
            out.append((rest, False, 0.0))
    return out


def chance_of_order(found, without=None):
    """The chance of an order from the start, by following the chain until nothing moves any more."""
    steps = {}
    for path, ordered, _ in found:
        for a, b in zip(["start", *path], [*path, "order" if ordered else "nothing"]):
            b = "nothing" if b == without else b
            steps.setdefault(a, {}).setdefault(b, 0)
            steps[a][b] += 1
    here, won = {"start": 1.0}, 0.0
    for _ in range(3000):
        after = {}
        for a, p in here.items():
            for b, n in steps[a].items():
                after[b] = after.get(b, 0) + p * n / sum(steps[a].values())
        won += after.pop("order", 0)
        after.pop("nothing", 0)
        here = after
    return won


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_effects_match_removing_each_channel(spark, seed):
    sessions, orders = rows(seed)
    s, _, c, _ = frames(spark, sessions=sessions, conversions=orders)
    got = {r.channel_name: r for r in removal_effect_attribution(s, c).collect()}
    found = paths(sessions, orders)
    p = chance_of_order(found)
    effects = {ch: 1 - chance_of_order(found, ch) / p for ch in {x for path, _, _ in found for x in path}}
    assert got.keys() == effects.keys() and got["Only visits"].removal_effect == 0
    total = sum(effects.values())
    for ch, e in effects.items():
        assert got[ch].removal_effect == pytest.approx(e, abs=1e-9)
        assert got[ch].orders == pytest.approx(e / total * sum(o for _, o, _ in found), abs=1e-8)
        assert got[ch].revenue == pytest.approx(e / total * sum(v for _, _, v in found), abs=1e-8)


def test_no_orders_give_no_effects(spark):
    s, _, c, _ = frames(spark, conversions=[])
    assert {(r.removal_effect, r.orders, r.revenue) for r in removal_effect_attribution(s, c).collect()} == {(0.0, 0.0, 0.0)}
    assert removal_effect_attribution(s.limit(0), c).count() == 0


def test_many_single_campaigns_fit_in_one_chain(monkeypatch):
    # Made-up chain: 6,000 campaigns between two channels, some of them one after the other.
    steps = [(None, "A", None, 50), ("A", "B", None, 20), ("B", None, "order", 30), ("A", None, "nothing", 9), ("B", "A", None, 5)]
    for n in range(6000):
        steps += [("A", f"c{n}", None, 1), (f"c{n}", f"c{n + 1}" if n % 3 == 0 else "B", None, 1), (f"c{n}", None, "order", n % 2)]
    steps = [s for s in steps if s[3]]
    assert len(removal_effects(steps)) == 6002
    few = [s for s in steps if not any(str(x).startswith("c") and int(x[1:]) > 60 for x in s[:2])]
    taken_out = removal_effects(few)
    monkeypatch.setattr(chains, "FEW_NEIGHBOURS", -1)
    assert taken_out == pytest.approx(removal_effects(few), abs=1e-12)


@pytest.mark.parametrize("few", [0, 100])
def test_paths_do_not_depend_on_the_number_of_labels(spark, monkeypatch, few):
    monkeypatch.setattr(chains, "FEW_LABELS", few)
    sessions = [(f"s{k}", "u", f"2026-11-0{k}", "10:00", label, 0, 0, 0) for k, label in enumerate(("A", "a", "B", "A"), 1)]
    sessions, _, orders, _ = frames(spark, sessions=sessions, conversions=[("c", "u", "2026-11-05", "10:00", 3.0)])
    assert [(r.path, r.orders, r.revenue, r.sessions) for r in chains.conversion_paths(sessions, orders).collect()] == [
        (["A", "B", "A"], 1, 3.0, 4)]
