"""The retargeting stream with late, amended and replayed rows."""

from touchcredit.schemas import SCHEMAS
from touchcredit.streaming.audience import retargeting_audience


def visit(i, user, day, intent=1, time="10:00:00"):
    return (i, user, f"2026-11-{day:02}", time, f"Channel {i}", 0, intent, 0)


def order(i, user, day):
    return (i, user, f"2026-11-{day:02}", "10:00:00", 5.0)


def test_audience_follows_what_arrives(spark, scratch_dir):
    visits, orders, root = (f"{scratch_dir}/{x}" for x in ("visits", "orders", "warehouse"))

    def arrive(sessions=(), conversions=()):
        for rows, name, path in ((sessions, "session_sources", visits), (conversions, "conversions", orders)):
            spark.createDataFrame(list(rows), SCHEMAS[name]).coalesce(1).write.mode("append").parquet(path)
        out = retargeting_audience(spark, visits, orders, root, f"{scratch_dir}/checkpoint")
        return {r.user_id: (r.session_id, r.channel_name, r.intents) for r in out.collect()}

    # Made-up visitors: dan's intent is too fresh, eve only looked around, fay ordered in the same second.
    first = arrive([visit("a1", "ann", 1), visit("a2", "ann", 3), visit("a3", "ann", 3), visit("b1", "bob", 2),
                    visit("x1", "anonymous", 1), visit("d1", "dan", 9), visit("e1", "eve", 2, intent=0),
                    visit("f1", "fay", 4), visit("g1", "gil", 5, time="25:00")],
                   [order("1", "fay", 4), order("2", "ann", 2)])
    assert first == {"ann": ("a3", "Channel a3", 2), "bob": ("b1", "Channel b1", 1)}
    # A late order removes bob; other rows for a3 and for fay's order set both aside; a later visit ages dan's intent.
    second = arrive([visit("a3", "someone", 3), visit("z1", "zoe", 10, intent=0)], [order("3", "bob", 6), order("1", "fay", 5)])
    assert second == {"ann": ("a2", "Channel a2", 1), "dan": ("d1", "Channel d1", 1), "fay": ("f1", "Channel f1", 1)}
    # A replay changes nothing. Without zoe's visit, dan's intent is the newest of all.
    assert arrive([visit("a2", "ann", 3)], [order("3", "bob", 6)]) == second
    assert arrive([visit("z1", "zoe", 11, intent=0)]).keys() == {"ann", "fay"}
