import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.rows import DOCUMENT, odd_documents
from touchcredit.llm.decontamination import drop_contaminated, find_benchmark_text

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ITEM = "item_id long, text string, n_hit long"


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(text, items, size):
    """Hit words and found items by comparing all places."""
    have, hit, found = words(text), set(), set()
    for item, item_text in items:
        own = words(item_text)
        for i in range(max(len(own) - size, 0) + 1 if own else 0):
            w = own[i:i + size]
            for j in range(len(have)):
                if have[j:j + len(w)] == w:
                    hit |= set(range(j, j + len(w)))
                    found.add(str(item))
    return len(have), len(hit), sorted(found)


def test_hits_match_a_plain_search(spark):
    pieces = st.text("abA É1.-\n", max_size=25)
    cases = []

    @settings(max_examples=60, deadline=None, database=None)
    @given(st.lists(pieces, max_size=4), pieces)
    def gather(items, text):
        cases.append((items, text))

    gather()
    for items, texts in [(cases[-1][0] + ["a b a", "É1", None, ""], [t for _, t in cases])]:
        listed = list(enumerate(items))
        out = find_benchmark_text(odd_documents(spark, texts), spark.createDataFrame(
            [(i, t, 0) for i, t in listed], ITEM), size=2)
        got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in out.collect()}
        for i, t in enumerate(texts):
            assert got[i] == by_hand(t, listed, 2), t


def test_spans_lead_back_to_the_original_text(spark):
    item = "How many, moons (in total) does the 4th planet have: two?"
    text = "Ünrelated — intro. HOW many moons in TOTAL does the 4th planet have? Two! The end."
    docs = odd_documents(spark, [text, "how many moons in total does the 4th star have two", "short answer"])
    items = spark.createDataFrame([(7, item, 1), (8, "Short answer", 1), (8, "Short answer", 1), (None, None, None)], ITEM)
    rows = {r.doc_id: r for r in find_benchmark_text(docs, items).collect()}
    assert [text[s.start:s.end] for s in rows[0].spans] == ["HOW many moons in TOTAL does the 4th planet have? Two"]
    assert rows[0]["items"] == ["7"] and rows[1].n_hit == 0 and rows[2]["items"] == ["8"]
    assert rows[None].n_words == 0
    left = drop_contaminated(docs, items)
    assert left.schema == docs.schema and left.count() == docs.count() - 2
    assert find_benchmark_text(spark.createDataFrame([], DOCUMENT), items).count() == 0
    assert drop_contaminated(docs, spark.createDataFrame([], ITEM)).count() == docs.count()


def test_many_items_are_dealt_over_several_automata(spark, monkeypatch):
    from touchcredit.llm import decontamination
    monkeypatch.setattr(decontamination, "AUTOMATON_WORDS", 100)
    items = spark.createDataFrame([(i, f"item {i} has words of its own like w{i}", 0) for i in range(60)], ITEM)
    docs = odd_documents(spark, [f"so item {i} has words of its own like w{i} and more" for i in range(60)])
    out = {r.doc_id: r for r in find_benchmark_text(docs, items).collect()}
    assert all(out[i]["items"] == [str(i)] and out[i].n_hit == 9 for i in range(60))
