import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.rows import DOCUMENT, odd_documents
from touchcredit.llm.repetition import Limits, keep_good, longest_repeats, measure, quality_rules


def longest_by_hand(words, i):
    best = 0
    for j in range(len(words)):
        k = 0
        while j != i and i + k < len(words) and j + k < len(words) and words[i + k] == words[j + k]:
            k += 1
        best = max(best, k)
    return best


@settings(max_examples=150, deadline=None)
@given(st.lists(st.lists(st.integers(0, 2), max_size=30), min_size=1, max_size=4))
def test_longest_repeats_match_a_plain_search(texts):
    codes = np.array([w for t in texts for w in t], np.int64)
    stops = np.cumsum([len(t) for t in texts])
    ends = np.repeat(stops, [len(t) for t in texts])
    expected = [longest_by_hand(t, i) for t in texts for i in range(len(t))]
    assert longest_repeats(codes, ends).tolist() == expected


@settings(max_examples=100, deadline=None)
@given(st.text("ab #é\n\t ", max_size=60))
def test_measures_match_a_plain_count(text):
    import re
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    got = {k: v[0] for k, v in measure([text.encode()], Limits(least_words=3, passage=4)).items()}
    triples = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, t in enumerate(triples) if triples.count(t) > 1 for k in range(3)}
    covered = {i + k for i in range(len(words)) if (n := longest_by_hand(words, i)) >= 4 for k in range(n)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    assert got["n_words"] == len(words) and got["word_chars"] == sum(map(len, words))
    assert got["n_symbols"] == text.count("#") and got["n_dup_lines"] == len(lines) - len(set(lines))
    assert got["n_repeat_words"] == len(repeated) and got["n_covered_words"] == len(covered)
    assert got["base_failed"] == (len(words) < 3 or 2 * len(repeated) > len(words))
    assert not (got["base_failed"] and got["kept"])


def test_repeated_passages_and_odd_rows(spark):
    fresh = " ".join(f"w{i}" for i in range(120))
    passage = " ".join(f"p{i}" for i in range(40))
    far = " ".join(f"q{i}" for i in range(240))
    docs = odd_documents(spark, [fresh, f"{fresh} {passage} x {passage}", f"{far} {fresh} {fresh} {fresh[:-5]}",
                                 " ".join(f"v{i}" for i in range(20000))])
    out = {r.doc_id: r for r in quality_rules(docs).collect()}
    assert quality_rules(docs).count() == docs.count()
    assert [out[i].kept for i in range(4)] == [True, False, False, True]
    assert (out[1].longest_repeat, out[1].n_covered_words) == (40, 80) and not out[1].base_failed
    assert all(out[i].n_words == 0 and not out[i].kept for i in (100, 101, None))
    kept = keep_good(docs)
    assert kept.schema == docs.schema and sorted(r.doc_id for r in kept.collect()) == [0, 3]
    assert quality_rules(spark.createDataFrame([], DOCUMENT)).count() == 0
