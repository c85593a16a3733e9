"""Finding long passages that documents share, by sparse suffix arrays.

A full suffix array has an entry for every word of the corpus. Here, only
suffixes at anchors stay: places that the text itself selects, so that equal
passages select equal places. The suffixes at each anchor are sorted and compared
with their neighbours, and each match is extended to the right and to the left.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame

from touchcredit.llm.batches import map_rows
from touchcredit.llm.passages import ANCHOR, merge, repeated_ranges

LEAST = 50


def _shared(a: list[bytes], b: list[bytes]) -> int:
    """The number of words with which both begin."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    return next(i for i in range(n) if a[i] != b[i])


def match(pieces: list[tuple[list[bytes], int, int]], size: int) -> list[list[tuple[int, int]]]:
    """For each piece, its matches of at least ``size`` words.

    The suffixes that agree in some number of words to the right of the anchor are
    neighbours in suffix order. Among them, those that agree furthest to the left are
    neighbours in the order of the words before the anchor, read backwards. So each
    such number needs one look at neighbours only, and no match is missed.
    """
    found = [[(0, len(w))] if n > 1 else [] for w, n, _ in pieces]
    # A piece holds its anchor several times if it repeats a phrase over and over. Twice
    # the window is all that a piece has to each side of its anchor otherwise.
    places = [(i, j) for i, (w, _, p) in enumerate(pieces)
              for j in range(p, len(w) - ANCHOR + 1) if w[j:j + ANCHOR] == w[p:p + ANCHOR]]
    after = [pieces[i][0][j:j + 2 * size] for i, j in places]
    before = [pieces[i][0][max(j - 2 * size, 0):j][::-1] for i, j in places]
    suffixes = sorted(range(len(places)), key=after.__getitem__)
    agree = [_shared(after[a], after[b]) for a, b in zip(suffixes, suffixes[1:])]
    leftward = {x: rank for rank, x in enumerate(sorted(range(len(places)), key=before.__getitem__))}
    compared = set()
    for least in {min(n, size) for n in agree}:
        start = 0
        for end in [i + 1 for i, n in enumerate(agree) if n < least] + [len(suffixes)]:
            alike = sorted(suffixes[start:end], key=leftward.__getitem__)
            start = end
            for a, b in zip(alike, alike[1:]):
                if (a, b) in compared:
                    continue
                compared.add((a, b))
                right, left = _shared(after[a], after[b]), _shared(before[a], before[b])
                if left + right >= size:
                    for i, j in (places[a], places[b]):
                        found[i].append((j - left, j + right))
    return [merge(f) for f in found]


def find_repeated_passages(docs: DataFrame, size: int = LEAST, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """One row per repeated passage: the document's id, ``start`` and ``end`` (counted in words).

    Passages have at least ``size`` words and occur in another place, too; those
    that overlap in a document are one. Documents without any have no row.
    Repeated rows repeat each other. Null texts have no words; further columns are
    ignored.
    """
    def run(batches: Iterable[dict[str, list]]) -> Iterator[dict[str, list]]:
        for b in batches:
            rows = [(i, s, e) for i, ranges in zip(b["id"], b["ranges"])
                    for s, e in merge((r["start"], r["end"]) for r in ranges)]
            yield {c: [r[k] for r in rows] for k, c in enumerate(("id", "start", "end"))}

    texts, ranges = repeated_ranges(docs, size, match, id_col, text_col)
    kind = docs.schema[id_col].dataType.simpleString()
    return map_rows(texts.select("_row", "id").join(ranges, "_row").select("id", "ranges"),
                    f"id {kind}, start long, end long", run).withColumnRenamed("id", id_col)
