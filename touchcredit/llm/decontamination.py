"""Finding benchmark questions and answers in training documents.

All windows of ten words of all benchmark items go into one Aho-Corasick
automaton, which finds every occurrence of every window in one pass over a
document. Both sides are normalised first: only letters and digits count, in
lower case. Hits are mapped back to places in the original text, so that they
can be inspected or cut out.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.llm.batches import map_rows, text_bytes

WINDOW = 10
AUTOMATON_WORDS = 200_000  # an automaton over so many item words takes about 500 MB at most
# Digits, lower-case letters and all bytes of non-ASCII characters stay; the rest separates words.
_NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
                for c in range(256))


def normalise(text: bytes) -> bytes:
    """Words in lower case at their old places, with spaces for all else."""
    return text.translate(_NORMAL)


def windows(text: bytes, size: int = WINDOW) -> set[bytes]:
    """Each run of ``size`` words; a shorter text is one window."""
    words = normalise(text).split()
    if not words:
        return set()
    return {b" ".join(words[i:i + size]) for i in range(max(len(words) - size, 0) + 1)}


def _automaton(items: list[tuple[str, bytes]], size: int) -> ahocorasick.Automaton | None:
    """Finds each window and tells its number of words and the items that hold it."""
    holders: dict[bytes, set[str]] = {}
    for item, text in items:
        for w in windows(text, size):
            holders.setdefault(w, set()).add(item)
    if not holders:
        return None
    found = ahocorasick.Automaton()
    for w, ids in holders.items():
        # One character for each byte, with a space on both sides: whole words only.
        found.add_word(f" {w.decode('latin-1')} ", (w.count(b" ") + 1, tuple(sorted(ids))))
    found.make_automaton()
    return found


@lru_cache(maxsize=1)
def _load(block: Broadcast, size: int) -> ahocorasick.Automaton | None:
    return _automaton(block.value, size)


def _blocks(items: DataFrame, id_col: str, text_col: str) -> list[Broadcast]:
    """The items in broadcast blocks of bounded size."""
    rows = items.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("id"),
                        text_bytes(text_col).alias("text"))
    # A word and its separator take two bytes at least.
    size = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    n = -(-size // (2 * AUTOMATON_WORDS)) or 1
    block = F.pmod(F.xxhash64("id", "text"), F.lit(n))
    context = items.sparkSession.sparkContext
    return [context.broadcast([(r.id, bytes(r.text)) for r in rows.where(block == i).collect()]) for i in range(n)]


def _merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if merged and a <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(b, merged[-1][1]))
        else:
            merged.append((a, b))
    return merged


def _places(text: bytes, words: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Ranges of words as ranges of characters in the original text."""
    is_word = np.frombuffer(normalise(text), np.uint8) != 32
    edges = np.flatnonzero(np.diff(np.r_[False, is_word, False].astype(np.int8)))
    characters = np.r_[0, np.cumsum(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)]
    return [{"start": int(characters[edges[2 * a]]), "end": int(characters[edges[2 * b - 1]])} for a, b in words]


def find_benchmark_text(docs: DataFrame, items: DataFrame, size: int = WINDOW, id_col: str = "doc_id",
                        text_col: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per document: its id, ``n_words``, ``n_hit`` (words in any hit),
    ``items`` (ids of the items found, as sorted text) and ``spans`` (the hits
    as ranges of characters, merged where they overlap).

    An item of fewer than ``size`` words is found as a whole; one without words
    is never found. A null text has no words. An item without an id goes by the
    empty id. Repeated documents and items are found alike; further columns are
    ignored. Items that are too many for one automaton are dealt over several,
    which scan each batch in turn.
    """
    blocks = _blocks(items, item_id, item_text)

    def run(batches: Iterable[dict[str, list]]) -> Iterator[dict[str, list]]:
        for b in batches:
            normal = [normalise(t).split() for t in b["_text"]]
            hits: dict[int, list[tuple[int, int]]] = {}
            found: dict[int, set[str]] = {}
            for block in blocks:
                if not (automaton := _load(block, size)):
                    continue
                for i, words in enumerate(normal):
                    text = f" {b' '.join(words).decode('latin-1')} "
                    matches = list(automaton.iter(text))
                    if matches:
                        spaces = np.flatnonzero(np.frombuffer(text.encode("latin-1"), np.uint8) == 32)
                        stops = np.searchsorted(spaces, [end for end, _ in matches]).tolist()
                        hits.setdefault(i, []).extend((e - m[0], e) for e, (_, m) in zip(stops, matches))
                        found.setdefault(i, set()).update(x for _, m in matches for x in m[1])
            merged = [_merge(hits.get(i, [])) for i in range(len(normal))]
            yield {
                "_id": b["_id"],
                "n_words": [len(w) for w in normal],
                "n_hit": [sum(e - s for s, e in m) for m in merged],
                "items": [sorted(found.get(i, ())) for i in range(len(normal))],
                "spans": [_places(t, m) if m else [] for t, m in zip(b["_text"], merged)],
            }

    rows = docs.select(docs[id_col].alias("_id"), text_bytes(text_col).alias("_text"))
    kind = docs.schema[id_col].dataType.simpleString()
    return map_rows(rows, f"_id {kind}, n_words long, n_hit long, items array<string>, "
                          "spans array<struct<start: long, end: long>>", run).withColumnRenamed("_id", id_col)


def drop_contaminated(docs: DataFrame, items: DataFrame, size: int = WINDOW, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no window of any item, with all their columns."""
    blocks = _blocks(items, "item_id", "text")

    def run(batches: Iterable[dict[str, list]]) -> Iterator[dict[str, list]]:
        for b in batches:
            clean = [f" {b' '.join(normalise((t or '').encode()).split()).decode('latin-1')} " for t in b[text_col]]
            keep = list(range(len(clean)))
            for block in blocks:
                if automaton := _load(block, size):
                    keep = [i for i in keep if next(automaton.iter(clean[i]), None) is None]
            yield {c: [v[i] for i in keep] for c, v in b.items()}

    return map_rows(docs, docs.schema, run)
