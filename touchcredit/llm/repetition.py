"""Quality rules: simple counts and repeated passages within each text.

Repetition is measured on a suffix array of the text's words. In sorted order,
suffixes that begin alike are neighbours, and the longest prefix that a suffix
shares with a neighbour is the longest passage starting there that the text
holds elsewhere, too. The union of these passages is the repeated part of the text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from touchcredit.llm.batches import chunks, map_rows, text_bytes

SORTED_BYTES = 2_000_000  # of text at a time; sorting takes about 100 times as much memory
SYMBOLS = b"#*$%&|<>"
_SPACES = b" \t\n\r\x0b\x0c"
_CONTINUATION = bytes(range(0x80, 0xC0))  # bytes that continue a UTF-8 character


@dataclass(frozen=True)
class Limits:
    """What a text may hold. Passages shorter than ``passage`` words don't count as repeated."""

    least_words: int = 50
    repeated_percent: int = 50  # words in three-word windows that occur twice
    passage: int = 10
    covered: float = 0.3  # share of words in repeated passages
    longest: int = 200  # words of the longest repeated passage


def longest_repeats(codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest passage from there that occurs again in its text.

    ``codes`` holds the words of many texts, one text after the other, and
    ``ends`` for each word where its text ends. The suffixes of each text are
    sorted by prefix doubling, in which each round only handles suffixes that
    are not yet told apart.
    """
    n = len(codes)
    longest = np.zeros(n, np.int64)
    if n < 2:
        return longest
    at = np.arange(n)
    key = ends.astype(np.int64) << 32 | codes
    order = np.argsort(key, kind="stable")
    new = np.r_[True, np.diff(key[order]) != 0]
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, at, 0))
    levels = [rank]
    active = order[~(new & np.r_[new[1:], True])]
    width = 1
    while len(active):
        after = active + width
        second = np.where(after < ends[active], rank[np.minimum(after, n - 1)], -1)
        key = rank[active] * (n + 1) + second + 1
        order = np.argsort(key, kind="stable")
        active, key = active[order], key[order]
        group, i = rank[active], at[: len(active)]
        opens = np.r_[True, np.diff(group) != 0]
        new = np.r_[True, np.diff(key) != 0]
        rank = rank.copy()
        rank[active] = group + np.maximum.accumulate(np.where(new, i, 0)) - np.maximum.accumulate(np.where(opens, i, 0))
        levels.append(rank)
        active = active[~(new & np.r_[new[1:], True])]
        width *= 2
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = at
    a, b = suffixes[:-1], suffixes[1:]
    same = levels[0][a] == levels[0][b]
    a, b = a[same], b[same]
    shared = np.zeros(len(a), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        x, y = a + shared, b + shared
        inside = (x < ends[a]) & (y < ends[b])
        shared += (inside & (levels[k][np.minimum(x, n - 1)] == levels[k][np.minimum(y, n - 1)])) << k
    longest[a] = shared
    longest[b] = np.maximum(longest[b], shared)
    return longest


def covered_words(starts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` words lie in any of the passages."""
    edges = np.bincount(starts, minlength=n + 1) - np.bincount(starts + lengths, minlength=n + 1)
    return np.cumsum(edges)[:n] > 0


def _repeated_lines(text: bytes) -> int:
    lines = [x for x in text.split(b"\n") if x.strip(_SPACES)]
    return len(lines) - len(set(lines))


def measure(texts: list[bytes], limits: Limits) -> dict[str, list]:
    """The columns of :func:`quality_rules` for these texts."""
    known: dict[bytes, int] = {}
    words = [t.split() for t in texts]
    counts = np.array([len(w) for w in words], np.int64)
    codes = np.fromiter((known.setdefault(x, len(known)) for w in words for x in w), np.int64, counts.sum())
    stops = np.cumsum(counts)
    ends = np.repeat(stops, counts)
    repeats = longest_repeats(codes, ends)
    of = np.repeat(np.arange(len(texts)), counts)

    def words_within(least: int, whole: bool) -> np.ndarray:
        starts = np.flatnonzero(repeats >= least)
        lengths = repeats[starts] if whole else np.full(len(starts), least)
        return np.bincount(of, covered_words(starts, lengths, len(codes)), len(texts)).astype(np.int64)

    repeat_words, covered = words_within(3, False), words_within(limits.passage, True)
    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, of, repeats)
    failed = (counts < limits.least_words) | (100 * repeat_words > limits.repeated_percent * counts)
    kept = ~failed & (covered <= limits.covered * counts) & (longest <= limits.longest)
    return {
        "n_words": counts.tolist(),
        "word_chars": [len(t.translate(None, _SPACES + _CONTINUATION)) for t in texts],
        "n_symbols": [len(t) - len(t.translate(None, SYMBOLS)) for t in texts],
        "n_dup_lines": [_repeated_lines(t) for t in texts],
        "n_repeat_words": repeat_words.tolist(),
        "n_covered_words": covered.tolist(),
        "longest_repeat": longest.tolist(),
        "base_failed": failed.tolist(),
        "kept": kept.tolist(),
    }


MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "n_covered_words long, longest_repeat long, base_failed boolean, kept boolean")


def quality_rules(docs: DataFrame, limits: Limits = Limits(), id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per document: its id, its measures, and whether it is ``kept``.

    Words are what white space (space and U+0009 to U+000D) separates.
    ``n_covered_words`` counts words in repeated passages, ``longest_repeat`` is
    the longest such passage in words. A null text has no words and is not kept.
    Repeated rows are measured alike; further columns are ignored.
    """
    def run(batches: Iterable[dict[str, list]]) -> Iterator[dict[str, list]]:
        for b in batches:
            for part in chunks(b["_text"], SORTED_BYTES):
                yield {"_id": [b["_id"][i] for i in part]} | measure([b["_text"][i] for i in part], limits)

    rows = docs.select(docs[id_col].alias("_id"), text_bytes(text_col).alias("_text"))
    kind = docs.schema[id_col].dataType.simpleString()
    return map_rows(rows, f"_id {kind}, {MEASURES}", run).withColumnRenamed("_id", id_col)


def keep_good(docs: DataFrame, limits: Limits = Limits(), text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass the quality rules, with all their columns."""
    def run(batches: Iterable[dict[str, list]]) -> Iterator[dict[str, list]]:
        for b in batches:
            texts = [(t or "").encode() for t in b[text_col]]
            for part in chunks(texts, SORTED_BYTES):
                kept = measure([texts[i] for i in part], limits)["kept"]
                yield {c: [v[i] for i, k in zip(part, kept) if k] for c, v in b.items()}

    return map_rows(docs, docs.schema, run)
