"""Removing passages that occur more than once, by suffix automata.

The passages around each shared anchor are one shard of the reference text. Its
suffix automaton knows every sequence of words in the shard and how often it
occurs. Pieces of documents are streamed through the automaton of their shard,
which tells after every word the longest sequence up to there that occurs at
least twice. Shards go only to the tasks whose documents can match them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame

from touchcredit.llm.batches import map_rows
from touchcredit.llm.passages import merge, repeated_ranges

WINDOW = 35


class SuffixAutomaton:
    """All sequences in a set of weighted texts, with the number of times each occurs."""

    def __init__(self, texts: list[tuple[list[bytes], int]]) -> None:
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length, self.times = [-1], [0], [0]
        for words, times in texts:
            last = 0
            for w in words:
                last = self._extend(last, w)
                self.times[last] += times
        for s in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            self.times[self.link[s]] += self.times[s]

    def _state(self, after: dict[bytes, int], link: int, length: int) -> int:
        self.next.append(after)
        self.link.append(link)
        self.length.append(length)
        self.times.append(0)
        return len(self.link) - 1

    def _split(self, p: int, q: int, w: bytes) -> int:
        """The state of the sequence that leads from ``p`` over ``w``, split off ``q`` if that holds longer ones."""
        if self.length[q] == self.length[p] + 1:
            return q
        short = self._state(dict(self.next[q]), self.link[q], self.length[p] + 1)
        self.link[q] = short
        while p >= 0 and self.next[p].get(w) == q:
            self.next[p][w] = short
            p = self.link[p]
        return short

    def _extend(self, last: int, w: bytes) -> int:
        if w in self.next[last]:
            return self._split(last, self.next[last][w], w)
        new, p = self._state({}, 0, self.length[last] + 1), last
        while p >= 0 and w not in self.next[p]:
            self.next[p][w] = new
            p = self.link[p]
        if p >= 0:
            self.link[new] = self._split(p, self.next[p][w], w)
        return new

    def repeated(self, words: list[bytes]) -> Iterator[int]:
        """After each word, the length of the longest sequence up to there that occurs twice or more."""
        state = length = 0
        for w in words:
            while state and w not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if w in self.next[state]:
                state, length = self.next[state][w], length + 1
            while state and self.times[state] < 2:
                state = self.link[state]
                length = self.length[state]
            yield length


def match(pieces: list[tuple[list[bytes], int, int]], size: int) -> list[list[tuple[int, int]]]:
    """The ranges of each piece that windows of ``size`` words with another occurrence cover."""
    if len(pieces) == 1:  # every window of a piece occurs as often as the piece
        words, times, _ = pieces[0]
        if times > 1:
            return [[(0, len(words))]]
        if len(words) == size:
            return [[]]
    automaton = SuffixAutomaton([(w, n) for w, n, _ in pieces])
    return [merge((i + 1 - size, i + 1) for i, n in enumerate(automaton.repeated(words)) if n >= size)
            for words, _, _ in pieces]


def remove_repeated_passages(docs: DataFrame, size: int = WINDOW, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_words``, ``n_removed``, ``kept`` and ``kept_sha256``.

    A word goes if any window of ``size`` words around it occurs elsewhere in the
    corpus or in the same text. ``kept`` has the words that stay, joined by spaces.
    Repeated rows count as repetitions of each other. A null text has no words, and
    texts of fewer than ``size`` words stay whole. Further columns are ignored.
    """
    def run(batches: Iterable[dict[str, list]]) -> Iterator[dict[str, list]]:
        for b in batches:
            n_words, n_removed, kept = [], [], []
            for text, ranges in zip(b["_text"], b["ranges"]):
                words = text.split()
                rest, at = [], 0
                for start, end in merge((r["start"], r["end"]) for r in ranges or ()):
                    rest += words[at:start]
                    at = end
                rest += words[at:]
                n_words.append(len(words))
                n_removed.append(len(words) - len(rest))
                kept.append(b" ".join(rest))
            yield {"id": b["id"], "n_words": n_words, "n_removed": n_removed, "kept": [k.decode("utf-8", "replace") for k in kept],
                   "kept_sha256": [hashlib.sha256(k).hexdigest() for k in kept]}

    texts, ranges = repeated_ranges(docs, size, match, id_col, text_col)
    kind = docs.schema[id_col].dataType.simpleString()
    return map_rows(texts.join(ranges, "_row", "left").select("id", "_text", "ranges"),
                    f"id {kind}, n_words long, n_removed long, kept string, kept_sha256 string", run).withColumnRenamed("id", id_col)
