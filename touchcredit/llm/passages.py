"""Passages of a corpus that occur more than once, found around shared anchors.

Every window of ``size`` words has an anchor: of its short runs of words, the one
with the least hash. Equal windows have equal anchors, so windows whose anchor occurs
once in the corpus need no further look. Around the others, each document is cut
into pieces, one per anchor, that hold just the windows of that anchor. Equal pieces
are counted before they are shuffled. Pieces with the same anchor meet in one group,
where a matcher finds what they share. If the distinct pieces of an anchor are too many for one
task, they are cut into their windows instead, and the windows are counted.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.llm.batches import chunks, map_rows, row_key, store, text_bytes
from touchcredit.llm.hashing import mix, run_hashes, word_hashes

ANCHOR = 6
# Distinct pieces of an anchor that one task compares. So many take 20 MB and a second as sorted
# suffixes, and 250 MB and three seconds as an automaton.
GROUP_BYTES = 5_000_000

# Takes the distinct pieces of an anchor as (words, times it occurs, place of the anchor)
# and gives the ranges of words in each piece that occur elsewhere, too.
Matcher = Callable[[list[tuple[list[bytes], int, int]], int], list[list[tuple[int, int]]]]


def merge(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted ranges, joined where they touch."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(ranges):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def anchors(hashes: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """For a text given as word hashes: each anchor's hash, place, first and last window, and how often it comes there."""
    if len(hashes) < size:
        return (np.zeros(0, np.int64),) * 5
    runs = run_hashes(hashes, ANCHOR)
    windows = np.lib.stride_tricks.sliding_window_view(runs, size - ANCHOR + 1)
    place = windows.argmin(axis=1) + np.arange(len(windows))
    least = runs[place]
    # A phrase repeated over and over gives the same hash again and again: that is one anchor, at its first place.
    first = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    last = np.r_[first[1:] - 1, len(place) - 1]
    return least[first].view(np.int64), place[first], first, last, 1 + (place[last] != place[first])


def _by_text(texts: list[bytes], size: int) -> Iterator[tuple[int, list[bytes], tuple[np.ndarray, ...]]]:
    for part in chunks(texts):
        words = [texts[i].split() for i in part]
        hashes = word_hashes([w for ws in words for w in ws])
        start = 0
        for i, ws in zip(part, words):
            yield i, ws, anchors(hashes[start:start + len(ws)], size)
            start += len(ws)


def _shared_anchors(texts: DataFrame, size: int) -> DataFrame:
    """For each text, the places of anchors that occur elsewhere, too."""
    def run(batches: Iterable[dict[str, list]]) -> Iterator[dict[str, np.ndarray]]:
        for b in batches:
            found = [(b["_row"][i], a, p, n) for i, _, (a, p, _, _, n) in _by_text(b["_text"], size) if len(a)]
            if found:
                yield {"_row": np.repeat([f[0] for f in found], [len(f[1]) for f in found]),
                       "anchor": np.concatenate([f[1] for f in found]),
                       "place": np.concatenate([f[2] for f in found]).astype(np.int32),
                       "n": np.concatenate([f[3] for f in found]).astype(np.int8)}

    every = store(map_rows(texts, "_row long, anchor long, place int, n byte", run))
    often = store(every.groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1").select("anchor"))
    return store(every.drop("n").join(often, "anchor").groupBy("_row").agg(F.collect_set("place").alias("places")))


def _pieces(texts: DataFrame, shared: DataFrame, size: int) -> DataFrame:
    """The pieces around shared anchors: where they start, their words, and the group they belong to."""
    names = ("_row", "start", "group", "words", "place", "long")

    def run(batches: Iterable[dict[str, list]]) -> Iterator[dict[str, list]]:
        for b in batches:
            out: list[tuple] = []
            for i, words, (anchor, place, first, last, _) in _by_text(b["_text"], size):
                shared = set(b["places"][i])
                for a, p, s, e in zip(anchor.tolist(), place.tolist(), first.tolist(), last.tolist()):
                    if p in shared:
                        # Only a phrase that is repeated over and over makes long pieces.
                        out.append((b["_row"][i], s, a, b" ".join(words[s:e + size]), p - s, e - s > 20 * size))
                if len(out) >= 20_000:
                    yield dict(zip(names, zip(*out)))
                    out = []
            if out:
                yield dict(zip(names, zip(*out)))

    rows = texts.join(shared, "_row")
    return map_rows(rows, "_row long, start int, group long, words binary, place int, long boolean", run)


def _repeated_windows(pieces: DataFrame, size: int) -> DataFrame:
    """The repeated ranges of each distinct piece, found by counting all windows of all pieces."""
    def cut(batches: Iterable[dict[str, list]]) -> Iterator[dict[str, list]]:
        for b in batches:
            for group, piece, words, n in zip(b["group"], b["piece"], b["words"], b["n"]):
                own = word_hashes(words.split())
                # Two hashes, since a corpus has too many windows for 64 bits to tell apart.
                both = np.stack([run_hashes(own, size), run_hashes(mix(own), size)], axis=1).view(np.int64)
                order = np.lexsort((both[:, 1], both[:, 0]))
                first = np.flatnonzero(np.r_[True, (both[order[1:]] != both[order[:-1]]).any(axis=1)])
                ranges = [merge((i, i + size) for i in at.tolist()) for at in np.split(order, first[1:])]
                yield {"group": [group] * len(first), "piece": [piece] * len(first),
                       "a": both[order[first], 0], "b": both[order[first], 1], "n": n * np.diff(np.r_[first, len(order)]),
                       "ranges": [[{"start": x, "end": y} for x, y in r] for r in ranges]}

    def join(batches: Iterable[dict[str, list]]) -> Iterator[dict[str, list]]:
        for b in batches:
            yield {**b, "ranges": [[{"start": x, "end": y} for x, y in merge((r["start"], r["end"]) for r in rs)]
                                   for rs in b["ranges"]]}

    ranges = "ranges array<struct<start: int, end: int>>"
    windows = store(map_rows(pieces, f"group long, piece long, a long, b long, n long, {ranges}", cut))
    often = windows.groupBy("a", "b").agg(F.sum("n").alias("n")).where("n > 1").select("a", "b")
    found = windows.join(often, ["a", "b"]).groupBy("group", "piece").agg(F.flatten(F.collect_list("ranges")).alias("ranges"))
    return map_rows(found, f"group long, piece long, {ranges}", join)


def _match(pieces: DataFrame, size: int, matcher: Matcher) -> DataFrame:
    """The repeated ranges of each distinct piece."""
    def run(batches: Iterable[dict[str, list]]) -> Iterator[dict[str, list]]:
        group, held = None, []

        def found() -> dict[str, list]:
            ranges = matcher([(w.split(), n, p) for _, w, n, p in held], size)
            kept = [(h, r) for (h, _, _, _), r in zip(held, ranges) if r]
            return {"group": [group] * len(kept), "piece": [h for h, _ in kept],
                    "ranges": [[{"start": a, "end": b} for a, b in r] for _, r in kept]}

        for b in batches:
            for g, *row in zip(b["group"], b["piece"], b["words"], b["n"], b["place"]):
                if g != group and held:
                    yield found()
                    held = []
                group = g
                held.append(row)
        if held:
            yield found()

    counted = pieces.groupBy("group", "piece").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.struct("words", "place", "long")).alias("x"))
    counted = store(counted.select("group", "piece", "x.words", "n", "x.place", "x.long"))
    large = counted.groupBy("group").agg(F.sum(F.length("words")).alias("size"), F.max("long").alias("long"))
    large = large.where((F.col("size") > GROUP_BYTES) | F.col("long")).select("group")
    rows = counted.drop("long").join(large, "group", "left_anti").repartition("group").sortWithinPartitions("group")
    matched = map_rows(rows, "group long, piece long, ranges array<struct<start: int, end: int>>", run)
    rest = counted.join(large, "group", "left_semi").select("group", "piece", "words", "n")
    return matched.unionByName(_repeated_windows(rest, size))


def repeated_ranges(docs: DataFrame, size: int, matcher: Matcher, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """The texts (``_row``, ``id``, ``_text``) and, by ``_row``, the ranges of words that occur elsewhere."""
    texts = docs.select(row_key(id_col, text_col).alias("_row"), docs[id_col].alias("id"), text_bytes(text_col).alias("_text"))
    plain = texts.select("_row", "_text")
    pieces = store(_pieces(plain, _shared_anchors(plain, size), size).withColumn("piece", F.xxhash64("words", "place")))
    matched = store(_match(pieces, size, matcher))
    ranges = (pieces.select("_row", "start", "group", "piece").join(matched, ["group", "piece"])
              .groupBy("_row").agg(F.collect_set(F.struct("start", "ranges")).alias("found")))
    return texts, store(ranges.select("_row", F.flatten(F.transform("found", lambda x: F.transform(
        x["ranges"], lambda r: F.struct((x["start"] + r["start"]).alias("start"), (x["start"] + r["end"]).alias("end"))))).alias("ranges")))
