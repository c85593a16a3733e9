"""Finding stretches of text that repeat one phrase over and over, and cutting them down to it.

A run is a stretch of words in which words ``period`` apart are the same, for the
least such period, and which no neighbouring word extends. Runs of few words or of
fewer than three rounds don't count.

The search names all factors (stretches of 1, 2, 4, 8 ... words) so that equal factors
have equal names: the dictionary of basic factors. A run whose period is between L and
2L holds a factor of L words whose next occurrence is exactly one period on. So, for each
L, next occurrences that are at most 2L on propose all periods. Comparing names by
falling length then tells how far each proposal reaches to both sides.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from touchcredit.llm.batches import chunks, map_rows, text_bytes

LEAST_WORDS = 24
LEAST_ROUNDS = 3

RUN = "struct<start: long, length: long, period: long>"
Run = tuple[int, int, int]


def _factors(words: np.ndarray, stops: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """The names of factors of 1, 4, 16 ... words, and the proposals: places and periods.

    ``words`` holds the codes of the words of several texts, ``stops`` the end of each
    word's text. A factor that comes only once in its text, or would pass its end, is named -1.
    """
    names, places, periods = [], [], []
    key = stops << 32 | words  # factors of different texts are never equal
    alive = np.arange(len(words), dtype=np.int32)
    size = 1
    while len(alive):
        order = np.argsort(key, kind="stable").astype(np.int32)
        at, key = alive[order], key[order]
        same = key[1:] == key[:-1]
        repeated = np.r_[same, False] | np.r_[False, same]
        name = np.full(len(words), -1, np.int32)
        name[at] = np.where(repeated, np.cumsum(np.r_[False, key[1:] != key[:-1]]), -1)
        if size.bit_length() % 2:  # every other length is enough to measure how far a proposal reaches
            names.append(name)
        gap = (at[1:] - at[:-1])[same]
        near = gap <= 2 * size
        found, gap = at[:-1][same][near], gap[near]
        by_place = np.argsort(found)
        found, gap = found[by_place], gap[by_place]
        # Neighbouring places that propose the same period lie in the same run.
        new = np.r_[True, (found[1:] != found[:-1] + 1) | (gap[1:] != gap[:-1])] if len(found) else near[:0]
        places.append(found[new])
        periods.append(gap[new])
        alive = np.flatnonzero(name >= 0)
        alive = alive[alive + size < len(words)]
        alive = alive[name[alive + size] >= 0]
        alive = alive[alive + 2 * size <= stops[alive]]
        key = name[alive].astype(np.int64) << 32 | name[alive + size]
        size *= 2
    return names, *(np.concatenate([*x, np.zeros(0, np.int32)]).astype(np.int64) for x in (places, periods))


def find_runs(words: np.ndarray, stops: np.ndarray, least_words: int = LEAST_WORDS,
              least_rounds: int = LEAST_ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and periods of all runs, sorted by start, then period; arguments as in :func:`_factors`."""
    names, place, period = _factors(words, stops)
    left, right = place.copy(), place + period
    for k in reversed([k for k in range(len(names)) for _ in range(3)]):
        name, size = names[k], 4 ** k
        # As far as equal factors go on to the right. Those that pass the end of a text equal none.
        a, b = right - period, np.minimum(right, len(words) - 1)
        right = right + size * ((right < len(words)) & (name[a] >= 0) & (name[a] == name[b]))
        a = np.maximum(left - size, 0)
        b = a + period
        left = left - size * ((left >= size) & (name[a] >= 0) & (name[a] == name[b]))
    length = right - left
    kept = (length >= least_words) & (length >= least_rounds * period)
    left, right, period = left[kept], right[kept], period[kept]
    order = np.lexsort((period, right, left))
    left, right, period = left[order], right[order], period[order]
    # A stretch that was proposed with several periods has the least; the others are its multiples.
    least = np.r_[True, (left[1:] != left[:-1]) | (right[1:] != right[:-1])] if len(left) else kept[:0]
    left, right, period = left[least], right[least], period[least]
    order = np.lexsort((period, left))
    return left[order], right[order], period[order]


def most_repeated(runs: list[Run]) -> Run | None:
    """The run with the most rounds, counted exactly; of equal ones the first, then that of the least period."""
    return max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=None)


def _collapse(words: list[bytes], runs: list[Run]) -> bytes:
    """The words that are in no run, or in the first round of each run that holds them."""
    if not runs:
        return b" ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return b" ".join(words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0))


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  least_words: int = LEAST_WORDS, least_rounds: int = LEAST_ROUNDS) -> DataFrame:
    """One row per document: its id, ``runs`` (start, length, period in words, sorted by start, then
    period), ``top`` (the run with the most rounds, null without runs) and ``collapsed``.

    Words are separated by ASCII white space. ``collapsed`` holds the text's words without
    those after the first round of any run, with one space between them. Null and empty texts
    have no runs and an empty ``collapsed``. Every row is judged on its own, so repeated rows
    give repeated results. Further columns are ignored.
    """
    def run(batches: Iterable[dict[str, list]]) -> Iterator[dict[str, list]]:
        for b in batches:
            for part in chunks(b["text"]):
                texts = [b["text"][i].split() for i in part]
                lengths = np.array([len(t) for t in texts], np.int64)
                ends = np.cumsum(lengths)
                codes = pd.factorize(np.array([w for t in texts for w in t] or [b""], dtype=object))[0][:ends[-1]]
                left, right, period = find_runs(codes.astype(np.int64), np.repeat(ends, lengths), least_words, least_rounds)
                first = np.searchsorted(left, ends - lengths)
                last = np.searchsorted(left, ends)
                runs = [list(zip((left[f:l] - e + n).tolist(), (right[f:l] - left[f:l]).tolist(), period[f:l].tolist()))
                        for f, l, e, n in zip(first, last, ends, lengths)]
                yield {"id": [b["id"][i] for i in part],
                       "runs": [[dict(zip(("start", "length", "period"), r)) for r in rs] for rs in runs],
                       "top": [dict(zip(("start", "length", "period"), r)) if r else None for r in map(most_repeated, runs)],
                       "collapsed": [_collapse(t, rs).decode() for t, rs in zip(texts, runs)]}

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(docs[id_col].alias("id"), text_bytes(text_col).alias("text"))
    return map_rows(rows, f"id {kind}, runs array<{RUN}>, top {RUN}, collapsed string", run).withColumnRenamed("id", id_col)
