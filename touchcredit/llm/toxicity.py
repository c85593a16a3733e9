"""Scoring documents for toxic language with a recurrent network trained on labelled ones.

A text is read in windows of words, each overlapping the next by a third, and scores as
high as its worst window: one insult in a long text counts. Labels belong to whole texts, so
training looks for the worst window of each text as well and learns from that one.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchcredit.llm.batches import chunks, map_rows, text_bytes
from touchcredit.llm.recurrent import LETTERS, WORDS, Network, Parts, Steps, word_parts

WINDOW, STEP = 48, 32  # words in a window, and from one to the next
PIECE = STEP * 2_000  # words of a long text that are read at a time
SAMPLE_ROWS = 1_600  # labelled texts of each kind to learn from
SAMPLE_CHARS = 6_000  # longer texts say too little about which of their windows is meant
LEAST_TEXTS = 4  # a word or letter group counts if so many of those texts hold it
LOOKS = 6_000  # texts looked at in training, repeats included
THRESHOLD = 0.3
_WORD = re.compile(r"[^\W_]{1,40}")  # longer words are read in pieces


def _words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def _windows(words: list[list[str]]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct words of some texts, windows of places among them (their number where a word is missing), and each window's text."""
    codes, distinct = pd.factorize(np.array([w for ws in words for w in ws] or ["-"], dtype=object))
    lengths = np.array([len(ws) for ws in words], np.int64)
    n = 1 + -(-np.maximum(lengths - WINDOW, 0) // STEP)
    owner = np.repeat(np.arange(len(words)), n)
    start = (np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)) * STEP
    # The last window ends with its text.
    start = np.minimum(start, np.maximum(lengths - WINDOW, 0)[owner])[:, None] + np.arange(WINDOW)
    first = (np.cumsum(lengths) - lengths)[owner][:, None]
    inside = start < lengths[owner][:, None]
    return list(distinct), np.where(inside, codes[np.where(inside, first + start, 0)], len(distinct)), owner


def _worst(values: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """The place of each text's highest value; owners are sorted and none is left out."""
    order = np.lexsort((-values, owner))
    return order[np.r_[True, np.diff(owner) != 0]]


def _distinct(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each pair of small whole numbers once."""
    both = np.unique(a << 32 | b)
    return both >> 32, both & 0xFFFFFFFF


def _some(parts: Parts, windows: np.ndarray) -> tuple[Parts, np.ndarray]:
    """Only the words that the windows hold."""
    places, groups, starts = parts
    used = np.zeros(len(places) + 1, bool)
    used[windows] = used[-1] = True
    at = np.flatnonzero(used[:-1])
    counts = np.diff(np.r_[starts, len(groups)])[at]
    begin = np.cumsum(counts) - counts
    picked = np.repeat(starts[at] - begin, counts) + np.arange(counts.sum())
    return (places[at], groups[picked], begin), (np.cumsum(used) - 1)[windows]


def fit(texts: list[str], labels: list[int], looks: int = LOOKS, batch: int = 64) -> Network:
    """A network trained on whole texts and their labels; without texts it gives every text the same low score."""
    if not texts:
        return Network(np.zeros(WORDS, np.float32), np.zeros(LETTERS, np.float32))
    distinct, windows, owner = _windows([_words(t) for t in texts])
    parts = places, groups, starts = word_parts(distinct)
    text, word = _distinct(np.repeat(owner, WINDOW)[windows.ravel() < len(distinct)], windows[windows < len(distinct)])
    counts = np.diff(np.r_[starts, len(groups)])
    labels = np.array(labels, np.float32)
    # The number of texts of each label that hold each word and each letter group, some texts at a time.
    held = np.zeros((2, WORDS)), np.zeros((2, LETTERS))
    for some in np.split(np.arange(len(text)), np.searchsorted(text, np.arange(100, len(texts), 100))):
        t, w = text[some], word[some]
        n = counts[w]
        group = groups[np.repeat(starts[w] - np.cumsum(n) + n, n) + np.arange(n.sum())]
        for table, place, of in ((held[0], places[w], t), (held[1], group, np.repeat(t, n))):
            of, place = _distinct(of, place)
            table += [np.bincount(place, part[of], minlength=table.shape[1]) for part in (labels, 1 - labels)]

    def leaning(table: np.ndarray) -> np.ndarray:
        """How much more often texts with label 1 hold each place than others do, as log odds; 0 for rare places."""
        odds = np.log((table[0] + 1) / (labels.sum() + 2)) - np.log((table[1] + 1) / ((1 - labels).sum() + 2))
        return np.where(table.sum(axis=0) >= LEAST_TEXTS, odds, 0).astype(np.float32)

    model = Network(*map(leaning, held))
    steps, shuffle = Steps(), np.random.default_rng(1)
    first = np.searchsorted(owner, np.arange(len(texts) + 1))
    for _ in range(-(-looks // len(texts))):
        for some in np.array_split(shuffle.permutation(len(texts)), max(len(texts) // batch, 1)):
            at = np.concatenate([np.arange(first[i], first[i + 1]) for i in some])
            own, mine = _some(parts, windows[at])
            value = model.run(model.gates(model.vectors(own)), mine)
            worst = at[_worst(value, np.repeat(np.arange(len(some)), first[some + 1] - first[some]))]
            own, mine = _some(parts, windows[worst])
            model.learn(own, mine, labels[some], steps)
    return model


def score(model: Network, texts: list[str]) -> np.ndarray:
    """From 0 to 1 for each text: how toxic its worst window is."""
    worst = np.full(len(texts), -np.inf)
    held, owners, size = [], [], 0

    def settle() -> None:
        distinct, windows, owner = _windows(held)
        gates = model.gates(model.vectors(word_parts(distinct)))
        value = np.concatenate([model.run(gates, windows[i:i + 512]) for i in range(0, len(windows), 512)])
        np.maximum.at(worst, np.array(owners)[owner], value)

    for i, text in enumerate(texts):
        words = _words(text)
        # Pieces of a long text share as many words as windows do, so that none is lost.
        for start in range(0, max(len(words) - WINDOW + STEP, 1), PIECE):
            held.append(words[min(start, max(len(words) - WINDOW, 0)):start + PIECE + WINDOW - STEP])
            owners.append(i)
            size += len(held[-1])
            if size >= 2 * PIECE:
                settle()
                held, owners, size = [], [], 0
    if held:
        settle()
    return 1 / (1 + np.exp(-worst))


def train(docs: DataFrame, labels: DataFrame, may_learn: Column, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", sample_rows: int = SAMPLE_ROWS, sample_chars: int = SAMPLE_CHARS) -> Network:
    """Train on labelled documents for which ``may_learn`` (over ``labels``) holds.

    Learns from ``sample_rows`` ids of each kind at most, chosen by hash, whose texts have
    ``sample_chars`` characters or fewer. Rows without an id, a text or a label are no examples.
    """
    ids = labels.where(may_learn & F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label")).distinct()
    order = F.xxhash64("id"), F.col("id")
    ids = ids.where("label = 1").orderBy(*order).limit(sample_rows).unionByName(
        ids.where("label = 0").orderBy(*order).limit(sample_rows))
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).where(
        F.length("text").between(1, sample_chars))
    rows = texts.join(F.broadcast(ids), "id").select("text", "label").distinct()
    rows = rows.orderBy(F.xxhash64("text"), "text", "label").limit(2 * sample_rows).collect()
    return fit([r.text for r in rows], [r.label for r in rows])


def score_documents(docs: DataFrame, model: Network, id_col: str = "doc_id", text_col: str = "text",
                    threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: its id, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    Only the text counts. Null and empty texts get the score of a text without words. Further
    columns are ignored.
    """
    def run(batches: Iterable[dict[str, list]]) -> Iterator[dict[str, list]]:
        for b in batches:
            for part in chunks(b["text"]):
                s = score(model, [b["text"][i].decode() for i in part])
                yield {"id": [b["id"][i] for i in part], "score": s, "predicted": (s >= threshold).astype(np.int32)}

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(docs[id_col].alias("id"), text_bytes(text_col).alias("text"))
    return map_rows(rows, f"id {kind}, score double, predicted int", run).withColumnRenamed("id", id_col)
