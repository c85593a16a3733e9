"""Near-duplicate documents by consistent weighted sampling.

A document is its runs of five words, each weighted by how often it occurs in
the text and how rare it is in the corpus. Improved consistent weighted sampling
draws 64 runs from a document such that two documents draw the same run with a
probability equal to their weighted Jaccard similarity. Another 64 draws leave the
weights out, as large groups of copies make their own runs frequent and thus light.
Documents that agree in all four draws of a band meet in a bucket. The members of a bucket are compared, as
whole documents, with the bucket's most central member, which joins most of them in
one class. Only members that are still in different classes are then compared with each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.llm.batches import chunks, map_rows, row_key, settle, text_bytes
from touchcredit.llm.decontamination import normalise
from touchcredit.llm.graph import connected_components
from touchcredit.llm.hashing import mix, run_hashes, word_hashes

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 16, 4  # finds a pair of similarity 0.8 in all but one of 5,000 cases
FREQUENT = 0.01  # runs in a smaller share of documents all count as equally rare
_POOL = 1 << 15
_CHUNK_DOCS, _CHUNK_RUNS = 1000, 2_000_000
_SLICE = 20_000
_BLOCK_BYTES = 2_000_000  # runs of the documents that one task compares at a time: some thousand documents


def shingles(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The distinct word runs of each text, sorted, and their counts. A short text is one run."""
    words = [normalise(t).split() for t in texts]
    hashes = word_hashes([w for ws in words for w in ws])
    start = 0
    for ws in words:
        own = hashes[start:start + len(ws)]
        start += len(ws)
        yield np.unique(run_hashes(own, min(SHINGLE, max(len(ws), 1))), return_counts=True)


def _often_in_part(batches: Iterable[dict[str, list]]) -> Iterator[dict[str, list]]:
    """Runs that several of some thousand neighbouring documents hold, and in how many."""
    held: list[np.ndarray] = []
    ready: list[np.ndarray] = []

    def count(docs: list[np.ndarray]) -> dict[str, list]:
        runs, n = np.unique(np.concatenate(docs), return_counts=True)
        often = n >= max(2, FREQUENT / 4 * len(docs))
        return {"run": runs[often].view(np.int64), "n": n[often]}

    for b in batches:
        for part in chunks(b["_text"]):
            held += [runs for runs, _ in shingles([b["_text"][i] for i in part])]
            if len(held) >= _CHUNK_DOCS and sum(map(len, held)) >= _CHUNK_RUNS:
                if ready:
                    yield count(ready)
                ready, held = held, []
    if ready or held:  # the last documents join those before, so that no part is needlessly small
        yield count(ready + held)


def frequent_runs(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Runs in at least the share ``FREQUENT`` of all documents, sorted, with their weights below 1.

    Each task counts the runs of all its documents and passes on those that are
    at least a quarter as frequent among some thousand neighbours; so a count
    misses at most a quarter of the threshold. There are at most 1 / ``FREQUENT``
    frequent runs for each run of an average document, at any size of the corpus.
    """
    total = texts.count()
    rows = (map_rows(texts.select("_text"), "run long, n long", _often_in_part)
            .groupBy("run").agg(F.sum("n").alias("n")).where(F.col("n") >= FREQUENT * total).toPandas())
    runs = rows["run"].to_numpy(np.int64).view(np.uint64)
    rarity = np.log1p(total / rows["n"].to_numpy(np.float64)) / np.log1p(1 / FREQUENT)
    order = np.argsort(runs)
    return runs[order], np.minimum(rarity, 1.0)[order]


def weigh(runs: np.ndarray, counts: np.ndarray, frequent: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Each run's count times its rarity, which is 1 for all but frequent runs."""
    known, rarity = frequent
    weights = counts.astype(np.float64)
    if len(known):
        at = np.minimum(np.searchsorted(known, runs), len(known) - 1)
        weights *= np.where(known[at] == runs, rarity[at], 1.0)
    return weights


@lru_cache(maxsize=1)
def _variates() -> tuple[np.ndarray, ...]:
    """Random numbers for each draw. A run's hash picks the row, so equal runs draw alike everywhere."""
    rng = np.random.Generator(np.random.PCG64(20))
    shape = (_POOL, BANDS * ROWS)
    r, c = rng.gamma(2.0, 1.0, shape), rng.gamma(2.0, 1.0, shape)
    beta = rng.random(shape)
    at_weight_one = np.log(c) + r * beta - r  # the rank of a run of weight 1, which most have
    return tuple(x.astype(np.float32) for x in (r, np.log(c), beta, at_weight_one))


def signature(runs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The run drawn each time, with its quantised weight, as one hash for each draw."""
    r, log_c, beta, at_one = _variates()
    best = np.full(r.shape[1], np.inf, np.float32)
    drawn = np.zeros(r.shape[1], np.uint64)
    for s in range(0, len(runs), _SLICE):
        own, weight = runs[s:s + _SLICE], weights[s:s + _SLICE]
        row = (own & np.uint64(_POOL - 1)).astype(np.int64)
        rank = at_one[row]
        level = None
        if len(other := np.flatnonzero(weight != 1.0)):
            ro, be = r[row[other]], beta[row[other]]
            level = np.zeros(rank.shape, np.int32)
            level[other] = np.floor(np.log(weight[other]).astype(np.float32)[:, None] / ro + be)
            rank[other] = log_c[row[other]] - ro * (level[other] - be) - ro
        first = rank.argmin(axis=0)
        at = np.arange(len(first))
        value = own[first] if level is None else own[first] + level[first, at].astype(np.uint64) * np.uint64(977)
        lower = rank[first, at] < best
        best, drawn = np.where(lower, rank[first, at], best), np.where(lower, value, drawn)
    return drawn


def similarities(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> tuple[float, float]:
    """Weighted and plain Jaccard similarity of two documents given as sorted runs and weights."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][i], b[1][j]).sum()
    union = a[1].sum() + b[1].sum() - shared
    return (float(shared / union) if union else 0.0), len(i) / max(len(a[0]) + len(b[0]) - len(i), 1)


def band_hashes(runs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The buckets of a document: those of its weighted runs and those of its plain ones, each once."""
    found = []
    for w in (weights, np.ones(len(runs))) if (weights != 1.0).any() else (weights,):
        drawn = signature(runs, w).reshape(BANDS, ROWS)
        band = np.arange(BANDS, dtype=np.uint64)
        for k in range(ROWS):
            band = mix(band) + drawn[:, k]
        found.append(mix(band).view(np.int64))
    return np.unique(np.concatenate(found))


def _sign(texts: DataFrame, frequent: Broadcast) -> DataFrame:
    """Each row's ``text_key``, equal for texts of the same words, and the hashes of its bands."""
    def run(batches: Iterable[dict[str, list]]) -> Iterator[dict[str, list]]:
        for b in batches:
            keys, bands = [], []
            for part in chunks(b["_text"]):
                texts = [b["_text"][i] for i in part]
                for text, (runs, counts) in zip(texts, shingles(texts)):
                    keys.append(hashlib.md5(b" ".join(normalise(text).split())).digest() if len(runs) else None)
                    bands.append(band_hashes(runs, weigh(runs, counts, frequent.value)).tolist() if len(runs) else [])
            yield {"id": b["id"], "_row": b["_row"], "text_key": keys, "bands": bands}

    kind = texts.schema["id"].dataType.simpleString()
    return map_rows(texts, f"id {kind}, _row long, text_key binary, bands array<long>", run)


def _vectors(texts: DataFrame, frequent: Broadcast) -> DataFrame:
    """The runs (as 32-bit hashes, sorted) and weights of each text."""
    def run(batches: Iterable[dict[str, list]]) -> Iterator[dict[str, list]]:
        for b in batches:
            runs, weights = [], []
            for part in chunks(b["_text"]):
                for own, counts in shingles([b["_text"][i] for i in part]):
                    weight = weigh(own, counts, frequent.value).astype(np.float32)
                    short, first = np.unique((own >> np.uint64(32)).astype(np.uint32), return_index=True)
                    runs.append(short.tobytes())
                    weights.append(weight[first].tobytes())
            yield {"key": b["key"], "runs": runs, "weights": weights}

    return map_rows(texts, "key binary, runs binary, weights binary", run)


def _compare(pairs: DataFrame, threshold: float) -> DataFrame:
    """The pairs that are similar by weight, or by plain counts.

    Large groups of copies make their own runs frequent, which lowers their
    weighted similarity; the plain one keeps such groups together.
    """
    def run(batches: Iterable[dict[str, list]]) -> Iterator[dict[str, list]]:
        for b in batches:
            keep = []
            for i, ends in enumerate(zip(b["runs_key"], b["weights_key"], b["runs_leader"], b["weights_leader"])):
                x, wx, y, wy = (np.frombuffer(e, t) for e, t in zip(ends, (np.uint32, np.float32) * 2))
                if max(similarities((x, wx), (y, wy))) >= threshold:
                    keep.append(i)
            yield {c: [b[c][i] for i in keep] for c in ("key", "leader")}

    return map_rows(pairs, "key binary, leader binary", run)


def _leaders(members: DataFrame) -> DataFrame:
    """The member of each bucket that meets the most others over all its buckets.

    In a group of edited copies, this is the copy with the fewest edits.
    """
    sizes = settle(members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")))
    met = settle(members.join(sizes, "bucket").groupBy("key").agg(F.sum("n").alias("met")))
    return settle(members.join(met, "key").groupBy("bucket").agg(F.max(F.struct("met", "key")).alias("most"))
                  .select("bucket", F.col("most.key").alias("leader")))


def _links(members: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    """Links between the members of each bucket and its leader."""
    pairs = members.join(_leaders(members), "bucket").where("key != leader").select("key", "leader").distinct()
    for x in ("key", "leader"):
        pairs = pairs.join(vectors.select(F.col("key").alias(x), F.col("runs").alias(f"runs_{x}"),
                                          F.col("weights").alias(f"weights_{x}")), x)
    return _compare(pairs, threshold)


class _Postings:
    """Some documents' runs, sorted, to compare all of these documents with another one at once."""

    def __init__(self, docs: list[tuple[bytes, np.ndarray, np.ndarray]]):
        self.roots = [root for root, _, _ in docs]
        self.sizes = np.array([len(runs) for _, runs, _ in docs])
        self.totals = np.array([weights.sum(dtype=np.float64) for _, _, weights in docs])
        runs = np.concatenate([runs for _, runs, _ in docs])
        order = np.argsort(runs)
        self.runs = runs[order]
        self.weights = np.concatenate([weights for _, _, weights in docs])[order]
        self.doc = np.repeat(np.arange(len(docs)), self.sizes)[order]

    def similar(self, runs: np.ndarray, weights: np.ndarray, threshold: float) -> set[bytes]:
        """The classes of the documents that are similar by weight, or by plain counts."""
        first = np.searchsorted(self.runs, runs)
        n = np.searchsorted(self.runs, runs, "right") - first
        at = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        least = np.minimum(self.weights[at], np.repeat(weights, n))
        shared = np.bincount(self.doc[at], least, len(self.roots))
        common = np.bincount(self.doc[at], minlength=len(self.roots))
        close = ((shared >= threshold * (self.totals + weights.sum(dtype=np.float64) - shared))
                 | (common / (self.sizes + len(runs) - common) >= threshold))
        return {self.roots[i] for i in np.flatnonzero(close)}


def _compare_blocks(rows: DataFrame, threshold: float) -> DataFrame:
    """Pairs of classes with similar documents. In each place, the documents that ask come before the others."""
    def run(batches: Iterable[dict[str, list]]) -> Iterator[dict[str, list]]:
        place, asking, postings = None, [], None
        for b in batches:
            found = set()
            for here, asks, root, runs, weights in zip(b["place"], b["asks"], b["root"], b["runs"], b["weights"]):
                if here != place:
                    place, asking, postings = here, [], None
                runs, weights = np.frombuffer(runs, np.uint32), np.frombuffer(weights, np.float32)
                if asks:
                    asking.append((root, runs, weights))
                elif asking:
                    postings = postings or _Postings(asking)
                    found |= {(root, other) for other in postings.similar(runs, weights, threshold) if other != root}
            yield {"a": [a for a, _ in found], "b": [b for _, b in found]}

    return map_rows(rows, "a binary, b binary", run)


def _links_between_classes(members: DataFrame, vectors: DataFrame, classes: DataFrame, threshold: float) -> DataFrame:
    """Links that the leaders missed: pairs of classes with similar members in a shared bucket.

    In each bucket, all members outside its largest class are compared with all
    members. Both are dealt over places in blocks of bounded size, so that no
    task holds a whole bucket, and only pairs of classes leave a task.
    """
    placed = settle(members.join(classes, "key"))
    buckets = (placed.groupBy("bucket", "root").agg(F.sum("bytes").alias("bytes"), F.bit_xor(F.xxhash64("key")).alias("who"))
               .groupBy("bucket").agg(F.count(F.lit(1)).alias("classes"), F.sum("bytes").alias("bytes"),
                                      F.max(F.struct("bytes", "root")).alias("largest"), F.bit_xor("who").alias("who"))
               .where("classes > 1"))
    # Similar texts meet in several buckets. Of buckets with the same members, one is enough.
    buckets = settle(buckets.groupBy("who", "bytes").agg(F.min(F.struct("bucket", "largest")).alias("x")).select(
        "x.bucket", F.col("x.largest.root").alias("largest"),
        F.ceil((F.col("bytes") - F.col("x.largest.bytes")) / _BLOCK_BYTES).cast("int").alias("blocks"),
        F.ceil(F.col("bytes") / _BLOCK_BYTES).cast("int").alias("slices")))
    block, part = (F.pmod(F.xxhash64(F.lit(salt), "key"), F.col(n)).cast("int") for salt, n in ((1, "blocks"), (2, "slices")))
    in_blocks = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                            lambda i: F.struct(i.alias("block"), part.alias("part"), F.lit(False).alias("asks")))
    in_parts = F.transform(F.sequence(F.lit(0), F.col("slices") - 1),
                           lambda i: F.struct(block.alias("block"), i.alias("part"), F.lit(True).alias("asks")))
    rows = settle(placed.join(buckets, "bucket").select(
        "bucket", "key", "root", F.inline(F.when(F.col("root") == F.col("largest"), in_blocks)
                                          .otherwise(F.concat(in_blocks, in_parts)))))
    rows = rows.join(vectors, "key").select(
        F.xxhash64("bucket", "block", "part").alias("place"), "asks", "root", "runs", "weights")
    rows = rows.repartition("place").sortWithinPartitions("place", F.desc("asks"))
    return _compare_blocks(rows, threshold).distinct()


def _classes(docs: DataFrame, threshold: float, id_col: str, text_col: str) -> DataFrame:
    """Each row's ``id``, ``_row``, ``class_id``, ``class_size`` and ``_first``, the row that stands for the class."""
    texts = docs.select(row_key(id_col, text_col).alias("_row"), docs[id_col].alias("id"), text_bytes(text_col).alias("_text"))
    frequent = docs.sparkSession.sparkContext.broadcast(frequent_runs(texts))
    signed = settle(_sign(texts, frequent))
    # Copies are one member of a bucket, however many there are.
    distinct = (signed.where("text_key IS NOT NULL").groupBy(F.col("text_key").alias("key"))
                .agg(F.min(F.struct("_row", "bands")).alias("x")).select("key", "x._row", F.explode("x.bands").alias("bucket")))
    distinct = settle(distinct)
    shared = settle(distinct.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket"))
    met = settle(distinct.join(shared, "bucket"))
    needed = settle(met.select("_row", "key").distinct())
    vectors = settle(_vectors(texts.join(needed, "_row").select("key", "_text"), frequent))
    if vectors.count() > needed.count():  # rows that are equal throughout
        vectors = settle(vectors.dropDuplicates(["key"]))
    members = met.select("bucket", "key")
    by_leaders = connected_components(_links(members, vectors, threshold))
    roots = settle(vectors.select("key", F.length("runs").alias("bytes")).join(by_leaders, F.col("key") == F.col("node"), "left")
                   .select("key", "bytes", F.coalesce("root", "key").alias("root")))
    merged = connected_components(_links_between_classes(members, vectors, roots, threshold))
    roots = roots.join(merged.withColumnRenamed("root", "merged"), F.col("root") == F.col("node"), "left").select(
        "key", F.coalesce("merged", "root").alias("root"))
    rows = settle(signed.join(roots, F.col("text_key") == F.col("key"), "left")
                  .select("id", "_row", F.coalesce("root", "text_key").alias("root")))
    classes = settle(rows.where("root IS NOT NULL").groupBy("root").agg(
        F.min("id").alias("class_id"), F.count(F.lit(1)).alias("class_size"),
        F.min(F.struct(F.col("id").isNull(), "id", "_row")).alias("_least")))
    return rows.join(classes, "root", "left").select(
        "id", "_row", F.when(F.col("root").isNull(), F.col("id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        F.coalesce("_least._row", "_row").alias("_first"))


def near_duplicate_classes(docs: DataFrame, threshold: float = SIMILARITY, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``class_id`` and ``class_size``.

    Documents are in one class if a chain of links of similarity ``threshold`` or
    more joins them; ``class_id`` is the least id in it. Texts of the same words
    (letters and digits, in any case) are copies, and repeated rows are, too. A
    document without words is in a class of its own. A missing id names a class
    only if the class has no other. Further columns are ignored.
    """
    classes = _classes(docs, threshold, id_col, text_col)
    return classes.select(F.col("id").alias(id_col), "class_id", "class_size")


def keep_one_of_each(docs: DataFrame, threshold: float = SIMILARITY, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """The row with the least id of each class, with all columns of ``docs``."""
    kept = settle(_classes(docs, threshold, id_col, text_col).where("_row = _first")
                  .groupBy("_row").agg(F.count(F.lit(1)).alias("_n")))
    rows = docs.withColumn("_row", row_key(id_col, text_col)).join(kept.select("_row"), "_row")
    if not kept.where("_n > 1").isEmpty():  # rows that are equal in id and text
        rows = rows.dropDuplicates(["_row"])
    return rows.select(*docs.columns)
