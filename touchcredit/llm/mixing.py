"""Mixing sources to target weights by Poisson replication.

A source that should fill twice its natural share repeats each of its
documents twice on average. Each document draws its own number of copies from
a Poisson distribution with that mean, by inverting the distribution at a
number hashed from its id. No draw depends on another row, so the result is the
same on every run and needs no coordination between tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchcredit.llm.batches import settle

SLOT_MEAN = 16.0  # a larger mean is drawn as a sum of draws with at most this mean
BROADCAST_SOURCES = 50_000  # about 1 KB each
_TERMS = 96  # beyond it, a Poisson distribution with SLOT_MEAN has less than 2^-53 left


def _uniform(*parts: Column) -> Column:
    """A number in (0, 1) that depends on ``parts`` alone."""
    return (F.shiftrightunsigned(F.xxhash64(*parts), 11).cast("double") + 0.5) / F.lit(2.0**53)


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None = None, temperature: float = 0.5,
                     source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Each source's ``_mean`` copies per document, such that the corpus keeps its size.

    Sources are measured in characters, a document counting at least one. With
    ``weights``, they are the sources' shares of the result (any scale; a source
    that is not named gets none). Without, a source's share is in proportion to
    its size to the power ``temperature``, which lifts small sources.
    """
    sizes = docs.groupBy(F.col(source_col).alias("_source")).agg(
        F.sum(F.greatest(F.coalesce(F.length(text_col), F.lit(0)), F.lit(1))).cast("double").alias("_size"))
    if weights is None:
        sizes = sizes.withColumn("_weight", F.pow("_size", F.lit(temperature)))
    else:
        if not weights or min(weights.values()) < 0 or not sum(weights.values()):
            raise ValueError("Weights must not be negative, and one must be above zero")
        given = docs.sparkSession.createDataFrame(
            [(k, float(v)) for k, v in weights.items()], "_named string, _weight double")
        sizes = sizes.join(given, F.col("_source").cast("string").eqNullSafe(F.col("_named")), "left").drop("_named")
        sizes = sizes.fillna(0.0, ["_weight"])
    total = sizes.agg(F.sum("_size").alias("_all"), F.sum("_weight").alias("_weights"))
    # One row on the right: the sums over all sources.
    return sizes.join(F.broadcast(total)).select(
        "_source",
        F.when(F.col("_weights") > 0, F.col("_weight") / F.col("_weights") * F.col("_all") / F.col("_size"))
        .otherwise(0.0).alias("_mean"))


def _with_distribution(rates: DataFrame) -> DataFrame:
    """Add the number of draws and the cumulative distribution of one draw."""
    each = rates.withColumn("_draws", F.greatest(F.ceil(F.col("_mean") / SLOT_MEAN), F.lit(1)).cast("int"))
    return each.withColumn("_m", F.col("_mean") / F.col("_draws")).withColumn("_cdf", F.expr(f"""
        aggregate(sequence(1, {_TERMS}),
                  named_struct('p', exp(-_m), 'c', array(exp(-_m))),
                  (s, k) -> named_struct('p', s.p * _m / k,
                                         'c', concat(s.c, array(element_at(s.c, -1) + s.p * _m / k))),
                  s -> s.c)""")).drop("_m")


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, temperature: float = 0.5,
                seed: int = 0, id_col: str = "doc_id", source_col: str = "source",
                text_col: str = "text") -> DataFrame:
    """``docs`` with each row repeated as drawn, in random order, with ``copy`` (from 1).

    A row that draws zero is left out. Rows without a source form a source of
    their own. Rows equal in id and text draw alike. An input column called
    ``copy`` is replaced. See :func:`repetition_rates` for the weights.
    """
    keep = [c for c in docs.columns if c.lower() != "copy"]
    rates = settle(_with_distribution(repetition_rates(docs, weights, temperature, source_col, text_col)))
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    row = F.xxhash64(F.lit(seed), F.col(id_col).isNull(), F.col(id_col),
                     F.when(F.col(id_col).isNull(), F.col(text_col)))
    copies = F.aggregate(
        F.sequence(F.lit(1), F.col("_draws")), F.lit(0),
        lambda n, i: n + F.size(F.filter("_cdf", lambda c: c < _uniform(F.col("_row"), i))))
    # The input columns travel as one value, so that none can clash with the names used here.
    drawn = (docs.select(F.struct(*keep).alias("_doc"), docs[source_col].alias("_from"), row.alias("_row"))
             .join(rates, F.col("_from").eqNullSafe(F.col("_source")))
             .withColumn("_n", copies).where("_n > 0")
             .select("_doc", "_row", F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("copy")))
    order = F.xxhash64(F.lit(seed + 1), "_row", "copy")
    return (drawn.withColumn("_order", order).repartition("_order").sortWithinPartitions("_order")
            .select("_doc.*", "copy"))
