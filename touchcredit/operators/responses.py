"""Reading archived scorer responses.

A response is accepted when its body parses as a JSON object whose
``statusCode`` is the integer 200. Everything else is a reject, with a reason:
``no_response`` (no call succeeded, body NULL), ``malformed`` (not a JSON
object, or no integer statusCode) or ``bad_status``. Archive rows with the same
``response_id`` are copies of one response.

Bodies are parsed once into Spark's VARIANT type, which keeps JSON types, so a
``"200"`` string or a ``200.0`` number is told apart from the integer 200.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NO_RESPONSE = "no_response"
MALFORMED = "malformed"
BAD_STATUS = "bad_status"

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_ENTRIES = "array<struct<conversion_id string, session_id string, ihc double>>"


def one_per_response(responses: DataFrame) -> DataFrame:
    """Drop replayed copies: one row per ``response_id``."""
    return responses.dropDuplicates(["response_id"])


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add ``accepted``, ``reason``, ``status_code`` and the parsed ``_body`` variant."""
    v = F.try_parse_json("body")
    parsed = responses.withColumn("_body", v)
    body = F.col("_body")
    # Only an object has a statusCode, so its type is enough; that of the whole body would take in every entry.
    code_type = F.schema_of_variant(F.try_variant_get(body, "$.statusCode", "variant"))
    integer_code = F.coalesce(code_type.isin(*_INTEGER_TYPES), F.lit(False))
    code = F.when(integer_code, F.try_variant_get(body, "$.statusCode", "int"))
    reason = (
        F.when(F.col("body").isNull(), F.lit(NO_RESPONSE))
        .when(~integer_code | code.isNull(), F.lit(MALFORMED))
        .when(code != 200, F.lit(BAD_STATUS))
    )
    return parsed.withColumn("status_code", code).withColumn("reason", reason).withColumn(
        "accepted", F.col("reason").isNull()
    )


def read_responses(responses: DataFrame) -> DataFrame:
    """One row per response with ``accepted``, ``reason``, ``status_code`` and ``entries``, the credit entries
    of an accepted one (NULL without an array of them).

    Bodies are much the largest part of an archive, so jobs that need both the verdicts and the entries keep these rows.
    """
    entries = F.when(F.col("accepted"), F.try_variant_get("_body", "$.value", _ENTRIES))
    return parse_responses(one_per_response(responses)).withColumn("entries", entries).drop("body", "_body")


def _entries(body: Column) -> Column:
    return F.try_variant_get(body, "$.value", "array<variant>")


def filter_ok_responses(responses: DataFrame) -> DataFrame:
    """Accepted responses with the number of credit entries in each."""
    parsed = parse_responses(one_per_response(responses)).where("accepted")
    return parsed.select(
        "response_id", "run_id", "batch_id", "received_at", "attempts",
        F.coalesce(F.size(_entries(F.col("_body"))), F.lit(0)).cast("long").alias("entries"),
    )


def response_rejects(responses: DataFrame) -> DataFrame:
    """Every response that is not accepted, with its reason and error text."""
    parsed = parse_responses(one_per_response(responses)).where(~F.col("accepted"))
    return parsed.select(
        "response_id", "run_id", "batch_id", "attempts", "reason",
        F.when(F.col("reason") == BAD_STATUS, F.col("status_code")).cast("int").alias("status_code"),
        "error",
    )


def flatten_responses(responses: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per credit entry of an accepted response: ``response_id``,
    ``position`` (1-based in the array), ``conv_id``, ``session_id``, ``ihc``.

    Missing fields give NULL and the row stays; nothing is deduplicated across
    responses. ``responses`` may also come from :func:`read_responses`.
    """
    read = responses if "entries" in responses.columns else read_responses(responses)
    # A filter on accepted responses would parse each body several times more; rejects have no entries anyway.
    exploded = read.select(
        "response_id", *keep, F.posexplode_outer("entries").alias("_pos", "_entry")
    ).where("_pos IS NOT NULL")
    return exploded.select(
        "response_id",
        (F.col("_pos") + 1).cast("int").alias("position"),
        F.col("_entry.conversion_id").alias("conv_id"), "_entry.session_id", "_entry.ihc",
        *keep,
    )


def credit_offers(responses: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Complete credit entries with the arrival order used to pick among offers."""
    flat = flatten_responses(responses, keep=("received_at", *keep))
    return flat.where(
        F.col("conv_id").isNotNull() & F.col("session_id").isNotNull() & F.col("ihc").isNotNull()
    )


def first_offers(offers: DataFrame) -> DataFrame:
    """One credit per (order, session) pair: the offer of the earliest-received
    response, then the smaller response_id, then the earlier array position.

    A plain aggregation on the pair, so the choice is pre-aggregated map-side.
    """
    first = F.min(F.struct("received_at", "response_id", "position", "ihc"))
    return offers.groupBy("conv_id", "session_id").agg(first.alias("_first")).select(
        "conv_id", "session_id", *[F.col(f"_first.{c}").alias(c) for c in ("ihc", "received_at", "response_id", "position")])


def ingest_credit(responses: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored credit after loading the archive: stored pairs keep their credit,
    unseen pairs take their first offer."""
    chosen = first_offers(credit_offers(responses)).select("conv_id", "session_id", "ihc")
    new = chosen.join(stored.select("conv_id", "session_id"), ["conv_id", "session_id"], "left_anti")
    return stored.select("conv_id", "session_id", "ihc").unionByName(new)


def response_conflicts(responses: DataFrame) -> DataFrame:
    """Pairs offered by two or more responses with two or more different credits."""
    offers = credit_offers(responses)
    return (
        offers.groupBy("conv_id", "session_id")
        .agg(F.count_distinct("response_id").alias("responses"),
             F.min("ihc").alias("min_ihc"), F.max("ihc").alias("max_ihc"))
        .where((F.col("responses") >= 2) & (F.col("min_ihc") != F.col("max_ihc")))
    )


def scoring_run_summary(responses: DataFrame) -> DataFrame:
    """Per scoring run: batches, responses, accepted, rejected, retries, credit entries, arrival span."""
    parsed = parse_responses(one_per_response(responses))
    entries = F.when(F.col("accepted"), F.coalesce(F.size(_entries(F.col("_body"))), F.lit(0))).otherwise(0)
    return parsed.groupBy("run_id").agg(
        F.count_distinct("batch_id").alias("batches"),
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.col("accepted")).alias("accepted"),
        F.count_if(~F.col("accepted")).alias("rejected"),
        F.count_if(F.col("attempts") > 1).alias("retried"),
        F.sum(entries).cast("long").alias("credit_entries"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


def hourly_response_counts(responses: DataFrame) -> DataFrame:
    """Per arrival hour: responses, accepted and rejected."""
    parsed = parse_responses(one_per_response(responses))
    return parsed.groupBy(F.window("received_at", "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.col("accepted")).alias("accepted"),
        F.count_if(~F.col("accepted")).alias("rejected"),
    )
