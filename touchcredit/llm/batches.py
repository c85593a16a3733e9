"""Small helpers for operators that run Python over Arrow batches."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from touchcredit.session import checkpoint_dir, materialize

BATCH_BYTES = 8_000_000


def text_bytes(name: str) -> Column:
    """The UTF-8 bytes of a text column; a null text counts as empty."""
    return F.coalesce(F.col(name).cast("string"), F.lit("")).cast("binary")


def row_key(id_col: str, text_col: str) -> Column:
    """A 64-bit key of a row's id and text. Rows that are equal in both share it."""
    return F.xxhash64(F.lit(7), F.col(id_col).isNull(), F.col(id_col), F.col(text_col))


def chunks(values: list[bytes], limit: int = BATCH_BYTES) -> Iterator[range]:
    """Consecutive index ranges whose values hold about ``limit`` bytes; a longer value stands alone."""
    start = size = 0
    for i, v in enumerate(values):
        if i > start and size + len(v) > limit:
            yield range(start, i)
            start, size = i, 0
        size += len(v)
    if start < len(values):
        yield range(start, len(values))


def map_rows(df: DataFrame, schema: str | T.StructType,
             run: Callable[[Iterable[dict[str, list]]], Iterator[dict[str, list]]]) -> DataFrame:
    """Apply ``run`` to each partition: it takes and gives batches as lists by column name."""
    schema = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    arrow = to_arrow_schema(schema)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for out in run(b.to_pydict() for b in batches):
            yield pa.RecordBatch.from_pydict({f.name: out[f.name] for f in arrow}, schema=arrow)

    return df.mapInArrow(task, schema)


def settle(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder.

    Besides cutting the lineage, this leaves a join on the result free to
    shuffle both of its sides, so that adaptive execution can split a hot key.
    """
    return materialize(df)


def store(df: DataFrame) -> DataFrame:
    """Like :func:`settle`, as compressed Parquet: for larger tables, or those read by single columns."""
    folder = f"{checkpoint_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.parquet(folder)
