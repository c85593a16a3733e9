"""A warehouse of attribution tables stored as Parquet under one root folder.

Table ``name`` lives at ``<root>/<name>.parquet``: a single file as exported by
the source systems, or a folder of part files once this library has written
it. Paths may be any Hadoop file system URI (local, HDFS, object stores).

Writes never leave a half-written or missing table behind: a replacement is
written in full, then takes the live table's place by renaming. If a job dies
between the two renames, the next access finishes the switch. Appended rows are
written elsewhere, too, and moved into the table's folder as one subfolder, so
that all of them become visible in one step or none does.
"""

from __future__ import annotations

import logging
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.schemas import SCHEMAS

log = logging.getLogger(__name__)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder that the calling job created itself in this run."""
    fs, p = _hadoop_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def _next_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/_staging/{name}.next"


def _rename(spark: SparkSession, source: str, target: str) -> None:
    fs, a = _hadoop_path(spark, source)
    b = _hadoop_path(spark, target)[1]
    fs.mkdirs(b.getParent())
    try:
        moved = fs.rename(a, b)
    except Py4JJavaError as e:
        raise OSError(f"Could not move {source} to {target}") from e
    if not moved:
        raise OSError(f"Could not move {source} to {target}")


def _switch(spark: SparkSession, following: str, live: str) -> None:
    """Put a complete version in a table's free place, unless another job has just done so."""
    try:
        _rename(spark, following, live)
    except OSError:
        if path_exists(spark, following) or not path_exists(spark, live):
            raise


def finish_switch(spark: SparkSession, root: str, name: str) -> None:
    """Put a table's complete new version in place if a job died after moving the old one away."""
    live, following = table_path(root, name), _next_path(root, name)
    if not path_exists(spark, live) and path_exists(spark, following):
        log.warning("Finishing the replacement of table %s that was cut short", name)
        _switch(spark, following, live)


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    finish_switch(spark, root, name)
    return path_exists(spark, table_path(root, name))


def read_path(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a table file or folder with its declared schema, columns matched by name."""
    schema = SCHEMAS[name]
    return parquet(spark, path, schema).select(*[F.col(f.name) for f in schema.fields])


def parquet(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """The rows of a table file, or of a folder and the subfolders that appends have added."""
    reader = spark.read.option("recursiveFileLookup", True)
    return (reader.schema(schema) if schema else reader).parquet(path)


def scan_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet", **options) -> DataFrame:
    """Read one table with its declared columns and types; never infers a schema.

    ``fmt`` may be any Spark file format (``parquet``, ``csv``, ``json``, ``orc``);
    for CSV pass ``header=True``. Other sources can be conformed with
    :func:`conform_columns`.
    """
    if fmt == "parquet":
        return read_path(spark, table_path(root, name), name)
    path = f"{root.rstrip('/')}/{name}.{fmt}"
    if fmt == "csv":
        # CSV columns are text and matched by position when a schema is given;
        # read them as text by header name instead, then cast by name.
        raw = spark.read.format("csv").option("header", True).option("inferSchema", False)
        return conform_columns(raw.options(**options).load(path), name)
    return conform_columns(spark.read.format(fmt).schema(SCHEMAS[name]).options(**options).load(path), name)


def conform_columns(df: DataFrame, name: str) -> DataFrame:
    """Select any DataFrame (catalog table, JDBC, CSV) as a table's declared columns, by name.

    Values that do not convert to the declared type become NULL, so that
    conformance sets their rows aside instead of failing the job.
    """
    schema = SCHEMAS[name]
    return df.select(*[
        (F.col(f.name) if df.schema[f.name].dataType == f.dataType else F.col(f.name).try_cast(f.dataType))
        .alias(f.name)
        for f in schema.fields
    ])


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[name])


def write_new_table(df: DataFrame, root: str, name: str) -> None:
    """Create a table that does not exist yet; an existing one is left alone."""
    df.write.mode("ignore").parquet(table_path(root, name))


def append_rows(df: DataFrame, root: str, name: str) -> None:
    """Append rows so that all of them become visible at once, or none if the job dies.

    ``df`` is worked out once, and may itself read the table. A table stays as it is if there are no rows.
    """
    spark = df.sparkSession
    live, added = table_path(root, name), _staging_path(root, name)
    conform_columns(df, name).write.parquet(added)
    if table_exists(spark, root, name):
        if not read_path(spark, added, name).take(1):
            return remove_own_path(spark, added)
        fs, p = _hadoop_path(spark, live)
        if fs.isFile(p):
            _file_to_folder(spark, root, name)
        _rename(spark, added, f"{live}/added-{added.rpartition('-')[2]}")
    else:
        _rename(spark, added, live)
    spark.catalog.refreshByPath(live)


def _staging_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/_staging/{name}-{uuid.uuid4().hex}"


def _clear_next(spark: SparkSession, root: str, name: str) -> str:
    """The free path of a table's next version; one left by a dead job, whose table is still in place, steps aside."""
    following = _next_path(root, name)
    if path_exists(spark, following):
        _rename(spark, following, f"{following}.unused-{uuid.uuid4().hex}")
    return following


def _file_to_folder(spark: SparkSession, root: str, name: str) -> None:
    """Turn a single exported file into a folder that takes part files, without rewriting its rows."""
    following = _clear_next(spark, root, name)
    _rename(spark, table_path(root, name), f"{following}/part-exported.parquet")
    _rename(spark, following, table_path(root, name))


_replaced: dict[str, str] = {}  # by table, the version that this process wrote and then replaced itself


def replace_table(spark: SparkSession, root: str, name: str, df: DataFrame) -> None:
    """Replace a table's rows with ``df``, which may itself read the table.

    At every moment the old or the new version is whole, and
    :func:`finish_switch` finds it. The version found by the first replacement
    of a run stays under ``_staging`` as a backup. Of later ones the last stays, so that
    queries that still read it can finish.
    """
    live, staging = table_path(root, name), _staging_path(root, name)
    conform_columns(df, name).write.mode("errorifexists").parquet(staging)
    following = _clear_next(spark, root, name)
    _rename(spark, staging, following)
    old = f"{staging}.old"
    if existed := path_exists(spark, live):
        _rename(spark, live, old)
    _switch(spark, following, live)
    spark.catalog.refreshByPath(live)
    if existed and live in _replaced:
        if _replaced[live]:
            remove_own_path(spark, _replaced[live])
        _replaced[live] = old
    else:
        _replaced[live] = ""
