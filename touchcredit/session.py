"""Session settings the jobs rely on.

Jobs cut lineage with reliable ``checkpoint()`` calls, which write to the
folder named by the session's ``spark.checkpoint.dir``; on a cluster it must
be a shared file system that survives the loss of an executor. Only a local
session (one machine, as in tests) gets a scratch folder of its own when the
setting is missing.
"""

from __future__ import annotations

import logging
import tempfile

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Remove checkpoint files once nothing refers to them, so runs do not pile up data.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "touchcredit", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up from ``spark.checkpoint.dir`` if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("Set spark.checkpoint.dir to a shared folder (HDFS, object store) "
                           "so that materialised data survives the loss of an executor")
    folder = tempfile.mkdtemp(prefix="touchcredit-checkpoint-")
    log.warning("No spark.checkpoint.dir set; using %s for this local session", folder)
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the checkpoint folder and cut its lineage.

    Used where a plan is not deterministic (sampled range bounds, row ids) or
    where a result must not be recomputed (calls to an external scorer, rows
    read from a table that the job then appends to).
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
