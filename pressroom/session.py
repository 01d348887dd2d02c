"""Session settings and shared working folders."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings the jobs are tuned for; a cluster's own settings take precedence.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Pages are large: keep Arrow batches for the HTML scan small.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "512",
    # Of a key repeated in a JSON object, the last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "pressroom", **conf) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and working tables."""
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            spark.sparkContext.setCheckpointDir(found)
    if not found:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return found


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new folder name under the shared checkpoint folder, unique per call."""
    return f"{checkpoint_dir(spark).rstrip('/')}/pressroom/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return a
    DataFrame that reads it back, so a lost executor re-reads files instead
    of recomputing a long plan."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# Rows of ids sent to every executor: some 16 bytes each.
BROADCAST_IDS = 2_000_000


def broadcast_if_few(ids: DataFrame) -> DataFrame:
    """``ids``, a saved table of few narrow columns, for a join with large rows, which
    then stay where they are.  Over BROADCAST_IDS rows are joined by a shuffle."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
