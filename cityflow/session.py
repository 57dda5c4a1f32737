"""Session defaults and the shared folder for checkpoints and intermediate tables."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings every job here relies on: UTC so that timestamps render the same everywhere,
# and adaptive execution so that shuffle partitions, skewed joins and broadcast
# decisions are re-planned from runtime sizes.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "cityflow", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's defaults; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written intermediate tables.

    It is the ``spark.checkpoint.dir`` of the session (or the directory set with
    ``SparkContext.setCheckpointDir``). Where neither is set, a session that runs in one
    local process gets a new temporary folder; on a cluster such a folder would be
    invisible to other executors, so the setting is required there.
    """
    context = spark.sparkContext
    value = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not value:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        value = tempfile.mkdtemp(prefix="cityflow-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(value)
    return value.rstrip("/")


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared folder, so that later steps neither
    repeat its work nor lose it with an executor."""
    shared_dir(df.sparkSession)
    return df.checkpoint()
