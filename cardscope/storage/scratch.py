"""Intermediate tables stored in the shared checkpoint directory so they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from cardscope.storage.store import Store

_CHECKPOINT_SETTING = "spark.checkpoint.dir"


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new path under `spark.checkpoint.dir` that no other call receives."""
    return f"{_shared_folder(spark).rstrip('/')}/cardscope/{purpose}-{uuid.uuid4().hex}"


def output_folder(spark: SparkSession, out_dir: str | None, purpose: str) -> str:
    """Return `out_dir` if provided, otherwise a new scratch path."""
    return scratch_folder(spark, purpose) if out_dir is None else str(out_dir)


def output_store(spark: SparkSession, out_dir: str | None, purpose: str) -> Store:
    return Store(spark, output_folder(spark, out_dir, purpose))


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back.

    This truncates the lineage and gives the planner accurate size statistics for join selection.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark, purpose)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {_CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cardscope-"))
    return sc.getCheckpointDir()
