"""SparkSession setup for the CLI. The library itself works with any caller-provided session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SETTINGS = {
    "spark.ui.enabled": "false",
    # Incremental and iterative jobs rerun the same plans, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Allow AQE to coalesce the partitions of small cached batches.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Capturing the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def spark_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. In local mode, default to one shuffle partition per core."""
    builder = SparkSession.builder.appName("cardscope").config(
        map={**_SETTINGS, **(settings or {})}
    )
    spark = builder.getOrCreate()
    if (
        spark.sparkContext.master.startswith("local")
        and spark.conf.get(SHUFFLE_PARTITIONS, None) is None
    ):
        spark.conf.set(SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    return spark
