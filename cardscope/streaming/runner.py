"""Run incremental jobs as Structured Streaming queries."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cardscope.incremental.job import IncrementalJob, RollingJob
from cardscope.session import SHUFFLE_PARTITIONS
from cardscope.storage.folders import Folder
from cardscope.storage.store import Batch, Update

_STREAM = "stream"
_STATE_PARTITIONS = 4


class LiveAggregate(RollingJob):
    """A job whose `relevant` step is a streaming aggregation with a small result.

    Spark keeps the aggregates in its state store and emits the complete result after each micro-batch.
    """

    def merge(self, txn: Update, batch_df: DataFrame) -> None:
        txn.overwrite(self.TABLE, batch_df)

    def apply(self, batch: Batch, *input_dfs: DataFrame) -> None:
        raise TypeError(
            f"{type(self).__name__} keeps its state in a stream; use start()"
        )

    def apply_relevant(self, batch: Batch, batch_df: DataFrame) -> None:
        if self.store.has_applied(batch):
            # A retried batch must still be consumed for Spark to update the state store.
            batch_df.write.format("noop").mode("append").save()
        super().apply_relevant(batch, batch_df)


def start(
    job: IncrementalJob, *streams: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start or resume a job on its input streams.

    `every` is the trigger interval, such as "10 minutes". Without it, the query processes all
    available data and stops. The checkpoint is kept inside the job's store. A committed batch
    that Spark retries after a restart is detected by its batch ID and skipped.
    """
    store = job.store
    job.check_settings()
    if store.last_batch(_STREAM) is not None and not Folder(
        store.spark, store.path
    ).has(_STREAM):
        raise FileNotFoundError(
            f"{store.path} has lost its stream checkpoint; use a new folder"
        )

    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    stream_df = job.relevant(*streams)
    is_aggregate = isinstance(job, LiveAggregate)
    return (
        (_with_state_partitions(stream_df) if is_aggregate else stream_df)
        .writeStream.trigger(**trigger)
        .outputMode("complete" if is_aggregate else "append")
        .option("checkpointLocation", f"{store.path}/{_STREAM}")
        .foreachBatch(
            lambda batch_df, batch_id: job.apply_relevant(
                Batch(_STREAM, batch_id), batch_df
            )
        )
        .start()
    )


def _with_state_partitions(stream_df: DataFrame) -> DataFrame:
    """Cap the stream's shuffle partitions to avoid over-partitioning a small state store.

    The partition count is a session-level setting, so the stream is moved to an isolated session.
    """
    spark = stream_df.sparkSession
    view_name = f"stream_{uuid.uuid4().hex}"
    isolated_session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if isolated_session.conf.isModifiable(key):
            isolated_session.conf.set(key, value)
    isolated_session.conf.set(
        SHUFFLE_PARTITIONS,
        min(int(spark.conf.get(SHUFFLE_PARTITIONS)), _STATE_PARTITIONS),
    )
    stream_df.createGlobalTempView(view_name)
    try:
        return isolated_session.readStream.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def run_available_now(job: IncrementalJob, *streams: DataFrame) -> DataFrame:
    """Process all available data and return the job's result."""
    start(job, *streams).awaitTermination()
    return job.current()
