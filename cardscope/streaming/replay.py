"""Replay stored tables as streams to backfill a streaming job."""

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx, unix_date, when

from cardscope.sources.readers import (
    BYTES_PER_BATCH,
    Portfolio,
    Source,
    read_stream,
    scan,
)
from cardscope.sources.schemas import LOAD_TIME, SCHEMAS
from cardscope.storage.folders import estimated_bytes, file_count
from cardscope.storage.store import Store

REPLAY_BATCHES = 3
# Allow slightly more than a third of a small table per batch, since files rarely divide evenly.
_BATCH_SIZE_FRACTION = 0.4


def replay(
    portfolio: Portfolio,
    table: str,
    folder: str,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream a table in micro-batches of at most `bytes_per_batch`, or in about three if it is small.

    A micro-batch cannot split a file, so a table of one or two files is first copied to `folder`, split
    by arrival time, with its source column names and types. A resumed replay reuses that copy. In both
    cases, the stream is read with the source schema and then cast to the declared schema.
    """
    spark = portfolio.spark
    source = portfolio.sources[table]
    schema = SCHEMAS[table]
    raw_df = scan(spark, source, schema)
    replay_store = Store(spark, f"{folder}/{table}")
    if file_count(raw_df) < REPLAY_BATCHES and not replay_store.version:
        with replay_store.update() as txn:
            txn.properties["path"] = f"{replay_store.path}/{uuid.uuid4().hex}"
            _split_by_arrival(raw_df, source, txn.properties["path"])
    if replay_store.version:
        options = {"recursiveFileLookup": "true"}
        source = replace(
            source,
            location=replay_store.properties["path"],
            format="parquet",
            options=options,
        )
        raw_df = scan(spark, source, schema)
    return read_stream(
        spark,
        source,
        schema,
        min(bytes_per_batch, int(estimated_bytes(raw_df) * _BATCH_SIZE_FRACTION) + 1),
    )


def _split_by_arrival(raw_df: DataFrame, source: Source, path: str) -> None:
    """Write a copy partitioned by arrival time. Each task writes one file per partition to avoid a shuffle."""
    time_cols = [
        name
        for name in map(source.stored_name, (LOAD_TIME, "sent_at"))
        if name in raw_df.columns
    ]
    split_key = (
        unix_date(col(f"`{time_cols[0]}`").try_cast("date"))
        if time_cols
        else F.hash("*")
    )
    quantiles = [i / REPLAY_BATCHES for i in range(1, REPLAY_BATCHES)]
    [boundaries] = raw_df.agg(percentile_approx(split_key, quantiles, 100)).first()
    if boundaries:
        partition_id = sum(
            when(split_key > boundary, 1).otherwise(0) for boundary in boundaries
        )
        raw_df.withColumn("replay_part", partition_id).write.partitionBy(
            "replay_part"
        ).parquet(path)
    else:
        raw_df.write.parquet(path)
