"""Shard rows into contiguous ranges of a Hilbert curve over several metadata columns.

Rows that are close on the curve are close in all of those columns, so each shard covers a narrow
range of each, and a filter on any of them can skip most files using Parquet statistics.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    explode,
    expr,
    floor,
    greatest,
    lit,
    pandas_udf,
    pmod,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from cardscope.functions.columns import or_zero
from cardscope.llm.tables import small_table
from cardscope.session import SHUFFLE_PARTITIONS
from cardscope.storage.scratch import materialize

_KEY_BITS = 62
# The remaining sort key bits come from the row id's hash, so a skewed cell can be split anywhere.
_MAX_CURVE_BITS = 40
_POINTS_PER_RANGE = 200


def hilbert_index(axes: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Compute the Hilbert index of cells with `bits` bits per axis (Skilling, AIP Conf. Proc. 707, 2004)."""
    axes = [axis.astype(np.int64) for axis in axes]
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_set = (axis >> bit & 1).astype(bool)
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    index, parity = np.zeros_like(axes[0]), 0
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            parity = parity ^ (axis >> bit & 1)
            index = index << 1 | parity
    return index


def assign_hilbert_shards(
    df: DataFrame,
    dimensions: Sequence[Column | str],
    shards: int,
    weight: Column | None = None,
    row_bytes: Column | None = None,
    bits: int = 6,
    id_column: str = "doc_id",
) -> DataFrame:
    """Add each row's `curve_index`, `shard` and consecutive `slot` within the shard, all zero-based.

    Each dimension, of any orderable type, is split into 2**bits quantile bins, with nulls first.
    Shards are balanced by row count to within one row. If `weight` is given (e.g. bytes), they are
    balanced by weight to within the largest row weight; weights that are null or below 1 count
    as 1. Rows within a cell are ordered by a hash of their id, so the result is independent of
    input order, and duplicate rows each get their own slot. Existing columns with the same names as
    the three output columns are replaced. Empty input produces empty output.

    Boundaries are computed on a narrow projection of the dimensions. Full rows are shuffled only
    once, into range partitions of the curve that split skewed cells. Partitions are balanced by
    weight, or by `row_bytes` if given, which matters when a dimension clusters large rows together.
    """
    if shards < 1 or not 0 < bits * len(dimensions) <= _MAX_CURVE_BITS:
        raise ValueError(
            f"need at least one shard and 1 to {_MAX_CURVE_BITS} bits over all dimensions"
        )
    spark = df.sparkSession
    axes = [f"axis_{axis_index}" for axis_index in range(len(dimensions))]
    weight = lit(1) if weight is None else weight
    sizes = [
        greatest(size, lit(1)).cast("long")
        for size in (weight, weight if row_bytes is None else row_bytes)
    ]
    full_df = df.select(struct("*"), id_column, *sizes, *dimensions).toDF(
        "row", "id", "weight", "load", *axes
    )
    dimensions_df = materialize(full_df.drop("row"), "dimensions")
    bins = [
        _quantize(col(axis), cut_points)
        for axis, cut_points in zip(
            axes, _quantile_cut_points(dimensions_df, axes, bits), strict=True
        )
    ]

    num_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS))
    boundaries = _balanced_range_boundaries(
        _add_curve_key(dimensions_df, bins, bits, []), num_partitions
    )
    keyed_df = _add_curve_key(dimensions_df, bins, bits, boundaries)
    assign_shards = _build_shard_assigner(keyed_df, num_partitions, shards)
    shard_starts = (
        assign_shards(keyed_df).groupBy("shard").agg(F.min("position")).collect()
    )

    sharded_df = assign_shards(_add_curve_key(full_df, bins, bits, boundaries))
    sharded_df = sharded_df.join(
        small_table(spark, "shard int, start long", shard_starts), "shard"
    )
    output_columns = {
        "curve_index": shiftright("key", _KEY_BITS - bits * len(axes)),
        "shard": col("shard"),
        "slot": col("position") - col("start"),
    }
    passthrough_columns = [
        col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in output_columns
    ]
    return sharded_df.select(
        *passthrough_columns,
        *(column.alias(name) for name, column in output_columns.items()),
    )


def shard_bounds(sharded_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each shard's row count (`rows`) and the per-column min/max statistics that readers use for pruning."""
    bounds = [
        agg_func(name).alias(f"{agg_func.__name__}_{name}")
        for name in columns
        for agg_func in (F.min, F.max)
    ]
    return sharded_df.groupBy("shard").agg(F.count("*").alias("rows"), *bounds)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard. Each file is a contiguous curve range sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _quantile_cut_points(
    dimensions_df: DataFrame, axes: list[str], bits: int
) -> list[list[tuple]]:
    """Return (bin, minimum value) for the non-empty bins of each axis. Values are binned by their midrank."""

    def build_axis_struct(axis_index: int) -> Column:
        values = [
            when(lit(axis == axes[axis_index]), col(axis)).alias(axis) for axis in axes
        ]
        return struct(lit(axis_index).alias("number"), *values)

    counts_df = (
        dimensions_df.select(
            explode(array(*map(build_axis_struct, range(len(axes))))).alias("value")
        )
        .groupBy("value")
        .count()
    )
    # Materialize to pin the range partitions, whose boundaries are resampled each time the stage runs.
    counts_df = materialize(
        counts_df.repartitionByRange("value").withColumn("range", spark_partition_id()),
        "values",
    )
    partition_sizes = sorted(counts_df.groupBy("range").agg(F.sum("count")).collect())
    offsets = [0, *accumulate(size for _, size in partition_sizes)]
    rows_per_axis = max(offsets.pop() // len(axes), 1)
    partition_offsets = [
        (partition_id, offset)
        for (partition_id, _), offset in zip(partition_sizes, offsets, strict=True)
    ]
    cumulative_count = col("offset") + F.sum("count").over(
        Window.partitionBy("range").orderBy("value")
    )
    midrank = (
        cumulative_count
        - col("count") / 2
        - col("value.number").cast("long") * rows_per_axis
    )
    cut_points = (
        counts_df.join(
            small_table(
                dimensions_df.sparkSession, "range int, offset long", partition_offsets
            ),
            "range",
        )
        .select("value", floor(midrank / rows_per_axis * (1 << bits)).alias("level"))
        .groupBy("value.number", "level")
        .agg(F.min("value").alias("least"))
        .collect()
    )
    return [
        sorted(
            (row["level"], row["least"][axis])
            for row in cut_points
            if row["number"] == axis_index
        )
        for axis_index, axis in enumerate(axes)
    ]


def _quantize(value: Column, cut_points: list[tuple]) -> Column:
    """Build a binary search expression that returns the bin of the last cut point at or below `value`."""
    if len(cut_points) < 2:
        return lit(cut_points[0][0] if cut_points else 0)
    mid = len(cut_points) // 2
    return when(
        value >= lit(cut_points[mid][1]), _quantize(value, cut_points[mid:])
    ).otherwise(_quantize(value, cut_points[:mid]))


def _add_curve_key(
    df: DataFrame, bins: list[Column], bits: int, boundaries: list[float]
) -> DataFrame:
    """Add the sort `key` and its `range` partition id, as determined by `boundaries`."""
    tiebreaker_bits = _KEY_BITS - bits * len(bins)
    boundary_keys = np.array(boundaries).astype(np.int64)

    @pandas_udf("key long, range int")
    def compute_key_and_range(
        coordinates: pd.DataFrame, tiebreaker: pd.Series
    ) -> pd.DataFrame:
        keys = (
            hilbert_index(list(coordinates.to_numpy().T), bits) << tiebreaker_bits
            | tiebreaker.to_numpy()
        )
        return pd.DataFrame(
            {
                "key": keys,
                "range": np.searchsorted(boundary_keys, keys, "right").astype(np.int32),
            }
        )

    key_and_range = compute_key_and_range(
        struct(*bins), shiftrightunsigned(xxhash64("id"), 64 - tiebreaker_bits)
    )
    # Make `range` non-nullable so that joins don't add a null filter, which would evaluate the UDF twice.
    return df.withColumn("spot", key_and_range).select(
        *df.columns, "spot.key", or_zero("spot.range").alias("range")
    )


def _balanced_range_boundaries(keyed_df: DataFrame, num_partitions: int) -> list[float]:
    """Return boundary keys for partitions of roughly equal `load`. They affect task sizes only, never the result."""
    load_per_point = (keyed_df.agg(F.sum("load")).first()[0] or 1) / (
        num_partitions * _POINTS_PER_RANGE
    )
    num_points = floor(
        col("load") / load_per_point + pmod(xxhash64("key"), lit(1 << 40)) / (1 << 40)
    ).cast("int")
    sample_df = keyed_df.select(explode(array_repeat("key", num_points)).alias("key"))
    return sample_df.approxQuantile(
        "key",
        [i / num_partitions for i in range(num_partitions)],
        0.05 / num_partitions,
    )[1:]


def _build_shard_assigner(
    keyed_df: DataFrame, num_partitions: int, shards: int
) -> Callable[[DataFrame], DataFrame]:
    """Compute partition offsets and return a function that adds the global `position` and the `shard`."""
    offsets, total_rows, total_weight = [], 0, 0
    for partition_id, count, weight in sorted(
        keyed_df.groupBy("range").agg(F.count("*"), F.sum("weight")).collect()
    ):
        offsets.append((partition_id, total_rows, total_weight))
        total_rows = total_rows + count
        total_weight = total_weight + weight
    offsets_df = small_table(
        keyed_df.sparkSession,
        "range int, rows_before long, weight_before long",
        offsets,
    )
    cumulative_window = (
        Window.partitionBy("range")
        .orderBy("key", "id", "weight")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Assign each row to the shard containing the midpoint of its cumulative weight interval.
    shard = expr(
        f"int(cast(2 * through - weight as decimal(20, 0)) * {shards} div {2 * max(total_weight, 1)})"
    )

    def assign_shards(df: DataFrame) -> DataFrame:
        running_totals = {
            "position": col("rows_before") + F.count("*").over(cumulative_window) - 1,
            "through": col("weight_before") + F.sum("weight").over(cumulative_window),
        }
        partitioned_df = df.repartitionById(num_partitions, col("range")).join(
            offsets_df, "range"
        )
        return partitioned_df.withColumns(running_totals).withColumn("shard", shard)

    return assign_shards
