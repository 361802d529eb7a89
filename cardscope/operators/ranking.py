"""Exact ranks and medians for groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    lit,
    log1p,
    row_number,
    signum,
    struct,
)

from cardscope.functions.columns import ColumnOrName, or_zero
from cardscope.operators.skew import HotKeys


def amount_bucket(amount: ColumnOrName) -> Column:
    """Map amounts to order-preserving logarithmic buckets, each about 0.1% wide."""
    return floor(signum(amount) * log1p(F.abs(amount)) * 1000)


def with_rank_range(
    df: DataFrame,
    keys: Sequence[str],
    value: ColumnOrName,
    band: Column,
    weight: Column,
    keep: Column | None = None,
) -> DataFrame:
    """Add `first_rank`, `last_rank` and `group_size`, ranking from 1 by ascending `value`.

    Each row represents `weight` items and so covers a range of ranks. Values must be distinct within
    a group, and `band` must be non-decreasing in `value`. Null keys are grouped like any other value.

    Each band is sorted independently and offset by the total weight of the preceding bands, so the
    group-wide window only processes one row per band. `keep` is a predicate on the three new columns
    that must hold for a range if it holds for any subrange; bands that fail it are pruned before sorting.
    """
    keep = lit(True) if keep is None else keep
    # A non-nullable band stops the join from adding a null filter to only one of the two branches
    # that read `df`, which would prevent shuffle reuse.
    banded = df.withColumns(
        {"_band": or_zero(band), "_group": struct(*keys), "_weight": weight}
    )
    band_keys = ["_band", "_group"]

    def add_ranks(
        weighted: DataFrame, offset: Column, window_spec: WindowSpec
    ) -> DataFrame:
        running_weight = F.sum("_weight").over(
            window_spec.rowsBetween(Window.unboundedPreceding, 0)
        )
        first_rank = col("last_rank") - col("_weight") + 1
        return weighted.withColumn("last_rank", offset + running_weight).withColumn(
            "first_rank", first_rank
        )

    group_window = Window.partitionBy("_group")
    band_weights = banded.groupBy(*band_keys).agg(F.sum("_weight").alias("_weight"))
    offsets = (
        add_ranks(band_weights, lit(0), group_window.orderBy("_band"))
        .withColumn("group_size", F.sum("_weight").over(group_window))
        .filter(keep)
        .select(*band_keys, "group_size", (col("first_rank") - 1).alias("_offset"))
    )
    band_window = Window.partitionBy(*band_keys).orderBy(value)
    return (
        add_ranks(banded.join(offsets, band_keys), col("_offset"), band_window)
        .filter(keep)
        .select(*df.columns, "first_rank", "last_rank", "group_size")
    )


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    amount_col: str,
    output_col: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Compute the median of each group's non-null amounts, averaging the middle two for even counts.

    Spark's built-in `median` holds a group's distinct values in one task's memory. Here, non-skewed
    groups are sorted with a window function and hot groups are ranked band by band.
    """
    amounts = df.filter(col(amount_col).isNotNull()).select(*keys, amount_col)
    hot = HotKeys(amounts, keys) if hot is None else hot
    midpoint = ((F.min(amount_col) + F.max(amount_col)) / 2).alias(output_col)

    rank_window = Window.partitionBy(*keys).orderBy(amount_col)
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    medians = (
        amounts.filter(~hot.is_hot)
        .withColumns(
            {
                "rank": row_number().over(rank_window),
                "group_size": count("*").over(group_window),
            }
        )
        .filter(_contains_median_rank(col("rank"), col("rank")))
        .groupBy(*keys)
        .agg(midpoint)
    )
    if not hot:
        return medians
    hot_median_rows = with_rank_range(
        amounts.filter(hot.is_hot)
        .groupBy(*keys, amount_col)
        .agg(count("*").alias("copies")),
        keys,
        amount_col,
        band=amount_bucket(amount_col),
        weight=col("copies"),
        keep=_contains_median_rank(col("first_rank"), col("last_rank")),
    )
    return medians.unionByName(hot_median_rows.groupBy(*keys).agg(midpoint))


def _contains_median_rank(first_rank: Column, last_rank: Column) -> Column:
    half_size = col("group_size") / 2
    return (last_rank >= half_size) & (first_rank <= half_size + 1)
