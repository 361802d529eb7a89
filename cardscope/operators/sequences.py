"""Running aggregates per key that avoid sorting a hot key in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, col, when

from cardscope.functions.columns import ColumnOrName, or_zero
from cardscope.functions.dates import time_slot
from cardscope.operators.skew import HotKeys

_CHUNK_MINUTES = 10


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    ties: Sequence[ColumnOrName] = (),
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add sums and maxima over each key's preceding rows, ordered by `time_col` and then by `ties`.

    Summing 1 gives a zero-based row number, and the maximum of a struct that starts with the sort
    columns gives the previous row. With no preceding rows, sums are 0 and maxima are null. Keys
    and timestamps must not be null.

    A non-skewed key uses one window partition. A hot key is split into time chunks that are
    processed in parallel, then combined with the aggregates of the preceding chunks. Only those
    partial aggregates, at most one row per time chunk, are shuffled to a single task.
    """
    sums, maxima = sums or {}, maxima or {}

    def build_aggregates(columns: Mapping[str, ColumnOrName]) -> dict[str, Column]:
        return {
            name: F.sum(expr) if name in sums else F.max(expr)
            for name, expr in columns.items()
        }

    def merge_partials(name: str, *partials: Column) -> Column:
        merged = (
            sum(map(or_zero, partials)) if name in sums else array_max(array(*partials))
        )
        return merged.alias(name)

    measures = build_aggregates({**sums, **maxima})
    hot = HotKeys(df, keys) if hot is None else hot
    if not hot:
        key_window = _preceding_window(keys, [time_col, *ties])
        return df.select(
            "*",
            *[
                merge_partials(name, expr.over(key_window))
                for name, expr in measures.items()
            ],
        )

    chunk_keys = [*keys, "_chunk"]
    chunked = df.withColumn(
        "_chunk", when(hot.is_hot, time_slot(time_col, _CHUNK_MINUTES)).otherwise(0)
    )
    row_window = _preceding_window(chunk_keys, [time_col, *ties])
    chunk_window = _preceding_window(keys, ["_chunk"])
    prefix_exprs = build_aggregates({name: name for name in measures}).items()
    prefix_aggregates = (
        chunked.filter(hot.is_hot)
        .groupBy(*chunk_keys)
        .agg(*[expr.alias(name) for name, expr in measures.items()])
        .select(
            *chunk_keys,
            *[expr.over(chunk_window).alias(f"_{name}") for name, expr in prefix_exprs],
        )
    )
    return chunked.join(prefix_aggregates, chunk_keys, "left").select(
        *df.columns,
        *[
            merge_partials(name, expr.over(row_window), col(f"_{name}"))
            for name, expr in measures.items()
        ],
    )


def _preceding_window(
    keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
