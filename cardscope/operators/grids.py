"""Reshapes aggregate tables: unions, rollups, and dense grids for charts."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    map_from_entries,
    row_number,
    struct,
    try_element_at,
)

from cardscope.functions.columns import explode_rows, total
from cardscope.periods import ReportWindow


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Unions the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def sum_by_keys(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Groups by `keys` and sums each measure, treating nulls as 0."""
    return df.groupBy(*keys).agg(
        *[total(measure).alias(measure) for measure in measures]
    )


def string_array(values: Sequence[str]) -> Column:
    return lit(list(values)).cast("array<string>")


def build_grid(spark: SparkSession, **axes: Column) -> DataFrame:
    """Builds the Cartesian product of a few constant arrays, such as the window's days and the sites."""
    grid = spark.range(1, numPartitions=1)
    for name, values in axes.items():
        grid = grid.withColumn(name, explode(values))
    return grid.select(*axes)


def zero_fill_grid(df: DataFrame, **axes: Column) -> DataFrame:
    """Sums the non-axis columns for every combination of `axes`, filling missing combinations with 0.

    Rows outside the grid are retained.
    """
    measures = [column for column in df.columns if column not in axes]
    return sum_by_keys(
        union_by_name(df, build_grid(df.sparkSession, **axes)), list(axes), measures
    )


def explode_month_ranges(df: DataFrame, window: ReportWindow) -> DataFrame:
    """Repeats each row for every month range in the window that contains its `month`."""
    months = string_array(window.month_keys)
    row_month = col("month")
    start_months = F.filter(months, lambda m: m <= row_month)
    end_months = F.filter(months, lambda m: m >= row_month)
    return df.withColumn("month_from", explode(start_months)).withColumn(
        "month_to", explode(end_months)
    )


def densify(
    df: DataFrame,
    category_col: str,
    value_col: str,
    categories: Sequence[str] | None = None,
    fill: int | None = None,
) -> DataFrame:
    """Returns one row for every observed month and every category, using `fill` for missing values.

    `df` must have at most one row per month and category. If `categories` is omitted, the observed
    categories are used, including null.
    """
    if categories is None:
        # The array size is bounded by the number of months, regardless of category cardinality.
        months = df.agg(collect_set("month")).scalar()
        dense = _densify_axis(df, category_col, "month", months, value_col)
    else:
        filtered = df.filter(col(category_col).isin(list(categories)))
        dense = _densify_axis(
            filtered, "month", category_col, string_array(categories), value_col
        )
    return dense.select(
        "month", category_col, coalesce(value_col, lit(fill)).alias(value_col)
    )


def _densify_axis(
    df: DataFrame, group_col: str, axis_col: str, axis_keys: Column, value_col: str
) -> DataFrame:
    """Explodes each group into one row per element of `axis_keys`; its map has at most one entry per key."""
    value_map = map_from_entries(collect_list(struct(axis_col, value_col)))
    return (
        df.groupBy(group_col)
        .agg(value_map.alias("_by_tick"))
        .withColumn(axis_col, axis_keys)
        .withColumn(axis_col, explode(axis_col))
        .withColumn(value_col, try_element_at("_by_tick", axis_col))
    )


def axis_values(mart: DataFrame, *columns: str) -> DataFrame:
    """Returns the distinct values of each column, numbered from 1 in lexicographic order with nulls first."""
    axis_entries = explode_rows(
        {"axis": lit(c), "value": col(c).cast("string")} for c in columns
    )
    position = row_number().over(Window.partitionBy("axis").orderBy("value"))
    return (
        mart.select(axis_entries)
        .distinct()
        .select("axis", position.alias("position"), "value")
        .orderBy("axis", "position")
    )


def pivot_by_category(
    df: DataFrame,
    category_col: str,
    value_col: str,
    categories: Sequence[str] | None = None,
) -> DataFrame:
    """Pivots to one row per month and one column per category.

    Passing `categories` fixes the schema and avoids an extra Spark job to find the distinct values.
    """
    pivot_values = None if categories is None else list(categories)
    return (
        df.groupBy("month")
        .pivot(category_col, pivot_values)
        .agg(F.max(value_col))
        .orderBy("month")
    )
