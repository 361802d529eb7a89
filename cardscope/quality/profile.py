"""Profile a source table before a refresh."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, get, lit, when

from cardscope.domain import CARD_TYPES, HISTORY_START, PRODUCT_NAMES, SITES
from cardscope.functions.columns import explode_rows, total
from cardscope.functions.dates import is_on_or_after
from cardscope.operators.grids import sum_by_keys, string_array, zero_fill_grid

_KNOWN_VALUES = {
    "site": SITES,
    "product_id": tuple(PRODUCT_NAMES),
    "card_type": CARD_TYPES,
}


def is_unexpected(column: str) -> Column:
    """Flag values outside the column's accepted set or range. Nulls are never flagged."""
    if column in _KNOWN_VALUES:
        return ~col(column).isin(*_KNOWN_VALUES[column])
    if column in ("created_at", "op_at"):
        return ~is_on_or_after(column, HISTORY_START)
    return col(column) < 0 if column == "amount_usd" else lit(False)


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """Return exact null, distinct and unexpected counts per column, plus total and duplicate row counts.

    All columns are profiled in one scan. Identical rows are grouped first, then unpivoted to long
    format with one value column per data type, and aggregated again by value.
    """
    dtypes = dict(df.dtypes)
    value_cols = {
        f"slot_{n}": dtype for n, dtype in enumerate(dict.fromkeys(dtypes.values()))
    }
    unpivoted = explode_rows(
        {
            "position": lit(position),
            "is_null": col(column).isNull(),
            "is_unexpected": is_unexpected(column),
            **{
                name: col(column) if dtype == dtypes[column] else lit(None)
                for name, dtype in value_cols.items()
            },
        }
        for position, column in enumerate(df.columns)
    )
    frequency = col("copies")
    distinct_rows = df.groupBy(*df.columns).agg(count("*").alias("copies"))
    distinct_values = sum_by_keys(
        distinct_rows.select(frequency, (frequency - 1).alias("repeats"), unpivoted),
        ["position", "is_null", "is_unexpected", *value_cols],
        ["copies", "repeats"],
    )
    column_name = get(string_array(df.columns), col("position")).alias("column_name")
    column_stats = distinct_values.groupBy(
        lit(table_name).alias("table_name"), column_name
    ).agg(
        total(frequency).alias("row_count"),
        total("repeats").alias("repeated_rows"),
        total(when(col("is_null"), frequency)).alias("null_count"),
        count_if(~col("is_null")).alias("distinct_count"),
        total(when(col("is_unexpected"), frequency)).alias("unexpected_count"),
    )
    return zero_fill_grid(
        column_stats,
        table_name=string_array([table_name]),
        column_name=string_array(df.columns),
    )
