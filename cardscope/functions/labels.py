"""Display formatting for product names and KPIs."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_number,
    lit,
    map_from_arrays,
    try_element_at,
    when,
)
from pyspark.sql.types import DecimalType

from cardscope.domain import PRODUCT_NAMES
from cardscope.functions.columns import ColumnOrName, as_column
from cardscope.functions.numbers import round_to_integer, rounded_ratio

# Compact number suffixes and their thresholds, largest first.
_MAGNITUDES = (("B", 10**9), ("M", 10**6), ("K", 10**3))
_NO_VALUE = "—"


def product_name(
    product_id: ColumnOrName, names: Mapping[int, str] = PRODUCT_NAMES
) -> Column:
    """Look up the product name, falling back to the ID as a string. A null ID returns null."""
    product_id = as_column(product_id).cast("long")
    name_lookup = map_from_arrays(
        lit(list(names)).cast("array<long>"),
        lit(list(names.values())).cast("array<string>"),
    )
    return coalesce(try_element_at(name_lookup, product_id), product_id.cast("string"))


def add_product_names(
    df: DataFrame, names: Mapping[int, str] = PRODUCT_NAMES
) -> DataFrame:
    """Add `product_name` after `product_id`. Return `df` unchanged if it has no `product_id` column."""
    if "product_id" not in df.columns:
        return df
    columns = [column for column in df.columns if column != "product_name"]
    insert_index = columns.index("product_id") + 1
    label = product_name("product_id", names).alias("product_name")
    return df.select(*columns[:insert_index], label, *columns[insert_index:])


def format_compact_number(value: ColumnOrName, money: bool = False) -> Column:
    """Abbreviate a number, e.g. `12.3K` or `$1.5B`. Values below 1000 appear as integers, e.g. `-12,345`."""
    value = as_column(value).cast(DecimalType(32, 6))
    abbreviations = [
        when(value >= unit, concat(rounded_ratio(value, lit(unit), 1), lit(suffix)))
        for suffix, unit in _MAGNITUDES
    ]
    formatted = coalesce(*abbreviations, format_number(round_to_integer(value), 0))
    return concat(lit("$"), formatted) if money else formatted


def format_percent(value: ColumnOrName) -> Column:
    """Format a percentage to one decimal place, or return a dash for 0 or null."""
    value = as_column(value)
    formatted = concat(value.cast(DecimalType(38, 1)), lit("%"))
    return when(value != 0, formatted).otherwise(_NO_VALUE)
