"""Exact arithmetic for money and rates. Values stay decimal until final output."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    floor,
    get,
    lit,
    nullif,
    shiftright,
    sort_array,
    when,
)
from pyspark.sql.types import DecimalType

from cardscope.functions.columns import ColumnOrName, as_column, or_zero


def round_cents(amount: ColumnOrName) -> Column:
    """Round to two decimal places, with ties away from zero."""
    return F.round(amount, 2)


def round_to_integer(value: ColumnOrName) -> Column:
    """Round to the nearest integer, with ties toward positive infinity: -2.5 becomes -2."""
    return floor(as_column(value) + lit(Decimal("0.5"))).cast("long")


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, scale: int = 2
) -> Column:
    """Divide by an integer, rounding the exact quotient half away from zero. Division by 0 returns null.

    Spark rounds decimal division to a limited scale, which with a large denominator turns
    0.00499999 into a tie. Subtracting the remainder truncates the quotient to `scale + 1`
    decimal places and avoids double rounding.
    """
    scale_factor = 10 ** (scale + 1)
    divisor = nullif(as_column(denominator), lit(0)).cast(DecimalType(19, 0))
    scaled = as_column(numerator) * lit(Decimal(scale_factor))
    return F.round((scaled - scaled % divisor) / divisor / scale_factor, scale)


def integer_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide integers, truncating toward zero. Using `/` would cast them to double."""
    return call_function("div", as_column(numerator), as_column(denominator))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is not positive."""
    divisor = as_column(denominator).cast("double")
    return as_column(numerator).cast("double") / when(divisor > 0, divisor)


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    return ratio(as_column(numerator) * 100, denominator)


def number_or_zero(value: ColumnOrName) -> Column:
    """Cast a number or numeric string to decimal. Anything else, including null and NaN, becomes 0."""
    return or_zero(as_column(value).try_cast(DecimalType(32, 6)))


def array_median(values: ColumnOrName) -> Column:
    """Return the median of a short, non-empty array, averaging the middle two values for even lengths."""
    sorted_values = sort_array(values)
    size = F.size(values)
    return (
        get(sorted_values, shiftright(size - 1, 1))
        + get(sorted_values, shiftright(size, 1))
    ) / 2


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double as the final step before returning results."""
    decimal_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_columns})
