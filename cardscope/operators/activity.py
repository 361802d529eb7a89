"""Daily and monthly aggregates of approved purchases, per site or per account."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    concat,
    count,
    count_if,
    lit,
    lpad,
    substring,
    to_date,
    when,
)

from cardscope.domain import SITES
from cardscope.functions.dates import date_sequence, month_of, calendar_months_between
from cardscope.operators.filters import approved_purchases, on_sites
from cardscope.operators.grids import string_array, zero_fill_grid
from cardscope.periods import ReportWindow

_MONTHS_PER_WORD = 63


def daily_transactions(
    purchases: DataFrame, window: ReportWindow, sites: Sequence[str] = SITES
) -> DataFrame:
    """Returns approved `transactions` and `volume_usd` per site and `op_date`, zero-filling missing days."""
    return zero_fill_grid(
        active_days(purchases, window, sites),
        site=string_array(sites),
        op_date=date_sequence(window),
    )


def active_days(
    purchases: DataFrame, window: ReportWindow, sites: Sequence[str] = SITES
) -> DataFrame:
    """Returns approved `transactions` and `volume_usd` per site and `op_date`, omitting days with none."""
    return (
        approved_purchases(purchases, window)
        .filter(on_sites(sites))
        .groupBy("site", to_date("op_at").alias("op_date"))
        .agg(count("*").alias("transactions"), F.sum("amount_usd").alias("volume_usd"))
    )


def monthly_activity_pattern(time_col: str, months: Sequence[date]) -> Column:
    """Aggregates a group into a bit string with 1 for each month that has rows and 0 otherwise.

    The months must be consecutive. They are shuffled as bitmasks, packed into as many longs as needed.
    """
    bit_strings = []
    for start in range(0, len(months), _MONTHS_PER_WORD):
        width = min(len(months) - start, _MONTHS_PER_WORD)
        bit_index = -calendar_months_between(lit(months[start + width - 1]), time_col)
        mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
        bit_strings.append(
            lpad(
                F.bin(bit_or(when(bit_index.between(0, width - 1), mask).otherwise(0))),
                width,
                "0",
            )
        )
    return concat(*bit_strings)


def is_active(pattern_col: str, month_index: Column) -> Column:
    """Checks whether the month at a zero-based index is set in a `monthly_activity_pattern`."""
    return substring(pattern_col, month_index + 1, 1) == "1"


def count_per_month(time_col: str, months: Sequence[date]) -> Column:
    """Aggregates a group into an array of row counts, one per month.

    The array has a fixed size and supports partial aggregation, so a full year of an account's
    activity needs one shuffle of one row, whereas grouping by account and month would need two.
    """
    return array(*[count_if(month_of(time_col) == lit(month)) for month in months])
