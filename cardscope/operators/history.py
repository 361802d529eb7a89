"""Customer first-seen dates and the cohorts derived from them."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from cardscope.domain import HISTORY_START
from cardscope.functions.columns import not_null
from cardscope.functions.dates import (
    is_on_or_after,
    is_in_window,
    is_on_or_before,
    month_key,
    month_of,
)
from cardscope.operators.skew import salted_join
from cardscope.periods import ReportWindow

# A customer counts as new once per site, regardless of product.
CUSTOMER_KEY = ("customer_id", "site")


def first_seen(
    df: DataFrame,
    keys: Sequence[str] = CUSTOMER_KEY,
    time_col: str = "created_at",
    history_start: date = HISTORY_START,
) -> DataFrame:
    """Return `first_at` and `first_month` for each key's earliest row on or after `history_start`.

    Null keys are grouped like any other value.
    """
    return (
        df.filter(is_on_or_after(time_col, history_start))
        .groupBy(*keys)
        .agg(F.min(time_col).alias("first_at"))
        .withColumn("first_month", month_of("first_at"))
    )


def tag_first_month(
    events: DataFrame,
    history: DataFrame,
    keys: Sequence[str] = CUSTOMER_KEY,
    time_col: str = "created_at",
) -> DataFrame:
    """Add each key's `first_month` from `history` and flag events in that month with `is_first`.

    Events with a null key get a null `first_month` and a false `is_first`.
    """
    joined = salted_join(events, history.select(*keys, "first_month"), keys, "left")
    is_first = coalesce(month_of(time_col) == col("first_month"), lit(False))
    return joined.select(*events.columns, "first_month", is_first.alias("is_first"))


def new_customers(
    proposals: DataFrame, end_date: date, history_start: date = HISTORY_START
) -> DataFrame:
    """Count new customers per `first_month` and site, from `history_start` through `end_date`.

    Null customer IDs count as one customer per site. To exclude earlier months, filter the result:
    filtering the input proposals would misclassify existing customers as new.
    """
    proposals_to_date = proposals.filter(is_on_or_before("created_at", end_date))
    history = first_seen(proposals_to_date, history_start=history_start)
    return history.groupBy("first_month", "site").agg(count("*").alias("new_customers"))


def cohort_sizes(
    proposals: DataFrame, window: ReportWindow, history_start: date = HISTORY_START
) -> DataFrame:
    """Return new and cumulative customer counts per site and month of the report window."""
    running_total = F.sum("new_customers").over(
        Window.partitionBy("site").orderBy("first_month")
    )
    return (
        new_customers(proposals, window.end, history_start)
        .withColumn("customers_to_date", running_total)
        .filter(is_in_window("first_month", window))
        .select(
            month_key("first_month").alias("month"),
            "site",
            "new_customers",
            "customers_to_date",
        )
    )


def prospects(
    proposals: DataFrame, window: ReportWindow, history_start: date = HISTORY_START
) -> DataFrame:
    """Return the non-null (customer, site) pairs whose first proposal, `first_at`, is in the window."""
    valid_proposals = proposals.filter(
        not_null(*CUSTOMER_KEY) & is_on_or_before("created_at", window.end)
    )
    return first_seen(valid_proposals, history_start=history_start).filter(
        is_in_window("first_at", window)
    )
