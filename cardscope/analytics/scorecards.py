"""Monthly and trailing twelve-month site totals across proposals, accounts and purchases."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lit

from cardscope.domain import HISTORY_START, SITES
from cardscope.functions.columns import explode_rows
from cardscope.functions.dates import is_in_window, month_sequence, month_key, month_of
from cardscope.functions.numbers import ratio
from cardscope.operators.filters import approved_purchases, on_sites
from cardscope.operators.grids import (
    sum_by_keys,
    union_by_name,
    string_array,
    zero_fill_grid,
)
from cardscope.periods import ReportWindow, month_start

_METRIC_COLUMNS = ("proposals", "issued", "transactions", "volume_usd")


def aggregate_site_months(
    proposals: DataFrame,
    accounts: DataFrame,
    purchases: DataFrame,
    window: ReportWindow,
) -> DataFrame:
    """Aggregate proposals, issued accounts, approved transactions and volume for every month and site."""

    def aggregate_source(
        df: DataFrame, timestamp_col: str, count_alias: str, *measures: Column
    ) -> DataFrame:
        return (
            df.filter(on_sites() & is_in_window(timestamp_col, window))
            .groupBy(month_of(timestamp_col).alias("month"), "site")
            .agg(count("*").alias(count_alias), *measures)
        )

    volume = F.sum("amount_usd").alias("volume_usd")
    totals = union_by_name(
        aggregate_source(proposals, "created_at", "proposals"),
        aggregate_source(accounts, "created_at", "issued"),
        aggregate_source(
            approved_purchases(purchases), "op_at", "transactions", volume
        ),
    )
    return zero_fill_grid(
        totals, month=month_sequence(window), site=string_array(SITES)
    )


def site_scorecard(
    proposals: DataFrame,
    accounts: DataFrame,
    purchases: DataFrame,
    window: ReportWindow,
    history_start: date = HISTORY_START,
) -> DataFrame:
    """Compute each site's monthly totals, cumulative issuance, and MoM and YoY volume ratios."""
    yoy_window = ReportWindow(month_start(window.start, -12), window.end)
    monthly_totals = aggregate_site_months(
        proposals.filter(is_in_window("created_at", window)),
        accounts.filter(
            is_in_window("created_at", ReportWindow(history_start, window.end))
        ),
        purchases.filter(is_in_window("op_at", yoy_window)),
        ReportWindow(min(history_start, yoy_window.start), window.end),
    )
    site_spec = Window.partitionBy("site").orderBy("month")
    volume = col("volume_usd")
    return monthly_totals.select(
        month_key("month").alias("month"),
        "site",
        "proposals",
        "issued",
        F.sum("issued").over(site_spec).alias("issued_to_date"),
        "transactions",
        volume,
        ratio(volume, lag(volume, 1).over(site_spec)).alias("volume_vs_last_month"),
        ratio(volume, lag(volume, 12).over(site_spec)).alias("volume_vs_last_year"),
    ).filter(col("month").isin(window.month_keys))


def compute_trailing_totals(
    proposals: DataFrame,
    accounts: DataFrame,
    purchases: DataFrame,
    run_dates: Sequence[date],
) -> DataFrame:
    """Compute site totals over each run date's report window, scanning each source only once."""
    windows = {run_date: ReportWindow.trailing(run_date) for run_date in run_dates}
    scan_window = ReportWindow(windows[min(windows)].start, windows[max(windows)].end)
    window_rows = explode_rows(
        {
            "as_of": lit(run_date),
            "window_start": lit(window.start),
            "window_end": lit(window.end),
        }
        for run_date, window in windows.items()
    )
    months_in_window = (
        aggregate_site_months(proposals, accounts, purchases, scan_window)
        .select("*", window_rows)
        .filter(col("month").between(col("window_start"), col("window_end")))
    )
    return sum_by_keys(
        months_in_window,
        ["as_of", "site", "window_start", "window_end"],
        _METRIC_COLUMNS,
    )
