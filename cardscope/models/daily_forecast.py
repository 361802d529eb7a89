"""Forecasts each site's daily approved transactions as a level times weekly, monthly and yearly seasonal factors."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_sub,
    datediff,
    dayofmonth,
    dayofweek,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    month,
    sequence,
    sqrt,
    when,
)

from cardscope.domain import SITES
from cardscope.functions.columns import ColumnOrName
from cardscope.functions.dates import date_sequence
from cardscope.operators.activity import active_days
from cardscope.operators.grids import string_array, zero_fill_grid
from cardscope.periods import ReportWindow

_LEVEL_DAYS = 28
_HALF_YEAR_DAYS = 182
# Pseudocount that shrinks each seasonal factor toward 1, stabilizing low-volume sites.
_PRIOR_TRANSACTIONS = 20
# A level change of more than this factor in a year indicates a site opening or closing, not seasonality.
_STEADY_GROWTH = 3


def transaction_forecast(
    purchases: DataFrame, cutoff: date, horizon_days: int = 28
) -> DataFrame:
    """Return the `forecast` and the `actual` count so far for each site and day after `cutoff`.

    Seasonal factors are fitted on all days through the cutoff, and the level on the last four weeks.
    An initial fit detects outages and spikes, which are clipped before refitting so that they do not
    bias the forecast. Yearly seasonality is pooled across sites, so it also applies to new sites.
    """
    day = col("op_date")
    is_past = day <= lit(cutoff)
    weekday = dayofweek(day)
    is_first_week = dayofmonth(day) <= 7
    site_window = Window.partitionBy("site")
    ordered_window = site_window.orderBy(day)
    centered_window = ordered_window.rowsBetween(
        -_LEVEL_DAYS // 2, _LEVEL_DAYS // 2 - 1
    )

    def seasonal_factor(
        observed_column: str, baseline_column: str, *partition_columns: ColumnOrName
    ) -> Column:
        is_training_row = is_past & col(baseline_column).isNotNull()
        season_window = Window.partitionBy(*partition_columns)
        sums = [
            F.sum(when(is_training_row, col(column)).otherwise(0)).over(season_window)
            for column in (observed_column, baseline_column)
        ]
        return (sums[0] + _PRIOR_TRANSACTIONS) / (sums[1] + _PRIOR_TRANSACTIONS)

    expected = col("usual")
    tolerance = expected / 4 + 3 * sqrt(expected + 1)
    clipped = least(greatest("seen", expected - tolerance), expected + tolerance)

    past_level = when(is_past, col("level"))
    level_before, level_after = (
        shift(past_level, _HALF_YEAR_DAYS).over(ordered_window) for shift in (lag, lead)
    )
    is_stable = (level_after < _STEADY_GROWTH * level_before) & (
        level_before < _STEADY_GROWTH * level_after
    )
    cumsum_start, cumsum_end = (
        shift("so_far", _HALF_YEAR_DAYS).over(ordered_window) for shift in (lag, lead)
    )
    year_level = when(is_stable, (cumsum_end - cumsum_start) / (2 * _HALF_YEAR_DAYS))
    intra_month_factor = seasonal_factor(
        "seen", "level", "site", weekday
    ) * seasonal_factor("seen", "level", "site", is_first_week)

    def recent_sum(column: str) -> Column:
        is_recent = datediff(lit(cutoff), day).between(0, _LEVEL_DAYS - 1)
        return F.sum(when(is_recent, col(column))).over(site_window)

    return (
        _zero_filled_daily_counts(
            purchases,
            ReportWindow(
                cutoff - timedelta(_LEVEL_DAYS - 1), cutoff + timedelta(horizon_days)
            ),
        )
        .withColumn("seen", when(is_past, col("transactions")))
        .withColumn("level", avg("seen").over(centered_window))
        .withColumn(
            "usual", col("level") * seasonal_factor("seen", "level", "site", weekday)
        )
        .withColumn("seen", when(is_past, clipped))
        .withColumns(
            {
                "level": avg("seen").over(centered_window),
                "so_far": F.sum("seen").over(ordered_window),
            }
        )
        .withColumns({"year_level": year_level, "season": intra_month_factor})
        .withColumn(
            "season", col("season") * seasonal_factor("seen", "year_level", month(day))
        )
        .withColumn(
            "forecast", col("season") * recent_sum("seen") / recent_sum("season")
        )
        .filter(~is_past)
        .select("site", day, col("transactions").alias("actual"), "forecast")
    )


def _zero_filled_daily_counts(purchases: DataFrame, window: ReportWindow) -> DataFrame:
    """Return zero-filled daily `transactions` per site for `window` and back to the site's first transaction.

    The middle of a very long gap (e.g. after a placeholder date) is dropped, as no moving average uses it.
    """
    daily_counts = zero_fill_grid(
        active_days(purchases, window.since()),
        site=string_array(SITES),
        op_date=date_sequence(window),
    )
    gap_end = coalesce(
        date_sub(
            lead("op_date").over(Window.partitionBy("site").orderBy("op_date")), 1
        ),
        "op_date",
    )
    filled = daily_counts.withColumn("until", gap_end).withColumn(
        "day", explode(sequence("op_date", "until"))
    )
    days_from_gap_edge = least(datediff("day", "op_date"), datediff("until", "day"))
    filled = filled.filter(days_from_gap_edge <= _HALF_YEAR_DAYS + _LEVEL_DAYS)
    transactions = when(col("day") == col("op_date"), col("transactions")).otherwise(0)
    return filled.select(
        "site", col("day").alias("op_date"), transactions.alias("transactions")
    )
