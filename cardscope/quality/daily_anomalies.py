"""Detect anomalies in each site's daily count of approved transactions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    dayofweek,
    greatest,
    lit,
    transform,
    when,
)

from cardscope.functions.numbers import array_median
from cardscope.operators.activity import daily_transactions
from cardscope.periods import ReportWindow

WEEKS = 8


def daily_transaction_anomalies(
    purchases: DataFrame, window: ReportWindow, lookback_weeks: int = WEEKS
) -> DataFrame:
    """Assign each site and day in the window a `verdict` of "high", "low" or "normal".

    The baseline is the median count for the same weekday over the previous `lookback_weeks`. Medians
    prevent one outage or spike from masking the next. The tolerance is the greatest of five times
    the median absolute deviation, a quarter of the expected count, and five transactions.
    """
    weekday_window = (
        Window.partitionBy("site", dayofweek("op_date"))
        .orderBy("op_date")
        .rowsBetween(-lookback_weeks, -1)
    )
    count = col("transactions")
    expected = col("expected")
    tolerance = greatest(col("spread") * 5, expected / 4, lit(5))
    verdict = (
        when(count > expected + tolerance, "high")
        .when(count < expected - tolerance, "low")
        .otherwise("normal")
    )
    return (
        daily_transactions(purchases, window.widened(before=7 * lookback_weeks))
        .withColumn("past", collect_list(count).over(weekday_window))
        .filter(col("op_date") >= lit(window.start))
        .withColumn("expected", array_median("past"))
        .withColumn(
            "spread", array_median(transform("past", lambda x: F.abs(x - expected)))
        )
        .select("site", "op_date", count, expected, "spread", verdict.alias("verdict"))
    )
