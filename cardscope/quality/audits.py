"""Measure the impact of duplicate, orphaned and late-arriving rows on the reported metrics."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_contains,
    asc_nulls_last,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_add,
    lit,
    row_number,
    to_date,
    when,
)

from cardscope.domain import EARLY_SPEND_DAYS
from cardscope.functions.columns import not_null, total
from cardscope.functions.dates import is_on_or_after, is_in_window, month_key, month_of
from cardscope.functions.numbers import rounded_ratio
from cardscope.operators.filters import approved_purchases
from cardscope.operators.joins import days_after
from cardscope.operators.spend import (
    COHORT_KEY,
    daily_issuance,
    daily_spend,
    early_daily_spend,
    join_early_spend,
)
from cardscope.periods import ReportWindow
from cardscope.plans.marts import aggregate_by_month
from cardscope.sources.schemas import EVENT_TIME, LOAD_TIME

# Days after month end at which completeness is measured.
_COMPLETENESS_DAYS = {
    "rows_at_close": 0,
    "rows_after_7_days": 7,
    "rows_after_30_days": 30,
}


def duplicate_account_impact(
    accounts: DataFrame,
    purchases: DataFrame,
    window: ReportWindow,
    days: int = EARLY_SPEND_DAYS,
) -> DataFrame:
    """Compare issuance and early spend per month and site before and after deduplicating accounts.

    Deduplication keeps each account's earliest row in the window; ties break by site ascending, nulls last.
    """
    accounts_with_id = accounts.filter(not_null("account_id"))
    issuance = daily_issuance(
        accounts_with_id, window, ["site"], F.min("created_at").alias("created_at")
    )
    dedup_window = Window.partitionBy("account_id").orderBy(
        "created_at", asc_nulls_last("site")
    )
    account_spend = (
        join_early_spend(
            issuance, daily_spend(purchases, window.widened(after=days)), days
        )
        .groupBy(*issuance.columns)
        .agg(total("spend_usd").alias("spend_usd"))
        .withColumn("is_kept", row_number().over(dedup_window) == 1)
    )
    return aggregate_by_month(
        account_spend,
        "issue_date",
        ["site"],
        total("copies").alias("account_rows"),
        count_if("is_kept").alias("kept_rows"),
        total(col("spend_usd") * col("copies")).alias("spend_all_usd"),
        total(when(col("is_kept"), col("spend_usd"))).alias("spend_kept_usd"),
    )


def early_spend_maturity(
    accounts: DataFrame,
    purchases: DataFrame,
    run_date: date,
    days: int = EARLY_SPEND_DAYS,
) -> DataFrame:
    """Measure how complete early spend is as of the run date, per issue month and site.

    An account is mature once its early-spend period has ended. The mart's average includes immature
    accounts, which understates the latest cohort; `mature_avg_usd` excludes them. The input tables
    must be snapshots as of the run date.
    """
    is_mature = date_add(F.max("issue_date"), days) < lit(run_date)
    prior_purchases = purchases.filter(~is_on_or_after("op_at", run_date))
    account_spend = (
        early_daily_spend(
            accounts, prior_purchases, ReportWindow.trailing(run_date), days
        )
        .groupBy("account_id", *COHORT_KEY)
        .agg(
            total("spend_usd").alias("spend"),
            when(is_mature, total("spend_usd")).alias("final"),
        )
    )
    return aggregate_by_month(
        account_spend,
        "month",
        ["site"],
        count("*").alias("accounts"),
        count("final").alias("mature_accounts"),
        rounded_ratio(F.sum("spend"), count("*")).alias("avg_so_far_usd"),
        rounded_ratio(F.sum("final"), count("final")).alias("mature_avg_usd"),
    )


def purchase_account_audit(
    accounts: DataFrame, purchases: DataFrame, window: ReportWindow
) -> DataFrame:
    """Validate approved purchases against their accounts and aggregate by month and `finding`.

    Before the join, accounts are reduced to one row each with a small set of sites, and purchases
    are aggregated by day. This avoids fan-out from duplicates and skew from high-volume accounts.
    """
    account_lookup = (
        accounts.filter(not_null("account_id"))
        .groupBy("account_id")
        .agg(
            to_date(F.min("created_at")).alias("issue_date"),
            collect_set("site").alias("sites"),
        )
    )
    daily_purchases = (
        approved_purchases(purchases, window)
        .groupBy("account_id", "site", to_date("op_at").alias("op_date"))
        .agg(count("*").alias("transactions"), F.sum("amount_usd").alias("volume_usd"))
    )
    finding = (
        when(col("account_id").isNull(), "null_account")
        .when(col("sites").isNull(), "unknown_account")
        .when(col("op_date") < col("issue_date"), "before_issue")
        .when(array_contains("sites", col("site")), "ok")
        .otherwise("other_site")
    )
    return aggregate_by_month(
        daily_purchases.join(account_lookup, "account_id", "left").withColumn(
            "finding", finding
        ),
        "op_date",
        ["finding"],
        total("transactions").alias("transactions"),
        count_distinct("account_id").alias("accounts"),
        total("volume_usd").alias("volume_usd"),
    )


def audit_late_arrivals(
    df: DataFrame, table_name: str, window: ReportWindow
) -> DataFrame:
    """Count each month's rows loaded by month end, and by 7 and 30 days later.

    `p99_delay_days` is the smallest load delay that covers at least 99% of rows. It is computed
    exactly from a histogram of whole-day delays, whose size is bounded by the date range.
    """
    event_time = EVENT_TIME[table_name]
    load_time = col(LOAD_TIME)
    days_since_close = days_after(add_months(month_of(event_time), 1), load_time)
    histogram = (
        df.filter(is_in_window(event_time, window))
        .groupBy(
            month_of(event_time).alias("month"),
            days_after(event_time, load_time).alias("delay"),
        )
        .agg(
            *[
                count_if(load_time.isNull() | (days_since_close < days)).alias(name)
                for name, days in _COMPLETENESS_DAYS.items()
            ],
            count("*").alias("rows_final"),
            count(load_time).alias("timed"),
        )
    )
    by_month = Window.partitionBy("month")
    reaches_p99 = (
        F.sum("timed").over(by_month.orderBy("delay")) * 100
        >= F.sum("timed").over(by_month) * 99
    )
    return (
        histogram.withColumn("covering_delay", when(reaches_p99, col("delay")))
        .groupBy("month")
        .agg(
            *[total(name).alias(name) for name in (*_COMPLETENESS_DAYS, "rows_final")],
            F.min("covering_delay").alias("p99_delay_days"),
        )
        .withColumn("month", month_key("month"))
        .select(lit(table_name).alias("table_name"), "*")
    )
