"""Early spend, activation and vintage analyses of issue cohorts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    least,
    lit,
    product,
    sequence,
    when,
)

from cardscope.domain import HISTORY_START
from cardscope.functions.columns import explode_rows, not_null, total
from cardscope.functions.dates import (
    is_in_window,
    month_key,
    month_of,
    calendar_months_between,
)
from cardscope.functions.numbers import ratio, rounded_ratio
from cardscope.operators.accounts import original_accounts
from cardscope.operators.filters import approved_purchases, on_sites
from cardscope.operators.grids import sum_by_keys, union_by_name
from cardscope.operators.ranking import exact_median
from cardscope.operators.spend import (
    COHORT_KEY,
    account_spend,
    daily_spend,
    early_daily_spend,
    join_early_spend,
)
from cardscope.periods import ReportWindow
from cardscope.storage.scratch import materialize

HORIZONS = (7, 30, 60, 90)


def early_spend_horizons(
    accounts: DataFrame,
    purchases: DataFrame,
    window: ReportWindow,
    horizons: Sequence[int] = HORIZONS,
) -> DataFrame:
    """Compute accounts, buyers and mean spend per cohort and horizon (in days) with a single join."""
    day_number = col("day_number")
    per_account = (
        early_daily_spend(accounts, purchases, window, max(horizons))
        .groupBy("account_id", *COHORT_KEY)
        .agg(
            F.min(day_number).alias("first_day"),
            *[
                F.sum(when(day_number <= h, col("spend_usd"))).alias(f"spend_{h}")
                for h in horizons
            ],
        )
    )
    cohorts = per_account.groupBy(*COHORT_KEY).agg(
        count("*").alias("accounts"),
        *[count_if(col("first_day") <= h).alias(f"buyers_{h}") for h in horizons],
        *[total(f"spend_{h}").alias(f"spend_{h}") for h in horizons],
    )
    horizon_rows = explode_rows(
        {
            "horizon_days": lit(h),
            "accounts": col("accounts"),
            "buyers": col(f"buyers_{h}"),
            "avg_spend_usd": rounded_ratio(f"spend_{h}", "accounts"),
        }
        for h in horizons
    )
    return cohorts.withColumn("month", month_key("month")).select(
        *COHORT_KEY, horizon_rows
    )


def pooled_vs_unweighted_spend(
    accounts: DataFrame, purchases: DataFrame, window: ReportWindow
) -> DataFrame:
    """Compare the report's mean of site means with the pooled mean and median, per month and product."""
    group_keys = ["month", "product_id"]
    per_account = account_spend(accounts.filter(on_sites()), purchases, window)
    per_account = materialize(
        per_account.select(*COHORT_KEY, "spend_usd"), "account-spend"
    )
    site_totals = per_account.groupBy(*COHORT_KEY).agg(
        count("*").alias("accounts"), F.sum("spend_usd").alias("spend_usd")
    )
    return (
        union_by_name(
            site_totals,
            exact_median(per_account, group_keys, "spend_usd", "median_usd"),
        )
        .groupBy(*group_keys)
        .agg(
            total("accounts").alias("accounts"),
            avg(ratio("spend_usd", "accounts")).alias("unweighted_usd"),
            ratio(F.sum("spend_usd"), F.sum("accounts")).alias("pooled_usd"),
            F.max("median_usd").alias("median_usd"),
        )
    )


def activation_curve(
    accounts: DataFrame, purchases: DataFrame, window: ReportWindow, days: int = 90
) -> DataFrame:
    """Compute the Kaplan-Meier share of accounts not yet activated, per product and day since issue.

    Accounts right-censored by the end of the window count as at risk only while they are observed.
    """
    issued_accounts = original_accounts(accounts).filter(
        is_in_window("issue_date", window)
    )
    observed_days = least(datediff(lit(window.end), "issue_date"), lit(days))
    durations = (
        join_early_spend(issued_accounts, daily_spend(purchases, window), days)
        .groupBy("account_id", "product_id", "issue_date")
        .agg(F.min("day_number").alias("used_on"))
        .groupBy(
            "product_id",
            "used_on",
            coalesce("used_on", observed_days).alias("duration"),
        )
        .agg(count("*").alias("accounts"))
    )
    day_number = col("day_number")
    account_count = col("accounts")
    daily_survival = 1 - coalesce(ratio("activated", "at_risk"), lit(0))
    cumulative_spec = Window.partitionBy("product_id").orderBy(day_number)
    return (
        durations.withColumn("day_number", explode(sequence(lit(0), lit(days))))
        .groupBy("product_id", day_number)
        .agg(
            total(when(col("duration") >= day_number, account_count)).alias("at_risk"),
            total(when(col("used_on") == day_number, account_count)).alias("activated"),
        )
        .withColumn("unused_share", product(daily_survival).over(cumulative_spec))
    )


def cohort_vintage(
    accounts: DataFrame,
    purchases: DataFrame,
    end_date: date,
    start_date: date = HISTORY_START,
) -> DataFrame:
    """Compute activity and cumulative spend per (issue month, site) cohort by months on book."""
    window = ReportWindow(start_date, end_date)
    cohort_keys = ["cohort_month", "site"]
    cohort_accounts = (
        original_accounts(accounts)
        .filter(is_in_window("issue_date", window))
        .select("account_id", month_of("issue_date").alias("cohort_month"), "site")
    )
    account_months = (
        approved_purchases(purchases, ReportWindow(window.months[0], end_date))
        .filter(not_null("account_id"))
        .groupBy("account_id", month_of("op_at").alias("month"))
        .agg(F.sum("amount_usd").alias("volume_usd"))
    )
    activity = (
        cohort_accounts.join(account_months, "account_id")
        .withColumn("months_on_book", calendar_months_between("cohort_month", "month"))
        .filter(col("months_on_book") >= 0)
        .withColumn("active_accounts", lit(1))
    )
    month_offsets = sequence(
        lit(0), calendar_months_between("cohort_month", lit(end_date))
    )
    cohort_sizes = cohort_accounts.groupBy(*cohort_keys).agg(
        count("*").alias("accounts")
    )
    monthly_totals = sum_by_keys(
        union_by_name(
            cohort_sizes.withColumn("months_on_book", explode(month_offsets)), activity
        ),
        [*cohort_keys, "months_on_book"],
        ["accounts", "active_accounts", "volume_usd"],
    )
    cumulative_volume = F.sum("volume_usd").over(
        Window.partitionBy(*cohort_keys).orderBy("months_on_book")
    )
    return monthly_totals.withColumn(
        "cumulative_usd_per_account", ratio(cumulative_volume, "accounts")
    ).withColumn("cohort_month", month_key("cohort_month"))
