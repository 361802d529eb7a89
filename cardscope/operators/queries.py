"""Row-level queries underlying the marts. Each accepts a portfolio or a directory of Parquet tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardscope.domain import EARLY_SPEND_DAYS, HISTORY_START
from cardscope.functions.dates import is_in_window, is_on_or_before
from cardscope.functions.numbers import cast_decimals_to_double
from cardscope.operators import filters, history, spend
from cardscope.operators.joins import join_within_days
from cardscope.periods import DEFAULT_RUN_DATE, ReportWindow
from cardscope.sources.readers import Data, Portfolio


def trailing_months(
    spark: SparkSession, data: Data, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the proposals created in the last twelve complete months."""
    proposals = (
        Portfolio.of(spark, data)
        .within(proposals=ReportWindow.trailing(run_date))
        .proposals
    )
    return filters.filter_trailing_months(proposals, "created_at", run_date)


def first_seen(spark: SparkSession, data: Data) -> DataFrame:
    """Return the time and month of each customer's first proposal on each site."""
    portfolio = Portfolio.of(spark, data).within(
        proposals=ReportWindow(HISTORY_START, date.max)
    )
    return history.first_seen(portfolio.proposals)


def first_month_tags(
    spark: SparkSession, data: Data, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Tag each proposal in the report window as first-month or repeat."""
    window = ReportWindow.trailing(run_date)
    proposals = (
        Portfolio.of(spark, data)
        .within(proposals=window.since(HISTORY_START))
        .proposals
    )
    customer_history = history.first_seen(
        proposals.filter(is_on_or_before("created_at", window.end))
    )
    return history.tag_first_month(
        proposals.filter(is_in_window("created_at", window)), customer_history
    )


def cohort_sizes(
    spark: SparkSession, data: Data, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return new and cumulative customer counts per site and month of first proposal."""
    window = ReportWindow.trailing(run_date)
    proposals = (
        Portfolio.of(spark, data)
        .within(proposals=window.since(HISTORY_START))
        .proposals
    )
    return history.cohort_sizes(proposals, window)


def early_purchase_matches(
    spark: SparkSession,
    data: Data,
    run_date: date = DEFAULT_RUN_DATE,
    days: int = EARLY_SPEND_DAYS,
) -> DataFrame:
    """Left join each new account to its approved purchases from day 0 through `days` (default 30)."""
    portfolio = Portfolio.of(spark, data)
    window = ReportWindow.trailing(run_date)
    portfolio = portfolio.within(accounts=window, purchases=window.widened(after=days))
    new_accounts = portfolio.accounts.filter(is_in_window("created_at", window))
    purchases = filters.approved_purchases(
        portfolio.purchases, window.widened(after=days)
    )
    events = purchases.select("account_id", "op_at", "amount_usd")
    return cast_decimals_to_double(
        join_within_days(
            new_accounts, events, "account_id", "created_at", "op_at", days
        )
    )


def account_spend(
    spark: SparkSession,
    data: Data,
    run_date: date = DEFAULT_RUN_DATE,
    days: int = EARLY_SPEND_DAYS,
) -> DataFrame:
    """Return each new account's approved spend from day 0 through `days` (default 30)."""
    portfolio = Portfolio.of(spark, data)
    window = ReportWindow.trailing(run_date)
    portfolio = portfolio.within(accounts=window, purchases=window.widened(after=days))
    return cast_decimals_to_double(
        spend.account_spend(portfolio.accounts, portfolio.purchases, window, days)
    )
