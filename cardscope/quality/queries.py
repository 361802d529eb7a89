"""Entry points that run the data quality checks on a portfolio or a Parquet directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardscope.domain import EARLY_SPEND_DAYS
from cardscope.functions.numbers import cast_decimals_to_double
from cardscope.jobs.refresh import read_published_marts
from cardscope.operators.filters import approved_purchases
from cardscope.operators.grids import union_by_name
from cardscope.periods import DEFAULT_RUN_DATE, ReportWindow
from cardscope.plans.marts import MARTS, MartSettings
from cardscope.quality import audits, daily_anomalies
from cardscope.quality.products import product_usage
from cardscope.quality.profile import profile_table
from cardscope.quality.reconciliation import (
    MART_MEASURE_BY_SOURCE,
    reconcile_marts,
    row_outcomes,
)
from cardscope.sources.readers import Data, Portfolio
from cardscope.sources.schemas import EVENT_TIME
from cardscope.storage.scratch import materialize


def source_profile(spark: SparkSession, data: Data) -> DataFrame:
    """Count null, distinct and unexpected values for each source column."""
    portfolio = Portfolio.of(spark, data)
    return union_by_name(
        *[profile_table(portfolio.read(table), table) for table in EVENT_TIME]
    )


def product_labels(spark: SparkSession, data: Data) -> DataFrame:
    """Label each product ID in use and flag those missing from the product name mapping."""
    portfolio = Portfolio.of(spark, data)
    return product_usage(portfolio.proposals, portfolio.accounts)


def mart_reconciliation(
    spark: SparkSession,
    data: Data,
    run_date: date = DEFAULT_RUN_DATE,
    mart_dir: str | None = None,
) -> DataFrame:
    """Count source rows by outcome, and raise if the mart totals do not reconcile.

    Uses the marts published in `mart_dir` if given, and otherwise builds them from the sources.
    """
    portfolio = Portfolio.of(spark, data)
    settings = MartSettings.for_run(run_date)
    tables = {table: portfolio.read(table) for table in MART_MEASURE_BY_SOURCE}
    outcomes = materialize(row_outcomes(tables, settings.window), "row-outcomes")
    if mart_dir is None:
        marts = {
            mart: MARTS[mart].build(portfolio, settings)
            for mart, _ in MART_MEASURE_BY_SOURCE.values()
        }
    else:
        marts = read_published_marts(spark, mart_dir)
    reconcile_marts(outcomes, marts)
    return cast_decimals_to_double(outcomes)


def duplicate_account_impact(
    spark: SparkSession, data: Data, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Measure how much duplicate account rows inflate reported issuance and early spend."""
    portfolio = Portfolio.of(spark, data)
    window = ReportWindow.trailing(run_date)
    portfolio = portfolio.within(
        accounts=window, purchases=window.widened(after=EARLY_SPEND_DAYS)
    )
    impact = audits.duplicate_account_impact(
        portfolio.accounts, portfolio.purchases, window
    )
    return cast_decimals_to_double(impact)


def early_spend_maturity(
    spark: SparkSession, data: Data, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Report each cohort's size and mean spend with and without accounts still in their first 30 days."""
    portfolio = Portfolio.of(spark, data).as_known_on(run_date)
    window = ReportWindow.trailing(run_date)
    portfolio = portfolio.within(
        accounts=window, purchases=window.widened(after=EARLY_SPEND_DAYS)
    )
    return cast_decimals_to_double(
        audits.early_spend_maturity(portfolio.accounts, portfolio.purchases, run_date)
    )


def purchase_account_audit(
    spark: SparkSession, data: Data, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Audit approved purchases for missing accounts, dates before issuance and site mismatches."""
    portfolio = Portfolio.of(spark, data)
    window = ReportWindow.trailing(run_date)
    portfolio = portfolio.within(purchases=window)
    findings = audits.purchase_account_audit(
        portfolio.accounts, portfolio.purchases, window
    )
    return cast_decimals_to_double(findings)


def late_row_restatement(
    spark: SparkSession, data: Data, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Measure each month's completeness at month end and how long late rows keep arriving."""
    portfolio, window = Portfolio.of(spark, data), ReportWindow.trailing(run_date)
    portfolio = portfolio.within(**dict.fromkeys(EVENT_TIME, window))
    tables = {table: portfolio.read_with_load_time(table) for table in EVENT_TIME}
    tables["purchases"] = approved_purchases(tables["purchases"])
    return union_by_name(
        *[audits.audit_late_arrivals(df, table, window) for table, df in tables.items()]
    )


def daily_transaction_anomalies(
    spark: SparkSession, data: Data, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Flag outages, missing loads and spikes in each site's daily approved transactions."""
    window = ReportWindow.trailing(run_date)
    purchases = (
        Portfolio.of(spark, data)
        .within(purchases=window.widened(before=7 * daily_anomalies.WEEKS))
        .purchases
    )
    return daily_anomalies.daily_transaction_anomalies(purchases, window)
