"""Entry points for running the analyses on a `Portfolio` or a directory of Parquet tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardscope.analytics import (
    activity,
    cohorts,
    funnel,
    linked_customers,
    proposals,
    related_charges,
    scorecards,
    volume,
)
from cardscope.domain import EARLY_SPEND_DAYS, HISTORY_START
from cardscope.functions.numbers import cast_decimals_to_double
from cardscope.periods import DEFAULT_RUN_DATE, ReportWindow, month_start, months_later
from cardscope.sources.readers import Data, Portfolio


def _resolve_inputs(
    spark: SparkSession, data: Data, run_date: date
) -> tuple[Portfolio, ReportWindow]:
    return Portfolio.of(spark, data), ReportWindow.trailing(run_date)


def early_spend_horizons(
    spark: SparkSession, data: Data, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compute mean spend and buyer counts per issue cohort after 7, 30, 60 and 90 days."""
    tables, window = _resolve_inputs(spark, data, run_date)
    tables = tables.within(
        accounts=window, purchases=window.widened(after=max(cohorts.HORIZONS))
    )
    return cast_decimals_to_double(
        cohorts.early_spend_horizons(tables.accounts, tables.purchases, window)
    )


def pooled_vs_unweighted_spend(
    spark: SparkSession, data: Data, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compare the report's unweighted early-spend mean with the account-weighted mean and the median."""
    tables, window = _resolve_inputs(spark, data, run_date)
    tables = tables.within(
        accounts=window, purchases=window.widened(after=EARLY_SPEND_DAYS)
    )
    spend_stats = cohorts.pooled_vs_unweighted_spend(
        tables.accounts, tables.purchases, window
    )
    return cast_decimals_to_double(spend_stats)


def activation_curve(
    spark: SparkSession, data: Data, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compute the 90-day activation (first use) curve of new cards, per product."""
    tables, window = _resolve_inputs(spark, data, run_date)
    tables = tables.within(accounts=window.since(), purchases=window)
    return cohorts.activation_curve(tables.accounts, tables.purchases, window)


def cohort_vintage(
    spark: SparkSession, data: Data, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compute activity and cumulative spend per issue cohort by months since issue."""
    tables, window = _resolve_inputs(spark, data, run_date)
    tables = tables.within(accounts=window.since(), purchases=window.since())
    return cast_decimals_to_double(
        cohorts.cohort_vintage(tables.accounts, tables.purchases, window.end)
    )


def conversion_funnel(
    spark: SparkSession, data: Data, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Count prospects, conversions (card issued) and activations (card used) per month and site."""
    tables, window = _resolve_inputs(spark, data, run_date)
    issuance_window = window.widened(after=funnel.CONVERSION_WINDOW_DAYS)
    purchase_window = issuance_window.widened(after=EARLY_SPEND_DAYS)
    tables = tables.within(
        proposals=window.since(HISTORY_START),
        accounts=issuance_window,
        purchases=purchase_window,
    )
    return funnel.conversion_funnel(
        tables.proposals, tables.holders, tables.accounts, tables.purchases, window
    )


def issuance_attribution(
    spark: SparkSession, data: Data, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Attribute each new account to its owner's latest proposal and count the preceding proposals."""
    tables, window = _resolve_inputs(spark, data, run_date)
    tables = tables.within(
        proposals=window.since(HISTORY_START), accounts=window.since()
    )
    return funnel.issuance_attribution(
        tables.proposals, tables.holders, tables.accounts, window
    )


def repeat_proposal_transitions(
    spark: SparkSession, data: Data, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Count product transitions between consecutive proposals, with the median gap in days."""
    tables, window = _resolve_inputs(spark, data, run_date)
    tables = tables.within(proposals=window.since(HISTORY_START))
    return proposals.repeat_proposal_transitions(tables.proposals, window)


def proposal_cooldown(
    spark: SparkSession, data: Data, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Count the proposals that a 90-day cooldown after each kept proposal would have suppressed."""
    tables, window = _resolve_inputs(spark, data, run_date)
    tables = tables.within(proposals=window.since(HISTORY_START))
    return proposals.proposal_cooldown(tables.proposals, window)


def account_activity_flows(
    spark: SparkSession, data: Data, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Count first-time, retained, reactivated and lapsed accounts per month and site."""
    tables, window = _resolve_inputs(spark, data, run_date)
    tables = tables.within(purchases=window.since())
    return activity.account_activity_flows(tables.purchases, window)


def rolling_30_day_activity(
    spark: SparkSession, data: Data, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compute rolling 30-day volume and exact active account counts per day and site."""
    tables, window = _resolve_inputs(spark, data, run_date)
    tables = tables.within(purchases=window.widened(before=29))
    return cast_decimals_to_double(
        activity.rolling_activity(tables.purchases, window, days=30)
    )


def account_usage_profile(
    spark: SparkSession, data: Data, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compute recency, frequency, spend, median ticket and longest active streak per account."""
    tables, window = _resolve_inputs(spark, data, run_date)
    tables = tables.within(accounts=window.since(), purchases=window)
    return cast_decimals_to_double(
        activity.account_usage_profile(tables.accounts, tables.purchases, window)
    )


def volume_by_product(
    spark: SparkSession, data: Data, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Aggregate approved volume by account product, a dimension that the volume mart lacks."""
    tables, window = _resolve_inputs(spark, data, run_date)
    tables = tables.within(purchases=window)
    return cast_decimals_to_double(
        volume.volume_by_product(tables.accounts, tables.purchases, window)
    )


def volume_subtotals(
    spark: SparkSession, data: Data, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compute volume and exact active account counts for every subtotal of month, site and card type."""
    tables, window = _resolve_inputs(spark, data, run_date)
    tables = tables.within(purchases=window)
    return cast_decimals_to_double(volume.volume_subtotals(tables.purchases, window))


def approval_and_refund_rates(
    spark: SparkSession, data: Data, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compute failed attempts, refunds and net volume per month, site and card type."""
    tables, window = _resolve_inputs(spark, data, run_date)
    tables = tables.within(purchases=window)
    return cast_decimals_to_double(
        volume.approval_and_refund_rates(tables.purchases, window)
    )


def volume_bridge(
    spark: SparkSession, data: Data, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Decompose month-over-month volume change into account, frequency and ticket size effects."""
    tables, window = _resolve_inputs(spark, data, run_date)
    tables = tables.within(purchases=window.since(month_start(window.start, -1)))
    return cast_decimals_to_double(volume.volume_bridge(tables.purchases, window))


def refund_matches(
    spark: SparkSession, data: Data, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Match each approved refund to its most likely original purchase, if any."""
    tables, window = _resolve_inputs(spark, data, run_date)
    tables = tables.within(purchases=window.since())
    return cast_decimals_to_double(
        related_charges.refund_matches(tables.purchases, window)
    )


def double_charge_impact(
    spark: SparkSession, data: Data, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Measure monthly volume from re-ingested duplicates and charges repeated within minutes."""
    tables, window = _resolve_inputs(spark, data, run_date)
    tables = tables.within(purchases=window.widened(before=1))
    return cast_decimals_to_double(
        related_charges.double_charge_impact(tables.purchases, window)
    )


def top_spenders(
    spark: SparkSession, data: Data, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the top ten accounts by approved volume per month and site, with their volume share."""
    tables, window = _resolve_inputs(spark, data, run_date)
    tables = tables.within(purchases=window)
    return cast_decimals_to_double(volume.top_spenders(tables.purchases, window))


def spend_concentration(
    spark: SparkSession, data: Data, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Break down each site's annual volume by account decile."""
    tables, window = _resolve_inputs(spark, data, run_date)
    tables = tables.within(purchases=window)
    return cast_decimals_to_double(volume.spend_concentration(tables.purchases, window))


def site_scorecard(
    spark: SparkSession, data: Data, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Build a monthly scorecard per site from all three sources, with card base and volume growth."""
    tables, window = _resolve_inputs(spark, data, run_date)
    yoy_window = window.since(month_start(window.start, -12))
    tables = tables.within(
        proposals=window, accounts=window.since(HISTORY_START), purchases=yoy_window
    )
    scorecard = scorecards.site_scorecard(
        tables.proposals, tables.accounts, tables.purchases, window
    )
    return cast_decimals_to_double(scorecard)


def trailing_months_backfill(
    spark: SparkSession,
    data: Data,
    first_run_date: date = date(2023, 1, 15),
    num_runs: int = 18,
) -> DataFrame:
    """Compute trailing twelve-month totals per site for a series of monthly run dates."""
    run_dates = [months_later(first_run_date, offset) for offset in range(num_runs)]
    scan_window = ReportWindow.trailing(run_dates[-1]).since(
        ReportWindow.trailing(first_run_date).start
    )
    tables = Portfolio.of(spark, data).within(
        proposals=scan_window, accounts=scan_window, purchases=scan_window
    )
    totals = scorecards.compute_trailing_totals(
        tables.proposals, tables.accounts, tables.purchases, run_dates
    )
    return cast_decimals_to_double(totals)


def linked_customer_groups(
    spark: SparkSession, data: Data, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Group customers linked by shared accounts, with each group's account count and volume."""
    tables, window = _resolve_inputs(spark, data, run_date)
    tables = tables.within(purchases=window)
    groups = linked_customers.linked_customer_groups(
        tables.holders, tables.purchases, window
    )
    return cast_decimals_to_double(groups)
