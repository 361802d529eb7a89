"""Sketch and sampling queries that run on a portfolio or a directory of Parquet tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardscope.periods import DEFAULT_RUN_DATE, ReportWindow
from cardscope.sketches import distinct_counts, tickets
from cardscope.sketches.panel import sample_account_panel
from cardscope.sources.readers import Data, Portfolio
from cardscope.storage.scratch import output_store


def _load_purchases_and_window(
    spark: SparkSession, data: Data, run_date: date
) -> tuple[DataFrame, ReportWindow]:
    window = ReportWindow.trailing(run_date)
    return Portfolio.of(spark, data).within(purchases=window).purchases, window


def approx_active_accounts(
    spark: SparkSession,
    data: Data,
    run_date: date = DEFAULT_RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish account sketches and estimate active accounts per month, site and card type, with subtotals."""
    purchases, window = _load_purchases_and_window(spark, data, run_date)
    sketches = distinct_counts.account_sketches(purchases, window)
    stored_sketches = output_store(spark, out_dir, "sketches").publish(
        "account_sketches", sketches
    )
    return distinct_counts.active_accounts(stored_sketches)


def approx_customer_reach(
    spark: SparkSession,
    data: Data,
    run_date: date = DEFAULT_RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish customer sketches and estimate distinct customers reached for every month range."""
    portfolio = Portfolio.of(spark, data)
    window = ReportWindow.trailing(run_date)
    sketches = distinct_counts.customer_sketches(
        portfolio.within(proposals=window).proposals, window
    )
    stored_sketches = output_store(spark, out_dir, "sketches").publish(
        "customer_sketches", sketches
    )
    return distinct_counts.customer_reach(stored_sketches, window)


def approx_ticket_quantiles(
    spark: SparkSession, data: Data, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Estimate the median and upper percentiles of purchase amounts at the volume mart's grain."""
    purchases, window = _load_purchases_and_window(spark, data, run_date)
    return tickets.ticket_quantiles(purchases, window)


def approx_heavy_accounts(
    spark: SparkSession, data: Data, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return accounts with at least 0.5% of a site's transactions."""
    purchases, window = _load_purchases_and_window(spark, data, run_date)
    return tickets.heavy_hitter_accounts(purchases, window)


def account_panel_sample(
    spark: SparkSession,
    data: Data,
    run_date: date = DEFAULT_RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish a deterministic, weighted 10% sample of accounts, stratified by site and product."""
    panel = sample_account_panel(
        Portfolio.of(spark, data).accounts,
        *_load_purchases_and_window(spark, data, run_date)
    )
    return output_store(spark, out_dir, "panel").publish("panel", panel)
