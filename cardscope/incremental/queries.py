"""Entry points for running the incremental jobs on a portfolio or a directory of Parquet tables.

Each job processes its inputs in load order: an initial load, then one batch starting at each date
in `cuts`. State is written to `out_dir`, or to a new scratch directory. Rerunning with the same
`out_dir` merges only the rows loaded since the last run; a later cutoff closes the loads before it.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardscope.functions.numbers import cast_decimals_to_double
from cardscope.incremental.account_history import product_periods
from cardscope.incremental.current_rows import (
    CurrentAccounts,
    CurrentOperations,
    FirstSeenHistory,
)
from cardscope.incremental.job import IncrementalJob
from cardscope.incremental.marts import EarlySpendMart, VolumeMart, join_baseline
from cardscope.incremental.snapshots import close_months
from cardscope.operators.spend import COHORT_KEY
from cardscope.periods import DEFAULT_RUN_DATE, ReportWindow
from cardscope.plans.marts import VOLUME_KEY
from cardscope.sources.readers import Data, Portfolio
from cardscope.storage.scratch import output_store

LOAD_CUTOFFS = (date(2024, 1, 1), date(2024, 3, 1))
_BASE_VERSION = 1


def _apply_loads(job: IncrementalJob, data: Data, cuts: Sequence[date]) -> None:
    portfolio = Portfolio.of(job.store.spark, data)
    for cutoff in (*sorted(cuts), None):
        job.follow_loads(portfolio, before=cutoff)


def purchase_changes_merge(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    cuts: Sequence[date] = LOAD_CUTOFFS,
) -> DataFrame:
    """Merge an out-of-order change log of card operations into a current-state table."""
    job = CurrentOperations(output_store(spark, out_dir, "operations"))
    _apply_loads(job, data, cuts)
    return cast_decimals_to_double(job.current())


def accounts_upsert(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    cuts: Sequence[date] = LOAD_CUTOFFS,
) -> DataFrame:
    """Upsert loads containing duplicate and updated account rows, keeping the latest row per account."""
    job = CurrentAccounts(output_store(spark, out_dir, "accounts"))
    _apply_loads(job, data, cuts)
    return job.current()


def account_product_history(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Publish the validity periods of each account's site and product (SCD Type 2)."""
    accounts = Portfolio.of(spark, data).read_with_load_time("accounts")
    store = output_store(spark, out_dir, "account-history")
    return store.publish("product_periods", product_periods(accounts))


def first_seen_incremental(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    cuts: Sequence[date] = LOAD_CUTOFFS,
) -> DataFrame:
    """Incrementally update the first-proposal history and label the changes since the initial load."""
    job = FirstSeenHistory(output_store(spark, out_dir, "first-seen"))
    _apply_loads(job, data, cuts)
    return job.changes_since(job.at_version(_BASE_VERSION))


def volume_incremental(
    spark: SparkSession,
    data: Data,
    run_date: date = DEFAULT_RUN_DATE,
    out_dir: str | None = None,
    cuts: Sequence[date] = LOAD_CUTOFFS,
) -> DataFrame:
    """Incrementally update the volume mart and return it with baseline metrics from the initial load."""
    job = VolumeMart(
        output_store(spark, out_dir, "volume"), ReportWindow.trailing(run_date)
    )
    _apply_loads(job, data, cuts)
    baseline = job.at_version(_BASE_VERSION)
    return cast_decimals_to_double(
        join_baseline(job.current(), baseline, VOLUME_KEY, "transactions")
    )


def early_spend_incremental(
    spark: SparkSession,
    data: Data,
    run_date: date = DEFAULT_RUN_DATE,
    out_dir: str | None = None,
    cuts: Sequence[date] = LOAD_CUTOFFS,
) -> DataFrame:
    """Incrementally update the early-spend mart and return it with baseline metrics from the initial load."""
    job = EarlySpendMart(
        output_store(spark, out_dir, "early-spend"), ReportWindow.trailing(run_date)
    )
    _apply_loads(job, data, cuts)
    baseline = job.at_version(_BASE_VERSION)
    return cast_decimals_to_double(
        join_baseline(job.current(), baseline, COHORT_KEY, "accounts")
    )


def account_month_snapshots(
    spark: SparkSession,
    data: Data,
    run_date: date = DEFAULT_RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Snapshot each account's product, spend and recency as known at each month end."""
    window = ReportWindow.trailing(run_date)
    portfolio = Portfolio.of(spark, data).within(
        accounts=window.since(), purchases=window.since()
    )
    accounts, purchases = map(portfolio.read_with_load_time, ("accounts", "purchases"))
    return cast_decimals_to_double(
        close_months(
            accounts, purchases, window, output_store(spark, out_dir, "snapshots")
        )
    )
