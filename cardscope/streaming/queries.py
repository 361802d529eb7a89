"""Entry points for running the streaming jobs on a portfolio or a directory of Parquet tables.

Each replays its input tables as streams, processes all available data and returns the stored result.
Reusing an `out_dir` resumes from its checkpoint. For live input, see `cardscope.streaming.live_jobs`.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cardscope.concurrency import run_concurrently
from cardscope.functions.numbers import cast_decimals_to_double
from cardscope.incremental.job import IncrementalJob
from cardscope.periods import DEFAULT_RUN_DATE, ReportWindow
from cardscope.sources.readers import Data, Portfolio
from cardscope.storage.scratch import output_store
from cardscope.streaming.aggregates import ApprovalMonitor, LiveVolume
from cardscope.streaming.bursts import PurchaseBursts
from cardscope.streaming.ingest import DistinctOperations, ProposalIngest
from cardscope.streaming.marts import (
    LiveAccountSpend,
    LiveAdoption,
    LiveFirstVsRepeat,
    VolumeFromChanges,
)
from cardscope.streaming.replay import replay
from cardscope.streaming.runner import run_available_now


def _backfill(job: IncrementalJob, data: Data) -> DataFrame:
    spark = job.store.spark
    replay_dir = f"{job.store.path}/replay"
    portfolio = Portfolio.of(spark, data)
    streams = run_concurrently(
        spark, *[partial(replay, portfolio, table, replay_dir) for table in job.INPUTS]
    )
    return cast_decimals_to_double(run_available_now(job, *streams))


def stream_proposal_ingest(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate and validate JSON proposal messages, normalize them to UTC and quarantine invalid ones."""
    job = ProposalIngest(output_store(spark, out_dir, "proposal-ingest"))
    return _backfill(job, data)


def stream_purchase_dedup(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate card operations that are redelivered across loads."""
    job = DistinctOperations(output_store(spark, out_dir, "distinct-operations"))
    return _backfill(job, data)


def stream_purchase_bursts(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Detect bursts of three or more attempts on an account, with gaps of at most ten minutes."""
    return _backfill(PurchaseBursts(output_store(spark, out_dir, "bursts")), data)


def stream_monthly_volume(
    spark: SparkSession,
    data: Data,
    run_date: date = DEFAULT_RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Update the volume mart from card operations, including the current month."""
    store = output_store(spark, out_dir, "live-volume")
    return _backfill(LiveVolume(store, ReportWindow.trailing(run_date).start), data)


def stream_approval_windows(
    spark: SparkSession,
    data: Data,
    run_date: date = DEFAULT_RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Monitor each site's approval rate over 24-hour sliding windows and flag low rates."""
    store = output_store(spark, out_dir, "approval-spans")
    return _backfill(ApprovalMonitor(store, ReportWindow.trailing(run_date)), data)


def stream_first_vs_repeat(
    spark: SparkSession,
    data: Data,
    run_date: date = DEFAULT_RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Update first and repeat proposal counts, correcting them when a customer's first month changes."""
    store = output_store(spark, out_dir, "live-proposals")
    return _backfill(LiveFirstVsRepeat(store, ReportWindow.trailing(run_date)), data)


def stream_adoption_rate(
    spark: SparkSession,
    data: Data,
    run_date: date = DEFAULT_RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Update issuance, new customers and the adoption rate from the proposal and account streams."""
    job = LiveAdoption(
        output_store(spark, out_dir, "live-adoption"), ReportWindow.trailing(run_date)
    )
    return _backfill(job, data)


def stream_early_spend(
    spark: SparkSession,
    data: Data,
    run_date: date = DEFAULT_RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Update each new account's spend for days 0 to 30, whether the account or its purchases arrive first."""
    store = output_store(spark, out_dir, "live-early-spend")
    job = LiveAccountSpend(store, ReportWindow.trailing(run_date))
    return _backfill(job, data)


def stream_volume_from_changes(
    spark: SparkSession,
    data: Data,
    run_date: date = DEFAULT_RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Update the volume mart from a CDC log, retracting values superseded by updates and deletes."""
    store = output_store(spark, out_dir, "volume-from-changes")
    job = VolumeFromChanges(store, ReportWindow.trailing(run_date))
    return _backfill(job, data)
