"""Registry of streaming jobs that can be started by name on live input."""

from collections.abc import Callable
from datetime import date

from pyspark.sql.streaming import StreamingQuery

from cardscope.incremental.job import IncrementalJob
from cardscope.jobs.rolling import LiveReport
from cardscope.periods import ReportWindow
from cardscope.sources.readers import BYTES_PER_BATCH, Portfolio, read_stream
from cardscope.sources.schemas import SCHEMAS
from cardscope.storage.store import Store
from cardscope.streaming.aggregates import ApprovalMonitor, LiveVolume
from cardscope.streaming.bursts import PurchaseBursts
from cardscope.streaming.ingest import DistinctOperations, ProposalIngest
from cardscope.streaming.marts import (
    LiveAccountSpend,
    LiveAdoption,
    LiveFirstVsRepeat,
    VolumeFromChanges,
)
from cardscope.streaming.runner import start

JobFactory = Callable[[Store, Callable[[], date]], IncrementalJob]


def _windowed_job_factory(
    create_job: Callable[[Store, ReportWindow], IncrementalJob],
) -> JobFactory:
    return lambda store, get_run_date: create_job(
        store, ReportWindow.trailing(get_run_date())
    )


# Each factory takes the job's store and a callable that returns the run date.
LIVE_JOBS: dict[str, JobFactory] = {
    "proposal_ingest": lambda store, _: ProposalIngest(store),
    "purchase_dedup": lambda store, _: DistinctOperations(store),
    "purchase_bursts": lambda store, _: PurchaseBursts(store),
    "monthly_volume": _windowed_job_factory(
        lambda store, window: LiveVolume(store, window.start)
    ),
    "approval_windows": _windowed_job_factory(ApprovalMonitor),
    "first_vs_repeat": _windowed_job_factory(LiveFirstVsRepeat),
    "adoption_rate": _windowed_job_factory(LiveAdoption),
    "early_spend": _windowed_job_factory(LiveAccountSpend),
    "volume_from_changes": _windowed_job_factory(VolumeFromChanges),
    "report": LiveReport,
}


def start_stream(
    job: IncrementalJob,
    portfolio: Portfolio,
    interval: str | None = None,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> StreamingQuery:
    """Start a job that streams files from the portfolio's source directories."""
    spark = portfolio.spark
    sources = portfolio.sources
    streams = [
        read_stream(spark, sources[table], SCHEMAS[table], bytes_per_batch)
        for table in job.INPUTS
    ]
    return start(job, *streams, every=interval)
