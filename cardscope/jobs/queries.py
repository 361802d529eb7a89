"""Entry points for running the publishing jobs on a portfolio or a directory of Parquet tables.

Each job writes to `out_dir`, or to a new scratch directory by default, and returns the published data.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cardscope.functions.columns import not_null
from cardscope.functions.numbers import cast_decimals_to_double
from cardscope.jobs import extracts
from cardscope.jobs.erasure import ErasableProposalStore
from cardscope.jobs.feeds import merge_feeds
from cardscope.jobs.refresh import (
    RefreshRun,
    compare_runs,
    read_published_marts,
    refresh,
)
from cardscope.jobs.report import publish_report
from cardscope.jobs.rolling import RollingMarts
from cardscope.operators.filters import Slice
from cardscope.operators.grids import union_by_name
from cardscope.periods import DEFAULT_RUN_DATE, ReportWindow, months_later
from cardscope.plans.marts import union_marts
from cardscope.sources.readers import Data, Portfolio
from cardscope.sources.schemas import LOAD_TIME
from cardscope.storage.scratch import output_folder, output_store
from cardscope.storage.store import Store

EXAMPLE_SLICE = Slice(("MLA", "MLB"), "2023-04", "2023-11", "Full Brasil", "virtual")


def _create_refresh_run(
    spark: SparkSession, data: Data, run_date: date, out_dir: str | None
) -> RefreshRun:
    portfolio = Portfolio.of(spark, data)
    return RefreshRun(portfolio, run_date, output_folder(spark, out_dir, "marts"))


def dashboard_refresh(
    spark: SparkSession,
    data: Data,
    run_date: date = DEFAULT_RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Recompute and publish all five marts, and return the status of each."""
    status = _create_refresh_run(spark, data, run_date, out_dir).finish()
    return status.select("mart", "window_start", "window_end", "row_count", "error")


def first_vs_repeat(
    spark: SparkSession,
    data: Data,
    run_date: date = DEFAULT_RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish the mart of first and repeat proposals per month, site and product."""
    return _create_refresh_run(spark, data, run_date, out_dir).publish(
        "first_vs_repeat"
    )


def monthly_issuance(
    spark: SparkSession,
    data: Data,
    run_date: date = DEFAULT_RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish the mart of accounts issued per month, site and product."""
    return _create_refresh_run(spark, data, run_date, out_dir).publish(
        "monthly_issuance"
    )


def monthly_volume(
    spark: SparkSession,
    data: Data,
    run_date: date = DEFAULT_RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish the mart of approved volume per month, site and card type."""
    return cast_decimals_to_double(
        _create_refresh_run(spark, data, run_date, out_dir).publish("monthly_volume")
    )


def early_spend(
    spark: SparkSession,
    data: Data,
    run_date: date = DEFAULT_RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish the mart of average spend from issuance to day 30 per issue month, site and product."""
    return cast_decimals_to_double(
        _create_refresh_run(spark, data, run_date, out_dir).publish("early_spend")
    )


def adoption_rate(
    spark: SparkSession,
    data: Data,
    run_date: date = DEFAULT_RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish the mart of accounts issued relative to new customers per month and site."""
    return cast_decimals_to_double(
        _create_refresh_run(spark, data, run_date, out_dir).publish("adoption_rate")
    )


def mart_json_export(
    spark: SparkSession,
    data: Data,
    run_date: date = DEFAULT_RUN_DATE,
    out_dir: str | None = None,
    mart: str = "first_vs_repeat",
) -> DataFrame:
    """Export a mart as JSON records and read them back, each with its raw JSON line."""
    run = _create_refresh_run(spark, data, run_date, out_dir)
    run.publish(mart)
    return cast_decimals_to_double(
        extracts.read_records(run.stores[mart].table(extracts.RECORDS))
    )


def refresh_next_month(
    spark: SparkSession,
    data: Data,
    run_date: date = DEFAULT_RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Refresh on the run date and a month later, and compare the totals to show restatements.

    Each run only reads rows loaded before its run date.
    """
    portfolio = Portfolio.of(spark, data)
    mart_dir = output_folder(spark, out_dir, "marts")
    first_date = run_date
    second_date = months_later(run_date, 1)
    snapshots = []
    for as_of_date in (first_date, second_date):
        refresh(portfolio.as_known_on(as_of_date), as_of_date, mart_dir)
        snapshots.append(read_published_marts(spark, mart_dir, strict=True))
    combined_window = ReportWindow(
        ReportWindow.trailing(first_date).start, ReportWindow.trailing(second_date).end
    )
    return compare_runs(*snapshots, combined_window)


def dashboard_report(
    spark: SparkSession,
    data: Data,
    run_date: date = DEFAULT_RUN_DATE,
    out_dir: str | None = None,
    report_slice: Slice = EXAMPLE_SLICE,
) -> DataFrame:
    """Publish the marts, then a report with the six metrics and five series for one slice."""
    mart_dir = output_folder(spark, out_dir, "marts")
    refresh(Portfolio.of(spark, data), run_date, mart_dir)
    return publish_report(spark, mart_dir, report_slice, f"{mart_dir}/report")


def approved_purchases(
    spark: SparkSession,
    data: Data,
    run_date: date = DEFAULT_RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Extract the approved purchases in the report window to a table partitioned by month."""
    store = output_store(spark, out_dir, "extract")
    window = ReportWindow.trailing(run_date)
    extracts.extract_approved_purchases(
        Portfolio.of(spark, data).within(purchases=window).purchases, window, store
    )
    return cast_decimals_to_double(store.read(extracts.EXTRACT))


def marts_rolling_incremental(
    spark: SparkSession,
    data: Data,
    run_date: date = DEFAULT_RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish all five marts on the run date, then update them incrementally a month later.

    The first run processes rows loaded before its run date. The second processes all remaining
    rows, including those with a null load time.
    """
    portfolio = Portfolio.of(spark, data)
    store = output_store(spark, out_dir, "rolling-marts")
    run_dates = run_date, months_later(run_date, 1)
    first_run = RollingMarts(store, lambda: run_dates[0])
    timestamped_dfs = [
        portfolio.read_with_load_time(name).filter(not_null(LOAD_TIME))
        for name in first_run.INPUTS
    ]
    first_run.apply_new_loads(*timestamped_dfs, before=run_dates[0])
    second_run = RollingMarts(store, lambda: run_dates[1])
    second_run.follow_loads(portfolio, before=run_dates[1], and_later=True)
    return cast_decimals_to_double(
        union_by_name(
            *[
                second_run.as_published_on(d).select(lit(d).alias("run_date"), "*")
                for d in run_dates
            ]
        )
    )


def marts_from_all_feeds(
    spark: SparkSession,
    data: Data,
    run_date: date = DEFAULT_RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Merge the message feed, text export and change log with the source tables, then publish the marts."""
    mart_dir = output_folder(spark, out_dir, "all-feeds")
    refresh(
        merge_feeds(Portfolio.of(spark, data), Store(spark, f"{mart_dir}/united")),
        run_date,
        mart_dir,
    )
    return cast_decimals_to_double(
        union_marts(read_published_marts(spark, mart_dir, strict=True))
    )


def expired_prospect_erasure(
    spark: SparkSession,
    data: Data,
    run_date: date = DEFAULT_RUN_DATE,
    out_dir: str | None = None,
    retention_months: int = 24,
) -> DataFrame:
    """In a copy of the proposals, erase non-cardholders who have no proposal within the retention period."""
    portfolio = Portfolio.of(spark, data)
    cutoff = months_later(run_date, -retention_months)
    proposal_store = ErasableProposalStore(
        output_store(spark, out_dir, "proposal-copy")
    )
    proposal_store.fill(portfolio.read_with_load_time("proposals"))
    proposal_store.erase(portfolio.holders, cutoff)
    return proposal_store.summary(cutoff)
