"""Scheduled refresh job: recompute the five marts, publish them and record the status of each.

    <out>/<mart>/    a store with the sorted mart ("rows") and its JSON export ("records")
    <out>/status/    a store with one status row per mart, written when a run finishes

A mart and its export are committed atomically, along with the run number and arguments. A run with
the same arguments as an unfinished run resumes it, skipping the marts it already published.
"""

import logging
from collections.abc import Mapping
from dataclasses import asdict
from datetime import date, datetime, timezone
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cardscope.concurrency import run_concurrently
from cardscope.functions.columns import explode_rows
from cardscope.jobs.extracts import write_records
from cardscope.operators.grids import union_by_name, string_array, zero_fill_grid
from cardscope.periods import ReportWindow
from cardscope.plans.marts import MARTS, MartSettings
from cardscope.sources.readers import Portfolio
from cardscope.storage.store import Store

log = logging.getLogger(__name__)

ROWS = "rows"
STATUS = "status"

# The count column used to compare each mart's monthly totals between runs.
MART_TOTAL_COLUMNS = {
    "first_vs_repeat": "proposals",
    "monthly_issuance": "issued",
    "monthly_volume": "transactions",
    "early_spend": "accounts",
    "adoption_rate": "new_customers",
}


def get_mart_store(spark: SparkSession, out_dir: str, mart: str) -> Store:
    return Store(spark, f"{out_dir}/{mart}")


class FailedMartError(RuntimeError):
    """Raised when a mart is empty because its refresh failed, so its metrics are unknown rather than zero."""


def read_published_marts(
    spark: SparkSession, out_dir: str, strict: bool = False
) -> dict[str, DataFrame]:
    """Return snapshots of the five published marts. Later refreshes do not affect these DataFrames.

    A mart whose refresh failed is returned empty, or raises `FailedMartError` if `strict` is set.
    """
    stores = {mart: get_mart_store(spark, out_dir, mart) for mart in MARTS}
    for mart, store in stores.items():
        if error := store.properties.get("error"):
            if strict:
                raise FailedMartError(f"the last refresh of {mart} failed: {error}")
            log.warning("mart %s is empty because its refresh failed: %s", mart, error)
    return {mart: store.read(ROWS) for mart, store in stores.items()}


def refresh(
    portfolio: Portfolio,
    run_date: date,
    out_dir: str,
    settings: MartSettings | None = None,
) -> DataFrame:
    """Publish all marts for a run date and return the status table.

    A failed mart is published empty with its error recorded, and the others still run.
    """
    return RefreshRun(portfolio, run_date, out_dir, settings).finish()


class RefreshRun:
    """A single refresh attempt. State from earlier attempts is recovered solely from the output directory."""

    def __init__(
        self,
        portfolio: Portfolio,
        run_date: date,
        out_dir: str,
        settings: MartSettings | None = None,
    ) -> None:
        self.spark = portfolio.spark
        self.portfolio = portfolio
        self.settings = settings or MartSettings.for_run(run_date)
        self.stores = {
            mart: get_mart_store(self.spark, out_dir, mart) for mart in MARTS
        }
        self._status = Store(self.spark, f"{out_dir}/{STATUS}")
        self._arguments = _describe_run_inputs(portfolio, run_date, self.settings)
        stores = (self._status, *self.stores.values())
        self.number = 1 + max(store.properties.get("run", 0) for store in stores)

    @property
    def pending(self) -> list[str]:
        """The marts not successfully published with these arguments since the last finished run."""
        last_finished_run = self._status.properties.get("run", 0)
        return [
            mart
            for mart, store in self.stores.items()
            if store.properties.get("run", 0) <= last_finished_run
            or store.properties["arguments"] != self._arguments
            or store.properties["error"] is not None
        ]

    def publish(self, mart: str) -> DataFrame:
        """Recompute and publish one mart, then read it back. Errors propagate to the caller."""
        return self._commit(
            mart, MARTS[mart].build(self.portfolio, self.settings), error=None
        )

    def finish(self) -> DataFrame:
        """Publish the pending marts concurrently, then write and return the status table."""
        run_concurrently(
            self.spark, *[partial(self._publish_or_flag, mart) for mart in self.pending]
        )
        status_rows = [
            _build_status_row(mart, store.properties)
            for mart, store in self.stores.items()
        ]
        with self._status.update() as txn:
            status_table = txn.overwrite(
                STATUS, self.spark.range(0, 1, 1, 1).select(explode_rows(status_rows))
            )
            txn.properties["run"] = self.number
        return status_table.read()

    def _publish_or_flag(self, mart: str) -> None:
        try:
            self.publish(mart)
        except Exception as exc:
            error = _summarize_error(exc)
            log.error("mart %s failed and is published empty: %s", mart, error)
            self._commit(mart, MARTS[mart].empty(self.spark, self.settings), error)

    def _commit(self, mart: str, df: DataFrame, error: str | None) -> DataFrame:
        with self.stores[mart].update() as txn:
            written_df = txn.overwrite(ROWS, df.orderBy(*MARTS[mart].key)).read()
            row_count = write_records(txn, written_df)
            txn.properties.update(
                run=self.number,
                arguments=self._arguments,
                refreshed_at=datetime.now(timezone.utc).strftime(
                    "%Y-%m-%d %H:%M:%S.%f"
                ),
                row_count=row_count,
                error=error,
            )
        log.info("published %s with %d rows", mart, row_count)
        return written_df


def compare_runs(
    before: Mapping[str, DataFrame],
    after: Mapping[str, DataFrame],
    window: ReportWindow,
) -> DataFrame:
    """Return each mart's monthly totals from two runs, to show what the later run restated."""
    totals = [
        marts[mart].select(
            lit(mart).alias("mart"), "month", col(count_col).alias(total_col)
        )
        for total_col, marts in (("total_before", before), ("total_after", after))
        for mart, count_col in MART_TOTAL_COLUMNS.items()
    ]
    return zero_fill_grid(
        union_by_name(*totals).filter(col("month").isin(window.month_keys)),
        mart=string_array(list(MART_TOTAL_COLUMNS)),
        month=string_array(window.month_keys),
    )


def _describe_run_inputs(
    portfolio: Portfolio, run_date: date, settings: MartSettings
) -> dict:
    """Return the inputs that determine a run's result, except reader options, which may contain passwords."""
    tables = {table for mart in MARTS.values() for table in mart.reads}
    return {
        "run_date": str(run_date),
        "window": {bound: str(day) for bound, day in asdict(settings.window).items()},
        "history_start": str(settings.history_start),
        "days": settings.days,
        "known_on": portfolio.known_on and str(portfolio.known_on),
        "sources": {
            table: [source.format, source.location, dict(source.columns)]
            for table, source in portfolio.sources.items()
            if table in tables
        },
    }


def _build_status_row(mart: str, properties: dict) -> dict[str, Column]:
    arguments = properties["arguments"]
    return {
        "mart": lit(mart),
        "run_date": lit(arguments["run_date"]).cast("date"),
        "window_start": lit(arguments["window"]["start"]).cast("date"),
        "window_end": lit(arguments["window"]["end"]).cast("date"),
        "published_by_run": lit(properties["run"]),
        "refreshed_at": lit(properties["refreshed_at"]).cast("timestamp_ntz"),
        "failed": lit(properties["error"] is not None),
        "row_count": lit(properties["row_count"]).cast("long"),
        "error": lit(properties["error"]).cast("string"),
    }


def _summarize_error(exc: Exception) -> str:
    """Return the exception type and message without the trailing JVM stack trace."""
    return f"{type(exc).__name__}: " + str(exc).split("\n\tat ")[0].strip()
