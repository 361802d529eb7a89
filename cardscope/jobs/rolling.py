"""Incrementally update all five marts, or the full report, over a rolling window based on the run date."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from cardscope.concurrency import run_concurrently
from cardscope.domain import HISTORY_START
from cardscope.functions.dates import is_in_window
from cardscope.functions.labels import add_product_names
from cardscope.incremental.job import RollingJob
from cardscope.incremental.marts import EarlySpendMart, IssuanceMart, VolumeMart
from cardscope.incremental.merging import cached
from cardscope.operators.filters import approved_purchases
from cardscope.operators.grids import union_by_name
from cardscope.operators.joins import align_counts
from cardscope.periods import ReportWindow
from cardscope.plans.marts import MARTS, SITE_KEY, union_marts, with_adoption
from cardscope.plans.reports import full_report
from cardscope.sources.schemas import LOAD_TIME
from cardscope.storage.store import Store, Update
from cardscope.streaming.marts import LiveAdoption, LiveFirstVsRepeat


class _ProposalsJob(LiveFirstVsRepeat):
    TABLE, FIRSTS = "proposal_cells", "first_proposals"


class _IssuanceJob(IssuanceMart):
    TABLE = "issuance_cells"


class _VolumeJob(VolumeMart):
    TABLE = "volume_cells"


class _EarlySpendMartJob(EarlySpendMart):
    TABLE = "early_spend_cells"


class _AdoptionJob(LiveAdoption):
    TABLE, SITES = "adoption_cells", None

    def view(self, tables: Store | Update) -> DataFrame:
        """Return the adoption mart. As in the batch mart, the two counts for a null site stay in separate rows."""
        agg_df = super().view(tables)
        counts = [
            agg_df.filter(col(column) > 0).select(*SITE_KEY, column)
            for column in ("issued", "new_customers")
        ]
        return with_adoption(align_counts(*counts, SITE_KEY))


_MART_JOBS = dict(
    zip(
        MARTS,
        (_ProposalsJob, _IssuanceJob, _VolumeJob, _EarlySpendMartJob, _AdoptionJob),
        strict=True,
    )
)


class RollingMarts(RollingJob):
    """Incremental job that publishes the five marts, each under its name, for the twelve months before the run date.

    `today` is called on every batch to get the run date, and the window never moves backward. The marts
    and their state are updated in a single commit, whose properties record the run date and window.
    """

    INPUTS = ("proposals", "accounts", "purchases")

    def __init__(self, store: Store, today: Callable[[], date]) -> None:
        super().__init__(store, ReportWindow.trailing(today()))
        self._today = today

    def relevant(
        self, proposals: DataFrame, accounts: DataFrame, purchases: DataFrame
    ) -> DataFrame:
        tables = {
            "proposals": proposals.filter(
                is_in_window("created_at", self.kept.since(HISTORY_START))
            ),
            "accounts": accounts.filter(is_in_window("created_at", self.kept)),
            "purchases": approved_purchases(purchases, self.kept),
        }
        return union_by_name(
            *[
                df.drop(LOAD_TIME).withColumn("table", lit(name))
                for name, df in tables.items()
            ]
        )

    def merge(self, txn: Update, batch_df: DataFrame) -> None:
        def merge_mart(job: RollingJob) -> None:
            job.merge(
                txn,
                job.relevant(
                    *[batch_df.filter(col("table") == name) for name in job.INPUTS]
                ),
            )

        run_concurrently(
            self.store.spark,
            *[partial(merge_mart, job) for job in self._parts(self.kept).values()]
        )
        self._publish(txn)

    def roll(self) -> None:
        """Republish if the run date has advanced the window, even though no new batch has arrived."""
        if (
            self.store.version
            and str(ReportWindow.trailing(self._run_date()))
            != self.store.properties["window"]
        ):
            with self._updating() as txn:
                self._publish(txn)

    def view(self, tables: Store | Update) -> DataFrame:
        return union_marts({name: tables.read(name) for name in MARTS})

    def as_published_on(self, run_date: date) -> DataFrame:
        """Return the result as of the last batch committed for the given run date."""
        return self.at_version(self.store.properties["versions"][run_date.isoformat()])

    def _run_date(self) -> date:
        return max(
            [
                self._today(),
                *map(date.fromisoformat, self.store.properties.get("versions", {})),
            ]
        )

    def _parts(self, window: ReportWindow) -> dict[str, RollingJob]:
        return {
            name: job_cls(self.store, window) for name, job_cls in _MART_JOBS.items()
        }

    def _publish(self, txn: Update) -> None:
        run_date = self._run_date()
        self.window = ReportWindow.trailing(run_date)
        marts = {
            name: add_product_names(job.view(txn))
            for name, job in self._parts(self.window).items()
        }
        run_concurrently(
            self.store.spark,
            *[partial(txn.overwrite, name, df) for name, df in marts.items()]
        )
        versions = {
            **self.store.properties.get("versions", {}),
            run_date.isoformat(): self.store.version + 1,
        }
        txn.properties.update(
            run_date=run_date.isoformat(), window=str(self.window), versions=versions
        )


class LiveReport(RollingMarts):
    """Streaming job that commits the marts and the full report, with default filters, together on each micro-batch."""

    TABLE = "report"

    def merge(self, txn: Update, batch_df: DataFrame) -> None:
        with cached(batch_df) as cached_df:
            super().merge(txn, cached_df)

    def view(self, tables: Store | Update) -> DataFrame:
        return tables.read(self.TABLE)

    def _publish(self, txn: Update) -> None:
        super()._publish(txn)
        txn.overwrite(self.TABLE, full_report({name: txn.read(name) for name in MARTS}))
