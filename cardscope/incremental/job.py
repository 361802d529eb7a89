"""Base classes for incremental jobs, shared by batch loads and streaming."""

from abc import ABC, abstractmethod
from calendar import monthrange
from collections.abc import Iterator
from contextlib import contextmanager
from copy import copy
from datetime import date
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from cardscope.periods import ReportWindow
from cardscope.sources.readers import Portfolio, loaded_before
from cardscope.sources.schemas import LOAD_TIME
from cardscope.storage.compaction import compact
from cardscope.storage.store import Batch, Store, Update

COMPACT_EVERY = 50
# Table of merged rows that are not part of a closed load and will therefore be read again.
OPEN_ROWS = "open_rows"
# Stays below Python's maximum date so that date arithmetic does not overflow.
_LAST_REPORTABLE_DAY = date(9998, 12, 31)


class IncrementalJob(ABC):
    """Merges batches of new rows into a store.

    All tables changed by a batch are published in one atomic commit, which also records the batch.
    After a restart, a batch is therefore either fully applied and skipped, or not applied at all.

    Public attributes other than `store` and `window` are the job's settings, and are fixed for the store's lifetime.
    """

    # Names of the input tables in a batch, in argument order.
    INPUTS: ClassVar[tuple[str, ...]]

    def __init__(self, store: Store) -> None:
        self.store = store

    @abstractmethod
    def relevant(self, *tables: DataFrame) -> DataFrame:
        """Filter and project the input tables into the single DataFrame that `merge` expects.

        In a streaming query this runs before the sink, where filters can still be pushed down to the scan.
        """

    @abstractmethod
    def merge(self, txn: Update, rows: DataFrame) -> None:
        """Write the changes resulting from the relevant rows. `self.store` still reflects the pre-batch state."""

    @abstractmethod
    def current(self) -> DataFrame:
        """Return a snapshot of the latest committed result. Later batches do not affect it."""

    def at_version(self, version: int) -> DataFrame:
        """Return the result as of an earlier commit. Version 1 corresponds to the first batch."""
        pinned_job = copy(self)
        pinned_job.store = Store(self.store.spark, self.store.path, version)
        return pinned_job.current()

    def apply(self, batch: Batch, *tables: DataFrame) -> None:
        """Merge one batch, skipping it if it has already been applied."""
        self.apply_relevant(batch, self.relevant(*tables))

    def apply_relevant(self, batch: Batch, rows: DataFrame) -> None:
        self.check_settings()
        if not self.store.has_applied(batch):
            with self._updating(batch) as txn:
                self.merge(txn, rows)

    @property
    def closed_on(self) -> date | None:
        """The load watermark. Loads before this date are closed: fully merged and never read again."""
        watermark = self.store.properties.get("closed_on")
        return watermark and date.fromisoformat(watermark)

    def follow_loads(
        self, portfolio: Portfolio, before: date | None = None, and_later: bool = False
    ) -> None:
        """Call `apply_new_loads` on the portfolio's tables, pruning the partitions of closed loads."""
        pruned_portfolio = portfolio.loaded_from(self.closed_on)
        self.apply_new_loads(
            *map(pruned_portfolio.read_with_load_time, self.INPUTS),
            before=before,
            and_later=and_later,
        )

    def apply_new_loads(
        self, *tables: DataFrame, before: date | None = None, and_later: bool = False
    ) -> None:
        """Merge the rows appended to the input tables since the last call, based on `loaded_at`.

        By passing `before`, the caller guarantees that all loads before that date are complete;
        nothing else advances the watermark. Later rows are included if `before` is omitted, if
        `and_later` is set, or if a previous call read ahead. Rows with a null load time are always included.

        Later rows and rows with a null load time stay open: they are stored so that the next call
        merges only the difference. A null or far-future load time therefore never causes a row to be missed.
        """
        self.check_settings()
        if self.store.version and OPEN_ROWS not in self.store.table_names:
            raise ValueError(
                f"{self.store.path} does not record which loads it holds; use a new folder"
            )
        watermark = self.closed_on
        has_read_ahead = self.store.properties.get("reads_ahead", False)
        new_watermark = max(filter(None, (watermark, before)), default=None)
        if new_watermark == watermark and before is not None and not and_later:
            return
        reads_ahead = has_read_ahead or and_later or before is None

        def filter_inputs(condition: Column) -> DataFrame:
            return self.relevant(*[table.filter(condition) for table in tables])

        open_rows = filter_inputs(
            _is_open_row(new_watermark) if reads_ahead else col(LOAD_TIME).isNull()
        )
        already_merged = self.store.table(OPEN_ROWS, like=open_rows).read()
        if (
            new_watermark == watermark
            and has_read_ahead
            and open_rows.exceptAll(already_merged).isEmpty()
        ):
            return
        newly_closed = filter_inputs(
            _is_open_row(watermark)
            & ~_is_open_row(new_watermark)
            & lit(new_watermark != watermark)
        )
        with self._updating() as txn:
            still_open = txn.overwrite(OPEN_ROWS, open_rows).read()
            # Loads that no previous call has read need no comparison, which avoids a shuffle.
            if has_read_ahead:
                new_rows = newly_closed.union(still_open).exceptAll(already_merged)
            else:
                new_rows = newly_closed.union(
                    still_open.exceptAll(already_merged)
                    if self.store.version
                    else still_open
                )
            self.merge(txn, new_rows)
            txn.properties.update(
                closed_on=new_watermark and new_watermark.isoformat(),
                reads_ahead=reads_ahead,
            )

    def check_settings(self) -> None:
        """Raise if the store was built with different settings, since it lacks the rows they filtered out."""
        stored_settings = self.store.properties.get("settings", self._settings())
        if stored_settings != self._settings():
            raise ValueError(
                f"{self.store.path} was built with {stored_settings}; use a new folder"
            )

    def _settings(self) -> dict[str, str]:
        return {
            k: str(v)
            for k, v in vars(self).items()
            if k not in ("store", "window") and not k.startswith("_")
        }

    @contextmanager
    def _updating(self, batch: Batch | None = None) -> Iterator[Update]:
        with self.store.update(batch) as txn:
            yield txn
            txn.properties["settings"] = self._settings()
        if self.store.version % COMPACT_EVERY == 0:
            compact(self.store)


class RollingJob(IncrementalJob):
    """An incremental job whose window of whole months can advance without a backfill.

    The state covers every month from the start of the store's first window onward, including
    future months. The window is only applied as a filter at read time.
    """

    TABLE = "mart"

    def __init__(self, store: Store, window: ReportWindow) -> None:
        if (
            window.start.day != 1
            or window.end.day != monthrange(window.end.year, window.end.month)[1]
        ):
            raise ValueError(f"the window {window} does not consist of whole months")
        super().__init__(store)
        stored_first_day = store.properties.get("settings", {}).get(
            "first_day", window.start.isoformat()
        )
        self.first_day = min(date.fromisoformat(stored_first_day), window.start)
        self.window = window

    @property
    def kept(self) -> ReportWindow:
        """The date range covered by the stored state."""
        return ReportWindow(self.first_day, _LAST_REPORTABLE_DAY)

    def view(self, tables: Store | Update) -> DataFrame:
        """Return the result for the job's window from either the committed tables or an open transaction."""
        return tables.read(self.TABLE).filter(col("month").isin(self.window.month_keys))

    def current(self) -> DataFrame:
        return self.view(self.store)


def _is_open_row(closed_on: date | None) -> Column:
    return (
        lit(True)
        if closed_on is None
        else col(LOAD_TIME).isNull() | ~loaded_before(closed_on)
    )
