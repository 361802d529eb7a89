"""Current-state tables with one row per key. Results do not depend on batch boundaries or order.

The tables are stored as keyed logs, so read them through the job's `current` method.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from cardscope.concurrency import run_concurrently
from cardscope.domain import HISTORY_START
from cardscope.functions.columns import not_null
from cardscope.functions.dates import is_on_or_after
from cardscope.incremental.job import IncrementalJob
from cardscope.incremental.merging import KeyedLog, cached, filter_new_rows
from cardscope.operators.history import CUSTOMER_KEY, first_seen
from cardscope.sources.schemas import OPERATION_COLUMNS
from cardscope.sources.validation import QUARANTINE
from cardscope.storage.store import Store, Update


class CurrentOperations(IncrementalJob):
    """Maintains the latest state of each card operation from an out-of-order change log.

    Deleted operations are retained as tombstones so that a late-arriving older change cannot restore them.
    """

    INPUTS = ("purchase_changes",)
    TABLE = "operations"

    def relevant(self, changes: DataFrame) -> DataFrame:
        return changes.select("op_id", "change_id", "change_kind", *OPERATION_COLUMNS)

    def merge(self, txn: Update, rows: DataFrame) -> None:
        with cached(self._newest(rows)) as incoming:
            self._log().append(txn, incoming)

    def current(self) -> DataFrame:
        return (
            self._log()
            .live(self.store)
            .filter(col("change_kind") != "delete")
            .drop("change_kind")
        )

    def _log(self) -> KeyedLog:
        return KeyedLog(self.TABLE, ["op_id"], self._newest)

    @staticmethod
    def _newest(changes: DataFrame) -> DataFrame:
        change = struct("change_id", "change_kind", *OPERATION_COLUMNS)
        return (
            changes.groupBy("op_id")
            .agg(F.max(change).alias("row"))
            .select("op_id", "row.*")
        )


class CurrentAccounts(IncrementalJob):
    """Maintains the most recently loaded row for each account, with its cumulative source row count.

    Rows with a null account ID are quarantined.
    """

    INPUTS = ("accounts",)
    TABLE = "accounts"
    _VALUES = ("site", "product_id", "created_at", "loaded_at")

    def relevant(self, accounts: DataFrame) -> DataFrame:
        return accounts.select("account_id", *self._VALUES)

    def merge(self, txn: Update, rows: DataFrame) -> None:
        invalid_rows = rows.filter(~not_null("account_id")).hint("rebalance")
        valid_rows = rows.filter(not_null("account_id")).withColumn(
            "source_rows", lit(1)
        )
        with cached(self._latest(valid_rows)) as incoming:
            run_concurrently(
                self.store.spark,
                lambda: self._log().append(txn, incoming),
                lambda: txn.append(QUARANTINE, invalid_rows),
            )

    def current(self) -> DataFrame:
        return self._log().live(self.store)

    def _log(self) -> KeyedLog:
        return KeyedLog(self.TABLE, ["account_id"], self._latest)

    @classmethod
    def _latest(cls, accounts: DataFrame) -> DataFrame:
        precedence = struct("loaded_at", "created_at", "product_id", "site")
        return (
            accounts.groupBy("account_id")
            .agg(
                F.max(precedence).alias("row"),
                F.sum("source_rows").alias("source_rows"),
            )
            .select(
                "account_id",
                *[f"row.{column}" for column in cls._VALUES],
                "source_rows",
            )
        )


class FirstSeenHistory(IncrementalJob):
    """Tracks `first_month` for each (customer, site) pair. A late-arriving proposal can move it earlier."""

    INPUTS = ("proposals",)
    TABLE = "first_seen"

    def __init__(self, store: Store, history_start: date = HISTORY_START) -> None:
        super().__init__(store)
        self.history_start = history_start

    def relevant(self, proposals: DataFrame) -> DataFrame:
        eligible_proposals = proposals.filter(
            is_on_or_after("created_at", self.history_start)
        )
        return eligible_proposals.select(*CUSTOMER_KEY, "created_at")

    def merge(self, txn: Update, rows: DataFrame) -> None:
        # Most proposals are for existing customers and change nothing. Filter them out to keep the log small.
        is_unchanged = col("stored.first_month") <= col("first_month")
        with cached(
            first_seen(rows, history_start=self.history_start).drop("first_at")
        ) as incoming:
            history = self.store.table(self.TABLE, like=incoming)
            with cached(
                filter_new_rows(incoming, history, CUSTOMER_KEY, is_unchanged)
            ) as upserts:
                self._log().append(txn, upserts)

    def current(self) -> DataFrame:
        return self._log().live(self.store)

    def changes_since(self, baseline: DataFrame) -> DataFrame:
        """Compare the current history with a baseline and label each pair with its change type."""
        versions = self.current().unionByName(
            baseline.withColumnRenamed("first_month", "base_first_month"),
            allowMissingColumns=True,
        )
        change_type = (
            when(col("base_first_month").isNull(), "inserted")
            .when(col("first_month") < col("base_first_month"), "moved_earlier")
            .otherwise("unchanged")
        )
        return self._earliest(versions).withColumn("change", change_type)

    def _log(self) -> KeyedLog:
        return KeyedLog(self.TABLE, CUSTOMER_KEY, self._earliest)

    @staticmethod
    def _earliest(history: DataFrame) -> DataFrame:
        month_columns = [
            column for column in history.columns if column not in CUSTOMER_KEY
        ]
        return history.groupBy(*CUSTOMER_KEY).agg(
            *[F.min(column).alias(column) for column in month_columns]
        )
