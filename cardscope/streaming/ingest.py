"""Streaming ingestion that deduplicates rows regardless of how often or how late they are redelivered.

Duplicates share the same event time, so the output is partitioned by month and each batch is
deduplicated only against the partitions its rows fall in.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from cardscope.concurrency import run_concurrently
from cardscope.functions.dates import month_key
from cardscope.incremental.job import IncrementalJob
from cardscope.incremental.merging import cached, filter_new_rows, get_affected_months
from cardscope.sources.messages import PROPOSAL_COLUMNS, parse_messages
from cardscope.sources.schemas import OPERATION_COLUMNS
from cardscope.sources.validation import QUARANTINE, is_accepted, validation_results
from cardscope.storage.store import Update


def _month(time_col: str) -> Column:
    return coalesce(month_key(time_col), lit("undated"))


def _append_new_rows(
    txn: Update,
    table_name: str,
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    months: list[str],
) -> None:
    existing_table = txn.store.table(table_name, like=df).only(months)
    txn.append(
        table_name,
        filter_new_rows(df, existing_table, keys),
        partition_by=_month(time_col),
    )


class DistinctOperations(IncrementalJob):
    """Deduplicate card operations on all columns except the load time."""

    INPUTS = ("purchases",)
    TABLE = "operations"

    def relevant(self, purchases_df: DataFrame) -> DataFrame:
        return purchases_df.select(*OPERATION_COLUMNS)

    def merge(self, txn: Update, batch_df: DataFrame) -> None:
        with cached(batch_df.distinct()) as operations_df:
            months = get_affected_months(operations_df, _month("op_at"))
            _append_new_rows(
                txn, self.TABLE, operations_df, OPERATION_COLUMNS, "op_at", months
            )

    def current(self) -> DataFrame:
        return self.store.read(self.TABLE)


class ProposalIngest(IncrementalJob):
    """Deduplicate JSON proposal messages, store valid ones as typed rows and quarantine the rest."""

    INPUTS = ("proposal_feed",)
    TABLE = "proposals"

    def relevant(self, messages_df: DataFrame) -> DataFrame:
        return messages_df.select("message_id", "sent_at", "payload")

    def merge(self, txn: Update, batch_df: DataFrame) -> None:
        # Parse before deduplicating so that only the payloads of rejected messages are shuffled.
        parsed_df = parse_messages(batch_df).withColumn(
            "payload", when(~is_accepted(), col("payload"))
        )
        with cached(parsed_df.distinct()) as messages_df:
            months = get_affected_months(messages_df, _month("sent_at"))

            def append_messages(
                table_name: str, condition: Column, *columns: str
            ) -> None:
                filtered_df = messages_df.filter(condition).select(
                    "message_id", "sent_at", *columns
                )
                _append_new_rows(
                    txn, table_name, filtered_df, ["message_id"], "sent_at", months
                )

            run_concurrently(
                self.store.spark,
                lambda: append_messages(self.TABLE, is_accepted(), *PROPOSAL_COLUMNS),
                lambda: append_messages(
                    QUARANTINE, ~is_accepted(), "payload", "reject_reason"
                ),
            )

    def current(self) -> DataFrame:
        accepted_df = self.store.read(self.TABLE).drop("sent_at")
        return validation_results(
            accepted_df, self.store.read(QUARANTINE), "message_id"
        )
