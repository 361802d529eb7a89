"""Merge the raw feeds with the source tables and reconcile row counts for every input.

The feeds contain additional facts, so rows are not deduplicated by value. Only redelivered messages
or changes, and changes superseded by a newer one, are dropped.
"""

from collections import Counter
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, struct, when

from cardscope.concurrency import run_concurrently
from cardscope.functions.columns import explode_rows
from cardscope.operators.grids import sum_by_keys, union_by_name
from cardscope.sources.export_lines import parse_lines
from cardscope.sources.messages import PROPOSAL_COLUMNS, parse_messages
from cardscope.sources.readers import Portfolio, Source
from cardscope.sources.schemas import OPERATION_COLUMNS
from cardscope.sources.validation import QUARANTINE, is_accepted
from cardscope.storage.scratch import materialize
from cardscope.storage.store import Store, Update

RECONCILIATION_TABLE = "accounting"
_MERGED_TABLES = ("proposals", "purchases")
_MESSAGES, _LINES, _CHANGES = _FEEDS = (
    "proposal_feed",
    "purchase_export",
    "purchase_changes",
)


class RowCountMismatchError(RuntimeError):
    """Raised when an input's row count differs from the sum of its outcome counts."""


def merge_feeds(portfolio: Portfolio, store: Store) -> Portfolio:
    """Publish the merged "proposals" and "purchases" tables and return a portfolio that reads them.

    Every row is tagged with its `origin`. Rejected messages and lines go to "quarantine", and
    "accounting" holds row counts by origin and outcome. All four tables are overwritten atomically,
    and only if the counts reconcile, so reruns are idempotent.
    """
    transforms = {
        _MESSAGES: _validate_messages,
        _LINES: _validate_lines,
        _CHANGES: _get_latest_operations,
    }
    tasks = [
        partial(materialize, transform(portfolio.read(feed)), feed)
        for feed, transform in transforms.items()
    ]
    messages, lines, operations = run_concurrently(store.spark, *tasks)
    is_deleted = col("change_kind") == "delete"

    proposals = {
        "proposals": portfolio.proposals,
        _MESSAGES: messages.filter(is_accepted()),
    }
    purchases = {
        "purchases": portfolio.purchases,
        _LINES: lines.filter(is_accepted()),
        _CHANGES: operations.filter(~is_deleted),
    }
    rejected = {
        _MESSAGES: messages.filter(~is_accepted()),
        _LINES: lines.filter(~is_accepted()),
    }
    tables = {
        "proposals": _union_with_origin(proposals, *PROPOSAL_COLUMNS),
        "purchases": _union_with_origin(purchases, *OPERATION_COLUMNS),
        QUARANTINE: _union_with_origin(rejected, "id", "content", "reject_reason"),
    }
    delivery_count = col("deliveries")
    change_count = col("changes")
    dropped_counts = [
        _count_outcomes(
            _union_with_origin({_MESSAGES: messages}, "deliveries"),
            redelivered=delivery_count - 1,
        ),
        _count_outcomes(
            _union_with_origin({_CHANGES: operations}, "*"),
            redelivered=delivery_count - change_count,
            superseded=change_count - 1,
            deleted=is_deleted,
        ),
    ]
    with store.update() as txn:
        run_concurrently(
            store.spark,
            *[partial(txn.overwrite, name, df) for name, df in tables.items()],
        )
        _reconcile_row_counts(portfolio, txn, dropped_counts)
    return portfolio.with_sources(
        **{name: Source(store.table(name).paths[0]) for name in _MERGED_TABLES}
    )


def _validate_messages(feed: DataFrame) -> DataFrame:
    parsed = parse_messages(feed).select(
        *_validation_columns("message_id", "payload"), *PROPOSAL_COLUMNS
    )
    return parsed.groupBy(*parsed.columns).agg(F.count("*").alias("deliveries"))


def _validate_lines(export: DataFrame) -> DataFrame:
    return parse_lines(export).select(
        *_validation_columns("line_id", "raw_line"), *OPERATION_COLUMNS
    )


def _validation_columns(key: str, content: str) -> list[Column | str]:
    return [
        col(key).alias("id"),
        when(~is_accepted(), col(content)).alias("content"),
        "reject_reason",
    ]


def _get_latest_operations(changes: DataFrame) -> DataFrame:
    latest_change = F.max(struct("change_id", "change_kind", *OPERATION_COLUMNS)).alias(
        "newest"
    )
    counts = [
        F.count("*").alias("deliveries"),
        count_distinct("change_id").alias("changes"),
    ]
    return (
        changes.groupBy("op_id")
        .agg(latest_change, *counts)
        .select("newest.*", "deliveries", "changes")
    )


def _union_with_origin(tables: Mapping[str, DataFrame], *columns: str) -> DataFrame:
    return union_by_name(
        *[
            df.select(lit(origin).alias("origin"), *columns)
            for origin, df in tables.items()
        ]
    )


def _count_outcomes(rows: DataFrame, **outcomes: Column) -> DataFrame:
    counts = (
        {"outcome": lit(outcome), "rows": count.cast("long")}
        for outcome, count in outcomes.items()
    )
    return rows.select("origin", explode_rows(counts))


def _reconcile_row_counts(
    portfolio: Portfolio, txn: Update, dropped_counts: list[DataFrame]
) -> None:
    """Recount the inputs and reconcile them with the dropped counts and the kept and rejected rows written."""
    one = lit(1)
    outcome_counts = union_by_name(
        _count_outcomes(
            _union_with_origin(
                {name: portfolio.read(name) for name in (*_MERGED_TABLES, *_FEEDS)}
            ),
            received=one,
        ),
        *[_count_outcomes(txn.read(name), kept=one) for name in _MERGED_TABLES],
        _count_outcomes(txn.read(QUARANTINE), rejected=one),
        *dropped_counts,
    )
    totals_df = txn.overwrite(
        RECONCILIATION_TABLE,
        sum_by_keys(outcome_counts, ["origin", "outcome"], ["rows"]),
    ).read()
    count_diffs = Counter()
    for origin, outcome, row_count in totals_df.collect():
        count_diffs[origin] += row_count if outcome == "received" else -row_count
    if mismatches := {origin: diff for origin, diff in count_diffs.items() if diff}:
        raise RowCountMismatchError(
            f"rows received less rows accounted for: {mismatches}"
        )
