"""Match operations to the account's latest preceding approved purchase of the same amount.

Operations have no ID for a refund or retry to reference, so account and amount form the match key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, make_dt_interval, when

from cardscope.functions.columns import not_null, total
from cardscope.functions.dates import is_in_window
from cardscope.operators.filters import (
    approved_purchases,
    is_approved,
    is_purchase,
    is_refund,
)
from cardscope.operators.grids import union_by_name
from cardscope.operators.joins import days_after
from cardscope.operators.sequences import with_preceding_aggregates
from cardscope.operators.skew import HotKeys
from cardscope.periods import ReportWindow
from cardscope.plans.marts import aggregate_by_month

_CHARGE_KEY = ("account_id", "amount_usd")


def refund_matches(
    operations: DataFrame, window: ReportWindow, days: int | None = None
) -> DataFrame:
    """Match each approved refund in the window to its most likely original purchase.

    The match is the account's latest approved purchase of the same amount at or before the refund.
    The lookback is limited to `days` days if given, and unbounded otherwise. For unmatched refunds,
    `purchased_at` is null and `unmatched_reason` is "no_account", "no_amount" or "no_purchase".
    The sign of the refund amount is ignored. Refunds with the same account, amount and timestamp
    are deduplicated into one row, with their count in `refunds`.
    """
    refund_filter = is_refund() & is_in_window("op_at", window)
    purchase_filter = is_purchase() & is_in_window(
        "op_at", window.since() if days is None else window.widened(before=days)
    )
    amount = when(is_refund(), F.abs("amount_usd")).otherwise(col("amount_usd"))
    events = operations.filter(
        is_approved() & (refund_filter | purchase_filter & not_null(*_CHARGE_KEY))
    ).select(
        "account_id",
        amount.alias("amount_usd"),
        "op_at",
        is_refund().alias("is_refund"),
    )
    timeline = _build_event_timeline(
        events, ties=["is_refund"], last_purchase=when(~col("is_refund"), col("op_at"))
    )
    is_within_lookback = (
        lit(True) if days is None else days_after("last_purchase", "op_at") <= days
    )
    purchased_at = when(is_within_lookback, col("last_purchase"))
    unmatched_reason = (
        when(col("account_id").isNull(), "no_account")
        .when(col("amount_usd").isNull(), "no_amount")
        .when(purchased_at.isNull(), "no_purchase")
    )
    return timeline.filter("is_refund").select(
        *_CHARGE_KEY,
        col("op_at").alias("refunded_at"),
        col("rows").alias("refunds"),
        purchased_at.alias("purchased_at"),
        days_after(purchased_at, "op_at").alias("days_to_refund"),
        unmatched_reason.alias("unmatched_reason"),
    )


def double_charge_impact(
    purchases: DataFrame, window: ReportWindow, max_gap_minutes: int = 10
) -> DataFrame:
    """Compute monthly approved volume and the portion that is likely duplicated.

    `copies` counts exact duplicates on account, amount and timestamp (null-safe), such as
    re-ingested rows. `doubles` counts charges that repeat the same non-null account and amount
    within `max_gap_minutes`.
    """
    charges = approved_purchases(
        purchases, window.widened(before=max_gap_minutes // 1440 + 1)
    )
    timeline = _build_event_timeline(
        charges.select(*_CHARGE_KEY, "op_at"), ties=[], previous_at=col("op_at")
    )
    row_count = col("rows")
    amount = col("amount_usd")
    is_double_charge = col("op_at") <= col("previous_at") + make_dt_interval(
        mins=lit(max_gap_minutes)
    )
    return aggregate_by_month(
        timeline.filter(is_in_window("op_at", window)),
        "op_at",
        [],
        total(row_count).alias("transactions"),
        total(amount * row_count).alias("volume_usd"),
        total(row_count - 1).alias("copies"),
        total(amount * (row_count - 1)).alias("copies_usd"),
        count_if(is_double_charge).alias("doubles"),
        total(when(is_double_charge, amount)).alias("doubles_usd"),
    )


def _build_event_timeline(
    events: DataFrame, ties: list[str], **maxima: Column
) -> DataFrame:
    """Deduplicate events and add `maxima` over preceding events with the same account and amount.

    `rows` holds each event's row count before deduplication. Events with a null account or amount
    bypass the window function and get null maxima.
    """

    def deduplicate_with_count(df: DataFrame) -> DataFrame:
        return df.groupBy(*events.columns).agg(count("*").alias("rows"))

    keyed_events = events.filter(not_null(*_CHARGE_KEY))
    timeline = with_preceding_aggregates(
        deduplicate_with_count(keyed_events),
        _CHARGE_KEY,
        "op_at",
        ties,
        maxima=maxima,
        hot=HotKeys(keyed_events, _CHARGE_KEY),
    )
    return union_by_name(
        timeline, deduplicate_with_count(events.filter(~not_null(*_CHARGE_KEY)))
    )
