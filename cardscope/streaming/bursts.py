"""Detect bursts of purchase attempts on an account, such as retries and double charges."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lit,
    make_dt_interval,
    sequence,
    to_date,
    when,
)

from cardscope.functions.columns import ColumnOrName, not_null, total
from cardscope.functions.dates import month_key, month_of, time_slot
from cardscope.incremental.job import IncrementalJob
from cardscope.incremental.merging import BatchKeys, get_affected_months
from cardscope.operators.filters import is_approved, is_purchase
from cardscope.operators.grids import union_by_name
from cardscope.storage.store import Store, Update

_CROSS_MONTH_PARTITION = "between-months"
_SUM_COLUMNS = ("attempts", "approved", "approved_usd")


class PurchaseBursts(IncrementalJob):
    """Detect sessions of at least `min_attempts` purchase attempts with gaps of at most `gap_minutes`.

    Attempts in the same `gap_minutes` time slot always share a session, so they are pre-aggregated
    by slot, which caps even a hot account at one row per slot in a batch. Slots are persisted
    because a late row can turn short sessions into a burst. Each batch is merged with nearby
    stored slots and with the bursts in the affected months; no other month is rewritten.

    Sessionization is partitioned by account and day. Only sessions near midnight are grouped across days.

    Spark's session windows would either drop late rows or emit all sessions after every batch.
    """

    INPUTS = ("purchases",)
    SLOTS = "slots"
    BURSTS = "bursts"

    def __init__(
        self, store: Store, gap_minutes: int = 10, min_attempts: int = 3
    ) -> None:
        super().__init__(store)
        self.gap_minutes = gap_minutes
        self.min_attempts = min_attempts

    def relevant(self, purchases_df: DataFrame) -> DataFrame:
        """Convert each purchase attempt to a single-attempt session."""
        return purchases_df.filter(
            is_purchase() & not_null("account_id", "op_at")
        ).select(
            "account_id",
            col("op_at").alias("started_at"),
            col("op_at").alias("ended_at"),
            lit(1).alias("attempts"),
            is_approved().cast("int").alias("approved"),
            when(is_approved(), col("amount_usd")).alias("approved_usd"),
        )

    def merge(self, txn: Update, batch_df: DataFrame) -> None:
        slots_df = _merge_sessions(batch_df, time_slot("started_at", self.gap_minutes))
        sessions_df = txn.append(
            self.SLOTS, slots_df, partition_by=month_key("started_at")
        ).read()
        slots_table, bursts_table = (
            self.store.table(name, like=slots_df) for name in (self.SLOTS, self.BURSTS)
        )
        if slots_table.pieces:
            # These bounds fully contain any session below `min_attempts` that connects to a new slot.
            lower_bound, upper_bound = self._widened(gaps=max(self.min_attempts - 1, 1))
            days = sequence(to_date(lower_bound), to_date(upper_bound))
            lookup_keys_df = sessions_df.select(
                "account_id", explode(days).alias("day")
            )
            months = get_affected_months(lookup_keys_df, month_key("day"))
            bursts_table = bursts_table.only([*months, _CROSS_MONTH_PARTITION])
            existing_slots_df = (
                slots_table.only(months).read().withColumn("day", to_date("started_at"))
            )
            candidate_slots_df = BatchKeys(
                lookup_keys_df, lookup_keys_df.columns
            ).candidates(existing_slots_df)
            sessions_df = _drop_already_counted_slots(
                sessions_df, candidate_slots_df, bursts_table.read()
            )
        bursts_df = self._fused(sessions_df).filter(
            col("attempts") >= self.min_attempts
        )
        txn.replace(bursts_table, bursts_df, self._partition())

    def current(self) -> DataFrame:
        return self.store.read(self.BURSTS)

    def _widened(self, gaps: int) -> tuple[Column, Column]:
        margin = make_dt_interval(mins=lit(gaps * self.gap_minutes))
        return col("started_at") - margin, col("ended_at") + margin

    def _partition(self) -> Column:
        """Return a burst's month, or the cross-month partition if a row from another month could extend it."""
        start, end = self._widened(gaps=1)
        return when(month_of(start) == month_of(end), month_key(start)).otherwise(
            _CROSS_MONTH_PARTITION
        )

    def _fused(self, df: DataFrame) -> DataFrame:
        """Merge sessions that start on the same day, then those that could cross a day boundary."""
        day = to_date("started_at")
        # Pad by two gaps: one for the session itself and one for a slot that spans midnight.
        lower_bound, upper_bound = self._widened(gaps=2)
        is_within_day = to_date(lower_bound) == to_date(upper_bound)
        daily_df = self._fused_within(df, day).filter(
            ~is_within_day | (col("attempts") >= self.min_attempts)
        )
        return self._fused_within(daily_df, when(is_within_day, day))

    def _fused_within(self, df: DataFrame, day: Column) -> DataFrame:
        day_window = Window.partitionBy("account_id", "day").orderBy("started_at")
        _, session_expiry = self._widened(gaps=1)
        previous_expiry = F.max(session_expiry).over(
            day_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        with_day_df = df if "day" in df.columns else df.withColumn("day", day)
        flagged_df = with_day_df.withColumn(
            "after_gap", col("started_at") > previous_expiry
        )
        return _merge_sessions(
            flagged_df.withColumn("run", count_if("after_gap").over(day_window)),
            "day",
            "run",
        )


def _drop_already_counted_slots(
    new_slots_df: DataFrame, old_slots_df: DataFrame, bursts_df: DataFrame
) -> DataFrame:
    """Union slots and bursts, add `day`, and drop old slots that are already counted in a burst.

    A multi-day burst gets an extra row at the start of each later day, with null totals.
    """
    burst_days_df = bursts_df.withColumn(
        "day", explode(sequence(to_date("started_at"), to_date("ended_at")))
    )
    first_day_totals = {
        name: when(col("day") == to_date("started_at"), col(name))
        for name in _SUM_COLUMNS
    }
    clipped_start = greatest("started_at", col("day").cast("timestamp_ntz"))
    sessions_df = union_by_name(
        new_slots_df,
        old_slots_df.withColumn("old_slot_at", col("started_at")),
        burst_days_df.withColumns(
            {
                **first_day_totals,
                "started_at": clipped_start,
                "burst_until": col("ended_at"),
            }
        ),
    ).withColumn("day", to_date("started_at"))
    latest_burst_end = F.max("burst_until").over(
        Window.partitionBy("account_id", "day").orderBy("started_at")
    )
    is_counted = coalesce(col("old_slot_at") <= latest_burst_end, lit(False))
    return sessions_df.withColumn("is_counted", is_counted).filter(~col("is_counted"))


def _merge_sessions(sessions_df: DataFrame, *group_keys: ColumnOrName) -> DataFrame:
    return (
        sessions_df.groupBy("account_id", *group_keys)
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *[total(column).alias(column) for column in _SUM_COLUMNS],
        )
        .select("account_id", "started_at", "ended_at", *_SUM_COLUMNS)
    )
