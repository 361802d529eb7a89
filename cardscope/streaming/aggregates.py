"""Streaming aggregations whose state size depends only on time buckets and a few dimensions."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from cardscope.functions.dates import is_on_or_after, is_in_window, month_key, month_of
from cardscope.functions.numbers import round_cents
from cardscope.operators.filters import (
    approved_purchases,
    is_approved,
    is_purchase,
    on_sites,
)
from cardscope.operators.grids import sum_by_keys
from cardscope.periods import ReportWindow
from cardscope.plans.marts import aggregate_by_month
from cardscope.storage.store import Store, Update
from cardscope.streaming.runner import LiveAggregate


class LiveVolume(LiveAggregate):
    """The volume mart since `first_day`, including the current month and each group's latest event time."""

    INPUTS = ("purchases",)

    def __init__(self, store: Store, first_day: date) -> None:
        super().__init__(store, ReportWindow(first_day, date.max))

    def relevant(self, purchases_df: DataFrame) -> DataFrame:
        return aggregate_by_month(
            approved_purchases(purchases_df).filter(
                is_on_or_after("op_at", self.first_day)
            ),
            "op_at",
            ["site", "card_type"],
            round_cents(F.sum("amount_usd")).alias("volume_usd"),
            count("*").alias("transactions"),
            F.max("op_at").alias("last_op_at"),
        )

    def view(self, tables: Store | Update) -> DataFrame:
        return tables.read(self.TABLE).filter(
            is_on_or_after("last_op_at", self.window.start)
        )


class ApprovalMonitor(LiveAggregate):
    """Count purchase attempts and approvals per site over sliding windows.

    `alert` is set when a window has at least `min_attempts` and an approval rate below 50%. Counts are
    split by month, so a window that crosses the report boundary includes only attempts within it.
    """

    INPUTS = ("purchases",)
    TABLE = "span_months"
    SPANS = "spans"

    def __init__(
        self,
        store: Store,
        window: ReportWindow,
        window_duration: str = "24 hours",
        slide_duration: str = "6 hours",
        min_attempts: int = 10,
    ) -> None:
        super().__init__(store, window)
        self.span = window_duration
        self.slide = slide_duration
        self.min_attempts = min_attempts

    def relevant(self, purchases_df: DataFrame) -> DataFrame:
        return (
            purchases_df.filter(
                is_purchase() & on_sites() & is_in_window("op_at", self.kept)
            )
            .groupBy(
                "site",
                F.window("op_at", self.span, self.slide),
                month_of("op_at").alias("month"),
            )
            .agg(
                count("*").alias("attempts"), count_if(is_approved()).alias("approved")
            )
            .withColumns(
                {"month": month_key("month"), "window_start": col("window.start")}
            )
            .drop("window")
        )

    def merge(self, txn: Update, batch_df: DataFrame) -> None:
        super().merge(txn, batch_df)
        txn.overwrite(self.SPANS, self.view(txn))

    def view(self, tables: Store | Update) -> DataFrame:
        attempts = col("attempts")
        approved = col("approved")
        windows_df = sum_by_keys(
            super().view(tables), ["site", "window_start"], ["attempts", "approved"]
        )
        return windows_df.withColumn(
            "alert", (attempts >= self.min_attempts) & (approved * 2 < attempts)
        )
