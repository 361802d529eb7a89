"""Incremental marts that add each batch to exact running totals and round only after aggregating."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from cardscope.concurrency import run_concurrently
from cardscope.domain import EARLY_SPEND_DAYS
from cardscope.functions.columns import not_null, or_zero, total
from cardscope.functions.dates import is_in_window, month_key
from cardscope.functions.numbers import round_cents, rounded_ratio
from cardscope.incremental.job import RollingJob
from cardscope.incremental.merging import BatchKeys, RunningTotals
from cardscope.operators.filters import approved_purchases
from cardscope.operators.grids import union_by_name
from cardscope.operators.spend import (
    COHORT_KEY,
    daily_issuance,
    daily_totals,
    join_early_spend,
)
from cardscope.periods import ReportWindow, month_end
from cardscope.plans.marts import VOLUME_KEY, aggregate_by_month, count_issued_accounts
from cardscope.storage.store import Store, Table, Update

MART = RollingJob.TABLE
DAILY_SPEND = "daily_spend"


def _finalize_volume(cells: DataFrame) -> DataFrame:
    volume = when(col("amounts") > 0, round_cents("exact_usd"))
    return cells.filter(col("transactions") > 0).withColumn("volume_usd", volume)


def _add_mean_spend(cohorts: DataFrame) -> DataFrame:
    return cohorts.withColumn("avg_spend_usd", rounded_ratio("exact_usd", "accounts"))


VOLUME_TOTALS = RunningTotals(
    VOLUME_KEY, ("transactions", "amounts", "exact_usd"), _finalize_volume
)
EARLY_SPEND_TOTALS = RunningTotals(
    COHORT_KEY, ("accounts", "exact_usd"), _add_mean_spend
)
ISSUANCE_TOTALS = RunningTotals(COHORT_KEY, ("issued",), lambda cells: cells)
VOLUME_COLUMNS = (*VOLUME_KEY, "volume_usd", "transactions")


def compute_volume_deltas(operations: DataFrame, sign: Column) -> DataFrame:
    """Aggregate operations into signed deltas for the volume mart. A `sign` of -1 retracts an operation."""
    amount = col("amount_usd")
    return aggregate_by_month(
        operations,
        "op_at",
        ["site", "card_type"],
        F.sum(sign).alias("transactions"),
        total(when(amount.isNotNull(), sign)).alias("amounts"),
        total(when(sign > 0, amount).otherwise(-amount)).alias("exact_usd"),
    )


class VolumeMart(RollingJob):
    """Maintains the volume mart. Each batch rewrites only the month partitions its purchases fall in."""

    INPUTS = ("purchases",)

    def relevant(self, purchases: DataFrame) -> DataFrame:
        approved = approved_purchases(purchases, self.kept)
        return approved.select("site", "card_type", "amount_usd", "op_at")

    def merge(self, txn: Update, rows: DataFrame) -> None:
        VOLUME_TOTALS.add_by_month(txn, self.TABLE, compute_volume_deltas(rows, lit(1)))

    def view(self, tables: Store | Update) -> DataFrame:
        return super().view(tables).select(*VOLUME_COLUMNS)


class IssuanceMart(RollingJob):
    """Maintains the issuance mart, without product names."""

    INPUTS = ("accounts",)

    def relevant(self, accounts: DataFrame) -> DataFrame:
        return accounts.filter(is_in_window("created_at", self.kept)).select(
            "site", "product_id", "created_at"
        )

    def merge(self, txn: Update, rows: DataFrame) -> None:
        ISSUANCE_TOTALS.add(
            txn,
            self.TABLE,
            count_issued_accounts(rows, self.kept, "site", "product_id"),
        )


class EarlySpendJob(RollingJob):
    """Joins accounts to their first days of purchases, regardless of which side arrives first.

    Purchases are stored as daily totals per account, partitioned by month, so that a late-arriving
    account can be joined to purchases loaded before it.
    """

    INPUTS = ("accounts", "purchases")

    def __init__(
        self, store: Store, window: ReportWindow, days: int = EARLY_SPEND_DAYS
    ) -> None:
        super().__init__(store, window)
        self.days = days

    def relevant(self, accounts: DataFrame, purchases: DataFrame) -> DataFrame:
        """Filter and union both inputs. Account rows have `created_at` set; purchase rows have `op_at`."""
        issued = accounts.filter(is_in_window("created_at", self.kept))
        approved = approved_purchases(purchases, self.kept)
        return union_by_name(
            issued.select("account_id", "site", "product_id", "created_at"),
            approved.filter(not_null("account_id")).select(
                "account_id", "amount_usd", "op_at"
            ),
        )

    def append_spend(self, txn: Update, rows: DataFrame) -> Table:
        daily_spend = daily_totals(rows.filter(not_null("op_at")))
        return txn.append(DAILY_SPEND, daily_spend, partition_by=month_key("op_date"))

    def new_matches(
        self,
        issuance: DataFrame,
        new_issuance: DataFrame,
        issue_months: list[str],
        new_spend: Table,
    ) -> DataFrame:
        """Join issuance to daily spend and return the pairs in which at least one side is new.

        `issuance` must have an `is_new_issue` column, and flagged rows must be in the batch's `new_issuance`.
        """
        spend = new_spend.read()
        spend_table = self.store.table(DAILY_SPEND, like=spend)
        existing_spend = spend_table.only(expand_months(issue_months, after=self.days))
        spend = spend.withColumn("is_new_spend", lit(True))
        if existing_spend.pieces:
            spend = union_by_name(
                spend,
                BatchKeys(new_issuance, ["account_id"]).candidates(
                    existing_spend.read()
                ),
            )
        matches = join_early_spend(issuance, spend, self.days, "inner")
        return matches.filter(col("is_new_issue") | col("is_new_spend"))


def expand_months(months: Sequence[str], before: int = 0, after: int = 0) -> set[str]:
    """Return the month keys covered by extending each month `before` days back and `after` days forward."""
    month_starts = [date.fromisoformat(f"{month}-01") for month in months]
    windows = [
        ReportWindow(start, month_end(start)).widened(before, after)
        for start in month_starts
    ]
    return {month for window in windows for month in window.month_keys}


class EarlySpendMart(EarlySpendJob):
    """Maintains the early-spend mart. Each batch updates only the cohorts with new accounts or spend."""

    ISSUES = "issues"

    def merge(self, txn: Update, rows: DataFrame) -> None:
        issuance = daily_issuance(rows, self.kept).withColumn(
            "month", month_key("issue_date")
        )
        existing_issuance = self.store.table(self.ISSUES, like=issuance)
        appended_issuance, new_spend = run_concurrently(
            self.store.spark,
            lambda: txn.append(self.ISSUES, issuance, partition_by="month"),
            lambda: self.append_spend(txn, rows),
        )
        new_issuance = appended_issuance.read()
        issue_months = appended_issuance.partitions
        affected_issuance = existing_issuance.only(
            {*issue_months, *expand_months(new_spend.partitions, before=self.days)}
        )
        issuance = union_by_name(
            new_issuance.withColumn("is_new_issue", lit(True)), affected_issuance.read()
        )
        account_deltas = (
            issuance.filter(col("month").isin(issue_months))
            .groupBy("account_id", *COHORT_KEY)
            .agg((count("is_new_issue") == count("*")).cast("long").alias("accounts"))
            .drop("account_id")
        )
        spend_deltas = self.new_matches(
            issuance, new_issuance, issue_months, new_spend
        ).select(*COHORT_KEY, (col("spend_usd") * col("copies")).alias("exact_usd"))
        EARLY_SPEND_TOTALS.add_by_month(
            txn, self.TABLE, union_by_name(account_deltas, spend_deltas)
        )

    def view(self, tables: Store | Update) -> DataFrame:
        return super().view(tables).select(*COHORT_KEY, "accounts", "avg_spend_usd")


def join_baseline(
    mart: DataFrame, baseline: DataFrame, keys: Sequence[str], count_column: str
) -> DataFrame:
    """Add the baseline's metrics as `base_*` columns. New keys get 0 for `count_column` and null for the rest."""
    metrics = [column for column in mart.columns if column not in keys]
    baseline_names = {metric: f"base_{metric}" for metric in metrics}
    return (
        union_by_name(mart, baseline.withColumnsRenamed(baseline_names))
        .groupBy(*keys)
        .agg(
            *[
                F.max(metric).alias(metric)
                for metric in (*metrics, *baseline_names.values())
            ]
        )
        .withColumn(baseline_names[count_column], or_zero(baseline_names[count_column]))
    )
