"""Streaming marts in which a new row can retract an earlier row's contribution."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, to_date, when

from cardscope.concurrency import run_concurrently
from cardscope.domain import HISTORY_START, SITES
from cardscope.functions.columns import explode_rows, not_null, total
from cardscope.functions.dates import is_on_or_after, is_in_window, month_key, month_of
from cardscope.incremental.job import RollingJob
from cardscope.incremental.marts import (
    VOLUME_COLUMNS,
    VOLUME_TOTALS,
    EarlySpendJob,
    expand_months,
    compute_volume_deltas,
)
from cardscope.incremental.merging import (
    BatchKeys,
    KeyedLog,
    RunningTotals,
    cached,
    upsert_keyed_state,
    get_affected_months,
)
from cardscope.operators.filters import is_approved, is_purchase, on_sites
from cardscope.operators.grids import sum_by_keys, union_by_name
from cardscope.operators.history import CUSTOMER_KEY
from cardscope.operators.spend import COHORT_KEY
from cardscope.periods import ReportWindow, month_start
from cardscope.plans.marts import SITE_KEY, with_adoption, with_repeats
from cardscope.storage.store import Store, Update


def _with_adoption_for_nonempty_groups(cells: DataFrame) -> DataFrame:
    return with_adoption(cells.filter((col("issued") > 0) | (col("new_customers") > 0)))


_PROPOSAL_TOTALS = RunningTotals(
    COHORT_KEY, ("proposals", "first_proposals"), with_repeats
)
_ADOPTION_TOTALS = RunningTotals(
    SITE_KEY, ("issued", "new_customers"), _with_adoption_for_nonempty_groups
)


def _to_signed_deltas(changes_df: DataFrame, *keys: str) -> DataFrame:
    """Expand each state change into two rows: the new `state` with `sign` 1 and the old one with -1."""
    signed_states = explode_rows(
        {"sign": lit(sign), "state": col(column)}
        for sign, column in ((1, "state"), (-1, "replaced"))
    )
    return changes_df.select(*keys, signed_states)


class _FirstMonthJob(RollingJob):
    """Base class for jobs that track each customer's first proposal month, which can only move earlier."""

    FIRSTS = "first_months"

    def __init__(
        self, store: Store, window: ReportWindow, history_start: date = HISTORY_START
    ) -> None:
        if window.start < history_start:
            raise ValueError(
                f"the window starts before the history does, on {history_start}"
            )
        super().__init__(store, window)
        self.history = self.kept.since(history_start)

    def _month(self) -> Column:
        """Return the month of `created_at`, clamping older values to the month before the retention window."""
        min_month = lit(month_start(self.first_day, -1))
        return (
            when(is_on_or_after("created_at", self.first_day), month_of("created_at"))
            .otherwise(min_month)
            .alias("month")
        )

    def _reported(self, cells: DataFrame) -> DataFrame:
        return cells.filter(is_on_or_after("month", self.first_day)).withColumn(
            "month", month_key("month")
        )


class LiveFirstVsRepeat(_FirstMonthJob):
    """Maintain the proposals mart.

    First-proposal counts are logged per customer. When an earlier proposal arrives late, the
    log determines how much to retract from each cohort.
    """

    INPUTS = ("proposals",)

    def relevant(self, proposals_df: DataFrame) -> DataFrame:
        product_id = when(
            is_on_or_after("created_at", self.first_day), col("product_id")
        )
        history_df = proposals_df.filter(is_in_window("created_at", self.history))
        return history_df.select(
            *CUSTOMER_KEY, self._month(), product_id.alias("product_id")
        )

    def merge(self, txn: Update, batch_df: DataFrame) -> None:
        month = col("month")
        count = col("proposals")
        is_new = col("is_new")
        was_first = month == col("first_before")
        is_first = month == col("first_now")
        is_new_first = is_new & is_first & not_null(*CUSTOMER_KEY)
        is_retracted = ~is_new & was_first & ~is_first
        # One log row is enough to record that a customer predates the retention window.
        should_log = is_on_or_after(month, self.first_day) | ~coalesce(
            was_first, lit(False)
        )

        with (
            cached(
                batch_df.groupBy(*batch_df.columns).agg(F.count("*").alias("proposals"))
            ) as incoming_df,
            cached(self._beside_log(incoming_df)) as combined_df,
        ):
            deltas_df = combined_df.select(
                *COHORT_KEY,
                when(is_new, count).alias("proposals"),
                when(is_new_first, count)
                .when(is_retracted, -count)
                .alias("first_proposals"),
            )
            first_proposals_df = combined_df.filter(is_new_first & should_log).select(
                *incoming_df.columns
            )
            run_concurrently(
                self.store.spark,
                lambda: _PROPOSAL_TOTALS.add(
                    txn, self.TABLE, self._reported(deltas_df)
                ),
                lambda: KeyedLog(self.FIRSTS, CUSTOMER_KEY, self._still_first).append(
                    txn, first_proposals_df
                ),
            )

    @staticmethod
    def _still_first(log_df: DataFrame) -> DataFrame:
        is_first = col("month") == F.min("month").over(
            Window.partitionBy(*CUSTOMER_KEY)
        )
        first_proposals_df = log_df.withColumn("is_first", is_first).filter("is_first")
        return sum_by_keys(
            first_proposals_df, [*CUSTOMER_KEY, "month", "product_id"], ["proposals"]
        )

    def _beside_log(self, incoming_df: DataFrame) -> DataFrame:
        combined_df = incoming_df.withColumn("is_new", lit(True))
        log_table = self.store.table(self.FIRSTS, like=incoming_df)
        if log_table.pieces:
            existing_df = BatchKeys(incoming_df, CUSTOMER_KEY).candidates(
                log_table.read()
            )
            combined_df = union_by_name(
                combined_df, existing_df.withColumn("is_new", lit(False))
            )
        customer_window = Window.partitionBy(*CUSTOMER_KEY)
        return combined_df.withColumns(
            {
                "first_before": F.min(when(~col("is_new"), col("month"))).over(
                    customer_window
                ),
                "first_now": F.min("month").over(customer_window),
            }
        )


class LiveAdoption(_FirstMonthJob):
    """Maintain the adoption mart for the report's sites from the proposal and account streams."""

    INPUTS = ("proposals", "accounts")
    SITES = SITES

    def relevant(self, proposals_df: DataFrame, accounts_df: DataFrame) -> DataFrame:
        is_report_site = lit(True) if self.SITES is None else on_sites(self.SITES)
        history_df = proposals_df.filter(
            is_report_site & is_in_window("created_at", self.history)
        )
        issued_df = accounts_df.filter(
            is_report_site & is_in_window("created_at", self.kept)
        )
        return union_by_name(
            history_df.select(*CUSTOMER_KEY, self._month(), lit(0).alias("issued")),
            issued_df.select("site", self._month(), lit(1).alias("issued")),
        )

    def merge(self, txn: Update, batch_df: DataFrame) -> None:
        is_account = col("issued") > 0
        first_months_df = (
            batch_df.filter(~is_account)
            .groupBy(*CUSTOMER_KEY)
            .agg(F.min("month").alias("state"))
        )
        with cached(first_months_df) as incoming_df:
            changes_df = upsert_keyed_state(
                txn, self.FIRSTS, incoming_df, CUSTOMER_KEY, F.min
            )
        deltas_df = union_by_name(
            batch_df.filter(is_account).select(*SITE_KEY, "issued"),
            _to_signed_deltas(changes_df, "site").withColumnsRenamed(
                {"state": "month", "sign": "new_customers"}
            ),
        )
        _ADOPTION_TOTALS.add(txn, self.TABLE, self._reported(deltas_df))


class VolumeFromChanges(RollingJob):
    """Maintain the volume mart from a CDC log, where a newer change retracts the previous contribution."""

    INPUTS = ("purchase_changes",)
    NEWEST = "newest_changes"

    def relevant(self, changes_df: DataFrame) -> DataFrame:
        """Keep every change, since any can cause a retraction, but null out non-contributing values."""
        is_counted = (
            (col("change_kind") != "delete")
            & is_purchase()
            & is_approved()
            & is_in_window("op_at", self.kept)
        )
        contribution = when(
            is_counted, struct("op_at", "site", "card_type", "amount_usd")
        )
        return changes_df.select(
            "op_id", struct("change_id", contribution.alias("counted")).alias("state")
        )

    def merge(self, txn: Update, batch_df: DataFrame) -> None:
        with cached(
            batch_df.groupBy("op_id").agg(F.max("state").alias("state"))
        ) as incoming_df:
            changes_df = upsert_keyed_state(
                txn, self.NEWEST, incoming_df, ["op_id"], F.max
            )
        signed_df = (
            _to_signed_deltas(changes_df)
            .filter(not_null("state.counted"))
            .select("sign", "state.counted.*")
        )
        VOLUME_TOTALS.add(
            txn, self.TABLE, compute_volume_deltas(signed_df, col("sign"))
        )

    def view(self, tables: Store | Update) -> DataFrame:
        return super().view(tables).select(*VOLUME_COLUMNS)


class LiveAccountSpend(EarlySpendJob):
    """Maintain early spend per account and issue date. Duplicate account rows do not inflate the totals."""

    TABLE = "account_spend"
    _KEY = ("account_id", "issue_date")

    def merge(self, txn: Update, batch_df: DataFrame) -> None:
        issued_df = batch_df.filter(not_null("account_id", "created_at"))
        issue_dates_df = issued_df.select(
            "account_id", to_date("created_at").alias("issue_date")
        ).distinct()
        with cached(issue_dates_df) as incoming_df:
            months, new_spend = run_concurrently(
                self.store.spark,
                lambda: get_affected_months(incoming_df, month_key("issue_date")),
                lambda: self.append_spend(txn, batch_df),
            )
            table = self.store.table(
                self.TABLE, like=self._add_up(incoming_df, new_spend.only([]).read())
            )
            stale_table = table.only(
                {*months, *expand_months(new_spend.partitions, before=self.days)}
            )
            accounts_df = union_by_name(stale_table.read(), incoming_df)
            flagged_df = accounts_df.groupBy(*self._KEY).agg(
                (F.count("transactions") == 0).alias("is_new_issue")
            )
            updated_df = self._add_up(
                accounts_df,
                self.new_matches(flagged_df, incoming_df, months, new_spend),
            )
            txn.replace(stale_table, updated_df, partition_by=month_key("issue_date"))

    def view(self, tables: Store | Update) -> DataFrame:
        return tables.read(self.TABLE).filter(is_in_window("issue_date", self.window))

    def _add_up(self, *dfs: DataFrame) -> DataFrame:
        return (
            union_by_name(*dfs)
            .groupBy(*self._KEY)
            .agg(
                total("transactions").alias("transactions"),
                total("spend_usd").alias("spend_usd"),
                F.min("first_op_at").alias("first_op_at"),
            )
        )
