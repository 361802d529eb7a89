"""Point-in-time account snapshots at each month end, for audits and for model training without data leakage."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    greatest,
    last_day,
    lit,
    sequence,
    struct,
    when,
)

from cardscope.functions.columns import not_null, total
from cardscope.functions.dates import is_on_or_before, month_key, month_of
from cardscope.operators.filters import approved_purchases
from cardscope.operators.grids import union_by_name
from cardscope.operators.joins import days_after
from cardscope.periods import ReportWindow, month_end, month_start
from cardscope.sources.readers import loaded_before
from cardscope.sources.schemas import LOAD_TIME
from cardscope.storage.store import Store

SNAPSHOTS = "snapshots"


def close_months(
    accounts: DataFrame, purchases: DataFrame, window: ReportWindow, store: Store
) -> DataFrame:
    """Write snapshots for the window's months that are not yet closed, and return all of its stored snapshots."""
    closed_months = store.properties.get("closed_months", [])
    missing_months = {
        key: month
        for key, month in zip(window.month_keys, window.months, strict=True)
        if key not in closed_months
    }
    if missing_months:
        snapshots = build_month_snapshots(
            accounts,
            purchases,
            min(missing_months.values()),
            max(missing_months.values()),
        )
        with store.update() as txn:
            empty_selection = store.table(SNAPSHOTS, like=snapshots).only([])
            txn.replace(
                empty_selection,
                snapshots.filter(col("month").isin(list(missing_months))),
                "month",
                gather=False,
            )
            txn.properties["closed_months"] = sorted([*closed_months, *missing_months])
    return store.table(SNAPSHOTS).only(window.month_keys).read()


def build_month_snapshots(
    accounts: DataFrame, purchases: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Build one row per known account and month from `first_month` through `last_month` (both month starts).

    A row is known at month end if its event time is in or before that month and its load time is too, or is null.
    Site and product come from the latest load; ties are broken by the greatest creation time, product, then site.

    Both tables are scanned once and pre-aggregated by account and month, so even the most active
    account contributes only one row per month to the running totals.
    """

    def assign_snapshot_month(df: DataFrame, time_col: str) -> DataFrame:
        is_eligible = (
            not_null("account_id")
            & is_on_or_before(time_col, month_end(last_month))
            & loaded_before(month_start(last_month, 1))
        )
        return df.filter(is_eligible).withColumn(
            "month", greatest(month_of(time_col), month_of(LOAD_TIME), lit(first_month))
        )

    is_in_snapshot_month = month_of("op_at") == col("month")
    states = assign_snapshot_month(accounts, "created_at").groupBy(
        "account_id", "month"
    )
    states = states.agg(
        F.max(struct(LOAD_TIME, "created_at", "product_id", "site")).alias("state")
    )
    spend = (
        assign_snapshot_month(approved_purchases(purchases), "op_at")
        .groupBy("account_id", "month")
        .agg(
            count_if(is_in_snapshot_month).alias("transactions"),
            F.sum(when(is_in_snapshot_month, col("amount_usd"))).alias("volume_usd"),
            F.sum("amount_usd").alias("learned_usd"),
            F.max("op_at").alias("last_at"),
        )
    )
    account_months = union_by_name(
        states.withColumn("month", explode(_months_through(last_month))), spend
    ).repartition("account_id")
    running_window = Window.partitionBy("account_id").orderBy("month")
    return (
        account_months.groupBy("account_id", "month")
        .agg(
            *[F.max(name).alias(name) for name in ("state", "last_at")],
            *[
                total(name).alias(name)
                for name in ("transactions", "volume_usd", "learned_usd")
            ],
        )
        .withColumns(
            {
                "lifetime_usd": F.sum("learned_usd").over(running_window),
                "last_at": F.max("last_at").over(running_window),
            }
        )
        .filter(not_null("state"))
        .select(
            month_key("month").alias("month"),
            "account_id",
            "state.site",
            "state.product_id",
            "transactions",
            "volume_usd",
            "lifetime_usd",
            days_after("last_at", last_day("month")).alias("days_since_last"),
        )
    )


def _months_through(last_month: date) -> Column:
    return sequence("month", lit(last_month), expr("INTERVAL 1 MONTH"))
