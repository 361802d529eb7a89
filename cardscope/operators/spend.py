"""Account spend in the first days after issuance.

Both sides are pre-aggregated by day before the join. Each account therefore contributes at most
one purchase row per calendar day, so a hot account cannot overload a task and duplicate account
rows cannot cause join fan-out.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    sequence,
    to_date,
)

from cardscope.domain import EARLY_SPEND_DAYS
from cardscope.functions.columns import not_null, total
from cardscope.functions.dates import is_in_window, day_bucket, month_key, month_of
from cardscope.operators.filters import approved_purchases
from cardscope.operators.membership import bloom_might_contain
from cardscope.periods import ReportWindow
from cardscope.storage.folders import estimated_bytes

COHORT_KEY = ("month", "site", "product_id")
PREFILTER_BYTES = 64 * 1024**2
_BYTES_PER_ACCOUNT = 10


def daily_issuance(
    accounts: DataFrame,
    window: ReportWindow,
    group_by: Sequence[str] = ("site", "product_id"),
    *measures: Column,
) -> DataFrame:
    """Count account rows created in the window as `copies` per account, `group_by` and `issue_date`."""
    return (
        accounts.filter(is_in_window("created_at", window))
        .groupBy("account_id", *group_by, to_date("created_at").alias("issue_date"))
        .agg(count("*").alias("copies"), *measures)
    )


def daily_totals(operations: DataFrame) -> DataFrame:
    """Aggregate `transactions`, `spend_usd` and `first_op_at` per account and `op_date`."""
    return operations.groupBy("account_id", to_date("op_at").alias("op_date")).agg(
        count("*").alias("transactions"),
        F.sum("amount_usd").alias("spend_usd"),
        F.min("op_at").alias("first_op_at"),
    )


def daily_spend(purchases: DataFrame, window: ReportWindow) -> DataFrame:
    """Return daily totals of approved purchases in the window, excluding null account IDs."""
    return daily_totals(
        approved_purchases(purchases, window).filter(not_null("account_id"))
    )


def join_early_spend(
    issuance: DataFrame, spend: DataFrame, days: int, how: str = "left"
) -> DataFrame:
    """Join each issuance row to its account's daily spend from day 0 through `days`, adding `day_number`."""
    spend = spend.withColumnRenamed("account_id", "_spender")
    day_number = datediff("op_date", "issue_date")
    join_condition = (col("account_id") == col("_spender")) & day_number.between(
        0, days
    )
    return (
        issuance.join(spend, join_condition, how)
        .drop("_spender")
        .withColumn("day_number", day_number)
    )


def early_daily_spend(
    accounts: DataFrame, purchases: DataFrame, window: ReportWindow, days: int
) -> DataFrame:
    """Return daily spend for accounts issued in the window, weighted by their row count, `copies`.

    Purchases after the window still count. Spark cannot infer a date range across the join, so
    the purchase scan is bounded here. Most purchases belong to older accounts; they are filtered
    out before the shuffle when the table is large enough to justify a second scan of the accounts.
    """
    if estimated_bytes(purchases) >= PREFILTER_BYTES:
        purchases = purchases.filter(_issuance_prefilter(accounts, window, days))
    spend = daily_spend(purchases, window.widened(after=days))
    return join_early_spend(daily_issuance(accounts, window), spend, days).withColumns(
        {
            "month": month_of("issue_date"),
            "transactions": col("transactions") * col("copies"),
            "spend_usd": col("spend_usd") * col("copies"),
        }
    )


def _issuance_prefilter(accounts: DataFrame, window: ReportWindow, days: int) -> Column:
    """Build a Bloom filter predicate for purchases in the date buckets covering their account's early spend period."""
    buckets = sequence(
        day_bucket("created_at", days + 1),
        day_bucket(date_add("created_at", days), days + 1),
    )
    keys_df = accounts.filter(is_in_window("created_at", window)).select(
        col("account_id").cast("long"), explode(buckets)
    )
    purchase_key = col("account_id").cast("long"), day_bucket("op_at", days + 1)
    return bloom_might_contain(
        keys_df,
        *purchase_key,
        expected_keys=estimated_bytes(accounts) // _BYTES_PER_ACCOUNT,
    )


def account_spend(
    accounts: DataFrame,
    purchases: DataFrame,
    window: ReportWindow,
    days: int = EARLY_SPEND_DAYS,
) -> DataFrame:
    """Return each new account's approved `transactions` and `spend_usd` from day 0 through `days`.

    Rows with the same ID, site, product and issue month are treated as one account and their
    totals are summed. Accounts without purchases get zeros.
    """
    return (
        early_daily_spend(accounts, purchases, window, days)
        .groupBy("account_id", "site", "product_id", "month")
        .agg(
            total("transactions").alias("transactions"),
            total("spend_usd").alias("spend_usd"),
        )
        .withColumn("month", month_key("month"))
    )
