"""Account activity metrics over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    count,
    count_if,
    date_add,
    greatest,
    lag,
    length,
    lit,
    posexplode,
    replace,
    split,
    to_date,
    transform,
    when,
)

from cardscope.domain import SITES
from cardscope.functions.columns import explode_rows, not_null, or_zero
from cardscope.functions.dates import (
    is_on_or_before,
    day_bucket,
    date_sequence,
    calendar_months_between,
)
from cardscope.operators.activity import (
    daily_transactions,
    is_active,
    monthly_activity_pattern,
)
from cardscope.operators.filters import approved_purchases, on_sites
from cardscope.operators.grids import (
    sum_by_keys,
    union_by_name,
    string_array,
    zero_fill_grid,
)
from cardscope.operators.joins import days_after
from cardscope.operators.ranking import exact_median
from cardscope.operators.skew import HotKeys
from cardscope.periods import ReportWindow, month_start
from cardscope.storage.scratch import materialize


def account_activity_flows(purchases: DataFrame, window: ReportWindow) -> DataFrame:
    """Count active accounts per month and site, split into first-time, retained and reactivated.

    `lapsed` counts accounts that were active in the previous month but not in the current one.
    """
    months = [month_start(window.start, -1), *window.months]
    # Pre-aggregate accounts by monthly activity pattern before exploding to one row per month.
    pattern_counts = (
        approved_purchases(purchases)
        .filter(
            not_null("account_id") & on_sites() & is_on_or_before("op_at", window.end)
        )
        .groupBy("site", "account_id")
        .agg(
            greatest(
                calendar_months_between(lit(months[0]), F.min("op_at")), lit(0)
            ).alias("first_bit"),
            monthly_activity_pattern("op_at", months).alias("pattern"),
        )
        .groupBy("site", "first_bit", "pattern")
        .agg(count("*").alias("accounts"))
    )
    bit_index = col("position") + 1
    active_this_month = is_active("pattern", bit_index)
    active_last_month = is_active("pattern", bit_index - 1)
    previously_active = col("first_bit") < bit_index
    flows = {
        "active": active_this_month,
        "first_time": active_this_month & ~previously_active,
        "retained": active_this_month & active_last_month,
        "reactivated": active_this_month & previously_active & ~active_last_month,
        "lapsed": active_last_month & ~active_this_month,
    }
    month_keys = string_array(window.month_keys)
    flow_counts = pattern_counts.select(
        "*", posexplode(month_keys).alias("position", "month")
    ).select(
        "month",
        "site",
        *[
            when(condition, col("accounts")).alias(flow)
            for flow, condition in flows.items()
        ],
    )
    return zero_fill_grid(flow_counts, month=month_keys, site=string_array(SITES))


def rolling_activity(
    purchases: DataFrame, window: ReportWindow, days: int = 30
) -> DataFrame:
    """Compute rolling transactions, volume and exact active accounts per site and `end_date`.

    The rolling window covers the last `days` days. Active accounts are a running sum of deltas:
    +1 when an inactive account makes a purchase, and -1 once it has gone `days` days without one.
    This avoids exploding each purchase into every window that contains it. An account cannot go
    inactive between purchases in the same `days`-day bucket, so only its first and last purchase
    per bucket are shuffled.
    """
    scan_window = window.widened(before=days - 1)
    account_spec = Window.partitionBy("site", "account_id").orderBy("first_day")
    delta_rows = explode_rows(
        {"op_date": col(date_col), "active_accounts": lit(delta)}
        for date_col, delta in (("entry", 1), ("exit", -1))
    )
    daily_deltas = sum_by_keys(
        approved_purchases(purchases, scan_window)
        .filter(on_sites() & not_null("account_id"))
        .groupBy("site", "account_id", day_bucket("op_at", days))
        .agg(
            to_date(F.min("op_at")).alias("first_day"),
            date_add(F.max("op_at"), days).alias("exit"),
        )
        .withColumn("entry", greatest("first_day", lag("exit").over(account_spec)))
        .select("site", delta_rows)
        .filter(is_on_or_before("op_date", window.end)),
        ["site", "op_date"],
        ["active_accounts"],
    )
    daily_totals = zero_fill_grid(
        union_by_name(daily_transactions(purchases, scan_window), daily_deltas),
        site=string_array(SITES),
        op_date=date_sequence(scan_window),
    )
    cumulative_spec = Window.partitionBy("site").orderBy("op_date")
    rolling_spec = cumulative_spec.rowsBetween(1 - days, 0)
    return daily_totals.select(
        "site",
        col("op_date").alias("end_date"),
        F.sum("transactions").over(rolling_spec).alias("transactions"),
        F.sum("active_accounts").over(cumulative_spec).alias("active_accounts"),
        F.sum("volume_usd").over(rolling_spec).alias("volume_usd"),
    ).filter(col("end_date") >= lit(window.start))


def account_usage_profile(
    accounts: DataFrame, purchases: DataFrame, window: ReportWindow
) -> DataFrame:
    """Compute recency, frequency and spend in the window for every account issued by its end."""
    approved = approved_purchases(purchases, window).filter(not_null("account_id"))
    usage = approved.groupBy("account_id").agg(
        count("*").alias("transactions"),
        count_if(col("card_type") == "virtual").alias("virtual_transactions"),
        F.sum("amount_usd").alias("volume_usd"),
        monthly_activity_pattern("op_at", window.months).alias("months"),
        days_after(F.max("op_at"), lit(window.end)).alias("days_since_last"),
    )
    usage = materialize(usage, "usage")
    hot_keys = HotKeys(usage, ["account_id"], weight="transactions")
    median_tickets = exact_median(
        approved, ["account_id"], "amount_usd", "median_ticket_usd", hot_keys
    )
    streak_lengths = transform(split("months", "0"), lambda streak: length(streak))
    issued_accounts = accounts.filter(
        not_null("account_id") & is_on_or_before("created_at", window.end)
    )
    return (
        issued_accounts.select("account_id")
        .distinct()
        .join(usage, "account_id", "left")
        .join(median_tickets, "account_id", "left")
        .select(
            "account_id",
            *[
                or_zero(c).alias(c)
                for c in ("transactions", "virtual_transactions", "volume_usd")
            ],
            or_zero(length(replace("months", lit("0")))).alias("active_months"),
            or_zero(array_max(streak_lengths)).alias("longest_streak"),
            "median_ticket_usd",
            "days_since_last",
        )
    )
