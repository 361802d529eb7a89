"""Breakdowns of approved purchase volume that the volume mart cannot provide."""

from itertools import chain, combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    first,
    greatest,
    grouping,
    grouping_id,
    lag,
    least,
    lit,
    row_number,
    sequence,
    when,
)

from cardscope.domain import SITES
from cardscope.functions.columns import not_null, total
from cardscope.functions.dates import is_in_window, month_sequence, month_key, month_of
from cardscope.functions.numbers import (
    percent,
    round_cents,
    rounded_ratio,
    integer_divide,
)
from cardscope.operators.accounts import original_accounts
from cardscope.operators.activity import is_active, monthly_activity_pattern
from cardscope.operators.filters import (
    approved_purchases,
    is_approved,
    is_purchase,
    is_refund,
    on_sites,
)
from cardscope.operators.grids import union_by_name, string_array, zero_fill_grid
from cardscope.operators.ranking import amount_bucket, with_rank_range
from cardscope.periods import ReportWindow, month_start
from cardscope.plans.marts import SITE_KEY, VOLUME_KEY, aggregate_by_month

_CARD_KEY = ["site", "card_type"]


def volume_by_product(
    accounts: DataFrame, purchases: DataFrame, window: ReportWindow
) -> DataFrame:
    """Aggregate volume by month, purchase site and the account's originally issued product."""
    account_months = (
        approved_purchases(purchases, window)
        .groupBy("account_id", month_of("op_at").alias("month"), "site")
        .agg(count("*").alias("transactions"), F.sum("amount_usd").alias("volume_usd"))
    )
    products = original_accounts(accounts).select("account_id", "product_id")
    return aggregate_by_month(
        account_months.join(products, "account_id", "left"),
        "month",
        ["site", "product_id"],
        total("transactions").alias("transactions"),
        count("account_id").alias("active_accounts"),
        round_cents(F.sum("volume_usd")).alias("volume_usd"),
    )


def volume_subtotals(purchases: DataFrame, window: ReportWindow) -> DataFrame:
    """Compute volume and exact active account counts over a cube of month, site and card type.

    `total_level` is the grouping ID: a rolled-up month adds 4, site adds 2 and card type adds 1.

    A distinct count over the cube would shuffle eight rows per account and cell. Instead, each
    account's active months are encoded as a bitmask that is exploded after accounts are counted.
    """
    approved = approved_purchases(purchases, window)
    subtotals = (
        aggregate_by_month(
            approved,
            "op_at",
            _CARD_KEY,
            count("*").alias("count"),
            F.sum("amount_usd").alias("exact"),
        )
        .cube(*VOLUME_KEY)
        .agg(
            grouping_id().alias("total_level"),
            F.sum("count").alias("transactions"),
            round_cents(F.sum("exact")).alias("volume_usd"),
        )
    )
    activity_patterns = (
        approved.filter(not_null("account_id"))
        .groupingSets(_account_grouping_sets(_CARD_KEY), "account_id", *_CARD_KEY)
        .agg(
            grouping_id().alias("total_level"),
            monthly_activity_pattern("op_at", window.months).alias("months"),
        )
        .groupBy("total_level", *_CARD_KEY, "months")
        .agg(count("*").alias("active_accounts"))
    )
    active_months = F.filter(
        string_array(window.month_keys), lambda _, index: is_active("months", index)
    )
    all_months = lit(None).cast("string")
    counts = activity_patterns.withColumn(
        "month", explode(array_append(active_months, all_months))
    )
    counts = counts.withColumn(
        "total_level", col("total_level") + 4 * col("month").isNull().cast("int")
    )
    return (
        union_by_name(subtotals, counts)
        .groupBy(col("total_level").cast("int"), *VOLUME_KEY)
        .agg(
            total("transactions").alias("transactions"),
            total("active_accounts").alias("active_accounts"),
            F.sum("volume_usd").alias("volume_usd"),
        )
    )


def _account_grouping_sets(dimensions: list[str]) -> list[list[str]]:
    subsets = (combinations(dimensions, size) for size in range(len(dimensions) + 1))
    return [["account_id", *subset] for subset in chain.from_iterable(subsets)]


def volume_bridge(purchases: DataFrame, window: ReportWindow) -> DataFrame:
    """Decompose each site's month-over-month volume change into four effects that sum to it exactly.

    Attributed volume is active accounts x purchases per account x average ticket size. The factors
    are replaced with their current values in that order, rounding each step to the cent. If either
    month has no active accounts, the entire attributed change goes to the accounts effect. The
    unattributed effect is the change in volume of purchases with a null `account_id`.
    """
    extended_window = window.since(month_start(window.start, -1))
    monthly_totals = (
        approved_purchases(purchases, extended_window)
        .filter(on_sites())
        .groupBy(month_of("op_at").alias("month"), "site")
        .agg(
            count_distinct("account_id").alias("active_accounts"),
            count("*").alias("transactions"),
            F.sum("amount_usd").alias("volume_usd"),
            count("account_id").alias("attributed"),
            F.sum(when(not_null("account_id"), col("amount_usd"))).alias(
                "attributed_usd"
            ),
        )
    )

    def lag_one_month(column: str) -> Column:
        return lag(column).over(Window.partitionBy("site").orderBy("month"))

    previous_usd = lag_one_month("attributed_usd")
    current_usd = col("attributed_usd")
    after_accounts_usd, after_frequency_usd = (
        coalesce(
            rounded_ratio(previous_usd * col(count_col), lag_one_month(count_col)),
            current_usd,
        )
        for count_col in ("active_accounts", "attributed")
    )
    change = col("volume_usd") - lag_one_month("volume_usd")
    return (
        zero_fill_grid(
            monthly_totals,
            month=month_sequence(extended_window),
            site=string_array(SITES),
        )
        .withColumns(
            {
                "change_usd": change,
                "accounts_effect_usd": after_accounts_usd - previous_usd,
                "frequency_effect_usd": after_frequency_usd - after_accounts_usd,
                "ticket_effect_usd": current_usd - after_frequency_usd,
                "unattributed_effect_usd": change - (current_usd - previous_usd),
            }
        )
        .filter(col("month") >= lit(window.months[0]))
        .withColumn("month", month_key("month"))
        .drop("attributed", "attributed_usd")
    )


def approval_and_refund_rates(operations: DataFrame, window: ReportWindow) -> DataFrame:
    """Compute approval rate, refunds, and gross and net volume by month, site and card type."""
    is_approved_purchase = is_purchase() & is_approved()
    is_approved_refund = is_refund() & is_approved()
    attempt_count = count_if(is_purchase())
    approved_count = count_if(is_approved_purchase)
    gross_usd = total(when(is_approved_purchase, col("amount_usd")))
    refund_usd = total(when(is_approved_refund, F.abs("amount_usd")))
    return aggregate_by_month(
        operations.filter(
            is_in_window("op_at", window) & (is_purchase() | is_refund())
        ),
        "op_at",
        ["site", "card_type"],
        attempt_count.alias("attempts"),
        approved_count.alias("approved"),
        percent(approved_count, attempt_count).alias("approval_pct"),
        count_if(is_approved_refund).alias("refunds"),
        gross_usd.alias("gross_usd"),
        refund_usd.alias("refund_usd"),
        (gross_usd - refund_usd).alias("net_usd"),
    )


def top_spenders(
    purchases: DataFrame, window: ReportWindow, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` accounts by volume per month and site, with their share of its total volume.

    Spark applies the rank filter in each task before the shuffle, avoiding a full sort of each month.
    The subtotal row is ranked ahead of the account rows, so both come from a single scan.
    """
    is_total = col("is_total")
    partition_spec = Window.partitionBy(*SITE_KEY)
    rank_spec = partition_spec.orderBy(
        is_total.desc(), desc("volume_usd"), "account_id"
    )
    return (
        approved_purchases(purchases, window)
        .filter(on_sites())
        .withColumn("month", month_of("op_at"))
        .groupingSets(
            [[*SITE_KEY, "account_id"], list(SITE_KEY)], *SITE_KEY, "account_id"
        )
        .agg(
            (grouping("account_id") == 1).alias("is_total"),
            count("*").alias("transactions"),
            total("amount_usd").alias("volume_usd"),
        )
        .filter(is_total | not_null("account_id"))
        .withColumn("place", row_number().over(rank_spec))
        .filter(col("place") <= top_n + 1)
        .withColumn(
            "share_pct", percent("volume_usd", first("volume_usd").over(rank_spec))
        )
        .filter(~is_total)
        .select(
            month_key("month").alias("month"),
            "site",
            (col("place") - 1).alias("position"),
            "account_id",
            "transactions",
            "volume_usd",
            "share_pct",
        )
    )


def spend_concentration(purchases: DataFrame, window: ReportWindow) -> DataFrame:
    """Compute each site's volume and cumulative share by decile of accounts with positive spend.

    Accounts with equal spend are interchangeable, so each distinct spend is ranked once and its
    accounts are allocated to the deciles that its rank range overlaps. Some deciles are absent
    for sites with fewer than ten accounts.
    """
    spend = col("spend_usd")
    spend_counts = (
        approved_purchases(purchases, window)
        .filter(on_sites() & not_null("account_id"))
        .groupBy("site", "account_id")
        .agg(F.sum("amount_usd").alias("spend_usd"))
        .filter(spend > 0)
        .groupBy("site", spend)
        .agg(count("*").alias("ties"))
    )
    ranked = with_rank_range(
        spend_counts, ["site"], -spend, amount_bucket(-spend), col("ties")
    )

    group_size = col("group_size")
    decile = col("decile")

    def rank_to_decile(rank_col: str) -> Column:
        return integer_divide((col(rank_col) - 1) * 10, group_size).cast("int") + 1

    def last_rank_in_decile(decile_number: Column) -> Column:
        return integer_divide(decile_number * group_size + 9, lit(10))

    overlap_end = least("last_rank", last_rank_in_decile(decile))
    overlap_start = greatest("first_rank", last_rank_in_decile(decile - 1) + 1)
    account_count = overlap_end - overlap_start + 1
    site_spec = Window.partitionBy("site")
    cumulative_share = percent(
        F.sum("volume_usd").over(site_spec.orderBy(decile)),
        F.sum("volume_usd").over(site_spec),
    )
    return (
        ranked.withColumn(
            "decile",
            explode(
                sequence(rank_to_decile("first_rank"), rank_to_decile("last_rank"))
            ),
        )
        .filter(account_count > 0)
        .groupBy("site", decile)
        .agg(
            total(account_count).alias("accounts"),
            F.sum(spend * account_count).alias("volume_usd"),
            F.min(spend).alias("min_spend_usd"),
        )
        .withColumn("cumulative_share_pct", cumulative_share)
    )
