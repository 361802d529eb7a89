"""Approximate distinct account and customer counts using mergeable HyperLogLog (HLL) sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
)

from cardscope.domain import ALL, CARD_TYPES, SITES
from cardscope.functions.columns import or_zero, total
from cardscope.functions.dates import is_in_window
from cardscope.operators.filters import approved_purchases, on_sites
from cardscope.operators.grids import (
    build_grid,
    explode_month_ranges,
    union_by_name,
    string_array,
)
from cardscope.periods import ReportWindow
from cardscope.plans.marts import VOLUME_KEY, aggregate_by_month

# 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
SKETCH_BITS = 14


def account_sketches(purchases: DataFrame, window: ReportWindow) -> DataFrame:
    """Count approved purchases and build an HLL sketch of account IDs per month, report site and card type."""
    return aggregate_by_month(
        approved_purchases(purchases, window).filter(on_sites()),
        "op_at",
        ["site", "card_type"],
        count("*").alias("transactions"),
        hll_sketch_agg("account_id", SKETCH_BITS).alias("sketch"),
    )


def active_accounts(sketches: DataFrame) -> DataFrame:
    """Estimate active accounts for every group and subtotal; "all" marks a rolled-up dimension."""
    card_type = col("card_type")
    dimensions = {
        "month": col("month"),
        "site": col("site"),
        "card_type": when(card_type.isin(*CARD_TYPES), card_type),
    }
    for dimension, value in dimensions.items():
        sketches = sketches.withColumn(dimension, _explode_with_all(value))
    return sketches.groupBy(*VOLUME_KEY).agg(
        total("transactions").alias("transactions"),
        _estimate_distinct_count().alias("active_accounts"),
    )


def customer_sketches(proposals: DataFrame, window: ReportWindow) -> DataFrame:
    """Count proposals and build an HLL sketch of customer IDs per month and report site."""
    return aggregate_by_month(
        proposals.filter(is_in_window("created_at", window) & on_sites()),
        "created_at",
        ["site"],
        count("*").alias("proposals"),
        hll_sketch_agg("customer_id", SKETCH_BITS).alias("sketch"),
    )


def customer_reach(sketches: DataFrame, window: ReportWindow) -> DataFrame:
    """Estimate distinct customers reached for every month range in the window, per site and for "all"."""
    month_site_grid = build_grid(
        sketches.sparkSession,
        month=string_array(window.month_keys),
        site=string_array(SITES),
    )
    return (
        explode_month_ranges(union_by_name(sketches, month_site_grid), window)
        .withColumn("site", _explode_with_all(col("site")))
        .groupBy("site", "month_from", "month_to")
        .agg(
            total("proposals").alias("proposals"),
            _estimate_distinct_count().alias("customers"),
        )
    )


def _explode_with_all(value: Column) -> Column:
    return explode(array_compact(array(value, lit(ALL))))


def _estimate_distinct_count() -> Column:
    return or_zero(hll_sketch_estimate(hll_union_agg("sketch")))
