"""Compute the six headline KPIs for many filter combinations in a single pass over the marts."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    col,
    explode,
    explode_outer,
    lit,
)

from cardscope.domain import ALL, CARD_TYPES, PRODUCT_NAMES, SITES
from cardscope.functions.columns import or_zero, total
from cardscope.functions.numbers import number_or_zero, ratio
from cardscope.operators.filters import on_sites, with_month_text
from cardscope.operators.grids import (
    explode_month_ranges,
    union_by_name,
    string_array,
    zero_fill_grid,
)
from cardscope.periods import ReportWindow
from cardscope.plans.reports import COUNT_KPIS, PROPOSAL_KPIS

# Store the mean rate as a sum and a count so that every measure is additive.
_MEASURES = (*COUNT_KPIS, "volume_usd", "rate_total", "rates")


def kpi_cells(
    first_vs_repeat: DataFrame,
    monthly_issuance: DataFrame,
    monthly_volume: DataFrame,
    adoption_rate: DataFrame,
) -> DataFrame:
    """Union four marts into one fact table. `filtered_by` names the dimension filter that applies to a row."""

    def select_measures(mart: DataFrame, dimension: str, *measures: str) -> DataFrame:
        numeric_cols = [number_or_zero(measure).alias(measure) for measure in measures]
        filtered_by = lit(dimension).alias("filtered_by")
        return with_month_text(mart).select(
            "month", "site", filtered_by, dimension, *numeric_cols
        )

    rate = number_or_zero("adoption_pct")
    return union_by_name(
        select_measures(first_vs_repeat, "product_name", *PROPOSAL_KPIS),
        select_measures(monthly_issuance, "product_name", "issued"),
        select_measures(monthly_volume, "card_type", "volume_usd"),
        with_month_text(adoption_rate)
        .filter(rate > 0)
        .select("month", "site", rate.alias("rate_total"), lit(1).alias("rates")),
    )


def kpis_per_slice(kpi_facts: DataFrame, slices: DataFrame) -> DataFrame:
    """Compute the headline KPIs for each `slice_id` in a table of slice definitions.

    Months are compared as strings, and a null bound is open-ended. A null or "all" product or card
    type disables that filter. Slices with no matching rows get zeros. Neither side of the join grows
    with the source tables: the fact table is bounded by month and dimension cardinality.
    """
    slice_sites = slices.select(
        "slice_id",
        "month_from",
        "month_to",
        explode_outer(array_distinct("sites")).alias("chosen_site"),
        coalesce("product_name", lit(ALL)).alias("chosen_product"),
        coalesce("card_type", lit(ALL)).alias("chosen_card"),
    )
    month = col("month")
    join_condition = (
        (col("site") == col("chosen_site"))
        & month.between(coalesce("month_from", month), coalesce("month_to", month))
        & _matches_filter("product_name", col("chosen_product"))
        & _matches_filter("card_type", col("chosen_card"))
    )
    return (
        slice_sites.join(kpi_facts, join_condition, "left")
        .groupBy("slice_id")
        .agg(*_kpi_aggregates())
    )


def kpis_for_all_filter_combinations(
    kpi_facts: DataFrame, window: ReportWindow
) -> DataFrame:
    """Compute the headline KPIs for every combination of sites, month range, product and card type.

    To avoid a cross join, each row is exploded into the filter combinations it contributes to.
    Products and card types are expanded first, which yields a fixed-size intermediate table.
    """
    filter_options = {
        "product_name": string_array([ALL, *PRODUCT_NAMES.values()]),
        "card_type": string_array([ALL, *CARD_TYPES]),
    }
    in_scope = kpi_facts.filter(on_sites() & col("month").isin(window.month_keys))
    for dimension, values in filter_options.items():
        in_scope = in_scope.withColumn(
            dimension, explode(_matching_filter_values(dimension, values))
        )
    per_site_and_month = zero_fill_grid(
        in_scope.select("month", "site", *filter_options, *_MEASURES),
        month=string_array(window.month_keys),
        site=string_array(SITES),
        **filter_options,
    )

    site_sets = array(
        *[
            string_array(s)
            for size in range(len(SITES))
            for s in combinations(SITES, size + 1)
        ]
    )
    sets_with_site = F.filter(
        site_sets, lambda sites: array_contains(sites, col("site"))
    )
    return (
        explode_month_ranges(per_site_and_month, window)
        .withColumn("sites", explode(sets_with_site))
        .groupBy(
            array_join("sites", ",").alias("sites"),
            "month_from",
            "month_to",
            *filter_options,
        )
        .agg(*_kpi_aggregates())
    )


def _matches_filter(dimension: str, filter_value: Column) -> Column:
    skip_filter = ~col("filtered_by").eqNullSafe(dimension)
    return skip_filter | (filter_value == ALL) | filter_value.eqNullSafe(col(dimension))


def _matching_filter_values(dimension: str, filter_values: Column) -> Column:
    return F.filter(filter_values, lambda value: _matches_filter(dimension, value))


def _kpi_aggregates() -> list[Column]:
    return [
        *[total(kpi).cast("long").alias(kpi) for kpi in COUNT_KPIS],
        total("volume_usd").alias("volume_usd"),
        or_zero(ratio(F.sum("rate_total"), F.sum("rates"))).alias("mean_adoption_pct"),
    ]
