"""Transition and cooldown analyses of repeat proposals to the same customer."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    lit,
    median,
    sort_array,
    struct,
    to_date,
    try_element_at,
    when,
)

from cardscope.domain import HISTORY_START
from cardscope.functions.columns import not_null
from cardscope.functions.dates import is_on_or_after, is_in_window
from cardscope.operators.grids import union_by_name
from cardscope.operators.history import CUSTOMER_KEY
from cardscope.operators.joins import days_after
from cardscope.operators.sequences import with_preceding_aggregates
from cardscope.operators.skew import HotKeys
from cardscope.periods import ReportWindow
from cardscope.plans.marts import aggregate_by_month


def _filter_identified_proposals(
    proposals: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    window = ReportWindow(start_date, end_date)
    return proposals.filter(
        not_null(*CUSTOMER_KEY) & is_in_window("created_at", window)
    )


def repeat_proposal_transitions(
    proposals: DataFrame, window: ReportWindow, history_start: date = HISTORY_START
) -> DataFrame:
    """Count product transitions between consecutive proposals per site, with the median gap in days.

    Proposals are deduplicated first. The previous proposal may predate the window.
    """
    proposal_history = _filter_identified_proposals(
        proposals, history_start, window.end
    )
    proposal_history = proposal_history.select(
        *CUSTOMER_KEY, "created_at", "product_id"
    )
    transitions = with_preceding_aggregates(
        proposal_history.distinct(),
        CUSTOMER_KEY,
        "created_at",
        ties=["product_id"],
        maxima={"previous": struct("created_at", "product_id")},
        hot=HotKeys(proposal_history, CUSTOMER_KEY),
    )
    # Gaps are whole days, so the date range bounds the number of distinct values `median` buffers.
    return (
        transitions.filter(
            is_on_or_after("created_at", window.start) & not_null("previous")
        )
        .groupBy(
            "site",
            col("previous.product_id").alias("from_product_id"),
            col("product_id").alias("to_product_id"),
        )
        .agg(
            count("*").alias("transitions"),
            count_distinct("customer_id").alias("customers"),
            median(days_after("previous.created_at", "created_at")).alias(
                "median_gap_days"
            ),
        )
    )


def proposal_cooldown(
    proposals: DataFrame,
    window: ReportWindow,
    cooldown_days: int = 90,
    history_start: date = HISTORY_START,
) -> DataFrame:
    """Count the proposals that a cooldown period would keep and suppress, per month and site.

    Only kept proposals start a cooldown, so each decision depends on all earlier ones and each
    customer's dates are folded in chronological order. The fold runs over distinct dates rather
    than rows, so the date range bounds the array size.
    """

    def append_if_cooldown_elapsed(acc: Column, day: Column) -> Column:
        in_cooldown = datediff(day, try_element_at(acc, lit(-1))) < cooldown_days
        return when(in_cooldown, acc).otherwise(array_append(acc, day))

    proposal_history = _filter_identified_proposals(
        proposals, history_start, window.end
    )
    proposal_history = proposal_history.select(
        *CUSTOMER_KEY, to_date("created_at").alias("day")
    )
    kept_days = aggregate(
        sort_array("days"), array().cast("array<date>"), append_if_cooldown_elapsed
    )
    kept_proposals = (
        proposal_history.groupBy(*CUSTOMER_KEY)
        .agg(collect_set("day").alias("days"))
        .select("site", explode(kept_days).alias("day"), lit(True).alias("is_kept"))
    )
    # Every proposal appears once with a null `is_kept`; kept proposals appear again with it set.
    combined = union_by_name(
        proposal_history.select("site", "day"), kept_proposals
    ).filter(is_on_or_after("day", window.start))
    kept_count = count("is_kept")
    total_count = count_if(col("is_kept").isNull())
    return aggregate_by_month(
        combined,
        "day",
        ["site"],
        kept_count.alias("kept"),
        (total_count - kept_count).alias("suppressed"),
    )
