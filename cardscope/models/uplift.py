"""Estimates the incremental first-card conversions from repeat proposals.

Comparing customers with and without a repeat proposal would introduce immortal time bias: a customer
must remain unconverted long enough to receive one. The unit of analysis is therefore the customer-day.
Each day on which a prospect has no card yet is either exposed (within 30 days after a repeat
proposal) or unexposed. Unexposed days give the baseline conversion rate per site, product and time
since the first proposal. The uplift is the number of conversions on exposed days above that baseline.

This is an observational estimate. It is causal only if, within those strata, repeats do not target
customers who were about to convert anyway, and it includes conversions that were only brought forward.
"""

from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    datediff,
    greatest,
    lead,
    least,
    lit,
    sqrt,
    to_date,
    when,
)

from cardscope.analytics.funnel import CONVERSION_WINDOW_DAYS
from cardscope.domain import HISTORY_START
from cardscope.functions.columns import explode_rows, not_null, or_zero, total
from cardscope.functions.dates import is_in_window, month_of
from cardscope.functions.labels import add_product_names
from cardscope.functions.numbers import percent, ratio
from cardscope.operators.accounts import primary_holders
from cardscope.operators.grids import union_by_name
from cardscope.operators.history import CUSTOMER_KEY
from cardscope.operators.skew import salted_join
from cardscope.periods import ReportWindow

# Stratum boundaries in days since the first proposal; the conversion rate falls fastest early on.
_AGE_BOUNDS = (0, 3, 7, 14, 21, 31, 61, 121, 366, 10**6)


def repeat_proposal_uplift(
    proposals: DataFrame,
    holders: DataFrame,
    accounts: DataFrame,
    window: ReportWindow,
    history_start: date = HISTORY_START,
) -> DataFrame:
    """Estimates `additional_accounts` in the window and its standard error, per site and offered product.

    `repeat_offers` counts the days on which a customer without a card received a repeat proposal.
    Strata with no unexposed days across the site have no baseline and contribute no uplift.
    """
    offers = proposals.filter(
        is_in_window("created_at", ReportWindow(history_start, window.end))
    )
    strata = _aggregate_by_stratum(
        _exposure_intervals(offers, _first_cards(holders, accounts)), window
    )

    site_age_window = Window.partitionBy("site", "age_from")
    has_stratum_baseline = col("quiet_days") > 0
    baseline_days, baseline_cards = (
        when(has_stratum_baseline, col(column)).otherwise(
            F.sum(column).over(site_age_window)
        )
        for column in ("quiet_days", "quiet_cards")
    )
    scale = ratio("exposed_days", baseline_days)
    observed = col("exposed_cards")
    uplift = F.sum("exposed_cards") - F.sum("expected")
    return add_product_names(
        strata.withColumns(
            {
                "expected": coalesce(baseline_cards * scale, observed),
                "variance": or_zero(observed + baseline_cards * scale**2),
            }
        )
        .groupBy("site", "product_id")
        .agg(
            total("repeat_offers").alias("repeat_offers"),
            total("exposed_days").alias("exposed_days"),
            total("exposed_cards").alias("accounts_after_repeat"),
            F.sum("expected").alias("expected_accounts"),
            uplift.alias("additional_accounts"),
            sqrt(F.sum("variance")).alias("standard_error"),
            percent(uplift, F.sum("repeat_offers")).alias("additional_per_100_offers"),
        )
        .filter(col("exposed_days") > 0)
    )


def _first_cards(holders: DataFrame, accounts: DataFrame) -> DataFrame:
    issue_dates = (
        accounts.filter(not_null("account_id", "site", "created_at"))
        .groupBy("account_id", "site")
        .agg(to_date(F.min("created_at")).alias("card_day"))
    )
    customer_cards = salted_join(primary_holders(holders), issue_dates, ["account_id"])
    return customer_cards.select(*CUSTOMER_KEY, "card_day")


def _exposure_intervals(offers: DataFrame, cards: DataFrame) -> DataFrame:
    """Builds one interval per customer and proposal date, ending at the next proposal or the first card.

    Rows are aggregated by day first, so each customer's window partition is bounded by the number of days.
    """
    dated_offers = offers.filter(not_null(*CUSTOMER_KEY)).withColumn(
        "day", to_date("created_at")
    )
    customer_window = Window.partitionBy(*CUSTOMER_KEY)
    return (
        union_by_name(dated_offers, cards)
        .groupBy(*CUSTOMER_KEY, "day")
        .agg(
            F.min("product_id").alias("product_id"), F.min("card_day").alias("card_day")
        )
        .withColumns(
            {
                "first_day": F.min("day").over(customer_window),
                "card_day": F.min("card_day").over(customer_window),
                "next_day": lead("day").over(customer_window.orderBy("day")),
            }
        )
        .filter(col("day") <= coalesce("card_day", "day"))
    )


def _aggregate_by_stratum(intervals: DataFrame, window: ReportWindow) -> DataFrame:
    """Counts exposed and unexposed days in the window, and the conversions on each, per stratum."""

    def age(day: Column | str) -> Column:
        return datediff(day, "first_day")

    def count_days(start: Column, end: Column) -> Column:
        return greatest(end - start + 1, lit(0))

    is_repeat = month_of("day") > month_of("first_day")
    age_buckets = explode_rows(
        {"age_from": lit(low), "age_to": lit(high - 1)}
        for low, high in pairwise(_AGE_BOUNDS)
    )
    start_age = greatest(age("day"), age(lit(window.start)), "age_from")
    end_age = least(
        age("next_day") - 1, age("card_day"), age(lit(window.end)), "age_to"
    )
    exposed_until = when(is_repeat, age("day") + CONVERSION_WINDOW_DAYS).otherwise(-1)
    split_intervals = (
        intervals.select("*", age_buckets)
        .withColumns(
            {"first": start_age, "last": end_age, "exposed_until": exposed_until}
        )
        .filter(col("first") <= col("last"))
    )

    start_age = col("first")
    end_age = col("last")
    exposed_until = col("exposed_until")
    ends_in_conversion = age("card_day") == end_age
    return split_intervals.groupBy("site", "product_id", "age_from").agg(
        count_if(is_repeat & (age("day") == start_age)).alias("repeat_offers"),
        F.sum(count_days(start_age, least(end_age, exposed_until))).alias(
            "exposed_days"
        ),
        F.sum(count_days(greatest(start_age, exposed_until + 1), end_age)).alias(
            "quiet_days"
        ),
        count_if(ends_in_conversion & (end_age <= exposed_until)).alias(
            "exposed_cards"
        ),
        count_if(ends_in_conversion & (end_age > exposed_until)).alias("quiet_cards"),
    )
