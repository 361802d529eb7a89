"""Customer conversion funnel from proposal to card issuance and activation."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    bool_or,
    col,
    count,
    count_if,
    lit,
    struct,
    when,
)

from cardscope.domain import EARLY_SPEND_DAYS, HISTORY_START
from cardscope.functions.columns import explode_rows, not_null
from cardscope.functions.dates import is_in_window, day_bucket
from cardscope.functions.numbers import percent
from cardscope.operators.accounts import original_accounts, primary_holders
from cardscope.operators.grids import union_by_name
from cardscope.operators.history import CUSTOMER_KEY, prospects
from cardscope.operators.joins import days_after
from cardscope.operators.sequences import with_preceding_aggregates
from cardscope.operators.skew import HotKeys, salted_join
from cardscope.operators.spend import daily_issuance, daily_spend, join_early_spend
from cardscope.periods import ReportWindow
from cardscope.plans.marts import aggregate_by_month
from cardscope.storage.scratch import materialize

# A prospect converts if a card is issued 0 to this many days (inclusive) after the first proposal.
CONVERSION_WINDOW_DAYS = 30


def get_site_issuances(accounts: DataFrame, window: ReportWindow) -> DataFrame:
    """Return the distinct (account, site, `issue_date`) rows in the window, excluding nulls."""
    return daily_issuance(
        accounts.filter(not_null("account_id", "site")), window, ["site"]
    ).drop("copies")


def add_outcome_flags(
    candidates: DataFrame, holders: DataFrame, issuances: DataFrame, **outcomes: Column
) -> DataFrame:
    """Add a boolean column per outcome, true if any qualifying issuance meets its condition.

    An issuance qualifies if it is on the prospect's site, falls 0 to `CONVERSION_WINDOW_DAYS` days
    after `first_at`, and belongs to an account on which the customer is a primary holder.

    Dates are grouped into buckets the size of the conversion window, so each window overlaps at
    most two consecutive buckets. Only an account's last issuance in the first bucket and first
    issuance in the second need checking. Each holder therefore joins to one row per account
    instead of fanning out to all of its issuances.
    """
    bucket = day_bucket("issue_date", CONVERSION_WINDOW_DAYS + 1)
    bucket_rows = explode_rows(
        {"block": bucket - offset, "is_next": lit(offset == 1)} for offset in (0, 1)
    )
    issue_date = col("issue_date")
    is_next = col("is_next")
    boundary_aggs = [
        struct(
            F.max(when(condition & ~is_next, issue_date)).alias("last"),
            F.min(when(condition & is_next, issue_date)).alias("next"),
        ).alias(outcome)
        for outcome, condition in outcomes.items()
    ]
    bucket_keys = ["account_id", "site", "block"]
    bucket_bounds = (
        issuances.select("*", bucket_rows).groupBy(*bucket_keys).agg(*boundary_aggs)
    )

    def any_in_conversion_window(outcome: str) -> Column:
        days_to_last, days_to_next = (
            days_after("first_at", f"{outcome}.{field}") for field in ("last", "next")
        )
        return bool_or(
            (days_to_last >= 0) | (days_to_next <= CONVERSION_WINDOW_DAYS)
        ).alias(outcome)

    owners = primary_holders(holders)
    candidate_accounts = salted_join(
        owners, candidates.select(*CUSTOMER_KEY, "first_at"), ["customer_id"]
    )
    candidate_accounts = candidate_accounts.withColumn(
        "block", day_bucket("first_at", CONVERSION_WINDOW_DAYS + 1)
    )
    outcome_flags = (
        salted_join(
            candidate_accounts,
            bucket_bounds,
            bucket_keys,
            hot=HotKeys(owners, ["account_id"]),
        )
        .groupBy(*CUSTOMER_KEY)
        .agg(*map(any_in_conversion_window, outcomes))
    )
    return candidates.join(outcome_flags, list(CUSTOMER_KEY), "left").fillna(
        False, list(outcomes)
    )


def conversion_funnel(
    proposals: DataFrame,
    holders: DataFrame,
    accounts: DataFrame,
    purchases: DataFrame,
    window: ReportWindow,
) -> DataFrame:
    """Count prospects, conversions (card issued) and activations (card used) per month and site.

    Unlike the adoption rate, this tracks the same customers through all three stages.
    """
    issuance_window = window.widened(after=CONVERSION_WINDOW_DAYS)
    spend = daily_spend(purchases, issuance_window.widened(after=EARLY_SPEND_DAYS))
    issuances = join_early_spend(
        get_site_issuances(accounts, issuance_window), spend, EARLY_SPEND_DAYS
    )
    stages = {"converted": lit(True), "activated": not_null("op_date")}
    funnel = aggregate_by_month(
        add_outcome_flags(prospects(proposals, window), holders, issuances, **stages),
        "first_at",
        ["site"],
        count("*").alias("prospects"),
        count_if("converted").alias("converted"),
        count_if("activated").alias("activated"),
    )
    return funnel.withColumn("conversion_pct", percent("converted", "prospects"))


def issuance_attribution(
    proposals: DataFrame,
    holders: DataFrame,
    accounts: DataFrame,
    window: ReportWindow,
    history_start: date = HISTORY_START,
) -> DataFrame:
    """Attribute each new account to its owner's latest proposal on that site, at or before issuance.

    The owner is the primary holder with the lowest customer ID. Timestamp ties between proposals
    are broken by lowest product ID, nulls last. This is an as-of join: accounts and proposals are
    unioned into one timeline per customer, which avoids joining an account to every proposal of
    its owner.
    """
    owners = (
        primary_holders(holders)
        .groupBy("account_id")
        .agg(F.min("customer_id").alias("customer_id"))
    )
    issued = original_accounts(accounts).filter(is_in_window("issue_date", window))
    issued = issued.join(owners, "account_id", "left").select(
        "account_id", *CUSTOMER_KEY, "created_at"
    )
    issued = materialize(issued, "owned-accounts")
    keyed_accounts = issued.filter(not_null(*CUSTOMER_KEY))
    proposal_history = proposals.filter(
        not_null(*CUSTOMER_KEY)
        & is_in_window("created_at", ReportWindow(history_start, window.end))
    ).select(*CUSTOMER_KEY, "created_at", "product_id")

    is_proposal = col("account_id").isNull()
    product_id = col("product_id")
    # Bitwise NOT reverses the ID sort order, so the max struct has the lowest product ID on a tie.
    proposal_struct = struct(
        "created_at", bitwise_not(product_id).alias("precedence"), product_id
    )
    timeline = with_preceding_aggregates(
        union_by_name(proposal_history.distinct(), keyed_accounts),
        CUSTOMER_KEY,
        "created_at",
        ties=[~is_proposal],
        sums={"proposals_before": is_proposal.cast("long")},
        maxima={"credited": when(is_proposal, proposal_struct)},
        hot=HotKeys(union_by_name(proposal_history, keyed_accounts), CUSTOMER_KEY),
    )
    null_key_accounts = issued.filter(~not_null(*CUSTOMER_KEY)).withColumn(
        "proposals_before", lit(0)
    )
    return union_by_name(timeline.filter(~is_proposal), null_key_accounts).select(
        "account_id",
        "customer_id",
        "proposals_before",
        col("credited.created_at").alias("proposal_at"),
        col("credited.product_id").alias("proposal_product_id"),
        days_after("credited.created_at", "created_at").alias("days_to_issue"),
    )
