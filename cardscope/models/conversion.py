"""Predicts the probability that a customer takes a card within 30 days of their first proposal."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from cardscope.analytics.funnel import (
    CONVERSION_WINDOW_DAYS,
    get_site_issuances,
    add_outcome_flags,
)
from cardscope.domain import HISTORY_START, PRODUCT_NAMES, SITES
from cardscope.functions.columns import not_null
from cardscope.functions.dates import is_on_or_after, is_on_or_before
from cardscope.models.training import Features, one_hot, train_classifier, with_score
from cardscope.operators.accounts import nulls_last
from cardscope.operators.history import CUSTOMER_KEY
from cardscope.periods import ReportWindow
from cardscope.storage.scratch import materialize
from cardscope.storage.store import Store

MODEL = "conversion"


def first_offers(
    proposals: DataFrame,
    holders: DataFrame,
    accounts: DataFrame,
    end_date: date,
    history_start: date = HISTORY_START,
) -> DataFrame:
    """Return each (customer, site) pair's features as of its first proposal, with the `converted` label."""
    offer = struct(col("created_at").alias("first_at"), *nulls_last("product_id"))
    # A customer has one row per site here, so the window partitions stay small.
    earliest_across_sites = F.min("earliest_here").over(
        Window.partitionBy("customer_id")
    )
    customer_sites = (
        proposals.filter(
            not_null("customer_id") & is_on_or_before("created_at", end_date)
        )
        .groupBy(*CUSTOMER_KEY)
        .agg(
            F.min(when(is_on_or_after("created_at", history_start), offer)).alias(
                "offer"
            ),
            F.min("created_at").alias("earliest_here"),
        )
        .select(
            *CUSTOMER_KEY,
            "offer.first_at",
            "offer.product_id",
            (col("earliest_here") < col("offer.first_at")).alias("known_here"),
            (earliest_across_sites < col("offer.first_at")).alias("known_anywhere"),
        )
        .filter(not_null("site", "first_at"))
    )
    issuances = get_site_issuances(
        accounts,
        ReportWindow(history_start, end_date).widened(after=CONVERSION_WINDOW_DAYS),
    )
    return add_outcome_flags(
        materialize(customer_sites, "first-offers"),
        holders,
        issuances,
        converted=lit(True),
    )


def train(offers: DataFrame, store: Store) -> None:
    """Train and publish a model. Expects `first_offers` rows whose 30-day conversion window has closed."""
    train_classifier(store, MODEL, offers, _features(), "converted")


def score(offers: DataFrame, store: Store) -> DataFrame:
    return with_score(store, MODEL, offers, _features()).select(
        *CUSTOMER_KEY, "converted", "score"
    )


def _features() -> Features:
    return {
        "known_here": col("known_here"),
        "known_anywhere": col("known_anywhere"),
        **one_hot("product_id", PRODUCT_NAMES),
        **one_hot("site", SITES),
    }
