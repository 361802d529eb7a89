"""Scores recently active accounts by the risk that they make no purchases in the next three months."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    get,
    greatest,
    lit,
    log1p,
    size,
    when,
)

from cardscope.functions.columns import not_null, total
from cardscope.functions.dates import month_of, calendar_months_between
from cardscope.models.training import Features, train_classifier, with_score
from cardscope.operators.filters import approved_purchases
from cardscope.operators.joins import days_after
from cardscope.periods import ReportWindow, month_end, month_start
from cardscope.storage.store import Store

MODEL = "dormancy"
HORIZON_MONTHS = 3
TRAINING_QUARTERS = 4
# Lookback for monthly purchase counts. Older purchases only contribute to the lifetime features.
_MONTHS_IN_DETAIL = 12


def build_dormancy_examples(purchases: DataFrame, *cutoffs: date) -> DataFrame:
    """Builds one example per month-end cutoff and account with a purchase in the trailing three months.

    Features cover an account's full history. Only the label, `went_dormant`, uses data after the cutoff.
    """
    lookback_start = lit(month_start(min(cutoffs), -_MONTHS_IN_DETAIL))
    months_ago = calendar_months_between("month", "cutoff")

    def as_of_cutoff(column: str) -> Column:
        return when(months_ago >= 0, col(column))

    monthly_counts = [
        total(when(months_ago == lag, col("purchases")))
        for lag in range(_MONTHS_IN_DETAIL)
    ]
    return (
        approved_purchases(
            purchases, ReportWindow(date.min, month_end(max(cutoffs), HORIZON_MONTHS))
        )
        .filter(not_null("account_id"))
        .groupBy(
            "account_id", greatest(month_of("op_at"), lookback_start).alias("month")
        )
        .agg(
            F.min("op_at").alias("first_at"),
            F.max("op_at").alias("last_at"),
            F.count("*").alias("purchases"),
        )
        .withColumn("cutoff", explode(lit(list(cutoffs))))
        .groupBy("account_id", "cutoff")
        .agg(
            F.min(as_of_cutoff("first_at")).alias("first_at"),
            F.max(as_of_cutoff("last_at")).alias("last_at"),
            total(as_of_cutoff("purchases")).alias("purchases"),
            array(*monthly_counts).alias("latest_months"),
            (count_if(months_ago.between(-HORIZON_MONTHS, -1)) == 0).alias(
                "went_dormant"
            ),
        )
        .filter(calendar_months_between("last_at", "cutoff") < HORIZON_MONTHS)
        .withColumn("days_idle", days_after("last_at", "cutoff"))
    )


def train(
    purchases: DataFrame, cutoff: date, store: Store, quarters: int = TRAINING_QUARTERS
) -> None:
    """Trains on all accounts in the latest `quarters` whose labels are known by `cutoff`, and publishes the model.

    The default covers one full seasonal cycle.
    """
    examples = build_dormancy_examples(
        purchases,
        *(month_end(cutoff, -HORIZON_MONTHS * (n + 1)) for n in range(quarters)),
    )
    train_classifier(store, MODEL, examples, _features(), "went_dormant")


def score(purchases: DataFrame, cutoff: date, store: Store) -> DataFrame:
    """Returns each recently active account's `score` and its label based on the data available so far."""
    scored = with_score(
        store, MODEL, build_dormancy_examples(purchases, cutoff), _features()
    )
    return scored.select("account_id", "went_dormant", "score")


def _features() -> Features:
    days_idle = col("days_idle")
    days_active = days_after("first_at", "last_at")
    monthly_counts = col("latest_months")
    return {
        "days_idle": days_idle,
        "log_days_idle": log1p(days_idle),
        # Expected number of purchases during the idle period at the account's historical rate.
        "purchases_missed": log1p(days_idle * col("purchases") / (days_active + 30)),
        "purchases": log1p("purchases"),
        "days_active": log1p(days_active),
        "active_months": size(F.filter(monthly_counts, lambda count: count > 0)),
        **{
            f"month_{lag}": log1p(get(monthly_counts, lag))
            for lag in range(HORIZON_MONTHS)
        },
    }
