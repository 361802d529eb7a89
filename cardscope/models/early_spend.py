"""Predicts an account's spend through day 30 from its first week."""

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expm1, greatest, lit, log1p, when

from cardscope.domain import EARLY_SPEND_DAYS, PRODUCT_NAMES
from cardscope.functions.columns import total
from cardscope.functions.dates import is_in_window
from cardscope.models.training import (
    Features,
    apply_model,
    fit_supervised,
    one_hot,
    publish_model,
)
from cardscope.operators.accounts import original_accounts
from cardscope.operators.spend import daily_spend, join_early_spend
from cardscope.periods import ReportWindow
from cardscope.storage.store import Store

MODEL = "early_spend"
FIRST_WEEK_DAYS = 7


def build_first_week_examples(
    accounts: DataFrame, purchases: DataFrame, issue_window: ReportWindow
) -> DataFrame:
    """Builds first-week features and the label `actual_usd` for each account issued in the window."""
    day_number = col("day_number")

    def in_first_week(column: str) -> Column:
        return when(day_number <= FIRST_WEEK_DAYS, col(column))

    new_accounts = original_accounts(accounts).filter(
        is_in_window("issue_date", issue_window)
    )
    spend = daily_spend(purchases, issue_window.widened(after=EARLY_SPEND_DAYS))
    return (
        join_early_spend(new_accounts, spend, EARLY_SPEND_DAYS)
        .groupBy("account_id", "product_id")
        .agg(
            total(in_first_week("spend_usd")).alias("first_week_usd"),
            total(in_first_week("transactions")).alias("transactions"),
            count(in_first_week("day_number")).alias("active_days"),
            F.max(in_first_week("day_number")).alias("last_active_day"),
            total("spend_usd").alias("actual_usd"),
        )
    )


def train(examples: DataFrame, store: Store) -> None:
    """Fits and publishes a ridge regression, using a log scale to limit the influence of outliers."""
    estimator = LinearRegression(solver="normal", regParam=0.01)
    model = fit_supervised(estimator, examples, _features(), _log_usd("actual_usd"))
    publish_model(store, MODEL, model, _features())


def predict(examples: DataFrame, store: Store) -> DataFrame:
    """Predicts typical spend as `predicted_usd`, with first-week spend as the lower bound."""
    scored = apply_model(store, MODEL, LinearRegressionModel, examples, _features())
    predicted = expm1(greatest("prediction", _log_usd("first_week_usd")))
    return scored.select(
        "account_id", "first_week_usd", "actual_usd", predicted.alias("predicted_usd")
    )


def _log_usd(column: str) -> Column:
    return log1p(greatest(col(column).cast("double"), lit(0)))


def _features() -> Features:
    return {
        "has_spent": col("first_week_usd") > 0,
        "spend": _log_usd("first_week_usd"),
        "transactions": log1p("transactions"),
        "active_days": col("active_days"),
        "last_active_day": col("last_active_day"),
        **one_hot("product_id", PRODUCT_NAMES),
    }
