"""Entry points for running the models on a portfolio or a directory of Parquet tables.

Fitted models are published to `out_dir`, or to a new scratch directory, and loaded from there for
scoring. Each model is scored on the last quarter of the report window or on the period after it.
The scoring period is always held out from training.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cardscope.domain import EARLY_SPEND_DAYS, HISTORY_START
from cardscope.functions.dates import is_in_window
from cardscope.functions.numbers import cast_decimals_to_double
from cardscope.models import (
    conversion,
    daily_forecast,
    dormancy,
    early_spend,
    segments,
    uplift,
)
from cardscope.models.activity_projection import project_activity
from cardscope.models.unusual_operations import score_operations
from cardscope.periods import DEFAULT_RUN_DATE, ReportWindow, month_end
from cardscope.sources.readers import Data, Portfolio
from cardscope.storage.scratch import materialize, output_store


def _training_and_scoring_windows(run_date: date) -> tuple[ReportWindow, ReportWindow]:
    """Holds out the last complete quarter for scoring, with a one-month gap for training labels to mature."""
    scoring_window = ReportWindow.trailing(run_date, months=3)
    return ReportWindow(date.min, month_end(scoring_window.start, -2)), scoring_window


def activity_projection(
    spark: SparkSession, data: Data, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Projects each site's shares of idle, light and heavy accounts twelve months ahead."""
    window = ReportWindow.trailing(run_date)
    portfolio = Portfolio.of(spark, data).within(
        accounts=window.since(), purchases=window
    )
    return project_activity(portfolio.accounts, portfolio.purchases, window)


def spend_segments(
    spark: SparkSession,
    data: Data,
    run_date: date = DEFAULT_RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Clusters active accounts into four usage segments by frequency, ticket size and virtual-card use."""
    window = ReportWindow.trailing(run_date)
    usage = materialize(
        segments.usage(
            Portfolio.of(spark, data).within(purchases=window).purchases, window
        ),
        "usage",
    )
    if usage.isEmpty():
        return usage.withColumn("segment", lit(None).cast("int"))
    store = output_store(spark, out_dir, "models")
    segments.train(usage, store)
    return segments.assign(usage, store)


def early_spend_forecast(
    spark: SparkSession,
    data: Data,
    run_date: date = DEFAULT_RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Predicts the newest accounts' spend through day 30 from their first week."""
    portfolio, store = Portfolio.of(spark, data), output_store(spark, out_dir, "models")
    history_window = ReportWindow.trailing(run_date).since()
    portfolio = portfolio.within(
        accounts=history_window,
        purchases=history_window.widened(after=EARLY_SPEND_DAYS),
    )
    training_examples, scoring_examples = (
        early_spend.build_first_week_examples(
            portfolio.accounts, portfolio.purchases, issue_window
        )
        for issue_window in _training_and_scoring_windows(run_date)
    )
    early_spend.train(training_examples, store)
    return cast_decimals_to_double(early_spend.predict(scoring_examples, store))


def dormancy_scores(
    spark: SparkSession,
    data: Data,
    run_date: date = DEFAULT_RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Scores recently active accounts by the risk that they make no purchases in the next three months."""
    purchases = Portfolio.of(spark, data).purchases
    cutoff = ReportWindow.trailing(run_date).end
    store = output_store(spark, out_dir, "models")
    dormancy.train(purchases, cutoff, store)
    return dormancy.score(purchases, cutoff, store)


def conversion_scores(
    spark: SparkSession,
    data: Data,
    run_date: date = DEFAULT_RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Scores new prospects by the probability that they convert to a card within 30 days."""
    portfolio = Portfolio.of(spark, data)
    store = output_store(spark, out_dir, "models")
    training_window, scoring_window = _training_and_scoring_windows(run_date)
    portfolio = portfolio.within(proposals=scoring_window.since())
    offers = conversion.first_offers(
        portfolio.proposals, portfolio.holders, portfolio.accounts, scoring_window.end
    )
    offers = materialize(offers, "offer-outcomes")
    conversion.train(offers.filter(is_in_window("first_at", training_window)), store)
    return conversion.score(
        offers.filter(is_in_window("first_at", scoring_window)), store
    )


def transaction_forecast(
    spark: SparkSession, data: Data, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Forecasts each site's daily approved transactions for the four weeks after the window."""
    purchases = Portfolio.of(spark, data).purchases
    return daily_forecast.transaction_forecast(
        purchases, ReportWindow.trailing(run_date).end
    )


def purchase_anomaly_scores(spark: SparkSession, data: Data) -> DataFrame:
    """Computes an anomaly score for every card operation from its amount, hour, site and card type."""
    portfolio = Portfolio.of(spark, data)
    return cast_decimals_to_double(
        score_operations(portfolio.accounts, portfolio.purchases)
    )


def repeat_proposal_uplift(
    spark: SparkSession, data: Data, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Estimates the incremental accounts from repeat proposals, per site and product."""
    portfolio = Portfolio.of(spark, data)
    window = ReportWindow.trailing(run_date)
    portfolio = portfolio.within(proposals=window.since(HISTORY_START))
    return uplift.repeat_proposal_uplift(
        portfolio.proposals, portfolio.holders, portfolio.accounts, window
    )
