"""Segments active accounts using k-means on frequency, ticket size and virtual-card use."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, ln, log1p

from cardscope.functions.columns import not_null
from cardscope.functions.numbers import ratio
from cardscope.models.training import (
    Features,
    apply_model,
    feature_vector,
    publish_model,
)
from cardscope.operators.filters import approved_purchases
from cardscope.periods import ReportWindow
from cardscope.storage.store import Store

MODEL = "segments"


def usage(purchases: DataFrame, window: ReportWindow) -> DataFrame:
    """Computes the three usage features for every account with approved purchases in the window.

    Rows are sorted within partitions so that centroid initialization is reproducible.
    """
    purchase_count = count("*")
    spend = greatest(F.sum("amount_usd"), lit(0))
    return (
        approved_purchases(purchases, window)
        .filter(not_null("account_id"))
        .groupBy("account_id")
        .agg(
            ln(purchase_count).alias("log_count"),
            log1p(ratio(spend, purchase_count)).alias("log_ticket"),
            ratio(count_if(col("card_type") == "virtual"), purchase_count).alias(
                "virtual_share"
            ),
        )
        .sortWithinPartitions("account_id")
    )


def train(
    account_usage: DataFrame, store: Store, num_segments: int = 4, seed: int = 0
) -> None:
    """Fits and publishes a standardization and k-means pipeline on the output of `usage`."""
    scaler = StandardScaler(inputCol="features", outputCol="scaled", withMean=True)
    # The default block solver fails when there are fewer distinct rows than segments.
    kmeans = KMeans(
        featuresCol="scaled",
        predictionCol="segment",
        k=num_segments,
        seed=seed,
        tol=0.01,
        solver="row",
    )
    vectors = account_usage.select(feature_vector(_features()).alias("features"))
    publish_model(
        store, MODEL, Pipeline(stages=[scaler, kmeans]).fit(vectors), _features()
    )


def assign(account_usage: DataFrame, store: Store) -> DataFrame:
    """Assigns each row from `usage` to the `segment` with the nearest stored centroid."""
    assigned = apply_model(store, MODEL, PipelineModel, account_usage, _features())
    return assigned.select(*account_usage.columns, "segment")


def _features() -> Features:
    return {name: col(name) for name in ("log_count", "log_ticket", "virtual_share")}
