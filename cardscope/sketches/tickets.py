"""Purchase amount quantiles and heavy-hitter accounts per site."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    get,
    lit,
    percentile_approx,
    pmod,
    xxhash64,
)

from cardscope.functions.columns import not_null
from cardscope.operators.filters import approved_purchases, on_sites
from cardscope.periods import ReportWindow
from cardscope.plans.marts import VOLUME_KEY, aggregate_by_month

QUANTILES = {"p50_usd": 0.5, "p90_usd": 0.9, "p99_usd": 0.99}
_COUNTERS_PER_SITE = 8192


def ticket_quantiles(
    purchases: DataFrame, window: ReportWindow, accuracy: int = 2000
) -> DataFrame:
    """Estimate amount quantiles at the volume mart's grain, with relative rank error up to 1 / `accuracy`."""
    amount = col("amount_usd").cast("double")
    aggregated = aggregate_by_month(
        approved_purchases(purchases, window).filter(not_null("amount_usd")),
        "op_at",
        ["site", "card_type"],
        count("*").alias("amounts"),
        percentile_approx(amount, list(QUANTILES.values()), accuracy).alias(
            "quantiles"
        ),
    )
    quantiles = [
        get("quantiles", position).alias(name)
        for position, name in enumerate(QUANTILES)
    ]
    return aggregated.select(*VOLUME_KEY, "amounts", *quantiles)


def heavy_hitter_accounts(
    purchases: DataFrame, window: ReportWindow, share_denominator: int = 200
) -> DataFrame:
    """Return accounts with at least 1 / `share_denominator` of a report site's transactions.

    The first pass counts transactions in a fixed number of hash buckets per site. A heavy hitter's bucket
    must also meet the threshold, and at most `share_denominator` buckets per site can, so the second pass
    counts only the accounts in those buckets. The result is exact without shuffling a row for every account.
    """
    bucket = pmod(xxhash64("account_id"), lit(_COUNTERS_PER_SITE)).alias("counter")
    bucketed_purchases = (
        approved_purchases(purchases, window)
        .filter(on_sites() & not_null("account_id"))
        .select("site", "account_id", bucket)
    )
    transaction_count = count("*").alias("transactions")
    meets_threshold = col("transactions") * share_denominator >= col(
        "site_transactions"
    )
    candidate_buckets = (
        bucketed_purchases.groupBy("site", "counter")
        .agg(transaction_count)
        .withColumn(
            "site_transactions", F.sum("transactions").over(Window.partitionBy("site"))
        )
        .filter(meets_threshold)
        .drop("transactions")
    )
    return (
        bucketed_purchases.join(broadcast(candidate_buckets), ["site", "counter"])
        .groupBy("site", "account_id")
        .agg(transaction_count, F.max("site_transactions").alias("site_transactions"))
        .filter(meets_threshold)
    )
