"""Deterministic stratified sampling of accounts for ad hoc analysis."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, shiftright, struct, xxhash64

from cardscope.functions.columns import or_zero
from cardscope.functions.numbers import ratio, integer_divide
from cardscope.operators.accounts import original_accounts
from cardscope.operators.filters import approved_purchases
from cardscope.operators.ranking import with_rank_range
from cardscope.periods import ReportWindow

# Each stratum is split into 2^12 buckets for ranking, using the leading bits of the account hash.
_BAND_BITS = 12


def sample_account_panel(
    accounts: DataFrame,
    purchases: DataFrame,
    window: ReportWindow,
    downsample_factor: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Sample exactly ceil(n / `downsample_factor`) of the n accounts in each (site, product) stratum.

    Accounts with the lowest seeded hashes are selected, so the sample is reproducible. `weight` is the
    number of accounts each sampled account represents; `transactions` counts its approved purchases in the window.
    """
    account_hash = xxhash64(lit(seed), "account_id")
    sample_size = integer_divide(
        col("group_size") + (downsample_factor - 1), lit(downsample_factor)
    )
    panel = with_rank_range(
        original_accounts(accounts).select("account_id", "site", "product_id"),
        ["site", "product_id"],
        value=struct(account_hash, "account_id"),
        band=shiftright(account_hash, 64 - _BAND_BITS),
        weight=lit(1),
        keep=col("first_rank") <= sample_size,
    )
    transaction_counts = (
        approved_purchases(purchases, window).groupBy("account_id").count()
    )
    return panel.join(transaction_counts, "account_id", "left").select(
        "account_id",
        "site",
        "product_id",
        ratio("group_size", sample_size).alias("weight"),
        or_zero("count").alias("transactions"),
    )
