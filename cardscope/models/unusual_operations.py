"""Computes anomaly scores for card operations relative to their account's history.

Amount, hour, site and card type each get a surprisal in nats: roughly, the negative log probability
of the value for that account. Each operation is compared with the account's other distinct
operations (leave-one-out), so neither an outlier nor its duplicates can mask it. Short histories
are smoothed with a prior based on the portfolio's distribution and the account's issuing site.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    floor,
    get,
    greatest,
    hour,
    lit,
    ln,
    log1p,
    signum,
    struct,
    try_divide,
    when,
)

from cardscope.functions.columns import not_null, or_zero
from cardscope.operators.accounts import original_accounts
from cardscope.operators.skew import HotKeys, salted_join
from cardscope.sources.schemas import OPERATION_COLUMNS
from cardscope.storage.scratch import materialize

# Weight of the portfolio prior, as a pseudo-count of operations.
_PRIOR_OPERATIONS = 5
_HOME_SITE_SHARE = 0.9
_MIN_VARIANCE = 0.01
_PARTS_OF_DAY = 8
_CATEGORIES = ("site", "card_type")
_SUM_COLUMNS = (
    "amounts",
    "total",
    "squares",
    "hours",
    *(f"{category}s" for category in _CATEGORIES),
)


def score_operations(accounts: DataFrame, operations: DataFrame) -> DataFrame:
    """Returns every operation with four surprisals, their sum as `score`, and the top contributor as `main_reason`.

    Null values score 0. Operations without an account are compared with the portfolio only.
    """
    operations = operations.select(*OPERATION_COLUMNS)
    cell_stats = materialize(
        operations.distinct()
        .groupBy("account_id", *_CATEGORIES)
        .agg(*_profile_aggregates()),
        "habits",
    )
    # A struct join key is null-safe, so every operation matches its profile row.
    keyed = operations.withColumn("cell", struct("account_id", *_CATEGORIES))
    enriched = salted_join(
        keyed,
        _build_account_profiles(cell_stats, accounts),
        ["cell"],
        hot=HotKeys(keyed, ["cell"]),
    )
    enriched = enriched.withColumn(
        "portfolio", cell_stats.agg(_totals_struct(F.sum)).scalar()
    )

    surprisals = {
        "amount": _amount_surprisal(),
        "hour": _hour_surprisal(),
        **{c: _category_surprisal(c) for c in _CATEGORIES},
    }
    scores = {reason: col(f"{reason}_score") for reason in surprisals}
    scored_reasons = [
        struct(s.alias("score"), lit(reason).alias("reason"))
        for reason, s in scores.items()
    ]
    return enriched.select(
        *OPERATION_COLUMNS,
        *[or_zero(s).alias(f"{reason}_score") for reason, s in surprisals.items()],
    ).withColumns(
        {"score": sum(scores.values()), "main_reason": greatest(*scored_reasons).reason}
    )


def _log_amount() -> Column:
    return signum("amount_usd") * log1p(F.abs("amount_usd"))


def _part_of_day() -> Column:
    return floor(hour("op_at") * _PARTS_OF_DAY / 24).cast("int")


def _profile_aggregates() -> list[Column]:
    amount = _log_amount()
    return [
        count("*").alias("operations"),
        count(amount).alias("amounts"),
        F.sum(amount).alias("total"),
        F.sum(amount * amount).alias("squares"),
        count("op_at").alias("hours"),
        *[count(category).alias(f"{category}s") for category in _CATEGORIES],
        *[
            count_if(_part_of_day() == part).alias(f"part_{part}")
            for part in range(_PARTS_OF_DAY)
        ],
    ]


def _totals_struct(sum_fn: Callable[[str], Column]) -> Column:
    part_counts = array(*[sum_fn(f"part_{part}") for part in range(_PARTS_OF_DAY)])
    return struct(
        *[sum_fn(name).alias(name) for name in _SUM_COLUMNS],
        part_counts.alias("parts_of_day"),
    )


def _build_account_profiles(cell_stats: DataFrame, accounts: DataFrame) -> DataFrame:
    """Returns account totals and category frequencies for each combination of account, site and card type."""

    def sum_over_account(column: str, *extra_keys: str) -> Column:
        return when(
            not_null("account_id"),
            F.sum(column).over(Window.partitionBy("account_id", *extra_keys)),
        )

    profiles = cell_stats
    for category in _CATEGORIES:
        portfolio_counts = cell_stats.groupBy(category).agg(
            F.sum("operations").alias(f"portfolio_{category}")
        )
        profiles = profiles.join(
            materialize(portfolio_counts, "values"), category, "left"
        )
    home_sites = original_accounts(accounts).select(
        "account_id", col("site").alias("home")
    )
    return profiles.join(home_sites, "account_id", "left").select(
        struct("account_id", *_CATEGORIES).alias("cell"),
        "home",
        _totals_struct(sum_over_account).alias("own"),
        *[
            sum_over_account("operations", category).alias(f"own_{category}")
            for category in _CATEGORIES
        ],
        *[f"portfolio_{category}" for category in _CATEGORIES],
    )


def _surprisal(match_count: Column, total_count: Column, prior: Column) -> Column:
    return ln(
        (or_zero(total_count - 1) + _PRIOR_OPERATIONS)
        / (or_zero(match_count - 1) + _PRIOR_OPERATIONS * prior)
    )


def _hour_surprisal() -> Column:
    prior = try_divide(get("portfolio.parts_of_day", _part_of_day()), "portfolio.hours")
    return _surprisal(get("own.parts_of_day", _part_of_day()), col("own.hours"), prior)


def _category_surprisal(category: str) -> Column:
    prior = try_divide(f"portfolio_{category}", f"portfolio.{category}s")
    if category == "site":
        is_home_site = (col("site") == col("home")).cast("int")
        prior = coalesce(
            _HOME_SITE_SHARE * is_home_site + (1 - _HOME_SITE_SHARE) * prior, prior
        )
    return _surprisal(col(f"own_{category}"), col(f"own.{category}s"), prior)


def _amount_surprisal() -> Column:
    """Returns the drop in log density from the mode of a Student's t-distribution of log amounts."""
    amount = _log_amount()
    account_stats = col("own")
    portfolio_stats = col("portfolio")
    weight = or_zero(account_stats.amounts - 1) + _PRIOR_OPERATIONS

    def smoothed_moment(field: str, value: Column) -> Column:
        prior = try_divide(portfolio_stats[field], portfolio_stats.amounts)
        return (
            or_zero(account_stats[field] - value) + _PRIOR_OPERATIONS * prior
        ) / weight

    mean = smoothed_moment("total", amount)
    variance = greatest(
        smoothed_moment("squares", amount * amount) - mean * mean, lit(_MIN_VARIANCE)
    )
    return (weight + 1) / 2 * log1p((amount - mean) ** 2 / variance / weight)
