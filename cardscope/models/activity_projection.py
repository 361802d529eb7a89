"""Projects the shares of idle, light and heavy accounts as a Markov chain per site."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    element_at,
    get,
    lit,
    posexplode,
    transform,
    when,
)

from cardscope.functions.columns import not_null, total
from cardscope.functions.dates import is_on_or_before, calendar_months_between
from cardscope.functions.numbers import ratio
from cardscope.operators.accounts import original_accounts
from cardscope.operators.activity import count_per_month
from cardscope.operators.filters import approved_purchases, on_sites
from cardscope.operators.grids import string_array
from cardscope.periods import ReportWindow

STATES = ("idle", "light", "heavy")
# An account is idle in a month with no approved purchases, and heavy with at least this many.
HEAVY_PURCHASES = 5


def project_activity(
    accounts: DataFrame,
    purchases: DataFrame,
    window: ReportWindow,
    months_ahead: int = 12,
) -> DataFrame:
    """Project each site's `share` of accounts per `state`, starting from the window's last month.

    Transition probabilities are estimated from month-to-month transitions within the window. A
    state with no observed outgoing transitions is treated as absorbing.
    """
    states = range(len(STATES))
    state = col("state")
    next_state = col("following")

    def account_share(condition: Column, population: Column) -> Column:
        count = col("accounts")
        return ratio(
            total(when(condition & population, count)), F.sum(when(population, count))
        )

    def transition_probability(source: int, target: int) -> Column:
        observed = account_share(
            next_state == target, (state == source) & next_state.isNotNull()
        )
        return coalesce(observed, lit(float(source == target)))

    chains = (
        _monthly_transitions(accounts, purchases, window)
        .groupBy("site")
        .agg(
            array(
                *[account_share(state == s, next_state.isNull()) for s in states]
            ).alias("latest"),
            array(
                *[
                    array(*[transition_probability(s, t) for s in states])
                    for t in states
                ]
            ).alias("inflows"),
        )
    )

    def append_next_month(acc: Column, _: Column) -> Column:
        shares = element_at(acc, -1)
        next_shares = transform(
            "inflows", lambda inflow: sum(shares[s] * inflow[s] for s in states)
        )
        return concat(acc, array(next_shares))

    initial = array("latest").cast("array<array<double>>")
    projection = aggregate(
        array_repeat(lit(0), months_ahead), initial, append_next_month
    )
    return (
        chains.select("site", posexplode(projection).alias("months_ahead", "shares"))
        .select("site", "months_ahead", posexplode("shares").alias("state", "share"))
        .withColumn("state", get(string_array(STATES), state))
    )


def _monthly_transitions(
    accounts: DataFrame, purchases: DataFrame, window: ReportWindow
) -> DataFrame:
    """Count account transitions by site, monthly `state` and `following` state (null in the last month)."""
    monthly_counts = (
        approved_purchases(purchases, window)
        .filter(not_null("account_id"))
        .groupBy("account_id")
        .agg(count_per_month("op_at", window.months).alias("counts"))
    )

    def classify_activity(count: Column) -> Column:
        return when(count >= HEAVY_PURCHASES, 2).when(count > 0, 1).otherwise(0)

    monthly_states = transform(
        coalesce("counts", array_repeat(lit(0), len(window.months))), classify_activity
    )
    month_index = col("position")
    return (
        original_accounts(accounts)
        .filter(on_sites() & is_on_or_before("issue_date", window.end))
        .join(monthly_counts, "account_id", "left")
        .withColumn("path", monthly_states)
        .select("*", posexplode("path").alias("position", "state"))
        .filter(month_index >= calendar_months_between(lit(window.start), "issue_date"))
        .groupBy("site", "state", get("path", month_index + 1).alias("following"))
        .agg(F.count("*").alias("accounts"))
    )
