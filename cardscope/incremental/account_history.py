"""Build an SCD Type 2 history of each account's site and product from restated account rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from cardscope.functions.columns import explode_rows, not_null
from cardscope.operators.sequences import with_preceding_aggregates
from cardscope.operators.skew import HotKeys
from cardscope.storage.scratch import materialize


def product_periods(accounts: DataFrame) -> DataFrame:
    """Return one row per account and `version`, valid from its first load until the next version starts.

    Multiple rows for an account in one load are deduplicated by greatest `created_at`, then product,
    then site. Reverting to an earlier state starts a new version.
    """
    valid_accounts = accounts.filter(not_null("account_id", "loaded_at"))
    states = (
        valid_accounts.groupBy("account_id", "loaded_at")
        .agg(F.max(struct("created_at", "product_id", "site")).alias("row"))
        .select(
            "account_id",
            "loaded_at",
            struct("row.site", "row.product_id").alias("state"),
        )
    )
    with_previous_state = with_preceding_aggregates(
        states,
        ["account_id"],
        "loaded_at",
        maxima={"previous": struct("loaded_at", "state")},
        hot=HotKeys(valid_accounts, ["account_id"]),
    )
    is_change = ~col("state").eqNullSafe(col("previous.state"))
    changes = materialize(
        with_previous_state.filter(is_change).drop("previous"), "account-changes"
    )
    numbered_changes = with_preceding_aggregates(
        changes, ["account_id"], "loaded_at", sums={"closed": lit(1)}
    )

    # Each change opens a new version and closes the previous one, avoiding a `lead` window function.
    previous_version = col("closed").cast("int")
    null_value = lit(None)
    version_boundaries = explode_rows(
        [
            {
                "version": previous_version + 1,
                "opened": struct("loaded_at", "state"),
                "valid_to": null_value,
            },
            {
                "version": previous_version,
                "opened": null_value,
                "valid_to": col("loaded_at"),
            },
        ]
    )
    return (
        numbered_changes.select("account_id", version_boundaries)
        .filter(col("version") > 0)
        .groupBy("account_id", "version")
        .agg(F.max("opened").alias("opened"), F.max("valid_to").alias("valid_to"))
        .select(
            "account_id",
            "version",
            "opened.state.*",
            col("opened.loaded_at").alias("valid_from"),
            "valid_to",
        )
    )
