"""The five monthly marts.

Duplicate source rows are counted, null keys are grouped like any other value and strings are
compared exactly. Monetary amounts stay decimal so that report totals are exact to the cent.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from cardscope.domain import EARLY_SPEND_DAYS, HISTORY_START
from cardscope.functions.columns import not_null, total
from cardscope.functions.dates import is_on_or_after, is_in_window, month_key, month_of
from cardscope.functions.labels import add_product_names
from cardscope.functions.numbers import round_cents, rounded_ratio
from cardscope.operators.filters import approved_purchases
from cardscope.operators.grids import sum_by_keys, union_by_name
from cardscope.operators.history import CUSTOMER_KEY, new_customers
from cardscope.operators.joins import align_counts
from cardscope.operators.spend import COHORT_KEY, account_spend
from cardscope.periods import ReportWindow
from cardscope.sources.readers import Portfolio
from cardscope.sources.schemas import SCHEMAS
from cardscope.storage.store import empty_dataframe

SITE_KEY = ("month", "site")
VOLUME_KEY = ("month", "site", "card_type")


def aggregate_by_month(
    df: DataFrame, time_col: str, keys: list[str], *measures: Column
) -> DataFrame:
    """Aggregate by `month` and `keys`. Months are formatted as strings afterwards, on fewer rows."""
    aggregated = df.groupBy(month_of(time_col).alias("month"), *keys).agg(*measures)
    return aggregated.withColumn("month", month_key("month"))


def first_vs_repeat(
    proposals: DataFrame, window: ReportWindow, history_start: date = HISTORY_START
) -> DataFrame:
    """Count first and repeat proposals per month, site and product.

    A proposal counts as first if it falls in the month its (customer, site) pair was first seen
    since `history_start`. Proposals with a null customer or site count as repeats.
    """
    return build_first_vs_repeat(proposal_cells(proposals, window, history_start))


def proposal_cells(
    proposals: DataFrame, window: ReportWindow, history_start: date = HISTORY_START
) -> DataFrame:
    """Aggregate `proposals`, `first_proposals` and `new_customers` per cohort for use by the marts.

    If several products tie on a customer's earliest timestamp, the customer is new under the lowest product ID.

    The table is scanned once and pre-aggregated before the shuffle: each (customer, site) pair gets
    one row for its history before the window and one row per month and product within it.
    """
    in_window = is_on_or_after("created_at", window.start)
    in_history = is_on_or_after("created_at", history_start)
    customer_aggregates = (
        proposals.filter(is_in_window("created_at", window.since(history_start)))
        .groupBy(
            *CUSTOMER_KEY,
            when(in_window, month_of("created_at")).alias("month"),
            when(in_window, col("product_id")).alias("product_id"),
        )
        .agg(
            count("*").alias("proposals"),
            F.min(when(in_history, col("created_at"))).alias("first_at"),
        )
    )
    customer_window = Window.partitionBy(*CUSTOMER_KEY)
    sort_key = struct("first_at", "product_id")
    first_month = month_of(F.min("first_at").over(customer_window))
    min_sort_key = F.min(when(not_null("first_at"), sort_key)).over(customer_window)
    is_first = not_null(*CUSTOMER_KEY) & (col("month") == first_month)
    first_seen_measures = {
        "first_proposals": when(is_first, col("proposals")),
        "new_customers": (
            (sort_key == min_sort_key) & is_in_window("month", window)
        ).cast("long"),
    }
    return (
        customer_aggregates.withColumns(first_seen_measures)
        .filter(not_null("month"))
        .groupBy(*COHORT_KEY)
        .agg(
            *(
                total(measure).alias(measure)
                for measure in ("proposals", *first_seen_measures)
            )
        )
        .withColumn("month", month_key("month"))
    )


def build_first_vs_repeat(cells: DataFrame) -> DataFrame:
    """Build the `first_vs_repeat` mart from the output of `proposal_cells`."""
    return add_product_names(with_repeats(cells.drop("new_customers")))


def with_repeats(cells: DataFrame) -> DataFrame:
    return cells.withColumn(
        "repeat_proposals", col("proposals") - col("first_proposals")
    )


def monthly_issuance(accounts: DataFrame, window: ReportWindow) -> DataFrame:
    """Count account rows created per month, site and product, including duplicates."""
    return add_product_names(
        count_issued_accounts(accounts, window, "site", "product_id")
    )


def count_issued_accounts(
    accounts: DataFrame, window: ReportWindow, *keys: str
) -> DataFrame:
    new_accounts = accounts.filter(is_in_window("created_at", window))
    return aggregate_by_month(
        new_accounts, "created_at", list(keys), count("*").alias("issued")
    )


def monthly_volume(purchases: DataFrame, window: ReportWindow) -> DataFrame:
    """Return gross approved volume, rounded to cents, and transaction counts per month, site and card type."""
    return aggregate_by_month(
        approved_purchases(purchases, window),
        "op_at",
        ["site", "card_type"],
        round_cents(F.sum("amount_usd")).alias("volume_usd"),
        count("*").alias("transactions"),
    )


def early_spend(
    accounts: DataFrame,
    purchases: DataFrame,
    window: ReportWindow,
    days: int = EARLY_SPEND_DAYS,
) -> DataFrame:
    """Return account counts and mean spend from day 0 through `days` per issue month, site and product.

    Accounts without purchases count as 0 in the mean.
    """
    cohorts = (
        account_spend(accounts, purchases, window, days)
        .groupBy(*COHORT_KEY)
        .agg(
            count("*").alias("accounts"),
            rounded_ratio(F.sum("spend_usd"), count("*")).alias("avg_spend_usd"),
        )
    )
    return add_product_names(cohorts)


def adoption_rate(
    proposals: DataFrame,
    accounts: DataFrame,
    window: ReportWindow,
    history_start: date = HISTORY_START,
) -> DataFrame:
    """Compute issued accounts as a percentage of customers with a first proposal, per month and site.

    This is a ratio of two monthly totals, not a conversion rate, and can exceed 100.
    """
    customer_counts = (
        new_customers(proposals, window.end, history_start)
        .filter(is_in_window("first_month", window))
        .select(month_key("first_month").alias("month"), "site", "new_customers")
    )
    return with_adoption(
        align_counts(
            count_issued_accounts(accounts, window, "site"), customer_counts, SITE_KEY
        )
    )


def build_adoption_rate(cells: DataFrame, issuance: DataFrame) -> DataFrame:
    """Build the `adoption_rate` mart from the output of `proposal_cells` and the `monthly_issuance` mart."""
    issued = sum_by_keys(issuance, SITE_KEY, ["issued"])
    customer_counts = sum_by_keys(cells, SITE_KEY, ["new_customers"])
    return with_adoption(
        align_counts(issued, customer_counts.filter(col("new_customers") > 0), SITE_KEY)
    )


def with_adoption(counts: DataFrame) -> DataFrame:
    """Add `adoption_pct`, rounded to two decimal places, or null if there are no new customers."""
    return counts.withColumn(
        "adoption_pct", rounded_ratio(col("issued") * 100, "new_customers")
    )


@dataclass(frozen=True)
class MartSettings:
    """Parameters for computing a set of marts."""

    window: ReportWindow
    history_start: date = HISTORY_START
    days: int = EARLY_SPEND_DAYS

    @classmethod
    def for_run(cls, run_date: date) -> "MartSettings":
        return cls(ReportWindow.trailing(run_date))


@dataclass(frozen=True)
class Mart:
    """A mart's plan, sort key and inputs. Only the columns in `reads` are read from the sources."""

    plan: Callable[..., DataFrame]
    key: tuple[str, ...]
    reads: Mapping[str, tuple[str, ...]]
    settings: tuple[str, ...] = ()

    def build(self, portfolio: Portfolio, settings: MartSettings) -> DataFrame:
        return self._apply(self.inputs(portfolio, settings), settings)

    def inputs(
        self, portfolio: Portfolio, settings: MartSettings
    ) -> dict[str, DataFrame]:
        """Return the source tables, pruned to the columns and date partitions the mart needs."""
        portfolio = portfolio.within(
            **dict.fromkeys(self.reads, self._dates_read(settings))
        )
        return {
            name: portfolio.read(name, *columns) for name, columns in self.reads.items()
        }

    def empty(self, spark: SparkSession, settings: MartSettings) -> DataFrame:
        """Return an empty DataFrame with the mart's schema, without reading any source."""
        tables = {table: empty_dataframe(spark, SCHEMAS[table]) for table in self.reads}
        return self._apply(tables, settings)

    def _dates_read(self, settings: MartSettings) -> ReportWindow:
        window = settings.window.widened(
            after=settings.days if "days" in self.settings else 0
        )
        return (
            window.since(settings.history_start)
            if "history_start" in self.settings
            else window
        )

    def _apply(self, tables: dict[str, DataFrame], settings: MartSettings) -> DataFrame:
        options = {name: getattr(settings, name) for name in self.settings}
        return self.plan(**tables, window=settings.window, **options)


MARTS = {
    "first_vs_repeat": Mart(
        first_vs_repeat,
        COHORT_KEY,
        reads={"proposals": ("customer_id", "site", "product_id", "created_at")},
        settings=("history_start",),
    ),
    "monthly_issuance": Mart(
        monthly_issuance,
        COHORT_KEY,
        reads={"accounts": ("site", "product_id", "created_at")},
    ),
    "monthly_volume": Mart(
        monthly_volume,
        VOLUME_KEY,
        reads={
            "purchases": (
                "site",
                "card_type",
                "op_type",
                "status",
                "amount_usd",
                "op_at",
            )
        },
    ),
    "early_spend": Mart(
        early_spend,
        COHORT_KEY,
        reads={
            "accounts": ("account_id", "site", "product_id", "created_at"),
            "purchases": ("account_id", "op_type", "status", "amount_usd", "op_at"),
        },
        settings=("days",),
    ),
    "adoption_rate": Mart(
        adoption_rate,
        SITE_KEY,
        reads={
            "proposals": ("customer_id", "site", "created_at"),
            "accounts": ("site", "created_at"),
        },
        settings=("history_start",),
    ),
}

_MEASURE_COLUMNS = """proposals first_proposals repeat_proposals issued transactions volume_usd accounts avg_spend_usd
    new_customers adoption_pct""".split()


def union_marts(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Union all five marts, tagging rows with their `mart` name and filling missing columns with null."""
    tagged_marts = [df.withColumn("mart", lit(name)) for name, df in marts.items()]
    return union_by_name(*tagged_marts).select(
        "mart", *COHORT_KEY, "product_name", "card_type", *_MEASURE_COLUMNS
    )
