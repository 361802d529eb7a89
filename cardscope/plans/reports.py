"""The report's six headline KPIs and five monthly series.

They are computed from the marts' rounded aggregates, never from the source tables, so a new
slice only needs to read a few small tables.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit
from pyspark.sql.types import DecimalType

from cardscope.functions.columns import explode_rows, or_zero, total
from cardscope.functions.labels import format_compact_number, format_percent
from cardscope.functions.numbers import number_or_zero, round_to_integer, rounded_ratio
from cardscope.operators.filters import DEFAULT_SLICE, Slice, slice_rows
from cardscope.operators.grids import densify, union_by_name

PROPOSAL_KPIS = ("proposals", "first_proposals", "repeat_proposals")
COUNT_KPIS = (*PROPOSAL_KPIS, "issued")
KPIS = (*COUNT_KPIS, "volume_usd", "mean_adoption_pct")


def _slice_and_cast_measures(
    mart: DataFrame, report_slice: Slice, *measures: str
) -> DataFrame:
    """Filter the mart to the slice and coerce the measure columns to numeric values."""
    numeric_cols = {measure: number_or_zero(measure) for measure in measures}
    return slice_rows(mart, report_slice).withColumns(numeric_cols)


def _sum_as_long(measure: str) -> Column:
    return total(measure).cast("long").alias(measure)


def kpi_totals(
    first_vs_repeat: DataFrame,
    monthly_issuance: DataFrame,
    monthly_volume: DataFrame,
    report_slice: Slice = DEFAULT_SLICE,
) -> DataFrame:
    """Return one row with the five KPI totals, which are 0 if no rows match."""
    combined = union_by_name(
        _slice_and_cast_measures(first_vs_repeat, report_slice, *PROPOSAL_KPIS).select(
            *PROPOSAL_KPIS
        ),
        _slice_and_cast_measures(monthly_issuance, report_slice, "issued").select(
            "issued"
        ),
        _slice_and_cast_measures(monthly_volume, report_slice, "volume_usd").select(
            "volume_usd"
        ),
    )
    return combined.agg(
        *map(_sum_as_long, COUNT_KPIS), total("volume_usd").alias("volume_usd")
    )


def mean_adoption(
    adoption_rate: DataFrame, report_slice: Slice = DEFAULT_SLICE
) -> DataFrame:
    """Return one row with the unweighted mean of the positive rates, or 0 if there are none.

    Each site-month has equal weight, regardless of the site's size.
    """
    rate = col("adoption_pct").cast(DecimalType(34, 14))
    positive_rates = _slice_and_cast_measures(
        adoption_rate, report_slice, "adoption_pct"
    ).filter(rate > 0)
    return positive_rates.agg(or_zero(avg(rate)).alias("mean_adoption_pct"))


def combine_headline_kpis(totals: DataFrame, adoption: DataFrame) -> DataFrame:
    """Combine the results of `kpi_totals` and `mean_adoption` into a single row."""
    return union_by_name(totals, adoption).agg(*[F.max(kpi).alias(kpi) for kpi in KPIS])


def kpi_display(totals: DataFrame, adoption: DataFrame) -> DataFrame:
    """Return the six headline KPIs as (`kpi`, `value`, `label`) rows."""
    labels = {
        **{kpi: format_compact_number(kpi) for kpi in COUNT_KPIS},
        "volume_usd": format_compact_number("volume_usd", money=True),
        "mean_adoption_pct": format_percent("mean_adoption_pct"),
    }
    return combine_headline_kpis(totals, adoption).select(
        explode_rows(
            {"kpi": lit(kpi), "value": col(kpi).cast("double"), "label": label}
            for kpi, label in labels.items()
        )
    )


def series_first_vs_repeat(
    first_vs_repeat: DataFrame, report_slice: Slice = DEFAULT_SLICE
) -> DataFrame:
    """Sum first and repeat proposals per month. Months with no rows are omitted, not zero-filled."""
    measures = ("first_proposals", "repeat_proposals")
    filtered = _slice_and_cast_measures(first_vs_repeat, report_slice, *measures)
    return filtered.groupBy("month").agg(*map(_sum_as_long, measures)).orderBy("month")


def series_issuance(
    monthly_issuance: DataFrame, report_slice: Slice = DEFAULT_SLICE
) -> DataFrame:
    """Sum accounts issued per month and selected site, filling gaps with 0."""
    filtered = _slice_and_cast_measures(monthly_issuance, report_slice, "issued")
    series = filtered.groupBy("month", "site").agg(_sum_as_long("issued"))
    return densify(series, "site", "issued", report_slice.sites, fill=0).orderBy(
        "month", "site"
    )


def series_volume(
    monthly_volume: DataFrame, report_slice: Slice = DEFAULT_SLICE
) -> DataFrame:
    """Sum volume per month and selected site, rounding to whole dollars and filling gaps with 0."""
    filtered = _slice_and_cast_measures(monthly_volume, report_slice, "volume_usd")
    series = filtered.groupBy("month", "site").agg(
        round_to_integer(F.sum("volume_usd")).alias("volume_usd")
    )
    return densify(series, "site", "volume_usd", report_slice.sites, fill=0).orderBy(
        "month", "site"
    )


def series_early_spend(
    early_spend: DataFrame, report_slice: Slice = DEFAULT_SLICE
) -> DataFrame:
    """Return the unweighted mean of site-level average spend per issue month and product. Gaps are null."""
    mean = rounded_ratio(F.sum("avg_spend_usd"), count("*")).alias("avg_spend_usd")
    filtered = _slice_and_cast_measures(early_spend, report_slice, "avg_spend_usd")
    series = filtered.groupBy("month", "product_name").agg(mean)
    return densify(series, "product_name", "avg_spend_usd").orderBy(
        "month", "product_name"
    )


def series_adoption(
    adoption_rate: DataFrame, report_slice: Slice = DEFAULT_SLICE
) -> DataFrame:
    """Return the adoption rate per month and selected site. Zero rates are preserved and gaps are null."""
    series = slice_rows(adoption_rate, report_slice)
    return densify(series, "site", "adoption_pct", report_slice.sites).orderBy(
        "month", "site"
    )


def full_report(
    marts: dict[str, DataFrame], report_slice: Slice = DEFAULT_SLICE
) -> DataFrame:
    """Return all KPIs and series as (`panel`, `month`, `category`, `value`) rows."""
    proposals = marts["first_vs_repeat"]
    issuance = marts["monthly_issuance"]
    volume = marts["monthly_volume"]
    adoption = marts["adoption_rate"]
    kpis = combine_headline_kpis(
        kpi_totals(proposals, issuance, volume, report_slice),
        mean_adoption(adoption, report_slice),
    )
    panels = {
        "kpis": _unpivot_measures(kpis.withColumn("month", lit(None).cast("string"))),
        "series_first_vs_repeat": _unpivot_measures(
            series_first_vs_repeat(proposals, report_slice)
        ),
        "series_issuance": series_issuance(issuance, report_slice),
        "series_volume": series_volume(volume, report_slice),
        "series_early_spend": series_early_spend(marts["early_spend"], report_slice),
        "series_adoption": series_adoption(adoption, report_slice),
    }
    value = col("value").try_cast("double").alias("value")
    panel_dfs = [
        df.toDF("month", "category", "value").select(
            lit(panel).alias("panel"), "month", "category", value
        )
        for panel, df in panels.items()
    ]
    return union_by_name(*panel_dfs).orderBy("panel", "month", "category")


def _unpivot_measures(df: DataFrame) -> DataFrame:
    measures = [col(name).cast("double") for name in df.columns if name != "month"]
    return df.unpivot("month", measures, "category", "value")
