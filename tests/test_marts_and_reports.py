"""Test marts and reports on the example dataset against hand-calculated values."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from cardscope import Portfolio, Slice
from cardscope.functions.numbers import cast_decimals_to_double
from cardscope.operators.grids import axis_values, pivot_by_category
from cardscope.plans import reports
from cardscope.plans.marts import MARTS, MartSettings, early_spend, first_vs_repeat
from cardscope.storage.scratch import materialize
from tests.support import (
    WINDOW,
    assert_same_rows,
    create_input_df,
    create_df,
    parse_date,
    collect_rows,
)

EXPECTED_MARTS = {
    "first_vs_repeat": [
        ("2023-03", None, 1, "Full Brasil", 1, 0, 1),
        ("2023-03", "MLB", 1, "Full Brasil", 4, 2, 2),
        ("2023-03", "MLB", 5, "Micro Brasil", 1, 1, 0),
        ("2023-04", "MLB", 1, "Full Brasil", 1, 0, 1),
        ("2023-04", "MLM", 2, "Full México", 1, 1, 0),
        ("2023-04", "XXX", None, None, 1, 1, 0),
        ("2024-02", "MLA", 10, "10", 1, 1, 0),
    ],
    "monthly_issuance": [
        ("2023-03", None, 1, "Full Brasil", 1),
        ("2023-03", "MLB", 1, "Full Brasil", 2),
        ("2023-03", "MLM", 1, "Full Brasil", 1),
        ("2024-02", "MLA", 8, "Full Argentina", 1),
        ("2024-02", "MLA", 10, "10", 2),
    ],
    "monthly_volume": [
        ("2023-03", "MLB", "contactless", Decimal("20.01"), 1),
        ("2023-03", "MLB", "virtual", 110, 2),
        ("2023-03", "MLM", "other", None, 1),
        ("2023-04", "MLB", "virtual", Decimal("40.50"), 1),
        ("2023-04", "MLM", "virtual", Decimal("-2.50"), 1),
        ("2024-02", "MLA", "contactless", 7, 1),
    ],
    "early_spend": [
        ("2023-03", None, 1, "Full Brasil", 1, 0),
        ("2023-03", "MLB", 1, "Full Brasil", 2, 15),
        ("2023-03", "MLM", 1, "Full Brasil", 1, 100),
        ("2024-02", "MLA", 8, "Full Argentina", 1, 50),
        ("2024-02", "MLA", 10, "10", 1, 14),
    ],
    "adoption_rate": [
        ("2023-03", None, 0, 1, 0),
        ("2023-03", None, 1, 0, None),
        ("2023-03", "MLB", 2, 3, Decimal("66.67")),
        ("2023-03", "MLM", 1, 0, None),
        ("2023-04", "MLM", 0, 1, 0),
        ("2023-04", "XXX", 0, 1, 0),
        ("2024-02", "MLA", 3, 1, 300),
    ],
}
TOTAL_MARTS = ("first_vs_repeat", "monthly_issuance", "monthly_volume")


@pytest.fixture(scope="module")
def marts(spark, example_dir):
    portfolio = Portfolio.in_folder(spark, example_dir)
    return {
        name: materialize(mart.build(portfolio, MartSettings(WINDOW)), name)
        for name, mart in MARTS.items()
    }


@pytest.mark.parametrize("name", MARTS)
def test_mart_matches_expected_rows(marts, name):
    assert_same_rows(marts[name], EXPECTED_MARTS[name])


@pytest.mark.parametrize("name", MARTS)
def test_empty_mart_has_same_schema(spark, marts, name):
    assert MARTS[name].empty(spark, MartSettings(WINDOW)).dtypes == marts[name].dtypes


def test_history_can_start_inside_report_window(spark):
    proposals_df = create_input_df(
        spark, "proposals", "1,MLB,1,2023-04-20\n1,MLB,1,2023-06-02\n1,MLB,1,2023-06-20"
    )
    mart_df = first_vs_repeat(
        proposals_df, WINDOW, history_start=parse_date("2023-06-15")
    )
    assert_same_rows(
        mart_df.select("month", "proposals", "first_proposals"),
        [("2023-04", 1, 0), ("2023-06", 2, 2)],
    )


def test_early_spend_supports_custom_horizon(spark, example_dir):
    portfolio = Portfolio.in_folder(spark, example_dir)
    mart_df = early_spend(portfolio.accounts, portfolio.purchases, WINDOW, days=31)
    assert collect_rows(mart_df.filter("site = 'MLB'").select("avg_spend_usd")) == [
        (Decimal("35.25"),)
    ]


@pytest.mark.parametrize(
    ("chosen", "figures"),
    [
        (Slice(), (8, 5, 3, 6, 175.01, 183.335)),
        (Slice(product_name="all", card_type="all"), (8, 5, 3, 6, 175.01, 183.335)),
        (Slice(product_name="Full Brasil"), (5, 2, 3, 3, 175.01, 183.335)),
        (Slice(card_type="virtual"), (8, 5, 3, 6, 148.0, 183.335)),
        (Slice(sites=("MLM", "MLM", None)), (1, 1, 0, 1, -2.5, 0)),
        (Slice(month_from="2023-04", month_to="2023-04"), (2, 1, 1, 0, 38.0, 0)),
        (Slice(month_from="", month_to=""), (0, 0, 0, 0, 0, 0)),
        (Slice(sites=()), (0, 0, 0, 0, 0, 0)),
    ],
)
def test_headline_kpi_values(marts, chosen, figures):
    totals_df = reports.kpi_totals(*[marts[name] for name in TOTAL_MARTS], chosen)
    adoption_df = reports.mean_adoption(marts["adoption_rate"], chosen)
    assert_same_rows(reports.combine_headline_kpis(totals_df, adoption_df), [figures])


def test_headline_kpi_labels(marts):
    totals_df = reports.kpi_totals(*[marts[name] for name in TOTAL_MARTS])
    display_df = reports.kpi_display(
        totals_df, reports.mean_adoption(marts["adoption_rate"])
    )
    assert [row.label for row in display_df.collect()] == [
        "8",
        "5",
        "3",
        "6",
        "$175",
        "183.3%",
    ]


def test_kpi_totals_parse_numeric_strings(spark, marts):
    volume_df = create_df(
        spark,
        "month date, site string, card_type string, volume_usd string",
        [
            (parse_date("2023-03-01"), "MLB", "virtual", raw_value)
            for raw_value in ("10.25", "2", "n/a", "NaN", None)
        ],
    )
    report_slice = Slice(month_to="2023-03")
    totals_df = reports.kpi_totals(
        marts["first_vs_repeat"], marts["monthly_issuance"], volume_df, report_slice
    )
    assert totals_df.first().volume_usd == Decimal("12.25")


def test_proposal_series_omits_empty_months(marts):
    series_df = reports.series_first_vs_repeat(marts["first_vs_repeat"])
    assert collect_rows(series_df) == [
        ("2023-03", 3, 2),
        ("2023-04", 1, 1),
        ("2024-02", 1, 0),
    ]


def test_issuance_series_fills_gaps_with_zero(marts):
    pivoted_df = pivot_by_category(
        reports.series_issuance(marts["monthly_issuance"]), "site", "issued"
    )
    assert collect_rows(pivoted_df) == [("2023-03", 0, 2, 1), ("2024-02", 3, 0, 0)]


def test_volume_series_rounds_half_toward_positive_infinity(marts):
    pivoted_df = pivot_by_category(
        reports.series_volume(marts["monthly_volume"]), "site", "volume_usd"
    )
    assert collect_rows(pivoted_df) == [
        ("2023-03", 0, 130, 0),
        ("2023-04", 0, 41, -2),
        ("2024-02", 7, 0, 0),
    ]


def test_early_spend_series_is_not_weighted_by_cohort_size(marts):
    series_df = cast_decimals_to_double(
        reports.series_early_spend(marts["early_spend"])
    )
    pivoted_df = pivot_by_category(series_df, "product_name", "avg_spend_usd")
    assert pivoted_df.columns == ["month", "10", "Full Argentina", "Full Brasil"]
    assert collect_rows(pivoted_df) == [
        ("2023-03", None, None, 57.5),
        ("2024-02", 14.0, 50.0, None),
    ]


def test_adoption_series_distinguishes_zero_from_null(marts):
    pivoted_df = pivot_by_category(
        cast_decimals_to_double(reports.series_adoption(marts["adoption_rate"])),
        "site",
        "adoption_pct",
    )
    assert collect_rows(pivoted_df) == [
        ("2023-03", None, 66.67, None),
        ("2023-04", None, None, 0.0),
        ("2024-02", 300.0, None, None),
    ]


def test_axis_values_sort_lexicographically_with_nulls_first(marts):
    values = [
        row.value
        for row in axis_values(marts["first_vs_repeat"], "product_name").collect()
    ]
    assert values == [None, "10", "Full Brasil", "Full México", "Micro Brasil"]


def test_report_without_sites_contains_only_zero_kpis(marts):
    report_df = reports.full_report(marts, Slice(sites=()))
    assert_same_rows(report_df, [("kpis", None, kpi, 0.0) for kpi in reports.KPIS])


def test_report_supports_non_default_site(marts):
    report_df = reports.full_report(marts, Slice(sites=("XXX",))).filter(
        col("panel") == "series_adoption"
    )
    assert collect_rows(report_df) == [("series_adoption", "2023-04", "XXX", 0.0)]


def test_slice_rejects_bare_string_for_sites():
    with pytest.raises(TypeError):
        Slice(sites="MLB")
