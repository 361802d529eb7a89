"""End-to-end query tests on synthetic data with hand-calculated results, covering small groups, ties and nulls."""

from datetime import date

import pytest

from cardscope import ReportWindow
from cardscope.analytics import activity, volume
from cardscope.catalog import discover_queries
from tests.support import (
    assert_same_rows,
    create_input_df,
    parse_date,
    collect_rows,
    write_tables,
)
from tests.worked_example import TABLES

QUERIES = discover_queries()


@pytest.fixture
def run(spark, tmp_path):
    return lambda query_name, **tables: QUERIES[query_name](
        spark, write_tables(tmp_path, tables)
    )


def build_purchases_csv(*purchases: tuple) -> str:
    """Build CSV rows of approved purchases from (account_id, amount, timestamp[, site, card_type, loaded_at])."""

    def format_row(
        account_id, amount, timestamp, site="MLB", card_type="virtual", loaded_at=""
    ) -> str:
        return f"{account_id},{site},{card_type},purchase,approved,{amount},{timestamp},{loaded_at}"

    return "\n".join(format_row(*purchase) for purchase in purchases)


def test_kpis_per_saved_slice(run):
    slices = [
        (1, ["MLA", "MLB", "MLM"], None, None, "all", None),
        (2, ["MLB", "MLB", None], "2023-03", "2023-03", "Full Brasil", "virtual"),
        (3, ["MLM"], "", "2024", None, "all"),
        (4, None, None, None, None, None),
        (5, ["MLB"], None, "", None, None),
        (6, ["MLB"], "2023-04", "2023-03", None, None),
        (7, ["MLA"], None, None, "full argentina", None),
    ]
    columns = (
        "slice_id",
        "sites",
        "month_from",
        "month_to",
        "product_name",
        "card_type",
    )
    assert_same_rows(
        run(
            "kpis_per_saved_slice",
            **TABLES,
            report_slices=[dict(zip(columns, row, strict=True)) for row in slices],
        ),
        [
            (1, 8, 5, 3, 6, 175.01, (66.67 + 300) / 2),
            (2, 4, 2, 2, 2, 110.0, 66.67),
            (3, 1, 1, 0, 1, -2.5, 0.0),
            *[(slice_id, 0, 0, 0, 0, 0.0, 0.0) for slice_id in (4, 5, 6)],
            (7, 0, 0, 0, 0, 7.0, 300.0),
        ],
    )


def test_kpis_cover_all_filter_combinations(run):
    kpis = {
        row[:5]: row[5:]
        for row in collect_rows(run("kpis_all_filter_choices", **TABLES))
    }
    assert len(kpis) == 7 * 78 * 10 * 3
    assert kpis["MLA,MLB,MLM", "2023-03", "2024-02", "all", "all"] == pytest.approx(
        (8, 5, 3, 6, 175.01, 183.335)
    )
    assert kpis["MLB,MLM", "2023-03", "2023-04", "Full Brasil", "virtual"] == (
        5,
        2,
        3,
        3,
        148,
        66.67,
    )
    assert kpis["MLA", "2024-02", "2024-02", "Full Argentina", "contactless"] == (
        0,
        0,
        0,
        1,
        7,
        300,
    )
    assert kpis["MLA,MLM", "2023-05", "2024-01", "all", "all"] == (0, 0, 0, 0, 0, 0)


def test_next_month_refresh_reports_totals_before_and_after(run):
    result_df = run(
        "refresh_next_month",
        proposals="1,MLB,1,2023-06-01,2023-06-01\n1,MLB,1,2023-05-01,2024-03-15\n2,MLB,1,2023-03-31",
        accounts="1,,,2024-03-01,2024-03-01\n1,,,2024-03-02,2024-03-02\n2,,,2024-03-03,2024-04-15",
        purchases=build_purchases_csv(
            (1, 1, "2024-02-29"), (1, "", "2024-02-29", "", "", "2024-04-14 23:00")
        ),
    )
    assert result_df.count() == 65
    assert_same_rows(
        result_df.filter("total_before + total_after > 0"),
        [
            *[(mart, "2023-03", 1, 0) for mart in ("first_vs_repeat", "adoption_rate")],
            *[(mart, "2023-05", 0, 1) for mart in ("first_vs_repeat", "adoption_rate")],
            ("first_vs_repeat", "2023-06", 1, 1),
            ("adoption_rate", "2023-06", 1, 0),
            ("monthly_issuance", "2024-03", 0, 2),
            ("early_spend", "2024-03", 0, 1),
            ("monthly_volume", "2024-02", 1, 2),
        ],
    )


def test_first_month_tags(run):
    march = parse_date("2023-03-01")
    april = parse_date("2023-04-01")
    assert_same_rows(
        run("first_month_tags", **TABLES).drop("product_id", "created_at"),
        [
            *[(1, "MLB", march, is_first) for is_first in (True, True, False)],
            (1, "MLM", april, True),
            (2, "MLB", march, True),
            (3, "MLB", parse_date("2023-02-01"), False),
            (None, "MLB", None, False),
            (4, None, None, False),
            (5, "MLA", parse_date("2024-02-01"), True),
            (7, "XXX", april, True),
        ],
    )


def test_top_spenders(run):
    may_rows = [(account_id, 5, "2023-05-01") for account_id in range(11, 0, -1)] + [
        (12, 10, "2023-05-02")
    ] * 2
    purchases_csv = build_purchases_csv(
        *may_rows,
        ("", 25, "2023-05-03"),
        (1, "", "2023-06-01"),
        (2, -1, "2023-06-01"),
        (3, 9, "2023-06-01", "XXA"),
    )
    assert_same_rows(
        run("top_spenders", purchases=purchases_csv),
        [
            ("2023-05", "MLB", 1, 12, 2, 20.0, 20.0),
            *[
                ("2023-05", "MLB", account_id + 1, account_id, 1, 5.0, 5.0)
                for account_id in range(1, 10)
            ],
            ("2023-06", "MLB", 1, 1, 1, 0.0, None),
            ("2023-06", "MLB", 2, 2, 1, -1.0, None),
        ],
    )


def test_subtotals_distinguish_null_keys_from_subtotal_rows(run):
    purchases_csv = build_purchases_csv(
        (1, 0.004, "2023-05-01", "", "chip"),
        (1, 0.004, "2023-06-01", "", "chip"),
        ("", "", "2023-06-02", "", ""),
    )
    site_rows = [
        (0, "2023-05", "chip", 1, 1, 0.0),
        (0, "2023-06", "chip", 1, 1, 0.0),
        (0, "2023-06", None, 1, 0, None),
        (1, "2023-05", None, 1, 1, 0.0),
        (1, "2023-06", None, 2, 1, 0.0),
        (4, None, "chip", 2, 1, 0.01),
        (4, None, None, 1, 0, None),
        (5, None, None, 3, 1, 0.01),
    ]
    expected = [
        (level + site_bit, month, None, *rest)
        for level, month, *rest in site_rows
        for site_bit in (0, 2)
    ]
    assert_same_rows(run("volume_subtotals", purchases=purchases_csv), expected)


def test_cohort_vintage(run):
    accounts_csv = """
        1,MLB,1,2023-12-31
        1,MLA,1,2024-01-05  # restated
        2,MLB,1,2023-12-01
        3,,1,2024-02-29
        4,MLB,1,2019-12-31  # first issued before the history starts
        4,MLB,1,2023-12-01
    """
    purchases_csv = build_purchases_csv(
        (1, 9, "2023-11-30"),
        *[(1, 3, "2023-12-01", "MLM")] * 2,
        (2, "", "2024-02-01"),
        (4, 9, "2024-01-01"),
    )
    assert_same_rows(
        run("cohort_vintage", accounts=accounts_csv, purchases=purchases_csv),
        [
            ("2023-12", "MLB", 0, 2, 1, 6.0, 3.0),
            ("2023-12", "MLB", 1, 2, 0, 0.0, 3.0),
            ("2023-12", "MLB", 2, 2, 1, 0.0, 3.0),
            ("2024-02", None, 0, 1, 0, 0.0, 0.0),
        ],
    )


def test_account_activity_flows(run):
    account_days = [
        (1, "2023-02-28"),
        (1, "2023-03-01"),
        (2, "1970-01-01"),
        (2, "2023-03-09"),
        (3, "2023-03-31"),
        (3, "2023-05-01"),
    ]
    flows_df = run(
        "account_activity_flows",
        purchases=build_purchases_csv(
            *[(account_id, 1, day) for account_id, day in account_days * 2],
            ("", 1, "2023-08-01"),
        ),
    )
    assert flows_df.count() == 36
    assert_same_rows(
        flows_df.filter("active + lapsed > 0").drop("site"),
        [
            ("2023-03", 3, 1, 1, 1, 0),
            ("2023-04", 0, 0, 0, 0, 3),
            ("2023-05", 1, 0, 0, 1, 0),
            ("2023-06", 0, 0, 0, 0, 1),
        ],
    )


def test_account_usage_profile(run):
    purchases_csv = build_purchases_csv(
        (1, 1, "2023-03-01"),
        *[(1, 2, "2023-12-31")] * 2,
        (1, "", "2024-01-01"),
        (1, 0, "2024-02-27", "MLB", "chip"),
        (2, "", "2024-02-29"),
        (4, 5, "2024-02-01"),
    )
    accounts_csv = "1,,,2023-01-01\n1,,,2023-01-01\n2,,,2024-02-29\n3,,,2020-01-01\n4,,,2024-03-01\n,,,2023-01-01"
    assert_same_rows(
        run("account_usage_profile", accounts=accounts_csv, purchases=purchases_csv),
        [
            (1, 5, 4, 5.0, 4, 3, 1.5, 2),
            (2, 1, 1, 0.0, 1, 1, None, 0),
            (3, 0, 0, 0.0, 0, 0, None, None),
        ],
    )


def test_late_arriving_rows_restate_monthly_counts(run):
    load_times = ["", "2023-05-31 23:00", "2023-06-01", "2023-06-08", "2023-07-01"]
    result_df = run(
        "late_row_restatement",
        proposals="\n".join(f"1,,,2023-05-31,{loaded_at}" for loaded_at in load_times),
        accounts="1,,,2023-03-01\n1,,,2024-03-01",
        purchases=build_purchases_csv(
            *[(1, 1, "2024-02-01", "", "", "2024-02-03")] * 99,
            (1, 1, "2024-02-01", "", "", "2024-03-30"),
        ),
    )
    assert_same_rows(
        result_df,
        [
            ("proposals", "2023-05", 2, 3, 4, 5, 31),
            ("accounts", "2023-03", 1, 1, 1, 1, None),
            ("purchases", "2024-02", 99, 99, 100, 100, 2),
        ],
    )


def test_activity_projection(run):
    """Transition rates are 1/2 for light to heavy and 1 for idle to light. Heavy has no exits, so it is absorbing."""
    purchases_csv = build_purchases_csv(
        (1, 1, "2024-01-09"),
        *[(1, 1, "2024-02-09")] * 5,
        (2, 1, "2024-01-09"),
        *[(2, 1, "2024-02-09")] * 4,
    )
    accounts_csv = "1,MLA,,2024-01-01\n2,MLA,,2024-01-31\n3,MLA,,2024-01-01\n4,MLA,,2024-02-01\n5,,,2024-01-01"
    shares_df = run(
        "activity_projection",
        accounts=accounts_csv,
        purchases=purchases_csv + "\n" + build_purchases_csv((3, 1, "2024-02-01")),
    )
    expected = [(1 / 4, 1 / 2, 1 / 4), (0.0, 1 / 2, 1 / 2), (0.0, 1 / 4, 3 / 4)]
    assert shares_df.count() == 39
    for months_ahead, shares in enumerate(expected):
        state_shares = zip(("idle", "light", "heavy"), shares, strict=True)
        assert_same_rows(
            shares_df.filter(f"months_ahead = {months_ahead}"),
            [("MLA", months_ahead, *state_share) for state_share in state_shares],
        )


@pytest.mark.parametrize(
    "tenths",
    [
        [[1], [1, 6], [1, 4, 7]],
        [[1, 3, 6, 8], [1, 3, 5, 7, 9], [1, 2, 4, 6, 7, 9]],
        [[1, 2, 3, 5, 6, 8, 9], [1, 2, 3, 4, 6, 7, 8, 9], [1, 2, 3, 4, 5, 6, 7, 8, 9]],
    ],
)
def test_spend_concentration_omits_empty_deciles_with_fewer_than_ten_tied_accounts(
    run, tenths
):
    site_deciles = [
        (site, decile)
        for site, deciles in zip(("MLA", "MLB", "MLM"), tenths, strict=True)
        for decile in deciles
    ]
    result_df = run(
        "spend_concentration",
        purchases=build_purchases_csv(
            *[(decile, 5, "2023-05-01", site) for site, decile in site_deciles]
        ),
    )
    assert_same_rows(
        result_df.drop("cumulative_share_pct"),
        [(*key, 1, 5.0, 5.0) for key in site_deciles],
    )


def test_snapshots_exclude_rows_loaded_after_month_end(run):
    accounts_csv = "1,MLB,1,2023-12-05,2023-12-05\n1,MLB,5,2023-12-05,2024-02-01\n2,MLA,8,2023-01-01,2024-03-01\n3,MLA,8"
    purchases_csv = build_purchases_csv(
        (1, 4, "2020-01-01"),
        (1, 2, "2023-12-30", "", "", "2024-01-01"),
        *[(1, 1, "2024-02-29")] * 2,
    )
    assert_same_rows(
        run("account_month_snapshots", accounts=accounts_csv, purchases=purchases_csv),
        [
            ("2023-12", 1, "MLB", 1, 0, 0.0, 4.0, 1460),
            ("2024-01", 1, "MLB", 1, 0, 0.0, 6.0, 32),
            ("2024-02", 1, "MLB", 5, 2, 2.0, 8.0, 0),
        ],
    )


def test_early_spend_maturity_excludes_rows_loaded_on_or_after_run_date(run):
    accounts_csv = "1,MLB,1,2024-02-01,2024-03-14 23:00\n2,MLB,1,2024-02-01,2024-03-15"
    purchases_csv = build_purchases_csv(
        (1, 8, "2024-02-02"), (1, 100, "2024-02-03", "", "", "2024-03-15")
    )
    maturity_df = run(
        "early_spend_maturity", accounts=accounts_csv, purchases=purchases_csv
    )
    assert collect_rows(maturity_df) == [("2024-02", "MLB", 1, 1, 8, 8)]


def test_supports_report_window_longer_than_64_months(spark):
    window = ReportWindow(date(2019, 1, 1), date(2024, 5, 31))
    purchases_df = create_input_df(
        spark,
        "purchases",
        build_purchases_csv(
            *[(1, 1, month) for month in (window.months[0], *window.months[-4:])]
        ),
    )
    profile_df = activity.account_usage_profile(
        create_input_df(spark, "accounts", "1,,,2019-01-01"), purchases_df, window
    )
    assert collect_rows(profile_df.select("active_months", "longest_streak")) == [
        (5, 4)
    ]
    retained_df = activity.account_activity_flows(purchases_df, window).filter(
        "retained > 0"
    )
    assert sorted(collect_rows(retained_df.select("month"))) == [
        ("2024-03",),
        ("2024-04",),
        ("2024-05",),
    ]
    monthly_df = volume.volume_subtotals(purchases_df, window).filter("total_level = 3")
    assert (
        collect_rows(monthly_df.select("transactions", "active_accounts"))
        == [(1, 1)] * 5
    )


@pytest.mark.parametrize(
    ("detail", "summary", "keys", "figures"),
    [
        ("refund_matches", "approval_and_refund_rates", [], ["refunds"]),
        (
            "volume_bridge",
            "site_scorecard",
            ["month", "site"],
            ["transactions", "volume_usd"],
        ),
        ("double_charge_impact", "monthly_volume", ["month"], ["transactions"]),
    ],
)
def test_detail_totals_reconcile_with_summary(
    spark, odd_dir, detail, summary, keys, figures
):
    assert_same_rows(
        *[
            QUERIES[name](spark, odd_dir).groupBy(keys).sum(*figures)
            for name in (detail, summary)
        ]
    )
