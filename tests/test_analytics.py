"""Analytics tests for boundary cases and ties that generated data rarely covers, with hand-computed results."""

from datetime import timedelta
from itertools import product

from cardscope.analytics import (
    activity,
    cohorts,
    funnel,
    proposals,
    related_charges,
    volume,
)
from cardscope.incremental.account_history import product_periods
from cardscope.operators.accounts import original_accounts
from tests.support import (
    WINDOW,
    assert_same_rows,
    at,
    create_input_df,
    parse_date,
    collect_rows,
)


def create_approved_operations(spark, *operations):
    """Create approved operations on one site from (account, amount, time[, type]); type defaults to purchase."""
    lines = [
        f"{account_id},MLB,virtual,{op_type[0] if op_type else 'purchase'},approved,{amount},{op_at}"
        for account_id, amount, op_at, *op_type in operations
    ]
    return create_input_df(spark, "purchases", "\n".join(lines))


def test_original_accounts_selects_earliest_row_with_nulls_last(spark):
    accounts_csv = """
        1,,1,2023-05-01
        1,MLB,,2023-05-01
        1,MLB,5,2023-05-01
        1,MLM,2,2023-05-01
        1,MLA,8,2023-05-02
        2,MLA,8,
    """
    original_df = original_accounts(create_input_df(spark, "accounts", accounts_csv))
    assert collect_rows(original_df.select("account_id", "site", "product_id")) == [
        (1, "MLB", 5)
    ]


def test_funnel_includes_days_0_to_30_for_any_start_day(spark):
    proposal_rows = []
    holder_rows = []
    account_rows = []
    purchase_rows = []
    for key, (start_day, issue_day, purchase_day) in enumerate(
        product(range(31), (-1, 0, 30, 31), (-1, 0, 30, 31))
    ):
        proposed_at = at("2023-05-01 12:00") + timedelta(days=start_day)
        issued_at = proposed_at + timedelta(days=issue_day, hours=-1)
        proposal_rows.append(
            {"customer_id": key, "site": "MLB", "created_at": proposed_at}
        )
        holder_rows.append(
            {"customer_id": key, "account_id": key, "holder_role": "primary"}
        )
        account_rows.append({"account_id": key, "site": "MLB", "created_at": issued_at})
        purchase_rows.append(
            (key, 1, issued_at + timedelta(days=purchase_day, hours=-1))
        )
    result_df = funnel.conversion_funnel(
        create_input_df(spark, "proposals", proposal_rows),
        create_input_df(spark, "account_holders", holder_rows),
        create_input_df(spark, "accounts", account_rows),
        create_approved_operations(spark, *purchase_rows),
        WINDOW,
    )
    assert collect_rows(result_df) == [
        ("2023-05", "MLB", 31 * 16, 31 * 8, 31 * 4, 50.0)
    ]


def test_attribution_includes_issue_timestamp_and_breaks_ties_by_lowest_product_id(
    spark,
):
    proposals_csv = """
        1,MLB,1,2023-04-01
        1,MLB,1,2023-04-01
        1,MLB,,2023-05-01 10:00
        1,MLB,5,2023-05-01 10:00
        1,MLB,4,2023-05-01 10:00
        1,MLB,3,2023-05-01 10:00:00.000001
        1,MLM,2,2023-04-30
    """
    attribution_df = funnel.issuance_attribution(
        create_input_df(spark, "proposals", proposals_csv),
        create_input_df(
            spark, "account_holders", "10,2,primary\n10,1,primary\n10,0,additional"
        ),
        create_input_df(
            spark, "accounts", "10,MLB,1,2023-05-01 10:00\n11,MLB,1,2023-05-01 10:00"
        ),
        WINDOW,
    )
    assert_same_rows(
        attribution_df,
        [(10, 1, 4, at("2023-05-01 10:00"), 4, 0), (11, None, 0, None, None, None)],
    )


def test_suppressed_proposal_does_not_reset_cooldown(spark):
    days = ["2023-03-03", "2023-03-03", "2023-05-31", "2023-06-01", "2023-06-02"]
    result_df = proposals.proposal_cooldown(
        create_input_df(spark, "proposals", "\n".join(f"1,MLB,1,{d}" for d in days)),
        WINDOW,
    )
    assert_same_rows(
        result_df.drop("site"),
        [("2023-03", 1, 1), ("2023-05", 0, 1), ("2023-06", 1, 1)],
    )


def test_account_is_active_for_exactly_thirty_days_after_each_purchase(spark):
    purchases_df = create_approved_operations(
        spark,
        (1, 1, "2023-01-31"),
        (1, 1, "2023-04-01"),
        (1, 1, "2023-05-01"),
        (1, 1, "2023-06-01"),
    )
    activity_df = activity.rolling_activity(purchases_df, WINDOW).filter("site = 'MLB'")
    active_by_date = dict(
        collect_rows(activity_df.select("end_date", "active_accounts"))
    )
    boundary_dates = [
        "2023-03-01",
        "2023-03-02",
        "2023-04-30",
        "2023-05-01",
        "2023-05-31",
        "2023-06-30",
        "2023-07-01",
    ]
    assert [active_by_date[parse_date(day)] for day in boundary_dates] == [
        1,
        0,
        1,
        1,
        0,
        1,
        0,
    ]
    assert sum(active_by_date.values()) == 91


def test_accounts_with_tied_spend_are_distributed_across_deciles(spark):
    purchases_df = create_approved_operations(
        spark,
        (0, 76, "2023-05-01"),
        *[(account_id, 1, "2023-05-01") for account_id in range(1, 25)],
    )
    deciles = (
        volume.spend_concentration(purchases_df, WINDOW).orderBy("decile").collect()
    )
    assert [decile.accounts for decile in deciles] == [3, 2] * 5
    assert [decile.cumulative_share_pct for decile in deciles[:2]] == [78, 80]


def test_activation_curve_right_censors_recent_accounts(spark):
    accounts_df = create_input_df(
        spark, "accounts", "1,MLB,1,2023-05-01\n2,MLB,1,2023-05-01\n3,MLB,1,2024-02-28"
    )
    curve_df = cohorts.activation_curve(
        accounts_df,
        create_approved_operations(spark, (1, 1, "2023-05-03"), (3, 1, "2024-03-01")),
        WINDOW,
        2,
    )
    assert_same_rows(
        curve_df, [(1, 0, 3, 0, 1.0), (1, 1, 3, 0, 1.0), (1, 2, 2, 1, 0.5)]
    )


def test_volume_change_is_decomposed_into_accounts_frequency_and_ticket_size(spark):
    june_purchases = [(account_id, 15, "2023-06-01") for account_id in (1, 2)] * 3
    bridge_df = volume.volume_bridge(
        create_approved_operations(spark, (1, 10, "2023-05-01"), *june_purchases),
        WINDOW,
    ).filter("change_usd != 0")
    assert_same_rows(
        bridge_df.select("month", *bridge_df.columns[-5:]),
        [
            ("2023-05", 10, 10, 0, 0, 0),
            ("2023-06", 80, 10, 40, 30, 0),
            ("2023-07", -90, -90, 0, 0, 0),
        ],
    )


def test_refund_matches_latest_purchase_of_same_amount_within_lookback(spark):
    operations_df = create_approved_operations(
        spark,
        *[(1, 5, day) for day in ("2023-05-01", "2023-05-07", "2023-05-11")],
        (1, 6, "2023-05-10"),
        (1, 7, "2023-05-06"),
        *[(1, amount, "2023-05-10", "refund") for amount in (5, -5, 6, 7)],
    )
    matches_df = related_charges.refund_matches(operations_df, WINDOW, days=3)
    assert_same_rows(
        matches_df.select("amount_usd", "refunds", "days_to_refund"),
        [(5, 2, 3), (6, 1, 0), (7, 1, None)],
    )


def test_late_refunds_are_matched_and_unmatched_refunds_report_a_reason(spark):
    refunds = [
        (account_id, amount, "2023-05-10", "refund")
        for account_id, amount in ((1, 5), (1, 6), ("", 5), ("", 5), (1, ""))
    ]
    matches_df = related_charges.refund_matches(
        create_approved_operations(
            spark, (1, 5, "2020-05-10"), ("", 5, "2023-05-01"), *refunds
        ),
        WINDOW,
    )
    assert_same_rows(
        matches_df.select("refunds", "days_to_refund", "unmatched_reason"),
        [
            (1, 1095, None),
            (1, None, "no_purchase"),
            (2, None, "no_account"),
            (1, None, "no_amount"),
        ],
    )


def test_null_account_purchases_count_in_volume_bridge_and_as_duplicates(spark):
    purchases_df = create_approved_operations(
        spark,
        (1, 10, "2024-02-01"),
        *[("", 3, "2024-02-01")] * 2,
        ("", 3, "2024-02-01 00:01"),
    )
    bridge_df = volume.volume_bridge(purchases_df, WINDOW).filter("change_usd != 0")
    assert collect_rows(bridge_df) == [("2024-02", "MLB", 1, 4, 19, 19, 10, 0, 0, 9)]
    assert collect_rows(related_charges.double_charge_impact(purchases_df, WINDOW)) == [
        ("2024-02", 4, 19, 1, 3, 0, 0)
    ]


def test_distinguishes_exact_duplicates_from_double_charges(spark):
    timestamps = [
        "2023-02-28 23:55",
        "2023-03-01 00:05",
        "2023-03-01 00:05",
        "2023-03-01 00:15:01",
    ]
    impact_df = related_charges.double_charge_impact(
        create_approved_operations(spark, *[(1, 5, op_at) for op_at in timestamps]),
        WINDOW,
    )
    assert collect_rows(impact_df) == [("2023-03", 3, 15, 1, 5, 1, 5)]


def test_reverting_to_previous_product_starts_a_new_period(spark):
    accounts_csv = "1,,,,2024-01-01\n1,,,,2024-01-02\n1,MLB,5,,2024-01-03\n1,MLB,1,,2024-01-03\n1,,,,2024-01-04"
    assert_same_rows(
        product_periods(create_input_df(spark, "accounts", accounts_csv)),
        [
            (1, 1, None, None, at("2024-01-01"), at("2024-01-03")),
            (1, 2, "MLB", 5, at("2024-01-03"), at("2024-01-04")),
            (1, 3, None, None, at("2024-01-04"), None),
        ],
    )
