"""Test data quality checks on synthetic rows with known defects."""

from datetime import timedelta

from cardscope.periods import DEFAULT_RUN_DATE
from cardscope.quality import audits
from cardscope.quality.daily_anomalies import daily_transaction_anomalies
from tests.support import (
    WINDOW,
    assert_same_rows,
    at,
    create_input_df,
    parse_date,
    collect_rows,
)


def test_account_deduplication_prefers_non_null_site(spark):
    accounts_df = create_input_df(
        spark, "accounts", "1,,1,2023-05-01\n1,MLB,1,2023-05-01\n1,MLB,1,2023-05-01"
    )
    purchases_df = create_input_df(
        spark, "purchases", "1,MLB,,purchase,approved,10,2023-05-02"
    )
    impact_df = audits.duplicate_account_impact(accounts_df, purchases_df, WINDOW)
    assert_same_rows(
        impact_df, [("2023-05", "MLB", 2, 1, 20, 10), ("2023-05", None, 1, 0, 10, 0)]
    )


def test_purchase_audit_assigns_first_matching_finding(spark):
    accounts_df = create_input_df(
        spark, "accounts", "1,MLB,1,2023-06-01 12:00\n1,MLM,2,2023-12-01\n2,,1,"
    )
    purchases_csv = """
        ,MLB,,purchase,approved,1,2023-03-01
        9,MLB,,purchase,approved,1,2023-04-01
        1,MLA,,purchase,approved,1,2023-05-31
        1,MLM,,purchase,approved,1,2023-06-01
        2,,,purchase,approved,1,2023-07-01
    """
    audit_df = audits.purchase_account_audit(
        accounts_df, create_input_df(spark, "purchases", purchases_csv), WINDOW
    )
    findings = [row.finding for row in audit_df.orderBy("month").collect()]
    assert findings == [
        "null_account",
        "unknown_account",
        "before_issue",
        "ok",
        "other_site",
    ]


def test_account_is_mature_after_day_30_ends(spark):
    accounts_df = create_input_df(
        spark, "accounts", "1,MLB,1,2024-02-13\n2,MLB,1,2024-02-14"
    )
    purchases_df = create_input_df(
        spark,
        "purchases",
        "1,,,purchase,approved,8,2024-03-14\n2,,,purchase,approved,6,2024-03-15",
    )
    maturity_df = audits.early_spend_maturity(
        accounts_df, purchases_df, DEFAULT_RUN_DATE
    )
    assert collect_rows(maturity_df) == [("2024-02", "MLB", 2, 1, 4, 8)]


def test_flags_outages_and_spikes_but_not_weekly_seasonality(spark):
    count_overrides = {
        at("2023-06-10"): 0,
        at("2023-06-17"): 0,
        at("2023-08-01"): 16,
        at("2023-08-02"): 15,
    }
    days = [at("2023-01-01") + timedelta(days=n) for n in range(425)]
    purchases = [
        {"site": "MLB", "op_type": "purchase", "status": "approved", "op_at": day}
        for day in days
        for _ in range(count_overrides.get(day, 30 if day.weekday() >= 5 else 10))
    ]
    verdicts_df = daily_transaction_anomalies(
        create_input_df(spark, "purchases", purchases), WINDOW
    )
    assert_same_rows(
        verdicts_df.filter("verdict != 'normal'").select("op_date", "verdict"),
        [
            (parse_date("2023-06-10"), "low"),
            (parse_date("2023-06-17"), "low"),
            (parse_date("2023-08-01"), "high"),
        ],
    )
