from decimal import Decimal

import pytest
from pyspark.sql.functions import expr

from cardscope import Portfolio, Source
from cardscope.sources.export_lines import OPERATIONS, load_lines, parse_lines
from cardscope.sources.messages import parse_messages
from cardscope.sources.readers import MissingColumnError, read_table
from cardscope.sources.schemas import SCHEMAS
from cardscope.sources.validation import QUARANTINE
from tests.support import (
    assert_same_rows,
    at,
    create_input_df,
    parse_date,
    collect_rows,
    write_tables,
)

COLUMN_MAPPING = {
    "customer_id": "CUST",
    "site": "the.country",
    "product_id": "PROD",
    "created_at": "CREATED",
}
FILE_CONTENTS = {
    "csv": (
        "CREATED,CUST,the.country,PROD\n"
        '2023-09-03 00:30:00.000001,1,"",2\n'
        ",2,,\n"
        "2023-01-01T00:00:00-03:00,, MLA ,3\n"
    ),
    "json": (
        '{"CUST": 2}\n'
        '{"CUST": "1", "the.country": "", "PROD": 2, "CREATED": "2023-09-03 00:30:00.000001"}\n'
        '{"CUST": null, "the.country": " MLA ", "PROD": 3, "CREATED": "2023-01-01T00:00:00-03:00"}\n'
    ),
}


def load_proposals(
    spark, tmp_path, content: str, file_format: str, column_mapping=COLUMN_MAPPING
):
    path = tmp_path / f"proposals.{file_format}"
    path.write_text(content)
    return Portfolio(
        spark, {"proposals": Source(str(path), file_format, column_mapping)}
    ).proposals


@pytest.mark.parametrize("format", FILE_CONTENTS)
def test_text_sources_distinguish_null_empty_and_padded_strings(
    spark, tmp_path, format
):
    proposals = load_proposals(spark, tmp_path, FILE_CONTENTS[format], format)
    assert proposals.schema == SCHEMAS["proposals"][:4]
    assert_same_rows(
        proposals,
        [
            (1, "", 2, at("2023-09-03 00:30:00.000001")),
            (2, None, None, None),
            (None, " MLA ", 3, at("2023-01-01 03:00:00")),
        ],
    )


@pytest.mark.parametrize("format", FILE_CONTENTS)
def test_missing_column_error_includes_column_name(spark, tmp_path, format):
    with pytest.raises(MissingColumnError, match=r"product_id \(stored as PRODUCT\)"):
        load_proposals(
            spark,
            tmp_path,
            FILE_CONTENTS[format],
            format,
            {**COLUMN_MAPPING, "product_id": "PRODUCT"},
        )


def test_empty_json_source_has_no_rows(spark, tmp_path):
    assert load_proposals(spark, tmp_path, "", "json").isEmpty()


def test_malformed_json_source_fails_instead_of_yielding_nulls(spark, tmp_path):
    # The last line is intentionally truncated.
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        load_proposals(
            spark, tmp_path, FILE_CONTENTS["json"] + '{"CUST": 4', "json"
        ).collect()


def test_catalog_table_timestamps_are_converted_to_utc(spark):
    source_df = spark.range(1).select(
        expr("TIMESTAMP '2024-02-29 22:00:00-03:00'").alias("Created_At")
    )
    source_df.createOrReplaceTempView("zoned_accounts")
    result = read_table(
        spark, Source("zoned_accounts", "table"), SCHEMAS["accounts"], ["created_at"]
    )
    assert collect_rows(result) == [(at("2024-03-01 01:00:00"),)]


def test_portfolio_supports_point_in_time_reads(spark, tmp_path):
    accounts = "1,,,,2024-03-14 23:59:59\n2,,,,2024-03-15 00:00:00\n3,,,,"
    portfolio = Portfolio.in_folder(
        spark, write_tables(tmp_path, {"accounts": accounts})
    )
    assert_same_rows(
        portfolio.as_known_on(parse_date("2024-03-15")).read("accounts", "account_id"),
        [(1,), (3,)],
    )


def line(account="1", amount="1.5", time="2024-02-29 23:59:59") -> str:
    return f"{account}|MLB|virtual|purchase|approved|{amount}|{time}"


# Synthetic export lines, most intentionally malformed, mapped to the expected reject reason (None if valid).
LINES = {
    line(): None,
    "||||||": None,
    line(
        account="0" * 17 + "7",
        amount="-" + "9" * 14 + ".9999",
        time="2023-09-03 00:30:00.123456",
    ): None,
    None: "shape",
    "": "shape",
    line() + "|": "shape",
    '1|"M|B"|virtual|purchase|approved|1|': "shape",
    "account_id|site|card_type|op_type|status|amount_usd|op_at": "account_id",
    **{
        line(account=text, amount="x"): "account_id"
        for text in ("-1", " 1", "1.0", "1" * 19, "١٢")
    },
    **{
        line(amount=text): "amount_usd"
        for text in ("1,5", "NaN", "1e3", ".5", "5.", "+5", "1.00001", "1" * 15)
    },
    **{
        line(time=text): "op_at"
        for text in (
            "2023-02-29 10:00:00",
            "2024-01-01 24:00:00",
            "2024-01-01 23:59:60",
            "2024-01-01T10:00:00",
            "2024-01-01",
            "2024-01-01 10:00:00.1234567",
            "2024-01-01 10:00:00\n",
            "0000-01-01 00:00:00",
        )
    },
}


@pytest.fixture
def export(spark):
    rows = [
        {"line_id": line_id, "file_name": "a.txt", "raw_line": text}
        for line_id, text in enumerate(LINES)
    ]
    return create_input_df(spark, "purchase_export", rows)


def test_invalid_lines_get_first_matching_reject_reason(export):
    assert (
        dict(collect_rows(parse_lines(export).select("raw_line", "reject_reason")))
        == LINES
    )


def test_load_lines_is_idempotent_and_preserves_decimal_precision(export, store):
    load_lines(export, store)
    load_lines(export, store)
    assert_same_rows(
        store.read(OPERATIONS).select("account_id", "amount_usd"),
        [(1, Decimal("1.5")), (None, None), (7, Decimal("-99999999999999.9999"))],
    )
    rejected = [("a.txt", text, reason) for text, reason in LINES.items() if reason]
    assert_same_rows(store.read(QUARANTINE).drop("line_id"), rejected)


def parse_payloads(spark, payloads):
    return parse_messages(
        create_input_df(
            spark, "proposal_feed", [{"payload": payload} for payload in payloads]
        )
    )


def test_invalid_messages_get_first_matching_reject_reason(spark):
    # Synthetic messages, all intentionally invalid.
    malformed = [
        None,
        "",
        "null",
        "7",
        '""',
        "[]",
        "[{}]",
        "{",
        "{}}",
        "{}]",
        "{} x",
        "{}{}",
        "{},{}",
    ]
    malformed += [
        "{'site': 'MLB'}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1,}',
        '{"a": "\t"}',
        '{},"closed":true}',
    ]
    invalid_ids = [
        "1.0",
        "1e3",
        "true",
        '""',
        '" 1"',
        '"+1"',
        "[1]",
        '{"id": 1}',
        "1" * 19,
        '"1\\n"',
    ]
    invalid_timestamps = [
        "2023-02-29T10:00:00",
        "2024-01-01 10:00:00",
        "2024-01-01T10:00:00.5Z",
        "2024-01-01T24:00:00",
    ]
    invalid_timestamps += [
        f"2024-01-01T10:00:00{zone}" for zone in ("z", "+18:01", "-03:60", "-0300", " ")
    ]
    expected = {
        **dict.fromkeys(malformed, "malformed"),
        **{
            f'{{"product_id": "x", "customer_id": {text}}}': "customer_id"
            for text in invalid_ids
        },
        **{
            f'{{"created_at": 0, "product_id": {text}}}': "product_id"
            for text in invalid_ids
        },
        **{f'{{"created_at": "{text}"}}': "created_at" for text in invalid_timestamps},
    }
    assert (
        dict(
            collect_rows(
                parse_payloads(spark, expected).select("payload", "reject_reason")
            )
        )
        == expected
    )


def test_message_exceeding_parser_limits_is_quarantined(spark):
    # Synthetic messages with a deeply nested or very long value in an ignored field.
    cases = {
        "[" * 900 + "]" * 900: None,
        "1" * 900: None,
        "[" * 1200 + "]" * 1200: "malformed",
        "1" * 1500: "malformed",
    }
    expected = {
        f'{{"site": "MLB", "ignored": {value}}}': reason
        for value, reason in cases.items()
    }
    assert (
        dict(
            collect_rows(
                parse_payloads(spark, expected).select("payload", "reject_reason")
            )
        )
        == expected
    )


def test_csv_preserves_single_nul_byte_value(spark, tmp_path):
    (tmp_path / "offers.csv").write_text('customer_id,site\n1,"\0"\n2,\n3,""\n')
    result = read_table(
        spark,
        Source(f"{tmp_path}/offers.csv", "csv"),
        SCHEMAS["proposals"],
        ["customer_id", "site"],
    )
    assert collect_rows(result) == [(1, "\0"), (2, None), (3, "")]


def test_valid_messages_are_cast_and_converted_to_utc(spark):
    expected = {
        " {} ": (None, None, None, None),
        '{"customer_id": null, "context": {"site": "landing", "customer_id": "x"}}': (
            None,
            None,
            None,
            None,
        ),
        '{"customer_id": "-007", "site": " M\\u00e9 ", "product_id": -1}': (
            -7,
            " Mé ",
            -1,
            None,
        ),
        '{"site": "", "created_at": "2023-09-03T00:30:00"}': (
            None,
            "",
            None,
            at("2023-09-03 00:30"),
        ),
        '{"site": 5, "created_at": "2024-02-29T22:00:00-03:30"}': (
            None,
            "5",
            None,
            at("2024-03-01 01:30"),
        ),
        '{"Site": "MLB", "created_at": "2024-01-01T00:00:00+18:00"}': (
            None,
            None,
            None,
            at("2023-12-31 06:00"),
        ),
    }
    messages = parse_payloads(spark, expected).drop("message_id", "sent_at")
    assert {row[0]: row[1:] for row in collect_rows(messages)} == {
        k: (None, *v) for k, v in expected.items()
    }
