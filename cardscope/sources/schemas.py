"""Declared schemas of the input tables. All columns are nullable and keys may contain duplicates."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
TEXT = StringType()
MONEY = DecimalType(18, 4)
UTC_TIME = TimestampNTZType()

# Warehouse load timestamp. Sources only need it for jobs that depend on load time.
LOAD_TIME = "loaded_at"

# The event-time column of each of the three tables that feed the marts.
EVENT_TIME = {"proposals": "created_at", "accounts": "created_at", "purchases": "op_at"}


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_OPERATION_COLUMN_TYPES = {
    "account_id": ID,
    "site": TEXT,
    "card_type": TEXT,
    "op_type": TEXT,
    "status": TEXT,
    "amount_usd": MONEY,
    "op_at": UTC_TIME,
}
OPERATION_COLUMNS = tuple(_OPERATION_COLUMN_TYPES)

SCHEMAS = {
    "proposals": _schema(
        customer_id=ID,
        site=TEXT,
        product_id=ID,
        created_at=UTC_TIME,
        loaded_at=UTC_TIME,
    ),
    "accounts": _schema(
        account_id=ID, site=TEXT, product_id=ID, created_at=UTC_TIME, loaded_at=UTC_TIME
    ),
    "purchases": _schema(**_OPERATION_COLUMN_TYPES, loaded_at=UTC_TIME),
    "account_holders": _schema(account_id=ID, customer_id=ID, holder_role=TEXT),
    "purchase_changes": _schema(
        change_id=ID,
        op_id=ID,
        change_kind=TEXT,
        **_OPERATION_COLUMN_TYPES,
        loaded_at=UTC_TIME
    ),
    "purchase_export": _schema(line_id=ID, file_name=TEXT, raw_line=TEXT),
    "proposal_feed": _schema(message_id=ID, sent_at=UTC_TIME, payload=TEXT),
    "report_slices": _schema(
        slice_id=ID,
        sites=ArrayType(TEXT),
        month_from=TEXT,
        month_to=TEXT,
        product_name=TEXT,
        card_type=TEXT,
    ),
}
