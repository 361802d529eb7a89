"""Parsing and validation of pipe-delimited card operation exports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, lit, nullif, size, split, when

from cardscope.concurrency import run_concurrently
from cardscope.sources.schemas import OPERATION_COLUMNS, SCHEMAS
from cardscope.sources.validation import (
    DATE_PATTERN,
    QUARANTINE,
    TIME_PATTERN,
    prevent_inlining,
    first_invalid_field,
    is_accepted,
    cast_if_matches,
)
from cardscope.storage.store import Store

OPERATIONS = "operations"

# Patterns for the fields that need validation, in the order they are checked.
_PATTERNS = {
    "account_id": r"[0-9]{1,18}",
    "amount_usd": r"-?[0-9]{1,14}(\.[0-9]{1,4})?",
    "op_at": rf"{DATE_PATTERN} {TIME_PATTERN}(\.[0-9]{{1,6}})?",
}


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse `raw_line`, adding the typed operation columns and `reject_reason`.

    Fields are neither quoted nor trimmed, and an empty field is a valid null. The reject reason is
    "shape" for a wrong field count, otherwise the name of the first invalid field. Parsed values
    are only meaningful for accepted lines.
    """
    fields = col("_fields")
    raw_fields = {
        column: nullif(get(fields, position), lit(""))
        for position, column in enumerate(OPERATION_COLUMNS)
    }
    typed_fields = {
        column: cast_if_matches(
            raw_fields[column], pattern, SCHEMAS["purchases"][column].dataType
        )
        for column, pattern in _PATTERNS.items()
    }
    has_valid_field_count = size(fields) == len(OPERATION_COLUMNS)
    reject_reason = when(
        has_valid_field_count, first_invalid_field(raw_fields, typed_fields)
    ).otherwise("shape")
    parsed_columns = [
        value.alias(column) for column, value in {**raw_fields, **typed_fields}.items()
    ]
    split_lines = lines.withColumn(
        "_fields", prevent_inlining(split("raw_line", r"\|"))
    )
    return split_lines.select(
        *lines.columns, reject_reason.alias("reject_reason"), *parsed_columns
    )


def load_lines(lines: DataFrame, store: Store) -> None:
    """Atomically publish valid lines to "operations" and rejected lines to "quarantine".

    Both tables are overwritten, so reloading the same export is idempotent.
    """
    parsed = parse_lines(lines)
    accepted = parsed.filter(is_accepted()).select("line_id", *OPERATION_COLUMNS)
    rejected = parsed.filter(~is_accepted()).select(*lines.columns, "reject_reason")
    with store.update() as update:
        run_concurrently(
            store.spark,
            lambda: update.overwrite(OPERATIONS, accepted),
            lambda: update.overwrite(QUARANTINE, rejected),
        )
