"""Parsing and validation of JSON proposal messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_json,
    get,
    json_array_length,
    lit,
    substring,
    timestamp_add,
    transform,
    when,
)

from cardscope.functions.columns import or_zero
from cardscope.sources.schemas import ID, UTC_TIME
from cardscope.sources.validation import (
    DATE_PATTERN,
    TIME_PATTERN,
    prevent_inlining,
    first_invalid_field,
    is_full_match,
    cast_if_matches,
)

PROPOSAL_COLUMNS = ("customer_id", "site", "product_id", "created_at")

_ID_PATTERN = r"-?[0-9]{1,18}"
_OFFSET_PATTERN = r"[+-]((0[0-9]|1[0-7]):[0-5][0-9]|18:00)"
_INSTANT_PATTERN = rf"{DATE_PATTERN}T{TIME_PATTERN}(Z|{_OFFSET_PATTERN})?"
_LOCAL_TIME_LENGTH = len("2024-01-31T23:59:59")
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse `payload`, adding the typed proposal columns and `reject_reason`.

    Missing and null fields are valid nulls, unknown fields are ignored, and timestamps are converted to
    UTC. The reject reason is "malformed" if the payload is not exactly one JSON object, otherwise the
    name of the first invalid field. Parsed values are only meaningful for accepted messages.

    Spark's JSON parser fails on values nested about 1,000 levels deep and on numbers of more than 1,000
    digits, even in ignored fields. In that case the entire message is quarantined as malformed.
    """
    fields = col("_members")
    raw_fields = {column: fields[column] for column in PROPOSAL_COLUMNS}
    typed_fields = {
        "customer_id": cast_if_matches(raw_fields["customer_id"], _ID_PATTERN, ID),
        "product_id": cast_if_matches(raw_fields["product_id"], _ID_PATTERN, ID),
        "created_at": _parse_utc_timestamp(raw_fields["created_at"]),
    }
    reject_reason = when(
        fields.isNotNull(), first_invalid_field(raw_fields, typed_fields)
    ).otherwise("malformed")
    parsed_columns = [
        value.alias(column) for column, value in {**raw_fields, **typed_fields}.items()
    ]
    parsed = messages.withColumn("_members", prevent_inlining(_members(col("payload"))))
    return parsed.select(
        *messages.columns, reject_reason.alias("reject_reason"), *parsed_columns
    )


def _members(payload: Column) -> Column:
    """Extract the proposal fields as strings, or null if the payload is not exactly one JSON object.

    Spark's parser ignores anything after the first value. To detect trailing content, the payload is
    parsed wrapped in an array and wrapped in an object; no trailing text can be valid in both.
    """
    fields_ddl = ", ".join(f"{column}: string" for column in PROPOSAL_COLUMNS)
    wrapped_payload = concat(lit('{"body":'), payload, lit(',"closed":true}'))
    parsed = from_json(
        wrapped_payload, f"body struct<{fields_ddl}>, closed boolean", _STRICT_JSON
    )
    is_single_value = json_array_length(concat(lit("["), payload, lit("]"))) == 1
    bodies = transform(
        array(parsed), lambda wrapper: when(wrapper.closed, wrapper.body)
    )
    return when(is_single_value, get(bodies, 0))


def _parse_utc_timestamp(text: Column) -> Column:
    local_time = substring(text, 1, _LOCAL_TIME_LENGTH).try_cast(UTC_TIME)
    offset = substring(text, _LOCAL_TIME_LENGTH + 1, len("+00:00"))
    hours, minutes = (substring(offset, start, 2).try_cast("int") for start in (2, 5))
    minutes_to_utc = or_zero(hours * 60 + minutes) * when(
        offset.startswith("-"), 1
    ).otherwise(-1)
    is_valid = is_full_match(text, _INSTANT_PATTERN)
    return when(is_valid, timestamp_add("MINUTE", minutes_to_utc, local_time))
