"""Strict field validation and row-level validation results, shared by the raw text loaders."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode_outer, when
from pyspark.sql.types import DataType

QUARANTINE = "quarantine"

# The cast checks that the day is valid for its month. Year 0 does not exist, so the pattern rejects it.
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check that the entire string matches `pattern`. Unlike `$`, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def cast_if_matches(text: Column, pattern: str, data_type: DataType) -> Column:
    """Cast `text` if it fully matches `pattern`, otherwise return null. A plain cast is far more lenient."""
    return when(is_full_match(text, pattern), text.try_cast(data_type))


def first_invalid_field(
    raw_fields: Mapping[str, Column], typed_fields: Mapping[str, Column]
) -> Column:
    """Return the name of the first non-null field that failed to parse, or null if all are valid."""
    return coalesce(
        *[
            when(raw_fields[name].isNotNull() & value.isNull(), name)
            for name, value in typed_fields.items()
        ]
    )


def prevent_inlining(value: Column) -> Column:
    """Wrap an expensive expression in a generator so Catalyst cannot inline it into downstream filters."""
    return explode_outer(array(value))


def is_accepted() -> Column:
    return col("reject_reason").isNull()


def validation_results(accepted: DataFrame, rejected: DataFrame, key: str) -> DataFrame:
    """Return one row per input record: its parsed values if accepted, otherwise `reject_reason` and nulls."""
    return rejected.select(key, "reject_reason").unionByName(
        accepted, allowMissingColumns=True
    )
