"""Small helpers for building column expressions."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(lambda left, right: left & right, conditions, lit(True))


def not_null(*columns: str) -> Column:
    return all_of(col(column).isNotNull() for column in columns)


def or_zero(value: ColumnOrName) -> Column:
    return coalesce(value, lit(0))


def total(value: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return or_zero(F.sum(value))


def explode_rows(rows: Iterable[Mapping[str, Column]]) -> Column:
    """Explode each input row into the given rows, which must all have the same fields."""
    structs = [
        struct(*[value.alias(name) for name, value in row.items()]) for row in rows
    ]
    return inline(array(*structs))
