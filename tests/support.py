"""Helpers shared by the tests: small tables, DuckDB views and row comparison."""

import csv
import io
import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardscope.periods import DEFAULT_RUN_DATE, ReportWindow
from cardscope.session import spark_session
from cardscope.sources.schemas import ID, MONEY, SCHEMAS, TEXT, UTC_TIME

WINDOW = ReportWindow.trailing(DEFAULT_RUN_DATE)

_PARSERS = {ID: int, TEXT: str, MONEY: Decimal, UTC_TIME: datetime.fromisoformat}


def create_local_session() -> SparkSession:
    """Create a small local session in a non-UTC time zone with DST. Results must not depend on the zone."""
    spark = spark_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Santiago",
        }
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def get_sample_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def parse_date(text: str) -> date:
    return date.fromisoformat(text)


def parse_rows(table_name: str, csv_text: str) -> list[dict]:
    """Parse input table rows from CSV in schema column order. `#` starts a comment; empty fields are null."""
    lines = [line.split("#")[0].strip() for line in csv_text.splitlines()]
    return [
        {
            field.name: _PARSERS[field.dataType](value) if value else None
            for field, value in zip(SCHEMAS[table_name], values, strict=False)
        }
        for values in csv.reader(io.StringIO("\n".join(filter(None, lines))))
    ]


def create_arrow_table(table_name: str, rows: Sequence[Mapping] | str) -> pa.Table:
    rows = parse_rows(table_name, rows) if isinstance(rows, str) else rows
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name]))


def create_input_df(
    spark: SparkSession, table_name: str, rows: Sequence[Mapping] | str
) -> DataFrame:
    """Create a DataFrame with the declared schema of an input table."""
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[Mapping] | str]) -> str:
    """Write all portfolio tables to `data_dir` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            create_arrow_table(table_name, tables.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the portfolio tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table_name} AS SELECT * FROM '{files}'")
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that rows match in any order: doubles within a small tolerance, all other values exactly."""
    actual_rows, expected_rows = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows, strict=False):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    expected_columns, expected_rows = run_sql(data_dir, sql)
    assert df.columns == expected_columns
    assert_same_rows(df, expected_rows)


def _sort_key(row: tuple) -> list:
    rounded_values = (
        float(f"{v:.10g}") if isinstance(v, float | Decimal) else v for v in row
    )
    return [(value is not None, value) for value in rounded_values]


def _values_match(left, right) -> bool:
    if None not in (left, right) and float in (type(left), type(right)):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-9)
    return left == right
