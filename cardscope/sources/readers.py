"""Batch and streaming readers that conform any Spark source to its declared schema."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from copy import copy
from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrays_overlap, col, json_object_keys, lit, trim
from pyspark.sql.types import (
    DataType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from cardscope.functions.dates import (
    is_on_or_after,
    is_in_window,
    parse_utc_timestamp_ntz,
    to_utc_timestamp_ntz,
)
from cardscope.periods import ReportWindow, month_start
from cardscope.sources.schemas import LOAD_TIME, SCHEMAS, UTC_TIME

# Malformed records fail the read instead of becoming rows of nulls. Spark reads both quoted and
# unquoted empty CSV fields as null unless `nullValue` is a sentinel that never occurs in the data.
_NULL_MARKER = "null-5f0c1e7ab3d94c62a8e4d17b90f6c3a5"
_FORMAT_OPTIONS = {
    "csv": {
        "mode": "FAILFAST",
        "header": "true",
        "enforceSchema": "false",
        "nullValue": _NULL_MARKER,
    },
    "json": {"mode": "FAILFAST"},
}

# Maximum input size per micro-batch, which limits how much is reprocessed after a failure.
BYTES_PER_BATCH = 32 * 1024**3


class MissingColumnError(ValueError):
    """Raised when a source is missing a required column."""


@dataclass(frozen=True)
class Source:
    """The location and read configuration of a source table.

    `format` is a Spark file format, or "table" when `location` names a catalog table.
    `columns` maps declared column names to source column names, where they differ.
    `date_partition` and `load_partition` name the partition columns that hold each row's UTC event
    date and load date, and are used for partition pruning. With a `partition_grain` of "month"
    they hold the first day of the month instead.
    """

    location: str
    format: str = "parquet"
    columns: Mapping[str, str] = field(default_factory=dict)
    options: Mapping[str, str] = field(default_factory=dict)
    date_partition: str | None = None
    load_partition: str | None = None
    partition_grain: str = "day"

    def __post_init__(self) -> None:
        if self.partition_grain not in ("day", "month"):
            raise ValueError(
                f'the partition grain is "day" or "month", not "{self.partition_grain}"'
            )

    def partition_of(self, day: date) -> date:
        return month_start(day) if self.partition_grain == "month" else day

    def stored_name(self, column: str) -> str:
        return self.columns.get(column, column)

    @property
    def reader_options(self) -> dict[str, str]:
        return {**_FORMAT_OPTIONS.get(self.format, {}), **self.options}


def read_table(
    spark: SparkSession,
    source: Source,
    schema: StructType,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read a source and conform it to `schema`, optionally selecting only `columns`."""
    return conform_to_schema(
        scan(spark, source, schema), source, schema, columns or schema.names
    )


def read_stream(
    spark: SparkSession,
    source: Source,
    schema: StructType,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Read a directory or table as a file stream and conform it to `schema`.

    Each micro-batch reads up to `bytes_per_batch` bytes, but always at least one file. Binary formats
    use the schema of the existing files, or the declared types if there are no files yet.
    CSV files must contain the declared columns in schema order.
    """
    reader = spark.readStream.options(**source.reader_options).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    if source.format == "table":
        raw_df = reader.table(source.location)
    else:
        raw_df = reader.load(
            source.location, source.format, _stored_schema(spark, source, schema)
        )
    # The load timestamp is optional for streaming sources.
    columns = [
        name
        for name in schema.names
        if name != LOAD_TIME or source.stored_name(name) in raw_df.columns
    ]
    return conform_to_schema(raw_df, source, schema, columns)


def _stored_schema(
    spark: SparkSession, source: Source, schema: StructType
) -> StructType:
    is_text = source.format in _FORMAT_OPTIONS
    if not is_text:
        try:
            return scan(spark, source, schema).schema
        except AnalysisException as error:
            if error.getCondition() not in ("UNABLE_TO_INFER_SCHEMA", "PATH_NOT_FOUND"):
                raise
    types = {
        source.stored_name(column.name): StringType() if is_text else column.dataType
        for column in schema
    }
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def scan(spark: SparkSession, source: Source, schema: StructType) -> DataFrame:
    """Read a source without renaming or casting. Text formats are read as strings, with no type inference."""
    reader = spark.read.options(**source.reader_options)
    if source.format == "table":
        return reader.table(source.location)
    if source.format == "json":
        field_names = _find_json_fields(
            spark, source, map(source.stored_name, schema.names)
        )
        reader = reader.schema(
            StructType([StructField(name, StringType()) for name in field_names])
        )
    return reader.format(source.format).load(source.location)


def conform_to_schema(
    raw_df: DataFrame, source: Source, schema: StructType, columns: Sequence[str]
) -> DataFrame:
    """Rename and cast `columns` to match `schema`. Raise `MissingColumnError` if any are missing."""
    source_types = {column.name.lower(): column.dataType for column in raw_df.schema}
    source_names = {column: source.stored_name(column) for column in columns}
    missing = [
        column if name == column else f"{column} (stored as {name})"
        for column, name in source_names.items()
        if name.lower() not in source_types
    ]
    if missing:
        raise MissingColumnError(
            f"{source.location} has no column {', '.join(missing)}"
        )
    return raw_df.select(
        *[
            _cast(
                col(f"`{name}`"), source_types[name.lower()], schema[column].dataType
            ).alias(column)
            for column, name in source_names.items()
        ]
    )


def _cast(value: Column, source_type: DataType, target_type: DataType) -> Column:
    if target_type == UTC_TIME and isinstance(source_type, TimestampType):
        return to_utc_timestamp_ntz(value)
    if target_type == UTC_TIME and isinstance(source_type, StringType):
        return parse_utc_timestamp_ntz(value)
    return value.cast(target_type)


def _find_json_fields(
    spark: SparkSession, source: Source, wanted: Iterable[str]
) -> list[str]:
    """Return the `wanted` fields present in at least one record, or all of them if the source is empty.

    Each search stops at the first record with an unseen field, so a source with complete records
    needs only one line read instead of a full scan.
    """
    wanted = list(wanted)
    lines = spark.read.options(**source.options).text(source.location)
    records = lines.select(json_object_keys("value").alias("members"))
    unseen_fields = set(wanted)
    while unseen_fields:
        record = records.filter(
            arrays_overlap("members", lit(sorted(unseen_fields)))
        ).first()
        if record is None:
            break
        unseen_fields -= set(record.members)
    if unseen_fields and lines.filter(trim("value") != "").isEmpty():
        return wanted
    return [name for name in wanted if name not in unseen_fields]


def loaded_before(cutoff: date | datetime) -> Column:
    """Return a predicate for rows loaded before `cutoff`. Rows with a null load timestamp always match."""
    loaded_at = col(LOAD_TIME)
    return loaded_at.isNull() | (loaded_at < lit(cutoff.isoformat()).cast(UTC_TIME))


class Portfolio:
    """The input tables of one card portfolio.

    Sources are opened lazily, so an unreadable source only affects the jobs that read it.
    If `known_on` is set, tables are read as of the start of that day.
    """

    def __init__(
        self,
        spark: SparkSession,
        sources: Mapping[str, Source],
        known_on: date | None = None,
    ) -> None:
        self.spark = spark
        self.sources = dict(sources)
        self.known_on = known_on
        self._needed: dict[str, ReportWindow] = {}
        self._loaded_from: date | None = None
        self._scans: dict[tuple[str, bool], DataFrame] = {}

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> Portfolio:
        """Create a portfolio from one `<table>.parquet` file or directory per table."""
        return cls(
            spark, {table: Source(f"{folder}/{table}.parquet") for table in SCHEMAS}
        )

    @classmethod
    def of(cls, spark: SparkSession, data: Data) -> Portfolio:
        return data if isinstance(data, Portfolio) else cls.in_folder(spark, data)

    def as_known_on(self, as_of_date: date) -> Portfolio:
        return self._changed(known_on=as_of_date)

    def with_sources(self, **sources: Source) -> Portfolio:
        return self._changed(sources={**self.sources, **sources}, _scans={})

    def within(self, **windows: ReportWindow) -> Portfolio:
        """Prune date partitions outside each named table's window. Callers must still filter the rows."""
        return self._changed(_needed={**self._needed, **windows})

    def loaded_from(self, start_date: date | None) -> Portfolio:
        """Prune load partitions before `start_date`, keeping the null partition. Callers must still filter the rows."""
        return self._changed(_loaded_from=start_date)

    def read(self, table: str, *columns: str) -> DataFrame:
        """Read the given columns of a table, defaulting to all except the load timestamp."""
        schema = SCHEMAS[table]
        columns = columns or tuple(name for name in schema.names if name != LOAD_TIME)
        if self.known_on is None or LOAD_TIME not in schema.names:
            return self._read(table, columns)
        df = self._read(table, tuple(dict.fromkeys((*columns, LOAD_TIME))))
        return df.filter(loaded_before(self.known_on)).select(*columns)

    def read_with_load_time(self, table: str) -> DataFrame:
        return self.read(table, *SCHEMAS[table].names)

    @property
    def proposals(self) -> DataFrame:
        return self.read("proposals")

    @property
    def accounts(self) -> DataFrame:
        return self.read("accounts")

    @property
    def purchases(self) -> DataFrame:
        return self.read("purchases")

    @property
    def holders(self) -> DataFrame:
        return self.read("account_holders")

    def _changed(self, **overrides) -> Portfolio:
        updated = copy(self)
        vars(updated).update(overrides)
        return updated

    def _read(self, table: str, columns: Sequence[str]) -> DataFrame:
        source = self.sources[table]
        with_load_time = LOAD_TIME in columns
        schema = StructType(
            [c for c in SCHEMAS[table] if with_load_time or c.name != LOAD_TIME]
        )
        if (table, with_load_time) not in self._scans:
            self._scans[table, with_load_time] = scan(self.spark, source, schema)
        raw_df = self._scans[table, with_load_time]
        if source.date_partition is not None and (window := self._needed.get(table)):
            raw_df = raw_df.filter(
                is_in_window(
                    source.date_partition,
                    window.since(source.partition_of(window.start)),
                )
            )
        if source.load_partition is not None and self._loaded_from is not None:
            load_col = col(source.load_partition)
            raw_df = raw_df.filter(
                load_col.isNull()
                | is_on_or_after(load_col, source.partition_of(self._loaded_from))
            )
        return conform_to_schema(raw_df, source, schema, columns)


# Query input: a portfolio, or a directory with one `<table>.parquet` per table.
Data = Portfolio | str
