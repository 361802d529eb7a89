"""Web archives: writing pages as WARC transactions, reading records, and assembling them into captures."""

from collections.abc import Iterator
from datetime import UTC, datetime
from functools import reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    length,
    lit,
    make_valid_utf8,
    nullif,
    pmod,
    sha1,
    struct,
    substring,
    to_json,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardscope.llm.batches import (
    SLICE_BYTES,
    SLICE_ROWS,
    split_batches_by_size,
    encode_utf8,
)
from cardscope.llm.tables import Lookup
from cardscope.llm.warc_format import BLANK_LINE, serialize_capture, parse_records
from cardscope.storage.folders import Folder

# Record types that hold the captured content; all other types describe one of these records.
RESPONSE_RECORD_TYPES = ("response", "revisit", "resource")
_RECORD_SCHEMA = """archive string, position long, record_id string, record_type string, date string, target_uri string,
    concurrent_to array<string>, refers_to string, declared_digest string, start_line string,
    fields map<string, string>, payload binary, payload_bytes long, payload_digest string, error string"""


def write_archives(
    pages: DataFrame, path: str, captured_at: datetime, min_revisit_bytes: int = 0
) -> None:
    """Write each page (`page_id`, `url`, `html`) as a request, a response and a metadata record.

    `path` must not exist. Each task writes one `.warc.gz` file, compressed per record and
    committed by Spark's own writer, so failed tasks leave no partial output on any file system.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id stores the
    payload and the others become revisit records. Null html becomes an empty payload, a null or empty
    URL becomes `about:blank`, and null ids sort last. Duplicate rows are all written, with the
    same record ids. Other columns are ignored.
    """
    date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    rows = pages.select(
        col("page_id").cast("long"),
        make_valid_utf8("url").alias("url"),
        encode_utf8("html"),
    )
    rows = rows.toDF("page_id", "url", "payload").withColumn(
        "sha1", unhex(sha1("payload"))
    )
    rows = rows.withColumn(
        "capture",
        _key(to_json(struct(lit(date).alias("date"), "page_id", "url", "sha1"))),
    )
    first_capture = F.min(struct(col("page_id").isNull(), "page_id", "capture"))[
        "capture"
    ]
    duplicate_payloads = (
        rows.where(length("payload") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(count("*").alias("pages"), first_capture.alias("original"))
        .where(col("pages") > 1)
    )
    original = nullif("original", "capture").alias("original")
    with_original = Lookup(duplicate_payloads, "sha1", uses="pages").join(rows, "left")

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "payload"):
            # Strip the trailing zero byte; the writer restores it as the line separator.
            encoded = [
                serialize_capture(date=date, **page)[:-1] for page in batch.to_pylist()
            ]
            yield pa.record_batch({"value": pa.array(encoded, pa.binary())})

    captures = with_original.select(
        "capture", "page_id", "url", "payload", "sha1", original
    )
    gzip_members = captures.mapInArrow(serialize_batches, "value binary").select(
        col("value").cast("string")
    )
    gzip_members.write.text(path, compression="none", lineSep="\0")
    folder = Folder(pages.sparkSession, path)
    for name in folder.names():
        folder.rename(name, f"{name.removesuffix('.txt')}.warc.gz")


def read_records(
    spark: SparkSession, path: str, payloads: bool = True, compressed: bool = True
) -> DataFrame:
    """Read one row per record from the `.warc.gz` files under `path`, or `.warc` files if not `compressed`.

    `start_line` and `fields` hold a block's HTTP header or WARC fields, and `payload` holds the rest.
    If `payloads` is false, `payload` is null but its size and base32 SHA-1 are still computed. Malformed
    records have an `error`. Compressed archives are streamed; uncompressed ones are loaded a file at a time.
    """
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))
    if compressed:
        files = spark.read.text(
            path, lineSep=BLANK_LINE.decode(), pathGlobFilter="*.warc.gz"
        )
        files = files.select(
            col("_metadata.file_path").alias("path"),
            col("value").cast("binary").alias("content"),
        )
    else:
        files = spark.read.load(path, "binaryFile", pathGlobFilter="*.warc").select(
            "path", "content"
        )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = (
            [column.to_numpy(zero_copy_only=False) for column in batch]
            for batch in split_batches_by_size(batches, "content")
        )
        rows = (
            row
            for paths, contents in columns
            for row in zip(paths, contents, strict=True)
        )
        buffer, buffered_bytes = [], 0
        # Spark never splits these files, so each file's chunks arrive contiguously and in order.
        for archive, archive_rows in groupby(rows, itemgetter(0)):
            chunks = (
                chunk
                for _, content in archive_rows
                for chunk in content.split(BLANK_LINE)
            )
            for position, record in enumerate(parse_records(chunks)):
                payload = record.get("payload") if payloads else None
                buffer.append(
                    {
                        **record,
                        "archive": archive,
                        "position": position,
                        "payload": payload,
                    }
                )
                buffered_bytes += len(payload or b"")
                if buffered_bytes >= SLICE_BYTES or len(buffer) >= SLICE_ROWS:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    return files.mapInArrow(parse_batches, _RECORD_SCHEMA)


def assemble_captures(records: DataFrame, max_nested: int = 1000) -> DataFrame:
    """Group records into one row per capture, with a `response` and arrays of `requests` and `metadata`.

    A response is any record with a type in `RESPONSE_RECORD_TYPES`. Requests and metadata are assigned
    to the nearest response reachable via WARC-Concurrent-To links, in either direction and across
    files; the lowest `capture_key` breaks ties. Unmatched records get a row with a null response.
    Other record types are dropped, and duplicate records are preserved.

    A capture with more than `max_nested` attached records is split into rows of about that size,
    which share its `capture_key` and are numbered by `part`. `records` is scanned several times.
    """
    keyed = records.select(
        _key(coalesce("record_id", concat_ws(" ", "archive", "position"))).alias("key"),
        struct("*").alias("record"),
    )
    response_records = keyed.where(
        col("record.record_type").isin(*RESPONSE_RECORD_TYPES)
    )
    auxiliary_records = keyed.where(
        col("record.record_type").isin("request", "metadata")
    )
    capture_keys = _resolve_capture_keys(response_records, auxiliary_records)
    oversized_captures = (
        capture_keys.table.groupBy("capture_key")
        .count()
        .where(col("count") > max_nested)
    )
    attached = capture_keys.join(auxiliary_records, "left").withColumn(
        "capture_key", coalesce("capture_key", "key")
    )
    location_hash = xxhash64("record.archive", "record.position")
    part = coalesce(pmod(location_hash, ceil(col("count") / max_nested)), lit(0)).cast(
        "int"
    )
    nested = (
        Lookup(oversized_captures, "capture_key", uses="count")
        .join(attached, "left")
        .groupBy("capture_key", part.alias("part"))
        .agg(collect_list("record").alias("records"))
    )

    def get_sorted_records(record_type: str) -> Column:
        matching = F.filter(
            coalesce("records", array()),
            lambda record: record["record_type"] == record_type,
        )
        return array_sort(
            matching,
            lambda a, b: (_record_location(a) > _record_location(b)).cast("int")
            - (_record_location(a) < _record_location(b)).cast("int"),
        )

    responses = response_records.select(
        col("key").alias("capture_key"), lit(0).alias("part"), "record"
    )
    return responses.join(nested, ["capture_key", "part"], "full").select(
        F.hex("capture_key").alias("capture_key"),
        "part",
        col("record").alias("response"),
        get_sorted_records("request").alias("requests"),
        get_sorted_records("metadata").alias("metadata"),
    )


def _key(text: Column) -> Column:
    return unhex(substring(sha1(text), 1, 32))


def _record_location(record: Column) -> Column:
    return struct(record["archive"], record["position"])


def _resolve_capture_keys(
    response_records: DataFrame, auxiliary_records: DataFrame
) -> Lookup:
    """Map each request or metadata `key` to a `capture_key` by breadth-first search from the responses."""
    directed_edges = response_records.union(auxiliary_records).select(
        "key", explode("record.concurrent_to").alias("peer")
    )
    directed_edges = directed_edges.withColumn("peer", _key(col("peer")))
    edges = directed_edges.union(directed_edges.select("peer", "key"))
    auxiliary_keys = Lookup(auxiliary_records.select("key").distinct(), "key")
    frontier = Lookup(
        response_records.select(
            col("key").alias("peer"), col("key").alias("capture_key")
        ).distinct(),
        "peer",
    )
    edges = auxiliary_keys.join(edges)
    unresolved_count = auxiliary_keys.size
    hops = []
    while not hops or (unresolved_count and frontier.size):
        resolved = (
            frontier.join(edges)
            .groupBy("key")
            .agg(F.min("capture_key").alias("capture_key"))
        )
        hops.append(Lookup(resolved, "key"))
        if unresolved_count := unresolved_count - hops[-1].size:
            edges = hops[-1].join(edges, "left_anti")
            frontier = Lookup(hops[-1].table.withColumnRenamed("key", "peer"), "peer")
    return (
        hops[0]
        if len(hops) == 1
        else Lookup(reduce(DataFrame.union, (hop.table for hop in hops)), "key")
    )
