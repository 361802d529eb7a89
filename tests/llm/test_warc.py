import base64
import gzip
import hashlib
import random
import zlib
from datetime import UTC, datetime

from hypothesis import given, settings
from hypothesis import strategies as st

from cardscope.llm import queries
from cardscope.llm.warc import assemble_captures, read_records, write_archives
from cardscope.llm.warc_format import BLANK_LINE, MAX_MEMBER_BYTES, parse_records
from tests import support
from tests.llm.corpus import (
    NO_BROADCAST_CONF,
    collect_sorted_by_id,
    read_rows,
    with_conflicting_columns,
    write_corpus,
)


def record(
    record_type: str, record_id: str, *concurrent_to: str, block: bytes = b""
) -> bytes:
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"WARC-Record-ID: <{record_id}>",
        f"Content-Length: {len(block)}",
    ]
    lines += [f"WARC-Concurrent-To:\r\n <{linked_id}>" for linked_id in concurrent_to]
    return "\r\n".join(lines).encode() + BLANK_LINE + block + BLANK_LINE


@given(
    st.lists(
        st.lists(
            st.sampled_from(
                [b"\r", b"\n", b"\r\n", b"\xff", record("resource", "inner")]
            )
        ).map(b"".join)
    )
)
@settings(deadline=None, max_examples=300)
def test_parses_blocks_containing_blank_lines_and_nested_records(blocks):
    archive = b"".join(record("resource", "r", block=block) for block in blocks)
    assert [
        (row["payload"], row["error"])
        for row in parse_records(archive.split(BLANK_LINE))
    ] == [(block, None) for block in blocks]


def test_parser_reports_corrupt_records_and_continues():
    # The archive is corrupted on purpose.
    valid = record("resource", "r", block=b"12345678")
    archive = (
        b"junk\r\n\r\nmore junk\r\n\r\n"
        + valid
        + valid.replace(b"Length: 8", b"Length: 3")
        + valid
        + valid[:-10]
    )
    errors = [row["error"] for row in parse_records(archive.split(BLANK_LINE))]
    assert errors == [
        "no record header",
        None,
        "block longer than declared",
        None,
        "block cut short",
    ]


def test_written_archives_are_valid_warc_and_round_trip(spark, tmp_path):
    newline_heavy_text = "".join(random.Random(0).choices("\r\n\r\nx", k=300_000))
    html = [
        "<p>é\0</p>",
        None,
        "﻿\r\n\r\nWARC/1.1\r\n",
        newline_heavy_text,
        "a" * (MAX_MEMBER_BYTES + 9),
        "<p>é\0</p>",
        "",
    ]
    rows = [
        (page_id, "http://example.com/a b\r\nX: y" if page_id else None, text)
        for page_id, text in enumerate(html)
    ]
    pages_df = with_conflicting_columns(
        support.create_df(spark, "page_id long, url string, html string", rows)
    )
    write_archives(
        pages_df,
        f"{tmp_path}/out",
        datetime(2024, 3, 15, tzinfo=UTC),
        min_revisit_bytes=1,
    )

    archives = [
        path.read_bytes()
        for path in (tmp_path / "out").glob("*.warc.gz")
        if path.stat().st_size
    ]
    assert gzip.decompress(b"".join(archives)).count(
        b"\r\nWARC-Date: 2024-03-15T00:00:00Z\r\n"
    ) == 3 * len(html)
    assert (
        zlib.decompressobj(wbits=31).decompress(archives[0]).count(b"WARC-Record-ID")
        == 1
    )

    captures = assemble_captures(read_records(spark, f"{tmp_path}/out")).collect()
    captures.sort(key=lambda capture: capture.metadata[0].fields["page-id"])
    responses = [capture.response for capture in captures]
    assert [row.payload.decode() for row in responses] == [
        html[0],
        "",
        *html[2:5],
        "",
        "",
    ]
    assert [row.record_type for row in responses] == ["response"] * 5 + [
        "revisit",
        "response",
    ]
    assert responses[5].refers_to == responses[0].record_id
    assert responses[5].declared_digest == responses[0].declared_digest
    assert [row.target_uri for row in responses[:2]] == [
        "about:blank",
        "http://example.com/a%20b%0D%0AX:%20y",
    ]
    assert [request.fields for request in captures[1].requests] == [
        {"host": "example.com"}
    ]


def test_capture_assembly_follows_links_in_both_directions_and_across_files(
    spark, tmp_path
):
    hot_key_records = [record("metadata", f"m{i}", "c") for i in range(40)]
    first_file = [
        record("warcinfo", "info"),
        record("request", "ask-a", "a"),
        record("response", "b", "ask-b"),
    ]
    second_file = [
        record("response", "a"),
        record("request", "ask-b"),
        record("metadata", "about-b", "ask-b"),
    ]
    third_file = [
        record("metadata", "orphan", "missing"),
        record("revisit", "alone"),
        record("response", "c"),
        *hot_key_records,
    ]
    for name, records in (("1", first_file), ("2", second_file), ("3", third_file)):
        (tmp_path / f"{name}.warc").write_bytes(b"".join(records))
    with support.settings(spark, NO_BROADCAST_CONF):
        captures = assemble_captures(
            read_records(spark, str(tmp_path), compressed=False), max_nested=10
        ).collect()

    [hot_key] = {row.capture_key for row in captures if row.part}
    part_sizes = [len(row.metadata) for row in captures if row.capture_key == hot_key]
    assert len(part_sizes) == 4 and sum(part_sizes) == 40
    record_id_groups = {
        (
            row.response and row.response.record_id,
            *(item.record_id for item in row.requests + row.metadata),
        )
        for row in captures
        if row.capture_key != hot_key
    }
    assert record_id_groups == {
        ("<a>", "<ask-a>"),
        ("<b>", "<ask-b>", "<about-b>"),
        (None, "<orphan>"),
        ("<alone>",),
    }


def test_archived_pages_reports_payload_size_digest_and_original_page(spark, tmp_path):
    html = [
        row["html"] for row in read_rows(support.get_sample_dir("sf0.001"), "pages")
    ] + [None, "", "é"] * 20
    pages = [(len(html) - i, None, text) for i, text in enumerate(html)]
    expected, first_page_ids = [], {}
    for page_id, _, text in reversed(pages):
        payload = (text or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append(
            (
                page_id,
                len(payload),
                digest,
                "revisit" if payload in first_page_ids else "response",
                first_page_ids.get(payload),
            )
        )
        first_page_ids.setdefault(payload, page_id)
    result_df = queries.archived_pages(spark, write_corpus(tmp_path, {"pages": pages}))
    assert [row[:5] for row in collect_sorted_by_id(result_df)] == expected
