import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardscope.llm import queries
from cardscope.llm.license_templates import BASE_PHRASES, NOTICES, Template
from cardscope.llm.licenses import LicenseScanner, scan_licenses
from cardscope.llm.suffix_automaton import Match, SuffixAutomaton
from tests.llm.corpus import (
    collect_sorted_by_id,
    documents,
    replace_words,
    generate_text,
    read_rows,
    write_corpus,
)
from tests.support import assert_same_rows, get_query_plan, get_sample_dir

TOKENS = st.lists(st.integers(0, 2), max_size=12)
NOTICE = {template.label: " ".join(template.text.split()) for template in NOTICES}


def detect_license_labels(text: str) -> list[str]:
    _, [spans] = LicenseScanner(
        NOTICES, min_match=3, max_gap=12, min_coverage=0.7
    ).scan([text.encode()])
    return [span.label for span in spans]


@given(st.lists(TOKENS, max_size=4), TOKENS, st.integers(1, 3))
@settings(deadline=None, max_examples=300)
def test_automaton_maximal_matches_equal_brute_force(sequences, text, min_length):
    expected = []
    for seq_id, sequence in enumerate(sequences):
        for text_start, seq_start in product(range(len(text)), range(len(sequence))):
            is_equal = [
                a == b
                for a, b in zip(text[text_start:], sequence[seq_start:], strict=False)
            ]
            length = [*is_equal, False].index(False)
            if length >= min_length and not (
                text_start
                and seq_start
                and text[text_start - 1] == sequence[seq_start - 1]
            ):
                expected.append(
                    Match(seq_id, text_start + length, seq_start + length, length)
                )
    assert sorted(
        SuffixAutomaton(sequences, min_length).maximal_matches(text)
    ) == sorted(expected)


@pytest.mark.parametrize("label", NOTICE)
def test_commented_notice_is_distinguished_from_similar_licenses(label):
    assert detect_license_labels(
        f"{generate_text(1, 30)}\n# " + NOTICE[label].upper().replace(" ", "\n# ")
    ) == [label]


def test_matches_are_chained_across_edits_but_not_across_long_gaps_or_out_of_order():
    head, tail = NOTICE["mit"].split(" modify, ")
    assert detect_license_labels(replace_words(NOTICE["mit"], seed=1, changes=6)) == [
        "mit"
    ]
    assert detect_license_labels(f"{head} {generate_text(1, 10)} {tail}") == ["mit"]
    assert detect_license_labels(f"{head} {generate_text(1, 40)} {tail}") == []
    assert detect_license_labels(f"{tail} {head}") == []
    assert detect_license_labels(
        f"{NOTICE['isc']} {NOTICE['mit']} {NOTICE['isc']}"
    ) == ["isc", "mit", "isc"]


def test_scan_reports_span_offsets_and_coverage_without_shuffle(spark):
    docs = documents(spark, ["x a b c d ? q f g h i j y", None, "a b c"])
    result_df = scan_licenses(
        docs.union(docs.limit(1)), [Template("own", "a b c d e f g h i j")]
    )
    matched_row = (0, 12, [(1, 10, 0, "own", 0.9)])
    assert collect_sorted_by_id(result_df) == [
        matched_row,
        matched_row,
        (1, 0, []),
        (2, 3, []),
    ]
    assert "Exchange" not in get_query_plan(scan_licenses(docs))


def test_raises_when_template_has_no_words(spark):
    with pytest.raises(ValueError, match="at least one word"):
        scan_licenses(documents(spark, []), [Template("blank", "...")])


def test_query_base_phrase_counts_match_brute_force(spark, tmp_path):
    edge_cases = [
        None,
        "",
        "!!!",
        "cc by",
        "nc",
        "CC BY cc-by-NC cc by nc",
        "écc by nc",
        "under the MIT licenses",
    ]
    edge_cases += [
        NOTICE["apache-2"],
        "cc by nc " * 3000,
        generate_text(1, 300_000) + " Under\x00the_MIT\nLicense",
    ]
    texts = edge_cases + [
        row["text"] for row in read_rows(get_sample_dir("sf0.01"), "documents")
    ]

    def build_expected_row(doc_id: int, text: str | None) -> tuple:
        tokens = re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
        phrases = [(template.label, template.text.split()) for template in BASE_PHRASES]
        matches = [
            (start, label)
            for label, phrase in phrases
            for start in range(len(tokens))
            if tokens[start : start + len(phrase)] == phrase
        ]
        starts = [start for start, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        return (
            doc_id,
            len(tokens),
            len(matches),
            min(starts, default=None),
            max(starts, default=None),
            labels,
        )

    rows = collect_sorted_by_id(
        queries.license_scan(
            spark, write_corpus(tmp_path, {"documents": enumerate(texts)})
        )
    )
    assert_same_rows(
        [row[:6] for row in rows],
        [build_expected_row(*doc) for doc in enumerate(texts)],
    )
    assert all(
        set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        for row in rows
    )
    assert all(row.score == bool(row.labels) for row in rows)
    assert any("gpl-3" in row.labels for row in rows)
