import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from cardscope.llm import queries, simhash
from cardscope.llm.decontamination import find_benchmark_matches
from cardscope.llm.tables import exclude_documents
from tests.llm.corpus import (
    NO_BROADCAST_CONF,
    collect_sorted_by_id,
    documents,
    replace_words,
    generate_text,
    read_rows,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    create_df,
    get_query_plan,
    collect_rows,
    get_sample_dir,
    settings,
)


def benchmark(spark, rows):
    return with_conflicting_columns(create_df(spark, "item_id long, text string", rows))


def shingles(text: str | None) -> list[tuple]:
    tokens = re.findall(r"[^\W_]+", (text or "").lower())
    return [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]


def brute_force_matches(
    texts: list[str | None], items: list[str | None]
) -> list[tuple]:
    matches = []
    for doc_id, doc_shingles in enumerate(map(shingles, texts)):
        for item_id, item_shingles in enumerate(map(Counter, map(shingles, items))):
            if item_shingles.keys().isdisjoint(doc_shingles):
                continue
            width = min(item_shingles.total(), len(doc_shingles))
            windows = (
                Counter(doc_shingles[start : start + width])
                for start in range(len(doc_shingles) - width + 1)
            )
            scores = [
                (window & item_shingles).total() / (window | item_shingles).total()
                for window in windows
            ]
            if (max_score := max(scores)) >= 0.8:
                matches.append(
                    (
                        doc_id,
                        item_id,
                        scores.index(max_score),
                        scores.index(max_score) + width + 3,
                        max_score,
                    )
                )
    return matches


def test_fingerprint_uses_majority_vote_per_bit(spark):
    rng = random.Random(0)
    groups = [
        [rng.getrandbits(64) - (1 << 63) for _ in range(size)]
        for size in (1, 2, 7, 300)
    ]
    hashes_df = create_df(
        spark,
        "id int, hash long",
        [(n, value) for n, group in enumerate(groups) for value in group],
    )
    fingerprint = simhash.fingerprint(
        [F.sum(vote) for vote in simhash.counter_increments("hash")], count("*")
    )
    expected = [
        sum(
            (2 * sum(h >> bit & 1 for h in group) > len(group)) << bit
            for bit in range(63)
        )
        for group in groups
    ]
    assert [
        row[1] for row in collect_sorted_by_id(hashes_df.groupBy("id").agg(fingerprint))
    ] == expected


@pytest.mark.parametrize(("radius", "blocks"), [(17, 6), (5, 3), (7, 8)])
def test_block_probes_find_all_fingerprints_within_hamming_radius(
    spark, radius, blocks
):
    rng = random.Random(1)
    probe_masks = set(simhash.block_probe_masks(radius, blocks))
    fingerprints = [rng.getrandbits(63) for _ in range(2000)]
    pairs = [
        (value, value ^ sum(1 << bit for bit in rng.sample(range(63), radius)))
        for value in fingerprints
    ]
    keys_df = create_df(spark, "a long, b long", pairs).select(
        [simhash.block_keys(c, lit(9), blocks) for c in "ab"]
    )
    for left_keys, right_keys in keys_df.collect():
        assert probe_masks & {
            (block, left_keys[block] ^ right_keys[block]) for block in range(blocks)
        }


def test_matches_brute_force_for_edits_truncation_repeats_and_tile_boundaries(spark):
    items = [
        generate_text(1, 5),
        generate_text(2, 14),
        generate_text(3, 70),
        generate_text(4, 150),
        "la di da " * 12 + generate_text(5, 9),
        "too short",
        None,
    ]
    texts = [
        None,
        "",
        "too short",
        items[0],
        items[1].upper().replace(" ", " |\n"),
        " ".join(items[:5] * 3),
    ]
    texts += [
        f"{generate_text(seed, seed)} {items[2]} {generate_text(seed + 1, 30)}"
        for seed in (220, 223, 291, 292, 293, 583)
    ]
    texts += [
        f"{generate_text(seed, 40)} {replace_words(items[3], seed, seed % 6)} {generate_text(seed, 9)}"
        for seed in range(20, 32)
    ]
    texts += [
        " ".join(items[2].split()[:num_words]) + suffix
        for num_words in (55, 57, 62, 64)
        for suffix in ("", f" {generate_text(9, 20)}")
    ]
    texts += [
        "la di da " * repeats + generate_text(5, 9) + f" {generate_text(8, 20)}"
        for repeats in (3, 11, 40)
    ]
    with settings(spark, NO_BROADCAST_CONF):
        matches_df = find_benchmark_matches(
            documents(spark, texts), benchmark(spark, enumerate(items))
        )
        assert_same_rows(matches_df, brute_force_matches(texts, items))
    assert not re.search(
        "Python|Pandas|InArrow|NestedLoop|Cartesian", get_query_plan(matches_df)
    )


def test_zero_radius_limits_candidates_and_handles_edge_case_rows(spark):
    item = generate_text(1, 100)
    docs = documents(
        spark,
        [
            f"{generate_text(2, 300_000)} {item}",
            replace_words(item, 3, 2),
            f"{item} " * 200,
            None,
        ],
    )
    benchmark_df = benchmark(spark, [(7, item), (7, item), (None, item)])
    matches_df = find_benchmark_matches(docs.union(docs), benchmark_df, radius=0)
    expected_spans = [(0, 300_000, 300_099), (2, 0, 99)]
    assert_same_rows(
        matches_df,
        [
            (doc_id, item_id, start, end, 1.0)
            for doc_id, start, end in expected_spans
            for item_id in (7, None)
        ],
    )
    clean_df = exclude_documents(docs, matches_df)
    assert [row.doc_id for row in collect_sorted_by_id(clean_df)] == [
        1,
        3,
    ] and clean_df.columns == docs.columns


def test_contamination_query_matches_brute_force_on_sample_data(spark):
    data_dir = get_sample_dir("sf0.01")
    texts, items = (
        [row["text"] for row in read_rows(data_dir, table)]
        for table in ("documents", "benchmark")
    )
    match_counts = Counter(match[0] for match in brute_force_matches(texts, items))
    expected = [
        (row["doc_id"], match_counts[i] > 0, match_counts[i])
        for i, row in enumerate(read_rows(data_dir, "documents"))
    ]
    assert match_counts
    assert_same_rows(
        [
            row[:3]
            for row in collect_rows(queries.benchmark_contamination(spark, data_dir))
        ],
        expected,
    )
