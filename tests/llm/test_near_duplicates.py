from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from cardscope.llm import queries
from cardscope.llm.chosen_path import trees_for_recall
from cardscope.llm.near_duplicates import deduplicate, find_near_duplicates
from cardscope.llm.shingle_sets import (
    SIGNATURE_SIZE,
    component_labels,
    similar_pairs,
    compute_minhash_signatures,
)
from tests import support
from tests.llm.corpus import (
    NO_BROADCAST_CONF,
    collect_sorted_by_id,
    documents,
    replace_words,
    generate_text,
    read_rows,
    with_conflicting_columns,
)


def shingles(text: str | None, width: int) -> set[int]:
    tokens = (text or "").encode().lower().split()
    return (
        {
            hash(tuple(tokens[i : i + width]))
            for i in range(max(len(tokens) - width + 1, 1))
        }
        if tokens
        else set()
    )


def find_linked_pairs(shingle_sets: list[set]) -> list[tuple[int, int]]:
    def meets_jaccard_threshold(a: set, b: set) -> bool:
        return 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b), 1) and 9 * len(
            a & b
        ) >= 4 * (len(a) + len(b))

    return [
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if meets_jaccard_threshold(shingle_sets[a], shingle_sets[b])
    ]


def label_connected_components(
    num_nodes: int, edges: list[tuple[int, int]]
) -> list[int]:
    neighbours, labels = defaultdict(list), {}
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    for start in range(num_nodes):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in labels:
                labels[node] = start
                stack += neighbours[node]
    return [labels[node] for node in range(num_nodes)]


def brute_force_clusters(texts: list[str | None], width: int) -> list[tuple]:
    shingle_sets = [shingles(text, width) for text in texts]
    labels = label_connected_components(
        len(shingle_sets), find_linked_pairs(shingle_sets)
    )
    return [
        (doc_id, len(shingle_sets[doc_id]), label, label == doc_id)
        for doc_id, label in enumerate(labels)
    ]


@given(
    st.lists(st.lists(st.sampled_from("aAbé"), max_size=9).map(" ".join), min_size=1),
    st.integers(1, 5),
)
@settings(deadline=None)
def test_similar_pairs_and_shingle_counts_match_brute_force(texts, width):
    shingle_sets = [shingles(text, width) for text in texts]
    encoded = [text.encode() for text in texts]
    assert list(
        zip(*similar_pairs(encoded, width, Fraction(4, 5)), strict=True)
    ) == find_linked_pairs(shingle_sets)
    assert compute_minhash_signatures(encoded, width)["n_shingles"].to_pylist() == list(
        map(len, shingle_sets)
    )


@given(st.lists(st.tuples(st.integers(0, 11), st.integers(0, 11))))
def test_component_labels_match_depth_first_search(edges):
    assert component_labels(
        12, *np.array(edges, int).reshape(-1, 2).T
    ).tolist() == label_connected_components(12, edges)


def test_minhash_estimates_jaccard_similarity_with_binomial_variance():
    texts = [
        " ".join(f"{pair}-{word}" for word in range(start, start + 90))
        for pair in range(400)
        for start in (0, 10)
    ]
    signatures = compute_minhash_signatures([text.encode() for text in texts], 1)[
        "signature"
    ].to_pylist()
    minhashes = np.frombuffer(b"".join(signatures), np.uint16).reshape(
        400, 2, SIGNATURE_SIZE
    )
    agreement = (minhashes[:, 0] == minhashes[:, 1]).mean(axis=1)
    assert abs(agreement.mean() - 0.8) < 0.01 and agreement.std() < 1.15 * np.sqrt(
        0.8 * 0.2 / SIGNATURE_SIZE
    )


def test_tree_count_increases_with_depth_and_recall():
    assert trees_for_recall(1, 12, 0.99) == 1
    assert (
        trees_for_recall(0.8, 4, 0.99)
        < trees_for_recall(0.8, 12, 0.99)
        < trees_for_recall(0.8, 12, 0.999)
    )


def test_query_matches_brute_force_on_sample_data(spark):
    data_dir = support.get_sample_dir("sf0.01")
    texts = [
        row["text"]
        for row in sorted(
            read_rows(data_dir, "documents"), key=lambda row: row["doc_id"]
        )
    ]
    assert collect_sorted_by_id(
        queries.near_duplicate_groups(spark, data_dir)
    ) == brute_force_clusters(texts, 2)


def test_large_clusters_chains_and_threshold_pairs_match_brute_force_with_small_tiles(
    spark,
):
    def make_word_sequence(prefix: str, start: int, num_words: int) -> str:
        return " ".join(f"{prefix}-{word}" for word in range(start, start + num_words))

    large_cluster = [
        replace_words(generate_text(1, 200), seed, 1 + seed % 7) for seed in range(300)
    ] + [generate_text(1, 200)] * 300
    chain = [make_word_sequence("chain", 8 * step, 94) for step in range(40)]
    at_threshold = [
        make_word_sequence(f"at{pair}", start, 94)
        for pair in range(100)
        for start in (0, 10)
    ]
    below_threshold = [
        make_word_sequence(f"below{pair}", start, 93)
        for pair in range(20)
        for start in (0, 10)
    ]
    boilerplate = [
        f"{generate_text(2, 60)} {generate_text(seed, 5 + seed % 40)}"
        for seed in range(100, 300)
    ]
    texts = [
        *large_cluster,
        *chain[::-1],
        *at_threshold,
        *below_threshold,
        *boilerplate,
    ]
    with support.settings(spark, NO_BROADCAST_CONF):
        assert collect_sorted_by_id(
            find_near_duplicates(documents(spark, texts), leaf_size=8, block_rows=40)
        ) == brute_force_clusters(texts, 5)


def test_find_near_duplicates_handles_edge_case_rows(spark):
    long_text = generate_text(3, 300_000)
    texts = [
        None,
        None,
        "",
        " \n",
        "One two",
        "one\tTWO ",
        "one two three",
        "É",
        "é",
        long_text,
        replace_words(long_text, 1, 50),
    ]
    rows = [*enumerate(texts), (4, texts[4]), (None, texts[4])]
    expected = brute_force_clusters(texts, 5)
    result_df = find_near_duplicates(
        with_conflicting_columns(
            support.create_df(spark, "doc_id long, text string", rows)
        )
    )
    assert collect_sorted_by_id(result_df) == [
        *expected[:5],
        *expected[4:],
        (None, 1, None, True),
    ]
    assert [row[2] for row in expected] == [0, 1, 2, 3, 4, 4, 6, 7, 8, 9, 9]


def test_deduplicate_keeps_one_row_per_cluster_with_duplicate_input_rows(spark):
    docs = documents(
        spark,
        [
            generate_text(1, 99),
            replace_words(generate_text(1, 99), 1, 1),
            generate_text(2, 99),
            None,
            None,
        ],
    )
    deduplicated_df = deduplicate(docs.union(docs.filter("doc_id < 2")))
    assert deduplicated_df.columns == docs.columns and [
        row.doc_id for row in collect_sorted_by_id(deduplicated_df)
    ] == [0, 2, 3, 4]
