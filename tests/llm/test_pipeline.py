import inspect
from collections import Counter

import corpus_pipeline
from cardscope.concurrency import run_concurrently
from cardscope.llm import queries
from cardscope.llm.tables import read_table
from cardscope.storage.scratch import materialize
from tests.llm.corpus import replace_words, generate_text, write_corpus

QUERIES = [
    query
    for _, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__
]


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    benchmark_text = generate_text(999, 30)
    clean = {doc_id: generate_text(doc_id, 150) for doc_id in range(60)}
    # Synthetic, deliberately corrupted text.
    low_quality = {
        doc_id: generate_text(doc_id, 150).upper().replace(" ", "!! ")
        for doc_id in range(100, 120)
    }
    duplicates = {200: clean[0], 201: replace_words(clean[1], 1, 1), 202: clean[0]}
    contaminated = {
        300: f"{generate_text(300, 90)} {benchmark_text} {generate_text(301, 45)}"
    }
    docs = [
        (doc_id, text, "xx", "ab"[doc_id % 2], len(text))
        for doc_id, text in (clean | low_quality | duplicates | contaminated).items()
    ]
    labels = [
        (doc_id, int(doc_id in clean)) for doc_id in [*range(40), *range(100, 115)]
    ]
    data_dir = write_corpus(
        tmp_path,
        {"documents": docs, "labels": labels, "benchmark": [(0, benchmark_text)]},
    )

    stage_dfs = [read_table(spark, data_dir, "documents")]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir), name))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[1:-1])
    _, filtered, deduplicated, decontaminated, mixed, sharded = (
        Counter(row.doc_id for row in df.collect()) for df in stage_dfs
    )
    assert (filtered, deduplicated, decontaminated) == tuple(
        Counter(list(expected))
        for expected in (clean | duplicates | contaminated, clean | contaminated, clean)
    )
    assert mixed == sharded == {doc_id: 2 - doc_id % 2 for doc_id in clean}
    assert {count for _, count in stage_dfs[-1].groupBy("shard").count().collect()} == {
        5,
        6,
    }


def test_queries_and_pipeline_return_no_rows_for_empty_tables(spark, tmp_path):
    data_dir = write_corpus(tmp_path, {})
    jobs = [
        lambda query=query: query(spark, data_dir).collect()
        for query in (*QUERIES, corpus_pipeline.run)
    ]
    assert run_concurrently(spark, *jobs) == [[]] * 11


def test_pipeline_keeps_edge_case_rows_when_no_filter_applies(spark, tmp_path):
    texts = [None, "", None, "word", generate_text(1, 100_000)]
    rows = corpus_pipeline.run(
        spark, write_corpus(tmp_path, {"documents": enumerate(texts)})
    ).collect()
    assert {(row.doc_id, row.text) for row in rows} == set(enumerate(texts))
