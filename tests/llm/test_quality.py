import zlib

import numpy as np
import pytest

from cardscope.llm import queries
from cardscope.llm.linear import fit_hinge, fit_sigmoid, sigmoid
from cardscope.llm.quality import (
    NUM_FEATURES,
    fit_quality_model,
    filter_by_quality,
    log_count_ratios,
    ngram_indicators,
    score_quality,
)
from tests.llm.corpus import (
    collect_sorted_by_id,
    documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
    words,
    write_corpus,
)
from tests.support import create_df, get_query_plan, get_sample_dir


def generate_corrupted_text(seed: int) -> str:
    """Generate synthetic, deliberately corrupted text."""
    return (
        "!! ".join(words(seed, 60)).upper()
        if seed % 2
        else f"{words(seed, 1)[0]} " * 60
    )


def labels(spark, rows):
    return with_conflicting_columns(create_df(spark, "doc_id long, quality int", rows))


def test_coordinate_descent_reaches_grid_search_optimum():
    points = [-2.0, -0.5, 0.3, 0.1, 1.0, 2.5]
    signs = np.array([-1, -1, -1, 1, 1, 1])
    rows = [(np.array([0]), np.array([point], np.float32)) for point in points]
    [weight], bias = fit_hinge(
        rows, signs, 1, cost=2.0, tolerance=1e-6, max_passes=5000
    )

    def objective(w, b):
        losses = [
            np.maximum(1 - y * (w * x + b), 0)
            for x, y in zip(points, signs, strict=True)
        ]
        return (w * w + b * b) / 2 + 2 * sum(losses)

    assert (
        objective(weight, bias)
        <= objective(*np.meshgrid(*[np.linspace(-3, 3, 601)] * 2)).min() + 1e-4
    )


def test_fit_sigmoid_recovers_slope_and_intercept():
    rng = np.random.default_rng(0)
    margins = rng.normal(size=20_000)
    signs = np.where(rng.random(20_000) < sigmoid(2 * margins - 1), 1, -1)
    assert fit_sigmoid(margins, signs) == pytest.approx((2, -1), abs=0.1)


def test_log_count_ratios_use_all_labels_and_weights_use_bounded_sample(spark):
    texts = [
        generate_text(seed, 60) if seed % 3 else generate_corrupted_text(seed)
        for seed in range(150)
    ]
    label_rows = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(150)] + [
        (0, 1),
        (1, None),
        (2, 7),
        (None, 1),
        (999, 0),
    ]
    model = fit_quality_model(
        documents(spark, texts), labels(spark, label_rows), sample_rows=45
    )
    features = ngram_indicators([text.encode() for text in texts])
    counts = np.zeros((2, NUM_FEATURES))
    np.add.at(counts, ((features.rows % 3 > 0).astype(int), features.columns), 1)
    assert np.array_equal(model.ratios, log_count_ratios(counts))

    test_df = documents(
        spark,
        [
            generate_text(500, 40),
            generate_text(501, 300_000),
            generate_corrupted_text(502),
            generate_corrupted_text(503),
            None,
            "",
            generate_text(500, 40),
        ],
    )
    scores = collect_sorted_by_id(score_quality(test_df, model))
    assert [row.predicted for row in scores[:4]] == [1, 1, 0, 0]
    assert scores[4].score == scores[5].score == pytest.approx(sigmoid(model.bias))
    assert scores[6].score == scores[0].score
    filtered_df = filter_by_quality(test_df, model)
    assert [row.doc_id for row in collect_sorted_by_id(filtered_df)] == [
        row.doc_id for row in scores if row.predicted
    ]
    assert filtered_df.columns == test_df.columns and "Exchange" not in get_query_plan(
        filtered_df
    )


@pytest.mark.parametrize(
    ("marks", "score"), [([], 1 / 2), ([(0, 1), (1, 1)], 3 / 4), ([(0, 0)], 1 / 3)]
)
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, marks, score):
    docs = documents(spark, ["some text", None])
    scores_df = score_quality(docs, fit_quality_model(docs, labels(spark, marks)))
    assert [row.score for row in scores_df.collect()] == pytest.approx([score] * 2)


def test_query_is_accurate_on_held_out_documents_without_label_leakage(spark, tmp_path):
    data_dir = get_sample_dir("sf0.01")
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_rows(data_dir, "labels")
    }
    predictions = collect_sorted_by_id(queries.quality_scores(spark, data_dir))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in predictions
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in predictions
    )
    for label in (0, 1):
        held_out = [
            row
            for row in predictions
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out]) > 0.9

    flipped_labels = [
        (doc_id, 1 - label if predictions[doc_id].held_out else label)
        for doc_id, label in true_labels.items()
    ]
    doc_rows = [
        (row["doc_id"], row["text"]) for row in read_rows(data_dir, "documents")
    ]
    assert (
        collect_sorted_by_id(
            queries.quality_scores(
                spark,
                write_corpus(
                    tmp_path, {"documents": doc_rows, "labels": flipped_labels}
                ),
            )
        )
        == predictions
    )
