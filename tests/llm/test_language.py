import math
from collections import Counter

import numpy as np
import pytest

from cardscope.llm import queries
from cardscope.llm.language import fit_language_model, identify_languages
from tests.llm.corpus import (
    collect_sorted_by_id,
    documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import create_df, get_query_plan, get_sample_dir

SYLLABLES = {
    "aa": ["ta", "ki", "mo"],
    "bb": ["sch", "ung", "ö"],
    "cc": ["жи", "да", "ко"],
}


def create_labelled_df(spark, rows):
    return with_conflicting_columns(create_df(spark, "text string, lang string", rows))


def test_posterior_matches_naive_bayes_reference(spark):
    examples = [("abab", "x"), ("Ab, 12 c", "x"), ("cc b", "y")]

    def count_ngrams(text: str) -> Counter:
        return Counter(
            text[i : i + n] for n in (1, 2) for i in range(len(text) - n + 1)
        )

    counts_by_lang = {
        "x": count_ngrams(" abab ") + count_ngrams(" ab c "),
        "y": count_ngrams(" cc b "),
    }
    vocabulary = set(counts_by_lang["x"] | counts_by_lang["y"])
    joint_x, joint_y = (
        prior
        * math.prod(
            (counts[ngram] + 1) / (counts.total() + len(vocabulary))
            for ngram in count_ngrams(" cbz ").elements()
            if ngram in vocabulary
        )
        for prior, counts in zip((2 / 3, 1 / 3), counts_by_lang.values(), strict=True)
    )
    model = fit_language_model(
        create_labelled_df(spark, examples), longest_ngram=2, smoothing=1
    )
    [row] = identify_languages(documents(spark, ["CBZ!"]), model).collect()
    assert row == (0, "y", pytest.approx(joint_y / (joint_x + joint_y), rel=1e-5))


def test_identify_languages_handles_edge_case_texts(spark):
    examples = [
        (generate_text(seed, 50, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(3)
    ]
    model = fit_language_model(
        create_labelled_df(
            spark, [*examples, (None, "dd"), ("123", "ee"), ("text", None)]
        )
    )
    texts = [
        "ЖИДА",
        generate_text(9, 400_000, SYLLABLES["bb"]),
        "taki",
        "taki",
        None,
        "",
        "12 €…²",
    ]
    result_df = identify_languages(documents(spark, texts), model)
    assert model.languages == ("aa", "bb", "cc") and "Exchange" not in get_query_plan(
        result_df
    )
    assert [
        (row.lang_pred, round(row.score)) for row in collect_sorted_by_id(result_df)
    ] == [
        *[(lang, 1) for lang in ("cc", "bb", "aa", "aa")],
        *[("und", 0)] * 3,
    ]


def test_ties_break_alphabetically_and_empty_model_predicts_undetermined(spark):
    docs = documents(spark, ["same"])
    tied_model = fit_language_model(
        create_labelled_df(spark, [("same", "b"), ("same", "a")])
    )
    assert collect_sorted_by_id(identify_languages(docs, tied_model)) == [(0, "a", 0.5)]
    assert collect_sorted_by_id(
        identify_languages(docs, fit_language_model(create_labelled_df(spark, [])))
    ) == [(0, "und", 0)]


def test_raises_when_model_is_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="fewer buckets"):
        fit_language_model(
            create_labelled_df(spark, [("text", str(i)) for i in range(300)])
        )


def test_query_is_accurate_on_held_out_documents_without_label_leakage(spark, tmp_path):
    docs = read_rows(get_sample_dir("sf0.01"), "documents")
    predictions = collect_sorted_by_id(
        queries.language_predictions(spark, get_sample_dir("sf0.01"))
    )
    held_out = [doc for doc in docs if predictions[doc["doc_id"]].held_out]
    assert (
        np.mean(
            [predictions[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out]
        )
        > 0.98
    )
    masked_rows = [
        (
            doc["doc_id"],
            doc["text"],
            "xx" if predictions[doc["doc_id"]].held_out else doc["lang"],
        )
        for doc in docs
    ]
    assert (
        collect_sorted_by_id(
            queries.language_predictions(
                spark, write_corpus(tmp_path, {"documents": masked_rows})
            )
        )
        == predictions
    )
