"""Text quality classifier: an SVM on binary n-gram features scaled by naive Bayes (NBSVM).

Follows Wang and Manning, "Baselines and bigrams" (ACL 2012). Each text has two groups of hashed
binary features: token unigrams and bigrams, and n-grams of up to four token shapes (case, digits,
punctuation, repetition). Shape features generalize to words and languages that are absent from the
labelled data. Features are scaled by their log-count ratio between good and bad texts, and each
group is L2-normalized so that scores are comparable across text lengths.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, least, length, lit, xxhash64

from cardscope.llm.batches import (
    SparseRows,
    buckets,
    build_byte_class_table,
    build_count_matrix,
    hash_values,
    hash_ngrams,
    split_batches_by_size,
    tokenize,
    encode_utf8,
)
from cardscope.llm.feature_counts import count_features_by_class
from cardscope.llm.linear import SparseVector, fit_hinge, fit_sigmoid, sigmoid
from cardscope.llm.tables import Lookup, small_table

_TOKEN_BITS, _SHAPE_BITS = 19, 17
_SHAPE_FEATURE_OFFSET = 1 << _TOKEN_BITS
NUM_FEATURES = _SHAPE_FEATURE_OFFSET + (1 << _SHAPE_BITS)
_NUM_FOLDS = 3

# Tokens are runs of word characters, punctuation or newlines.
_TOKEN_CLASSES = build_byte_class_table(
    lambda byte: (
        1
        if byte.isalnum() or not byte.isascii()
        else 3 if byte == b"\n" else 0 if byte.isspace() else 2
    )
)
_SHAPE_CLASSES = build_byte_class_table(
    lambda byte: ord(
        b"A"
        if byte.isupper()
        else (
            b"0"
            if byte.isdigit()
            else b"a" if byte.islower() or not byte.isascii() else byte
        )
    )
)


@dataclass(frozen=True)
class QualityModel:
    """Fitted model parameters. A text's score is `sigmoid(weights @ x + bias)`, with features x scaled by `ratios`."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float


def ngram_indicators(texts: list[bytes]) -> SparseRows:
    """Return a sparse binary matrix of the hashed token and shape n-grams in each full text."""
    tokens = tokenize(texts, _TOKEN_CLASSES, lower=False)
    codes = tokens.codes
    text_indices = tokens.owners()
    is_repeat = np.zeros(len(codes), bool)
    for lag in (1, 2):
        is_repeat[lag:] |= (codes[lag:] == codes[:-lag]) & (
            text_indices[lag:] == text_indices[:-lag]
        )
    shape_hashes = (
        hash_values(token[:2].translate(_SHAPE_CLASSES) for token in tokens.vocabulary)[
            codes
        ]
        + is_repeat
    )
    token_hashes = hash_values(tokens.vocabulary)[codes]
    entries = [
        (rows, buckets(hashes, _TOKEN_BITS))
        for rows, hashes in hash_ngrams(token_hashes, text_indices, 2)
    ]
    entries += [
        (rows, buckets(hashes, _SHAPE_BITS) + _SHAPE_FEATURE_OFFSET)
        for rows, hashes in hash_ngrams(shape_hashes, text_indices, 4)
    ]
    counts = build_count_matrix(len(texts), entries, _TOKEN_BITS + 1)
    return counts._replace(values=np.ones_like(counts.values))


def log_count_ratios(counts: np.ndarray, smoothing: float = 1.0) -> np.ndarray:
    """Return each feature's smoothed log frequency ratio of class 1 to class 0, or 0 if it occurs in neither."""
    seen = counts.any(axis=0)
    smoothed = counts[:, seen] + smoothing
    bad_probs, good_probs = smoothed / smoothed.sum(axis=1, keepdims=True)
    ratios = np.zeros(counts.shape[1], np.float32)
    ratios[seen] = np.log(good_probs / bad_probs)
    return ratios


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    cost: float = 1.0,
    sample_rows: int = 8000,
    sample_bytes: int = 1 << 25,
) -> QualityModel:
    """Train a quality model on documents labelled 0 (bad) or 1 (good), ignoring other labels.

    Log-count ratios use all labelled documents. The hinge-loss weights are fitted on a deterministic
    sample of at most `sample_rows` documents and `sample_bytes` of text, then calibrated on
    out-of-fold margins. A document with conflicting labels is treated as bad. If either class is
    missing, every text scores the smoothed proportion of good examples (0.5 with no labels).
    """
    doc_labels = labels.select(
        col(id_column).alias("id"), col(label_column).cast("int").alias("label")
    )
    doc_labels = Lookup(
        doc_labels.filter(col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.min("label").alias("label")),
        "id",
    )
    texts = docs.select(
        col(id_column).alias("id"), encode_utf8(text_column).alias("text")
    )
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(
        count_features_by_class(
            doc_labels.join(texts), ngram_indicators, 2, NUM_FEATURES
        )
    )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(
            tuple(row.values()) for batch in batches for row in batch.to_pylist()
        )
        sample = [np.frombuffer(row[2], np.int32) for row in rows]
        classes = np.array([row[1] for row in rows], int)
        model = _fit_sample(sample, classes, broadcast_counts.value, cost)
        yield pa.record_batch(
            {
                "both": [np.stack([model.ratios, model.weights]).tobytes()],
                "bias": [model.bias],
            }
        )

    # Fit the bounded sample in a single task so that only the model is returned to the driver.
    training_sample = _sample_training_examples(
        texts, doc_labels, sample_rows, sample_bytes
    ).repartition(1)
    if (
        row := training_sample.mapInArrow(
            fit_partition, "both binary, bias double"
        ).first()
    ) is None:
        return _build_prior_model(good=0, bad=0)
    return QualityModel(
        *np.frombuffer(row["both"], np.float32).reshape(2, NUM_FEATURES), row["bias"]
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = 0.3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each input row's id, quality `score` and `predicted` label (1 if `score >= threshold`).

    A null or empty text has no features, so its score depends only on the model's bias. Other
    columns are ignored. Does not shuffle.
    """
    broadcast_params = docs.sparkSession.sparkContext.broadcast(
        (model.ratios, model.weights)
    )
    bias = model.bias

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "score": _scores(batch["text"], *broadcast_params.value, bias),
                }
            )

    texts = docs.select(
        col(id_column).cast("long").alias("id"), encode_utf8(text_column).alias("text")
    )
    return texts.mapInArrow(score_batches, "id long, score double").select(
        col("id").alias(id_column),
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
    )


def filter_by_quality(
    docs: DataFrame,
    model: QualityModel,
    threshold: float = 0.3,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows for which `score_quality` predicts 1, preserving all columns. Does not shuffle."""
    broadcast_params = docs.sparkSession.sparkContext.broadcast(
        (model.ratios, model.weights)
    )
    bias = model.bias

    @arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        batches = split_batches_by_size([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate(
                [
                    _scores(batch["text"], *broadcast_params.value, bias)
                    for batch in batches
                ]
            )
        )

    return docs.filter(score_texts(encode_utf8(text_column)) >= threshold)


def _scores(
    texts: pa.Array, ratios: np.ndarray, weights: np.ndarray, bias: float
) -> np.ndarray:
    features = ngram_indicators(texts.to_pylist())
    return sigmoid(
        features.row_sums(
            _scale_features(features.rows, features.columns, ratios)
            * weights[features.columns]
        )
        + bias
    )


def _scale_features(
    rows: np.ndarray | int, columns: np.ndarray, ratios: np.ndarray
) -> np.ndarray:
    values = ratios[columns]
    group_ids = 2 * rows + (columns >= _SHAPE_FEATURE_OFFSET)
    norms = np.sqrt(np.bincount(group_ids, values * values))
    return values / np.maximum(norms, 1e-12)[group_ids]


def _build_feature_vector(columns: np.ndarray, ratios: np.ndarray) -> SparseVector:
    return columns, _scale_features(0, columns, ratios).astype(np.float32)


def _sample_training_examples(
    texts: DataFrame, doc_labels: Lookup, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample the labelled texts with the lowest hashes, returning distinct (`draw`, `label`, feature `columns`) rows."""
    hashed_texts = texts.withColumn("draw", xxhash64("id", "text"))
    # Cap the size: a text of any length has at most one feature per hash bucket.
    sizes = doc_labels.join(
        hashed_texts.select(
            "id", "draw", least(length("text"), lit(4 * NUM_FEATURES)).alias("size")
        )
    )
    candidates = sizes.drop("id").distinct().orderBy("draw").limit(max_rows).collect()
    cumulative_bytes = accumulate(row["size"] for row in candidates)
    sampled_labels = [
        (row["draw"], row["label"])
        for row, total in zip(candidates, cumulative_bytes, strict=True)
        if total <= max_bytes
    ]

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            features = ngram_indicators(batch["text"].to_pylist())
            rows = np.split(
                features.columns.astype(np.int32),
                np.searchsorted(features.rows, np.arange(1, features.height)),
            )
            packed = pa.array([columns.tobytes() for columns in rows], pa.binary())
            yield pa.record_batch(
                {"draw": batch["draw"], "label": batch["label"], "columns": packed}
            )

    sampled_texts = hashed_texts.join(
        small_table(texts.sparkSession, "draw long, label int", sampled_labels), "draw"
    ).drop("id")
    return sampled_texts.mapInArrow(
        featurize, "draw long, label int, columns binary"
    ).distinct()


def _build_prior_model(good: int, bad: int) -> QualityModel:
    return QualityModel(
        *np.zeros((2, NUM_FEATURES), np.float32), math.log((good + 1) / (bad + 1))
    )


def _fit_sample(
    sample: list[np.ndarray], classes: np.ndarray, counts: np.ndarray, cost: float
) -> QualityModel:
    num_bad, num_good = np.bincount(classes, minlength=2)
    if not (num_good and num_bad):
        return _build_prior_model(num_good, num_bad)
    signs = 2 * classes - 1
    slope, intercept = fit_sigmoid(
        _out_of_fold_margins(sample, classes, counts, cost), signs
    )
    if slope <= 0:
        # Too few labels to calibrate; fall back to the raw margins, which keep the correct sign.
        slope, intercept = 1.0, 0.0
    ratios = log_count_ratios(counts)
    weights, bias = fit_hinge(
        [_build_feature_vector(columns, ratios) for columns in sample],
        signs,
        NUM_FEATURES,
        cost,
    )
    return QualityModel(ratios, slope * weights, slope * bias + intercept)


def _out_of_fold_margins(
    sample: list[np.ndarray], classes: np.ndarray, counts: np.ndarray, cost: float
) -> np.ndarray:
    """Compute each example's margin using ratios and weights fitted with its fold held out."""
    folds = np.empty(len(sample), int)
    folds[np.argsort(classes, kind="stable")] = np.arange(len(sample)) % _NUM_FOLDS
    margins = np.zeros(len(sample))
    for fold in range(_NUM_FOLDS):
        held_out_rows, train_rows = np.flatnonzero(folds == fold), np.flatnonzero(
            folds != fold
        )
        train_counts = counts.copy()
        for row in held_out_rows:
            train_counts[classes[row], sample[row]] -= 1
        ratios = log_count_ratios(train_counts)
        signs = 2 * classes[train_rows] - 1
        weights, bias = fit_hinge(
            [_build_feature_vector(sample[row], ratios) for row in train_rows],
            signs,
            NUM_FEATURES,
            cost,
        )
        for row in held_out_rows:
            columns, values = _build_feature_vector(sample[row], ratios)
            margins[row] = weights[columns] @ values + bias
    return margins
