"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from cardscope.llm.batches import (
    SparseRows,
    buckets,
    build_count_matrix,
    hash_ngrams,
    split_batches_by_size,
    encode_utf8,
)
from cardscope.llm.feature_counts import MAX_CELLS, count_features_by_class
from cardscope.llm.tables import small_table

UNDETERMINED = "und"
_LETTER = r"\p{L}"
_SPACE = ord(" ")
# Map ASCII digits, punctuation and control characters to spaces, since they carry little language signal.
_NON_LETTERS_TO_SPACES = bytes(
    value if value > 127 or chr(value).isalpha() else _SPACE for value in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log priors and n-gram bucket log-likelihoods."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray
    longest_ngram: int
    bucket_bits: int


def character_ngrams(texts: list[bytes], longest: int, bits: int) -> SparseRows:
    """Count each text's lowercased n-grams of 1 to `longest` characters, hashed into 2**bits buckets."""
    normalized = [
        f" {text.translate(_NON_LETTERS_TO_SPACES).decode(errors='replace').lower()} "
        for text in texts
    ]
    lengths = np.array([len(text) for text in normalized])
    code_points = np.frombuffer("".join(normalized).encode("utf-32-le"), np.uint32)
    row_indices = np.repeat(np.arange(len(texts), dtype=np.uint32), lengths)
    keep_mask = (code_points != _SPACE) | (np.roll(code_points, 1) != _SPACE)
    keep_mask[np.cumsum(lengths) - lengths] = True
    ngram_hashes = hash_ngrams(code_points[keep_mask], row_indices[keep_mask], longest)
    return build_count_matrix(
        len(texts),
        ((rows, buckets(hashes, bits)) for rows, hashes in ngram_hashes),
        bits,
    )


def fit_language_model(
    docs: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    longest_ngram: int = 4,
    bucket_bits: int = 17,
    smoothing: float = 0.1,
) -> LanguageModel:
    """Train on the full text of every row with a language label and at least one letter, including duplicates.

    If no rows qualify, the model has no languages and always predicts `und`. Model size depends only
    on the number of languages and buckets; exceeding `MAX_CELLS` raises a ValueError.
    """
    num_buckets = 1 << bucket_bits
    examples = docs.filter(
        col(language_column).isNotNull() & col(text_column).rlike(_LETTER)
    ).select(
        col(language_column).cast("string").alias("language"),
        encode_utf8(text_column).alias("text"),
    )
    doc_counts = dict(
        examples.groupBy("language")
        .count()
        .limit(MAX_CELLS // num_buckets + 1)
        .collect()
    )
    languages = tuple(sorted(doc_counts))
    labels = small_table(
        docs.sparkSession, "label int, language string", enumerate(languages)
    )
    featurize = partial(character_ngrams, longest=longest_ngram, bits=bucket_bits)
    counts = count_features_by_class(
        examples.join(labels, "language"), featurize, len(languages), num_buckets
    )

    seen = counts.any(axis=0)
    totals = counts.sum(axis=1, keepdims=True) + smoothing * seen.sum()
    # Zero out unseen buckets, which would otherwise favor the language with the least training text.
    log_likelihoods = np.where(seen, np.log((counts + smoothing) / totals), 0).astype(
        np.float32
    )
    class_sizes = np.array([doc_counts[language] for language in languages], float)
    return LanguageModel(
        languages,
        np.log(class_sizes / class_sizes.sum()),
        log_likelihoods,
        longest_ngram,
        bucket_bits,
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, most likely language (`lang_pred`) and its posterior probability (`score`).

    Texts that are null or contain no letters are labeled `und` with score 0. Ties go to the first
    language in code point order. Other columns are ignored, and no shuffle is required.
    """
    weights = docs.sparkSession.sparkContext.broadcast(model.log_likelihoods)
    labels = np.array([*model.languages, UNDETERMINED], object)
    log_priors = model.log_priors
    featurize = partial(
        character_ngrams, longest=model.longest_ngram, bits=model.bucket_bits
    )

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            predictions, score = _predict_classes(
                featurize(batch["text"].to_pylist()), log_priors, weights.value
            )
            has_letter = batch["has_letter"].to_numpy(zero_copy_only=False)
            language = pa.array(
                labels[np.where(has_letter, predictions, -1)], pa.string()
            )
            yield pa.record_batch(
                {"id": batch["id"], "lang_pred": language, "score": score * has_letter}
            )

    texts = docs.select(
        col(id_column).cast("long").alias("id"),
        encode_utf8(text_column).alias("text"),
        coalesce(col(text_column).rlike(_LETTER), lit(False)).alias("has_letter"),
    )
    return texts.mapInArrow(
        predict, "id long, lang_pred string, score double"
    ).withColumnRenamed("id", id_column)


def _predict_classes(
    counts: SparseRows, log_priors: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's most likely class and its posterior probability, or -1 and 0 if there are no classes."""
    if not len(log_priors):
        return np.full(counts.height, -1), np.zeros(counts.height)
    values = counts.values.astype(np.float64)
    # Every text is padded with a space, so no row is empty.
    starts = np.searchsorted(counts.rows, np.arange(counts.height))
    log_joint = (
        np.stack(
            [np.add.reduceat(row[counts.columns] * values, starts) for row in weights],
            axis=1,
        )
        + log_priors
    )
    return log_joint.argmax(axis=1), 1 / np.exp(
        log_joint - log_joint.max(axis=1, keepdims=True)
    ).sum(axis=1)
