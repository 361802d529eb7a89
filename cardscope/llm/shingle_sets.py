"""Task-local operations on word shingle sets: MinHash signatures and exact comparison within small groups."""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash

from cardscope.llm.batches import (
    Tokens,
    build_byte_class_table,
    hash_values,
    hash_ngrams,
    mix64,
    tokenize,
)

SIGNATURE_SIZE = 128
_NOT_WHITE_SPACE = build_byte_class_table(lambda byte: not byte.isspace())
_MULTIPLIERS = (
    mix64(np.arange(1, SIGNATURE_SIZE + 1, dtype=np.uint64)).astype(np.uint32) | 1
)
_LOW_BIT_OF_NIBBLES = np.uint64(0x1111111111111111)
_SHINGLES_PER_STEP = 1024
# A pair at the threshold is rejected only if its sketch distance is this many standard deviations above the mean.
_SKETCH_TOLERANCE_STDDEVS = 4.5


def compute_minhash_signatures(
    texts: list[bytes], shingle_size: int
) -> dict[str, pa.Array]:
    """Return each text's `n_shingles`, shingle set `digest` and `signature` (16 bits per MinHash value).

    The digest and signature are null for a text with no words.
    """
    words = _padded_words(texts, shingle_size)
    *_, (text_indices, shingles) = hash_ngrams(
        hash_values(words.vocabulary)[words.codes], words.owners(), shingle_size
    )
    shingle_sets = [
        _deduplicate_sorted(hashes)
        for hashes in np.split(
            mix64(shingles), np.searchsorted(text_indices, np.arange(1, len(texts)))
        )
    ]
    return {
        "n_shingles": pa.array([len(hashes) for hashes in shingle_sets], pa.int64()),
        "digest": pa.array(
            [
                xxhash.xxh3_128_digest(hashes) if len(hashes) else None
                for hashes in shingle_sets
            ],
            pa.binary(),
        ),
        "signature": pa.array(
            [
                _minhash_signature(hashes) if len(hashes) else None
                for hashes in shingle_sets
            ],
            pa.binary(),
        ),
    }


def sketches(signatures: np.ndarray) -> np.ndarray:
    """Compress signatures to four bits per MinHash value, packed two per byte."""
    return (signatures[:, ::2] & 0xF0 | signatures[:, 1::2] & 0x0F).astype(np.uint8)


def may_be_similar(left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """Return whether each row's pair of sketches, given as 64-bit words, is close enough for an exact comparison."""
    mismatches = left ^ right
    mismatches |= mismatches >> np.uint64(2)
    mismatches = np.bitwise_count(
        (mismatches | mismatches >> np.uint64(1)) & _LOW_BIT_OF_NIBBLES
    ).sum(axis=1)
    mismatch_prob = (1 - threshold) * 15 / 16
    return (
        mismatches
        <= SIGNATURE_SIZE * mismatch_prob
        + _SKETCH_TOLERANCE_STDDEVS
        * math.sqrt(SIGNATURE_SIZE * mismatch_prob * (1 - mismatch_prob))
    )


def similar_pairs(
    texts: list[bytes], shingle_size: int, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs of texts whose exact Jaccard similarity meets `threshold`. Uses shingle ids, not hashes."""
    words = _padded_words(texts, shingle_size)
    num_texts = len(texts)
    shingles = words.codes.astype(np.int64)
    text_indices = words.owners()
    for offset in range(1, shingle_size):
        shingles = np.unique(
            shingles[:-1] * len(words.vocabulary) + words.codes[offset:],
            return_inverse=True,
        )[1]
    is_within_text = text_indices[: len(shingles)] == text_indices[shingle_size - 1 :]
    shingles, text_indices = np.divmod(
        _deduplicate_sorted(
            (shingles * num_texts + text_indices[shingle_size - 1 :])[is_within_text]
        ),
        num_texts,
    )
    set_sizes = np.bincount(text_indices, minlength=num_texts)

    is_shared = np.bincount(shingles)[shingles] > 1
    text_indices = text_indices[is_shared]
    columns = np.cumsum(np.diff(shingles[is_shared], prepend=-1) > 0) - 1
    overlaps = np.zeros((num_texts, num_texts), np.int32)
    chunk_boundaries = np.flatnonzero(np.diff(columns // _SHINGLES_PER_STEP)) + 1
    for chunk_rows, chunk_columns in zip(
        np.split(text_indices, chunk_boundaries),
        np.split(columns, chunk_boundaries),
        strict=True,
    ):
        incidence = np.zeros((num_texts, _SHINGLES_PER_STEP), np.float32)
        incidence[chunk_rows, chunk_columns % _SHINGLES_PER_STEP] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)
    numerator, denominator = map(np.int64, threshold.as_integer_ratio())
    is_similar = (numerator + denominator) * overlaps >= numerator * set_sizes[
        :, None
    ] + numerator * set_sizes
    return np.nonzero(np.triu(is_similar & (overlaps > 0), 1))


def component_labels(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node with the smallest index in its connected component, given the edges (`left`, `right`)."""
    labels = np.arange(num_nodes)
    while (needs_merge := labels[left] != labels[right]).any():
        left = left[needs_merge]
        right = right[needs_merge]
        np.minimum.at(
            labels,
            np.maximum(labels[left], labels[right]),
            np.minimum(labels[left], labels[right]),
        )
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels


def _padded_words(texts: list[bytes], shingle_size: int) -> Tokens:
    """Tokenize texts into words, padding short non-empty texts with empty tokens to form one shingle."""
    words = tokenize(texts, _NOT_WHITE_SPACE, lower=True)
    counts = np.diff(words.offsets)
    padding = np.where(counts > 0, np.maximum(shingle_size - counts, 0), 0)
    codes = np.insert(
        words.codes, np.repeat(words.offsets[1:], padding), len(words.vocabulary)
    )
    return Tokens([*words.vocabulary, b""], codes, np.cumsum([0, *(counts + padding)]))


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.delete(values, np.flatnonzero(values[1:] == values[:-1]))


def _minhash_signature(shingles: np.ndarray) -> bytes:
    values = shingles.astype(np.uint32)[:, None] | 1
    chunk_starts = range(0, len(values), _SHINGLES_PER_STEP)
    min_hashes = np.min(
        [
            (values[start : start + _SHINGLES_PER_STEP] * _MULTIPLIERS).min(axis=0)
            for start in chunk_starts
        ],
        axis=0,
    )
    return (min_hashes * _MULTIPLIERS >> 16).astype(np.uint16).tobytes()
