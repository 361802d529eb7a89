"""NumPy helpers for Arrow batches: batch splitting, tokenization, n-gram hashing and sparse matrices."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

SLICE_BYTES = 1 << 20
SLICE_ROWS = 2048
ROWS_PER_CHUNK = 1024
# The odd integer nearest to 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def encode_utf8(column: str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    return coalesce(col(column).cast("binary"), lit(b""))


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches by byte size to limit memory use per task. An oversized text gets its own slice."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch[column]).to_numpy(), dtype=np.int64
        )
        start = 0
        while start < len(end_offsets):
            stop = int(
                np.searchsorted(
                    end_offsets,
                    SLICE_BYTES + (end_offsets[start - 1] if start else 0),
                    "right",
                )
            )
            length = min(max(stop - start, 1), SLICE_ROWS)
            yield batch.slice(start, length)
            start += length


def split_batches_by_rows(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches by row count. Intended for rows of roughly uniform size."""
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_CHUNK):
            yield batch.slice(start, ROWS_PER_CHUNK)


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Serialize each matrix row to an Arrow binary value."""
    row_type = pa.binary(matrix.shape[1] * matrix.itemsize)
    return pa.Array.from_buffers(
        row_type, len(matrix), [None, pa.py_buffer(matrix.tobytes())]
    ).cast(pa.binary())


def unpack_rows(packed: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(
        b"".join(packed.to_numpy(zero_copy_only=False)), dtype
    ).reshape(len(packed), -1)


def build_byte_class_table(classify: Callable[[bytes], int]) -> bytes:
    """Build a byte-to-class lookup table for `tokenize`. Class 0 marks delimiters and must include the space."""
    return bytes(classify(bytes([value])) for value in range(256))


class Tokens(NamedTuple):
    """Dictionary-encoded tokens for a batch of texts. The tokens of text i are `codes[offsets[i]:offsets[i + 1]]`."""

    vocabulary: list[bytes]
    codes: np.ndarray
    offsets: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(
            np.arange(len(self.offsets) - 1, dtype=np.uint32), np.diff(self.offsets)
        )


def tokenize(texts: list[bytes], class_table: bytes, lower: bool) -> Tokens:
    """Split texts into maximal runs of bytes of the same class. `lower` lowercases ASCII A-Z only."""
    data = b" ".join(texts)
    data = data.lower() if lower else data
    byte_classes = np.frombuffer(b"\0" + data.translate(class_table) + b"\0", np.uint8)
    boundaries = np.flatnonzero(byte_classes[1:] != byte_classes[:-1])
    if not len(boundaries):
        return Tokens([], np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64))
    is_token = byte_classes[boundaries[:-1] + 1] != 0
    runs = pa.Array.from_buffers(
        pa.large_binary(),
        len(is_token),
        [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
    )
    encoded = runs.filter(is_token).dictionary_encode()
    text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return Tokens(
        encoded.dictionary.to_numpy(zero_copy_only=False).tolist(),
        encoded.indices.to_numpy(),
        np.searchsorted(boundaries[:-1][is_token], text_starts),
    )


def hash_values(values: Iterable[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to uint64 values, so that every output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(32))) * GOLDEN_RATIO_64
    values = (values ^ (values >> np.uint64(29))) * GOLDEN_RATIO_64
    return values ^ (values >> np.uint64(32))


def hash_ngrams(
    values: np.ndarray, text_indices: np.ndarray, longest: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (text indices, n-gram hashes) for n from 1 to `longest`. N-grams never cross text boundaries."""
    hashes = values.astype(np.uint64) * GOLDEN_RATIO_64
    yield text_indices, hashes
    for offset in range(1, longest):
        prefix_hashes = hashes[:-1]
        hashes = (
            prefix_hashes ^ (prefix_hashes >> np.uint64(29)) ^ values[offset:]
        ) * GOLDEN_RATIO_64
        is_same_text = text_indices[:-offset] == text_indices[offset:]
        yield text_indices[offset:][is_same_text], hashes[is_same_text]


def buckets(ngram_hashes: np.ndarray, bits: int) -> np.ndarray:
    return (ngram_hashes >> np.uint64(64 - bits)).astype(np.uint32)


class SparseRows(NamedTuple):
    """A sparse matrix with `height` rows in coordinate (COO) format, sorted by row and column."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def row_sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum `terms` by row, given one term per stored entry."""
        return np.bincount(self.rows, terms, self.height)


def build_count_matrix(
    num_rows: int, coords: Iterable[tuple[np.ndarray, np.ndarray]], column_bits: int
) -> SparseRows:
    """Count the occurrences of each (row, column) coordinate across several pairs of index arrays."""
    key_type = np.uint32 if num_rows << column_bits <= 1 << 32 else np.uint64
    keys = np.concatenate(
        [
            rows.astype(key_type, copy=False) << column_bits | columns
            for rows, columns in coords
        ]
    )
    keys, counts = np.unique(keys, return_counts=True)
    keys = keys.astype(np.intp)
    return SparseRows(
        num_rows, keys >> column_bits, keys & ((1 << column_bits) - 1), counts
    )
