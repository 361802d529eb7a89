import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cardscope.llm.batches import (
    SLICE_BYTES,
    SLICE_ROWS,
    build_byte_class_table,
    hash_values,
    hash_ngrams,
    split_batches_by_size,
    tokenize,
)

NOT_SPACE = build_byte_class_table(lambda byte: not byte.isspace())
TEXTS = st.lists(
    st.text("aBé \n\x0b\x00", max_size=20).map(str.encode), min_size=1, max_size=6
)


@given(TEXTS)
@settings(deadline=None)
def test_tokenize_matches_regex_reference(texts):
    tokens = tokenize(texts, NOT_SPACE, lower=True)
    actual = [
        [tokens.vocabulary[code] for code in codes]
        for codes in np.split(tokens.codes, tokens.offsets[1:-1])
    ]
    assert actual == [re.findall(rb"[^ \t-\r]+", text.lower()) for text in texts]


@given(TEXTS)
@settings(deadline=None)
def test_ngram_hashes_are_independent_of_other_texts_in_batch(texts):
    def hash_trigrams(batch: list[bytes]) -> list[list[int]]:
        tokens = tokenize(batch, NOT_SPACE, lower=False)
        *_, (row_indices, hashes) = hash_ngrams(
            hash_values(tokens.vocabulary)[tokens.codes], tokens.owners(), 3
        )
        return [hashes[row_indices == i].tolist() for i in range(len(batch))]

    assert hash_trigrams(texts) == [hash_trigrams([text])[0] for text in texts]


def test_split_batches_preserves_rows_and_isolates_oversized_text():
    texts = [b"a"] * (SLICE_ROWS + 1) + [b"b" * (2 * SLICE_BYTES), b""]
    assert [
        len(batch)
        for batch in split_batches_by_size([pa.record_batch({"text": texts})])
    ] == [SLICE_ROWS, 1, 1, 1]
