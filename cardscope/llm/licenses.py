"""Detect licence text in documents, including rewrapped, commented-out and lightly edited copies.

Each text is streamed through a single suffix automaton built from the words of all templates. The
matching statistics yield the long matches. Matches that appear in the same order in both the text
and a template are chained into a span that covers part of that template.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardscope.llm.batches import (
    build_byte_class_table,
    split_batches_by_size,
    tokenize,
    encode_utf8,
)
from cardscope.llm.license_templates import DEFAULT_TEMPLATES, Template
from cardscope.llm.suffix_automaton import Match, SuffixAutomaton

_WORD_BYTE_CLASSES = build_byte_class_table(
    lambda byte: byte.isalnum() or not byte.isascii()
)
_UNKNOWN = -1
_RESULT_SCHEMA = """id long, n_words long,
    spans array<struct<first_word: long, last_word: long, template: int, label: string, coverage: double>>"""


class Span(NamedTuple):
    first_word: int
    last_word: int
    template: int
    label: str
    coverage: float


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = DEFAULT_TEMPLATES,
    min_match: int = 3,
    max_gap: int = 12,
    min_coverage: float = 0.7,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per input row with its id, `n_words` and the ordered licence `spans` in its full text.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased, indexed
    from 0. Each span has `first_word`, `last_word`, the `template` index and `label`, and `coverage`,
    the fraction of the template's words that matched. A span chains matches of at least `min_match`
    words across gaps of up to `max_gap` words, and must reach `min_coverage`. When notices overlap,
    the best match is kept and ties go to the earlier template. Exact phrases are always kept.

    Null or empty text has no words and no spans. Other columns are ignored. No shuffle is required.
    """
    scanner = LicenseScanner(templates, min_match, max_gap, min_coverage)
    schema = to_arrow_schema(StructType.fromDDL(_RESULT_SCHEMA))

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            yield pa.record_batch(
                [batch["id"], *scanner.scan(batch["text"].to_pylist())], schema=schema
            )

    texts = docs.select(
        col(id_column).cast("long").alias("id"), encode_utf8(text_column).alias("text")
    )
    return texts.mapInArrow(scan_batches, _RESULT_SCHEMA).withColumnRenamed(
        "id", id_column
    )


class LicenseScanner:
    """Matches texts against licence templates compiled into a suffix automaton."""

    def __init__(
        self,
        templates: Sequence[Template],
        min_match: int,
        max_gap: int,
        min_coverage: float,
    ) -> None:
        tokens = tokenize(
            [template.text.encode() for template in templates],
            _WORD_BYTE_CLASSES,
            lower=True,
        )
        self._lengths = np.diff(tokens.offsets).tolist()
        self._min_match = min([min_match, *self._lengths])
        if self._min_match < 1:
            raise ValueError("matches and templates need at least one word")
        self._templates = templates
        self._max_gap = max_gap
        self._min_coverage = min_coverage
        self._codes = {word: code for code, word in enumerate(tokens.vocabulary)}
        sequences = [
            codes.tolist() for codes in np.split(tokens.codes, tokens.offsets[1:-1])
        ]
        self._automaton = SuffixAutomaton(sequences, self._min_match)

    def scan(self, texts: list[bytes]) -> tuple[np.ndarray, list[list[Span]]]:
        """Return the word count and licence spans for each text."""
        tokens = tokenize(texts, _WORD_BYTE_CLASSES, lower=True)
        codes = np.array(
            [self._codes.get(word, _UNKNOWN) for word in tokens.vocabulary], np.int32
        )[tokens.codes]
        matches = defaultdict(list)
        for text_idx, start, end in self._known_runs(codes, tokens.offsets):
            for match in self._automaton.maximal_matches(codes[start:end].tolist()):
                matches[text_idx].append(
                    match._replace(
                        text_end=match.text_end + start - int(tokens.offsets[text_idx])
                    )
                )
        return np.diff(tokens.offsets), [
            self._spans(matches[text_idx]) for text_idx in range(len(texts))
        ]

    def _known_runs(
        self, codes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Return (text index, start, end) for each run of in-vocabulary words long enough to match.

        An out-of-vocabulary word resets the automaton, so matches can only occur within these runs.
        """
        is_known = codes != _UNKNOWN
        is_boundary = np.diff(is_known, prepend=False, append=False)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        is_candidate = is_known[boundaries[:-1]] & (
            np.diff(boundaries) >= self._min_match
        )
        starts = boundaries[:-1][is_candidate]
        ends = boundaries[1:][is_candidate]
        text_indices = np.searchsorted(offsets, starts, "right") - 1
        return zip(text_indices.tolist(), starts.tolist(), ends.tolist(), strict=True)

    def _spans(self, matches: list[Match]) -> list[Span]:
        phrases = []
        matches_by_template = defaultdict(list)
        for match in matches:
            template = self._templates[match.sequence]
            if not template.exact:
                matches_by_template[match.sequence].append(match)
            elif match.length == self._lengths[match.sequence]:
                first = match.text_end - match.length
                phrases.append(
                    Span(first, match.text_end - 1, match.sequence, template.label, 1.0)
                )
        notices = [
            Span(
                first,
                last,
                template_idx,
                self._templates[template_idx].label,
                covered / self._lengths[template_idx],
            )
            for template_idx, template_matches in matches_by_template.items()
            for first, last, covered in _chain_matches(template_matches, self._max_gap)
            if covered >= self._min_coverage * self._lengths[template_idx]
        ]
        return sorted(phrases + self._best_apart(notices))

    def _best_apart(self, notices: list[Span]) -> list[Span]:
        """Greedily select non-overlapping notices, ranked by matched words minus missing words."""
        selected, used_positions = [], set()
        for span in sorted(
            notices,
            key=lambda s: (
                (1 - 2 * s.coverage) * self._lengths[s.template],
                s.template,
            ),
        ):
            positions = range(span.first_word, span.last_word + 1)
            if used_positions.isdisjoint(positions):
                used_positions.update(positions)
                selected.append(span)
        return selected


def _chain_matches(matches: list[Match], max_gap: int) -> list[tuple[int, int, int]]:
    """Return (first word, last word, matched word count) for the best chain ending at each match of one template."""
    chains = []
    for match_idx, match in enumerate(matches):
        first = match.text_end - match.length
        covered = match.length
        for prev_idx in range(match_idx - 1, -1, -1):
            text_step = match.text_end - matches[prev_idx].text_end
            if text_step > match.length + max_gap:
                break
            template_step = match.sequence_end - matches[prev_idx].sequence_end
            gain = min(match.length, text_step, template_step)
            prev_first, _, prev_covered = chains[prev_idx]
            if (
                gain > 0
                and template_step <= match.length + max_gap
                and prev_covered + gain > covered
            ):
                first, covered = prev_first, prev_covered + gain
        chains.append((first, match.text_end - 1, covered))
    return chains
