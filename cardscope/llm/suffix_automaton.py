"""Generalized suffix automaton for matching a text against multiple token sequences in one pass."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple


class Match(NamedTuple):
    """A match of `length` tokens, with exclusive end offsets `text_end` in the text and `sequence_end` in a sequence."""

    sequence: int
    text_end: int
    sequence_end: int
    length: int


class SuffixAutomaton:
    """Automaton that accepts exactly the substrings of the token sequences; linear in their total length."""

    def __init__(self, sequences: Sequence[Sequence[int]], min_length: int) -> None:
        self._sequences = sequences
        self._min_length = min_length
        self._moves: list[dict[int, int]] = [{}]
        self._longest = [0]
        self._link = [-1]
        prefixes = []
        for sequence_index, sequence in enumerate(sequences):
            state = 0
            for end, token in enumerate(sequence, 1):
                state = self._extend(state, token)
                prefixes.append((state, (sequence_index, end)))
        self._places: list[set[tuple[int, int]]] = [set() for _ in self._moves]
        for state, end_position in prefixes:
            while self._longest[state] >= min_length:
                self._places[state].add(end_position)
                state = self._link[state]

    def matching_statistics(self, text: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match in any sequence that ends at each token of `text`."""
        transitions = self._moves
        suffix_links = self._link
        max_lengths = self._longest
        state = length = 0
        for token in text:
            while state and token not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            if token in transitions[state]:
                state = transitions[state][token]
                length = length + 1
            yield state, length

    def maximal_matches(self, text: Sequence[int]) -> Iterator[Match]:
        """Yield every maximal exact match of at least `min_length` tokens, ordered by end offset in `text`."""
        for text_end, (state, length) in enumerate(self.matching_statistics(text), 1):
            seen_positions = frozenset()
            while length >= self._min_length:
                for sequence_index, end in sorted(self._places[state] - seen_positions):
                    sequence = self._sequences[sequence_index]
                    if (
                        end == len(sequence)
                        or text_end == len(text)
                        or sequence[end] != text[text_end]
                    ):
                        yield Match(sequence_index, text_end, end, length)
                seen_positions = self._places[state]
                state = self._link[state]
                length = self._longest[state]

    def _extend(self, last_state: int, token: int) -> int:
        if token in self._moves[last_state]:
            return self._direct_successor(last_state, token)
        new_state = self._add_state({}, self._longest[last_state] + 1, 0)
        state = last_state
        while state >= 0 and token not in self._moves[state]:
            self._moves[state][token] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._direct_successor(state, token)
        return new_state

    def _direct_successor(self, state: int, token: int) -> int:
        """Return the state whose longest substring is that of `state` plus `token`, cloning the target if needed."""
        target = self._moves[state][token]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add_state(
            dict(self._moves[target]), self._longest[state] + 1, self._link[target]
        )
        self._link[target] = clone
        while state >= 0 and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._link[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], longest: int, suffix_link: int
    ) -> int:
        self._moves.append(transitions)
        self._longest.append(longest)
        self._link.append(suffix_link)
        return len(self._moves) - 1
