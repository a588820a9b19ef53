"""A generalised suffix automaton (Blumer et al., 1987) over the words of benchmark items."""

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

ROOT = 0


class SuffixAutomaton(NamedTuple):
    """Matches item windows (n-grams): any ``window`` consecutive words of an item, or the whole item if it is shorter.

    A state represents the word sequences with the same end positions in the items. These are suffixes of each other,
    so a state has at most one window. Data is stored in flat arrays, at about 60 bytes per item word: a word ID is an
    index into ``vocabulary``, and ``first_move`` and ``first_item`` are the offsets of a state's transitions and items.
    """

    vocabulary: pa.Array
    names: pa.Array
    shortest_window: int
    first_move: np.ndarray
    move_word: np.ndarray
    move_target: np.ndarray
    link: np.ndarray
    longest: np.ndarray
    window_length: np.ndarray
    shorter_window: np.ndarray
    first_item: np.ndarray
    item: np.ndarray

    @classmethod
    def build(cls, items: Sequence[tuple[str, Sequence[bytes]]], window: int) -> Self:
        """Build the automaton from ``(name, words)`` pairs."""
        builder = _AutomatonBuilder([words for _, words in items], window)
        vocabulary = pa.array(list(builder.vocabulary), pa.binary())
        names = pa.array([name for name, _ in items])
        shortest_window = min([window, *(len(words) for _, words in items if words)])
        return cls(
            vocabulary,
            names,
            shortest_window,
            *(np.array(table, np.int32) for table in builder.tables()),
        )

    def longest_matches(self, word_ids: Iterable[int]) -> Iterator[tuple[int, int]]:
        """After each in-vocabulary word, yield the state and length of the longest suffix found in any item."""
        offsets = self.first_move.data
        transition_words = self.move_word.data
        transition_targets = self.move_target.data
        suffix_links = self.link.data
        max_lengths = self.longest.data
        state = ROOT
        length = 0
        for word_id in word_ids:
            while state != ROOT:
                transition = bisect_left(
                    transition_words, word_id, offsets[state], end := offsets[state + 1]
                )
                if transition < end and transition_words[transition] == word_id:
                    break
                state = suffix_links[state]
                length = max_lengths[state]
            else:
                # The root has a transition for every word, so the word ID is the transition index.
                transition = word_id
            state = transition_targets[transition]
            length = length + 1
            yield state, length

    def windows_in(self, word_ids: Iterable[int]) -> Iterator[tuple[int, int, int]]:
        """Yield the start, end and state of each window match in a sequence of in-vocabulary words."""
        window_length = self.window_length.data
        shorter_window = self.shorter_window.data
        for end, (state, length) in enumerate(self.longest_matches(word_ids), 1):
            if not 0 < window_length[state] <= length:
                state = shorter_window[state]
            while state != ROOT:
                yield end - window_length[state], end, state
                state = shorter_window[state]

    def items_of(self, states: Iterable[int]) -> set[str]:
        """Return the names of the items that contain the window of any of the given states."""
        item_ids = {
            i
            for state in states
            for i in self.item.data[self.first_item[state] : self.first_item[state + 1]]
        }
        return {self.names[item_id].as_py() for item_id in item_ids}


class _AutomatonBuilder:
    def __init__(self, items: Sequence[Sequence[bytes]], window: int) -> None:
        self.vocabulary: dict[bytes, int] = {}
        self._moves: list[dict[int, int]] = [{}]
        self._link, self._longest = [-1], [0]
        encoded_items = [[self._number(word) for word in words] for words in items]
        for word_ids in encoded_items:
            state = ROOT
            for word_id in word_ids:
                state = self._extend(state, word_id)

        self._window_length = [0] * len(self._moves)
        self._items_of: dict[int, list[int]] = {}
        for item_id, word_ids in enumerate(encoded_items):
            self._mark_windows(item_id, word_ids, min(window, len(word_ids)))

    def tables(self) -> Iterator[Sequence[int]]:
        """Yield the arrays of :class:`SuffixAutomaton` in field order."""
        states = range(len(self._moves))
        yield np.cumsum([0, *map(len, self._moves)])
        yield [
            word_id for transitions in self._moves for word_id in sorted(transitions)
        ]
        yield [
            transitions[word_id]
            for transitions in self._moves
            for word_id in sorted(transitions)
        ]
        shorter_window = [ROOT] * len(states)
        for state in sorted(states[1:], key=self._longest.__getitem__):
            suffix_link = self._link[state]
            shorter_window[state] = (
                suffix_link
                if self._window_length[suffix_link]
                else shorter_window[suffix_link]
            )
        yield from (self._link, self._longest, self._window_length, shorter_window)
        yield np.cumsum([0, *(len(self._items_of.get(state, ())) for state in states)])
        yield [item_id for state in states for item_id in self._items_of.get(state, ())]

    def _number(self, word: bytes) -> int:
        return self.vocabulary.setdefault(word, len(self.vocabulary))

    def _extend(self, state: int, word_id: int) -> int:
        if word_id in self._moves[state]:
            return self._exact_target(state, word_id)
        new_state = self._add_state({}, ROOT, self._longest[state] + 1)
        while state >= 0 and word_id not in self._moves[state]:
            self._moves[state][word_id] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._exact_target(state, word_id)
        return new_state

    def _exact_target(self, state: int, word_id: int) -> int:
        """Return the target of ``state`` on ``word_id``, cloning it if it also represents longer sequences."""
        target = self._moves[state][word_id]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add_state(
            dict(self._moves[target]), self._link[target], self._longest[state] + 1
        )
        self._link[target] = clone
        while state >= 0 and self._moves[state][word_id] == target:
            self._moves[state][word_id] = clone
            state = self._link[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._moves) - 1

    def _mark_windows(self, item_id: int, word_ids: Sequence[int], length: int) -> None:
        state, window_states = ROOT, set()
        for end, word_id in enumerate(word_ids, 1):
            state = self._moves[state][word_id]
            while self._longest[self._link[state]] >= length:
                state = self._link[state]
            if end >= length:
                window_states.add(state)
        for state in window_states:
            self._window_length[state] = length
            self._items_of.setdefault(state, []).append(item_id)
