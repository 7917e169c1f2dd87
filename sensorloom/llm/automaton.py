"""A generalised suffix automaton over word sequences (Blumer et al., 1985 and 1987)."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np

_ROOT = 0


class SuffixAutomaton:
    """Recognises all substrings of a set of items, each a sequence of integer symbols.

    Item ``i`` matches wherever at least ``min_lengths[i]`` consecutive symbols form a substring of
    it. Memory is linear in the total item length, and scanning takes amortised constant time per
    symbol.
    """

    def __init__(self, items: Sequence[Sequence[int]], min_lengths: Sequence[int]):
        self._moves: list[dict[int, int]] = [{}]
        self._lengths = [0]
        self._links = [-1]
        for item in items:
            state = _ROOT
            for symbol in item:
                state = self._extend(state, symbol)

        # State -> minimum match length -> item indices, for item substrings of exactly that length.
        self._windows: dict[int, dict[int, set[int]]] = {}
        for item_index, (item, min_length) in enumerate(
            zip(items, min_lengths, strict=True)
        ):
            for state in self._window_states(item, min_length):
                self._windows.setdefault(state, defaultdict(set))[min_length].add(
                    item_index
                )

        # Nearest window state on each state's suffix link chain (including itself), or the root.
        self._nearest = [_ROOT] * len(self._lengths)
        for state in np.argsort(self._lengths)[1:].tolist():
            is_window = state in self._windows
            self._nearest[state] = (
                state if is_window else self._nearest[self._links[state]]
            )

    def scan(self, symbols: Sequence[int]) -> Iterator[tuple[int, int, int, set[int]]]:
        """Yield each window of ``symbols`` that matches items at their minimum match length.

        Each result contains the window's start and end, the length of the longest match ending
        there, and the indices of the matching items.
        """
        transitions = self._moves
        lengths = self._lengths
        links = self._links
        nearest = self._nearest
        state = match_length = 0
        for end, symbol in enumerate(symbols, 1):
            while state != _ROOT and symbol not in transitions[state]:
                state = links[state]
                match_length = lengths[state]
            state = transitions[state].get(symbol, _ROOT)
            match_length = match_length + 1 if state != _ROOT else 0
            suffix = nearest[state]
            while suffix != _ROOT:
                for min_length, item_indices in self._windows[suffix].items():
                    if min_length <= match_length:
                        yield end - min_length, end, match_length, item_indices
                suffix = nearest[links[suffix]]

    def _window_states(self, item: Sequence[int], window_size: int) -> Iterator[int]:
        state = _ROOT
        for end, symbol in enumerate(item, 1):
            state = self._moves[state][symbol]
            while self._lengths[self._links[state]] >= window_size:
                state = self._links[state]
            if end >= window_size:
                yield state

    def _extend(self, last: int, symbol: int) -> int:
        if symbol in self._moves[last]:
            return self._solid_target(last, symbol)
        new_state = self._add(self._lengths[last] + 1, _ROOT, {})
        while last >= 0 and symbol not in self._moves[last]:
            self._moves[last][symbol] = new_state
            last = self._links[last]
        if last >= 0:
            self._links[new_state] = self._solid_target(last, symbol)
        return new_state

    def _solid_target(self, state: int, symbol: int) -> int:
        """Follow a transition, cloning the target state if it also represents longer strings."""
        target = self._moves[state][symbol]
        if self._lengths[target] == self._lengths[state] + 1:
            return target
        clone = self._add(
            self._lengths[state] + 1, self._links[target], dict(self._moves[target])
        )
        self._links[target] = clone
        while state >= 0 and self._moves[state].get(symbol) == target:
            self._moves[state][symbol] = clone
            state = self._links[state]
        return clone

    def _add(self, length: int, suffix_link: int, transitions: dict[int, int]) -> int:
        self._lengths.append(length)
        self._links.append(suffix_link)
        self._moves.append(transitions)
        return len(self._lengths) - 1
