"""A word-level generalised suffix automaton that matches passages from many items in one pass."""

import re
from collections.abc import Hashable, Iterator, Sequence

_ROOT = 0


class SuffixAutomaton:
    """Recognises every contiguous word sequence of any item (Blumer et al., 1987).

    A *window* is an n-gram of ``window`` words from an item, or the entire item if it is shorter.
    Each state represents one sequence and some of its suffixes, at most one of which is a window.
    A window is therefore identified by its state, and ``owners`` maps that state to the ids of the
    items containing it.
    """

    def __init__(
        self, items: Sequence[tuple[Hashable, list[bytes]]], window: int
    ) -> None:
        self._window = window
        self._moves: list[dict[bytes, int]] = [{}]
        self._link, self._length = [-1], [0]
        for _, words in items:
            state = _ROOT
            for word in words:
                state = self._extend(state, word)

        self.owners: dict[int, list[Hashable]] = {}
        for item_id, words in items:
            for state in set(self._windows_of(words)):
                self.owners.setdefault(state, []).append(item_id)
        self._nearest_window = [_ROOT] * len(self._link)
        for state in sorted(range(1, len(self._link)), key=self._length.__getitem__):
            inherited = self._nearest_window[self._link[state]]
            self._nearest_window[state] = state if state in self.owners else inherited

        min_width = min([window, *(len(words) for _, words in items if words)])
        self._known_runs = re.compile(b"\x01{%d,}" % min_width)

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(start, end, state, longest match length)`` for each window in ``words``."""
        transitions = self._moves
        link = self._link
        length = self._length
        nearest_window = self._nearest_window
        # An out-of-vocabulary word ends every match, so only scan long enough runs of known words.
        for run in self._known_runs.finditer(
            bytes(map(transitions[_ROOT].__contains__, words))
        ):
            state, match_length = _ROOT, 0
            for end, word in enumerate(words[run.start() : run.end()], run.start() + 1):
                while word not in transitions[state]:
                    state = link[state]
                    match_length = length[state]
                state = transitions[state][word]
                match_length = match_length + 1
                window_state = nearest_window[state]
                while window_state != _ROOT:
                    width = min(length[window_state], self._window)
                    if width <= match_length:
                        yield end - width, end, window_state, match_length
                    window_state = nearest_window[link[window_state]]

    def _windows_of(self, words: list[bytes]) -> Iterator[int]:
        state = _ROOT
        width = min(len(words), self._window)
        for end, word in enumerate(words, 1):
            state = self._moves[state][word]
            if end >= width:
                while self._length[self._link[state]] >= width:
                    state = self._link[state]
                yield state

    def _extend(self, last: int, word: bytes) -> int:
        """Append ``word`` to the longest sequence of state ``last``; return the resulting state."""
        if word in self._moves[last]:
            return self._split(last, word)
        new_state = self._add_state({}, _ROOT, self._length[last] + 1)
        state = last
        while state >= 0 and word not in self._moves[state]:
            self._moves[state][word] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._split(state, word)
        return new_state

    def _split(self, state: int, word: bytes) -> int:
        """Return the state whose longest sequence is that of ``state`` followed by ``word``.

        Clones the transition's target state if necessary.
        """
        target = self._moves[state][word]
        if self._length[target] == self._length[state] + 1:
            return target
        transitions = dict(self._moves[target])
        clone = self._add_state(
            transitions, self._link[target], self._length[state] + 1
        )
        self._link[target] = clone
        while state >= 0 and self._moves[state].get(word) == target:
            self._moves[state][word] = clone
            state = self._link[state]
        return clone

    def _add_state(self, transitions: dict[bytes, int], link: int, length: int) -> int:
        self._moves.append(transitions)
        self._link.append(link)
        self._length.append(length)
        return len(self._moves) - 1
