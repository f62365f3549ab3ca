"""A suffix automaton over several sequences of integers."""

from __future__ import annotations


class SuffixAutomaton:
    """Recognises every run of values that occurs in one of the added sequences."""

    def __init__(self) -> None:
        self.steps: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.length = [0]

    def _state(self, length: int, steps: dict[int, int], link: int) -> int:
        self.steps.append(steps)
        self.length.append(length)
        self.link.append(link)
        return len(self.length) - 1

    def _split(self, state: int, value: int, to: int) -> int:
        """The state for runs one longer than those of ``state``, parted from ``to``."""
        if self.length[to] == self.length[state] + 1:
            return to
        copy = self._state(self.length[state] + 1, dict(self.steps[to]), self.link[to])
        self.link[to] = copy
        while state >= 0 and self.steps[state].get(value) == to:
            self.steps[state][value] = copy
            state = self.link[state]
        return copy

    def add(self, sequence: list[int]) -> None:
        last = 0
        for value in sequence:
            to = self.steps[last].get(value)
            if to is not None:
                last = self._split(last, value, to)
                continue
            new, state = self._state(self.length[last] + 1, {}, 0), last
            while state >= 0 and value not in self.steps[state]:
                self.steps[state][value] = new
                state = self.link[state]
            if state >= 0:
                self.link[new] = self._split(state, value, self.steps[state][value])
            last = new

    def matches(self, sequence: list[int]) -> list[int]:
        """Matching statistics: the longest known run that ends at each position."""
        state, known, out = 0, 0, []
        for value in sequence:
            while state and value not in self.steps[state]:
                state = self.link[state]
                known = self.length[state]
            to = self.steps[state].get(value)
            if to is not None:
                state, known = to, known + 1
            out.append(known)
        return out
