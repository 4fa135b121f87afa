"""A generalized suffix automaton that indexes every substring of a set of token sequences (Blumer et al., 1985)."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Matches windows (n-grams) of the indexed sequences in a token stream. Each sequence has its own window length.

    A state represents substrings with the same end positions: the longest has ``depth`` tokens, and the rest are its
    suffixes. Shorter suffixes belong to the state that the suffix link (``link``) points to.
    """

    def __init__(
        self, sequences: Sequence[Sequence[int]], window_lengths: Sequence[int]
    ):
        self.moves: list[dict[int, int]] = [{}]
        self.link, self.depth = [-1], [0]
        for sequence in sequences:
            state = 0
            for token in sequence:
                state = self._extend(state, token)

        # Maps state -> window length -> indices of the sequences that contain that window.
        self.windows: dict[int, dict[int, set[int]]] = defaultdict(dict)
        for sequence_index, (sequence, length) in enumerate(
            zip(sequences, window_lengths)
        ):
            for state in self._window_states(sequence, length):
                self.windows[state].setdefault(length, set()).add(sequence_index)
        self.nearest_window = [0] * len(self.moves)
        for state in sorted(range(1, len(self.moves)), key=self.depth.__getitem__):
            self.nearest_window[state] = (
                state
                if state in self.windows
                else self.nearest_window[self.link[state]]
            )

    def scan(self, tokens: Iterable[int]) -> Iterator[tuple[int, int, int, int]]:
        """Yield each matched window's end position, length and state, and the longest match length at that position."""
        transitions = self.moves
        link = self.link
        depth = self.depth
        nearest_window = self.nearest_window
        state = match_length = 0
        for end, token in enumerate(tokens, 1):
            while state and token not in transitions[state]:
                state = link[state]
                match_length = depth[state]
            state = transitions[state].get(token, 0)
            match_length = match_length + 1 if state else 0
            suffix = nearest_window[state]
            while suffix:
                yield from (
                    (end, length, suffix, match_length)
                    for length in self.windows[suffix]
                    if length <= match_length
                )
                suffix = nearest_window[link[suffix]]

    def _window_states(self, sequence: Sequence[int], length: int) -> Iterator[int]:
        state = 0
        for end, token in enumerate(sequence, 1):
            state = self.moves[state][token]
            while self.depth[self.link[state]] >= length:
                state = self.link[state]
            if end >= length:
                yield state

    def _add_state(self, transitions: dict[int, int], link: int, depth: int) -> int:
        self.moves.append(transitions)
        self.link.append(link)
        self.depth.append(depth)
        return len(self.moves) - 1

    def _extend(self, state: int, token: int) -> int:
        """Get or create the state whose longest substring is that of ``state`` followed by ``token``."""
        if token in self.moves[state]:
            return self._split(state, token)
        new_state = self._add_state({}, 0, self.depth[state] + 1)
        while state >= 0 and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._split(state, token)
        return new_state

    def _split(self, state: int, token: int) -> int:
        """Follow an existing transition, first cloning its target if it is more than one token deeper than ``state``."""
        target = self.moves[state][token]
        if self.depth[target] == self.depth[state] + 1:
            return target
        clone = self._add_state(
            dict(self.moves[target]), self.link[target], self.depth[state] + 1
        )
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.link[state]
        return clone
