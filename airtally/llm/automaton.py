"""Suffix automata for vectorized cross-parsing of many texts against a reference text."""

from typing import NamedTuple

import numpy as np

from airtally.llm.arrays import Ragged

SEGMENT_BYTES = 256
"""Segment size. Phrases end at segment boundaries so that segments can be parsed in parallel."""

_PADDING, _FOREIGN = 0, 1


class Segments(NamedTuple):
    """Texts without NUL bytes, split into segments stored as zero-padded matrix columns."""

    matrix: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Ragged) -> "Segments":
        counts = -(-texts.lengths // SEGMENT_BYTES)
        padded = Ragged.of(
            np.zeros(counts.sum() * SEGMENT_BYTES, np.uint8), counts * SEGMENT_BYTES
        )
        for index, length in enumerate(texts.lengths.tolist()):
            padded.row(index)[:length] = texts.row(index)
        matrix = np.ascontiguousarray(padded.values.reshape(-1, SEGMENT_BYTES).T)
        return cls(matrix, padded.bounds // SEGMENT_BYTES)


class SuffixAutomaton(NamedTuple):
    """Automaton accepting exactly the substrings of an n-byte text, with at most 3n transitions."""

    length: int
    sources: np.ndarray
    labels: np.ndarray
    targets: np.ndarray

    @classmethod
    def of(cls, text: bytes) -> "SuffixAutomaton":
        """Build the automaton online (Blumer et al., 1985). State 0 is the initial state."""
        transitions: list[dict[int, int]] = [{}]
        suffix_link, max_length, last = [-1], [0], 0
        for label in text:
            state, last = last, len(transitions)
            transitions.append({})
            suffix_link.append(0)
            max_length.append(max_length[state] + 1)
            while state >= 0 and label not in transitions[state]:
                transitions[state][label] = last
                state = suffix_link[state]
            if state < 0:
                continue
            next_state = suffix_link[last] = transitions[state][label]
            if max_length[next_state] > max_length[state] + 1:
                clone = len(transitions)
                transitions.append(dict(transitions[next_state]))
                suffix_link.append(suffix_link[next_state])
                max_length.append(max_length[state] + 1)
                suffix_link[next_state] = suffix_link[last] = clone
                while state >= 0 and transitions[state][label] == next_state:
                    transitions[state][label] = clone
                    state = suffix_link[state]
        edges = [
            (state, *edge)
            for state, outgoing in enumerate(transitions)
            for edge in outgoing.items()
        ]
        sources, labels, targets = np.array(edges, np.int32).reshape(-1, 3).T
        return cls(len(text), sources.copy(), labels.astype(np.uint8), targets.copy())

    def count_phrases(self, segments: Segments) -> np.ndarray:
        """Count the phrases in each text's greedy longest-match parse.

        A byte absent from the reference text counts as its own phrase.
        """
        columns, table = self._parsing_table()
        matrix = segments.matrix
        symbols = np.frombuffer(matrix.tobytes().translate(columns), np.uint8).reshape(
            matrix.shape
        )
        entries = np.zeros(matrix.shape[1], np.int32)
        phrase_counts = np.zeros(matrix.shape[1], np.int32)
        for symbol_row in symbols:
            entries = table.take((entries >> 1) + symbol_row)
            phrase_counts += entries & 1
        return Ragged(phrase_counts, segments.bounds).sums()

    def _parsing_table(self) -> tuple[bytes, np.ndarray]:
        """Build the byte-to-column mapping and a dense transition table.

        A missing transition starts a new phrase. Each entry is twice the next state's row offset,
        plus one if a phrase starts. The table is rebuilt on each use, so a task holds only one in
        memory regardless of the number of languages.
        """
        from_initial = self.sources == 0
        width = 2 + int(from_initial.sum())
        columns = np.full(256, _FOREIGN, np.uint8)
        columns[self.labels[from_initial]] = np.arange(2, width)
        columns[0] = _PADDING
        entries = 2 * width * self.targets + from_initial
        restart_row = np.concatenate([[0, 1], entries[from_initial]], dtype=np.int32)
        table = np.tile(restart_row, self.targets.max(initial=0) + 1)
        table[width * self.sources + columns[self.labels]] = entries
        return columns.tobytes(), table
