"""Compile text templates into a word-level NFA and match it from all start positions at once.

The markup follows the SPDX license template syntax:

- ``<<beginOptional>> ... <<endOptional>>`` encloses optional text and may be nested.
- ``<<var;name=holder;words=1,12>>`` matches any 1 to 12 words; ``words`` defaults to 1 to 20.

All other text is required. Matching ignores ASCII case, ASCII punctuation and whitespace.
"""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from panelmill.llm.arrays import HashIndex, enumerate_runs, lengths_to_offsets
from panelmill.llm.words import Words

MAX_STATES = 2_000_000

_TAG = re.compile(r"<<(.*?)>>", re.DOTALL)
_WORD_RANGE = re.compile(r";\s*words=(\d+),(\d+)")
_DEFAULT_WORD_RANGE = (1, 20)
_START_STATE = -1


class TemplateAutomaton:
    """A nondeterministic automaton with one state for each word that a template can consume."""

    def __init__(self, templates: Sequence[str]):
        builder = _AutomatonBuilder()
        accepting_states = [builder.add_template(template) for template in templates]
        self._accepts = np.full(len(builder.words), -1)
        for template_idx, states in enumerate(accepting_states):
            self._accepts[list(states)] = template_idx
        self._takes_any = np.array([word is None for word in builder.words], bool)
        self._word = np.array([word or 0 for word in builder.words], np.uint64)
        self._first = np.array(builder.successors.pop(_START_STATE), np.int64)
        self._first_words = HashIndex(self._word[self._first])
        successors = list(builder.successors.values())
        self._n_successors = np.array([len(states) for states in successors], np.int64)
        self._offsets = lengths_to_offsets(self._n_successors)
        self._successors = np.array(
            [state for states in successors for state in states], np.int64
        )

    def find(self, words: Words) -> np.ndarray:
        """Return all matches as sorted rows of (start word, exclusive end word, template index)."""
        hashes = words.hashes()
        n_states = max(len(self._word), 1)
        text_end = np.repeat(words.bounds[1:], words.counts())
        start, entry = self._first_words.find(hashes)
        state, length = self._first[entry], 1
        matches = [np.zeros((0, 3), np.int64)]
        while len(start):
            template_idx = self._accepts[state]
            matches.append(
                np.column_stack([start, start + length, template_idx])[
                    template_idx >= 0
                ]
            )
            has_next_word = start + length < text_end[start]
            thread, successor_idx = enumerate_runs(
                self._n_successors[state] * has_next_word
            )
            start = start[thread]
            state = self._successors[self._offsets[state[thread]] + successor_idx]
            is_match = self._takes_any[state] | (
                self._word[state] == hashes[start + length]
            )
            start, state = np.divmod(
                np.unique(start[is_match] * n_states + state[is_match]), n_states
            )
            length += 1
        return np.unique(np.concatenate(matches), axis=0)


class _AutomatonBuilder:
    """Incremental NFA builder. ``frontier`` is always the set of predecessors of the next state."""

    def __init__(self) -> None:
        self.words: list[int | None] = []
        self.successors: dict[int, list[int]] = {_START_STATE: []}

    def add_template(self, template: str) -> set[int]:
        """Add a template to the automaton and return its accepting states."""
        frontier, optional_stack = {_START_STATE}, []
        for i, part in enumerate(_TAG.split(template)):
            tag = part.partition(";")[0].strip()
            if i % 2 == 0:
                for word_hash in Words.alphanumeric(pa.array([part])).hashes().tolist():
                    frontier = self._add_state(word_hash, frontier)
            elif tag == "var":
                frontier = self._add_replaceable(part, frontier)
            elif tag == "beginOptional":
                optional_stack.append(frontier)
            elif tag == "endOptional" and optional_stack:
                frontier = frontier | optional_stack.pop()
            else:
                raise ValueError(f"Unexpected <<{part}>> in a template")
        if optional_stack:
            raise ValueError("A template lacks an <<endOptional>>")
        if _START_STATE in frontier:
            raise ValueError("A template has no mandatory wording")
        return frontier

    def _add_replaceable(self, tag: str, frontier: set[int]) -> set[int]:
        if _START_STATE in frontier:
            raise ValueError(
                "A template must have mandatory wording before its first <<var>>"
            )
        range_match = _WORD_RANGE.search(tag)
        min_words, max_words = (
            map(int, range_match.groups()) if range_match else _DEFAULT_WORD_RANGE
        )
        exit_states: set[int] = set()
        for n_consumed in range(max_words):
            if n_consumed >= min_words:
                exit_states |= frontier
            frontier = self._add_state(None, frontier)
        return exit_states | frontier

    def _add_state(self, word_hash: int | None, frontier: set[int]) -> set[int]:
        state = len(self.words)
        if state >= MAX_STATES:
            raise ValueError(f"The templates need more than {MAX_STATES} states")
        self.words.append(word_hash)
        self.successors[state] = []
        for predecessor in sorted(frontier):
            self.successors[predecessor].append(state)
        return {state}
