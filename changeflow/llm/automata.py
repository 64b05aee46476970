"""Compile multiple regexes into one minimal deterministic finite automaton (DFA) over bytes.

Patterns are parsed with Python's regex parser. Only ASCII literals, character classes, groups,
alternation, greedy quantifiers and ``(?i)`` are supported; anything else raises an error.
"""

import re
from collections.abc import Iterator, Sequence
from functools import reduce
from operator import or_
from re import _parser as regex_parser
from typing import NamedTuple

import numpy as np

# Safe as a text delimiter: this byte never occurs in UTF-8 and no pattern matches it.
SEPARATOR = 0xFF
MAX_STATES = 50_000

_LANE_BYTES, _RUN_UP_BYTES = 512, 64


class Automaton(NamedTuple):
    """A table-driven DFA.

    Attributes:
        table: The transition table, indexed by state and input byte.
        accepts: For each state, a bitmask of the patterns it accepts.
        start: The initial state.
        dead: The dead state, from which no match is possible, or -1 if there is none.
    """

    table: np.ndarray
    accepts: np.ndarray
    start: int
    dead: int

    def states(self, data: np.ndarray) -> np.ndarray:
        """Return the DFA state after each input byte.

        The input is split into lanes for a vectorized scan. Each lane first warms up on the end
        of the previous one, which almost always yields the correct starting state. Otherwise,
        states are recomputed sequentially until they converge with the speculative ones.
        """
        num_lanes = len(data) // _LANE_BYTES + 1
        padded = np.full(_RUN_UP_BYTES + num_lanes * _LANE_BYTES, SEPARATOR, np.uint8)
        padded[_RUN_UP_BYTES:][: len(data)] = data
        windows = np.lib.stride_tricks.sliding_window_view(
            padded, _RUN_UP_BYTES + _LANE_BYTES
        )
        steps = np.ascontiguousarray(windows[::_LANE_BYTES].T)
        trace = np.empty(steps.shape, np.uint16)
        state = np.full(num_lanes, self.start, np.intp)
        for step, input_bytes in enumerate(steps):
            state[:] = trace[step] = self.table.take(state * 256 + input_bytes)
        states = trace[_RUN_UP_BYTES:].T.ravel()[: len(data)]

        starts = np.arange(_LANE_BYTES, len(data), _LANE_BYTES)
        for pos in [
            0,
            *starts[self.table[states[starts - 1], data[starts]] != states[starts]],
        ]:
            expected = states[pos - 1] if pos else self.start
            while (
                pos < len(data)
                and (expected := self.table[expected, data[pos]]) != states[pos]
            ):
                states[pos] = expected
                pos += 1
        return states

    def longest_match(self, data: memoryview, start: int) -> int:
        """Return the end offset of the longest match at ``start``, or ``start`` if none exists."""
        state, end = self.start, start
        for pos, byte in enumerate(data[start:], start + 1):
            state = self.table.item(state, byte)
            if state == self.dead:
                break
            if self.accepts.item(state):
                end = pos
        return end


def compile_patterns(
    patterns: Sequence[Sequence[str]],
    *,
    anywhere: bool = False,
    backwards: bool = False,
) -> Automaton:
    """Compile up to 63 patterns into a minimal DFA.

    Args:
        patterns: The patterns, each a sequence of regexes that must match consecutively.
        anywhere: Allow matches to start at any byte instead of anchoring them to the first.
        backwards: Match reversed input, so that accepting states mark where matches start.
    """
    nfa = _GlushkovNfa(backwards)
    fragments = [nfa.add_pattern(pattern) for pattern in patterns]
    return _minimize_dfa(*nfa.subsets(fragments, anywhere))


class _Fragment(NamedTuple):
    """A subexpression's first and last position sets, and whether it matches the empty string."""

    optional: bool
    first: int
    last: int


class _GlushkovNfa:
    """A Glushkov NFA with one state per literal or character class. State sets are bitmasks.

    State 0 is the initial state.
    """

    def __init__(self, backwards: bool) -> None:
        self._backwards = backwards
        self._ignore_case = False
        self._follow = [0]
        self._matching = [0] * 256

    def add_pattern(self, expressions: Sequence[str]) -> _Fragment:
        parts = []
        for expression in expressions:
            parsed = regex_parser.parse(expression.encode("ascii"))
            self._ignore_case = bool(parsed.state.flags & re.IGNORECASE)
            parts.append(self._sequence(parsed))
        fragment = self._chain(parts[::-1] if self._backwards else parts)
        self._follow[0] |= fragment.first
        return fragment

    def subsets(
        self, fragments: Sequence[_Fragment], anywhere: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert the NFA to a DFA by subset construction over byte equivalence classes."""
        classes = list(dict.fromkeys(self._matching))
        subsets, state_ids, table = [1], {1: 0}, []
        for subset in subsets:
            reachable = reduce(
                or_, (self._follow[state] for state in _members(subset)), 0
            )
            successors = [reachable & matching | anywhere for matching in classes]
            for successor in successors:
                if state_ids.setdefault(successor, len(subsets)) == len(subsets):
                    subsets.append(successor)
            if len(subsets) > MAX_STATES:
                raise ValueError(
                    "too many states; state long counts as a least length instead"
                )
            table.append([state_ids[successor] for successor in successors])
        accepts = [
            sum(
                bool(subset & (frag.last | frag.optional)) << i
                for i, frag in enumerate(fragments)
            )
            for subset in subsets
        ]
        byte_table = np.array(table)[
            :, [classes.index(matching) for matching in self._matching]
        ]
        return byte_table, np.array(accepts, np.int64)

    def _sequence(self, items: Sequence[tuple]) -> _Fragment:
        parts = [self._item(str(opcode), value) for opcode, value in items]
        return self._chain(parts[::-1] if self._backwards else parts)

    def _chain(self, parts: Sequence[_Fragment]) -> _Fragment:
        fragment = _Fragment(True, 0, 0)
        for part in parts:
            self._connect(fragment.last, part.first)
            fragment = _Fragment(
                fragment.optional and part.optional,
                fragment.first | (part.first if fragment.optional else 0),
                part.last | (fragment.last if part.optional else 0),
            )
        return fragment

    def _item(self, opcode: str, value: object) -> _Fragment:
        match opcode, value:
            case "SUBPATTERN", (_, 0, 0, items):
                return self._sequence(items)
            case "BRANCH", (_, alternatives):
                optional, first, last = zip(
                    *map(self._sequence, alternatives), strict=True
                )
                return _Fragment(any(optional), reduce(or_, first), reduce(or_, last))
            case "MAX_REPEAT", (min_count, max_count, items):
                is_unbounded = max_count == regex_parser.MAXREPEAT
                num_copies = max(min_count, 1) if is_unbounded else max_count
                parts = [self._sequence(items) for _ in range(num_copies)]
                if is_unbounded:
                    self._connect(parts[-1].last, parts[-1].first)
                optional_parts = [
                    part._replace(optional=True) for part in parts[min_count:]
                ]
                return self._chain(parts[:min_count] + optional_parts)
        position = 1 << len(self._follow)
        self._follow.append(0)
        for byte in self._bytes(opcode, value):
            self._matching[byte] |= position
        return _Fragment(False, position, position)

    def _bytes(self, opcode: str, value: object) -> set[int]:
        alphabet = set(range(SEPARATOR))
        match opcode, value:
            case "LITERAL", byte:
                return self._bytes("RANGE", (byte, byte))
            case "RANGE", (low, high):
                chars = bytes(range(low, high + 1))
                return (
                    set(chars + chars.swapcase() if self._ignore_case else chars)
                    & alphabet
                )
            case "NOT_LITERAL", byte:
                return alphabet - self._bytes("LITERAL", byte)
            case "IN", [(regex_parser.NEGATE, _), *items]:
                return alphabet - self._bytes("IN", items)
            case "IN", items:
                return set().union(
                    *(self._bytes(str(opcode), value) for opcode, value in items)
                )
        raise ValueError(f"patterns can't use {opcode} {value}")

    def _connect(self, sources: int, targets: int) -> None:
        for state in _members(sources):
            self._follow[state] |= targets


def _members(states: int) -> Iterator[int]:
    while states:
        yield (states & -states).bit_length() - 1
        states &= states - 1


def _minimize_dfa(table: np.ndarray, accepts: np.ndarray) -> Automaton:
    """Minimize a DFA with Moore's algorithm, refining state equivalence classes until stable."""
    _, class_reps, classes = np.unique(accepts, return_index=True, return_inverse=True)
    distinct_columns = np.unique(table, axis=1)
    prev_count = 0
    while len(class_reps) > prev_count:
        prev_count = len(class_reps)
        signatures = np.column_stack([classes, classes[distinct_columns]])
        _, class_reps, classes = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
    table = classes[table[class_reps]]
    accepts = accepts[class_reps]
    is_dead = (table == np.arange(len(table))[:, None]).all(axis=1) & (accepts == 0)
    dead_state = int(is_dead.argmax()) if is_dead.any() else -1
    return Automaton(
        np.ascontiguousarray(table, np.uint16), accepts, int(classes[0]), dead_state
    )
