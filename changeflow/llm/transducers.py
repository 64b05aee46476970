"""Deterministic weighted finite-state transducers that emit one symbol per input symbol.

Composition multiplies weights, so each transducer in a cascade scales the weights produced by the
previous ones.
"""

from collections.abc import Callable, Hashable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self


class Arc(NamedTuple):
    """A transition with a target state, an output symbol and a weight."""

    target: Hashable
    output: int
    weight: float = 1.0


@dataclass(frozen=True)
class Transducer:
    """A transducer stored as a transition table, ``arcs[state][symbol]``, with start state 0."""

    arcs: list[list[Arc]]

    @classmethod
    def from_rule(
        cls, rule: Callable[[Hashable, int], Arc], start: Hashable, n_symbols: int
    ) -> Self:
        """Build the transition table of ``rule`` for all states reachable from ``start``."""
        states, state_ids, arcs = [start], {start: 0}, []
        for state in states:
            row = [rule(state, symbol) for symbol in range(n_symbols)]
            for arc in row:
                if state_ids.setdefault(arc.target, len(states)) == len(states):
                    states.append(arc.target)
            arcs.append(
                [Arc(state_ids[arc.target], int(arc.output), arc.weight) for arc in row]
            )
        return cls(arcs)

    def compose(self, other: Self) -> Self:
        """Return a transducer that applies ``other`` to the output of this one."""

        def compose_arcs(state: tuple[int, int], symbol: int) -> Arc:
            inner = self.arcs[state[0]][symbol]
            outer = other.arcs[state[1]][inner.output]
            return Arc(
                (inner.target, outer.target), outer.output, inner.weight * outer.weight
            )

        return self.from_rule(compose_arcs, (0, 0), len(self.arcs[0]))

    def run(self, symbols: Iterable[int]) -> Iterator[tuple[int, float]]:
        """Yield the output symbol and weight for each input symbol."""
        state = 0
        for symbol in symbols:
            state, output, weight = self.arcs[state][symbol]
            yield output, weight
