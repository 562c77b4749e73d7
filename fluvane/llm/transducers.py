"""Deterministic weighted finite-state transducers, whose weights multiply along a path."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable
from dataclasses import dataclass
from typing import NamedTuple


class Arc(NamedTuple):
    """A transition on an input symbol: the next state, output symbol and weight."""

    state: Hashable
    output: Hashable
    weight: float = 1.0


@dataclass(frozen=True)
class Transducer:
    """A transducer defined by a start state, a transition function and a final weight function."""

    start: Hashable
    arc: Callable[[Hashable, Hashable], Arc]
    final: Callable[[Hashable], float] = lambda state: 1.0

    def compose(self, other: Transducer) -> Transducer:
        """Return the composition that feeds this transducer's output into `other`."""

        def transition(states: tuple, symbol: Hashable) -> Arc:
            first = self.arc(states[0], symbol)
            second = other.arc(states[1], first.output)
            return Arc(
                (first.state, second.state), second.output, first.weight * second.weight
            )

        def get_final_weight(states: tuple) -> float:
            return self.final(states[0]) * other.final(states[1])

        return Transducer((self.start, other.start), transition, get_final_weight)

    def tabulate(self, alphabet: list[Hashable]) -> Acceptor:
        """Compile the states reachable over `alphabet` into an acceptor, dropping arc outputs."""
        states = [self.start]
        state_ids = {self.start: 0}
        arcs = []
        while len(arcs) < len(states):
            outgoing = [self.arc(states[len(arcs)], symbol) for symbol in alphabet]
            for arc in outgoing:
                if state_ids.setdefault(arc.state, len(states)) == len(states):
                    states.append(arc.state)
            arcs.append([(state_ids[arc.state], arc.weight) for arc in outgoing])
        return Acceptor(arcs, [self.final(state) for state in states])


@dataclass(frozen=True)
class Acceptor:
    """A table-driven weighted automaton. The start state is 0, and symbols are alphabet indices."""

    arcs: list[list[tuple[int, float]]]
    finals: list[float]

    def weight(self, symbols: Iterable[int]) -> float:
        state, path_weight = 0, 1.0
        for symbol in symbols:
            state, weight = self.arcs[state][symbol]
            path_weight *= weight
        return path_weight * self.finals[state]
