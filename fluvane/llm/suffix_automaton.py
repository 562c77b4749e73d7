"""Word-level suffix automaton for a single reference shard."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass


@dataclass(frozen=True)
class RepeatAutomaton:
    """Suffix automaton that accepts word sequences occurring at least twice in a set of passages.

    For each state, `moves` holds its transitions keyed by word, `links` its suffix link, and
    `lengths` the length of its longest sequence. State 0 represents the empty sequence.
    """

    moves: list[dict[bytes, int]]
    links: list[int]
    lengths: list[int]

    @classmethod
    def of(cls, passages: Iterable[tuple[bytes, int]]) -> RepeatAutomaton:
        """Build the automaton in linear time from (passage, occurrence count) pairs."""
        transitions = [{}]
        links = [-1]
        lengths = [0]
        occurrences = [0]
        last = 0
        for index, (passage, count) in enumerate(passages):
            # The index acts as a unique terminator, so repeats cannot cross passage boundaries.
            for word in (*passage.split(), index):
                state, last = last, len(transitions)
                transitions.append({})
                links.append(0)
                lengths.append(lengths[state] + 1)
                occurrences.append(count)
                while state >= 0 and word not in transitions[state]:
                    transitions[state][word] = last
                    state = links[state]
                if state < 0:
                    continue
                next_state = transitions[state][word]
                if lengths[next_state] == lengths[state] + 1:
                    links[last] = next_state
                    continue
                clone = len(transitions)
                transitions.append(transitions[next_state].copy())
                links.append(links[next_state])
                lengths.append(lengths[state] + 1)
                occurrences.append(0)
                links[next_state] = links[last] = clone
                while state >= 0 and transitions[state][word] == next_state:
                    transitions[state][word] = clone
                    state = links[state]

        for state in sorted(
            range(1, len(transitions)), key=lengths.__getitem__, reverse=True
        ):
            occurrences[links[state]] += occurrences[state]
        for state, outgoing in enumerate(transitions):
            transitions[state] = {
                word: target
                for word, target in outgoing.items()
                if occurrences[target] > 1
            }
        return cls(transitions, links, lengths)

    def matching_statistics(self, words: Iterable[bytes]) -> Iterator[int]:
        """Yield the length of the longest accepted sequence ending at each word."""
        transitions = self.moves
        links = self.links
        lengths = self.lengths
        state = length = 0
        for word in words:
            while state and word not in transitions[state]:
                state = links[state]
                length = lengths[state]
            if word in transitions[state]:
                state = transitions[state][word]
                length += 1
            yield length

    def spans(self, passage: bytes, min_words: int) -> list[tuple[int, int]]:
        """Return the maximal word ranges covered by matches of at least `min_words` words."""
        spans: list[tuple[int, int]] = []
        for end, length in enumerate(self.matching_statistics(passage.split()), 1):
            if length >= min_words:
                overlaps = spans and end - length <= spans[-1][1]
                spans.append((spans.pop()[0] if overlaps else end - length, end))
        return spans
