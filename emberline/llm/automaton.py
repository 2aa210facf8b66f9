"""Minimal acyclic transducers that map phrases to counts.

Keys are tuples of byte strings, added in ascending order. States that end alike
are merged as soon as no further key can change them, so the whole set of keys is
never held as a tree. Counts are spread over the arcs: a key's count is the sum
along its path, and what all keys behind an arc share is moved to the arc, so
that states differ as little as possible.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

Key = tuple[bytes, ...]


class _Open:
    """A state on the path of the latest key; its last arc has no target yet."""

    __slots__ = ("final", "arcs")

    def __init__(self):
        self.final, self.arcs = None, []

    def add(self, count: int) -> None:
        """Moves a count that preceding arcs no longer carry into the state."""
        if self.final is not None:
            self.final += count
        for arc in self.arcs:
            arc[1] += count


class CountAutomaton:
    """``states`` holds, for each state, the count to add if a key ends there (else None) and its arcs
    (label, count, target), sorted by label. The last state is the start."""

    def __init__(self, states: list[tuple]):
        self.states = states

    @classmethod
    def build(cls, items: Iterable[tuple[Key, int]]) -> CountAutomaton:
        """From (key, count) pairs in strictly ascending order of the keys; counts are not negative."""
        known: dict[tuple, int] = {}
        path, last = [_Open()], ()

        def close(depth: int) -> None:
            while len(path) > depth + 1:
                state = path.pop()
                path[-1].arcs[-1][2] = known.setdefault((state.final, tuple(map(tuple, state.arcs))), len(known))

        for key, count in items:
            shared = 0
            while shared < len(last) and last[shared] == key[shared]:
                shared += 1
            close(shared)
            for depth in range(shared):
                arc = path[depth].arcs[-1]
                common = min(arc[1], count)
                if arc[1] > common:
                    path[depth + 1].add(arc[1] - common)
                    arc[1] = common
                count -= common
            for label in key[shared:]:
                path[-1].arcs.append([label, count, None])
                path.append(_Open())
                count = 0
            path[-1].final, last = count, key
        close(0)
        states = list(known)
        states.append((path[0].final, tuple(map(tuple, path[0].arcs))))
        return cls(states)

    def items(self) -> Iterator[tuple[Key, int]]:
        """All (key, count) pairs in ascending order."""
        def walk(state: int, key: Key, count: int) -> Iterator[tuple[Key, int]]:
            final, arcs = self.states[state]
            if final is not None:
                yield key, count + final
            for label, more, target in arcs:
                yield from walk(target, (*key, label), count + more)

        return walk(len(self.states) - 1, (), 0)

    def compose(self, other: CountAutomaton) -> Iterator[tuple[Key, int, int]]:
        """(key, own count, the other's count) of the keys that both hold, read by one walk through both."""
        def walk(mine: int, its: int, key: Key, count: int, others: int) -> Iterator[tuple[Key, int, int]]:
            (final, arcs), (its_final, its_arcs) = self.states[mine], other.states[its]
            if final is not None and its_final is not None:
                yield key, count + final, others + its_final
            followed = {label: (more, target) for label, more, target in its_arcs} if arcs else {}
            for label, more, target in arcs:
                if label in followed:
                    its_more, its_target = followed[label]
                    yield from walk(target, its_target, (*key, label), count + more, others + its_more)

        return walk(len(self.states) - 1, len(other.states) - 1, (), 0, 0)

    def to_bytes(self) -> bytes:
        return pickle.dumps(self.states, protocol=5)

    @classmethod
    def from_bytes(cls, data: bytes) -> CountAutomaton:
        return cls(pickle.loads(data))


def union(automata: Iterable[CountAutomaton]) -> Iterator[tuple[Key, int]]:
    """(key, summed count) over all automata, in ascending order."""
    merged = heapq.merge(*(a.items() for a in automata))
    return ((key, sum(count for _, count in same)) for key, same in groupby(merged, key=itemgetter(0)))
