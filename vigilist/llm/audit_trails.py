"""Minimum-cost paths through a sequence of steps, with ties broken by lexicographic symbol order.

Paths are persistent linked lists: extending one adds a node without copying, so all paths in a search share
their prefixes. Each node stores its ancestors 1, 2, 4, ... levels up (binary lifting) and a rolling hash of its
symbols. Paths are compared by binary searching for their longest common prefix and then verifying it.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

_MODULUS = 2**61 - 1
_BASE = 0x1F3D5B79A2C4E681


class Trail:
    """An immutable sequence of non-negative symbols. ``Trail()`` creates the empty root."""

    __slots__ = ("symbol", "length", "hash", "ancestors")

    def __init__(self, before: "Trail | None" = None, symbol: int = -1):
        self.symbol = symbol
        self.length = before.length + 1 if before else 0
        self.hash = (before.hash * _BASE + symbol + 1) % _MODULUS if before else 0
        self.ancestors = ancestors = [before] if before else []
        while ancestors and len(ancestors[-1].ancestors) >= len(ancestors):
            ancestors.append(ancestors[-1].ancestors[len(ancestors) - 1])

    def extended(self, symbols: Iterable[int]) -> "Trail":
        trail = self
        for symbol in symbols:
            trail = Trail(trail, symbol)
        return trail

    def prefix(self, length: int) -> "Trail":
        trail = self
        while trail.length > length:
            trail = trail.ancestors[(trail.length - length).bit_length() - 1]
        return trail

    def symbols(self) -> list[int]:
        trail, reversed_symbols = self, []
        while trail.length:
            reversed_symbols.append(trail.symbol)
            trail = trail.ancestors[0]
        return reversed_symbols[::-1]

    def __lt__(self, other: "Trail") -> bool:
        """Compare two trails lexicographically. Both must share the same root."""
        left = self.prefix(other.length)
        right = other.prefix(self.length)
        for level in reversed(range(len(left.ancestors))):
            if (
                level < len(left.ancestors)
                and left.ancestors[level].hash != right.ancestors[level].hash
            ):
                left = left.ancestors[level]
                right = right.ancestors[level]
        # Hashes can collide, so verify the common prefix by walking back to a shared node.
        is_less = self.length < other.length
        while left is not right:
            if left.symbol != right.symbol:
                is_less = left.symbol < right.symbol
            left = left.ancestors[0]
            right = right.ancestors[0]
        return is_less


class Transition(NamedTuple):
    """A state transition within a step, with its cost and emitted symbols."""

    source: int
    target: int
    cost: int
    symbols: Sequence[int]


class Path(NamedTuple):
    cost: int
    trail: Trail


def find_min_cost_paths(
    start: int, steps: Iterable[Sequence[Transition]]
) -> dict[int, Path]:
    """Return the minimum-cost path to each state reachable by taking one transition per step.

    Within a step, the symbol sequences of transitions from the same state must be prefix-free. This makes the
    order of two paths independent of later steps, so only the best path to each state needs to be kept.
    """
    paths = {start: Path(0, Trail())}
    for transitions in steps:
        prev_paths, paths = paths, {}
        for source, target, cost, symbols in transitions:
            if source not in prev_paths:
                continue
            cost += prev_paths[source].cost
            if target not in paths or cost <= paths[target].cost:
                path = Path(cost, prev_paths[source].trail.extended(symbols))
                paths[target] = min(paths.get(target, path), path)
    return paths
