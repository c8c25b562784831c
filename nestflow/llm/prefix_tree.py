"""A prefix tree of ordered sets that finds the sets similar to a given one."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np


@dataclass
class Node:
    """A run of elements shared by the sets below; ``ends`` are those that end with it."""

    run: np.ndarray
    smallest: int
    largest: int
    ends: list[int] = field(default_factory=list)
    children: list[Node] = field(default_factory=list)


def build(sets: list[np.ndarray]) -> Node:
    """The tree of sets whose elements all follow one global order."""
    in_order = sorted(range(len(sets)), key=lambda k: sets[k].astype(">u8").tobytes())
    root = Node(np.empty(0, np.uint64), min(map(len, sets)), max(map(len, sets)))
    todo = [(root, in_order, 0)]
    while todo:
        parent, members, depth = todo.pop()
        parent.ends = [k for k in members if len(sets[k]) == depth]
        rest = members[len(parent.ends):]
        while rest:
            first = sets[rest[0]][depth]
            size = next((i for i, k in enumerate(rest) if sets[k][depth] != first), len(rest))
            group, rest = rest[:size], rest[size:]
            shared = _shared_length(sets[group[0]][depth:], sets[group[-1]][depth:])
            lengths = [len(sets[k]) for k in group]
            child = Node(sets[group[0]][depth:depth + shared], min(lengths), max(lengths))
            parent.children.append(child)
            todo.append((child, group, depth + shared))
    return root


def similar(root: Node, probe: np.ndarray, percent: int) -> Iterator[int]:
    """Indexes of the sets with 100 * intersection >= percent * union with ``probe``.

    The overlap of a shared run is counted once for all sets below it. A subtree is left
    when even the elements that remain in its longest set and in the probe cannot give
    the overlap that its shortest set needs.
    """
    by_value = np.argsort(probe)
    values = probe[by_value]
    todo = [(root, 0, 0, 0)]
    while todo:
        node, depth, overlap, passed = todo.pop()
        if len(node.run):
            at = np.minimum(np.searchsorted(values, node.run), len(values) - 1)
            hits = by_value[at[values[at] == node.run]]
            depth += len(node.run)
            if len(hits):
                overlap += len(hits)
                passed = int(hits[-1]) + 1
        for k in node.ends:
            if 100 * overlap >= percent * (len(probe) + depth - overlap):
                yield k
        best = overlap + min(node.largest - depth, len(probe) - passed)
        if 100 * best >= percent * (len(probe) + node.smallest - best):
            todo += [(child, depth, overlap, passed) for child in node.children]


def _shared_length(a: np.ndarray, b: np.ndarray) -> int:
    size = min(len(a), len(b))
    differ = np.flatnonzero(a[:size] != b[:size])
    return int(differ[0]) if len(differ) else size
