"""Weighted acyclic automata over words: how often each of many phrases occurs, in little space.

A phrase is a path of 64-bit word hashes, and the weight of the state where it ends is its count.
Phrases with the same beginning share the states of that beginning. A state's arcs are sorted, so an
automaton is built, read and merged by streaming through arrays, without a pointer per arc.
"""

from __future__ import annotations

import numpy as np


def summed(paths: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows of ``paths`` in order, each with the sum of its weights.

    Shorter phrases are filled up with zeros at the end and so come before their continuations.
    """
    order = np.lexsort(paths.T[::-1])
    paths, weights = paths[order], weights[order]
    new = np.ones(len(paths), bool)
    new[1:] = (paths[1:] != paths[:-1]).any(axis=1)
    starts = np.flatnonzero(new)
    return paths[starts], np.add.reduceat(weights, starts) if len(starts) else weights


def encode(paths: np.ndarray, weights: np.ndarray) -> bytes:
    """The automaton that accepts the sorted, distinct ``paths``, level by level.

    Each level holds the labels of the arcs that lead to its states, the number of arcs that leave
    each state for the next level, and the weights of its states, zero where no phrase ends.
    """
    lengths = (paths != 0).sum(axis=1)
    opens = np.zeros(len(paths), bool)
    opens[:1] = True
    above = np.zeros(len(paths), np.int64)
    sizes, labels, arcs, ends = [], [], [], []
    for depth in range(paths.shape[1]):
        column = paths[:, depth]
        opens[1:] |= column[1:] != column[:-1]
        states = np.flatnonzero(opens & (column != 0))
        if depth:
            arcs.append(np.bincount(above[states], minlength=sizes[-1]).astype("<u4"))
        above = np.cumsum(opens & (column != 0)) - 1
        sizes.append(len(states))
        labels.append(column[states].astype("<u8"))
        ends.append(np.where(lengths[states] == depth + 1, weights[states], 0).astype("<u8"))
    head = np.array([len(sizes), *sizes], "<u4")
    return b"".join(part.tobytes() for part in (head, *arcs, *labels, *ends))


def decode(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The phrases of an automaton, with their weights."""
    depth = int(np.frombuffer(data, "<u4", 1)[0])
    sizes = np.frombuffer(data, "<u4", depth, 4).tolist()
    at = 4 + 4 * depth
    parts = []
    for kind, lengths in (("<u4", sizes[:-1]), ("<u8", sizes), ("<u8", sizes)):
        for length in lengths:
            parts.append(np.frombuffer(data, kind, length, at))
            at += parts[-1].nbytes
    arcs, labels, ends = parts[: depth - 1], parts[depth - 1 : 2 * depth - 1], parts[2 * depth - 1 :]
    reached = np.zeros((sizes[0], depth), np.uint64)
    reached[:, 0] = labels[0]
    found = [(reached, ends[0])]
    for level in range(1, depth):
        reached = np.repeat(reached, arcs[level - 1], axis=0)
        reached[:, level] = labels[level]
        found.append((reached, ends[level]))
    ending = [weights > 0 for _, weights in found]
    return (
        np.concatenate([paths[here] for (paths, _), here in zip(found, ending)]),
        np.concatenate([weights[here] for (_, weights), here in zip(found, ending)]),
    )


class Union:
    """The sum of many automata, merged as they arrive."""

    def __init__(self, depth: int, slack: int = 1 << 20):
        self.held = [(np.zeros((0, depth), np.uint64), np.zeros(0, np.uint64))]
        self.waiting = 0
        self.slack = slack

    def add(self, paths: np.ndarray, weights: np.ndarray) -> None:
        self.held.append((paths, weights.astype(np.uint64)))
        self.waiting += len(paths)
        if self.waiting > max(self.slack, len(self.held[0][0])):
            self.total()

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        """All phrases so far, sorted, with their summed weights."""
        if len(self.held) > 1:
            self.held = [summed(*map(np.concatenate, zip(*self.held)))]
            self.waiting = 0
        return self.held[0]
