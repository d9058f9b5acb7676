"""A grouping genetic algorithm for packing, on counts of lengths instead of single documents.

Documents of equal length are interchangeable, so a packing is a set of groups: a combination of
lengths that share one sequence, and how many sequences look like it. The size of a packing then
depends on the number of different lengths, at most the sequence length, and not on the corpus.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections import Counter
from collections.abc import Iterable

import numpy as np

#: Combination of lengths in one sequence, longest first -> number of such sequences.
Packing = dict[tuple[int, ...], int]


def best_fit(counts: dict[int, int], capacity: int, rng: np.random.Generator | None = None) -> Packing:
    """Fill sequences one kind at a time: the longest document left, then whatever fits best.

    With ``rng``, the second document of a sequence is sometimes drawn at random, for variety.
    """
    left = {length: n for length, n in counts.items() if n > 0}
    lengths = sorted(left)
    packing: Packing = Counter()
    while lengths:
        chosen: list[int] = []
        room = capacity
        while True:
            used = Counter(chosen)
            at = bisect_right(lengths, room) - 1
            if rng is not None and len(chosen) == 1 and at > 0 and rng.random() < 0.5:
                at = int(rng.integers(0, at + 1))
            while at >= 0 and used[lengths[at]] >= left[lengths[at]]:
                at -= 1
            if at < 0:
                break
            chosen.append(lengths[at])
            room -= lengths[at]
        used = Counter(chosen)
        times = min(left[length] // n for length, n in used.items())
        packing[tuple(sorted(chosen, reverse=True))] += times
        for length, n in used.items():
            left[length] -= n * times
            if not left[length]:
                lengths.pop(bisect_right(lengths, length) - 1)
    return packing


def fitness(packing: Packing, capacity: int) -> tuple[int, float]:
    """Fewer sequences are better; among equals, uneven filling is, as it leaves room to empty one."""
    return sum(packing.values()), -sum(n * (sum(group) / capacity) ** 2 for group, n in packing.items())


def complete(groups: Iterable[tuple[tuple[int, ...], int]], counts: dict[int, int], capacity: int, rng: np.random.Generator) -> Packing:
    """Take over groups in order as often as their documents are still free, then place the displaced ones."""
    left = dict(counts)
    packing: Packing = Counter()
    for group, wanted in groups:
        used = Counter(group)
        times = min(wanted, *(left.get(length, 0) // n for length, n in used.items()))
        if times > 0:
            packing[group] += times
            for length, n in used.items():
                left[length] -= n * times
    for group, times in best_fit(left, capacity, rng).items():
        packing[group] += times
    return packing


def crossover(one: Packing, other: Packing, counts: dict[int, int], capacity: int, rng: np.random.Generator) -> Packing:
    """Inject well-filled sequences of one parent whole; the other parent's follow where nothing is used twice.

    Poorly filled sequences of both are dissolved, so that their documents find new places.
    """
    level = capacity * (1 - rng.choice([0.0, 0.002, 0.01, 0.05]))
    injected = [(g, n) for g, n in one.items() if sum(g) >= level and rng.random() < 0.7]
    kept = [(g, n) for g, n in other.items() if sum(g) >= level and rng.random() < 0.9]
    kept.sort(key=lambda item: -sum(item[0]))
    return complete(injected + kept, counts, capacity, rng)


def evolve(seeds: list[Packing], counts: dict[int, int], capacity: int, generations: int, population: int, seed: int) -> Packing:
    """The best packing of one island after some generations, or as soon as no better one can exist."""
    rng = np.random.default_rng(seed)
    bound = -(-sum(length * n for length, n in counts.items()) // capacity)
    ranked: list[tuple[tuple[int, float], int, Packing]] = []
    for number in range(population):
        packing = seeds[number] if number < len(seeds) else best_fit(counts, capacity, rng if number else None)
        insort(ranked, (fitness(packing, capacity), number, packing), key=lambda x: x[:2])
    for number in range(population, population + generations):
        if ranked[0][0][0] <= bound:
            break
        one, other = (ranked[int(i)][2] for i in rng.choice(min(len(ranked), population), 2, replace=len(ranked) < 2))
        child = crossover(one, other, counts, capacity, rng)
        insort(ranked, (fitness(child, capacity), number, child), key=lambda x: x[:2])
        del ranked[population:]
    return ranked[0][2]
