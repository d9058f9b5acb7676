"""Cheapest edits that make a conversation's turns alternate, by lookups of whole blocks of turns.

A repaired conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. After each turn the state is what came last, and a vector holds what it costs at
least to be in each state. Up to a constant only a few such vectors exist. So what a block of turns
does to each of them is worked out once, for every possible block; a conversation is then a row of
lookups. Going back over the blocks, each is opened again to mark the states on cheapest ways, and
reading forward along the marks gives, of all cheapest edits, the first in order of their letters.
"""

from __future__ import annotations

from functools import cache

import numpy as np

START, SYSTEM, USER, ASSISTANT = range(4)
#: Turns by the initial of their role: ``s``, ``u``, ``a``, or another. ``TRUNCATED`` is added if the text breaks off.
INITIALS = "sua"
OTHER, TRUNCATED = 3, 4
#: A turn that must go, and the filling of the last block, which changes nothing.
UNUSABLE, FILLING = 8, 9
SYMBOLS = 10
BLOCK = 3
REROLE, DELETE, INSERT, UNFINISHED = 3, 4, 3, 3
NEVER = 99

#: The turn that may follow each state when it is inserted or given another role.
_NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}


def _edits(symbol: int, state: int) -> list[tuple[str, int, int]]:
    """``(letter, next state, cost)`` of what can be done with a turn."""
    if symbol == FILLING:
        return [("", state, 0)]
    options = [("D", state, DELETE)]
    if symbol != UNUSABLE:
        initial, extra = symbol % TRUNCATED, UNFINISHED * (symbol >= TRUNCATED)
        follows = _NEXT[state]
        if initial == follows - 1 or (initial == 0 and state == START):
            options.append(("K", initial + 1, extra))
        options.append(("R", follows, REROLE + extra))
    return options


def _with_inserts(costs: list[int]) -> tuple[int, ...]:
    for state in [START, SYSTEM, ASSISTANT, USER, ASSISTANT]:
        costs[_NEXT[state]] = min(costs[_NEXT[state]], costs[state] + INSERT)
    # What can follow the first two states can follow an assistant turn too, at no more than a deletion's cost.
    if costs[START] > costs[ASSISTANT] + DELETE:
        costs[START] = NEVER
    if costs[SYSTEM] > costs[ASSISTANT]:
        costs[SYSTEM] = NEVER
    return tuple(costs)


def _after(costs: tuple[int, ...], symbol: int) -> tuple[tuple[int, ...], int]:
    """The vector after a turn, its least entry taken off, and that entry."""
    reached = [NEVER] * 4
    for state, cost in enumerate(costs):
        for _, target, price in _edits(symbol, state) if cost < NEVER else []:
            reached[target] = min(reached[target], cost + price)
    least = min(reached)
    return _with_inserts([c - least if c < NEVER else NEVER for c in reached]), least


class BlockTables:
    """For each vector and each block of turns, the vector after it and what the block adds to the cost."""

    def __init__(self):
        self.vectors = [_with_inserts([0, NEVER, NEVER, NEVER])]
        known = {self.vectors[0]: 0}
        step, price = [], []
        for vector in self.vectors:  # grows until no new vector turns up
            after = [_after(vector, symbol) for symbol in range(SYMBOLS)]
            for found, _ in after:
                if found not in known:
                    known[found] = len(self.vectors)
                    self.vectors.append(found)
            step.append([known[found] for found, _ in after])
            price.append([least for _, least in after])
        self.step = step
        blocks, costs = np.array(step), np.array(price)
        for _ in range(BLOCK - 1):
            costs = (costs[:, :, None] + np.array(price)[blocks]).reshape(len(step), -1)
            blocks = np.array(step)[blocks].reshape(len(step), -1)
        self.blocks, self.costs = blocks.tolist(), costs.tolist()

    @cache
    def marked(self, vector: int, states: frozenset[int]) -> frozenset[int]:
        """``states``, and those from which a cheapest way leads there by inserting turns."""
        costs = self.vectors[vector]
        while more := {q for q in range(4) if costs[q] < NEVER and _NEXT[q] in states and costs[q] + INSERT == costs[_NEXT[q]]} - states:
            states |= more
        return states

    @cache
    def ways(self, vector: int, symbol: int, states: frozenset[int]) -> tuple[tuple[str, int, int], ...]:
        """``(letter, from, to)`` of the cheapest edits of a turn that lead to ``states``."""
        costs, after = self.vectors[vector], self.vectors[self.step[vector][symbol]]
        least = _after(costs, symbol)[1]
        return tuple(
            (letter, q, target) for q in range(4) if costs[q] < NEVER
            for letter, target, price in _edits(symbol, q) if target in states and costs[q] + price - least == after[target]
        )

    @cache
    def choice(self, vector: int, symbol: int, states: frozenset[int], later: frozenset[int], state: int) -> tuple[str, int]:
        """Letters up to and including this turn's, first in order, and the state that they lead to."""
        options = [(letter, target) for letter, q, target in self.ways(vector, symbol, later) if q == state]
        follows, costs = _NEXT[state], self.vectors[vector]
        if follows in states and costs[state] + INSERT == costs[follows]:
            letters, target = self.choice(vector, symbol, states, later, follows)
            options.append(("I" + letters, target))
        return min(options)


@cache
def tables() -> BlockTables:
    return BlockTables()


def cheapest_edits(turns: np.ndarray) -> tuple[int, str]:
    """The least cost, and a letter for each edit: Keep, Rerole, Delete or Insert.

    Of several cheapest rows of letters this is the first in alphabetical order.
    """
    known = tables()
    filled = np.full((-(-len(turns) // BLOCK), BLOCK), FILLING)
    filled.ravel()[: len(turns)] = turns
    vector, cost, passed = 0, 0, [0]
    for block in (filled @ SYMBOLS ** np.arange(BLOCK - 1, -1, -1)).tolist():
        cost += known.costs[vector][block]
        vector = known.blocks[vector][block]
        passed.append(vector)
    ends = {q: known.vectors[vector][q] for q in (START, ASSISTANT)}
    cost += min(ends.values())
    marks = known.marked(vector, frozenset(q for q, c in ends.items() if c == min(ends.values())))
    last, steps = (vector, marks), []
    for vector, block in zip(passed[-2::-1], filled[::-1].tolist()):
        inside = [vector]
        for symbol in block[:-1]:
            inside.append(known.step[inside[-1]][symbol])
        for vector, symbol in zip(inside[::-1], block[::-1]):
            before = known.marked(vector, frozenset(q for _, q, _ in known.ways(vector, symbol, marks)))
            steps.append((vector, symbol, before, marks))
            marks = before
    letters, state = [], START
    for step in reversed(steps):
        chosen, state = known.choice(*step, state)
        letters.append(chosen)
    vector, marks = last
    while known.vectors[vector][state] != min(ends.values()) or state not in ends:
        letters.append("I")
        state = _NEXT[state]
    return cost, "".join(letters)
