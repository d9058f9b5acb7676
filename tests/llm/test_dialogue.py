import heapq
import re
from collections import defaultdict

import numpy as np

from follownet.llm.dialogue import find_repairs, repaired_turns, transcript_digests
from follownet.llm.edits import cheapest_edits

SCHEMA = "conv_id long, turn long, role string, text string, audit string, same int"


def search(turns):
    """Cheapest edits by trying them all, the cheapest and alphabetically first beginnings first."""
    heap, seen = [(0, "", 0, "")], set()
    while True:
        cost, letters, at, last = heapq.heappop(heap)
        if (at, last) in seen:
            continue
        seen.add((at, last))
        if at == len(turns) and last in ("", "a"):
            return cost, letters
        follows = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
        heapq.heappush(heap, (cost + 3, letters + "I", at, follows[-1]))
        if at < len(turns):
            heapq.heappush(heap, (cost + 4, letters + "D", at + 1, last))
            if turns[at] != 8:
                extra = 3 * (turns[at] >= 4)
                heapq.heappush(heap, (cost + 3 + extra, letters + "R", at + 1, follows[-1]))
                if "sua?"[turns[at] % 4] in follows:
                    heapq.heappush(heap, (cost + extra, letters + "K", at + 1, "sua?"[turns[at] % 4]))


def test_edits_are_the_cheapest_and_first():
    rng = np.random.default_rng(0)
    for n in range(1500):
        turns = rng.choice([0, 1, 2, 1, 2, 3, 5, 8] if n % 2 else range(9), rng.integers(0, 14))
        assert cheapest_edits(turns) == search(turns.tolist())


def expected(turns):
    """Faults and edits of one conversation, turn by turn."""
    seen, symbols, counts = set(), [], defaultdict(int)
    for _, role, text in turns:
        shown = re.findall(r"[^\x20\x09-\x0D]", text or "")
        fault = "blank" if not shown else "duplicate" if (role, text) in seen else "truncated" if shown[-1] not in ".!?" else "fine"
        seen.add((role, text))
        counts[fault] += 1
        initial = "sua".find(role[0]) if role else -1
        symbols.append(8 if fault in ("blank", "duplicate") else initial % 4 + 4 * (fault == "truncated"))
    numbers = [t for t, _, _ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    initials = [(role or "")[:1] for _, role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") or not a for a, b in zip(initials, initials[1:]))
    cost, audit = search(symbols)
    return gaps, counts["blank"], counts["duplicate"], counts["truncated"], illegal, cost, audit


def test_repairs_of_made_up_conversations(spark):
    rng = np.random.default_rng(4)
    roles, texts = ["user", "assistant", "system", "tool", None, ""], ["Yes.", "No", "Why?", " \n", "", None, "Well!\t", "é…", "Then. "]
    talks = {}
    for conv in range(150):
        numbers = np.cumsum(rng.integers(1, 3, rng.integers(1, 30))).tolist()
        talks[conv] = [
            (None if i == 0 and conv % 5 == 0 else t, roles[rng.choice(6, p=[0.4, 0.4, 0.1, 0.04, 0.03, 0.03])], texts[rng.integers(9)] if conv % 2 else f"{i}.")
            for i, t in enumerate(numbers)
        ]
    rows = [(conv, *turn, "x", 1) for conv, turns in talks.items() for turn in turns]
    order = rng.permutation(len(rows))
    turns = spark.createDataFrame([rows[i] for i in order], SCHEMA).repartition(4)
    repairs = find_repairs(turns)
    found = {r[0]: tuple(r[1:]) for r in repairs.collect()}
    assert found == {conv: expected([(t, r or "", x or "") for t, r, x in turns]) for conv, turns in talks.items()}
    after = defaultdict(list)
    for r in repaired_turns(turns, repairs).collect():
        assert r.position == len(after[r.conv_id])
        after[r.conv_id].append((r.role, r.text))
    for conv, turns in talks.items():
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in after[conv]))
        source = iter(turns)
        edits = [(letter, "" if letter == "I" else next(source)[2] or "") for letter in found[conv][-1]]
        assert [text for _, text in after[conv]] == [text for letter, text in edits if letter != "D"]


def test_many_turns_and_none(spark):
    turns = spark.range(60_000).selectExpr(
        "0L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat(id, '.') text", "'' audit", "0 same"
    )
    repairs = find_repairs(turns)
    assert repairs.first().audit == "K" * 60_000 and repairs.first().cost == 0
    assert transcript_digests(repaired_turns(turns, repairs)).count() == 1
    none = turns.where("turn < 0")
    assert repaired_turns(none, find_repairs(none)).count() == 0
