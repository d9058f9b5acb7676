"""Triads, separation, rings and erasure on small graphs that the tests make up."""

import random
from collections import Counter, defaultdict, deque
from datetime import datetime, timezone
from itertools import combinations, permutations

import pytest
from follownet.operators.triads import triad_census
from follownet.plans import trust
from follownet.sources.versioned import read_latest

# One drawing of each pattern: follows among a, b and c.
PATTERNS = {
    "003": "", "012": "ab", "102": "ab ba", "021D": "ba bc", "021U": "ab cb", "021C": "ab bc", "111D": "ab ba cb", "111U": "ab ba bc",
    "030T": "ab bc ac", "030C": "ab bc ca", "201": "ab ba bc cb", "120D": "ba bc ac ca", "120U": "ab cb ac ca", "120C": "ab bc ac ca",
    "210": "ab bc cb ac ca", "300": "ab ba bc cb ac ca",
}


def census(ids, pairs):
    shapes = {
        frozenset((names[a], names[b]) for a, b in arcs.split()): triad
        for triad, arcs in PATTERNS.items() for order in permutations(range(3)) for names in [dict(zip("abc", order))]
    }
    found = Counter(dict.fromkeys(PATTERNS, 0))
    for three in combinations(sorted(ids), 3):
        found[shapes[frozenset((i, j) for i, j in permutations(range(3), 2) if (three[i], three[j]) in pairs)]] += 1
    return found


@pytest.mark.parametrize("n, share", [(14, 0.15), (12, 0.6), (3, 0.0), (1, 0.0)])
def test_triad_census_equals_brute_force(spark, n, share):
    rng = random.Random(n)
    pairs = {(a, b) for a, b in permutations(range(n), 2) if rng.random() < share}
    rows = triad_census(spark.createDataFrame([(i,) for i in range(n)], "id long"), spark.createDataFrame(list(pairs), "src long, dst long")).collect()
    assert {r.triad: int(r.triads) for r in rows} == dict(census(range(n), pairs))


def distances(pairs):
    near = defaultdict(set)
    for a, b in pairs:
        near[a].add(b)
        near[b].add(a)
    total = reached = 0
    for start in near:
        seen, queue = {start: 0}, deque([start])
        while queue:
            at = queue.popleft()
            for other in near[at] - seen.keys():
                seen[other] = seen[at] + 1
                queue.append(other)
        total, reached = total + sum(seen.values()), reached + len(seen) - 1
    return reached / 2, total / reached


def when(day):
    return datetime(2026, 3, day, tzinfo=timezone.utc)


def test_rings_are_dense_new_and_closed(spark, folder_of):
    ring, open_group, old = range(10, 15), range(20, 25), range(30, 35)
    follows = [pair for group in (ring, open_group, old) for pair in permutations(group, 2)]
    follows += [(1000 + i, member) for member in open_group for i in range(5)]  # they follow more strangers than each other
    follows += [(10, 10), (10, 11), (42, 10), (None, 10), (10, None), (11, 50), (50, 11)]
    signups = [(i, when(5)) for i in (*ring, *open_group, 50)] + [(i, datetime(2026, 2, 28, 23, 59, tzinfo=timezone.utc)) for i in old] + [(60, None)]
    folder = folder_of(signups=(signups, "account_id long, created_at timestamp"), signup_follows=(follows, "user_id long, follower_id long"))
    rows = {tuple(r) for r in trust.spam_ring_detection(spark, folder).collect()}
    assert rows == {(10, 10, 4, 1), (11, 10, 4, 1), (12, 10, 4, 0), (13, 10, 4, 0), (14, 10, 4, 0)}


def test_erasure_writes_tables_without_closed_accounts(spark, folder_of, tmp_path):
    pairs = [(1, 2), (2, 3), (2, 3), (3, 1), (None, 3), (None, 1)]
    pair_columns, account = "user_id long, follower_id long", "account_id long"
    folder = folder_of(
        edges=(pairs, pair_columns), follow_events=(pairs[:2], pair_columns), signup_follows=([], pair_columns),
        profiles=([(3, when(1), "active"), (3, when(2), "deactivated"), (1, when(1), "deactivated"), (1, when(2), "active")], f"{account}, crawled_at timestamp, status string"),
        spam_labels=([(3,), (1,)], account), signups=([(9,)], account),
    )
    out = str(tmp_path / "erased")
    expected = {"edges": (6, 4), "follow_events": (2, 1), "profiles": (4, 2), "spam_labels": (2, 1), "signups": (1, 0), "signup_follows": (0, 0)}
    for _ in range(2):  # a second run leaves the same tables
        assert {r[0]: (r[1], r[2]) for r in trust.account_erasure(spark, folder, out).collect()} == expected
        kept = read_latest(spark, f"{out}/edges").collect()
        assert sorted(map(tuple, kept), key=str) == [(1, 2), (None, 1)]
