"""Plain-Python graph algorithms used as brute-force references in tests.

Graphs are given as the simple follow graph: a set of ``(src, dst)`` pairs meaning ``dst`` follows
``src``, plus the full set of account ids.
"""

from __future__ import annotations

from collections import Counter, defaultdict, deque

import numpy as np


def pagerank(ids, pairs, damping=0.85, source=None, iters=500):
    ids = sorted(ids)
    index = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    out = Counter(dst for _, dst in pairs)
    rank = np.full(n, 1.0 / n) if source is None else np.eye(1, n, index[source]).ravel()
    src_i = np.array([index[s] for s, _ in pairs], dtype=np.int64)
    dst_i = np.array([index[d] for _, d in pairs], dtype=np.int64)
    w = np.array([1.0 / out[d] for _, d in pairs])
    for _ in range(iters):
        flow = np.zeros(n)
        np.add.at(flow, src_i, rank[dst_i] * w)
        dangling = 1.0 - flow.sum()
        if source is None:
            new = damping * flow + (1 - damping) / n + damping * dangling / n
        else:
            new = damping * flow
            new[index[source]] += (1 - damping) + damping * dangling
        if np.abs(new - rank).max() < 1e-15:
            rank = new
            break
        rank = new
    return {v: rank[index[v]] for v in ids}


def hits(ids, pairs, iters=1000):
    ids = sorted(ids)
    hub = {v: 1.0 for v in ids}
    auth = {v: 1.0 for v in ids}
    for _ in range(iters):
        new_auth = defaultdict(float)
        for v, f in pairs:
            new_auth[v] += hub[f]
        norm = sum(x * x for x in new_auth.values()) ** 0.5 or 1.0
        new_auth = {v: new_auth.get(v, 0.0) / norm for v in ids}
        new_hub = defaultdict(float)
        for v, f in pairs:
            new_hub[f] += new_auth[v]
        norm = sum(x * x for x in new_hub.values()) ** 0.5 or 1.0
        new_hub = {v: new_hub.get(v, 0.0) / norm for v in ids}
        delta = max(max(abs(new_hub[v] - hub[v]), abs(new_auth[v] - auth[v])) for v in ids)
        hub, auth = new_hub, new_auth
        if delta < 1e-15:
            break
    return hub, auth


def weak_components(ids, pairs):
    parent = {v: v for v in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for v in ids:
        groups[find(v)].append(v)
    return {v: min(members) for members in groups.values() for v in members}


def strong_components(ids, pairs):
    adj = defaultdict(list)
    for a, b in pairs:
        adj[a].append(b)
    index, low, on_stack, stack, result = {}, {}, set(), [], {}
    counter = [0]
    for root in sorted(ids):
        if root in index:
            continue
        work = [(root, iter(adj[root]))]
        index[root] = low[root] = counter[0]
        counter[0] += 1
        stack.append(root)
        on_stack.add(root)
        while work:
            v, it = work[-1]
            advanced = False
            for w in it:
                if w not in index:
                    index[w] = low[w] = counter[0]
                    counter[0] += 1
                    stack.append(w)
                    on_stack.add(w)
                    work.append((w, iter(adj[w])))
                    advanced = True
                    break
                if w in on_stack:
                    low[v] = min(low[v], index[w])
            if advanced:
                continue
            work.pop()
            if work:
                low[work[-1][0]] = min(low[work[-1][0]], low[v])
            if low[v] == index[v]:
                members = []
                while True:
                    w = stack.pop()
                    on_stack.discard(w)
                    members.append(w)
                    if w == v:
                        break
                smallest = min(members)
                for w in members:
                    result[w] = smallest
    return result


def hops(pairs, source):
    adj = defaultdict(list)
    seen_ids = set()
    for a, b in pairs:
        adj[a].append(b)
        seen_ids.update((a, b))
    if source not in seen_ids:
        return {}
    dist = {source: 0}
    queue = deque([source])
    while queue:
        v = queue.popleft()
        for w in adj[v]:
            if w not in dist:
                dist[w] = dist[v] + 1
                queue.append(w)
    return dist


def undirected(pairs):
    nbrs = defaultdict(set)
    for a, b in pairs:
        if a != b:
            nbrs[a].add(b)
            nbrs[b].add(a)
    return nbrs


def core_numbers(pairs):
    nbrs = undirected(pairs)
    degree = {v: len(n) for v, n in nbrs.items()}
    core = {}
    remaining = set(nbrs)
    k = 0
    while remaining:
        k = max(k, min(degree[v] for v in remaining))
        queue = [v for v in remaining if degree[v] <= k]
        while queue:
            v = queue.pop()
            if v not in remaining:
                continue
            remaining.discard(v)
            core[v] = k
            for w in nbrs[v]:
                if w in remaining:
                    degree[w] -= 1
                    if degree[w] <= k:
                        queue.append(w)
    return core


def label_propagation(pairs, rounds=5):
    nbrs = undirected(pairs)
    label = {v: v for v in nbrs}
    for _ in range(rounds):
        new = {}
        for v, ns in nbrs.items():
            counts = Counter(label[u] for u in ns)
            best = max(counts.values())
            new[v] = min(lab for lab, c in counts.items() if c == best)
        label = new
    return label
