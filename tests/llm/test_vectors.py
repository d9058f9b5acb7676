import numpy as np

from follownet.llm import vectors
from follownet.llm.vectors import linked_vectors

SCHEMA = "vec_id long, embedding array<float>, component_id string"


def test_links_and_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "SEQUENCE", 32)  # several sequences and levels from few rows
    monkeypatch.setattr(vectors, "LEAF", 8)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 6))
    rows = [(centres[i % 12] + rng.normal(size=6) * 0.2).astype(np.float32).tolist() for i in range(240)] + [[1.0] * 6] * 30
    odd = [None, [], [0.0] * 6, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1.0, 1.0], [2.0, 2.0], [3.0] * 6]
    data = list(enumerate(rows + odd))
    found = {r.vec_id: r for r in linked_vectors(spark.createDataFrame([(i, v, "x") for i, v in data], SCHEMA)).collect()}
    unit = {
        i: np.array(v, float) / np.linalg.norm(v)
        for i, v in data if v and None not in v and np.isfinite(v).all() and any(v)
    }
    links = {i: [j for j in unit if j != i and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= 0.9] if i in unit else [] for i, _ in data}
    low = {i: i for i in links}
    while (new := {i: min([low[i], *(low[j] for j in links[i])]) for i in links}) != low:
        low = new
    assert {i: (r.n_links, r.component_id, r.kept) for i, r in found.items()} == {i: (len(links[i]), low[i], low[i] == i) for i in links}


def test_empty_table(spark):
    assert linked_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
