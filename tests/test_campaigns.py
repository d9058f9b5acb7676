"""Campaign choices, suggestions judged by later follows, and exports, against plain loops over small graphs."""

import random

from conftest import EDGE_SCHEMA
from follownet.plans import exports
from follownet.sources import sinks


def follows(seed, n=40, m=200):
    rng = random.Random(seed)
    return [(int(n * rng.random() ** 2), rng.randrange(n)) for _ in range(m)]


def test_renumbered_graph_can_be_turned_back(spark, folder_of, tmp_path):
    pairs = [(5, -3), (5, -3), (1 << 60, 5), (7, 7), (None, 1), (2, None)]
    folder = folder_of(edges=(pairs, EDGE_SCHEMA))
    out = str(tmp_path / "small")
    numbers = {r.account_id: r.number for r in exports.renumbered_graph(spark, folder, out).collect()}
    assert numbers == {-3: 1, 5: 2, 7: 3, 1 << 60: 4}
    lines = sorted(r.value for r in spark.read.text(f"{out}/follows").collect())
    assert lines == ["2,1", "2,1", "3,3", "4,2"] and sinks.read_pairs(spark, f"{out}/follows", "a", "b").count() == 4


def test_export_holds_every_row_about_an_account(spark, folder_of, tmp_path):
    account = "account_id long, note string"
    tables = {
        "edges": ([(1, 2), (1, 2), (3, 3), (None, 2), (None, None)], EDGE_SCHEMA), "follow_events": ([(2, 9)], EDGE_SCHEMA), "signup_follows": ([], EDGE_SCHEMA),
        "profiles": ([(1, " A "), (1, None)], account), "spam_labels": ([(7, "x")], account), "signups": ([(2, "")], account),
    }
    out = str(tmp_path / "export")
    counts = {(r.account_id, r.table_name): r.n_rows for r in exports.account_data_export(spark, folder_of(**tables), out).collect()}
    assert counts == {
        (1, "edges"): 2, (2, "edges"): 3, (3, "edges"): 1, (2, "follow_events"): 1, (9, "follow_events"): 1,
        (1, "profiles"): 2, (7, "spam_labels"): 1, (2, "signups"): 1,
    }
    own = exports.account_data(spark, out, 1)
    assert sorted(map(tuple, own["profiles"].collect()), key=str) == [(1, " A "), (1, None)]
    assert own["profiles"].columns == ["account_id", "note"] and own["edges"].count() == 2 and own["signups"].count() == 0
