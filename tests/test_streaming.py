"""Streaming jobs: several micro-batches, a stop and a restart give the batch answer exactly once."""

import os
import time
from datetime import datetime, timezone

import duckdb
import pytest

from follownet.plans import streams
from follownet.streaming.jobs import EVENT_SCHEMA
from oracle import assert_same


def _land(source_dir, rows_sql, folder, parts, upto):
    """Write events in arrival order as ``parts`` files; land the first ``upto`` of them."""
    con = duckdb.connect()
    total = con.execute(f"SELECT count(*) FROM read_parquet('{folder}/follow_events.parquet')").fetchone()[0]
    size = -(-total // parts)
    for i in range(upto):
        target = os.path.join(source_dir, f"part-{i:04d}.parquet")
        if os.path.exists(target):
            continue
        con.execute(
            f"COPY (SELECT * FROM read_parquet('{folder}/follow_events.parquet') ORDER BY ingest_time, event_id "
            f"LIMIT {size} OFFSET {i * size}) TO '{target}' (FORMAT PARQUET)"
        )
        time.sleep(0.05)  # distinct modification times keep the landing order


JOBS = {
    "stream_follow_ingest": (streams.stream_follow_ingest, streams.STREAM_FOLLOW_INGEST_SQL, "out"),
    "stream_hourly_follows": (streams.stream_hourly_follows, streams.STREAM_HOURLY_FOLLOWS_SQL, "out"),
    "stream_trending_accounts": (streams.stream_trending_accounts, streams.STREAM_TRENDING_ACCOUNTS_SQL, "out"),
    "stream_follower_counts": (streams.stream_follower_counts, streams.STREAM_FOLLOWER_COUNTS_SQL, "out"),
    "stream_follow_alerts": (streams.stream_follow_alerts, streams.STREAM_FOLLOW_ALERTS_SQL, "out"),
    "stream_graph_update": (streams.stream_graph_update, streams.STREAM_GRAPH_UPDATE_SQL, "table"),
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_stream_restart_equals_batch(spark, data_root, tmp_path, name):
    job, sql, out_arg = JOBS[name]
    folder = os.path.join(data_root, "sf0.001")
    source = tmp_path / "landing"
    source.mkdir()
    out = str(tmp_path / "out")
    _land(str(source), None, folder, parts=4, upto=2)
    job(spark, folder, **{out_arg: out, "source": str(source)}).count()
    _land(str(source), None, folder, parts=4, upto=4)
    result = job(spark, folder, **{out_arg: out, "source": str(source)})
    assert_same(result, sql, folder)
    # A third run with nothing new changes nothing.
    assert_same(job(spark, folder, **{out_arg: out, "source": str(source)}), sql, folder)


def test_graph_update_compaction(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    source = tmp_path / "landing"
    source.mkdir()
    table = str(tmp_path / "follows")
    _land(str(source), None, folder, parts=5, upto=3)
    streams.stream_graph_update(spark, folder, table=table, source=str(source), compact_every=2).count()
    _land(str(source), None, folder, parts=5, upto=5)
    result = streams.stream_graph_update(spark, folder, table=table, source=str(source), compact_every=2)
    assert_same(result, streams.STREAM_GRAPH_UPDATE_SQL, folder)
    assert any(name.startswith("v=00000002-") for name in os.listdir(table))


def test_event_table_may_be_a_folder_of_files(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    events = spark.read.parquet(f"{folder}/follow_events.parquet")
    events.repartition(3).write.parquet(str(tmp_path / "follow_events.parquet"))
    assert_same(streams.stream_hourly_follows(spark, str(tmp_path)), streams.STREAM_HOURLY_FOLLOWS_SQL, folder)


def test_half_written_attempts_are_passed_over(spark, tmp_path):
    from follownet.sources import versioned
    from follownet.streaming.commit import commit_once, read_committed

    rows, root = spark.range(3), str(tmp_path)
    for name in ("v=00000001-stopped", "batch=000000000000-stopped"):
        rows.write.parquet(f"{root}/{name}")
        os.remove(f"{root}/{name}/_SUCCESS")  # as if the writer had stopped just before the end
    assert versioned.write_version_at(rows, root, 1) and not versioned.write_version_at(rows, root, 1)
    assert commit_once(rows, root, 0) and not commit_once(rows, root, 0)
    assert versioned.read_latest(spark, root).count() == read_committed(spark, root, "id long").count() == 3


def test_ingest_keeps_the_earliest_copy_in_any_landing_order(spark, tmp_path):
    source, out = tmp_path / "landing", str(tmp_path / "out")
    source.mkdir()
    for part, (minute, n) in enumerate([(5, 1), (1, 1), (3, 1)]):  # copies of one event
        duckdb.sql(
            f"COPY (SELECT 7::BIGINT event_id, 1::BIGINT user_id, 2::BIGINT follower_id, 'follow' AS action, TIMESTAMP '2026-03-01 10:00:00' event_time, "
            f"TIMESTAMP '2026-03-01 10:0{minute}:00' ingest_time, 'web' client) TO '{source}/part-{part}.parquet' (FORMAT PARQUET)"
        )
        found = streams.stream_follow_ingest(spark, str(tmp_path), out=out, source=str(source)).collect()
        assert len(found) == n
    assert found[0].ingest_time.minute == 1


def test_alerts_by_hand(spark, folder_of, tmp_path):
    """Accounts 1 and 2 are friends of 10 and of 11; everything here is made up for the test."""
    follows = [  # followed, follower, day, hour
        (50, 1, 2, 10), (50, 2, 3, 10),  # a day apart to the hour: still together
        (51, 1, 2, 10), (51, 2, 3, 11),  # an hour too late
        (52, 1, 2, 10), (52, 1, 2, 11),  # one friend twice
        (53, 1, 2, 10), (53, 2, 2, 12), (53, 10, 2, 12), (53, 11, 2, 13),  # 10 was as quick, 11 was not
        (54, 1, 2, 10), (54, 2, 2, 12),  # a friend of 10 already
        (1, 2, 2, 10), (1, 1, 2, 10),  # about a friend, by one other only
    ]
    rows = [(n, user, follower, "follow", datetime(2026, 3, day, hour, tzinfo=timezone.utc), datetime(2026, 3, 9, tzinfo=timezone.utc), "web")
            for n, (user, follower, day, hour) in enumerate(follows)]
    edges = [(1, 10), (2, 10), (54, 10), (1, 11), (2, 11), (10, 10), (None, 10), (1, None)]
    folder = folder_of(edges=(edges, "user_id long, follower_id long"))
    source, out = tmp_path / "landing", str(tmp_path / "out")
    source.mkdir()
    for part, some in enumerate((rows[::-2], rows[-2::-2])):  # the two follows of a pair land apart, the later one first
        spark.createDataFrame(some, EVENT_SCHEMA).coalesce(1).write.parquet(str(source / f"part={part}"))
        found = streams.stream_follow_alerts(spark, folder, out=out, source=str(source / "*")).collect()
    told = {(r.account_id, r.suggested_id): (r.alerted_at.day, r.alerted_at.hour) for r in found}
    assert len(told) == len(found)
    assert told == {(10, 50): (3, 10), (11, 50): (3, 10), (11, 53): (2, 12), (11, 54): (2, 12)}
