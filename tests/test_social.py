"""Follow-back, similarity, recommendation and history results worked out by hand on small made-up graphs."""

import random

import pytest

from conftest import edge_df
from follownet.operators import events as E
from follownet.operators.edges import as_edges
from follownet.plans import quality
from follownet.sources import versioned
from follownet.sources.lines import parse_edge_lines


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture()
def simple(spark):
    # 1 is followed by 2, 3 and 4; 2 by 1, 3 and 4; 5 by 2.
    return as_edges(edge_df(spark, [(1, 2), (1, 3), (1, 4), (2, 1), (2, 3), (2, 4), (5, 2)]))


def clean(spark, events):
    """Made-up events of March 2026: id, followed, follower, action, day and time."""
    return spark.createDataFrame(
        [(*e[:4], f"2026-03-{e[4]}", f"2026-03-{e[4]}") for e in events],
        "event_id long, user_id long, follower_id long, action string, event_time string, ingest_time string",
    ).selectExpr(
        "event_id", "user_id", "follower_id", "action", "timestamp(event_time) event_time", "timestamp(ingest_time) ingest_time"
    )


def test_windows_of_a_day_and_an_hour(spark):
    events = clean(spark, [
        (1, 1, 2, "follow", "01 10:00:00"), (2, 1, 2, "unfollow", "02 10:00:00"),  # exactly 24 hours
        (3, 1, 3, "follow", "01 10:00:00"), (4, 1, 3, "unfollow", "02 10:00:01"),
    ])
    assert [r.event_id for r in E.quick_unfollows(events).collect()] == [2]
    late = events.selectExpr("* except (ingest_time)", "event_time + make_interval(0, 0, 0, 0, 1, 0, event_id - 2) ingest_time")
    assert rows(E.late_events(late).select("event_id", "delay_seconds")) == [(3, 3601), (4, 3602)]


def test_history_and_ties(spark):
    events = clean(spark, [
        (1, 1, 2, "follow", "01 10:00:00"),  # in force already
        (2, 1, 2, "unfollow", "02 10:00:00"), (3, 1, 2, "follow", "03 10:00:00"),
        (5, 1, 3, "unfollow", "02 10:00:00"), (4, 1, 3, "follow", "02 10:00:00"),  # the larger id counts
    ])
    periods = E.follow_periods(edge_df(spark, [(1, 2)]), events).selectExpr("user_id", "follower_id", "day(valid_from)", "day(valid_to)")
    assert rows(periods) == [(1, 2, 3, None), (1, 2, None, 2)]


def test_strict_loading(spark, tmp_path):
    for name, lines in {"good": ["1,2", " 007 ,3", "1,2"], "bad": ["1,2", "x,9"]}.items():
        spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(str(tmp_path / name))
    table = str(tmp_path / "follows")
    assert rows(quality.strict_dump_load(spark, str(tmp_path / "good"), out=table)) == [(3, 0, True)]
    assert rows(quality.strict_dump_load(spark, str(tmp_path / "bad"), out=table)) == [(2, 1, False)]
    assert rows(versioned.read_latest(spark, table)) == [(1, 2), (1, 2), (7, 3)]
    with pytest.raises(Exception, match="not a follow: x,9"):
        parse_edge_lines(spark.read.text(str(tmp_path / "bad")), strict=True).collect()
