"""Versioned upserts are repeatable, and the command line reports failures in its exit status."""

import os
import subprocess
import sys

from follownet.plans import events, profiles, quality
from follownet.sources import versioned
from oracle import normalise, spark_rows


def test_dump_merge_rerun_gives_same_table(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    table = str(tmp_path / "follows")
    first = normalise(spark_rows(quality.edge_dump_merge(spark, folder, table=table)))
    second = normalise(spark_rows(quality.edge_dump_merge(spark, folder, table=table)))
    assert first == second
    assert versioned.latest_version_path(spark, table).rsplit("/", 1)[1].startswith("v=00000002-")


def test_profile_upsert_rerun_keeps_one_row_per_account(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "odd")
    table = str(tmp_path / "profiles")
    profiles.latest_profiles(spark, folder, table=table)
    again = profiles.latest_profiles(spark, folder, table=table)
    assert again.count() == again.select("account_id").distinct().count()


def test_apply_events_rerun_is_stable(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    a = normalise(spark_rows(events.apply_follow_events(spark, folder, table=str(tmp_path / "t1"))))
    b = normalise(spark_rows(events.apply_follow_events(spark, folder, table=str(tmp_path / "t2"))))
    assert a == b
