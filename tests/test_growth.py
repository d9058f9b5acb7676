"""Daily views agree with their reference SQL, also on tables with nulls and repeated rows."""

import os

import pytest

from follownet.plans import growth
from oracle import assert_same


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_daily_views(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    assert_same(growth.follow_events_per_client(spark, folder), growth.FOLLOW_EVENTS_PER_CLIENT_SQL, folder)
    assert_same(growth.follower_growth_daily(spark, folder), growth.FOLLOWER_GROWTH_DAILY_SQL, folder)
