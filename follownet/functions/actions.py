"""Normalising the free-text action column of follow events."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from follownet.functions.ids import trim_ascii

FOLLOW = "follow"
UNFOLLOW = "unfollow"


def clean_action(col: Column | str) -> Column:
    """``' FOLLOW '`` -> ``'follow'``; anything that is not follow/unfollow becomes null."""
    c = F.lower(trim_ascii(col))
    return F.when(c.isin(FOLLOW, UNFOLLOW), c)
