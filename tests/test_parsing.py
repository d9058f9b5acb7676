"""Id parsing, dump line parsing, tokenizing and line classification.

Every dump line in this file is made up for the tests, malformed ones on purpose.
"""

import pytest
from pyspark.sql import functions as F

from follownet.functions import clean_action, parse_id
from follownet.plans.quality import quarantine_lines
from follownet.sources import lines as L


def _values(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


@pytest.mark.parametrize(
    "text, expected",
    [
        ("007", 7), ("-1", -1), ("+5", 5), (" 42 ", 42), ("42\r", 42), ("\t9\n", 9),
        ("3000000000", 3000000000), ("9223372036854775807", 9223372036854775807),
        ("9223372036854775808", None), ("x", None), ("", None), ("\\N", None), ("null", None),
        ("1 2", None), ("１", None), ("١", None), ("4.0", None),
    ],
)
def test_parse_id(spark, text, expected):
    got = _values(spark, [text]).select(parse_id("value").alias("id")).first()["id"]
    assert got == expected


def test_parse_edge_lines_keeps_two_integer_fields(spark):
    # Made-up dump lines covering the malformed shapes found in real dumps.
    lines = ["007,3", "4,5,6", "-1,2", "3000000000,1", " 42 ,9\r", "x,9", "8", "", "1;2",
             "1,3 2,4", "１,2", "user_id,follower_id", "5,", ",5", "\\N,4", "  ", "1,2"]
    got = sorted(tuple(r) for r in L.parse_edge_lines(_values(spark, lines)).collect())
    assert got == sorted([(7, 3), (4, 5), (-1, 2), (3000000000, 1), (42, 9), (1, 2)])


def test_tokenize_ids_splits_whitespace_then_commas(spark):
    lines = ["1,3 2,4", "42 ,7", "null,5", "", "  ", "007,1\t8,9\r", "x", "-3,4"]
    got = sorted(r[0] for r in L.tokenize_ids(_values(spark, lines)).collect())
    assert got == sorted([1, 2, 42, 7, 8, -3])


def test_token_keys_keep_text_as_written(spark):
    got = sorted(r[0] for r in L.token_keys(_values(spark, ["007,3 7,1", "null,5", "a\fb"])).collect())
    assert got == sorted(["007", "7", "null", "a", "b"])


def test_line_keys_keep_white_space_and_carriage_returns(spark):
    got = sorted(r[0] for r in L.line_keys(_values(spark, ["42,7\r", "  ", "8\r", "", "1,3 2,4"])).collect())
    assert got == sorted(["42", "  ", "8\r", "", "1"])


def test_quarantine_reasons_first_match_wins(spark):
    lines = ["", "  \t", "8", "x,9", "1;2", "1,2", "1,2", "4,5,6", "x,9"]
    got = {r["value"]: (r["reason"], r["occurrences"]) for r in quarantine_lines(_values(spark, lines)).collect()}
    assert got == {
        "": ("blank", 1), "  \t": ("blank", 1), "8": ("missing_field", 1),
        "x,9": ("bad_id", 2), "1;2": ("missing_field", 1),
    }


def test_clean_action(spark):
    df = _values(spark, [" follow ", "FOLLOW", "Unfollow", "block", None, "\tunfollow\r"])
    got = [r[0] for r in df.select(clean_action("value")).collect()]
    assert got == ["follow", "follow", "unfollow", None, None, "unfollow"]


def test_malformed_rows_count_law(spark):
    lines = _values(spark, ["1,2", "bad", "3,4", "", "5,x"])
    good = L.parse_edge_lines(lines).count()
    bad = quarantine_lines(lines).agg(F.sum("occurrences")).first()[0]
    assert good + bad == 5
