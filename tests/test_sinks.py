"""Text report formats, single-file CSV output, per-file key order and staged files.

Keys with carriage returns, blanks and commas are made up for the tests.
"""

import glob
import os

from pyspark.sql import functions as F

from follownet.plans import counts, triangles
from follownet.sources import sinks


def _part_files(path, suffix=""):
    return sorted(p for p in glob.glob(os.path.join(path, "part-*")) if p.endswith(suffix))


def test_delimited_lines_sorted_by_key_bytes(spark, tmp_path):
    df = spark.createDataFrame([("10", 1), ("2", 5), ("007", 2), ("b", 1), ("A", 3)], "k string, v long").repartition(1)
    out = str(tmp_path / "d")
    sinks.write_delimited(df, out, "k", "v")
    lines = open(_part_files(out)[0]).read().split("\n")
    assert lines[:-1] == ["007\t2", "10\t1", "2\t5", "A\t3", "b\t1"]
    back = sorted(tuple(r) for r in sinks.read_delimited(spark, out).collect())
    assert back == sorted([("10", 1), ("2", 5), ("007", 2), ("b", 1), ("A", 3)])


def test_tuple_text_round_trip_keeps_odd_keys(spark, tmp_path):
    rows = [("42", 3), ("8\r", 1), ("  ", 2), ("", 4), ("a,b", 1)]
    out = str(tmp_path / "t")
    sinks.write_tuple_text(spark.createDataFrame(rows, "k string, v long"), out, "k", "v")
    text = "".join(open(p, newline="").read() for p in _part_files(out))
    assert "(42,3)\n" in text and "(8\r,1)\n" in text
    assert sorted(tuple(r) for r in sinks.read_tuple_text(spark, out).collect()) == sorted(rows)


def test_single_csv_is_one_file(spark, tmp_path):
    out = str(tmp_path / "c")
    sinks.write_single_csv(spark.range(1000).select("id", (F.col("id") * 2).alias("x")).repartition(8), out)
    assert len(_part_files(out, ".csv")) == 1


def test_labelled_lines(spark, tmp_path):
    df = spark.createDataFrame([(12305,)], "triangles long")
    for label in ["TriangleCount", "Answer :\t", "Cardinality= "]:
        out = str(tmp_path / label.strip(" :\t="))
        sinks.write_labelled(df, "triangles", label, out)
        assert open(_part_files(out)[0]).read() == f"{label}12305\n"


def test_flagship_writes_walks_and_count(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    out = str(tmp_path / "flag")
    row = triangles.triangle_count_ds_shuffle(spark, folder, out=out).first()
    walk_files = _part_files(f"{out}/walks", ".csv")
    assert len(walk_files) == 1
    n_lines = sum(1 for _ in open(walk_files[0]))
    assert n_lines == row["closed_walks"]
    count_line = open(_part_files(f"{out}/count")[0]).read()
    assert count_line == f"TriangleCount{row['triangles']}\n"


def test_follower_count_reports(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    counts.follower_count_mr(spark, folder, out=str(tmp_path / "mr")).count()
    for path in _part_files(str(tmp_path / "mr")):
        keys = [line.split("\t")[0].encode() for line in open(path, newline="\n").read().split("\n")[:-1]]
        assert keys == sorted(keys)
    counts.following_count_dset(spark, folder, out=str(tmp_path / "dset")).count()
    assert len(_part_files(str(tmp_path / "dset"), ".csv")) == 1


def test_semi_count_publishes_answer_line(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    out = str(tmp_path / "semi")
    row = triangles.triangle_count_mr_semi(spark, folder, out=out).first()
    assert open(_part_files(f"{out}/answer")[0]).read() == f"Answer :\t{row['triangles']}\n"
    assert _part_files(f"{out}/paths", ".csv")


def test_text_dump_to_sorted_counts(spark, tmp_path):
    from follownet.plans import counts

    (tmp_path / "dump").mkdir()
    (tmp_path / "dump" / "part.txt").write_bytes("2,1\n10,1\n2,3\na\u2028b,4\n".encode())
    found = counts.follower_count_mr(spark, str(tmp_path / "dump"), out=str(tmp_path / "out"))
    assert {(r.user_id, r.follower_count) for r in found.collect()} == {("2", 2), ("10", 1), ("a\u2028b", 1)}
    lines = [part.read_text().rstrip("\n").split("\n") for part in sorted((tmp_path / "out").glob("part-*")) if part.stat().st_size]
    assert all(part == sorted(part) for part in lines) and "2\t2" in sum(lines, [])
