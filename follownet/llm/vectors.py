"""Near-duplicate embeddings by an epsilon grid order join.

Vectors are scaled to length one, where a cosine of at least ``c`` means a distance of at most
``eps = sqrt(2 - 2c)``. Turned to their principal axes, they are sorted by the cells of a grid of
width ``eps`` on the leading ones and cut into sequences. Intervals of that order are joined
recursively: a pair of intervals whose bounding boxes lie further apart than ``eps`` is skipped
with all it holds. What is left is compared exactly, in double precision.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from follownet.llm.arrays import Forest, runs
from follownet.operators.components import connected_components
from follownet.session import cut_lineage, shuffle_partitions

GRID_AXES = 4
SEQUENCE = 4_096
LEAF = 256
FAN_OUT = 8
#: Sequences are dealt to tasks in squares of this side, so that one travels once for all its partners there.
SIDE = 4


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    rows = values.reshape(len(column), -1)
    return rows / np.linalg.norm(rows / (top := np.abs(rows).max(axis=1, keepdims=True)), axis=1, keepdims=True) / top


def _principal_axes(points: DataFrame, sample: int) -> dict[int, np.ndarray]:
    """For each number of components, the axes of a bounded sample. Any axes give right results; good ones skip more."""
    drawn = points.orderBy("h1", "h2").limit(sample).select("size", "embedding").toArrow()
    axes = {}
    for size in set(drawn["size"].to_pylist()):
        rows = _matrix(drawn.filter(pc.equal(drawn["size"], size))["embedding"].combine_chunks())
        axes[size] = np.linalg.eigh(np.cov(rows.T, bias=True).reshape(size, size))[1][:, ::-1]
    return axes


def _apart(low_a, high_a, low_b, high_b) -> float:
    """Smallest possible squared distance between two boxes."""
    return float((np.maximum(0, np.maximum(low_a - high_b, low_b - high_a)) ** 2).sum())


def _pair_intervals(a: np.ndarray, b: np.ndarray, same: bool, eps2: float) -> Iterator[tuple[slice, slice]]:
    """Intervals of two sequences that may hold a link, by halving both as long as that can skip anything."""
    stack = [(0, len(a), 0, len(b))]
    while stack:
        i, j, k, m = stack.pop()
        if same and i >= m:
            continue
        if _apart(a[i:j].min(axis=0), a[i:j].max(axis=0), b[k:m].min(axis=0), b[k:m].max(axis=0)) > eps2:
            continue
        if max(j - i, m - k) <= LEAF:
            yield slice(i, j), slice(k, m)
        else:
            halves_a = [(i, (i + j) // 2), ((i + j) // 2, j)] if j - i > LEAF else [(i, j)]
            halves_b = [(k, (k + m) // 2), ((k + m) // 2, m)] if m - k > LEAF else [(k, m)]
            stack.extend((*x, *y) for x in halves_a for y in halves_b)


def _close_intervals(sequences: DataFrame, eps2: float) -> DataFrame:
    """``(a, b)``, ``a <= b``: sequences whose boxes are at most ``eps`` apart, found from the top of a tree down."""
    top = sequences.agg(F.max("sequence")).first()[0] or 0
    levels = 0
    while top >= FAN_OUT**levels:
        levels += 1
    axes = [(f"low{i}", f"high{i}") for i in range(GRID_AXES)]
    pairs = sequences.sparkSession.createDataFrame([(0, 0)], "a long, b long")
    for level in range(levels - 1, -1, -1):
        nodes = sequences.groupBy("size", F.floor(F.col("sequence") / FAN_OUT**level).alias("node")).agg(
            *(F.min(low).alias(low) for low, _ in axes), *(F.max(high).alias(high) for _, high in axes)
        ).withColumn("parent", F.floor(F.col("node") / FAN_OUT))
        left, right = (nodes.select(*(F.col(c).alias(f"{side}_{c}") for c in nodes.columns)) for side in "ab")
        gaps = [F.greatest(F.lit(0.0), F.col(f"a_{l}") - F.col(f"b_{h}"), F.col(f"b_{l}") - F.col(f"a_{h}")) for l, h in axes]
        near = sum((gap * gap for gap in gaps), F.lit(0.0)) <= eps2
        pairs = (
            pairs.join(left, F.col("a") == F.col("a_parent")).join(right, (F.col("b") == F.col("b_parent")) & (F.col("a_size") == F.col("b_size")))
            .where((F.col("a_node") <= F.col("b_node")) & near).select(F.col("a_node").alias("a"), F.col("b_node").alias("b")).distinct()
        )
        if level:
            pairs = cut_lineage(pairs)
    return pairs


def linked_vectors(vectors: DataFrame, min_cosine: float = 0.9, axis_sample: int = 4_096) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors(vec_id, embedding)``.

    ``n_links`` counts the other rows with a cosine of at least ``min_cosine``; ``component_id`` is
    the smallest ``vec_id`` reachable over such links, and ``kept`` marks that row. Vectors that are
    null, empty, zero or hold a null, infinite or undefined component link with nothing, and neither
    do vectors of different size. Equal vectors are compared once and counted as often as they occur.
    """
    spark = vectors.sparkSession
    eps2 = 2 - 2 * min_cosine + 1e-9
    usable = F.expr(
        "coalesce(size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
        " and exists(embedding, x -> x <> 0), false)"
    )
    keyed = vectors.select("vec_id", "embedding", F.xxhash64("embedding").alias("h1"), F.xxhash64(F.lit(1), "embedding").alias("h2"), usable.alias("usable"))
    points = cut_lineage(
        keyed.where("usable").groupBy("h1", "h2").agg(F.any_value("embedding").alias("embedding"), F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
        .withColumn("size", F.size("embedding"))
    )
    axes = _principal_axes(points, axis_sample)
    width = np.sqrt(eps2)

    def turned(rows: np.ndarray) -> np.ndarray:
        return rows @ axes[rows.shape[1]] if rows.shape[1] in axes else rows

    @F.arrow_udf("array<int>")
    def cell(embeddings: pa.Array) -> pa.Array:
        sizes, found = embeddings.value_lengths().to_numpy(), np.empty(len(embeddings), object)
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            for i, corner in zip(at, np.floor(turned(_matrix(embeddings.take(pa.array(at))))[:, :GRID_AXES] / width).astype(np.int32)):
                found[i] = corner
        return pa.array(found, pa.list_(pa.int32()))

    ordered = points.withColumn("cell", cell("embedding")).repartitionByRange(shuffle_partitions(spark), "size", "cell", "h1", "h2").sortWithinPartitions("size", "cell", "h1", "h2")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, number = None, 0
        for batch in chain(batches, [None]):
            table = pa.Table.from_batches([batch]) if batch is not None else None
            held = pa.concat_tables([held, table]) if held is not None and table is not None else held if table is None else table
            while held is not None and held.num_rows and (batch is None or held.num_rows > SEQUENCE):
                sizes = held["size"].to_numpy()[:SEQUENCE]
                n = int((sizes == sizes[0]).sum())
                part, held = held.slice(0, n).combine_chunks(), held.slice(n)
                rows = _matrix(part["embedding"].combine_chunks())
                along = turned(rows)[:, :GRID_AXES]
                along = np.pad(along, ((0, 0), (0, GRID_AXES - along.shape[1])))
                yield pa.record_batch({
                    "nth": pa.array([number], pa.int64()), "size": pa.array([int(sizes[0])], pa.int32()), "vectors": pa.array([rows.tobytes()], pa.binary()),
                    "copies": pa.array([part["copies"].to_numpy().astype("<i8").tobytes()], pa.binary()),
                    "h1": pa.array([part["h1"].to_pylist()], pa.list_(pa.int64())), "h2": pa.array([part["h2"].to_pylist()], pa.list_(pa.int64())),
                    **{f"low{i}": pa.array([along[:, i].min()]) for i in range(GRID_AXES)}, **{f"high{i}": pa.array([along[:, i].max()]) for i in range(GRID_AXES)},
                })
                number += 1

    boxes = ", ".join(f"low{i} double" for i in range(GRID_AXES)) + ", " + ", ".join(f"high{i} double" for i in range(GRID_AXES))
    parts = cut_lineage(ordered.mapInArrow(
        cut, f"nth long, size int, vectors binary, copies binary, h1 array<long>, h2 array<long>, {boxes}"
    ).withColumn("task", F.spark_partition_id()))
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)  # over one row for each task
    starts = parts.groupBy("task").agg(F.count(F.lit(1)).alias("n")).select("task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    sequences = parts.join(F.broadcast(starts), "task").withColumn("sequence", F.col("start") + F.col("nth"))

    def linked(a: int, b: int, rows_a: np.ndarray, rows_b: np.ndarray, along_a: np.ndarray, along_b: np.ndarray, copies_a: np.ndarray, copies_b: np.ndarray) -> pa.RecordBatch:
        """For each vector of two sequences with a link: how many it has here, and the first vector of its group."""
        same = a == b
        links = np.zeros(len(rows_a) + (0 if same else len(rows_b)), np.int64)
        points = np.concatenate([np.arange(len(rows_a)) + (a << 20), np.arange(len(links) - len(rows_a)) + (b << 20)])
        second, groups = 0 if same else len(rows_a), Forest(len(links))
        for i, k in _pair_intervals(along_a, along_b, same, eps2):
            x, y = np.nonzero(rows_a[i] @ rows_b[k].T >= min_cosine)
            x, y = x + i.start, y + k.start
            if same:
                x, y = x[x < y], y[x < y]
            if len(x):
                np.add.at(links, x, copies_b[y])
                np.add.at(links, y + second, copies_a[x])
                groups.link(x, y + second)
        some = np.flatnonzero(links)
        return pa.record_batch({"point": points[some], "low": points[groups.label[some]], "links": links[some]})

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for square in runs(batches, "square"):
            held = {}
            for row in square.to_pylist():
                rows = np.frombuffer(row["vectors"]).reshape(-1, row["size"])
                held[row["sequence"]] = rows, turned(rows), np.frombuffer(row["copies"], "<i8"), row["partners"]
            for a, (rows_a, along_a, copies_a, partners) in held.items():
                for b in partners:
                    rows_b, along_b, copies_b, _ = held[b]
                    yield linked(a, b, rows_a, rows_b, along_a, along_b, copies_a, copies_b)

    ends = F.array(F.struct(F.col("a").alias("sequence"), F.col("b").alias("partner")), F.struct(F.col("b").alias("sequence"), F.lit(None).cast("long").alias("partner")))
    wanted = (
        _close_intervals(sequences, eps2)
        .select((F.shiftleft(F.floor(F.col("a") / SIDE), 32) + F.floor(F.col("b") / SIDE)).alias("square"), F.explode(ends).alias("end"))
        .groupBy("square", "end.sequence").agg(F.collect_list("end.partner").alias("partners"))
    )
    links = cut_lineage(
        wanted.join(sequences.select("sequence", "size", "vectors", "copies"), "sequence")
        .repartition(shuffle_partitions(spark), "square").sortWithinPartitions("square").mapInArrow(compare, "point long, low long, links long")
    )
    component = connected_components(links.select("point", "low")).withColumnRenamed("node", "point")
    numbered = sequences.select("sequence", F.posexplode(F.arrays_zip("h1", "h2")).alias("nth", "key")).select(
        (F.shiftleft("sequence", 20) + F.col("nth")).alias("point"), "key.*"
    )
    found = cut_lineage(
        numbered.join(points.select("h1", "h2", "first_id", "copies"), ["h1", "h2"]).join(links.groupBy("point").agg(F.sum("links").alias("links")), "point", "left")
        .join(component, "point", "left").withColumn("component", F.coalesce("component", "point"))
    )
    lowest = cut_lineage(found.groupBy("component").agg(F.min("first_id").alias("component_id")))  # written, so that Spark can split a giant component
    judged = cut_lineage(found.join(lowest, "component").select("h1", "h2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id", F.lit(True).alias("usable")))
    return keyed.select("vec_id", "h1", "h2", "usable").join(judged, ["h1", "h2", "usable"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.col("vec_id") == F.coalesce("component_id", "vec_id")).alias("kept"),
    )


def embedding_groups(spark, folder: str) -> DataFrame:
    """Every embedding with its near-duplicates at a cosine of 0.9 or more."""
    return linked_vectors(spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding"), 0.9)
