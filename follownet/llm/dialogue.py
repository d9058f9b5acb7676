"""Repair of conversations whose turns are missing, repeated, cut off or out of turn.

Turns are dealt to tasks by conversation and sorted, and stream through one turn at a time. First
only their roles and faults travel, a byte for each turn, to find the cheapest edits; then the texts
meet the edits of their conversation. However long a conversation is, a task holds one byte for each
of its turns and the letters of its edits, never its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from follownet.llm.edits import INITIALS, OTHER, TRUNCATED, UNUSABLE, cheapest_edits
from follownet.session import shuffle_partitions

BLANK = " \t\n\x0b\f\r"
FAULTS = ("", "blank", "duplicate", "truncated")
ROLES = {"u": "user", "a": "assistant"}


def _sorted_turns(turns: DataFrame) -> DataFrame:
    """Columns of its own names only, with a digest that tells equal turns and orders those of one number."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return turns.select(
        "conv_id", "turn", role.alias("role"), text.alias("text"),
        F.unhex(F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))).alias("same"),
    )


def _by_conversation(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[pa.RecordBatch]]]:
    """Each conversation of sorted batches with a generator of its rows, which must be read to its end."""
    source = (b for b in batches if b.num_rows)
    waiting = [next(source, None)]

    def rows(conv_id: object) -> Iterator[pa.RecordBatch]:
        while waiting[0] is not None:
            ids = waiting[0].column("conv_id")
            if ids[0].as_py() != conv_id:
                return
            end = waiting[0].num_rows
            if ids[end - 1].as_py() != conv_id:
                end = int(np.argmax(ids.to_numpy(zero_copy_only=False) != conv_id))
                part, waiting[0] = waiting[0].slice(0, end), waiting[0].slice(end)
            else:
                part, waiting[0] = waiting[0], next(source, None)
            yield part

    while waiting[0] is not None:
        conv_id = waiting[0].column("conv_id")[0].as_py()
        yield conv_id, rows(conv_id)


def _judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation of turns that come sorted."""
    found, kind = [], None
    for conv_id, parts in _by_conversation(batches):
        symbols, faults, distinct, first, last = [], np.zeros(4, np.int64), 0, None, None
        for part in parts:
            kind = part.schema.field("conv_id").type
            fault = part.column("fault").to_numpy()
            initial = part.column("initial").to_numpy()
            faults += np.bincount(fault, minlength=4)
            symbols.append(np.where((fault == 1) | (fault == 2), UNUSABLE, initial + TRUNCATED * (fault == 3)).astype(np.uint8))
            symbols[-1] |= (initial << 4).astype(np.uint8)
            numbers = part.column("turn").drop_null().to_numpy()
            if len(numbers):
                distinct += int((numbers[1:] != numbers[:-1]).sum()) + (numbers[0] != last)
                first, last = numbers[0] if first is None else first, numbers[-1]
        turns = np.concatenate(symbols)
        initials = turns >> 4
        pairs = initials[:-1] * 4 + initials[1:]
        cost, audit = cheapest_edits(turns & 15)
        gaps = 0 if first is None else int(last) - int(first) + 1 - distinct
        illegal = len(pairs) - int(np.isin(pairs, [1, 6, 9]).sum())  # a user turn after the system's, and either after the other
        found.append((conv_id, gaps, *faults[1:].tolist(), illegal, cost, audit))
        if len(found) == 10_000:
            yield _report(found, kind)
            found = []
    if found:
        yield _report(found, kind)


def _report(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    types = [kind, *[pa.int64()] * 6, pa.string()]
    return pa.record_batch([pa.array(values, t) for values, t in zip(zip(*rows), types)], names=names)


def find_repairs(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation of ``turns``, and the cheapest edits that mend it.

    Turns go by number, those without one first, equal numbers by a digest of role and text. A turn is
    blank, else a duplicate of an earlier one with the same role and text, else truncated if its text
    does not end in ``. ! ?``. The repaired conversation is an optional system turn and then pairs of a
    user and an assistant turn, or nothing. Keeping a turn is free, another role costs 3, deletion 4 and
    an inserted turn 3; a truncated turn that stays costs 3 more; blank and duplicate ones must go.

    Columns: ``conv_id``; ``gaps`` in the numbering; numbers of ``blank``, ``duplicate`` and
    ``truncated`` turns; ``illegal``, neighbours whose roles cannot follow one another; ``cost``; and
    ``audit``, the initials of the edits in order. A null role or text is empty; other columns are
    ignored. A conversation without turns has no row.
    """
    bare = F.rtrim(F.col("text"), F.lit(BLANK))
    fault = F.when(bare == "", 1).when(F.col("nth") > 1, 2).when(~F.substring(bare, -1, 1).isin(".", "!", "?"), 3).otherwise(0)
    initial = F.when(F.col("role") == "", 0).otherwise(F.instr(F.lit(INITIALS), F.substring("role", 1, 1)))
    order = [F.asc_nulls_first("turn"), F.asc("same")]
    slim = _sorted_turns(turns).select(
        "conv_id", "turn", "same", F.when(initial > 0, initial - 1).otherwise(OTHER).cast("int").alias("initial"),
        F.when(bare == "", F.lit("")).otherwise(F.substring(bare, -1, 1)).alias("text"),
    )
    nth = F.row_number().over(Window.partitionBy("conv_id", "same").orderBy(F.asc_nulls_first("turn")))
    judged = (
        slim.repartition(shuffle_partitions(turns.sparkSession), "conv_id").withColumn("nth", nth)
        .select("conv_id", F.col("turn").cast("long").alias("turn"), "same", "nth", "initial", fault.cast("int").alias("fault"))
        .sortWithinPartitions("conv_id", *order, "nth").select("conv_id", "turn", "initial", "fault")
    )
    kind = turns.schema["conv_id"].dataType.simpleString()
    counts = ", ".join(f"{c} long" for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"))
    return judged.mapInArrow(_judge, f"conv_id {kind}, {counts}, audit string")


def _edited(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns after the edits, which come as the first row of their conversation."""
    for conv_id, parts in _by_conversation(batches):
        audit, at, last, position = None, 0, "", 0
        for part in parts:
            roles, texts = part.column("role").to_pylist(), part.column("text").to_pylist()
            if audit is None:
                audit = part.column("audit")[0].as_py()
                roles, texts = roles[1:], texts[1:]
            out_roles, out_texts = [], []
            for role, text in [*zip(roles, texts), (None, None)]:
                while at < len(audit) and audit[at] == "I":
                    last = "a" if last == "u" else "u"
                    out_roles.append(ROLES[last])
                    out_texts.append("")
                    at += 1
                if role is None:
                    break
                if audit[at] == "R":
                    last = "a" if last == "u" else "u"
                    role = ROLES[last]
                if audit[at] != "D":
                    last = role[0]
                    out_roles.append(role)
                    out_texts.append(text)
                at += 1
            yield pa.record_batch({
                "conv_id": pa.array([conv_id] * len(out_roles), part.schema.field("conv_id").type),
                "position": pa.array(range(position, position + len(out_roles)), pa.int64()),
                "role": pa.array(out_roles, pa.string()), "text": pa.array(out_texts, pa.string()),
            })
            position += len(out_roles)


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """``(conv_id, position, role, text)`` after the edits of :func:`find_repairs`, positions from 0.

    The turns of a conversation lie in one partition, in order.
    """
    rows = _sorted_turns(turns).withColumn("audit", F.lit(None).cast("string"))
    edits = repairs.select("conv_id", "audit").withColumns({c: F.lit(None).cast(rows.schema[c].dataType) for c in ("turn", "role", "text", "same")})
    together = (
        rows.unionByName(edits).repartition(shuffle_partitions(turns.sparkSession), "conv_id")
        .sortWithinPartitions("conv_id", F.desc(F.col("audit").isNotNull()), F.asc_nulls_first("turn"), "same")
    )
    kind = turns.schema["conv_id"].dataType.simpleString()
    return together.select("conv_id", "role", "text", "audit").mapInArrow(_edited, f"conv_id {kind}, position long, role string, text string")


def transcript_digests(repaired: DataFrame) -> DataFrame:
    """``(conv_id, sha256)`` of each conversation's ``role:text`` turns, joined by line feeds, as they stream by."""

    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, found, kind = [], [], None
        for conv_id, parts in _by_conversation(batches):
            digest, join = hashlib.sha256(), b""
            for part in parts:
                kind = part.schema.field("conv_id").type
                for role, text in zip(part.column("role").to_pylist(), part.column("text").to_pylist()):
                    digest.update(join + f"{role}:{text}".encode())
                    join = b"\n"
            ids.append(conv_id)
            found.append(digest.hexdigest())
        if ids:
            yield pa.record_batch({"conv_id": pa.array(ids, kind), "sha256": pa.array(found)})

    return repaired.mapInArrow(digests, f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, sha256 string")
