"""Repair of conversations whose messages are blank, repeated, cut off or out of turn.

Spark puts the messages in order and finds their faults in aggregates and joins
on their place, so a long conversation is spread over tasks. The search for the
cheapest edits sees two letters of each message, no more than its answer holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from chainweave.llm.edit_search import cheapest_edits, edited_roles
from chainweave.llm.sharding import numbered
from chainweave.llm.storage import store

LAST_CHARACTER = r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z"
IN_TURN = {"su", "ua", "au"}
RUN = 4096  # messages whose letters are put together at a time
COUNTS = ["blank", "duplicate", "truncated", "illegal", "cost"]


def faulty_messages(messages: DataFrame) -> DataFrame:
    """Every message with its ``position`` in the order of all, the ``initial`` of its role and its first ``fault``.

    A conversation's messages are ordered by turn, nulls first, then by role and
    text. Faults: ``b`` blank, ``d`` the same role and text as an earlier message,
    ``t`` no full stop, exclamation or question mark at the end, else ``.``.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    rows = messages.where("conv_id is not null").select(
        "conv_id", "turn", role.alias("role"), text.alias("text"), F.sha2(F.to_json(F.array(role, text)), 256).alias("same"),
        F.monotonically_increasing_id().alias("row"))
    rows = store(numbered(rows, "conv_id", "turn", "role", "text", "row").drop("row"), "messages")
    first = rows.groupBy("conv_id", "same").agg(F.min("position").alias("position")).select("position", F.lit(True).alias("first"))
    last = F.regexp_extract("text", LAST_CHARACTER, 1)
    initial = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("?")
    fault = F.when(last == "", "b").when(F.col("first").isNull(), "d").when(~last.isin(".", "!", "?"), "t").otherwise(".")
    return rows.join(first, "position", "left").select("conv_id", "position", "turn", "role", "text", initial.alias("initial"), fault.alias("fault"))


@F.arrow_udf(StructType([*(StructField(c, LongType()) for c in COUNTS), StructField("audit", StringType()), StructField("roles", StringType())]))
def _repair(initials: pa.Array, faults: pa.Array) -> pa.Array:
    out = []
    for i, f in zip(initials.to_pylist(), faults.to_pylist()):
        audit, cost = cheapest_edits(i, f)
        illegal = sum(i[k : k + 2] not in IN_TURN for k in range(len(i) - 1))
        out.append((f.count("b"), f.count("d"), f.count("t"), illegal, cost, audit, edited_roles(i, audit)))
    names = [*COUNTS, "audit", "roles"]
    kinds = [pa.int64()] * len(COUNTS) + [pa.string()] * 2
    return pa.StructArray.from_arrays([pa.array([r[k] for r in out], kind) for k, kind in enumerate(kinds)], names)


def cheapest_repairs(faulty: DataFrame) -> DataFrame:
    """For each conversation of ``faulty_messages`` its counts, the ``cost`` and letters (``audit``) of its edits, and the new ``roles``.

    ``gaps`` counts turns that are missing between the first and the last,
    ``illegal`` neighbours that are out of turn. ``first`` is the position of the
    first message; see ``edit_search`` for the letters.
    """
    letters = F.array_sort(F.collect_list(F.struct("position", "initial", "fault")))
    runs = faulty.groupBy("conv_id", F.expr(f"position div {RUN}").alias("run")).agg(letters.alias("m")).select(
        "conv_id", "run", *(F.array_join(f"m.{c}", "").alias(c) for c in ("initial", "fault")))
    whole = runs.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("run", "initial", "fault"))).alias("m")).select(
        "conv_id", _repair(F.array_join("m.initial", ""), F.array_join("m.fault", "")).alias("repair"))
    turns = faulty.groupBy("conv_id").agg(
        F.min("position").alias("first"),
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    return turns.join(whole, "conv_id").select("conv_id", "first", "gaps", "repair.*")


def repaired_messages(faulty: DataFrame, repairs: DataFrame) -> DataFrame:
    """The messages that stay: ``conv_id``, ``position``, ``turn``, ``role`` and ``text``, in new roles where needed."""
    edits = repairs.select("first", F.posexplode(F.split("roles", ""))).where("col <> '-'").select(
        (F.col("first") + F.col("pos")).alias("position"), F.col("col").alias("edit"))
    role = F.when(F.col("edit") == "u", "user").when(F.col("edit") == "a", "assistant").otherwise(F.col("role"))
    return faulty.join(edits, "position").select("conv_id", "position", "turn", role.alias("role"), "text")


def conversation_hashes(messages: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, read as a stream, so that none is held whole."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for conv_id, line in zip(batch.column("conv_id").to_pylist(), batch.column("line")):
                if conv_id != current:
                    if digest:
                        done.append((current, digest.hexdigest()))
                    current, digest = conv_id, sha256()
                else:
                    digest.update(b"\n")
                digest.update(line.as_py().encode())
            yield _hashes(done, batch.schema.field("conv_id").type)
        if digest:
            yield _hashes([(current, digest.hexdigest())], batch.schema.field("conv_id").type)

    kind = messages.schema["conv_id"].dataType.simpleString()
    lines = messages.select("conv_id", "position", F.concat("role", F.lit(":"), "text").alias("line"))
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "position").mapInArrow(run, f"conv_id {kind}, repaired_sha256 string")


def _hashes(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], kind), pa.array([r[1] for r in rows], pa.string())], ["conv_id", "repaired_sha256"])


def repair_report(messages: DataFrame, conversations: DataFrame) -> DataFrame:
    """What is wrong with each conversation, how it is repaired, and a hash of the result.

    ``messages`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored, null roles and texts count as empty, rows without a ``conv_id``
    are left out. Returns a row for each ``conv_id`` of ``conversations``:
    ``gaps``, ``blank``, ``duplicate``, ``truncated``, ``illegal``, ``cost``,
    ``audit`` and ``repaired_sha256``. One without messages has zeros, no edits and
    the hash of an empty text.
    """
    faulty = store(faulty_messages(messages), "faulty")
    repairs = store(cheapest_repairs(faulty), "repairs")
    hashes = conversation_hashes(repaired_messages(faulty, repairs))
    every = conversations.select("conv_id").where("conv_id is not null").distinct()
    return every.join(repairs, "conv_id", "left").join(hashes, "conv_id", "left").select(
        "conv_id", *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("gaps", *COUNTS)), F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.lit(sha256().hexdigest())).alias("repaired_sha256"))
