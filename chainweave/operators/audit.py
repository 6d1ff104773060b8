"""Damage in the archive: payloads against their rows, batches against their links and commit records."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainweave.functions.payloads import decode_block_records

LINK = ("chain_id", "block_hash", "parent_hash", "block_number")
PAYLOAD_PARTS = (*LINK, "transactions", "logs")


def payload_faults(row: dict) -> list[str]:
    """What is wrong with a payload: ``payload`` if it can't be read, else any of ``link``, ``logs`` and ``transactions``.

    ``row`` has the payload and the link that its archive row states. Optional
    fields may be absent, and hashes may be in any case.
    """
    from google.protobuf.message import DecodeError

    try:
        [block] = decode_block_records([row["block_data"]], PAYLOAD_PARTS)
    except DecodeError:
        block = None
    if block is None:
        return ["payload"]

    def differs(entry: dict, field: str) -> bool:
        return entry[field] is not None and _any_case(entry[field]) != _any_case(row[field])

    hashes = {tx["hash"].lower() for tx in block["transactions"]}
    faults = {
        "link": any(differs(block, field) for field in LINK),
        "logs": any(differs(log, "block_hash") or log["transaction_hash"] is not None and log["transaction_hash"].lower() not in hashes for log in block["logs"]),
        "transactions": len(hashes) < len(block["transactions"]) or any(differs(tx, field) for tx in block["transactions"] for field in ("block_hash", "block_number")),
    }
    return [name for name, found in faults.items() if found]


def _any_case(value: str | int | None) -> str | int | None:
    return value.lower() if isinstance(value, str) else value


@F.arrow_udf(T.ArrayType(T.StringType()))
def _payload_faults(rows: pa.Array) -> pa.Array:
    return pa.array([payload_faults(row) for row in rows.to_pylist()], pa.list_(pa.string()))


def row_faults(archive: DataFrame, partition_width: int = 100_000) -> DataFrame:
    """Links of all archive rows with the ``faults`` of each, sorted; sound rows have none."""
    link = F.struct("chain_id", F.col("hash").alias("block_hash"), "parent_hash", "block_number", "block_data")
    misplaced = F.col("block_partition") != F.floor(F.col("block_number") / partition_width)
    return archive.select(
        "publish_seq", "chain_id", "block_number", F.lower("hash").alias("block_hash"), F.lower("parent_hash").alias("parent_hash"),
        F.sort_array(F.concat(_payload_faults(link), F.when(misplaced, F.array(F.lit("partition"))).otherwise(F.array().cast("array<string>")))).alias("faults"))


def audit_batches(checked: DataFrame, publish_log: DataFrame) -> DataFrame:
    """One row per publish batch with the names of all its faults; ``checked`` comes from ``row_faults``.

    Besides its rows' faults a batch can have ``chain``, if its rows aren't
    consecutive linked heights of one chain, and ``commit``, if its commit record
    says otherwise than the rows or there are none.
    """
    below = checked.select(
        "publish_seq", "chain_id", (F.col("block_number") + 1).alias("block_number"), F.col("block_hash").alias("parent_hash"), F.lit(True).alias("linked")).distinct()
    batches = checked.join(below, ["publish_seq", "chain_id", "block_number", "parent_hash"], "left").groupBy("publish_seq").agg(
        F.count("*").alias("n_rows"), F.count_if(F.size("faults") > 0).alias("n_bad"), F.count("linked").alias("n_linked"),
        F.min("chain_id").alias("chain"), F.max("chain_id").alias("other_chain"), F.min("block_number").alias("first"), F.max("block_number").alias("last"),
        F.flatten(F.collect_set("faults")).alias("faults"))  # at most one array for each combination of faults
    commits = publish_log.select("publish_seq", "chain_id", "first_block", "last_block", "n_blocks", F.lit(True).alias("committed")).distinct()
    unlinked = F.expr("chain <> other_chain or last - first + 1 <> n_rows or n_linked <> n_rows - 1")
    differs = F.expr("committed and not coalesce(struct(chain_id, chain_id, first_block, last_block, n_blocks) = struct(chain, other_chain, first, last, n_rows), false)")
    return batches.join(commits, "publish_seq", "full_outer").select(
        "publish_seq", F.coalesce("committed", F.lit(False)).alias("committed"), *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_rows", "n_bad")),
        F.array_sort(F.array_distinct(F.array_compact(F.concat(
            F.coalesce("faults", F.array().cast("array<string>")), F.array(F.when(unlinked, "chain"), F.when(differs, "commit")))))).alias("faults"))
