"""An index of the current chain by address, so that an account's history is found without a scan."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainweave.functions.payloads import decode_block_records, in_slices

TOUCH = pa.struct([("address", pa.string()), ("transaction_hash", pa.string()), ("position", pa.int32()), ("roles", pa.list_(pa.string()))])
TOUCHES = "array<struct<address string, transaction_hash string, position int, roles array<string>>>"
INDEX = "chain_id bigint, address string, transaction_hash string, block_number bigint, position int, roles array<string>, address_part string"
TOPIC_ADDRESS = re.compile("0x0{24}([0-9a-f]{40})")


def touches(block: dict) -> list[dict]:
    """Each address of a block with the transactions that it touches, and in which roles.

    ``sender``, ``recipient`` and ``access`` come from the transaction, ``emitter``
    and ``topic`` from its logs. A log that names no transaction of the block counts
    for none. A topic that looks like an address counts as one.
    """
    positions: dict[str, int] = {}
    roles: dict[tuple[str, str], set[str]] = {}

    def touch(address: str | None, transaction: str, role: str) -> None:
        if address is not None:
            roles.setdefault((address.lower(), transaction), set()).add(role)

    for position, tx in enumerate(block["transactions"]):
        name = tx["hash"].lower()
        positions.setdefault(name, position)
        touch(tx["from_address"], name, "sender")
        touch(tx["to_address"], name, "recipient")
        for item in tx["access_list"]["item"] if tx["access_list"] else ():
            touch(item["address"], name, "access")
    for log in block["logs"]:
        name = (log["transaction_hash"] or "").lower()
        if name in positions:
            touch(log["address"], name, "emitter")
            for topic in log["topics"][1:]:
                if match := TOPIC_ADDRESS.fullmatch(topic.lower()):
                    touch("0x" + match[1], name, "topic")
    return [{"address": a, "transaction_hash": t, "position": positions[t], "roles": sorted(names)} for (a, t), names in roles.items()]


def _touches(payload: Column) -> Column:
    @F.arrow_udf(TOUCHES)
    def read(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return in_slices(lambda payloads: pa.array(
            [touches(b) for b in decode_block_records(payloads.to_pylist(), ("transactions", "logs"))], pa.list_(TOUCH)), batches)

    return read(payload)


def write_address_index(canonical: DataFrame, path: str, part_digits: int = 1) -> None:
    """Write one row per address and transaction of the resolved chain, sorted by address.

    A folder holds the addresses that start with the same ``part_digits`` hex
    digits. Rows are dealt by address and height, so a busy address fills files
    of its own. All that concerns a transaction is in its block, so nothing
    but the result is shuffled.
    """
    rows = canonical.select("chain_id", "block_number", F.explode(_touches(F.col("block_data"))).alias("t")).select(
        "chain_id", "t.address", "t.transaction_hash", "block_number", "t.position", "t.roles",
        F.substring("t.address", 3, part_digits).alias("address_part"))
    order = ["address_part", "address", "chain_id", "block_number", "position"]
    rows.repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy("address_part").parquet(path)


def read_address_index(spark: SparkSession, path: str, address: str | None = None, part_digits: int = 1) -> DataFrame:
    """The index, or the rows of one address; those are read from its folder, and there only where its name occurs."""
    rows = spark.read.schema(INDEX).parquet(path)
    if address is not None:
        address = address.lower()
        rows = rows.where((F.col("address_part") == address[2 : 2 + part_digits]) & (F.col("address") == address))
    return rows.drop("address_part")
