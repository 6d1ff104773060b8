"""Raw JSON-RPC batch replies to reply rows.

A recorder can keep each HTTP reply body as text next to its request: an
``eth_getBlockByNumber`` batch reply is a JSON array with one element per
requested height, each holding a ``result`` (a block object, or null) or an
``error``. ``from_json`` with explicit schemas and ``posexplode`` turn the
bodies into the ``rpc_blocks`` and ``rpc_transactions`` shapes inside the
JVM; nothing is parsed in Python.

Field names are those of the JSON-RPC block and transaction objects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainweave import schemas

# Block object keys and the reply-table columns they fill, in column order.
BLOCK_KEYS = [
    ("hash", "hash"), ("parentHash", "parent_hash"), ("number", "number"), ("miner", "miner"),
    ("stateRoot", "state_root"), ("transactionsRoot", "transactions_root"), ("receiptsRoot", "receipts_root"),
    ("gasUsed", "gas_used"), ("gasLimit", "gas_limit"), ("extraData", "extra_data"), ("logsBloom", "logs_bloom"),
    ("timestamp", "timestamp"), ("difficulty", "difficulty"), ("totalDifficulty", "total_difficulty"),
    ("sealFields", "seal_fields"), ("size", "size"), ("baseFeePerGas", "base_fee_per_gas"), ("nonce", "nonce"),
    ("mixHash", "mix_hash"), ("uncles", "uncles"), ("transactions", "transactions"),
]

# Transaction object keys and the reply-table columns they fill, in column order.
TRANSACTION_KEYS = [
    ("hash", "hash"), ("nonce", "nonce"), ("blockHash", "block_hash"), ("blockNumber", "block_number"),
    ("transactionIndex", "transaction_index"), ("from", "from"), ("to", "to"), ("value", "value"),
    ("gasPrice", "gas_price"), ("gas", "gas"), ("input", "input"), ("v", "v"), ("r", "r"), ("s", "s"),
    ("type", "type"), ("accessList", "access_list"), ("maxPriorityFeePerGas", "max_priority_fee_per_gas"),
    ("maxFeePerGas", "max_fee_per_gas"), ("chainId", "chain_id_hex"),
]

ARRAY_KEYS = {"sealFields", "uncles"}

REPLY_ELEMENTS = "array<struct<id: bigint, result: string, error: struct<code: int, message: string>>>"
ACCESS_LIST_JSON = "array<struct<address: string, storageKeys: array<string>>>"


def _header_schema() -> str:
    """Block object fields other than the transaction list, which is parsed on its own."""
    fields = [f"{key}: {'array<string>' if key in ARRAY_KEYS else 'string'}"
              for key, _ in BLOCK_KEYS if key != "transactions"]
    return "struct<" + ", ".join(fields) + ">"


def _transaction_schema() -> str:
    fields = [f"{key}: {ACCESS_LIST_JSON if key == 'accessList' else 'string'}" for key, _ in TRANSACTION_KEYS]
    return "struct<" + ", ".join(fields) + ">"


def reply_elements(replies: DataFrame) -> DataFrame:
    """One row per element of each batch reply, with its requested height and raw result text.

    ``replies`` holds ``request_id, chain_id, provider, fetched_at, first_block, full, body``.
    An element's ``id`` names its requested height; without one, the height is
    ``first_block`` plus the element's position.
    """
    return (replies.select("request_id", "chain_id", "provider", "fetched_at", "first_block", "full",
                           F.posexplode(F.from_json("body", REPLY_ELEMENTS)).alias("pos", "element"))
            .select("request_id", "chain_id", "provider", "fetched_at",
                    F.coalesce(F.col("element.id"), F.col("first_block") + F.col("pos")).alias("requested_block"),
                    "full",
                    F.col("element.result").alias("result"), F.col("element.error").alias("error")))


def parse_block_replies(replies: DataFrame) -> DataFrame:
    """``rpc_blocks`` rows from raw block batch replies; a null result gives a row of nulls.

    A full reply lists transaction objects, a header-only reply lists hashes;
    both become the list of transaction hashes here (see
    ``parse_transaction_replies`` for the objects).
    """
    el = reply_elements(replies)
    header = F.from_json("result", _header_schema())
    txs = F.from_json(F.get_json_object("result", "$.transactions"), "array<string>")
    tx_hashes = F.when(F.col("full"), F.transform(
        F.from_json(F.get_json_object("result", "$.transactions"), "array<struct<hash: string>>"), lambda t: t["hash"]
    )).otherwise(txs)
    parsed = el.withColumn("__b", header).withColumn("__t", tx_hashes)
    cols = [F.col(f"__b.{key}").alias(col) for key, col in BLOCK_KEYS if key != "transactions"]
    out = parsed.select("request_id", "chain_id", "provider", "fetched_at", "requested_block", "full", *cols,
                        F.col("__t").alias("transactions"))
    return out.select(*[f.name for f in schemas.RPC_BLOCKS.fields])


def parse_transaction_replies(replies: DataFrame) -> DataFrame:
    """``rpc_transactions`` rows: the transaction objects of full block replies, in reply order."""
    el = reply_elements(replies).where(F.col("full"))
    objs = F.from_json(F.get_json_object("result", "$.transactions"), f"array<{_transaction_schema()}>")
    flat = el.select("request_id", "chain_id", "provider", "fetched_at", F.explode(objs).alias("t"))
    cols = []
    for key, col in TRANSACTION_KEYS:
        if key == "accessList":
            cols.append(F.transform(F.col("t.accessList"), lambda it: F.struct(
                it["address"].alias("address"), it["storageKeys"].alias("storage_keys"))).alias(col))
        else:
            cols.append(F.col(f"t.`{key}`").alias(col))
    return flat.select("request_id", "chain_id", "provider", "fetched_at", *cols).select(
        *[f.name for f in schemas.RPC_TRANSACTIONS.fields])
