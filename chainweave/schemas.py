"""Explicit schemas for recorded replies, normalised records and stored tables.

Nothing is inferred: every read passes one of these schemas and every write
selects columns by name.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, B, D, TS = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType(), T.DoubleType(), T.TimestampType()


def _struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


STRINGS = T.ArrayType(S)

# ---- recorded inputs -------------------------------------------------------

PROVIDERS = _struct(("provider", S), ("chain_id", L), ("endpoint", S), ("weight", I), ("added_at", TS))

LOG_EXPECTATIONS = _struct(("chain_id", L), ("transaction_hash", S), ("expected_logs", I))

REQUEST_LOG = _struct(
    ("request_id", L), ("provider", S), ("chain_id", L), ("method", S), ("node_type", S),
    ("task_type", S), ("first_block", L), ("last_block", L), ("started_at", TS), ("logged_at", TS),
    ("duration_s", D), ("http_status", I), ("rpc_code", I), ("error_variant", S),
    ("error_message", S), ("deadline_exceeded", B), ("result_null", B), ("result_hex", S),
    ("n_results", I),
)

_REPLY_KEYS = (("request_id", L), ("chain_id", L), ("provider", S), ("fetched_at", TS))

RPC_BLOCKS = _struct(
    *_REPLY_KEYS, ("requested_block", L), ("full", B),
    ("hash", S), ("parent_hash", S), ("number", S), ("miner", S), ("state_root", S),
    ("transactions_root", S), ("receipts_root", S), ("gas_used", S), ("gas_limit", S),
    ("extra_data", S), ("logs_bloom", S), ("timestamp", S), ("difficulty", S),
    ("total_difficulty", S), ("seal_fields", STRINGS), ("size", S), ("base_fee_per_gas", S),
    ("nonce", S), ("mix_hash", S), ("uncles", STRINGS), ("transactions", STRINGS),
)

RAW_ACCESS_ITEM = _struct(("address", S), ("storage_keys", STRINGS))

RPC_TRANSACTIONS = _struct(
    *_REPLY_KEYS, ("hash", S), ("nonce", S), ("block_hash", S), ("block_number", S),
    ("transaction_index", S), ("from", S), ("to", S), ("value", S), ("gas_price", S), ("gas", S),
    ("input", S), ("v", S), ("r", S), ("s", S), ("type", S),
    ("access_list", T.ArrayType(RAW_ACCESS_ITEM)), ("max_priority_fee_per_gas", S),
    ("max_fee_per_gas", S), ("chain_id_hex", S),
)

RPC_LOGS = _struct(
    *_REPLY_KEYS, ("address", S), ("topics", STRINGS), ("data", S), ("block_hash", S),
    ("block_number", S), ("transaction_hash", S), ("transaction_index", S), ("log_index", S),
    ("transaction_log_index", S), ("log_type", S), ("removed", B),
)

# ---- stored tables ---------------------------------------------------------

BLOCK_ARCHIVE = _struct(
    ("block_number", L), ("block_partition", L), ("hash", S), ("parent_hash", S),
    ("block_data", T.BinaryType()), ("created_at", L), ("chain_id", L), ("publish_seq", L),
)

PUBLISH_LOG = _struct(
    ("publish_seq", L), ("chain_id", L), ("first_block", L), ("last_block", L), ("n_blocks", L),
    ("duration_s", D), ("ts", TS),
)

SAVED_LINKS = _struct(("chain_id", L), ("block_number", L), ("block_hash", S), ("parent_hash", S), ("publish_seq", L))

LINKS = _struct(("chain_id", L), ("block_number", L), ("block_hash", S), ("parent_hash", S))

TABLES = {
    "providers": PROVIDERS,
    "log_expectations": LOG_EXPECTATIONS,
    "request_log": REQUEST_LOG,
    "rpc_blocks": RPC_BLOCKS,
    "rpc_transactions": RPC_TRANSACTIONS,
    "rpc_logs": RPC_LOGS,
    "block_archive": BLOCK_ARCHIVE,
    "publish_log": PUBLISH_LOG,
    "saved_links": SAVED_LINKS,
}

# ---- normalised records (field order is protobuf field-number order) --------

HEADER = _struct(
    ("author", S), ("state_root", S), ("transactions_root", S), ("receipts_root", S),
    ("gas_used", S), ("gas_limit", S), ("extra_data", S), ("logs_bloom", S), ("timestamp", S),
    ("difficulty", S), ("total_difficulty", S), ("seal_fields", STRINGS), ("size", L),
    ("base_fee_per_gas", S), ("nonce", S),
)

ACCESS_ITEM = _struct(("address", S), ("storage_keys", STRINGS))
ACCESS_LIST = _struct(("item", T.ArrayType(ACCESS_ITEM)))

TRANSACTION = _struct(
    ("hash", S), ("nonce", L), ("block_hash", S), ("block_number", L), ("transaction_index", L),
    ("from_address", S), ("to_address", S), ("value", S), ("gas_price", S), ("gas", S),
    ("input", S), ("v", L), ("r", S), ("s", S), ("transaction_type", I),
    ("access_list", ACCESS_LIST), ("max_priority_fee_per_gas", S), ("max_fee_per_gas", S),
)

LOG = _struct(
    ("address", S), ("topics", STRINGS), ("data", S), ("block_hash", S), ("block_number", L),
    ("transaction_hash", S), ("transaction_index", L), ("log_index", L),
    ("transaction_log_index", L), ("log_type", S), ("removed", B),
)

BLOCK = _struct(
    ("chain_id", L), ("block_hash", S), ("parent_hash", S), ("block_number", L),
    ("header", HEADER), ("transactions", T.ArrayType(TRANSACTION)), ("logs", T.ArrayType(LOG)),
)
