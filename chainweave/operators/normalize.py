"""Typed, exact records from raw replies: headers, transactions, access lists, logs.

Quantities become exact base-10 strings (up to 256 bits) or BIGINT; hashes,
addresses and byte strings become lower-case ``0x`` hex. Missing fields take
the defaults of the archive's record format: a missing total difficulty is
``'0'``, a missing header nonce is 16 zero digits, a missing sender is the
zero address and a missing signature part is zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainweave.functions.hexcodec import ZERO_ADDRESS, ZERO_NONCE, hex_to_decimal, hex_to_long_sql, quantity_sql
from chainweave.operators.replies import distinct_requests, pick_latest

HEADER_COLUMNS = [
    "chain_id", "block_hash", "parent_hash", "block_number", "author", "gas_used", "gas_limit",
    "extra_data", "logs_bloom", "timestamp", "difficulty", "total_difficulty", "size",
    "base_fee_per_gas", "nonce",
]


def _hex_bytes_sql(name: str) -> str:
    """Lower-case byte string; '0x' when absent or empty."""
    return f"CASE WHEN `{name}` IS NULL OR `{name}` = '' THEN '0x' ELSE lower(`{name}`) END"


def _lower_all_sql(name: str) -> str:
    return f"transform(coalesce(`{name}`, cast(array() AS array<string>)), x -> lower(x))"


# Quantities that are decoded to exact base-10 strings.
HEADER_QUANTITIES = ["gas_used", "gas_limit", "timestamp", "difficulty", "total_difficulty", "base_fee_per_gas"]
TRANSACTION_QUANTITIES = ["value", "gas_price", "gas", "r", "s", "max_priority_fee_per_gas", "max_fee_per_gas"]


def _decoded(df: DataFrame, quantities: list[str]) -> DataFrame:
    """Decode those of the hex columns ``quantities`` that ``df`` has."""
    return df.withColumns({c: hex_to_decimal(c) for c in quantities if c in df.columns})


def _header_text(good_rows: DataFrame) -> DataFrame:
    """Header fields and reply keys of block reply rows, quantities still in hex."""
    return good_rows.selectExpr(
        "request_id", "provider", "fetched_at", "requested_block", "full", "chain_id",
        "lower(hash) AS block_hash", "lower(parent_hash) AS parent_hash",
        f"{hex_to_long_sql('number')} AS block_number",
        "lower(miner) AS author", "lower(state_root) AS state_root",
        "lower(transactions_root) AS transactions_root", "lower(receipts_root) AS receipts_root",
        "gas_used", "gas_limit", f"{_hex_bytes_sql('extra_data')} AS extra_data", "lower(logs_bloom) AS logs_bloom",
        "timestamp", "difficulty", "coalesce(total_difficulty, '0x0') AS total_difficulty",
        f"{_lower_all_sql('seal_fields')} AS seal_fields",
        f"{hex_to_long_sql('size')} AS size", "base_fee_per_gas",
        f"coalesce(lower(nonce), '{ZERO_NONCE}') AS nonce",
        f"{_lower_all_sql('transactions')} AS transaction_hashes",
    )


def header_fields(good_rows: DataFrame) -> DataFrame:
    """Normalise every good block reply row (no selection); keeps reply keys."""
    return _decoded(_header_text(good_rows), HEADER_QUANTITIES)


def _keep(df: DataFrame, keys: list[str], order: list[str], columns: list[str] | None) -> DataFrame:
    """Project to the keys, the ordering and the wanted columns before a selection shuffle."""
    if columns is None:
        return df
    wanted = list(dict.fromkeys([*keys, *order, *columns]))
    return df.select(*wanted)


def normalize_headers(good_rows: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One normalised header per chain and block hash, from the latest good reply.

    ``columns`` limits the result to what a caller needs, so unused fields are
    never decoded or shuffled. Only the rows that are kept are decoded.
    """
    keys, order = ["chain_id", "block_hash"], ["fetched_at", "request_id", "requested_block"]
    return _decoded(pick_latest(_keep(_header_text(good_rows), keys, order, columns), keys, order), HEADER_QUANTITIES)


def good_full_transactions(rpc_transactions: DataFrame, good_rows: DataFrame) -> DataFrame:
    """Transactions of good batches that carried full blocks."""
    full_requests = good_rows.where(F.col("full")).select("request_id").distinct()
    return rpc_transactions.join(full_requests, "request_id", "left_semi")


def _transaction_text(raw: DataFrame) -> DataFrame:
    """Transaction fields and reply keys of raw rows, quantities still in hex."""
    access_list = ("CASE WHEN access_list IS NULL THEN NULL ELSE named_struct('item', transform(access_list, "
                   "it -> named_struct('address', lower(it.address), 'storage_keys', "
                   "transform(coalesce(it.storage_keys, cast(array() AS array<string>)), k -> lower(k))))) END")
    return raw.selectExpr(
        "request_id", "provider", "fetched_at", "chain_id",
        "lower(hash) AS hash", f"{hex_to_long_sql('nonce')} AS nonce", "lower(block_hash) AS block_hash",
        f"{hex_to_long_sql('block_number')} AS block_number",
        f"{hex_to_long_sql('transaction_index')} AS transaction_index",
        f"coalesce(lower(`from`), '{ZERO_ADDRESS}') AS from_address", "lower(`to`) AS to_address",
        "value", "gas_price", "gas", f"{_hex_bytes_sql('input')} AS input",
        f"coalesce({hex_to_long_sql('v')}, 0L) AS v",
        *(f"CASE WHEN {quantity_sql(c)} THEN {c} ELSE '0x0' END AS {c}" for c in ("r", "s")),
        f"CAST({hex_to_long_sql('type')} AS INT) AS transaction_type",
        f"{access_list} AS access_list", "max_priority_fee_per_gas", "max_fee_per_gas",
    )


def transaction_fields(raw: DataFrame) -> DataFrame:
    """Normalise raw transaction rows; keeps reply keys for later selection."""
    return _decoded(_transaction_text(raw), TRANSACTION_QUANTITIES)


TRANSACTION_COLUMNS = [
    "chain_id", "hash", "nonce", "block_hash", "block_number", "transaction_index", "from_address",
    "to_address", "value", "gas_price", "gas", "input", "v", "r", "s", "transaction_type",
    "max_priority_fee_per_gas", "max_fee_per_gas",
]


def normalize_transactions(rpc_transactions: DataFrame, good_rows: DataFrame,
                           columns: list[str] | None = None) -> DataFrame:
    """One transaction per chain and hash, from the latest good full batch holding it."""
    keys, order = ["chain_id", "hash"], ["fetched_at", "request_id"]
    fields = _transaction_text(good_full_transactions(rpc_transactions, good_rows))
    return _decoded(pick_latest(_keep(fields, keys, order, columns), keys, order), TRANSACTION_QUANTITIES)


def flatten_access_lists(transactions: DataFrame) -> DataFrame:
    """One row per access-list item, or one marker row for an absent or empty list."""
    items = F.col("access_list.item")
    state = (F.when(F.col("access_list").isNull(), F.lit("absent"))
             .when(F.size(items) == 0, F.lit("empty")).otherwise(F.lit("filled")))
    exploded = transactions.select("chain_id", "hash", state.alias("list_state"), F.posexplode_outer(items).alias("pos", "it"))
    return exploded.select(
        "chain_id", "hash",
        F.col("pos").cast("int").alias("item_index"),
        F.col("it.address").alias("address"),
        F.col("it.storage_keys").alias("storage_keys"),
        "list_state",
    )


def served_log_requests(request_log: DataFrame) -> DataFrame:
    """``eth_getLogs`` requests that returned without an error."""
    return (distinct_requests(request_log)
            .where((F.col("method") == "eth_getLogs") & F.col("error_variant").isNull()))


def good_log_rows(rpc_logs: DataFrame, request_log: DataFrame) -> DataFrame:
    """Log rows of served log requests."""
    reqs = served_log_requests(request_log).select("request_id")
    return rpc_logs.join(reqs, "request_id", "left_semi")


def log_fields(raw: DataFrame) -> DataFrame:
    """Typed log fields of raw log rows; keeps reply keys for later selection."""
    return raw.selectExpr(
        "request_id", "provider", "fetched_at", "chain_id",
        "lower(address) AS address", f"{_lower_all_sql('topics')} AS topics",
        f"{_hex_bytes_sql('data')} AS data", "lower(block_hash) AS block_hash",
        f"{hex_to_long_sql('block_number')} AS block_number", "lower(transaction_hash) AS transaction_hash",
        f"{hex_to_long_sql('transaction_index')} AS transaction_index",
        f"{hex_to_long_sql('log_index')} AS log_index",
        f"{hex_to_long_sql('transaction_log_index')} AS transaction_log_index",
        "log_type", "removed",
    )


LOG_COLUMNS = [
    "chain_id", "block_hash", "log_index", "address", "topics", "data", "block_number",
    "transaction_hash", "transaction_index", "transaction_log_index", "log_type", "removed",
]


def normalize_logs(rpc_logs: DataFrame, request_log: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One log per chain, block hash and log index; pending logs (no block hash) are dropped.

    Different logs of one reply can lack an index; the greatest of them is kept, whatever order they come in.
    """
    keys = ["chain_id", "block_hash", "log_index"]
    order = ["fetched_at", "request_id", *(c for c in columns or LOG_COLUMNS if c not in (*keys, "fetched_at", "request_id"))]
    fields = log_fields(good_log_rows(rpc_logs, request_log).where(F.col("block_hash").isNotNull()))
    return pick_latest(_keep(fields, keys, order, columns), keys, order)
