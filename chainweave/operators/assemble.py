"""Joining logs and transactions to blocks, and per-column decoding jobs.

Logs belong to blocks by ``(chain_id, block_hash)``, never by height: a log
fetched from a provider on another fork has a hash that no chosen block
has, and must not be attached to the block at its height.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainweave.functions.hexcodec import (
    canonical_address, carry_limbs_to_decimal, decimal_limbs, decimal_order_key, hex_to_decimal,
    hex_to_long, is_address, is_quantity,
)
from chainweave.operators.normalize import good_log_rows
from chainweave.operators.replies import distinct_requests, pick_latest


def sorted_values(c: Column) -> Column:
    """Aggregate: the group's values in ascending order, repeats and nulls kept (nulls last)."""
    kept = F.collect_list(F.struct(c.alias("v")))
    return F.array_sort(F.transform(kept, lambda s: s["v"]))


def group_logs(rpc_logs: DataFrame, request_log: DataFrame) -> DataFrame:
    """Per log reply and block hash: row count and sorted log indexes, repeats kept."""
    rows = good_log_rows(rpc_logs, request_log).where(F.col("block_hash").isNotNull())
    return (rows.groupBy("request_id", F.lower("block_hash").alias("block_hash"))
            .agg(F.first("chain_id").alias("chain_id"), F.count("*").cast("int").alias("n_logs"),
                 sorted_values(hex_to_long("log_index")).alias("log_indexes")))


def _index_lists(logs: DataFrame, keys: list[str]) -> DataFrame:
    return (logs.groupBy(*keys)
            .agg(F.count("*").cast("int").alias("n_logs"),
                 sorted_values(F.col("log_index")).alias("log_indexes")))


def assemble_blocks(headers: DataFrame, logs: DataFrame) -> DataFrame:
    """Blocks with their log counts and sorted log indexes; unmatched logs drop out.

    Logs are reduced to one row per block before the join, so only one short
    list per block crosses the shuffle.
    """
    per_block = _index_lists(logs, ["chain_id", "block_hash"])
    return (headers.select("chain_id", "block_hash", "block_number")
            .join(per_block, ["chain_id", "block_hash"], "left")
            .select("chain_id", "block_hash", "block_number",
                    F.coalesce("n_logs", F.lit(0)).alias("n_logs"),
                    F.coalesce("log_indexes", F.array().cast("array<bigint>")).alias("log_indexes")))


def transaction_logs(transactions: DataFrame, logs: DataFrame) -> DataFrame:
    """Each transaction with its sorted log indexes and count, zero included."""
    per_tx = _index_lists(logs, ["chain_id", "block_hash", "transaction_hash"])
    return (transactions.select("chain_id", "hash", "block_hash", "transaction_index")
            .join(per_tx.withColumnRenamed("transaction_hash", "hash"), ["chain_id", "block_hash", "hash"], "left")
            .select("chain_id", "hash", "block_hash", "transaction_index",
                    F.coalesce("n_logs", F.lit(0)).alias("n_logs"),
                    F.coalesce("log_indexes", F.array().cast("array<bigint>")).alias("log_indexes")))


def block_value_totals(transactions: DataFrame) -> DataFrame:
    """Exact per-block sums of transferred value, beyond 64-bit and 38-digit limits.

    Each value is split into nine 9-digit limbs that are summed as BIGINT
    (partial aggregation applies), and the carries are resolved once per block.
    """
    limbs = decimal_limbs("value")
    per = transactions.select("chain_id", "block_hash", "block_number", "value",
                              *[lb.alias(f"__l{i}") for i, lb in enumerate(limbs)])
    agg = per.groupBy("chain_id", "block_hash").agg(
        F.first("block_number").alias("block_number"),
        F.count("*").alias("n_transactions"),
        F.max(decimal_order_key("value")).alias("__max"),
        *[F.sum(f"__l{i}").alias(f"__s{i}") for i in range(len(limbs))],
    )
    return agg.select("chain_id", "block_hash", "block_number", "n_transactions",
                      carry_limbs_to_decimal([F.col(f"__s{i}") for i in range(len(limbs))]).alias("total_value"),
                      F.col("__max.digits").alias("max_value"))


def decode_quantities(rpc_transactions: DataFrame) -> DataFrame:
    """Exact decimal and BIGINT views of transaction quantities, with an invalid count."""
    rows = rpc_transactions.dropDuplicates(["request_id", "hash"])
    fields = ["value", "gas", "gas_price", "nonce", "v"]
    invalid = sum((F.col(c).isNotNull() & ~is_quantity(c)).cast("int") for c in fields)
    return rows.select(
        "request_id", "hash",
        hex_to_decimal("value").alias("value_dec"), hex_to_decimal("gas").alias("gas_dec"),
        hex_to_decimal("gas_price").alias("gas_price_dec"),
        hex_to_long("nonce").alias("nonce_long"), hex_to_long("v").alias("v_long"),
        invalid.alias("n_invalid"),
    )


def canonicalize_addresses(rpc_transactions: DataFrame, rpc_logs: DataFrame, rpc_blocks: DataFrame) -> DataFrame:
    """Every distinct raw address string with its canonical form and validity.

    ``distinct`` runs as a map-side hash aggregate, so a hot address that
    appears in a tenth of all logs is reduced inside each task first.
    """
    raw = (rpc_transactions.select(F.col("from").alias("raw"))
           .unionByName(rpc_transactions.select(F.col("to").alias("raw")))
           .unionByName(rpc_logs.select(F.col("address").alias("raw")))
           .unionByName(rpc_blocks.select(F.col("miner").alias("raw")))
           .where(F.col("raw").isNotNull()).distinct())
    return raw.select("raw", canonical_address("raw").alias("canonical"), is_address("raw").alias("valid"))


def off_chain_logs(logs: DataFrame, chosen: DataFrame) -> DataFrame:
    """Logs whose block hash differs from the chosen block at their height."""
    c = chosen.select("chain_id", "block_number", F.col("block_hash").alias("chosen_hash"))
    return (logs.select("chain_id", "block_number", "block_hash", "log_index")
            .join(c, ["chain_id", "block_number"])
            .where(F.col("block_hash") != F.col("chosen_hash")))


def scan_logs(rpc_logs: DataFrame, request_log: DataFrame) -> DataFrame:
    """Logs of each height from the latest served log request covering it.

    Request ranges are expanded to heights (one row per covered height and
    request, proportional to the fetched heights) and the winner per height
    is a map-side ``max_by``; winners then select their own log rows.
    """
    reqs = (distinct_requests(request_log)
            .where((F.col("method") == "eth_getLogs") & F.col("error_variant").isNull()
                   & F.col("first_block").isNotNull() & F.col("last_block").isNotNull()))
    covered = reqs.select("chain_id", "request_id", "started_at",
                          F.explode(F.sequence("first_block", "last_block")).alias("block_number"))
    best = pick_latest(covered, ["chain_id", "block_number"], ["started_at", "request_id"]).select(
        "chain_id", "block_number", "request_id")
    logs = rpc_logs.select("request_id", "chain_id", hex_to_long("block_number").alias("block_number"),
                           hex_to_long("log_index").alias("log_index"), F.lower("block_hash").alias("block_hash"),
                           F.lower("transaction_hash").alias("transaction_hash"), F.lower("address").alias("address"))
    return (logs.where(F.col("block_number").isNotNull())
            .join(best, ["request_id", "chain_id", "block_number"], "left_semi")
            .select("chain_id", "block_number", "log_index", "block_hash", "transaction_hash", "address")
            .distinct())


def block_transactions(chosen: DataFrame, rpc_transactions: DataFrame) -> DataFrame:
    """Chosen blocks with the hashes of the transactions their own reply carried."""
    txs = rpc_transactions.select("request_id", F.lower("block_hash").alias("block_hash"),
                                  hex_to_long("transaction_index").alias("ti"), F.lower("hash").alias("tx")).distinct()
    keys = chosen.select("chain_id", "block_number", "block_hash", F.lower("parent_hash").alias("parent_hash"), "request_id")
    per = (txs.join(keys.select("request_id", "block_hash"), ["request_id", "block_hash"], "left_semi")
           .groupBy("request_id", "block_hash")
           .agg(F.array_sort(F.collect_list(F.struct("ti", "tx"))).alias("__t")))
    return (keys.join(per, ["request_id", "block_hash"], "left")
            .select("chain_id", "block_number", "block_hash", "parent_hash",
                    F.coalesce(F.transform("__t", lambda s: s["tx"]), F.array().cast("array<string>")).alias("transactions")))
