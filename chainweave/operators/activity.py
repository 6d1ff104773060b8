"""What happened on the current chain: value moved, fees burned, events emitted.

All functions take the resolved archive (``archive.canonical_chain``), so
replaced blocks and uncommitted attempts never count. Amounts can pass 38
digits; they are summed as nine-digit limbs, which Spark aggregates within
tasks before the shuffle, so a hot address or contract sends one row per task.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from chainweave.functions.hexcodec import carry_limbs_to_decimal, decimal_limbs, decimal_order_key, hex_to_decimal
from chainweave.functions.payloads import decode_blocks
from chainweave.operators.archive import canonical_transactions

# Limbs of an amount, and of the product of two.
AMOUNT, PRODUCT = 9, 18

# An address as an event topic: padded to 32 bytes.
TOPIC_ADDRESS = r"^0x0{24}[0-9a-fA-F]{40}\z"
EVENT_AMOUNT = r"^0x[0-9a-fA-F]{64}\z"


def _limb_sums(amount: Column, name: str, limbs: int = AMOUNT) -> list[Column]:
    return [F.sum(limb).alias(f"{name}{k}") for k, limb in enumerate(decimal_limbs(amount, limbs))]


def _total(name: str, limbs: int = AMOUNT) -> Column:
    return carry_limbs_to_decimal([F.col(f"{name}{k}") for k in range(limbs)])


def _with_net(sums: DataFrame) -> DataFrame:
    """Add ``sent`` and ``received``, the totals of the limb sums ``s`` and ``r``, and their difference ``net``."""
    gains = decimal_order_key("received") >= decimal_order_key("sent")
    difference = carry_limbs_to_decimal(
        [F.when(F.col("gains"), F.col(f"r{k}") - F.col(f"s{k}")).otherwise(F.col(f"s{k}") - F.col(f"r{k}")) for k in range(AMOUNT)])
    return (
        sums.withColumns({"sent": _total("s"), "received": _total("r")}).withColumn("gains", gains)
        .withColumn("net", F.concat(F.when(F.col("gains"), "").otherwise("-"), difference))
    )


def _number(c: str) -> Column:
    """A base-10 string, '0' where it is absent."""
    return F.coalesce(F.nullif(F.col(c), F.lit("")), F.lit("0"))


def _hour(timestamp: str) -> Column:
    seconds = _number(timestamp).cast("bigint")
    return (seconds - F.pmod(seconds, F.lit(3600))).alias("hour_start")


@F.arrow_udf(StringType())
def _product(a: pa.Array, b: pa.Array) -> pa.Array:
    pairs = zip(a.to_pylist(), b.to_pylist(), strict=True)
    return pa.array([None if x is None or y is None else str(int(x) * int(y)) for x, y in pairs], pa.string())


def address_value_flows(canonical: DataFrame) -> DataFrame:
    """Exact value that each address sent and received, and the difference.

    A transaction to oneself counts on both sides; a contract creation, which
    has no receiver, counts for its sender only. Fees don't count.
    """
    sides = canonical_transactions(canonical).select(
        "chain_id", "block_number", "value",
        F.explode(F.array(
            F.struct(F.lower("from_address").alias("address"), F.lit(True).alias("sends")),
            F.struct(F.lower("to_address").alias("address"), F.lit(False).alias("sends")))).alias("side"),
    ).select("chain_id", "block_number", "value", "side.*").where("address is not null")
    sums = sides.groupBy("chain_id", "address").agg(
        F.count_if("sends").alias("n_sent"), F.count_if(~F.col("sends")).alias("n_received"),
        F.min("block_number").alias("first_block"), F.max("block_number").alias("last_block"),
        *_limb_sums(F.when(F.col("sends"), F.col("value")).otherwise("0"), "s"),
        *_limb_sums(F.when(F.col("sends"), "0").otherwise(F.col("value")), "r"))
    return _with_net(sums).select(
        "chain_id", "address", "n_sent", "n_received", "sent", "received", "net", "first_block", "last_block")


def fee_market_by_hour(canonical: DataFrame) -> DataFrame:
    """Gas used, its share of the limit, base fee range and burned fees per chain and hour of block time.

    Blocks without a base fee count for gas only; an hour without any base fee
    has no fee range and nothing burned.
    """
    header = canonical.select("chain_id", decode_blocks(F.col("block_data"), ("header",)).alias("b")).select("chain_id", "b.header.*")
    blocks = header.select(
        "chain_id", _hour("timestamp"), _number("gas_used").alias("gas_used"), _number("gas_limit").alias("gas_limit"),
        F.nullif(F.col("base_fee_per_gas"), F.lit("")).alias("base_fee"),
    ).withColumn("burned", _product("gas_used", "base_fee"))
    sums = blocks.groupBy("chain_id", "hour_start").agg(
        F.count("*").alias("n_blocks"), F.min(F.when(F.col("base_fee").isNotNull(), decimal_order_key("base_fee"))).alias("low"),
        F.max(F.when(F.col("base_fee").isNotNull(), decimal_order_key("base_fee"))).alias("high"),
        *_limb_sums(F.col("gas_used"), "u"), *_limb_sums(F.col("gas_limit"), "l"), *_limb_sums(F.col("burned"), "b", PRODUCT))
    return sums.withColumns({"gas_used": _total("u"), "gas_limit": _total("l").cast("double")}).select(
        "chain_id", "hour_start", "n_blocks", "gas_used",
        F.when(F.col("gas_limit") > 0, F.col("gas_used").cast("double") / F.col("gas_limit")).alias("utilisation"),
        F.col("low.digits").alias("min_base_fee"), F.col("high.digits").alias("max_base_fee"),
        F.when(F.col("low").isNotNull(), _total("b", PRODUCT)).alias("burned"))


def contract_events_by_hour(canonical: DataFrame) -> DataFrame:
    """Events, transactions and blocks per contract, first topic and hour of block time.

    Logs without topics are counted apart, with a null ``topic0``.
    """
    blocks = canonical.select("chain_id", "block_number", decode_blocks(F.col("block_data"), ("header", "logs")).alias("b"))
    logs = blocks.select("chain_id", "block_number", F.col("b.header.timestamp").alias("timestamp"), F.explode("b.logs").alias("log"))
    return (
        logs.select(
            "chain_id", F.lower("log.address").alias("address"), F.lower(F.get("log.topics", F.lit(0))).alias("topic0"), _hour("timestamp"),
            "block_number", F.lower("log.transaction_hash").alias("transaction_hash"))
        .groupBy("chain_id", "address", "topic0", "hour_start")
        .agg(F.count("*").alias("n_events"), F.count_distinct("transaction_hash").alias("n_transactions"),
             F.count_distinct("block_number").alias("n_blocks"))
    )


def token_balances(canonical: DataFrame, transfer_topics: list[str] | None = None) -> DataFrame:
    """Exact balance of each token for each address that sent or received it.

    A transfer is an event with sender and receiver as its second and third topic,
    no fourth, and the amount as its data. ``transfer_topics`` limits the first
    topic. Moving tokens to oneself counts as one transfer.
    """
    logs = canonical.select("chain_id", decode_blocks(F.col("block_data"), ("logs",)).alias("b")).select("chain_id", F.explode("b.logs").alias("log"))
    topic = [F.get("log.topics", F.lit(k)) for k in range(3)]
    is_transfer = (F.size("log.topics") == 3) & topic[1].rlike(TOPIC_ADDRESS) & topic[2].rlike(TOPIC_ADDRESS) & F.col("log.data").rlike(EVENT_AMOUNT)
    if transfer_topics is not None:
        is_transfer &= F.lower(topic[0]).isin([t.lower() for t in transfer_topics])
    sender, receiver = (F.concat(F.lit("0x"), F.lower(F.right(t, F.lit(40)))) for t in topic[1:])
    moved = logs.where(is_transfer).select(
        "chain_id", F.lower("log.address").alias("token"), sender.alias("sender"), receiver.alias("receiver"), hex_to_decimal("log.data").alias("amount"))
    # Both sides of a transfer to oneself are equal, so only one is left.
    amount = F.when(F.col("sender") != F.col("receiver"), F.col("amount")).otherwise("0")
    sides = moved.select("chain_id", "token", F.explode(F.array_distinct(F.array(
        F.struct(F.col("sender").alias("holder"), amount.alias("sent"), F.lit("0").alias("received")),
        F.struct(F.col("receiver").alias("holder"), F.lit("0").alias("sent"), amount.alias("received"))))).alias("side")).select("chain_id", "token", "side.*")
    sums = sides.groupBy("chain_id", "token", "holder").agg(
        F.count("*").alias("n_transfers"), *_limb_sums(F.col("sent"), "s"), *_limb_sums(F.col("received"), "r"))
    return _with_net(sums).select("chain_id", "token", "holder", "n_transfers", F.col("net").alias("balance"))
