"""Where money from flagged addresses can have gone, in the order of the payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainweave.operators.archive import canonical_transactions
from chainweave.session import materialize


def contract_creators(canonical: DataFrame) -> DataFrame:
    """Addresses that created a contract, per chain."""
    return canonical_transactions(canonical).where("to_address is null").select("chain_id", F.lower("from_address").alias("address")).distinct()


def trace_funds(canonical: DataFrame, flagged: DataFrame) -> DataFrame:
    """Every address that money from ``flagged`` (chain_id, address) can have reached, and the payment that reached it first.

    A payment carries money on only if its sender was reached before it. Each
    round takes the payments of the addresses whose first payment has changed, and
    keeps the earliest for each receiver. There are as many rounds as hops on the
    longest trace; only the addresses reached so far are rewritten between them.
    """
    payments = materialize(canonical_transactions(canonical).where("value rlike '[1-9]' and to_address is not null").select(
        "chain_id", F.lower("from_address").alias("sender"), F.lower("to_address").alias("address"),
        F.struct("block_number", "position").alias("at"), F.lower("hash").alias("transaction_hash")))
    start = F.struct(F.lit(-1).cast("bigint").alias("block_number"), F.lit(-1).alias("position"))
    reached = materialize(flagged.select("chain_id", F.lower("address").alias("address")).distinct().select(
        "*", F.struct(start.alias("at"), F.lit(0).cast("bigint").alias("hops"), F.lit(None).cast("string").alias("transaction_hash")).alias("first"),
        F.lit(True).alias("changed")))
    while not reached.where("changed").isEmpty():
        senders = reached.where("changed").select("chain_id", F.col("address").alias("sender"), "first.at", "first.hops").withColumnRenamed("at", "since")
        found = payments.join(senders, ["chain_id", "sender"]).where("at > since").groupBy("chain_id", "address").agg(
            F.min(F.struct("at", (F.col("hops") + 1).alias("hops"), "transaction_hash")).alias("found"))
        # The same payment again, with other hops, means that its sender was reached earlier than known.
        better = F.expr("found is not null and (first is null or found.at < first.at or found.at = first.at and found.hops <> first.hops)")
        reached = materialize(reached.drop("changed").join(found, ["chain_id", "address"], "full_outer").select(
            "chain_id", "address", F.when(better, F.col("found")).otherwise(F.col("first")).alias("first"), better.alias("changed")))
    return reached.select("chain_id", "address", "first.hops", "first.transaction_hash", F.expr("nullif(first.at.block_number, -1)").alias("block_number"))
