"""How the current chain came about: what each commit added to it and took off it, and what became of lost transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainweave.functions.payloads import decode_blocks
from chainweave.operators.archive import canonical_chain, committed_rows, orphaned_blocks, previous_commit_last_block


def change_feed(archive: DataFrame, publish_log: DataFrame) -> DataFrame:
    """Blocks that each commit ``added`` to its chain's current state or ``removed`` from it.

    A commit replaces every height from its first block up to the chain's head at
    that time, so only those heights are listed, as many as blocks were ever
    taken off. At each height a removal meets the last block written before it;
    nothing but the copies of one height is ever ordered.
    """
    written = committed_rows(archive, publish_log).select("chain_id", "publish_seq", "block_number", "hash").distinct()
    tops = written.groupBy("chain_id", "publish_seq").agg(F.max("block_number").alias("top"))
    # A commit without rows leaves the chain below its first block.
    commits = publish_log.select("chain_id", "publish_seq", "first_block").join(tops, ["chain_id", "publish_seq"], "left").withColumn(
        "last_block", F.coalesce("top", F.col("first_block") - 1))
    replaced = previous_commit_last_block(commits).where("first_block <= prev_last").select(
        "chain_id", "publish_seq", F.explode(F.sequence("first_block", "prev_last")).alias("block_number"))

    events = written.withColumn("written", F.lit(True)).unionByName(
        replaced.select("*", F.lit(None).cast("string").alias("hash"), F.lit(False).alias("written")))
    copies = Window.partitionBy("chain_id", "block_number").orderBy("publish_seq", "written")
    event = F.struct("publish_seq", "written", "hash")
    seen = events.select("*", *(f(event, k).over(copies).alias(name) for name, f, k in (
        ("before", F.lag, 1), ("earlier", F.lag, 2), ("after", F.lead, 1))))
    again = "not before.written and before.publish_seq = publish_seq and earlier.written and earlier.hash = hash"
    stays = "after.written and after.publish_seq = publish_seq and after.hash = before.hash"
    added = seen.where(f"written and not coalesce({again}, false)").select(
        "chain_id", "publish_seq", "block_number", "hash", F.lit("added").alias("change"))
    removed = seen.where(f"not written and before.written and not coalesce({stays}, false)").select(
        "chain_id", "publish_seq", "block_number", F.col("before.hash").alias("hash"), F.lit("removed").alias("change"))
    return added.unionByName(removed)


def _spends(rows: DataFrame) -> DataFrame:
    """Each transaction twice: under its hash, and under its sender's nonce, which only one transaction can use up."""
    blocks = rows.select("chain_id", "block_number", decode_blocks(F.col("block_data"), ("transactions",)).alias("b"))
    return blocks.select("chain_id", "block_number", F.posexplode("b.transactions").alias("position", "t")).select(
        "chain_id", "block_number", "position", F.lower("t.hash").alias("hash"), F.lower("t.from_address").alias("from_address"), "t.nonce",
    ).select("*", F.posexplode(F.array("hash", F.concat_ws(" ", "from_address", "nonce"))).alias("by_nonce", "spend"))


def reorged_transactions(archive: DataFrame, publish_log: DataFrame) -> DataFrame:
    """The ``fate`` of every transaction whose block a reorg took off the chain.

    It is ``included`` in another block, ``replaced`` by another transaction with
    its sender's nonce, or ``gone``.
    """
    committed, current = committed_rows(archive, publish_log), canonical_chain(archive, publish_log)
    orphans = orphaned_blocks(committed, current).select("chain_id", "block_number", "hash")
    lost = _spends(committed.join(orphans, ["chain_id", "block_number", "hash"], "left_semi")).groupBy("chain_id", "hash", "by_nonce", "spend").agg(
        F.max(F.struct("block_number", "from_address", "nonce")).alias("lost"))
    found = _spends(current).select("chain_id", "by_nonce", "spend", F.struct("by_nonce", "block_number", "position", "hash").alias("found"))
    fates = lost.join(found, ["chain_id", "by_nonce", "spend"], "left").groupBy("chain_id", "hash").agg(
        F.max("lost").alias("lost"), F.min("found").alias("found"))
    fate = F.when(F.col("found").isNull(), "gone").when(F.col("found.by_nonce") == 0, "included").otherwise("replaced")
    return fates.select(
        "chain_id", F.col("hash").alias("transaction_hash"), "lost.from_address", "lost.nonce", F.col("lost.block_number").alias("orphaned_block"),
        fate.alias("fate"), F.col("found.hash").alias("current_hash"), F.col("found.block_number").alias("current_block"))
