"""The append-only archive: commit visibility, reorg resolution and reports.

The archive is never updated. A publish attempt writes its rows under a new
``publish_seq`` and, last, one commit record in ``publish_log``; rows whose
sequence has no commit record are invisible. After a reorg the replacement
batch starts at or below heights already written, and the rule below
resolves the archive to the current chain without rewriting it.

All joins are equi-joins on ``(chain_id, publish_seq)`` or
``(chain_id, block_number)``; windows run only over ``publish_log`` (one
row per batch) or over small boundary sets, never over a whole chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainweave.functions.payloads import count_entries, decode_blocks
from chainweave.operators.chain import per_chain


def committed_rows(archive: DataFrame, publish_log: DataFrame) -> DataFrame:
    """Archive rows whose attempt has a commit record of the same chain."""
    commits = publish_log.select("chain_id", "publish_seq")
    return archive.join(commits, ["chain_id", "publish_seq"], "left_semi")


def batch_cutoffs(publish_log: DataFrame, bucket: int = 65_536) -> DataFrame:
    """Per commit: the lowest ``first_block`` of any later commit of its chain.

    A row of this batch at height h survives only while h is below that
    cutoff. The suffix minimum is taken in two levels so that no task holds a
    whole chain's commit history: inside buckets of ``bucket`` consecutive
    sequence numbers, and across the buckets' own minimums (a table of one row
    per bucket).
    """
    pl = publish_log.select("chain_id", "publish_seq", "first_block",
                            F.floor(F.col("publish_seq") / F.lit(bucket)).alias("__b"))
    later_in_bucket = (Window.partitionBy("chain_id", "__b").orderBy("publish_seq")
                       .rowsBetween(1, Window.unboundedFollowing))
    inside = pl.withColumn("__in", F.min("first_block").over(later_in_bucket))
    per_bucket = pl.groupBy("chain_id", "__b").agg(F.min("first_block").alias("__m"))
    later_buckets = Window.partitionBy("chain_id").orderBy("__b").rowsBetween(1, Window.unboundedFollowing)
    across = per_bucket.select("chain_id", "__b", F.min("__m").over(later_buckets).alias("__after"))
    return (inside.join(across, ["chain_id", "__b"])
            .select("chain_id", "publish_seq", F.least("__in", "__after").alias("cutoff")))


def canonical_chain(archive: DataFrame, publish_log: DataFrame) -> DataFrame:
    """Resolve the archive to the current chain.

    A committed row of chain c, height h, sequence q survives unless a later
    commit of c starts at or below h. Replays therefore survive only in their
    latest copy, and a shorter replacement branch still removes the old tail.
    Keeps every archive column, so payloads can be decoded afterwards.
    """
    cut = batch_cutoffs(publish_log)
    rows = archive.join(cut, ["chain_id", "publish_seq"])
    return rows.where(F.col("cutoff").isNull() | (F.col("block_number") < F.col("cutoff"))).drop("cutoff")


CANONICAL_COLUMNS = ["chain_id", "block_number", "hash", "parent_hash", "block_partition", "publish_seq"]


def to_links(archive: DataFrame) -> DataFrame:
    """Project archive rows to links, keeping every row."""
    return archive.select("chain_id", "block_number", F.col("hash").alias("block_hash"), "parent_hash", "publish_seq")


def flag_orphans(committed: DataFrame, canonical: DataFrame) -> DataFrame:
    """Each committed row with ``on_chain``: the resolved chain holds its hash at its height."""
    keep = canonical.select("chain_id", "block_number", F.col("hash").alias("canonical_hash"))
    return (committed.join(keep, ["chain_id", "block_number"], "left")
            .select("chain_id", "block_number", "hash", "publish_seq",
                    F.coalesce(F.col("hash") == F.col("canonical_hash"), F.lit(False)).alias("on_chain")))


def duplicate_heights(committed: DataFrame) -> DataFrame:
    """Heights written more than once: replays (one hash) or forks."""
    return (committed.groupBy("chain_id", "block_number")
            .agg(F.count("*").alias("n_rows"), F.count_distinct("hash").alias("n_hashes"))
            .where(F.col("n_rows") > 1)
            .withColumn("kind", F.when(F.col("n_hashes") == 1, "replay").otherwise("fork")))


def orphaned_blocks(committed: DataFrame, canonical: DataFrame) -> DataFrame:
    """Committed blocks off the resolved chain, with the hash that replaced each."""
    keep = canonical.select("chain_id", "block_number", F.col("hash").alias("replaced_by"))
    off = (committed.join(keep.withColumnRenamed("replaced_by", "hash"), ["chain_id", "block_number", "hash"], "left_anti")
           .groupBy("chain_id", "block_number", "hash")
           .agg(F.min("publish_seq").alias("first_seq"), F.count("*").alias("n_rows")))
    return off.join(keep, ["chain_id", "block_number"], "left")


def archive_gaps(canonical: DataFrame) -> DataFrame:
    """Maximal runs of missing heights strictly inside each chain's range.

    Gap starts are present heights whose successor is absent; gap ends are
    present heights whose predecessor is absent. Both come from anti-joins,
    and only these boundary rows are ordered per chain.
    """
    h = canonical.select("chain_id", "block_number").distinct()
    succ = h.select("chain_id", (F.col("block_number") - 1).alias("block_number"))
    pred = h.select("chain_id", (F.col("block_number") + 1).alias("block_number"))
    bounds = h.groupBy("chain_id").agg(F.min("block_number").alias("lo"), F.max("block_number").alias("hi"))
    starts = (h.join(succ, ["chain_id", "block_number"], "left_anti").join(per_chain(bounds), "chain_id")
              .where(F.col("block_number") < F.col("hi"))
              .select("chain_id", (F.col("block_number") + 1).alias("gap_start")))
    ends = (h.join(pred, ["chain_id", "block_number"], "left_anti").join(per_chain(bounds), "chain_id")
            .where(F.col("block_number") > F.col("lo"))
            .select("chain_id", (F.col("block_number") - 1).alias("gap_end")))
    s = starts.withColumn("pos", F.row_number().over(Window.partitionBy("chain_id").orderBy("gap_start")))
    e = ends.withColumn("pos", F.row_number().over(Window.partitionBy("chain_id").orderBy("gap_end")))
    return (s.join(e, ["chain_id", "pos"])
            .select("chain_id", "gap_start", "gap_end", (F.col("gap_end") - F.col("gap_start") + 1).alias("n_missing")))


def previous_commit_last_block(publish_log: DataFrame, bucket: int = 65_536) -> DataFrame:
    """Each commit record with ``prev_last``: the last block of the chain's previous commit.

    Two levels, like ``batch_cutoffs``: a lag inside buckets of sequence
    numbers, and for a bucket's first commit the last commit of the nearest
    earlier bucket, looked up in a table of one row per bucket.
    """
    pl = publish_log.withColumn("__b", F.floor(F.col("publish_seq") / F.lit(bucket)))
    inside = pl.withColumn("__in", F.lag("last_block").over(Window.partitionBy("chain_id", "__b").orderBy("publish_seq")))
    per_bucket = pl.groupBy("chain_id", "__b").agg(F.max_by("last_block", "publish_seq").alias("__tail"))
    before = per_bucket.select("chain_id", "__b", F.lag("__tail").over(
        Window.partitionBy("chain_id").orderBy("__b")).alias("__before"))
    return (inside.join(before, ["chain_id", "__b"])
            .withColumn("prev_last", F.coalesce("__in", "__before")).drop("__b", "__in", "__before"))


def reorg_history(publish_log: DataFrame, committed: DataFrame) -> DataFrame:
    """Every rollback in the commit history: fork height, depth, changed heights."""
    pl = previous_commit_last_block(publish_log)
    rb = (pl.where(F.col("first_block") <= F.col("prev_last"))
          .select("chain_id", "publish_seq", F.col("first_block").alias("fork_height"),
                  (F.col("prev_last") - F.col("first_block") + 1).alias("depth"),
                  "prev_last"))
    heights = rb.select("chain_id", "publish_seq", F.explode(F.sequence("fork_height", "prev_last")).alias("block_number"))
    rows = committed.select("chain_id", "block_number", "hash", F.col("publish_seq").alias("row_seq"))
    cand = heights.join(rows, ["chain_id", "block_number"]).where(F.col("row_seq") <= F.col("publish_seq"))
    per_height = (cand.groupBy("chain_id", "publish_seq", "block_number")
                  .agg(F.max(F.when(F.col("row_seq") == F.col("publish_seq"), F.col("hash"))).alias("new_hash"),
                       F.max_by(F.when(F.col("row_seq") < F.col("publish_seq"), F.col("hash")),
                                F.when(F.col("row_seq") < F.col("publish_seq"), F.col("row_seq"))).alias("old_hash")))
    cmp = heights.join(per_height, ["chain_id", "publish_seq", "block_number"], "left")
    changed = F.col("new_hash").isNull() | (F.col("old_hash").isNotNull() & (F.col("new_hash") != F.col("old_hash")))
    counts = cmp.groupBy("chain_id", "publish_seq").agg(F.sum(F.when(changed, 1).otherwise(0)).cast("bigint").alias("n_changed"))
    return (rb.join(counts, ["chain_id", "publish_seq"], "left")
            .select("chain_id", "publish_seq", "fork_height", "depth",
                    F.coalesce("n_changed", F.lit(0).cast("bigint")).alias("n_changed"))
            .withColumn("replay", F.col("n_changed") == 0))


def with_entry_counts(rows: DataFrame) -> DataFrame:
    """Add ``n_transactions`` and ``n_logs`` read from ``block_data``."""
    return rows.withColumn("__n", count_entries(F.col("block_data"))).select(
        "*", F.col("__n.n_transactions").alias("n_transactions"), F.col("__n.n_logs").alias("n_logs")).drop("__n")


def range_summary(archive: DataFrame, publish_log: DataFrame) -> DataFrame:
    """Per commit record: heights, totals and partitions of its archive rows."""
    rows = with_entry_counts(committed_rows(archive, publish_log))
    per_seq = rows.groupBy("chain_id", "publish_seq").agg(
        F.min("block_number").alias("first_block"), F.max("block_number").alias("last_block"),
        F.count("*").alias("n_blocks"),
        F.sum("n_transactions").cast("bigint").alias("n_transactions"),
        F.sum("n_logs").cast("bigint").alias("n_logs"),
        F.array_sort(F.collect_set("block_partition")).alias("partitions"),
    )
    return (publish_log.select("publish_seq", "chain_id").join(per_seq, ["chain_id", "publish_seq"], "left")
            .select("publish_seq", "chain_id", "first_block", "last_block",
                    F.coalesce("n_blocks", F.lit(0).cast("bigint")).alias("n_blocks"),
                    F.coalesce("n_transactions", F.lit(0).cast("bigint")).alias("n_transactions"),
                    F.coalesce("n_logs", F.lit(0).cast("bigint")).alias("n_logs"),
                    F.coalesce("partitions", F.array().cast("array<bigint>")).alias("partitions")))


def partition_counts(canonical: DataFrame) -> DataFrame:
    """Canonical blocks, transactions and logs per chain and archive partition."""
    return (with_entry_counts(canonical)
            .groupBy("chain_id", "block_partition")
            .agg(F.count("*").alias("n_blocks"),
                 F.sum("n_transactions").cast("bigint").alias("n_transactions"),
                 F.sum("n_logs").cast("bigint").alias("n_logs"),
                 F.min("block_number").alias("first_block"), F.max("block_number").alias("last_block")))


def decode_summaries(canonical: DataFrame) -> DataFrame:
    """Links, header fields and entry counts decoded from each payload."""
    parts = ("chain_id", "block_hash", "parent_hash", "block_number", "header")
    decoded = canonical.select(
        "block_partition",
        decode_blocks(F.col("block_data"), parts).alias("b"),
        count_entries(F.col("block_data")).alias("n"),
    )
    return decoded.select(
        F.col("b.chain_id").alias("chain_id"), F.col("b.block_number").alias("block_number"),
        F.col("b.block_hash").alias("block_hash"), F.col("b.parent_hash").alias("parent_hash"),
        F.coalesce("b.header.author", F.lit("")).alias("author"),
        F.coalesce("b.header.gas_used", F.lit("")).alias("gas_used"),
        F.coalesce("b.header.timestamp", F.lit("")).alias("timestamp"),
        F.coalesce("b.header.total_difficulty", F.lit("")).alias("total_difficulty"),
        F.col("b.header.base_fee_per_gas").alias("base_fee_per_gas"),
        F.col("n.n_transactions").alias("n_transactions"), F.col("n.n_logs").alias("n_logs"),
    )


def canonical_transactions(canonical: DataFrame) -> DataFrame:
    """Flat transactions of the resolved chain, in payload order."""
    decoded = canonical.select("chain_id", "block_number", F.col("hash").alias("block_hash"), "block_partition",
                               decode_blocks(F.col("block_data"), ("transactions",)).alias("b"))
    flat = decoded.select("chain_id", "block_number", "block_hash", "block_partition",
                          F.posexplode("b.transactions").alias("position", "t"))
    return flat.select(
        "chain_id", "block_number", "block_hash", F.col("position").cast("int").alias("position"),
        F.col("t.hash").alias("hash"), F.col("t.from_address").alias("from_address"),
        F.col("t.to_address").alias("to_address"),
        F.when(F.col("t.value") == "", F.lit("0")).otherwise(F.col("t.value")).alias("value"),
        F.col("t.transaction_type").alias("transaction_type"), "block_partition",
    )


def canonical_logs(canonical: DataFrame) -> DataFrame:
    """Flat logs of the resolved chain."""
    decoded = canonical.select("chain_id", "block_number", F.col("hash").alias("block_hash"), "block_partition",
                               decode_blocks(F.col("block_data"), ("logs",)).alias("b"))
    flat = decoded.select("chain_id", "block_number", "block_hash", "block_partition", F.explode("b.logs").alias("l"))
    return flat.select(
        "chain_id", "block_number", "block_hash", F.col("l.log_index").alias("log_index"),
        F.col("l.transaction_hash").alias("transaction_hash"), F.col("l.address").alias("address"),
        F.get(F.col("l.topics"), 0).alias("topic0"),
        F.size("l.topics").cast("int").alias("n_topics"), "block_partition",
    )


def transaction_type_mix(canonical: DataFrame) -> DataFrame:
    """Transactions per chain, archive partition and type on the resolved chain (type null when absent)."""
    decoded = canonical.select("chain_id", "block_partition",
                               decode_blocks(F.col("block_data"), ("transactions",)).alias("b"))
    types = decoded.select("chain_id", "block_partition",
                           F.explode(F.transform("b.transactions", lambda t: t["transaction_type"])).alias("transaction_type"))
    counts = types.groupBy("chain_id", "block_partition", "transaction_type").agg(F.count("*").alias("n_transactions"))
    totals = counts.groupBy("chain_id", "block_partition").agg(F.sum("n_transactions").alias("__total"))
    return (counts.join(totals, ["chain_id", "block_partition"])
            .withColumn("share", F.col("n_transactions") / F.col("__total")).drop("__total"))
