"""Chain operators over links: continuity, windows, merge verdicts.

A link is ``(chain_id, block_number, block_hash, parent_hash)``. Every
operator here reads only links, so it works for any block schema. Height
neighbours are found with equi-joins on ``(chain_id, block_number ± 1)``
rather than ordered windows over a chain, which would put a whole chain's
history into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_WINDOW = 200  # links kept per chain: the deepest reorg that can be repaired


def per_chain(summary: DataFrame) -> DataFrame:
    """Mark a table of at most one row per chain for broadcast.

    Its size is bounded by the number of chains, not by the data, and joining
    it by ``chain_id`` alone without a broadcast would send every row of a hot
    chain to one task.
    """
    return F.broadcast(summary)


def to_links(df: DataFrame, number: str = "block_number", hash_: str = "block_hash",
             parent: str = "parent_hash", chain: str = "chain_id") -> DataFrame:
    """Project any block table to links, naming its columns."""
    return df.select(F.col(chain).alias("chain_id"), F.col(number).alias("block_number"),
                     F.col(hash_).alias("block_hash"), F.col(parent).alias("parent_hash"))


def rebuild_parents(links: DataFrame) -> DataFrame:
    """Parent hash = hash at height - 1 in the same set, '' where that height is absent."""
    below = links.select("chain_id", (F.col("block_number") + 1).alias("block_number"),
                         F.col("block_hash").alias("__below"))
    return (links.select("chain_id", "block_number", "block_hash")
            .join(below, ["chain_id", "block_number"], "left")
            .select("chain_id", "block_number", "block_hash", F.coalesce("__below", F.lit("")).alias("parent_hash")))


def continuity_breaks(links: DataFrame, group: list[str]) -> DataFrame:
    """Per ``group``: heights, counts and the first row that breaks the chain.

    Inside each group rows are taken in height order; each row must sit one
    above the previous row and name its hash as parent. The lowest row is
    exempt; a repeated height is a break. Groups are batches of bounded size,
    so the ordered window per group is small.
    """
    w = Window.partitionBy(*group).orderBy("block_number", "block_hash")
    prev_n = F.lag("block_number").over(w)
    prev_h = F.lag("block_hash").over(w)
    marked = links.withColumn(
        "__break",
        prev_n.isNotNull() & ((F.col("block_number") != prev_n + 1) |
                              ~F.coalesce(F.lower("parent_hash") == F.lower(prev_h), F.lit(False))),
    )
    return marked.groupBy(*group).agg(
        F.min("block_number").alias("first_block"), F.max("block_number").alias("last_block"),
        F.count("*").alias("n_blocks"),
        F.min(F.when(F.col("__break"), F.col("block_number"))).alias("first_break"),
    ).withColumn("continuous", F.col("first_break").isNull())


def linked_breaks(links: DataFrame) -> DataFrame:
    """Rows of a link set that break it, found by joins (any size, per chain).

    A row breaks when its height repeats, or when it is not the chain's
    lowest and the set has no row at height - 1 whose hash is its parent.
    """
    lows = links.groupBy("chain_id").agg(F.min("block_number").alias("__low"))
    dup = (links.groupBy("chain_id", "block_number").agg(F.count("*").alias("__n"))
           .where("__n > 1").select("chain_id", "block_number"))
    below = links.select("chain_id", (F.col("block_number") + 1).alias("block_number"),
                         F.lower("block_hash").alias("__below_hash"))
    checked = (links.join(per_chain(lows), "chain_id")
               .join(below, ["chain_id", "block_number"], "left")
               .where((F.col("block_number") > F.col("__low")) &
                      ~F.coalesce(F.lower("parent_hash") == F.col("__below_hash"), F.lit(False)))
               .select("chain_id", "block_number"))
    return checked.unionByName(dup).distinct()


def retain_tail(links: DataFrame, k: int = DEFAULT_WINDOW) -> DataFrame:
    """The ``max(k, 1)`` highest links of each chain.

    ``row_number() <= k`` lets Spark apply a per-partition group limit before
    the shuffle, so at most k rows per chain and map task move.
    """
    k = max(int(k), 1)
    w = Window.partitionBy("chain_id").orderBy(F.col("block_number").desc())
    return links.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") <= k).drop("__rank")


def chain_bounds(links: DataFrame) -> DataFrame:
    """Tail, head, head hash, size and resume point of each chain's links."""
    return links.groupBy("chain_id").agg(
        F.min("block_number").alias("tail"), F.max("block_number").alias("head"),
        F.max_by("block_hash", "block_number").alias("head_hash"),
        F.count("*").alias("n_links"),
    ).withColumn("resume_from", F.col("head") + 1)


def match_chain(incoming: DataFrame, window: DataFrame) -> DataFrame:
    """Flag incoming blocks: is each in the window, and is its parent?

    The window holds at most K links per chain, so it is small next to any
    batch; adaptive execution broadcasts it when its measured size allows.
    """
    w_here = window.select("chain_id", "block_number", F.lower("block_hash").alias("__w_hash"))
    w_below = window.select("chain_id", (F.col("block_number") + 1).alias("block_number"),
                            F.lower("block_hash").alias("__w_parent"))
    return (incoming.join(w_here, ["chain_id", "block_number"], "left")
            .join(w_below, ["chain_id", "block_number"], "left")
            .withColumns({
                "on_chain": F.coalesce(F.lower("block_hash") == F.col("__w_hash"), F.lit(False)),
                "parent_on_chain": F.coalesce(F.lower("parent_hash") == F.col("__w_parent"), F.lit(False)),
            })
            .drop("__w_hash", "__w_parent"))


def _verdict(name: str, height: Column | None = None) -> Column:
    h = height if height is not None else F.lit(None).cast("bigint")
    return F.struct(F.lit(name).alias("verdict"), h.alias("height"))


def merge_verdicts(window: DataFrame, batch: DataFrame, chains: DataFrame) -> DataFrame:
    """One merge verdict per chain of ``chains`` for a batch against the window.

    First matching rule wins: empty batch, Nothing; batch breaks continuity,
    Interrupted(head); empty window, Ok(last); first > head + 1,
    Interrupted(head); last < tail, ReorgTooDeep; no unknown block at or
    above the tail, Ok(head); parent of the lowest unknown block d known and
    d = head + 1, Ok(last); parent known and d <= head, Reorg(d);
    d <= tail + 1, ReorgTooDeep; otherwise StepBack(d - 1).
    """
    wb = window.groupBy("chain_id").agg(F.min("block_number").alias("tail"), F.max("block_number").alias("head"),
                                        F.count("*").alias("w_links"))
    flagged = match_chain(batch, window).join(per_chain(wb), "chain_id", "left")
    unknown = (F.col("block_number") >= F.col("tail")) & ~F.col("on_chain")
    per = flagged.groupBy("chain_id").agg(
        F.min("block_number").alias("first"), F.max("block_number").alias("last"),
        F.count("*").alias("b_rows"),
        F.min(F.when(unknown, F.col("block_number"))).alias("d"),
        F.min_by("parent_on_chain", F.when(unknown, F.col("block_number"))).alias("d_parent_known"),
    )
    # A round is bounded (one fetch round per chain), so its continuity is an ordered
    # window per chain rather than the join form used for whole link sets.
    breaks = (continuity_breaks(batch, ["chain_id"])
              .select("chain_id", F.when(F.col("continuous"), 0).otherwise(1).alias("n_breaks")))
    t = (chains.select("chain_id").distinct()
         .join(wb, "chain_id", "left").join(per, "chain_id", "left").join(breaks, "chain_id", "left"))
    head, tail, d = F.col("head"), F.col("tail"), F.col("d")
    verdict = (
        F.when(F.col("b_rows").isNull(), _verdict("Nothing"))
        .when(F.coalesce(F.col("n_breaks"), F.lit(0)) > 0, _verdict("Interrupted", head))
        .when(F.col("w_links").isNull(), _verdict("Ok", F.col("last")))
        .when(F.col("first") > head + 1, _verdict("Interrupted", head))
        .when(F.col("last") < tail, _verdict("ReorgTooDeep"))
        .when(d.isNull(), _verdict("Ok", head))
        .when(F.col("d_parent_known") & (d == head + 1), _verdict("Ok", F.col("last")))
        .when(F.col("d_parent_known") & (d <= head), _verdict("Reorg", d))
        .when(d <= tail + 1, _verdict("ReorgTooDeep"))
        .otherwise(_verdict("StepBack", d - 1))
    )
    return t.select("chain_id", verdict.alias("v")).select("chain_id", "v.verdict", "v.height")


def apply_merge(window: DataFrame, batch: DataFrame, verdicts: DataFrame, k: int = DEFAULT_WINDOW) -> DataFrame:
    """Next window per chain: Ok extends above head and trims to K; Reorg(d) cuts heights >= d."""
    wb = window.groupBy("chain_id").agg(F.max("block_number").alias("__head"))
    v = verdicts.select("chain_id", "verdict", F.col("height").alias("__d"))
    kept = (window.select("chain_id", "block_number", "block_hash").join(per_chain(v), "chain_id", "left")
            .where(~F.coalesce((F.col("verdict") == "Reorg") & (F.col("block_number") >= F.col("__d")), F.lit(False)))
            .select("chain_id", "block_number", "block_hash"))
    added = (batch.select("chain_id", "block_number", F.lower("block_hash").alias("block_hash"))
             .join(per_chain(v.where(F.col("verdict") == "Ok")), "chain_id")
             .join(per_chain(wb), "chain_id", "left")
             .where(F.col("__head").isNull() | (F.col("block_number") > F.col("__head")))
             .select("chain_id", "block_number", "block_hash"))
    merged = kept.unionByName(added)
    return rebuild_parents(retain_tail(merged, k))


def pending_ranges(chains: DataFrame, checkpoint_heads: DataFrame, chain_heads: DataFrame,
                   start: int = 0, stop: int | None = None) -> DataFrame:
    """Heights still to fetch per chain: checkpoint head + 1 (else ``start``) up to min(stop, chain head).

    A checkpoint head below ``start`` is an error, raised inside the job.
    """
    from_block = (F.when(F.col("ck_head").isNull(), F.lit(start))
                  .when(F.col("ck_head") < start,
                        F.raise_error(F.lit("checkpoint head is below the start height")).cast("bigint"))
                  .otherwise(F.col("ck_head") + 1))
    to_block = F.col("chain_head") if stop is None else F.when(F.col("chain_head").isNotNull(), F.least("chain_head", F.lit(stop)))
    res = (chains.select("chain_id").distinct()
           .join(per_chain(checkpoint_heads.select("chain_id", "ck_head")), "chain_id", "left")
           .join(per_chain(chain_heads.select("chain_id", "chain_head")), "chain_id", "left")
           .select("chain_id", from_block.cast("bigint").alias("from_block"), to_block.cast("bigint").alias("to_block")))
    return res.withColumn("n_pending", F.greatest(F.col("to_block") - F.col("from_block") + 1, F.lit(0)).cast("bigint"))


def fetch_slices(pending: DataFrame, batch: int = 5, task_limit: int = 30) -> DataFrame:
    """Half-open request slices of ``batch`` heights, ``task_limit`` slices per round.

    Rounds are generated first and spread over tasks; each round then expands
    to its slices, so a chain with a long backlog is not expanded in one task.
    """
    pending = pending.where(F.col("n_pending") > 0)
    n_slices = F.ceil(F.col("n_pending") / F.lit(batch)).cast("bigint")
    rounds = pending.select("chain_id", "from_block", "to_block", n_slices.alias("n_slices"),
                            F.explode(F.sequence(F.lit(0).cast("bigint"),
                                                 ((n_slices - 1) / task_limit).cast("bigint"))).alias("round"))
    rounds = rounds.repartition("chain_id", "round")
    first = F.col("round") * task_limit
    last = F.least(first + task_limit - 1, F.col("n_slices") - 1)
    slices = rounds.select("chain_id", "from_block", "to_block", "round",
                           F.explode(F.sequence(first, last)).alias("slice_index"))
    a = F.col("from_block") + F.col("slice_index") * batch
    return slices.select("chain_id", "slice_index", a.alias("slice_start"),
                         F.least(a + batch, F.col("to_block") + 1).alias("slice_end"), "round")
