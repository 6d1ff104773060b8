"""Follow each chain's head from streams of recorded replies.

Every micro-batch stores its block, transaction, log and request rows once, judges
the block batches that are complete by now, and publishes the chosen blocks from each
chain's fork height upwards: new heights above the head extend the chain, a
changed block inside the window triggers a rollback to that height, and a change
at or below the window's tail stops the stream. Only the unbroken run of heights
from the fork is published; later heights wait until the gap is filled. Which
heights those are is found from links alone, so headers, transactions and logs of
waiting blocks are neither read nor written again.

Chains are independent: one whose blocks don't link yet is left out of the
micro-batch and named in its ``broken`` table, while the others are published.
Bad batches go to the ``quarantine`` table.

Publishing reads the store's committed window, so replaying a micro-batch
after a failure finds its blocks already published and writes nothing new.
The rows of an earlier micro-batch are read for as long as one of its requests
reaches the current window's tail, so what is read stays near the window's size
plus the backlog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chainweave.functions.hexcodec import hex_to_long
from chainweave.operators import chain as ch
from chainweave.operators import replies as rp
from chainweave.plans import ingest
from chainweave.streaming.epochs import EpochStore
from chainweave.streaming.release import complete_requests, part, tagged_union
from chainweave.session import materialize, store

TOPS = "attempt string, chain_id bigint, request_id bigint, top bigint"


def request_tops(arrived: DataFrame) -> DataFrame:
    """The highest height that each arrived request reaches, in the shape of ``TOPS``.

    A request without a readable height counts as high as its chain's highest.
    Head polls and the like say nothing about blocks and are left out.
    """
    heights = {"block": F.col("requested_block"), "transaction": hex_to_long("block_number"), "log": hex_to_long("block_number")}
    rows = part(arrived, "request").where("first_block is not null").select("chain_id", "request_id", F.col("last_block").alias("top"))
    for kind, height in heights.items():
        rows = rows.unionByName(part(arrived, kind).select("chain_id", "request_id", height.alias("top")))
    tops = rows.groupBy("chain_id", "request_id").agg(F.max("top").alias("top"))
    highest = tops.groupBy("chain_id").agg(F.max("top").alias("__highest"))
    return tops.join(ch.per_chain(highest), "chain_id").select("chain_id", "request_id", F.coalesce("top", "__highest").alias("top"))


def publishable_records(blocks: DataFrame, arrived: DataFrame, requests: DataFrame, window: DataFrame) -> DataFrame | None:
    """Block records of the heights that each chain can publish now, chosen among ``blocks``; None if there are none."""
    good = rp.good_block_rows(blocks, requests)
    chosen = rp.chosen_blocks(good.select("chain_id", "block_number", "block_hash", "parent_hash", "full", *rp.LATEST_ORDER))
    runs = ingest.open_runs(window, materialize(chosen.select("chain_id", "block_number", "block_hash"))).collect()  # a row per chain
    if not runs:
        return None
    open_chains = F.col("chain_id").isin([r.chain_id for r in runs])
    return store(ingest.records_from_replies(
        blocks.where(open_chains), part(arrived, "transaction"), part(arrived, "log"), requests.where(open_chains),
        lowest={r.chain_id: r.first for r in runs}, highest={r.chain_id: r.last for r in runs}), "records")


def follow_step(spark: SparkSession, batch: DataFrame, epoch: int, store_root: str, state: EpochStore,
                k: int = ch.DEFAULT_WINDOW) -> None:
    if state.is_complete(epoch):
        return
    target = state.new_attempt(epoch)
    arrivals, attempt = f"{state.root}/arrived", target.rsplit("=", 1)[1]
    batch.write.partitionBy("kind").parquet(f"{arrivals}/attempt={attempt}")
    earlier = state.read_latest("tops", TOPS, before=epoch)
    attempts = [r.attempt for r in earlier.select("attempt").distinct().collect()]  # micro-batches that still matter
    arrived = (spark.read.schema(batch.schema.add("attempt", "string")).option("basePath", arrivals)
               .parquet(*[f"{arrivals}/attempt={a}" for a in (*attempts, attempt)]))
    is_new = F.col("attempt") == attempt

    def replies(rows: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Block rows and requests, without repeats, and the requests that are complete."""
        blocks = part(rows, "block").dropDuplicates(["request_id", "requested_block"])
        requests = rp.distinct_requests(part(rows, "request"))
        return blocks, requests, complete_requests(blocks, requests)

    blocks, requests, ready = replies(arrived)
    requests, ready = materialize(requests), materialize(ready)
    ready_blocks = blocks.join(ready, "request_id", "left_semi")
    records = publishable_records(ready_blocks, arrived, requests, materialize(ingest.latest_window(spark, store_root)))
    broken: list[tuple[int, int]] = []
    while records is not None:
        try:
            linked = records.where(~F.col("chain_id").isin([c for c, _ in broken])) if broken else records
            ingest.repair_and_extend(spark, linked, store_root, k, contiguous_only=True)
            break
        except ingest.BrokenChain as e:
            broken.append((e.chain_id, e.block_number))  # wait for more replies of this chain

    tails = ingest.latest_window(spark, store_root).groupBy("chain_id").agg(F.min("block_number").alias("__tail"))
    tops = materialize(earlier.unionByName(request_tops(arrived.where(is_new)).withColumn("attempt", F.lit(attempt))))
    reached = (tops.groupBy("chain_id", "request_id").agg(F.max("top").alias("top")).join(ch.per_chain(tails), "chain_id", "left")
               .where("__tail is null or top is null or top >= __tail"))
    needed = tops.join(reached, ["chain_id", "request_id"], "left_semi").select("attempt").distinct()
    tops.join(F.broadcast(needed), "attempt", "left_semi").write.parquet(f"{target}/tops")
    judged = replies(arrived.where(~is_new))[2]  # in an earlier micro-batch
    rp.quarantine(ready_blocks.join(judged, "request_id", "left_anti"), requests).write.parquet(f"{target}/quarantine")
    spark.createDataFrame(broken, "chain_id bigint, block_number bigint").write.parquet(f"{target}/broken")
    part(arrived.where(is_new), "request").write.parquet(f"{target}/request_log")  # last: it marks the micro-batch complete


def follow_job(spark: SparkSession, blocks: DataFrame, transactions: DataFrame, logs: DataFrame,
               requests: DataFrame, store_root: str, state_root: str, checkpoint: str,
               k: int = ch.DEFAULT_WINDOW, available_now: bool = True) -> StreamingQuery:
    state = EpochStore(spark, state_root, final="request_log")
    events = tagged_union(block=blocks, transaction=transactions, log=logs, request=requests)
    writer = (events.writeStream
              .foreachBatch(lambda b, e: follow_step(spark, b, e, store_root, state, k))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="20 seconds")
    return writer.start()
