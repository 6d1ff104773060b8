"""Streaming release of block batches, and live progress figures built on it.

Block rows and request-log rows arrive as two streams and a batch's rows can
be spread over several micro-batches. A batch is judged only once it is
complete: its request-log row has arrived and it has as many rows as the
reply had results, or as heights were asked for where that number is unknown. It is then released whole (good) or quarantined whole
(bad). Incomplete batches wait in a keyed pending table, carried from one
micro-batch to the next through ``EpochStore``; every step is a DataFrame
join or aggregation, so the pending table can be as large as the backlog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chainweave import schemas
from chainweave.functions.hexcodec import hex_to_long
from chainweave.operators import replies as rp
from chainweave.streaming.epochs import EpochStore

RELEASED_SCHEMA = (
    "request_id bigint, requested_block bigint, chain_id bigint, provider string, full boolean, "
    "fetched_at timestamp, block_number bigint, block_hash string"
)
QUARANTINE_SCHEMA = "request_id bigint, chain_id bigint, provider string, n_rows bigint, reason string"
PROGRESS_SCHEMA = (
    "chain_id bigint, start_block bigint, chain_head bigint, last_downloaded bigint, downloaded_blocks bigint, "
    "last_published_seq bigint, last_published bigint, published_blocks bigint"
)


def tagged_union(**streams: DataFrame) -> DataFrame:
    """One stream of ``kind`` plus one struct column per input; other structs are null."""
    parts = []
    for kind, df in streams.items():
        cols = [F.lit(kind).alias("kind")]
        for other, odf in streams.items():
            if other == kind:
                cols.append(F.struct(*[F.col(c) for c in df.columns]).alias(other))
            else:
                cols.append(F.lit(None).cast(odf.schema).alias(other))
        parts.append(df.select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def part(batch: DataFrame, kind: str) -> DataFrame:
    return batch.where(F.col("kind") == kind).select(f"{kind}.*")


def complete_requests(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Requests whose log row has arrived and whose rows all have."""
    counts = rows.groupBy("request_id").agg(F.count("*").alias("__n"))
    expected = F.coalesce("n_results", F.col("last_block") - F.col("first_block") + 1, F.lit(1))
    reqs = rp.distinct_requests(requests).select("request_id", expected.alias("__expected"))
    ready = counts.join(reqs, "request_id").where(F.col("__n") >= F.col("__expected"))
    return ready.select("request_id")


def release_step(new_rows: DataFrame, new_reqs: DataFrame, pending_rows: DataFrame, pending_reqs: DataFrame):
    """Judge every batch that became complete; returns released, quarantined, pending rows, pending requests."""
    rows = pending_rows.unionByName(new_rows).dropDuplicates(["request_id", "requested_block"])
    reqs = (pending_reqs.unionByName(new_reqs).where(F.col("method") == "eth_getBlockByNumber")
            .dropDuplicates(["request_id"]))
    ready = complete_requests(rows, reqs)
    ready_rows = rows.join(ready, "request_id", "left_semi")
    ready_reqs = reqs.join(ready, "request_id", "left_semi")
    released = rp.good_block_rows(ready_rows, ready_reqs).select(
        "request_id", "requested_block", "chain_id", "provider", "full", "fetched_at", "block_number", "block_hash")
    quarantined = rp.quarantine(ready_rows, ready_reqs)
    return (released, quarantined,
            rows.join(ready, "request_id", "left_anti"), reqs.join(ready, "request_id", "left_anti"))


def quarantine_job(spark: SparkSession, blocks: DataFrame, requests: DataFrame, out_root: str,
                   checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Release good batches and quarantine bad ones as the two streams advance."""
    store = EpochStore(spark, out_root, final="pending_requests")

    def step(batch: DataFrame, epoch: int) -> None:
        if store.is_complete(epoch):
            return
        batch = batch.persist()
        released, quarantined, p_rows, p_reqs = release_step(
            part(batch, "block"), part(batch, "request"),
            store.read_latest("pending_rows", schemas.RPC_BLOCKS, before=epoch),
            store.read_latest("pending_requests", schemas.REQUEST_LOG, before=epoch))
        target = store.new_attempt(epoch)
        released.write.parquet(f"{target}/released")
        quarantined.write.parquet(f"{target}/quarantine")
        p_rows.write.parquet(f"{target}/pending_rows")
        p_reqs.write.parquet(f"{target}/pending_requests")
        batch.unpersist()

    events = tagged_union(block=blocks, request=requests)
    writer = events.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="20 seconds")
    return writer.start()


def released_rows(spark: SparkSession, out_root: str) -> DataFrame:
    return EpochStore(spark, out_root, final="pending_requests").read("released", RELEASED_SCHEMA)


def quarantined_batches(spark: SparkSession, out_root: str) -> DataFrame:
    return EpochStore(spark, out_root, final="pending_requests").read("quarantine", QUARANTINE_SCHEMA)


def progress_contributions(released: DataFrame, requests: DataFrame, commits: DataFrame) -> DataFrame:
    """Per-chain partial figures of one micro-batch, in the shape of the progress table."""
    nul = F.lit(None).cast("bigint")
    heads = requests.select(
        "chain_id", nul.alias("start_block"),
        F.when((F.col("method") == "eth_blockNumber") & F.col("error_variant").isNull() & ~F.col("deadline_exceeded"),
               hex_to_long("result_hex")).alias("chain_head"),
        nul.alias("last_downloaded"), nul.alias("downloaded_blocks"),
        nul.alias("last_published_seq"), nul.alias("last_published"), nul.alias("published_blocks"))
    downloads = released.where(F.col("full")).select(
        "chain_id", nul.alias("start_block"), nul.alias("chain_head"),
        F.col("block_number").alias("last_downloaded"), F.lit(1).cast("bigint").alias("downloaded_blocks"),
        nul.alias("last_published_seq"), nul.alias("last_published"), nul.alias("published_blocks"))
    pubs = commits.select(
        "chain_id", F.col("first_block").alias("start_block"), nul.alias("chain_head"),
        nul.alias("last_downloaded"), nul.alias("downloaded_blocks"),
        F.col("publish_seq").alias("last_published_seq"), F.col("last_block").alias("last_published"),
        F.col("n_blocks").alias("published_blocks"))
    return heads.unionByName(downloads).unionByName(pubs)


def fold_progress(previous: DataFrame, contributions: DataFrame) -> DataFrame:
    """Merge partial figures: minimum start, maximum heads, summed counters, latest commit."""
    return (previous.unionByName(contributions).groupBy("chain_id").agg(
        F.min("start_block").alias("start_block"),
        F.max("chain_head").alias("chain_head"),
        F.max("last_downloaded").alias("last_downloaded"),
        F.sum("downloaded_blocks").cast("bigint").alias("downloaded_blocks"),
        F.max("last_published_seq").alias("last_published_seq"),
        F.max_by("last_published", "last_published_seq").alias("last_published"),
        F.sum("published_blocks").cast("bigint").alias("published_blocks"),
    ))


def progress_job(spark: SparkSession, blocks: DataFrame, requests: DataFrame, commits: DataFrame,
                 out_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Live ingest progress per chain from replies, the request log and commit records."""
    store = EpochStore(spark, out_root, final="progress")

    def step(batch: DataFrame, epoch: int) -> None:
        if store.is_complete(epoch):
            return
        batch = batch.persist()
        new_reqs = part(batch, "request")
        released, _, p_rows, p_reqs = release_step(
            part(batch, "block"), new_reqs,
            store.read_latest("pending_rows", schemas.RPC_BLOCKS, before=epoch),
            store.read_latest("pending_requests", schemas.REQUEST_LOG, before=epoch))
        prev = store.read_latest("progress", PROGRESS_SCHEMA, before=epoch)
        progress = fold_progress(prev, progress_contributions(released, new_reqs, part(batch, "commit")))
        target = store.new_attempt(epoch)
        p_rows.write.parquet(f"{target}/pending_rows")
        p_reqs.write.parquet(f"{target}/pending_requests")
        progress.write.parquet(f"{target}/progress")
        batch.unpersist()

    events = tagged_union(block=blocks, request=requests, commit=commits)
    writer = events.writeStream.foreachBatch(step).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="20 seconds")
    return writer.start()


def current_progress(spark: SparkSession, out_root: str) -> DataFrame:
    prog = EpochStore(spark, out_root, final="progress").read_latest("progress", PROGRESS_SCHEMA)
    return prog.select("chain_id", "start_block", "chain_head", "last_downloaded", "downloaded_blocks",
                       "last_published", "published_blocks")
