"""Backfills of several height ranges per chain into one store.

Each range has windows, commits and rows of its own, told apart by
``range_key`` (its ends, as in ``100_199``). An earlier range can thus be added
after a later one, every range resumes after its own head, and one that doesn't
link fails alone. All ranges go through the same few Spark jobs.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainweave import schemas
from chainweave.operators import chain as ch
from chainweave.plans import ingest
from chainweave.session import materialize, store
from chainweave.sources.recorded import Tables, table_path

RANGE = ["chain_id", "range_key"]
COUNTS = ["n_transactions", "n_logs"]
ARCHIVE = schemas.BLOCK_ARCHIVE.simpleString()[7:-1].replace(":", " ") + ", range_key string, n_transactions int, n_logs int"
COMMITS = schemas.PUBLISH_LOG.simpleString()[7:-1].replace(":", " ") + ", range_key string"
LINKS = schemas.SAVED_LINKS.simpleString()[7:-1].replace(":", " ") + ", range_key string"
FAILED = "chain_id bigint, range_key string, first_break bigint"


def _stored(spark: SparkSession, store_root: str, name: str, schema: str) -> DataFrame:
    if not ingest.table_exists(spark, store_root, name):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table_path(store_root, name))


def _append(df: DataFrame, store_root: str, name: str, *partitions: str) -> None:
    df.write.mode("append").partitionBy(*partitions).parquet(table_path(store_root, name))


def range_windows(spark: SparkSession, store_root: str) -> DataFrame:
    """The latest committed window of every range."""
    commits = _stored(spark, store_root, "publish_log", COMMITS)
    latest = commits.groupBy(*RANGE).agg(F.max("publish_seq").alias("publish_seq"))
    return _stored(spark, store_root, "saved_links", LINKS).join(F.broadcast(latest), [*RANGE, "publish_seq"], "left_semi")


def range_blocks(spark: SparkSession, store_root: str) -> DataFrame:
    """Every committed block of every range, with its payload and entry counts."""
    commits = _stored(spark, store_root, "publish_log", COMMITS).select(*RANGE, "publish_seq")
    return _stored(spark, store_root, "block_archive", ARCHIVE).join(commits, [*RANGE, "publish_seq"], "left_semi")


def failed_ranges(spark: SparkSession, store_root: str) -> DataFrame:
    """Ranges that failed, with the lowest height that isn't linked to the one below, once for each run."""
    return _stored(spark, store_root, "failed_ranges", FAILED)


def backfill_ranges(spark: SparkSession, replies_root: str, store_root: str, ranges: list[tuple[int, int, int]], k: int = ch.DEFAULT_WINDOW) -> DataFrame:
    """Ingest ranges (chain, first and last height) from recorded replies; returns this run's commit records.

    ``ranges`` is a list that an operator writes, so joins with it are broadcast;
    repeated and empty ranges are left out. Rows are written before their window,
    and that before the commit record that makes them visible.
    """
    started, t = time.time(), Tables(spark, replies_root)
    ranges = sorted({r for r in ranges if r[1] <= r[2]})
    if not ranges:
        return spark.createDataFrame([], COMMITS)
    wanted = F.broadcast(spark.createDataFrame(
        [(c, f"{a}_{b}", a, b) for c, a, b in ranges], "chain_id bigint, range_key string, first bigint, last bigint"))
    lowest, highest = min(a for _, a, _ in ranges), max(b for _, _, b in ranges)

    ingest.append_quarantine(
        spark, t.rpc_blocks.alias("r").join(wanted.alias("w"), F.expr("r.chain_id = w.chain_id and r.requested_block between w.first and w.last"), "left_semi"),
        t, store_root)
    heads = range_windows(spark, store_root).groupBy(*RANGE).agg(F.max("block_number").alias("head"))
    open_ranges = F.broadcast(wanted.join(heads, RANGE, "left").withColumn("from", F.coalesce(F.col("head") + 1, "first")))
    records = ingest.chosen_records(t, lowest, highest).join(open_ranges, "chain_id").where("block_number between from and last").drop("first", "last", "from", "head")
    records = store(records, "records")

    window = materialize(range_windows(spark, store_root))
    links = records.select(*RANGE, "block_number", "block_hash", "parent_hash")
    joined = window.join(links.select(*RANGE).distinct(), RANGE, "left_semi").select(*links.columns).unionByName(links)
    name = F.concat_ws("/", *RANGE)
    breaks = ch.linked_breaks(joined.withColumn("chain_id", name)).groupBy("chain_id").agg(F.min("block_number").alias("first_break"))
    failed = materialize(links.select(*RANGE).distinct().join(breaks.withColumnRenamed("chain_id", "name"), name == F.col("name")).select(*RANGE, "first_break"))
    _append(failed, store_root, "failed_ranges")

    batches = links.select(*RANGE).distinct().join(failed, RANGE, "left_anti")
    first_seq = ingest.reserve_sequences(spark, store_root, len(ranges))
    numbered = F.broadcast(materialize(batches.withColumn("publish_seq", F.lit(first_seq) + F.row_number().over(Window.orderBy(*RANGE)) - 1)))
    good = records.join(numbered, RANGE)
    counts = ingest.block_summary(good, extra=[*RANGE[1:], "publish_seq"]).select(*RANGE, "block_number", *COUNTS)
    rows = ingest.to_archive_rows(good.repartitionByRange("chain_id", "block_number"), extra=["range_key"]).join(counts, [*RANGE, "block_number"])
    _append(rows, store_root, "block_archive", "block_partition")

    kept = joined.select(F.struct(*RANGE).alias("chain_id"), "block_number", "block_hash")
    snapshot = ch.rebuild_parents(ch.retain_tail(kept, k)).select("chain_id.*", "block_number", "block_hash", "parent_hash").join(numbered, RANGE)
    _append(snapshot, store_root, "saved_links")
    commits = materialize(good.groupBy(*RANGE, "publish_seq").agg(
        F.min("block_number").alias("first_block"), F.max("block_number").alias("last_block"), F.count("*").alias("n_blocks"),
    ).withColumns({"duration_s": F.lit(time.time() - started), "ts": F.current_timestamp()}))
    _append(commits.coalesce(1), store_root, "publish_log")
    return commits
