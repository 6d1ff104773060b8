"""Follow a range of heights on every chain over streams of recorded replies.

One keyed stateful operator judges reply batches, picks each height's latest
full block, and publishes the linked run of blocks from the start of the range
upwards. It sees only links, some 200 bytes a block; transactions and logs go
straight to tables of their own, so a log that arrives after its block still
belongs to it. Everything the operator decides leaves it as rows of one stream:
published blocks, commit records, saved windows, quarantined batches, forks and
failures. Spark's file sink writes a micro-batch's rows all or not at all, and
the stream's checkpoint holds the state, so a restart goes on where it stopped.

A published block that a later reply replaces rolls the chain back to its height.
Heights wait until the block below them is there and is their parent. Where the
next block names another parent than the window's head, header-only replies tell
how far down the chain has changed; they are never published.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from chainweave.operators import archive as arc
from chainweave.operators.chain import DEFAULT_WINDOW
from chainweave.operators.normalize import log_fields, transaction_fields
from chainweave.operators.replies import pick_latest
from chainweave.sources.recorded import path_exists
from chainweave.streaming.reply_batches import PATIENCE_MS, Batch, Reply, ReplyBatches, reply_events, whole_numbers

BATCH, TASK_LIMIT = 5, 30  # heights a request asks for, requests a round makes
PARTITION_WIDTH = 100_000
NO_DATA_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"

NUMBERS = ["publish_seq", "block_number", "request_id", "first_block", "last_block"]
OUTPUT = ("kind string, chain_id bigint, publish_seq bigint, block_number bigint, block_hash string, parent_hash string, "
          "request_id bigint, first_block bigint, last_block bigint, reason string")


SETTINGS = ("start", "stop", "k", "round_size")  # not part of what a stream remembers


class ChainRange(ReplyBatches):
    """What is known of one chain's range: waiting batches, replies not yet settled, and the window."""

    def __init__(self, start: int, stop: int, k: int, round_size: int, saved: str | None = None) -> None:
        super().__init__()
        self.start, self.stop, self.k, self.round_size = start, stop, k, round_size
        self.blocks: dict[int, Reply] = {}  # height: latest full reply, from the window's tail upwards
        self.headers: dict[int, Reply] = {}  # the same for header-only replies
        self.tail, self.hashes, self.commits, self.failure = start, [], 0, None
        if saved:
            self.__dict__.update(json.loads(saved, object_hook=whole_numbers))
            self.blocks, self.headers = ({n: Reply(*reply) for n, reply in replies.items()} for replies in (self.blocks, self.headers))

    def saved(self) -> str:
        return json.dumps({name: value for name, value in self.__dict__.items() if name not in SETTINGS})

    def take(self, rows: list[dict], now: int) -> list[dict]:
        """Take in arrived events; batches that are whole now are judged, and what links is published."""
        return self._settle(self.completed(rows, now))

    def give_up(self, now: int, patience_ms: int) -> list[dict]:
        """Judge the batches that have waited too long by the rows there are."""
        return self._settle(self.overdue(now, patience_ms))

    def _settle(self, batches: list[Batch]) -> list[dict]:
        out, changed = [], set()
        for batch in batches:
            if batch.fault and batch.rows:
                out.append({"kind": "quarantine", "request_id": batch.request_id, "reason": batch.fault})
            if not batch.fault:
                changed |= {n for row in batch.rows if (n := self._replace(row)) is not None}
        return out + self._publish(changed)

    def _replace(self, row: dict) -> int | None:
        """Keep a reply if it is its height's latest; returns the height if a full block changed."""
        number, replies = row["block_number"], self.blocks if row["full"] else self.headers
        reply = Reply.of(row)
        if not max(self.start, self.tail) <= number <= self.stop or number in replies and replies[number] >= reply:
            return None
        replies[number] = reply
        return number if row["full"] else None

    def _publish(self, changed: set[int]) -> list[dict]:
        """Publish what links from the lowest changed height upwards."""
        head = self.tail + len(self.hashes) - 1
        changed = {n for n in changed if n == head + 1 or n <= head and self.blocks[n].block_hash != self.hashes[n - self.tail]}
        if self.failure or not changed:
            return []
        at = min(changed)
        if at == self.tail > self.start:
            self.failure = f"block {at} changed, and the window doesn't reach below it"
            return [{"kind": "failure", "block_number": at, "reason": self.failure}]
        run, hashes, fork = [], self.hashes[: at - self.tail], []
        while at + len(run) in self.blocks:
            reply = self.blocks[at + len(run)]
            if hashes and reply.parent_hash != hashes[-1]:
                fork = self._fork(hashes)
                break
            run.append(reply)
            hashes.append(reply.block_hash)
        if not run and at > head:
            return fork
        del self.hashes[at - self.tail :]
        return fork + [row for first in range(0, max(len(run), 1), self.round_size) for row in self._commit(at + first, run[first : first + self.round_size])]

    def _commit(self, first: int, round_: list[Reply]) -> list[dict]:
        """One round's blocks, its window and its commit record; an empty round only rolls back to ``first``."""
        self.commits += 1
        self.hashes += [reply.block_hash for reply in round_]
        above = max(len(self.hashes) - self.k, 0)
        for old in range(self.tail, self.tail + above):
            self.blocks.pop(old, None)
            self.headers.pop(old, None)
        self.tail, self.hashes = self.tail + above, self.hashes[above:]
        blocks = [{"kind": "block", "block_number": first + k, "block_hash": r.block_hash, "parent_hash": r.parent_hash, "request_id": r.request_id}
                  for k, r in enumerate(round_)]
        links = [{"kind": "link", "block_number": self.tail + k, "block_hash": h, "parent_hash": self.hashes[k - 1] if k else ""}
                 for k, h in enumerate(self.hashes)]
        commit = {"kind": "commit", "first_block": first, "last_block": first + len(round_) - 1}
        return [{**row, "commit": self.commits} for row in (*blocks, *links, commit)]

    def _fork(self, hashes: list[str]) -> list[dict]:
        """The lowest height of the window where the latest header names another block: fetch again from there."""
        for number, block_hash in enumerate(hashes, self.tail):
            header = self.headers.get(number)
            if header and header.block_hash != block_hash:
                return [{"kind": "fork", "block_number": number, "block_hash": header.block_hash, "parent_hash": header.parent_hash, "request_id": header.request_id}]
        return []


def _follower(ranges: dict[int, tuple[int, int]], k: int, round_size: int, patience_ms: int) -> Callable:
    def follow(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        chain_id, now = int(key[0]), state.getCurrentProcessingTimeMs()
        chain = ChainRange(*ranges.get(chain_id, (0, -1)), k, round_size, state.get[0] if state.exists else None)
        if state.hasTimedOut:
            rows = chain.give_up(now, patience_ms)
        else:
            rows = chain.take([row for frame in frames for row in frame.to_dict("records")], now)
        state.update((chain.saved(),))
        if chain.waiting:
            state.setTimeoutDuration(patience_ms)
        if rows:
            # Unique for chain ids below 2^32, and rising within a chain.
            out = pd.DataFrame([{**row, "chain_id": chain_id, "publish_seq": (row["commit"] << 32) + chain_id if "commit" in row else None} for row in rows])
            yield out.reindex(columns=[c.split()[0] for c in OUTPUT.split(", ")]).astype({c: "Int64" for c in NUMBERS})

    return follow


def follow_range(spark: SparkSession, rpc_blocks: DataFrame, rpc_transactions: DataFrame, rpc_logs: DataFrame, request_log: DataFrame,
                 ranges: dict[int, tuple[int, int]], store: str, checkpoint: str, k: int = DEFAULT_WINDOW, batch: int = BATCH,
                 task_limit: int = TASK_LIMIT, patience_ms: int = PATIENCE_MS, available_now: bool = True) -> None:
    """Publish ``ranges`` (chain: first and last height) from streams of replies into the new or known folder ``store``.

    Returns once the streams hold nothing new or, unless ``available_now``, once
    the last height of every range is published or its chain has failed. Called
    again with the same ``checkpoint``, it goes on with what has arrived since.
    """
    followed = reply_events(rpc_blocks, request_log).groupBy("chain_id").applyInPandasWithState(
        _follower(ranges, k, batch * task_limit, patience_ms), OUTPUT, "saved string", "append", GroupStateTimeout.ProcessingTimeTimeout)
    height = F.floor(F.col("block_number") / PARTITION_WIDTH).alias("block_partition")
    tables = {
        "followed": (followed, "kind"),
        "transactions": (transaction_fields(rpc_transactions).select("*", height), "block_partition"),
        "logs": (log_fields(rpc_logs.where("block_hash is not null")).select("*", height), "block_partition"),
    }
    # Batches without data serve timeouts, and with them a stream that should end never does.
    without_data = spark.conf.get(NO_DATA_BATCHES)
    spark.conf.set(NO_DATA_BATCHES, str(not available_now).lower())
    try:
        queries = [_start(df, f"{store}/{name}", f"{checkpoint}/{name}", key, available_now) for name, (df, key) in tables.items()]
    finally:
        spark.conf.set(NO_DATA_BATCHES, without_data)
    if not available_now:
        while all(q.isActive for q in queries) and not _finished(spark, store, ranges):
            queries[0].awaitTermination(5)
        for q in queries[1:]:
            q.processAllAvailable()
        for q in queries:
            q.stop()
    for q in queries:
        q.awaitTermination()


def _start(df: DataFrame, path: str, checkpoint: str, key: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.partitionBy(key).format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")).start()


def _finished(spark: SparkSession, store: str, ranges: dict[int, tuple[int, int]]) -> bool:
    if not path_exists(spark, f"{store}/followed/_spark_metadata/0"):
        return False
    heads = {r.chain_id: r.head for r in range_chain(spark, store).groupBy("chain_id").agg(F.max("block_number").alias("head")).collect()}
    failed = {r.chain_id for r in followed_rows(spark, store, "failure").collect()}
    return all(chain in failed or heads.get(chain) == stop for chain, (_, stop) in ranges.items())


def followed_rows(spark: SparkSession, store: str, kind: str) -> DataFrame:
    """One kind of the rows that were written: ``block``, ``commit``, ``link``, ``quarantine``, ``fork`` or ``failure``."""
    return spark.read.schema(OUTPUT).parquet(f"{store}/followed").where(F.col("kind") == kind).drop("kind")


def range_chain(spark: SparkSession, store: str) -> DataFrame:
    """The range's current chain: each published block that no later commit rolled back."""
    blocks, commits = followed_rows(spark, store, "block"), followed_rows(spark, store, "commit")
    return arc.canonical_chain(blocks.drop("first_block", "last_block", "reason"), commits).select(
        "chain_id", "block_number", "block_hash", "parent_hash", "publish_seq", "request_id")


def range_blocks(spark: SparkSession, store: str) -> DataFrame:
    """The current chain's blocks with the ``transactions`` of their reply and all their ``logs``, in order."""
    chain = range_chain(spark, store)
    transactions, logs = (spark.read.parquet(f"{store}/{name}").drop("block_partition") for name in ("transactions", "logs"))
    latest = pick_latest(logs, ["chain_id", "block_hash", "log_index"], ["fetched_at", "request_id"])

    def listed(rows: DataFrame, keys: list[str], order: str, name: str) -> DataFrame:
        entry = F.struct(order, F.struct(*[c for c in rows.columns if c not in ("provider", "fetched_at")]).alias("row"))
        return rows.groupBy(*keys).agg(F.array_sort(F.collect_list(entry)).alias(name))

    once = transactions.dropDuplicates(["chain_id", "request_id", "hash"])
    return (
        chain.join(listed(once, ["chain_id", "request_id", "block_hash"], "transaction_index", "transactions"), ["chain_id", "request_id", "block_hash"], "left")
        .join(listed(latest, ["chain_id", "block_hash"], "log_index", "logs"), ["chain_id", "block_hash"], "left")
        .select("chain_id", "block_number", "block_hash", "parent_hash", "publish_seq", F.col("transactions.row").alias("transactions"), F.col("logs.row").alias("logs"))
    )
