"""Tracking reorgs: one chain's state on made-up batches, then the stream over recorded replies."""

from __future__ import annotations

import random

from made_replies import reply
from pyspark.sql import functions as F

from chainweave.plans import reports
from chainweave.sources.recorded import Tables, read_stream, read_table, table_path
from chainweave.streaming import reorgs
from chainweave.streaming.reply_batches import reply_events


def saved(first, last):
    """A saved window made up for the test."""
    return [{**row, "request_id": reorgs.SAVED_LINK} for row in reply(0, [(n, "a", "a") for n in range(first, last + 1)])[:-1]]


def verdicts(out):
    return [(r["verdict"], r["height"], r["window_head"]) for r in out if r["kind"] == "verdict"]


def released(out):
    return [r["block_hash"] for r in out if r["kind"] == "block"]


def test_blocks_are_held_back_until_they_fit():
    chain = reorgs.ReorgTracker(5)
    assert chain.take(saved(0, 4), 0) == []
    out = chain.take(reply(1, [(5, "a", "a"), (6, "a", "a")]), 0)
    assert verdicts(out) == [("Ok", 6, 6)] and released(out) == ["5a", "6a"]
    out = chain.take(reply(2, [(8, "a", "a"), (9, "a", "a")]), 0)
    assert verdicts(out) == [("Interrupted", 6, 6)] and released(out) == []
    out = chain.take(reply(3, [(7, "a", "a")]), 0)
    assert verdicts(out) == [("Ok", 7, 9)] and released(out) == ["7a", "8a", "9a"]
    # Another branch: its upper part comes first and waits for the fork.
    out = chain.take(reply(4, [(9, "b", "b"), (10, "b", "b")]), 0)
    assert verdicts(out) == [("StepBack", 8, 9)] and released(out) == []
    out = chain.take(reply(5, [(8, "b", "a")]), 0)
    assert verdicts(out) == [("Reorg", 8, 7), ("Ok", 8, 10)] and released(out) == ["8b", "9b", "10b"]
    assert verdicts(chain.take(reply(6, [(2, "c", "c")]), 0)) == [("ReorgTooDeep", None, 10)]
    # A reply fetched before the one that was released doesn't bring its block back.
    out = chain.take(reply(7, [(8, "a", "a"), (9, "a", "a")], at=1), 0)
    assert verdicts(out) == [("Ok", 10, 10)] and released(out) == []


def test_only_whole_good_batches_are_judged():
    chain = reorgs.ReorgTracker(5)
    *rows, request = reply(1, [(1, "a", "a"), (2, "a", "a")])
    assert chain.take(rows[:1], 0) == chain.take([request], 0) == []
    assert released(chain.take(rows[1:], 0)) == ["1a", "2a"]
    assert chain.take([*rows, request], 0) == []
    assert chain.take(reply(2, [(3, "a", "a")], fault="undecodable element"), 0) == []
    assert chain.take(reply(3, [(3, "a", "a")], full=False), 0) == []
    assert chain.take(reply(4, [(3, "a", "a")], expected=2), 0, 10) == []
    assert released(chain.take([], 10, 10)) == ["3a"]


def test_order_of_arrival_and_restarts_change_nothing():
    batches = [reply(k, [(n, "a", "a") for n in range(k, k + 3)]) for k in range(1, 28, 3)]
    batches += [reply(100, [(20, "b", "a"), (21, "b", "b")]), *[reply(101, [(n, "b", "b") for n in range(22, 26)])] * 2]
    want = [f"{n}a" for n in range(20)] + [f"{n}b" for n in range(20, 26)]
    for seed in range(60):
        chain = reorgs.ReorgTracker(200)
        chain.take(saved(0, 0), 0)
        current = {0: "0a"}
        for batch in random.Random(seed).sample(batches, len(batches)):
            for row in chain.take(batch, 0):
                if row["kind"] == "block":
                    current = {n: h for n, h in current.items() if n < row["block_number"]} | {row["block_number"]: row["block_hash"]}
            chain = reorgs.ReorgTracker(200, chain.saved())
        assert list(current.values()) == want, seed


def test_the_stream_releases_the_chosen_blocks(spark, small, scratch):
    for part in range(3):
        for name in ("rpc_blocks", "request_log"):
            rows = read_table(spark, small, name).where(F.abs(F.xxhash64("request_id")) % 3 == part)
            rows.coalesce(1).write.mode("append").parquet(table_path(f"{scratch}/landing", name))
    chosen = reports.chosen_links(Tables(spark, small))
    lowest = chosen.groupBy("chain_id").agg(F.min_by(F.struct("block_number", "block_hash", "parent_hash"), "block_number").alias("l")).select("chain_id", "l.*")
    window = reorgs.saved_link_events(lowest)
    window.coalesce(1).write.parquet(f"{scratch}/window")
    events = spark.readStream.schema(window.schema).parquet(f"{scratch}/window").unionByName(
        reply_events(*[read_stream(spark, f"{scratch}/landing", name, 1) for name in ("rpc_blocks", "request_log")]))
    query = (reorgs.track_reorgs(events, k=10**6).writeStream.format("parquet").option("path", f"{scratch}/tracked")
             .option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start())
    query.awaitTermination()

    tracked = spark.read.schema(reorgs.OUTPUT).parquet(f"{scratch}/tracked")
    judged = {r.request_id for r in tracked.where("kind = 'verdict'").collect()}
    assert judged == {r.request_id for r in reports.preview_sink(spark, small).collect()}
    current = {(r.chain_id, r.block_number): r.block_hash for r in lowest.collect()}
    for r in tracked.where("kind = 'block'").orderBy("round", "block_number").collect():
        current = {(c, n): h for (c, n), h in current.items() if c != r.chain_id or n < r.block_number} | {(r.chain_id, r.block_number): r.block_hash}
    assert current == {(r.chain_id, r.block_number): r.block_hash for r in chosen.collect()}
