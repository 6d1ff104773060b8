"""Following a range of heights: the state of one chain, then the whole stream."""

from __future__ import annotations

import random

from made_replies import reply
from pyspark.sql import functions as F

from chainweave.plans import reports
from chainweave.sources.recorded import Tables, read_stream, read_table, table_path
from chainweave.streaming.follow_range import PATIENCE_MS, ChainRange, follow_range, followed_rows, range_blocks, range_chain

NAMES = ["rpc_blocks", "rpc_transactions", "rpc_logs", "request_log"]


def published(out, chain=None):
    """Apply commits to a table of height to hash."""
    chain = dict(chain or {})
    for commit in [r for r in out if r["kind"] == "commit"]:
        chain = {n: h for n, h in chain.items() if n < commit["first_block"]}
        chain |= {r["block_number"]: r["block_hash"] for r in out if r["kind"] == "block" and r["commit"] == commit["commit"]}
    return chain


def kinds(out):
    return [r["kind"] for r in out if r["kind"] not in ("block", "link")]


def test_a_reorg_rolls_back_to_the_fork_and_waits_for_missing_blocks():
    chain = ChainRange(1, 9, 200, 150)
    have = published(chain.take(reply(1, [(n, "a", "a") for n in range(1, 6)]), 0))
    assert have == {n: f"{n}a" for n in range(1, 6)}
    # The next block is on another branch; headers tell that it left the known one at 4, but publish nothing.
    assert kinds(chain.take(reply(2, [(4, "b", "a"), (5, "b", "b")], full=False), 0)) == []
    out = chain.take(reply(3, [(6, "b", "b")]), 0)
    assert kinds(out) == ["fork"] and out[0]["block_number"] == 4
    have = published(chain.take(reply(4, [(5, "b", "b")]), 0), have)
    assert have == {n: f"{n}a" for n in range(1, 5)}
    have = published(chain.take(reply(5, [(4, "b", "a")]), 0), have)
    assert have == {1: "1a", 2: "2a", 3: "3a", 4: "4b", 5: "5b", 6: "6b"}
    assert kinds(chain.take(reply(6, [(5, "a", "a")], at=1), 0)) == []  # an older reply changes nothing


def test_rounds_windows_and_a_reorg_below_the_window():
    chain = ChainRange(1, 30, 4, 3)
    out = chain.take(reply(1, [(n, "a", "a") for n in range(1, 9)]), 0)
    assert [(r["first_block"], r["last_block"]) for r in out if r["kind"] == "commit"] == [(1, 3), (4, 6), (7, 8)]
    last = [(r["block_number"], r["parent_hash"]) for r in out if r["kind"] == "link" and r["commit"] == 3]
    assert last == [(5, ""), (6, "5a"), (7, "6a"), (8, "7a")]
    assert set(chain.blocks) == {5, 6, 7, 8}
    assert kinds(chain.take(reply(2, [(5, "b", "b")]), 0)) == ["failure"]
    assert kinds(chain.take(reply(3, [(9, "a", "a")]), 0)) == []


def test_batches_are_judged_whole_and_once():
    chain = ChainRange(1, 9, 200, 150)
    *rows, request = reply(1, [(1, "a", "a"), (2, "a", "a")])
    assert chain.take(rows[:1], 0) == [] == chain.take([request], 0)
    assert len(published(chain.take(rows[1:], 0))) == 2
    bad = reply(2, [(3, "a", "a")]) + reply(3, [(3, "a", "a")], fault="undecodable element")
    assert kinds(chain.take(bad, 0)) == ["quarantine", "commit"]
    assert chain.take(bad, 0) == []
    assert chain.take(reply(4, [(4, "a", "a")], expected=2), 5) == [] == chain.give_up(PATIENCE_MS, PATIENCE_MS)
    assert kinds(chain.give_up(PATIENCE_MS + 5, PATIENCE_MS)) == ["commit"]


def test_order_of_arrival_and_restarts_change_nothing():
    batches = [reply(k, [(n, "a", "a") for n in range(k, k + 3)]) for k in range(1, 28, 3)]
    batches += [reply(100, [(20, "b", "a"), (21, "b", "b")]), *[reply(101, [(n, "b", "b") for n in range(22, 26)])] * 2]
    results = set()
    for seed in range(60):
        order, chain, have = random.Random(seed).sample(batches, len(batches)), ChainRange(1, 29, 200, 4), {}
        for batch in order:
            have = published(chain.take(batch, 0), have)
            chain = ChainRange(1, 29, 200, 4, chain.saved())
        results.add(tuple(sorted(have.items())))
    assert results == {tuple(sorted({**{n: f"{n}a" for n in range(1, 20)}, **{n: f"{n}b" for n in range(20, 26)}}.items()))}


def land(spark, source, landing, part, parts):
    for name in NAMES:
        rows = read_table(spark, source, name).where(F.abs(F.xxhash64("request_id")) % parts == part)
        rows.coalesce(1).write.mode("append").parquet(table_path(landing, name))


def test_the_stream_ends_at_stop_and_a_restart_gives_the_same_chain(spark, small, scratch):
    chosen = reports.chosen_links(Tables(spark, small)).select("chain_id", "block_number", "block_hash", "parent_hash").collect()
    ranges = {c: (min(r.block_number for r in chosen if r.chain_id == c), max(r.block_number for r in chosen if r.chain_id == c)) for c in {r.chain_id for r in chosen}}

    def follow(available_now):
        streams = [read_stream(spark, f"{scratch}/landing", name, 1) for name in NAMES]
        follow_range(spark, *streams, ranges=ranges, store=f"{scratch}/store", checkpoint=f"{scratch}/ck", available_now=available_now)

    land(spark, small, f"{scratch}/landing", 0, 2)
    follow(True)
    land(spark, small, f"{scratch}/landing", 1, 2)
    follow(False)
    got = range_chain(spark, f"{scratch}/store").select("chain_id", "block_number", "block_hash", "parent_hash").collect()
    assert sorted(got) == sorted(chosen)
    bad = [r.request_id for r in followed_rows(spark, f"{scratch}/store", "quarantine").collect()]
    assert sorted(bad) == sorted(r.request_id for r in reports.quarantined_batches(spark, small).collect())

    # Every block has all the transactions and logs that the reports attach to it.
    blocks = range_blocks(spark, f"{scratch}/store").selectExpr("block_hash", "coalesce(size(transactions), 0) n", "coalesce(size(logs), 0) l").collect()
    logs = {r.block_hash: r.n_logs for r in reports.assemble_blocks(spark, small).collect()}
    listed = {r.block_hash: len(r.transactions) for r in reports.scan_blocks(spark, small).collect()}
    assert {r.block_hash: r.n for r in blocks} == listed
    assert {r.block_hash: r.l for r in blocks} == {h: logs[h] for h in listed}
