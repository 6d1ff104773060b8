"""Backfill, resume after a reorg, crash safety and the keyed canonical table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from chainweave.plans import reports, upsert
from chainweave.sources.recorded import Tables, read_archive, read_table, table_path


def copy_store(spark, root, target):
    for name in ("block_archive", "publish_log", "saved_links"):
        df = read_table(spark, root, name)
        w = df.write.partitionBy("block_partition") if name == "block_archive" else df.write
        w.parquet(table_path(target, name))
    return target


def links(df):
    return sorted((r.chain_id, r.block_number, r.hash, r.parent_hash) for r in
                  df.select("chain_id", "block_number", "hash", "parent_hash").collect())


def expected_resolution(spark, root):
    t = Tables(spark, root)
    canon = {(r.chain_id, r.block_number): (r.hash, r.parent_hash) for r in reports.canonical(t).collect()}
    window = reports.saved_window(t).collect()
    chosen = {(r.chain_id, r.block_number): (r.block_hash, r.parent_hash) for r in reports.chosen_links(t).collect()}
    out = {}
    for chain in {c for c, _ in canon}:
        w = {r.block_number: r.block_hash for r in window if r.chain_id == chain}
        tail, head = min(w), max(w)
        diff = [n for (c, n), (x, _) in chosen.items() if c == chain and n >= tail and n in w and w[n] != x]
        d = min(diff) if diff else head + 1
        top = max([n for c, n in chosen if c == chain] + [n for c, n in canon if c == chain])
        for n in range(min(n for c, n in canon if c == chain), top + 1):
            out[(chain, n)] = chosen[(chain, n)] if n >= d else canon[(chain, n)]
    return out


def test_archive_reads_prune_partitions(spark, small, scratch):
    store = copy_store(spark, small, f"{scratch}/store")
    df = read_archive(spark, store, 17_400_002, 17_400_005)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "block_partition" in plan.split("PartitionFilters")[1][:300]
    assert all(17_400_002 <= r.block_number <= 17_400_005 for r in df.collect())


def test_upsert_equals_canonical_and_is_idempotent(spark, small, scratch):
    t = Tables(spark, small)
    table = f"{scratch}/canonical_table"
    first = upsert.upsert_canonical(spark, table, t.block_archive, t.publish_log)
    want = links(reports.canonical(t))
    assert links(first) == want
    again = upsert.upsert_canonical(spark, table, t.block_archive, t.publish_log)
    assert links(again) == want
    # applying commits one at a time in sequence order gives the same table
    step_table = f"{scratch}/stepwise"
    for (seq,) in sorted(t.publish_log.select("publish_seq").collect()):
        upsert.upsert_canonical(spark, step_table, t.block_archive, t.publish_log.where(F.col("publish_seq") <= seq))
    assert links(upsert.read_table(spark, step_table)[0]) == want
