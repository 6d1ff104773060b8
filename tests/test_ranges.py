"""Several ranges in one store: each resumes, hides nothing of another, and fails alone."""

from __future__ import annotations

from pyspark.sql import functions as F

from chainweave.plans import reports
from chainweave.plans.ranges import backfill_ranges, failed_ranges, range_blocks, range_windows
from chainweave.sources.recorded import Tables, read_table, table_path


def rows(df, *drop):
    return sorted(tuple(r) for r in df.drop("block_data", "created_at", "publish_seq", *drop).collect())


def chosen_by_chain(spark, root):
    out = {}
    for r in reports.chosen_links(Tables(spark, root)).collect():
        out.setdefault(r.chain_id, []).append(r.block_number)
    return {c: sorted(n) for c, n in out.items()}


def test_a_range_resumes_and_a_broken_one_fails_alone(spark, small, scratch):
    heights = {c: n for c, n in chosen_by_chain(spark, small).items() if len(n) > 3}
    (broken, n), (sound, m) = list(heights.items())[:2]
    # A parent hash made up for the test breaks one chain above its third height.
    blocks = read_table(spark, small, "rpc_blocks").withColumn("parent_hash", F.when(
        (F.col("chain_id") == broken) & (F.col("requested_block") == n[2]) & F.col("parent_hash").isNotNull(), "0x" + "ab" * 32).otherwise(F.col("parent_hash")))
    replies, store = f"{scratch}/replies", f"{scratch}/store"
    for name in ("rpc_blocks", "rpc_transactions", "rpc_logs", "request_log"):
        df = blocks if name == "rpc_blocks" else read_table(spark, small, name)
        if name == "rpc_blocks":  # the sound chain's last height is not there yet
            df = df.where(~((F.col("chain_id") == sound) & (F.col("requested_block") == m[-1])))
        df.write.parquet(table_path(replies, name))
    wanted = [(broken, n[0], n[-1]), (broken, n[2], n[-1]), (sound, m[0], m[-1])]
    backfill_ranges(spark, replies, store, wanted)
    got = {(r.chain_id, r.range_key) for r in range_blocks(spark, store).select("chain_id", "range_key").distinct().collect()}
    assert got == {(broken, f"{n[2]}_{n[-1]}"), (sound, f"{m[0]}_{m[-1]}")}
    assert [tuple(r) for r in failed_ranges(spark, store).collect()] == [(broken, f"{n[0]}_{n[-1]}", n[2])]
    commits = backfill_ranges(spark, small, store, wanted[2:]).collect()
    assert [(r.chain_id, r.first_block, r.last_block) for r in commits] == [(sound, m[-1], m[-1])]
    assert range_windows(spark, store).where(F.col("chain_id") == sound).count() == len(m)
