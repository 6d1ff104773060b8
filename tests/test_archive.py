"""Archive jobs that decode payloads, and reorg resolution on built scenarios."""

from __future__ import annotations

import duckdb
from chainweave.operators import archive as arc
from chainweave.plans import reports
from chainweave.schemas import BLOCK_ARCHIVE, PUBLISH_LOG


def test_range_summary_counts_entries(spark, small):
    got = {r.publish_seq: r for r in reports.range_summary(spark, small).collect()}
    pl = duckdb.sql(f"SELECT publish_seq FROM read_parquet('{small}/publish_log.parquet')").fetchall()
    assert set(got) == {s for (s,) in pl}


def test_two_level_windows_match_plain_windows(spark):
    import random

    from pyspark.sql import Window
    from pyspark.sql import functions as F

    rnd = random.Random(3)
    rows, seq = [], 0
    for chain in (1, 2):
        for _ in range(40):
            seq += rnd.randint(1, 3)
            first = rnd.randint(0, 60)
            rows.append((seq, chain, first, first + rnd.randint(0, 9), 1, 1.0, None))
    log = spark.createDataFrame(rows, PUBLISH_LOG)
    plain_cut = log.select("chain_id", "publish_seq", F.min("first_block").over(
        Window.partitionBy("chain_id").orderBy("publish_seq").rowsBetween(1, Window.unboundedFollowing)).alias("cutoff"))
    plain_prev = log.select("chain_id", "publish_seq", F.lag("last_block").over(
        Window.partitionBy("chain_id").orderBy("publish_seq")).alias("prev_last"))
    for bucket in (1, 2, 5, 1000):
        assert sorted(arc.batch_cutoffs(log, bucket).collect()) == sorted(plain_cut.collect())
        got = arc.previous_commit_last_block(log, bucket).select("chain_id", "publish_seq", "prev_last")
        assert sorted(got.collect()) == sorted(plain_prev.collect())
