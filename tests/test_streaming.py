"""Streaming jobs driven by landing folders that the tests fill slice by slice."""

from __future__ import annotations

from pyspark.sql import functions as F

from chainweave.plans import reports
from chainweave.sources.recorded import Tables, read_stream, read_table, table_path
from chainweave.streaming import follow, metrics, release
from chainweave.streaming.epochs import EpochStore


def land(df, landing, name):
    df.coalesce(1).write.mode("append").parquet(table_path(landing, name))


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_batches_split_across_micro_batches_are_released_whole(spark, small, scratch):
    blocks = read_table(spark, small, "rpc_blocks").withColumn("__i", F.monotonically_increasing_id())
    requests = read_table(spark, small, "request_log")
    landing, out, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"
    # Rows of one batch land in different files; every request row lands after its rows.
    land(blocks.where(F.col("requested_block") % 2 == 0).drop("__i"), landing, "rpc_blocks")
    land(requests.limit(0), landing, "request_log")

    def start():
        return release.quarantine_job(spark, read_stream(spark, landing, "rpc_blocks", 1),
                                      read_stream(spark, landing, "request_log", 1), out, ck)

    run(start())
    assert release.released_rows(spark, out).count() == 0  # nothing is complete yet
    land(blocks.where(F.col("requested_block") % 2 == 1).drop("__i"), landing, "rpc_blocks")
    land(requests, landing, "request_log")
    run(start())  # restart from the same stream checkpoint
    got = sorted(tuple(r) for r in release.released_rows(spark, out)
                 .select("request_id", "requested_block", "chain_id", "block_number", "block_hash").collect())
    want = sorted(tuple(r) for r in reports.unpack_responses(spark, small).collect())
    assert got == want
    bad = {r.request_id for r in release.quarantined_batches(spark, out).collect()}
    assert bad == {r.request_id for r in reports.quarantined_batches(spark, small).collect()}


def test_batch_without_a_result_count_waits_for_all_its_heights(spark, small, scratch):
    good = reports.unpack_responses(spark, small).groupBy("request_id").count().where("count > 1").first().request_id
    blocks = read_table(spark, small, "rpc_blocks").where(F.col("request_id") == good)
    requests = read_table(spark, small, "request_log").where(F.col("request_id") == good).withColumn("n_results", F.lit(None).cast("int"))
    first = blocks.agg(F.min("requested_block")).first()[0]
    none = blocks.limit(0), requests.limit(0)
    released, _, rows, reqs = release.release_step(blocks.where(F.col("requested_block") == first), requests, *none)
    assert released.count() == 0
    released, _, rows, _ = release.release_step(blocks.where(F.col("requested_block") > first), requests, rows, reqs)
    assert released.count() == blocks.count() and rows.count() == 0


def test_following_quarantines_each_bad_batch_once(spark, small, scratch):
    names, landing = ("rpc_blocks", "rpc_transactions", "rpc_logs", "request_log"), f"{scratch}/landing"
    for part in range(3):
        for name in names:
            land(read_table(spark, small, name).where(F.abs(F.xxhash64("request_id")) % 3 == part), landing, name)
    run(follow.follow_job(spark, *[read_stream(spark, landing, n, 1) for n in names], f"{scratch}/store", f"{scratch}/state", f"{scratch}/ck"))
    written = EpochStore(spark, f"{scratch}/state", final="request_log").read("quarantine", release.QUARANTINE_SCHEMA)
    assert sorted(r.request_id for r in written.collect()) == sorted(r.request_id for r in reports.quarantined_batches(spark, small).collect())


def test_live_request_counts_ignore_repeats_and_keep_late_rows(spark, small, scratch):
    requests = read_table(spark, small, "request_log")
    landing, out, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"
    ordered = requests.orderBy("logged_at")
    land(ordered.limit(40), landing, "request_log")
    run(metrics.request_metrics_job(spark, read_stream(spark, landing, "request_log", 1), out, ck))
    land(requests, landing, "request_log")  # every row again, plus the rest: repeats and late rows
    run(metrics.request_metrics_job(spark, read_stream(spark, landing, "request_log", 1), out, ck))
    got = sorted(tuple(r) for r in metrics.current_counts(spark, out).collect())
    assert got == sorted(tuple(r) for r in reports.request_counts(spark, small).collect())


def test_live_progress_matches_batch_figures(spark, small, scratch):
    landing, out, ck = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ck"
    for name in ("rpc_blocks", "request_log", "publish_log"):
        land(read_table(spark, small, name), landing, name)
    run(release.progress_job(spark, *[read_stream(spark, landing, n, 1) for n in
                                      ("rpc_blocks", "request_log", "publish_log")], out, ck))
    got = sorted(tuple(r) for r in release.current_progress(spark, out).collect())
    assert got == sorted(tuple(r) for r in reports.ingest_progress(spark, small).collect())
