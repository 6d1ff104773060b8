"""Which heights to fetch again after a run, and why."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainweave.functions.hexcodec import hex_to_long
from chainweave.operators.archive import archive_gaps
from chainweave.operators.normalize import good_log_rows
from chainweave.operators.quality import chain_heads, classified_requests
from chainweave.operators.replies import pick_latest


def equal_runs(rows: DataFrame, height: str, keys: list[str]) -> DataFrame:
    """Maximal runs of consecutive heights with equal ``keys``: the keys, ``first_block`` and ``last_block``.

    Joins with the neighbour below and above find the ends of the runs, wherever
    tasks divide them; only the ends are ordered.
    """
    here = rows.select(*keys, F.col(height).alias("at")).distinct()
    ends = []
    for name, step in (("first_block", 1), ("last_block", -1)):
        edge = here.join(here.withColumn("at", F.col("at") + step), [*keys, "at"], "left_anti")
        ends.append(edge.select(*keys, F.col("at").alias(name), F.row_number().over(Window.partitionBy(*keys).orderBy("at")).alias("run")))
    return ends[0].join(ends[1], [*keys, "run"]).drop("run")


def log_replies(request_log: DataFrame) -> DataFrame:
    """The latest log request that served each height: ``chain_id``, ``block_number`` and ``request_id``."""
    served = classified_requests(request_log).where("not failed and method = 'eth_getLogs' and first_block <= last_block")
    heights = served.select("chain_id", "request_id", "started_at", F.explode(F.sequence("first_block", "last_block")).alias("block_number"))
    return pick_latest(heights, ["chain_id", "block_number"], ["started_at", "request_id"]).select("chain_id", "block_number", "request_id")


def _true(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False))


def block_faults(chosen: DataFrame, rpc_transactions: DataFrame, rpc_logs: DataFrame, request_log: DataFrame) -> DataFrame:
    """Chosen blocks with the sorted ``reasons`` to fetch them again, none if sound."""
    blocks = chosen.select(
        "chain_id", "block_number", "request_id", F.lower("hash").alias("hash"), F.lower("parent_hash").alias("parent"),
        F.expr("logs_bloom rlike '^0x.*[1-9a-fA-F]'").alias("bloom"), "transactions")
    below = blocks.select("chain_id", (F.col("block_number") + 1).alias("block_number"), F.col("hash").alias("below"))

    reply = log_replies(request_log)
    named = rpc_logs.select("request_id", "chain_id", hex_to_long("block_number").alias("block_number"), F.lower("block_hash").alias("hash")).where("hash is not null")
    other = (named.join(reply, ["chain_id", "block_number", "request_id"], "left_semi").distinct()
             .join(blocks.select("chain_id", "block_number", F.col("hash").alias("chosen")), ["chain_id", "block_number"])
             .where("hash <> chosen").select("chain_id", "block_number", F.lit(True).alias("other")).distinct())
    attached = good_log_rows(rpc_logs, request_log).select("chain_id", F.lower("block_hash").alias("hash"), F.lit(True).alias("attached")).distinct()

    listed = blocks.select("chain_id", "block_number", "request_id", F.explode("transactions").alias("tx")).where("tx is not null")
    held = rpc_transactions.select("request_id", F.lower("hash").alias("tx")).distinct()
    lost = listed.withColumn("tx", F.lower("tx")).join(held, ["request_id", "tx"], "left_anti").select(
        "chain_id", "block_number", F.lit(True).alias("lost")).distinct()

    at = ["chain_id", "block_number"]
    known = (blocks.join(below, at, "left").join(reply.select(*at, F.lit(True).alias("served")), at, "left").join(other, at, "left")
             .join(lost, at, "left").join(attached, ["chain_id", "hash"], "left"))
    reasons = {
        "fork_logs": _true(F.col("other")), "lost_logs": _true(F.col("bloom")) & F.col("attached").isNull(),
        "lost_transactions": _true(F.col("lost")), "no_log_reply": F.col("served").isNull(), "unlinked": _true(F.col("parent") != F.col("below")),
    }
    return known.select(*at, F.array_compact(F.array(*(F.when(c, name) for name, c in reasons.items()))).alias("reasons"))


def refetch_plan(chosen: DataFrame, rpc_transactions: DataFrame, rpc_logs: DataFrame, request_log: DataFrame) -> DataFrame:
    """Maximal runs of heights to fetch again, with the reasons that all of a run's heights share.

    Heights run from a chain's lowest chosen block to its highest or, if higher,
    the head that providers report. Missing heights come from the blocks around
    them, so a long gap is never listed height by height.
    """
    faults = equal_runs(block_faults(chosen, rpc_transactions, rpc_logs, request_log).where("size(reasons) > 0"), "block_number", ["chain_id", "reasons"])
    gaps = archive_gaps(chosen).select("chain_id", F.col("gap_start").alias("first_block"), F.col("gap_end").alias("last_block"))
    tops = chosen.groupBy("chain_id").agg(F.max("block_number").alias("top")).join(chain_heads(request_log), "chain_id").where("chain_head > top")
    ahead = tops.select("chain_id", (F.col("top") + 1).alias("first_block"), F.col("chain_head").alias("last_block"))
    missing = gaps.unionByName(ahead).withColumn("reasons", F.array(F.lit("missing")))
    return faults.unionByName(missing).select("chain_id", "first_block", "last_block", "reasons")
