"""Recorded block replies: batch validation, quarantine and reply selection.

A *batch* is every ``rpc_blocks`` row of one ``request_id``. One bad element
fails the whole batch, as a JSON-RPC batch reply with an error, a null or an
undecodable element fails in a client. Good batches are the only input of
every later step; bad ones go to a quarantine with a reason.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainweave.functions.hexcodec import hash_sql, hex_to_long, quantity_sql


def distinct_requests(request_log: DataFrame) -> DataFrame:
    """One row per ``request_id``; the log may hold identical copies of a row."""
    return request_log.dropDuplicates(["request_id"])


def element_is_valid() -> Column:
    """Whether one block element decodes: hashes are 32 bytes, quantities are hex."""
    checks = [hash_sql("hash"), hash_sql("parent_hash"), quantity_sql("number"), quantity_sql("gas_used"),
              quantity_sql("timestamp")]
    return F.expr(" AND ".join(checks))


def batch_verdicts(rpc_blocks: DataFrame, request_log: DataFrame) -> DataFrame:
    """One row per block batch: ``request_id, good, reason``.

    The element check is a partial aggregation per request, so only one small
    row per request and map task reaches the shuffle.
    """
    elements = rpc_blocks.groupBy("request_id").agg(
        F.bool_and(element_is_valid()).alias("elements_ok"),
        F.bool_or(F.col("hash").isNull() & F.col("number").isNull()).alias("has_null_element"),
    )
    requests = distinct_requests(request_log).select("request_id", "error_variant", "result_null")
    joined = elements.join(requests, "request_id", "left")
    reason = (
        F.when(F.col("result_null").isNull(), F.lit("no request record"))
        .when(F.col("error_variant").isNotNull(), F.concat(F.lit("request error: "), F.col("error_variant")))
        .when(F.col("result_null"), F.lit("null reply"))
        .when(F.col("has_null_element"), F.lit("null element"))
        .when(~F.col("elements_ok"), F.lit("undecodable element"))
    )
    return joined.select("request_id", reason.isNull().alias("good"), reason.alias("reason"))


def good_block_rows(rpc_blocks: DataFrame, request_log: DataFrame,
                    within: Callable[[Column], Column | None] = lambda height: None) -> DataFrame:
    """Rows of good batches with ``block_number`` decoded and ``block_hash`` in lower case.

    ``within`` bounds the heights. It reaches the scan of the rows; a batch is
    still judged whole, by its few narrow validity columns.
    """
    good = batch_verdicts(rpc_blocks, request_log).where("good").select("request_id")
    asked, decoded = within(F.col("requested_block")), within(F.col("block_number"))
    rows = (rpc_blocks if asked is None else rpc_blocks.where(asked)).join(good, "request_id", "left_semi").withColumns({
        "block_number": hex_to_long("number"),
        "block_hash": F.lower("hash"),
    })
    # Without coalesce, Spark merges both conditions into one that the scan can't use.
    return rows if decoded is None else rows.where(F.coalesce(decoded, F.lit(False)))


def quarantine(rpc_blocks: DataFrame, request_log: DataFrame) -> DataFrame:
    """Bad batches: ``request_id, chain_id, provider, n_rows, reason``."""
    bad = batch_verdicts(rpc_blocks, request_log).where(~F.col("good")).select("request_id", "reason")
    sizes = rpc_blocks.groupBy("request_id").agg(
        F.first("chain_id").alias("chain_id"), F.first("provider").alias("provider"), F.count("*").alias("n_rows"))
    return sizes.join(bad, "request_id")


def unpack_responses(rpc_blocks: DataFrame, request_log: DataFrame) -> DataFrame:
    """Rows of good batches, header-only and full alike."""
    return good_block_rows(rpc_blocks, request_log).select(
        "request_id", "requested_block", "chain_id", "block_number", "block_hash")


def _latest(order_cols: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in order_cols])


LATEST_ORDER = ["fetched_at", "request_id", "requested_block"]


def pick_latest(df: DataFrame, keys: list[str], order: list[str] = LATEST_ORDER) -> DataFrame:
    """Keep the row with the greatest ``order`` tuple per ``keys``.

    A ``max_by`` aggregate over a packed struct: Spark combines it map-side,
    so each task ships at most one candidate per key to the shuffle, and a
    hot key never gathers its copies in one task.
    """
    value_cols = [c for c in df.columns if c not in keys]
    packed = "struct(" + ", ".join(f"`{c}`" for c in value_cols) + ")"
    ordering = "struct(" + ", ".join(f"`{c}`" for c in order) + ")"
    return (
        df.groupBy(*keys)
        .agg(F.expr(f"max_by({packed}, {ordering}) AS __row"))
        .selectExpr(*[f"`{k}`" for k in keys], "__row.*")
    )


def chosen_blocks(good_rows: DataFrame) -> DataFrame:
    """One full reply per chain and height: latest ``fetched_at``, ties to the higher ``request_id``."""
    full = good_rows.where(F.col("full"))
    return pick_latest(full, ["chain_id", "block_number"])


def dedupe_responses(good_rows: DataFrame) -> DataFrame:
    """Chosen full reply per chain and height with the number of copies and distinct hashes."""
    full = good_rows.where(F.col("full"))
    return (
        full.groupBy("chain_id", "block_number")
        .agg(
            F.max_by(F.struct("request_id", "provider", "block_hash"), _latest(LATEST_ORDER)).alias("c"),
            F.count("*").alias("n_copies"),
            F.count_distinct("block_hash").alias("n_hashes"),
        )
        .select("chain_id", "block_number", "c.request_id", "c.provider", "c.block_hash", "n_copies", "n_hashes")
    )


def preview_batches(good_rows: DataFrame) -> DataFrame:
    """Dry run of the sink: size and height range of each good full batch."""
    return (
        good_rows.where(F.col("full"))
        .groupBy("request_id")
        .agg(
            F.first("chain_id").alias("chain_id"), F.first("provider").alias("provider"),
            F.count("*").alias("n_blocks"),
            F.min("block_number").alias("first_block"), F.max("block_number").alias("last_block"),
        )
    )


def latest_headers(good_rows: DataFrame, full: bool | None = None) -> DataFrame:
    """Header-only (``full=False``), full (``True``) or any good replies, latest per chain and height."""
    rows = good_rows if full is None else good_rows.where(F.col("full") == F.lit(full))
    return pick_latest(rows, ["chain_id", "block_number"])


def fork_disagreement(good_rows: DataFrame) -> DataFrame:
    """Heights where good replies name more than one block hash."""
    return (
        good_rows.groupBy("chain_id", "block_number")
        .agg(
            F.count_distinct("block_hash").alias("n_hashes"),
            F.array_sort(F.collect_set("block_hash")).alias("hashes"),
            F.array_sort(F.collect_set("provider")).alias("providers"),
        )
        .where(F.col("n_hashes") > 1)
    )
