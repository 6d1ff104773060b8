"""Read-only jobs over a folder of recorded tables.

Each function takes a session and the folder holding the tables and returns
a lazy DataFrame; nothing is collected to the driver. The shared building
blocks (good batches, chosen blocks, normalised records, the resolved
archive) are plain functions, so Catalyst sees one plan per job and prunes
columns and pushes filters into every scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainweave.operators import activity, addresses, audit, funds
from chainweave.operators import archive as arc
from chainweave.operators import assemble as asm
from chainweave.operators import chain as ch
from chainweave.operators import history, refetch
from chainweave.operators import normalize as nz
from chainweave.operators import quality as ql
from chainweave.operators import replies as rp
from chainweave.session import materialize, new_run_dir
from chainweave.sources.recorded import Tables, height_between

# ---- shared building blocks --------------------------------------------------


def good_rows(t: Tables) -> DataFrame:
    """Rows of good block batches, decoded height and lower-case hash added."""
    return rp.good_block_rows(t.rpc_blocks, t.request_log)


def chosen(t: Tables) -> DataFrame:
    """The chosen full reply per chain and height."""
    return rp.chosen_blocks(good_rows(t))


def chosen_links(t: Tables, lowest: dict[int, int] | None = None) -> DataFrame:
    """Links (height, hash, parent) of the chosen full replies, from each chain's ``lowest`` height up."""
    c = rp.chosen_blocks(rp.good_block_rows(t.rpc_blocks, t.request_log, lambda height: height_between(height, None, None, lowest)).select(
        "chain_id", "block_number", "block_hash", "parent_hash", "full", *rp.LATEST_ORDER))
    return c.select("chain_id", "block_number", "block_hash", F.lower("parent_hash").alias("parent_hash"))


def canonical(t: Tables) -> DataFrame:
    """The archive resolved to its current chain, all archive columns kept."""
    return arc.canonical_chain(t.block_archive, t.publish_log)


def committed(t: Tables) -> DataFrame:
    """Archive rows of committed publish attempts."""
    return arc.committed_rows(t.block_archive, t.publish_log)


def saved_window(t: Tables) -> DataFrame:
    """Latest committed window snapshot per chain."""
    snaps = t.saved_links.join(t.publish_log.select("chain_id", "publish_seq"), ["chain_id", "publish_seq"], "left_semi")
    latest = snaps.groupBy("chain_id").agg(F.max("publish_seq").alias("publish_seq"))
    return snaps.join(latest, ["chain_id", "publish_seq"], "left_semi")


def normalized_logs(t: Tables, columns: list[str] | None = None) -> DataFrame:
    """Normalised logs, optionally only some columns."""
    return nz.normalize_logs(t.rpc_logs, t.request_log, columns)


def normalized_transactions(t: Tables, columns: list[str] | None = None) -> DataFrame:
    """Normalised transactions, optionally only some columns."""
    return nz.normalize_transactions(t.rpc_transactions, good_rows(t), columns)


def normalized_headers(t: Tables, columns: list[str] | None = None) -> DataFrame:
    """Normalised headers, optionally only some columns."""
    return nz.normalize_headers(good_rows(t), columns)


# ---- replies ------------------------------------------------------------------


def unpack_responses(spark: SparkSession, root: str) -> DataFrame:
    """Rows of good block batches; bad batches are left to ``quarantined_batches``."""
    t = Tables(spark, root)
    return rp.unpack_responses(t.rpc_blocks, t.request_log)


def quarantined_batches(spark: SparkSession, root: str) -> DataFrame:
    """Bad block batches with their reason."""
    t = Tables(spark, root)
    return rp.quarantine(t.rpc_blocks, t.request_log)


def dedupe_responses(spark: SparkSession, root: str) -> DataFrame:
    """Chosen reply per chain and height, with how many copies and distinct hashes were fetched."""
    return rp.dedupe_responses(good_rows(Tables(spark, root)))


def concat_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Every row of good full batches, repeats kept; order is carried by height and request."""
    rows = good_rows(Tables(spark, root)).where(F.col("full"))
    return rows.select("request_id", "chain_id", "block_number", "block_hash")


def preview_sink(spark: SparkSession, root: str) -> DataFrame:
    """Dry run of the archive sink: size and height range of each good full batch; nothing is written."""
    return rp.preview_batches(good_rows(Tables(spark, root)))


def check_continuity(spark: SparkSession, root: str) -> DataFrame:
    """Per good full batch: whether it is consecutive and parent-linked, and where it first breaks."""
    rows = good_rows(Tables(spark, root)).where(F.col("full"))
    res = ch.continuity_breaks(rows.select("request_id", "chain_id", "block_number", "block_hash", "parent_hash"),
                               ["request_id", "chain_id"])
    return res.select("request_id", "chain_id", "first_block", "last_block", "n_blocks", "continuous", "first_break")


def provider_fork_disagreement(spark: SparkSession, root: str) -> DataFrame:
    """Heights where providers' good replies name different blocks."""
    return rp.fork_disagreement(good_rows(Tables(spark, root)))


def scan_headers(spark: SparkSession, root: str) -> DataFrame:
    """Latest good header-only reply per chain and height, for fork tracing."""
    hdr = rp.latest_headers(good_rows(Tables(spark, root)), full=False)
    return hdr.select("chain_id", "block_number", "block_hash", F.lower("parent_hash").alias("parent_hash"),
                      F.lit(0).alias("n_transactions"), F.lit(0).alias("n_logs"))


def rebuild_links(spark: SparkSession, root: str) -> DataFrame:
    """Header links with parents rebuilt from heights and hashes alone ('' where the height below is absent)."""
    return ch.rebuild_parents(scan_headers(spark, root).select("chain_id", "block_number", "block_hash"))


def scan_blocks(spark: SparkSession, root: str, start: int | None = None, stop: int | None = None) -> DataFrame:
    """Chosen full blocks in ``start..stop`` with their transaction hashes.

    The height bound is pushed to the scan of the block rows.
    """
    t = Tables(spark, root)
    rows = rp.good_block_rows(t.rpc_blocks, t.request_log, lambda height: height_between(height, start, stop))
    return asm.block_transactions(rp.chosen_blocks(rows), t.rpc_transactions)


def scan_logs(spark: SparkSession, root: str) -> DataFrame:
    """Logs of each height from the latest served log request covering it."""
    t = Tables(spark, root)
    return asm.scan_logs(t.rpc_logs, t.request_log)


# ---- normalisation ---------------------------------------------------------------


def normalize_headers(spark: SparkSession, root: str) -> DataFrame:
    """Typed headers with exact quantities and the archive's defaults, one per chain and block hash."""
    return normalized_headers(Tables(spark, root)).select(*nz.HEADER_COLUMNS)


def normalize_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Typed transactions with exact quantities and defaults, one per chain and hash."""
    return normalized_transactions(Tables(spark, root)).select(*nz.TRANSACTION_COLUMNS)


def normalize_access_lists(spark: SparkSession, root: str) -> DataFrame:
    """Access-list items per transaction, keeping absent and empty lists apart."""
    return nz.flatten_access_lists(normalized_transactions(Tables(spark, root), ["access_list"]))


def normalize_logs(spark: SparkSession, root: str) -> DataFrame:
    """Typed logs, one per chain, block hash and log index; pending logs dropped, removed logs kept."""
    return normalized_logs(Tables(spark, root)).select(*nz.LOG_COLUMNS)


def group_logs(spark: SparkSession, root: str) -> DataFrame:
    """Per log reply and block hash: row count and sorted log indexes, repeats kept."""
    t = Tables(spark, root)
    return asm.group_logs(t.rpc_logs, t.request_log)


def assemble_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Blocks of full replies with the logs whose block hash they carry."""
    t = Tables(spark, root)
    headers = normalized_headers(t, ["block_number", "full"]).where(F.col("full"))
    return asm.assemble_blocks(headers, normalized_logs(t, []))


def transaction_logs(spark: SparkSession, root: str) -> DataFrame:
    """Each transaction's logs and their count, zero included."""
    t = Tables(spark, root)
    return asm.transaction_logs(normalized_transactions(t, ["block_hash", "transaction_index"]),
                                normalized_logs(t, ["transaction_hash"]))


def block_value_totals(spark: SparkSession, root: str) -> DataFrame:
    """Exact total and largest transferred value per block."""
    return asm.block_value_totals(normalized_transactions(Tables(spark, root), ["block_hash", "block_number", "value"]))


def decode_quantities(spark: SparkSession, root: str) -> DataFrame:
    """Exact decimal and 64-bit views of transaction quantities, with a count of malformed fields."""
    return asm.decode_quantities(Tables(spark, root).rpc_transactions)


def canonicalize_hex(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct address string with its canonical lower-case form and validity."""
    t = Tables(spark, root)
    return asm.canonicalize_addresses(t.rpc_transactions, t.rpc_logs, t.rpc_blocks)


def off_chain_logs(spark: SparkSession, root: str) -> DataFrame:
    """Logs fetched from another fork than the chosen block at their height; those heights need refetching."""
    t = Tables(spark, root)
    return asm.off_chain_logs(normalized_logs(t, ["block_number"]), rp.dedupe_responses(good_rows(t)))


# ---- archive -----------------------------------------------------------------------


def canonical_chain(spark: SparkSession, root: str) -> DataFrame:
    """The archive resolved to the current chain: height, hashes, partition and sequence."""
    return canonical(Tables(spark, root)).select(*arc.CANONICAL_COLUMNS)


def committed_archive_rows(spark: SparkSession, root: str) -> DataFrame:
    """Archive rows of committed publish attempts, values unchanged."""
    return committed(Tables(spark, root)).select(
        "chain_id", "block_number", "block_partition", "hash", "parent_hash", "created_at", "publish_seq")


def to_links(spark: SparkSession, root: str) -> DataFrame:
    """Every archive row as a link with its sequence, orphans and uncommitted rows included."""
    return arc.to_links(Tables(spark, root).block_archive)


def flag_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Each committed archive row, flagged on or off the resolved chain."""
    t = Tables(spark, root)
    return arc.flag_orphans(committed(t), canonical(t))


def duplicate_heights(spark: SparkSession, root: str) -> DataFrame:
    """Heights written more than once, as replays or forks."""
    return arc.duplicate_heights(committed(Tables(spark, root)))


def orphaned_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Committed blocks off the resolved chain with the hash that replaced each."""
    t = Tables(spark, root)
    return arc.orphaned_blocks(committed(t), canonical(t))


def archive_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of heights missing inside each chain's resolved range."""
    return arc.archive_gaps(canonical(Tables(spark, root)))


def reorg_history(spark: SparkSession, root: str) -> DataFrame:
    """Every rollback in the commit history: fork height, depth and changed heights."""
    t = Tables(spark, root)
    return arc.reorg_history(t.publish_log, committed(t))


def range_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per commit record: heights, block/transaction/log totals and partitions touched."""
    t = Tables(spark, root)
    return arc.range_summary(t.block_archive, t.publish_log)


def partition_counts_after_reorg(spark: SparkSession, root: str) -> DataFrame:
    """Canonical blocks, transactions and logs per chain and archive partition."""
    return arc.partition_counts(canonical(Tables(spark, root)))


def decode_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Header fields, links and entry counts decoded from the resolved chain's payloads."""
    return arc.decode_summaries(canonical(Tables(spark, root)))


def canonical_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Transactions of the resolved chain decoded from payloads, in payload order."""
    return arc.canonical_transactions(canonical(Tables(spark, root))).drop("block_partition")


def canonical_logs(spark: SparkSession, root: str) -> DataFrame:
    """Logs of the resolved chain decoded from payloads."""
    return arc.canonical_logs(canonical(Tables(spark, root))).drop("block_partition")


def chain_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Tail, head and resume point of each chain's resolved links."""
    links = arc.to_links(canonical(Tables(spark, root)))
    return ch.chain_bounds(links)


def retain_tail(spark: SparkSession, root: str, k: int = ch.DEFAULT_WINDOW) -> DataFrame:
    """The K highest resolved links of each chain: the reorg window."""
    links = arc.to_links(canonical(Tables(spark, root))).drop("publish_seq")
    return ch.retain_tail(links, k)


# ---- checkpoint and merge --------------------------------------------------------------


def load_checkpoint(spark: SparkSession, root: str) -> DataFrame:
    """The latest committed window snapshot of each chain, in height order."""
    return saved_window(Tables(spark, root)).select("chain_id", "block_number", "block_hash", "parent_hash", "publish_seq")


def checkpoint_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Whether each chain's latest committed window agrees with the resolved archive."""
    t = Tables(spark, root)
    w = saved_window(t)
    c = canonical(t).select("chain_id", "block_number", F.col("hash").alias("__c"))
    head = w.groupBy("chain_id").agg(F.max("block_number").alias("head"))
    j = w.join(c, ["chain_id", "block_number"], "left").join(ch.per_chain(head), "chain_id")
    match = F.coalesce(F.lower("block_hash") == F.lower("__c"), F.lit(False))
    return (j.groupBy("chain_id", "head").agg(
        F.count("*").alias("n_links"), F.count_if(match).alias("n_matching"),
        F.bool_or(match & (F.col("block_number") == F.col("head"))).alias("head_matches"))
        .select("chain_id", "n_links", F.col("n_matching").cast("bigint").alias("n_matching"), "head", "head_matches",
                (F.col("n_matching") == F.col("n_links")).alias("consistent")))


def match_chain(spark: SparkSession, root: str) -> DataFrame:
    """Chosen blocks flagged as known to the committed window, and whether their parent is."""
    t = Tables(spark, root)
    res = ch.match_chain(chosen_links(t), saved_window(t))
    return res.select("chain_id", "block_number", "block_hash", "on_chain", "parent_on_chain")


def first_round(t: Tables, window: DataFrame, size: int = 5) -> DataFrame:
    """Chosen blocks at heights head + 1 .. head + size of each chain's window."""
    heads = window.groupBy("chain_id").agg(F.max("block_number").alias("__head"))
    next_heights = {r.chain_id: r["__head"] + 1 for r in heads.collect()}  # one row per chain
    return (chosen_links(t, next_heights).join(ch.per_chain(heads), "chain_id")
            .where(F.col("block_number") <= F.col("__head") + size)
            .drop("__head"))


def window_and_round(t: Tables) -> tuple[DataFrame, DataFrame]:
    """The committed window and the first resumed round, each materialised once.

    Both are small by construction (at most K links and one round per chain)
    and feed several branches of the merge plans, so they are checkpointed
    rather than recomputed in every branch.
    """
    w = materialize(saved_window(t).select("chain_id", "block_number", "block_hash", "parent_hash"))
    return w, materialize(first_round(t, w))


def merge_verdict(spark: SparkSession, root: str) -> DataFrame:
    """Merge verdict per chain for the first resumed round against the committed window."""
    t = Tables(spark, root)
    w, batch = window_and_round(t)
    return ch.merge_verdicts(w, batch, t.saved_links.select("chain_id"))


def apply_merge(spark: SparkSession, root: str, k: int = ch.DEFAULT_WINDOW) -> DataFrame:
    """The next window per chain after applying the merge verdict of the first resumed round."""
    t = Tables(spark, root)
    w, batch = window_and_round(t)
    verdicts = materialize(ch.merge_verdicts(w, batch, t.saved_links.select("chain_id")))
    return ch.apply_merge(w, batch, verdicts, k)


def recover_fork(spark: SparkSession, root: str) -> DataFrame:
    """Fork height, replaced and replacing hashes from header-only replies."""
    t = Tables(spark, root)
    w = saved_window(t)
    bounds = w.groupBy("chain_id").agg(F.min("block_number").alias("tail"), F.max("block_number").alias("head"))
    headers = rp.latest_headers(good_rows(t), full=False).select(
        "chain_id", "block_number", F.col("block_hash").alias("new_hash"))
    diff = (w.select("chain_id", "block_number", F.lower("block_hash").alias("old_hash"))
            .join(headers, ["chain_id", "block_number"])
            .where(F.col("old_hash") != F.col("new_hash")))
    fork = diff.groupBy("chain_id").agg(F.min_by(F.struct("block_number", "old_hash", "new_hash"), "block_number").alias("f"))
    return (fork.join(bounds, "chain_id")
            .select("chain_id", F.col("f.block_number").alias("fork_height"), "f.old_hash", "f.new_hash",
                    (F.col("head") - F.col("f.block_number") + 1).alias("depth"),
                    F.when(F.col("f.block_number") > F.col("tail") + 1, "Reorg").otherwise("ReorgTooDeep").alias("verdict")))


def pending_blocks(spark: SparkSession, root: str, start: int = 0, stop: int | None = None) -> DataFrame:
    """Per chain of the request log: heights still to fetch after the latest committed window."""
    t = Tables(spark, root)
    ck = saved_window(t).groupBy("chain_id").agg(F.max("block_number").alias("ck_head"))
    chains = rp.distinct_requests(t.request_log).select("chain_id")
    return ch.pending_ranges(chains, ck, ql.chain_heads(t.request_log), start, stop)


def plan_fetch_slices(spark: SparkSession, root: str, batch: int = 5, task_limit: int = 30) -> DataFrame:
    """Request slices and rounds for the pending heights of every chain."""
    return ch.fetch_slices(pending_blocks(spark, root), batch, task_limit)


# ---- provider health -------------------------------------------------------------------


def classify_failures(spark: SparkSession, root: str) -> DataFrame:
    """Failed requests with their error class."""
    return ql.classify_failures(Tables(spark, root).request_log)


def request_counts(spark: SparkSession, root: str) -> DataFrame:
    """Requests per provider, method, node type and status."""
    return ql.request_counts(Tables(spark, root).request_log)


def latency_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative latency buckets per request kind and for publishes."""
    t = Tables(spark, root)
    return ql.latency_histogram(t.request_log, t.publish_log)


def latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50, p90 and p99 latency of served requests per provider and method."""
    return ql.latency_quantiles(Tables(spark, root).request_log)


def provider_capabilities(spark: SparkSession, root: str) -> DataFrame:
    """Whether each configured provider served blocks, logs and its chain id."""
    t = Tables(spark, root)
    return ql.provider_capabilities(t.providers, t.request_log)


def chain_id_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Whether each chain's usable providers agree on one chain id, and who reports another."""
    t = Tables(spark, root)
    return ql.chain_id_agreement(t.providers, t.request_log)


def audit_providers(spark: SparkSession, root: str) -> DataFrame:
    """Providers checked against known per-transaction log counts; a mismatch rejects a provider."""
    t = Tables(spark, root)
    return ql.audit_providers(t.providers, t.log_expectations, t.request_log, t.rpc_logs, t.rpc_transactions)


def provider_error_rates(spark: SparkSession, root: str) -> DataFrame:
    """Failure rate, commonest error class and mean latency per provider and method."""
    return ql.provider_error_rates(Tables(spark, root).request_log)


def provider_lag(spark: SparkSession, root: str) -> DataFrame:
    """How far each provider's served blocks trail the chain head, and its null replies."""
    t = Tables(spark, root)
    return ql.provider_lag(t.providers, t.request_log, good_rows(t))


def ingest_progress(spark: SparkSession, root: str) -> DataFrame:
    """Start, target and head heights, downloaded and published progress per chain."""
    t = Tables(spark, root)
    return ql.ingest_progress(t.request_log, good_rows(t), t.publish_log)


def label_chains(spark: SparkSession, root: str) -> DataFrame:
    """Network name of every chain in the request log."""
    chains = rp.distinct_requests(Tables(spark, root).request_log).select("chain_id").distinct()
    return ql.label_chains(chains)


# ---- payloads and archive rows (read-only previews) -------------------------------


def encode_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Protobuf payload of every chosen block, as the archive would store it."""
    from chainweave.plans import ingest

    return ingest.encode_payloads(ingest.chosen_records(Tables(spark, root)))


def to_archive_rows(spark: SparkSession, root: str, width: int = 100_000) -> DataFrame:
    """Archive rows for the chosen blocks: one new batch per chain, sequences above all used ones."""
    from chainweave.plans import ingest

    records = ingest.chosen_records(Tables(spark, root))
    batched = ingest.assign_batches(records, ingest.next_sequence(spark, root))
    return ingest.to_archive_rows(batched, width).select(
        "chain_id", "block_number", "block_partition", "hash", "parent_hash", "block_data", "created_at", "publish_seq")


def canonical_transactions_table(spark: SparkSession, root: str) -> DataFrame:
    """Write the resolved chain's transactions as a table partitioned by block_partition; read it back."""
    path = f"{new_run_dir(spark, 'canonical-transactions')}/canonical_transactions.parquet"
    rows = arc.canonical_transactions(canonical(Tables(spark, root)))
    rows.write.partitionBy("block_partition").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).drop("block_partition")


def canonical_logs_table(spark: SparkSession, root: str) -> DataFrame:
    """Write the resolved chain's logs as a table partitioned by block_partition; read it back."""
    path = f"{new_run_dir(spark, 'canonical-logs')}/canonical_logs.parquet"
    rows = arc.canonical_logs(canonical(Tables(spark, root)))
    rows.write.partitionBy("block_partition").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).drop("block_partition")


def provider_health_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Hourly request volume, failures and latency per provider and method, to spot degrading endpoints."""
    return ql.provider_health_by_hour(Tables(spark, root).request_log)


def transaction_type_mix(spark: SparkSession, root: str) -> DataFrame:
    """Share of each transaction type per chain and archive partition of the resolved chain."""
    return arc.transaction_type_mix(canonical(Tables(spark, root)))


def address_value_flows(spark: SparkSession, root: str) -> DataFrame:
    """Exact native value each address sent and received on the resolved chain."""
    return activity.address_value_flows(canonical(Tables(spark, root)))


def fee_market_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Gas demand, base fees and burned fees per chain and hour of the resolved chain."""
    return activity.fee_market_by_hour(canonical(Tables(spark, root)))


def contract_events_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Events per contract, first topic and hour of the resolved chain."""
    return activity.contract_events_by_hour(canonical(Tables(spark, root)))


def archive_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """Blocks that each commit added to the current chain and took off it."""
    t = Tables(spark, root)
    return history.change_feed(t.block_archive, t.publish_log)


def refetch_plan(spark: SparkSession, root: str) -> DataFrame:
    """Runs of heights that must be fetched again, with the reasons."""
    t = Tables(spark, root)
    return refetch.refetch_plan(chosen(t), t.rpc_transactions, t.rpc_logs, t.request_log)


def reorged_transactions(spark: SparkSession, root: str) -> DataFrame:
    """What became of the transactions in blocks that a reorg replaced."""
    t = Tables(spark, root)
    return history.reorged_transactions(t.block_archive, t.publish_log)


def token_balances(spark: SparkSession, root: str) -> DataFrame:
    """Balance of each token for each holder on the resolved chain."""
    return activity.token_balances(canonical(Tables(spark, root)))


def address_index(spark: SparkSession, root: str) -> DataFrame:
    """Write the index of the resolved chain's transactions by address; read it back."""
    path = f"{new_run_dir(spark, 'address-index')}/address_index.parquet"
    addresses.write_address_index(canonical(Tables(spark, root)), path)
    return addresses.read_address_index(spark, path)


def archive_row_faults(spark: SparkSession, root: str) -> DataFrame:
    """Damaged archive rows: publish sequence, height and faults of each."""
    return audit.row_faults(Tables(spark, root).block_archive).where("size(faults) > 0").select("publish_seq", "chain_id", "block_number", "faults")


def audit_archive(spark: SparkSession, root: str) -> DataFrame:
    """Faults of every publish batch, committed or not."""
    t = Tables(spark, root)
    return audit.audit_batches(materialize(audit.row_faults(t.block_archive)), t.publish_log)


def trace_funds(spark: SparkSession, root: str) -> DataFrame:
    """Where money from the creators of contracts can have gone on the resolved chain."""
    rows = canonical(Tables(spark, root))
    return funds.trace_funds(rows, funds.contract_creators(rows))
