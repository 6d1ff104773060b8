"""Provider health and request telemetry from the request log.

The request log can hold identical copies of a row, so every figure counts
each ``request_id`` once. Failure classes follow an ordered rule list; the
first rule that matches wins and null fields never match.
"""

from __future__ import annotations

from itertools import chain as _chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainweave.functions.hexcodec import hex_to_long
from chainweave.operators.replies import distinct_requests

# Bucket upper bounds in seconds for latency histograms (the last is +Inf).
LATENCY_BOUNDS = [0.005, 0.01, 0.025, 0.05, 0.1, 0.25, 0.5, 1.0, 2.5, 5.0, 10.0, float("inf")]

# Network names by chain id; any other id is 'evm-unknown'.
NETWORK_NAMES = [
    (1, "ethereum"),
    (10, "optimism"),
    (56, "bsc"),
    (137, "polygon"),
    (250, "fantom"),
    (42161, "arbitrum"),
    (43114, "avalanche"),
]
UNKNOWN_NETWORK = "evm-unknown"


FAILURE_SQL = "(error_variant IS NOT NULL OR result_null OR deadline_exceeded)"

# Failure classes, first matching rule wins; a null field never matches.
ERROR_CLASS_SQL = """
CASE WHEN http_status = 429 THEN 'RateLimitExceeded'
     WHEN http_status BETWEEN 403 AND 503 OR error_variant = 'Unreachable' THEN 'ServerUnavailable'
     WHEN http_status = 400 OR rpc_code BETWEEN -32601 AND -32000 THEN 'UnsupportedRequest'
     WHEN error_variant = 'Decoder' THEN 'Serialization'
     WHEN error_variant = 'InvalidResponse' THEN 'BadData'
     WHEN result_null THEN 'DataNotFound'
     WHEN deadline_exceeded THEN 'Timeout'
     ELSE 'Unknown' END
"""


def is_failure() -> Column:
    """True for a request that failed: an error, a null reply or a missed deadline."""
    return F.expr(FAILURE_SQL)


def error_class() -> Column:
    """Ordered failure classes of a request row."""
    return F.expr(ERROR_CLASS_SQL)


def classified_requests(request_log: DataFrame) -> DataFrame:
    """Distinct requests with ``failed`` and ``status`` ('ok' or the error class)."""
    reqs = distinct_requests(request_log)
    return reqs.withColumns({
        "failed": is_failure(),
        "status": F.when(is_failure(), error_class()).otherwise(F.lit("ok")),
    })


def classify_failures(request_log: DataFrame) -> DataFrame:
    """Failed distinct requests with their error class."""
    return (classified_requests(request_log).where("failed")
            .select("request_id", "provider", "chain_id", "method", F.col("status").alias("error_class")))


def request_counts(request_log: DataFrame) -> DataFrame:
    """Distinct requests per provider, method, node type and status."""
    return (classified_requests(request_log)
            .groupBy("provider", "method", "node_type", "status")
            .agg(F.count("*").alias("n_requests")))


def latency_histogram(request_log: DataFrame, publish_log: DataFrame) -> DataFrame:
    """Cumulative latency buckets per request kind, plus one series for publishes."""
    durations = (distinct_requests(request_log).select("task_type", "duration_s")
                 .unionByName(publish_log.select(F.lit("publish").alias("task_type"), "duration_s")))
    aggs = [F.count_if(F.col("duration_s") <= F.lit(b)).alias(f"b{i}") for i, b in enumerate(LATENCY_BOUNDS)]
    per = durations.groupBy("task_type").agg(
        F.count("*").alias("total_count"), F.sum("duration_s").alias("total_sum"), *aggs)
    buckets = F.array(*[F.struct(F.lit(b).cast("double").alias("le"), F.col(f"b{i}").alias("cumulative_count"))
                        for i, b in enumerate(LATENCY_BOUNDS)])
    return (per.select("task_type", "total_count", "total_sum", F.explode(buckets).alias("x"))
            .select("task_type", "x.le", F.col("x.cumulative_count").cast("bigint").alias("cumulative_count"),
                    "total_count", "total_sum"))


def latency_quantiles(request_log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of served requests per provider and method.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across tasks, so a provider with a third of all requests costs no more
    memory than any other.
    """
    served = classified_requests(request_log).where(~F.col("failed"))
    q = F.percentile_approx("duration_s", [0.5, 0.9, 0.99], accuracy)
    return (served.groupBy("provider", "method")
            .agg(F.count("*").alias("n_requests"), q.alias("q"))
            .select("provider", "method", "n_requests",
                    F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def provider_capabilities(providers: DataFrame, request_log: DataFrame) -> DataFrame:
    """Per configured provider: served blocks (light), logs (archive), its chain id, and usability."""
    served = classified_requests(request_log).where(~F.col("failed"))
    caps = served.groupBy("provider").agg(
        F.bool_or(F.col("method") == "eth_getBlockByNumber").alias("light"),
        F.bool_or(F.col("method") == "eth_getLogs").alias("archive"),
        F.bool_or((F.col("method") == "eth_chainId") & F.col("result_hex").isNotNull()).alias("has_chain_id"),
    )
    f = F.lit(False)
    return (providers.select("provider", "chain_id").join(caps, "provider", "left")
            .select("provider", "chain_id",
                    F.coalesce("light", f).alias("light"), F.coalesce("archive", f).alias("archive"),
                    F.coalesce("has_chain_id", f).alias("has_chain_id"))
            .withColumn("usable", (F.col("light") | F.col("archive")) & F.col("has_chain_id")))


def chain_id_agreement(providers: DataFrame, request_log: DataFrame) -> DataFrame:
    """Per chain: usable providers, the ids they report, agreement, and providers reporting another id."""
    caps = provider_capabilities(providers, request_log)
    served = classified_requests(request_log).where(~F.col("failed") & (F.col("method") == "eth_chainId"))
    reported = (served.select("provider", hex_to_long("result_hex").alias("reported_id"))
                .where(F.col("reported_id").isNotNull()).distinct())
    per_provider = caps.join(reported, "provider", "left")
    per_chain = per_provider.groupBy("chain_id").agg(
        F.count_distinct(F.when(F.col("usable"), F.col("provider"))).alias("n_usable"),
        F.array_sort(F.collect_set(F.when(F.col("usable"), F.col("reported_id")))).alias("reported_ids"),
        F.array_sort(F.collect_set(F.when(F.col("reported_id") != F.col("chain_id"), F.col("provider")))).alias("mismatched_providers"),
    )
    agreed = ((F.col("n_usable") > 0) & (F.size("reported_ids") == 1)
              & (F.col("reported_ids")[0] == F.col("chain_id")))
    return per_chain.select("chain_id", "n_usable", "reported_ids", F.coalesce(agreed, F.lit(False)).alias("agreed"),
                            "mismatched_providers")


def provider_error_rates(request_log: DataFrame) -> DataFrame:
    """Per provider and method: failures, rate, commonest class (ties alphabetical) and mean latency."""
    reqs = classified_requests(request_log)
    per = reqs.groupBy("provider", "method").agg(
        F.count("*").alias("n_requests"),
        F.count_if("failed").alias("n_failures"),
        F.avg("duration_s").alias("mean_duration_s"),
    )
    by_class = (reqs.where("failed").groupBy("provider", "method", "status").agg(F.count("*").alias("n"))
                .groupBy("provider", "method")
                .agg(F.min_by("status", F.struct((-F.col("n")).alias("neg"), F.col("status").alias("s"))).alias("top_error_class")))
    return (per.join(by_class, ["provider", "method"], "left")
            .select("provider", "method", "n_requests", F.col("n_failures").cast("bigint").alias("n_failures"),
                    (F.col("n_failures") / F.col("n_requests")).alias("failure_rate"),
                    "top_error_class", "mean_duration_s"))


def chain_heads(request_log: DataFrame) -> DataFrame:
    """Highest reported head per chain from answered ``eth_blockNumber`` calls."""
    heads = distinct_requests(request_log).where(
        (F.col("method") == "eth_blockNumber") & F.col("error_variant").isNull() & ~F.col("deadline_exceeded"))
    return heads.groupBy("chain_id").agg(F.max(hex_to_long("result_hex")).alias("chain_head"))


def provider_lag(providers: DataFrame, request_log: DataFrame, good_rows: DataFrame) -> DataFrame:
    """Per configured provider: highest served height, chain head, lag and null replies."""
    served = (good_rows.where(F.col("full")).groupBy("provider")
              .agg(F.max("block_number").alias("served_head")))
    nulls = (distinct_requests(request_log).where(F.col("result_null"))
             .groupBy("provider").agg(F.count("*").alias("n_null_replies")))
    return (providers.select("provider", "chain_id")
            .join(served, "provider", "left").join(chain_heads(request_log), "chain_id", "left")
            .join(nulls, "provider", "left")
            .select("provider", "chain_id", "served_head", "chain_head",
                    (F.col("chain_head") - F.col("served_head")).alias("lag"),
                    F.coalesce("n_null_replies", F.lit(0).cast("bigint")).alias("n_null_replies")))


def ingest_progress(request_log: DataFrame, good_rows: DataFrame, publish_log: DataFrame) -> DataFrame:
    """Per chain: start, head, downloaded and published heights and totals; absent sources give nulls."""
    downloads = (good_rows.where(F.col("full")).groupBy("chain_id")
                 .agg(F.max("block_number").alias("last_downloaded"), F.count("*").alias("downloaded_blocks")))
    publishes = publish_log.groupBy("chain_id").agg(
        F.min("first_block").alias("start_block"),
        F.max_by("last_block", "publish_seq").alias("last_published"),
        F.sum("n_blocks").cast("bigint").alias("published_blocks"),
    )
    heads = chain_heads(request_log)
    chains = (distinct_requests(request_log).select("chain_id")
              .unionByName(good_rows.select("chain_id")).unionByName(publish_log.select("chain_id")).distinct())
    return (chains.join(publishes, "chain_id", "left").join(heads, "chain_id", "left")
            .join(downloads, "chain_id", "left")
            .select("chain_id", "start_block", "chain_head", "last_downloaded", "downloaded_blocks",
                    "last_published", "published_blocks"))


def label_chains(df: DataFrame, chain_col: str = "chain_id") -> DataFrame:
    """Add ``network``; the name table is a fixed literal map, evaluated in codegen."""
    names = F.create_map(*_chain.from_iterable((F.lit(i).cast("bigint"), F.lit(n)) for i, n in NETWORK_NAMES))
    return df.withColumn("network", F.coalesce(names[F.col(chain_col)], F.lit(UNKNOWN_NETWORK)))


HEIGHT_BIN = 1_000  # heights that requests and expectations are matched within


def audit_providers(providers: DataFrame, log_expectations: DataFrame, request_log: DataFrame,
                    rpc_logs: DataFrame, rpc_transactions: DataFrame) -> DataFrame:
    """Check each provider's served log counts against known per-transaction counts.

    Requests and expectations meet in bins of ``HEIGHT_BIN`` heights, so the range
    match is an equi-join that stays shuffled however many expectations there are.
    """
    exp = log_expectations.select("chain_id", F.lower("transaction_hash").alias("tx"), "expected_logs").distinct()
    heights = (rpc_transactions.select("chain_id", F.lower("hash").alias("tx"), hex_to_long("block_number").alias("h"))
               .join(exp.select("chain_id", "tx"), ["chain_id", "tx"], "left_semi")
               .where(F.col("h").isNotNull())
               .groupBy("chain_id", "tx").agg(F.min("h").alias("h")))
    exp_h = exp.join(heights, ["chain_id", "tx"]).withColumn("bin", F.expr(f"h div {HEIGHT_BIN}"))
    served = (classified_requests(request_log)
              .where(~F.col("failed") & (F.col("method") == "eth_getLogs"))
              .select("request_id", "provider", "chain_id", "first_block", "last_block"))
    bins = F.sequence(F.expr(f"first_block div {HEIGHT_BIN}"), F.expr(f"last_block div {HEIGHT_BIN}"))
    checks = (served.where("first_block <= last_block").withColumn("bin", F.explode(bins)).join(exp_h, ["chain_id", "bin"])
              .where("h between first_block and last_block").select("request_id", "provider", "chain_id", "tx", "expected_logs"))
    logs = rpc_logs.select("request_id", F.lower("transaction_hash").alias("tx"), hex_to_long("log_index").alias("log_index"))
    actual = (checks.join(logs, ["request_id", "tx"], "left")
              .groupBy("provider", "chain_id", "tx", "expected_logs")
              .agg(F.count_distinct("log_index").alias("actual")))
    per = actual.groupBy("provider").agg(
        F.count("*").alias("n_checked"),
        F.count_if(F.col("actual") != F.col("expected_logs")).alias("n_mismatched"),
    )
    any_served = served.groupBy("provider").agg(F.lit(True).alias("served_logs"))
    zero = F.lit(0).cast("bigint")
    return (providers.select("provider", "chain_id").join(per, "provider", "left").join(any_served, "provider", "left")
            .select("provider", "chain_id",
                    F.coalesce("n_checked", zero).alias("n_checked"),
                    F.coalesce(F.col("n_mismatched").cast("bigint"), zero).alias("n_mismatched"),
                    (F.coalesce("served_logs", F.lit(False)) & (F.coalesce("n_mismatched", zero) == 0)).alias("accepted")))


def provider_health_by_hour(request_log: DataFrame) -> DataFrame:
    """Per provider, method and started hour: requests, failures, failure rate and mean latency.

    ``hour`` is the hour's start in epoch seconds, so it does not depend on the
    session time zone.
    """
    hour = F.expr("CAST(floor(unix_micros(started_at) / 3600000000) * 3600 AS BIGINT)")
    reqs = classified_requests(request_log).withColumn("hour", hour)
    return (reqs.groupBy("provider", "method", "hour")
            .agg(F.count("*").alias("n_requests"), F.count_if("failed").cast("bigint").alias("n_failures"),
                 F.avg("duration_s").alias("mean_duration_s"))
            .select("provider", "method", "hour", "n_requests", "n_failures",
                    (F.col("n_failures") / F.col("n_requests")).alias("failure_rate"), "mean_duration_s"))
