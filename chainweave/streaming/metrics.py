"""Live request counts by provider, method, node type and status.

The request log arrives as a stream that can repeat a row and deliver rows
hours after the request started. Each ``request_id`` is counted once by a
streaming de-duplication whose state holds every id seen (no watermark, so
no late row is ever dropped; use the RocksDB state store provider for large
logs). The counts are a streaming aggregation over a handful of groups,
emitted in full after every micro-batch into an ``EpochStore`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chainweave.operators.quality import error_class, is_failure
from chainweave.streaming.epochs import EpochStore

COUNTS_SCHEMA = "provider string, method string, node_type string, status string, n_requests bigint"


def request_counts_stream(requests: DataFrame) -> DataFrame:
    once = requests.dropDuplicates(["request_id"])
    status = F.when(is_failure(), error_class()).otherwise(F.lit("ok"))
    return (once.withColumn("status", status)
            .groupBy("provider", "method", "node_type", "status")
            .agg(F.count("*").alias("n_requests")))


def request_metrics_job(spark: SparkSession, requests: DataFrame, out_root: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    store = EpochStore(spark, out_root, final="counts")

    def step(batch: DataFrame, epoch: int) -> None:
        if not store.is_complete(epoch):
            batch.write.parquet(f"{store.new_attempt(epoch)}/counts")

    writer = (request_counts_stream(requests).writeStream.outputMode("complete")
              .foreachBatch(step).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="20 seconds")
    return writer.start()


def current_counts(spark: SparkSession, out_root: str) -> DataFrame:
    return EpochStore(spark, out_root, final="counts").read_latest("counts", COUNTS_SCHEMA)
