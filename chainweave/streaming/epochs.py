"""Exactly-once per-micro-batch outputs and state for ``foreachBatch`` jobs.

Each micro-batch (epoch) writes its tables into a fresh folder
``<root>/epoch=<n>-<token>/<table>``; the last table written marks the epoch
complete. A micro-batch that Spark replays after a failure finds its epoch
already complete and writes nothing, so outputs are neither lost nor
repeated; a replay of an incomplete attempt writes a new folder and the
partial one is ignored. Nothing is ever deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


class EpochStore:
    """Per-epoch folders of named tables under ``root``; ``final`` marks completion."""

    def __init__(self, spark: SparkSession, root: str, final: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.final = final

    def complete_epochs(self) -> dict[int, str]:
        """Epoch number to the folder of its first complete attempt."""
        root, fs = _fs(self.spark, self.root)
        out: dict[int, str] = {}
        if not fs.exists(root):
            return out
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if not name.startswith("epoch="):
                continue
            done, _ = _fs(self.spark, f"{self.root}/{name}/{self.final}/_SUCCESS")
            if fs.exists(done):
                n = int(name[len("epoch="):].split("-")[0])
                if n not in out or name < out[n].rsplit("/", 1)[-1]:
                    out[n] = f"{self.root}/{name}"
        return out

    def is_complete(self, epoch: int) -> bool:
        return epoch in self.complete_epochs()

    def new_attempt(self, epoch: int) -> str:
        return f"{self.root}/epoch={epoch}-{uuid.uuid4().hex[:8]}"

    def read(self, table: str, schema, before: int | None = None) -> DataFrame:
        """Union of ``table`` over all complete epochs (optionally only those below ``before``)."""
        paths = [f"{p}/{table}" for n, p in sorted(self.complete_epochs().items()) if before is None or n < before]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def read_latest(self, table: str, schema, before: int | None = None) -> DataFrame:
        """``table`` of the newest complete epoch (optionally below ``before``)."""
        eps = {n: p for n, p in self.complete_epochs().items() if before is None or n < before}
        if not eps:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{eps[max(eps)]}/{table}")
