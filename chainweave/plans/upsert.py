"""A keyed table with one current block per chain and height.

Without a transactional table format, a keyed merge is kept as versioned
snapshots: version ``v=<n>`` holds the current rows and the commit records
applied so far, and a version counts once its commit records are written
(the last write of the version). Applying new commit records computes the
next version from the current one in a single Spark job:

* new archive rows of those commits are added;
* a row of sequence q survives unless an applied commit with a higher
  sequence starts at or below its height (delete heights >= first_block,
  then insert the batch).

Both rules are equi-joins on ``(chain_id, publish_seq)`` against per-commit
cutoffs. Commits already applied are skipped, so re-applying a batch changes
nothing. When a transactional format is installed the same step is a
``MERGE INTO`` keyed by ``(chain_id, block_number)``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainweave import schemas
from chainweave.operators.archive import batch_cutoffs
from chainweave.session import materialize

ROW_COLUMNS = ["chain_id", "block_number", "hash", "parent_hash", "block_partition", "publish_seq"]
ROWS_SCHEMA = "chain_id bigint, block_number bigint, hash string, parent_hash string, block_partition bigint, publish_seq bigint"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def current_version(spark: SparkSession, table_root: str) -> tuple[int, str] | None:
    """Highest version whose commit records were fully written."""
    root, fs = _fs(spark, table_root)
    if not fs.exists(root):
        return None
    best = None
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not name.startswith("v="):
            continue
        done, _ = _fs(spark, f"{table_root}/{name}/commits/_SUCCESS")
        if fs.exists(done):
            n = int(name[2:].split("-")[0])
            if best is None or n > best[0]:
                best = (n, name)
    return best


def read_table(spark: SparkSession, table_root: str) -> tuple[DataFrame, DataFrame, int | None]:
    """Rows, applied commit records and number of the current version."""
    v = current_version(spark, table_root)
    if v is None:
        return (spark.createDataFrame([], ROWS_SCHEMA), spark.createDataFrame([], schemas.PUBLISH_LOG), None)
    rows = spark.read.schema(ROWS_SCHEMA).parquet(f"{table_root}/{v[1]}/rows")
    commits = spark.read.schema(schemas.PUBLISH_LOG).parquet(f"{table_root}/{v[1]}/commits")
    return rows, commits, v[0]


def upsert_canonical(spark: SparkSession, table_root: str, archive: DataFrame, publish_log: DataFrame) -> DataFrame:
    """Apply every not yet applied commit record; returns the table's current rows."""
    rows, applied, v = read_table(spark, table_root)
    fresh = publish_log.join(applied.select("chain_id", "publish_seq"), ["chain_id", "publish_seq"], "left_anti")
    fresh = materialize(fresh)
    if fresh.isEmpty():
        return rows
    inserted = archive.join(fresh.select("chain_id", "publish_seq"), ["chain_id", "publish_seq"], "left_semi") \
        .select(*ROW_COLUMNS)
    all_commits = applied.unionByName(fresh)
    cut = batch_cutoffs(all_commits)
    nxt = (rows.unionByName(inserted).join(cut, ["chain_id", "publish_seq"])
           .where(F.col("cutoff").isNull() | (F.col("block_number") < F.col("cutoff")))
           .select(*ROW_COLUMNS))
    # A fresh folder per attempt: a crashed attempt's files are never reused or removed.
    target = f"{table_root}/v={0 if v is None else v + 1}-{uuid.uuid4().hex[:8]}"
    nxt.repartitionByRange("chain_id", "block_number").write.parquet(f"{target}/rows")
    all_commits.coalesce(1).write.parquet(f"{target}/commits")
    return read_table(spark, table_root)[0]
