"""Readers for recorded JSON-RPC replies and stored tables.

Each table lives at ``<root>/<name>.parquet`` (a file or a folder of files).
Reads always pass the explicit schema, so a drifting writer cannot change
column types, and Parquet prunes columns and pushes filters to the scan.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainweave import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on whichever file system the path names."""
    name = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(name.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(name))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one named table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def read_rpc_blocks(spark: SparkSession, root: str, start: int | None = None, stop: int | None = None) -> DataFrame:
    """Block replies, optionally limited to requested heights ``start..stop``.

    The bound is on ``requested_block``, a typed column, so Parquet skips row
    groups outside it; callers re-check the decoded height.
    """
    df = read_table(spark, root, "rpc_blocks")
    cond = height_between(F.col("requested_block"), start, stop)
    return df if cond is None else df.where(cond)


def height_between(col: Column, start: int | None, stop: int | None, lowest: dict[int, int] | None = None,
                   highest: dict[int, int] | None = None) -> Column | None:
    """Whether a height is in ``start..stop``, not below its chain's in ``lowest`` nor above that in ``highest``; None if nothing bounds it."""
    bounds = [] if start is None else [col >= F.lit(start)]
    if stop is not None:
        bounds.append(col <= F.lit(stop))
    bounds += [(F.col("chain_id") != chain) | (col >= height) for chain, height in (lowest or {}).items()]
    bounds += [(F.col("chain_id") != chain) | (col <= height) for chain, height in (highest or {}).items()]
    return reduce(and_, bounds) if bounds else None


class Tables:
    """Lazy access to every table under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)


def read_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landing folder of one recorded table as a stream, with its declared schema.

    Recorders drop Parquet files into ``<root>/<name>.parquet/`` as replies
    arrive; Spark's file source picks new files up in arrival order, at most
    ``max_files_per_trigger`` per micro-batch, and tracks them in the query's
    checkpoint so a restart neither skips nor repeats a file.
    """
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_path(root, name))


def read_archive(spark: SparkSession, root: str, start: int | None = None, stop: int | None = None,
                 width: int = 100_000) -> DataFrame:
    """Archive rows of heights ``start..stop``, pruned to the partitions that can hold them.

    Catalyst cannot derive a ``block_partition`` bound from a height bound,
    so both predicates are added: the partition bound skips whole folders,
    the height bound skips row groups by their min/max statistics.
    """
    df = read_table(spark, root, "block_archive")
    if start is not None:
        df = df.where((F.col("block_partition") >= F.lit(start // width)) & (F.col("block_number") >= F.lit(start)))
    if stop is not None:
        df = df.where((F.col("block_partition") <= F.lit(stop // width)) & (F.col("block_number") <= F.lit(stop)))
    return df
