"""Session settings and the shared work folder.

Jobs that write (archive appends, snapshots, streaming checkpoints) put their
files under a folder that every executor can reach. That folder is the one
the cluster names in ``spark.checkpoint.dir``; the library never invents a
machine-local one.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on: UTC timestamps, adaptive execution (runtime
# re-planning, partition coalescing and skew-join splitting), Arrow transfer
# for the few pandas-backed steps, and an off switch for the web UI.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.compression.codec": "lz4_raw",
    "spark.ui.enabled": "false",
    # Do not capture a Python call site for every column expression built.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "chainweave", **conf: str) -> SparkSession:
    """Create or reuse a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, also made the context's checkpoint folder.

    Only a local-mode session without the setting falls back to a fresh
    temporary folder; on a cluster the setting is required.
    """
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root and not jdir.isDefined():
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job output")
        # Single-machine session: every executor thread shares this host's disk.
        root = tempfile.mkdtemp(prefix="chainweave-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext._jsc.sc().getCheckpointDir().get()
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def store(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh shared folder and read it from there.

    Cuts the lineage: later steps neither recompute the rows nor depend on an
    executor that may be lost. Unlike ``materialize``, the rows are compressed and
    a step reads only the columns it needs, which suits wide tables.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Cuts the lineage, so later actions neither recompute nor re-read the
    sources, and survives the loss of any executor.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
