"""Training shards that all hold the mixture of sources.

Rows are shuffled within each source by a seeded hash, and each gets its
fractional rank there: (rank + 1/2) / rows of the source. Sorted by that rank,
every stretch of the whole order holds the sources in proportion, so cutting it
into equal stretches gives shards of the same mixture, with row counts at most
one apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chainweave.llm.storage import store


def numbered(df: DataFrame, *order: str) -> DataFrame:
    """Add ``position``: each row's place, from 0, in the total order by ``order``.

    A range-partitioned sort, then each partition's offset is added to the places
    within it; only a row for each partition is ever gathered.
    """
    place = store(
        df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()), "ordered"
    ).withColumn("part", F.shiftright("place", 33))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = place.groupBy("part").agg(F.count("*").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return (
        place.join(F.broadcast(offsets), "part")
        .withColumn("position", F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1))
        .drop("part", "place", "before")
    )


def mixture_shards(documents: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Shard and slot of every document.

    ``documents`` needs ``doc_id``, ``text`` and ``source``; other columns are
    ignored. Returns a row for each input row: ``doc_id``, ``size`` (UTF-8 bytes
    of the text plus 16), ``text_crc32``, ``source``, ``shard`` (0 to shards - 1)
    and ``slot`` (place in the shard, gapless from 0). A null text counts as
    empty, null sources form a source of their own, repeated rows get a slot
    each, and with fewer rows than shards some shards stay empty.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(
        "doc_id", "source", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(F.lit(seed), "doc_id").alias("shuffle"),
    )
    ranked = store(numbered(rows, "source", "shuffle", "doc_id", "text_crc32"), "ranked")
    sources = store(ranked.groupBy("source").agg(F.min("position").alias("first"), F.count("*").alias("n")), "sources")
    total = sources.agg(F.sum("n")).first()[0] or 0
    spread = (
        ranked.alias("r").join(sources.alias("s"), F.col("r.source").eqNullSafe(F.col("s.source")))
        .select("doc_id", "r.source", "size", "text_crc32", "shuffle",
                ((F.col("position") - F.col("first") + 0.5) / F.col("n")).alias("fraction"))
    )
    return (
        numbered(spread, "fraction", "shuffle", "doc_id", "text_crc32")
        .withColumn("shard", F.expr(f"cast(position * {shards} div {max(total, 1)} as int)"))
        .withColumn("slot", F.expr(f"position - (shard * {total}L + {shards - 1}) div {shards}"))
        .select("doc_id", "size", "text_crc32", "source", "shard", "slot")
    )


def write_shards(documents: DataFrame, placed: DataFrame, folder: str) -> None:
    """Write the documents to ``folder/shard=N``, each file in slot order; ``doc_id`` must be unique."""
    rows = documents.drop("shard", "slot").join(placed.select("doc_id", "shard", "slot"), "doc_id")
    rows.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)
