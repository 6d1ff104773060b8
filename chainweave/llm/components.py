"""Connected components of a link table by alternating star contractions.

Every round replaces the links by ones towards smaller ids, in joins and
aggregates only; no component is ever gathered in one task or on the driver.
The number of rounds grows with the logarithm of the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainweave.llm.storage import store


def component_labels(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every linked id.

    ``links`` has columns ``a`` and ``b``, in any order, possibly repeated.
    Returns ``id`` and ``component``, a row for each id that isn't itself the
    smallest of its component. Null ends and links of an id to itself are ignored.
    """
    pairs = store(
        links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(),
        "links",
    )
    seen = _fingerprint(pairs)
    while True:
        pairs = _small_star(_large_star(pairs))
        now = _fingerprint(pairs)
        if now == seen:
            return pairs.select(F.col("high").alias("id"), F.col("low").alias("component"))
        seen = now


def _fingerprint(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def _large_star(pairs: DataFrame) -> DataFrame:
    """Link each id's larger neighbours to the smallest id around it."""
    both = pairs.select(F.col("high").alias("id"), F.col("low").alias("other")).union(pairs.select("low", "high"))
    least = both.groupBy("id").agg(F.least("id", F.min("other")).alias("least"))
    return store(
        both.join(least, "id").where("other > id").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct(),
        "links",
    )


def _small_star(pairs: DataFrame) -> DataFrame:
    """Link each id and its smaller neighbours to the smallest of them."""
    least = pairs.groupBy("high").agg(F.min("low").alias("least"))
    moved = pairs.join(least, "high").where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return store(moved.union(least).distinct(), "links")
