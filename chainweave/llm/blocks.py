"""All pairs of a group, dealt over tasks in blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def block_pairs(rows: DataFrame, item: str) -> DataFrame:
    """Repeat each row once for every block of its group, so that each two rows meet.

    ``rows`` has ``blocks``, the number of blocks that its group is cut into. Adds
    ``block``, the row's own one by a hash of ``item``, and the pair ``low`` and
    ``high`` of blocks to compare. With one block, each row stays one.
    """
    return (
        rows.withColumn("block", F.expr(f"pmod(xxhash64({item}), blocks)"))
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
        .drop("other", "blocks")
    )
