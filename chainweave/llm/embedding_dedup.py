"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction; a vector passes those whose inner products with it are the
largest, so each vector passes equally many, however thinly filters are spread.
Directions are the pairs of codewords from two random codes, one for each half of
the vector, so a vector's passed filters are decoded from two short score lists
instead of tested one by one. Close vectors share a filter almost surely; the
vectors of a filter are compared with each other exactly.

Equal vectors are compared once and counted by their number. A filter that many
vectors pass is dealt in blocks, each pair of blocks to a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainweave.llm.blocks import block_pairs
from chainweave.llm.components import component_labels
from chainweave.llm.storage import store

# Filters that a vector passes in each of some independent codes, and the least share of
# vector pairs at the wanted cosine that must meet in one.
CODES, FILTERS_EACH, FOUND = 4, 16, 0.999
# Vectors of a label that meet in a filter on average, and the most in a block.
MEET, BLOCK = 32, 500


class CapFilters:
    """Filter directions for vectors of a length, as many as a number of vectors of one label needs.

    They are fewer where so many would part close vectors, as in few dimensions. That is
    measured on random pairs; with the fewest, all vectors pass all filters.
    """

    def __init__(self, dimensions: int, vectors: int, cosine: float = 0.93, seed: int = 7) -> None:
        random = np.random.default_rng(seed)
        one, other = random.standard_normal((2, 2000, dimensions))
        one /= np.linalg.norm(one, axis=1, keepdims=True)
        other -= (one * other).sum(1, keepdims=True) * one
        other /= np.maximum(np.linalg.norm(other, axis=1, keepdims=True), 1e-9)
        other = cosine * one + sqrt(max(0, 1 - cosine**2)) * other
        fewest = ceil(sqrt(FILTERS_EACH))
        self._draw(dimensions, min(4096, max(16, ceil(sqrt(vectors * FILTERS_EACH / MEET)))), random)
        while self.size > fewest and np.mean([np.isin(a, b).any() for a, b in zip(self.passed(one), self.passed(other), strict=True)]) < FOUND:
            self._draw(dimensions, max(fewest, self.size // 2), random)

    def _draw(self, dimensions: int, size: int, random: np.random.Generator) -> None:
        self.size, half = size, dimensions // 2
        # Pairs of ranks in the two score lists that can be among the largest sums.
        ranks = np.arange(1, min(FILTERS_EACH, size) + 1)
        self.ranks = np.nonzero(np.outer(ranks, ranks) <= FILTERS_EACH)
        # In few dimensions many words are equal: a hair's difference in length settles ties alike for all vectors.
        length = np.linspace(1, 1 - 1e-6, size) / sqrt(2)
        self.codes = []
        for _ in range(CODES):
            turn = np.linalg.qr(random.standard_normal((dimensions, dimensions)))[0]
            halves = [random.standard_normal((n, size)) for n in (half, dimensions - half)]
            # Each code sees the vectors turned another way; the turn is folded into its words.
            first, second = (c / np.maximum(np.linalg.norm(c, axis=0), 1e-9) * length for c in halves)
            self.codes.append((turn[:, :half] @ first, turn[:, half:] @ second))

    def passed(self, unit: np.ndarray) -> np.ndarray:
        """Numbers of the filters that each row of unit vectors passes, in a row each."""
        found = [np.zeros((0, CODES * FILTERS_EACH), np.int64)]
        for k in range(0, len(unit), 1024):
            rows = unit[k : k + 1024]
            found.append(np.hstack([self._decode(rows @ first, rows @ second) + n * self.size**2 for n, (first, second) in enumerate(self.codes)]))
        return np.concatenate(found)

    def _decode(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Pairs of codewords whose scores have the largest sums."""
        (i, a), (j, b) = _largest(first), _largest(second)
        high, low = self.ranks
        best = _largest(a[:, high] + b[:, low])[0]
        return np.take_along_axis(i[:, high] * self.size + j[:, low], best, 1)


def _largest(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of the ``FILTERS_EACH`` largest scores of each row, in falling order."""
    most = min(FILTERS_EACH, scores.shape[1])
    places = np.argpartition(-scores, most - 1, 1)[:, :most]
    values = np.take_along_axis(scores, places, 1)
    order = np.argsort(-values, 1)
    return np.take_along_axis(places, order, 1), np.take_along_axis(values, order, 1)


def _matrix(column: pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _units(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def near_vectors(embeddings: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Links and components of vectors with equal labels and a cosine of at least ``cosine``.

    ``embeddings`` needs ``vec_id``, ``embedding`` and ``label``; other columns are
    ignored. Returns a row for each input row: ``vec_id``, ``n_links`` (other rows
    linked directly), ``component_id`` (smallest id reachable by links) and
    ``kept`` (it is that id). Rows without a label, and vectors that are null,
    empty, zero or hold a null or non-finite number, have no links. Vectors of
    different lengths aren't compared. An empty table gives an empty result.
    """
    usable = (
        "label is not null and vec_id is not null and embedding is not null and exists(embedding, x -> x <> 0)"
        " and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < cast('infinity' as double))"
    )
    rows = embeddings.select("vec_id", "label", "embedding")
    rows = rows.withColumn("usable", F.coalesce(F.expr(usable), F.lit(False)))
    classes = store(
        rows.where("usable").groupBy("label", "embedding").agg(F.min("vec_id").alias("class_id"), F.count("*").alias("copies")), "vectors")
    parts = []
    counts = classes.groupBy(F.size("embedding").alias("size"), "label").agg(F.count("*").alias("n"))
    for size, n in counts.groupBy("size").agg(F.max("n")).collect():  # a row for each vector length
        parts.append(_compared(classes.where(F.size("embedding") == size), CapFilters(size, n, cosine), cosine))
    found = classes.select(F.col("class_id"), F.lit(None).cast("long").alias("near"), F.lit(0).cast("long").alias("links")).where("false")
    for part in parts:
        found = found.union(part)
    found = store(found, "vector-links")
    counts = found.groupBy("class_id").agg(F.sum("links").alias("links"))
    labels = component_labels(found.select(F.col("class_id").alias("a"), F.col("near").alias("b")))
    known = store(
        classes.join(counts, "class_id", "left").join(labels.withColumnRenamed("id", "class_id"), "class_id", "left")
        .select("label", "embedding", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                F.coalesce("component", "class_id").alias("component")), "vector-classes")
    linked = rows.where("usable").join(known, ["label", "embedding"]).select("vec_id", "n_links", F.col("component").alias("component_id"))
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.expr("vec_id <=> component_id"))


def _compared(classes: DataFrame, filters: CapFilters, cosine: float) -> DataFrame:
    """``class_id``, a linked or equal id ``near`` and the rows ``links`` linked, from each block pair."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passed = filters.passed(_units(_matrix(batch.column("embedding"))))
            column = pa.ListArray.from_arrays(np.arange(len(passed) + 1, dtype=np.int32) * passed.shape[1], passed.ravel())
            yield pa.RecordBatch.from_arrays([batch.column("label"), batch.column("class_id"), column], ["label", "class_id", "filters"])

    def compare(group: pa.Table) -> pa.Table:
        ids, copies, block = (group.column(x).to_numpy() for x in ("class_id", "copies", "block"))
        low, this = group.column("low")[0].as_py(), group.column("filter")[0].as_py()
        unit = _units(_matrix(group.column("embedding")))
        linked = unit @ unit.T >= cosine
        np.fill_diagonal(linked, False)
        if group.column("high")[0].as_py() != low:
            linked &= (block == low)[:, None] != (block == low)[None, :]
        some = np.flatnonzero(linked.any(1))
        ids, copies, linked = ids[some], copies[some], linked[np.ix_(some, some)]
        # A pair that shares several filters counts in the first of them only.
        every = filters.passed(unit[some])
        row, place = np.nonzero(every < this)
        numbers, column = np.unique(every[row, place], return_inverse=True)
        passed = np.zeros((len(some), len(numbers)), np.float32)
        passed[row, column] = 1
        counted = (linked & (passed @ passed.T == 0)) @ copies if len(some) else copies
        least = ids.copy()
        while len(some):
            now = np.minimum(least, np.where(linked, least[None, :], ids.max()).min(1))
            if (now == least).all():
                break
            least = now
        return pa.table({"class_id": ids, "near": least, "links": counted.astype(np.int64)})

    kind = classes.schema["label"].dataType.simpleString()
    entries = store(
        classes.select("label", "class_id", "embedding").mapInArrow(decode, f"label {kind}, class_id long, filters array<long>"), "filters"
    ).select("label", "class_id", F.explode("filters").alias("filter"))
    shared = store(
        entries.groupBy("label", "filter").agg(F.count("*").alias("n")).where("n > 1")
        .select("label", "filter", F.ceil(F.col("n") / BLOCK).alias("blocks")), "filter-sizes")
    dealt = block_pairs(entries.join(shared, ["label", "filter"]), "class_id")
    return (
        dealt.join(classes.select("class_id", "embedding", "copies"), "class_id")
        .groupBy("label", "filter", "low", "high")
        .applyInArrow(compare, "class_id long, near long, links long")
    )
