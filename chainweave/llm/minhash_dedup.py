"""Near-duplicate documents by SetSketch registers over word shingles.

1. Every text becomes its set of distinct word shingles and a sketch of it:
   for each of 128 hash functions the smallest value in the set, truncated to
   exponentially spaced steps. Sketches of parts merge by taking the larger
   register, and two sets agree in a register about as often as they overlap.
2. Documents with equal sets form one class, which its smallest id stands for.
3. Bands of four registers bring similar classes into shared buckets. Two sets
   at a similarity of 0.75 miss each other in all 32 bands with probability 5e-6.
4. Each class is compared with the bucket hub that it shares most buckets with, so
   large groups of copies cost a comparison each. The joint likelihood of the
   registers tells which pairs are worth comparing in full.
   What stays in another component than the rest of a bucket is then compared with
   every member outside its own component. Tasks compare registers first, and only
   members with a likely partner are sent again with their full sets. A task passes
   on one confirmed link for each component that it joins to another, so no
   connection is left out and a group of copies never makes all its pairs.
5. Links are followed to the smallest id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from chainweave.llm.components import component_labels
from chainweave.llm.storage import store
from chainweave.llm.words import mix, shingle_sets

REGISTERS, BAND = 128, 4
# Steps of the registers grow by this factor; RATE scales the exponential values.
STEP, RATE, TOP = 1.001, 20.0, 65535
# Pairs whose estimated similarity is this far below the threshold aren't compared in
# full: four standard deviations of an estimate from 128 registers.
MARGIN = 0.15
# Outsiders and members of a bucket that a task compares with each other, about.
BLOCK = 1000
# Shingles of the outsiders, and of the members, that such a task holds, about.
BLOCK_SHINGLES = 2 << 20
# Rows of members that are dealt over such tasks.
DEALT = ("bucket long, row long, column long, band int, id long, component long, main long, "
         "member boolean, outsider boolean, n_shingles long, registers binary")

_random = np.random.default_rng(20240229)
_XOR = _random.integers(0, 1 << 32, REGISTERS, dtype=np.uint32)
_ODD = _random.integers(0, 1 << 31, REGISTERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def sketch(sets: list[np.ndarray]) -> np.ndarray:
    """Registers of each set as rows of 16-bit values; all zero for an empty set."""
    sizes = np.array([len(s) for s in sets])
    out = np.zeros((len(sets), REGISTERS), np.uint16)
    full = np.flatnonzero(sizes)
    if len(full):
        starts = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
        values = (np.concatenate([sets[k] for k in full]) >> np.uint64(32)).astype(np.uint32)
        for r in range(REGISTERS):
            least = np.minimum.reduceat((values ^ _XOR[r]) * _ODD[r], starts)
            spread = -np.log1p(-(least + 0.5) / 2.0**32) / RATE
            out[full, r] = np.clip(np.floor(1 - np.log(spread) / np.log(STEP)), 0, TOP)
    return out


def joint_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of set pairs, given their registers and sizes."""
    above, below = (a > b).sum(1)[:, None], (a < b).sum(1)[:, None]
    share = (size_a / (size_a + size_b))[:, None]
    at = np.linspace(0, 1, 101)[None, :]

    def chance(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.clip(x, 0, 1) * (STEP - 1) / STEP) / np.log(STEP)

    up, down = chance(share - (1 - share) * at), chance(1 - share - share * at)
    with np.errstate(divide="ignore", invalid="ignore"):
        odds = sum(np.where(n > 0, n * np.log(p), 0) for n, p in (
            (above, up), (below, down), (a.shape[1] - above - below, np.clip(1 - up - down, 0, 1))))
    return at[0, np.argmax(odds, 1)]


def document_sketches(documents: DataFrame, width: int = 5) -> DataFrame:
    """``doc_id``, set size, a 128-bit signature of the set and its registers, per document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, signs, registers, group = [], [], [], []
            for row, found in shingle_sets(batch.column("text"), width):
                sizes.append(len(found))
                signs.append((int(found.sum()), int(np.bitwise_xor.reduce(mix(found ^ np.uint64(width)))) if len(found) else 0))
                group.append(found)
                if sum(map(len, group[-256:])) > 1 << 18 or len(group) == 256 or row == batch.num_rows - 1:
                    registers += [x.tobytes() for x in sketch(group)]
                    group = []
            signs = np.array(signs, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(signs[:, 0]), pa.array(signs[:, 1]), pa.array(registers, pa.binary())],
                ["doc_id", "n_shingles", "sign_a", "sign_b", "registers"],
            )

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, sign_a long, sign_b long, registers binary")


def document_sets(documents: DataFrame, width: int) -> DataFrame:
    """``doc_id`` and the hashes of its distinct shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [found.view(np.int64) for _, found in shingle_sets(batch.column("text"), width)]
            for k in range(0, len(sets), 500):
                part = sets[k : k + 500]
                at = np.concatenate([[0], np.cumsum([len(s) for s in part])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(k, len(part)), pa.ListArray.from_arrays(at, np.concatenate(part))], ["doc_id", "shingles"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, shingles array<long>")


@F.pandas_udf(DoubleType())
def _estimate(a: pd.Series, b: pd.Series, size_a: pd.Series, size_b: pd.Series) -> pd.Series:
    rows = [np.frombuffer(b"".join(x), np.uint16).reshape(-1, REGISTERS) for x in (a, b)]
    parts = [joint_similarity(*(x[k : k + 2000] for x in (*rows, size_a.to_numpy(), size_b.to_numpy()))) for k in range(0, len(a), 2000)]
    return pd.Series(np.concatenate(parts) if parts else np.zeros(0))


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """Component of near-duplicate texts of each document.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. Two
    texts are linked if ``100 * |intersection| >= percent * |union|`` holds for
    their distinct shingles of ``width`` words (of all words, if there are fewer).
    Returns a row for each input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (smallest id reachable by links) and ``kept`` (it is that
    id). A null or blank text has no shingles and no links; rows with a null id
    are left out; an empty table gives an empty result.
    """
    rows = store(document_sketches(documents.where("doc_id is not null"), width), "sketches")
    sign = ["n_shingles", "sign_a", "sign_b"]
    classes = store(rows.where("n_shingles > 0").groupBy(*sign).agg(F.min("doc_id").alias("class_id")), "classes")
    members = rows.join(classes, sign, "left").withColumn("class_id", F.coalesce("class_id", "doc_id"))
    sketches = store(
        members.where("doc_id = class_id and n_shingles > 0").select("class_id", "n_shingles", "registers").distinct(), "class-sketches")

    found = component_labels(_links(documents, sketches, width, percent))
    return (
        members.select("doc_id", "n_shingles", "class_id")
        .join(found.select(F.col("id").alias("class_id"), "component"), "class_id", "left")
        .withColumn("component_id", F.coalesce("component", "class_id"))
        .select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
    )


def _links(documents: DataFrame, sketches: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs that connect all classes which any links connect, and no others."""
    bytes_each = 2 * BAND
    bands = sketches.select(
        F.col("class_id").alias("id"), "n_shingles",
        F.explode(F.expr(
            f"transform(sequence(0, {REGISTERS // BAND - 1}), i -> struct(i band, xxhash64(i, substring(registers, i * {bytes_each} + 1, {bytes_each})) bucket))"
        )).alias("at"),
    ).select("id", "n_shingles", "at.*")
    shared = store(bands.groupBy("bucket").agg(F.min("id").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n"), "buckets")
    mates = store(bands.join(shared, "bucket"), "bucket-members")
    ids = mates.select(F.col("id").alias("doc_id")).distinct()
    sets = store(document_sets(documents.join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"]), width), "sets")

    # One comparison for each class: with the hub that it shares most buckets with.
    met = mates.where("id <> hub").groupBy("id", "hub").agg(F.count("*").alias("n"))
    best = met.groupBy("id").agg(F.max(F.struct("n", -F.col("hub"), "hub")).alias("best")).select(F.col("best.hub").alias("a"), F.col("id").alias("b"))
    links = store(_confirmed(_similar(best, sketches, percent), sets, percent), "hub-links")

    # Then all pairs of a bucket that are still in different components.
    labels = store(component_labels(links), "labels")
    placed = store(
        mates.select("bucket", "band", "id", "n_shingles").join(labels, "id", "left").withColumn("component", F.coalesce("component", "id")), "placed")
    sizes = placed.groupBy("bucket", "component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("held"))
    blocks = f"greatest(ceil(({{n}}) / {BLOCK}), ceil(({{held}}) / {BLOCK_SHINGLES}))"
    mixed = store(
        sizes.groupBy("bucket").agg(F.max(F.struct("n", "component", "held")).alias("most"), F.count("*").alias("parts"), F.sum("n").alias("n"), F.sum("held").alias("held"))
        .where("parts > 1").selectExpr(
            "bucket", "most.component main", f"{blocks.format(n='n', held='held')} inner", f"{blocks.format(n='n - most.n', held='held - most.held')} outer"),
        "mixed-buckets")
    likely = store(
        _dealt(placed.drop("n_shingles").join(mixed, "bucket"))
        .join(sketches.select(F.col("class_id").alias("id"), "n_shingles", "registers"), "id")
        .select(*[c.split()[0] for c in DEALT.split(", ")]).groupBy("bucket", "row", "column").applyInArrow(_with_partners(percent), DEALT),
        "likely-members")
    apart = (
        likely.join(sets.select(F.col("doc_id").alias("id"), "shingles"), "id")
        .groupBy("bucket", "row", "column").applyInArrow(_joining_links(percent), "a long, b long")
    )
    return labels.select(F.col("id").alias("a"), F.col("component").alias("b")).union(apart)


def _dealt(members: DataFrame) -> DataFrame:
    """Deal each bucket's members so that every outsider of its main component meets every member in one task.

    Tasks form a grid of ``outer`` blocks of outsiders by ``inner`` blocks of
    members. So a large bucket with few outsiders is sent only once.
    """
    return (
        members.withColumn("apart", F.expr("component <> main"))
        .withColumn("own_row", F.expr("pmod(xxhash64(id), outer)")).withColumn("own_column", F.expr("pmod(xxhash64(id), inner)"))
        .withColumn("at", F.explode(F.expr("""concat(
            transform(sequence(0, outer - 1), i -> struct(i row, own_column column, true member, apart and i = own_row outsider)),
            if(apart, transform(filter(sequence(0, inner - 1), j -> j <> own_column), j -> struct(own_row row, j column, false member, true outsider)), array()))""")))
        .select("bucket", "band", "id", "component", "main", "at.*")
    )


class _Members:
    """Members of a bucket within one task, and which of them may be similar by their sizes and registers."""

    def __init__(self, rows: pa.Table, percent: int) -> None:
        self.percent, self.least = percent, percent / 100 - MARGIN
        self.ids, self.component, self.main, self.size, self.band = (rows.column(x).to_numpy() for x in ("id", "component", "main", "n_shingles", "band"))
        self.member, self.outsider = (rows.column(x).to_numpy(zero_copy_only=False) for x in ("member", "outsider"))
        self.registers = np.frombuffer(b"".join(rows.column("registers").to_pylist()), np.uint16).reshape(-1, REGISTERS)

    def partners(self, k: int, joined: np.ndarray) -> np.ndarray:
        """Likely partners of outsider ``k`` in other components of ``joined``, those with most equal registers first."""
        ids, size, registers = self.ids, self.size, self.registers
        # Two outsiders meet once, at the smaller id.
        other = self.member & (joined != joined[k]) & ((self.component == self.main) | (ids > ids[k]))
        other = np.flatnonzero(other & (100 * np.minimum(size, size[k]) >= self.percent * np.maximum(size, size[k])))
        same = registers[other] == registers[k]
        equal = same.sum(1)
        near = equal >= (self.least - 0.02) * REGISTERS  # equal registers alone nearly tell the similarity
        near &= same.reshape(len(other), REGISTERS // BAND, BAND).all(2).argmax(1) == self.band[k]
        other = other[near][np.argsort(-equal[near], kind="stable")]
        if len(other):
            mine = np.broadcast_to(registers[k], (len(other), REGISTERS))
            other = other[joint_similarity(mine, registers[other], np.full(len(other), size[k]), size[other]) >= self.least]
        return other


def _with_partners(percent: int) -> Callable[[pa.Table], pa.Table]:
    """The rows of a task that have a likely partner in another component."""

    def run(rows: pa.Table) -> pa.Table:
        members, likely = _Members(rows, percent), np.zeros(rows.num_rows, bool)
        for k in np.flatnonzero(members.outsider):
            other = members.partners(k, members.component)
            likely[other] = True
            likely[k] |= len(other) > 0
        return rows.filter(pa.array(likely))

    return run


def _joining_links(percent: int) -> Callable[[pa.Table], pa.Table]:
    """Links of a bucket that join its components, one for each that is joined, confirmed on the full sets."""

    def run(rows: pa.Table) -> pa.Table:
        members = _Members(rows, percent)
        ids, size = members.ids, members.size
        shingles = rows.column("shingles").combine_chunks()
        at, values = shingles.offsets.to_numpy(), shingles.values.to_numpy()
        joined, found = np.unique(members.component, return_inverse=True)[1], []
        for k in np.flatnonzero(members.outsider):
            for m in members.partners(k, joined):
                if joined[m] != joined[k]:
                    common = len(np.intersect1d(values[at[k] : at[k + 1]], values[at[m] : at[m + 1]], assume_unique=True))
                    if 100 * common >= percent * (size[k] + size[m] - common):
                        found.append((ids[k], ids[m]))
                        joined[joined == joined[m]] = joined[k]
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    return run


def _similar(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs whose sizes and registers allow the wanted similarity, with its estimate."""
    side = lambda x: sketches.select(F.col("class_id").alias(x), F.col("n_shingles").alias(f"n_{x}"), F.col("registers").alias(f"r_{x}"))
    return (
        pairs.join(side("a"), "a").join(side("b"), "b")
        .where(f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b)")
        .select("a", "b", _estimate("r_a", "r_b", "n_a", "n_b").alias("estimate"))
        .where(F.col("estimate") >= percent / 100 - MARGIN)
    )


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs that reach the similarity on their full sets."""
    side = lambda x: sets.select(F.col("doc_id").alias(x), F.col("shingles").alias(f"s_{x}"))
    return (
        pairs.select("a", "b").join(side("b"), "b").join(side("a"), "a")
        .select("a", "b", F.size(F.array_intersect("s_a", "s_b")).cast("long").alias("common"), (F.size("s_a") + F.size("s_b")).alias("total"))
        .where(f"100 * common >= {percent} * (total - common)")
        .select("a", "b")
    )
