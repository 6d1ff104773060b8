"""Texts scored by a hashed maximum-entropy language model and the word pairs of its corpus.

Every distinct training word has a count, and belongs to a leaf: the most frequent
words have one each, the others share one by their last letters. The maximum-entropy
model gives a word the probability of its leaf after the two words before it, times
its share of the leaf's smoothed counts. Leaves are factored into classes and members,
each a softmax over hashed features: the last leaf, the one before it (skipping
the last), and both together.

Leaves say little of phrases, so every pair of neighbouring words is counted too,
however rare its words. What followed a word in training is added to what the
maximum-entropy model expects after it, which weighs as much as ``PRIOR`` words:
(pair + PRIOR * expected) / (word before + PRIOR). So the model grows with its corpus.

The corpus is read three times. First words are counted. Then runs of three leaves
are counted; these counts hold all that the features see, and the weights are
fitted to them by gradient sums over partitions. Last, each block of texts is dealt
over buckets of words, where pairs are counted and each text's sums over its words
are made, so no task and not the driver ever holds all words or pairs. A bucket is
cut into slices of words, which are dealt as rows of their own and counted one after
another: smaller buckets would need less memory too, but each adds sums for every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainweave.llm.storage import store
from chainweave.llm.words import mix, span_hashes, text_blocks, word_spans

# The end of a text counts as a word of its own.
END = np.uint64(0x0E9D0F7E875A11CE)
# Leaves: single words first, then word shapes; classes of equal numbers of leaves.
SINGLE, SHAPES = 57, 64
LEAVES = SINGLE + SHAPES
CLASSES = MEMBERS = 11
FEATURES_LOG = 14
SMOOTHING = 0.1
PRIOR = 300.0
# Text bytes whose words share a bucket, and the least number of buckets.
BUCKET_BYTES, BUCKETS = 24 << 20, 32
# Parts of a bucket that are counted one after another.
SLICES = 4
# Text bytes whose words are hashed and looked up together.
PART_BYTES = 1 << 19
# The most frequent words, whose pairs are dealt over all buckets.
COMMON = 4096
PARTS = 4


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and shape of each word and text end of a block, and each text's offsets among them."""
    starts, ends = word_spans(data, offsets)
    hashes = span_hashes(data, starts, ends)
    shape = (data[ends - 1] * np.uint32(0x9E3779B1) + data[np.maximum(ends - 2, starts)] * np.uint32(0x85EBCA6B) >> np.uint32(16)) % SHAPES
    at = np.searchsorted(starts, offsets[1:], "left")
    return np.insert(hashes, at, END), np.insert(shape, at, 0).astype(np.uint8), np.concatenate([[0], at + np.arange(1, len(at) + 1)])


def _parts(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The words of a block of texts, for a few whole texts at a time."""
    row = 0
    while row < len(offsets) - 1:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + PART_BYTES, "right")) - 1)
        yield _words(data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def _pack(*arrays: np.ndarray) -> list[bytes]:
    return [x.tobytes() for x in arrays]


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash, shape and count of each distinct word of a block of texts."""
    for batch in batches:
        for _, _, data, offsets in text_blocks(batch.column("text")):
            hashes, shapes = (np.concatenate(x) for x in zip(*(x[:2] for x in _parts(data, offsets)), strict=True))
            names, firsts, count = np.unique(hashes, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.array(shapes[firsts].astype(np.int32)), pa.array(count)], ["word", "shape", "n"])


@dataclass
class LeafModel:
    """Log10 probability of each leaf after each pair of leaves, and what its words share."""

    words: np.ndarray  # sorted hashes of the single words
    leaves: np.ndarray  # their leaves
    common: np.ndarray  # sorted hashes of the most frequent words
    counts: np.ndarray  # their counts
    runs: np.ndarray | None = None
    shares: np.ndarray | None = None  # log10 of each leaf's smoothed count

    def known(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which words are among the most frequent ones, and each one's place there."""
        place = np.minimum(np.searchsorted(self.common, hashes), len(self.common) - 1)
        return self.common[place] == hashes, place

    def codes(self, hashes: np.ndarray, shapes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Leaf of each word, and its number with the two leaves before it; texts begin after two ends."""
        place = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        leaf = np.where(self.words[place] == hashes, self.leaves[place], SINGLE + shapes.astype(np.int64))
        end = int(self.leaves[np.searchsorted(self.words, END)])
        last, before = np.roll(leaf, 1), np.roll(leaf, 2)
        last[at[:-1]] = before[at[:-1]] = end
        second = at[:-1][np.diff(at) > 1] + 1
        before[second] = end
        return leaf, (before * LEAVES + last) * LEAVES + leaf


@lru_cache(1)
def _features() -> tuple[np.ndarray, np.ndarray]:
    """Weight rows of every pair of earlier leaves: for the class, and for the member of each class."""
    before, last = np.divmod(np.arange(LEAVES**2), LEAVES)

    def hashed(kind: int, *parts: np.ndarray) -> np.ndarray:
        code = np.full(LEAVES**2, kind + 1, np.uint64)
        for x in parts:
            code = code * np.uint64(0x100000001B3) + x.astype(np.uint64) + np.uint64(1)
        return ((code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - FEATURES_LOG)).astype(np.int64)

    nothing = np.zeros(LEAVES**2)
    of_class = np.stack([hashed(0, nothing), hashed(1, last), hashed(2, before), hashed(3, before, last)], 1)
    of_member = np.stack([np.stack([hashed(4 + 4 * c, nothing), hashed(5 + 4 * c, last), hashed(6 + 4 * c, before)], 1) for c in range(CLASSES)], 1)
    return of_class, of_member


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(-1, keepdims=True))
    return x / x.sum(-1, keepdims=True)


def _fitted(runs: DataFrame, worth: np.ndarray, rounds: int) -> np.ndarray:
    """Log10 probability of each leaf run, from weights trained on the counts in ``runs`` times what the leaf is worth."""
    weights = np.zeros((1 << FEATURES_LOG, CLASSES), np.float32)
    runs = runs.coalesce(PARTS)
    for _ in range(rounds):
        def gradient(batches: Iterator[pa.RecordBatch], weights: np.ndarray = weights) -> Iterator[pa.RecordBatch]:
            of_class, of_member = _features()
            seen, expected = np.zeros(weights.shape), np.zeros(weights.shape)
            counts = np.zeros(LEAVES**3)
            for batch in batches:
                counts[batch.column("run").to_numpy()] += batch.column("n").to_numpy()
            counts = counts.reshape(-1, LEAVES) * worth
            pair = np.flatnonzero(counts.any(1))
            counts = counts[pair].reshape(-1, CLASSES, MEMBERS)
            for rows, own in ((of_class[pair], counts.sum(2)), *((of_member[pair, c], counts[:, c]) for c in range(CLASSES))):
                guess = _softmax(weights[rows].sum(1)) * own.sum(1, keepdims=True)
                for k in range(own.shape[1]):
                    for feature in rows.T:
                        seen[:, k] += np.bincount(feature, own[:, k], len(weights))
                        expected[:, k] += np.bincount(feature, guess[:, k], len(weights))
            yield pa.RecordBatch.from_arrays([pa.array([x], pa.binary()) for x in _pack(seen.astype(np.float32), expected.astype(np.float32))], ["seen", "expected"])

        parts = runs.mapInArrow(gradient, "seen binary, expected binary").collect()  # two weight tables from each of PARTS tasks at most
        seen, expected = (sum((np.frombuffer(x[k], np.float32).reshape(weights.shape) for x in parts), np.zeros_like(weights)) for k in (0, 1))
        weights = weights + np.float32(0.7) * (seen - expected) / (np.maximum(seen, expected) + 1)
    of_class, of_member = _features()
    chance = _softmax(weights[of_class].sum(1))[:, :, None] * _softmax(weights[of_member].sum(2))
    return np.log10(chance).ravel().astype(np.float32)


DEALT = ["learn", "words", "leaves", "word_starts", "pairs", "last", "pair_starts", "texts", "before"]
SUMS = ["known", "logs", "scores"]


def _starts(*arrays: np.ndarray) -> np.ndarray:
    """Whether each place differs from the one before it in any of the arrays."""
    return np.concatenate([[True], np.any([x[1:] != x[:-1] for x in arrays], axis=0)])


def _dealt(model: LeafModel, buckets: int):
    """Rows of word pairs for each block of texts and slice of a bucket, and one of any bucket with the block's ids.

    A row lists its ``words`` with their leaves, the ``pairs`` that end in each with the ``last`` leaf, and for
    each occurrence of a pair its text and the leaf ``before`` that. Bits tell where a new word or pair starts.
    """
    slices = buckets * SLICES
    width = np.uint64((1 << 64) // buckets)

    def placed(hashes: np.ndarray, shapes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
        """Slice, pair, hash and leaf run of each word, and the number of words of each text."""
        previous = np.roll(hashes, 1)
        previous[at[:-1]] = END
        pairs = mix(previous * np.uint64(0x9E3779B97F4A7C15) + hashes)
        # A word's pairs share a bucket, where it is counted; the counts of common words are known.
        bucket = np.minimum(np.where(model.known(hashes)[0], pairs, hashes) // width, np.uint64(buckets - 1))
        home = bucket * np.uint64(SLICES) + hashes % np.uint64(SLICES)
        return home.astype(np.int32), pairs, hashes, model.codes(hashes, shapes, at)[1].astype(np.uint32), np.diff(at)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, place = TaskContext.get().partitionId(), 0
        for whole in batches:
            for k in range(0, whole.num_rows, 1 << 15):
                batch = whole.slice(k, 1 << 15)
                ids, learn = (batch.column(x).to_numpy(zero_copy_only=False) for x in ("doc_id", "learn"))
                for first, end, data, offsets in text_blocks(batch.column("text")):
                    # Rows may be repeated, so only its place tells a block from all others.
                    block, place = task << 32 | place, place + 1
                    home, pairs, hashes, code, size = (np.concatenate(x) for x in zip(*(placed(*x) for x in _parts(data, offsets)), strict=True))
                    texts = np.repeat(np.arange(end - first, dtype=np.uint16), size)
                    order = np.argsort(home, kind="stable").astype(np.int32)
                    tokens = np.concatenate([[0], np.cumsum(np.bincount(home, minlength=slices))])
                    some = np.packbits(learn[first:end])
                    rows = [[(task + place) % buckets, None, block, *_pack(ids[first:end].astype(np.int64), size.astype(np.int64)), *[None] * 7]]
                    for b in np.flatnonzero(np.diff(tokens)).tolist():
                        own = order[tokens[b] : tokens[b + 1]]
                        own = own[np.lexsort((pairs[own], hashes[own]))]
                        pair_starts = _starts(pairs[own])
                        pair = own[pair_starts]
                        word_starts = _starts(hashes[pair])
                        word = pair[word_starts]
                        leaf, last, before = (x.astype(np.uint8) for x in (code[word] % LEAVES, code[pair] // LEAVES % LEAVES, code[own] // LEAVES**2))
                        rows.append([b // SLICES, b % SLICES, block, *_pack(
                            some, hashes[word], leaf, np.packbits(word_starts), pairs[pair], last, np.packbits(pair_starts), texts[own], before)])
                    columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.int32(), pa.int32(), pa.int64(), *[pa.binary()] * 9], strict=True)]
                    yield pa.RecordBatch.from_arrays(columns, ["bucket", "slice", "block", *DEALT])

    return run


def _counted(model: LeafModel, prior: float):
    """Each block's sums over the words of a bucket, for each of its texts, and the ids of blocks."""

    def add(rows: pa.Table, dealt: list[int], sums: dict[int, np.ndarray]) -> None:
        """Count the pairs of a slice, whose rows are ``dealt``, and add what they give each text to its block's sums."""
        read = lambda name, kind: [np.frombuffer(rows.column(name)[k].as_buffer(), kind) for k in dealt]
        starts = lambda name, of: [np.flatnonzero(np.unpackbits(x, count=len(y))).astype(np.int32) for x, y in zip(read(name, np.uint8), of, strict=True)]
        words, pairs, texts, learned = read("words", np.uint64), read("pairs", np.uint64), read("texts", np.uint16), read("learn", np.uint8)
        word, pair = starts("word_starts", pairs), starts("pair_starts", texts)

        # A block has each pair of a slice once.
        distinct = np.concatenate(pairs)
        distinct.sort()
        distinct = distinct[_starts(distinct)]
        together, places, ends = np.zeros(len(distinct)), [], []
        for learn, t, own, p, w in zip(learned, texts, pairs, pair, word, strict=True):
            trained = np.add.reduceat(np.unpackbits(learn)[t], p, dtype=np.uint32)
            places.append(np.searchsorted(distinct, own).astype(np.int32))
            together[places[-1]] += trained
            ends.append(np.add.reduceat(trained, w, dtype=np.int64))
        names, which = np.unique(np.concatenate(words), return_inverse=True)
        count = np.bincount(which, np.concatenate(ends), len(names))
        known, place = model.known(names)
        count[known] = model.counts[place[known]]
        count = count[which]

        w = 0
        for k, (block, leaves, last, before) in enumerate(zip(
                [rows.column("block")[k].as_py() for k in dealt], read("leaves", np.uint8), read("last", np.uint8), read("before", np.uint8), strict=True)):
            of_pair = np.repeat(np.arange(len(pairs[k])), np.diff(pair[k], append=len(texts[k])))
            of_word = np.repeat(np.arange(len(words[k])), np.diff(word[k], append=len(pairs[k])))[of_pair]
            own = count[w : w + len(words[k])]
            logs, weight, leaf = np.log10(own + SMOOTHING), np.log10(own + prior), leaves[of_word].astype(np.int64)
            chance = model.runs[(before * np.int64(LEAVES) + last[of_pair]) * LEAVES + leaf] - model.shares[leaf] + logs[of_word]
            # A text's words are also the words before its words, its end being the one before its first.
            score = np.log10(together[places[k]][of_pair] + prior * 10**chance) - weight[of_word]
            size = 8 * len(learned[k])
            total = sums.setdefault(block, np.zeros((len(SUMS), size)))
            for row, x in zip(total, ((own > 0)[of_word], logs[of_word], score), strict=True):
                row += np.bincount(texts[k], x, size)
            w += len(words[k])

    def run(rows: pa.Table) -> pa.Table:
        sums: dict[int, np.ndarray] = {}
        for k in range(SLICES):
            dealt = np.flatnonzero(pc.fill_null(pc.equal(rows.column("slice"), k), False).to_numpy()).tolist()
            if dealt:
                add(rows, dealt, sums)
        out = [[block, *_pack(known.astype(np.uint32), logs, scores), None, None] for block, (known, logs, scores) in sums.items()]
        out += [[x["block"], None, None, None, x["learn"], x["words"]] for x in rows.filter(pc.is_null(rows.column("slice"))).select(["block", "learn", "words"]).to_pylist()]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*out, strict=True), [pa.int64(), *[pa.binary()] * 5], strict=True)], ["block", *SUMS, "ids", "sizes"])

    return run


def _joined(rows: pa.Table) -> pa.Table:
    """A row for each text of a block, with its sums over all buckets."""
    own = rows.filter(pc.is_valid(rows.column("ids"))).to_pylist()[0]
    ids, size = (np.frombuffer(own[x], np.int64) for x in ("ids", "sizes"))
    sums = {name: np.zeros(len(ids)) for name in SUMS}
    for name, total in sums.items():
        for x in rows.column(name).drop_null():
            part = np.frombuffer(x.as_py(), np.uint32 if name == "known" else np.float64)
            total += part[: len(total)]
    return pa.table({"doc_id": ids, "n_tokens": size, "n_known": sums["known"].astype(np.int64), "logs": sums["logs"], "score": sums["scores"]})


def score_language(documents: DataFrame, learn: Column, rounds: int = 25, prior: float = PRIOR) -> DataFrame:
    """Log10 probability of each document under a model trained on those where ``learn`` holds.

    ``documents`` needs ``doc_id`` (a whole number) and ``text``; other columns are
    read by ``learn`` only. Words are runs of bytes other than white space, with A-Z
    lower-cased; the end of each text counts as one more. Returns a row for each
    input row: ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (by smoothed word counts alone) and ``score``.
    A null text counts as empty; rows with a null id are left out. ``prior`` is the number
    of words that the maximum-entropy model's expectation weighs against counted pairs.
    """
    rows = documents.where("doc_id is not null").select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(BUCKETS, size // BUCKET_BYTES)
    words = rows.where("learn").select("text").mapInArrow(_word_counts, "word long, shape int, n long")
    words = store(words.groupBy("word").agg(F.first("shape").alias("shape"), F.sum("n").alias("n")), "word-counts")

    of_shape = words.groupBy("shape").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()  # a row for each shape
    total, distinct = sum(x.n for x in of_shape), sum(x.words for x in of_shape)
    shares = np.zeros(SHAPES)
    for x in of_shape:
        shares[x.shape] = x.n + SMOOTHING * x.words
    top = {END: (0, 0)} | {np.int64(x.word).view(np.uint64): (x.n, x.shape) for x in words.orderBy(F.desc("n"), "word").limit(COMMON).collect()}
    common = np.array(sorted(top), np.uint64)
    single = np.array(sorted(top, key=lambda n: (n != END, -top[n][0], n))[:SINGLE], np.uint64)
    count, shape = np.array([top[n] for n in single], float).T
    # Single words have a leaf of their own, so their shapes' counts go without them.
    shares = shares - np.bincount(shape.astype(int), np.where(count > 0, count + SMOOTHING, 0), SHAPES)

    sorted_ = np.argsort(single)
    model = LeafModel(single[sorted_], sorted_, common, np.array([top[n][0] for n in common], float))

    def run_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(LEAVES**3, np.int64)
        for batch in batches:
            for _, _, data, offsets in text_blocks(batch.column("text")):
                codes = [model.codes(*x)[1].astype(np.uint32) for x in _parts(data, offsets)]
                counts += np.bincount(np.concatenate(codes), minlength=LEAVES**3)
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], ["run", "n"])

    runs = rows.where("learn").select("text").mapInArrow(run_counts, "run long, n long")
    runs = store(runs.groupBy("run").agg(F.sum("n").alias("n")).coalesce(PARTS), "leaf-runs")

    # What a word adds beside its leaf: log10 of its own smoothed count, less that of its leaf.
    # Each shape also keeps a place for unknown words.
    model.shares = np.log10(np.concatenate([np.pad(count, (0, SINGLE - len(count))), np.maximum(shares, 0)]) + SMOOTHING)
    # Leaves with many rare words get more of the smoothing, so their runs count for more too.
    seen = np.ones(LEAVES)
    for leaf, n in runs.groupBy(F.col("run") % LEAVES).agg(F.sum("n")).collect():  # a row for each leaf
        seen[leaf] = n
    model.runs = _fitted(runs, 10**model.shares / seen, rounds)

    schema = ", ".join(["bucket int, slice int, block long", *(f"{x} binary" for x in DEALT)])
    dealt = rows.mapInArrow(_dealt(model, buckets), schema)
    schema = ", ".join(["block long", *(f"{x} binary" for x in (*SUMS, "ids", "sizes"))])
    # By number, so that no task sorts several buckets whose hashes happen to agree.
    sums = dealt.repartitionById(buckets, F.col("bucket")).groupBy("bucket").applyInArrow(_counted(model, prior), schema)
    scored = sums.groupBy("block").applyInArrow(_joined, "doc_id long, n_tokens long, n_known long, logs double, score double")
    base = float(np.log10(total + SMOOTHING * (distinct + 1)))
    return scored.select(
        "doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * base).alias("base_score"), "score")
