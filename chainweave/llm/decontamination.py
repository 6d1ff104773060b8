"""Benchmark passages inside documents.

Each benchmark item is looked for in windows of its own number of words, by the
weighted Jaccard similarity of their word shingles, each weighted by its number of
occurrences. How many of a window's shingles the item has bounds that similarity
from above, so only windows whose bound is high enough are compared, and none that
is similar enough is missed. Of windows with equal bounds, those whose SimHash is
nearest to the item's come first; the search ends when no bound exceeds the best.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainweave.llm.words import block_words, shingle_hashes, text_blocks

# Benchmark text searched for at once. A larger benchmark takes several passes over the documents.
PASS_BYTES = 4 << 20

_BITS = np.arange(64, dtype=np.uint64)


def votes(words: np.ndarray) -> np.ndarray:
    """Running sums of each word's bits as +1 or -1, from which any window's SimHash follows."""
    bits = ((words[:, None] >> _BITS) & np.uint64(1)).astype(np.int32) * 2 - 1
    return np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(bits, 0, dtype=np.int32)])


def fingerprints(running: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """SimHash of the windows of ``size`` words at ``starts``."""
    ones = running[starts + size] - running[starts] > 0
    return np.packbits(ones, axis=1, bitorder="little").view(np.uint64)[:, 0]


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Sum of the smaller occurrence counts of all shingles over the sum of the larger."""
    names, counts = np.unique(np.concatenate([a, b]), return_counts=True)
    at = np.searchsorted(names, a)
    of_a = np.bincount(at, minlength=len(names))
    common = np.minimum(of_a, counts - of_a).sum()
    return float(common / (len(a) + len(b) - common))


class PassageIndex:
    """Benchmark items, ready to be looked for."""

    def __init__(self, ids: list, texts: list[str | None], width: int) -> None:
        self.ids, self.width, self.items = ids, width, []
        for _, _, data, offsets in text_blocks(pa.array(texts, pa.string())):
            words, at = block_words(data, offsets)
            self.items += [words[at[k] : at[k + 1]] for k in range(len(at) - 1)]
        self.shingles = [shingle_hashes(x, width) for x in self.items]
        size = np.array([len(x) for x in self.items], np.int64)
        self.prints = np.array([fingerprints(votes(x), np.array([0]), len(x))[0] for x in self.items], np.uint64)
        # Shingles of each width with the items that hold them, in order.
        self.marks: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for w in np.unique(np.minimum(size[size > 0], width)):
            some = np.flatnonzero(np.minimum(size, width) == w)
            names = [np.unique(self.shingles[k]) for k in some]
            marks, items = np.concatenate(names), np.repeat(some, [len(x) for x in names])
            order = np.argsort(marks, kind="stable")
            self.marks[int(w)] = marks[order], items[order]

    def passages(self, words: np.ndarray, least: float) -> Iterator[tuple[int, int, float]]:
        """Item number, first word and similarity of the best window of each item found in a text."""
        running = None
        for width, (marks, items) in self.marks.items():
            if len(words) < width:
                continue
            own = shingle_hashes(words, width)
            low = np.minimum(np.searchsorted(marks, own), len(marks) - 1)
            hits = np.flatnonzero(marks[low] == own)
            if not len(hits):
                continue
            low = low[hits]
            count = np.searchsorted(marks, own[hits], "right") - low
            holders = items[np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - low, count)]
            order = np.argsort(holders, kind="stable")
            found, first = np.unique(holders[order], return_index=True)
            for item, at in zip(found, np.split(np.repeat(hits, count)[order], first[1:]), strict=True):
                starts, bounds, size = self._windows(len(words), item, at, width, least)
                if len(starts):
                    running = votes(words) if running is None else running
                    apart = np.bitwise_count(self.prints[item] ^ fingerprints(running, starts, size))
                    best = (0.0, 0)
                    for k in np.lexsort((apart, -bounds)):
                        if bounds[k] < best[0] or best[0] == 1:
                            break
                        start = int(starts[k])
                        best = max(best, (weighted_similarity(shingle_hashes(words[start : start + size], width), self.shingles[item]), -start))
                    if best[0] >= least:
                        yield int(item), -best[1], best[0]

    def _windows(self, length: int, item: int, at: np.ndarray, width: int, least: float) -> tuple[np.ndarray, np.ndarray, int]:
        """Starts, bounds and size of the windows that may be similar enough, from the places ``at`` of the item's shingles."""
        size = min(len(self.items[item]), length)
        reach = size - width
        total = reach + 1 + len(self.shingles[item])
        most = min(len(at), reach + 1)
        if most / (total - most) < least:
            return at[:0], at[:0], size
        starts = np.arange(max(0, at[0] - reach), min(length - size, at[-1]) + 1)
        common = np.searchsorted(at, starts + reach, "right") - np.searchsorted(at, starts)
        bounds = common / (total - common)
        some = (common > 0) & (bounds >= least)
        return starts[some], bounds[some], size


def _search(index: PassageIndex, similarity: float) -> Callable[..., Column]:
    """A function of a text column that lists the passages of one index."""
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("first_word", pa.int64()), ("n_words", pa.int64()), ("similarity", pa.float64())]))

    @F.arrow_udf("array<struct<item_id: long, first_word: long, n_words: long, similarity: double>>")
    def search(texts: pa.Array) -> pa.Array:
        rows = []
        for _, _, data, offsets in text_blocks(texts):
            words, at = block_words(data, offsets)
            for k in range(len(at) - 1):
                found = index.passages(words[at[k] : at[k + 1]], similarity)
                rows.append([{"item_id": index.ids[item], "first_word": start, "n_words": len(index.items[item]), "similarity": same} for item, start, same in found])
        return pa.array(rows, kind)

    return search


def passages_column(benchmark: DataFrame, width: int = 5, similarity: float = 0.75, text: str = "text") -> Column:
    """Array of the benchmark items found in a text column, as ``benchmark_passages`` describes them."""
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + size // PASS_BYTES
    found = []
    for k in range(passes):
        part = items.where(F.expr(f"pmod(xxhash64(item_id, text), {passes})") == k).collect()  # PASS_BYTES of text, about
        found.append(_search(PassageIndex([x[0] for x in part], [x[1] for x in part], width), similarity)(F.col(text)))
    return F.concat(*found)


def benchmark_passages(documents: DataFrame, benchmark: DataFrame, width: int = 5, similarity: float = 0.75) -> DataFrame:
    """Benchmark items that documents contain.

    ``documents`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` (a
    whole number) and ``text``; other columns are ignored. Returns a row for each
    document and item found in it: ``doc_id``, ``item_id``, ``first_word``,
    ``n_words`` and ``similarity`` of the best window. Null and blank texts, on
    either side, match nothing; repeated rows are reported each.
    """
    found = passages_column(benchmark, width, similarity)
    return documents.select("doc_id", F.explode(found).alias("found")).select("doc_id", "found.*")
