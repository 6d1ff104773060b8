"""Packing documents into training sequences of one length.

Each document's tokens, closed by an end token, are cut into full sequences and
a rest. Only the number of rests of each length decides how they are packed:
lengths are placed longest first, each into the shortest sequences so far. All
sequences filled alike are one packing pattern with a count, so a placement
moves thousands of them at once and the plan stays small however many documents
there are. Patterns are joined back to documents by their rank within their
length. As many sequences are opened as the tokens fill, and a rest that no
sequence can hold whole is cut, so the padding of all sequences together is less
than one sequence.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from chainweave.llm.storage import store
from chainweave.llm.word_tokens import ID, worker_tokenizer

# One placement: documents ``rank`` to ``rank + count - 1`` of a length put ``size`` tokens from ``start`` on
# into sequences ``sequence`` to ``sequence + count - 1``, at ``offset``.
PLACEMENT = np.dtype([(name, np.int64) for name in ("length", "rank", "count", "start", "size", "sequence", "offset")])


def placements(histogram: Mapping[int, int], capacity: int) -> np.ndarray:
    """Place ``histogram`` (length: number of documents) into sequences of ``capacity`` tokens.

    Returns ``PLACEMENT`` records, sorted by length and rank. Lengths lie between
    1 and ``capacity``. Sequences are numbered from 0.
    """
    waiting = [(-length, length, 0, 0, n) for length, n in histogram.items() if n]  # -left, length, rank, start, count
    total = sum(length * n for length, n in histogram.items())
    patterns = [(-capacity, 0, -(-total // capacity))] if total else []  # -free, first sequence, count
    heapq.heapify(waiting)
    placed = []
    while waiting:
        left, length, rank, start, documents = heapq.heappop(waiting)
        free, sequence, sequences = heapq.heappop(patterns)
        n, size = min(documents, sequences), min(-left, -free)
        placed.append((length, rank, n, start, size, sequence, capacity + free))
        if size < -free:
            heapq.heappush(patterns, (free + size, sequence, n))
        if n < sequences:
            heapq.heappush(patterns, (free, sequence + n, sequences - n))
        if size < -left:
            heapq.heappush(waiting, (left + size, length, rank, start + size, n))
        if n < documents:
            heapq.heappush(waiting, (left, length, rank + n, start, documents - n))
    return np.sort(np.array(placed, PLACEMENT), order=["length", "rank"])


def _small(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Views of few rows each, so that a task holds the tokens of few documents."""
    return (batch.slice(k, rows) for batch in batches for k in range(0, batch.num_rows, rows))


def encode_documents(documents: DataFrame, tokenizer_file: str, end_id: int, capacity: int) -> DataFrame:
    """Token ids of every document and its place among those of its task.

    ``rest`` is the number of tokens beyond full sequences, ``place`` the row's
    place among rows of that rest in task ``part``, ``full`` the number of full
    sequences in earlier rows of the task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part = worker_tokenizer(tokenizer_file), TaskContext.get().partitionId()
        end, seen, full = np.array([end_id], ID).tobytes(), np.zeros(capacity, np.int64), 0
        for batch in _small(batches):
            ids = [x + end for x in tokenizer.ids(t.as_py() or "" for t in batch.column("text"))]
            n = np.array([len(x) // ID.itemsize for x in ids], np.int64)
            rest, place = n % capacity, np.empty(len(n), np.int64)
            order = np.argsort(rest, kind="stable")
            groups, first, count = np.unique(rest[order], return_index=True, return_counts=True)
            place[order] = np.arange(len(n)) - np.repeat(first - seen[groups], count)
            seen[groups] += count
            before = full + np.cumsum(n // capacity) - n // capacity
            full += int((n // capacity).sum())
            columns = [batch.column("doc_id"), pa.array(ids, pa.binary()), pa.array(n), pa.array(rest), pa.array(place),
                       pa.array(before), pa.array(np.full(len(n), part))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "doc_tokens", "rest", "place", "full", "part"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, ids binary, doc_tokens long, rest long, place long, full long, part long")


def _ranked(encoded: DataFrame, capacity: int) -> DataFrame:
    """Replace ``place`` and ``full`` by numbers over all tasks, from a row for each task."""
    counts = encoded.groupBy("part", "rest").agg(F.count("*").alias("n"), F.sum(F.expr(f"doc_tokens div {capacity}")).alias("full"))
    earlier = Window.partitionBy("rest").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    rests = counts.select("part", "rest", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    by_part = counts.groupBy("part").agg(F.sum("full").alias("full"))
    fulls = by_part.select("part", F.coalesce(F.sum("full").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("full_before"))
    tasks = rests.groupBy("part").agg(F.map_from_entries(F.collect_list(F.struct("rest", "before"))).alias("before")).join(fulls, "part")
    # Written, its size is known, so the token ids are only shuffled if it's too large to broadcast.
    return encoded.join(store(tasks, "tasks"), "part").select(
        "doc_id", "ids", "doc_tokens", "rest", (F.col("place") + F.col("before")[F.col("rest")]).alias("rank"),
        (F.col("full") + F.col("full_before")).alias("full"))


def pack_documents(documents: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 2048) -> DataFrame:
    """Pieces of all documents, packed into sequences of at most ``capacity`` tokens.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    Returns a row for each piece: ``doc_id``, ``start`` (tokens of its document
    before it), ``length``, ``ids`` (little-endian unsigned 32-bit token ids),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (tokens before it in the
    sequence). Sequences are numbered from 0 and together lack fewer than
    ``capacity`` tokens. A null or empty text is its end token alone; repeated
    rows are packed each; an empty table gives no piece.
    """
    encoded = store(encode_documents(documents, tokenizer_file, end_id, capacity), "encoded")
    histogram = {r.rest: r.n for r in encoded.where("rest > 0").groupBy("rest").agg(F.count("*").alias("n")).collect()}
    plan = placements(histogram, capacity)
    first = int(encoded.agg(F.sum(F.expr(f"doc_tokens div {capacity}"))).first()[0] or 0)  # full sequences come first

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = np.searchsorted(plan["length"], np.arange(capacity + 1))
        names = ["start", "length", "sequence_id", "offset"]
        for batch in _small(batches):
            rows, pieces, cut = [], [], []
            numbers = zip(*(batch.column(c).to_numpy() for c in ("doc_tokens", "rest", "rank", "full")))
            for row, (n, rest, rank, full) in enumerate(numbers):
                here = [(k * capacity, capacity, full + k, 0) for k in range(n // capacity)]
                placed = plan[at[rest] : at[rest + 1]]
                for p in placed[(placed["rank"] <= rank) & (placed["rank"] + placed["count"] > rank)]:
                    here.append((n - rest + p["start"], p["size"], first + p["sequence"] + rank - p["rank"], p["offset"]))
                ids = batch.column("ids")[row].as_py()
                cut += [ids[start * ID.itemsize : (start + size) * ID.itemsize] for start, size, _, _ in here]
                rows += [row] * len(here)
                pieces += here
            owners = batch.select(["doc_id", "doc_tokens"]).take(pa.array(rows, pa.int32()))
            columns = np.array(pieces, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(
                [*owners.columns, *map(pa.array, columns), pa.array(cut, pa.binary())], ["doc_id", "doc_tokens", *names, "ids"]
            ).select(["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return _ranked(encoded, capacity).mapInArrow(
        run, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def packed_sequences(pieces: DataFrame) -> DataFrame:
    """The sequences themselves: ``sequence_id``, ``ids`` in order, and the ``lengths`` of the pieces, to keep documents apart."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    return pieces.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"])).alias("ids"),
        F.col("parts.length").alias("lengths"))
