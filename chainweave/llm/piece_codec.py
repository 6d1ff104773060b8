"""Texts to unigram pieces and back, with giant texts split over many tasks.

A text is cut into chunks, where possible between words, which no piece crosses.
Such chunks are cut into pieces on their own. Where a stretch without spaces is
longer than a chunk, a piece may reach over the cut, by fewer characters than the
longest piece has; that overhang is the state at the cut. Each chunk yields a
matrix: the best score from each state at its start to each at its end. Products
of these matrices, with maximum for sum and sum for product, give the best score
of every state at every cut. From there each chunk traces its pieces back alone,
for each state at its end, and following the states from the last chunk to the
first tells which of them holds. The result is that of one pass over the text.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainweave.llm.storage import store
from chainweave.llm.unigram import MARK, WORDS, PieceFinder, Vocabulary

CHUNK_CHARS = 1 << 15
# Words whose pieces a worker process remembers; it starts anew beyond them.
REMEMBERED = 1 << 18
IMPOSSIBLE = -(1 << 60)


def cuts(text: str, size: int) -> Iterator[tuple[int, int, bool]]:
    """Start, end and whether a piece may cross the end, of chunks of at most ``size`` characters."""
    start = 0
    while len(text) - start > size:
        end = text.rfind(MARK, start + 1, start + size + 1)
        while end > start and text[end - 1] == MARK:
            end -= 1
        across = end <= start
        end = start + size if across else end
        yield start, end, across
        start = end
    yield start, len(text), False


class PieceEncoder:
    """Cuts strings into pieces for a vocabulary."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary, self.finder, self.known = vocabulary, PieceFinder(vocabulary), {}
        self.states = vocabulary.longest
        self.alphabet = frozenset(p for p in vocabulary.scores if len(p) == 1)

    def ways(self, text: str, ahead: str, seeds: list[int]) -> tuple[list, list]:
        """Best score of each position, and where its last piece starts.

        ``seeds`` are the scores of the states at the start: the characters that a
        piece from before reaches into ``text``. Pieces may end in ``ahead``.
        """
        best, back = [IMPOSSIBLE] * (len(text) + len(ahead) + 1), [-1] * (len(text) + len(ahead) + 1)
        best[: len(seeds)] = seeds[: len(best)]
        whole = text + ahead
        for end, pieces in enumerate(self.finder.endings(whole)):
            top, start = best[end], -1
            for size, score in pieces:
                if 0 <= end - size < len(text) and best[end - size] > IMPOSSIBLE and score + best[end - size] > top:
                    top, start = score + best[end - size], end - size
            if 0 < end <= len(text) and whole[end - 1] not in self.vocabulary.scores and best[end - 1] > IMPOSSIBLE:
                score = best[end - 1] + self.vocabulary.unknown_score
                if score > top:
                    top, start = score, end - 1
            best[end], back[end] = top, start
        return best, back

    def trace(self, whole: str, back: list, end: int) -> tuple[int, list[int]]:
        """State at the start and ids of the pieces that lead to position ``end``."""
        ids: list[int] = []
        while end > 0 and back[end] >= 0:
            piece = whole[back[end] : end]
            known = self.vocabulary.ids.get(piece)
            ids += self.vocabulary.outside(piece)[::-1] if known is None else [known]
            end = back[end]
        return end, ids[::-1]

    def word(self, word: str) -> list[int]:
        """Ids of the best pieces of a word."""
        if not self.alphabet.issuperset(word):
            return self.trace(word, self.ways(word, "", [0])[1], len(word))[1]
        # Every position is reached: each character is a piece. Pieces come by their end, longest first.
        best, back = [0] + [IMPOSSIBLE] * len(word), [0] * (len(word) + 1)
        for last, (size, score) in self.finder.automaton.iter(word):
            start = last + 1 - size
            score += best[start]
            if score > best[last + 1]:
                best[last + 1], back[last + 1] = score, start
        ids, end = [], len(word)
        while end:
            ids.append(self.vocabulary.ids[word[back[end] : end]])
            end = back[end]
        return ids[::-1]

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text that no piece reaches into or out of."""
        known, parts = self.known, []
        for word in WORDS.findall(text):
            part = known.get(word)
            if part is None:
                if len(known) >= REMEMBERED:
                    known.clear()
                part = known[word] = array("i", self.word(word)).tobytes()
            parts.append(part)
        return np.frombuffer(b"".join(parts), np.int32)


@lru_cache(1)
def _encoder(vocabulary: Vocabulary) -> PieceEncoder:
    """One encoder for all tasks that a worker process runs."""
    return PieceEncoder(vocabulary)


def _lists(rows: list[np.ndarray]) -> pa.ListArray:
    at = np.concatenate([[0], np.cumsum([len(x) for x in rows])]).astype(np.int32)
    return pa.ListArray.from_arrays(at, np.concatenate([*rows, np.zeros(0, np.int32)]).astype(np.int32))


class PieceDecoder:
    """Puts texts together from piece ids."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.prefix = int(vocabulary.dummy_prefix)
        self.pieces = {k: p.replace(MARK, " ").encode("utf-8", "surrogatepass") for k, p in vocabulary.texts.items()}
        self.pieces |= {k: bytes([b]) for b, k in enumerate(vocabulary.bytes)}

    def text(self, ids: list[int]) -> bytes:
        return b"".join([self.pieces.get(k, b"") for k in ids])[self.prefix :]


def encode_texts(documents: DataFrame, vocabulary: Vocabulary, chunk: int = CHUNK_CHARS) -> DataFrame:
    """Piece ids of each document.

    Reads only ``doc_id`` and ``text``. Returns a row for each input row:
    ``doc_id``, ``piece_ids``, ``text_crc32`` of the text and ``decoded_crc32`` of
    what the pieces decode to. Null and empty texts have no pieces.
    """
    chunk = max(chunk, vocabulary.longest)
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_crc32", F.crc32("text"))
    kind = documents.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary)
        for batch in batches:
            names = [x for x in batch.schema.names if x != "text"]
            for k in range(0, batch.num_rows, 250):
                part = batch.slice(k, 250)
                columns = [part.column(x) for x in names]
                if "part" in names:
                    yield pa.RecordBatch.from_arrays([*columns, _lists([encoder.encode(x.as_py()) for x in part.column("text")])], [*names, "piece_ids"])
                    continue
                ids = [encoder.encode(vocabulary.marked(x.as_py())) for x in part.column("text")]
                decoded = pa.array([crc32(decoder.text(x.tolist())) for x in ids], pa.int64())
                yield pa.RecordBatch.from_arrays([*columns, _lists(ids), decoded], [*names, "piece_ids", "decoded_crc32"])

    decoder = PieceDecoder(vocabulary)
    short = rows.where(F.length("text") < chunk).mapInArrow(encode, f"doc_id {kind}, text_crc32 long, piece_ids array<int>, decoded_crc32 long")

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                (row,) = batch.slice(k, 1).to_pylist()
                text, before = vocabulary.marked(row.pop("text")), False
                for part, (start, end, across) in enumerate(cuts(text, chunk)):
                    ahead = text[end : end + vocabulary.longest - 1] if across else ""
                    yield pa.RecordBatch.from_pylist([row | {"part": part, "text": text[start:end], "ahead": ahead, "before": before, "across": across}], chunks)
                    before = across

    long = rows.where(F.length("text") >= chunk).withColumn("row", F.monotonically_increasing_id())
    schema = f"doc_id {kind}, text_crc32 long, row long, part int, text string, ahead string, before boolean, across boolean"
    chunks = pa.schema([("doc_id", pa.string() if kind == "string" else pa.int64()), ("text_crc32", pa.int64()), ("row", pa.int64()), ("part", pa.int32()),
                        ("text", pa.string()), ("ahead", pa.string()), ("before", pa.bool_()), ("across", pa.bool_())])
    parts = store(long.mapInArrow(split, schema).repartition("row", "part"), "chunks")
    alone = parts.where("not before and not across").select("row", "part", "text").mapInArrow(encode, "row long, part int, piece_ids array<int>")
    joined = alone.union(_across_cuts(parts.where("before or across"), vocabulary))
    ids = joined.groupBy("row").agg(F.expr("flatten(transform(array_sort(collect_list(struct(part, piece_ids))), x -> x.piece_ids))").alias("piece_ids"))
    names = parts.where("part = 0").select("row", "doc_id", "text_crc32")
    long_texts = decode_pieces(names.join(ids, "row").withColumn("ids", F.col("piece_ids")), vocabulary)
    return short.select("doc_id", "piece_ids", "text_crc32", "decoded_crc32").union(
        long_texts.select("doc_id", F.col("ids").alias("piece_ids"), "text_crc32", F.crc32("text")))


def _across_cuts(parts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``row``, ``part`` and ``piece_ids`` of chunks that pieces reach across."""
    states = vocabulary.longest

    def matrices(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(vocabulary)
        for frame in frames:
            found = []
            for text, ahead, before in zip(frame.text, frame.ahead, frame.before, strict=True):
                out = np.full((states, states), IMPOSSIBLE)
                for state in range(min(states, len(text) + 1) if before else 1):
                    ends = encoder.ways(text, ahead, [IMPOSSIBLE] * state + [0])[0][len(text) :]
                    out[state, : len(ends)] = ends
                found.append(out.tobytes())
            yield frame[["row", "part"]].assign(matrix=found)

    def seeds(frame: pd.DataFrame) -> pd.DataFrame:
        """Scores of the states at the start of each chunk: max-plus products from the left."""
        frame, rows = frame.sort_values("part"), []
        state, last = None, -2
        for part, matrix in zip(frame.part, frame.matrix, strict=True):
            if part != last + 1 or state is None:
                state = np.concatenate([[0], np.full(states - 1, IMPOSSIBLE)])
            rows.append(state.tolist())
            state = np.maximum((state[:, None] + np.frombuffer(matrix, np.int64).reshape(states, states)).max(0), IMPOSSIBLE)
            if (state[1:] <= IMPOSSIBLE // 2).all():  # a cut that nothing crosses: start anew
                state = None
            last = part
        return frame[["row", "part"]].assign(seeds=rows)

    def traces(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(vocabulary)
        for frame in frames:
            starts, ids = [], []
            for text, ahead, seed in zip(frame.text, frame.ahead, frame.seeds, strict=True):
                best, back = encoder.ways(text, ahead, [int(x) if x > IMPOSSIBLE // 2 else IMPOSSIBLE for x in seed])
                ways = [encoder.trace(text + ahead, back, end) if best[end] > IMPOSSIBLE else (0, []) for end in range(len(text), len(text + ahead) + 1)]
                starts.append([w[0] for w in ways])
                ids.append([w[1] for w in ways])
            yield frame[["row", "part"]].assign(starts=starts, ways=ids)

    def ends(frame: pd.DataFrame) -> pd.DataFrame:
        """State at the end of each chunk, followed from the right."""
        frame, rows = frame.sort_values("part", ascending=False), []
        state, last = 0, -2
        for part, starts in zip(frame.part, frame.starts, strict=True):
            state = state if part == last - 1 else 0
            rows.append(state)
            state, last = int(starts[state]), part
        return frame[["row", "part"]].assign(state=rows)

    key = ["row", "part"]
    scores = parts.select(*key, "text", "ahead", "before").mapInPandas(matrices, "row long, part int, matrix binary")
    seeded = parts.select(*key, "text", "ahead").join(scores.groupBy("row").applyInPandas(seeds, "row long, part int, seeds array<long>"), key)
    traced = store(seeded.mapInPandas(traces, "row long, part int, starts array<int>, ways array<array<int>>"), "traces")
    chosen = traced.select(*key, "starts").groupBy("row").applyInPandas(ends, "row long, part int, state int")
    return traced.join(chosen, key).select(*key, F.expr("ways[state]").alias("piece_ids"))


def decode_pieces(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace ``piece_ids`` by the ``text`` they stand for; null ids give an empty text.

    The mark U+2581 decodes to a space, so a text that held it itself changes.
    """
    decoder = PieceDecoder(vocabulary)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [decoder.text(x.values.to_pylist() if x.is_valid else []).decode("utf-8", "replace") for x in batch.column("piece_ids")]
            others = [x for x in batch.schema.names if x != "piece_ids"]
            yield pa.RecordBatch.from_arrays([*(batch.column(x) for x in others), pa.array(texts, pa.string())], [*others, "text"])

    schema = encoded.drop("piece_ids", "text").withColumn("text", F.lit("")).schema
    return encoded.drop("text").mapInArrow(decode, schema)
