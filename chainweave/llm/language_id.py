"""Language of a text from averaged subword embeddings.

A text's 2-, 3- and 4-byte pieces are hashed to rows of an embedding table,
averaged and classified by a linear softmax, all trained by stochastic gradient
descent. Embedding and softmax then collapse to one score per piece and language,
so predicting only adds up table rows. Scores are calibrated on documents kept
out of training, and so is the score below which a text is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainweave.llm.words import text_blocks

PIECES, ROWS_LOG = (2, 3, 4), 16
UNDETERMINED = "und"


def segment_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of ``values[start:end]`` for ascending segments that don't overlap."""
    padded = np.concatenate([values, np.zeros((1, *values.shape[1:]), values.dtype)])
    sums = np.add.reduceat(padded, np.stack([starts, np.maximum(starts, ends)], 1).ravel())[::2]
    sums[ends <= starts] = 0
    return sums


def piece_rows(data: np.ndarray, size: int) -> np.ndarray:
    """Table row of each run of ``size`` bytes."""
    n = max(0, len(data) - size + 1)
    code = np.full(n, size, np.uint32)
    for k in range(size):
        code = code * np.uint32(0x01000193) + data[k : n + k]
    return ((code * np.uint32(0x9E3779B1)) >> np.uint32(32 - ROWS_LOG)).astype(np.uint16)


@dataclass
class LanguageModel:
    """Learned languages, a score for each table row and language, and calibration."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    heat: float = 1.0
    least: float = 0.0

    def chances(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of each language for each text of a block."""
        total = np.zeros((len(offsets) - 1, len(self.languages)))
        count = np.zeros(len(offsets) - 1)
        for size in PIECES:
            ends = np.maximum(offsets[:-1], offsets[1:] - size + 1)
            total += segment_sums(self.table[piece_rows(data, size)], offsets[:-1], ends)
            count += ends - offsets[:-1]
        return _softmax((total / np.maximum(count, 1)[:, None] + self.bias) * self.heat)


def _softmax(scores: np.ndarray) -> np.ndarray:
    p = np.exp(scores - scores.max(-1, keepdims=True))
    return p / p.sum(-1, keepdims=True)


def _histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for row, end, data, offsets in text_blocks(batch.column("text")):
            for k in range(end - row):
                own = data[offsets[k] : offsets[k + 1]]
                rows, counts = np.unique(np.concatenate([piece_rows(own, n) for n in PIECES]), return_counts=True)
                out.append((rows.tobytes(), (counts / max(1, counts.sum())).astype(np.float32).tobytes()))
        columns = [batch.column("lang"), *(pa.array([x[k] for x in out], pa.binary()) for k in (0, 1))]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "pieces", "shares"])


def train(labelled: DataFrame, each: int = 500, width: int = 16, epochs: int = 12, rejected: float = 0.001, seed: int = 1) -> LanguageModel:
    """Fit a model to the ``text`` and ``lang`` of ``labelled``, whose ``doc_id`` decides the sample.

    About ``each`` texts of every language are used (all, if there are fewer); a
    fifth of them calibrates the scores and the threshold, at most 0.5, under which
    no more than about the share ``rejected`` of such texts falls. Null texts and languages are ignored.
    """
    rows = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    counts = {x.lang: x.n for x in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}  # a row for each language
    languages = sorted(counts)
    if not languages:
        return LanguageModel([UNDETERMINED], np.zeros((1 << ROWS_LOG, 1), np.float32), np.zeros(1))
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, each / counts[lang]))])
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 30)) / (1 << 30)
    sample = rows.where(draw < share[F.col("lang")]).select("text", "lang").mapInArrow(_histograms, "lang string, pieces binary, shares binary").toPandas()
    sample = sample.sort_values(["lang", "pieces", "shares"], ignore_index=True)

    random = np.random.default_rng(seed)
    pieces = [np.frombuffer(x, np.uint16) for x in sample.pieces]
    shares = [np.frombuffer(x, np.float32) for x in sample.shares]
    target = np.searchsorted(languages, sample.lang)
    table = (random.standard_normal((1 << ROWS_LOG, width)) / width).astype(np.float32)
    out, bias = np.zeros((width, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    order = random.permutation(len(sample))
    apart, used = order[: len(order) // 5], order[len(order) // 5 :]
    for epoch in range(epochs):
        rate = 1 - epoch / epochs
        for k in random.permutation(used):
            own, weight = table[pieces[k]], shares[k][:, None]
            hidden = (own * weight).sum(0)
            error = _softmax(hidden @ out + bias)
            error[target[k]] -= 1
            table[pieces[k]] = own - (2 * rate * weight) * (out @ error)
            out -= (rate * 0.2) * np.outer(hidden, error)
            bias -= (rate * 0.002) * error
    model = LanguageModel(languages, (table @ out).astype(np.float32), bias.astype(float))
    if len(apart):
        scores = np.stack([(model.table[pieces[k]] * shares[k][:, None]).sum(0) for k in apart]) + model.bias
        right = target[apart]
        heats = np.geomspace(0.1, 1, 21)  # only ever makes scores less sure
        loss = [-np.log(_softmax(scores * h)[np.arange(len(apart)), right] + 1e-12).mean() for h in heats]
        model.heat = float(heats[int(np.argmin(loss))])
        model.least = min(0.5, float(np.quantile(_softmax(scores * model.heat).max(1), rejected, method="lower")))
    return model


def language_column(model: LanguageModel, text: str = "text") -> Column:
    """Struct of ``lang_pred``, ``score`` and ``rejected`` for a text column, as ``identify`` gives them."""

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        chances = [model.chances(data, offsets) for _, _, data, offsets in text_blocks(texts, 1 << 20)]
        chances = np.concatenate([*chances, np.zeros((0, len(model.languages)))])
        best = chances.argmax(1)
        names = pa.array([model.languages[k] for k in best], pa.string())
        return pa.StructArray.from_arrays([names, pa.array(chances[np.arange(len(best)), best])], ["lang", "score"])

    letters, found = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)), predict(F.col(text))
    return F.struct(
        F.when(letters, found["lang"]).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(letters, found["score"]).otherwise(0.0).alias("score"),
        (~letters | (found["score"] < model.least)).alias("rejected"),
    )


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Most likely language of each document.

    Reads only ``doc_id`` and ``text``. Returns a row for each input row:
    ``doc_id``, ``lang_pred``, its probability ``score`` and ``rejected`` (the
    score is below the model's threshold). A text that is null or has no letter
    is ``und`` with score 0 and rejected.
    """
    return documents.select("doc_id", language_column(model).alias("found")).select("doc_id", "found.*")
