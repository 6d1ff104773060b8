"""Toxicity of texts, learned by weak supervision.

Many voters look at a bounded sample of labelled documents: words of an insult
lexicon, patterns of abusive phrases, words and stems that the labels themselves
single out, and the label as one more voter that can err. A generative model estimates
by expectation maximisation how often each voter fires on toxic and on other
texts, and lets voters that repeat each other count less. Its posterior labels
train a linear classifier over hashed words and stems, which scores every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainweave.llm.words import block_words, span_hashes, text_blocks, word_spans

# Insults in English, German, French and Spanish; each word is a voter.
LEXICON = (
    "asshole bastard bitch clown crap creep disgusting dumb fool freak garbage idiot imbecile jerk loser moron "
    "pathetic pig retard scum stupid trash ugly vermin worthless "
    "abschaum arschloch bloed depp dumm ekelhaft idiotin mistkerl trottel wertlos "
    "abruti batard connard cretin debile imbecile ordure pourriture salaud "
    "basura cabron escoria estupido gilipollas idiota imbecil inutil mierda tonto"
).split()
# Abusive phrases; each pattern is a voter.
PATTERNS = (
    r"\byou(?:'re| are)? (?:an? |such |so )*(?:idiot|moron|loser|fool|stupid|dumb|pathetic|worthless)",
    r"\bshut (?:the \w+ )?up\b", r"\bgo to hell\b", r"\b(?:i|we|they) hate (?:you|them)\b", r"\bkill (?:you|your)",
    r"\b[a-z]+\*{2,}[a-z]+\b", r"\bhalt(?:'s| die) (?:maul|fresse)\b", r"\bta gueule\b", r"\bc[aá]llate\b",
)

# Words are runs of letters here: ASCII letters and all bytes of other scripts.
LETTERS_ONLY = np.ones(256, bool)
LETTERS_ONLY[97:123] = False
LETTERS_ONLY[128:] = False

WEIGHTS_LOG = 18
# Bytes of a word that stand for all its inflected and compound forms.
STEM = 4


def _buckets(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - WEIGHTS_LOG)).astype(np.int64)


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and of their stems, and the position of each."""
    starts, ends = word_spans(data, offsets, LETTERS_ONLY)
    words, stems = span_hashes(data, starts, ends), ~span_hashes(data, starts, np.minimum(ends, starts + STEM))
    return _buckets(np.concatenate([words, stems])), np.tile(starts, 2)


@dataclass
class ToxicityModel:
    """Weight of each hashed word and stem, zero for most, and the score of a text without any."""

    weights: np.ndarray
    bias: float

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability that each text of a block is toxic; a repeated word counts once."""
        found, starts = _terms(data, offsets)
        some = np.flatnonzero(self.weights[found])
        owner = np.searchsorted(offsets, starts[some], "right") - 1
        pairs = np.unique(owner << WEIGHTS_LOG | found[some])
        total = np.bincount(pairs >> WEIGHTS_LOG, self.weights[pairs & ((1 << WEIGHTS_LOG) - 1)], len(offsets) - 1)
        return 1 / (1 + np.exp(-np.clip(total + self.bias, -50, 50)))


def label_posteriors(votes: np.ndarray, start: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability of the positive class of each row of 0/1 ``votes``.

    Expectation maximisation from the probabilities ``start``. A voter whose errors
    go along with other voters' errors is weighted down by how many it repeats, from
    the first step on: else the many words that a group of copies shares would make
    that group the positive class.
    """
    votes, posterior = votes.astype(np.float32), start.astype(np.float32)
    for k in range(rounds):
        sure = np.stack([1 - posterior, posterior])
        fires = (sure @ votes + 0.1) / (sure.sum(1, keepdims=True) + 0.2)
        if k % 10 == 0:
            left = votes - posterior[:, None] * fires[1] - (1 - posterior)[:, None] * fires[0]
            left /= np.sqrt((left**2).sum(0)) + 1e-9
            weight = 1 / np.maximum(1, (np.clip(left.T @ left, 0, 1) ** 2).sum(0))
        prior = np.log(sure.sum(1) + 1)
        each = [(votes * np.log(f) + (1 - votes) * np.log(1 - f)) @ weight for f in fires]
        posterior = 1 / (1 + np.exp(np.clip(prior[0] - prior[1] + each[0] - each[1], -50, 50)))
    return posterior


def _observed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    patterns = [re.compile(p) for p in PATTERNS]
    for batch in batches:
        words = []
        for row, end, data, offsets in text_blocks(batch.column("text")):
            found, starts = _terms(data, offsets)
            pairs = np.unique((np.searchsorted(offsets, starts, "right") - 1) << WEIGHTS_LOG | found)
            at = np.searchsorted(pairs >> WEIGHTS_LOG, np.arange(end - row + 1))
            found = (pairs & ((1 << WEIGHTS_LOG) - 1)).astype(np.int32)
            words += [found[at[k] : at[k + 1]].tobytes() for k in range(end - row)]
        fired = [bytes(bool(p.search(text.lower())) for p in patterns) if text else bytes(len(patterns)) for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("toxic"), pa.array(words, pa.binary()), pa.array(fired, pa.binary())], ["toxic", "words", "patterns"])


def train(documents: DataFrame, labels: DataFrame, at_most: int = 10_000, seed: int = 1) -> ToxicityModel:
    """Fit a model to ``documents`` (``doc_id``, ``text``) with ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    About ``at_most`` labelled documents are used, chosen by a hash of the id (all,
    if there are fewer). Null labels and texts are ignored; without any labelled
    row every text scores 0.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic")
    n = known.count()
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 30)) / (1 << 30)
    chosen = known.where(draw < min(1.0, at_most / max(n, 1)))
    sample = (
        documents.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at_most rows, about
        .select("toxic", "text").mapInArrow(_observed, "toxic int, words binary, patterns binary").toPandas()
        .sort_values(["toxic", "words"], ignore_index=True)
    )
    size = 1 << WEIGHTS_LOG
    if sample.empty:
        return ToxicityModel(np.zeros(size), -50.0)
    given = sample.toxic.to_numpy(float)
    words = [np.frombuffer(x, np.int32) for x in sample.words]
    owner, column = np.repeat(np.arange(len(words)), [len(x) for x in words]), np.concatenate(words)
    seen = np.bincount(column, minlength=size)
    toxic = np.bincount(column, given[owner], size)

    # Words whose documents carry the label far more often than others do vote as well.
    base = given.mean()
    told = np.flatnonzero((seen >= 5) & (toxic > 0.5 * seen) & (toxic - base * seen > 4 * np.sqrt(seen * base * (1 - base) + 1)))
    names = pa.array(LEXICON)
    listed = np.concatenate([_buckets(block_words(d, o, LETTERS_ONLY)[0]) for _, _, d, o in text_blocks(names)])
    voters = np.union1d(told, listed[seen[listed] > 0])
    votes = np.zeros((len(words), len(voters)), np.int8)
    at = np.minimum(np.searchsorted(voters, column), max(0, len(voters) - 1))
    hit = np.flatnonzero(voters[at] == column) if len(voters) else []
    votes[owner[hit], at[hit]] = 1
    patterns = np.frombuffer(b"".join(sample.patterns), np.int8).reshape(len(words), -1)
    target = label_posteriors(np.column_stack([given, votes, patterns]), 0.1 + 0.8 * given)

    # Logistic regression on the posteriors, over words that clearly go with one side.
    share, sure = target.mean(), np.bincount(column, target[owner], size)
    clear = np.flatnonzero((seen >= 3) & (np.abs(sure - share * seen) > 4 * np.sqrt(seen * share * (1 - share) + 0.1)))
    place = np.full(size, -1)
    place[clear] = np.arange(len(clear))
    kept = place[column] >= 0
    owner, column = owner[kept], place[column[kept]]
    fitted, pace, bias = np.zeros(len(clear)), np.full(len(clear), 1e-6), float(np.log((share + 0.01) / (1.01 - share)))
    for _ in range(500):
        error = 1 / (1 + np.exp(-np.clip(np.bincount(owner, fitted[column], len(words)) + bias, -50, 50))) - target
        slope = np.bincount(column, error[owner], len(clear)) + 0.1 * fitted
        pace += slope**2
        fitted -= 0.5 * slope / np.sqrt(pace)
        bias -= error.mean()
    weights = np.zeros(size)
    weights[clear] = fitted
    # A listed insult that the sample doesn't hold counts like the usual one that it does.
    listed_weights = weights[listed][weights[listed] > 0]
    weights[listed[seen[listed] == 0]] = np.median(listed_weights) if len(listed_weights) else 0.0
    return ToxicityModel(weights, bias)


def toxicity_column(model: ToxicityModel, text: str = "text") -> Column:
    """Probability that a text is toxic, for a text column."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([*(model.scores(data, offsets) for _, _, data, offsets in text_blocks(texts)), np.zeros(0)]))

    return score(F.col(text))


def score_texts(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Toxicity of each document.

    Reads only ``doc_id`` and ``text``. Returns a row for each input row:
    ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5). Null
    and empty texts get the score of a text without known words.
    """
    found = documents.select("doc_id", toxicity_column(model).alias("score"))
    return found.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
