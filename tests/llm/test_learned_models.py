from __future__ import annotations

import math
import random
import tracemalloc
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

from chainweave.llm import language_id, language_model, toxicity
from tests.llm.helpers import ODD_TEXTS, documents, words

# Made-up syllables that tell the languages apart.
SYLLABLES = {"aa": ["ba", "du", "ki", "lo"], "bb": ["sch", "ung", "ei", "rt"], "cc": ["ção", "nh", "em", "os"]}


def _text(lang: str, draw: random.Random, n: int = 40) -> str:
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randrange(1, 4))) for _ in range(n))


def test_languages_of_texts_kept_out_of_training(spark):
    draw = random.Random(4)
    langs = [draw.choice(list(SYLLABLES)) for _ in range(400)]
    rows = documents(spark, [_text(x, draw) for x in langs] + ODD_TEXTS, lang=[*langs, *[None] * len(ODD_TEXTS)])
    model = language_id.train(rows.where("doc_id % 5 <> 0"))
    got = {r.doc_id: r for r in language_id.identify(rows, model).collect()}
    held_out = range(0, 400, 5)
    assert sum(got[k].lang_pred == langs[k] and not got[k].rejected for k in held_out) >= 79
    assert [got[400 + k].lang_pred for k in (0, 1, 2, 4)] == ["und"] * 4
    assert all(0 <= r.score <= 1 for r in got.values()) and len(got) == 400 + len(ODD_TEXTS)
    assert language_id.identify(rows.where("false"), language_id.train(rows.where("false"))).count() == 0


def test_toxic_texts_kept_out_of_training(spark):
    draw = random.Random(5)
    toxic = [k % 6 == 0 for k in range(600)]
    # Insults are planted in made-up texts; one label in twenty-five is wrong.
    insults = ["idiot", "moron", "scum", "zorblat"]
    texts = [_text("aa", draw) + (" you " + " ".join(draw.sample(insults, 2)) + ", " + _text("aa", draw) if t else "") for t in toxic]
    rows = documents(spark, texts + ODD_TEXTS)
    labels = spark.createDataFrame([(k, int(t != (k % 25 == 7))) for k, t in enumerate(toxic)] + [(3000, 1), (601, None)], "doc_id long, toxic int")
    model = toxicity.train(rows, labels.where("doc_id % 5 <> 0"))
    got = {r.doc_id: r for r in toxicity.score_texts(rows, model).collect()}
    assert all(got[k].predicted == toxic[k] for k in range(0, 600, 5))
    assert all(got[600 + k].predicted == 0 for k in range(len(ODD_TEXTS)))
    assert toxicity.score_texts(rows, toxicity.train(rows, labels.where("false"))).agg(F.max("score")).first()[0] < 0.01


def test_posteriors_correct_wrong_labels():
    draw = np.random.default_rng(1)
    truth = np.arange(1000) % 5 == 0
    votes = truth[:, None] & (draw.random((1000, 6)) < 0.7)
    given = (truth != (draw.random(1000) < 0.05)).astype(float)
    posterior = toxicity.label_posteriors(np.column_stack([given, votes]), 0.1 + 0.8 * given)
    assert ((posterior > 0.5) == truth).mean() > 0.99 > (given == truth).mean()


def test_language_model_matches_plain_counts_and_beats_them(spark):
    draw = random.Random(6)
    texts = [_text(draw.choice(list(SYLLABLES)), draw, draw.randrange(1, 80)) for _ in range(500)] + ODD_TEXTS
    tokens = [[*words(t), None] for t in texts]
    count = Counter(w for k, t in enumerate(tokens) if k % 10 for w in t)
    total = sum(count.values())
    base = [sum(math.log10((count[w] + 0.1) / (total + 0.1 * (len(count) + 1))) for w in t) for t in tokens]

    got = {r.doc_id: r for r in language_model.score_language(documents(spark, texts), F.expr("doc_id % 10 <> 0")).collect()}
    assert len(got) == len(texts)
    for k, t in enumerate(tokens):
        assert (got[k].n_tokens, got[k].n_known, got[k].train_tokens) == (len(t), sum(count[w] > 0 for w in t), total)
        assert math.isclose(got[k].base_score, base[k], rel_tol=1e-9, abs_tol=1e-6)
    held_out = [got[k] for k in range(0, 500, 10)]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out) + 0.1 * sum(r.n_tokens for r in held_out)


def test_language_model_counts_every_pair_of_words(spark, monkeypatch):
    # Made-up words, most of them too rare for contexts of their own in the maximum-entropy model.
    monkeypatch.setattr(language_model, "COMMON", 60)
    draw = random.Random(7)
    texts = [" ".join(f"w{int(draw.paretovariate(0.7)) % 900}" for _ in range(draw.randrange(60))) for _ in range(400)]
    tokens = [[None, *words(t), None] for t in texts]
    pairs = Counter(p for t in tokens for p in zip(t, t[1:]))
    before = Counter(w for t in tokens for w in t[:-1])
    # With next to no weight on what the model expects, only the counts of pairs are left.
    got = {r.doc_id: r.score for r in language_model.score_language(documents(spark, texts), F.lit(True), rounds=1, prior=1e-9).collect()}
    for k, t in enumerate(tokens):
        assert math.isclose(got[k], sum(math.log10(pairs[p] / before[p[0]]) for p in zip(t, t[1:])), abs_tol=1e-5)


def test_language_model_learns_phrases_of_rare_words(spark):
    # Made-up phrases: each of 300 words has one that follows it.
    draw = random.Random(8)
    phrases = [(f"a{k}xx", f"b{k * 7 % 300}xx") for k in range(300)]
    texts = [" ".join(w for p in draw.choices(phrases, k=30) for w in p) for _ in range(300)]
    mixed = [" ".join(draw.choice(phrases)[k % 2] for k in range(60)) for _ in range(300)]
    rows = documents(spark, texts + mixed)
    got = {r.doc_id: r.score / r.n_tokens for r in language_model.score_language(rows, F.expr("doc_id < 300 and doc_id % 10 <> 0")).collect()}
    assert min(got[k] for k in range(0, 300, 10)) > max(got[k] for k in range(300, 600)) + 0.5


def test_language_model_counts_a_bucket_in_little_memory(monkeypatch):
    # Made-up words, a million of them in two buckets.
    monkeypatch.setattr(language_model, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    draw = np.random.default_rng(5)
    texts = [" ".join(map(str, draw.integers(0, 50_000, 500))) for _ in range(2000)]
    end, leaves = np.array([language_model.END]), language_model.LEAVES
    model = language_model.LeafModel(end, np.zeros(1, int), end, np.array([2000.0]), np.zeros(leaves**3, np.float32), np.zeros(leaves))
    texts = pa.RecordBatch.from_pydict({"doc_id": range(2000), "text": texts, "learn": [True] * 2000})
    rows = pa.Table.from_batches(list(language_model._dealt(model, 2)(iter([texts]))))
    bucket = rows.filter(pc.equal(rows["bucket"], 0)).combine_chunks()
    tracemalloc.start()
    try:
        language_model._counted(model, 300.0)(bucket)
        assert tracemalloc.get_traced_memory()[1] < 2 * bucket.nbytes
    finally:
        tracemalloc.stop()


def test_language_model_with_a_table_delivered_twice(spark):
    # Both parts begin with the same row.
    parts = spark.sparkContext.parallelize([(1, "one two"), (2, "three"), (1, "one two"), (3, "four five six")], 2)
    rows = spark.createDataFrame(parts, "doc_id long, text string")
    got = sorted((r.doc_id, r.n_tokens, r.n_known) for r in language_model.score_language(rows, F.lit(True), rounds=1).collect())
    assert got == [(1, 3, 3), (1, 3, 3), (2, 2, 2), (3, 4, 4)]


def test_language_model_without_rows(spark):
    assert language_model.score_language(documents(spark, []), F.lit(True)).count() == 0


def test_a_group_of_copies_does_not_become_the_toxic_class():
    # Made-up votes: ten insults in toxic texts, and 200 words that thirty copies of a toxic text share.
    draw = np.random.default_rng(3)
    row = np.arange(3000)
    toxic = row < 300
    insults = (draw.random((3000, 10)) < 0.3) & toxic[:, None]
    copied = (draw.random((3000, 200)) < 0.95) & (row < 30)[:, None]
    posterior = toxicity.label_posteriors(np.column_stack([toxic, insults, copied]), 0.1 + 0.8 * toxic)
    assert ((posterior > 0.5) == toxic).all()
