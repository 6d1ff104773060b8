from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from chainweave.llm import embedding_dedup, minhash_dedup
from chainweave.llm.components import component_labels
from tests.llm.helpers import ODD_TEXTS, documents, shingles, smallest_reachable


def _edited(words: list[str], edits: int, draw: random.Random) -> str:
    words = list(words)
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"new{draw.random()}"
    return " ".join(words)


@pytest.mark.parametrize("block", [1000, 7])
def test_documents_match_comparing_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(minhash_dedup, "BLOCK", block)
    draw = random.Random(3)
    bases = [[f"w{draw.randrange(4000)}" for _ in range(120)] for _ in range(6)]
    texts = ODD_TEXTS + [_edited(draw.choice(bases), draw.randrange(6), draw) for _ in range(150)]
    sets = [shingles(t) for t in texts]
    links = [(a, b) for b in range(len(texts)) for a in range(b) if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    want = smallest_reachable(list(range(len(texts))), links)

    got = minhash_dedup.near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {k: (len(sets[k]), c, c == k) for k, c in want.items()}
    assert len(got) == len(texts)


def test_joint_similarity_is_close_to_the_true_one():
    draw = np.random.default_rng(1)
    for share in (0.5, 0.75, 0.9):
        common, own = int(1000 * share), (1000 - int(1000 * share)) // 2
        values = draw.integers(0, 1 << 64, (40, common + 2 * own), dtype=np.uint64)
        a, b = (minhash_dedup.sketch(list(v)) for v in (values[:, : common + own], np.roll(values, own, 1)[:, : common + own]))
        sizes = np.full(40, common + own)
        assert abs(minhash_dedup.joint_similarity(a, b, sizes, sizes).mean() - common / (common + 2 * own)) < 0.03


def test_only_members_with_a_likely_partner_are_sent_with_their_sets():
    values = np.random.default_rng(4).integers(0, 1 << 64, 900, dtype=np.uint64)
    registers = minhash_dedup.sketch([values[:400], values[20:420], values[450:850]])
    band = int((registers[0] == registers[1]).reshape(-1, minhash_dedup.BAND).all(1).argmax())
    rows = pa.table({
        "id": [1, 2, 3], "component": [1, 2, 3], "main": [1] * 3, "band": [band] * 3, "member": [True] * 3, "outsider": [False, True, True],
        "n_shingles": [400] * 3, "registers": [r.tobytes() for r in registers]})
    assert minhash_dedup._with_partners(75)(rows).column("id").to_pylist() == [1, 2]


def test_components_of_long_paths_and_rings(spark):
    links = [(k, k + 1) for k in range(0, 60)] + [(k, 100 + (k - 99) % 20) for k in range(100, 120)] + [(7, 7)]
    got = {r.id: r.component for r in component_labels(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(1, 61), 0), **dict.fromkeys(range(101, 120), 100)}


@pytest.mark.parametrize("block", [500, 15])
def test_vectors_match_comparing_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_dedup, "BLOCK", block)
    draw = np.random.default_rng(5)
    bases = draw.standard_normal((20, 64))
    rows = [(k, [float(np.float32(x)) for x in bases[k % 20] + draw.standard_normal(64) * 0.2 * draw.random()], k % 3) for k in range(300)]
    rows += [(300, rows[4][1], 1), (301, rows[4][1], 1), (302, rows[4][1], None)]
    odd = [(400, None, 1), (401, [], 1), (402, [0.0] * 64, 1), (403, [float("nan")] * 64, 1), (404, [None, 1.0], 1), (405, [1.0, 2.0], 1)]
    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.93
    links = [(a, b) for a in range(303) for b in range(303) if a != b and close[a, b] and rows[a][2] is not None and rows[a][2] == rows[b][2]]
    want = smallest_reachable([r[0] for r in rows + odd], links)

    got = embedding_dedup.near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {k: (sum(a == k for a, _ in links), c) for k, c in want.items()}


@pytest.mark.parametrize(("dimensions", "vectors"), [(64, 5000), (64, 10_000_000), (4, 1_000_000)])
def test_filters_find_nearly_all_close_vectors(dimensions, vectors):
    draw = np.random.default_rng(2)
    a = draw.standard_normal((1000, dimensions))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b = draw.standard_normal((1000, dimensions))
    b -= (a * b).sum(1, keepdims=True) * a
    b = 0.93 * a + np.sqrt(1 - 0.93**2) * b / np.linalg.norm(b, axis=1, keepdims=True)
    filters = embedding_dedup.CapFilters(dimensions, vectors)
    found = [len(np.intersect1d(x, y)) > 0 for x, y in zip(filters.passed(a), filters.passed(b), strict=True)]
    assert np.mean(found) >= 0.995


def test_empty_tables(spark):
    assert minhash_dedup.near_duplicates(documents(spark, [])).count() == 0
    assert embedding_dedup.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_pipeline_keeps_documents_without_an_id(spark):
    text = "a text of some ten words that no other has"
    rows = [(1, "the first text, which has an id"), (None, "the first text, which has an id"), (None, text), (None, text), (None, "short one")]
    kept = corpus_pipeline.one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert {tuple(r) for r in kept} == {rows[0], rows[2], rows[4]}
    assert len(kept) == 3
