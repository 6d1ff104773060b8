from __future__ import annotations

import random

import pyarrow as pa

from chainweave.llm.decontamination import PassageIndex, benchmark_passages
from chainweave.llm.words import block_words, text_blocks
from tests.llm.helpers import ODD_TEXTS, documents


def test_planted_passages_are_found_and_nothing_else(spark):
    draw = random.Random(2)
    text = lambda n: [f"w{draw.randrange(5000)}" for _ in range(n)]
    items = [text(n) for n in (3, 8, 20, 35, 60)]
    texts, want = list(ODD_TEXTS), set()
    for k, item in enumerate(items):
        body = text(300)
        edited = list(item)
        if len(item) > 40:
            edited[len(item) // 2] = "changed"  # leaves a similarity above 0.75
        for passage in (item, [w.upper() for w in item], edited):
            want.add((len(texts), k))
            texts.append(" ".join(body[:120] + passage + body[120:]))
        texts.append(" ".join(body + item[: len(item) // 2]))  # half a passage isn't one
    rows = [(k, " ".join(i)) for k, i in enumerate(items)] + [(90, None), (91, ""), (None, "w1 w2")]
    benchmark = spark.createDataFrame(rows, "item_id long, text string")
    got = benchmark_passages(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == want
    assert {r.first_word for r in got} == {120}
    assert benchmark_passages(documents(spark, []), benchmark).count() == 0
    assert benchmark_passages(documents(spark, texts), benchmark.where("false")).count() == 0


def test_passages_just_similar_enough_are_all_found():
    draw = random.Random(3)
    text = lambda n: [f"w{draw.randrange(5000)}" for _ in range(n)]
    items = [text(60) for _ in range(300)]
    index = PassageIndex(list(range(300)), [" ".join(x) for x in items], 5)
    # With the last 8 of 60 words replaced, 48 of 64 distinct shingles are shared: a similarity of 0.75.
    changed = [" ".join(x[:52] + text(8)) for x in items]
    for k, changed_text in enumerate(changed):
        _, _, data, offsets = next(text_blocks(pa.array([changed_text])))
        assert list(index.passages(block_words(data, offsets)[0], 0.75)) == [(k, 0, 0.75)]
