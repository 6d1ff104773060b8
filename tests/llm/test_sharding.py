from __future__ import annotations

import zlib
from collections import Counter

from chainweave.llm.sharding import mixture_shards, write_shards
from tests.llm.helpers import ODD_TEXTS, documents


def test_shards_are_equal_and_match_the_mixture(spark, scratch):
    sources = ["big"] * 600 + ["middle"] * 200 + ["small"] * 80 + [None] * 20 + ["one"]
    texts = (ODD_TEXTS + [f"text {k}" for k in range(1000)])[: len(sources)]
    rows = documents(spark, texts, source=sources)
    placed = mixture_shards(rows, 10)
    got = placed.collect()
    sizes = Counter(r.shard for r in got)
    assert len(got) == len(sources) and sorted(sizes) == list(range(10)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r.shard, r.slot) for r in got} == {(s, k) for s, n in sizes.items() for k in range(n)}
    for source, n in Counter(sources).items():
        each = Counter(r.shard for r in got if r.source == source)
        assert all(abs(each[s] - n / 10) <= 2 for s in range(10))
    assert all((r.size, r.text_crc32) == (len((texts[r.doc_id] or "").encode()) + 16, zlib.crc32((texts[r.doc_id] or "").encode())) for r in got)

    write_shards(rows, placed, f"{scratch}/shards")
    back = spark.read.parquet(f"{scratch}/shards")
    assert {(r.doc_id, r.shard) for r in back.collect()} == {(r.doc_id, r.shard) for r in got}


def test_few_rows_and_none(spark):
    rows = documents(spark, ["a", "b"], source=["x", "x"])
    assert sorted(r.slot for r in mixture_shards(rows, 5).collect()) == [0, 0]
    assert mixture_shards(rows.where("false"), 5).count() == 0
