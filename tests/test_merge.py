"""Merge verdicts and next windows: fixed vectors and random forks.

Chains are synthetic: the block at height n of branch b has hash
sha256("b:n"); a fork at f switches branch from height f upwards.
"""

from __future__ import annotations

import hashlib
import random

import pytest

from chainweave.operators import chain as ch
from chainweave.streaming import reorgs

LINK = "chain_id bigint, block_number bigint, block_hash string, parent_hash string"


def h(branch: str, n: int) -> str:
    return "0x" + hashlib.sha256(f"{branch}:{n}".encode()).hexdigest()


def block(n: int, fork: int | None = None) -> tuple[int, str, str]:
    br = "fork" if fork is not None and n >= fork else "main"
    pbr = "fork" if fork is not None and n - 1 >= fork else "main"
    return n, h(br, n), h(pbr, n - 1)


def blocks(lo: int, hi: int, fork: int | None = None) -> list[tuple[int, str, str]]:
    return [block(n, fork) for n in range(lo, hi + 1)]


MIXED = blocks(11, 15) + blocks(16, 20, fork=15)

# (K, window range, fork, batch, verdict, height, window after)
VECTORS = [
    (10, None, None, [], "Nothing", None, None),
    (10, None, None, blocks(0, 10), "Ok", 10, (1, 10)),
    (10, (1, 10), None, blocks(5, 15), "Ok", 15, (6, 15)),
    (10, (6, 15), None, blocks(5, 7), "Ok", 15, (6, 15)),
    (10, (6, 15), None, blocks(3, 5), "ReorgTooDeep", None, (6, 15)),
    (10, (6, 15), None, blocks(3, 8), "Ok", 15, (6, 15)),
    (10, (6, 15), None, blocks(11, 15), "Ok", 15, (6, 15)),
    (10, (6, 15), None, blocks(17, 20), "Interrupted", 15, (6, 15)),
    (10, (6, 15), None, blocks(16, 20), "Ok", 20, (11, 20)),
    (10, (1, 10), 15, MIXED, "Interrupted", 10, (1, 10)),
    (10, (1, 10), 15, blocks(10, 20, fork=15), "Ok", 20, (11, 20)),
    (10, (6, 15), 10, blocks(16, 20, fork=10), "StepBack", 15, (6, 15)),
    (10, (6, 15), 10, blocks(13, 15, fork=10), "StepBack", 12, (6, 15)),
    (10, (6, 15), 10, blocks(11, 12, fork=10), "StepBack", 10, (6, 15)),
    (10, (6, 15), 10, blocks(8, 10, fork=10), "Reorg", 10, (6, 9)),
    (10, (6, 15), 6, blocks(16, 20, fork=6), "StepBack", 15, (6, 15)),
    (10, (6, 15), 6, blocks(10, 15, fork=6), "StepBack", 9, (6, 15)),
    (10, (6, 15), 6, blocks(5, 9, fork=6), "ReorgTooDeep", None, (6, 15)),
    (10, (6, 15), 6, blocks(8, 9, fork=6), "StepBack", 7, (6, 15)),
    (10, (6, 15), 6, blocks(7, 7, fork=6), "ReorgTooDeep", None, (6, 15)),
    (10, (6, 15), 6, blocks(6, 7, fork=6), "ReorgTooDeep", None, (6, 15)),
    (10, (6, 15), 6, blocks(5, 7, fork=6), "ReorgTooDeep", None, (6, 15)),
    (10, (6, 15), 6, blocks(5, 6, fork=6), "ReorgTooDeep", None, (6, 15)),
    (10, (6, 15), 6, blocks(4, 5, fork=6), "ReorgTooDeep", None, (6, 15)),
    (0, None, None, blocks(0, 15), "Ok", 15, (15, 15)),
    (0, (15, 15), None, blocks(14, 16), "Ok", 16, (16, 16)),
    (0, (16, 16), None, blocks(14, 16), "Ok", 16, (16, 16)),
    (0, (16, 16), None, blocks(16, 20), "Ok", 20, (20, 20)),
    (0, (20, 20), None, blocks(21, 25), "Ok", 25, (25, 25)),
]


def window_rows(chain_id: int, rng):
    if rng is None:
        return []
    lo, hi = rng
    return [(chain_id, n, x, p) for n, x, p in blocks(lo, hi)]


@pytest.mark.parametrize("case", range(len(VECTORS)))
def test_python_merge(case):
    k, rng, _, batch, verdict, height, after = VECTORS[case]
    window = {n: x for _, n, x, _ in window_rows(0, rng)}
    assert reorgs.merge(window, batch) == (verdict, height)
    nxt, _ = reorgs.apply(window, batch, verdict, height, k)
    assert (min(nxt), max(nxt)) == after if after else not nxt


def test_spark_merge_matches_vectors(spark):
    for k in (10, 0):
        cases = [(i, v) for i, v in enumerate(VECTORS) if v[0] == k]
        win = spark.createDataFrame([r for i, v in cases for r in window_rows(i, v[1])], LINK)
        bat = spark.createDataFrame([(i, n, x, p) for i, v in cases for n, x, p in v[3]], LINK)
        chains = spark.createDataFrame([(i,) for i, _ in cases], "chain_id bigint")
        verdicts = ch.merge_verdicts(win, bat, chains)
        got = {r.chain_id: (r.verdict, r.height) for r in verdicts.collect()}
        assert got == {i: (v[4], v[5]) for i, v in cases}
        nxt = ch.apply_merge(win, bat, verdicts, k).collect()
        spans = {}
        for r in nxt:
            lo, hi = spans.get(r.chain_id, (r.block_number, r.block_number))
            spans[r.chain_id] = (min(lo, r.block_number), max(hi, r.block_number))
        assert spans == {i: v[6] for i, v in cases if v[6]}
        parents = {(r.chain_id, r.block_number): r.parent_hash for r in nxt}
        hashes = {(r.chain_id, r.block_number): r.block_hash for r in nxt}
        for (c, n), p in parents.items():
            assert p == hashes.get((c, n - 1), "")


def test_random_forks_agree(spark):
    rnd = random.Random(7)
    cases = []
    for i in range(60):
        lo = rnd.randint(0, 30)
        hi = lo + rnd.randint(0, 12)
        fork = rnd.choice([None, rnd.randint(lo, hi + 8)])
        b_lo = rnd.randint(max(lo - 5, 0), hi + 4)
        b_hi = b_lo + rnd.randint(0, 8)
        cases.append((i, (lo, hi), blocks(b_lo, b_hi, fork)))
    win = spark.createDataFrame([r for i, rng, _ in cases for r in window_rows(i, rng)], LINK)
    bat = spark.createDataFrame([(i, n, x, p) for i, _, b in cases for n, x, p in b], LINK)
    chains = spark.createDataFrame([(i,) for i, _, _ in cases], "chain_id bigint")
    got = {r.chain_id: (r.verdict, r.height) for r in ch.merge_verdicts(win, bat, chains).collect()}
    for i, rng, b in cases:
        window = {n: x for _, n, x, _ in window_rows(i, rng)}
        assert got[i] == reorgs.merge(window, b), i


def test_reports_agree_with_python_merge_on_tables(spark, data_dir):
    from chainweave.plans import reports
    from chainweave.sources.recorded import Tables

    for name in ("sf0.001", "odd"):
        root = f"{data_dir}/{name}"
        t = Tables(spark, root)
        window = {}
        for r in reports.load_checkpoint(spark, root).collect():
            window.setdefault(r.chain_id, {})[r.block_number] = r.block_hash.lower()
        chosen = {}
        for r in reports.chosen_links(t).collect():
            chosen.setdefault(r.chain_id, []).append((r.block_number, r.block_hash, r.parent_hash))
        verdicts = {r.chain_id: (r.verdict, r.height) for r in reports.merge_verdict(spark, root).collect()}
        after = {}
        for r in reports.apply_merge(spark, root).collect():
            after.setdefault(r.chain_id, {})[r.block_number] = (r.block_hash, r.parent_hash)
        for chain in {r.chain_id for r in t.saved_links.select("chain_id").distinct().collect()}:
            w = window.get(chain, {})
            head = max(w) if w else None
            batch = sorted(b for b in chosen.get(chain, []) if head is not None and head < b[0] <= head + 5)
            assert verdicts[chain] == reorgs.merge(w, batch), (name, chain)
            nxt, _ = reorgs.apply(w, batch, *verdicts[chain], 200)
            got = after.get(chain, {})
            assert {n: x for n, (x, _) in got.items()} == nxt, (name, chain)
            for n, (_, p) in got.items():
                assert p == got.get(n - 1, ("",))[0]
