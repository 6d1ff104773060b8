"""Provider audit, latency quantiles and block scans against plain-Python restatements."""

from __future__ import annotations

from collections import defaultdict

import pytest

from chainweave.plans import reports

import brute


def failed(q) -> bool:
    return q["error_variant"] is not None or q["result_null"] or q["deadline_exceeded"]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_audit_providers(spark, data_dir, tables):
    root = f"{data_dir}/{tables}"
    reqs = brute.requests(root)
    heights = defaultdict(list)
    for t in brute.rows(root, "rpc_transactions"):
        if t["hash"] is not None and brute.long(t["block_number"]) is not None:
            heights[(t["chain_id"], t["hash"].lower())].append(brute.long(t["block_number"]))
    logs = defaultdict(set)
    for lg in brute.rows(root, "rpc_logs"):
        logs[(lg["request_id"], (lg["transaction_hash"] or "").lower())].add(brute.long(lg["log_index"]))
    exps = {(e["chain_id"], e["transaction_hash"].lower(), e["expected_logs"]) for e in brute.rows(root, "log_expectations")}
    served = [q for q in reqs.values() if q["method"] == "eth_getLogs" and not failed(q)]
    want = {}
    for p in brute.rows(root, "providers"):
        mine = [q for q in served if q["provider"] == p["provider"]]
        checked = mismatched = 0
        for chain, tx, expected in exps:
            if (chain, tx) not in heights:
                continue
            h = min(heights[(chain, tx)])
            covering = [q for q in mine if q["chain_id"] == chain and q["first_block"] is not None
                        and q["first_block"] <= h <= q["last_block"]]
            if not covering:
                continue
            checked += 1
            actual = set().union(*(logs.get((q["request_id"], tx), set()) for q in covering)) - {None}
            mismatched += len(actual) != expected
        want[p["provider"]] = (checked, mismatched, bool(mine) and mismatched == 0)
    got = {r.provider: (r.n_checked, r.n_mismatched, r.accepted) for r in reports.audit_providers(spark, root).collect()}
    assert got == want


def test_latency_quantiles_within_rank_tolerance(spark, small):
    durations = defaultdict(list)
    for q in brute.requests(small).values():
        if not failed(q):
            durations[(q["provider"], q["method"])].append(q["duration_s"])
    got = reports.latency_quantiles(spark, small).collect()
    assert {(r.provider, r.method) for r in got} == set(durations)
    for r in got:
        xs = sorted(durations[(r.provider, r.method)])
        n = len(xs)
        assert r.n_requests == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in xs
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert any(abs(rank - q * n) <= max(0.01 * n, 1) for rank in ranks), (r.provider, r.method, q)


def test_scan_blocks_lists_each_reply_transaction_once(spark, small):
    good = [r for r in brute.good_block_rows(small) if r["full"]]
    pick = brute.latest(good, lambda r: (r["chain_id"], brute.long(r["number"])),
                        lambda r: (r["fetched_at"], r["request_id"], r["requested_block"]))
    txs = defaultdict(dict)
    for t in brute.rows(small, "rpc_transactions"):
        txs[(t["request_id"], (t["block_hash"] or "").lower())][t["hash"].lower()] = brute.long(t["transaction_index"])
    got = {(r.chain_id, r.block_number): r for r in reports.scan_blocks(spark, small).collect()}
    assert set(got) == set(pick)
    for k, r in pick.items():
        listed = txs.get((r["request_id"], r["hash"].lower()), {})
        assert got[k].transactions == [h for h, _ in sorted(listed.items(), key=lambda kv: (kv[1], kv[0]))]
        assert got[k].parent_hash == r["parent_hash"].lower()
