"""Normalised records and exact sums against plain-Python restatements."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from chainweave.operators import normalize
from chainweave.plans import reports
from chainweave.sources.recorded import Tables

import brute


def test_headers(spark, small):
    want = brute.normalize_headers(small)
    got = {(r.chain_id, r.block_hash): r.asDict() for r in reports.normalize_headers(spark, small).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        for field, value in w.items():
            assert got[k][field] == value, (k, field)


def test_transactions(spark, small):
    want = brute.normalize_transactions(small)
    got = {(r.chain_id, r.hash): r.asDict() for r in reports.normalize_transactions(spark, small).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        for field, value in w.items():
            if field != "access_list":
                assert got[k][field] == value, (k, field)


def test_access_lists(spark, small):
    want = brute.normalize_transactions(small)
    got = defaultdict(list)
    for r in reports.normalize_access_lists(spark, small).collect():
        got[(r.chain_id, r.hash)].append(r)
    assert set(got) == set(want)
    for k, t in want.items():
        items = t["access_list"]
        rs = sorted(got[k], key=lambda r: -1 if r.item_index is None else r.item_index)
        if items is None or len(items) == 0:
            assert [(r.item_index, r.list_state) for r in rs] == [(None, "absent" if items is None else "empty")]
        else:
            assert [(r.item_index, r.address, r.storage_keys, r.list_state) for r in rs] == [
                (i, it["address"].lower(), [s.lower() for s in it["storage_keys"] or []], "filled")
                for i, it in enumerate(items)]


def test_block_value_totals_are_exact(spark, small):
    txs = brute.normalize_transactions(small)
    per = defaultdict(list)
    for (chain, _), t in txs.items():
        per[(chain, t["block_hash"])].append(int(t["value"]))
    got = {(r.chain_id, r.block_hash): (r.n_transactions, r.total_value, r.max_value)
           for r in reports.block_value_totals(spark, small).collect()}
    assert got == {k: (len(v), str(sum(v)), str(max(v))) for k, v in per.items()}


def test_logs(spark, small):
    want = brute.normalize_logs(small)
    got = {(r.chain_id, r.block_hash, r.log_index): r for r in reports.normalize_logs(spark, small).collect()}
    assert set(got) == set(want)
    for k, lg in want.items():
        r = got[k]
        assert r.address == lg["address"].lower()
        assert r.topics == [t.lower() for t in lg["topics"]]
        assert r.removed == lg["removed"]
        assert r.transaction_index == brute.long(lg["transaction_index"])


def test_transaction_logs_count_zero_too(spark, small):
    logs = brute.normalize_logs(small)
    per = defaultdict(list)
    for (chain, bh, idx), lg in logs.items():
        per[(chain, bh, (lg["transaction_hash"] or "").lower())].append(idx)
    got = reports.transaction_logs(spark, small).collect()
    txs = brute.normalize_transactions(small)
    assert len(got) == len(txs)
    for r in got:
        want = sorted(per.get((r.chain_id, r.block_hash, r.hash), []), key=lambda x: (x is None, x))
        assert (r.n_logs, r.log_indexes) == (len(want), want)


def test_decode_quantities(spark, small):
    got = reports.decode_quantities(spark, small).collect()
    raw = {(t["request_id"], t["hash"]): t for t in brute.rows(small, "rpc_transactions")}
    assert len(got) == len(raw)
    for r in got:
        t = raw[(r.request_id, r.hash)]
        assert r.value_dec == brute.dec(t["value"]) and r.gas_dec == brute.dec(t["gas"])
        assert r.nonce_long == brute.long(t["nonce"]) and r.v_long == brute.long(t["v"])
        bad = sum(1 for f in ("value", "gas", "gas_price", "nonce", "v")
                  if t[f] is not None and not brute.QTY.fullmatch(t[f]))
        assert r.n_invalid == bad


def test_logs_without_an_index_are_chosen_alike_in_any_order(spark, data_dir):
    t = Tables(spark, f"{data_dir}/odd")
    rows = t.rpc_logs.where("log_index is null and block_hash is not null")
    assert rows.groupBy("request_id", "block_hash").count().where("count > 1").count() > 0
    kept = [sorted(map(repr, normalize.normalize_logs(df, t.request_log).collect())) for df in (
        rows.coalesce(1).sortWithinPartitions("data"), rows.coalesce(1).sortWithinPartitions(F.desc("data")))]
    assert kept[0] == kept[1]
