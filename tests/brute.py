"""Plain-Python restatements of the jobs, over tables read with pyarrow."""

from __future__ import annotations

import re
from collections import defaultdict

import pyarrow.parquet as pq

QTY = re.compile(r"0x[0-9a-fA-F]{1,64}")
H64 = re.compile(r"0x[0-9a-fA-F]{64}")


def rows(root: str, name: str) -> list[dict]:
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def dec(v):
    return str(int(v[2:], 16)) if v is not None and QTY.fullmatch(v) else None


def long(v):
    if v is None or not QTY.fullmatch(v):
        return None
    n = int(v[2:], 16)
    return n if n < 2**63 else None


def lower(v):
    return None if v is None else v.lower()


def requests(root: str) -> dict[int, dict]:
    out = {}
    for r in rows(root, "request_log"):
        out.setdefault(r["request_id"], r)
    return out


def good_block_rows(root: str) -> list[dict]:
    reqs = requests(root)
    by_req = defaultdict(list)
    for r in rows(root, "rpc_blocks"):
        by_req[r["request_id"]].append(r)
    good = []
    for rid, rs in by_req.items():
        q = reqs.get(rid)
        if q is None or q["error_variant"] is not None or q["result_null"]:
            continue
        ok = all(all(x is not None and pat.fullmatch(x) for x, pat in
                     ((r["hash"], H64), (r["parent_hash"], H64), (r["number"], QTY), (r["gas_used"], QTY),
                      (r["timestamp"], QTY))) for r in rs)
        if ok:
            good.extend(rs)
    return good


def latest(items: list[dict], key, order):
    best = {}
    for it in items:
        k = key(it)
        if k not in best or order(it) > order(best[k]):
            best[k] = it
    return best


def normalize_headers(root: str) -> dict:
    good = good_block_rows(root)
    pick = latest(good, lambda r: (r["chain_id"], r["hash"].lower()),
                  lambda r: (r["fetched_at"], r["request_id"], r["requested_block"]))
    out = {}
    for (chain, bh), r in pick.items():
        out[(chain, bh)] = {
            "parent_hash": r["parent_hash"].lower(), "block_number": long(r["number"]), "author": lower(r["miner"]),
            "gas_used": dec(r["gas_used"]), "gas_limit": dec(r["gas_limit"]),
            "extra_data": (r["extra_data"] or "0x").lower() or "0x", "logs_bloom": lower(r["logs_bloom"]),
            "timestamp": dec(r["timestamp"]), "difficulty": dec(r["difficulty"]),
            "total_difficulty": "0" if r["total_difficulty"] is None else dec(r["total_difficulty"]),
            "size": long(r["size"]), "base_fee_per_gas": dec(r["base_fee_per_gas"]),
            "nonce": lower(r["nonce"]) or "0x0000000000000000",
        }
    return out


def normalize_transactions(root: str) -> dict:
    full_ids = {r["request_id"] for r in good_block_rows(root) if r["full"]}
    txs = [t for t in rows(root, "rpc_transactions") if t["request_id"] in full_ids]
    pick = latest(txs, lambda t: (t["chain_id"], t["hash"].lower()), lambda t: (t["fetched_at"], t["request_id"]))
    out = {}
    for k, t in pick.items():
        out[k] = {
            "nonce": long(t["nonce"]), "block_hash": lower(t["block_hash"]), "block_number": long(t["block_number"]),
            "transaction_index": long(t["transaction_index"]),
            "from_address": lower(t["from"]) or "0x" + "0" * 40, "to_address": lower(t["to"]),
            "value": dec(t["value"]), "gas_price": dec(t["gas_price"]), "gas": dec(t["gas"]),
            "input": (t["input"] or "0x").lower() or "0x",
            "v": long(t["v"]) if long(t["v"]) is not None else 0,
            "r": dec(t["r"]) if dec(t["r"]) is not None else "0", "s": dec(t["s"]) if dec(t["s"]) is not None else "0",
            "transaction_type": long(t["type"]),
            "max_priority_fee_per_gas": dec(t["max_priority_fee_per_gas"]), "max_fee_per_gas": dec(t["max_fee_per_gas"]),
            "access_list": t["access_list"],
        }
    return out


def normalize_logs(root: str) -> dict:
    reqs = requests(root)
    served = {rid for rid, q in reqs.items() if q["method"] == "eth_getLogs" and q["error_variant"] is None}
    logs = [lg for lg in rows(root, "rpc_logs") if lg["request_id"] in served and lg["block_hash"] is not None]
    return latest(logs, lambda lg: (lg["chain_id"], lg["block_hash"].lower(), long(lg["log_index"])),
                  lambda lg: (lg["fetched_at"], lg["request_id"]))
