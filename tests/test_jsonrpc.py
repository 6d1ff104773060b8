"""Raw JSON-RPC batch replies parsed into reply rows."""

from __future__ import annotations

import json
from datetime import datetime, timezone

from chainweave.sources.jsonrpc import parse_block_replies, parse_transaction_replies

H = "0x" + "1f" * 32
P = "0x" + "2e" * 32
REPLY = "request_id bigint, chain_id bigint, provider string, fetched_at timestamp, first_block bigint, full boolean, body string"


def made_up_block(number: str, txs):
    """A block object invented for the test."""
    return {"hash": H, "parentHash": P, "number": number, "miner": "0x" + "Ab" * 20, "stateRoot": H,
            "transactionsRoot": H, "receiptsRoot": H, "gasUsed": "0x5208", "gasLimit": "0x1C9C380",
            "extraData": "0x", "logsBloom": None, "timestamp": "0x642a71d7", "difficulty": "0x0",
            "sealFields": [], "size": "0x25a0f", "baseFeePerGas": "0x3f68d4752", "nonce": "0x0000000000000000",
            "mixHash": H, "uncles": [], "transactions": txs}


def made_up_tx(i: int):
    """A transaction object invented for the test."""
    return {"hash": "0x" + f"{i:064x}", "nonce": "0x1", "blockHash": H, "blockNumber": "0x10", "transactionIndex": hex(i),
            "from": "0x" + "aa" * 20, "to": None, "value": "0x" + "f" * 64, "gas": "0x5208", "input": "0x",
            "type": "0x2", "accessList": [{"address": "0x" + "bb" * 20, "storageKeys": [H]}], "chainId": "0x1"}


def test_full_header_null_and_error_elements(spark):
    now = datetime(2026, 11, 3, tzinfo=timezone.utc)
    full_body = json.dumps([{"jsonrpc": "2.0", "id": 16, "result": made_up_block("0x10", [made_up_tx(0), made_up_tx(1)])},
                            {"jsonrpc": "2.0", "id": 17, "result": None}])
    header_body = json.dumps([{"jsonrpc": "2.0", "result": made_up_block("latest", [H])},
                              {"jsonrpc": "2.0", "error": {"code": -32000, "message": "header not found"}}])
    replies = spark.createDataFrame([(1, 1, "p", now, 16, True, full_body), (2, 1, "p", now, 30, False, header_body)], REPLY)
    rows = {(r.request_id, r.requested_block): r for r in parse_block_replies(replies).collect()}
    assert set(rows) == {(1, 16), (1, 17), (2, 30), (2, 31)}
    assert rows[(1, 16)].transactions == ["0x" + f"{0:064x}", "0x" + f"{1:064x}"]
    assert rows[(1, 16)].gas_limit == "0x1C9C380" and rows[(1, 16)].miner == "0x" + "Ab" * 20
    assert rows[(1, 17)].hash is None and rows[(1, 17)].number is None
    assert rows[(2, 30)].number == "latest" and rows[(2, 30)].transactions == [H]
    assert rows[(2, 31)].hash is None
    txs = parse_transaction_replies(replies).collect()
    assert [t.transaction_index for t in txs] == ["0x0", "0x1"]
    assert txs[0].to is None and txs[0].value == "0x" + "f" * 64
    assert txs[0].access_list[0].storage_keys == [H] and txs[0].chain_id_hex == "0x1"
