"""Recorded block replies as one stream of events, judged batch by batch.

A batch's rows and its request record can arrive in any order and in several
micro-batches. A keyed stateful operator takes them in through ``ReplyBatches``,
which hands each batch out once, when it is whole.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainweave.functions.hexcodec import hex_to_long
from chainweave.operators.replies import element_is_valid

PATIENCE_MS = 10 * 60_000  # how long a batch may lack rows before it is judged without them
REMEMBER_MS = 24 * 3_600_000  # how long a judged request is known, so that repeated rows of it are ignored


class Reply(NamedTuple):
    """One block of a reply; of a height's replies the greatest is the latest."""

    fetched_at: int
    request_id: int
    requested_block: int
    block_hash: str
    parent_hash: str

    @classmethod
    def of(cls, row: dict) -> Reply:
        return cls(*(row[c] for c in cls._fields))


class Batch(NamedTuple):
    """A judged reply batch; ``fault`` is empty if it is good."""

    request_id: int
    fault: str
    rows: list[dict]


class ReplyBatches:
    """Reply batches of one chain: those that still lack rows, and which have been judged."""

    def __init__(self) -> None:
        self.waiting: dict[int, dict] = {}  # request: its rows so far, and since when it waits
        self.judged: dict[int, int] = {}  # request: when it was judged

    def completed(self, rows: list[dict], now: int) -> list[Batch]:
        """Take in arrived events; returns the batches that are whole now, each once."""
        self.judged = {request: at for request, at in self.judged.items() if at > now - REMEMBER_MS}
        for row in rows:
            if row["request_id"] not in self.judged:
                batch = self.waiting.setdefault(row["request_id"], {"since": now, "expected": -1, "fault": "", "rows": {}})
                if row["expected"] < 0:
                    batch["rows"][row["requested_block"]] = row
                else:
                    batch.update(expected=row["expected"], fault=row["fault"])
        return self._judge([r for r, b in self.waiting.items() if b["expected"] >= 0 and len(b["rows"]) >= b["expected"]], now)

    def overdue(self, now: int, patience_ms: int) -> list[Batch]:
        """The batches that have waited too long, judged by the rows there are."""
        return self._judge([r for r, b in self.waiting.items() if b["since"] <= now - patience_ms], now)

    def _judge(self, requests: list[int], now: int) -> list[Batch]:
        out = []
        for request in requests:
            batch, self.judged[request] = self.waiting.pop(request), now
            rows = list(batch["rows"].values())
            fault = "no request record" if batch["expected"] < 0 else batch["fault"]
            out.append(Batch(request, fault or min((r["fault"] for r in rows if r["fault"]), default=""), rows))
        return out


def reply_events(rpc_blocks: DataFrame, request_log: DataFrame) -> DataFrame:
    """Links of all block replies and the requests they answer, as one stream.

    A request has the number of rows that are ``expected`` of it, a link -1.
    """
    fault = F.when(F.col("hash").isNull() & F.col("number").isNull(), "null element").when(~element_is_valid(), "undecodable element")
    links = rpc_blocks.select(
        "chain_id", "request_id", "requested_block", "full", F.unix_micros("fetched_at").alias("fetched_at"),
        F.coalesce(hex_to_long("number"), F.lit(-1)).alias("block_number"), F.lower("hash").alias("block_hash"),
        F.lower("parent_hash").alias("parent_hash"), F.coalesce(fault, F.lit("")).alias("fault"), F.lit(-1).cast("bigint").alias("expected"))
    failed = F.when(F.col("error_variant").isNotNull(), F.concat(F.lit("request error: "), "error_variant")).when(F.col("result_null"), "null reply")
    expected = F.coalesce("n_results", F.col("last_block") - F.col("first_block") + 1, F.lit(1)).cast("bigint")
    absent = [F.expr(e) for e in ("-1L requested_block", "false full", "0L fetched_at", "-1L block_number", "'' block_hash", "'' parent_hash")]
    requests = request_log.where("method = 'eth_getBlockByNumber'").select(
        "chain_id", "request_id", *absent, F.coalesce(failed, F.lit("")).alias("fault"), expected.alias("expected"))
    return links.unionByName(requests)


def whole_numbers(saved: dict) -> dict:
    """JSON turns the numbers that are keys into text; turn them back."""
    return {int(key) if key.isdigit() else key: value for key, value in saved.items()}
