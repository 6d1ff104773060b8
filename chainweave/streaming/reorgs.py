"""Per-chain reorg tracking as a stateful stream of merge verdicts and accepted blocks.

Spark's keyed state holds each chain's window of at most K links. Every good
batch of full blocks is merged against it once all of its rows have arrived, and
gives one verdict row. ``Ok`` releases the batch's blocks above the head, and
``Reorg(d)`` drops the window from height d before the batch is merged again.
The blocks of a batch that doesn't fit yet are held back until the blocks below
them are there. Wherever replies differ in a height's block, the latest counts.

State is some 200 bytes for each link of the window and each block held back, so
a chain holding a third of all traffic costs no more than any other.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from chainweave.operators.chain import DEFAULT_WINDOW
from chainweave.streaming.reply_batches import PATIENCE_MS, Batch, Reply, ReplyBatches, whole_numbers

SAVED_LINK = -1  # request id of the events that load a saved window
NUMBERS = ["chain_id", "round", "request_id", "first_block", "last_block", "n_blocks", "height", "released", "window_tail", "window_head", "block_number"]
OUTPUT = ("kind string, chain_id bigint, round bigint, request_id bigint, first_block bigint, last_block bigint, n_blocks bigint, verdict string, "
          "height bigint, released bigint, window_tail bigint, window_head bigint, block_number bigint, block_hash string, parent_hash string")
VERDICT_COLUMNS = ["chain_id", "round", "request_id", "first_block", "last_block", "n_blocks", "verdict", "height", "released", "window_tail", "window_head"]
BLOCK_COLUMNS = ["chain_id", "round", "request_id", "block_number", "block_hash", "parent_hash"]


def merge(window: dict[int, str], batch: list[tuple[int, str, str]]) -> tuple[str, int | None]:
    """Merge verdict of a round against a window (height -> hash), rules applied in order."""
    if not batch:
        return "Nothing", None
    batch = sorted(batch)
    head = max(window) if window else None
    tail = min(window) if window else None
    for (h0, x0, _), (h1, _, p1) in zip(batch, batch[1:]):
        if h1 != h0 + 1 or p1 != x0:
            return "Interrupted", head
    first, last = batch[0][0], batch[-1][0]
    if not window:
        return "Ok", last
    if first > head + 1:
        return "Interrupted", head
    if last < tail:
        return "ReorgTooDeep", None
    unknown = [(h, x, p) for h, x, p in batch if h >= tail and window.get(h) != x]
    if not unknown:
        return "Ok", head
    d, _, parent = unknown[0]
    parent_known = window.get(d - 1) == parent
    if parent_known and d == head + 1:
        return "Ok", last
    if parent_known and d <= head:
        return "Reorg", d
    if d <= tail + 1:
        return "ReorgTooDeep", None
    return "StepBack", d - 1


def apply(window: dict[int, str], batch: list[tuple[int, str, str]], verdict: str, height: int | None,
          k: int) -> tuple[dict[int, str], int]:
    """Next window and the number of blocks released."""
    if verdict == "Ok":
        head = max(window) if window else None
        added = {h: x for h, x, _ in batch if head is None or h > head}
        nxt = {**window, **added}
        keep = sorted(nxt)[-max(k, 1):]
        return {h: nxt[h] for h in keep}, len(added)
    if verdict == "Reorg":
        return {h: x for h, x in window.items() if h < height}, 0
    return window, 0


class ReorgTracker(ReplyBatches):
    """One chain's window, the blocks held back above or beside it, and the batches that still lack rows."""

    def __init__(self, k: int, saved: str | None = None) -> None:
        super().__init__()
        self.k, self.rounds = max(k, 1), 0
        self.window: dict[int, Reply] = {}
        self.held: dict[int, Reply] = {}
        if saved:
            self.__dict__.update(json.loads(saved, object_hook=whole_numbers), k=self.k)
            self.window, self.held = ({n: Reply(*reply) for n, reply in replies.items()} for replies in (self.window, self.held))

    def saved(self) -> str:
        return json.dumps(self.__dict__)

    def take(self, rows: list[dict], now: int, patience_ms: int = PATIENCE_MS) -> list[dict]:
        """Take in arrived events; returns a verdict for each batch that is whole now, and the released blocks.

        Batches go by the time of their fetch. Bad ones and headers give nothing.
        """
        links = [row for row in rows if row["request_id"] == SAVED_LINK]
        if not self.window:
            self.window = {row["block_number"]: Reply.of(row) for row in links}
        batches = self.completed([row for row in rows if row["request_id"] != SAVED_LINK], now) + self.overdue(now, patience_ms)
        full = [batch for batch in batches if not batch.fault and any(row["full"] for row in batch.rows)]
        return [row for batch in sorted(full, key=lambda b: max(Reply.of(row) for row in b.rows)) for row in self._round(batch)]

    def _round(self, batch: Batch) -> Iterator[dict]:
        blocks: dict[int, Reply] = {}
        for row in batch.rows:
            number, reply = row["block_number"], Reply.of(row)
            blocks[number] = max([reply, *(known[number] for known in (blocks, self.window, self.held) if number in known)])
        links = [(number, reply.block_hash, reply.parent_hash) for number, reply in sorted(blocks.items())]
        self.rounds += 1
        verdict = "Reorg"
        while verdict == "Reorg":  # what a reorg leaves of the window fits the batch, so the second verdict is the last
            window = {number: reply.block_hash for number, reply in self.window.items()}
            verdict, height = merge(window, links)
            released = []
            if verdict == "Reorg":
                self._roll_back(height)
            elif verdict == "Ok":
                head = max(self.window, default=-1)
                released = self._release({number: reply for number, reply in blocks.items() if number > head})
            elif verdict != "ReorgTooDeep":
                self.held |= blocks
            yield {"kind": "verdict", "round": self.rounds, "request_id": batch.request_id, "first_block": links[0][0], "last_block": links[-1][0],
                   "n_blocks": len(links), "verdict": verdict, "height": height, "released": len(released),
                   "window_tail": min(self.window, default=None), "window_head": max(self.window, default=None)}
            for number, reply in released:
                yield {"kind": "block", "round": self.rounds, "request_id": reply.request_id, "block_number": number,
                       "block_hash": reply.block_hash, "parent_hash": reply.parent_hash}

    def _roll_back(self, height: int) -> None:
        """Take the blocks from ``height`` up off the window; they may fit again later."""
        self.held = {number: reply for number, reply in self.window.items() if number >= height} | self.held
        self.window = {number: reply for number, reply in self.window.items() if number < height}

    def _release(self, blocks: dict[int, Reply]) -> list[tuple[int, Reply]]:
        """Put blocks on top of the window, then those held back that follow them; trims the window to K links."""
        released = sorted(blocks.items())
        self.window |= blocks
        head = max(self.window)
        while head + 1 in self.held and self.held[head + 1].parent_hash == self.window[head].block_hash:
            head += 1
            self.window[head] = self.held[head]
            released.append((head, self.held[head]))
        self.window = {number: self.window[number] for number in sorted(self.window)[-self.k :]}
        tail = min(self.window)
        self.held = {number: reply for number, reply in self.held.items() if number > tail and self.window.get(number) != reply}
        return released


def _tracker(k: int, patience_ms: int) -> Callable:
    def track(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        tracker = ReorgTracker(k, state.get[0] if state.exists else None)
        rows = tracker.take([row for frame in frames for row in frame.to_dict("records")], state.getCurrentProcessingTimeMs(), patience_ms)
        state.update((tracker.saved(),))
        if rows:
            out = pd.DataFrame([{**row, "chain_id": int(key[0])} for row in rows])
            yield out.reindex(columns=[c.split()[0] for c in OUTPUT.split(", ")]).astype({c: "Int64" for c in NUMBERS})

    return track


def saved_link_events(links: DataFrame) -> DataFrame:
    """A saved window's links as events that load an empty state; any reply is later than they are."""
    return links.select(
        "chain_id", F.lit(SAVED_LINK).cast("bigint").alias("request_id"), F.col("block_number").alias("requested_block"), F.lit(True).alias("full"),
        F.lit(0).cast("bigint").alias("fetched_at"), "block_number", F.lower("block_hash").alias("block_hash"),
        F.lower("parent_hash").alias("parent_hash"), F.lit("").alias("fault"), F.lit(-1).cast("bigint").alias("expected"))


def track_reorgs(events: DataFrame, k: int = DEFAULT_WINDOW, patience_ms: int = PATIENCE_MS) -> DataFrame:
    """Verdict rows (``VERDICT_COLUMNS``) and released blocks (``BLOCK_COLUMNS``), told apart by ``kind``.

    ``events`` is a stream of ``reply_batches.reply_events``, with
    ``saved_link_events`` before them where a chain goes on from a saved window. A batch that
    lacks rows for ``patience_ms`` is judged without them when its chain's next
    events arrive. A released block replaces every one released earlier at its
    height or above.
    """
    return events.groupBy("chain_id").applyInPandasWithState(
        _tracker(k, patience_ms), OUTPUT, "saved string", "append", GroupStateTimeout.NoTimeout)
