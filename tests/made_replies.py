"""Block replies made up for the tests of streams."""

from __future__ import annotations


def reply(request, blocks, at=None, full=True, fault="", expected=None):
    """A batch made up for the test: its rows, then its request. ``blocks`` holds (height, branch, parent's branch)."""
    rows = [{"request_id": request, "requested_block": n, "full": full, "fetched_at": at or request, "block_number": n,
             "block_hash": f"{n}{b}", "parent_hash": f"{n - 1}{p}", "fault": fault, "expected": -1} for n, b, p in blocks]
    return [*rows, {"request_id": request, "fault": "", "expected": len(rows) if expected is None else expected}]
