"""Traces, balances, the address index, lost transactions and the archive audit against plain Python."""

from __future__ import annotations

import re

import pytest
from chainweave.operators import  audit
from chainweave.plans import reports
from chainweave.schemas import BLOCK_ARCHIVE, PUBLISH_LOG
from chainweave.sources.recorded import Tables

PADDED = re.compile("0x0{24}[0-9a-f]{40}")


def trace(payments, flagged):
    """Replay payments (chain, height, hash, sender, receiver, value) that are in order."""
    reached = {key: (0, None, None) for key in flagged}
    for chain, height, name, sender, receiver, value in payments:
        if value and receiver and (chain, sender) in reached:
            reached.setdefault((chain, receiver), (reached[chain, sender][0] + 1, name, height))
    return reached


def test_audit_of_the_recorded_archive(spark, small):
    tables = Tables(spark, small)
    got = {r.publish_seq: r for r in reports.audit_archive(spark, small).collect()}
    rows = {r.publish_seq: r["count"] for r in tables.block_archive.groupBy("publish_seq").count().collect()}
    commits = {r.publish_seq for r in tables.publish_log.collect()}
    assert {seq: (r.committed, r.n_rows) for seq, r in got.items()} == {seq: (seq in commits, rows.get(seq, 0)) for seq in commits | set(rows)}
    assert sum(r.n_bad for r in got.values()) == reports.archive_row_faults(spark, small).count()
