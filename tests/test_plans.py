"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

from chainweave.plans import reports
from chainweave.sources.recorded import Tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scans(df, table: str) -> list[str]:
    text = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in text.splitlines() if "FileScan" in line and f"{table}.parquet" in line]


def test_height_bound_reaches_the_scan(spark, small):
    df = reports.scan_blocks(spark, small, 17_400_002, 17_400_004)
    pushed = [s for s in scans(df, "rpc_blocks") if "requested_block" in s.split("PushedFilters")[-1]]
    assert pushed, plan(df)


def test_unused_columns_are_not_read(spark, small):
    for s in scans(reports.normalize_headers(spark, small), "rpc_blocks"):
        schema = s.split("ReadSchema:")[-1]
        assert "mix_hash" not in schema and "uncles" not in schema
    for s in scans(reports.canonical_chain(spark, small), "block_archive"):
        assert "block_data" not in s.split("ReadSchema:")[-1]
    for s in scans(reports.request_counts(spark, small), "request_log"):
        assert "error_message" not in s.split("ReadSchema:")[-1]


def test_top_k_limits_each_partition_before_the_shuffle(spark, small):
    assert "WindowGroupLimit" in plan(reports.retain_tail(spark, small))


def test_reply_selection_combines_map_side(spark, small):
    text = plan(reports.dedupe_responses(spark, small))
    assert "partial_max_by" in text or "Partial" in text
