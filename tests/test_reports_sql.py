"""Every report job against its reference SQL in DuckDB, on two table sets."""

from __future__ import annotations

import math

import duckdb
import pytest

from chainweave.plans import reports
from chainweave.plans.oracles import oracle_statements
from chainweave.schemas import TABLES


def _norm(v):
    if isinstance(v, float):
        return "inf" if math.isinf(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    root = f"{data_dir}/{request.param}"
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return root, con


@pytest.mark.parametrize("name", sorted(oracle_statements()))
def test_job_matches_sql(spark, tables, name):
    root, con = tables
    df = getattr(reports, name)(spark, root)
    rel = con.sql(oracle_statements()[name])
    assert df.columns == rel.columns
    got = sorted((tuple(_norm(r[c]) for c in df.columns) for r in df.collect()), key=repr)
    want = sorted((tuple(_norm(x) for x in r) for r in rel.fetchall()), key=repr)
    assert got == want
