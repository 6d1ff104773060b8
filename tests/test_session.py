"""Shared work folders and materialisation."""

from __future__ import annotations

from chainweave.session import checkpoint_root, materialize, new_run_dir


def test_run_folders_are_fresh_and_under_the_shared_root(spark):
    root = checkpoint_root(spark)
    a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_materialize_keeps_rows_and_cuts_lineage(spark):
    df = spark.range(100).selectExpr("id", "id * 2 AS twice").where("id % 3 = 0")
    out = materialize(df)
    assert sorted(out.collect()) == sorted(df.collect())
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert "Filter" not in plan
