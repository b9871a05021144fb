"""Physical plans: no Python in the hot path, pruned scans, pushed filters."""

from __future__ import annotations

from orderflow.operators import metrics, quality, reconcile


def plan_text(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_reconciliation_runs_without_python(spark, tables_dir):
    plan = plan_text(reconcile.reconcile_all_returns(spark, tables_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_census_reads_only_the_date_columns(spark, tables_dir):
    plan = plan_text(quality.date_format_census(spark, tables_dir))
    assert "ReadSchema: struct<order_date:string>" in plan
    assert "ReadSchema: struct<return_date:string>" in plan


def test_listing_filters_reach_the_scan(spark, tables_dir):
    plan = plan_text(metrics.return_rate_by_product(spark, tables_dir))
    assert "StringEndsWith(path,.csv)" in plan
    assert "GreaterThan(size_bytes,0)" in plan
