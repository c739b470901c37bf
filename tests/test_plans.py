"""Physical plans: pushed filters, pruned columns, no Python in the hot path, no single-task windows."""

from __future__ import annotations

from quotelake import catalog
from quotelake.operators.cleaning import silver_clean
from quotelake.operators.export import incremental_extract, resumable_extract_rows
from quotelake.operators.quality import quarantine_invalid
from quotelake.operators.aggregates import gold_daily_metrics
from quotelake.session import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_filters_reach_the_scan(spark, small_dir):
    plan = _plan(silver_clean(read_table(spark, small_dir, "bronze_quotes")))
    assert "PushedFilters: [IsNotNull(buy_rate)" in plan
    assert "load_id" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_gold_aggregates_partially_before_the_shuffle(spark, small_dir):
    plan = _plan(gold_daily_metrics(silver_clean(read_table(spark, small_dir, "bronze_quotes"))))
    assert plan.count("HashAggregate") >= 2 or "partial" in plan.lower()


def test_extract_window_is_pushed(spark, small_dir):
    plan = _plan(incremental_extract(read_table(spark, small_dir, "bronze_quotes"), catalog.EXTRACT_AFTER, catalog.EXTRACT_BEFORE))
    assert "GreaterThan(updated_at" in plan and "LessThan(updated_at" in plan


def _planned(spark, tables_dir, name):
    """The frame of a query; for queries that write their rows first, the frame that they write."""
    if name == "resumable_extract":
        return resumable_extract_rows(read_table(spark, tables_dir, "bronze_quotes"))
    if name == "quarantine_invalid":
        return quarantine_invalid(*(read_table(spark, tables_dir, t) for t in ("quote_files", "quote_lines")))
    return getattr(catalog, name)(spark, tables_dir)


def test_no_python_evaluation(spark, small_dir):
    for name in ["csv_scan", "json_decode", "topic_schema_infer", "gold_change_feed", "resumable_extract",
                 "stamp_sequence_time", "quarantine_invalid", "lake_reconcile"]:
        plan = _plan(_planned(spark, small_dir, name))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_windows_are_partitioned(spark, small_dir):
    for name in ["stamp_sequence_time", "resumable_extract", "gold_change_feed"]:
        plan = _plan(_planned(spark, small_dir, name))
        for line in plan.splitlines():
            if line.strip().startswith("Window ["):
                assert "SinglePartition" not in line, (name, line)


def test_backfill_range_is_pushed_as_stamps(spark, small_dir):
    from quotelake.plans.merges import day_range_predicate

    bronze = read_table(spark, small_dir, "bronze_quotes")
    plan = _plan(gold_daily_metrics(silver_clean(bronze.where(day_range_predicate("2024-03-01", "2024-03-31")))))
    assert "GreaterThanOrEqual(updated_at" in plan and "LessThan(updated_at" in plan


def test_new_loads_are_pushed_by_load_id(spark, small_dir):
    bronze = read_table(spark, small_dir, "bronze_quotes")
    from pyspark.sql import functions as F

    plan = _plan(bronze.where(F.col("load_id") > F.lit(5)).select("updated_at"))
    assert "GreaterThan(load_id,5)" in plan
