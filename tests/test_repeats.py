"""What happens on a second run: repeated files, loads out of order, rewritten dates, retried exports."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from quotelake.operators.aggregates import gold_daily_metrics
from quotelake.operators.cleaning import silver_clean
from quotelake.operators.topics import gold_change_feed
from quotelake.plans import merges
from quotelake.plans.layers import run_bronze_ingest
from quotelake.schemas import GOLD_SCHEMA, TABLE_SCHEMAS
from quotelake.sources.tables import read_parquet
from tests.fixtures import RUN_AT, golden


def _gold(spark, keys):
    return spark.createDataFrame([(day, c, 1, 1.0, 1.0, 1.0, 1.0, 1.0, None) for day, c in keys], GOLD_SCHEMA)


def test_a_file_loads_once_and_a_retry_replaces_its_rows(spark, scratch_dir):
    bronze, reports = f"{scratch_dir}/bronze", f"{scratch_dir}/reports"
    files, lines = golden(spark)
    run_bronze_ingest(spark, files, lines, bronze, 1, reports)
    once = read_parquet(spark, bronze).count()
    run_bronze_ingest(spark, files, lines, bronze, 1, reports)
    run_bronze_ingest(spark, files, lines, bronze, 2, reports)
    assert once > 0 and read_parquet(spark, bronze).count() == once
    later_files, later_lines = golden(spark, file_id=2, run_at=RUN_AT + dt.timedelta(days=1))
    run_bronze_ingest(spark, files.union(later_files), lines.union(later_lines), bronze, 3, reports)
    assert read_parquet(spark, bronze).count() == 2 * once


def test_a_load_with_a_lower_id_is_merged_too(spark, scratch_dir):
    paths = [f"{scratch_dir}/{n}" for n in ("bronze", "silver", "gold", "reports")]
    for load_id in (10**15, 20240302):
        files, lines = golden(spark, file_id=load_id, run_at=RUN_AT + dt.timedelta(days=load_id % 7))
        merged = merges.incremental_refresh(spark, files, lines, *paths, load_id=load_id)
    want = silver_clean(read_parquet(spark, paths[0]))
    assert merges.read_silver(spark, paths[1]).exceptAll(want).count() == 0
    assert merges.read_silver(spark, paths[1]).count() == want.count()
    assert merged.count() == gold_daily_metrics(want).count() == 4


def test_a_backfill_empties_days_without_rows(spark, scratch_dir):
    bronze, gold = f"{scratch_dir}/bronze", f"{scratch_dir}/gold"
    run_bronze_ingest(spark, *golden(spark), bronze, 1, f"{scratch_dir}/reports")
    days = [dt.date(2024, 2, 28), dt.date(2024, 3, 1), dt.date(2024, 3, 2), dt.date(2024, 3, 9)]
    merges.write_gold_by_date(_gold(spark, [(d, "OLD") for d in days]), gold)
    merges.gold_backfill_range(spark, read_parquet(spark, bronze), gold, "2024-03-01", "2024-03-05")
    got = {(r.base_date, r.bond_class) for r in merges.read_stored_gold(spark, gold).collect()}
    assert got == {(days[0], "OLD"), (days[1], "IPCA"), (days[1], "PRE-FIXADOS"), (days[3], "OLD")}


def test_a_change_in_any_field_is_an_update(spark):
    base = {"base_date": 19783, "bond_class": "IPCA", "n_records": 3}
    values = [base | {"note": {"a": 1, "b": 2}}, base | {"note": {"b": 2, "a": 1}}, base | {"note": {"a": 1, "b": 3}}]
    rows = [("quotes.gold.ipca", 0, i, None, json.dumps(v), RUN_AT + dt.timedelta(hours=i)) for i, v in enumerate(values)]
    feed = gold_change_feed(spark.createDataFrame(rows, TABLE_SCHEMAS["topic_records"]))
    assert [(r.published_at.hour, r.change) for r in feed.orderBy("published_at").collect()] == [(12, "insert"), (14, "update")]
