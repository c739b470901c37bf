"""The made-up nine-line file through bronze, silver and gold under both date bases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quotelake.operators.aggregates import gold_daily_metrics, sort_rows
from quotelake.plans import layers
from quotelake.sources.tables import read_parquet
from tests.fixtures import RUN_AT, golden


def _gold(spark, bronze, basis):
    return [r.asDict() for r in sort_rows(gold_daily_metrics(layers.silver_rows(bronze, basis))).collect()]


def test_ingest_basis_counts_and_stamps(spark):
    files, lines = golden(spark)
    bronze = layers.ingest_rows(files, lines, "ingest")
    assert bronze.count() == 7
    stamps = sorted((r.bond_class, r.updated_at) for r in bronze.collect())
    start = RUN_AT - dt.timedelta(hours=1)
    ipca = [t for c, t in stamps if c == "IPCA"]
    pre = [t for c, t in stamps if c == "PRE-FIXADOS"]
    assert ipca == [start + dt.timedelta(milliseconds=100 * i) for i in range(4)]
    assert pre == [start + dt.timedelta(milliseconds=100 * i) for i in range(3)]
    assert layers.silver_rows(bronze, "ingest").count() == 6


def test_ingest_basis_gold(spark):
    files, lines = golden(spark)
    gold = _gold(spark, layers.ingest_rows(files, lines, "ingest"), "ingest")
    assert len(gold) == 2
    ipca, pre = gold
    assert (ipca["base_date"], ipca["bond_class"], ipca["n_records"]) == (dt.date(2024, 3, 1), "IPCA", 4)
    assert ipca["avg_buy_rate"] == pytest.approx(3.25)
    assert ipca["avg_sell_rate"] == pytest.approx(5.0)
    assert ipca["avg_buy_price"] == pytest.approx(1000.0)
    assert ipca["avg_sell_price"] == pytest.approx(1495.0)
    assert ipca["avg_base_price"] == pytest.approx(1494.0)
    assert ipca["avg_spread_pct"] == pytest.approx(10.0)
    assert (pre["bond_class"], pre["n_records"]) == ("PRE-FIXADOS", 2)
    assert pre["avg_buy_rate"] == pytest.approx(9.0)
    assert pre["avg_sell_rate"] == pytest.approx(9.375)
    assert pre["avg_spread_pct"] == pytest.approx(4.0625)


def test_quote_basis_gold(spark):
    files, lines = golden(spark)
    bronze = layers.ingest_rows(files, lines, "quote")
    assert bronze.count() == 7
    assert layers.silver_rows(bronze, "quote").count() == 5
    gold = _gold(spark, bronze, "quote")
    keyed = {(g["base_date"], g["bond_class"]): g for g in gold}
    assert len(keyed) == 4
    g = keyed[(dt.date(2024, 2, 1), "IPCA")]
    assert g["n_records"] == 2 and g["avg_buy_rate"] == pytest.approx(4.5) and g["avg_spread_pct"] == pytest.approx(8.75)
    z = keyed[(dt.date(2024, 2, 2), "IPCA")]
    assert z["n_records"] == 1 and z["avg_buy_rate"] == 0.0 and z["avg_spread_pct"] is None
    assert keyed[(dt.date(2024, 2, 2), "PRE-FIXADOS")]["avg_spread_pct"] == pytest.approx(3.125)


def test_reload_doubles_counts_keeps_means(spark, scratch_dir):
    files, lines = golden(spark, file_id=1)
    files2, lines2 = golden(spark, file_id=2, run_at=RUN_AT + dt.timedelta(minutes=10))
    bronze_path = f"{scratch_dir}/bronze"
    layers.run_bronze_ingest(spark, files, lines, bronze_path, 1, f"{scratch_dir}/reports")
    once = _gold(spark, read_parquet(spark, bronze_path), "ingest")
    layers.run_bronze_ingest(spark, files2, lines2, bronze_path, 2, f"{scratch_dir}/reports")
    twice = _gold(spark, read_parquet(spark, bronze_path), "ingest")
    assert [g["n_records"] * 2 for g in once] == [g["n_records"] for g in twice]
    for a, b in zip(once, twice):
        assert a["avg_buy_rate"] == pytest.approx(b["avg_buy_rate"])


def test_retried_load_replaces_itself(spark, scratch_dir):
    files, lines = golden(spark)
    bronze_path = f"{scratch_dir}/bronze"
    for _ in range(2):
        result = layers.run_bronze_ingest(spark, files, lines, bronze_path, 7, f"{scratch_dir}/reports")
    assert read_parquet(spark, bronze_path).count() == 7
    assert result.counts == {"rows": 7, "rows_IPCA": 4, "rows_PRE-FIXADOS": 3}


def test_full_refresh_writes_every_stage(spark, scratch_dir):
    files, lines = golden(spark)
    res = layers.full_refresh(spark, files, lines, f"{scratch_dir}/b", f"{scratch_dir}/s", f"{scratch_dir}/g",
                              f"{scratch_dir}/r", 1)
    assert res.silver == {"read": 7, "kept": 6} and res.gold_rows == 2
    counts = {r.stage: r.n_rows for r in spark.read.parquet(res.audit_path).collect()}
    assert counts == {"ingested": 7, "silver_read": 7, "silver_kept": 6, "gold": 2}
    assert layers.read_gold(spark, f"{scratch_dir}/g").where(F.col("bond_class") == "IPCA").first().n_records == 4
