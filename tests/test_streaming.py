"""Streams over several input files: batch boundaries, replays and restarts change nothing."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import Window
from pyspark.sql import functions as F

from quotelake.operators.aggregates import gold_daily_metrics
from quotelake.operators.cleaning import silver_clean
from quotelake.plans import layers
from quotelake.schemas import BRONZE_COLUMNS, TOPIC_RECORD_SCHEMA
from quotelake.session import read_table
from quotelake.sources.tables import read_parquet
from quotelake.streaming import gold as sg
from quotelake.streaming import ingest as si
from tests.fixtures import golden
from tests.oracle import compare_rows


def _split_write(df, folder, key, n):
    """Write ``df`` as ``n`` files, keeping rows with equal ``key`` together and the files in key order."""
    keys = df.select(key).distinct().withColumn("_part", F.ntile(n).over(Window.orderBy(key)))
    bounded = df.join(keys, key)
    for i in range(1, n + 1):
        bounded.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part_{i:03d}")


def test_streamed_gold_equals_batch_gold(spark, small_dir, scratch_dir):
    bronze = read_table(spark, small_dir, "bronze_quotes")
    _split_write(bronze, f"{scratch_dir}/bronze", "load_id", 4)
    for _ in range(2):
        sg.run_streaming_gold(spark, f"{scratch_dir}/bronze/*", f"{scratch_dir}/gold", f"{scratch_dir}/state",
                              max_files_per_trigger=1)
    got = [tuple(r) for r in layers.read_gold(spark, f"{scratch_dir}/gold").collect()]
    want = [tuple(r) for r in gold_daily_metrics(silver_clean(bronze)).orderBy("base_date", "bond_class").collect()]
    compare_rows(got, want, ordered=True)


def test_streamed_ingest_equals_batch_ingest(spark, small_dir, scratch_dir):
    files, lines = read_table(spark, small_dir, "quote_files"), read_table(spark, small_dir, "quote_lines")
    _split_write(lines, f"{scratch_dir}/lines", "file_id", 3)
    for _ in range(2):
        si.run_streaming_bronze_ingest(spark, f"{scratch_dir}/lines/*", files, f"{scratch_dir}/bronze",
                                       f"{scratch_dir}/state", max_files_per_trigger=1)
    got = si.read_bronze_loads(spark, f"{scratch_dir}/bronze").select(*BRONZE_COLUMNS)
    want = layers.ingest_rows(files, lines)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_refresh_loads_a_twice_registered_file_once(spark, scratch_dir):
    files, lines = golden(spark)
    src = f"{scratch_dir}/landed"
    files.coalesce(1).write.parquet(f"{src}/a")
    files.coalesce(1).write.parquet(f"{src}/b")
    for _ in range(2):
        si.run_micro_batch_refresh(spark, f"{src}/*", lines, f"{scratch_dir}/bronze", f"{scratch_dir}/silver",
                                   f"{scratch_dir}/gold", f"{scratch_dir}/state", max_files_per_trigger=1)
    assert read_parquet(spark, f"{scratch_dir}/bronze").count() == 7
    gold = {r.bond_class: r.n_records for r in layers.read_gold(spark, f"{scratch_dir}/gold").collect()}
    assert gold == {"IPCA": 4, "PRE-FIXADOS": 2}


def test_incremental_stream_refresh_equals_batch_gold(spark, scratch_dir):
    import datetime as dt

    from quotelake.plans.merges import read_stored_gold
    from tests.fixtures import RUN_AT

    src = f"{scratch_dir}/landed"
    all_lines = None
    for i in range(3):
        files, lines = golden(spark, file_id=i + 1, run_at=RUN_AT + dt.timedelta(hours=10 * i))
        files.coalesce(1).write.parquet(f"{src}/f{i}")
        all_lines = lines if all_lines is None else all_lines.unionByName(lines)
    si.run_micro_batch_refresh(spark, f"{src}/*", all_lines, f"{scratch_dir}/bronze", f"{scratch_dir}/silver",
                               f"{scratch_dir}/gold", f"{scratch_dir}/state", max_files_per_trigger=1,
                               incremental=True)
    bronze = read_parquet(spark, f"{scratch_dir}/bronze")
    want = [tuple(r) for r in gold_daily_metrics(silver_clean(bronze)).orderBy("base_date", "bond_class").collect()]
    got = [tuple(r) for r in read_stored_gold(spark, f"{scratch_dir}/gold").orderBy("base_date", "bond_class").collect()]
    compare_rows(got, want, ordered=True)
