"""Repairing tables: repeated and replayed loads, rollbacks, reloads, restores, missed exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quotelake.operators.aggregates import gold_daily_metrics
from quotelake.operators.cleaning import silver_clean
from quotelake.plans import layers, marks, merges, sinks
from quotelake.plans.restore import restore_tables
from quotelake.plans.rollback import roll_back_load
from quotelake.schemas import BRONZE_COLUMNS, EXPECTED_HEADER, OFFSET_COMMIT_SCHEMA, TOPIC_RECORD_SCHEMA
from quotelake.session import read_table
from quotelake.sources.tables import read_parquet
from quotelake.streaming.ingest import run_micro_batch_refresh
from tests.fixtures import GOLDEN_LINES, RUN_AT, golden, quote_files, quote_lines
from tests.oracle import compare_rows


def _same(got, want):
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def _days(spark, n, first=1):
    """``n`` files, each run on a day of its own."""
    pairs = [golden(spark, file_id=first + i, run_at=RUN_AT + dt.timedelta(days=first + i)) for i in range(n)]
    files, lines = pairs[0]
    for more_files, more_lines in pairs[1:]:
        files, lines = files.union(more_files), lines.union(more_lines)
    return files, lines


def _assert_rebuilt(spark, paths):
    want = silver_clean(read_parquet(spark, paths[0]))
    _same(merges.read_silver(spark, paths[1]), want)
    columns = gold_daily_metrics(want).columns
    compare_rows([tuple(r) for r in merges.read_stored_gold(spark, paths[2]).select(columns).collect()],
                 [tuple(r) for r in gold_daily_metrics(want).collect()])


def test_a_load_repeated_with_other_files_is_merged_again(spark, scratch_dir):
    paths = [f"{scratch_dir}/{n}" for n in ("bronze", "silver", "gold", "reports")]
    merges.incremental_refresh(spark, *_days(spark, 1, first=9), *paths, load_id=1)
    merges.incremental_refresh(spark, *_days(spark, 2), *paths, load_id=2)
    merges.incremental_refresh(spark, *_days(spark, 4, first=2), *paths, load_id=2)  # one file less, three more
    assert read_parquet(spark, paths[0]).where("load_id = 2").select(F.to_date("updated_at")).distinct().count() == 4
    _assert_rebuilt(spark, paths)
    assert merges.unmerged_loads(spark, read_parquet(spark, paths[0]), paths[1]).count() == 0


def test_a_replayed_micro_batch_with_more_files_is_merged_again(spark, scratch_dir):
    paths = [f"{scratch_dir}/{n}" for n in ("bronze", "silver", "gold")]
    landed, (files, lines) = f"{scratch_dir}/landed", _days(spark, 3)
    for i, checkpoint in enumerate(("first", "second")):  # a lost checkpoint numbers its batches anew
        files.where(F.col("file_id") > i).coalesce(1).write.mode("append").parquet(landed)
        run_micro_batch_refresh(spark, landed, lines, *paths, f"{scratch_dir}/{checkpoint}", incremental=True)
        _assert_rebuilt(spark, paths)


def test_a_rollback_keeps_what_other_loads_brought(spark, scratch_dir):
    paths = [f"{scratch_dir}/{n}" for n in ("bronze", "silver", "gold", "reports")]
    merges.incremental_refresh(spark, *_days(spark, 2), *paths, load_id=1)
    before = merges.read_silver(spark, paths[1]).count()
    bronze = read_parquet(spark, paths[0])
    copies = bronze.where(F.to_date("updated_at") == bronze.agg(F.to_date(F.min("updated_at"))).first()[0])
    faulty = copies.unionByName(bronze.withColumn("updated_at", F.col("updated_at") + F.expr("INTERVAL 40 DAYS")))
    layers.write_load(faulty.drop("append_id", "load_id"), paths[0], 2)
    merges.silver_incremental_merge(spark, read_parquet(spark, paths[0]), paths[1])
    merges.gold_upsert_merge(spark, read_parquet(spark, paths[0]), paths[2])
    assert merges.read_silver(spark, paths[1]).count() == 2 * before
    for _ in range(2):
        gold = roll_back_load(spark, *paths[:3], load_id=2)
        assert read_parquet(spark, paths[0]).where("load_id = 2").count() == 0
        assert merges.read_silver(spark, paths[1]).count() == before and gold.count() == 4
        _assert_rebuilt(spark, paths)


def _reordered(order):
    return [";".join(line.split(";")[i] for i in order) for line in GOLDEN_LINES]


def test_rejected_files_reload_by_header_name(spark, scratch_dir):
    swapped, lower = _reordered([7, 0, 2, 1, 6, 5, 4, 3]), [EXPECTED_HEADER.lower(), *GOLDEN_LINES[1:]]
    unreadable = [EXPECTED_HEADER.replace("Data Base", "Data Vencimento"), *GOLDEN_LINES[1:]]
    contents = {1: GOLDEN_LINES, 2: swapped, 3: lower, 4: unreadable, 5: [EXPECTED_HEADER + ";", *GOLDEN_LINES[1:]]}
    files, lines = quote_files(spark, [(i, RUN_AT) for i in contents]), quote_lines(spark, contents)
    bronze, reports = f"{scratch_dir}/bronze", f"{scratch_dir}/reports"
    layers.run_bronze_ingest(spark, files, lines, bronze, 1, reports)
    want = read_parquet(spark, bronze).select(*BRONZE_COLUMNS)
    got = layers.reload_rejected_files(spark, files, lines, bronze, 2, reports)
    assert {r.file_id for r in got.collect()} == {2, 3}
    for file_id in (2, 3):
        _same(got.where(F.col("file_id") == file_id).select(*BRONZE_COLUMNS), want)
    assert {r.file_id for r in read_parquet(spark, f"{reports}/unreadable_files").collect()} == {4, 5}
    assert layers.reload_rejected_files(spark, files, lines, bronze, 3, reports).count() == 0
    assert read_parquet(spark, bronze).count() == 3 * want.count()


def test_export_and_its_gaps_are_all_of_bronze(spark, small_dir, scratch_dir):
    bronze = read_table(spark, small_dir, "bronze_quotes")
    cut = bronze.agg(F.expr("percentile_approx(load_id, 0.5)")).first()[0]
    for part in (bronze.where(F.col("load_id") <= cut), bronze, bronze):
        sent = marks.export_loads(spark, part, f"{scratch_dir}/rows", f"{scratch_dir}/state")
        gaps = marks.export_gaps(spark, part, f"{scratch_dir}/state", f"{scratch_dir}/gaps")
        _same(sent.unionByName(gaps), part)


def _record(offset, value, topic="quotes.bronze.ipca"):
    return (topic, 0, offset, None, value, RUN_AT)


def test_sinks_catch_up_and_then_read_nothing(spark, scratch_dir):
    offsets = [3, 4, 9, 10, 70_000, 70_001, 200_000]
    records = spark.createDataFrame([_record(o, None if o == 9 else "{}") for o in [*offsets, 10]], TOPIC_RECORD_SCHEMA)
    commits = spark.createDataFrame([("lake", "quotes.bronze.ipca", 0, 4, RUN_AT), ("idle", "quotes.bronze.ipca", 0, 300_000, RUN_AT)],
                                    OFFSET_COMMIT_SCHEMA)
    for share in (0.5, 1.0, 1.0):
        report = sinks.catch_up(spark, records, commits, f"{scratch_dir}/lake", f"{scratch_dir}/state", share)
    rows = sorted(tuple(r)[:2] + tuple(r)[4:] for r in report.collect())
    assert rows == [(1, "idle", 300_000, 300_000, 0, 0), (1, "lake", 4, 11, 3, 2), (2, "idle", 300_000, 300_000, 0, 0),
                    (2, "lake", 11, 200_001, 3, 3), (3, "idle", 300_000, 300_000, 0, 0), (3, "lake", 200_001, 200_001, 0, 0)]
    assert spark.read.text(f"{scratch_dir}/lake").groupBy("sink_name").count().collect() == [("lake", 5)]


def test_redelivered_records_change_nothing_in_a_restore(spark, small_dir, scratch_dir):
    records = read_table(spark, small_dir, "topic_records")
    paths = lambda name: [f"{scratch_dir}/{name}/{t}" for t in ("bronze", "silver", "gold")]
    once, twice = restore_tables(spark, records, *paths("a")), restore_tables(spark, records.union(records), *paths("b"))
    assert once.count() > 0
    compare_rows([tuple(r) for r in twice.collect()], [tuple(r) for r in once.collect()])
