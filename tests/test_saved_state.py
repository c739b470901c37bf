"""Exports and sinks that save how far they got, and go on from there."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quotelake import catalog
from quotelake.operators.export import resumable_extract_rows
from quotelake.plans import marks, sinks
from quotelake.schemas import OFFSET_COMMIT_SCHEMA, TOPIC_RECORD_SCHEMA
from quotelake.session import read_table

T0 = dt.datetime(2024, 3, 1)


def _same(got, want):
    return got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_load_export_goes_on_from_its_saved_marks(spark, small_dir, scratch_dir):
    bronze = read_table(spark, small_dir, "bronze_quotes")
    out, state = f"{scratch_dir}/rows", f"{scratch_dir}/state"
    half = bronze.approxQuantile("load_id", [0.5], 0.0)[0]
    marks.export_loads(spark, bronze.where(F.col("load_id") <= half), out, state)
    sent = marks.export_loads(spark, bronze, out, state)
    assert _same(sent, resumable_extract_rows(bronze))
    saved = spark.read.parquet(f"{state}/load_marks")
    assert saved.count() == bronze.where("load_id IS NOT NULL").select("load_id").distinct().count()
    assert saved.agg(F.max("mark")).first()[0] == bronze.agg(F.max("updated_at")).first()[0]
    assert marks.export_loads(spark, bronze, out, state).count() == resumable_extract_rows(bronze).count()


def test_load_export_repeats_a_run_without_marks(spark, scratch_dir):
    bronze = spark.createDataFrame([(1, T0), (2, T0), (2, T0 + dt.timedelta(1))], "load_id long, updated_at timestamp")
    out, state = f"{scratch_dir}/rows", f"{scratch_dir}/state"
    bronze.write.parquet(f"{out}/run=0")  # what a run left that failed before it saved its marks
    assert marks.export_loads(spark, bronze, out, state).count() == 2


def test_extract_saves_the_next_mark(spark, small_dir, scratch_dir):
    bronze = read_table(spark, small_dir, "bronze_quotes")
    rows = marks.extract_window(spark, bronze, catalog.EXTRACT_AFTER, catalog.EXTRACT_BEFORE, f"{scratch_dir}/rows",
                                f"{scratch_dir}/state").collect()
    stamps = [r.updated_at for r in rows]
    assert stamps == sorted(stamps)
    last = max(stamps, default=dt.datetime.fromisoformat(catalog.EXTRACT_AFTER))
    assert marks.saved_mark(spark, f"{scratch_dir}/state") == (1, last)


def test_sinks_commit_and_go_on(spark, scratch_dir):
    def records(offsets):
        rows = [("t", 0, i, None, None if i == 5 else f"v{i}", T0) for i in offsets]
        return spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)

    commits = spark.createDataFrame([("a", "t", 0, 2, T0), ("b", "t", 0, 4, T0), ("b", "u", 0, 0, T0)], OFFSET_COMMIT_SCHEMA)
    out, state = f"{scratch_dir}/copied", f"{scratch_dir}/state"
    first = sinks.resume_sinks(spark, records([0, 1, 2, 3, 3, 4, 5]), commits, out, state)
    assert sorted((r.sink_name, r.offset) for r in first.collect()) == [("a", 2), ("a", 3), ("a", 4), ("b", 4)]
    saved = sinks.saved_commits(spark, state).collect()
    assert sorted((r.sink_name, r.next_offset) for r in saved) == [("a", 6), ("b", 6)]
    both = sinks.resume_sinks(spark, records(range(8)), commits, out, state)
    assert sorted((r.sink_name, r.offset) for r in both.collect()) == [
        ("a", 2), ("a", 3), ("a", 4), ("a", 6), ("a", 7), ("b", 4), ("b", 6), ("b", 7)]


def test_rejected_records_are_kept_aside(spark, scratch_dir):
    values = ['{"buy_rate":1.5}', '{"buy_rate":"x"}', None]  # the second one is made up to have a wrong type
    recs = spark.createDataFrame([("quotes.bronze.pre", 3, i, None, v, T0) for i, v in enumerate(values)], TOPIC_RECORD_SCHEMA)
    checked = sinks.store_checked_records(spark, recs, f"{scratch_dir}/checked")
    assert sorted((r.offset, r.accepted) for r in checked.collect()) == [(0, True), (1, False), (2, False)]
    rejected = spark.read.parquet(f"{scratch_dir}/checked/accepted=false").collect()
    assert sorted((r.partition, r.offset, r.value) for r in rejected) == [(3, 1, values[1]), (3, 2, None)]
