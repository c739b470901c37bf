"""Refreshes read only what they need: files that were spoilt after their last use do no harm.  All input is made up."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

from quotelake.plans import layers
from quotelake.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA
from quotelake.session import checkpoint_root
from quotelake.sources.tables import read_parquet
from quotelake.streaming import gold as sg
from quotelake.streaming import ingest as si
from tests.fixtures import RUN_AT, golden


def _spoil(folder):
    """Overwrite the data files below a folder with bytes that no reader accepts."""
    spoilt = list(Path(folder).rglob("part-*.parquet"))
    assert spoilt
    for path in spoilt:
        path.write_bytes(b"deliberately corrupted for this test")


def test_lines_of_loaded_files_are_not_read_again(spark, scratch_dir):
    files, lines = f"{scratch_dir}/files", f"{scratch_dir}/lines of the day"
    # the ids of the later files enclose that of the first, so a range of ids would include it
    for ids in ([5], [1, 9]):
        for i in ids:
            registered, text = golden(spark, i, RUN_AT + dt.timedelta(hours=i))
            registered.write.parquet(f"{files}/{i}")
            text.write.parquet(f"{lines}/{i}")
        si.run_streaming_bronze_ingest(spark, f"{lines}/*", f"{files}/*", f"{scratch_dir}/bronze", f"{scratch_dir}/state")
        if ids == [5]:
            _spoil(f"{lines}/5")
    assert read_parquet(spark, f"{scratch_dir}/bronze").count() == 3 * 7


def test_lines_that_landed_before_their_registration_are_found(spark, scratch_dir):
    parts = {i: golden(spark, i, RUN_AT + dt.timedelta(hours=i)) for i in (1, 2, 3)}

    def rows_after(registered, landed):
        for i in registered:
            parts[i][0].write.parquet(f"{scratch_dir}/files/{i}")
        for i in landed:
            parts[i][1].write.parquet(f"{scratch_dir}/lines/{i}")
        si.run_streaming_bronze_ingest(spark, f"{scratch_dir}/lines/*", f"{scratch_dir}/files/*", f"{scratch_dir}/bronze",
                                       f"{scratch_dir}/state")
        return read_parquet(spark, f"{scratch_dir}/bronze").count()

    assert rows_after(registered=[1], landed=[1, 2]) == 7
    assert rows_after(registered=[2, 3], landed=[3]) == 21


def test_new_gold_rows_are_compared_only_with_their_own_days(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(sg, "ROWS_PER_FILE", 2)

    def rows(day, numbers):
        values = {"bond_class": "IPCA", "updated_at": dt.datetime(2024, 3, day, 12)}
        return spark.createDataFrame([tuple(values.get(c, float(n)) for c in BRONZE_COLUMNS) for n in numbers], BRONZE_SCHEMA)

    def added(frame, batch_id):
        return sorted(r.buy_rate for r in sg.add_new_rows(spark, frame, f"{scratch_dir}/seen", batch_id).collect())

    assert added(rows(1, [1, 2, 2]), 0) == [1, 2]
    _spoil(f"{scratch_dir}/seen/stamp_day=2024-03-01")
    assert added(rows(2, range(9)), 1) == list(range(9))
    assert added(rows(2, [3, 10]), 2) == [10]
    assert added(rows(2, [3, 10]), 2) == [10]  # a replay
    assert added(rows(2, []), 3) == []


def test_parsed_lines_are_removed_after_an_append(spark, scratch_dir):
    work = Path(checkpoint_root(spark)) / "quotelake"
    before = set(os.listdir(work)) if work.is_dir() else set()
    layers.run_bronze_ingest(spark, *golden(spark), f"{scratch_dir}/bronze", 1, f"{scratch_dir}/reports")
    assert set(os.listdir(work)) == before
    quarantined = read_parquet(spark, f"{scratch_dir}/reports/quarantine/load_id=1").collect()
    assert [(r.line_no, r.reason) for r in quarantined] == [(7, "missing")]


def test_a_load_without_new_files_reads_no_lines(spark, scratch_dir, monkeypatch):
    given, append = [], layers.append_files
    monkeypatch.setattr(layers, "append_files", lambda files, lines, *a, **k: given.append(lines.count()) or append(files, lines, *a, **k))
    files, lines = golden(spark)
    for load in (1, 2):
        layers.run_bronze_ingest(spark, files, lines, f"{scratch_dir}/bronze", load, f"{scratch_dir}/reports")
    assert given == [lines.count(), 0]


def test_a_stream_claims_files_by_their_distinct_ids(spark, scratch_dir, monkeypatch):
    plans, claim = [], si.claim_files
    monkeypatch.setattr(si, "claim_files", lambda files, *a: plans.append(
        files._jdf.queryExecution().optimizedPlan().toString()) or claim(files, *a))
    files, lines = golden(spark)
    files.write.parquet(f"{scratch_dir}/files")
    lines.write.parquet(f"{scratch_dir}/lines")
    si.run_streaming_bronze_ingest(spark, f"{scratch_dir}/lines", f"{scratch_dir}/files", f"{scratch_dir}/bronze", f"{scratch_dir}/state")
    line_ids = plans[0].split("\n+- ", 1)[1]
    assert line_ids.startswith("Aggregate [file_id")  # not a row for every line


def test_exported_values_are_parsed_once(spark):
    from quotelake.operators.topics import exported_bronze_rows

    values = ['{"buy_rate":1.5,"bond_class":"IPCA","updated_at":1000}', '{"buy_rate":"1.5"}', "[1]", "{} {}", "null", None, "{}"]
    records = spark.createDataFrame([("quotes.bronze.pre", 0, i, v) for i, v in enumerate(values)],
                                    "topic string, partition int, offset long, value string")
    rows = exported_bronze_rows(records)
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1
    assert sorted((r.buy_rate or 0, r.bond_class or "") for r in rows.collect()) == [(0, ""), (0, ""), (1.5, "IPCA")]


def test_rows_are_dealt_out_before_copies_are_sought(spark):
    from quotelake.operators.cleaning import dedup_rows

    rows = spark.createDataFrame([(i % 3, float("nan")) for i in range(9)] + [(None, None)] * 2, "a int, b double")
    distinct = dedup_rows(rows)
    plan = distinct._jdf.queryExecution().executedPlan().toString()
    assert "REBALANCE" in plan[plan.rindex("Aggregate("):]
    assert distinct.count() == 4
