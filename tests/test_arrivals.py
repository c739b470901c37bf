"""Files that land while a refresh is running, and records written around a compaction.  All input is made up."""

from __future__ import annotations

import datetime as dt
import time

import pytest
from quotelake.functions.parsing import parse_decimal_comma
from quotelake.operators.export import extract_loss_audit
from quotelake.sources.tables import overwrite_table, read_parquet
from quotelake.streaming import ingest
from tests.fixtures import RUN_AT, golden


def _wait_for_rows(spark, path, count, seconds=90):
    until = time.time() + seconds
    while time.time() < until:
        try:
            if (found := read_parquet(spark, path).count()) >= count:
                return found
        except Exception:  # the table is not there yet, or is being written
            pass
        time.sleep(0.5)
    return read_parquet(spark, path).count()


@pytest.mark.parametrize("late", ["lines", "files"])
def test_running_refresh_loads_files_that_land_later(spark, scratch_dir, late):
    files, lines = f"{scratch_dir}/files", f"{scratch_dir}/lines"
    first, second = golden(spark, 1), golden(spark, 2, RUN_AT + dt.timedelta(hours=1))
    first[0].write.parquet(f"{files}/a")
    first[1].write.parquet(f"{lines}/a")
    query = ingest.run_micro_batch_refresh(spark, f"{files}/*", f"{lines}/*", f"{scratch_dir}/bronze", f"{scratch_dir}/silver",
                                           f"{scratch_dir}/gold", f"{scratch_dir}/state", processing_time="1 second")
    try:
        assert _wait_for_rows(spark, f"{scratch_dir}/bronze", 7) == 7
        parts = [(second[0], f"{files}/b"), (second[1], f"{lines}/b")]
        for frame, path in parts if late == "lines" else reversed(parts):
            frame.write.parquet(path)
            time.sleep(4)
        assert _wait_for_rows(spark, f"{scratch_dir}/bronze", 14) == 14
    finally:
        query.stop()


def test_overwrite_keeps_the_table_definition(spark, scratch_dir):
    path = f"{scratch_dir}/table"
    overwrite_table(spark.createDataFrame([(1, "a")], "n long, name string"), path)
    overwrite_table(spark.createDataFrame([("b", 2)], "name string, n int"), path)
    assert read_parquet(spark, path).dtypes == [("n", "bigint"), ("name", "string")]
    with pytest.raises(ValueError):
        overwrite_table(spark.createDataFrame([(1,)], "other long"), path)
    assert read_parquet(spark, path).count() == 1


def test_a_number_with_a_line_break_is_no_number(spark):
    got = spark.createDataFrame([("5,25",), ("5,25\r",), ("5,25\n",)], "v string").select(parse_decimal_comma("v").alias("n")).collect()
    assert [r.n for r in got] == [5.25, None, None]


def test_loss_audit_of_an_empty_table(spark, small_dir):
    from quotelake.session import read_table

    assert extract_loss_audit(read_table(spark, small_dir, "bronze_quotes").limit(0)).count() == 0
