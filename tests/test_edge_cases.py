"""Edge cases of single operators on small hand-written rows (all values made up)."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from quotelake.functions.parsing import parse_dayfirst_date, parse_decimal_comma
from quotelake.operators import cleaning, export, ingest, quality, topics
from quotelake.schemas import BRONZE_SCHEMA, BRONZE_TABLE_SCHEMA, EXPECTED_HEADER, TOPIC_RECORD_SCHEMA
from tests.fixtures import quote_files, quote_lines


def test_decimal_comma(spark):
    df = spark.createDataFrame([("1234,56",), ("1.234,56",), ("abc",), ("",), ("-",), ("N/D",), ("0,00",), ("-1,5",)], "s string")
    got = [r[0] for r in df.select(parse_decimal_comma("s")).collect()]
    assert got == [1234.56, None, None, None, None, None, 0.0, -1.5]


def test_dayfirst_date(spark):
    df = spark.createDataFrame([("03/02/2024",), ("3/2/2024",), ("31/02/2024",), ("2024-02-03",), ("",), ("003/02/2024",)], "s string")
    got = [r[0] for r in df.select(parse_dayfirst_date("s")).collect()]
    feb3 = dt.date(2024, 2, 3)
    assert got == [feb3, feb3, None, None, None, None]


def test_one_class_only(spark):
    files = quote_files(spark, [(1, dt.datetime(2024, 3, 1, 12))])
    lines = quote_lines(spark, {1: [EXPECTED_HEADER, "Tesouro IPCA+;15/05/2035;01/02/2024;5,00;5,25;2000,00;1990,00;1989,00"]})
    from quotelake.plans.layers import wanted_rows
    classes = {r.bond_class for r in wanted_rows(files, lines).collect()}
    assert classes == {"IPCA"}


def _bronze(spark, rows):
    return spark.createDataFrame(rows, BRONZE_SCHEMA)


def test_drop_incomplete(spark):
    t = dt.datetime(2024, 3, 1, 11)
    rows = [(None, 1.0, 1.0, 1.0, 1.0, "IPCA", t), (float("nan"), 1.0, 1.0, 1.0, 1.0, "IPCA", t),
            (0.0, 1.0, 0.0, 1.0, 1.0, "IPCA", t), (1.0, 1.0, 1.0, 1.0, 1.0, "", t)]
    kept = cleaning.drop_incomplete(_bronze(spark, rows)).collect()
    assert [(r.buy_rate, r.bond_class) for r in kept] == [(0.0, "IPCA"), (1.0, "")]


def test_dedup_before_upper(spark):
    t = dt.datetime(2024, 3, 1, 11)
    rows = [(1.0, 2.0, 3.0, 4.0, 5.0, "ipca", t), (1.0, 2.0, 3.0, 4.0, 5.0, "IPCA", t),
            (1.0, 2.0, 3.0, 4.0, 5.0, "IPCA", t)]
    silver = cleaning.silver_clean(_bronze(spark, rows)).collect()
    assert sorted(r.bond_class for r in silver) == ["IPCA", "IPCA"]


def test_dedup_nan_and_null_are_equal(spark):
    t = dt.datetime(2024, 3, 1, 11)
    nan = float("nan")
    rows = [(nan, None, 1.0, 1.0, 1.0, "IPCA", t), (nan, None, 1.0, 1.0, 1.0, "IPCA", t)]
    assert cleaning.dedup_rows(_bronze(spark, rows)).count() == 1


def test_stamps_cross_midnight(spark):
    df = spark.createDataFrame(
        [(1, 2, "IPCA", dt.datetime(2024, 3, 2, 0, 59, 59, 900000)), (1, 3, "IPCA", dt.datetime(2024, 3, 2, 0, 59, 59, 900000))],
        "file_id long, line_no int, bond_class string, run_at timestamp",
    )
    stamped = ingest.stamp_sequence_time(df)
    days = [r.base_date for r in cleaning.derive_base_date(stamped).orderBy("line_no").collect()]
    assert days == [dt.date(2024, 3, 1), dt.date(2024, 3, 2)]


def test_incremental_window(spark):
    ts = [dt.datetime(2024, 3, 1, h) for h in (1, 2, 3, 4)] + [None]
    df = spark.createDataFrame([(t,) for t in ts], "updated_at timestamp")
    got = [r.updated_at for r in export.incremental_extract(df, ts[0], ts[3]).collect()]
    assert got == [ts[1], ts[2]]
    assert export.next_mark(export.incremental_extract(df, ts[0], ts[3]), ts[0]) == ts[2]
    assert export.next_mark(export.incremental_extract(df, ts[3], None), ts[3]) == ts[3]


def test_snapshot_polls(spark):
    table = spark.createDataFrame([(1,), (2,)], "x int")
    out = export.snapshot_polls(table, [1, 2]).collect()
    assert sorted((r.snapshot_id, r.x) for r in out) == [(1, 1), (1, 2), (2, 1), (2, 2)]


def test_json_decode_types(spark):
    # made-up record values: a good one, a rate sent as text, a cut-short value and a null
    values = ['{"buy_rate":5.25,"bond_class":"IPCA","updated_at":1709290800100,"quote_date":19783}',
              '{"buy_rate":"5,25","bond_class":"IPCA"}', '{"buy_rate":5.2', None]
    recs = spark.createDataFrame(
        [("quotes.bronze.ipca", 0, i, None, v, dt.datetime(2024, 3, 1)) for i, v in enumerate(values)], TOPIC_RECORD_SCHEMA
    )
    rows = {r.offset: r for r in topics.json_decode(recs).collect()}
    assert rows[0].buy_rate == 5.25 and rows[0].updated_at == dt.datetime(2024, 3, 1, 11, 0, 0, 100000)
    assert rows[0].quote_date == dt.date(2024, 3, 1)
    assert rows[1].buy_rate is None and rows[1].bond_class == "IPCA"
    assert rows[2].bond_class is None and rows[3].bond_class is None


def test_schema_compat_full(spark):
    # made-up values: an extra field (accepted), a changed type (rejected), invalid JSON (rejected)
    values = ['{"buy_rate":1.5,"extra":true}', '{"buy_rate":"1,5"}', '{"buy_rate":', '{"updated_at":1.5}']
    recs = spark.createDataFrame(
        [("quotes.bronze.pre", 0, i, None, v, dt.datetime(2024, 3, 1)) for i, v in enumerate(values)], TOPIC_RECORD_SCHEMA
    )
    got = {r.offset: (r.accepted, r.buy_rate) for r in topics.sink_schema_compat(recs).collect()}
    assert got == {0: (True, 1.5), 1: (False, None), 2: (False, None), 3: (False, None)}


def test_wrong_header_and_bad_lines(spark):
    files = quote_files(spark, [(1, dt.datetime(2024, 3, 1, 12)), (2, dt.datetime(2024, 3, 1, 12))])
    lines = quote_lines(spark, {
        1: [EXPECTED_HEADER.lower(), "Tesouro IPCA+;15/05/2035;01/02/2024;5,00;5,25;2000,00;1990,00;1989,00"],
        2: [EXPECTED_HEADER, "Tesouro IPCA+;15/05/2035;01/02/2024;5,00", "",
            "Tesouro IPCA+;15/05/2035;01/02/2024;5,00;5,25;2000,00;1990,00;1989,00;x",
            "Tesouro IPCA+;31/02/2035;01/02/2024;5,00;5,25;2000,00;1990,00;1989,00",
            "Tesouro IPCA+;15/05/2035;;5,00;5,25;2000,00;1990,00;1989,00",
            "Tesouro IPCA+;15/05/2035;01/02/2024;5,00;5,25;2000,00;1990,00;1989,00"],
    })
    reasons = {(r.file_id, r.line_no): r.reason for r in quality.quarantine_invalid(files, lines).collect()}
    assert reasons == {(1, 2): "header", (2, 2): "field_count", (2, 3): "field_count", (2, 4): "field_count",
                       (2, 5): "unparsable", (2, 6): "missing"}
    checks = {r.file_id: (r.header_ok, r.n_data_lines) for r in quality.file_header_check(files, lines).collect()}
    assert checks == {1: (False, 1), 2: (True, 6)}
    counts = {r.column_name: (r.n_null, r.n_unparsable) for r in quality.schema_validate(files, lines).collect()}
    assert counts["maturity_date"] == (0, 1) and counts["quote_date"] == (1, 0) and counts["buy_rate"] == (0, 0)


def test_resumable_misses_old_stamps(spark):
    t = [dt.datetime(2024, 3, 1, h) for h in range(1, 5)]
    rows = [(1, 1.0, 1.0, 1.0, 1.0, 1.0, "IPCA", t[2], None, None),
            (2, 1.0, 1.0, 1.0, 1.0, 1.0, "IPCA", t[1], None, None),
            (2, 1.0, 1.0, 1.0, 1.0, 1.0, "IPCA", t[2], None, None),
            (2, 1.0, 1.0, 1.0, 1.0, 1.0, "IPCA", t[3], None, None),
            (2, 1.0, 1.0, 1.0, 1.0, 1.0, "IPCA", None, None, None)]
    bronze = spark.createDataFrame(rows, BRONZE_TABLE_SCHEMA)
    sent = sorted((r.load_id, r.updated_at) for r in export.resumable_extract_rows(bronze).collect())
    assert sent == [(1, t[2]), (2, t[3])]
    audit = {r.load_id: (r.n_rows, r.n_missed, r.n_null_stamp) for r in export.extract_loss_audit(bronze).collect()}
    assert audit == {1: (1, 0, 0), 2: (4, 2, 1)}


@pytest.mark.parametrize("cls,topic", [("IPCA", "quotes.bronze.ipca"), (" pre-fixados", "quotes.bronze.pre"),
                                       ("Pré-Fixados", None), (None, None)])
def test_publish_topic_by_class(spark, cls, topic):
    df = spark.createDataFrame([(1.0, cls)], "buy_rate double, bond_class string")
    got = [r.topic for r in export.topic_publish(df).collect()]
    assert got == ([topic] if topic else [])


def test_read_landed_csv_files(spark, scratch_dir):
    from quotelake.sources.quote_files import read_landed_files
    from tests.fixtures import GOLDEN_LINES

    path = os.path.join(scratch_dir, "quotes_20240301T1200_001.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(GOLDEN_LINES) + "\n")
    rows = read_landed_files(spark, scratch_dir).orderBy("line_no").collect()
    assert [r.line for r in rows] == GOLDEN_LINES
    assert [r.line_no for r in rows] == list(range(1, len(GOLDEN_LINES) + 1))


def test_compat_split_keeps_rejected_positions(spark):
    values = ['{"buy_rate":1.5}', '{"buy_rate":"x"}']
    recs = spark.createDataFrame(
        [("quotes.bronze.pre", 3, i, None, v, dt.datetime(2024, 3, 1)) for i, v in enumerate(values)], TOPIC_RECORD_SCHEMA
    )
    accepted, rejected = topics.split_by_compat(topics.sink_schema_compat(recs))
    assert [r.offset for r in accepted.collect()] == [0]
    assert [(r.partition, r.offset) for r in rejected.collect()] == [(3, 1)]


def test_landed_csv_files_into_bronze(spark, scratch_dir):
    from quotelake.plans.layers import ingest_rows
    from quotelake.sources.quote_files import landed_tables
    from tests.fixtures import GOLDEN_LINES, RUN_AT

    with open(os.path.join(scratch_dir, "quotes_a.csv"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(GOLDEN_LINES) + "\n")
    files, lines = landed_tables(spark, scratch_dir, RUN_AT)
    rows = ingest_rows(files, lines).collect()
    assert len(rows) == 7
    assert min(r.updated_at for r in rows) == RUN_AT - dt.timedelta(hours=1)
