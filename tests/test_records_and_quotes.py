"""Record values and quotes at their odd edges.  All values are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import subprocess
import sys
from pathlib import Path

from pyspark.sql import functions as F

from quotelake.operators import bonds
from quotelake.operators.audits import class_variant_audit
from quotelake.operators.topics import gold_change_feed
from quotelake.schemas import BRONZE_TABLE_SCHEMA, TOPIC_RECORD_SCHEMA, WANTED_CLASSES
from tests.fixtures import RUN_AT


def test_a_changed_field_of_the_wrong_type_is_an_update(spark):
    base = {"base_date": 19783, "bond_class": "IPCA"}
    fields = [{"avg_buy_rate": "x"}, {"avg_buy_rate": "y"}, {"avg_buy_rate": 5}, {"avg_buy_rate": 5.0, "note": None}, {}]
    rows = [("quotes.gold.ipca", 0, i, None, json.dumps(base | f), RUN_AT + dt.timedelta(minutes=i)) for i, f in enumerate(fields)]
    feed = gold_change_feed(spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)).orderBy("published_at").collect()
    assert [(r.published_at.minute, r.change) for r in feed] == [(0, "insert"), (1, "update"), (2, "update"), (4, "update")]


def test_the_audit_knows_every_spelling_that_silver_folds(spark):
    spellings = ["IPCA\t", " ipca", "Pré-Fixados", "IPCA", "IPCA X", "", None]
    rows = class_variant_audit(spark.createDataFrame([(s,) for s in spellings], "bond_class string"), WANTED_CLASSES)
    found = {r.bond_class: (r.canonical_class, r.is_exact) for r in rows.collect()}
    assert found == dict(zip(spellings, [("IPCA", False), ("IPCA", False), ("PRE-FIXADOS", False), ("IPCA", True)] + [(None, False)] * 3))


def _quote(load, day, rate, stamp, maturity=dt.date(2030, 1, 1), bond="IPCA", price=100.0):
    return (load, rate, rate + 1, price, price - 1, price, bond, stamp, maturity, day)


def test_repeats_and_load_order_do_not_move_quotes(spark):
    d, t = [dt.date(2024, 1, i) for i in (2, 3, 5)], [RUN_AT + dt.timedelta(hours=i) for i in range(4)]
    rows = [_quote(1, d[0], 5.0, t[0]), _quote(2, d[1], 6.0, t[1]), _quote(3, d[1], 7.0, t[2], bond=" ipca"),
            _quote(3, d[1], 6.5, t[2]), _quote(4, d[2], 7.5, t[3], price=0.0), _quote(4, d[2], 7.5, None)]
    quotes = spark.createDataFrame(rows, BRONZE_TABLE_SCHEMA)
    moves = [tuple(r)[2:] for r in bonds.daily_moves(quotes).orderBy("quote_date").collect()]
    assert moves == [(d[0], 5.0, 100.0, None, None, None), (d[1], 7.0, 100.0, d[0], 2.0, 0.0), (d[2], 7.5, 0.0, d[1], 0.5, -100.0)]
    again = bonds.daily_moves(spark.createDataFrame([*reversed(rows), *rows], BRONZE_TABLE_SCHEMA))
    assert sorted(tuple(r)[2:] for r in again.collect()) == sorted(moves)


def test_history_joins_equal_versions_across_days(spark):
    day, t = dt.date(2024, 1, 2), lambda hours: RUN_AT + dt.timedelta(hours=hours)
    rates = [(0, 5.0), (1, 5.0), (20, 5.0), (21, 6.0), (50, 6.0), (51, 5.0)]
    quotes = spark.createDataFrame([_quote(h, day, r, t(h)) for h, r in rates], BRONZE_TABLE_SCHEMA)
    got = [(r.valid_from, r.valid_to, r.buy_rate) for r in bonds.quote_history(quotes).orderBy("valid_from").collect()]
    assert got == [(t(0), t(21), 5.0), (t(21), t(51), 6.0), (t(51), None, 5.0)]


def test_curves_are_read_between_bonds_only(spark):
    day = dt.date(2024, 1, 1)
    points = {100: 1.0, 730: 2.0, 1825 - 100: 4.0, 1825 + 300: 8.0}
    rows = [_quote(1, day, rate, RUN_AT, maturity=day + dt.timedelta(days=x)) for x, rate in points.items()]
    got = {r.term_days: r.rate for r in bonds.yield_curve(spark.createDataFrame(rows, BRONZE_TABLE_SCHEMA)).collect()}
    assert got == {730: 2.0, 1825: 5.0}


def test_queries_that_write_run_in_a_plain_local_session(small_dir):
    code = ("import sys; from pyspark.sql import SparkSession; from quotelake import catalog;"
            "spark = SparkSession.builder.master('local[2]').config('spark.ui.enabled', 'false').getOrCreate();"
            "print('rows', catalog.gold_daily_metrics(spark, sys.argv[1]).count())")
    run = subprocess.run([sys.executable, "-c", code, small_dir], capture_output=True, text=True, timeout=300,
                         cwd=Path(__file__).parent.parent)
    assert "rows " in run.stdout and int(run.stdout.split()[-1]) > 0, run.stderr[-2000:]
