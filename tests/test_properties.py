"""Properties: idempotent cleaning, count laws, JSON round trips, split-independent numbering."""

from __future__ import annotations

import datetime as dt
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from quotelake import catalog
from quotelake.operators import cleaning
from quotelake.operators.aggregates import gold_daily_metrics
from quotelake.operators.ingest import stamp_sequence_time
from quotelake.operators.sequencing import exclusive_running_max, number_rows
from quotelake.schemas import BRONZE_COLUMNS, TOPIC_RECORD_SCHEMA
from quotelake.session import read_table


def test_cleaning_twice_only_merges_case_variants(spark, small_dir):
    # Dedup runs before upper-casing, so silver may hold 'ipca' and 'IPCA' copies as two
    # 'IPCA' rows; cleaning silver again merges exactly those and changes nothing else.
    silver = cleaning.silver_clean(read_table(spark, small_dir, "bronze_quotes"))
    again = cleaning.silver_clean(silver.select(*BRONZE_COLUMNS))
    assert sorted(map(tuple, silver.distinct().collect())) == sorted(map(tuple, again.collect()))


def test_gold_counts_sum_to_silver(spark, small_dir):
    silver = cleaning.silver_clean(read_table(spark, small_dir, "bronze_quotes"))
    total = gold_daily_metrics(silver).agg(F.sum("n_records")).first()[0]
    assert total == silver.count()


def test_series_counts_sum_to_quote_gold(spark, small_dir):
    series = catalog.gold_by_series(spark, small_dir).groupBy("base_date", "bond_class").agg(F.sum("n_records").alias("n"))
    daily = catalog.gold_daily_metrics_quote_basis(spark, small_dir).select("base_date", "bond_class", F.col("n_records").alias("n"))
    assert series.exceptAll(daily).count() == 0 and daily.exceptAll(series).count() == 0


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(min_value=2, max_value=400), min_size=1, max_size=60, unique=True),
       st.integers(min_value=1, max_value=7), st.integers(min_value=1, max_value=5))
def test_numbering_ignores_splits_and_blocks(spark, line_nos, n_parts, block_span):
    rows = [(1 + (n % 3), n, "IPCA" if n % 2 else "PRE-FIXADOS", dt.datetime(2024, 3, 1, 12)) for n in line_nos]
    random.shuffle(rows)
    df = spark.createDataFrame(rows, "file_id long, line_no int, bond_class string, run_at timestamp").repartition(n_parts)
    got = {(r.file_id, r.line_no): r.seq for r in number_rows(df, ["file_id", "bond_class"], "line_no", block_span=block_span).collect()}
    w = Window.partitionBy("file_id", "bond_class").orderBy("line_no")
    want = {(r.file_id, r.line_no): r.seq for r in df.withColumn("seq", F.row_number().over(w) - 1).collect()}
    assert got == want


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 500), st.one_of(st.none(), st.integers(0, 1000))), min_size=1, max_size=80,
                unique_by=lambda t: t[0]),
       st.integers(min_value=2, max_value=9))
def test_running_max_matches_brute_force(spark, pairs, n_blocks):
    df = spark.createDataFrame(pairs, "k long, v long")
    got = {r.k: r.m for r in exclusive_running_max(df, "k", "v", "m", n_blocks=n_blocks).collect()}
    want = {}
    for k, _ in pairs:
        earlier = [v for kk, v in pairs if kk < k and v is not None]
        want[k] = max(earlier) if earlier else None
    assert got == want


def test_sequence_stamps_do_not_depend_on_layout(spark, small_dir):
    from quotelake.plans.layers import wanted_rows

    files, lines = read_table(spark, small_dir, "quote_files"), read_table(spark, small_dir, "quote_lines")
    a = stamp_sequence_time(wanted_rows(files, lines)).select("file_id", "line_no", "updated_at")
    b = stamp_sequence_time(wanted_rows(files.repartition(5), lines.repartition(7, "line_no"))).select(
        "file_id", "line_no", "updated_at")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_one_huge_file_is_numbered_in_many_tasks(spark):
    # A single made-up file holding every line: the numbering window still runs per block.
    n = 20000
    df = spark.range(2, n + 2).select(
        F.lit(1).cast("long").alias("file_id"), F.col("id").cast("int").alias("line_no"),
        F.lit("IPCA").alias("bond_class"),
    )
    numbered = number_rows(df, ["file_id", "bond_class"], "line_no", block_span=1000)
    tasks = numbered.select(F.spark_partition_id().alias("p")).distinct().count()
    got = numbered.agg(F.min("seq"), F.max("seq"), F.countDistinct("seq"), F.sum(F.col("seq") - F.col("line_no"))).first()
    assert tuple(got) == (0, n - 1, n, -2 * n)
    assert tasks > 1


def _rank_ok(values: list[float], answer: float, q: float) -> bool:
    """The answer is a value whose rank range (ties share consecutive ranks) comes within 0.01 n of ceil(q n)."""
    import math

    ordered = sorted(values)
    n = len(ordered)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(ordered) if v == answer]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_spread_quantiles_against_brute_force(spark, small_dir, odd_dir):
    from quotelake.functions.spread import spread_pct

    for tables in (small_dir, odd_dir):
        silver = cleaning.silver_clean(read_table(spark, tables, "bronze_quotes"))
        spreads = {}
        for r in silver.select("base_date", "bond_class", spread_pct().alias("s")).collect():
            if r.s is not None:
                spreads.setdefault((r.base_date, r.bond_class), []).append(r.s)
        got = catalog.spread_quantiles_approx(spark, tables).collect()
        assert {(r.base_date, r.bond_class) for r in got} == set(spreads)
        for r in got:
            values = spreads[(r.base_date, r.bond_class)]
            assert r.n_spreads == len(values)
            assert _rank_ok(values, r.p50_spread_pct, 0.5) and _rank_ok(values, r.p90_spread_pct, 0.9)


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 300), st.one_of(st.none(), st.integers(0, 1000))),
                min_size=1, max_size=80, unique_by=lambda t: (t[0], t[1])),
       st.integers(min_value=2, max_value=7))
def test_partitioned_running_max_matches_brute_force(spark, triples, n_blocks):
    df = spark.createDataFrame(triples, "p long, k long, v long")
    got = {(r.p, r.k): r.m for r in exclusive_running_max(df, "k", "v", "m", partition_by=["p"], n_blocks=n_blocks).collect()}
    want = {}
    for p, k, _ in triples:
        earlier = [v for pp, kk, v in triples if pp == p and kk < k and v is not None]
        want[(p, k)] = max(earlier) if earlier else None
    assert got == want
