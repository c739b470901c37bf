"""Incremental maintenance: durable-mark polls, gold merges and backfills, silver merges."""

from __future__ import annotations

from pyspark.sql import functions as F

from quotelake.operators.aggregates import gold_daily_metrics
from quotelake.operators.cleaning import silver_clean
from quotelake.operators.export import resumable_extract_rows
from quotelake.plans import marks, merges
from quotelake.schemas import BRONZE_TABLE_COLUMNS
from quotelake.session import read_table
from tests.oracle import compare_rows


def _loads(spark, tables_dir):
    bronze = read_table(spark, tables_dir, "bronze_quotes")
    ids = [r.load_id for r in bronze.select("load_id").distinct().orderBy("load_id").collect()]
    return bronze, ids


def test_polls_after_each_load_equal_the_replay(spark, small_dir, scratch_dir):
    bronze, ids = _loads(spark, small_dir)
    ids = ids[:12]
    state, out = f"{scratch_dir}/marks", f"{scratch_dir}/out"
    for i, load in enumerate(ids):
        grown = bronze.where(F.col("load_id") <= load)
        marks.poll_once(spark, grown, state, out)
        if i == 5:
            marks.poll_once(spark, grown, state, out)  # a restart with nothing new exports nothing
    got = marks.exported(spark, out).select(*BRONZE_TABLE_COLUMNS)
    want = resumable_extract_rows(bronze.where(F.col("load_id") <= ids[-1]))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_gold_merge_and_backfill(spark, small_dir, scratch_dir):
    bronze, ids = _loads(spark, small_dir)
    cut = ids[len(ids) // 2]
    path = f"{scratch_dir}/gold"
    merges.write_gold_by_date(gold_daily_metrics(silver_clean(bronze.where(F.col("load_id") <= cut))), path)
    merges.mark_merged(spark, path, bronze.where(F.col("load_id") <= cut))
    merged = merges.gold_upsert_merge(spark, bronze, path)
    want = gold_daily_metrics(silver_clean(bronze))
    compare_rows(sorted(map(tuple, merged.collect())), sorted(map(tuple, want.collect())), ordered=True)
    assert merges.unmerged_loads(spark, bronze, path).count() == 0
    before = {r.base_date: r.n_records for r in merges.read_stored_gold(spark, path).where("base_date < '2024-03-01'").collect()}
    merges.gold_backfill_range(spark, bronze, path, "2024-03-01", "2024-03-31")
    after = {r.base_date: r.n_records for r in merges.read_stored_gold(spark, path).where("base_date < '2024-03-01'").collect()}
    assert before == after


def test_silver_merge_equals_full_clean(spark, small_dir, scratch_dir):
    bronze, ids = _loads(spark, small_dir)
    cut = ids[len(ids) // 2]
    path = f"{scratch_dir}/silver"
    merges.write_silver_by_date(silver_clean(bronze.where(F.col("load_id") <= cut)), path)
    merges.mark_merged(spark, path, bronze.where(F.col("load_id") <= cut))
    got = merges.silver_incremental_merge(spark, bronze, path)
    again = merges.silver_incremental_merge(spark, bronze, path)
    want = silver_clean(bronze)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert again.count() == got.count()


def test_window_publish_saves_the_mark(spark, small_dir, scratch_dir):
    from quotelake import catalog

    bronze = read_table(spark, small_dir, "bronze_quotes")
    out = marks.publish_window(spark, bronze, catalog.EXTRACT_AFTER, catalog.EXTRACT_BEFORE,
                               f"{scratch_dir}/topics", f"{scratch_dir}/state")
    window = bronze.where((F.col("updated_at") > catalog.EXTRACT_AFTER) & (F.col("updated_at") < catalog.EXTRACT_BEFORE))
    poll, mark = marks.saved_mark(spark, f"{scratch_dir}/state")
    assert poll == 1
    import datetime as dt

    last = window.where(F.upper(F.trim("bond_class")).isin("IPCA", "PRE-FIXADOS")).agg(F.max("updated_at")).first()[0]
    assert mark == (last or dt.datetime.fromisoformat(catalog.EXTRACT_AFTER))
    assert out.count() == window.where(F.upper(F.trim("bond_class")).isin("IPCA", "PRE-FIXADOS")).count()


def test_mark_skips_rows_at_or_below_it(spark, scratch_dir):
    import datetime as dt

    t = [dt.datetime(2024, 3, 1, h) for h in range(1, 5)]
    first = spark.createDataFrame([(1, t[0]), (1, t[2])], "load_id long, updated_at timestamp")
    state, out = f"{scratch_dir}/marks", f"{scratch_dir}/out"
    assert marks.poll_once(spark, first, state, out) == 2
    grown = first.unionByName(spark.createDataFrame([(2, t[1]), (2, t[2]), (2, t[3])], "load_id long, updated_at timestamp"))
    assert marks.poll_once(spark, grown, state, out) == 1
    assert sorted(r.updated_at for r in marks.exported(spark, out).where("load_id = 2").collect()) == [t[3]]


def test_incremental_refresh_equals_full_rebuild(spark, scratch_dir):
    import datetime as dt

    from quotelake.plans.layers import read_gold
    from quotelake.sources.tables import read_parquet
    from tests.fixtures import RUN_AT, golden

    paths = [f"{scratch_dir}/{n}" for n in ("bronze", "silver", "gold", "reports")]
    for i in range(3):
        files, lines = golden(spark, file_id=i + 1, run_at=RUN_AT + dt.timedelta(hours=12 * i))
        merged = merges.incremental_refresh(spark, files, lines, *paths, load_id=i + 1)
    bronze = read_parquet(spark, paths[0])
    want = gold_daily_metrics(silver_clean(bronze)).orderBy("base_date", "bond_class")
    compare_rows([tuple(r) for r in merged.orderBy("base_date", "bond_class").collect()],
                 [tuple(r) for r in want.collect()], ordered=True)
    assert merges.read_silver(spark, paths[1]).count() == silver_clean(bronze).count()
    assert read_gold(spark, paths[2]).count() == want.count()
