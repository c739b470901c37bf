"""Lake layouts: partitioned rewrites and compaction."""

from __future__ import annotations

import datetime as dt
import os

from quotelake.schemas import GOLD_SCHEMA


def _gold_rows(spark, n_records):
    rows = [(dt.date(2024, 3, d), c, n_records, 1.0, 1.0, 1.0, 1.0, 1.0, None)
            for d in (1, 2, 3) for c in ("IPCA", "", " PRE-FIXADOS")]
    return spark.createDataFrame(rows, GOLD_SCHEMA)


def test_second_export_poll_sends_no_bronze_row_twice(spark, small_dir, scratch_dir):
    from quotelake.operators.aggregates import gold_daily_metrics
    from quotelake.operators.cleaning import silver_clean
    from quotelake.plans.export import lake_export
    from quotelake.session import read_table

    bronze = read_table(spark, small_dir, "bronze_quotes")
    gold = gold_daily_metrics(silver_clean(bronze))
    first = lake_export(spark, bronze, gold, f"{scratch_dir}/lake", f"{scratch_dir}/state", 1)
    counts1 = {r.topic: r["count"] for r in first.groupBy("topic").count().collect()}
    second = lake_export(spark, bronze, gold, f"{scratch_dir}/lake", f"{scratch_dir}/state", 2)
    counts2 = {r.topic: r["count"] for r in second.groupBy("topic").count().collect()}
    for t in ("quotes.bronze.ipca", "quotes.bronze.pre"):
        assert counts2[t] == counts1[t]
    for t in ("quotes.gold.ipca", "quotes.gold.pre"):
        assert counts2[t] == 2 * counts1[t]


def test_export_writes_each_topic_by_itself(spark, scratch_dir, monkeypatch):
    import datetime as dt

    from quotelake.plans import export
    from quotelake.schemas import BRONZE_TOPIC_BY_CLASS, GOLD_TOPIC_BY_CLASS

    written, write = {}, export.write_json_lake

    def watched(records, *args, topic=None, **kwargs):
        written[topic] = sorted(r.topic for r in records.collect())
        write(records, *args, topic=topic, **kwargs)

    monkeypatch.setattr(export, "write_json_lake", watched)
    at = dt.datetime(2024, 3, 1, 9)
    bronze = spark.createDataFrame([(1.0, c, at) for c in ("IPCA", " ipca ", "PRE-FIXADOS", "other")],
                                   "buy_rate double, bond_class string, updated_at timestamp")
    lake_rows = export.lake_export(spark, bronze, _gold_rows(spark, 1), f"{scratch_dir}/lake", f"{scratch_dir}/state", 1)
    ipca, pre = BRONZE_TOPIC_BY_CLASS["IPCA"], BRONZE_TOPIC_BY_CLASS["PRE-FIXADOS"]
    gold = GOLD_TOPIC_BY_CLASS["IPCA"]
    assert written == {ipca: [ipca] * 2, pre: [pre], gold: [gold] * 3, GOLD_TOPIC_BY_CLASS["PRE-FIXADOS"]: []}
    assert sorted(r.topic for r in lake_rows.collect()) == sorted([ipca] * 2 + [pre] + [gold] * 3)
