"""Rebuilding lost tables from the records that were exported from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotelake.operators.topics import exported_bronze_rows
from quotelake.plans.layers import read_gold, run_gold, run_silver
from quotelake.sources.tables import read_parquet, write_load


def restore_tables(spark: SparkSession, records: DataFrame, bronze_path: str, silver_path: str, gold_path: str,
                   load_id: int = 0) -> DataFrame:
    """Write bronze anew from the exported bronze records, then silver and gold from it; returns gold.

    All rows come in as one load, which a repeated restore replaces.
    """
    write_load(exported_bronze_rows(records), bronze_path, load_id)
    run_silver(spark, read_parquet(spark, bronze_path), silver_path)
    run_gold(spark, read_parquet(spark, silver_path), gold_path)
    return read_gold(spark, gold_path)
