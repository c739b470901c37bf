"""Taking one load back out of bronze and out of the tables built from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.plans.lease import exclusive
from quotelake.plans.merges import gold_upsert_merge, silver_incremental_merge
from quotelake.sources.tables import read_parquet, replace_partitions


def roll_back_load(spark: SparkSession, bronze_path: str, silver_path: str, gold_path: str, load_id: int) -> DataFrame:
    """Remove a load's rows from bronze and repair silver and gold; returns gold.

    Silver and gold are those that the incremental refresh maintains.  Only the
    days that the load touched are rebuilt, from what the other loads brought,
    so a row that another load also brought stays.  The load's files still
    count as loaded, so the next refresh does not bring the fault back.
    Rolling a load back twice changes nothing.
    """
    with exclusive(spark, bronze_path):
        bronze = read_parquet(spark, bronze_path)
        appends = [r["append_id"] for r in bronze.where(F.col("load_id") == load_id).select("append_id").distinct().collect()]
        if appends:
            kept = f"{bronze_path}/_rolled_back/load_id={load_id}"  # the other loads of the same appends, copied first
            others = bronze.where(F.col("append_id").isin(appends) & ~F.col("load_id").eqNullSafe(load_id))
            others.write.mode("overwrite").parquet(kept)
            rows = spark.read.schema(others.schema).parquet(kept)
            replace_partitions(rows, bronze_path, "append_id", {str(a) for a in appends}.__contains__)
        bronze = read_parquet(spark, bronze_path, bronze.schema)
        silver_incremental_merge(spark, bronze, silver_path)
        return gold_upsert_merge(spark, bronze, gold_path)
