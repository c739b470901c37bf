"""Incremental maintenance of stored silver and gold.

Both tables are laid out by ``base_date``.  A merge finds the loads of bronze
that changed since the last merge (new, written again with other contents, or
gone), and rebuilds just the days that those loads touch or touched.  Copies of
a row share their stamp, so a day can be made distinct by itself.

What a table holds is logged beside it: per load, which write of it was merged
and on which days its rows fall.  The log is written after the data it covers,
so a failed merge is simply run again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.operators.aggregates import gold_daily_metrics
from quotelake.operators.cleaning import silver_clean
from quotelake.plans.lease import exclusive
from quotelake.schemas import BRONZE_SCHEMA, GOLD_SCHEMA
from quotelake.sources.tables import overwrite_partitions, read_parquet, replace_partitions, table_exists

MERGED_SCHEMA = "load_id long, version long, days array<date>, merge long"


def _merged_log(table_path: str, log: str = "loads") -> str:
    """The log's folder; the leading underscore hides it from readers of the table."""
    return f"{table_path}/_merged/{log}"


def _merged(spark: SparkSession, table_path: str) -> DataFrame:
    path = _merged_log(table_path)
    return (spark.read.schema(MERGED_SCHEMA).parquet(path) if table_exists(spark, path)
            else spark.createDataFrame([], MERGED_SCHEMA))


def load_versions(bronze: DataFrame) -> DataFrame:
    """(load_id, version): the version changes whenever the load is written again, as its data files get new names."""
    name = F.element_at(F.split(F.input_file_name(), "/"), -1)
    files = bronze.where(F.col("load_id").isNotNull()).select("load_id", name.alias("file")).distinct()
    return files.groupBy("load_id").agg(F.bit_xor(F.xxhash64("file")).alias("version"))


def changed_loads(spark: SparkSession, bronze: DataFrame, table_path: str) -> DataFrame:
    """The loads that a table does not hold as bronze has them now: (load_id, version, days).

    ``bronze`` is the whole table.  ``version`` is null for a load that is gone;
    ``days`` are those that the merged version touched, null for a new load.
    """
    state = F.struct(F.col("version").alias("merged_version"), "days")
    merged = _merged(spark, table_path).groupBy("load_id").agg(F.max_by(state, "merge").alias("_m")).select("load_id", "_m.*")
    both = load_versions(bronze).join(merged, "load_id", "full_outer")
    return both.where(~F.col("version").eqNullSafe(F.col("merged_version"))).select("load_id", "version", "days")


def unmerged_loads(spark: SparkSession, bronze: DataFrame, table_path: str) -> DataFrame:
    """The ids of the loads that a table does not hold as bronze has them now, whatever their order."""
    return changed_loads(spark, bronze, table_path).select("load_id")


def _days_of_loads(bronze: DataFrame) -> DataFrame:
    stamped = bronze.where(F.col("updated_at").isNotNull())
    return stamped.groupBy("load_id").agg(F.collect_set(F.to_date("updated_at")).alias("days"))


def _log_merge(spark: SparkSession, table_path: str, loads: DataFrame) -> None:
    """Record (load_id, version, days) as what the table holds from now on."""
    last = _merged(spark, table_path).agg(F.max("merge")).first()[0]
    merge = F.lit(0 if last is None else last + 1).cast("long").alias("merge")
    loads.select("load_id", "version", "days", merge).write.mode("append").parquet(_merged_log(table_path))


def mark_merged(spark: SparkSession, table_path: str, bronze: DataFrame) -> None:
    """Record that a table holds the loads of these bronze rows."""
    _log_merge(spark, table_path, load_versions(bronze).join(_days_of_loads(bronze), "load_id", "left"))


def merge_changes(spark: SparkSession, bronze: DataFrame, table_path: str, build: Callable[[DataFrame], DataFrame]) -> None:
    """Rebuild the days that changed loads touch or touched, with ``build`` from all their bronze rows.

    The rows of those days are found by a stamp range that prunes the scan;
    every other day's files stay as they are.
    """
    pending = _merged_log(table_path, "pending")
    changed_loads(spark, bronze, table_path).write.mode("overwrite").parquet(pending)
    changed = spark.read.schema("load_id long, version long, days array<date>").parquet(pending)
    span = changed.agg(F.min("load_id").alias("low"), F.max("load_id").alias("high")).first()
    if span["low"] is None:
        return
    rows = bronze.where(F.col("load_id").between(span["low"], span["high"])).join(changed.select("load_id"), "load_id", "left_semi")
    now = f"{pending}-days"
    _days_of_loads(rows).write.mode("overwrite").parquet(now)
    present = spark.read.schema("load_id long, days array<date>").parquet(now)
    touched = changed.select("days").union(present.select("days")).select(F.explode("days").alias("day")).distinct()
    days = sorted(r["day"].isoformat() for r in touched.collect())  # calendar days
    if days:
        day = F.to_date("updated_at")
        of_days = bronze.where(day_range_predicate(days[0], days[-1]) & day.isin([F.lit(d).cast("date") for d in days]))
        replace_partitions(build(of_days), table_path, "base_date", set(days).__contains__)
    _log_merge(spark, table_path, changed.drop("days").join(present, "load_id", "left"))


def read_stored_gold(spark: SparkSession, gold_path: str) -> DataFrame:
    """The stored gold table, laid out by base_date, in gold columns."""
    return read_parquet(spark, gold_path, GOLD_SCHEMA).select(*[f.name for f in GOLD_SCHEMA.fields])


def write_gold_by_date(gold: DataFrame, gold_path: str) -> None:
    """Replace the stored gold rows of exactly the dates present in ``gold``."""
    overwrite_partitions(gold, gold_path, ["base_date"])


def day_range_predicate(start: str, end: str, ts_col: str = "updated_at"):
    """Stamps whose UTC day lies in [start, end], as a range the Parquet scan can prune on."""
    lo = F.lit(start).cast("timestamp")
    hi = F.date_add(F.lit(end).cast("date"), 1).cast("timestamp")
    return (F.col(ts_col) >= lo) & (F.col(ts_col) < hi)


def gold_backfill_range(spark: SparkSession, bronze: DataFrame, gold_path: str, start: str, end: str) -> DataFrame:
    """Recompute gold for base dates in [start, end] from all of bronze and replace just those dates.

    Returns the recomputed rows.  Because ``base_date`` is the day of the
    load stamp, the date range becomes a stamp range that is pushed into the
    bronze scan.  A stored date for which bronze has no rows any more is emptied.
    """
    window = bronze.where(day_range_predicate(start, end))
    gold = gold_daily_metrics(silver_clean(window)).where(
        F.col("base_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    )
    replace_partitions(gold, gold_path, "base_date", lambda day: start <= day <= end)
    return read_stored_gold(spark, gold_path).where(
        F.col("base_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    )


def gold_upsert_merge(spark: SparkSession, bronze: DataFrame, gold_path: str) -> DataFrame:
    """Bring stored gold up to date with bronze by replacing only the days that changed loads touch."""
    merge_changes(spark, bronze, gold_path, lambda rows: gold_daily_metrics(silver_clean(rows)))
    return read_stored_gold(spark, gold_path)


STORED_SILVER_SCHEMA = T.StructType([*BRONZE_SCHEMA.fields, T.StructField("base_date", T.DateType())])


def write_silver_by_date(silver: DataFrame, silver_path: str) -> None:
    """Replace the stored silver rows of exactly the dates present in ``silver``."""
    overwrite_partitions(silver, silver_path, ["base_date"])


def silver_incremental_merge(spark: SparkSession, bronze: DataFrame, silver_path: str) -> DataFrame:
    """Bring stored silver up to date with bronze by replacing only the days that changed loads touch."""
    merge_changes(spark, bronze, silver_path, silver_clean)
    return read_silver(spark, silver_path)


def read_silver(spark: SparkSession, silver_path: str) -> DataFrame:
    """The stored silver rows in silver columns."""
    return read_parquet(spark, silver_path, STORED_SILVER_SCHEMA)


def incremental_refresh(spark: SparkSession, files: DataFrame, lines: DataFrame, bronze_path: str, silver_path: str,
                        gold_path: str, reports_dir: str, load_id: int, wait: float = 0) -> DataFrame:
    """A refresh whose cost follows the new data, not the history.

    The files are appended to bronze as one load; only the days that it
    touches are rebuilt in silver and gold.  The result equals a full rebuild
    of both over the same bronze, also when a load is repeated with other files.
    """
    from quotelake.plans.layers import run_bronze_ingest

    with exclusive(spark, bronze_path, wait):
        run_bronze_ingest(spark, files, lines, bronze_path, load_id, reports_dir)
        bronze = read_parquet(spark, bronze_path)
        silver_incremental_merge(spark, bronze, silver_path)
        return gold_upsert_merge(spark, bronze, gold_path)
