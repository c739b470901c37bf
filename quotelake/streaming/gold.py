"""Incremental daily gold over a bronze stream.

Each micro-batch keeps only the complete rows no earlier batch has seen
(the same distinctness silver uses), folds their per-day sums into the
running totals and rewrites gold from the totals.  Late rows land in their
own day; nothing is dropped for lateness, because there is no watermark.

The totals are versioned by batch: batch ``k`` reads the totals of the
latest batch before it and writes its own, so a replay of ``k`` gives the
same totals instead of adding its rows twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quotelake.functions.spread import spread_pct
from quotelake.operators.cleaning import drop_incomplete
from quotelake.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA, BRONZE_TABLE_SCHEMA, GROUP_KEYS, MEASURES
from quotelake.sources.tables import overwrite_table
from quotelake.streaming.common import batch_ids, partition_values, start, stream_table, write_batch_partition

SUM_COLUMNS = ["n_records"] + [f"sum_{m}" for m in MEASURES] + ["sum_spread", "n_spread"]
TOTALS_SCHEMA = T.StructType(
    [T.StructField("base_date", T.DateType()), T.StructField("bond_class", T.StringType()),
     T.StructField("n_records", T.LongType())]
    + [T.StructField(f"sum_{m}", T.DoubleType()) for m in MEASURES]
    + [T.StructField("sum_spread", T.DoubleType()), T.StructField("n_spread", T.LongType()),
       T.StructField("batch_id", T.LongType())]
)
ROWS_PER_FILE = 1_000_000
SEEN_SCHEMA = T.StructType(BRONZE_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])


def daily_sums(silver: DataFrame) -> DataFrame:
    """Per (base_date, bond_class): count, five sums and the sum and count of defined spreads."""
    s = spread_pct()
    return silver.groupBy(*GROUP_KEYS).agg(
        F.count(F.lit(1)).alias("n_records"),
        *[F.sum(m).alias(f"sum_{m}") for m in MEASURES],
        F.sum(s).alias("sum_spread"),
        F.count(s).alias("n_spread"),
    )


def merge_sums(old: DataFrame | None, new: DataFrame) -> DataFrame:
    """Add a batch's per-day sums to the running totals (full outer join on the day and class)."""
    if old is None:
        return new
    both = old.select(*GROUP_KEYS, *[F.col(c).alias(f"o_{c}") for c in SUM_COLUMNS]).join(
        new.select(*GROUP_KEYS, *[F.col(c).alias(f"n_{c}") for c in SUM_COLUMNS]), GROUP_KEYS, "full_outer"
    )
    out = []
    for c in SUM_COLUMNS:
        o, n = F.col(f"o_{c}"), F.col(f"n_{c}")
        if c in ("n_records", "n_spread"):
            out.append((F.coalesce(o, F.lit(0)) + F.coalesce(n, F.lit(0))).cast("long").alias(c))
        else:
            out.append(F.when(o.isNull(), n).when(n.isNull(), o).otherwise(o + n).alias(c))
    return both.select(*GROUP_KEYS, *out)


def gold_from_sums(sums: DataFrame) -> DataFrame:
    """Gold rows from the running totals: means as sum ÷ count, spread over defined spreads only."""
    n = F.col("n_records")
    return sums.select(
        *GROUP_KEYS, "n_records",
        *[(F.col(f"sum_{m}") / n).alias(f"avg_{m}") for m in MEASURES],
        F.when(F.col("n_spread") > 0, F.col("sum_spread") / F.col("n_spread")).alias("avg_spread_pct"),
    )


def seen_rows(spark: SparkSession, path: str, days: list[str]) -> DataFrame:
    """The stored rows stamped on these days; no other day's folder is listed."""
    stored = set(partition_values(spark, path, "stamp_day"))
    folders = [f"{path}/stamp_day={day}" for day in days if day in stored]
    if not folders:
        return spark.createDataFrame([], SEEN_SCHEMA)
    return spark.read.schema(SEEN_SCHEMA).option("basePath", path).parquet(*folders).select(SEEN_SCHEMA.names)


def add_new_rows(spark: SparkSession, rows: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Store and return the complete rows of a batch that no earlier batch has seen.

    They are laid out by the day of their stamp.  A repeat shares its stamp,
    so a batch is compared only with the days it has rows for.
    """
    day = F.to_date("updated_at").cast("string")
    complete = drop_incomplete(rows.select(*BRONZE_COLUMNS)).distinct().withColumn("stamp_day", day)
    sizes = {r["stamp_day"]: r["count"] for r in complete.groupBy("stamp_day").count().collect()}
    earlier = seen_rows(spark, path, list(sizes)).where(F.col("batch_id") < batch_id)
    fresh = complete.join(earlier.select(*BRONZE_COLUMNS), BRONZE_COLUMNS, "left_anti")
    if sizes:  # a large day is spread over as many tasks as it fills files
        files = F.create_map(*[F.lit(v) for d, n in sizes.items() for v in (d, -(-n // ROWS_PER_FILE))])
        fresh = fresh.repartition("stamp_day", F.pmod(F.xxhash64(*BRONZE_COLUMNS), files[F.col("stamp_day")]))
    write_batch_partition(fresh, path, batch_id, ["stamp_day"])
    return seen_rows(spark, path, list(sizes)).where(F.col("batch_id") == batch_id)


def run_streaming_gold(
    spark: SparkSession, bronze_source: str, gold_path: str, state_dir: str,
    max_files_per_trigger: int | None = None, processing_time: str | None = None,
) -> StreamingQuery:
    """Keep gold current while bronze is read as a stream of appended files."""
    seen_path = f"{state_dir}/seen_rows"
    totals_path = f"{state_dir}/daily_totals"

    def batch(rows: DataFrame, batch_id: int) -> None:
        added = add_new_rows(spark, rows, seen_path, batch_id)
        silver = added.withColumn("base_date", F.to_date("updated_at")).withColumn("bond_class", F.upper("bond_class"))
        prior = [b for b in batch_ids(spark, totals_path) if b < batch_id]
        old = None
        if prior:
            old = spark.read.schema(TOTALS_SCHEMA).parquet(totals_path).where(F.col("batch_id") == prior[-1])
        write_batch_partition(merge_sums(old, daily_sums(silver)), totals_path, batch_id)
        totals = spark.read.schema(TOTALS_SCHEMA).parquet(totals_path).where(F.col("batch_id") == batch_id)
        overwrite_table(gold_from_sums(totals), gold_path)

    stream = stream_table(spark, bronze_source, BRONZE_TABLE_SCHEMA, max_files_per_trigger)
    query = start(
        stream.writeStream.foreachBatch(batch).option("checkpointLocation", f"{state_dir}/checkpoint"),
        processing_time=processing_time,
    )
    if not processing_time:
        query.awaitTermination()
    return query
