"""Lake sinks that keep their state: saved positions, and rejected records kept aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelake.operators.topics import checked_records, sink_positions, topic_record_dedup
from quotelake.schemas import OFFSET_COMMIT_SCHEMA
from quotelake.sources.lake import write_json_lake
from quotelake.sources.tables import overwrite_table, table_exists

_SINK = ["sink_name", "topic", "partition"]
_SINK_SCHEMA = "sink_name string, topic string, partition int"


def saved_commits(spark: SparkSession, state_dir: str) -> DataFrame:
    """The commits that :func:`resume_sinks` wrote, with the run that wrote them."""
    path = f"{state_dir}/commits"
    schema = OFFSET_COMMIT_SCHEMA.simpleString()[len("struct<"):-1].replace(":", " ")
    if not table_exists(spark, path):
        return spark.createDataFrame([], f"{schema}, run int")
    return spark.read.schema(f"{schema}, run int").parquet(path)


def resume_sinks(spark: SparkSession, records: DataFrame, commits: DataFrame, out_root: str, state_dir: str) -> DataFrame:
    """Copy what each sink has not copied yet, then commit how far it got.

    A sink starts from its latest commit, whether given in ``commits`` or
    saved by an earlier run.  The range to copy is written down first, the
    records go to ``out_root/run=<n>``, and the commits follow; a run that
    failed before them is repeated and replaces its own records.  Null values
    are passed over.  Returns all records copied so far.
    """
    saved = saved_commits(spark, state_dir)
    last_run = saved.agg(F.max("run")).first()[0]
    run = 0 if last_run is None else last_run + 1
    ends = records.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset"))
    positions = sink_positions(commits.unionByName(saved.drop("run")))
    ahead = positions.join(ends, ["topic", "partition"]).where("next_offset > position")
    ranges = f"{state_dir}/ranges/run={run}"
    overwrite_table(ahead, ranges)
    ahead = spark.read.schema(ahead.schema).parquet(ranges)
    copied = (
        topic_record_dedup(records.where(F.col("value").isNotNull()))
        .join(ahead, ["topic", "partition"])
        .where("offset >= position AND offset < next_offset")
        .select(*_SINK, "offset", "value")
    )
    copied.write.mode("overwrite").parquet(f"{out_root}/run={run}")
    now = F.greatest("committed_at", F.current_timestamp())
    ahead.select(*_SINK, "next_offset", now.alias("committed_at")).write.mode("overwrite").parquet(f"{state_dir}/commits/run={run}")
    return spark.read.schema(copied.schema).parquet(out_root).select(copied.columns)


def _first_left_out(backlog: DataFrame, share: float, span: int = 1 << 16) -> DataFrame:
    """Per sink partition, the offset after the lower ``share`` of its backlog; no row where nothing is left out.

    Offsets are counted in spans first.  Only the one span that holds the end
    is then put in order, so a partition with a huge backlog is never sorted
    as a whole.
    """
    spans = backlog.groupBy(*_SINK, F.floor(F.col("offset") / span).alias("span")).agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy(*_SINK)
    before = whole.orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    counted = spans.select(*_SINK, "span", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n_before"),
                           F.floor(F.sum("n").over(whole) * F.lit(share)).alias("n_due"))
    ends = counted.where("n_before <= n_due AND n_due < n_before + n").drop("n")
    in_span = Window.partitionBy(*_SINK).orderBy("offset")
    placed = backlog.withColumn("span", F.floor(F.col("offset") / span)).join(ends, [*_SINK, "span"])
    ranked = placed.withColumn("n_lower", F.col("n_before") + F.row_number().over(in_span) - 1)
    return ranked.where("n_lower = n_due").select(*_SINK, F.col("offset").alias("stop"))


def catch_up(spark: SparkSession, records: DataFrame, commits: DataFrame, lake_root: str, state_dir: str,
             share: float = 1.0) -> DataFrame:
    """Let every sink copy the lower ``share`` of its backlog to its own lake, then commit how far it got.

    A sink starts from its latest commit, whether given in ``commits`` or saved
    by an earlier run.  The range to copy is written down first, so a run that
    failed before its commits is repeated and replaces its own records.  Null
    values are read, but not copied.  Returns one row per run and sink
    partition: where the run started, the position it committed, and how many
    offsets it read and wrote.
    """
    saved = saved_commits(spark, state_dir)
    run = (saved.agg(F.max("run")).first()[0] or 0) + 1
    starts = sink_positions(commits.unionByName(saved.drop("run"))).withColumnRenamed("position", "from_offset")
    offsets = records.groupBy("topic", "partition", "offset").agg(F.max(F.col("value").isNotNull()).alias("filled"))
    backlog = offsets.join(starts, ["topic", "partition"]).where("offset >= from_offset").select(*_SINK, "offset", "filled")
    ranges = f"{state_dir}/ranges/run={run}"
    starts.join(_first_left_out(backlog, share), _SINK, "left").write.mode("overwrite").parquet(ranges)
    due = spark.read.schema(f"{_SINK_SCHEMA}, from_offset long, committed_at timestamp, stop long").parquet(ranges)
    within = (F.col("offset") >= F.col("from_offset")) & (F.col("stop").isNull() | (F.col("offset") < F.col("stop")))
    copied = topic_record_dedup(records.where(F.col("value").isNotNull())).join(due, ["topic", "partition"]).where(within)
    write_json_lake(copied.select(*_SINK, "offset", "value", F.lit(run).alias("run")), lake_root,
                    mode="overwrite", partition_by=["sink_name", "topic", "run"])
    read = offsets.join(due, ["topic", "partition"]).where(within).groupBy(*_SINK).agg(
        (F.max("offset") + 1).alias("end"), F.count(F.lit(1)).alias("n_read"), F.count_if("filled").alias("n_written"))
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    due.join(read, _SINK, "left").select(
        *_SINK, "from_offset", F.coalesce("end", "from_offset").alias("next_offset"), count("n_read"), count("n_written"),
        F.greatest("committed_at", F.current_timestamp()).alias("committed_at"),
    ).write.mode("overwrite").parquet(f"{state_dir}/commits/run={run}")
    report = ["run", *_SINK, "from_offset", "next_offset", "n_read", "n_written"]
    counts = "from_offset long, next_offset long, n_read long, n_written long"
    return spark.read.schema(f"run int, {_SINK_SCHEMA}, {counts}").parquet(f"{state_dir}/commits").select(report)


def store_checked_records(spark: SparkSession, records: DataFrame, path: str) -> DataFrame:
    """Check records against the declared schema and store accepted and rejected ones apart.

    ``accepted=false`` holds the rejected records with their position and raw
    value.  Returns both, without the raw values.
    """
    checked = checked_records(records)
    overwrite_table(checked, path, partition_by=["accepted"])
    return spark.read.schema(checked.schema).parquet(path).select(checked.columns).drop("value")
