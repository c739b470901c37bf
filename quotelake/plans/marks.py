"""Incremental export from a durable time mark (strict ``>`` semantics).

Each poll reads the saved mark, exports the rows stamped after it (and,
optionally, before the poll's clock), writes them under a folder named for
the poll, and only then saves the new mark: the largest stamp exported so
far.  A poll that fails before saving its mark is retried with the same
mark and overwrites its own folder, so no row goes out twice; a restart
resumes from the last saved mark.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.operators.export import load_marks, resumable_extract_rows, stamped_between, topic_publish
from quotelake.operators.sequencing import exclusive_running_max
from quotelake.sources.tables import table_exists

MARK_SCHEMA = T.StructType([T.StructField("poll", T.LongType()), T.StructField("mark", T.TimestampType())])
LOAD_MARK_SCHEMA = "load_id long, mark timestamp, run int"


def saved_mark(spark: SparkSession, state_dir: str) -> tuple[int, dt.datetime | None]:
    """(next poll number, mark) from the durable mark store; no mark before the first poll."""
    path = f"{state_dir}/marks"
    if not table_exists(spark, path):
        return 0, None
    last = spark.read.schema(MARK_SCHEMA).parquet(path).agg(F.max("poll").alias("poll"), F.max_by("mark", "poll").alias("mark")).first()
    return (0, None) if last["poll"] is None else (last["poll"] + 1, last["mark"])


def save_mark(sent: DataFrame, state_dir: str, poll: int, mark, ts_col: str = "updated_at") -> None:
    """Save the mark after a poll: the largest stamp it sent, or the mark it began with if it sent nothing."""
    last = F.coalesce(F.max(ts_col), F.lit(mark).cast("timestamp"))
    saved = sent.agg(F.lit(poll).cast("long").alias("poll"), last.alias("mark"))
    saved.coalesce(1).write.mode("overwrite").parquet(f"{state_dir}/marks/poll={poll}")


def extract_window(spark: SparkSession, source: DataFrame, after, before, out_root: str, state_dir: str,
                   ts_col: str = "updated_at") -> DataFrame:
    """Write the rows of one time window, save the next mark and return the rows, oldest first."""
    poll, _ = saved_mark(spark, state_dir)
    target = f"{out_root}/poll={poll}"
    stamped_between(source, after, before, ts_col).write.mode("overwrite").parquet(target)
    written = spark.read.schema(source.schema).parquet(target)
    save_mark(written, state_dir, poll, after, ts_col)
    return written.orderBy(ts_col)


def poll_once(spark: SparkSession, source: DataFrame, state_dir: str, out_root: str,
              ts_col: str = "updated_at", before=None) -> int:
    """Export the rows stamped after the saved mark; returns the number exported."""
    _, mark = saved_mark(spark, state_dir)
    return extract_window(spark, source, mark, before, out_root, state_dir, ts_col).count()


def export_loads(spark: SparkSession, bronze: DataFrame, out_root: str, state_dir: str) -> DataFrame:
    """Export every load that came after the last exported one, as one poll per load would.

    Loads arrive in ascending ``load_id`` order.  The rows are written under
    ``out_root/run=<n>``, then the mark after each load under
    ``state_dir/load_marks/run=<n>``.  A restart goes on from the mark of the
    last load; a run that failed before its marks were saved is repeated in
    full and replaces its own rows.  Returns all rows exported so far.
    """
    path = f"{state_dir}/load_marks"
    run, load, mark = -1, None, None
    if table_exists(spark, path):
        saved = spark.read.schema(LOAD_MARK_SCHEMA).parquet(path)
        last = saved.agg(F.max("run"), F.max("load_id"), F.max("mark")).first()
        run, load, mark = (-1 if last[0] is None else last[0]), last[1], last[2]
    new = bronze if load is None else bronze.where(F.col("load_id") > load)
    if load is None or not new.isEmpty():
        resumable_extract_rows(new, start=mark).write.mode("overwrite").parquet(f"{out_root}/run={run + 1}")
        after = load_marks(new, start=mark).select("load_id", F.col("mark_after").alias("mark"))
        after.write.mode("overwrite").parquet(f"{path}/run={run + 1}")
    return spark.read.schema(bronze.schema).parquet(out_root).select(bronze.columns)


def mark_log(spark: SparkSession, state_dir: str) -> DataFrame:
    """(load_id, mark_before, mark_after) of every poll that :func:`export_loads` made, as saved after it."""
    saved = spark.read.schema(LOAD_MARK_SCHEMA).parquet(f"{state_dir}/load_marks")
    return exclusive_running_max(saved, "load_id", "mark", "mark_before").select(
        "load_id", "mark_before", F.col("mark").alias("mark_after"))


def poll_report(spark: SparkSession, out_root: str, state_dir: str) -> DataFrame:
    """:func:`mark_log` with the number of rows that each poll sent."""
    sent = spark.read.schema("load_id long").parquet(out_root).groupBy("load_id").agg(F.count(F.lit(1)).alias("n"))
    log = mark_log(spark, state_dir).join(sent, "load_id", "left")
    return log.select("load_id", "mark_before", "mark_after", F.coalesce("n", F.lit(0)).cast("long").alias("n_exported"))


def export_gaps(spark: SparkSession, bronze: DataFrame, state_dir: str, out_root: str, ts_col: str = "updated_at") -> DataFrame:
    """Send the rows that :func:`export_loads` passed over, once.

    It passed over rows without a stamp and those stamped no later than its
    mark when it polled their load.  The loads whose gaps have been sent are
    recorded under ``state_dir/filled_gaps`` after their rows are written; a
    run that failed before that is repeated and replaces its own rows.
    Returns all rows sent so far.
    """
    path, filled = f"{state_dir}/filled_gaps", "load_id long, run int"
    done = spark.read.schema(filled).parquet(path) if table_exists(spark, path) else spark.createDataFrame([], filled)
    last = done.agg(F.max("run")).first()[0]
    run = 0 if last is None else last + 1
    due = mark_log(spark, state_dir).join(done, "load_id", "left_anti").select("load_id", "mark_before")
    if run == 0 or not due.isEmpty():
        passed_over = F.col(ts_col).isNull() | (F.col(ts_col) <= F.col("mark_before"))
        rows = bronze.join(due, "load_id").where(passed_over).select(bronze.columns)
        rows.write.mode("overwrite").parquet(f"{out_root}/run={run}")
        due.select("load_id").write.mode("overwrite").parquet(f"{path}/run={run}")
    return spark.read.schema(bronze.schema).parquet(out_root).select(bronze.columns)


def exported(spark: SparkSession, out_root: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(out_root).drop("poll")


def publish_window(spark: SparkSession, bronze: DataFrame, after, before, topic_dir: str, state_dir: str,
                   ts_col: str = "updated_at") -> DataFrame:
    """Publish the bronze rows of one time window to their class topics, then save the mark.

    The records are written under ``topic_dir/poll=<n>`` (replaced if the
    poll is retried) and read back oldest first; the mark saved afterwards is
    the largest exported stamp, or ``after`` when nothing was exported.
    """
    poll, _ = saved_mark(spark, state_dir)
    records = topic_publish(stamped_between(bronze, after, before, ts_col), extra=[ts_col])
    target = f"{topic_dir}/poll={poll}"
    records.write.mode("overwrite").parquet(target)
    written = spark.read.schema(records.schema).parquet(target)
    save_mark(written, state_dir, poll, after, ts_col)
    return written.orderBy(ts_col).select("topic", "key", "value")
