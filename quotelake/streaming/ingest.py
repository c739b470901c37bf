"""Continuous ingest: quote lines into bronze, and landed files into a full refresh.

Both jobs append each micro-batch as one bronze load keyed by the batch id
(dynamic partition overwrite), and log the files a batch loaded, so a file
is loaded once however often it is registered or a batch is replayed.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quotelake.plans import layers, merges
from quotelake.plans.lease import exclusive
from quotelake.schemas import QUOTE_FILES_SCHEMA, QUOTE_LINES_SCHEMA
from quotelake.sources.tables import claim_files, files_not_loaded, log_loaded_files, read_parquet
from quotelake.streaming.common import earlier_batches, start, stream_table, write_batch_partition

SEEN_SCHEMA = T.StructType([T.StructField("file_id", T.LongType()), T.StructField("held_in", T.StringType()),
                            T.StructField("batch_id", T.LongType())])
HELD_IN = "_metadata.file_path"  # the data file that a row is read from

TURN_WAIT = 3600  # seconds that a micro-batch waits for another refresh of the same tables

# Stream loads get ids far above those of batch loads, one per micro-batch.
STREAM_LOAD_BASE = 10**15


def stream_load_id(batch_id: int, base: int = STREAM_LOAD_BASE) -> int:
    return base + batch_id


def _current(spark: SparkSession, source: str | DataFrame, schema: T.StructType) -> DataFrame:
    """A table as it is now: a path is listed anew, a frame stays as it was given."""
    return spark.read.schema(schema).parquet(source) if isinstance(source, str) else source


def _arrivals(spark: SparkSession, sources: list[tuple[str | DataFrame, T.StructType]], max_files: int | None) -> DataFrame:
    """The file ids of whatever lands in the sources given as paths, and the data files that hold them, as one stream."""
    streams = [stream_table(spark, s, schema, max_files).select("file_id", F.col(HELD_IN).alias("held_in"))
               for s, schema in sources if isinstance(s, str)]
    return reduce(DataFrame.union, streams)


def _lines_of(spark: SparkSession, open_files: DataFrame, lines: str | DataFrame, seen: DataFrame) -> DataFrame:
    """The lines among which those of the open files are.

    Of lines given as a path, only two kinds of data files are read: those in
    which an open file was seen to arrive, and those no batch has looked at.
    """
    ids = open_files.agg(F.min("file_id").alias("low"), F.max("file_id").alias("high")).first()
    current = _current(spark, lines, QUOTE_LINES_SCHEMA)
    in_range = current.where(F.col("file_id").between(ids["low"], ids["high"]))
    if not isinstance(lines, str):
        return in_range
    listed = [(unquote(path),) for path in current.inputFiles()]
    new = spark.createDataFrame(listed, "held_in string").join(seen, "held_in", "left_anti")
    holding = seen.join(open_files, "file_id", "left_semi").select("held_in")
    return in_range.where(F.col(HELD_IN).isin([r["held_in"] for r in new.union(holding).distinct().collect()]))


def _load_arrived(spark: SparkSession, arrived: DataFrame, batch_id: int, files: str | DataFrame, lines: str | DataFrame,
                  bronze_path: str, state_dir: str, load_base: int) -> None:
    """Load every file seen so far whose registration and lines are both there and that no other load brought in.

    A file that lacks either stays on the list and is tried again whenever
    something else lands.
    """
    seen_log, load_id = f"{state_dir}/seen_files", stream_load_id(batch_id, load_base)
    write_batch_partition(arrived.distinct(), seen_log, batch_id)
    seen = earlier_batches(spark, seen_log, SEEN_SCHEMA, batch_id + 1)
    if seen is None:  # nothing but empty data files has landed
        return
    registered = _current(spark, files, QUOTE_FILES_SCHEMA).join(seen, "file_id", "left_semi")
    fresh = files_not_loaded(spark, registered.dropDuplicates(["file_id"]), bronze_path, load_id)
    open_lines = _lines_of(spark, fresh, lines, seen)
    claimed = claim_files(fresh.join(open_lines.select("file_id").distinct(), "file_id", "left_semi"), bronze_path, load_id)
    complete = fresh.join(claimed, "file_id", "left_semi")
    layers.append_files(complete, open_lines, bronze_path, load_id,
                        f"{state_dir}/reports/rejected_files/batch_id={batch_id}",
                        f"{state_dir}/reports/quarantine/batch_id={batch_id}")
    log_loaded_files(claimed, bronze_path, load_id)


def run_streaming_bronze_ingest(
    spark: SparkSession, lines: str, files: str | DataFrame, bronze_path: str, state_dir: str,
    max_files_per_trigger: int | None = None, processing_time: str | None = None,
    load_base: int = STREAM_LOAD_BASE,
) -> StreamingQuery:
    """Ingest quote lines into bronze as they arrive, the lines of a file arriving together.

    ``lines`` and ``files`` are paths; both are watched, so lines may land
    before their file is registered or after.  A frame given as ``files`` is a
    registry that no longer changes.
    """

    def batch(arrived: DataFrame, batch_id: int) -> None:
        with exclusive(spark, bronze_path, TURN_WAIT):
            _load_arrived(spark, arrived, batch_id, files, lines, bronze_path, state_dir, load_base)

    stream = _arrivals(spark, [(lines, QUOTE_LINES_SCHEMA), (files, QUOTE_FILES_SCHEMA)], max_files_per_trigger)
    query = start(
        stream.writeStream.foreachBatch(batch).option("checkpointLocation", f"{state_dir}/checkpoint"),
        processing_time=processing_time,
    )
    if not processing_time:
        query.awaitTermination()
    return query


def run_micro_batch_refresh(
    spark: SparkSession, files: str, lines: str | DataFrame, bronze_path: str, silver_path: str, gold_path: str,
    state_dir: str, max_files_per_trigger: int | None = None, processing_time: str | None = None,
    load_base: int = STREAM_LOAD_BASE, incremental: bool = False,
) -> StreamingQuery:
    """Refresh bronze, silver and gold whenever files are registered or their lines land.

    ``files`` and ``lines`` are paths that keep growing; a frame given as
    ``lines`` holds lines that were all there from the start.  A micro-batch
    loads the files that are complete into bronze (one load per batch,
    replaced on replay), then rebuilds silver and gold from the whole bronze
    table, as the scheduled refresh does.  Streaming runs one batch at a time;
    with a processing-time trigger of ten minutes it is the scheduled refresh,
    except that it only runs when something has landed.  With ``incremental``
    the batch merges only its new load into silver and recomputes only the
    days it touches, with the same result.
    """

    def batch(arrived: DataFrame, batch_id: int) -> None:
        with exclusive(spark, bronze_path, TURN_WAIT):
            _load_arrived(spark, arrived, batch_id, files, lines, bronze_path, state_dir, load_base)
            bronze = read_parquet(spark, bronze_path)
            if incremental:
                merges.silver_incremental_merge(spark, bronze, silver_path)
                merges.gold_upsert_merge(spark, bronze, gold_path)
            else:
                layers.run_silver(spark, bronze, silver_path)
                layers.run_gold(spark, read_parquet(spark, silver_path), gold_path)

    stream = _arrivals(spark, [(files, QUOTE_FILES_SCHEMA), (lines, QUOTE_LINES_SCHEMA)], max_files_per_trigger)
    query = start(
        stream.writeStream.foreachBatch(batch).option("checkpointLocation", f"{state_dir}/checkpoint"),
        processing_time=processing_time,
    )
    if not processing_time:
        query.awaitTermination()
    return query


def read_bronze_loads(spark: SparkSession, bronze_path: str, load_base: int = STREAM_LOAD_BASE) -> DataFrame:
    """The bronze rows appended by stream loads."""
    return read_parquet(spark, bronze_path).where(F.col("load_id") >= load_base)
