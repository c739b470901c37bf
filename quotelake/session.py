"""Session helpers: the UTC session, table paths and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from quotelake.schemas import TABLE_SCHEMAS

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "quotelake", master: str | None = None) -> SparkSession:
    """Create a session with the settings the pipeline relies on.

    Timestamps in the data are zone-less wall-clock values, so the session
    runs in UTC.  AQE re-plans joins (broadcasting a side only when its
    measured size is below the threshold), coalesces small shuffle
    partitions and splits skewed ones at run time.  Streaming state (the
    record-position dedup of the topic consumers) lives in RocksDB, so it
    can grow beyond executor memory.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .getOrCreate()
    )


def use_utc(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def table_path(tables_dir: str, name: str) -> str:
    """Path of a named table inside a folder of Parquet tables."""
    base = tables_dir.rstrip("/")
    for candidate in (f"{base}/{name}.parquet", f"{base}/{name}"):
        if "://" in candidate or os.path.exists(candidate):
            return candidate
    return f"{base}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the pipeline's tables with its declared schema."""
    use_utc(spark)
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    On a cluster this is the folder named by ``spark.checkpoint.dir``.  Only
    when it is unset and Spark runs in local mode is a fresh local folder
    created and registered as the checkpoint folder.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_DIR_KEY} must name a shared folder when running on a cluster"
            )
        root = tempfile.mkdtemp(prefix="quotelake-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run."""
    return f"{checkpoint_root(spark)}/quotelake/{name}-{uuid.uuid4().hex[:12]}"
