"""Intermediate tables in the shared folder, which survive the loss of executors."""

from __future__ import annotations

import os
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

import quotelake
from quotelake.session import read_table, work_dir

_DROP_SHUFFLES = ("spark.sql.classic.shuffleDependency.fileCleanup.enabled",
                  "spark.sql.shuffleDependency.fileCleanup.enabled")


@contextmanager
def _shuffles_dropped(spark: SparkSession):
    before = {key: spark.conf.get(key, None) for key in _DROP_SHUFFLES}
    try:
        for key in _DROP_SHUFFLES:
            spark.conf.set(key, "true")
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def kept(df: DataFrame, name: str) -> DataFrame:
    """Write a frame as a table in the shared folder and read it back.

    The written rows cut the lineage: later steps read them instead of
    computing them again, also after an executor is lost.  Shuffle files of
    the write are removed as soon as it ends, so the disk holds one step's
    shuffle at a time.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    with _shuffles_dropped(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def open_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table for an operator that runs Python on the executors.

    Their Python looks for this package where the driver found it, besides
    the places it is installed in.
    """
    environment = spark.sparkContext.environment
    found = str(Path(quotelake.__file__).parent.parent)
    paths = environment.get("PYTHONPATH", "").split(os.pathsep)
    if found not in paths:
        environment["PYTHONPATH"] = os.pathsep.join(p for p in (found, *paths) if p)
    return read_table(spark, tables_dir, name)
