"""Relational table store over JDBC.

Reads can be split into parallel ranges of a numeric column; every row
falls into exactly one range (the first and last ranges are open-ended),
so a parallel read neither loses nor repeats rows.  Overwrites truncate
instead of dropping, so the table definition survives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a whole table, optionally as ``num_partitions`` parallel range queries.

    When a partition column is given without bounds, they are looked up
    with one ``MIN``/``MAX`` query so the ranges cover the whole table.
    """
    props = dict(properties or {})
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    if lower_bound is None or upper_bound is None:
        bounds = spark.read.jdbc(
            url,
            f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) b",
            properties=props,
        ).first()
        if bounds is None or bounds["lo"] is None:
            return spark.read.jdbc(url, table, properties=props)
        lower_bound, upper_bound = int(bounds["lo"]), int(bounds["hi"]) + 1
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=num_partitions or spark.sparkContext.defaultParallelism,
        properties=props,
    )


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    df.write.mode("append").jdbc(url, table, properties=dict(properties or {}))


def jdbc_overwrite(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Replace the rows but keep the table definition (TRUNCATE, not DROP)."""
    df.write.mode("overwrite").option("truncate", "true").jdbc(url, table, properties=dict(properties or {}))
