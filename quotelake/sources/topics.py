"""Topic transports: Kafka when its connector is on the classpath, a file-backed record log otherwise.

Both give records with the same columns (topic, partition, offset, key,
value, published_at), so every consumer works on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.schemas import TOPIC_RECORD_SCHEMA


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topics: list[str],
                 starting_offsets: str = "earliest") -> DataFrame:
    """Subscribe to Kafka topics as a stream of records in the pipeline's record columns."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return raw.select(
        "topic", "partition", "offset",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("published_at"),
    )


def publish_to_kafka(records: DataFrame, bootstrap_servers: str) -> None:
    """Send (topic, key, value) records to Kafka; delivery is at least once."""
    (
        records.select("topic", "key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .save()
    )


def read_record_log(spark: SparkSession, path: str) -> DataFrame:
    """A file-backed record log (Parquet with the record columns) as a batch of records."""
    return spark.read.schema(TOPIC_RECORD_SCHEMA).parquet(path)
