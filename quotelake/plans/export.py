"""The lake export: bronze incrementally and gold as snapshots, as JSON records in the lake.

Bronze goes out from a durable time mark (strict ``>``, as a timestamp
poll does), gold as a whole-table snapshot tagged with its poll, and both
land in the JSON-lines lake under one directory per topic.  Silver is not
exported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.operators.export import gold_snapshot_export, stamped_between, topic_publish
from quotelake.plans import marks
from quotelake.schemas import BRONZE_TOPIC_BY_CLASS, GOLD_TOPIC_BY_CLASS
from quotelake.sources.lake import read_json_lake, write_json_lake


def lake_export(spark: SparkSession, bronze: DataFrame, gold: DataFrame, lake_root: str, state_dir: str,
                snapshot_id: int, max_records_per_file: int | None = None) -> DataFrame:
    """One export poll: new bronze rows since the saved mark, plus one gold snapshot, into the lake.

    Each poll has its own folder in the lake, ``poll=<n>/topic=<t>/``.  The mark
    (see :mod:`quotelake.plans.marks`) is saved after it, so a poll that failed
    is run again from the same mark and replaces its folder.  A lake of polls
    holds nothing else, and is not compacted between a failure and its retry.
    Returns the lake.
    """
    poll, mark = marks.saved_mark(spark, state_dir)
    records = topic_publish(stamped_between(bronze, mark, None), extra=["updated_at"])
    target = f"{state_dir}/outbox/poll={poll}"
    snapshot = gold_snapshot_export(gold, [snapshot_id])
    outbox = {topic: f"{target}/topic={topic}" for topic in BRONZE_TOPIC_BY_CLASS.values()}
    for topic, path in outbox.items():
        records.where(F.col("topic") == topic).drop("topic").write.mode("overwrite").parquet(path)
    exported = {topic: spark.read.parquet(path) for topic, path in outbox.items()}
    exported |= {topic: snapshot.where(F.col("topic") == topic) for topic in GOLD_TOPIC_BY_CLASS.values()}
    for topic, rows in exported.items():
        write_json_lake(rows.select(F.lit(topic).alias("topic"), "value"), f"{lake_root}/poll={poll}",
                        max_records_per_file, mode="overwrite", topic=topic)
    marks.save_mark(spark.read.parquet(*outbox.values()), state_dir, poll, mark)
    return read_json_lake(spark, lake_root)
