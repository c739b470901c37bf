"""From raw documents to packed training sequences, in five stages.

Each stage gets what the one before it kept.  All but the last return
documents with their usual columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.near_duplicates import near_duplicates
from quotelake.llm.packing import pack_documents
from quotelake.llm.quality import keep_good
from quotelake.llm.queries import GOOD_FROM, tokenizer_file
from quotelake.llm.repeated_passages import repeated_passages, without_runs
from quotelake.llm.secret_scan import redact_secrets
from quotelake.llm.storage import kept, open_table


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects."""
    return keep_good(docs, open_table(spark, tables_dir, "labels"), GOOD_FROM)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row, the one with the smallest id, of each group of near-duplicates.

    Rows are told apart by a key of their own, so ids may repeat or be null.
    A null id comes after all others.
    """
    rows = kept(docs.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")), "keyed-rows")
    groups = near_duplicates(rows.select(F.col("key").alias("doc_id"), "row.text"))
    ids = rows.select("key", F.col("row.doc_id").alias("id"))
    members = groups.select(F.col("doc_id").alias("key"), "component_id").join(ids.hint("merge"), "key")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull(), "id", "key")).alias("first"))
    return rows.join(first.select("first.key").hint("merge"), "key", "left_semi").select("row.*")


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages out that occur in several documents; whole characters only."""
    cut = without_runs(repeated_passages(docs), whole_characters=True)
    text = F.when(F.col("n_bytes") > 0, F.col("kept").cast("string")).otherwise("")
    rows = cut.select("row.*", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
    return rows.select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def packed_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents into training sequences, one row per piece with its token ids."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", good_documents),
    ("near-duplicates", distinct_documents),
    ("repeated passages", without_repeated_passages),
    ("secrets", without_secrets),
    ("packing", packed_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is written and read again."""
    docs = open_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = kept(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
