"""The operators of this package applied to the tables of a folder, one function each.

Every function takes (spark, tables_dir), reads whole tables and whole texts,
and returns one DataFrame.  Tokenizer files are found in the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm import (
    lexical,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    personal_data,
    phrases,
    piece_codec,
    quality,
    repeated_passages,
    secret_scan,
    top_k,
    url_rules,
)
from quotelake.llm.storage import open_table

# (verdict, host, path prefix)
SITE_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]
GOOD_FROM = 0.3


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _written(spans: str | Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _span_report(found: DataFrame, kinds: tuple[str, ...], added: str, all_kinds: tuple[str, ...]) -> DataFrame:
    """Counts per kind and a digest of the pattern spans, and all spans in order."""
    rank = F.create_map(*(F.lit(v) for i, kind in enumerate(all_kinds) for v in (kind, i)))
    keyed = F.transform(F.concat("pattern_spans", added), lambda s: F.struct(
        s["start"].alias("start"), rank[s["kind"]].alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))
    counts = [F.size(F.expr(f"filter(pattern_spans, s -> s.kind = '{kind}')")).cast("long").alias(f"n_{kind}") for kind in kinds]
    return found.select("doc_id", *counts, F.sha2(_written("pattern_spans").cast("binary"), 256).alias("base_sha256"),
                        _written(F.array_sort(keyed)).alias("spans"))


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: how many well-formed items per kind, and where all items lie."""
    found = personal_data.find_personal_data(open_table(spark, tables_dir, "documents"))
    return _span_report(found, personal_data.KINDS, "learned_spans", personal_data.KINDS)


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, and whether it is good enough to keep."""
    scored = quality.score_quality(open_table(spark, tables_dir, "documents"), open_table(spark, tables_dir, "labels"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: how many pattern matches per kind, and where all findings lie."""
    found = secret_scan.find_secrets(open_table(spark, tables_dir, "documents"))
    return _span_report(found, secret_scan.KINDS[:3], "novel_spans", secret_scan.KINDS)


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page may be used, by written rules and by rules mined from their verdicts."""
    return url_rules.judge_pages(open_table(spark, tables_dir, "pages"), SITE_RULES)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates of every document on four-word shingles, and which document stands for it."""
    found = near_duplicates.near_duplicates(open_table(spark, tables_dir, "documents"), shingle=4)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def repeated_passage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is text that occurs elsewhere too, and a digest of the rest."""
    docs = open_table(spark, tables_dir, "documents").select("doc_id", "text")
    cut = repeated_passages.without_runs(repeated_passages.repeated_passages(docs))
    return cut.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty nearest vectors found for every twentieth vector."""
    return neighbours.nearest_neighbours(open_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def piece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SentencePiece ids of every document, and whether they decode to its exact text."""
    model = tokenizer_file("piece_bpe_32k.model")
    docs = open_table(spark, tables_dir, "documents").select("doc_id", "text")
    return piece_codec.encode_and_check(docs, model)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences: one row per piece, with a checksum of its ids."""
    packed = packing.pack_documents(open_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def top_inner_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest integer inner products of every fiftieth vector with all others."""
    return top_k.exact_top_k(open_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def phrase_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 best phrases of two and three words in each language."""
    return phrases.best_phrases(open_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a training mix takes from every document, so that sources come near their weights."""
    return mixing.mix_sources(open_table(spark, tables_dir, "documents"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty documents that share the most telling terms with each benchmark item."""
    return lexical.rank_documents(open_table(spark, tables_dir, "documents"), open_table(spark, tables_dir, "benchmark"))
