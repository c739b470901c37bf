"""Landed quote files: the file registry, header checks and line splitting.

A landed file is registered in ``quote_files`` (one row per registration;
a retried registration repeats the row) and its text is held in
``quote_lines`` as one row per line.  Files are kept apart by ``file_id``
throughout, so a file whose header is wrong is skipped whole and line
numbers restart in every file.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.parsing import has_field_count, parse_dayfirst_date, parse_decimal_comma, split_fields
from quotelake.schemas import DATE_FIELDS, EXPECTED_HEADER, FILE_COLUMNS, HEADER_TO_NAME, MEASURES


def registered_files(files: DataFrame) -> DataFrame:
    """One row per registered file; repeated registrations are identical copies."""
    return files.dropDuplicates(["file_id"])


def file_headers(files: DataFrame, lines: DataFrame, expected_header: str = EXPECTED_HEADER) -> DataFrame:
    """Per registered file: its run time, its line 1 (null if absent) and whether it is the expected header."""
    heads = lines.where(F.col("line_no") == 1).select("file_id", F.col("line").alias("header"))
    return (
        registered_files(files)
        .select("file_id", "run_at")
        .join(heads, "file_id", "left")
        .withColumn("header_ok", F.coalesce(F.col("header") == F.lit(expected_header), F.lit(False)))
    )


def split_lines(lines: DataFrame) -> DataFrame:
    """Data lines (after line 1) with their ``;``-separated ``fields``, split once per line."""
    return lines.where(F.col("line_no") > 1).withColumn("fields", split_fields("line"))


def file_info(files: DataFrame, lines: DataFrame, expected_header: str = EXPECTED_HEADER) -> DataFrame:
    """One row per registered file: run time and header verdict (small next to the lines)."""
    return file_headers(files, lines, expected_header).select("file_id", "run_at", "header_ok")


def file_lines(files: DataFrame, lines: DataFrame, expected_header: str = EXPECTED_HEADER,
               checked: DataFrame | None = None) -> DataFrame:
    """Every line after the header of every registered file, with its file's run time and header verdict.

    Lines of unregistered files are dropped by the inner join.  Line-level
    work (splitting, and any checks in ``checked``) happens below the join,
    so it runs once per line and never inside the join condition.
    """
    split = split_lines(lines) if checked is None else checked
    return split.join(file_info(files, lines, expected_header), "file_id", "inner")


def well_formed_lines(files: DataFrame, lines: DataFrame, expected_header: str = EXPECTED_HEADER) -> DataFrame:
    """Data lines of files with the expected header that have exactly eight fields."""
    eight = split_lines(lines).where(has_field_count("fields"))
    return file_lines(files, lines, expected_header, checked=eight).where(F.col("header_ok"))


def raw_fields(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Field text of well-formed lines, named by the file's header names; ``keep`` names further columns to keep."""
    headers = list(HEADER_TO_NAME)
    return lines.select(
        "file_id", "line_no", "run_at", *keep,
        *[F.col("fields").getItem(i).alias(h) for i, h in enumerate(headers)],
    )


def rename_columns(df: DataFrame, mapping: dict[str, str] = HEADER_TO_NAME) -> DataFrame:
    """Rename through a fixed map; entries whose source column is absent are ignored."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def typed_rows(named: DataFrame) -> DataFrame:
    """Parse the named text fields: day-first dates and decimal-comma measures."""
    extra = [c for c in named.columns if c not in FILE_COLUMNS]
    return named.select(
        *extra,
        "bond_name",
        *[parse_dayfirst_date(d).alias(d) for d in DATE_FIELDS],
        *[parse_decimal_comma(m).alias(m) for m in MEASURES],
    )


def csv_scan(files: DataFrame, lines: DataFrame, expected_header: str = EXPECTED_HEADER) -> DataFrame:
    """Typed quote rows, one per well-formed data line of each file with the expected header.

    Carries ``file_id``, ``line_no`` and the file's ``run_at`` next to the
    eight parsed columns.
    """
    return typed_rows(rename_columns(raw_fields(well_formed_lines(files, lines, expected_header))))


def rejected_files(files: DataFrame, lines: DataFrame, expected_header: str = EXPECTED_HEADER) -> DataFrame:
    """Registered files skipped because their line 1 is not the expected header."""
    return file_headers(files, lines, expected_header).where(~F.col("header_ok")).select("file_id", "header")


def _folded(text: Column | str) -> Column:
    """The text with A to Z in lower case; other letters stay."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def unexpected_headers(files: DataFrame, lines: DataFrame, expected_header: str = EXPECTED_HEADER) -> DataFrame:
    """The rejected files and whether their header holds the expected names after all, in any order and case.

    ``columns`` are the names in the file's own order, in lower case.
    """
    rejected = file_headers(files, lines, expected_header).where(~F.col("header_ok"))
    names = F.array_sort(split_fields(_folded(F.lit(expected_header))))
    return rejected.withColumn("columns", split_fields(_folded("header"))).select(
        "file_id", "run_at", "header", "columns",
        F.coalesce(F.array_sort("columns") == names, F.lit(False)).alias("readable"),
    )


def rows_by_header(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Typed quote rows of the readable files of :func:`unexpected_headers`, each field found by its header name."""
    eight = split_lines(lines).where(has_field_count("fields"))
    joined = eight.join(headers.where("readable").select("file_id", "run_at", "columns"), "file_id")
    at = lambda header: (F.array_position("columns", _folded(F.lit(header))) - 1).cast("int")
    return typed_rows(joined.select(
        "file_id", "line_no", "run_at",
        *[F.get("fields", at(header)).alias(name) for header, name in HEADER_TO_NAME.items()],
    ))


def read_landed_files(spark: SparkSession, path: str) -> DataFrame:
    """Read quote CSV files from storage as (file_name, line_no, line) rows.

    Each file is read whole (quote files are one morning's quotes), split
    into lines and numbered from 1, so line numbers are exact per file
    whatever the file sizes or splits.
    """
    raw = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value")
    )
    return raw.select(
        "file_name",
        F.posexplode(F.split(F.regexp_replace("value", r"(\r?\n)$", ""), r"\r?\n", -1)).alias("pos", "line"),
    ).select("file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def landed_tables(spark: SparkSession, path: str, run_at) -> tuple[DataFrame, DataFrame]:
    """(quote_files, quote_lines) for CSV files landed under ``path`` and fetched by the run at ``run_at``.

    A file's id is a 64-bit hash of its path, so re-reading the same files
    gives the same ids, and its landing time is the file's modification
    time.
    """
    lines = read_landed_files(spark, path).withColumn("file_id", F.xxhash64("file_name"))
    landed = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
    )
    files = landed.select(
        F.xxhash64("file_name").alias("file_id"),
        "file_name",
        F.lit(None).cast("string").alias("source"),
        F.lit(run_at).cast("timestamp").alias("run_at"),
        "landed_at",
    )
    return files, lines.select("file_id", "line_no", "line")
