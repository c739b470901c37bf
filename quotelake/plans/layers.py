"""The bronze, silver and gold jobs and the scheduled full refresh.

Two bases are supported:

* ``'ingest'`` (default): bronze rows get simulated load stamps and no
  business dates; silver groups by the day of the load stamp.
* ``'quote'``: bronze keeps maturity and quote dates and one load time per
  file; silver groups by the quote date.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.parsing import has_field_count
from quotelake.operators.aggregates import gold_daily_metrics, sort_rows
from quotelake.operators.cleaning import silver_clean, silver_clean_quote_basis
from quotelake.operators.ingest import classify_rows, split_by_class, stamp_batch_time, stamp_sequence_time
from quotelake.operators.quality import classify_lines
from quotelake.plans.lease import exclusive
from quotelake.schemas import BRONZE_COLUMNS, BRONZE_QUOTE_COLUMNS, GOLD_SCHEMA, WANTED_CLASSES
from quotelake.sources.quote_files import (
    csv_scan,
    raw_fields,
    rejected_files,
    rename_columns,
    rows_by_header,
    typed_rows,
    unexpected_headers,
)
from quotelake.sources.tables import (
    claim_files,
    files_not_loaded,
    log_loaded_files,
    overwrite_table,
    read_parquet,
    write_load,
    written_once,
)

BASES = ("ingest", "quote")


def wanted_rows(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Typed rows of the two wanted classes (file_id, line_no and run_at kept)."""
    return split_by_class(classify_rows(csv_scan(files, lines)))


def ingest_rows(files: DataFrame, lines: DataFrame, date_basis: str = "ingest") -> DataFrame:
    """The bronze rows a load of these files appends.

    ``'ingest'``: the seven bronze columns with sequence stamps.
    ``'quote'``: the same plus both business dates, stamped with the run time.
    """
    return stamped_rows(wanted_rows(files, lines), date_basis)


def stamped_rows(rows: DataFrame, date_basis: str = "ingest") -> DataFrame:
    """:func:`ingest_rows` from the typed rows of the wanted classes."""
    if date_basis not in BASES:
        raise ValueError(f"date_basis must be one of {BASES}")
    if date_basis == "ingest":
        return stamp_sequence_time(rows).select(*BRONZE_COLUMNS)
    return stamp_batch_time(rows).select(*BRONZE_QUOTE_COLUMNS)


def parsed_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Every line that an append stores somewhere, parsed and checked once.

    Rows for bronze have a ``bond_class``; lines for the quarantine have a
    ``reason`` and their text.  A line can be both: one with an empty or
    unparsable field is loaded with a null there, and reported.
    """
    loadable = F.col("header_ok") & has_field_count("fields")
    checked = classify_lines(files, lines).withColumn("fields", F.when(loadable, F.col("fields")))
    typed = classify_rows(typed_rows(rename_columns(raw_fields(checked, keep=["line", "reason"]))))
    stored = typed.where(F.col("reason").isNotNull() | F.col("bond_class").isNotNull())
    return stored.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line"))).drop("bond_name")


def silver_rows(bronze: DataFrame, date_basis: str = "ingest") -> DataFrame:
    """Silver over bronze on the chosen date basis."""
    if date_basis == "ingest":
        return silver_clean(bronze)
    return silver_clean_quote_basis(bronze)


def class_counts(obs_name: str, class_col: str = "bond_class") -> tuple[Observation, list]:
    """An observation counting rows in total and per wanted class as they are written."""
    obs = Observation(obs_name)
    exprs = [F.count(F.lit(1)).alias("rows")] + [
        F.count_if(F.col(class_col) == c).alias(f"rows_{c}") for c in WANTED_CLASSES
    ]
    return obs, exprs


@dataclass
class IngestResult:
    load_id: int
    counts: dict
    rejected_files_path: str
    quarantine_path: str


def run_bronze_ingest(
    spark: SparkSession,
    files: DataFrame,
    lines: DataFrame,
    bronze_path: str,
    load_id: int,
    reports_dir: str,
    date_basis: str = "ingest",
) -> IngestResult:
    """Append one load to bronze and write its rejects.

    Files that an earlier load brought in are left out, so each file loads
    once; a retry of the same load replaces its own rows.  A file counts as
    loaded once its lines were there.
    Files with a wrong header go to ``rejected_files``; lines that are not
    valid go to ``quarantine`` with a reason; the per-class row counts are
    observed during the append itself.
    """
    rejected_path = f"{reports_dir}/rejected_files/load_id={load_id}"
    quarantine_path = f"{reports_dir}/quarantine/load_id={load_id}"
    files = files_not_loaded(spark, files, bronze_path, load_id)
    complete = files.join(lines.select("file_id").distinct(), "file_id", "left_semi")
    claimed = claim_files(complete, bronze_path, load_id)
    if claimed.isEmpty():  # no line belongs to a file that is still to be loaded
        lines = lines.limit(0)
    counts = append_files(files, lines, bronze_path, load_id, rejected_path, quarantine_path, date_basis)
    log_loaded_files(claimed, bronze_path, load_id)
    write_counts(spark, counts, f"{reports_dir}/load_counts/load_id={load_id}")
    return IngestResult(load_id, counts, rejected_path, quarantine_path)


def write_counts(spark: SparkSession, counts: dict, path: str) -> None:
    """Record observed counts as a one-file table of (name, n_rows)."""
    rows = [(str(k), int(v)) for k, v in counts.items()]
    overwrite_table(spark.createDataFrame(rows, "name string, n_rows long").coalesce(1), path)


def append_files(files: DataFrame, lines: DataFrame, bronze_path: str, load_id: int, rejected_path: str,
                 quarantine_path: str, date_basis: str = "ingest", append_id: int | None = None) -> dict:
    """Append the files' rows to bronze and write their rejected files and lines.

    The lines are parsed and checked in one pass and written once for the
    length of this append; the bronze rows and the quarantine are read from
    there, each with only its own columns.
    """
    obs, exprs = class_counts(f"bronze_{load_id}_{append_id}")
    with written_once(parsed_lines(files, lines), "parsed_lines") as parsed:
        rows = stamped_rows(split_by_class(parsed), date_basis)
        invalid = parsed.where(F.col("reason").isNotNull()).select("file_id", "line_no", "line", "reason")
        # The three writes are independent Spark jobs; submitted together they share the
        # cluster instead of waiting for each other.
        with ThreadPoolExecutor(max_workers=3) as pool:
            jobs = [
                pool.submit(write_load, rows.observe(obs, *exprs), bronze_path, load_id, append_id),
                pool.submit(overwrite_table, invalid, quarantine_path),
                pool.submit(overwrite_table, rejected_files(files, lines), rejected_path),
            ]
            for job in jobs:
                job.result()
    return dict(obs.get)


def reload_rejected_files(spark: SparkSession, files: DataFrame, lines: DataFrame, bronze_path: str, load_id: int,
                          reports_dir: str) -> DataFrame:
    """Load files that were rejected for their header after all, each column taken by its header name.

    A file qualifies if its header holds the expected names, in any order and
    case.  Its rows are appended to bronze as one load and returned with their
    file and line; each file loads once.  Files that stay unreadable are
    written to ``unreadable_files``.
    """
    fresh = files_not_loaded(spark, files, bronze_path, load_id, "reloaded")
    headers = unexpected_headers(fresh, lines)
    target = f"{reports_dir}/reloaded_rows/load_id={load_id}"
    with written_once(split_by_class(classify_rows(rows_by_header(headers, lines))), "parsed_lines") as rows:
        overwrite_table(stamp_sequence_time(rows).select("file_id", "line_no", *BRONZE_COLUMNS), target)
    written = read_parquet(spark, target)
    write_load(written.select(*BRONZE_COLUMNS), bronze_path, load_id)
    overwrite_table(headers.where(~F.col("readable")).select("file_id", "header"), f"{reports_dir}/unreadable_files/load_id={load_id}")
    log_loaded_files(headers.where("readable"), bronze_path, load_id, "reloaded")
    return written


def run_silver(spark: SparkSession, bronze: DataFrame, silver_path: str, date_basis: str = "ingest",
               counts_path: str | None = None) -> dict:
    """Rebuild silver from the whole of bronze; returns (and optionally records) rows read and kept."""
    read_obs = Observation("silver_read")
    kept_obs = Observation("silver_kept")
    source = bronze.observe(read_obs, F.count(F.lit(1)).alias("rows"))
    cleaned = silver_rows(source, date_basis).observe(kept_obs, F.count(F.lit(1)).alias("rows"))
    overwrite_table(cleaned, silver_path)
    counts = {"read": read_obs.get["rows"], "kept": kept_obs.get["rows"]}
    if counts_path:
        write_counts(spark, counts, counts_path)
    return counts


def run_gold(spark: SparkSession, silver: DataFrame, gold_path: str) -> int:
    """Rebuild gold from silver; returns the number of gold rows."""
    obs = Observation("gold_rows")
    gold = gold_daily_metrics(silver).observe(obs, F.count(F.lit(1)).alias("rows"))
    overwrite_table(gold, gold_path)
    return obs.get["rows"]


def read_gold(spark: SparkSession, gold_path: str) -> DataFrame:
    """The stored gold table in (base_date, bond_class) order."""
    return sort_rows(read_parquet(spark, gold_path).select(*[f.name for f in GOLD_SCHEMA.fields]))


@dataclass
class RefreshResult:
    ingest: IngestResult
    silver: dict
    gold_rows: int
    audit_path: str


def full_refresh(
    spark: SparkSession,
    files: DataFrame,
    lines: DataFrame,
    bronze_path: str,
    silver_path: str,
    gold_path: str,
    reports_dir: str,
    load_id: int,
    date_basis: str = "ingest",
    wait: float = 0,
    expiry: float = 120,
    on_stage: Callable[[str], None] = lambda stage: None,
) -> RefreshResult:
    """One scheduled refresh: ingest the files into bronze, then rebuild silver and gold.

    The stages run in order and each one finishes its write before the next
    reads it; the row counts of every stage are written to ``stage_counts``.
    Only one refresh runs at a time (see :func:`~quotelake.plans.lease.exclusive`
    for ``wait`` and ``expiry``).  ``on_stage`` is told the name of each stage
    that is complete: bronze, silver, gold.
    """
    with exclusive(spark, bronze_path, wait, expiry) as turn:
        ingest = run_bronze_ingest(spark, files, lines, bronze_path, load_id, reports_dir, date_basis)
        on_stage("bronze")
        turn.check()
        bronze = read_parquet(spark, bronze_path)
        silver = run_silver(spark, bronze, silver_path, date_basis)
        on_stage("silver")
        turn.check()
        gold_rows = run_gold(spark, read_parquet(spark, silver_path), gold_path)
        on_stage("gold")
    audit_path = f"{reports_dir}/stage_counts/load_id={load_id}"
    audit = spark.createDataFrame(
        [("ingested", ingest.counts["rows"]), ("silver_read", silver["read"]),
         ("silver_kept", silver["kept"]), ("gold", gold_rows)],
        "stage string, n_rows long",
    )
    overwrite_table(audit.coalesce(1), audit_path)
    return RefreshResult(ingest, silver, gold_rows, audit_path)
