"""Operational audits: late file landings and simulated stamps that overflow."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.operators.cleaning import canonical_class
from quotelake.schemas import MEASURES

LATE_AFTER_MICROS = 10 * 60 * 1_000_000  # a file is late when it lands over ten minutes after its tick


def late_row_audit(files: DataFrame) -> DataFrame:
    """Per run day: files, late files, files with no landing time and the largest delay in seconds."""
    distinct = files.dropDuplicates(["file_id"])
    delay = F.unix_micros("landed_at") - F.unix_micros("run_at")
    return distinct.groupBy(F.to_date("run_at").alias("run_day")).agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_if(delay > F.lit(LATE_AFTER_MICROS)).alias("n_late"),
        F.count_if(F.col("landed_at").isNull()).alias("n_unknown"),
        F.floor(F.max(delay) / F.lit(1_000_000)).cast("long").alias("max_delay_seconds"),
    ).select("run_day", "n_files", F.col("n_late").cast("long"), F.col("n_unknown").cast("long"), "max_delay_seconds")


def stamp_overflow_audit(stamped: DataFrame) -> DataFrame:
    """Per (file, class): rows, rows stamped on a later day than run − 1 h, rows stamped after the run."""
    start_day = F.to_date(F.col("run_at") - F.expr("INTERVAL 1 HOUR"))
    return stamped.groupBy("file_id", "bond_class").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.to_date("updated_at") > start_day).cast("long").alias("n_next_day"),
        F.count_if(F.col("updated_at") > F.col("run_at")).cast("long").alias("n_future"),
    )


SERIES_KEYS = ["bond_class", "maturity_date", "quote_date"]


def quote_repeat_audit(rows: DataFrame) -> DataFrame:
    """Per quote series (class, maturity, quote date) of wanted rows: how often files repeat it.

    ``n_files`` counts the distinct files carrying the series, ``n_rows`` its
    rows, ``n_versions`` the distinct (measure) value tuples it was quoted
    with, and the first and last run times that carried it.  Reloads make a
    series recur in many files; more than one version means the quote was
    revised.  All of it comes from one pass: Spark first combines equal
    (series, file) and (series, values) pairs, so a series carried by a tenth
    of all files is still combined by many tasks.
    """
    return rows.groupBy(*SERIES_KEYS).agg(
        F.count_distinct("file_id").alias("n_files"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.struct(*MEASURES)).alias("n_versions"),
        F.min("run_at").alias("first_run_at"),
        F.max("run_at").alias("last_run_at"),
    )


def class_variant_audit(bronze: DataFrame, classes: list[str]) -> DataFrame:
    """Each class spelling in bronze, its rows, and the class it denotes once case, padding and accents are ignored.

    ``canonical_class`` is null when the spelling denotes no known class
    (empty or null); ``is_exact`` tells whether the spelling already is the
    class name, which is what silver and gold group by.
    """
    folded = canonical_class(F.col("bond_class"))
    canonical = F.when(folded.isin(*classes), folded)
    return bronze.groupBy("bond_class").agg(F.count(F.lit(1)).alias("n_rows")).select(
        "bond_class", "n_rows", canonical.alias("canonical_class"),
        F.coalesce(F.col("bond_class") == canonical, F.lit(False)).alias("is_exact"),
    )
