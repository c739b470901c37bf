"""Bronze ingest operators: labelling, splitting, stamping and projecting quote rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.operators.sequencing import number_rows
from quotelake.schemas import CLASS_BY_NAME, MEASURES, WANTED_CLASSES

STAMP_OFFSET_MICROS = -3_600_000_000  # stamps start one hour before the run
STAMP_STEP_MICROS = 100_000  # 100 ms between consecutive rows of a class


def class_label(name: Column, mapping: dict[str, str] = CLASS_BY_NAME) -> Column:
    """The class of an exact bond name, null for any other name."""
    expr = None
    for bond_name, label in mapping.items():
        expr = F.when(name == bond_name, label) if expr is None else expr.when(name == bond_name, label)
    return expr


def classify_rows(df: DataFrame, name_col: str = "bond_name", mapping: dict[str, str] = CLASS_BY_NAME) -> DataFrame:
    """Add ``bond_class`` by exact name; case, padding and longer names give null."""
    return df.withColumn("bond_class", class_label(F.col(name_col), mapping))


def split_by_class(df: DataFrame, classes: list[str] = WANTED_CLASSES) -> DataFrame:
    """Keep the rows of the wanted classes; a class with no rows simply yields none."""
    return df.where(F.col("bond_class").isin(*classes))


def project_measures(df: DataFrame, n_keys: int = 3, keep: list[str] | None = None) -> DataFrame:
    """Keep the five measures (plus ``keep``), dropping the leading key fields."""
    return df.select(*(keep or []), *MEASURES)


def stamp_batch_time(df: DataFrame, at: Column | str = "run_at") -> DataFrame:
    """Give every row the same load time: its file's run time."""
    return df.withColumn("updated_at", F.col(at) if isinstance(at, str) else at)


def stamp_sequence_time(
    df: DataFrame,
    partition_by: list[str] = ("file_id", "bond_class"),
    order_by: str = "line_no",
    start: str = "run_at",
    offset_micros: int = STAMP_OFFSET_MICROS,
    step_micros: int = STAMP_STEP_MICROS,
) -> DataFrame:
    """Simulated load times: row i of a (file, class) gets start − 1 h + i × 100 ms.

    Rows are numbered by ``order_by`` within each partition with the
    block-wise numbering of :func:`number_rows`, so the result does not
    depend on how the input is split and a very large file is still
    numbered by many tasks.
    """
    numbered = number_rows(df, list(partition_by), order_by, out_col="_row_in_class")
    stamp = F.timestamp_micros(
        F.unix_micros(F.col(start)) + F.lit(offset_micros) + F.col("_row_in_class") * F.lit(step_micros)
    )
    return numbered.withColumn("updated_at", stamp).drop("_row_in_class")
