"""Input checks on landed quote files: headers, field counts and parsability."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.parsing import has_field_count, is_dayfirst_date, is_decimal_comma
from quotelake.schemas import DATE_FIELDS, EXPECTED_HEADER, FILE_COLUMNS, MEASURES
from quotelake.sources.quote_files import file_headers, file_lines, split_lines, well_formed_lines


def file_header_check(files: DataFrame, lines: DataFrame, expected_header: str = EXPECTED_HEADER) -> DataFrame:
    """Per registered file: its header text, whether it is exact, and its number of data lines."""
    counts = lines.where(F.col("line_no") > 1).groupBy("file_id").agg(F.count(F.lit(1)).alias("n_data_lines"))
    return (
        file_headers(files, lines, expected_header)
        .join(counts, "file_id", "left")
        .select("file_id", "header", "header_ok", F.coalesce("n_data_lines", F.lit(0)).cast("long").alias("n_data_lines"))
    )


def _field(i: int) -> Column:
    return F.try_element_at(F.col("fields"), F.lit(i + 1))


def field_unparsable(i: int, name: str) -> Column:
    """A non-empty field that does not parse as its column's type."""
    f = _field(i)
    if name in DATE_FIELDS:
        return (f != "") & ~is_dayfirst_date(f)
    if name in MEASURES:
        return (f != "") & ~is_decimal_comma(f)
    return F.lit(False)


def schema_validate(files: DataFrame, lines: DataFrame, expected_header: str = EXPECTED_HEADER) -> DataFrame:
    """Empty and unparsable field counts per declared column, over well-formed lines.

    All sixteen counts come from one aggregate pass (partial on the map
    side); the result is then unpivoted to one row per column.
    """
    checked = well_formed_lines(files, lines, expected_header)
    aggs = []
    for i, name in enumerate(FILE_COLUMNS):
        aggs.append(F.count_if(_field(i) == "").alias(f"{name}__null"))
        aggs.append(F.count_if(field_unparsable(i, name)).alias(f"{name}__bad"))
    wide = checked.agg(*aggs)
    pairs = ", ".join(f"'{n}', `{n}__null`, `{n}__bad`" for n in FILE_COLUMNS)
    return wide.selectExpr(f"stack({len(FILE_COLUMNS)}, {pairs}) AS (column_name, n_null, n_unparsable)").select(
        "column_name", F.col("n_null").cast("long"), F.col("n_unparsable").cast("long")
    )


def line_reason() -> Column:
    """The first line-level reason a split line is invalid: field_count, unparsable or missing."""
    unparsable = F.lit(False)
    for i, name in enumerate(FILE_COLUMNS):
        if name in DATE_FIELDS or name in MEASURES:
            unparsable = unparsable | field_unparsable(i, name)
    missing = F.lit(False)
    for i, _ in enumerate(FILE_COLUMNS):
        missing = missing | (_field(i) == "")
    return F.when(~has_field_count("fields"), "field_count").when(unparsable, "unparsable").when(missing, "missing")


def classify_lines(files: DataFrame, lines: DataFrame, expected_header: str = EXPECTED_HEADER) -> DataFrame:
    """Every data line of a registered file with its rejection reason (null when valid).

    A wrong header outranks every line-level reason.  The line-level reason
    is computed before the join with the (small) file table.
    """
    checked = split_lines(lines).withColumn("line_reason", line_reason())
    joined = file_lines(files, lines, expected_header, checked=checked)
    reason = F.when(~F.col("header_ok"), F.lit("header")).otherwise(F.col("line_reason"))
    return joined.withColumn("reason", reason).drop("line_reason")


def quarantine_invalid(files: DataFrame, lines: DataFrame, expected_header: str = EXPECTED_HEADER) -> DataFrame:
    """The rejected lines with file_id, line_no, line and reason."""
    return classify_lines(files, lines, expected_header).where(F.col("reason").isNotNull()).select(
        "file_id", "line_no", "line", "reason"
    )


def valid_lines(files: DataFrame, lines: DataFrame, expected_header: str = EXPECTED_HEADER) -> DataFrame:
    """The lines that pass every check, for loading into bronze."""
    return classify_lines(files, lines, expected_header).where(F.col("reason").isNull()).drop("reason")

