"""Silver operators: dedup, completeness, dates and class normalisation."""

from __future__ import annotations

import unicodedata

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.schemas import BRONZE_COLUMNS, BRONZE_QUOTE_COLUMNS, DATE_FIELDS, MEASURES, WANTED_CLASSES


def _all(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, conds)


def complete(required: list[str], measures: list[str] = MEASURES) -> Column:
    """True when no required column is null and no measure is NaN."""
    conds = [F.col(c).isNotNull() for c in required]
    conds += [~F.isnan(F.col(m)) for m in measures if m in required]
    return _all(conds)


def drop_incomplete(df: DataFrame, required: list[str] = BRONZE_COLUMNS) -> DataFrame:
    """Drop rows with a null required value or a NaN measure; zeros and empty text stay.

    Written as ``IS NOT NULL`` predicates so the null checks reach the
    Parquet scan as pushed filters.
    """
    return df.where(complete(required))


def dedup_rows(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """One row per distinct combination of ``subset`` (all columns by default).

    Grouping treats null as equal to null and NaN as equal to NaN; text is
    compared exactly.  A task keeps its distinct rows in memory, and a scanned
    part of a well compressed table can hold tens of millions of them.  So the
    rows are dealt out first, into parts of the size that Spark aims at.
    """
    return df.hint("rebalance", *(subset or df.columns)).dropDuplicates(subset)


def derive_base_date(df: DataFrame, ts_col: str = "updated_at") -> DataFrame:
    """``base_date``: the UTC calendar day of the load stamp."""
    return df.withColumn("base_date", F.to_date(F.col(ts_col)))


def cast_dates(df: DataFrame) -> DataFrame:
    """Type both business dates as DATE, renaming ``quote_date`` to ``base_date``."""
    return df.withColumns({
        "maturity_date": F.col("maturity_date").cast("date"),
        "base_date": F.col("quote_date").cast("date"),
    }).drop("quote_date")


def normalize_upper(df: DataFrame, col: str = "bond_class", out: str | None = None) -> DataFrame:
    """Unicode upper case of the class text, nothing trimmed."""
    return df.withColumn(out or col, F.upper(F.col(col)))


def silver_clean(bronze: DataFrame) -> DataFrame:
    """Bronze to silver on the ingest basis.

    Distinct over the seven bronze columns, drop incomplete rows, set
    ``base_date`` to the load stamp's day and upper-case the class after the
    dedup.  Dropping before or after the dedup gives the same rows (copies
    share their values), so the filter goes first where it can be pushed
    into the scan.
    """
    rows = drop_incomplete(bronze.select(*BRONZE_COLUMNS), BRONZE_COLUMNS)
    return normalize_upper(derive_base_date(dedup_rows(rows)))


def _plain_letters() -> tuple[str, str]:
    """Every letter that Unicode composes from an ASCII letter and accents, and that ASCII letter."""
    plain = {c: unicodedata.normalize("NFD", c)[0] for c in map(chr, range(0xC0, 0x2000))}
    composed = {c: base for c, base in plain.items() if base != c and base.isascii() and base.isalpha()}
    return "".join(composed), "".join(composed.values())


def canonical_class(col: Column) -> Column:
    """The exact class name a text denotes once outer white space, case and accents are ignored; else the text."""
    bare = F.regexp_replace(F.translate(col, *_plain_letters()), r"\p{M}+", "")
    folded = F.upper(F.regexp_replace(bare, r"(?U)^\s+|\s+\z", ""))
    return F.when(folded.isin(*WANTED_CLASSES), folded).otherwise(col)


def silver_canonical_class(bronze: DataFrame) -> DataFrame:
    """Silver with one spelling per bond class, row for row; repeats are decided before."""
    return silver_clean(bronze).withColumn("bond_class", canonical_class(F.col("bond_class")))


def silver_clean_quote_basis(bronze: DataFrame) -> DataFrame:
    """Bronze to silver on the quote basis: business dates kept, quote date as ``base_date``."""
    required = MEASURES + ["bond_class"] + DATE_FIELDS
    rows = drop_incomplete(bronze.select(*BRONZE_QUOTE_COLUMNS), required)
    deduped = dedup_rows(rows)
    return normalize_upper(deduped.withColumnRenamed("quote_date", "base_date")).select(
        *MEASURES, "bond_class", "updated_at", "maturity_date", "base_date"
    )


def silver_clean_reload_safe(bronze: DataFrame) -> DataFrame:
    """Silver that treats a quote reloaded under a new stamp as a repeat.

    Rows agreeing on the measures, class and both business dates form one
    quote; it keeps its earliest non-null stamp.  ``min`` is a partial
    aggregate, so a quote reloaded thousands of times is combined on the
    map side.
    """
    keys = MEASURES + ["bond_class"] + DATE_FIELDS
    first_seen = bronze.groupBy(*keys).agg(F.min("updated_at").alias("updated_at"))
    kept = drop_incomplete(first_seen, MEASURES + ["bond_class", "updated_at"])
    return normalize_upper(derive_base_date(kept)).select(
        *MEASURES, "bond_class", "updated_at", *DATE_FIELDS, "base_date"
    )
