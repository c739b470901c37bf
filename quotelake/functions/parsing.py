"""Parsing of the locale-formatted fields of a quote line.

All functions return native column expressions, so parsing runs inside
whole-stage code generation with no Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotelake.schemas import FIELD_SEPARATOR, N_FIELDS

# A plain decimal number once the decimal comma has become a point:
# optional leading minus, digits, at most one point.
PLAIN_DECIMAL_PATTERN = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# A day-first date: one- or two-digit day and month, four-digit year.
DAYFIRST_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: Column | str) -> Column:
    """Split a line at every ``;``, keeping empty trailing fields."""
    return F.split(_col(line), FIELD_SEPARATOR, -1)


def has_field_count(fields: Column | str, n: int = N_FIELDS) -> Column:
    return F.size(_col(fields)) == F.lit(n)


def decimal_comma_text(text: Column | str) -> Column:
    """The field with its decimal comma turned into a point."""
    return F.translate(_col(text), ",", ".")


def is_decimal_comma(text: Column | str) -> Column:
    """True when the field is a plain decimal number written with a comma."""
    return decimal_comma_text(text).rlike(PLAIN_DECIMAL_PATTERN)


def parse_decimal_comma(text: Column | str) -> Column:
    """Read ``1234,56`` as 1234.56; thousands separators and junk give null."""
    normalized = decimal_comma_text(text)
    return F.when(normalized.rlike(PLAIN_DECIMAL_PATTERN), normalized.try_cast("double"))


def is_dayfirst_date(text: Column | str) -> Column:
    """True when the field is a real calendar date written day/month/year."""
    return parse_dayfirst_date(text).isNotNull()


def parse_dayfirst_date(text: Column | str) -> Column:
    """Read ``3/2/2024`` or ``03/02/2024`` as 3 February 2024; else null.

    The pattern check keeps the parser from accepting padded or short
    fields; the strict date parser rejects days that do not exist.
    """
    t = _col(text)
    return F.when(t.rlike(DAYFIRST_DATE_PATTERN), F.try_to_date(t, "d/M/yyyy"))
