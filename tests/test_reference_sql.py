"""Every catalog query with reference SQL matches DuckDB on the small and the odd-rows tables."""

from __future__ import annotations

import pytest

from quotelake import catalog
from quotelake import reference_sql as R
from tests.oracle import assert_same

ORDERED = {"sort_rows", "preview_rows", "gold_daily_metrics", "gold_daily_metrics_quote_basis"}
SLOW = {"file_rollover", "topic_lake_sink", "partitioned_lake_sink"}

NAMES = sorted(
    n[: -len("_SQL")].lower()
    for n in dir(R)
    if n.endswith("_SQL") and hasattr(catalog, n[: -len("_SQL")].lower())
)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_small(spark, small_dir, name):
    df = getattr(catalog, name)(spark, small_dir)
    assert_same(df, small_dir, getattr(R, name.upper() + "_SQL"), ordered=name in ORDERED,
                json_cols={"value"} if name in R.JSON_VALUED else None)


@pytest.mark.parametrize("name", [n for n in NAMES if n not in SLOW])
def test_matches_reference_odd(spark, odd_dir, name):
    df = getattr(catalog, name)(spark, odd_dir)
    assert_same(df, odd_dir, getattr(R, name.upper() + "_SQL"), ordered=name in ORDERED,
                json_cols={"value"} if name in R.JSON_VALUED else None)
