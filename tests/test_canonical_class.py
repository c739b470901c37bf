"""One spelling per bond class.  The spellings are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quotelake import catalog
from quotelake.operators.cleaning import canonical_class


@pytest.mark.parametrize("text,want", [
    ("IPCA ", "IPCA"), ("  ipca\t\n", "IPCA"), ("PRÉ-FIXADOS", "PRE-FIXADOS"), ("PRÉ-FIXADOS", "PRE-FIXADOS"),
    (" pré-fixados", "PRE-FIXADOS"), ("IPCA +", "IPCA +"), ("", ""), ("SÉLIC", "SÉLIC"), (None, None),
])
def test_spellings(spark, text, want):
    assert spark.createDataFrame([(text,)], "c string").select(canonical_class(F.col("c")).alias("c")).first().c == want


def test_silver_keeps_every_row(spark, odd_dir):
    got, silver = catalog.silver_canonical_class(spark, odd_dir), catalog.silver_clean(spark, odd_dir)
    assert got.count() == silver.count()
    rest = [c for c in silver.columns if c != "bond_class"]
    assert got.select(rest).exceptAll(silver.select(rest)).count() == 0
