"""Gold operators: daily counts, means and spreads, ordering and audits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.spread import spread_pct
from quotelake.schemas import GROUP_KEYS, MEASURES

# The daily gold table as SQL text over a view of silver rows.
GOLD_SQL_TEMPLATE = """
SELECT base_date,
       bond_class,
       COUNT(*) AS n_records,
       AVG(buy_rate) AS avg_buy_rate,
       AVG(sell_rate) AS avg_sell_rate,
       AVG(buy_price) AS avg_buy_price,
       AVG(sell_price) AS avg_sell_price,
       AVG(base_price) AS avg_base_price,
       AVG(try_divide(100 * (sell_rate - buy_rate), buy_rate)) AS avg_spread_pct
FROM {view}
GROUP BY base_date, bond_class
ORDER BY base_date, bond_class
"""


def count_expr() -> Column:
    """Rows in the group."""
    return F.count(F.lit(1)).alias("n_records")


def mean_exprs(measures: list[str] = MEASURES) -> list[Column]:
    """``avg_<measure>`` for each measure."""
    return [F.avg(m).alias(f"avg_{m}") for m in measures]


def spread_expr() -> Column:
    """Mean of per-row spreads; rows with a zero buy rate give no value."""
    return F.avg(spread_pct()).alias("avg_spread_pct")


def group_count(silver: DataFrame, keys: list[str] = GROUP_KEYS) -> DataFrame:
    """Silver rows per group; repeated rows each count."""
    return silver.groupBy(*keys).agg(count_expr())


def group_means(silver: DataFrame, keys: list[str] = GROUP_KEYS, measures: list[str] = MEASURES) -> DataFrame:
    """Unweighted, unrounded means of the measures per group."""
    return silver.groupBy(*keys).agg(*mean_exprs(measures))


def group_spread_pct(silver: DataFrame, keys: list[str] = GROUP_KEYS) -> DataFrame:
    """Mean of per-row spreads per group (a mean of ratios); zero buy rates are left out."""
    return silver.groupBy(*keys).agg(spread_expr())


def gold_daily_metrics(silver: DataFrame, keys: list[str] = GROUP_KEYS) -> DataFrame:
    """Count, five means and mean spread per group, in one partial/final aggregate.

    The groups are few (days × classes), so the partial aggregate reduces
    every task's rows to a handful before the shuffle, whatever the skew.
    """
    return silver.groupBy(*keys).agg(count_expr(), *mean_exprs(), spread_expr())


def sort_rows(df: DataFrame, keys: list[str] = GROUP_KEYS) -> DataFrame:
    """Ascending by the keys; strings compare by code point."""
    return df.orderBy(*keys)


def preview_rows(df: DataFrame, n: int = 5, keys: list[str] = GROUP_KEYS) -> DataFrame:
    """The first ``n`` rows in key order, planned as a top-k."""
    return df.orderBy(*keys).limit(n)


def sql_over_view(spark: SparkSession, silver: DataFrame, view: str = "silver_quotes",
                  sql_template: str = GOLD_SQL_TEMPLATE) -> DataFrame:
    """Register silver as a temporary view and aggregate it with SQL text."""
    silver.createOrReplaceTempView(view)
    return spark.sql(sql_template.format(view=view))


def row_count_audit(stages: list[tuple[str, DataFrame, Column]]) -> DataFrame:
    """Rows per (stage, class) for each (stage name, frame, class expression)."""
    parts = [
        df.groupBy(cls.alias("bond_class")).agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(stage).alias("stage"), "bond_class", "n_rows")
        for stage, df, cls in stages
    ]
    return reduce(DataFrame.unionByName, parts)


def spread_quantiles_approx(silver: DataFrame, keys: list[str] = GROUP_KEYS, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of per-quote spreads per group.

    ``percentile_approx`` keeps a mergeable sketch per group, so hot groups
    are combined partially; with ``accuracy`` 10000 the rank error is at
    most n / 10000.  ``n_spreads`` is exact.
    """
    spreads = silver.select(*keys, spread_pct().alias("spread")).where(F.col("spread").isNotNull())
    return spreads.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_spreads"),
        F.percentile_approx("spread", [0.5, 0.9], accuracy).alias("_q"),
    ).select(*keys, "n_spreads", F.col("_q")[0].alias("p50_spread_pct"), F.col("_q")[1].alias("p90_spread_pct"))
