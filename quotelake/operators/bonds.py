"""What the quotes say about the bonds: daily moves, histories, yield curves, expected inflation and returns.

Bond classes count under any spelling.  All windows run over rows that were
first reduced to one per bond and date, so a bond that fills a tenth of bronze
is as quick as any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.operators.cleaning import canonical_class, drop_incomplete, silver_clean_quote_basis
from quotelake.schemas import BRONZE_TABLE_COLUMNS, MEASURES, WANTED_CLASSES

BOND = ["bond_class", "maturity_date"]
CURVE_TERMS = (730, 1825, 3650)
HOLDING_DAYS = (30, 180, 365)


def _of_known_classes(rows: DataFrame) -> DataFrame:
    return rows.withColumn("bond_class", canonical_class(F.col("bond_class"))).where(F.col("bond_class").isin(*WANTED_CLASSES))


def complete_quotes(bronze: DataFrame) -> DataFrame:
    """Bronze rows of the known classes that lack no value."""
    return _of_known_classes(drop_incomplete(bronze, BRONZE_TABLE_COLUMNS))


def standing_quotes(bronze: DataFrame) -> DataFrame:
    """The quote that stands for each bond and quote date: the latest row, ties to the larger measures in order."""
    latest = complete_quotes(bronze).groupBy(*BOND, "quote_date").agg(F.max(F.struct("updated_at", *MEASURES)).alias("_q"))
    return latest.select(*BOND, "quote_date", *[F.col(f"_q.{m}").alias(m) for m in MEASURES])


def daily_moves(bronze: DataFrame) -> DataFrame:
    """Each bond's standing quote per date, and how rate and price moved since its previous date."""
    before = Window.partitionBy(*BOND).orderBy("quote_date")
    quotes = standing_quotes(bronze).withColumn("_prev", F.lag(F.struct("quote_date", "buy_rate", "base_price")).over(before))
    price = F.col("_prev.base_price")
    return quotes.select(
        *BOND, "quote_date", "buy_rate", "base_price",
        F.col("_prev.quote_date").alias("prev_quote_date"),
        (F.col("buy_rate") - F.col("_prev.buy_rate")).alias("buy_rate_change"),
        F.when(price != 0, 100 * (F.col("base_price") - price) / price).alias("base_price_change_pct"),
    )


def quote_history(bronze: DataFrame) -> DataFrame:
    """Every version of every quote with the time it was in force; the last one has no end.

    Rows that only repeat the values before them are dropped day by day first,
    so a quote that thousands of loads repeat leaves one row per day to compare.
    """
    quote = [*BOND, "quote_date"]
    rows = complete_quotes(bronze).groupBy(*quote, "updated_at").agg(F.max(F.struct(*MEASURES)).alias("_v"))
    in_time = lambda *extra: Window.partitionBy(*quote, *extra).orderBy("updated_at")
    for window in (in_time(F.to_date("updated_at")), in_time()):
        rows = rows.withColumn("_before", F.lag("_v").over(window)).where(~F.col("_v").eqNullSafe(F.col("_before"))).drop("_before")
    ends = F.lead("updated_at").over(in_time())
    return rows.select(*quote, F.col("updated_at").alias("valid_from"), ends.alias("valid_to"), "_v.*")


def yield_points(bronze: DataFrame) -> DataFrame:
    """Per day, class and maturity: the mean buy rate of its quotes, those with a zero rate left out."""
    quotes = _of_known_classes(silver_clean_quote_basis(bronze).where(F.col("buy_rate") != 0))
    return quotes.groupBy("base_date", *BOND).agg(F.avg("buy_rate").alias("rate"))


def _on_line(x: Column, low: Column, high: Column) -> Column:
    """The value at ``x`` on the line between two points (x, rate); null without a point on both sides."""
    part = (x - low["x"]) / F.nullif(high["x"] - low["x"], F.lit(0))
    return F.when(low["x"] == high["x"], low["rate"]).otherwise(low["rate"] + (high["rate"] - low["rate"]) * part)


def yield_curve(bronze: DataFrame, terms: tuple[int, ...] = CURVE_TERMS) -> DataFrame:
    """Each day's buy rate per class at fixed terms in days, read between the nearest bonds; never beyond them.

    The nearest points on both sides of every term come from one aggregation.
    """
    point = F.struct(F.datediff("maturity_date", "base_date").alias("x"), "rate")
    points = yield_points(bronze).select("base_date", "bond_class", point.alias("p"))
    sides = [side for t in terms for side in (F.max(F.when(F.col("p.x") <= t, F.col("p"))).alias(f"low_{t}"),
                                              F.min(F.when(F.col("p.x") >= t, F.col("p"))).alias(f"high_{t}"))]
    rates = [F.struct(F.lit(t).alias("term_days"), _on_line(F.lit(t), F.col(f"low_{t}"), F.col(f"high_{t}")).alias("rate")) for t in terms]
    curve = points.groupBy("base_date", "bond_class").agg(*sides)
    return curve.select("base_date", "bond_class", F.inline(F.array(*rates))).where(F.col("rate").isNotNull())


def breakeven_inflation(bronze: DataFrame, nominal: str = "PRE-FIXADOS", real: str = "IPCA") -> DataFrame:
    """The inflation at which fixed-rate and inflation-linked bonds of one maturity earn the same, per day.

    A class without a bond of that maturity is read between its nearest ones.
    """
    x = F.unix_date("maturity_date")
    point = lambda name: F.max(F.when(F.col("bond_class") == name, F.struct(x.alias("x"), "rate")))
    days = yield_points(bronze).groupBy("base_date", "maturity_date").agg(point(nominal).alias("n"), point(real).alias("r"))
    day = Window.partitionBy("base_date").orderBy("maturity_date")  # one row per maturity on offer that day
    until, since = day.rowsBetween(Window.unboundedPreceding, 0), day.rowsBetween(0, Window.unboundedFollowing)
    rate = lambda side: _on_line(x, F.last(side, ignorenulls=True).over(until), F.first(side, ignorenulls=True).over(since))
    both = days.select("base_date", "maturity_date", rate("n").alias("nominal_rate"), rate("r").alias("real_rate"))
    gain = F.when(F.col("real_rate") != -100, 100 * ((100 + F.col("nominal_rate")) / (100 + F.col("real_rate")) - 1))
    return both.where(F.col("nominal_rate").isNotNull() & F.col("real_rate").isNotNull()).withColumn("breakeven_pct", gain)


def holding_returns(bronze: DataFrame, holding_days: tuple[int, ...] = HOLDING_DAYS) -> DataFrame:
    """What each bond bought on a date returned, sold on its first quote date at least so many days later."""
    quotes = standing_quotes(bronze).where((F.col("buy_price") != 0) & (F.col("sell_price") != 0))
    by_day = Window.partitionBy(*BOND).orderBy(F.unix_date("quote_date"))
    sale = F.struct(F.col("quote_date").alias("sale_date"), "sell_price")
    sales = [F.struct(F.lit(d).alias("holding_days"), F.first(sale).over(by_day.rangeBetween(d, Window.unboundedFollowing)).alias("sale"))
             for d in holding_days]
    held = quotes.select(*BOND, "quote_date", "buy_price", F.array(*sales).alias("_s"))
    sold = held.select(*BOND, "quote_date", "buy_price", F.inline("_s")).where(F.col("sale").isNotNull())
    gain = 100 * (F.col("sale.sell_price") - F.col("buy_price")) / F.col("buy_price")
    return sold.select(*BOND, "quote_date", "holding_days", "buy_price", "sale.sale_date", "sale.sell_price", gain.alias("return_pct"))
