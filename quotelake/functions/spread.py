"""The buy/sell spread of a quote."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def spread_pct(buy_rate: Column | str = "buy_rate", sell_rate: Column | str = "sell_rate") -> Column:
    """100 × (sell − buy) ÷ buy, from rates; null when buy is zero or a rate is null."""
    buy = F.col(buy_rate) if isinstance(buy_rate, str) else buy_rate
    sell = F.col(sell_rate) if isinstance(sell_rate, str) else sell_rate
    return F.try_divide(F.lit(100.0) * (sell - buy), buy)
