"""Price bars: one row per instrument and minute in the place of its quotes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import bucket_start
from tidemark.operators.trend import exact_mean, price_sums


def partial_bars(quotes: DataFrame, width: str = "1 minute") -> DataFrame:
    """Bars of some quotes, with what ``merge_bars`` needs to add later quotes of the same minutes."""
    priced = F.struct("ts", "quote_id", "ask_price")
    sums = [c.alias(f"{side}_{name}") for side in ("ask", "bid") for c, name in zip(price_sums(f"{side}_price")[1:], ("units", "mean"))]
    return quotes.groupBy(F.rtrim("symbol").alias("symbol"), bucket_start("ts", width).alias("minute")).agg(
        F.count(F.lit(1)).alias("quotes"), F.min(priced).alias("first"), F.max(priced).alias("last"),
        F.min("ask_price").alias("ask_low"), F.max("ask_price").alias("ask_high"), *sums)


def merge_bars(parts: DataFrame) -> DataFrame:
    """One bar per instrument and minute, the same however its quotes were spread over ``parts``."""
    n = F.sum("quotes")

    def mean(side: str) -> Column:
        exact = F.count(f"{side}_units") == F.count(F.lit(1))
        sums = F.struct(*(F.sum(f"{side}_units.{part}").cast("decimal(38,0)").alias(part) for part in ("high", "low")))
        return F.coalesce(exact_mean(F.when(exact, sums), n), F.sum(F.col(f"{side}_mean") * F.col("quotes")) / n)

    return parts.groupBy("symbol", "minute").agg(
        n.alias("quotes"), F.min("first")["ask_price"].alias("ask_open"), F.max("ask_high").alias("ask_high"), F.min("ask_low").alias("ask_low"),
        F.max("last")["ask_price"].alias("ask_close"), mean("ask").alias("ask_mean"), mean("bid").alias("bid_mean"))
