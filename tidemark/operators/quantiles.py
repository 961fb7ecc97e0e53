"""Exact quantiles of whole numbers without sorting all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import cut_lineage

RANGE_BITS = 16


def exact_percentiles(rows: DataFrame, value: str, by: list[str], percents: dict[str, int]) -> DataFrame:
    """Per group ``by`` and name in ``percents``, the smallest value that so many percent of the values do not exceed.

    Values are first counted in ranges of 2**16, which shows the range that holds
    the wanted rank; then the values of that one range are counted one by one.
    Both counts add up in the tasks before they are shuffled, and a range has few
    distinct values, however many rows.  Null values don't count.  ``by`` columns
    must not be null.
    """
    rows = rows.where(F.col(value).isNotNull()).select(*by, F.col(value).alias("_v"), F.shiftright(value, RANGE_BITS).alias("_range"))
    ranges = rows.groupBy(*by, "_range").agg(F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy(*by)
    upto = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)
    ranges = ranges.withColumn("_upto", F.sum("_n").over(upto)).withColumn("_total", F.sum("_n").over(group))
    wanted = F.explode(F.array(*[F.struct(F.lit(n).alias("_name"), F.expr(f"(_total * {p} + 99) div 100").alias("_rank")) for n, p in percents.items()]))
    found = ranges.withColumn("_w", wanted).select("*", "_w.*").where("_upto >= _rank and _upto - _n < _rank")
    # One row per group and percentage.
    found = F.broadcast(cut_lineage(found.select(*by, "_range", "_name", (F.col("_rank") - F.col("_upto") + F.col("_n")).alias("_rank"))))
    counts = rows.join(found, [*by, "_range"]).groupBy(*by, "_name", "_rank", "_v").agg(F.count(F.lit(1)).alias("_n"))
    so_far = Window.partitionBy(*by, "_name").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    counts = counts.withColumn("_upto", F.sum("_n").over(so_far)).where("_upto >= _rank")
    return counts.groupBy(*by).agg(*[F.min(F.when(F.col("_name") == n, F.col("_v"))).alias(n) for n in percents])
