"""Carry the latest known value forward in time: what an as-of join looks up.

Rows that know a value (such as quotes) and rows that ask for one (such as posts)
are put in one order.  Each row takes the last value known at its place, so no
pair of rows is ever formed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import shift
from tidemark.operators.ids import row_index

BLOCK_ROWS = 250_000


def carry_forward(df: DataFrame, order_by: list[str], value: str, out: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``out`` = the last non-null ``value`` at or before each row in ``order_by`` order, or null.

    Rows are numbered in order and cut into blocks of ``block_rows``.  A window
    inside each block finds the values of its own rows; a block also passes its
    last value on to the blocks after it, which takes one row per block.
    """
    rows = row_index(df, order_by, "_i").withColumn("_block", F.floor(F.col("_i") / F.lit(block_rows)))
    known = F.col(value).isNotNull()
    ends = rows.groupBy("_block").agg(F.max_by(value, F.when(known, F.col("_i"))).alias("_end"))
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = ends.select("_block", F.last("_end", ignorenulls=True).over(earlier).alias("_before"))
    inside = Window.partitionBy("_block").orderBy("_i").rowsBetween(Window.unboundedPreceding, 0)
    return (
        rows.withColumn("_inside", F.last(value, ignorenulls=True).over(inside))
        .join(before, "_block")
        .withColumn(out, F.coalesce("_inside", "_before"))
        .drop("_i", "_block", "_inside", "_before")
    )


def running_sum(df: DataFrame, index: str, value: Column, out: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``out`` = the sum of ``value`` over each row and all rows of lower ``index`` (0, 1, 2, ...).

    A window adds up the rows inside each block of ``block_rows``; the sums of
    earlier blocks take one row per block.
    """
    rows = df.withColumn("_value", value).withColumn("_block", F.floor(F.col(index) / F.lit(block_rows)))
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = rows.groupBy("_block").agg(F.sum("_value").alias("_sum")).select("_block", F.sum("_sum").over(earlier).alias("_before"))
    inside = Window.partitionBy("_block").orderBy(index).rowsBetween(Window.unboundedPreceding, 0)
    return (
        rows.withColumn("_inside", F.sum("_value").over(inside))
        .join(before, "_block")
        .withColumn(out, F.coalesce("_before", F.lit(0)) + F.col("_inside"))
        .drop("_value", "_block", "_inside", "_before")
    )


def with_latest_quote(rows: DataFrame, key: str, quotes: DataFrame, out: str = "quote", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``out`` = ask_price and bid_price of the latest quote at or before each row's ``ts``, or null.

    ``quotes`` holds one instrument; of equal times, the highest quote_id counts.
    ``key`` (a whole number) identifies a row.
    """
    known = quotes.select("ts", F.lit(0).alias("_asks"), F.col("quote_id").alias("_id"), F.struct("ask_price", "bid_price").alias("_known"))
    # Rows come after quotes of the same instant.
    asking = rows.select("ts", F.lit(1).alias("_asks"), F.col(key).alias("_id"), F.struct(*rows.columns).alias("_row"))
    both = known.unionByName(asking, allowMissingColumns=True)
    return carry_forward(both, ["ts", "_asks", "_id"], "_known", out, block_rows).where("_asks = 1").select("_row.*", out)


def price_reaction(posts: DataFrame, quotes: DataFrame, horizon: str = "1 minute", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Each post with the ask price at its time and ``horizon`` later, and the relative change.

    ``quotes`` holds one instrument.  A price is that of the latest quote at or
    before the instant (of equal times, the highest quote_id).  It is null if no
    quote is old enough, and the later one also if no quote has come since.
    """
    latest = quotes.agg(F.unix_micros(F.max("ts")).alias("latest")).first()["latest"]
    known = quotes.select("ts", F.lit(0).alias("asks"), "quote_id", "ask_price", F.lit(None).cast("long").alias("post_id"))
    # Each post asks twice, and comes after quotes of the same instant.
    instants = F.explode(F.array(F.struct(F.col("ts").alias("at"), F.lit(1).alias("asks")), F.struct(shift("ts", horizon).alias("at"), F.lit(2).alias("asks"))))
    asking = posts.select("post_id", instants.alias("i")).select(
        F.col("i.at").alias("ts"), "i.asks", F.col("post_id").alias("quote_id"), F.lit(None).cast("double").alias("ask_price"), "post_id")
    told = carry_forward(known.unionByName(asking), ["ts", "asks", "quote_id"], "ask_price", "ask", block_rows).where("asks > 0")

    def price(which: int) -> Column:
        return F.max(F.when(F.col("asks") == which, F.col("ask")))

    started = F.max(F.when(F.col("asks") == 1, F.col("ts")))
    since = F.max(F.when(F.col("asks") == 2, F.unix_micros("ts"))) <= F.lit(latest).cast("long")
    both = told.groupBy("post_id").agg(started.alias("ts"), price(1).alias("ask_at"), F.when(since, price(2)).alias("ask_after"))
    return both.withColumn("change", F.try_divide(F.col("ask_after") - F.col("ask_at"), F.col("ask_at")))
