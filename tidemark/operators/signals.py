"""What posts and their predictions are worth: trading on them, their lead over the price, telling words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import MICROS, bucket_start, shift, width_seconds
from tidemark.operators.carry import BLOCK_ROWS, running_sum, with_latest_quote
from tidemark.operators.ids import row_index
from tidemark.operators.joins import broadcast_if_small
from tidemark.session import cut_lineage


def turns(votes: DataFrame) -> DataFrame:
    """Instants at which a trader following ``votes`` (at, buy) acts: buying first, then selling and buying in turn.

    Rows that only repeat what was done last are left out, and so is selling before anything was bought.
    """
    told = row_index(votes, ["at"], "_i")
    last = told.select((F.col("_i") + 1).alias("_i"), F.col("buy").alias("held"))
    return told.join(last, "_i", "left").where(F.col("buy") != F.coalesce("held", F.lit(False))).select("at", "buy")


def backtest(posts: DataFrame, quotes: DataFrame, width: str = "1 minute", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Purchases of a trader who follows the predictions stored with ``posts``, one row each.

    Scored posts vote in the minute they were processed in.  When it ends, a
    majority for a rise buys if nothing is held, and one for a fall sells what is
    held.  ``quotes`` holds one instrument; buying costs the ask price and selling
    brings the bid price of its latest quote (of equal times, the highest
    quote_id).  Minutes that end before the first quote are ignored.  The last
    purchase may be unsold; ``gain`` is relative to the price paid, and null if
    that was 0.
    """
    first = quotes.agg(F.unix_micros(F.min("ts")).alias("first")).first()["first"]
    ends = posts.where(F.col("prediction").isNotNull() & F.col("processed_at").isNotNull()).groupBy(
        shift(bucket_start("processed_at", width), width).alias("at")).agg(F.sum(F.when(F.col("prediction"), 1).otherwise(-1)).alias("lead"))
    open_market = F.unix_micros("at") >= F.lit(first).cast("long")  # null without quotes
    acts = turns(ends.where(open_market & (F.col("lead") != 0)).select("at", (F.col("lead") > 0).alias("buy")))

    told = with_latest_quote(acts.select(F.col("at").alias("ts"), "buy", F.lit(0).cast("long").alias("id")), "id", quotes, "paid", block_rows)

    # Purchases and sales alternate, so each two neighbours belong together.
    pairs = row_index(told.select("ts", "buy", "paid"), ["ts"], "_i").groupBy(F.floor(F.col("_i") / F.lit(2)).alias("_trade")).agg(
        F.max(F.when(F.col("buy"), F.col("ts"))).alias("bought_at"), F.max(F.when(F.col("buy"), F.col("paid.ask_price"))).alias("buy_price"),
        F.max(F.when(~F.col("buy"), F.col("ts"))).alias("sold_at"), F.max(F.when(~F.col("buy"), F.col("paid.bid_price"))).alias("sell_price"))
    trades = pairs.withColumn("gain", F.try_divide(F.col("sell_price") - F.col("buy_price"), F.col("buy_price")))
    return running_sum(trades, "_trade", F.coalesce("gain", F.lit(0.0)), "total_gain", block_rows).drop("_trade")


def market_figures(posts: DataFrame, quotes: DataFrame, trend: DataFrame, width: str = "1 minute") -> DataFrame:
    """Add ``market``: what the market showed when each post was published, as four relative figures.

    They are the spread of the latest quote, how far its ask price lies from the
    mean of the minute before, and that mean's change over one and over five
    minutes.  Nothing later than the post enters; a figure that lacks a price is 0.
    """
    steps = (1, 2, 6)
    # Each minute's mean is known to the posts of a few later minutes.
    told = trend.select("avg_ask", F.explode(F.array(*[F.struct(shift("ts", width, k).alias("_minute"), F.lit(k).alias("ago")) for k in steps])).alias("t"))
    means = cut_lineage(told.groupBy("t._minute").agg(*[F.max(F.when(F.col("t.ago") == k, F.col("avg_ask"))).alias(f"_mean{k}") for k in steps]))
    priced = with_latest_quote(posts, "post_id", quotes, "_quote").withColumn("_minute", bucket_start("ts", width))
    ask, bid = F.col("_quote.ask_price"), F.col("_quote.bid_price")

    def change(now: Column, before: Column) -> Column:
        return F.coalesce(F.try_divide(now - before, before), F.lit(0.0))

    figures = F.array(-change(bid, ask), change(ask, F.col("_mean1")), change(F.col("_mean1"), F.col("_mean2")), change(F.col("_mean1"), F.col("_mean6")))
    return priced.join(broadcast_if_small(means), "_minute", "left").withColumn("market", figures).select(*posts.columns, "market")


def lead_lag(posts: DataFrame, trend: DataFrame, max_lag: int = 30, width: str = "1 minute") -> DataFrame:
    """Correlation of posting with the price moves ``lag`` minutes later, for lags of either sign.

    A minute's activity is its number of posts (0 between the first and the last
    post's minute), its mood the share of posts predicted up; its change is the
    relative step of the mean ask price to the next minute.  Activity is held
    against the size of changes, mood against the changes themselves.  A
    correlation is null where one side never varies.

    Both tables are first reduced to one row per minute, and each change then
    meets one minute per lag.
    """
    following = trend.select(shift("ts", width, -1).alias("ts"), F.col("avg_ask").alias("next"))
    changes = trend.select("ts", "avg_ask").join(following, "ts").select(
        "ts", F.try_divide(F.col("next") - F.col("avg_ask"), F.col("avg_ask")).alias("change")).where("change is not null")
    minutes = cut_lineage(posts.groupBy(bucket_start("ts", width).alias("minute")).agg(
        F.count(F.lit(1)).alias("posts"), F.avg(F.col("prediction").cast("int")).alias("mood")))
    span = minutes.agg(F.unix_micros(F.min("minute")).alias("first"), F.unix_micros(F.max("minute")).alias("last")).first()

    lags = F.sequence(F.lit(-max_lag), F.lit(max_lag))
    step = F.lit(width_seconds(width) * MICROS).cast("long")
    met = changes.select("ts", "change", F.explode(lags).alias("lag")).select("lag", "change", (F.unix_micros("ts") - F.col("lag") * step).alias("at"))
    met = met.where(F.col("at").between(F.lit(span["first"]).cast("long"), F.lit(span["last"]).cast("long")))
    pairs = met.withColumn("minute", F.timestamp_micros("at")).join(broadcast_if_small(minutes), "minute", "left").select(
        "lag", "change", F.abs("change").alias("size"), F.coalesce("posts", F.lit(0)).cast("double").alias("activity"), "mood")

    def correlation(x: str, y: str) -> Column:
        both = F.col(x).isNotNull()
        a, b = F.when(both, F.col(x)), F.when(both, F.col(y))
        return F.when((F.min(a) < F.max(a)) & (F.min(b) < F.max(b)), F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b)))

    found = pairs.groupBy("lag").agg(F.count(F.lit(1)).alias("activity_minutes"), correlation("activity", "size").alias("activity_corr"),
                                     F.count("mood").alias("mood_minutes"), correlation("mood", "change").alias("mood_corr"))
    every = posts.sparkSession.range(1).select(F.explode(lags).alias("lag"))
    return every.join(found, "lag", "left").fillna(0, ["activity_minutes", "mood_minutes"])


def telling_words(rows: DataFrame, width: str = "1 minute") -> DataFrame:
    """How far each word's minutes differ from all minutes in how often the price held or rose.

    ``rows`` has columns ts, words and label.  Posts of one minute share its label,
    so ``score`` counts minutes: it is their surplus of label 1 in standard
    deviations, positive for words that go with rising or holding prices, and null
    if all minutes have one label.
    """
    # Each post also has the word null, which stands for all posts.
    words = F.explode(F.concat(F.array_distinct("words"), F.array(F.lit(None).cast("string"))))
    seen = rows.select(words.alias("word"), bucket_start("ts", width).alias("minute"), "label")
    by_minute = seen.groupBy("word", "minute").agg(F.count(F.lit(1)).alias("posts"), F.max("label").alias("label"))
    counts = cut_lineage(by_minute.groupBy("word").agg(
        F.sum("posts").alias("posts"), F.count(F.lit(1)).alias("minutes"), F.sum("label").cast("long").alias("up_minutes")))
    total = counts.where("word is null").first()
    share = total["up_minutes"] / total["minutes"] if total else 0.0
    expected = F.col("minutes") * F.lit(share)
    score = F.when(F.lit(0 < share < 1), F.round((F.col("up_minutes") - expected) / F.sqrt(expected * F.lit(1 - share)), 6))
    return counts.where("word is not null").withColumn("score", score)
