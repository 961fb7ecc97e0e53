"""Monitoring figures: message rates, processing delay, lags and hit rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import MICROS, bucket_start, micros_between
from tidemark.operators.ids import row_index
from tidemark.operators.joins import broadcast_if_small
from tidemark.operators.quantiles import exact_percentiles
from tidemark.session import cut_lineage
from tidemark.sources.tables import time_range


def rate_series(df: DataFrame, time_col: str, start=None, end=None, width: str = "1 minute",
                bucket: str = "minute", count: str = "rows") -> DataFrame:
    """Rows per bucket of ``time_col`` within ``[start, end]``, no gap filling,
    in ascending bucket order.  Rows without a time never count."""
    rows = time_range(df.filter(F.col(time_col).isNotNull()), time_col, start, end)
    return (
        rows.groupBy(bucket_start(time_col, width).alias(bucket))
        .agg(F.count(F.lit(1)).alias(count))
        .orderBy(bucket)
    )


def feed_summary(df: DataFrame, time_col: str, width: str = "1 minute") -> DataFrame:
    """Headline figures over rows with a ``time_col``: non-empty minutes, mean
    and peak rows per minute, the earliest peak minute, and the mean of
    ``processed_at - time_col`` in seconds over stamped rows."""
    delay = micros_between("processed_at", time_col)
    per_minute = (
        df.filter(F.col(time_col).isNotNull())
        .groupBy(bucket_start(time_col, width).alias("minute"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(delay).alias("delay_sum"),
            F.count(delay).alias("delay_n"),
        )
    )
    # Peak: largest count, then the earliest minute (smallest negated time wins).
    peak = F.max(F.struct(F.col("n"), (-F.unix_micros("minute")).alias("neg")))
    return per_minute.agg(
        F.count(F.lit(1)).alias("minutes"),
        F.try_divide(F.sum("n").cast("double"), F.count(F.lit(1))).alias("mean_per_minute"),
        peak.alias("_peak"),
        (F.try_divide(F.sum("delay_sum"), F.sum("delay_n")) / F.lit(float(MICROS))).alias("mean_delay_s"),
    ).select(
        "minutes",
        "mean_per_minute",
        F.col("_peak.n").cast("long").alias("peak_per_minute"),
        F.timestamp_micros(-F.col("_peak.neg")).alias("peak_minute"),
        "mean_delay_s",
    )


def moving_average(df: DataFrame, value: Column, order_by: list[str], preceding: int,
                   out: str = "avg_delay", block_rows: int = 250_000) -> DataFrame:
    """Mean of non-null ``value`` over each row and the ``preceding`` rows before
    it in ``order_by`` order (a null takes a slot but is not averaged).

    The frame is global, but it runs as many independent windows: rows are
    numbered in order, cut into blocks of ``block_rows``, and the last
    ``preceding`` rows of each block are copied into the next block, so every
    frame lies inside one block.  Each row is kept only from its own block.
    """
    size = max(block_rows, preceding, 1)
    ix = row_index(df.withColumn("_v", value), order_by, "_i")
    home = F.floor(F.col("_i") / F.lit(size))
    tail = F.pmod(F.col("_i"), F.lit(size)) >= F.lit(size - preceding)
    blocks = F.when(tail, F.array(home, home + 1)).otherwise(F.array(home))
    copies = ix.withColumn("_home", home).withColumn("_blk", F.explode(blocks))
    frame = Window.partitionBy("_blk").orderBy("_i").rowsBetween(-preceding, 0)
    return (
        copies.withColumn(out, F.avg("_v").over(frame))
        .filter(F.col("_blk") == F.col("_home"))
        .drop("_v", "_home", "_blk")
    )


def delay_series(df: DataFrame, time_col: str, id_col: str, preceding: int,
                 start=None, end=None, block_rows: int = 250_000) -> DataFrame:
    """Moving mean of ``processed_at - time_col`` over ``preceding + 1`` rows in
    (time, id) order, one point per row with a time in range, in that order."""
    rows = time_range(df.filter(F.col(time_col).isNotNull()), time_col, start, end)
    rows = rows.select(id_col, time_col, "processed_at")
    delay = micros_between("processed_at", time_col)
    out = moving_average(rows, delay, [time_col, id_col], preceding, "_avg_us", block_rows)
    return out.orderBy("_i").select(id_col, time_col, (F.col("_avg_us") / F.lit(float(MICROS))).alias("avg_delay"))


def arrival_lag(posts: DataFrame) -> DataFrame:
    """Publication-to-receipt lag of posts with a receipt time, in seconds."""
    lag = micros_between("received_at", "ts")
    scale = F.lit(float(MICROS))
    return posts.filter(F.col("received_at").isNotNull()).agg(
        F.count(F.lit(1)).alias("posts"),
        (F.avg(lag) / scale).alias("mean_lag_s"),
        (F.min(lag) / scale).alias("min_lag_s"),
        (F.max(lag) / scale).alias("max_lag_s"),
    )


def scoring_coverage(posts: DataFrame, width: str = "1 hour") -> DataFrame:
    """Per receipt hour: posts, how many carry a prediction, how many a stamp."""
    return (
        posts.filter(F.col("received_at").isNotNull())
        .groupBy(bucket_start("received_at", width).alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.count("prediction").alias("scored"),
            F.count("processed_at").alias("stamped"),
        )
    )


def hard_auc(df: DataFrame, label: str = "label", prediction: str = "prediction",
             by: list[str] | None = None) -> DataFrame:
    """Area under the ROC curve of hard 0/1 predictions: (TPR + TNR) / 2.

    Null when a group lacks either label.  One aggregation of four counts.
    """
    pos = F.col(label) == 1
    pred = F.col(prediction).cast("boolean")
    counts = [
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(pos & pred, 1)).alias("tp"),
        F.count(F.when(pos & ~pred, 1)).alias("fn"),
        F.count(F.when(~pos & pred, 1)).alias("fp"),
        F.count(F.when(~pos & ~pred, 1)).alias("tn"),
    ]
    agg = df.groupBy(*by).agg(*counts) if by else df.agg(*counts)
    tpr = F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fn"))
    tnr = F.try_divide(F.col("tn").cast("double"), F.col("tn") + F.col("fp"))
    return agg.withColumn("auc", (tpr + tnr) / 2)


def delay_by_load(messages: DataFrame, width: str = "1 minute") -> DataFrame:
    """Typical and peak delay of each feed in busy and in calm minutes.

    ``messages`` has columns feed, at (receipt time) and processed_at.  A minute is
    busy if it holds more messages than the feed's mean over its non-empty minutes.
    Messages without a receipt time are left out; those without a processing time
    count, but have no delay.
    """
    rows = messages.where(F.col("at").isNotNull()).select("feed", bucket_start("at", width).alias("minute"), micros_between("processed_at", "at").alias("delay"))
    minutes = cut_lineage(rows.groupBy("feed", "minute").agg(F.count(F.lit(1)).alias("n")))
    feeds = minutes.groupBy("feed").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("minutes"))
    minutes = cut_lineage(minutes.join(F.broadcast(feeds), "feed").select("feed", "minute", "n", (F.col("n") * F.col("minutes") > F.col("total")).alias("busy")))
    loaded = rows.join(broadcast_if_small(minutes.drop("n")), ["feed", "minute"])
    delays = exact_percentiles(loaded, "delay", ["feed", "busy"], {"median": 50, "p99": 99})
    kinds = minutes.groupBy("feed", "busy").agg(F.count(F.lit(1)).alias("minutes"), F.sum("n").alias("messages"))
    seconds = [(F.col(c) / F.lit(float(MICROS))).alias(f"{c}_delay_s") for c in ("median", "p99")]
    return kinds.join(delays, ["feed", "busy"], "left").select("feed", "busy", "minutes", "messages", *seconds)
