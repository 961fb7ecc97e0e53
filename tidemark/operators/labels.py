"""Label posts with the trend of the minute they were published in.

The defining condition ``trend.ts <= post.ts < trend.ts + 1 minute`` is a
range join; because trend rows start on whole minutes and are unique, it is
the same as the equi-join ``bucket_start(post.ts) = trend.ts``, which Spark
runs as a hash join instead of a nested loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import bucket_start
from tidemark.operators.joins import broadcast_if_small


def label_posts(posts: DataFrame, trend: DataFrame, width: str = "1 minute",
                keep: tuple[str, ...] = ("post_id", "ts", "text")) -> DataFrame:
    """Posts that have a trend row for their publication minute, with
    ``label`` = 1 when that minute's price held or rose, else 0.

    ``trend`` holds one row per minute, so it is broadcast when its checked
    size allows; posts are never shuffled then, however skewed their minutes.
    """
    t = broadcast_if_small(trend.select(F.col("ts").alias("_minute"), "is_up"))
    return (
        posts.withColumn("_minute", bucket_start("ts", width))
        .join(t, "_minute")
        .select(*keep, F.col("is_up").cast("int").alias("label"))
    )
