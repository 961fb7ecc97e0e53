"""Feeds: landed message logs with (topic, feed_part, feed_offset, sent_at, value).

A feed record is identified by (topic, feed_part, feed_offset).  Replays repeat
whole records; producer retries repeat a value under a new offset and are
separate records.  Batch reads and streaming reads share the same schema, so
every decoder works on both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import MICROS
from tidemark.schemas import FEED


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a landed feed (Parquet file or folder)."""
    return spark.read.schema(FEED).parquet(path)


def read_feed_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a landed feed: every new Parquet file in ``folder``.

    ``file_glob`` restricts the files taken (for a folder shared by several
    feeds).  With a message bus, ``spark.readStream.format("kafka")`` gives the
    same columns after renaming ``partition``/``offset``.
    """
    reader = spark.readStream.schema(FEED).format("parquet")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def read_feed_kafka(spark: SparkSession, bootstrap_servers: str, topic: str,
                    starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None,
                    options: dict | None = None) -> DataFrame:
    """Stream one message-bus topic with the feed columns.

    Needs Spark's Kafka connector on the classpath.  Kafka's partition, offset
    and append time become feed_part, feed_offset and sent_at, so every
    decoder and ingest job runs unchanged on it.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(
        F.col("offset").alias("feed_offset"),
        F.col("partition").alias("feed_part"),
        F.col("topic"),
        F.col("timestamp").alias("sent_at"),
        F.col("value"),
    )


def compact_feed(feed: DataFrame) -> DataFrame:
    """One row per feed record: replayed copies dropped, retries kept.

    Copies of a record are equal in every column, so a hash ``distinct``
    removes them; it aggregates partially before the shuffle, so a record
    replayed many times collapses map-side instead of loading one task.
    """
    return feed.distinct()


def _epoch_seconds_number(ts_col: str):
    """Timestamp as exact epoch seconds, a JSON number with six decimals."""
    return (F.unix_micros(ts_col).cast("decimal(20,0)") / F.lit(MICROS)).cast("decimal(20,6)")


def quotes_as_messages(quotes: DataFrame) -> DataFrame:
    """Stored quotes as quote-feed JSON messages (quote_id, value).

    Prices are written with Spark's shortest round-trip double text, the time
    as exact epoch seconds, so decoding gives back the same row.
    """
    body = F.struct(
        F.rtrim("symbol").alias("s"),
        F.col("bid_price").cast("string").alias("b"),
        F.col("bid_qty").cast("string").alias("B"),
        F.col("ask_price").cast("string").alias("a"),
        F.col("ask_qty").cast("string").alias("A"),
        _epoch_seconds_number("ts").alias("timestamp"),
    )
    return quotes.select("quote_id", F.to_json(body).alias("value"))


def posts_as_messages(posts: DataFrame) -> DataFrame:
    """Stored posts as post-feed JSON messages (post_id, value).

    ``receivedat`` is left out when unknown (null fields are not written).
    """
    body = F.struct(
        F.col("text").alias("text"),
        F.unix_millis("ts").cast("string").alias("timestamp_ms"),
        _epoch_seconds_number("received_at").alias("receivedat"),
    )
    return posts.select("post_id", F.to_json(body).alias("value"))


def messages_as_feed(messages: DataFrame, topic: str, parts: int, id_col: str,
                     sent_at=None) -> DataFrame:
    """Land encoded messages as feed records, spread over ``parts`` partitions.

    The partition is a hash of the id and the offset the id itself, so landing
    the same table twice gives the same records.
    """
    part = F.pmod(F.xxhash64(id_col), F.lit(parts)).cast("int")
    sent = F.current_timestamp() if sent_at is None else sent_at
    return messages.select(
        F.col(id_col).cast("long").alias("feed_offset"),
        part.alias("feed_part"),
        F.lit(topic).alias("topic"),
        sent.alias("sent_at"),
        F.encode("value", "UTF-8").alias("value"),
    )
