"""Continuous ingest of the quote and post feeds, exactly once across restarts.

Each query reads a feed as a stream and, per micro-batch:

1. drops replayed copies of a feed record (seen offsets are remembered for
   good, as intervals, or with a ``replay_window`` for that much feed time);
2. decodes and validates messages; rejects go to a quarantine table with the
   first failing check;
3. stamps ``processed_at`` (the batch's processing time) and gives each row an
   id derived from its feed position, so a replayed micro-batch produces the
   same ids;
4. commits the rows as a segment named after the checkpoint and the batch id.
   A batch re-run after a failure finds its segment committed and writes
   nothing, even when it is re-run with scoring and was first run without.

Progress lives in the query's checkpoint folder, so a restart resumes after the
last committed batch and neither loses nor repeats records.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.text import model_words
from tidemark.operators import decode as D
from tidemark.operators import model as ML
from tidemark.schemas import FEED_KEY
from tidemark.sources import fs
from tidemark.sources.tables import commit_segment_once, read_table
from tidemark.streaming.replays import first_copies

PART_SHIFT = 40  # feed offsets below 2**40 per partition; partitions below 2**22

QUOTE_TABLE_COLUMNS = ["quote_id", "ts", "processed_at", "ask_price", "ask_qty", "bid_price", "bid_qty", "symbol"]
POST_TABLE_COLUMNS = ["post_id", "ts", "received_at", "processed_at", "text", "prediction"]


def _position_id(floor: int):
    return F.lit(floor) + F.col("feed_part").cast("long") * F.lit(1 << PART_SHIFT) + F.col("feed_offset")


def feed_position(row_id, floor: int) -> tuple:
    """The (feed_part, feed_offset) that an ingest query with this id floor made an id from."""
    place = row_id - F.lit(floor)
    return F.shiftright(place, PART_SHIFT).cast("int"), place.bitwiseAND(F.lit((1 << PART_SHIFT) - 1))


def id_floor(spark: SparkSession, checkpoint: str, table_loc: str | None, id_col: str,
             given: int | None = None) -> int:
    """The id base of an ingest query, fixed at its first start.

    Ids are ``floor + feed_part * 2**40 + feed_offset``.  The floor is the
    given value, or one above the largest id already in the table, and is kept
    in the checkpoint folder so restarts keep numbering the same way.
    """
    path = f"{checkpoint}/id_floor"
    if fs.exists(spark, path):
        return int(spark.read.parquet(path).first()["floor"])
    if given is None:
        given = 1
        if table_loc and fs.exists(spark, table_loc):
            top = read_table(spark, table_loc).agg(F.max(id_col)).first()[0]
            given = 1 if top is None else int(top) + 1
    spark.createDataFrame([(int(given),)], "floor long").write.mode("errorifexists").parquet(path)
    return int(given)


def _deduplicated(feed: DataFrame, replay_window: str | None) -> DataFrame:
    """Drop replayed copies of feed records across micro-batches.

    With None, seen offsets are kept for good as intervals: exact for any delay.
    With a ``replay_window`` each record key is remembered for that long in feed
    time (``sent_at``), which suits feeds whose offsets have many gaps.
    """
    if replay_window is None:
        return first_copies(feed)
    return feed.withWatermark("sent_at", replay_window).dropDuplicatesWithinWatermark(FEED_KEY)


def _segments_of(spark: SparkSession, checkpoint: str) -> str:
    """Format of the segment names of all queries that go on from ``checkpoint``."""
    place = hashlib.sha256(fs.plain_path(spark, checkpoint).encode()).hexdigest()[:16]
    return f"ingest-{place}-batch-{{:012d}}"


def ingest_quotes(feed: DataFrame, quotes_loc: str, quarantine_loc: str, checkpoint: str,
                  floor: int, replay_window: str | None = None,
                  trigger: dict | None = None) -> StreamingQuery:
    """Start the quote ingest query over a streaming feed DataFrame."""
    segment = _segments_of(feed.sparkSession, checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = D.parse_quotes(batch).persist()
        try:
            # Running the batch once (into the cache) also commits the dedup
            # state; a batch without rows (a watermark step) writes nothing.
            if parsed.count() == 0:
                return
            # Replays were already removed by the stateful step above.
            good = D.valid_rows(parsed, ["topic", *D.QUOTE_COLUMNS], distinct=False).select(
                _position_id(floor).alias("quote_id"), "ts",
                F.current_timestamp().alias("processed_at"),
                "ask_price", "ask_qty", "bid_price", "bid_qty", "symbol",
            )
            commit_segment_once(good, quotes_loc, segment.format(batch_id))
            commit_segment_once(D.rejected_rows(parsed, distinct=False), quarantine_loc, segment.format(batch_id))
        finally:
            parsed.unpersist()

    writer = _deduplicated(feed, replay_window).writeStream.foreachBatch(write) \
        .option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def ingest_posts(feed: DataFrame, posts_loc: str, quarantine_loc: str, checkpoint: str,
                 floor: int, models=None, replay_window: str | None = None,
                 trigger: dict | None = None) -> StreamingQuery:
    """Start the post ingest query; with ``models`` (vectors, classifier) each
    post is scored, without them posts are stored unscored."""
    segment = _segments_of(feed.sparkSession, checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = D.parse_posts(batch).persist()
        try:
            if parsed.count() == 0:
                return
            good = D.valid_rows(parsed, ["topic", *D.POST_COLUMNS], distinct=False)
            if models is None:
                good = good.withColumn("prediction", F.lit(None).cast("boolean"))
            else:
                good = ML.score(good.withColumn("words", model_words(F.col("text"))), *models, key=("feed_part", "feed_offset"))
            rows = good.select(
                _position_id(floor).alias("post_id"), "ts", "received_at",
                F.current_timestamp().alias("processed_at"), "text", "prediction",
            )
            commit_segment_once(rows, posts_loc, segment.format(batch_id))
            commit_segment_once(D.rejected_rows(parsed, distinct=False), quarantine_loc, segment.format(batch_id))
        finally:
            parsed.unpersist()

    writer = _deduplicated(feed, replay_window).writeStream.foreachBatch(write) \
        .option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def score_posts(spark: SparkSession, feed: DataFrame, posts_loc: str, quarantine_loc: str,
                checkpoint: str, floor: int, model_root: str, **kwargs) -> StreamingQuery:
    """Post ingest with scoring: the newest saved models are loaded once, at
    start; with none the query stores posts unscored, and a saved model that
    cannot be read stops it with an error.  New models need a restart."""
    models = ML.load_models(spark, model_root)
    return ingest_posts(feed, posts_loc, quarantine_loc, checkpoint, floor, models, **kwargs)
