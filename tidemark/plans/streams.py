"""Streaming jobs run over a tables folder's feed backlog.

Each job streams the landed feed file(s) with an ``availableNow`` trigger into
tables, so the same code that runs continuously also drains a backlog and stops.
Tables and progress lie under the folder ``output``, where a later run goes on;
without it the job uses a fresh workspace.  The returned DataFrame is what this
run appended.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import MAIN_SYMBOL
from tidemark.functions.text import model_words
from tidemark.functions.time import bucket_start
from tidemark.operators import decode as D
from tidemark.operators import model as ML
from tidemark.operators import trend as T
from tidemark.operators.joins import broadcast_if_small
from tidemark.operators.labels import label_posts
from tidemark.plans.common import table
from tidemark.plans.ingest import DECODE_QUOTE_FEED_SQL
from tidemark.plans.model import train_price_model_job
from tidemark.plans.text import training_rows
from tidemark.plans.trend import TREND_COLUMNS, refresh_trend_job, trend_sql
from tidemark.session import cut_lineage, new_workspace
from tidemark.sources import fs
from tidemark.sources.feeds import read_feed_stream
from tidemark.sources.tables import append_table, create_table, read_segments, read_table, segments
from tidemark.streaming import ingest as S
from tidemark.streaming.live import stop_requests, watch
from tidemark.streaming.sinks import append_stream
from tidemark.streaming.trend import stream_trend as _stream_trend


FILES_PER_BATCH = 100  # bounds what one micro-batch reads from a backlog


def _feed_stream(spark, tables_dir, name):
    # The empty glob lets a stream read a feed that is one file as well as a folder of files.
    return read_feed_stream(spark, f"{tables_dir.rstrip('/')}/{name}.parquet{{}}", max_files_per_trigger=FILES_PER_BATCH)


def _next_id(spark, tables_dir, name, id_col):
    top = table(spark, tables_dir, name).agg(F.max(id_col)).first()[0]
    return 1 if top is None else int(top) + 1


def _start_quote_ingest(spark, tables_dir, work, trigger=None):
    ckpt = f"{work}/checkpoints/quote-ingest"
    floor = S.id_floor(spark, ckpt, None, "quote_id", _next_id(spark, tables_dir, "quotes", "quote_id"))
    return S.ingest_quotes(_feed_stream(spark, tables_dir, "quote_feed"), f"{work}/quotes", f"{work}/quote_quarantine", ckpt, floor, trigger=trigger)


def _start_post_ingest(spark, tables_dir, work, model_root=None, trigger=None):
    ckpt = f"{work}/checkpoints/post-ingest"
    floor = S.id_floor(spark, ckpt, None, "post_id", _next_id(spark, tables_dir, "posts", "post_id"))
    args = f"{work}/posts", f"{work}/post_quarantine", ckpt, floor
    feed = _feed_stream(spark, tables_dir, "post_feed")
    if model_root is None:
        return S.ingest_posts(feed, *args, trigger=trigger)
    return S.score_posts(spark, feed, *args, model_root, trigger=trigger)


def run_quote_ingest(spark: SparkSession, tables_dir: str, work: str) -> str:
    """Drain the quote feed into ``work``/quotes; returns the table location."""
    _start_quote_ingest(spark, tables_dir, work).awaitTermination()
    return f"{work}/quotes"


def run_post_ingest(spark: SparkSession, tables_dir: str, work: str, model_root: str | None = None) -> str:
    """Drain the post feed into ``work``/posts, scored when ``model_root`` is given."""
    _start_post_ingest(spark, tables_dir, work, model_root).awaitTermination()
    return f"{work}/posts"


def _written(spark, loc, schema_cols, before=()):
    """Rows of the table at ``loc`` but for the segments ``before``; None without any."""
    new = [s for s in segments(spark, loc) if s not in before]
    return read_segments(spark, loc, new).select(*schema_cols) if new else None


def ingest_quote_feed(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Stream the quote feed into a quotes table; returns the appended rows."""
    work = output or new_workspace(spark, "quote-ingest")
    before = segments(spark, f"{work}/quotes")
    loc = run_quote_ingest(spark, tables_dir, work)
    out = _written(spark, loc, S.QUOTE_TABLE_COLUMNS, before)
    return out if out is not None else table(spark, tables_dir, "quotes").limit(0).select(*S.QUOTE_TABLE_COLUMNS)


def ingest_post_feed(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Stream the post feed unscored into a posts table; returns the appended rows."""
    work = output or new_workspace(spark, "post-ingest")
    before = segments(spark, f"{work}/posts")
    loc = run_post_ingest(spark, tables_dir, work)
    out = _written(spark, loc, S.POST_TABLE_COLUMNS, before)
    return out if out is not None else table(spark, tables_dir, "posts").limit(0).select(*S.POST_TABLE_COLUMNS)


def score_post_feed(spark: SparkSession, tables_dir: str, models: str | None = None,
                    output: str | None = None) -> DataFrame:
    """Stream the post feed into a posts table, scored with the models that
    ``train_price_model`` saved under ``models``; returns the appended rows.
    Without ``models``, they are first trained from the stored tables."""
    work = output or new_workspace(spark, "post-score")
    if models is None:
        models = f"{work}/models"
        train_price_model_job(spark, training_rows(spark, tables_dir), models)
    before = segments(spark, f"{work}/posts")
    loc = run_post_ingest(spark, tables_dir, work, models)
    out = _written(spark, loc, S.POST_TABLE_COLUMNS, before)
    return out if out is not None else table(spark, tables_dir, "posts").limit(0).select(*S.POST_TABLE_COLUMNS)


def stream_trend(spark: SparkSession, tables_dir: str, symbol: str = MAIN_SYMBOL,
                 lateness: str = "2 minutes") -> DataFrame:
    """Live trend over the quote feed, appended exactly once to a trend table;
    returns the appended rows."""
    work = new_workspace(spark, "stream-trend")
    parsed = D.parse_quotes(_feed_stream(spark, tables_dir, "quote_feed")).filter(F.col("reason").isNull())
    rows = _stream_trend(parsed.select("topic", "feed_part", "feed_offset", "ts", "symbol", "ask_price"),
                         symbol, lateness, dedupe_keys=["topic", "feed_part", "feed_offset"])
    append_stream(rows, f"{work}/trend", f"{work}/checkpoint", "stream-trend").awaitTermination()
    out = _written(spark, f"{work}/trend", TREND_COLUMNS)
    return out if out is not None else spark.createDataFrame([], "ts timestamp, avg_ask double, is_up boolean")


def stream_trend_closed(spark: SparkSession, tables_dir: str, symbol: str = MAIN_SYMBOL,
                        lateness: str = "25 minutes") -> DataFrame:
    """Live trend that does not depend on how the feed was cut into batches.

    Quotes that entered the feed more than ``lateness`` after their time are
    left out.  A minute has closed once the latest quote lies ``lateness`` past
    the end of the next minute.

    The stream only stores the counted quotes.  Minutes are closed over all of
    them, so a quote that is stamped ahead of its time closes none too early.
    """
    work = new_workspace(spark, "stream-trend-closed")
    in_time = F.col("sent_at") <= F.col("ts") + F.expr(f"INTERVAL {lateness}")
    parsed = D.parse_quotes(_feed_stream(spark, tables_dir, "quote_feed")).filter(F.col("reason").isNull() & in_time)
    counted = T.symbol_rows(parsed, symbol).select("topic", "feed_part", "feed_offset", "ts", "ask_price")
    counted.writeStream.format("parquet").option("checkpointLocation", f"{work}/checkpoint") \
        .trigger(availableNow=True).start(f"{work}/quotes").awaitTermination()
    # Replays are equal rows, so one of each is left.
    quotes = spark.read.schema(counted.schema).parquet(f"{work}/quotes").distinct()
    return T.closed_trend(quotes, lateness).select(*TREND_COLUMNS)


_IN_TIME_SQL = f"""
SELECT d.ts, d.symbol, d.ask_price FROM ({DECODE_QUOTE_FEED_SQL}) d
JOIN (SELECT DISTINCT feed_part, feed_offset, sent_at FROM quote_feed) f USING (feed_part, feed_offset)
WHERE rtrim(d.symbol, ' ') = 'ZOLUSDX' AND f.sent_at <= d.ts + INTERVAL 25 MINUTE
"""
STREAM_TREND_CLOSED_SQL = f"""
SELECT * FROM ({trend_sql(_IN_TIME_SQL)}) t
WHERE t.ts + INTERVAL 27 MINUTE <= (SELECT max(ts) FROM ({_IN_TIME_SQL}))
"""


def run_live_jobs(spark: SparkSession, tables_dir: str, output: str | None = None, models: str | None = None,
                  symbol: str = MAIN_SYMBOL, until_stopped: bool = False, every: int = 60) -> DataFrame:
    """The whole live system over both feeds: store quotes, score and store posts, and keep the trend current.

    Tables, quarantine and progress lie under ``output``, where a later run goes
    on.  The newest models under ``models`` are used; without it those under
    ``output``/models, which are first trained from the stored tables when there
    are none.  By default the run ends when both feeds are read, and brings the
    trend up to date then.  With ``until_stopped`` it reads new messages and
    refreshes the trend every ``every`` seconds, until a new file appears in the
    folder ``output``/stop_requests (``streaming.live.request_stop``).  If one of
    the streams fails, both stop with its error.

    Returns one row per post that this run stored: where it stood in the feed, its
    prediction, and as ``label`` the price move that followed (null if unknown).
    """
    work = output or new_workspace(spark, "live")
    if models is None:
        models = f"{work}/models"
        if ML.latest_version(spark, models) is None:
            train_price_model_job(spark, training_rows(spark, tables_dir), models)
    trend_loc = f"{work}/trend"
    if not fs.exists(spark, trend_loc):
        create_table(table(spark, tables_dir, "trend").select(*TREND_COLUMNS), trend_loc)
    before = segments(spark, f"{work}/posts")
    asked = stop_requests(spark, work)

    def refresh(as_of=None) -> None:
        quotes = table(spark, tables_dir, "quotes").select("ts", "symbol", "ask_price")
        stored = _written(spark, f"{work}/quotes", quotes.columns)
        refresh_trend_job(spark, quotes if stored is None else quotes.unionByName(stored), trend_loc, symbol, as_of)

    def tick() -> None:
        if until_stopped:
            refresh(datetime.now(timezone.utc))

    trigger = {"processingTime": f"{every} seconds"} if until_stopped else None
    queries = [_start_quote_ingest(spark, tables_dir, work, trigger), _start_post_ingest(spark, tables_dir, work, models, trigger)]
    watch(queries, lambda: bool(stop_requests(spark, work) - asked), tick, every)
    if not until_stopped:
        refresh()

    part, offset = S.feed_position(F.col("post_id"), S.id_floor(spark, f"{work}/checkpoints/post-ingest", None, "post_id"))
    posts = _written(spark, f"{work}/posts", ["post_id", "ts", "prediction"], before)
    if posts is None:
        posts = table(spark, tables_dir, "posts").select("post_id", "ts", "prediction").limit(0)
    trend = broadcast_if_small(read_table(spark, trend_loc).select(F.col("ts").alias("_minute"), F.col("is_up").cast("int").alias("label")))
    return posts.join(trend, bucket_start("ts") == F.col("_minute"), "left").select(
        part.alias("feed_part"), offset.alias("feed_offset"), "ts", "prediction", "label")


def retrain_after_stop(spark: SparkSession, tables_dir: str, symbol: str = MAIN_SYMBOL) -> DataFrame:
    """After a stop: ingest both backlogs, catch the trend up, retrain on every
    labelled post, save the models, and resume scoring from the post ingest's
    checkpoint with them.  Returns the training metrics."""
    work = new_workspace(spark, "retrain")
    quotes_loc = run_quote_ingest(spark, tables_dir, work)
    posts_loc = run_post_ingest(spark, tables_dir, work)

    # Catch the trend up over stored plus ingested quotes.
    trend_loc = f"{work}/trend"
    create_table(table(spark, tables_dir, "trend").select(*TREND_COLUMNS), trend_loc)
    quotes = table(spark, tables_dir, "quotes").select("ts", "symbol", "ask_price")
    ingested = _written(spark, quotes_loc, ["ts", "symbol", "ask_price"])
    if ingested is not None:
        quotes = quotes.unionByName(ingested)
    fresh = cut_lineage(T.refresh_rows(T.symbol_rows(quotes, symbol), read_table(spark, trend_loc))
                        .select(*TREND_COLUMNS))
    if not fresh.isEmpty():
        append_table(fresh, trend_loc)

    # Retrain on stored plus ingested posts, labelled by the caught-up trend.
    posts = table(spark, tables_dir, "posts").select("post_id", "ts", "text")
    new_posts = _written(spark, posts_loc, ["post_id", "ts", "text"])
    if new_posts is not None:
        posts = posts.unionByName(new_posts)
    labelled = label_posts(posts, cut_lineage(read_table(spark, trend_loc)))
    rows = cut_lineage(labelled.select("post_id", "ts", model_words(F.col("text")).alias("words"), "label")
                       .orderBy("post_id"))
    metrics = train_price_model_job(spark, rows, f"{work}/models")

    # Resume scoring where the ingest stopped, now with the new models.
    ckpt = f"{work}/checkpoints/post-ingest"
    floor = S.id_floor(spark, ckpt, None, "post_id")
    S.score_posts(spark, _feed_stream(spark, tables_dir, "post_feed"), posts_loc,
                  f"{work}/post_quarantine", ckpt, floor, f"{work}/models").awaitTermination()
    return metrics
