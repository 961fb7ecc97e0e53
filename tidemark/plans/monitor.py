"""Monitoring jobs: delay and rate chart series, feed summaries, lags, coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import monitor as M
from tidemark.functions.time import MICROS, bucket_start, micros_between
from tidemark.operators.decode import parse_posts, parse_quotes, valid_rows
from tidemark.operators.labels import label_posts
from tidemark.plans.common import feed, table
from tidemark.plans.ingest import POST_CLASSIFIED_SQL, QUOTE_CLASSIFIED_SQL
from tidemark.plans.trend import CURRENT_TREND_SQL, current_trend_rows


def quote_delay_series(spark: SparkSession, tables_dir: str, start=None, end=None,
                       preceding: int = 90, block_rows: int = 250_000) -> DataFrame:
    """Moving mean processing delay over the 91 latest quotes, per stored quote."""
    return M.delay_series(table(spark, tables_dir, "quotes"), "ts", "quote_id", preceding,
                          start, end, block_rows)


QUOTE_DELAY_SERIES_SQL = """
SELECT quote_id, ts,
  avg(epoch_us(processed_at) - epoch_us(ts))
    OVER (ORDER BY ts, quote_id ROWS BETWEEN 90 PRECEDING AND CURRENT ROW) / 1e6 AS avg_delay
FROM quotes ORDER BY ts, quote_id
"""


def post_delay_series(spark: SparkSession, tables_dir: str, start=None, end=None,
                      preceding: int = 9, block_rows: int = 250_000) -> DataFrame:
    """Moving mean processing delay over the 10 latest received posts, per post."""
    return M.delay_series(table(spark, tables_dir, "posts"), "received_at", "post_id", preceding,
                          start, end, block_rows)


POST_DELAY_SERIES_SQL = """
SELECT post_id, received_at,
  avg(epoch_us(processed_at) - epoch_us(received_at))
    OVER (ORDER BY received_at, post_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) / 1e6 AS avg_delay
FROM posts WHERE received_at IS NOT NULL ORDER BY received_at, post_id
"""


def quote_rate_series(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Quotes stored per minute of receipt time."""
    return M.rate_series(table(spark, tables_dir, "quotes"), "ts", start, end, count="quotes")


QUOTE_RATE_SERIES_SQL = """
SELECT to_timestamp((epoch_us(ts) // 60000000) * 60) AS minute, count(*) AS quotes
FROM quotes GROUP BY 1 ORDER BY 1
"""


def post_rate_series(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Posts stored per minute of receipt time."""
    return M.rate_series(table(spark, tables_dir, "posts"), "received_at", start, end, count="posts")


POST_RATE_SERIES_SQL = """
SELECT to_timestamp((epoch_us(received_at) // 60000000) * 60) AS minute, count(*) AS posts
FROM posts WHERE received_at IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def _summary_sql(tbl: str, time_col: str) -> str:
    return f"""
WITH m AS (
  SELECT to_timestamp((epoch_us({time_col}) // 60000000) * 60) AS minute, count(*) AS n,
         sum(epoch_us(processed_at) - epoch_us({time_col})) AS ds, count(processed_at) AS dn
  FROM {tbl} WHERE {time_col} IS NOT NULL GROUP BY 1
)
SELECT count(*) AS minutes, sum(n) / count(*) AS mean_per_minute, max(n) AS peak_per_minute,
       (SELECT minute FROM m ORDER BY n DESC, minute LIMIT 1) AS peak_minute, sum(ds) / nullif(sum(dn), 0) / 1e6 AS mean_delay_s
FROM m
"""


def quote_feed_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and peak quotes per minute and mean processing delay."""
    return M.feed_summary(table(spark, tables_dir, "quotes"), "ts")


QUOTE_FEED_SUMMARY_SQL = _summary_sql("quotes", "ts")


def post_feed_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and peak posts per minute of receipt and mean processing delay."""
    return M.feed_summary(table(spark, tables_dir, "posts"), "received_at")


POST_FEED_SUMMARY_SQL = _summary_sql("posts", "received_at")


def post_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publication-to-receipt lag of posts."""
    return M.arrival_lag(table(spark, tables_dir, "posts"))


POST_ARRIVAL_LAG_SQL = """
SELECT count(*) AS posts, avg(epoch_us(received_at) - epoch_us(ts)) / 1e6 AS mean_lag_s,
       min(epoch_us(received_at) - epoch_us(ts)) / 1e6 AS min_lag_s,
       max(epoch_us(received_at) - epoch_us(ts)) / 1e6 AS max_lag_s
FROM posts WHERE received_at IS NOT NULL
"""


def scoring_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per receipt hour: stored posts, scored ones, stamped ones."""
    return M.scoring_coverage(table(spark, tables_dir, "posts"))


SCORING_COVERAGE_SQL = """
SELECT to_timestamp((epoch_us(received_at) // 3600000000) * 3600) AS hour, count(*) AS posts,
       count(prediction) AS scored, count(processed_at) AS stamped
FROM posts WHERE received_at IS NOT NULL GROUP BY 1
"""


def stored_prediction_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC of the predictions stored with posts against caught-up trend labels."""
    posts = table(spark, tables_dir, "posts").filter(F.col("prediction").isNotNull())
    labelled = label_posts(posts, current_trend_rows(spark, tables_dir),
                           keep=("post_id", "prediction"))
    return M.hard_auc(labelled).select(F.col("n").alias("posts"), "auc")


def _stored_auc_sql() -> str:
    return f"""
WITH l AS (
  SELECT p.prediction, CAST(t.is_up AS INTEGER) AS label
  FROM posts p JOIN ({CURRENT_TREND_SQL}) t ON t.ts <= p.ts AND p.ts < t.ts + INTERVAL 1 MINUTE
  WHERE p.prediction IS NOT NULL
), c AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE label = 1 AND prediction) AS tp,
    count(*) FILTER (WHERE label = 1 AND NOT prediction) AS fn,
    count(*) FILTER (WHERE label = 0 AND prediction) AS fp,
    count(*) FILTER (WHERE label = 0 AND NOT prediction) AS tn
  FROM l
)
SELECT n AS posts, (tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS auc FROM c
"""


STORED_PREDICTION_AUC_SQL = _stored_auc_sql()


def _feed_lag(decoded: DataFrame, received: str) -> DataFrame:
    lag = micros_between("sent_at", received)
    scale = F.lit(float(MICROS))
    return (
        decoded.filter(F.col(received).isNotNull())
        .groupBy(bucket_start(received).alias("minute"))
        .agg(F.count(F.lit(1)).alias("messages"), (F.avg(lag) / scale).alias("mean_lag_s"),
             (F.max(lag) / scale).alias("max_lag_s"))
        .orderBy("minute")
    )


def quote_feed_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per minute of receipt, how long valid quote messages took from receipt at
    the feed client (their ``timestamp``) to entering the feed (``sent_at``):
    the upstream part of the delay that the processing-delay series leaves out.
    Each feed record counts once."""
    rows = valid_rows(parse_quotes(feed(spark, tables_dir, "quote_feed")),
                      ["feed_part", "feed_offset", "ts", "sent_at"])
    return _feed_lag(rows, "ts")


def post_feed_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per minute of receipt, how long valid post messages took from receipt at
    the feed client (``receivedat``) to entering the feed (``sent_at``); posts
    without a receipt time are left out.  Each feed record counts once."""
    rows = valid_rows(parse_posts(feed(spark, tables_dir, "post_feed")),
                      ["feed_part", "feed_offset", "received_at", "sent_at"])
    return _feed_lag(rows, "received_at")


def prediction_auc_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour of publication: stored predictions against the caught-up trend
    labels, as posts, AUC of the hard predictions and the share predicted up,
    to spot hours where the live model drifted or was off."""
    posts = table(spark, tables_dir, "posts").filter(F.col("prediction").isNotNull())
    labelled = label_posts(posts, current_trend_rows(spark, tables_dir),
                           keep=("post_id", "ts", "prediction"))
    hourly = labelled.withColumn("hour", bucket_start("ts", "1 hour"))
    out = M.hard_auc(hourly, by=["hour"])
    return out.select(
        "hour", F.col("n").alias("posts"), "auc",
        ((F.col("tp") + F.col("fp")) / F.col("n")).alias("up_share"),
    ).orderBy("hour")


PREDICTION_AUC_BY_HOUR_SQL = f"""
WITH l AS (
  SELECT to_timestamp((epoch_us(p.ts) // 3600000000) * 3600) AS hour, p.prediction, CAST(t.is_up AS INTEGER) AS label
  FROM posts p JOIN ({CURRENT_TREND_SQL}) t ON t.ts <= p.ts AND p.ts < t.ts + INTERVAL 1 MINUTE
  WHERE p.prediction IS NOT NULL
), c AS (
  SELECT hour, count(*) AS n,
    count(*) FILTER (WHERE label = 1 AND prediction) AS tp,
    count(*) FILTER (WHERE label = 1 AND NOT prediction) AS fn,
    count(*) FILTER (WHERE label = 0 AND prediction) AS fp,
    count(*) FILTER (WHERE label = 0 AND NOT prediction) AS tn
  FROM l GROUP BY hour
)
SELECT hour, n AS posts, (tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS auc, (tp + fp) / n AS up_share
FROM c ORDER BY hour
"""


def _feed_lag_sql(classified: str, received: str) -> str:
    return f"""
SELECT to_timestamp((epoch_us({received}) // 60000000) * 60) AS minute, count(*) AS messages,
       avg(epoch_us(sent_at) - epoch_us({received})) / 1e6 AS mean_lag_s,
       max(epoch_us(sent_at) - epoch_us({received})) / 1e6 AS max_lag_s
FROM ({classified}) WHERE reason IS NULL AND {received} IS NOT NULL GROUP BY 1 ORDER BY 1
"""


QUOTE_FEED_LAG_SQL = _feed_lag_sql(QUOTE_CLASSIFIED_SQL, "ts")
POST_FEED_LAG_SQL = _feed_lag_sql(POST_CLASSIFIED_SQL, "received_at")


def delay_by_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Does processing slow down when many messages arrive?  Median and 99th percentile of each
    feed's delay in busy and calm minutes."""
    quotes = table(spark, tables_dir, "quotes").select(F.lit("quotes").alias("feed"), F.col("ts").alias("at"), "processed_at")
    posts = table(spark, tables_dir, "posts").select(F.lit("posts").alias("feed"), F.col("received_at").alias("at"), "processed_at")
    return M.delay_by_load(quotes.unionByName(posts))


DELAY_BY_LOAD_SQL = """
WITH messages AS (
  SELECT 'quotes' AS feed, ts AS received, processed_at FROM quotes
  UNION ALL SELECT 'posts', received_at, processed_at FROM posts WHERE received_at IS NOT NULL
),
counted AS (
  SELECT feed, epoch_us(processed_at) - epoch_us(received) AS delay, epoch_us(received) // 60000000 AS minute,
         count(*) OVER (PARTITION BY feed, epoch_us(received) // 60000000) AS n
  FROM messages
),
loads AS (SELECT feed, count(*) / count(DISTINCT minute) AS mean FROM counted GROUP BY feed),
ranked AS (
  SELECT feed, n > mean AS busy, minute, delay,
         row_number() OVER (PARTITION BY feed, n > mean, delay IS NULL ORDER BY delay) AS place,
         count(delay) OVER (PARTITION BY feed, n > mean) AS delays
  FROM counted JOIN loads USING (feed)
)
SELECT feed, busy, count(DISTINCT minute) AS minutes, count(*) AS messages,
       min(delay) FILTER (WHERE 100 * place >= 50 * delays) / 1e6 AS median_delay_s,
       min(delay) FILTER (WHERE 100 * place >= 99 * delays) / 1e6 AS p99_delay_s
FROM ranked GROUP BY feed, busy
"""
