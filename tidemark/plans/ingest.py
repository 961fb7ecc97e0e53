"""Feed jobs in batch: decode, quarantine, compact, number, stamp, replay."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.time import ts_literal
from tidemark.operators import decode as D
from tidemark.operators.ids import assign_row_ids, stamp_processed
from tidemark.plans.common import feed, table
from tidemark.sources.feeds import compact_feed, posts_as_messages, quotes_as_messages

DEFAULT_CLOCK = datetime(2026, 4, 1, tzinfo=timezone.utc)


def _parsed_quotes(spark, tables_dir):
    return D.parse_quotes(feed(spark, tables_dir, "quote_feed"))


def _parsed_posts(spark, tables_dir):
    return D.parse_posts(feed(spark, tables_dir, "post_feed"))


def decode_quote_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed quotes, one per distinct valid feed record."""
    return D.valid_rows(_parsed_quotes(spark, tables_dir), D.QUOTE_COLUMNS)


def quarantine_quote_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid quote records with the first check they fail."""
    return D.rejected_rows(_parsed_quotes(spark, tables_dir))


def decode_post_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed posts, one per distinct valid feed record."""
    return D.valid_rows(_parsed_posts(spark, tables_dir), D.POST_COLUMNS)


def quarantine_post_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid post records (notices included) with the first check they fail."""
    return D.rejected_rows(_parsed_posts(spark, tables_dir))


def feed_reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected records per feed and reason next to each feed's distinct records."""
    return D.reject_summary(_parsed_quotes(spark, tables_dir), _parsed_posts(spark, tables_dir))


def compact_quote_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed quote feed with replayed copies dropped."""
    return compact_feed(feed(spark, tables_dir, "quote_feed"))


COMPACT_QUOTE_FEED_SQL = """
SELECT DISTINCT ON (topic, feed_part, feed_offset) feed_offset, feed_part, topic, sent_at, value
FROM quote_feed
"""


def assign_quote_ids(spark: SparkSession, tables_dir: str, start: int = 1) -> DataFrame:
    """Dense quote ids in (ts, feed_part, feed_offset) order for decoded records."""
    decoded = decode_quote_feed(spark, tables_dir).select("feed_part", "feed_offset", "ts")
    ids = assign_row_ids(decoded, ["ts", "feed_part", "feed_offset"], "quote_id", start)
    return ids.select("feed_part", "feed_offset", "quote_id")


def stamp_processed_time(spark: SparkSession, tables_dir: str, clock=DEFAULT_CLOCK) -> DataFrame:
    """Decoded quotes stamped with an injected processing time and their delay."""
    decoded = decode_quote_feed(spark, tables_dir).select("feed_part", "feed_offset", "ts")
    return stamp_processed(decoded, ts_literal(clock)).select(
        "feed_part", "feed_offset", "ts", "processed_at", "delay_s"
    )


def replay_quotes_as_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored quotes as quote-feed messages."""
    return quotes_as_messages(table(spark, tables_dir, "quotes"))


def replay_posts_as_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored posts as post-feed messages."""
    return posts_as_messages(table(spark, tables_dir, "posts"))


# DuckDB statements of the feed jobs' results.  A payload is valid JSON when
# DuckDB's parser accepts all of it and its top level is an object.
_EPOCH = "TIMESTAMPTZ '1970-01-01 00:00:00+00'"
_NUMBER_RE = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _finite(x: str) -> str:
    return f"coalesce(regexp_matches({x}, {_NUMBER_RE}) AND isfinite(TRY_CAST({x} AS DOUBLE)), false)"


def _epoch_seconds(x: str) -> str:
    return (f"CASE WHEN regexp_matches({x}, {_NUMBER_RE}) THEN {_EPOCH} + to_microseconds(TRY_CAST(round("
            f"TRY_CAST({x} AS DECIMAL(38,12)) * 1000000) AS BIGINT)) END")


def _messages_sql(feed_table: str) -> str:
    return f"""
    SELECT DISTINCT topic, feed_part, feed_offset, value, sent_at FROM {feed_table}
"""


QUOTE_CLASSIFIED_SQL = f"""
WITH t AS (SELECT *, try(decode(value)) AS txt FROM ({_messages_sql('quote_feed')})),
j AS (SELECT *, TRY_CAST(txt AS JSON) AS js FROM t),
k AS (SELECT *, coalesce(json_type(js) = 'OBJECT', false) AS obj FROM j),
x AS (
  SELECT topic, feed_part, feed_offset, value, sent_at, obj,
    CASE WHEN obj THEN js ->> 's' END AS symbol,
    CASE WHEN obj THEN js ->> 'a' END AS a, CASE WHEN obj THEN js ->> 'A' END AS aq,
    CASE WHEN obj THEN js ->> 'b' END AS b, CASE WHEN obj THEN js ->> 'B' END AS bq,
    CASE WHEN obj THEN js ->> 'timestamp' END AS t
  FROM k
),
y AS (SELECT *, {_epoch_seconds('t')} AS ts FROM x)
SELECT *, CASE WHEN NOT obj THEN 'not_json' WHEN symbol IS NULL THEN 'no_symbol'
  WHEN NOT ({_finite('a')} AND {_finite('aq')} AND {_finite('b')} AND {_finite('bq')}) THEN 'bad_price'
  WHEN ts IS NULL THEN 'no_time' END AS reason
FROM y
"""

DECODE_QUOTE_FEED_SQL = f"""
SELECT feed_part, feed_offset, ts, symbol, CAST(a AS DOUBLE) AS ask_price, CAST(aq AS DOUBLE) AS ask_qty,
       CAST(b AS DOUBLE) AS bid_price, CAST(bq AS DOUBLE) AS bid_qty
FROM ({QUOTE_CLASSIFIED_SQL}) WHERE reason IS NULL
"""

QUARANTINE_QUOTE_FEED_SQL = f"""
SELECT feed_part, feed_offset, reason, value FROM ({QUOTE_CLASSIFIED_SQL}) WHERE reason IS NOT NULL
"""

POST_CLASSIFIED_SQL = f"""
WITH t AS (SELECT *, try(decode(value)) AS txt FROM ({_messages_sql('post_feed')})),
j AS (SELECT *, TRY_CAST(txt AS JSON) AS js FROM t),
k AS (SELECT *, coalesce(json_type(js) = 'OBJECT', false) AS obj FROM j),
x AS (
  SELECT topic, feed_part, feed_offset, value, sent_at, obj,
    CASE WHEN obj THEN js ->> 'id' END AS id, CASE WHEN obj THEN js ->> 'text' END AS text,
    CASE WHEN obj THEN js ->> 'timestamp_ms' END AS ms, CASE WHEN obj THEN js ->> 'receivedat' END AS rcv
  FROM k
),
y AS (
  SELECT *, CASE WHEN regexp_matches(id, '^-?[0-9]+$') THEN TRY_CAST(id AS BIGINT) END AS source_id,
    CASE WHEN regexp_matches(ms, '^[0-9]+$') AND TRY_CAST(ms AS BIGINT) < 9223372036854775
         THEN {_EPOCH} + to_milliseconds(TRY_CAST(ms AS BIGINT)) END AS ts,
    {_epoch_seconds('rcv')} AS received_at
  FROM x
)
SELECT *, CASE WHEN NOT obj THEN 'not_json' WHEN text IS NULL THEN 'no_text' WHEN ts IS NULL THEN 'bad_time' END AS reason
FROM y
"""

DECODE_POST_FEED_SQL = f"""
SELECT feed_part, feed_offset, source_id, ts, received_at, text FROM ({POST_CLASSIFIED_SQL}) WHERE reason IS NULL
"""

QUARANTINE_POST_FEED_SQL = f"""
SELECT feed_part, feed_offset, reason, value FROM ({POST_CLASSIFIED_SQL}) WHERE reason IS NOT NULL
"""

FEED_REJECT_SUMMARY_SQL = f"""
WITH c AS (
  SELECT topic, reason FROM ({QUOTE_CLASSIFIED_SQL}) UNION ALL SELECT topic, reason FROM ({POST_CLASSIFIED_SQL})
), r AS (SELECT topic, count(*) AS records FROM c GROUP BY topic)
SELECT c.topic, c.reason, count(*) AS rejects, any_value(r.records) AS records
FROM c JOIN r USING (topic) WHERE c.reason IS NOT NULL GROUP BY c.topic, c.reason
"""

ASSIGN_QUOTE_IDS_SQL = f"""
SELECT feed_part, feed_offset, row_number() OVER (ORDER BY ts, feed_part, feed_offset) AS quote_id
FROM ({DECODE_QUOTE_FEED_SQL})
"""

STAMP_PROCESSED_TIME_SQL = f"""
SELECT feed_part, feed_offset, ts, TIMESTAMPTZ '2026-04-01 00:00:00+00' AS processed_at,
       (epoch_us(TIMESTAMPTZ '2026-04-01 00:00:00+00') - epoch_us(ts)) / 1e6 AS delay_s
FROM ({DECODE_QUOTE_FEED_SQL})
"""
