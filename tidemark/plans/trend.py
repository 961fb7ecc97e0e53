"""Trend jobs: per-minute averages and trend, incremental refresh, catch-up,
timer replay, and post labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import MAIN_SYMBOL
from tidemark.functions.time import bucket_start, shift, ts_literal
from tidemark.operators import trend as T
from tidemark.operators.carry import price_reaction
from tidemark.operators.decode import POST_COLUMNS, QUOTE_COLUMNS, parse_posts, parse_quotes, valid_rows
from tidemark.operators.labels import label_posts as _label
from tidemark.plans.common import feed, table
from tidemark.plans.ingest import DECODE_POST_FEED_SQL, DECODE_QUOTE_FEED_SQL
from tidemark.session import cut_lineage, new_workspace
from tidemark.sources import fs
from tidemark.sources.tables import append_table, create_table, read_table

TREND_COLUMNS = ["ts", "avg_ask", "is_up"]

# Shared pieces of the DuckDB statements that state these jobs' results.
_MINUTE = "to_timestamp((epoch_us(ts) // 60000000) * 60)"
_UNITS = "CAST(round(CAST(ask_price AS DECIMAL(38,18)), 8) * 100000000 AS HUGEINT)"


def _symbol_quotes(spark, tables_dir, symbol):
    return T.symbol_rows(table(spark, tables_dir, "quotes"), symbol)


def minute_ask_average(spark: SparkSession, tables_dir: str, symbol: str = MAIN_SYMBOL) -> DataFrame:
    """Mean ask price and quote count per minute for one instrument."""
    return T.bucket_average(_symbol_quotes(spark, tables_dir, symbol)).select("ts", "avg_ask", "quotes")


MINUTE_ASK_AVERAGE_SQL = f"""
SELECT {_MINUTE} AS ts, CAST(sum({_UNITS}) AS DOUBLE) / count(*) / 1e8 AS avg_ask, count(*) AS quotes
FROM quotes WHERE rtrim(symbol, ' ') = 'ZOLUSDX' GROUP BY 1
"""


def minute_trend(spark: SparkSession, tables_dir: str, symbol: str = MAIN_SYMBOL) -> DataFrame:
    """Did the instrument's mean ask hold or rise in the next minute? All stored quotes."""
    return T.minute_trend(_symbol_quotes(spark, tables_dir, symbol)).select(*TREND_COLUMNS)


def trend_sql(source: str, by: str = "") -> str:
    keys = f"{by}, " if by else ""
    join_by = f"a.{by} = b.{by} AND " if by else ""
    return f"""
WITH m AS (
  SELECT {keys}{_MINUTE} AS ts, CAST(sum({_UNITS}) AS DOUBLE) / count(*) / 1e8 AS avg_ask,
         count(*) AS n, sum({_UNITS}) AS u
  FROM ({source}) GROUP BY ALL
)
SELECT {'a.' + by + ', ' if by else ''}a.ts, a.avg_ask, (b.u * a.n >= a.u * b.n) AS is_up
FROM m a JOIN m b ON {join_by}b.ts = a.ts + INTERVAL 1 MINUTE
"""


MINUTE_TREND_SQL = trend_sql("SELECT * FROM quotes WHERE rtrim(symbol, ' ') = 'ZOLUSDX'")


def trend_by_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The minute trend of every instrument, minutes never compared across symbols."""
    q = table(spark, tables_dir, "quotes").withColumn("symbol", F.rtrim("symbol"))
    return T.minute_trend(q, by=("symbol",)).select("symbol", *TREND_COLUMNS)


TREND_BY_SYMBOL_SQL = trend_sql(
    "SELECT * REPLACE (rtrim(symbol, ' ') AS symbol) FROM quotes", by="symbol"
)


def trend_high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest stored trend minute (null for an empty trend)."""
    return table(spark, tables_dir, "trend").agg(F.max("ts").alias("mark"))


TREND_HIGH_WATER_MARK_SQL = "SELECT max(ts) AS mark FROM trend"


def pending_quotes(spark: SparkSession, tables_dir: str, symbol: str = MAIN_SYMBOL, as_of=None) -> DataFrame:
    """Stored quotes a refresh still has to read."""
    mark = T.high_water_mark(table(spark, tables_dir, "trend"))
    rows = T.pending_quotes(_symbol_quotes(spark, tables_dir, symbol), mark, as_of)
    return rows.select(*table(spark, tables_dir, "quotes").columns)


PENDING_QUOTES_SQL = """
SELECT quote_id, ts, processed_at, ask_price, ask_qty, bid_price, bid_qty, symbol FROM quotes
WHERE rtrim(symbol, ' ') = 'ZOLUSDX'
  AND ((SELECT max(ts) FROM trend) IS NULL OR ts >= (SELECT max(ts) FROM trend) + INTERVAL 1 MINUTE)
"""


def ignored_late_quotes(spark: SparkSession, tables_dir: str, symbol: str = MAIN_SYMBOL) -> DataFrame:
    """Stored quotes too late for any refresh: minute at or before the trend's mark."""
    mark = T.high_water_mark(table(spark, tables_dir, "trend"))
    q = _symbol_quotes(spark, tables_dir, symbol)
    if mark is None:
        q = q.limit(0)
    else:
        q = q.filter(F.col("ts") < shift(ts_literal(mark)))
    return q.select("quote_id", "ts", "processed_at", "ask_price", bucket_start("ts").alias("minute"))


IGNORED_LATE_QUOTES_SQL = f"""
SELECT quote_id, ts, processed_at, ask_price, {_MINUTE} AS minute FROM quotes
WHERE rtrim(symbol, ' ') = 'ZOLUSDX' AND ts < (SELECT max(ts) FROM trend) + INTERVAL 1 MINUTE
"""

_REFRESH_SQL = trend_sql(
    "SELECT * FROM quotes WHERE rtrim(symbol, ' ') = 'ZOLUSDX' AND "
    "((SELECT max(ts) FROM trend) IS NULL OR ts >= (SELECT max(ts) FROM trend) + INTERVAL 1 MINUTE)"
)


def refresh_trend_job(spark: SparkSession, quotes: DataFrame, trend_loc: str,
                      symbol: str = MAIN_SYMBOL, as_of=None) -> DataFrame:
    """Append to the trend table at ``trend_loc`` the minutes after its mark whose
    next minute has closed by ``as_of``; return the appended rows.

    Rerunning with the same ``as_of`` appends nothing: the mark has moved past
    every minute it could add.
    """
    trend = read_table(spark, trend_loc)
    rows = T.refresh_rows(T.symbol_rows(quotes, symbol), trend, as_of).select(*TREND_COLUMNS)
    rows = cut_lineage(rows)
    if rows.isEmpty():
        return rows
    segment = append_table(rows, trend_loc)
    return spark.read.parquet(segment).select(*TREND_COLUMNS)


def open_trend(spark: SparkSession, tables_dir: str, loc: str | None) -> str:
    """The trend table to append to: the one at ``loc`` (begun with the stored
    trend when there is none yet), or without ``loc`` a working copy."""
    loc = loc or new_workspace(spark, "trend") + "/trend"
    if not fs.exists(spark, loc):
        create_table(table(spark, tables_dir, "trend").select(*TREND_COLUMNS), loc)
    return loc


def refresh_trend(spark: SparkSession, tables_dir: str, symbol: str = MAIN_SYMBOL, as_of=None,
                  trend_table: str | None = None) -> DataFrame:
    """Incremental trend upkeep of ``trend_table`` (default: a working copy of
    the stored trend); returns the appended rows."""
    loc = open_trend(spark, tables_dir, trend_table)
    return refresh_trend_job(spark, table(spark, tables_dir, "quotes"), loc, symbol, as_of)


REFRESH_TREND_SQL = _REFRESH_SQL


def append_new_trend_rows_job(spark: SparkSession, quotes: DataFrame, trend_loc: str,
                              symbol: str = MAIN_SYMBOL) -> DataFrame:
    """Append to the trend table at ``trend_loc`` the recomputed minutes it lacks
    (stored minutes keep their values); return the appended rows.  A second
    run appends nothing."""
    cand = T.minute_trend(T.symbol_rows(quotes, symbol)).select(*TREND_COLUMNS)
    rows = cut_lineage(T.new_rows(cand, read_table(spark, trend_loc)))
    if rows.isEmpty():
        return rows
    return spark.read.parquet(append_table(rows, trend_loc)).select(*TREND_COLUMNS)


def append_new_trend_rows(spark: SparkSession, tables_dir: str, symbol: str = MAIN_SYMBOL,
                          trend_table: str | None = None) -> DataFrame:
    """Append recomputed trend minutes that ``trend_table`` (default: a working
    copy of the stored trend) lacks, never rewriting one."""
    loc = open_trend(spark, tables_dir, trend_table)
    return append_new_trend_rows_job(spark, table(spark, tables_dir, "quotes"), loc, symbol)


APPEND_NEW_TREND_ROWS_SQL = f"""
SELECT * FROM ({MINUTE_TREND_SQL}) c WHERE c.ts NOT IN (SELECT ts FROM trend)
"""


def _refreshed(spark, tables_dir, symbol=MAIN_SYMBOL):
    trend = table(spark, tables_dir, "trend")
    return T.refresh_rows(_symbol_quotes(spark, tables_dir, symbol), trend).select(*TREND_COLUMNS)


def current_trend_rows(spark: SparkSession, tables_dir: str, symbol: str = MAIN_SYMBOL) -> DataFrame:
    """Stored trend rows plus the rows a refresh would append, materialised once."""
    stored = table(spark, tables_dir, "trend").select(*TREND_COLUMNS, F.lit("stored").alias("source"))
    fresh = _refreshed(spark, tables_dir, symbol).withColumn("source", F.lit("refreshed"))
    return cut_lineage(stored.unionByName(fresh))


def current_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trend after catching up from stored quotes, with each row's source."""
    return current_trend_rows(spark, tables_dir)


CURRENT_TREND_SQL = f"""
SELECT ts, avg_ask, is_up, 'stored' AS source FROM trend
UNION ALL SELECT ts, avg_ask, is_up, 'refreshed' AS source FROM ({_REFRESH_SQL})
"""


def caught_up_rows(spark: SparkSession, tables_dir: str, symbol: str = MAIN_SYMBOL, as_of=None,
                   trend: DataFrame | None = None) -> DataFrame:
    """Rows a refresh of ``trend`` (default: the stored one) appends over stored
    quotes plus the decoded quote backlog."""
    stored = table(spark, tables_dir, "quotes").select("ts", "symbol", "ask_price")
    backlog = valid_rows(parse_quotes(feed(spark, tables_dir, "quote_feed")), QUOTE_COLUMNS)
    quotes = stored.unionByName(backlog.select("ts", "symbol", "ask_price"))
    trend = table(spark, tables_dir, "trend") if trend is None else trend
    return T.refresh_rows(T.symbol_rows(quotes, symbol), trend, as_of).select(*TREND_COLUMNS)


def catch_up_trend_job(spark: SparkSession, tables_dir: str, trend_loc: str,
                       symbol: str = MAIN_SYMBOL, as_of=None) -> DataFrame:
    """Append the caught-up rows to the trend table at ``trend_loc``."""
    rows = cut_lineage(caught_up_rows(spark, tables_dir, symbol, as_of, read_table(spark, trend_loc)))
    if rows.isEmpty():
        return rows
    return spark.read.parquet(append_table(rows, trend_loc)).select(*TREND_COLUMNS)


def catch_up_trend(spark: SparkSession, tables_dir: str, symbol: str = MAIN_SYMBOL, as_of=None,
                   trend_table: str | None = None) -> DataFrame:
    """After a stop: trend rows from stored quotes plus the unread quote backlog,
    appended to ``trend_table`` (default: a working copy of the stored trend)."""
    return catch_up_trend_job(spark, tables_dir, open_trend(spark, tables_dir, trend_table), symbol, as_of)


def replay_trend_timer(spark: SparkSession, tables_dir: str, symbol: str = MAIN_SYMBOL) -> DataFrame:
    """Trend rows a once-a-minute refresh would have appended as quotes arrived."""
    trend = table(spark, tables_dir, "trend")
    return T.timer_replay_rows(_symbol_quotes(spark, tables_dir, symbol), trend).select(*TREND_COLUMNS)


def label_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored posts labelled with the stored trend of their publication minute."""
    return _label(table(spark, tables_dir, "posts"), table(spark, tables_dir, "trend"))


LABEL_POSTS_SQL = f"""
SELECT p.post_id, p.ts, p.text, CAST(t.is_up AS INTEGER) AS label
FROM posts p JOIN trend t ON t.ts <= p.ts AND p.ts < t.ts + INTERVAL 1 MINUTE
"""


def label_posts_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored posts labelled with the caught-up trend (stored plus refreshed)."""
    return _label(table(spark, tables_dir, "posts"), current_trend_rows(spark, tables_dir))


LABEL_POSTS_CURRENT_SQL = f"""
SELECT p.post_id, p.ts, p.text, CAST(t.is_up AS INTEGER) AS label
FROM posts p JOIN ({CURRENT_TREND_SQL}) t ON t.ts <= p.ts AND p.ts < t.ts + INTERVAL 1 MINUTE
"""


def label_feed_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backlog posts labelled with the trend caught up from the quote backlog."""
    posts = valid_rows(parse_posts(feed(spark, tables_dir, "post_feed")), POST_COLUMNS)
    stored = table(spark, tables_dir, "trend").select(*TREND_COLUMNS)
    trend = cut_lineage(stored.unionByName(caught_up_rows(spark, tables_dir)))
    return _label(posts, trend, keep=("feed_part", "feed_offset", "ts", "text"))


def _catch_up_sql() -> str:
    source = (
        "SELECT ts, symbol, ask_price FROM quotes UNION ALL "
        f"SELECT ts, symbol, ask_price FROM ({DECODE_QUOTE_FEED_SQL})"
    )
    return trend_sql(
        f"SELECT * FROM ({source}) WHERE rtrim(symbol, ' ') = 'ZOLUSDX' AND "
        "((SELECT max(ts) FROM trend) IS NULL OR ts >= (SELECT max(ts) FROM trend) + INTERVAL 1 MINUTE)"
    )


CATCH_UP_TREND_SQL = _catch_up_sql()


def _label_feed_sql() -> str:
    return f"""
SELECT p.feed_part, p.feed_offset, p.ts, p.text, CAST(t.is_up AS INTEGER) AS label
FROM ({DECODE_POST_FEED_SQL}) p
JOIN (SELECT ts, is_up FROM trend UNION ALL SELECT ts, is_up FROM ({CATCH_UP_TREND_SQL})) t
  ON t.ts <= p.ts AND p.ts < t.ts + INTERVAL 1 MINUTE
"""


LABEL_FEED_POSTS_SQL = _label_feed_sql()

REPLAY_TREND_TIMER_SQL = f"""
WITH mark AS (SELECT max(ts) AS mk FROM trend),
q AS (
  SELECT ts, ask_price, coalesce(processed_at, ts) AS vis, {_MINUTE} AS m, {_UNITS} AS u
  FROM quotes, mark
  WHERE rtrim(symbol, ' ') = 'ZOLUSDX' AND (mk IS NULL OR ts >= mk + INTERVAL 1 MINUTE)
),
seen AS (SELECT m, min(vis) AS first_vis FROM q GROUP BY m),
cand AS (
  SELECT a.m, greatest(a.m + INTERVAL 2 MINUTE,
         to_timestamp((epoch_us(greatest(a.first_vis, b.first_vis)) // 60000000) * 60) + INTERVAL 1 MINUTE) AS tick
  FROM seen a JOIN seen b ON b.m = a.m + INTERVAL 1 MINUTE
),
last_tick AS (SELECT to_timestamp((epoch_us(max(vis)) // 60000000) * 60) + INTERVAL 1 MINUTE AS lt FROM q),
ticks AS (
  SELECT m, tick, min(tick) OVER (ORDER BY m ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later
  FROM cand, last_tick WHERE tick <= lt
),
written AS (SELECT m, tick FROM ticks WHERE later IS NULL OR tick <= later),
agg AS (
  SELECT w.m,
    count(*) FILTER (WHERE q.m = w.m) AS n, sum(q.u) FILTER (WHERE q.m = w.m) AS u,
    count(*) FILTER (WHERE q.m = w.m + INTERVAL 1 MINUTE) AS next_n,
    sum(q.u) FILTER (WHERE q.m = w.m + INTERVAL 1 MINUTE) AS next_u
  FROM written w JOIN q ON (q.m = w.m OR q.m = w.m + INTERVAL 1 MINUTE) AND q.vis < w.tick
  GROUP BY w.m
)
SELECT m AS ts, CAST(u AS DOUBLE) / n / 1e8 AS avg_ask, (next_u * n >= u * next_n) AS is_up
FROM agg WHERE n > 0 AND next_n > 0
"""


def trend_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches where the current trend has no rows, and how many posts each one costs the training data."""
    return T.trend_gaps(current_trend_rows(spark, tables_dir), table(spark, tables_dir, "posts"))


TREND_GAPS_SQL = f"""
WITH covered AS (SELECT DISTINCT {_MINUTE} AS m FROM ({CURRENT_TREND_SQL})),
runs AS (SELECT m + INTERVAL 1 MINUTE AS gap_start, lead(m) OVER (ORDER BY m) AS gap_end FROM covered)
SELECT gap_start, (epoch_us(gap_end) - epoch_us(gap_start)) // 60000000 AS minutes,
       (SELECT count(*) FROM posts WHERE ts >= gap_start AND ts < gap_end) AS posts
FROM runs WHERE gap_end > gap_start
"""


def post_price_reaction(spark: SparkSession, tables_dir: str, symbol: str = MAIN_SYMBOL, horizon: str = "1 minute") -> DataFrame:
    """How far the price moved after each stored post: the ask price at its time and ``horizon`` later."""
    return price_reaction(table(spark, tables_dir, "posts"), _symbol_quotes(spark, tables_dir, symbol), horizon)


POST_PRICE_REACTION_SQL = """
WITH q AS (SELECT ts, arg_max(ask_price, quote_id) AS ask FROM quotes WHERE rtrim(symbol, ' ') = 'ZOLUSDX' GROUP BY ts),
p AS (SELECT post_id, ts, ts + INTERVAL 1 MINUTE AS later FROM posts),
r AS (
  SELECT p.post_id, p.ts, a.ask AS ask_at, CASE WHEN later <= (SELECT max(ts) FROM q) THEN b.ask END AS ask_after
  FROM p ASOF LEFT JOIN q a ON p.ts >= a.ts ASOF LEFT JOIN q b ON p.later >= b.ts
)
SELECT *, (ask_after - ask_at) / nullif(ask_at, 0) AS change FROM r
"""
