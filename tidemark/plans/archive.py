"""Keep the quotes table small: old quotes become price bars."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.time import MICROS, width_seconds
from tidemark.operators.bars import merge_bars, partial_bars
from tidemark.plans.common import table_path
from tidemark.plans.trend import CURRENT_TREND_SQL, open_trend, refresh_trend_job
from tidemark.session import new_workspace
from tidemark.sources import fs
from tidemark.sources.tables import read_table, replace_table, was_committed

MINUTE = 60 * MICROS
PENDING = "_pending-"  # readers skip folders with a leading underscore


def _finish(spark: SparkSession, quotes_table: str, bars_table: str) -> None:
    """Show the pending bars whose quotes have left the quotes table; others belong to runs that changed nothing."""
    for name in fs.list_dir_names(spark, bars_table):
        run = name.removeprefix(PENDING)
        if name != run and was_committed(spark, quotes_table, f"without-{run}"):
            fs.rename(spark, f"{bars_table}/{name}", f"{bars_table}/run={run}")


def move_to_bars(quotes: DataFrame, old: Column, quotes_table: str, bars_table: str) -> None:
    """Replace the rows of ``quotes`` that are ``old`` by bars.

    The bars are written out of sight first.  The new image of the quotes table
    then appears in one step and carries the run's name, which decides whether the
    bars count: a run that stops before it has changed nothing, and one that stops
    after it is finished by the next run.
    """
    spark = quotes.sparkSession
    run = uuid.uuid4().hex
    partial_bars(quotes.where(old)).write.mode("errorifexists").parquet(f"{bars_table}/{PENDING}{run}")
    replace_table(quotes.where(~old), quotes_table, f"without-{run}")
    _finish(spark, quotes_table, bars_table)


def archive_old_quotes(spark: SparkSession, tables_dir: str, keep: str = "1 hour", quotes_table: str | None = None,
                       trend_table: str | None = None, bars_table: str | None = None) -> DataFrame:
    """Turn quotes older than ``keep`` into one bar per instrument and minute; returns all bars.

    The trend is refreshed first, and quotes that it may still need stay.  Quotes
    that arrive late for an archived minute join its bar at the next run.  The
    tables default to working copies, begun with the stored rows.
    """
    space = new_workspace(spark, "archive")
    quotes_table, bars_table = quotes_table or f"{space}/quotes", bars_table or f"{space}/bars"
    _finish(spark, quotes_table, bars_table)
    begun = fs.list_visible_names(spark, quotes_table)
    quotes = read_table(spark, quotes_table if begun else table_path(tables_dir, "quotes"))
    trend_table = open_trend(spark, tables_dir, trend_table)
    refresh_trend_job(spark, quotes, trend_table)

    latest = quotes.agg(F.unix_micros(F.max("ts"))).first()[0]
    mark = read_table(spark, trend_table).agg(F.unix_micros(F.max("ts"))).first()[0]
    if latest is not None and mark is not None:
        cutoff = min((latest - width_seconds(keep) * MICROS) // MINUTE * MINUTE, mark + MINUTE)
        old = F.col("ts") < F.timestamp_micros(F.lit(cutoff))
        if not quotes.where(old).isEmpty():
            move_to_bars(quotes, old, quotes_table, bars_table)
    archived = fs.list_visible_names(spark, bars_table)
    return merge_bars(spark.read.parquet(bars_table) if archived else partial_bars(quotes.limit(0)))


ARCHIVE_OLD_QUOTES_SQL = f"""
SELECT rtrim(symbol, ' ') AS symbol, to_timestamp((epoch_us(ts) // 60000000) * 60) AS minute, count(*) AS quotes,
       first(ask_price ORDER BY ts, quote_id) AS ask_open, max(ask_price) AS ask_high, min(ask_price) AS ask_low,
       last(ask_price ORDER BY ts, quote_id) AS ask_close, avg(ask_price) AS ask_mean, avg(bid_price) AS bid_mean
FROM quotes
WHERE ts < (SELECT to_timestamp((epoch_us(max(ts) - INTERVAL 1 HOUR) // 60000000) * 60) FROM quotes)
  AND ts < (SELECT max(ts) + INTERVAL 1 MINUTE FROM ({CURRENT_TREND_SQL}))
GROUP BY ALL
"""
