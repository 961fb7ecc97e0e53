"""Jobs on what posts are worth: a backtest of stored predictions, lead and lag against the price, telling words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark import MAIN_SYMBOL
from tidemark.operators import signals as S
from tidemark.operators.trend import symbol_rows
from tidemark.plans.common import table
from tidemark.plans.text import labelled_words
from tidemark.plans.trend import CURRENT_TREND_SQL, current_trend_rows


def backtest_predictions(spark: SparkSession, tables_dir: str, symbol: str = MAIN_SYMBOL) -> DataFrame:
    """Would trading on the stored predictions have made money?  One row per purchase, at real ask and bid prices."""
    return S.backtest(table(spark, tables_dir, "posts"), symbol_rows(table(spark, tables_dir, "quotes"), symbol))


BACKTEST_PREDICTIONS_SQL = """
WITH q AS (
  SELECT ts, arg_max(ask_price, quote_id) AS ask, arg_max(bid_price, quote_id) AS bid
  FROM quotes WHERE rtrim(symbol, ' ') = 'ZOLUSDX' GROUP BY ts
),
votes AS (
  SELECT to_timestamp((epoch_us(processed_at) // 60000000 + 1) * 60) AS instant,
         count(*) FILTER (WHERE prediction) > count(*) FILTER (WHERE NOT prediction) AS buy
  FROM posts WHERE prediction IS NOT NULL AND processed_at IS NOT NULL GROUP BY 1
  HAVING count(*) FILTER (WHERE prediction) <> count(*) FILTER (WHERE NOT prediction) AND instant >= (SELECT min(ts) FROM q)
),
acts AS (SELECT * FROM votes QUALIFY buy <> lag(buy, 1, false) OVER (ORDER BY instant)),
priced AS (SELECT acts.instant, acts.buy, q.ask, q.bid FROM acts ASOF JOIN q ON acts.instant >= q.ts),
trades AS (
  SELECT buy, instant AS bought_at, ask AS buy_price, lead(instant) OVER (ORDER BY instant) AS sold_at, lead(bid) OVER (ORDER BY instant) AS sell_price
  FROM priced
)
SELECT bought_at, buy_price, sold_at, sell_price, (sell_price - buy_price) / nullif(buy_price, 0) AS gain,
       sum(coalesce((sell_price - buy_price) / nullif(buy_price, 0), 0)) OVER (ORDER BY bought_at) AS total_gain
FROM trades WHERE buy
"""


def post_price_lead_lag(spark: SparkSession, tables_dir: str, max_lag: int = 30) -> DataFrame:
    """Do posts run ahead of the price or after it?  Correlations with price moves up to ``max_lag`` minutes away."""
    return S.lead_lag(table(spark, tables_dir, "posts"), current_trend_rows(spark, tables_dir), max_lag)


POST_PRICE_LEAD_LAG_SQL = f"""
WITH t AS ({CURRENT_TREND_SQL}),
changes AS (
  SELECT epoch_us(a.ts) // 60000000 AS m, (b.avg_ask - a.avg_ask) / a.avg_ask AS change
  FROM t a JOIN t b ON b.ts = a.ts + INTERVAL 1 MINUTE WHERE a.avg_ask <> 0
),
counts AS (SELECT epoch_us(ts) // 60000000 AS m, count(*) AS n, avg(CAST(prediction AS INTEGER)) AS mood FROM posts GROUP BY 1),
minutes AS (
  SELECT s.m, coalesce(n, 0) AS activity, mood
  FROM (SELECT unnest(range(min(m), max(m) + 1)) AS m FROM counts) s LEFT JOIN counts USING (m)
),
pairs AS (
  SELECT lag, activity, mood, change
  FROM (SELECT unnest(range(-30, 31)) AS lag) CROSS JOIN minutes JOIN changes ON changes.m = minutes.m + lag
)
SELECT CAST(l.lag AS INTEGER) AS lag, count(activity) AS activity_minutes,
  CASE WHEN count(DISTINCT activity) > 1 AND count(DISTINCT abs(change)) > 1 THEN corr(activity, abs(change)) END AS activity_corr,
  count(mood) AS mood_minutes,
  CASE WHEN count(DISTINCT mood) > 1 AND count(DISTINCT change) FILTER (WHERE mood IS NOT NULL) > 1 THEN corr(mood, change) END AS mood_corr
FROM (SELECT unnest(range(-30, 31)) AS lag) l LEFT JOIN pairs p ON p.lag = l.lag GROUP BY l.lag
"""


def words_before_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which words come before rising or falling prices?  One row per word of the training rows."""
    return S.telling_words(labelled_words(spark, tables_dir))
