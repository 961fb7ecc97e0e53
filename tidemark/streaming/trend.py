"""Live per-minute trend over a quote stream.

``lead`` is not available on streams, so each minute m is paired with m + 1
by a two-minute window sliding by one minute: the window starting at m holds
both minutes, and one conditional aggregate per half gives the two means.
Windows with an empty half are dropped.  In append mode a window is emitted
once the watermark (latest quote time minus ``lateness``) passes its end, i.e.
once minute m + 1 has closed under the lateness allowance; a quote later than
that is left out, as a late quote is for the batch refresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import bucket_start, width_seconds
from tidemark.operators.trend import not_lower, price_sums, symbol_rows


def stream_trend(quotes: DataFrame, symbol: str | None = "ZOLUSDX", lateness: str = "2 minutes",
                 width: str = "1 minute", dedupe_keys: list[str] | None = None,
                 by: tuple[str, ...] = ()) -> DataFrame:
    """Streaming trend rows (``by`` keys, ts, avg_ask, is_up) from a stream of
    quotes with ``ts``, ``symbol`` and ``ask_price``.

    ``symbol`` keeps one instrument (None keeps all); ``by`` keeps one series
    per key, as in the batch trend.

    With ``dedupe_keys`` (such as the feed record key), repeated records within
    the lateness allowance count once; both stateful steps share the one
    event-time watermark.
    """
    span = f"{2 * width_seconds(width)} seconds"
    step = f"{width_seconds(width)} seconds"
    q = (quotes if symbol is None else symbol_rows(quotes, symbol)).withWatermark("ts", lateness)
    if dedupe_keys:
        q = q.dropDuplicatesWithinWatermark(dedupe_keys)
    q = q.withColumn("_minute", bucket_start("ts", width))
    w = F.window("ts", span, step)
    first = F.col("_minute") == F.col("window.start")
    agg = q.groupBy(w, *by).agg(
        *price_sums("ask_price", "", first), *price_sums("ask_price", "next_", ~first))
    return agg.filter((F.col("n") > 0) & (F.col("next_n") > 0)).select(
        *by, F.col("window.start").alias("ts"), "avg_ask", not_lower().alias("is_up")
    )
