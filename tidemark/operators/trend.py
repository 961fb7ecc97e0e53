"""Per-minute price trend: averages, next-minute comparison, incremental upkeep.

A minute's trend row says whether the next minute's mean ask price held or
rose.  Only consecutive minutes are compared: a minute followed by an empty
minute gets no row, and the open (last) minute gets none.

Means are compared exactly: prices are rounded to 8 decimals and summed as whole
numbers, and ``next_sum * n >= sum * next_n`` decides, so ties are always up.  The reported ``avg_ask`` is taken from the same exact sum, so it
does not depend on the order in which partitions are added.

Everything after the first aggregation works on one row per minute, whose
count grows with the covered time span, not with the number of quotes.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import MICROS, bucket_start, shift, ts_literal, width_seconds
from tidemark.operators.carry import carry_forward
from tidemark.operators.joins import broadcast_if_small
from tidemark.session import cut_lineage

PRICE_UNITS = 100_000_000  # prices are compared in units of 1e-8
CARRY = 10**10  # a price is kept as so many whole carries and a rest, so sums of large prices stay exact
EXACT_BELOW = 1e28  # still larger prices are compared as doubles
UNITS = "struct<high:decimal(38,0),low:decimal(38,0)>"


def exact_parts(price: Column) -> tuple[Column, Column]:
    """Price rounded half up to 8 decimals, as ``high * CARRY + low / PRICE_UNITS`` with whole numbers; null from ``EXACT_BELOW`` on."""
    small = F.abs(price) < CARRY
    large = F.when(~small & (F.abs(price) < EXACT_BELOW), price).cast("decimal(38,8)")
    carry = F.lit(CARRY).cast("decimal(11,0)")
    rest = F.when(small, F.round(F.when(small, price).cast("decimal(38,18)"), 8)).otherwise(large % carry)
    high = F.when(small, F.lit(0)).otherwise((large - large % carry) / carry)
    return high.cast("decimal(38,0)"), (rest * F.lit(PRICE_UNITS)).cast("decimal(38,0)")


def exact_mean(units: Column, n: Column) -> Column:
    """Mean price from exact sums and a count.

    The sums are exact, so the mean is the same whatever order rows were added
    in (a running double sum is not).
    """
    n = F.nullif(n, F.lit(0))
    return units["high"].cast("double") * F.lit(float(CARRY)) / n + units["low"].cast("double") / n / F.lit(float(PRICE_UNITS))


def price_sums(price: Column | str, prefix: str = "", where: Column | None = None) -> list[Column]:
    """Aggregates ``n``, ``units`` and ``avg_ask`` of a group's prices.

    ``units`` holds the exact sums, or null if a price is too large for them; the
    mean then comes from doubles, so no finite price stops a trend.
    """
    p = F.col(price) if isinstance(price, str) else price
    p = p if where is None else F.when(where, p)
    n = F.count(F.lit(1) if where is None else F.when(where, 1))
    high, low = exact_parts(p)
    sums = F.struct(F.sum(high).cast("decimal(38,0)").alias("high"), F.sum(low).cast("decimal(38,0)").alias("low"))
    units = F.when(F.max(F.abs(p)) < EXACT_BELOW, sums)
    return [n.alias(f"{prefix}n"), units.alias(f"{prefix}units"),
            F.coalesce(exact_mean(units, n), F.avg(p)).alias(f"{prefix}avg_ask")]


def not_lower() -> Column:
    """Whether the mean of the ``next_`` sums is at least that of the others; exact where both sums are."""

    def gain(part: str) -> Column:
        times = [F.col(c).cast("decimal(20,0)") for c in ("n", "next_n")]
        return (F.col(f"next_units.{part}") * times[0] - F.col(f"units.{part}") * times[1]).cast("decimal(38,0)")

    # gain(high) * carry + gain(low) >= 0, without the product: compare with the low part's own carries.
    carry = F.lit(CARRY * PRICE_UNITS).cast("decimal(19,0)")
    rest = F.pmod(gain("low"), carry)
    carries = ((gain("low") - rest) / carry).cast("decimal(38,0)")
    return F.coalesce(gain("high") + carries >= 0, F.col("next_avg_ask") >= F.col("avg_ask"))


def symbol_rows(quotes: DataFrame, symbols) -> DataFrame:
    """Quotes whose symbol without trailing spaces equals one of ``symbols``.

    The prefix test reaches the Parquet scan (row groups are skipped on their
    min/max); the exact test runs on what is left.
    """
    if isinstance(symbols, str):
        symbols = [symbols]
    symbols = list(symbols)
    if not symbols:
        return quotes.limit(0)
    prefix = None
    exact = F.rtrim("symbol").isin(symbols)
    for s in symbols:
        c = F.col("symbol").startswith(s)
        prefix = c if prefix is None else prefix | c
    return quotes.filter(prefix & exact)


def bucket_average(quotes: DataFrame, value: str = "ask_price", width: str = "1 minute",
                   by: tuple[str, ...] = ()) -> DataFrame:
    """Mean of ``value`` per tumbling bucket (and ``by`` keys); empty buckets give no row.

    Keeps the exact integer sum and the count for the trend comparison.
    """
    sums = quotes.groupBy(bucket_start("ts", width).alias("ts"), *by).agg(*price_sums(value))
    return sums.withColumnRenamed("n", "quotes")


def next_bucket_trend(buckets: DataFrame, width: str = "1 minute",
                      by: tuple[str, ...] = ()) -> DataFrame:
    """Trend rows from bucket averages: each bucket against the one right after.

    Each bucket row also stands in as the "next" half of the bucket before it,
    and one small aggregation pairs them (no self-join, one scan); buckets
    without both halves drop out.
    """
    keys = ["ts", *by]
    null_long = F.lit(None).cast("long")
    null_units = F.lit(None).cast(UNITS)
    halves = F.array(
        F.struct(F.col("ts").alias("ts"), F.col("avg_ask"), F.col("quotes").alias("n"), F.col("units"),
                 null_long.alias("next_n"), null_units.alias("next_units"), F.lit(None).cast("double").alias("next_avg_ask")),
        F.struct(shift("ts", width, -1).alias("ts"), F.lit(None).cast("double").alias("avg_ask"),
                 null_long.alias("n"), null_units.alias("units"),
                 F.col("quotes").alias("next_n"), F.col("units").alias("next_units"), F.col("avg_ask").alias("next_avg_ask")),
    )
    # One pass over the buckets: each stands for itself and, shifted back one
    # width, for the "next" half of the bucket before it.
    both = buckets.select(*by, F.explode(halves).alias("_h")).select(*by, "_h.*")
    paired = both.groupBy(*keys).agg(
        F.max("avg_ask").alias("avg_ask"), F.max("n").alias("n"), F.max("units").alias("units"),
        F.max("next_n").alias("next_n"), F.max("next_units").alias("next_units"),
        F.max("next_avg_ask").alias("next_avg_ask"),
    )
    return paired.filter(F.col("n").isNotNull() & F.col("next_n").isNotNull()).select(
        *by, "ts", "avg_ask", not_lower().alias("is_up")
    )


def minute_trend(quotes: DataFrame, width: str = "1 minute", by: tuple[str, ...] = ()) -> DataFrame:
    """Trend rows over all given quotes."""
    return next_bucket_trend(bucket_average(quotes, "ask_price", width, by), width, by)


def closed_trend(quotes: DataFrame, lateness: str, width: str = "1 minute") -> DataFrame:
    """Trend rows of the buckets that have closed: the latest quote lies ``lateness`` or more past the end of the next bucket."""
    latest = quotes.agg(F.unix_micros(F.max("ts")).alias("latest")).first()["latest"]
    # Null without quotes, and then no row is left.
    return minute_trend(quotes, width).filter(shift("ts", width, 2) + F.expr(f"INTERVAL {lateness}") <= F.timestamp_micros(F.lit(latest).cast("long")))


def high_water_mark(trend: DataFrame) -> datetime | None:
    """Latest stored trend minute, or None for an empty table (a one-row fetch)."""
    return trend.agg(F.max("ts").alias("mark")).first()["mark"]


def high_water_marks(trend: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """Latest stored minute per key (one row per key), as ``mark``."""
    return trend.groupBy(*by).agg(F.max("ts").alias("mark"))


def pending_quotes(quotes: DataFrame, mark: datetime | None, as_of=None,
                   width: str = "1 minute") -> DataFrame:
    """Quotes a refresh still has to read: ``mark + width <= ts < floor(as_of)``.

    No lower bound without a mark; no upper bound without ``as_of`` (the
    default as_of, one minute after the latest quote, bounds nothing).  Bounds
    are literals so they reach the Parquet scan.
    """
    out = quotes
    if mark is not None:
        out = out.filter(F.col("ts") >= shift(ts_literal(mark), width))
    if as_of is not None:
        out = out.filter(F.col("ts") < bucket_start(ts_literal(as_of), width))
    return out


def new_rows(candidates: DataFrame, existing: DataFrame, keys=("ts",)) -> DataFrame:
    """Candidates whose keys are not stored yet (stored rows are never rewritten)."""
    return candidates.join(existing.select(*keys), list(keys), "left_anti")


def refresh_rows(quotes: DataFrame, trend: DataFrame, as_of=None, width: str = "1 minute",
                 by: tuple[str, ...] = ()) -> DataFrame:
    """Trend rows a refresh at ``as_of`` appends: minutes after the mark whose
    next minute has closed.

    Without ``by``, ``quotes`` is one instrument's quotes and the mark is one
    literal bound that reaches the scan.  With ``by`` (such as the symbol), the
    trend table holds one series per key, each key continues from its own mark
    (keys without rows start from their first quote), and the marks, one row
    per key, are joined to the quotes.
    """
    if not by:
        mark = high_water_mark(trend)
        pending = pending_quotes(quotes, mark, as_of, width)
        return new_rows(minute_trend(pending, width), trend)
    keys = list(by)
    marks = broadcast_if_small(cut_lineage(high_water_marks(trend, by).withColumnRenamed("mark", "_mark")))
    pending = quotes.join(marks, keys, "left").filter(
        F.col("_mark").isNull() | (F.col("ts") >= shift("_mark", width))
    ).drop("_mark")
    pending = pending_quotes(pending, None, as_of, width)
    return new_rows(minute_trend(pending, width, by), trend, keys=(*keys, "ts"))


def with_later_minimum(rows: DataFrame, order: str, value: str, out: str,
                       chunk: str = "1 day") -> DataFrame:
    """Add ``out`` = the minimum of ``value`` over all rows later in ``order``
    (a timestamp), null for the last row.

    A suffix minimum over every row would be one unpartitioned window.  Here
    rows are cut into time chunks: a window partitioned by chunk covers the
    rest of each row's own chunk, and one row per chunk gives the minimum over
    all later chunks.
    """
    keyed = rows.withColumn("_chunk", bucket_start(order, chunk))
    per_chunk = keyed.groupBy("_chunk").agg(F.min(value).alias("_chunk_min"))
    # One row per chunk (per day): its size follows the covered time span.
    after = Window.orderBy("_chunk").rowsBetween(1, Window.unboundedFollowing)
    later_chunks = broadcast_if_small(cut_lineage(
        per_chunk.select("_chunk", F.min("_chunk_min").over(after).alias("_later_chunks"))))
    inside = Window.partitionBy("_chunk").orderBy(order).rowsBetween(1, Window.unboundedFollowing)
    return (
        keyed.withColumn("_later_inside", F.min(value).over(inside))
        .join(later_chunks, "_chunk")
        .withColumn(out, F.least("_later_inside", "_later_chunks"))
        .drop("_chunk", "_later_inside", "_later_chunks")
    )


def trend_gaps(trend: DataFrame, posts: DataFrame, width: str = "1 minute") -> DataFrame:
    """Runs of minutes without a trend row, between the first and the last minute that has one.

    Columns gap_start, minutes, and posts: how many posts lie in the run.  Both
    tables are first reduced to one row per minute.
    """
    covered = cut_lineage(trend.select(bucket_start("ts", width).alias("minute")).distinct())
    gaps = with_later_minimum(covered, "minute", "minute", "next").select(
        shift("minute", width).alias("gap_start"), ((F.unix_micros("next") - F.unix_micros("minute")) / F.lit(width_seconds(width) * MICROS) - 1).cast("long").alias("minutes"))
    counts = posts.groupBy(bucket_start("ts", width).alias("minute")).agg(F.count(F.lit(1)).alias("posts"))
    # A minute with posts belongs to the gap that starts after the latest covered minute before it.
    both = covered.select("minute", F.col("minute").alias("known"), F.lit(None).cast("long").alias("posts")).unionByName(
        counts.join(covered, "minute", "left_anti").select("minute", F.lit(None).cast("timestamp").alias("known"), "posts"))
    lost = carry_forward(both, ["minute"], "known", "before").where("posts is not null").groupBy(
        shift("before", width).alias("gap_start")).agg(F.sum("posts").alias("posts"))
    return gaps.where("minutes > 0").join(lost, "gap_start", "left").select("gap_start", "minutes", F.coalesce("posts", F.lit(0)).alias("posts"))


def timer_replay_rows(quotes: DataFrame, trend: DataFrame, width: str = "1 minute") -> DataFrame:
    """Rows a refresh run at every whole minute would have appended over time.

    A quote is visible from its ``processed_at`` (its ``ts`` when unknown).
    Minute m first qualifies at tick ``T(m)``: the first whole minute at or
    after m + 2 widths that is later than the first visibility of both m and
    m + 1.  It is written at that tick unless a later minute was written at an
    earlier tick (the mark then passed it), i.e. iff ``T(m) <= T(m')`` for every
    later candidate m'.  Its values use the quotes visible at ``T(m)``.

    This closes the tick-by-tick loop into two aggregations and a suffix
    minimum over one row per minute (partitioned by day).
    """
    mark = high_water_mark(trend)
    q = pending_quotes(quotes, mark, None, width)
    q = q.withColumn("minute", bucket_start("ts", width)).withColumn(
        "visible", F.coalesce("processed_at", "ts")
    )
    # One row per minute: first and last visibility (materialised; it is small).
    per_minute = cut_lineage(
        q.groupBy("minute").agg(F.min("visible").alias("seen"), F.max("visible").alias("last_seen"))
    )
    first_seen = per_minute.select("minute", "seen")
    nxt = first_seen.select(shift("minute", width, -1).alias("minute"), F.col("seen").alias("next_seen"))
    cand = first_seen.join(nxt, "minute")
    latest = per_minute.agg(F.max("last_seen").alias("v")).first()["v"]
    if latest is None:
        return trend.limit(0).select("ts", "avg_ask", "is_up")
    last_tick = shift(bucket_start(ts_literal(latest), width), width)
    tick = F.greatest(
        shift("minute", width, 2),
        shift(bucket_start(F.greatest("seen", "next_seen"), width), width),
    )
    cand = cand.withColumn("tick", tick).filter(F.col("tick") <= last_tick)
    written = with_later_minimum(cand, "minute", "tick", "later_tick").filter(
        F.col("later_tick").isNull() | (F.col("tick") <= F.col("later_tick"))
    ).select("minute", "tick")
    written = broadcast_if_small(cut_lineage(written))
    # Each quote feeds its own minute's row and, as the "next" half, the row of
    # the minute before; it counts if it was visible at that row's tick.
    contrib = q.select(
        F.explode(F.array(
            F.struct(F.col("minute").alias("row"), F.lit(True).alias("own")),
            F.struct(shift("minute", width, -1).alias("row"), F.lit(False).alias("own")),
        )).alias("c"), "visible", "ask_price",
    ).select("c.row", "c.own", "visible", "ask_price")
    joined = contrib.join(written, contrib.row == written.minute).filter(
        F.col("visible") < F.col("tick")
    )
    agg = joined.groupBy("row").agg(
        *price_sums("ask_price", "", F.col("own")), *price_sums("ask_price", "next_", ~F.col("own")))
    return new_rows(
        agg.filter((F.col("n") > 0) & (F.col("next_n") > 0)).select(
            F.col("row").alias("ts"), "avg_ask", not_lower().alias("is_up")
        ),
        trend,
    )
