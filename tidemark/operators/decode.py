"""Decoding and validation of feed messages into typed rows.

Each message gets a ``reason``: null when valid, else the first check it fails.
Valid rows and rejects come from one parse, so together they cover every
record exactly once.

Quote checks, in order: ``not_json`` (null, not UTF-8, not a JSON object),
``no_symbol`` (s missing or null), ``bad_price`` (a, A, b or B missing or not a
finite decimal number), ``no_time`` (timestamp missing or not finite).

Post checks, in order: ``not_json``, ``no_text`` (text missing or null, which
covers limit and delete notices), ``bad_time`` (timestamp_ms not made only of
decimal digits).  A missing ``receivedat`` is allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.fields import (
    epoch_millis_timestamp,
    epoch_seconds_timestamp,
    integer_or_null,
    is_finite,
    number_or_null,
)
from tidemark.schemas import (
    CORRUPT,
    FEED_KEY,
    POST_MESSAGE,
    QUOTE_MESSAGE,
    QUOTE_MESSAGE_RENAMED,
)

# Strict JSON: no single quotes, no bare NaN/Infinity tokens.
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def _utf8_text(value: Column) -> Column:
    return F.when(F.call_function("is_valid_utf8", value), value.cast("string"))


def _parsed(feed: DataFrame, schema, renamed: str | None = None) -> DataFrame:
    """Feed columns plus ``_m`` (the parsed message) and ``_obj`` (the payload
    is UTF-8 text of one JSON object).  The parse is its own projection, so
    every field below reads it once instead of re-parsing."""
    # The parser stops after the first value.  Read as the only element of an
    # array, a message with anything after its object is malformed or has more elements.
    text = _utf8_text(F.col("value"))
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(schema), _JSON_OPTIONS)
    # A message may close that array itself; then it is no valid member of an object.
    member = F.from_json(F.concat(F.lit('{"x":'), text, F.lit("}")), f"x string, {CORRUPT} string", _JSON_OPTIONS)
    closes = F.contains(text, F.lit("]")) & member[CORRUPT].isNotNull()
    parsed = feed.select(*feed.columns, F.when(~closes, listed).alias("_all"))
    msg = F.when(F.size("_all") == 1, F.get("_all", F.lit(0)))
    if renamed:
        msg = msg.cast(renamed)
    parsed = parsed.select(*feed.columns, msg.alias("_m"))
    return parsed.withColumn("_obj", F.col("_m").isNotNull())


def _typed(parsed: DataFrame, keep: list[str], fields: list[Column]) -> DataFrame:
    """Convert message fields once, behind a one-row ``explode``.

    Validity filters are written on the converted columns; without the
    generator, Spark would push such a filter below the parse and substitute
    the parse into every field reference of the condition.
    """
    return parsed.select(*keep, F.explode(F.array(F.struct(*fields))).alias("_t")).select(*keep, "_t.*")


PRICES = ["ask_price", "ask_qty", "bid_price", "bid_qty"]


def parse_quotes(feed: DataFrame) -> DataFrame:
    """Feed rows with typed quote fields and a ``reason`` column."""
    typed = _typed(
        _parsed(feed, QUOTE_MESSAGE, QUOTE_MESSAGE_RENAMED),
        feed.columns,
        [
            F.col("_obj"),
            F.col("_m.symbol").alias("symbol"),
            *[number_or_null(F.col(f"_m.{c}")).alias(c) for c in PRICES],
            epoch_seconds_timestamp(F.col("_m.timestamp")).alias("ts"),
        ],
    )
    prices_ok = F.lit(True)
    for c in PRICES:
        prices_ok = prices_ok & is_finite(c)
    reason = (
        F.when(~F.col("_obj"), "not_json")
        .when(F.col("symbol").isNull(), "no_symbol")
        .when(~prices_ok, "bad_price")
        .when(F.col("ts").isNull(), "no_time")
    )
    return typed.select(*feed.columns, "symbol", *PRICES, "ts", reason.alias("reason"))


def parse_posts(feed: DataFrame) -> DataFrame:
    """Feed rows with typed post fields and a ``reason`` column."""
    typed = _typed(
        _parsed(feed, POST_MESSAGE),
        feed.columns,
        [
            F.col("_obj"),
            integer_or_null(F.col("_m.id")).alias("source_id"),
            epoch_millis_timestamp(F.col("_m.timestamp_ms")).alias("ts"),
            epoch_seconds_timestamp(F.col("_m.receivedat")).alias("received_at"),
            F.col("_m.text").alias("text"),
        ],
    )
    reason = (
        F.when(~F.col("_obj"), "not_json")
        .when(F.col("text").isNull(), "no_text")
        .when(F.col("ts").isNull(), "bad_time")
    )
    return typed.select(*feed.columns, "source_id", "ts", "received_at", "text", reason.alias("reason"))


QUOTE_COLUMNS = ["feed_part", "feed_offset", "ts", "symbol", "ask_price", "ask_qty", "bid_price", "bid_qty"]
POST_COLUMNS = ["feed_part", "feed_offset", "source_id", "ts", "received_at", "text"]
REJECT_COLUMNS = ["feed_part", "feed_offset", "reason", "value"]


def valid_rows(parsed: DataFrame, columns: list[str], distinct: bool = True) -> DataFrame:
    """Valid decoded rows, one per feed record when ``distinct``.

    Copies of a record carry the same payload, so they decode to equal rows and
    a hash ``distinct`` (partial aggregation before the shuffle) removes them.
    """
    keep = list(dict.fromkeys(["topic", *columns]))
    good = parsed.filter(F.col("reason").isNull()).select(*keep)
    if distinct:
        good = good.distinct()
    return good.select(*columns)


def rejected_rows(parsed: DataFrame, distinct: bool = True) -> DataFrame:
    """Invalid records with their first failing reason and the raw payload."""
    bad = parsed.filter(F.col("reason").isNotNull()).select("topic", *REJECT_COLUMNS)
    if distinct:
        bad = bad.distinct()
    return bad.select(*REJECT_COLUMNS)


def reject_summary(*parsed_feeds: DataFrame) -> DataFrame:
    """Per topic and reason: distinct rejected records next to distinct records.

    One shuffle removes replays; the per-(topic, reason) counts are tiny, so the
    per-topic total is a window over the aggregate, not a second scan.
    """
    keyed = None
    for p in parsed_feeds:
        k = p.select(*FEED_KEY, "reason")
        keyed = k if keyed is None else keyed.unionByName(k)
    counts = keyed.distinct().groupBy("topic", "reason").agg(F.count(F.lit(1)).alias("rejects"))
    per_topic = Window.partitionBy("topic")
    return (
        counts.withColumn("records", F.sum("rejects").over(per_topic))
        .filter(F.col("reason").isNotNull())
        .select("topic", "reason", F.col("rejects").cast("long"), F.col("records").cast("long"))
    )
