"""Feed decoding: validity rules, first failing reason, replays, round trips."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.operators import decode as D
from tidemark.plans import ingest
from tidemark.schemas import FEED
from tidemark.sources.feeds import messages_as_feed, posts_as_messages, quotes_as_messages

SENT = datetime(2024, 1, 1, tzinfo=timezone.utc)
GOOD_QUOTE = '{"u": 7000000001, "s": "BTCUSDT", "b": "99.50000000", "B": "1.25000000", "a": "100.00000000", "A": "6.50000000", "timestamp": 1704067215.5}'


def feed(spark, payloads, topic="book-ticker"):
    rows = []
    for i, p in enumerate(payloads):
        value = p if isinstance(p, (bytes, type(None))) else p.encode("utf-8")
        rows.append((i, 0, topic, SENT, value))
    return spark.createDataFrame(rows, FEED)


def reasons(df):
    return {r["feed_offset"]: r["reason"] for r in df.collect()}


def test_quote_reasons_and_values(spark):
    # Messages below are made up for the test, including the broken ones.
    payloads = [
        GOOD_QUOTE,
        GOOD_QUOTE.replace('"a": "100.00000000"', '"a": "abc"'),
        GOOD_QUOTE.replace('"a": "100.00000000"', '"a": "NaN"'),
        GOOD_QUOTE.replace('"a": "100.00000000"', '"a": ""'),
        GOOD_QUOTE.replace('"a": "100.00000000"', '"a": "-"'),
        GOOD_QUOTE.replace('"a": "100.00000000"', '"a": "1e400"'),
        GOOD_QUOTE.replace(', "timestamp": 1704067215.5', ""),
        "ping",
        "",
        "null",
        "[]",
        GOOD_QUOTE[:40],
        b"\xff\xfe{}",
        None,
        "{}",
        '{"s": null, "a": "abc"}',
        GOOD_QUOTE.replace('"a": "100.00000000"', '"a": 100.25, "extra": [1, 2]'),
        GOOD_QUOTE.replace('"timestamp": 1704067215.5', '"timestamp": "abc"'),
    ]
    parsed = D.parse_quotes(feed(spark, payloads))
    got = reasons(parsed)
    assert got[0] is None and got[16] is None
    assert all(got[i] == "bad_price" for i in range(1, 6))
    assert got[6] == "no_time" and got[17] == "no_time"
    assert all(got[i] == "not_json" for i in range(7, 14))
    assert got[14] == "no_symbol" and got[15] == "no_symbol"
    row = D.valid_rows(parsed, D.QUOTE_COLUMNS).filter("feed_offset = 0").first()
    assert row["ts"] == datetime(2024, 1, 1, 0, 0, 15, 500000)
    assert (row["bid_price"], row["bid_qty"], row["ask_price"], row["ask_qty"]) == (99.5, 1.25, 100.0, 6.5)
    assert row["symbol"] == "BTCUSDT"
    assert D.valid_rows(parsed, D.QUOTE_COLUMNS).filter("feed_offset = 16").first()["ask_price"] == 100.25


def test_replays_count_once_and_retries_twice(spark):
    rows = [(5, 1, "book-ticker", SENT, GOOD_QUOTE.encode())] * 3 + [(6, 1, "book-ticker", SENT, GOOD_QUOTE.encode())]
    parsed = D.parse_quotes(spark.createDataFrame(rows, FEED))
    assert sorted(r["feed_offset"] for r in D.valid_rows(parsed, D.QUOTE_COLUMNS).collect()) == [5, 6]


def test_post_reasons_and_values(spark):
    # Post messages made up for the test.
    good = '{"id": 1234567890123456789, "text": "Bitcoin is rising", "user": {"name": "u1"}, "lang": "en", "timestamp_ms": "1704067210250", "receivedat": 1704067215.5}'
    payloads = [
        good,
        good.replace(', "receivedat": 1704067215.5', ""),
        '{"limit": {"track": 3}}',
        '{"delete": {"status": {"id": 1}}}',
        good.replace('"text": "Bitcoin is rising"', '"text": null'),
        good.replace('"timestamp_ms": "1704067210250"', '"timestamp_ms": "17040672x"'),
        good.replace('"timestamp_ms": "1704067210250"', '"timestamp_ms": 1704067210250'),
        good[:30],
        good.replace("Bitcoin is rising", "caf\\u00e9  \\t x"),
        good.replace('"text": "Bitcoin is rising"', '"text": ""'),
    ]
    parsed = D.parse_posts(feed(spark, payloads, "posts-zolcoin"))
    got = reasons(parsed)
    assert [got[i] for i in range(10)] == [None, None, "no_text", "no_text", "no_text", "bad_time", None, "not_json", None, None]
    rows = {r["feed_offset"]: r for r in D.valid_rows(parsed, D.POST_COLUMNS).collect()}
    assert rows[0]["ts"] == datetime(2024, 1, 1, 0, 0, 10, 250000)
    assert rows[0]["received_at"] == datetime(2024, 1, 1, 0, 0, 15, 500000)
    assert rows[0]["source_id"] == 1234567890123456789
    assert rows[1]["received_at"] is None
    assert rows[8]["text"] == "café  \t x"
    assert rows[9]["text"] == ""


def test_decoded_and_quarantined_partition_the_records(spark):
    d = data_dir("odd")
    for decode, quarantine, name in [
        (ingest.decode_quote_feed, ingest.quarantine_quote_feed, "quote_feed"),
        (ingest.decode_post_feed, ingest.quarantine_post_feed, "post_feed"),
    ]:
        good = decode(spark, d).select("feed_part", "feed_offset")
        bad = quarantine(spark, d).select("feed_part", "feed_offset")
        distinct = spark.read.parquet(f"{d}/{name}.parquet").select("feed_part", "feed_offset").distinct()
        assert good.intersect(bad).count() == 0
        both = good.unionByName(bad)
        assert both.count() == distinct.count()
        assert both.exceptAll(distinct).count() == 0


def test_reject_summary_counts(spark):
    d = data_dir("odd")
    summary = {(r["topic"], r["reason"]): (r["rejects"], r["records"]) for r in ingest.feed_reject_summary(spark, d).collect()}
    q_rejects = ingest.quarantine_quote_feed(spark, d).groupBy("reason").count().collect()
    for r in q_rejects:
        assert summary[("book-ticker", r["reason"])][0] == r["count"]
    distinct = spark.read.parquet(f"{d}/quote_feed.parquet").select("feed_part", "feed_offset").distinct().count()
    assert {v[1] for k, v in summary.items() if k[0] == "book-ticker"} == {distinct}


def test_quotes_round_trip_through_messages(spark):
    d = data_dir("sf0.01")
    quotes = spark.read.parquet(f"{d}/quotes.parquet")
    landed = messages_as_feed(quotes_as_messages(quotes), "book-ticker", 6, "quote_id")
    parsed = D.parse_quotes(landed)
    assert parsed.filter(F.col("reason").isNotNull()).count() == 0
    back = parsed.select(F.col("feed_offset").alias("quote_id"), "ts", "symbol", "ask_price", "ask_qty", "bid_price", "bid_qty")
    want = quotes.select("quote_id", "ts", F.rtrim("symbol").alias("symbol"), "ask_price", "ask_qty", "bid_price", "bid_qty")
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_posts_round_trip_through_messages(spark):
    d = data_dir("odd")
    posts = spark.read.parquet(f"{d}/posts.parquet")
    landed = messages_as_feed(posts_as_messages(posts), "posts-zolcoin", 3, "post_id")
    parsed = D.parse_posts(landed)
    assert parsed.filter(F.col("reason").isNotNull()).count() == 0
    back = parsed.select(F.col("feed_offset").alias("post_id"), "ts", "received_at", "text")
    want = posts.select("post_id", "ts", "received_at", "text")
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_assign_ids_dense_in_time_order(spark):
    d = data_dir("odd")
    ids = ingest.assign_quote_ids(spark, d, start=10)
    decoded = ingest.decode_quote_feed(spark, d)
    joined = decoded.join(ids, ["feed_part", "feed_offset"]).orderBy("ts", "feed_part", "feed_offset")
    got = [r["quote_id"] for r in joined.collect()]
    assert got == list(range(10, 10 + decoded.count()))


def test_stamp_processed_time_uses_clock(spark):
    d = data_dir("sf0.001")
    rows = ingest.stamp_processed_time(spark, d).collect()
    clock = datetime(2026, 4, 1)
    assert all(r["processed_at"] == clock for r in rows)
    r = rows[0]
    assert abs(r["delay_s"] - (clock - r["ts"]).total_seconds()) < 1e-6


def test_stamp_with_a_custom_clock_allows_negative_delays(spark):
    d = data_dir("sf0.001")
    times = sorted(r["ts"] for r in ingest.decode_quote_feed(spark, d).select("ts").collect())
    clock = (times[0] + (times[-1] - times[0]) / 2).replace(microsecond=0)
    rows = ingest.stamp_processed_time(spark, d, clock=clock).collect()
    assert all(r["processed_at"] == clock for r in rows)
    assert any(r["delay_s"] < 0 for r in rows) and any(r["delay_s"] > 0 for r in rows)
    assert all(abs(r["delay_s"] - (clock - r["ts"]).total_seconds()) < 1e-6 for r in rows)


def test_a_message_is_exactly_one_object(spark):
    from pyspark.sql import functions as F

    from tidemark.operators.decode import parse_posts

    # Made-up messages.
    good = '{"text": "up", "timestamp_ms": "1772409600000"}'
    cases = {good: None, f" {good}\n": None, good + good: "not_json", f"{good} junk }}": "not_json", f"{good},{good}": "not_json", "[]": "not_json",
             f"{good}]": "not_json", f"{good}] junk": "not_json", f"{good}],[{{": "not_json", f"{good}] {good}": "not_json", f"{good}}} {{": "not_json",
             f'[{good}]': "not_json", good.replace("up", "up] [}"): None, good.replace("{", '{"entities": {"urls": []}, '): None, "": "not_json",
             "null": "not_json", good.replace('00"', '00\\n"'): "bad_time"}
    rows = [(i, 0, "posts", None, value.encode()) for i, value in enumerate(cases)]
    feed = spark.createDataFrame(rows, "feed_offset long, feed_part int, topic string, sent_at timestamp, value binary")
    got = {r.feed_offset: r.reason for r in parse_posts(feed).select("feed_offset", F.col("reason")).collect()}
    assert [got[i] for i in range(len(cases))] == list(cases.values())
