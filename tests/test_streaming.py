"""Streaming ingest: restarts lose and repeat nothing; stream trend on closed windows."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from tidemark.operators import decode as D
from tidemark.schemas import FEED
from tidemark.sources.feeds import read_feed_stream
from tidemark.sources.tables import commit_segment_once, read_table
from tidemark.streaming import ingest as S
from tidemark.streaming.trend import stream_trend

SENT = datetime(2024, 1, 1, tzinfo=timezone.utc)


def quote_msg(i, ask="100.5", ts=None):
    ts = 1704067200 + i if ts is None else ts
    return (f'{{"u": {i}, "s": "ZOLUSDX", "b": "99.5", "B": "1", "a": "{ask}", "A": "2", '
            f'"timestamp": {ts}}}').encode()


def land(spark, folder, name, rows):
    spark.createDataFrame(rows, FEED).coalesce(1).write.parquet(f"{folder}/{name}")


def test_quote_ingest_restart_exactly_once(spark, scratch_dir):
    feed_dir, work = f"{scratch_dir}/feed", f"{scratch_dir}/work"
    # Made-up feed records: part 0 offsets 0..9, one bad price, one non-JSON payload.
    first = [(i, 0, "book-ticker", SENT, quote_msg(i)) for i in range(10)]
    first.append((10, 0, "book-ticker", SENT, quote_msg(10, ask="NaN")))
    first.append((11, 0, "book-ticker", SENT, b"ping"))
    land(spark, feed_dir, "f1", first + first[:3])  # replays inside the file
    ckpt = f"{work}/ckpt"
    floor = S.id_floor(spark, ckpt, None, "quote_id", 1000)

    def run():
        S.ingest_quotes(read_feed_stream(spark, f"{feed_dir}/*"), f"{work}/quotes",
                        f"{work}/rejects", ckpt, floor).awaitTermination()

    run()
    assert read_table(spark, f"{work}/quotes").count() == 10
    # After a stop: new records, replays of old ones and a producer retry (new offset).
    second = [(i, 0, "book-ticker", SENT, quote_msg(i)) for i in range(12, 20)]
    second += first[:5] + [(20, 0, "book-ticker", SENT, quote_msg(1))]
    land(spark, feed_dir, "f2", second)
    run()
    run()  # nothing new: appends nothing
    quotes = read_table(spark, f"{work}/quotes")
    assert quotes.count() == 10 + 8 + 1
    assert quotes.select("quote_id").distinct().count() == 19
    assert quotes.agg(F.min("quote_id")).first()[0] >= 1000
    assert quotes.filter(F.col("processed_at").isNull()).count() == 0
    rejects = {(r["feed_offset"], r["reason"]) for r in read_table(spark, f"{work}/rejects").collect()}
    assert rejects == {(10, "bad_price"), (11, "not_json")}
    # Restarting keeps the id floor of the first start.
    assert S.id_floor(spark, ckpt, None, "quote_id", 5) == 1000


def test_segment_commit_is_idempotent(spark, scratch_dir):
    loc = f"{scratch_dir}/t"
    df = spark.range(5)
    assert commit_segment_once(df, loc, "batch-1")
    assert not commit_segment_once(df, loc, "batch-1")
    assert read_table(spark, loc).count() == 5


def test_post_ingest_unscored_without_models(spark, scratch_dir):
    feed_dir, work = f"{scratch_dir}/feed", f"{scratch_dir}/work"
    # Made-up post messages, one limit notice.
    msgs = [b'{"text": "zolcoin up", "timestamp_ms": "1704067210250", "receivedat": 1704067215.5}',
            b'{"text": "down", "timestamp_ms": "1704067220000"}',
            b'{"limit": {"track": 1}}']
    land(spark, feed_dir, "f1", [(i, 0, "posts-zolcoin", SENT, m) for i, m in enumerate(msgs)])
    q = S.score_posts(spark, read_feed_stream(spark, f"{feed_dir}/*"), f"{work}/posts", f"{work}/rejects",
                      f"{work}/ckpt", 1, f"{work}/no-models")
    q.awaitTermination()
    posts = read_table(spark, f"{work}/posts").collect()
    assert len(posts) == 2 and all(p["prediction"] is None and p["processed_at"] is not None for p in posts)
    assert [r["reason"] for r in read_table(spark, f"{work}/rejects").collect()] == ["no_text"]


def test_stream_trend_equals_batch_on_closed_windows(spark, scratch_dir):
    from tidemark.operators.trend import minute_trend, symbol_rows

    feed_dir = f"{scratch_dir}/feed"
    base = 1704067200
    prices = {0: [100, 102], 1: [103], 2: [102, 104], 3: [99], 5: [110], 6: [111], 7: [90], 30: [1]}
    rows, off = [], 0
    for m, ps in prices.items():
        for k, p in enumerate(ps):
            rows.append((off, 0, "book-ticker", SENT, quote_msg(off, ask=str(p), ts=base + 60 * m + 10 * k)))
            off += 1
    land(spark, feed_dir, "f1", rows)
    parsed = D.parse_quotes(read_feed_stream(spark, f"{feed_dir}/*")).filter("reason IS NULL")
    out = f"{scratch_dir}/trend"
    q = (stream_trend(parsed, lateness="1 minute", dedupe_keys=["topic", "feed_part", "feed_offset"])
         .writeStream.format("parquet").option("checkpointLocation", f"{scratch_dir}/ck")
         .trigger(availableNow=True).start(out))
    q.awaitTermination()
    got = {r["ts"]: r["is_up"] for r in spark.read.parquet(out).collect()}
    batch = D.valid_rows(D.parse_quotes(spark.read.parquet(f"{feed_dir}/*")), D.QUOTE_COLUMNS)
    want = {r["ts"]: r["is_up"] for r in minute_trend(symbol_rows(batch, "ZOLUSDX")).collect()}
    assert got and all(want[k] == v for k, v in got.items())


def test_ingest_with_restarts_equals_batch_decode(spark, scratch_dir):
    """Land the odd quote feed in three files, ingest after each, and compare
    the final table with batch decoding of the whole feed."""
    d = f"{__import__('os').environ['TEST_DATA_DIR']}/odd"
    feed = spark.read.parquet(f"{d}/quote_feed.parquet")
    feed_dir, work = f"{scratch_dir}/feed", f"{scratch_dir}/work"
    bounds = feed.selectExpr("percentile_approx(feed_offset, array(0.33, 0.66))").first()[0]
    pieces = [feed.filter(F.col("feed_offset") < bounds[0]),
              feed.filter((F.col("feed_offset") >= bounds[0]) & (F.col("feed_offset") < bounds[1])),
              feed.filter(F.col("feed_offset") >= bounds[1]).unionByName(feed.limit(50))]  # replays
    ckpt = f"{work}/ckpt"
    floor = S.id_floor(spark, ckpt, None, "quote_id", 1)
    for i, piece in enumerate(pieces):
        piece.coalesce(1).write.parquet(f"{feed_dir}/part{i}")
        S.ingest_quotes(read_feed_stream(spark, f"{feed_dir}/*"), f"{work}/quotes", f"{work}/rejects",
                        ckpt, floor).awaitTermination()
    got = read_table(spark, f"{work}/quotes")
    cols = ["ts", "symbol", "ask_price", "ask_qty", "bid_price", "bid_qty"]
    want = D.valid_rows(D.parse_quotes(feed), D.QUOTE_COLUMNS).select(*cols)
    assert got.count() == want.count()
    assert got.select(*cols).exceptAll(want).count() == 0
    assert got.select("quote_id").distinct().count() == got.count()
    bad = D.rejected_rows(D.parse_quotes(feed))
    assert read_table(spark, f"{work}/rejects").select("feed_part", "feed_offset", "reason") \
        .exceptAll(bad.select("feed_part", "feed_offset", "reason")).count() == 0
    assert read_table(spark, f"{work}/rejects").count() == bad.count()


def _odd_post_feed(spark, scratch_dir):
    d = f"{__import__('os').environ['TEST_DATA_DIR']}/odd"
    feed = spark.read.parquet(f"{d}/post_feed.parquet")
    feed.coalesce(1).write.parquet(f"{scratch_dir}/feed/part0")
    return d, feed


def test_post_ingest_equals_batch_decode(spark, scratch_dir):
    d, feed = _odd_post_feed(spark, scratch_dir)
    work = f"{scratch_dir}/work"
    S.ingest_posts(read_feed_stream(spark, f"{scratch_dir}/feed/*"), f"{work}/posts", f"{work}/rejects",
                   f"{work}/ckpt", 1).awaitTermination()
    got = read_table(spark, f"{work}/posts")
    want = D.valid_rows(D.parse_posts(feed), D.POST_COLUMNS)
    cols = ["ts", "received_at", "text"]
    assert got.count() == want.count()
    assert got.select(*cols).exceptAll(want.select(*cols)).count() == 0
    assert got.filter("prediction IS NOT NULL OR processed_at IS NULL").count() == 0
    assert got.select("post_id").distinct().count() == got.count()


def test_scored_stream_equals_batch_scoring(spark, scratch_dir):
    from tidemark.functions.text import model_words
    from tidemark.operators import model as ML
    from tidemark.plans import model, text

    d, feed = _odd_post_feed(spark, scratch_dir)
    work = f"{scratch_dir}/work"
    model.train_price_model_job(spark, text.training_rows(spark, d), f"{work}/models")
    S.score_posts(spark, read_feed_stream(spark, f"{scratch_dir}/feed/*"), f"{work}/posts", f"{work}/rejects",
                  f"{work}/ckpt", 1, f"{work}/models").awaitTermination()
    got = read_table(spark, f"{work}/posts").select(
        F.shiftright(F.col("post_id") - 1, S.PART_SHIFT).cast("int").alias("feed_part"),
        ((F.col("post_id") - 1).bitwiseAND(F.lit((1 << S.PART_SHIFT) - 1))).alias("feed_offset"),
        "prediction")
    assert got.filter("prediction IS NULL").count() == 0
    batch = D.valid_rows(D.parse_posts(feed), D.POST_COLUMNS).withColumn("words", model_words(F.col("text")))
    want = ML.score(batch, *ML.load_models(spark, f"{work}/models"), key=("feed_part", "feed_offset")).select("feed_part", "feed_offset", "prediction")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_append_stream_restarts_exactly_once(spark, scratch_dir):
    from tidemark.streaming.sinks import append_stream

    src = f"{scratch_dir}/src"
    spark.range(0, 5).write.parquet(f"{src}/a")
    stream = spark.readStream.schema("id long").parquet(f"{src}/*")
    append_stream(stream, f"{scratch_dir}/t", f"{scratch_dir}/ck", "ids").awaitTermination()
    spark.range(5, 8).write.parquet(f"{src}/b")
    stream = spark.readStream.schema("id long").parquet(f"{src}/*")
    append_stream(stream, f"{scratch_dir}/t", f"{scratch_dir}/ck", "ids").awaitTermination()
    assert sorted(r.id for r in read_table(spark, f"{scratch_dir}/t").collect()) == list(range(8))


def test_stream_trend_by_symbol_equals_batch(spark, scratch_dir):
    from tidemark.operators.trend import minute_trend

    feed_dir = f"{scratch_dir}/feed"
    base = 1704067200
    rows, off = [], 0
    for sym, prices in (("AAA", [1, 2, 2, 3, 1, 5]), ("BBB", [7, 6, 6, 8, 9, 9])):
        for m, p in enumerate(prices):
            msg = (f'{{"s": "{sym}", "b": "1", "B": "1", "a": "{p}", "A": "1", "timestamp": {base + 60 * m + 5}}}')
            rows.append((off, 0, "book-ticker", SENT, msg.encode()))
            off += 1
    rows.append((off, 0, "book-ticker", SENT, quote_msg(off, ts=base + 3600)))  # moves the watermark on
    land(spark, feed_dir, "f1", rows)
    parsed = D.parse_quotes(read_feed_stream(spark, f"{feed_dir}/*")).filter("reason IS NULL")
    out = f"{scratch_dir}/trend"
    (stream_trend(parsed, symbol=None, lateness="1 minute", by=("symbol",))
     .writeStream.format("parquet").option("checkpointLocation", f"{scratch_dir}/ck")
     .trigger(availableNow=True).start(out).awaitTermination())
    got = {(r["symbol"], r["ts"]): r["is_up"] for r in spark.read.parquet(out).collect()}
    batch = D.valid_rows(D.parse_quotes(spark.read.parquet(f"{feed_dir}/*")), D.QUOTE_COLUMNS)
    want = {(r["symbol"], r["ts"]): r["is_up"] for r in minute_trend(batch, by=("symbol",)).collect()}
    assert got == want and len(got) == 10


def test_unbounded_replay_dedup_across_restarts(spark, scratch_dir):
    from datetime import timedelta

    feed_dir, work = f"{scratch_dir}/feed", f"{scratch_dir}/work"
    first = [(i, 0, "book-ticker", SENT, quote_msg(i)) for i in range(6)]
    land(spark, feed_dir, "f1", first)
    ckpt = f"{work}/ckpt"

    def run():
        S.ingest_quotes(read_feed_stream(spark, f"{feed_dir}/*"), f"{work}/quotes", f"{work}/rejects",
                        ckpt, 1).awaitTermination()

    run()
    # Made-up replays sent much later than any window: still recognised.
    late = SENT + timedelta(days=30)
    land(spark, feed_dir, "f2", [(i, 0, "book-ticker", late, quote_msg(i + 100)) for i in (6, 8, 9)])
    run()
    land(spark, feed_dir, "f3", first)
    run()
    assert read_table(spark, f"{work}/quotes").count() == 9
    # An original that lands late, between two that are known, still counts.
    land(spark, feed_dir, "f4", [(7, 0, "book-ticker", SENT, quote_msg(7)), *first])
    run()
    assert read_table(spark, f"{work}/quotes").count() == 10


def test_feeds_may_be_folders_of_files(spark, scratch_dir):
    import os
    import shutil

    from tests.conftest import data_dir
    from tidemark.plans import streams

    # The given folder may be read-only, so its files are copied into a new one.
    tables = f"{scratch_dir}/tables"
    os.mkdir(tables)
    shutil.copyfile(f"{data_dir('sf0.001')}/quotes.parquet", f"{tables}/quotes.parquet")
    spark.read.parquet(f"{data_dir('sf0.001')}/quote_feed.parquet").repartition(4).write.parquet(f"{tables}/quote_feed.parquet")
    columns = ["ts", "symbol", "ask_price", "bid_price"]
    one, many = (sorted(map(tuple, streams.ingest_quote_feed(spark, t).select(columns).collect())) for t in (data_dir("sf0.001"), tables))
    assert one == many and one


def test_batch_first_stored_unscored_is_not_stored_again_by_scoring(spark, scratch_dir):
    import os

    from tidemark.plans import model, text

    d, feed = _odd_post_feed(spark, scratch_dir)
    work, ckpt = f"{scratch_dir}/work", f"{scratch_dir}/ckpt"
    model.train_price_model_job(spark, text.training_rows(spark, d), f"{work}/models")

    def arguments():
        return read_feed_stream(spark, f"{scratch_dir}/feed/*"), f"{work}/posts", f"{work}/rejects", ckpt, 1

    S.ingest_posts(*arguments()).awaitTermination()
    stored = read_table(spark, f"{work}/posts").count()
    # As if the query had died after writing its last batch and before recording it.
    last = max(int(n) for n in os.listdir(f"{ckpt}/commits") if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(f"{ckpt}/commits/{name}"):
            os.remove(f"{ckpt}/commits/{name}")
    S.score_posts(spark, *arguments(), f"{work}/models").awaitTermination()
    assert read_table(spark, f"{work}/posts").count() == stored > 0


def test_closed_trend_does_not_depend_on_batches(spark, scratch_dir, monkeypatch):
    from tests.conftest import data_dir
    from tidemark.plans import streams

    tables, at_once = f"{scratch_dir}/tables", f"{scratch_dir}/at_once"
    feed = spark.read.parquet(f"{data_dir('sf0.01')}/quote_feed.parquet")
    # Made up: one quote of the first minutes is stamped five hours ahead.
    first = feed.agg(F.min("sent_at")).first()[0]
    ahead = quote_msg(0, ts=first.timestamp() + 5 * 3600)
    feed = feed.unionByName(spark.createDataFrame([(10**9, 0, "book-ticker", first, ahead)], FEED))
    feed.coalesce(1).write.parquet(f"{at_once}/quote_feed.parquet")
    cuts = feed.selectExpr("percentile_approx(unix_micros(sent_at), array(0.3, 0.6))").first()[0]
    for i, (low, high) in enumerate(zip([0, *cuts], [*cuts, 1 << 62])):
        part = feed.filter((F.unix_micros("sent_at") >= low) & (F.unix_micros("sent_at") < high))
        part.coalesce(1).write.mode("append").parquet(f"{tables}/quote_feed.parquet")
    monkeypatch.setattr(streams, "FILES_PER_BATCH", 1)
    whole = sorted(map(tuple, streams.stream_trend_closed(spark, at_once).collect()))
    assert sorted(map(tuple, streams.stream_trend_closed(spark, tables).collect())) == whole
    assert len(whole) > streams.stream_trend_closed(spark, data_dir("sf0.01")).count() > 0
