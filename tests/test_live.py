"""The live system: both feeds, scoring, trend and judged predictions in one run."""

import threading
import time

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.plans import ingest, streams, trend
from tidemark.sources.tables import read_table
from tidemark.streaming.live import request_stop, watch


def key(df):
    return sorted((tuple(r) for r in df.select("feed_part", "feed_offset", "ts", "label").collect()), key=repr)


@pytest.fixture(scope="module")
def tables():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def drained(spark, tables, tmp_path_factory):
    """The system run once until both feeds are read."""
    work = str(tmp_path_factory.mktemp("live"))
    return work, streams.run_live_jobs(spark, tables, output=work).cache()


def test_run_equals_the_batch_jobs(spark, tables, drained):
    work, got = drained
    posts = ingest.decode_post_feed(spark, tables).select("feed_part", "feed_offset", "ts")
    labels = trend.label_feed_posts(spark, tables).select("feed_part", "feed_offset", "label")
    assert key(got) == key(posts.join(labels, ["feed_part", "feed_offset"], "left"))
    assert got.filter("prediction is null").count() == 0
    assert read_table(spark, f"{work}/quotes").count() == ingest.decode_quote_feed(spark, tables).count()
    appended = read_table(spark, f"{work}/trend").exceptAll(spark.read.parquet(f"{tables}/trend.parquet"))
    assert appended.exceptAll(trend.catch_up_trend(spark, tables)).count() == 0 < appended.count()


def test_second_run_appends_nothing(spark, tables, drained):
    work, _ = drained
    names = ("quotes", "posts", "trend", "quote_quarantine", "post_quarantine")
    sizes = [read_table(spark, f"{work}/{t}").count() for t in names]
    assert streams.run_live_jobs(spark, tables, output=work).count() == 0
    assert [read_table(spark, f"{work}/{t}").count() for t in names] == sizes


def test_runs_until_stopped_and_takes_in_what_arrives(spark, tables, drained, scratch_dir):
    models = f"{drained[0]}/models"
    for name in ("quotes", "posts", "trend", "quote_feed"):
        spark.read.parquet(f"{tables}/{name}.parquet").write.parquet(f"{scratch_dir}/tables/{name}.parquet")
    feed = spark.read.parquet(f"{tables}/post_feed.parquet")
    half = feed.filter("feed_part = 0")
    half.coalesce(1).write.parquet(f"{scratch_dir}/tables/post_feed.parquet")
    work, result = f"{scratch_dir}/work", {}

    def run():
        result["posts"] = streams.run_live_jobs(spark, f"{scratch_dir}/tables", work, models, until_stopped=True, every=1).collect()

    def stored():
        try:
            return read_table(spark, f"{work}/posts").count()
        except Exception:
            return 0

    def wait_for(n):
        end = time.time() + 120
        while stored() < n and time.time() < end:
            time.sleep(0.5)
        return stored()

    running = threading.Thread(target=run)
    running.start()
    try:
        decoded = ingest.decode_post_feed(spark, tables)
        first = decoded.filter("feed_part = 0").count()
        assert wait_for(first) == first
        feed.filter("feed_part > 0").coalesce(1).write.mode("append").parquet(f"{scratch_dir}/tables/post_feed.parquet")
        assert wait_for(decoded.count()) == decoded.count()
        assert running.is_alive()
    finally:
        request_stop(spark, work, "now")
        running.join(120)
    assert not running.is_alive() and len(result["posts"]) == decoded.count()


def test_a_failing_stream_stops_the_others(spark, scratch_dir):
    def fail(batch, batch_id):
        raise ValueError("made to fail")

    rates = [spark.readStream.format("rate").load().writeStream.option("checkpointLocation", f"{scratch_dir}/{i}") for i in range(2)]
    queries = [rates[0].format("noop").start(), rates[1].foreachBatch(fail).start()]
    with pytest.raises(Exception, match="made to fail"):
        watch(queries, lambda: False, lambda: None, 0.5)
    assert not any(q.isActive for q in queries)
