"""Prices carried forward, trend gaps and exact percentiles, against brute force on small made-up rows."""

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tidemark.operators import trend as T
from tidemark.operators.carry import price_reaction
from tidemark.operators.monitor import delay_by_load
from tidemark.operators.quantiles import exact_percentiles

START = datetime(2026, 3, 2, tzinfo=timezone.utc)


def at(seconds):
    return START + timedelta(seconds=seconds)


def utc(value):
    return value.replace(tzinfo=timezone.utc)


@pytest.mark.parametrize("block_rows", [250_000, 7])
def test_price_reaction(spark, block_rows):
    rnd = random.Random(1)
    quotes = [(i, at(rnd.randrange(60, 900)), rnd.choice([0.0, 1.0, 2.5, 4.0])) for i in range(80)]
    # Posts before the first quote, at the instant of one, and after the last; a burst of posts without quotes between.
    posts = [(i, at(rnd.randrange(0, 1000))) for i in range(60)] + [(100 + i, at(905)) for i in range(20)]
    got = price_reaction(spark.createDataFrame(posts, "post_id long, ts timestamp"),
                         spark.createDataFrame(quotes, "quote_id long, ts timestamp, ask_price double").repartition(4), "1 minute", block_rows)
    latest = max(t for _, t, _ in quotes)

    def price(instant):
        return max(((t, i, p) for i, t, p in quotes if t <= instant), default=(None,) * 3)[2]

    want = []
    for i, t in posts:
        before, after = price(t), price(t + timedelta(minutes=1)) if t + timedelta(minutes=1) <= latest else None
        want.append((i, t, before, after, (after - before) / before if before and after is not None else None))
    assert sorted(((r.post_id, utc(r.ts), *r[2:]) for r in got.collect()), key=lambda r: r[0]) == sorted(want, key=lambda r: r[0])
    assert sum(r[4] is not None for r in want) > 20


def test_gaps_and_covered_minutes_add_up_to_the_span(spark):
    rnd = random.Random(2)
    covered = sorted(rnd.sample(range(4000), 300))  # nearly three days
    posts = [(at(60 * rnd.randrange(-50, 4100) + rnd.randrange(60)),) for _ in range(500)]
    trend = spark.createDataFrame([(at(60 * m),) for m in covered], "ts timestamp")
    got = {utc(r.gap_start): (r.minutes, r.posts) for r in T.trend_gaps(trend, spark.createDataFrame(posts, "ts timestamp")).collect()}
    want = {}
    for a, b in zip(covered, covered[1:]):
        if b > a + 1:
            want[at(60 * (a + 1))] = (b - a - 1, sum(at(60 * (a + 1)) <= t < at(60 * b) for t, in posts))
    assert got == want
    assert sum(m for m, _ in got.values()) + len(covered) == covered[-1] - covered[0] + 1


def test_no_gaps_without_two_covered_minutes(spark):
    posts = spark.createDataFrame([(at(5),)], "ts timestamp")
    for rows in ([], [(at(0),)]):
        assert T.trend_gaps(spark.createDataFrame(rows, "ts timestamp"), posts).count() == 0


def test_exact_percentiles(spark):
    rnd = random.Random(3)
    rows = [(g, rnd.choice([rnd.randrange(-10**7, 10**7), 5, 65536, None])) for g in "abc" for _ in range(rnd.randrange(1, 200))]
    rows += [("only", 7), ("none", None), *[("equal", 3)] * 50]
    percents = {"least": 1, "median": 50, "p99": 99, "most": 100}
    got = {r.g: r[1:] for r in exact_percentiles(spark.createDataFrame(rows, "g string, v long").repartition(5), "v", ["g"], percents).collect()}
    for g in {g for g, _ in rows}:
        values = sorted(v for h, v in rows if h == g and v is not None)
        assert got.get(g) == (tuple(next(v for i, v in enumerate(values, 1) if 100 * i >= p * len(values)) for p in percents.values()) if values else None)


def test_load_of_even_minutes_is_calm(spark):
    rows = [("x", at(60 * m), at(60 * m + 2)) for m in range(3)] + [("y", at(0), None), ("y", None, at(1))]
    got = delay_by_load(spark.createDataFrame(rows, "feed string, at timestamp, processed_at timestamp")).orderBy("feed").collect()
    assert [tuple(r) for r in got] == [("x", False, 3, 3, 2.0, 2.0), ("y", False, 1, 1, None, None)]


def test_no_window_takes_all_rows_into_one_task(spark):
    quotes = spark.range(1000).select(F.col("id").alias("quote_id"), F.timestamp_seconds("id").alias("ts"), F.lit(1.0).alias("ask_price"))
    plan = price_reaction(quotes.select(F.col("quote_id").alias("post_id"), "ts"), quotes, block_rows=100)
    text = plan._jdf.queryExecution().optimizedPlan().toString()
    # The only window without a partition runs over one row per block.
    assert text.count("Window [last(_end") == 1 and "Window [last(ask_price" in text
