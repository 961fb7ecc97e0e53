"""Backtest, lead and lag, and telling words, against brute force on small made-up rows."""

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest

from tests.conftest import data_dir
from tidemark.operators import signals as S
from tidemark.plans import signals, text

START = datetime(2026, 3, 2, 23, 30, tzinfo=timezone.utc)
POSTS = "ts timestamp, processed_at timestamp, prediction boolean"
QUOTES = "quote_id long, ts timestamp, ask_price double, bid_price double"


def at(seconds):
    return START + timedelta(seconds=seconds)


def utc(value):
    return value and value.replace(tzinfo=timezone.utc)


def traded(posts, quotes):
    """Follow the votes minute by minute."""
    votes = defaultdict(int)
    for _, done, up in posts:
        if done is not None and up is not None:
            votes[done.replace(second=0, microsecond=0) + timedelta(minutes=1)] += 1 if up else -1
    rows, held, total = [], None, 0.0
    for instant in sorted(votes):
        before = [(t, i, ask, bid) for i, t, ask, bid in quotes if t <= instant]
        if not before or not votes[instant]:
            continue
        _, _, ask, bid = max(before)
        if votes[instant] > 0 and held is None:
            held = (instant, ask)
        elif votes[instant] < 0 and held is not None:
            gain = (bid - held[1]) / held[1] if held[1] else None
            total += gain or 0
            rows.append((*held, instant, bid, gain, total))
            held = None
    return rows + ([(*held, None, None, None, total)] if held else [])


@pytest.mark.parametrize(("seed", "block_rows"), [(1, 250_000), (2, 5), (3, 3)])
def test_backtest_equals_following_the_votes(spark, seed, block_rows):
    rnd = random.Random(seed)
    quotes = [(i, at(rnd.randrange(600, 7200, 20)), rnd.choice([0.0, 1.0, 2.0, 2.5]), rnd.choice([0.0, 1.0, 2.25])) for i in range(150)]
    posts = [(at(0), rnd.choice([None, *[at(rnd.randrange(9000))] * 9]), rnd.choice([True, False, None])) for _ in range(400)]
    got = S.backtest(spark.createDataFrame(posts, POSTS), spark.createDataFrame(quotes, QUOTES).repartition(3), block_rows=block_rows)
    rows = [(utc(r.bought_at), r.buy_price, utc(r.sold_at), r.sell_price, r.gain, r.total_gain) for r in got.orderBy("bought_at").collect()]
    want = traded(posts, quotes)
    assert [r[:5] for r in rows] == [r[:5] for r in want] and len(want) > 10
    assert [r[5] for r in rows] == pytest.approx([r[5] for r in want])


def test_nothing_is_traded_without_quotes_or_without_a_rise(spark):
    quotes = spark.createDataFrame([(1, at(0), 1.0, 1.0)], QUOTES)
    rise, fall = (spark.createDataFrame([(at(0), at(60), up)], POSTS) for up in (True, False))
    assert S.backtest(rise, quotes.limit(0)).count() == 0
    assert S.backtest(fall, quotes).count() == 0
    assert [r.total_gain for r in S.backtest(rise, quotes).collect()] == [0.0]


def test_market_figures_know_nothing_later(spark):
    # Minute means 1, 2, 4, ...; one quote a minute, 10 seconds after it began.
    trend = spark.createDataFrame([(at(60 * m), 2.0**m) for m in range(10)], "ts timestamp, avg_ask double")
    quotes = spark.createDataFrame([(m, at(60 * m + 10), 2.0**m, 1.5 * 2.0 ** (m - 1)) for m in range(10)], QUOTES)
    posts = spark.createDataFrame([(1, at(5)), (2, at(60 * 7 + 9)), (3, at(60 * 7 + 10)), (4, at(60 * 2))], "post_id long, ts timestamp")
    got = {r.post_id: r.market for r in S.market_figures(posts, quotes, trend).collect()}
    assert got == {1: [0, 0, 0, 0], 2: [0.25, 0, 1, 31], 3: [0.25, 1, 1, 31], 4: [0.25, 0, 1, 0]}


def test_lead_lag(spark):
    rnd = random.Random(4)
    trend = {m: rnd.choice([0.0, 1.0, 2.0, 3.5]) for m in range(90) if rnd.random() < 0.9}
    posts = [(rnd.randrange(10, 70), rnd.choice([True, False, None])) for _ in range(120)]
    rows = spark.createDataFrame([(at(60 * m + rnd.randrange(60)), None, up) for m, up in posts], POSTS)
    got = S.lead_lag(rows, spark.createDataFrame([(at(60 * m), p) for m, p in trend.items()], "ts timestamp, avg_ask double"), 75)
    change = {m: (trend[m + 1] - p) / p for m, p in trend.items() if m + 1 in trend and p}
    minutes = range(min(m for m, _ in posts), max(m for m, _ in posts) + 1)
    mood = {m: np.mean(v) for m in minutes if (v := [up for n, up in posts if n == m and up is not None])}

    def corr(pairs):
        x, y = zip(*pairs) if pairs else ((), ())
        return float(np.corrcoef(x, y)[0, 1]) if len(set(x)) > 1 and len(set(y)) > 1 else None

    found = {r.lag: r[1:] for r in got.collect()}
    assert sorted(found) == list(range(-75, 76))
    for lag, (n, active, n_mood, moody) in found.items():
        size = [(sum(p == m for p, _ in posts), abs(change[m + lag])) for m in minutes if m + lag in change]
        step = [(mood[m], change[m + lag]) for m in mood if m + lag in change]
        assert (n, n_mood) == (len(size), len(step))
        for value, wanted in ((active, corr(size)), (moody, corr(step))):
            assert value == (wanted if wanted is None else pytest.approx(wanted, abs=1e-9))
    assert found[-75][0] == 0 and found[-75][1] is None


def test_posts_that_run_ahead_show_at_their_lag(spark):
    rnd = random.Random(5)
    loud = [rnd.random() < 0.3 for _ in range(200)]
    price, trend = 100.0, []
    for m in range(200):
        trend.append((at(60 * m), price))
        price *= 1.1 if m >= 3 and loud[m - 3] else 1.0
    posts = [(at(60 * m), None, None) for m in range(200) for _ in range(5 if loud[m] else 1)]
    got = S.lead_lag(spark.createDataFrame(posts, POSTS), spark.createDataFrame(trend, "ts timestamp, avg_ask double"), 5)
    assert max(got.collect(), key=lambda r: r.activity_corr).lag == 3


def brute_words(rows):
    label = {t.replace(second=0, microsecond=0): up for t, _, up in rows}
    share = sum(label.values()) / len(label)
    out = {}
    for word in {w for _, words, _ in rows for w in words}:
        seen = [t.replace(second=0, microsecond=0) for t, words, _ in rows if word in words]
        n, up = len(set(seen)), sum(label[m] for m in set(seen))
        out[word] = (len(seen), n, up, (up - n * share) / math.sqrt(n * share * (1 - share)) if 0 < share < 1 else None)
    return out


def test_telling_words(spark):
    rnd = random.Random(6)
    minutes = [rnd.randrange(2) for _ in range(40)]
    rows = [(at(60 * m + rnd.randrange(60)), rnd.choices(["up", "a", "b", "c"] if minutes[m] else ["a", "b", "c"], k=rnd.randrange(5)), minutes[m])
            for m in (rnd.randrange(40) for _ in range(200))]
    schema = "ts timestamp, words array<string>, label int"
    for given in (rows, [r for r in rows if r[2]]):
        got = {r.word: r[1:] for r in S.telling_words(spark.createDataFrame(given, schema)).collect()}
        want = brute_words(given)
        assert {w: r[:3] for w, r in got.items()} == {w: r[:3] for w, r in want.items()}
        assert all(got[w][3] == (r[3] if r[3] is None else pytest.approx(r[3], abs=1e-6)) for w, r in want.items())
    assert S.telling_words(spark.createDataFrame([], schema)).count() == 0


def test_words_before_moves_counts_all_training_rows(spark):
    tables = data_dir("sf0.001")
    rows = [(utc(r.ts), r.words, r.label) for r in text.training_rows(spark, tables).collect()]
    got = {r.word: (r.posts, r.minutes, r.up_minutes) for r in signals.words_before_moves(spark, tables).collect()}
    assert got == {w: r[:3] for w, r in brute_words(rows).items()} and len(got) > 50
