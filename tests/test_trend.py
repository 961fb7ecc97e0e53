"""Trend: fixture cases, incremental refreshes, timer replay against a tick loop."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tidemark.operators import trend as T
from tidemark.plans.trend import refresh_trend_job
from tidemark.schemas import QUOTES, TREND
from tidemark.sources.tables import create_table, read_table

BASE = datetime(2024, 1, 1)


def at(m, s=0, us=0):
    return BASE + timedelta(minutes=m, seconds=s, microseconds=us)


FIXTURE = [
    (at(0, 0), 100.0), (at(0, 59, 999999), 102.0), (at(1, 0), 103.0), (at(2, 10), 102.0), (at(2, 50), 104.0),
    (at(3, 30), 99.0), (at(5, 5), 110.0), (at(6, 5), 111.0), (at(7, 10), 90.0),
]


def quotes_df(spark, rows, symbol="ZOLUSDX        "):
    data = [(i + 1, ts, vis, p, 1.0, p - 0.01, 1.0, symbol) for i, (ts, p, vis) in enumerate(rows)]
    return spark.createDataFrame(data, QUOTES)


def fixture_quotes(spark):
    return quotes_df(spark, [(ts, p, None) for ts, p in FIXTURE])


def as_dict(df):
    return {r["ts"]: (r["avg_ask"], r["is_up"]) for r in df.collect()}


def test_minute_trend_fixture(spark):
    got = as_dict(T.minute_trend(T.symbol_rows(fixture_quotes(spark), "ZOLUSDX")))
    assert got == {at(0): (101.0, True), at(1): (103.0, True), at(2): (103.0, False),
                   at(5): (110.0, True), at(6): (111.0, False)}


def test_refreshes_append_in_steps(spark, scratch_dir):
    loc = f"{scratch_dir}/trend"
    create_table(spark.createDataFrame([], TREND), loc)
    q = fixture_quotes(spark)
    steps = [(at(2, 30), {at(0)}), (at(7, 30), {at(1), at(2), at(5)}), (at(7, 30), set()), (at(8), {at(6)})]
    for as_of, want in steps:
        got = {r["ts"] for r in refresh_trend_job(spark, q, loc, "ZOLUSDX", as_of).collect()}
        assert got == want, as_of
    final = as_dict(read_table(spark, loc))
    assert final[at(2)] == (103.0, False) and final[at(6)] == (111.0, False)
    # A late quote for an already written minute changes nothing.
    late = q.unionByName(quotes_df(spark, [(at(2, 30), 500.0, None)]).withColumn("quote_id", F.lit(99).cast("long")))
    assert refresh_trend_job(spark, late, loc, "ZOLUSDX", at(8)).count() == 0


def test_incremental_equals_one_full_run(spark, scratch_dir):
    rnd = random.Random(3)
    rows = [(at(m, rnd.randint(0, 59)), float(rnd.choice([100, 101, 102])), None)
            for m in range(60) if rnd.random() < 0.8 for _ in range(rnd.randint(1, 3))]
    q = quotes_df(spark, rows)
    step_loc, full_loc = f"{scratch_dir}/steps", f"{scratch_dir}/full"
    for loc in (step_loc, full_loc):
        create_table(spark.createDataFrame([], TREND), loc)
    for m in range(5, 65, 7):
        refresh_trend_job(spark, q, step_loc, "ZOLUSDX", at(m, 30))
    refresh_trend_job(spark, q, full_loc, "ZOLUSDX", at(61, 30))
    assert as_dict(read_table(spark, step_loc)) == as_dict(read_table(spark, full_loc))


def _tick_loop(rows, mark):
    """Brute force: run a refresh at every whole minute over visible quotes."""
    minute = lambda t: t.replace(second=0, microsecond=0)
    vis = [(ts, p, v if v is not None else ts) for ts, p, v in rows]
    last = max(v for _, _, v in vis)
    t = (minute(mark) + timedelta(minutes=1)) if mark else minute(min(v for _, _, v in vis))
    end = minute(last) + timedelta(minutes=1)
    out = {}
    while t <= end:
        seen = [(ts, p) for ts, p, v in vis if v < t and ts < t and (mark is None or ts >= mark + timedelta(minutes=1))]
        by_min = {}
        for ts, p in seen:
            by_min.setdefault(minute(ts), []).append(p)
        new = {}
        for m, ps in by_min.items():
            nxt = by_min.get(m + timedelta(minutes=1))
            if nxt:
                from decimal import Decimal
                a = sum(Decimal(repr(x)) for x in ps) * len(nxt)
                b = sum(Decimal(repr(x)) for x in nxt) * len(ps)
                new[m] = (sum(ps) / len(ps), b >= a)
        for m, v in new.items():
            out[m] = v
        if new:
            mark = max(new)
        t += timedelta(minutes=1)
    return out


def test_timer_replay_matches_tick_loop(spark):
    rnd = random.Random(11)
    rows = []
    for m in range(40):
        if rnd.random() < 0.25:
            continue
        for _ in range(rnd.randint(1, 4)):
            ts = at(m, rnd.randint(0, 59), rnd.randint(0, 999999))
            lag = rnd.choice([0.2, 0.5, 3, 30, 95, 200, -2]) if rnd.random() < 0.9 else None
            rows.append((ts, float(rnd.choice([100, 100.5, 101])), None if lag is None else ts + timedelta(seconds=lag)))
    mark = at(3)
    trend = spark.createDataFrame([(mark, 1.0, True)], TREND)
    got = as_dict(T.timer_replay_rows(T.symbol_rows(quotes_df(spark, rows), "ZOLUSDX"), trend))
    want = _tick_loop(rows, mark)
    assert set(got) == set(want)
    for m in want:
        assert abs(got[m][0] - want[m][0]) < 1e-9 and got[m][1] == want[m][1], m


def test_symbol_match_is_exact_after_trailing_spaces(spark):
    q = quotes_df(spark, [(at(0), 1.0, None)], symbol="ZOLUSDX  ").unionByName(
        quotes_df(spark, [(at(0), 2.0, None)], symbol=" ZOLUSDX")).unionByName(
        quotes_df(spark, [(at(0), 3.0, None)], symbol="zolusdx")).unionByName(
        quotes_df(spark, [(at(0), 4.0, None)], symbol="ZOLUSDXX"))
    assert [r["ask_price"] for r in T.symbol_rows(q, "ZOLUSDX").collect()] == [1.0]


def test_append_new_trend_rows_rerun_appends_nothing(spark, scratch_dir):
    from tests.conftest import data_dir
    from tidemark.plans.trend import append_new_trend_rows_job

    d = data_dir("sf0.01")
    loc = f"{scratch_dir}/trend"
    stored = spark.read.parquet(f"{d}/trend.parquet")
    create_table(stored, loc)
    quotes = spark.read.parquet(f"{d}/quotes.parquet")
    first = append_new_trend_rows_job(spark, quotes, loc).count()
    assert first > 0
    assert append_new_trend_rows_job(spark, quotes, loc).count() == 0
    table = read_table(spark, loc)
    assert table.count() == stored.count() + first
    assert stored.exceptAll(table).count() == 0


def test_no_symbols_selects_nothing(spark):
    assert T.symbol_rows(fixture_quotes(spark), []).count() == 0


def test_later_minimum_across_chunks(spark):
    rnd = random.Random(9)
    minutes = sorted(rnd.sample(range(0, 4 * 1440), 300))
    rows = [(at(m), rnd.randint(0, 1000)) for m in minutes]
    df = spark.createDataFrame(rows, "minute timestamp, tick long")
    for chunk in ("1 day", "1 hour", "10 minutes"):
        got = {r["minute"]: r["later"] for r in T.with_later_minimum(df, "minute", "tick", "later", chunk).collect()}
        for i, (m, _) in enumerate(rows):
            rest = [t for _, t in rows[i + 1:]]
            assert got[m] == (min(rest) if rest else None), (chunk, m)


def test_refresh_by_symbol_steps_equal_one_run(spark):
    from pyspark.sql import types as Ty

    rnd = random.Random(21)
    rows = []
    for sym in ("AAA", "BBB", "CCC"):
        for m in range(50):
            if rnd.random() < 0.75:
                for _ in range(rnd.randint(1, 3)):
                    rows.append((at(m, rnd.randint(0, 59)), float(rnd.choice([10, 11, 12])), sym))
    q = spark.createDataFrame(rows, "ts timestamp, ask_price double, symbol string")
    schema = Ty.StructType([Ty.StructField("symbol", Ty.StringType())] + TREND.fields)
    # One symbol already has stored rows up to minute 9.
    stored = T.minute_trend(q.filter("symbol = 'BBB' AND ts < '2024-01-01 00:10:00'"), by=("symbol",))
    trend = spark.createDataFrame(stored.select("symbol", "ts", "avg_ask", "is_up").collect(), schema)
    grown = trend
    for m in range(5, 60, 9):
        grown = grown.unionByName(T.refresh_rows(q, grown, at(m, 30), by=("symbol",)).select(*schema.names))
        grown = spark.createDataFrame(grown.collect(), schema)
    once = trend.unionByName(T.refresh_rows(q, trend, at(59, 30), by=("symbol",)).select(*schema.names))
    key = lambda df: sorted((r["symbol"], r["ts"], r["avg_ask"], r["is_up"]) for r in df.collect())
    assert key(grown) == key(once)
    # Each symbol continues from its own mark: BBB adds nothing at or before its mark.
    added = T.refresh_rows(q, trend, at(59, 30), by=("symbol",))
    mark = trend.agg(F.max("ts")).first()[0]
    assert added.filter(F.col("symbol") == "BBB").filter(F.col("ts") <= mark).count() == 0
    assert added.filter(F.col("symbol") == "BBB").count() > 0
    assert added.filter("symbol = 'AAA' AND ts < '2024-01-01 00:10:00'").count() > 0


def test_any_finite_price_gives_trend_rows(spark):
    from tidemark.operators.trend import minute_trend

    prices = [1.1, 1e21, 1e300, 1e300, 2.0, 2.0]
    rows = [(f"2026-03-02 00:0{i}:05", p) for i, p in enumerate(prices)]
    quotes = spark.createDataFrame(rows, "ts string, ask_price double").selectExpr("cast(ts as timestamp) ts", "ask_price")
    got = minute_trend(quotes).orderBy("ts").collect()
    assert [(r.avg_ask, r.is_up) for r in got] == [(1.1, True), (1e21, True), (1e300, True), (1e300, False), (2.0, True)]


def test_large_prices_are_compared_exactly(spark):
    from decimal import Decimal
    from fractions import Fraction

    from tidemark.operators.trend import minute_trend

    rnd = random.Random(8)
    choices = [1.0, 0.1, 1e16, 1e10, 12345678901.25, 3e27, 9999999999.5, 1e16 + 2]
    minutes = [[1.0, 1.0, 1e16], [1e16, 1.0, 1.0], [1.0, 1.0, 1e16]]
    for _ in range(150):
        last = minutes[-1]
        minutes.append(rnd.sample(last, len(last)) * rnd.choice([1, 2]) if rnd.random() < 0.4 and len(last) < 9 else [rnd.choice(choices) for _ in range(rnd.randrange(1, 5))])
    rows = [(at(m), p) for m, prices in enumerate(minutes) for p in prices]
    got = minute_trend(spark.createDataFrame(rows, "ts timestamp, ask_price double").repartition(3)).orderBy("ts").collect()
    means = [sum(Fraction(Decimal(repr(p))) for p in prices) / len(prices) for prices in minutes]
    assert [r.is_up for r in got] == [b >= a for a, b in zip(means, means[1:])]
    assert all(abs(r.avg_ask / float(m) - 1) < 1e-12 for r, m in zip(got, means))
