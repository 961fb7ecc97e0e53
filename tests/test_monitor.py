"""Monitoring: the blocked moving average equals one global window."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tidemark.operators.monitor import delay_series, feed_summary, hard_auc, moving_average


def test_moving_average_fixture_with_blocks(spark):
    df = spark.createDataFrame([(i, float(v) if v is not None else None) for i, v in
                                enumerate([1, 2, 3, None, 5])], "i long, v double")
    for block in (1, 2, 3, 100):
        got = [r["avg_delay"] for r in moving_average(df, F.col("v"), ["i"], 2, block_rows=block).orderBy("i").collect()]
        assert got == [1.0, 1.5, 2.0, 2.5, 4.0], block


def test_blocked_equals_global_window(spark):
    rnd = random.Random(5)
    base = datetime(2024, 1, 1)
    rows = []
    for i in range(500):
        ts = base + timedelta(seconds=rnd.randint(0, 300))  # many equal times
        p = ts + timedelta(milliseconds=rnd.randint(-200, 2000)) if rnd.random() < 0.9 else None
        rows.append((i + 1, ts, p))
    df = spark.createDataFrame(rows, "quote_id long, ts timestamp, processed_at timestamp")
    want = []
    ordered = sorted(rows, key=lambda r: (r[1], r[0]))
    for k, (qid, ts, _) in enumerate(ordered):
        frame = [(p - t).total_seconds() for _, t, p in ordered[max(0, k - 90): k + 1] if p is not None]
        want.append((qid, ts, sum(frame) / len(frame) if frame else None))
    for block in (37, 90, 1000):
        got = [(r[0], r[1], r[2]) for r in delay_series(df, "ts", "quote_id", 90, block_rows=block).collect()]
        assert [g[:2] for g in got] == [w[:2] for w in want]
        assert all((a is None and b is None) or abs(a - b) < 1e-9 for (_, _, a), (_, _, b) in zip(got, want))


def test_feed_summary_peak_is_earliest(spark):
    base = datetime(2024, 1, 1)
    ts = [base, base, base + timedelta(minutes=2), base + timedelta(minutes=2), base + timedelta(minutes=5)]
    df = spark.createDataFrame([(t, None) for t in ts], "ts timestamp, processed_at timestamp")
    r = feed_summary(df, "ts").first()
    assert (r["minutes"], r["mean_per_minute"], r["peak_per_minute"], r["peak_minute"], r["mean_delay_s"]) == \
        (3, 5 / 3, 2, base, None)


def test_hard_auc(spark):
    rows = [(1, True)] * 3 + [(1, False)] + [(0, True)] * 2 + [(0, False)] * 2
    df = spark.createDataFrame(rows, "label int, prediction boolean")
    assert hard_auc(df).first()["auc"] == 0.625
    const = spark.createDataFrame([(1, True), (0, True)], "label int, prediction boolean")
    assert hard_auc(const).first()["auc"] == 0.5
    one_class = spark.createDataFrame([(1, True)], "label int, prediction boolean")
    assert hard_auc(one_class).first()["auc"] is None


def test_quote_feed_lag_against_brute_force(spark):
    import json

    from tests.conftest import data_dir
    from tidemark.plans.monitor import quote_feed_lag

    d = data_dir("odd")
    seen = {}
    for r in spark.read.parquet(f"{d}/quote_feed.parquet").collect():
        try:
            m = json.loads(bytes(r["value"]).decode("utf-8"))
            ts = float(m["timestamp"])
            prices = [float(m[k]) for k in ("a", "A", "b", "B")]
            assert isinstance(m["s"], str) and all(abs(p) < float("inf") for p in prices)
        except Exception:
            continue
        seen[(r["topic"], r["feed_part"], r["feed_offset"])] = (ts, r["sent_at"].replace(tzinfo=None).timestamp()
                                                                 if r["sent_at"].tzinfo else r["sent_at"].timestamp())
    want = {}
    for ts, sent in seen.values():
        minute = int(ts // 60) * 60
        want.setdefault(minute, []).append(sent - ts)
    got = {int(r["minute"].timestamp()): (r["messages"], r["max_lag_s"]) for r in quote_feed_lag(spark, d).collect()}
    assert set(got) == set(want)
    for m, lags in want.items():
        assert got[m][0] == len(lags) and abs(got[m][1] - max(lags)) < 1e-3


def test_post_feed_lag_against_brute_force(spark):
    import json

    from tests.conftest import data_dir
    from tidemark.plans.monitor import post_feed_lag

    d = data_dir("odd")
    seen = {}
    for r in spark.read.parquet(f"{d}/post_feed.parquet").collect():
        try:
            m = json.loads(bytes(r["value"]).decode("utf-8"))
            assert isinstance(m, dict) and isinstance(m["text"], str) and str(m["timestamp_ms"]).isdigit()
            rcv = float(m["receivedat"])
        except Exception:
            continue
        seen[(r["topic"], r["feed_part"], r["feed_offset"])] = (rcv, r["sent_at"].timestamp())
    want = {}
    for rcv, sent in seen.values():
        want.setdefault(int(rcv // 60) * 60, []).append(sent - rcv)
    got = {int(r["minute"].timestamp()): (r["messages"], r["max_lag_s"]) for r in post_feed_lag(spark, d).collect()}
    assert set(got) == set(want)
    for m, lags in want.items():
        assert got[m][0] == len(lags) and abs(got[m][1] - max(lags)) < 1e-3


def test_chart_series_come_back_in_time_order(spark):
    from tests.conftest import data_dir
    from tidemark.plans import monitor as plans

    d = data_dir("odd")
    for fn, keys in ((plans.quote_rate_series, ("minute",)), (plans.post_rate_series, ("minute",)),
                     (plans.quote_delay_series, ("ts", "quote_id")),
                     (plans.post_delay_series, ("received_at", "post_id")),
                     (plans.quote_feed_lag, ("minute",))):
        rows = fn(spark, d).collect()
        order = [tuple(r[k] for k in keys) for r in rows]
        assert len(rows) > 1 and order == sorted(order), fn.__name__
