"""Time expressions against Python arithmetic on random instants, before 1970 too."""

import random
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from tidemark.functions.time import bucket_start, utc_day, width_seconds

EPOCH = datetime(1970, 1, 1)


def test_buckets_and_days(spark):
    rnd = random.Random(3)
    micros = [rnd.randint(-10**15, 4 * 10**15) for _ in range(500)] + [0, -1, 59_999_999, 60_000_000]
    df = spark.createDataFrame([(m,) for m in micros], "us long").select(F.timestamp_micros("us").alias("ts"))
    for width in ("1 minute", "1 hour", "1 day", "30 seconds"):
        w = width_seconds(width) * 1_000_000
        got = [r[0] for r in df.select(bucket_start("ts", width)).collect()]
        want = [EPOCH + timedelta(microseconds=(m // w) * w) for m in micros]
        assert got == want, width
    got_days = [r[0] for r in df.select(utc_day("ts")).collect()]
    assert got_days == [date(1970, 1, 1) + timedelta(days=m // 86_400_000_000) for m in micros]
