"""Archiving quotes as bars: nothing is lost or doubled, also by stops halfway and late quotes."""

import random
from datetime import datetime, timedelta, timezone

import pytest

from tests.compare import rows_of_spark, same_rows
from tidemark.plans import archive
from tidemark.sources.tables import append_table, read_table

START = datetime(2026, 3, 2, tzinfo=timezone.utc)
QUOTES = "quote_id long, ts timestamp, processed_at timestamp, ask_price double, ask_qty double, bid_price double, bid_qty double, symbol string"


def made_up_quotes(first_id, n, minutes, seed):
    rnd = random.Random(seed)
    times = [START + timedelta(seconds=rnd.randrange(60 * minutes)) for _ in range(n)]
    return [(first_id + i, t, t, rnd.choice([1.25, 2.0, 0.1]), 1.0, rnd.choice([1.0, 0.3]), 1.0, rnd.choice(["ZOLUSDX        ", "OTHER   "])) for i, t in enumerate(times)]


@pytest.fixture
def places(spark, tmp_path):
    tables = str(tmp_path / "tables")
    spark.createDataFrame(made_up_quotes(0, 900, 120, 1), QUOTES).write.parquet(f"{tables}/quotes.parquet")
    spark.createDataFrame([], "ts timestamp, avg_ask double, is_up boolean").write.parquet(f"{tables}/trend.parquet")
    return tables, {f"{name}_table": str(tmp_path / name) for name in ("quotes", "trend", "bars")}


def test_a_stop_halfway_loses_and_doubles_nothing(spark, places, monkeypatch):
    tables, where = places
    want = rows_of_spark(archive.archive_old_quotes(spark, tables))

    def stop(*_):
        raise InterruptedError

    for step in ("replace_table", "_finish"):  # before and after the quotes leave their table
        with monkeypatch.context() as patch:
            calls = []
            real = getattr(archive, step)
            # The first call of _finish only looks for earlier runs.
            patch.setattr(archive, step, lambda *a: stop() if step == "replace_table" or calls else calls.append(real(*a)))
            with pytest.raises(InterruptedError):
                archive.archive_old_quotes(spark, tables, **where)
    got = archive.archive_old_quotes(spark, tables, **where)
    assert same_rows(rows_of_spark(got), want) and want
    assert sum(r.quotes for r in got.collect()) + read_table(spark, where["quotes_table"]).count() == 900


def test_late_quotes_join_their_bars(spark, places, tmp_path):
    tables, where = places
    archive.archive_old_quotes(spark, tables, **where)
    late = spark.createDataFrame(made_up_quotes(900, 300, 180, 2), QUOTES)
    append_table(late, where["quotes_table"])
    got = archive.archive_old_quotes(spark, tables, **where)

    at_once = str(tmp_path / "at-once")
    spark.read.parquet(f"{tables}/quotes.parquet").unionByName(late).write.parquet(f"{at_once}/quotes.parquet")
    read_table(spark, where["trend_table"]).write.parquet(f"{at_once}/trend.parquet")
    want = archive.archive_old_quotes(spark, at_once)
    assert rows_of_spark(got, 15) == rows_of_spark(want, 15)
    assert sum(r.quotes for r in got.collect()) + read_table(spark, where["quotes_table"]).count() == 1200
