"""Physical plans: hash joins for labels, partitioned windows, pushed filters."""

import re

from tests.conftest import data_dir
from tidemark.plans import monitor, trend


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_labels_use_a_hash_join_not_a_nested_loop(spark):
    for fn in (trend.label_posts, trend.label_posts_current):
        p = plan_of(fn(spark, data_dir("sf0.01")))
        assert "NestedLoopJoin" not in p and "CartesianProduct" not in p
        assert "BroadcastHashJoin" in p or "SortMergeJoin" in p or "ShuffledHashJoin" in p


def test_moving_average_windows_are_partitioned_by_block(spark):
    p = plan_of(monitor.quote_delay_series(spark, data_dir("sf0.01")))
    windows = re.findall(r"Window \[(.*?)\], \[(.*?)\], \[(.*?)\]", p)
    averages = [w for w in windows if "avg(" in w[0]]
    assert averages and all("_blk" in w[1] for w in averages)
    # The only unpartitioned window numbers partitions (one row per partition).
    for w in windows:
        if not w[1].strip():
            assert "_pid" in w[2]


def test_minute_trend_scans_quotes_once(spark):
    p = plan_of(trend.minute_trend(spark, data_dir("sf0.01")))
    assert p.count("FileScan parquet") == 1
    assert "SortMergeJoin" not in p and "BroadcastHashJoin" not in p
