"""Every job runs on empty tables (same schemas, no rows) without failing."""

import inspect

import pytest

from tests.conftest import data_dir
from tidemark.__main__ import jobs

TABLES = ("quotes", "posts", "trend", "quote_feed", "post_feed")


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for t in TABLES:
        spark.read.parquet(f"{data_dir('sf0.001')}/{t}.parquet").limit(0).coalesce(1) \
            .write.parquet(f"{folder}/{t}.parquet")
    return folder


def runnable():
    out = []
    for name, fn in sorted(jobs().items()):
        params = list(inspect.signature(fn).parameters.values())[2:]
        if all(p.default is not inspect.Parameter.empty for p in params):
            out.append(name)
    return out


@pytest.mark.parametrize("name", runnable())
def test_job_runs_on_empty_tables(spark, empty_dir, name):
    df = jobs()[name](spark, empty_dir)
    df.write.format("noop").mode("overwrite").save()
