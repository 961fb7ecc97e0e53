"""Shared plumbing for the named jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources.feeds import read_feed
from tidemark.sources.tables import read_table


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table of a tables folder."""
    return read_table(spark, table_path(tables_dir, name))


def feed(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One landed feed of a tables folder."""
    return read_feed(spark, table_path(tables_dir, name))
