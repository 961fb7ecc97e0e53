"""Relational tables over JDBC, for deployments that keep quotes, posts and
the trend in a database.

Reads are split into ``num_partitions`` ranges of a numeric or time column so
executors read in parallel (a plain JDBC read is one task), and filters on
the returned DataFrame are sent to the database.  Appends go through Spark's
JDBC writer in batches; they are at-least-once, so pair them with a unique key
in the database (the trend table's minute) when a job may be retried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                    partition_column: str | None = None, lower_bound=None, upper_bound=None,
                    num_partitions: int | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Read a database table, split on ``partition_column`` when given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table) \
        .option("fetchsize", str(fetch_size))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs lower_bound, upper_bound and num_partitions")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return reader.load()


def append_jdbc_table(df: DataFrame, url: str, table: str, properties: dict | None = None,
                      batch_size: int = 10_000, num_partitions: int | None = None) -> None:
    """Append rows to a database table by column name."""
    writer = df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table) \
        .option("batchsize", str(batch_size))
    if num_partitions:
        writer = writer.option("numPartitions", str(num_partitions))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
