"""Dense surrogate ids in a global order, and processing-time stamps.

``assign_row_ids`` numbers rows 0..n-1 in ``order_by`` order without a
single-task window: rows are range-partitioned on the (unique) order key and
sorted inside each partition, each row takes its index inside its partition,
and each partition adds the row count of the partitions before it.  The
per-partition counts are one row per partition, so broadcasting them is safe
at any data size.  Range bounds come from a sample, so a dense stretch of keys
(a burst) is split over several partitions instead of landing in one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.time import seconds_between
from tidemark.session import cut_lineage

_LOCAL_BITS = 33


def row_index(df: DataFrame, order_by: list[str], index_col: str = "row_index",
              partitions: int | None = None) -> DataFrame:
    """Add ``index_col`` = 0-based position of each row in ``order_by`` order.

    ``order_by`` must identify rows uniquely for the numbering to be stable.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    stamped = (
        df.repartitionByRange(n, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    # Fix the partition layout and the per-partition positions once, in the
    # shared checkpoint folder, so both uses below see the same rows.
    stamped = cut_lineage(stamped)
    pid = F.shiftright("_mid", _LOCAL_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = stamped.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return (
        stamped.join(F.broadcast(offsets), pid == F.col("_pid"))
        .withColumn(index_col, F.col("_before") + local)
        .drop("_mid", "_pid", "_before")
    )


def assign_row_ids(df: DataFrame, order_by: list[str], id_col: str, start: int = 1) -> DataFrame:
    """Consecutive ids ``start, start + 1, ...`` in ``order_by`` order."""
    return (
        row_index(df, order_by, "_ix")
        .withColumn(id_col, F.col("_ix") + F.lit(start))
        .drop("_ix")
    )


def stamp_processed(df: DataFrame, clock: Column | None = None, event_col: str = "ts") -> DataFrame:
    """Add ``processed_at`` from ``clock`` (default: the query's current time)
    and ``delay_s`` = processed_at - event time in seconds."""
    stamp = F.current_timestamp() if clock is None else clock
    return df.withColumn("processed_at", stamp).withColumn(
        "delay_s", seconds_between("processed_at", event_col)
    )
