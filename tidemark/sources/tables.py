"""Tables: Parquet folders that grow by appends and change by new snapshots.

Layout of a table folder ``loc``::

    loc/snapshot=000000/<segment>/part-*.parquet    first image, then appends
    loc/snapshot=000001/...                          a replacement image
    loc/snapshot=000001/_replaced                    the segments it stands for

An append adds a new segment folder.  A replacement writes a new snapshot and
names the segments it was made from; reads leave out those and take all others,
whichever snapshot they lie in.  So rows appended while a replacement runs stay
in the table.  Hidden ``_`` and ``.`` names are skipped, and nothing is ever
deleted.

A plain Parquet file or folder without snapshots (such as a delivered extract)
reads as it is.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.time import ts_literal, utc_day
from tidemark.sources import fs

SNAPSHOT_PREFIX = "snapshot="
REPLACED = "_replaced"


def _segment_name(tag: str = "append") -> str:
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{tag}-{stamp}-{uuid.uuid4().hex[:8]}"


def _snapshots(spark: SparkSession, loc: str) -> list[str]:
    return [n for n in fs.list_dir_names(spark, loc) if n.startswith(SNAPSHOT_PREFIX)]


def current_snapshot(spark: SparkSession, loc: str) -> str | None:
    """Path of the newest snapshot folder of a table, or None."""
    snaps = _snapshots(spark, loc)
    return f"{loc}/{max(snaps)}" if snaps else None


def segments(spark: SparkSession, loc: str) -> list[str]:
    """The segments that make up a table now, as ``snapshot=.../name``."""
    found, replaced = [], set()
    for snap in _snapshots(spark, loc):
        found += [f"{snap}/{n}" for n in fs.list_dir_names(spark, f"{loc}/{snap}") if not n.startswith(("_", "."))]
        replaced.update(fs.read_names(spark, f"{loc}/{snap}/{REPLACED}"))
    return [s for s in found if s not in replaced]


def read_segments(spark: SparkSession, loc: str, names: list[str]) -> DataFrame:
    """Rows of the given segments of a table."""
    return spark.read.option("recursiveFileLookup", "true").parquet(*(f"{loc}/{n}" for n in names))


def _segments_read(df: DataFrame, loc: str) -> set[str]:
    """The segments of the table at ``loc`` whose files ``df`` reads."""
    root = fs.plain_path(df.sparkSession, loc).rstrip("/") + "/"
    paths = (unquote(urlsplit(f).path) for f in df.inputFiles())
    return {"/".join(p[len(root):].split("/")[:2]) for p in paths if p.startswith(root + SNAPSHOT_PREFIX)}


def _writable_snapshot(spark: SparkSession, loc: str) -> str:
    """The snapshot new segments go to; refuses a plain Parquet location,
    whose files a snapshot would hide from readers."""
    snap = current_snapshot(spark, loc)
    if snap is not None:
        return snap
    if fs.exists(spark, loc) and (not fs.is_dir(spark, loc) or fs.list_visible_names(spark, loc)):
        raise ValueError(f"{loc} holds data but is not a table; copy it with create_table first")
    return f"{loc}/{SNAPSHOT_PREFIX}{0:06d}"


def read_table(spark: SparkSession, loc: str, schema: T.StructType | None = None) -> DataFrame:
    """Read the current image of a table (or a plain Parquet location)."""
    snaps = _snapshots(spark, loc)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if not snaps:
        return reader.parquet(loc)
    live = snaps if len(snaps) == 1 else segments(spark, loc)
    return reader.option("recursiveFileLookup", "true").parquet(*(f"{loc}/{n}" for n in live))


def create_table(df: DataFrame, loc: str) -> str:
    """Write ``df`` as the first snapshot of a new table at ``loc``."""
    spark = df.sparkSession
    if current_snapshot(spark, loc) is not None:
        raise FileExistsError(f"table already exists at {loc}")
    target = f"{_writable_snapshot(spark, loc)}/{_segment_name('base')}"
    df.write.mode("errorifexists").parquet(target)
    return target


def append_table(df: DataFrame, loc: str) -> str:
    """Append rows (by column name) as a new segment of the current snapshot."""
    spark = df.sparkSession
    snap = current_snapshot(spark, loc)
    if snap is None:
        return create_table(df, loc)
    existing = read_table(spark, loc).columns
    target = f"{snap}/{_segment_name()}"
    df.select(*existing).write.mode("errorifexists").parquet(target)
    return target


def was_committed(spark: SparkSession, loc: str, segment: str) -> bool:
    """Whether the table ever got a segment of this name, in any snapshot."""
    return any(fs.exists(spark, f"{loc}/{snap}/{segment}") for snap in _snapshots(spark, loc))


def commit_segment_once(df: DataFrame, loc: str, segment: str) -> bool:
    """Write ``df`` as segment ``segment`` of ``loc`` unless it was committed before.

    The rows go to a hidden staging folder first and are then renamed into
    place, so a segment is either absent or complete.  Returns False when the
    segment already existed (a replayed micro-batch), in this snapshot or an
    earlier one, in which case nothing is written.  This makes micro-batch
    writes idempotent, also across replacements.
    """
    spark = df.sparkSession
    target = f"{_writable_snapshot(spark, loc)}/{segment}"
    if was_committed(spark, loc, segment):
        return False
    staging = f"{loc}/_staging-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(staging)
    if not fs.rename(spark, staging, target):
        fs.remove_own(spark, staging)
        return False
    return True


def replace_table(df: DataFrame, loc: str, segment: str | None = None) -> str:
    """Put ``df`` in the place of the table's segments as a new snapshot.

    ``df`` may read from the same table.  It then replaces the segments it
    reads; any appended since stay.  Otherwise it replaces all there are at the
    start.  Of two replacements of the same segments, the later one fails.
    ``segment`` names the new rows, for ``was_committed``.
    """
    spark = df.sparkSession
    snap = current_snapshot(spark, loc)
    n = 0 if snap is None else int(snap.rsplit(SNAPSHOT_PREFIX, 1)[1]) + 1
    live = segments(spark, loc)
    replaced = _segments_read(df, loc) or set(live)
    if not replaced.issubset(live):
        raise RuntimeError(f"concurrent replacement of {loc}")
    staging = f"{loc}/_staging-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(f"{staging}/{segment or _segment_name('base')}")
    if replaced:
        fs.write_names(spark, f"{staging}/{REPLACED}", sorted(replaced))
    target = f"{loc}/{SNAPSHOT_PREFIX}{n:06d}"
    if not fs.rename(spark, staging, target):
        fs.remove_own(spark, staging)
        raise RuntimeError(f"concurrent replacement of {loc}")
    return target


def time_range(df: DataFrame, column: str, start=None, end=None) -> DataFrame:
    """Rows with ``start <= column <= end``; a missing bound is open.

    Bounds are literals, so the predicate reaches the Parquet scan.
    """
    cond: Column | None = None
    if start is not None:
        cond = F.col(column) >= ts_literal(start)
    if end is not None:
        c = F.col(column) <= ts_literal(end)
        cond = c if cond is None else cond & c
    return df if cond is None else df.filter(cond)


def write_by_day(df: DataFrame, path: str, ts: str = "ts", day: str = "day",
                 partitions: int | None = None) -> str:
    """Write rows to a new folder split by the UTC day of ``ts``.

    Rows are range-partitioned on ``ts`` first: each task holds a contiguous,
    sampled-to-balance time range, so it writes files for one or two days and
    a busy day is spread over many tasks instead of landing in one.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    out = df.repartitionByRange(n, ts).withColumn(day, utc_day(ts))
    out.write.mode("errorifexists").partitionBy(day).parquet(path)
    return path


def read_by_day(spark: SparkSession, path: str, ts: str = "ts", start=None, end=None,
                day: str = "day", schema: T.StructType | None = None) -> DataFrame:
    """Read a day-split folder; bounds on ``ts`` also prune whole day folders.

    Pass ``schema`` (with the ``day`` column) to read a folder that may hold
    no rows at all.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    df = reader.parquet(path)
    if start is not None:
        df = df.filter(F.col(day) >= utc_day(ts_literal(start)))
    if end is not None:
        df = df.filter(F.col(day) <= utc_day(ts_literal(end)))
    return time_range(df, ts, start, end)


def compact_table(spark: SparkSession, loc: str, rows_per_file: int = 5_000_000) -> str:
    """Rewrite the current image of a table as a new snapshot in files of about
    ``rows_per_file`` rows (streaming appends leave one small segment per
    micro-batch).  Jobs may go on appending meanwhile.
    """
    current = read_table(spark, loc)
    n = current.count()
    files = max(1, -(-n // rows_per_file))
    return replace_table(current.repartition(files), loc)
