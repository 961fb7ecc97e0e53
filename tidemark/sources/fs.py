"""Small metadata operations on the cluster file system (Hadoop FileSystem API).

These touch names only (exists, list, rename, note names); data always moves
through Spark readers and writers.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def list_dir_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p) or not fs.getFileStatus(p).isDirectory():
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def list_visible_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of ``path`` that readers see (not ``_`` or ``.``)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p) or not fs.getFileStatus(p).isDirectory():
        return []
    names = (s.getPath().getName() for s in fs.listStatus(p))
    return sorted(n for n in names if not n.startswith(("_", ".")))


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Atomically move ``src`` to a new name ``dst``; False if ``dst`` exists."""
    fs, s = _fs_and_path(spark, src)
    _, d = _fs_and_path(spark, dst)
    if fs.exists(d):
        return False
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    return bool(fs.rename(s, d))


def plain_path(spark: SparkSession, path: str) -> str:
    """``path`` as an absolute path without its scheme and host."""
    fs, p = _fs_and_path(spark, path)
    return fs.makeQualified(p).toUri().getPath()


def write_names(spark: SparkSession, path: str, names: list[str]) -> None:
    """Write a new small file with one name per line."""
    fs, p = _fs_and_path(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray("\n".join(names).encode()))
    finally:
        out.close()


def read_names(spark: SparkSession, path: str) -> list[str]:
    """What ``write_names`` wrote; none when there is no such file."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    data = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(data, "UTF-8").splitlines()
    finally:
        data.close()


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a staging folder that this run created itself."""
    fs, p = _fs_and_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
