"""Connected components of an edge table, and of links inside one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import new_workspace


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the session's shared checkpoint folder and read back."""
    path = new_workspace(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns (node, component): each node of ``edges`` (a, b) with the smallest node it reaches.

    Every round hangs all larger neighbours of a node on its smallest neighbour,
    then all smaller ones; the edges stay as many at most and become stars in a
    few rounds, however long the chains.  Nodes that are their own component's
    smallest are left out.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        edges = edges.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
        edges = stored(edges.select("e.*").where("a <> b").distinct(), "edges")
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if before == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def local_components(n: int, groups: np.ndarray, members: np.ndarray) -> np.ndarray:
    """Smallest member that each of n members reaches through shared groups (numbered from 0)."""
    label = np.arange(n)
    while len(groups):
        least = np.full(int(groups.max()) + 1, n)
        np.minimum.at(least, groups, label[members])
        new = label.copy()
        np.minimum.at(new, members, least[groups])
        new = new[new]
        if (new == label).all():
            break
        label = new
    return label
