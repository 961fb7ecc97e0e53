"""Near-duplicate vectors by an epsilon grid order join.

Vectors of unit length whose cosine reaches a threshold lie within a distance
epsilon of each other.  The leading principal axes get a grid of cells that wide.
Vectors are sorted by label and cell and cut into blocks of bounded size, each
with the box it fills.  Two blocks are compared only if their boxes come within
epsilon on every axis; inside a task, both are halved again and again, and halves
that are provably too far apart are skipped.  What is left is compared exactly.

Equal vectors need no special case: a large group of near copies fills blocks of
its own, and its links are counted in the tasks, never listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components, local_components, stored

BLOCK_ROWS = 1024
AXES = 6
_BLOCKS = "label string, block long, cell_low int, cell_high int, low array<double>, high array<double>, ids binary, rows binary, width int"


def unit_vectors(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # squares of tiny or huge numbers stay finite
    return rows / np.sqrt((rows**2).sum(axis=1, keepdims=True))


def principal_axes(valid: DataFrame, axes: int) -> dict[int, np.ndarray]:
    """Leading principal axes of all unit vectors, for each vector length; partial sums come from the tasks."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, list] = {}
        for batch in batches:
            sizes = batch.column(0).value_lengths().to_numpy()
            for width in np.unique(sizes).tolist():
                rows = unit_vectors(batch.column(0).filter(pa.array(sizes == width)))
                old = total.get(width, [0, 0.0, 0.0])
                total[width] = [old[0] + len(rows), old[1] + rows.sum(axis=0), old[2] + rows.T @ rows]
        for width, (n, first, second) in total.items():
            yield pa.RecordBatch.from_pydict({"width": [width], "n": [n], "first": [first.tolist()], "second": [second.ravel().tolist()]})

    parts = valid.select("vector").mapInArrow(sums, "width long, n long, first array<double>, second array<double>")
    found: dict[int, list] = {}
    # Written first, so that all tasks add up their rows at once; the driver then reads one task's sums at a time.
    for r in stored(parts, "axes").toLocalIterator():
        old = found.get(r["width"], [0, 0.0, 0.0])
        found[r["width"]] = [old[0] + r["n"], old[1] + np.array(r["first"]), old[2] + np.array(r["second"]).reshape(r["width"], -1)]
    return {w: np.linalg.eigh(second / n - np.outer(first / n, first / n))[1][:, ::-1][:, :axes] for w, (n, first, second) in found.items()}


def near(a: np.ndarray, b: np.ndarray, at: np.ndarray, bt: np.ndarray, i: int, j: int, epsilon: float, least: int = 128) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Pieces of two sorted blocks that may hold links, as (first row, first row, rows, rows)."""
    gap = np.maximum(at.min(axis=0) - bt.max(axis=0), bt.min(axis=0) - at.max(axis=0))
    if (gap > epsilon).any():
        return
    if len(a) <= least and len(b) <= least:
        yield i, j, a, b
        return
    m, n = (len(a) + 1) // 2, (len(b) + 1) // 2
    for x, y in ((slice(0, m), 0), (slice(m, None), m)) if len(a) > least else ((slice(None), 0),):
        for z, w in ((slice(0, n), 0), (slice(n, None), n)) if len(b) > least else ((slice(None), 0),):
            yield from near(a[x], b[z], at[x], bt[z], i + y, j + w, epsilon, least)


def similar_vectors(rows: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label", cosine: float = 0.98) -> DataFrame:
    """Columns (vec_id, n_links, component_id, kept), one row per input row.

    Vectors link when their labels are equal and their cosine, in double
    precision, is at least ``cosine`` (above 0).  Those that are null, empty or
    zero, hold null or non-finite components, or have no label link with nothing;
    nor do vectors of different length.  ``component_id`` is the smallest id
    reachable over links and ``kept`` marks the rows that carry it.  Repeated ids
    are rows of their own.
    """
    rows = rows.select(F.col(vec_id).alias("id"), F.col(label).cast("string").alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    valid = rows.where(usable)
    axes, epsilon = principal_axes(valid, AXES), float(np.sqrt(2 - 2 * cosine)) + 1e-9

    @F.arrow_udf("array<int>")
    def cells(vectors: pa.Array) -> pa.Array:
        out, sizes = [None] * len(vectors), vectors.value_lengths().to_numpy()
        for width in np.unique(sizes).tolist():
            own = np.flatnonzero(sizes == width)
            for i, cell in zip(own.tolist(), np.floor(unit_vectors(vectors.take(pa.array(own))) @ axes[width] / epsilon).astype(np.int32), strict=True):
                out[i] = cell
        return pa.array(out, pa.list_(pa.int32()))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Consecutive vectors of one label and length, at most BLOCK_ROWS at a time."""
        number, names, ids, held = TaskContext.get().partitionId() << 32, None, [], []

        def block() -> dict:
            nonlocal number
            number += 1
            flat = np.array(held)
            place = unit_vectors(pa.array(held, pa.list_(pa.float64()))) @ axes[len(held[0])]
            return {"label": names[0], "block": number, "cell_low": int(np.floor(place[:, 0].min() / epsilon)), "cell_high": int(np.floor(place[:, 0].max() / epsilon)),
                    "low": place.min(axis=0).tolist(), "high": place.max(axis=0).tolist(), "ids": np.array(ids, np.int64).tobytes(), "rows": flat.tobytes(), "width": len(held[0])}

        for batch in batches:
            out = []
            for i, name, row in zip(batch["id"].to_pylist(), batch["label"].to_pylist(), batch["vector"], strict=True):
                row = row.values.to_numpy(zero_copy_only=False)
                if held and (names != (name, len(row)) or len(held) == BLOCK_ROWS):
                    out.append(block())
                    ids, held = [], []
                names = (name, len(row))
                ids.append(i)
                held.append(row)
            if out:
                yield pa.RecordBatch.from_pylist(out, schema)
        if held:
            yield pa.RecordBatch.from_pylist([block()], schema)

    floats = pa.list_(pa.float64())
    schema = pa.schema([("label", pa.string()), ("block", pa.int64()), ("cell_low", pa.int32()), ("cell_high", pa.int32()), ("low", floats), ("high", floats),
                        ("ids", pa.binary()), ("rows", pa.binary()), ("width", pa.int32())])
    order = ["label", "width", "cells", "id"]
    dealt = valid.select("id", "label", "vector", F.size("vector").alias("width"), cells("vector").alias("cells"))
    blocks = stored(dealt.repartitionByRange(*order).sortWithinPartitions(*order).select("id", "label", "vector").mapInArrow(cut, _BLOCKS), "vector-blocks")

    # Blocks meet where their stretches of cells on the first axis do; the boxes decide.
    box = blocks.select("label", "width", "block", "low", "high", F.explode(F.sequence(F.col("cell_low") - 1, F.col("cell_high") + 1)).alias("cell"))
    other = blocks.select("label", "width", F.col("block").alias("block2"), F.col("low").alias("low2"), F.col("high").alias("high2"), F.explode(F.sequence("cell_low", "cell_high")).alias("cell"))
    close = F.forall(F.arrays_zip("low", "high", "low2", "high2"), lambda x: (x["low"] - x["high2"] <= epsilon) & (x["low2"] - x["high"] <= epsilon))
    pairs = box.join(other, ["label", "width", "cell"]).where((F.col("block") <= F.col("block2")) & close).select("block", "block2").distinct()
    payload = blocks.select("block", "rows", "width")
    pairs = pairs.join(payload, "block").join(payload.select(F.col("block").alias("block2"), F.col("rows").alias("rows2")), "block2")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                a, b = (unit_vectors(pa.FixedSizeListArray.from_arrays(pa.array(np.frombuffer(r[n])), r["width"])) for n in ("rows", "rows2"))
                same, left, right = r["block"] == r["block2"], np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
                root, offset = np.arange(len(a) + (0 if same else len(b))), 0 if same else len(a)
                for i, j, x, y in near(a, b, a @ axes[r["width"]], b @ axes[r["width"]], 0, 0, epsilon):
                    if same and i > j:
                        continue  # the mirrored piece has been counted
                    linked = x @ y.T >= cosine
                    if same and i == j:
                        np.fill_diagonal(linked, False)
                    left[i : i + len(x)] += linked.sum(axis=1)
                    if not (same and i == j):
                        right[j : j + len(y)] += linked.sum(axis=0)
                    p, q = np.nonzero(linked)
                    if len(p):
                        edges = np.arange(len(p))
                        nodes = np.concatenate([p + i, q + j + offset])
                        old = root[nodes]
                        names, inner = np.unique(old, return_inverse=True)
                        moved = names[local_components(len(names), np.tile(edges, 2), inner)]
                        root = np.where(np.isin(root, names), moved[np.minimum(np.searchsorted(names, root), len(names) - 1)], root)
                keys = r["block"] * BLOCK_ROWS + np.arange(len(a))
                if same:
                    links = left + right
                else:
                    keys, links = np.concatenate([keys, r["block2"] * BLOCK_ROWS + np.arange(len(b))]), np.concatenate([left, right])
                some = np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays([pa.array(keys[some]), pa.array(keys[root[some]]), pa.array(links[some])], ["a", "b", "links"])

    links = stored(pairs.repartition("block", "block2").mapInArrow(compare, "a long, b long, links long"), "vector-links")
    groups = connected_components(links.select("a", "b")).withColumnRenamed("node", "a")
    counts = links.groupBy("a").agg(F.sum("links").alias("links"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids = np.frombuffer(ids, np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(block * BLOCK_ROWS + np.arange(len(ids))), pa.array(ids)], ["a", "id"])

    linked = blocks.select("block", "ids").mapInArrow(unpack, "a long, id long").join(groups, "a", "left").join(counts, "a", "left")
    linked = linked.withColumn("group", F.coalesce("component", "a"))
    least = linked.groupBy("group").agg(F.min("id").alias("least"))
    found = linked.join(least, "group").select(F.col("id").alias("vec_id"), F.coalesce("links", F.lit(0)).alias("n_links"), F.col("least").alias("component_id"))
    alone = rows.where(~usable).select(F.col("id").cast("long").alias("vec_id"), F.lit(0).cast("long").alias("n_links"), F.col("id").cast("long").alias("component_id"))
    return found.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
