"""Similarity join of documents on word shingles by partition-and-enumerate signatures.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold.  Sets are banded by size; within a band, linked sets differ in at most
k shingles.  The shingle domain is dealt into parts and each part into three
cells.  With more than k/2 parts, some part holds at most one difference, so two
of its three cells agree.  Each set therefore signs every pair of cells of every
part, and linked sets always share a signature.  (Pairs of empty cells are signed
only by the rare sets that have so many that the guarantee needs them.)

Signatures only propose, and texts that merely share a phrase can chain many
proposals together.  Proposed groups are therefore sifted first by small bitmaps of
the sets: two sets differ in at least as many shingles as their bitmaps in bits, so
a pair whose bitmaps differ too much can't link.  The texts of what is left are
compared exactly, in blocks of bounded size, and links are counted on true
similarity.  Equal sets are one class throughout, so large groups of copies cost one
member.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_small
from .components import connected_components, local_components, stored
from .words import SPACED_LOWER, hash_words, mix, sequences, text_runs

BLOCK_BYTES = 12 << 20
BLOCK_SETS = 2000
BLOCK_BITMAPS = 4000
PACKED = "block int, sets binary, counts binary, signatures binary"
_PACKED = pa.schema([("block", pa.int32()), ("sets", pa.binary()), ("counts", pa.binary()), ("signatures", pa.binary())])
_EDGES = pa.schema([("a", pa.int64()), ("b", pa.int64())])
_LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("links", pa.int64())])


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles of ``size`` words, hashed and sorted; a shorter text is one shingle."""
    for _, data, offsets in text_runs(texts):
        words = hash_words(data, offsets, SPACED_LOWER)
        whole = sequences(words.hashes, size)
        for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
            yield np.unique(whole[a : b - size + 1]) if b - a >= size else sequences(words.hashes[a:b], b - a) if b > a else whole[:0]


def fingerprint(shingles: np.ndarray) -> int:
    """One signed 64-bit value for a whole set."""
    return int(mix(np.array([mix(shingles).sum(), len(shingles)], np.uint64)).sum().astype(np.int64))


def bitmap(shingles: np.ndarray) -> bytes:
    """A bit for each shingle, in a map of 2 to 4 bits per shingle (a power of two)."""
    size = 64
    while size < 2 * len(shingles):
        size *= 2
    bits = np.zeros(size, bool)
    bits[(shingles & np.uint64(size - 1)).astype(np.int64)] = True
    return np.packbits(bits).tobytes()


def band_ends(percent: int, most: int) -> np.ndarray:
    """Largest set size of each band; sizes that can link lie in one or two neighbouring bands."""
    ends = [0]
    while ends[-1] < most:
        ends.append((ends[-1] + 1) * 100 // percent)
    return np.array(ends)


def signatures(shingles: np.ndarray, percent: int, ends: np.ndarray) -> np.ndarray:
    """Values of which sets with at least ``percent`` similarity share one or more (equal sets aside)."""
    out = []
    band = int(np.searchsorted(ends, len(shingles)))
    for use in (band, band + 1):
        differences = 2 * int(ends[use]) * (100 - percent) // (100 + percent)
        if not differences:
            continue  # such small sets link only when equal
        parts = differences // 2 + 1
        parts += parts // 10
        cell = ((shingles >> np.uint64(24)) % np.uint64(3 * parts)).astype(np.int64)
        count = np.bincount(cell, minlength=3 * parts).reshape(-1, 3)
        total = np.zeros(3 * parts, np.uint64)
        np.add.at(total, cell, shingles)
        total = mix(total + np.arange(3 * parts, dtype=np.uint64)).reshape(-1, 3)
        signed = mix(total.sum(axis=1, keepdims=True) - total + np.array([[1, 2, 3]], np.uint64) * np.uint64(use))
        filled = count.sum(axis=1, keepdims=True) > count
        if (~filled).any(axis=1).sum() < parts - differences // 2:
            signed = signed[filled]
        out.append(signed.ravel())
    return np.concatenate(out) if out else shingles[:0]


def pack_signatures(texts: pa.Array, size: int, percent: int, blocks: int) -> Iterator[pa.RecordBatch]:
    """Signatures of the distinct sets of a batch, packed by block."""
    sets: dict[int, np.ndarray] = {}
    held, ends = 0, band_ends(percent, 1 << 40)

    def packed() -> Iterator[pa.RecordBatch]:
        names, counts = np.array([*sets], np.int64), np.array([len(x) for x in sets.values()])
        signed, owner = np.concatenate([*sets.values()]), np.repeat(np.arange(len(names)), counts)
        block = (signed >> np.uint64(40)) % np.uint64(blocks)
        order = np.argsort(block, kind="stable")
        cuts = np.searchsorted(block[order], np.arange(blocks + 1))
        for i in np.flatnonzero(np.diff(cuts)).tolist():
            own = order[cuts[i] : cuts[i + 1]]
            who, n = np.unique(owner[own], return_counts=True)
            low = np.ascontiguousarray(signed[own]).view(np.uint8).reshape(-1, 8)[:, :5].tobytes()
            yield pa.RecordBatch.from_pylist([{"block": i, "sets": names[who].tobytes(), "counts": n.astype(np.int32).tobytes(), "signatures": low}], _PACKED)

    for shingles in shingle_sets(texts, size):
        if len(shingles) and (name := fingerprint(shingles)) not in sets:
            sets[name] = signatures(shingles, percent, ends)
            held += len(sets[name])
        if held > 2_000_000:
            yield from packed()
            sets, held = {}, 0
    if held:
        yield from packed()


def propose(rows: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    """Join the sets of one block that share signatures: names, each with the first of its group."""
    got = [[np.frombuffer(r["sets"], np.int64), np.frombuffer(r["counts"], np.int32), r["signatures"]] for r in rows]
    names, owner = np.unique(np.concatenate([x[0] for x in got]), return_inverse=True)
    owner = np.repeat(owner, np.concatenate([x[1] for x in got]))
    signed = np.zeros((len(owner), 8), np.uint8)
    signed[:, :5] = np.frombuffer(b"".join(x[2] for x in got), np.uint8).reshape(-1, 5)
    del got
    signed = signed.view(np.uint64).ravel()
    order = np.argsort(signed)
    signed = signed[order]
    same = signed[1:] == signed[:-1]
    shared = np.append(same, False) | np.insert(same, 0, False)
    groups = np.cumsum(np.insert(~same, 0, True))[shared]
    label = local_components(len(names), np.unique(groups, return_inverse=True)[1], owner[order[shared]])
    moved = label != np.arange(len(names))
    return names[moved], names[label[moved]]


def propose_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Groups of sets that share signatures in any of a task's blocks, as edges; rows come sorted by block."""
    rows: list[dict] = []
    edges: list[tuple[np.ndarray, np.ndarray]] = []

    def merged() -> pa.RecordBatch:
        a, b = (np.concatenate(x) for x in zip(*edges, strict=True))
        names, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
        label = local_components(len(names), np.tile(np.arange(len(a)), 2), ends)
        moved = label != np.arange(len(names))
        return pa.RecordBatch.from_arrays([pa.array(names[moved]), pa.array(names[label[moved]])], schema=_EDGES)

    for batch in batches:
        for row in batch.to_pylist():
            if rows and row["block"] != rows[0]["block"]:
                edges.append(propose(rows))
                rows = []
                if sum(len(a) for a, _ in edges) > 1_000_000:
                    yield merged()
                    edges = []
            rows.append(row)
    if rows:
        edges.append(propose(rows))
    if edges:
        yield merged()


def reached(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Groups of rows and columns that a matrix links, numbered from 0; those without links get numbers of their own."""
    rows, columns = np.full(linked.shape[0], -1), np.full(linked.shape[1], -1)
    n = 0
    for start in range(len(rows)):
        if rows[start] >= 0:
            continue
        found = np.array([start])
        while len(found):
            rows[found] = n
            across = np.flatnonzero(linked[found].any(axis=0) & (columns < 0))
            columns[across] = n
            found = np.flatnonzero(linked[:, across].any(axis=1) & (rows < 0))
        n += 1
    alone = np.flatnonzero(columns < 0)
    columns[alone] = n + np.arange(len(alone))
    return rows, columns


def heads(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Members of ``left`` (rows) and ``right`` (columns) that others link to, each with the first member of its group."""
    members, groups = np.concatenate([left, right]), np.concatenate(reached(linked))
    _, first, group = np.unique(groups, return_index=True, return_inverse=True)
    head = members[first][group]
    return members[head != members], head[head != members]


def sift(table: pa.Table, percent: int) -> pa.Table:
    """Groups of sets of one block, or of two, whose bitmaps don't rule out a link, as edges to the first of each.

    Columns in: i, j (the blocks compared), own (a row's block), name, n (its size), bitmap.
    """
    own, names, sizes = (table[c].to_numpy() for c in ("own", "name", "n"))
    maps = table["bitmap"].to_pylist()
    length = np.array([8 * len(m) for m in maps])
    left, right = np.flatnonzero(own == table["i"][0].as_py()), np.flatnonzero(own == table["j"][0].as_py())
    linked = np.zeros((len(left), len(right)), bool)

    def folded(members: np.ndarray, size: int) -> np.ndarray:
        """Bitmaps of ``size`` bits or twice as many, all with ``size`` bits."""
        bits = np.zeros((len(members), size), bool)
        for row, m in zip(bits, members.tolist(), strict=True):
            row |= np.unpackbits(np.frombuffer(maps[m], np.uint8)).reshape(-1, size).any(axis=0)
        return bits

    # Sets that link have about one size, so their bitmaps are as long or one is twice the other.
    for a in np.unique(length[left]).tolist():
        for b in (a // 2, a, 2 * a):
            rows, columns = np.flatnonzero(length[left] == a), np.flatnonzero(length[right] == b)
            step = max(1, (1 << 22) // min(a, b))
            for some in (rows[k : k + step] for k in range(0, len(rows), step)):
                x = folded(left[some], min(a, b)).astype(np.float32)
                for others in (columns[k : k + step] for k in range(0, len(columns), step)):
                    y = folded(right[others], min(a, b)).astype(np.float32)
                    differ = x.sum(axis=1)[:, None] + y.sum(axis=1)[None, :] - 2 * (x @ y.T)
                    most = (100 - percent) / (100 + percent) * (sizes[left[some]][:, None] + sizes[right[others]][None, :])
                    linked[np.ix_(some, others)] = differ <= most + 0.001
    members, head = heads(linked, left, right)
    return pa.Table.from_arrays([pa.array(names[members]), pa.array(names[head])], schema=_EDGES)


def compare(table: pa.Table, size: int, percent: int) -> pa.Table:
    """Exact links between the sets of one block, or of two.

    Columns in: i, j (the blocks compared), own (a row's block), name, copies, text.
    """
    i, j = table["i"][0].as_py(), table["j"][0].as_py()
    own, names, copies = (table[c].to_numpy() for c in ("own", "name", "copies"))
    sets = [x for chunk in table["text"].chunks for x in shingle_sets(chunk, size)]
    sizes = np.array([len(x) for x in sets])
    values, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = count[column] > 1  # a shingle of one set is in no intersection
    row, column = row[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    left, right = np.flatnonzero(own == i), np.flatnonzero(own == j)
    place = np.zeros(len(sets), np.int64)
    place[left] = np.arange(len(left))
    spot = np.zeros(len(sets), np.int64)
    spot[right] = np.arange(len(right))
    both = np.zeros((len(left), len(right)), np.float32)
    width = 2048
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [start, start + width])
        r, c = row[a:b], column[a:b] - start
        x, y = np.zeros((len(left), width), np.float32), np.zeros((len(right), width), np.float32)
        x[place[r[own[r] == i]], c[own[r] == i]] = 1
        y[spot[r[own[r] == j]], c[own[r] == j]] = 1
        both += x @ y.T
    linked = 100 * both >= percent * (sizes[left][:, None] + sizes[right][None, :] - both)
    if i == j:
        np.fill_diagonal(linked, True)  # so that a set's row and column are one group
    label = np.arange(len(sets))
    members, head = heads(linked, left, right)
    label[members] = head
    links = np.zeros(len(sets), np.int64)
    if i == j:
        np.fill_diagonal(linked, False)
    else:
        links[right] = copies[left] @ linked
    links[left] += linked @ copies[right]
    some = np.flatnonzero(links)
    return pa.Table.from_arrays([pa.array(names[some]), pa.array(names[label[some]]), pa.array(links[some])], schema=_LINKS)


def similar_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 4, percent: int = 85) -> DataFrame:
    """Columns (doc_id, mark, n_shingles, component_id, n_links, first), one row per input row.

    Words are separated by ASCII white space, A-Z read as a-z.  A text of fewer
    than ``size`` words is one shingle; a null or blank text has none and links
    with nothing.  ``component_id`` is the smallest id reachable over links, its
    own included; ``n_links`` counts the rows linked directly, copies included.
    ``mark`` is a checksum of the text that tells rows of equal id apart.  ``first``
    marks one (doc_id, mark) of each component.  Rows without an id take part and
    never name a component that has other rows.
    """
    @F.arrow_udf("struct<n:int,name:bigint,bitmap:binary>")
    def describe(texts: pa.Array) -> pa.Array:
        n, names, maps = zip(*((len(x), fingerprint(x), bitmap(x)) for x in shingle_sets(texts, size)), strict=True) if len(texts) else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(n, pa.int32()), pa.array(names, pa.int64()), pa.array(maps, pa.binary())], ["n", "name", "bitmap"])

    docs = docs.select(F.col(doc_id).alias("doc"), _checksum(text).alias("mark"), F.col(text).alias("text"))
    sets = stored(docs.select("doc", "mark", F.octet_length("text").alias("bytes"), describe("text").alias("s")).select("doc", "mark", "bytes", "s.*"), "sets")
    blocks = max(1, (sets.agg(F.sum("bytes")).first()[0] or 0) // BLOCK_BYTES)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield from pack_signatures(b.column(0), size, percent, blocks)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from propose_blocks(batches)

    def exclude(table: pa.Table) -> pa.Table:
        return sift(table, percent)

    def grouped(edges: DataFrame) -> DataFrame:
        groups = connected_components(edges)
        return groups.union(groups.select("component", "component").distinct()).withColumnRenamed("node", "name")

    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # One row of each set stands for its copies; rows without an id only if there are no others.
    place = F.struct(F.col("doc").isNull().alias("unnamed"), "doc", "mark")
    classes = stored(sets.where("n > 0").groupBy("name").agg(
        F.min(place).alias("one"), F.count("*").alias("copies"), F.max("bytes").alias("bytes"), F.max("n").alias("n"), F.max("bitmap").alias("bitmap")), "classes")
    signed = docs.select("text").mapInArrow(sign, PACKED).repartition(tasks, "block").sortWithinPartitions("block")
    proposed = grouped(signed.mapInArrow(join, "a long, b long"))
    # Only sets of one size band or of neighbouring ones can link, so each band meets itself and the next.
    band = F.floor(F.log("n") / F.log(F.lit(100 / percent)) + 0.001)
    maps = classes.select("name", "n", "bitmap").join(proposed, "name").withColumn("band", F.explode(F.array(band, band - 1)))
    maps = _paired(maps.withColumn("component", F.struct("component", "band")).drop("band"), F.ceil(F.count("*") / BLOCK_BITMAPS))
    near = grouped(maps.repartition(tasks, "component", "i", "j").groupBy("component", "i", "j").applyInArrow(exclude, "a long, b long"))

    # Few texts are asked for, and then the others need no shuffle.
    members = stored(classes.join(near, "name").select("component", "name", "copies", "bytes", F.col("one.doc").alias("one"), F.col("one.mark").alias("sum")), "members")
    texts = docs.join(broadcast_if_small(members), F.col("one").eqNullSafe(F.col("doc")) & (F.col("sum") == F.col("mark"))).dropDuplicates(["name"])
    pairs = _paired(texts.select("component", "name", "copies", "bytes", "text"), F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("bytes") / (2 * BLOCK_BYTES))), members)

    def check(table: pa.Table) -> pa.Table:
        return compare(table, size, percent)

    links = stored(pairs.groupBy("component", "i", "j").applyInArrow(check, "a long, b long, links long"), "links")
    groups = connected_components(links.select("a", "b")).select(F.col("node").alias("name"), F.col("component").alias("group"))
    counts = links.groupBy(F.col("a").alias("name")).agg(F.sum("links").alias("links"))

    known = classes.select("name", "one", "copies").join(groups, "name", "left").join(counts, "name", "left").withColumn("group", F.coalesce("group", "name"))
    leaders = known.groupBy("group").agg(F.min("one").alias("leader"))
    known = stored(known.join(leaders, "group").select("name", "leader", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "known")
    return sets.join(known, "name", "left").select(
        F.col("doc").alias("doc_id"), "mark", F.col("n").cast("long").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("leader.doc")).otherwise(F.col("doc")).alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.when(F.col("n") > 0, F.col("leader") == place).otherwise(True).alias("first"))


def _paired(members: DataFrame, parts: Column, sizes: DataFrame | None = None) -> DataFrame:
    """Deal each component's members into ``parts`` blocks (``own``), and repeat them for each pair (i, j) of blocks they are in."""
    parts = (members if sizes is None else sizes).groupBy("component").agg(parts.cast("int").alias("parts"))
    dealt = members.join(parts, "component").withColumn("own", F.expr("cast(pmod(hash(name), parts) as int)"))
    paired = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return paired.withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other")}).drop("parts", "other")


def one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """Keep the first document of each component of ``similar_documents``, and of repeated rows one."""
    found = similar_documents(docs, doc_id, text, size, percent).groupBy(F.col("doc_id").alias("__doc"), F.col("mark").alias("__mark"))
    found = stored(found.agg(F.count("*").alias("__rows"), F.max("first").alias("__first")).where("__rows > 1 or not __first"), "left-out")
    docs = docs.withColumn("__sum", _checksum(text))
    same = F.col(doc_id).eqNullSafe(F.col("__doc")) & (F.col("__sum") == F.col("__mark"))
    # Documents that stay whole need no shuffle; of rows that are repeated, one is picked.
    single = docs.join(broadcast_if_small(found), same, "left_anti")
    repeated = docs.join(broadcast_if_small(found.where("__first")), same, "left_semi").dropDuplicates([doc_id, "__sum"])
    return single.union(repeated).drop("__sum")


def _checksum(text: str) -> Column:
    return F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary"))
