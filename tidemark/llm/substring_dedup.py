"""Remove passages that an earlier document already has.

Every ``window`` consecutive words of every document are looked up in reference
blocks.  A block indexes, for its share of word sequences, the earliest document
that has each.  Neighbouring sequences that were found make up a factor: a stretch of
words that can be copied from earlier documents.  Its borders are exact, since the
sequences at both ends have been looked up themselves, never guessed from a match
nearby.  The words of all factors are removed.

How it runs:

1. Tasks hash the windows of their documents.  Windows that share an anchor (the
   smallest hash among the 5-word sequences inside) go to the same block, so
   neighbouring windows travel together.
2. Where a task sees one sequence in several documents, it asks only for the
   earliest; the others are known to be repeats.  A passage in a third of all
   documents thus reaches its block once per task run, not once per document.
3. Blocks answer with factors, which are joined to the documents.

Sequences are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import SPACED, hash_in_pieces, sequences, text_runs

ANCHOR_WORDS = 5
BLOCK_WINDOWS = 1_500_000
PACKED = "block int, doc binary, mark binary, first binary, size binary, windows binary"
FACTORS = "doc long, mark long, first int, size int"
_PACKED = pa.schema([("block", pa.int32()), *((n, pa.binary()) for n in ("doc", "mark", "first", "size", "windows"))])
_FACTORS = pa.schema([("doc", pa.int64()), ("mark", pa.int64()), ("first", pa.int32()), ("size", pa.int32())])


def _stretches(*changes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and sizes of the stretches over which all arrays stay the same."""
    new = np.ones(len(changes[0]), bool)
    new[1:] = False
    for x in changes:
        new[1:] |= x[1:] != x[:-1]
    starts = np.flatnonzero(new)
    return starts, np.diff(starts, append=len(new))


def _repeats(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Which rows have a key that a row of a smaller document has too."""
    if not len(keys):
        return np.zeros(0, bool)
    order = np.argsort(keys)
    starts, sizes = _stretches(keys[order])
    least = np.minimum.reduceat(docs[order], starts)
    repeated = np.empty(len(keys), bool)
    repeated[order] = docs[order] > np.repeat(least, sizes)
    return repeated


def pack_windows(docs: np.ndarray, marks: np.ndarray, texts: pa.Array, window: int, blocks: int) -> Iterator[pa.RecordBatch]:
    """Rows for the blocks: questions with windows, and factors known already without."""
    inner = min(ANCHOR_WORDS, window)
    for row, data, offsets in text_runs(texts, 4 << 20):
        hashes, edges = hash_in_pieces(data, offsets, SPACED)
        keys = sequences(hashes, window)
        if not len(keys):
            continue
        parts = sequences(hashes, inner)
        anchors = parts[: len(keys)].copy()
        for i in range(1, window - inner + 1):
            np.minimum(anchors, parts[i : i + len(keys)], out=anchors)
        owner = np.repeat(np.arange(len(offsets) - 1), np.diff(edges))
        at = np.flatnonzero(owner[: len(keys)] == owner[window - 1 :])
        keys, anchors, owner = keys[at], anchors[at], owner[at]
        # The smallest of several hashes is not evenly spread; mixing its bits again is.
        anchors = (anchors * np.uint64(0xA24BAED4963EE407)) ^ (anchors >> np.uint64(33))
        block = ((anchors >> np.uint64(32)) % np.uint64(blocks)).astype(np.int32)
        first = at - edges[owner]
        doc, mark = docs[row + owner], marks[row + owner]
        known = _repeats(keys, doc)
        starts, sizes = _stretches(at - np.arange(len(at)), block, known, owner)
        order = np.argsort(block[starts], kind="stable")
        starts, sizes = starts[order], sizes[order]
        cuts, counts = _stretches(block[starts], )
        for a, n in zip(cuts.tolist(), counts.tolist(), strict=True):
            s, z = starts[a : a + n], sizes[a : a + n]
            for asked in (False, True):
                pick = known[s] != asked
                if not pick.any():
                    continue
                s1, z1 = s[pick], z[pick]
                index = np.repeat(s1 - np.cumsum(z1) + z1, z1) + np.arange(z1.sum())
                yield pa.RecordBatch.from_pylist([{
                    "block": int(block[s[0]]), "doc": doc[s1].tobytes(), "mark": mark[s1].astype(np.uint32).tobytes(),
                    "first": first[s1].astype(np.int32).tobytes(), "size": z1.astype(np.int32).tobytes(),
                    "windows": keys[index].tobytes() if asked else None}], _PACKED)


def answer_block(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Factors of all documents against one reference block."""
    asked, known = [], []
    for batch in rows:
        for row in batch.to_pylist():
            runs = [np.frombuffer(row[n], t) for n, t in (("doc", np.int64), ("mark", np.uint32), ("first", np.int32), ("size", np.int32))]
            (known if row["windows"] is None else asked).append((*runs, row["windows"]))
    for doc, mark, first, size, _ in known:
        yield pa.RecordBatch.from_arrays([pa.array(doc), pa.array(mark.astype(np.int64)), pa.array(first), pa.array(size)], schema=_FACTORS)
    if not asked:
        return
    doc, mark, first, size = (np.concatenate([x[i] for x in asked]) for i in range(4))
    keys = np.frombuffer(b"".join(x[4] for x in asked), np.uint64)
    del asked
    run = np.repeat(np.arange(len(size)), size)
    repeated = _repeats(keys, doc[run])
    starts, sizes = _stretches(run, repeated)
    keep = repeated[starts]
    starts, sizes = starts[keep], sizes[keep]
    run = run[starts]
    begun = np.cumsum(size) - size
    yield pa.RecordBatch.from_arrays([pa.array(doc[run]), pa.array(mark[run].astype(np.int64)),
                                      pa.array((first[run] + starts - begun[run]).astype(np.int32)), pa.array(sizes.astype(np.int32))], schema=_FACTORS)


def repeated_factors(docs: DataFrame, doc_id: str, text: str, window: int = 13, block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """Columns (doc, mark, factors): per document with repeats, its factors as (first window, windows)."""
    size = docs.agg(F.sum(F.octet_length(F.col(text)))).first()[0] or 0
    blocks = max(1, -(-size // (6 * block_windows)))  # about 6 bytes a word

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield from pack_windows(b.column(0).to_numpy(), b.column(1).to_numpy(), b.column(2), window, blocks)

    def answer(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from answer_block(rows)

    packed = docs.select(*_keys(doc_id, text), F.col(text).alias("text")).mapInArrow(pack, PACKED)
    factors = packed.groupBy("block").applyInArrow(answer, FACTORS)
    return factors.groupBy("doc", "mark").agg(F.collect_list(F.struct("first", "size")).alias("factors"))


def _keys(doc_id: str, text: str) -> tuple:
    """A document's place in the order (no id: last) and a checksum that tells rows of one id apart."""
    place = F.coalesce(F.col(doc_id).cast("long"), F.lit((1 << 63) - 1))
    return place.alias("doc"), F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary")).alias("mark")


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = 13,
                   block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """Add column ``deduplicated``: (n_words, n_removed, text) after removing repeated passages.

    A word goes if it lies in ``window`` consecutive words that a document with a
    smaller id has too; repeats within one document stay.  Words are separated by
    ASCII white space; kept words are joined by one space.  Null and empty texts
    have no words.  Rows without an id count as the last documents; rows of equal
    id do not remove each other's words.  An input column ``deduplicated`` is
    replaced; all others are passed on.
    """
    @F.arrow_udf("struct<n_words:bigint,n_removed:bigint,text:string>")
    def cut(texts: pa.Array, factors: pa.Array) -> pa.Array:
        counts, removed, kept = [], [], []
        for words, spans in zip(texts, factors, strict=True):
            words = (words.as_py() or "").encode().split()
            counts.append(len(words))
            if spans.is_valid:
                gone = np.zeros(len(words) + 1, np.int64)
                spans = spans.values.flatten()
                first, size = spans[0].to_numpy(), spans[1].to_numpy()
                np.add.at(gone, first, 1)
                np.add.at(gone, first + size + window - 1, -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(gone[:-1]) == 0).tolist()]
            removed.append(counts[-1] - len(words))
            kept.append(b" ".join(words))
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                                          ["n_words", "n_removed", "text"])

    # Marked below so that a filter on the result does not cut every text once more.
    place, mark = _keys(doc_id, text)
    factors = repeated_factors(docs, doc_id, text, window, block_windows).select(F.col("doc").alias("__doc"), F.col("mark").alias("__mark"), F.col("factors").alias("__factors"))
    rows = docs.join(factors, (place == F.col("__doc")) & (mark == F.col("__mark")), "left")
    return rows.withColumn("deduplicated", cut.asNondeterministic()(F.col(text), F.col("__factors"))).drop("__doc", "__mark", "__factors")


