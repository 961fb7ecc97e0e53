"""Byte-level BPE encoding and decoding with a segment tree over pair ranks.

Texts are split into pre-tokens, and each distinct pre-token is encoded once per
task.  For one pre-token, the leaves of a segment tree hold the merge rank of
each adjacent pair; the root is the leftmost pair of lowest rank.  Merging it
changes three leaves and their ancestors, so a pre-token of n bytes takes
O(n log n) steps, however long it is.  Trees of many pre-tokens are kept side by
side in numpy arrays and merge together.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?=$|[{S}])|[{S}]+"
EVERY_SCRIPT = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\p{White_Space}"}
#: The same classes up to U+024F, spelled out; the standard library's matcher is faster on them.
LATIN = {"L": "A-Za-zªµºÀ-ÖØ-öø-ɏ", "N": "0-9²³¹¼½¾", "S": "\t-\r \x85\xa0"}
CACHED = 200_000
NONE = np.int64(1) << 62


class Vocabulary:
    """Pieces, merges and added tokens of a byte-level BPE tokenizer file (as its JSON text)."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        ids = spec["model"]["vocab"]
        # In the file, printable bytes stand for themselves and the others, in order, for 256, 257, ...
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.pieces = [b""] * (1 + max([*ids.values(), *self.added.values()]))
        for piece, i in ids.items():
            self.pieces[i] = bytes(byte_of[c] for c in piece) if all(c in byte_of for c in piece) else piece.encode()
        for piece, i in self.added.items():
            self.pieces[i] = piece.encode()
        self.of_byte = np.zeros(256, np.int64)
        for c, b in byte_of.items():
            self.of_byte[b] = ids[c]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        pairs = np.array([ids[a] << 32 | ids[b] for a, b in merges], np.int64)
        self.merged = np.array([ids[a + b] for a, b in merges], np.int64)
        self.rank = np.argsort(pairs, kind="stable")
        self.pairs = pairs[self.rank]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair, or -1."""
        pair = left.astype(np.int64) << 32 | right
        place = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[place] == pair, self.rank[place], -1)


def merge_all(words: list[bytes], vocabulary: Vocabulary) -> Iterator[bytes]:
    """Token ids of each non-empty word, as little-endian 32-bit integers."""
    n = len(words)
    sizes = np.array([len(w) for w in words])
    width = 1 << int(sizes.max() - 1).bit_length() if sizes.max() > 1 else 1
    filled = np.arange(width) < sizes[:, None]
    # One more column takes what would lie beyond either end.
    ids = np.full((n, width + 1), -1, np.int32)
    ids[:, :width][filled] = vocabulary.of_byte[np.frombuffer(b"".join(words), np.uint8)]
    after = np.tile(np.arange(1, width + 2, dtype=np.int32), (n, 1))
    after[np.arange(n), sizes - 1] = width
    before = np.tile(np.arange(-1, width, dtype=np.int32), (n, 1))
    before[:, 0] = width
    tree = np.full((n, 2 * width), NONE, np.int64)

    def leaves(rows: np.ndarray, at: np.ndarray) -> np.ndarray:
        left, right = ids[rows, at], ids[rows, after[rows, np.minimum(at, width - 1)]]
        rank = vocabulary.ranks(left, right)
        return np.where((rank >= 0) & (left >= 0) & (right >= 0), rank * width + at, NONE)

    rows, at = np.nonzero(filled)
    tree[rows, width + at] = leaves(rows, at)
    level = width
    while level > 1:
        tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
        level //= 2
    rows = np.flatnonzero(tree[:, 1] < NONE) if width > 1 else np.zeros(0, np.int64)
    while len(rows):
        best = tree[rows, 1]
        at = best % width
        gone = after[rows, at]
        ids[rows, at] = vocabulary.merged[best // width]
        ids[rows, gone] = -1
        follower = after[rows, gone]
        after[rows, at] = follower
        before[rows, follower] = at
        previous = before[rows, at]
        tree[rows, width + gone] = NONE
        tree[rows, width + at] = leaves(rows, at)
        inside = previous < width
        tree[rows[inside], width + previous[inside]] = leaves(rows[inside], previous[inside])
        for who, leaf in ((rows, gone), (rows, at), (rows[inside], previous[inside])):
            node = (leaf + width) // 2
            while len(node) and node[0]:
                tree[who, node] = np.minimum(tree[who, 2 * node], tree[who, 2 * node + 1])
                node = node // 2
        rows = rows[tree[rows, 1] < NONE]
    kept = ids[:, :width] >= 0
    packed = ids[:, :width][kept].astype("<u4").tobytes()
    end = 0
    for count in kept.sum(axis=1).tolist():
        end, start = end + 4 * count, end
        yield packed[start:end]


class Encoder:
    """Encodes texts; remembers the ids of recent pre-tokens."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        # Added tokens are looked up as tuples, so that no pre-token can be mistaken for one.
        self.whole = {(name,): i.to_bytes(4, "little") for name, i in vocabulary.added.items()}
        self.known = dict(self.whole)
        self.latin = re.compile(PRE_TOKENS.format_map(LATIN)).findall
        self.every = regex.compile(PRE_TOKENS.format_map(EVERY_SCRIPT)).findall
        self.beyond = re.compile("[^\\x00-ɏ]").search
        self.added = regex.compile("(" + "|".join(map(regex.escape, sorted(vocabulary.added, key=len, reverse=True))) + ")") if vocabulary.added else None

    def split(self, text: str) -> list[str]:
        return self.every(text) if self.beyond(text) else self.latin(text)

    def learn(self, words: Iterable[str]) -> None:
        by_width: dict[int, list[str]] = {}
        for word in words:
            by_width.setdefault(len(word.encode()).bit_length(), []).append(word)
        for bits, group in by_width.items():
            step = max(1, (1 << 17) >> bits)
            for i in range(0, len(group), step):
                part = group[i : i + step]
                self.known.update(zip(part, merge_all([w.encode() for w in part], self.vocabulary), strict=True))

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Ids of each text, added tokens in the text included, as little-endian 32-bit integers."""
        run, size = [], 0
        for text in chain(texts, [None]):
            if text is None or size > 1 << 20:
                if len(self.known) > CACHED:
                    self.known = dict(self.whole)
                new = set()
                for words in run:
                    new.update(words)
                self.learn(new.difference(self.known))
                for words in run:
                    yield b"".join(map(self.known.__getitem__, words))
                run, size = [], 0
            if text is None:
                break
            if self.added and any(name in text for name in self.vocabulary.added):
                words = []
                for i, part in enumerate(self.added.split(text)):
                    words += [(part,)] if i % 2 else self.split(part)
            else:
                words = self.split(text)
            run.append(words)
            size += len(text)


def text_of(ids: bytes, pieces: list[bytes]) -> str:
    """Text of packed token ids; bytes that are not UTF-8 become replacement characters."""
    return b"".join(map(pieces.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def encode(text: Column, spark: SparkSession, tokenizer: str) -> Column:
    """Token ids of ``text`` (null: none) as binary, four little-endian bytes each."""
    return encode_and_decode(text, spark, tokenizer)["ids"]


def encode_and_decode(text: Column, spark: SparkSession, tokenizer: str) -> Column:
    """(ids, text): ``encode``'s ids, and what they decode to, from one pass over the text."""
    shared = spark.sparkContext.broadcast(tokenizer)

    @F.arrow_udf("struct<ids:binary,text:string>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = Vocabulary(shared.value)
        encoder = Encoder(vocabulary)
        for texts in batches:
            parts = []
            for start in range(0, len(texts), 500):  # few texts at a time are Python objects
                ids = list(encoder.encode(x.as_py() or "" for x in texts.slice(start, 500)))
                back = pa.array([text_of(x, vocabulary.pieces) for x in ids], pa.string())
                parts.append(pa.StructArray.from_arrays([pa.array(ids, pa.binary()), back], ["ids", "text"]))
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.struct([("ids", pa.binary()), ("text", pa.string())]))

    # Marked so that a filter on the result does not encode everything once more.
    return both.asNondeterministic()(text)


def decode(ids: Column, spark: SparkSession, tokenizer: str) -> Column:
    """Text of ``encode``'s ids; null ids give an empty text."""
    shared = spark.sparkContext.broadcast(tokenizer)

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = Vocabulary(shared.value).pieces
        for batch in batches:
            yield pa.array([text_of(x.as_py() or b"", pieces) for x in batch], pa.string())

    return text(ids)
