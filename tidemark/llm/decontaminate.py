"""Find and cut test-set passages in training text with a suffix automaton.

The test items, as sequences of word ids, go into one generalised suffix
automaton.  Training words are streamed through it; the automaton's depth is
the longest item passage that ends at the current word.  A passage of at least
``window`` words is a leak, and so is a whole item that is shorter than that.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z read
as a-z.  Streaming starts only where enough words in a row occur in items at
all, which skips most of the text and no possible match.

The items travel to the tasks in blocks of at most ``block_words`` words; each
block costs one more pass over the text, so a test set of any size is handled
in bounded memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import LETTERS_DIGITS, hash_words, text_runs

BLOCK_WORDS = 200_000
LEAKS = "struct<n_words:bigint,spans:array<struct<first:bigint,last:bigint>>,items:array<string>>"


class Automaton:
    """Generalised suffix automaton over word-id sequences, with the items of each leak."""

    def __init__(self, items: list[tuple[str | None, list[int]]], window: int):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.depth = [-1], [0]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        # The state that stands for the last `window` words, and its items.
        self.leak: dict[int, set[str]] = {}
        # Short items by the state that stands for the whole item.
        self.whole: dict[int, dict[int, set[str]]] = {}
        for name, words in items:
            state = 0
            for i, word in enumerate(words):
                state = self.next[state][word]
                if i + 1 >= window:
                    self.leak.setdefault(self._shorten(state), set()).update([name] if name is not None else [])
            if 0 < len(words) < window:
                names = self.whole.setdefault(state, {}).setdefault(len(words), set())
                names.update([name] if name is not None else [])
        self.shortest = min([window, *(len(w) for _, w in items if w)])

    def _extend(self, last: int, word: int) -> int:
        there = self.next[last].get(word)
        if there is not None:
            return there if self.depth[there] == self.depth[last] + 1 else self._split(last, word, there)
        new = self._state({}, -1, self.depth[last] + 1)
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at < 0:
            self.link[new] = 0
        else:
            there = self.next[at][word]
            self.link[new] = there if self.depth[there] == self.depth[at] + 1 else self._split(at, word, there)
        return new

    def _split(self, at: int, word: int, there: int) -> int:
        """Give the shorter strings of state ``there`` a state of their own."""
        copy = self._state(dict(self.next[there]), self.link[there], self.depth[at] + 1)
        self.link[there] = copy
        while at >= 0 and self.next[at].get(word) == there:
            self.next[at][word] = copy
            at = self.link[at]
        return copy

    def _state(self, following: dict[int, int], link: int, depth: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.depth.append(depth)
        return len(self.next) - 1

    def _shorten(self, state: int) -> int:
        while self.depth[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def leaks(self, words: list[int]) -> Iterator[tuple[int, int, set[str]]]:
        """Yield (first word, end, items) of each leak, by the word it ends at."""
        state = length = 0
        for i, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.depth[state]
            if word not in self.next[state]:
                continue
            state, length = self.next[state][word], length + 1
            if length >= self.window:
                yield i - length, i, self.leak[self._shorten(state)]
            if self.whole:
                at = state
                while at > 0:
                    for size, names in self.whole.get(at, {}).items():
                        if size <= length:
                            yield i - size, i, names
                    at = self.link[at]


class Index(NamedTuple):
    known: np.ndarray  #: sorted hashes of the items' words; a word's id is its place
    hints: np.ndarray  #: which leading 20 bits occur in `known`
    automaton: Automaton


def build_index(items: list[tuple[str | None, str | None]], window: int) -> Index:
    """Index of (item id, text) pairs; items without words match nothing."""
    cut = [hash_words(d, o, LETTERS_DIGITS).hashes for _, d, o in text_runs(pa.array([t for _, t in items], pa.string()), 0)]
    known = np.unique(np.concatenate([*cut, np.zeros(0, np.uint64)]))
    hints = np.zeros(1 << 20, bool)
    hints[known >> np.uint64(44)] = True
    ids = [(name, np.searchsorted(known, words).tolist()) for (name, _), words in zip(items, cut, strict=True)]
    return Index(known, hints, Automaton(ids, window))


def find_leaks(texts: pa.Array, index: Index) -> Iterator[dict]:
    """For each text its word count, merged leaked word spans and leaked items."""
    known, hints, automaton = index
    for _, data, offsets in text_runs(texts):
        words = hash_words(data, offsets, LETTERS_DIGITS)
        ids = np.full(len(words.hashes), -1)
        likely = np.flatnonzero(hints[words.hashes >> np.uint64(44)])
        if len(known) and len(likely):
            place = np.minimum(np.searchsorted(known, words.hashes[likely]), len(known) - 1)
            ids[likely] = np.where(known[place] == words.hashes[likely], place, -1)
        # Stretches of known words within one text, at least as long as the shortest leak.
        edge = np.zeros(len(ids) + 1, bool)
        edge[words.first] = True
        edge[1:] |= ids < 0
        edge[:-1] |= ids < 0
        edges = np.append(np.flatnonzero(edge), len(ids))
        long = np.flatnonzero(np.diff(edges) >= automaton.shortest)
        found: dict[int, tuple[list[list[int]], set[str]]] = {}
        owner = np.searchsorted(words.first, edges[long], "right") - 1
        for text, start, end in zip(owner.tolist(), edges[long].tolist(), edges[long + 1].tolist(), strict=True):
            if ids[start] < 0:
                continue
            base = start - int(words.first[text])
            for first, last, names in automaton.leaks(ids[start:end].tolist()):
                spans, items = found.setdefault(text, ([], set()))
                items |= names
                first, last = base + first, base + last
                while spans and spans[-1][1] >= first:
                    first = min(first, spans.pop()[0])
                spans.append([first, last])
        for text, n in enumerate(np.diff(words.first).tolist()):
            spans, items = found.get(text, ((), ()))
            yield {"n_words": n, "spans": [{"first": a, "last": b} for a, b in spans], "items": sorted(items)}


def cut_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Each text without the bytes from the first to the last word of each span."""
    kept, spans, row = [], spans.to_pylist(), 0
    for _, data, offsets in text_runs(texts):
        words = None
        for i in range(len(offsets) - 1):
            whole = data[offsets[i] : offsets[i + 1]].tobytes()
            if spans[row]:
                words = words or hash_words(data, offsets, LETTERS_DIGITS)
                parts, at = [], 0
                for span in spans[row]:
                    first, last = words.first[i] + span["first"], words.first[i] + span["last"] - 1
                    parts.append(whole[at : words.starts[first] - offsets[i]])
                    at = words.starts[last] + words.lengths[last] - offsets[i]
                whole = b"".join([*parts, whole[at:]])
            kept.append(whole.decode())
            row += 1
    return pa.array(kept, pa.string())


def _blocks(items: DataFrame, item_id: str, text: str, block_words: int) -> Iterator[list[tuple[str | None, str | None]]]:
    """Items in blocks of bounded size; only one block is on the driver at a time."""
    block, size = [], 0
    for name, words in items.select(F.col(item_id).cast("string"), F.col(text)).toLocalIterator():
        more = len(words or "") // 4 + 1
        if block and size + more > block_words:
            yield block
            block, size = [], 0
        block.append((name, words))
        size += more
    yield block


def leaks_in(text: Column, items: DataFrame, item_id: str, item_text: str, window: int = 10,
             block_words: int = BLOCK_WORDS) -> Column:
    """Column of leaks in ``text``: its word count, leaked word spans and item ids.

    Spans count words from 0 and exclude ``last``; overlapping leaks are merged.
    A null or empty text has no words and no leaks; items without words match
    nothing; items without an id mark words but are not listed; repeated items
    and item ids count once.
    """
    spark, found = items.sparkSession, None
    for block in _blocks(items, item_id, item_text, block_words):
        shared = spark.sparkContext.broadcast(block)

        @F.arrow_udf(LEAKS)
        def leaks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            index = build_index(shared.value, window)
            for texts in batches:
                yield pa.array(list(find_leaks(texts, index)), _LEAKS_ARROW)

        more = leaks(text)
        found = more if found is None else _merged(found, more)
    return found


_LEAKS_ARROW = pa.struct([
    ("n_words", pa.int64()),
    ("spans", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
    ("items", pa.list_(pa.string())),
])


def _merged(a: Column, b: Column) -> Column:
    """Leaks of two item blocks as one: spans united where they overlap."""
    spans = F.array_sort(F.concat(a["spans"], b["spans"]))
    united = F.aggregate(spans, F.slice(spans, 1, 0), lambda done, x: F.when(
        (F.size(done) > 0) & (F.element_at(done, -1)["last"] >= x["first"]),
        F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
            F.element_at(done, -1)["first"].alias("first"),
            F.greatest(F.element_at(done, -1)["last"], x["last"]).alias("last")))),
    ).otherwise(F.concat(done, F.array(x))))
    return F.struct(a["n_words"].alias("n_words"), united.alias("spans"),
                    F.array_sort(F.array_union(a["items"], b["items"])).alias("items"))


def without_spans(text: Column, spans: Column) -> Column:
    """``text`` without the given word spans; all else stays as it is."""
    @F.arrow_udf("string")
    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        return cut_spans(texts, found)

    return cut(text, spans)


def without_leaks(text: Column, items: DataFrame, item_id: str, item_text: str, window: int = 10,
                  block_words: int = BLOCK_WORDS) -> Column:
    """``text`` without the leaks that ``leaks_in`` finds; a null text becomes empty."""
    blocks = _blocks(items, item_id, item_text, block_words)
    block = next(blocks)
    if next(blocks, None) is not None:  # leaks of several blocks are united before they are cut
        return without_spans(text, leaks_in(text, items, item_id, item_text, window, block_words)["spans"])
    shared = items.sparkSession.sparkContext.broadcast(block)

    @F.arrow_udf("string")
    def clean(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = build_index(shared.value, window)
        for texts in batches:
            yield cut_spans(texts, pa.array([x["spans"] for x in find_leaks(texts, index)], _LEAKS_ARROW["spans"].type))

    # Marked so that a filter on the result does not search everything once more.
    return clean.asNondeterministic()(text)
