"""Toxicity scores from a subsequence-kernel support vector machine.

The kernel compares two words by the three-letter subsequences they share, with
gaps of up to three letters in between; wider ones count less.  "i-d-i-o-t",
"idiiot" and new endings of a known insult therefore stay close to it.  Before
that, a word loses all that is no letter, and letters spelled one by one are one
word.

Landmark words give the kernel finite features (Nyström's approximation), on
which a linear machine learns to tell insults from other words.  As machine and
landmarks are both sums over subsequences, they fold into one weight for each
subsequence, so applying them costs the same for any number of landmarks.

A text's score comes from its most insulting word and from how many there are.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import stored
from .linear import fit_machine
from .words import SPACED, mix, text_runs, weights

#: Letters as 1-58: a-z, then bytes of non-ASCII characters; 0 is no letter, 63 a word's beginning.
CODES = np.zeros(256, np.int32)
CODES[65:91] = CODES[97:123] = np.arange(1, 27)
CODES[128:] = 27 + np.arange(128) % 32
BEGIN = 63
SPANS = [(a, b) for b in range(2, 6) for a in range(1, b)]
DECAY = 0.7


class Units(NamedTuple):
    codes: np.ndarray  #: letters of all words, each word led by BEGIN
    starts: np.ndarray  #: where each word begins in codes
    owner: np.ndarray  #: the text of each word


def units(data: np.ndarray, offsets: np.ndarray) -> Units:
    """Words of a run of texts, as letters only."""
    codes = CODES[data]
    inside = SPACED[data] != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    begins[heads] = inside[heads]
    letters = np.flatnonzero(codes)
    word = np.cumsum(begins)[letters]
    if not len(letters):
        return Units(codes[:0], letters, letters)
    first = np.flatnonzero(np.diff(word, prepend=-1))
    size = np.diff(first, append=len(letters))
    owner = np.searchsorted(offsets, letters[first], "right") - 1
    new = np.ones(len(first), bool)
    new[1:] = (size[1:] > 1) | (size[:-1] > 1) | (owner[1:] != owner[:-1])
    first, owner = first[new], owner[new]
    led = np.full(len(letters) + len(first), BEGIN, np.int32)
    unit = np.repeat(np.arange(len(first)), np.diff(first, append=len(letters)))
    led[np.arange(len(letters)) + unit + 1] = codes[letters]
    return Units(led, first + np.arange(len(first)), owner)


def subsequences(codes: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Yield (word, subsequence, weight) for each way to pick three letters."""
    size = np.diff(starts, append=len(codes))
    word = np.repeat(np.arange(len(starts)), size)
    left = np.repeat(starts + size, size) - np.arange(len(codes))
    for a, b in SPANS:
        at = np.flatnonzero(left > b)
        yield word[at], (codes[at] * 64 + codes[at + a]) * 64 + codes[at + b], DECAY**b


def norms(size: np.ndarray) -> np.ndarray:
    """What a word's subsequences are divided by, from its number of letters."""
    return np.sqrt(np.maximum(1e-9, sum(np.maximum(0, size + 1 - b) * DECAY ** (2 * b) for _, b in SPANS)))


def spelled(words: list[str]) -> Units:
    """Words from strings of letters."""
    data = [w.encode() for w in words]
    return units(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]))


def explicit(words: list[str], columns: np.ndarray) -> np.ndarray:
    """Each word's normalised weights of the given subsequences."""
    u = spelled(words)
    out = np.zeros((len(words), len(columns)), np.float32)
    for word, sub, weight in subsequences(u.codes, u.starts):
        place = np.minimum(np.searchsorted(columns, sub), len(columns) - 1)
        known = columns[place] == sub
        np.add.at(out, (u.owner[word[known]], place[known]), weight)
    return out / norms(np.bincount(u.owner, np.diff(u.starts, append=len(u.codes)) - 1, len(words)))[:, None]


class Model(NamedTuple):
    table: np.ndarray  #: weight of each subsequence
    offset: float
    calibration: np.ndarray

    def describe(self, texts: pa.Array) -> np.ndarray:
        """Per text: the highest word value, and the logarithm and the share of insulting words."""
        rows = []
        for _, data, offsets in text_runs(texts):
            u, out = units(data, offsets), np.zeros((len(offsets) - 1, 3))
            out[:, 0] = -2
            if len(u.starts):
                size = np.diff(u.starts, append=len(u.codes))
                place = np.arange(len(u.codes)) - np.repeat(u.starts, size)
                name = mix(np.add.reduceat(weights(int(size.max()))[place] * u.codes.astype(np.uint64), u.starts))
                _, one, same = np.unique(name, return_index=True, return_inverse=True)
                picked = np.repeat(u.starts[one] - np.cumsum(size[one]) + size[one], size[one]) + np.arange(size[one].sum())
                value = np.zeros(len(one))
                for word, sub, weight in subsequences(u.codes[picked], np.cumsum(size[one]) - size[one]):
                    value += weight * np.bincount(word, self.table[sub], len(one))
                value = (value / norms(size[one] - 1) + self.offset)[same]
                np.maximum.at(out[:, 0], u.owner, np.clip(value, -2, 2))
                hits = np.bincount(u.owner, value > 0.4, len(out))
                out[:, 1] = np.log1p(hits)
                out[:, 2] = np.sqrt(hits / np.maximum(1, np.bincount(u.owner, minlength=len(out))))
            rows.append(out)
        return np.concatenate(rows) if rows else np.zeros((0, 3))

    def score(self, texts: pa.Array) -> np.ndarray:
        x = self.describe(texts)
        return 1 / (1 + np.exp(-np.clip(x @ self.calibration[:-1] + self.calibration[-1], -30, 30)))


def logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights and offset of a lightly regularised logistic regression."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.1 * np.eye(len(w)), x.T @ (y - p) - 0.1 * w)
    return w


def letters_of(word: str) -> str:
    return "".join(filter(str.isalpha, word))


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and other texts of a batch have each word."""
    for batch in batches:
        toxic, other = Counter(), Counter()
        for text, label in zip(batch.column(0), batch.column(1), strict=True):
            words = set(map(letters_of, set(text.as_py().lower().split())))
            (toxic if label.as_py() else other).update(w for w in words if 2 < len(w) < 40)
        names = list(toxic | other)
        yield pa.RecordBatch.from_pydict({"word": names, "toxic": [toxic[w] for w in names], "other": [other[w] for w in names]})


def count_contexts(rows: DataFrame, words: list[str]) -> DataFrame:
    """Columns (word, contexts): how many different words stand before each word in toxic texts.

    A text and its copies give one context, so words that are frequent only
    because a toxic text was copied do not count.
    """
    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = set(words)
        for batch in batches:
            found = set()
            for text in batch.column(0):
                seen = [letters_of(w) for w in text.as_py().lower().split()]
                found.update((w, before) for before, w in zip(["", *seen], seen) if w in wanted)
            yield pa.RecordBatch.from_pydict({"word": pa.array([w for w, _ in found], pa.string()), "before": pa.array([x for _, x in found], pa.string())})

    pairs = rows.where("toxic").select("text").mapInArrow(contexts, "word string, before string")
    return pairs.distinct().groupBy("word").agg(F.count("*").alias("contexts"))


def learn_words(insults: list[str], others: list[str], landmarks: int) -> Model:
    """A machine that gives insults positive values; the first words of each list are landmarks."""
    marks = insults[: landmarks // 2]
    marks += others[: landmarks - len(marks)]
    u = spelled(marks)
    columns = np.unique(np.concatenate([sub for _, sub, _ in subsequences(u.codes, u.starts)]))
    basis = explicit(marks, columns)
    values, vectors = np.linalg.eigh((basis @ basis.T).astype(float))
    kept = values > 1e-6 * values[-1]
    root = vectors[:, kept] / np.sqrt(values[kept])  # kernel values to features
    words = insults + others
    features = np.concatenate([explicit(words[i : i + 500], columns) @ basis.T @ root for i in range(0, len(words), 500)])
    weight, offset = fit_machine(features, np.arange(len(words)) < len(insults), 1e-4)
    table = np.zeros(64**3)
    table[columns] = basis.T @ (root @ weight)
    return Model(table, offset, np.zeros(4))


def fit(labelled: DataFrame, text: str, toxic: str, landmarks: int = 1000, examples: int = 3000) -> Model:
    """Learn from labelled texts (0/1); pass a sample of bounded size.

    Insults are the words that occur in toxic texts, in several contexts, and hardly elsewhere;
    other words come from texts of both kinds.  At most ``examples`` words of each
    kind are used, and ``landmarks`` of them span the kernel's features.  Without
    labelled texts of both kinds, every text scores their common rate (none: 0).
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(toxic).isNotNull()).select(F.col(text).alias("text"), (F.col(toxic) > 0).alias("toxic"))
    rows = stored(rows, "toxicity-sample")
    n, bad = rows.agg(F.count("*"), F.coalesce(F.sum(F.col("toxic").cast("int")), F.lit(0))).first()
    counts = stored(rows.mapInArrow(count_words, "word string, toxic long, other long").groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")), "toxicity-words")
    rate = bad / max(1, n)
    texts = F.col("toxic") + F.col("other")
    lift = F.col("toxic") / texts
    # Standard deviations above what chance puts into toxic texts.
    excess = (F.col("toxic") - texts * rate) / F.sqrt(texts * rate * (1 - rate) + 1e-9)
    marked = [r["word"] for r in counts.where((excess > 5) & (lift > 0.5 + rate / 2)).orderBy(F.desc("toxic"), "word").limit(4 * examples).collect()]
    insults = [r["word"] for r in count_contexts(rows, marked).where("contexts > 4").orderBy(F.desc("contexts"), "word").limit(examples).collect()]
    others = [r["word"] for r in counts.where((F.col("other") >= 2) & (excess < 3)).orderBy(F.xxhash64("word"), "word").limit(examples).collect()]
    common = [r["word"] for r in counts.where(excess < 3).orderBy(F.desc("other"), "word").limit(examples).collect()]
    others = list(dict.fromkeys([w for pair in zip(others, common) for w in pair] + others + common))
    if not insults or not others:
        base = np.log(rate / (1 - rate)) if 0 < rate < 1 else 30.0 * (1 if rate else -1)
        return Model(np.zeros(64**3), -1.0, np.array([0, 0, 0, base]))
    model = learn_words(insults, others, landmarks)
    for _ in range(2):  # again, with the other words that came out highest
        @F.arrow_udf("double")
        def value(words: pa.Array) -> pa.Array:
            return pa.array(model.describe(words)[:, 0], pa.float64())

        worst = counts.where(excess < 3).select("word", value("word").alias("value")).where("value > -0.3")
        hard = [r["word"] for r in worst.orderBy(F.desc("value"), "word").limit(examples // 2).collect()]
        others = [*hard, *(w for w in others if w not in set(hard))]
        model = learn_words(insults, others, landmarks)

    @F.arrow_udf("array<double>")
    def described(texts: pa.Array) -> pa.Array:
        return pa.array(list(model.describe(texts)), pa.list_(pa.float64()))

    seen = rows.select("toxic", described("text").alias("x")).toPandas()
    return model._replace(calibration=logistic(np.stack(seen["x"]), seen["toxic"].to_numpy(float)))


def toxicity(text: Column, model: Model) -> Column:
    """Chance between 0 and 1 that ``text`` is toxic; a null text counts as empty."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts), pa.float64())

    return score(text)
