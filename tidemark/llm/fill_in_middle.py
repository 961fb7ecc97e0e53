"""Fill-in-the-middle text: cut a text in three and move the middle to the end.

A model trained on such texts learns to fill a gap from what stands on both
sides of it.  The parts are marked, in one of two orders::

    psm    <P>prefix<S>suffix<M>middle
    spm    <S>suffix<P>prefix<M>middle

Texts are cut between lines or between characters, but stored as UTF-8.  Offsets
of characters and bytes are converted by an index of exceptions: only multibyte
characters are recorded, by position and total of excess bytes, so plain ASCII
stretches cost nothing and their offsets are plain arithmetic.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from .words import text_runs

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
RESULT = "struct<n:bigint,form:string,prefix_chars:bigint,middle_chars:bigint,output:string>"


class Exceptions(NamedTuple):
    """The multibyte characters of a stretch of UTF-8."""

    places: np.ndarray  #: position of each, in characters
    excess: np.ndarray  #: bytes beyond one per character, up to and including each; led by a 0

    def to_bytes(self, chars: np.ndarray) -> np.ndarray:
        """Byte offsets of character offsets."""
        return chars + self.excess[np.searchsorted(self.places, chars, "left")]

    def to_chars(self, offsets: np.ndarray) -> np.ndarray:
        """Character offsets of byte offsets between two characters."""
        return offsets - self.excess[np.searchsorted(self.places + self.excess[:-1], offsets, "left")]


def exceptions(data: np.ndarray) -> Exceptions:
    """Index the multibyte characters of UTF-8 bytes."""
    leads = np.flatnonzero(data >= 0xC0)
    head = data[leads]
    excess = np.concatenate([[0], np.cumsum(1 + (head >= 0xE0).astype(np.int64) + (head >= 0xF0))])
    return Exceptions(leads - excess[:-1], excess)


def line_cuts(data: np.ndarray, offsets: np.ndarray, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, ...]:
    """Lines of each text, and the byte offsets after ``first % (lines + 1)`` and ``second % (lines + 1)`` of them."""
    begins, ends = offsets[:-1], offsets[1:]
    breaks = np.flatnonzero(data == 10) + 1
    before = np.searchsorted(breaks, begins, "right")
    full = np.searchsorted(breaks, ends, "right") - before
    lines = full.copy()
    some = ends > begins
    lines[some] += data[ends[some] - 1] != 10
    padded = np.append(breaks, 0)

    def after(k: np.ndarray) -> np.ndarray:
        return np.where(k == 0, begins, np.where(k <= full, padded[np.minimum(before + k - 1, len(breaks))], ends))

    return lines, after(first % (lines + 1)), after(second % (lines + 1))


def character_cuts(index: Exceptions, offsets: np.ndarray, first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, ...]:
    """As ``line_cuts``, with characters in the place of lines."""
    edges = index.to_chars(offsets)
    chars = np.diff(edges)
    return chars, index.to_bytes(edges[:-1] + first % (chars + 1)), index.to_bytes(edges[:-1] + second % (chars + 1))


def rearranged(text: Column, key: Column, seed: int = 7, unit: str = "line", percent: int = 100, suffix_first: int = 50) -> Column:
    """Struct (n, form, prefix_chars, middle_chars, output) of a text.

    ``n`` counts the text's units: lines, each with its line break, or with
    ``unit="character"`` characters.  A hash of ``seed`` and ``key`` picks both cuts,
    whether the text is rearranged (``percent`` of them are) and in which form
    (``suffix_first`` percent are "spm", the others "psm"), so a row always gives the
    same result.  An empty text, and one that holds a mark itself, stays as it is:
    its form is "plain" and its parts are null.  A null text counts as empty, a null
    key as an empty string.
    """
    if unit not in ("line", "character"):
        raise ValueError(f"unknown unit {unit!r}")

    @F.arrow_udf(RESULT)
    def cut(texts: pa.Array, h1: pa.Array, h2: pa.Array, h3: pa.Array, h4: pa.Array) -> pa.Array:
        picks = [h.to_numpy(zero_copy_only=False) for h in (h1, h2, h3, h4)]
        columns: list[list] = [[], [], [], [], []]
        for row, data, offsets in text_runs(texts):
            index = exceptions(data)
            one, two, chosen, order = (p[row : row + len(offsets) - 1] for p in picks)
            n, a, b = line_cuts(data, offsets, one, two) if unit == "line" else character_cuts(index, offsets, one, two)
            a, b = np.minimum(a, b), np.maximum(a, b)
            begin = index.to_chars(offsets[:-1])
            prefix, middle = index.to_chars(a) - begin, index.to_chars(b) - index.to_chars(a)
            whole = data.tobytes()
            for i, (s, x, y, e) in enumerate(zip(offsets[:-1].tolist(), a.tolist(), b.tolist(), offsets[1:].tolist(), strict=True)):
                text = whole[s:e]
                if not text or chosen[i] % 100 >= percent or any(m in text for m in (b"<P>", b"<S>", b"<M>")):
                    made = ("plain", None, None, text)
                elif order[i] % 100 < suffix_first:
                    made = ("spm", int(prefix[i]), int(middle[i]), b"".join((b"<S>", whole[y:e], b"<P>", whole[s:x], b"<M>", whole[x:y])))
                else:
                    made = ("psm", int(prefix[i]), int(middle[i]), b"".join((b"<P>", whole[s:x], b"<S>", whole[y:e], b"<M>", whole[x:y])))
                for column, value in zip(columns, (int(n[i]), *made), strict=True):
                    column.append(value)
        types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
        arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
        return pa.StructArray.from_arrays([*arrays[:4], arrays[4].cast(pa.string())], ["n", "form", "prefix_chars", "middle_chars", "output"])

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    picks = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    return cut(text, *picks)


def restored(output: Column, form: Column) -> Column:
    """The text that ``rearranged`` made ``output`` from."""
    head, middle = F.substring_index(output, MIDDLE, 1), F.substring_index(output, MIDDLE, -1)

    def parts(mark: str) -> tuple[Column, Column]:
        """What stands between the leading mark and ``mark``, and what follows it."""
        return F.substr(F.substring_index(head, mark, 1), F.lit(4)), F.substring_index(head, mark, -1)

    prefix, suffix = parts(SUFFIX)
    suffix_led, prefix_next = parts(PREFIX)
    return F.when(form == "psm", F.concat(prefix, middle, suffix)).when(form == "spm", F.concat(prefix_next, middle, suffix_led)).otherwise(output)
