"""Fill-in-the-middle text against a plain version, and the round trip back to the text."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm.fill_in_middle import exceptions, rearranged, restored

SCHEMA = "id long, text string, n long, form string, output string"


@pytest.fixture(scope="module")
def rows():
    """Texts of one to four bytes a character, with odd line breaks; extra columns have clashing names."""
    rnd = random.Random(2)
    texts = ["".join(rnd.choice("ab é€𝄞\n") for _ in range(rnd.randrange(1, 30))) for _ in range(60)]
    texts += [None, "", "\n", "\n\n", "one line", "has <P> in it", "half <", "S> of a mark", "x\r\ny\x85z ", "é" * 70_000 + "\nend", "same", "same"]
    return [(i, t, 1, "x", "y") for i, t in enumerate(texts)] + [(None, "no id\nat all", 1, "x", "y"), (3, texts[3], 1, "x", "y")]


def expected(key, text, unit, percent, suffix_first):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text) if unit == "line" else list(text)
    digest = hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return len(units), "plain", None, None, text
    if h[3] % 100 < suffix_first:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize(("unit", "percent", "suffix_first"), [("line", 100, 50), ("character", 100, 50), ("character", 60, 0)])
def test_texts_are_cut_and_restored(spark, rows, unit, percent, suffix_first):
    made = rearranged(F.col("text"), F.col("id"), unit=unit, percent=percent, suffix_first=suffix_first)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3).select("id", "text", made.alias("made"))
    got = docs.withColumn("back", restored(F.col("made.output"), F.col("made.form"))).collect()
    assert len(got) == len(rows)
    for r in got:
        assert tuple(r.made) == expected(r.id, r.text, unit, percent, suffix_first)
        assert r.back == (r.text or "")


def test_offsets_of_characters_and_bytes():
    text = "aé€\n𝄞z"
    index = exceptions(np.frombuffer(text.encode(), np.uint8))
    chars = np.arange(len(text) + 1)
    offsets = [len(text[:i].encode()) for i in chars]
    assert index.to_bytes(chars).tolist() == offsets
    assert index.to_chars(np.array(offsets)).tolist() == chars.tolist()
    assert len(index.places) == 3


def test_no_rows_and_unknown_units(spark):
    assert spark.createDataFrame([], SCHEMA).select(rearranged(F.col("text"), F.col("id"))).count() == 0
    with pytest.raises(ValueError, match="word"):
        rearranged(F.col("text"), F.col("id"), unit="word")
