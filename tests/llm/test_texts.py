"""Operators that relate texts to each other, against brute force on small made-up rows."""

import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidemark.llm import decontaminate, jaccard_join, substring_dedup

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, n_words long, deduplicated string, doc string"


def sentence(rnd, n):
    return [rnd.choice(["a", "b", "É", "the", "x-1", "Of", f"w{rnd.randrange(400)}"]) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    """Random texts with copies, near copies, shared passages and odd rows; extra columns have clashing names."""
    rnd = random.Random(4)
    base, shared = sentence(rnd, 120), sentence(rnd, 15)
    texts = [" ".join(sentence(rnd, rnd.randrange(1, 60))) for _ in range(40)]
    texts += [" ".join(sentence(rnd, 20) + shared + sentence(rnd, 9)) for _ in range(6)]
    for _ in range(25):
        near = list(base)
        for _ in range(rnd.randrange(5)):
            near[rnd.randrange(120)] = f"new{rnd.randrange(99)}"
        texts.append("  ".join(near))
    texts += [None, "", " \n\t ", "one", "one", "a b c", "A B C", "a b c d", " ".join(sentence(rnd, 9000)), "\x00 \x85 ½"]
    return [(i * 7 % 101, t, 1, "x", "y") for i, t in enumerate(texts)]


def test_repeated_passages(spark, rows):
    got = {r.doc_id: r.deduplicated for r in substring_dedup.remove_repeats(spark.createDataFrame(rows, SCHEMA).repartition(5), window=13, block_windows=300).collect()}
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t, *_ in rows}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][k : k + 13]), i)
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < i for j in range(13)}
        assert tuple(got[i]) == (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    assert sum(x.n_removed for x in got.values()) > 1000


def test_texts_with_one_common_phrase_have_no_repeats():
    # Made-up texts: all different but for five common words, whose windows all meet in one block.
    n = 150_000
    texts = pa.array([f"a{i} b{i} c{i} d{i} e{i} f{i} g{i} h{i} to be or not to b{i} c{i} d{i} e{i} f{i} g{i} h{i} i{i}" for i in range(n)])
    asked = list(substring_dedup.pack_windows(np.arange(n), np.zeros(n, np.int64), texts, 13, 1))
    assert sum(len(row["windows"] or b"") for b in asked for row in b.to_pylist()) == 8 * 9 * n
    assert sum(b.num_rows for b in substring_dedup.answer_block(iter(asked))) == 0


def test_near_duplicates(spark, rows):
    found = jaccard_join.similar_documents(spark.createDataFrame(rows, SCHEMA), size=4, percent=85)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in found.collect()}
    sets = {}
    for i, t, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER))
        sets[i] = {tuple(w[k : k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    links = {i: {j for j, y in sets.items() if i != j and x and y and 100 * len(x & y) >= 85 * len(x | y)} for i, x in sets.items()}
    for i in sets:
        seen, todo = {i}, [i]
        while todo:
            todo += [j for j in links[todo.pop()] if j not in seen and not seen.add(j)]
        assert got[i] == (len(sets[i]), min(seen), len(links[i]))
    assert max(map(len, links.values())) > 10


def test_large_groups_are_compared_in_blocks(spark, rows, monkeypatch):
    docs = spark.createDataFrame(rows, SCHEMA)
    columns = ["doc_id", "n_shingles", "component_id", "n_links"]
    whole = sorted(jaccard_join.similar_documents(docs).select(columns).collect())
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 5)
    monkeypatch.setattr(jaccard_join, "BLOCK_BITMAPS", 3)
    assert sorted(jaccard_join.similar_documents(docs).select(columns).collect()) == whole


def test_bitmaps_never_part_sets_that_link():
    rnd = np.random.default_rng(1)
    base = np.unique(rnd.integers(0, 1 << 63, 900).astype(np.uint64))
    sets = [np.unique(np.concatenate([base[: rnd.integers(300, 900)], rnd.integers(0, 1 << 63, rnd.integers(1, 200)).astype(np.uint64)])) for _ in range(80)]
    table = pa.table({"i": [0] * 80, "j": [1] * 80, "own": [k % 2 for k in range(80)], "name": range(80), "n": [len(x) for x in sets], "bitmap": [jaccard_join.bitmap(x) for x in sets]})
    edges = jaccard_join.sift(table, 80).to_pylist()
    group = {e["a"]: e["b"] for e in edges}
    linked = [(a, b) for a in range(0, 80, 2) for b in range(1, 80, 2) if 100 * len(np.intersect1d(sets[a], sets[b])) >= 80 * len(np.union1d(sets[a], sets[b]))]
    assert len(linked) > 20 and all(group.get(a, a) == group.get(b, b) for a, b in linked)


def test_a_chain_of_different_texts_is_not_compared_text_by_text(spark, monkeypatch):
    # Made-up texts: each shares half of its words with the next, so signatures chain them all.
    docs = spark.createDataFrame([(i, " ".join(f"w{k}" for k in range(40 * i, 40 * i + 80))) for i in range(300)], "doc_id long, text string")
    compared = []
    paired = jaccard_join._paired
    monkeypatch.setattr(jaccard_join, "_paired", lambda members, parts, sizes=None: compared.append(members) or paired(members, parts, sizes))
    assert {tuple(r) for r in jaccard_join.similar_documents(docs, percent=80).select("doc_id", "component_id", "n_links").collect()} == {(i, i, 0) for i in range(300)}
    assert [("text" in m.columns, m.count()) for m in compared][-1] == (True, 0)


def test_one_of_each_keeps_single_and_empty_rows(spark, rows):
    docs = spark.createDataFrame([*rows, rows[0], (None, "one", 1, "x", "y")], SCHEMA)
    kept = jaccard_join.one_of_each(docs)
    texts = [r.text for r in kept.collect()]
    assert kept.columns == docs.columns
    assert texts.count("one") == 1 and texts.count(rows[0][1]) == 1 and None in texts and "" in texts


@pytest.mark.parametrize("block_words", [200_000, 60])
def test_benchmark_passages(spark, rows, block_words):
    # Items cut from the documents, a short one, and odd ones.
    texts = [t for _, t, *_ in rows if t and len(t.split()) > 30]
    items = [(str(i), " ".join(t.split()[5:22])) for i, t in enumerate(texts[:12])] + [("s", "w1 the"), ("s", "w1 the"), ("n", None), ("e", "--"), (None, texts[20])]
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for name, t in items:
        w = word.findall((t or "").translate(LOWER))
        for k in range(max(1, len(w) - 9)) if w else ():
            windows[tuple(w[k : k + 10])].update([name] if name else [])
    docs = spark.createDataFrame(rows, SCHEMA)
    leaks = decontaminate.leaks_in(F.col("text"), spark.createDataFrame(items, "item_id string, text string"), "item_id", "text", 10, block_words)
    found = docs.select("doc_id", "text", leaks.alias("found")).withColumn("clean", decontaminate.without_spans(F.col("text"), F.col("found.spans")))
    for r in found.collect():
        w = word.findall((r.text or "").translate(LOWER))
        hit, names = set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if tuple(w[k : k + size]) in windows:
                    hit |= set(range(k, k + size))
                    names |= windows[tuple(w[k : k + size])]
        assert r.found.n_words == len(w) and sum(s["last"] - s["first"] for s in r.found.spans) == len(hit)
        assert r.found["items"] == sorted(names)
        assert word.findall(r.clean.translate(LOWER)) == [x for k, x in enumerate(w) if k not in hit]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id string, text string")
    assert substring_dedup.remove_repeats(docs).count() == 0
    assert jaccard_join.one_of_each(docs).count() == 0
    assert docs.select(decontaminate.leaks_in(F.col("text"), items, "item_id", "text")).count() == 0
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert one.select(decontaminate.leaks_in(F.col("text"), items, "item_id", "text").alias("x")).first().x.n_words == 2


@pytest.mark.parametrize("block_words", [200_000, 3])
def test_texts_without_leaks(spark, block_words):
    # Made-up items that overlap in the text.
    items = spark.createDataFrame([(1, "b c d"), (2, "d E-f")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "a, B c\nd e f! g"), (2, None), (3, "b c")], "id long, text string")
    clean = decontaminate.without_leaks(F.col("text"), items, "item_id", "text", 10, block_words)
    assert {r.id: r.x for r in docs.select("id", clean.alias("x")).collect()} == {1: "a, ! g", 2: "", 3: "b c"}
