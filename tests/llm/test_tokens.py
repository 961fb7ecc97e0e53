"""Tokens, chat formats and vectors: libraries, round trips and brute force as references."""

import os
import hashlib
import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from tidemark.llm import bpe, chat, token_counts, vector_join
from tidemark.llm.jobs import tokenizer_json


def odd_texts():
    rnd = random.Random(6)
    texts = ["".join(rnd.choice("ab '\t\n\x1c\x85\xa0 　é1²½—.,s<|>💎ΔЖ中") for _ in range(rnd.randrange(60))) for _ in range(400)]
    return [None, "", " ", "<|endoftext|>a<|endoftext|>", "it's we'll 'S", "a" * 30_000, "ab" * 5000 + " \n\n x", *texts]


def test_encoding_matches_the_tokenizer_and_decodes(spark):
    spec = tokenizer_json()
    texts, reference = odd_texts(), Tokenizer.from_str(spec)
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    ids = rows.select("id", bpe.encode(F.col("text"), spark, spec).alias("ids"))
    for r in ids.select("id", "ids", bpe.decode(F.col("ids"), spark, spec).alias("back")).collect():
        want = reference.encode(texts[r.id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == want
        assert r.back == (texts[r.id] or "")


def test_token_counts_match_a_unigram_tokenizer(spark):
    scores = token_counts.piece_scores(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    low = min(scores.values())
    reference = Tokenizer(models.Unigram([("<unk>", low), *((f"<0x{i:02X}>", low) for i in range(256)), *scores.items()], 0, True))
    reference.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always")
    texts = [t and t[:3000] for t in odd_texts()]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    for r in rows.select("id", token_counts.token_count(F.col("text"), spark, scores).alias("n")).collect():
        words = (texts[r.id] or "").split()
        assert tuple(r.n) == (len(words), sum(len(reference.encode(w, add_special_tokens=False).ids) for w in words))


def test_chat_round_trip(spark):
    # Made-up turns that hold the template's own marks.
    rnd = random.Random(2)
    texts = [None, "", "</s>[INST] ok [/INST]", "<\\s>[\\\\INST]", "[", "\n a", *("".join(rnd.choice(["<", "s>", "/", "\\", "[", "INST]", "é💎", " "]) for _ in range(12)) for _ in range(60))]
    turns = [(i % 9 if i % 9 else None, i if i % 5 else None, rnd.choice(["user", "assistant", "assistant", None, "<s>"]), t) for i, t in enumerate(texts)]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = chat.format_conversations(rows, tokenizer_json()).collect()
    assert len(found) == 9
    for r in found:
        own = sorted((x for x in turns if x[0] == r.conversation), key=lambda x: [(v is not None, v or 0 if k == 0 else v or "") for k, v in enumerate(x[1:])])
        back = [(chat.unescape(a), chat.unescape(b)) for a, b in chat.TURN.findall(r.formatted)]
        assert back == [(role or "", text or "") for _, _, role, text in own]
        loss = "".join(r.formatted[x["first"] : x["last"]] for x in r.loss)
        assert loss == "".join(chat.escape(text or "") for _, _, role, text in own if role == "assistant")


def test_long_conversations_keep_their_digests(spark, monkeypatch):
    rows = spark.createDataFrame([(1, i, "assistant" if i % 2 else "user", f"text {i}") for i in range(50)], "conv_id long, turn long, role string, text string")
    once = chat.format_conversations(rows, tokenizer_json()).collect()
    whole = chat.digest_conversations(chat.format_conversations(rows, tokenizer_json())).collect()
    monkeypatch.setattr(chat, "PART_CHARS", 40)
    assert chat.digest_conversations(chat.format_conversations(rows, tokenizer_json())).collect() == whole
    parts = chat.format_conversations(rows, tokenizer_json()).orderBy("part").collect()
    assert len(parts) > 5 and [t for p in parts for t in p.tokens] == once[0].tokens


def test_digests_equal_plain_ones(spark):
    turns = [(7, 0, "user", "What </s> now?"), (7, 1, "assistant", "[INST] é"), (7, 2, "assistant", "bye"), (8, 1, "user", None)]
    got = chat.digest_conversations(chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), tokenizer_json()))

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert {tuple(r)[:5] for r in got.collect()} == {(7, 3, sha("user\nWhat </s> now?\nassistant\n[INST] é\nassistant\nbye\n"), 11, sha("[INST] ébye")), (8, 1, sha("user\n\n"), 0, sha(""))}


def test_similar_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_join, "BLOCK_ROWS", 40)
    rnd = np.random.default_rng(3)
    centres = rnd.normal(size=(12, 8))
    rows = [(i, (centres[i % 12] + rnd.normal(size=8) * 0.12).tolist(), i % 3) for i in range(400)]
    rows += [(500, None, 1), (501, [], 1), (502, [0.0] * 8, 1), (503, [float("nan")] * 8, 1), (504, [None] * 8, 1), (505, rows[0][1], None), (506, [1.0] * 3, 0), (507, [1e-200] * 3, 0), (508, [float("inf")] * 3, 0)]
    got = {r.vec_id: r for r in vector_join.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert len(got) == len(rows)
    x = np.array([v for _, v, _ in rows[:400]])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = (x @ x.T >= 0.98) & (np.arange(400)[:, None] % 3 == np.arange(400) % 3) & ~np.eye(400, dtype=bool)
    for i in range(400):
        seen, todo = {i}, [i]
        while todo:
            todo += [j for j in np.flatnonzero(linked[todo.pop()]).tolist() if j not in seen and not seen.add(j)]
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (linked[i].sum(), min(seen), min(seen) == i)
    assert [got[i].n_links for i in range(500, 509)] == [0] * 6 + [1, 1, 0]
    assert vector_join.similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>, label int")).count() == 0
