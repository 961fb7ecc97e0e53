"""Learned operators: held-out accuracy on the stored tables, and defined results for odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.llm import jobs, language, toxicity, urls

ODD = [(1, None), (2, ""), (3, "123 !?"), (4, "a"), (5, "the " * 50_000)]


def test_language_accuracy(spark):
    tables = data_dir("sf0.01")
    found = jobs.document_languages(spark, tables).join(spark.read.parquet(f"{tables}/documents.parquet"), "doc_id")
    right = found.where("held_out and lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_language_of_odd_texts(spark):
    # Made-up training texts.
    known = spark.createDataFrame([("the cat and the dog", "en"), ("der Hund und die Katze", "de"), ("le chat et le chien", "fr"), (None, "fr"), ("x", None)] * 5, "text string, lang string")
    texts = spark.createDataFrame(ODD, "id int, text string")
    got = {r.id: r.x for r in texts.select("id", language.identify(F.col("text"), language.fit(known, "text", "lang")).alias("x")).collect()}
    assert [got[i].lang for i in (1, 2, 3)] == ["und"] * 3 and got[5].lang == "en"
    assert all(0 <= x.score <= 1 for x in got.values())
    none = language.fit(known.limit(0), "text", "lang")
    assert {r.x.lang for r in texts.select(language.identify(F.col("text"), none).alias("x")).collect()} == {"und"}


def test_languages_of_a_single_family(spark):
    # Made-up training texts.
    known = spark.createDataFrame([("the cat and the dog", "en"), ("der Hund und die Katze", "de")], "text string, lang string")
    got = known.select("lang", language.identify(F.col("text"), language.fit(known, "text", "lang"))["lang"].alias("found")).collect()
    assert sorted(r.found for r in got) == ["de", "en"] and all(r.lang == r.found for r in got)


def test_every_language_is_learned(spark):
    # Made-up languages of a few invented words each; the last one is the rarest.
    letters = np.random.default_rng(3).integers(97, 123, (120, 12, 6), np.uint8)
    words = [[bytes(word).decode() for word in own] for own in letters]
    known = [(" ".join(own[i:] + own[:i]), f"x{k:03}") for k, own in enumerate(words) for i in range(2 if k == 119 else 3)]
    model = language.fit(spark.createDataFrame(known, "text string, lang string"), "text", "lang")
    texts = spark.createDataFrame([(f"x{k:03}", " ".join(own[::-1])) for k, own in enumerate(words)], "lang string, text string")
    got = {r.lang: r.x.lang for r in texts.select("lang", language.identify(F.col("text"), model).alias("x")).collect()}
    assert got == {name: name for name in got}


def test_toxicity_accuracy(spark):
    tables = data_dir("sf0.1")
    found = jobs.document_toxicity(spark, tables).join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id").where("held_out")
    share = {r.toxic: r.share for r in found.groupBy("toxic").agg(F.avg("predicted").alias("share")).collect()}
    assert share[1] > 0.8 and share[0] < 0.02


def test_toxicity_tolerates_inserted_characters(spark):
    # Made-up texts around one invented insult.
    plain = [f"{a} {b} walks by the {c} river" for a in ("red", "green", "blue", "grey") for b in ("fox", "hen", "cow") for c in ("wide", "deep", "slow")]
    rows = [(t, 0) for t in plain] + [(f"{t.split()[i % 4]} blurgnip {t}", 1) for i, t in enumerate(plain)]
    model = toxicity.fit(spark.createDataFrame([*rows, (None, 1), ("x", None)], "text string, toxic int"), "text", "toxic")
    odd = [*ODD, (6, "you b-l-u-r-g-n-i-p there"), (7, "you blurxgnip there"), (8, "you b l u r g n i p there"), (9, "you walk there")]
    got = {r.id: r.x for r in spark.createDataFrame(odd, "id int, text string").select("id", toxicity.toxicity(F.col("text"), model).alias("x")).collect()}
    assert all(0 <= x <= 1 for x in got.values())
    assert min(got[6], got[7], got[8]) > 0.5 > max(got[1], got[2], got[9])


RULES = [urls.Rule("com", "/", True), urls.Rule("example.com", "/en/", False), urls.Rule("www.example.com", "/en/", True)]


@pytest.mark.parametrize(("url", "host", "path", "rule", "verdict"), [
    ("http://Example.COM/en/1?x=/y#z", "example.com", "/en/1", "example.com/en/", "block"),
    ("https://a.www.example.com/en/", "a.www.example.com", "/en/", "www.example.com/en/", "allow"),
    ("https://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
    ("x://com", "com", "", None, None), ("com/en/", "", "", None, None), (None, "", "", None, None), ("", "", "", None, None),
    ("a://b://c/d\n?e", "b:", "//c/d\n", None, None),
])
def test_url_rules(spark, url, host, path, rule, verdict):
    got = urls.judge(spark.createDataFrame([(1, url, "own")], "page_id long, url string, host string"), RULES).first()
    assert (got.host, got.path, got.rule) == (host, path, rule)
    assert got.verdict == (verdict or "allow")


def test_urls_without_a_rule_are_judged_natively(spark):
    found = jobs.page_url_verdicts(spark, data_dir("sf0.001"))
    assert {r.verdict for r in found.select("verdict").collect()} <= {"allow", "block"}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
