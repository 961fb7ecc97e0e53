"""Models: embedding laws, split, planted signal, save and reload."""

import random

from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tidemark.operators import model as ML


def planted_rows(spark, n=1500, seed=1):
    # Made-up posts: up-minute and down-minute posts draw words from separate vocabularies.
    rnd = random.Random(seed)
    up = [f"moon{i}" for i in range(12)]
    down = [f"dump{i}" for i in range(12)]
    rows = []
    for i in range(n):
        label = rnd.randint(0, 1)
        vocab = up if label else down
        rows.append((i + 1, [rnd.choice(vocab) for _ in range(8)], label))
    return spark.createDataFrame(rows, "post_id long, words array<string>, label int")


def test_embedding_laws(spark):
    rows = planted_rows(spark, 200)
    vectors = ML.fit_word_vectors(rows)
    v = {r["word"]: r["vector"] for r in ML.word_vectors(vectors, spark).collect()}
    probe = spark.createDataFrame([(1, ["moon1"]), (2, ["moon1", "moon1"]), (3, ["moon1", "unseen"]),
                                   (4, ["unseen"]), (5, [])], "post_id long, words array<string>")
    got = {r["post_id"]: r["f"] for r in
           ML.embed(probe, vectors).select("post_id", vector_to_array("features").alias("f")).collect()}
    w = v["moon1"]
    close = lambda a, b: all(abs(x - y) < 1e-6 for x, y in zip(a, b))
    assert close(got[1], w) and close(got[2], w)
    assert close(got[3], [x / 2 for x in w])
    assert got[4] == [0.0, 0.0, 0.0] and got[5] == [0.0, 0.0, 0.0]


def test_same_seed_same_vectors(spark):
    rows = planted_rows(spark, 300)
    a = {r["word"]: r["vector"] for r in ML.word_vectors(ML.fit_word_vectors(rows, seed=7), spark).collect()}
    b = {r["word"]: r["vector"] for r in ML.word_vectors(ML.fit_word_vectors(rows.repartition(5), seed=7), spark).collect()}
    assert a == b


def test_vectors_do_not_depend_on_the_order_of_posts(spark):
    rows = planted_rows(spark, 300)
    a, b = ({r["word"]: r["vector"] for r in ML.word_vectors(ML.fit_word_vectors(x), spark).collect()}
            for x in (rows, rows.withColumn("post_id", 1000 - rows.post_id)))
    assert a == b


def test_many_blocks_and_rare_words_change_nothing(spark, monkeypatch):
    rows = planted_rows(spark, 200)
    rows = rows.withColumn("words", F.concat("words", F.array(F.concat(F.lit("only"), "post_id")))).union(
        spark.createDataFrame([(900, [], 1), (901, ["moon1"], None)], rows.schema))
    probe = rows.union(spark.createDataFrame([(902, ["unseen"] * 50, 1)], rows.schema))

    def learned():
        vectors = ML.fit_word_vectors(rows, size=4)
        embedded = ML.embed(probe, vectors)
        return sorted(vectors.collect()), {r.post_id: r.features for r in embedded.collect()}, embedded

    once, features, _ = learned()
    monkeypatch.setattr(ML, "PAIRS_PER_BLOCK", 100)
    monkeypatch.setattr(ML, "MAX_BROADCAST_NUMBERS", 0)
    monkeypatch.setattr(ML, "COMMON_WORDS", 50)
    again, others, embedded = learned()
    assert len(once) == 24 + 200 and len(features) == 203
    assert again == once and others == features
    # Only the vectors of common words are sent to every executor; the others meet their posts in a merge join.
    assert "SortMergeJoin" in embedded._jdf.queryExecution().executedPlan().toString()


def test_split_is_layout_free_and_balanced(spark):
    df = spark.range(1, 20001).withColumnRenamed("id", "post_id")
    a = df.select("post_id", ML.split_of("post_id").alias("s"))
    b = df.repartition(7).select("post_id", ML.split_of("post_id").alias("s"))
    assert a.exceptAll(b).count() == 0
    n = 20000
    train = a.filter("s = 'train'").count()
    assert abs(train - 0.7 * n) <= 4 * (0.21 * n) ** 0.5 + 1


def test_planted_signal_is_learned_and_survives_reload(spark, scratch_dir):
    rows = planted_rows(spark)
    vectors = ML.fit_word_vectors(rows)
    feats = ML.embed(rows, vectors).withColumn("split", ML.split_of("post_id"))
    clf = ML.fit_classifier(feats.filter("split = 'train'"))
    test = ML.predict(feats.filter("split = 'test'"), clf)
    from tidemark.operators.monitor import hard_auc

    assert hard_auc(test).first()["auc"] > 0.9
    before = ML.score(rows, vectors, clf).select("post_id", "prediction")
    root = f"{scratch_dir}/models"
    ML.save_models(spark, root, vectors, clf)
    loaded = ML.load_models(spark, root)
    after = ML.score(rows, *loaded).select("post_id", "prediction")
    assert before.exceptAll(after).count() == 0
    assert ML.load_models(spark, f"{scratch_dir}/none") is None


def test_probability_auc_ranks_scores(spark):
    rows = [(1, 0.9), (1, 0.8), (0, 0.7), (1, 0.6), (0, 0.2), (0, 0.1)]
    df = spark.createDataFrame(rows, "label int, probability double")
    # 3 positives x 3 negatives; one pair (0.7 over 0.6) is out of order.
    assert abs(ML.probability_auc(df) - 8 / 9) < 1e-9
    assert ML.probability_auc(df.filter("label = 1")) is None


def test_evaluate_with_probability(spark):
    from tests.conftest import data_dir
    from tidemark.plans.model import evaluate_model_auc

    rows = {r["split"]: r for r in evaluate_model_auc(spark, data_dir("odd"), score="probability").collect()}
    assert rows["train"]["n_posts"] + rows["test"]["n_posts"] == rows["all"]["n_posts"]
    assert all(r["auc"] is None or 0 <= r["auc"] <= 1 for r in rows.values())


def test_unreadable_model_raises(spark, scratch_dir):
    import pytest

    root = f"{scratch_dir}/models"
    # A made-up, broken model version: the folders exist but hold no model.
    spark.range(1).write.parquet(f"{root}/version=20990101T000000000000/word_vectors")
    spark.range(1).write.parquet(f"{root}/version=20990101T000000000000/classifier")
    with pytest.raises(Exception):
        ML.load_models(spark, root)
