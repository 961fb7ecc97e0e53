"""Jobs without reference SQL, checked against brute force or their laws."""

import re

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.functions.porter import stem
from tidemark.functions.text import ENGLISH_STOP_WORDS
from tidemark.operators import model as ML
from tidemark.plans import ingest, model, text, trend
from tidemark.sources import fs

STOP = set(ENGLISH_STOP_WORDS)


def words_of(t):
    toks = [w for w in re.split(r"[ \t\n\x0b\x0c\r]", (t or "").lower()) if w]
    return [stem(w) for w in toks if w not in STOP]


def test_post_words_brute_force(spark):
    d = data_dir("odd")
    got = {r["post_id"]: r["words"] for r in text.post_words(spark, d).collect()}
    want = {r["post_id"]: words_of(r["text"]) for r in spark.read.parquet(f"{d}/posts.parquet").collect()}
    assert got == want


def test_feed_post_words_brute_force(spark):
    d = data_dir("odd")
    got = {(r["feed_part"], r["feed_offset"]): r["words"] for r in text.feed_post_words(spark, d).collect()}
    want = {(r["feed_part"], r["feed_offset"]): words_of(r["text"]) for r in ingest.decode_post_feed(spark, d).collect()}
    assert got == want


def test_training_rows_and_vocabulary(spark):
    d = data_dir("odd")
    rows = text.training_rows(spark, d)
    labelled = trend.label_posts_current(spark, d)
    assert rows.count() == labelled.count()
    assert rows.select("post_id", "label").exceptAll(labelled.select("post_id", "label")).count() == 0
    occ, posts = {}, {}
    for r in rows.collect():
        for w in r["words"]:
            occ[w] = occ.get(w, 0) + 1
        for w in set(r["words"]):
            posts[w] = posts.get(w, 0) + 1
    got = {r["word"]: (r["occurrences"], r["posts"]) for r in text.embedding_vocabulary(spark, d).collect()}
    assert got == {w: (occ[w], posts[w]) for w in occ}
    vectors = model.fit_word_vectors(spark, d)
    assert {r["word"] for r in vectors.collect()} == set(occ)
    assert all(len(r["vector"]) == 3 for r in vectors.collect())


def test_model_laws(spark):
    d = data_dir("sf0.01")
    n = text.training_rows(spark, d).count()
    auc = {r["split"]: (r["n_posts"], r["auc"]) for r in model.evaluate_model_auc(spark, d).collect()}
    assert set(auc) == {"train", "test", "all"}
    assert auc["train"][0] + auc["test"][0] == auc["all"][0] == n
    assert all(a is None or 0 <= a <= 1 for _, a in auc.values())
    split = model.split_train_test(spark, d)
    train = split.filter("split = 'train'").count()
    assert abs(train - 0.7 * n) <= 4 * (0.21 * n) ** 0.5 + 1
    terms = [r["term"] for r in model.fit_price_classifier(spark, d).collect()]
    assert terms == ["intercept", "f0", "f1", "f2"]
    preds = model.predict_post_direction(spark, d)
    feats = model.embed_post_words(spark, d)
    # Posts with equal features get equal predictions.
    per_feature = preds.join(feats, "post_id").groupBy(F.col("features").cast("string")).agg(
        F.countDistinct("prediction").alias("k"))
    assert per_feature.filter("k > 1").count() == 0


def test_save_and_reload_keeps_predictions(spark):
    d = data_dir("odd")
    rows = text.training_rows(spark, d)
    vectors, feats = model.featurised(spark, rows)
    before = ML.predict(feats, ML.fit_classifier(feats)).select("post_id", "prediction")
    after = model.save_and_reload_model(spark, d)
    assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0


def test_train_saves_a_model_version(spark, scratch_dir):
    d = data_dir("odd")
    root = f"{scratch_dir}/models"
    metrics = model.train_price_model_job(spark, text.training_rows(spark, d), root)
    assert {r["split"] for r in metrics.collect()} == {"train", "test", "all"}
    first = ML.latest_version(spark, root)
    assert first is not None and fs.exists(spark, f"{first}/classifier")
    model.train_price_model_job(spark, text.training_rows(spark, d), root)
    assert ML.latest_version(spark, root) > first


def test_score_unscored_posts(spark, scratch_dir):
    d = data_dir("odd")
    work = scratch_dir
    model.train_price_model_job(spark, text.training_rows(spark, d), f"{work}/models")
    posts_src = f"{d}/posts.parquet"
    scored = model.score_unscored_job(spark, posts_src, f"{work}/posts", f"{work}/models")
    original = spark.read.parquet(posts_src)
    todo = original.filter("prediction IS NULL")
    assert scored.count() == todo.count()
    assert scored.filter("prediction IS NULL OR processed_at IS NULL").count() == 0
    from tidemark.sources.tables import read_table

    table = read_table(spark, f"{work}/posts")
    assert table.count() == original.count()
    assert table.filter("prediction IS NULL").count() == 0
    kept = original.filter("prediction IS NOT NULL")
    assert kept.exceptAll(table).count() == 0
    # Equal words give equal predictions.
    with_words = scored.join(text.post_words(spark, d), "post_id").groupBy(F.col("words").cast("string")).agg(
        F.countDistinct("prediction").alias("k"))
    assert with_words.filter("k > 1").count() == 0


def test_retrain_after_stop_counts_stored_and_backlog_posts(spark):
    from tidemark.operators.decode import POST_COLUMNS, parse_posts, valid_rows
    from tidemark.operators.labels import label_posts
    from tidemark.plans.streams import retrain_after_stop

    d = data_dir("odd")
    metrics = {r["split"]: (r["n_posts"], r["auc"]) for r in retrain_after_stop(spark, d).collect()}
    stored = spark.read.parquet(f"{d}/posts.parquet").select("post_id", "ts", "text")
    backlog = valid_rows(parse_posts(spark.read.parquet(f"{d}/post_feed.parquet")), POST_COLUMNS)
    caught_up = spark.read.parquet(f"{d}/trend.parquet").select("ts", "avg_ask", "is_up") \
        .unionByName(trend.caught_up_rows(spark, d))
    want = label_posts(stored, caught_up).count() + label_posts(backlog, caught_up, keep=("ts", "text")).count()
    assert metrics["all"][0] == want
    assert metrics["train"][0] + metrics["test"][0] == want
    assert all(a is None or 0 <= a <= 1 for _, a in metrics.values())


def test_embedding_equals_join_on_word_vectors(spark):
    from pyspark.ml.functions import vector_to_array

    d = data_dir("odd")
    rows = text.training_rows(spark, d)
    vectors = ML.fit_word_vectors(rows)
    vec = ML.word_vectors(vectors, spark)
    # Average by hand: explode the words, join their vectors, sum, divide by all words.
    exploded = rows.select("post_id", F.size("words").alias("n"), F.explode_outer("words").alias("word"))
    joined = exploded.join(vec, "word", "left")
    summed = joined.groupBy("post_id", "n").agg(*[
        F.sum(F.coalesce(F.col("vector")[i], F.lit(0.0))).alias(f"s{i}") for i in range(3)])
    manual = {r["post_id"]: [0.0 if r["n"] == 0 else r[f"s{i}"] / r["n"] for i in range(3)]
              for r in summed.collect()}
    got = {r["post_id"]: r["f"] for r in
           ML.embed(rows, vectors).select("post_id", vector_to_array("features").alias("f")).collect()}
    assert set(got) == set(manual)
    assert all(abs(a - b) < 1e-6 for k in got for a, b in zip(got[k], manual[k]))


def test_predictions_equal_the_linear_rule(spark):
    from pyspark.ml.functions import vector_to_array

    d = data_dir("odd")
    rows = text.training_rows(spark, d)
    vectors, feats = model.featurised(spark, rows)
    clf = ML.fit_classifier(feats)
    w = {r["term"]: r["weight"] for r in ML.classifier_terms(clf, spark).collect()}
    got = ML.predict(feats, clf).select("post_id", vector_to_array("features").alias("f"), "prediction").collect()
    for r in got:
        margin = w["intercept"] + sum(w[f"f{i}"] * r["f"][i] for i in range(3))
        if abs(margin) > 1e-9:
            assert r["prediction"] == (margin > 0), r["post_id"]


def test_classifier_weights_maximise_training_likelihood(spark):
    import math

    from pyspark.ml.functions import vector_to_array

    d = data_dir("odd")
    _, feats = model.featurised(spark, text.training_rows(spark, d))
    train = feats.filter("split = 'train'")
    clf = ML.fit_classifier(train)
    w = {r["term"]: r["weight"] for r in ML.classifier_terms(clf, spark).collect()}
    data = [(r["f"], r["label"]) for r in train.select(vector_to_array("features").alias("f"), "label").collect()]

    def loglik(weights):
        total = 0.0
        for f, y in data:
            m = weights["intercept"] + sum(weights[f"f{i}"] * f[i] for i in range(3))
            total += -math.log1p(math.exp(-m)) if y == 1 else -math.log1p(math.exp(m))
        return total

    best = loglik(w)
    for term in w:
        for step in (1e-3, -1e-3):
            moved = dict(w)
            moved[term] += step * (1 + abs(w[term]))
            assert loglik(moved) <= best + 1e-6 * len(data), (term, step)


def test_split_keeps_label_shares(spark):
    d = data_dir("sf0.01")
    rows = text.training_rows(spark, d).join(model.split_train_test(spark, d), "post_id")
    n = rows.count()
    p = rows.filter("label = 1").count() / n
    for part in ("train", "test"):
        sub = rows.filter(F.col("split") == part)
        size = sub.count()
        share = sub.filter("label = 1").count() / size
        assert abs(share - p) <= 4 * (p * (1 - p) / size) ** 0.5 + 1 / size, part


def test_empty_trend_means_no_mark(spark, tmp_path):
    d = data_dir("sf0.001")
    folder = str(tmp_path)
    for t in ("quotes", "posts", "quote_feed", "post_feed"):
        spark.read.parquet(f"{d}/{t}.parquet").write.parquet(f"{folder}/{t}.parquet")
    spark.read.parquet(f"{d}/trend.parquet").limit(0).write.parquet(f"{folder}/trend.parquet")
    assert trend.trend_high_water_mark(spark, folder).first()["mark"] is None
    assert trend.ignored_late_quotes(spark, folder).count() == 0
    symbol_quotes = spark.read.parquet(f"{d}/quotes.parquet").filter(F.rtrim("symbol") == "ZOLUSDX").count()
    assert trend.pending_quotes(spark, folder).count() == symbol_quotes
    # With no mark, a refresh writes every minute whose successor has quotes.
    assert trend.refresh_trend(spark, folder).count() == trend.minute_trend(spark, folder).count()


def test_named_tables_and_models_are_used_again(spark, scratch_dir, monkeypatch):
    from tests.conftest import data_dir
    from tidemark.plans import model, streams, trend

    d = data_dir("sf0.001")
    for job in (trend.refresh_trend, trend.catch_up_trend, trend.append_new_trend_rows):
        loc = f"{scratch_dir}/{job.__name__}"
        assert job(spark, d, trend_table=loc).count() > 0
        assert job(spark, d, trend_table=loc).count() == 0
    models = f"{scratch_dir}/models"
    model.train_price_model(spark, d, models=models)

    def no_training(*_):
        raise AssertionError("trained although models were given")

    monkeypatch.setattr(streams, "train_price_model_job", no_training)
    monkeypatch.setattr(model, "train_price_model_job", no_training)
    first = streams.score_post_feed(spark, d, models=models, output=f"{scratch_dir}/live")
    assert first.filter("prediction IS NOT NULL").count() == first.count() > 0
    assert streams.score_post_feed(spark, d, models=models, output=f"{scratch_dir}/live").count() == 0
    assert model.score_unscored_posts(spark, d, models=models, target=f"{scratch_dir}/posts").count() > 0
    assert model.score_unscored_posts(spark, d, models=models, target=f"{scratch_dir}/posts").count() == 0
