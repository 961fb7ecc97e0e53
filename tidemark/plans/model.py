"""Model jobs: word vectors, features, split, classifier, predictions, AUC,
save/reload, the whole training run and backfill scoring."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import MAIN_KEYWORD, MAIN_SYMBOL
from tidemark.functions.text import model_words
from tidemark.functions.time import bucket_start
from tidemark.operators import model as ML
from tidemark.operators.filters import track_keywords
from tidemark.operators.ids import row_index
from tidemark.operators.joins import broadcast_if_small
from tidemark.operators.labels import label_posts
from tidemark.operators.monitor import hard_auc
from tidemark.operators.signals import market_figures
from tidemark.operators.trend import symbol_rows
from tidemark.plans.common import table, table_path
from tidemark.plans.text import training_rows
from tidemark.plans.trend import current_trend_rows
from tidemark.session import cut_lineage, new_workspace
from tidemark.sources import fs
from tidemark.sources.tables import read_table, replace_table

SPLITS = ("train", "test", "all")


def featurised(spark: SparkSession, rows: DataFrame, seed: int = ML.WORD_VECTOR_SEED,
               split_seed: int = ML.SPLIT_SEED):
    """(vectors model, rows with features and split), materialised once."""
    vectors = ML.fit_word_vectors(rows, seed=seed)
    feats = ML.embed(rows, vectors).withColumn("split", ML.split_of("post_id", split_seed))
    return vectors, cut_lineage(feats)


def fit_word_vectors(spark: SparkSession, tables_dir: str, seed: int = ML.WORD_VECTOR_SEED) -> DataFrame:
    """A learned 3-dimensional vector for every word of the labelled posts."""
    vectors = ML.fit_word_vectors(training_rows(spark, tables_dir), seed=seed)
    return ML.word_vectors(vectors, spark)


def embed_post_words(spark: SparkSession, tables_dir: str, seed: int = ML.WORD_VECTOR_SEED) -> DataFrame:
    """Each labelled post as the average of its word vectors."""
    rows = training_rows(spark, tables_dir)
    vectors = ML.fit_word_vectors(rows, seed=seed)
    return ML.embed(rows, vectors).select("post_id", vector_to_array("features").alias("features"))


def split_train_test(spark: SparkSession, tables_dir: str, seed: int = ML.SPLIT_SEED) -> DataFrame:
    """Seeded 70/30 split of the labelled posts."""
    labelled = label_posts(table(spark, tables_dir, "posts"), current_trend_rows(spark, tables_dir), keep=("post_id",))
    return labelled.select("post_id", ML.split_of("post_id", seed).alias("split"))


def _fitted(spark, tables_dir):
    rows = training_rows(spark, tables_dir)
    vectors, feats = featurised(spark, rows)
    train = feats.filter(F.col("split") == "train")
    classifier = ML.fit_classifier(train) if not train.isEmpty() else None
    return vectors, feats, classifier


def fit_price_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights of the classifier fitted on the training part."""
    _, _, classifier = _fitted(spark, tables_dir)
    if classifier is None:
        return spark.createDataFrame([], "term string, weight double")
    return ML.classifier_terms(classifier, spark)


def predict_post_direction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard predictions of the fitted classifier for every labelled post."""
    _, feats, classifier = _fitted(spark, tables_dir)
    if classifier is None:
        return feats.select("post_id", "split", "label", F.lit(None).cast("boolean").alias("prediction"))
    return ML.predict(feats, classifier).select("post_id", "split", "label", "prediction")


def auc_by_split(predictions: DataFrame) -> DataFrame:
    """AUC of hard predictions for 'train', 'test' and 'all' (one pass)."""
    tagged = predictions.select(
        F.explode(F.array(F.col("split"), F.lit("all"))).alias("split"), "label", "prediction"
    )
    out = hard_auc(tagged, by=["split"]).select("split", F.col("n").alias("n_posts"), "auc")
    present = predictions.sparkSession.createDataFrame([(s,) for s in SPLITS], "split string")
    return present.join(out, "split", "left").select(
        "split", F.coalesce("n_posts", F.lit(0)).cast("long").alias("n_posts"), "auc"
    )


def evaluate_model_auc(spark: SparkSession, tables_dir: str, score: str = "prediction") -> DataFrame:
    """AUC of the classifier per split: of its hard predictions (the default),
    or with ``score="probability"`` of its predicted probability of label 1."""
    if score == "prediction":
        return auc_by_split(predict_post_direction(spark, tables_dir))
    if score != "probability":
        raise ValueError(f"unknown score {score!r}")
    _, feats, classifier = _fitted(spark, tables_dir)
    scored = cut_lineage(ML.predict(feats, classifier, probability="probability")) if classifier else feats
    rows = []
    for split in SPLITS:
        part = scored if split == "all" else scored.filter(F.col("split") == split)
        n = part.count()
        auc = ML.probability_auc(part) if classifier is not None and n else None
        rows.append((split, n, auc))
    return spark.createDataFrame(rows, "split string, n_posts long, auc double")


def train_price_model_job(spark: SparkSession, rows: DataFrame, model_root: str) -> DataFrame:
    """The whole training run over prepared training rows; saves the refitted
    models as the newest version under ``model_root`` and returns the metrics."""
    vectors, feats = featurised(spark, rows)
    train = feats.filter(F.col("split") == "train")
    if vectors is None or train.isEmpty():
        metrics = auc_by_split(feats.withColumn("prediction", F.lit(None).cast("boolean")))
        return metrics
    evaluated = ML.predict(feats, ML.fit_classifier(train))
    metrics = cut_lineage(auc_by_split(evaluated))
    # The saved classifier is refitted on every labelled post.
    ML.save_models(spark, model_root, vectors, ML.fit_classifier(feats))
    return metrics


def train_price_model(spark: SparkSession, tables_dir: str, models: str | None = None) -> DataFrame:
    """Label, embed, split, fit, evaluate, refit on everything and save as the
    newest version under ``models`` (default: a new folder)."""
    root = models or new_workspace(spark, "models")
    return train_price_model_job(spark, training_rows(spark, tables_dir), root)


def save_and_reload_model(spark: SparkSession, tables_dir: str, models: str | None = None) -> DataFrame:
    """Predictions of models refitted on all labelled posts, after a save and a reload."""
    rows = training_rows(spark, tables_dir)
    vectors, feats = featurised(spark, rows)
    if vectors is None or feats.isEmpty():
        return spark.createDataFrame([], "post_id long, prediction boolean")
    root = models or new_workspace(spark, "models")
    ML.save_models(spark, root, vectors, ML.fit_classifier(feats))
    loaded = ML.load_models(spark, root)
    return ML.score(rows, *loaded).select("post_id", "prediction")


def score_unscored_job(spark: SparkSession, posts_source: str, posts_loc: str, model_root: str) -> DataFrame:
    """Score stored posts without a prediction with the newest saved models and
    write the posts table at ``posts_loc`` as a new image with them merged in.

    Returns the scored rows (post_id, prediction, processed_at).  Already scored
    posts are left unchanged.
    """
    posts = read_table(spark, posts_source)
    todo = posts.filter(F.col("prediction").isNull()).withColumn("words", model_words(F.col("text")))
    if todo.isEmpty():
        return spark.createDataFrame([], "post_id long, prediction boolean, processed_at timestamp")
    loaded = ML.load_models(spark, model_root)
    if loaded is None:
        raise FileNotFoundError(f"no saved models under {model_root}")
    scored = cut_lineage(
        ML.score(todo, *loaded).select("post_id", "prediction", F.current_timestamp().alias("processed_at"))
    )
    updates = scored.select("post_id", F.col("prediction").alias("_p"), F.col("processed_at").alias("_at"))
    merged = posts.join(updates, "post_id", "left").select(
        *[
            F.coalesce("_p", "prediction").alias(c) if c == "prediction"
            else F.when(F.col("_p").isNotNull(), F.col("_at")).otherwise(F.col(c)).alias(c)
            if c == "processed_at" else F.col(c)
            for c in posts.columns
        ]
    )
    replace_table(merged, posts_loc)
    return scored


def score_unscored_posts(spark: SparkSession, tables_dir: str, models: str | None = None,
                         target: str | None = None) -> DataFrame:
    """Backfill predictions for posts never scored; returns the scored rows.

    ``models`` is where ``train_price_model`` saved its models; without it they
    are trained first.  The posts table at ``target`` is updated in place; when
    there is none, it is filled from the stored posts.
    """
    work = new_workspace(spark, "backfill")
    if models is None:
        models = f"{work}/models"
        train_price_model_job(spark, training_rows(spark, tables_dir), models)
    target = target or f"{work}/posts"
    source = target if fs.exists(spark, target) else table_path(tables_dir, "posts")
    return score_unscored_job(spark, source, target, models)


def in_time_order(rows: DataFrame) -> tuple[DataFrame, int]:
    """Rows with ``_i``, the number of their UTC minute among the distinct minutes of all rows (from 0), and how many there are.

    Posts of one minute share their label, so they are never parted between training and testing.
    """
    minutes = row_index(rows.select(bucket_start("ts").alias("_minute")).distinct(), ["_minute"], "_i")
    numbered = rows.withColumn("_minute", bucket_start("ts")).join(broadcast_if_small(minutes), "_minute")
    return cut_lineage(numbered), minutes.count()


def _auc(predictions: DataFrame) -> float | None:
    return hard_auc(predictions).first()["auc"]


def walk_forward_auc(spark: SparkSession, tables_dir: str, blocks: int = 6) -> DataFrame:
    """Honest test of the price model: learn from the past only, and predict the posts that came next.

    The timeline is cut into ``blocks`` with equally many minutes that have labelled
    posts.  From the second block on, word vectors and classifier are learned from
    all earlier blocks and judged on this one.
    """
    rows, n = in_time_order(training_rows(spark, tables_dir))
    rows = rows.withColumn("block", F.expr(f"cast({int(blocks)} * _i div {max(n, 1)} as int)"))
    found = []
    for block in range(1, int(blocks)):
        past, present = rows.where(F.col("block") < block), rows.where(F.col("block") == block)
        if present.isEmpty():
            continue
        vectors = ML.fit_word_vectors(past)
        classifier = ML.fit_classifier(cut_lineage(ML.embed(past, vectors)))
        judged = ML.predict(ML.embed(present, vectors), classifier)
        span = judged.agg(F.min("_minute"), F.max("_minute"), F.count(F.lit(1)))
        found.append(hard_auc(judged).select("auc").crossJoin(span).select(
            F.lit(block).alias("block"), F.col("min(_minute)").alias("test_from"), F.col("max(_minute)").alias("test_to"),
            F.lit(past.count()).cast("long").alias("train_posts"), F.col("count(1)").alias("test_posts"), "auc"))
    if not found:
        return spark.createDataFrame([], "block int, test_from timestamp, test_to timestamp, train_posts long, test_posts long, auc double")
    return cut_lineage(reduce(DataFrame.union, found))


def tune_price_model(spark: SparkSession, tables_dir: str, vector_sizes=(3, 10, 30), penalties=(0.0, 0.01, 0.1),
                     models: str | None = None) -> DataFrame:
    """Choose the model's vector size and penalty by how well it predicts later posts.

    Every pair of settings learns from the first 70 percent of the minutes and is
    judged on the rest.  The best pair (of equal ones the smaller vectors, then the
    greater penalty) is refitted on all labelled posts and saved as the newest version
    under ``models`` (default: a new folder).  Word vectors and features are made once
    per size and shared by all penalties.
    """
    rows, n = in_time_order(training_rows(spark, tables_dir))
    past, later = rows.where(10 * F.col("_i") < 7 * n), rows.where(10 * F.col("_i") >= 7 * n)
    sizes = past.count(), later.count()
    found = []
    for size in map(int, vector_sizes):
        vectors = ML.fit_word_vectors(past, size=size) if sizes[0] else None
        features, unseen = (cut_lineage(ML.embed(part, vectors, size=size)) for part in (past, later))
        for penalty in map(float, penalties):
            auc = _auc(ML.predict(unseen, ML.fit_classifier(features, penalty=penalty))) if all(sizes) else None
            found.append((size, penalty, *sizes, auc))
    best = max(found, key=lambda r: (-1.0 if r[4] is None else r[4], -r[0], r[1]))
    vectors = ML.fit_word_vectors(rows, size=best[0])
    if vectors is not None:
        classifier = ML.fit_classifier(cut_lineage(ML.embed(rows, vectors)), penalty=best[1])
        ML.save_models(spark, models or new_workspace(spark, "models"), vectors, classifier)
    schema = "vector_size int, penalty double, train_posts long, validation_posts long, auc double, chosen boolean"
    return spark.createDataFrame([(*r, r == best) for r in found], schema)


def compare_inputs(rows: DataFrame) -> DataFrame:
    """AUC on later posts of models that learn from all or only ``relevant`` posts, and from text, ``market`` or both.

    Each model learns from the first 70 percent of the minutes of all rows and is
    judged on the rest.  Word vectors are learned once per choice of posts.
    """
    rows, n = in_time_order(rows)
    found = []
    for posts, chosen in (("all", rows), ("relevant", rows.where("relevant"))):
        past, later = chosen.where(10 * F.col("_i") < 7 * n), chosen.where(10 * F.col("_i") >= 7 * n)
        sizes = past.count(), later.count()
        vectors = ML.fit_word_vectors(past) if sizes[0] else None
        seen, unseen = (cut_lineage(ML.embed(part, vectors, out="_text").withColumn("text", vector_to_array("_text"))) for part in (past, later))
        for inputs, columns in (("text", ["text"]), ("market", ["market"]), ("both", ["text", "market"])):
            features = array_to_vector(F.concat(*columns))
            auc = None
            if all(sizes):
                classifier = ML.fit_classifier(seen.select("label", features.alias("features")))
                auc = _auc(ML.predict(unseen.select("label", features.alias("features")), classifier))
            found.append((posts, inputs, *sizes, auc))
    return rows.sparkSession.createDataFrame(found, "posts string, inputs string, train_posts long, validation_posts long, auc double")


def compare_model_inputs(spark: SparkSession, tables_dir: str, keyword: str = MAIN_KEYWORD, symbol: str = MAIN_SYMBOL) -> DataFrame:
    """What should the price model learn from: all posts or those that name the coin and repeat no other post,
    and their text, the market before them, or both?"""
    trend = current_trend_rows(spark, tables_dir)
    posts = table(spark, tables_dir, "posts")
    relevant = track_keywords(posts, [keyword]).where(~F.col("text").startswith("RT @")).select("post_id", F.lit(True).alias("_named"))
    rows = label_posts(posts, trend).join(relevant, "post_id", "left").select(
        "post_id", "ts", model_words(F.col("text")).alias("words"), "label", F.coalesce("_named", F.lit(False)).alias("relevant"))
    return compare_inputs(market_figures(rows, symbol_rows(table(spark, tables_dir, "quotes"), symbol), trend))
