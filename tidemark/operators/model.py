"""Price-direction model: word vectors, logistic regression, split, AUC, storage.

Two parts, saved side by side in one version folder: ``word_vectors`` (a table
of words with 3 numbers each by default) turns a post's words into the average
of their vectors (unknown words count as zeros), and ``classifier``
(unpenalised logistic regression with intercept) predicts whether the next
minute's mean ask price holds or rises.
"""

from __future__ import annotations

import sys
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import new_workspace
from tidemark.sources import fs

# Ship the helpers with the functions that run in tasks, so Python workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPLIT_SEED = 1287638
WORD_VECTOR_SEED = 20200914
VECTOR_SIZE = 3
VERSION_PREFIX = "version="

#: Sums are taken over whole multiples of 1 / UNITS, so they do not depend on the order of rows.
UNITS = 1 << 24
#: Every word counts as seen so many more times in average posts; it keeps rare words near zero.
PRIOR_POSTS = 20


#: Pairs of a post and one of its words that a task works on at a time.
PAIRS_PER_BLOCK = 150_000
#: Word vectors with more numbers in all than this are not sent to every executor, only those of common words.
MAX_BROADCAST_NUMBERS = 1_000_000
#: A word is common if it makes up more than one part in this many of all words, so there are fewer of them.
COMMON_WORDS = 20_000


def _written(df: DataFrame) -> DataFrame:
    path = new_workspace(df.sparkSession, "word-vectors")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _units(values: np.ndarray) -> np.ndarray:
    """``values`` in whole multiples of 1 / UNITS, still as floating-point numbers."""
    scaled = values * UNITS
    return np.copysign(np.floor(np.abs(scaled) + 0.5), scaled)


def _columns(table: pa.Table | pa.RecordBatch, names: list[str]) -> np.ndarray:
    return np.stack([table[name].to_numpy() for name in names], axis=1)


def _group_sums(values: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Sums of rows by group; groups are numbered from 0 and none is empty."""
    order = np.argsort(group, kind="stable")
    return np.add.reduceat(values[order], np.flatnonzero(np.diff(group[order], prepend=-1)), axis=0)


def _apart(vectors: DataFrame, axes: list[str]) -> DataFrame:
    """Vectors around zero with uncorrelated axes of variance 1, each word (``n`` times) counted."""
    # Products of all pairs of (1, v0, v1, ...) give the count, the means and the spread.
    size = len(axes) + 1
    upper = np.triu_indices(size)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Sums over all words of all posts may need more than 64 bits, so they are kept in two parts.
        high, low = np.zeros(len(upper[0]), np.int64), np.zeros(len(upper[0]), np.int64)
        for batch in batches:
            n = batch["n"].to_numpy().astype(float)
            own = np.column_stack([np.ones(len(n)), _columns(batch, axes)])
            for pair, (i, j) in enumerate(zip(*upper, strict=True)):
                total = _units(own[:, i] * own[:, j] * n)
                over = np.floor(total / 2.0**32)
                high[pair] += over.astype(np.int64).sum()
                low[pair] += (total - over * 2.0**32).astype(np.int64).sum()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(high))), pa.array(high), pa.array(low)], ["pair", "high", "low"])

    sums = vectors.mapInArrow(products, "pair long, high long, low long").groupBy("pair").agg(F.sum("high"), F.sum("low"))
    moments = np.zeros((size, size))
    moments[upper] = [float((high << 32) + low) / UNITS for _, high, low in sorted(sums.collect())]
    moments /= moments[0, 0]
    centre, spread = moments[0, 1:], moments[1:, 1:]
    spread = spread + np.triu(spread, 1).T - np.outer(centre, centre)
    # A little more on the diagonal, above what rounding takes, keeps this defined with fewer words than axes.
    spread += np.eye(len(axes)) * (1e-6 * abs(np.trace(spread)) + 4 * len(axes) / UNITS)
    turn = np.linalg.inv(np.linalg.cholesky(spread))

    def turned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            moved = _columns(batch, axes) - centre
            # Added up axis by axis: a word's result must not depend on the other words of the batch.
            new = sum(moved[:, i, None] * turn[:, i] for i in range(len(axes)))
            yield pa.RecordBatch.from_arrays([batch["word"], *map(pa.array, new.T)], ["word", *axes])

    return vectors.mapInArrow(turned, "word string, " + ", ".join(f"{a} double" for a in axes))


def fit_word_vectors(rows: DataFrame, size: int = VECTOR_SIZE, min_count: int = 0,
                     seed: int = WORD_VECTOR_SEED, rounds: int = 8,
                     words: str = "words") -> DataFrame | None:
    """Learn word vectors from every row's words (None when there are no words).

    Words start from seeded hashes.  In each round a post becomes the average
    of its words and a word the average of its posts, so words with the same
    neighbours move together; between rounds the axes are kept apart.  The
    result is a table (word, v0, v1, ...); the vocabulary never leaves the
    cluster, and the same posts and seed give the same vectors in any order
    and partitioning.
    """
    axes = [f"v{i}" for i in range(size)]
    seen = rows.select("post_id", F.explode(words).alias("word")).where(F.col("word").isNotNull())
    if min_count > 1:
        seen = seen.join(seen.groupBy("word").count().where(F.col("count") >= min_count), "word", "left_semi")
    seen = _written(seen.groupBy("post_id", "word").agg(F.count("*").alias("times")))
    n_pairs = seen.count()
    if not n_pairs:
        return None
    vectors = seen.select("word").distinct().select("word", *[
        (F.pmod(F.xxhash64(F.lit(seed), F.lit(i), "word"), F.lit(UNITS)) / (UNITS / 2) - 1).alias(a)
        for i, a in enumerate(axes)])
    # Posts are laid out once, in blocks with numbered words.  Each round then sends every block the vectors of its own
    # words, once per word however often it occurs, and adds up one sum per word and block.
    blocks = -(-n_pairs // PAIRS_PER_BLOCK)

    def packed(pairs: pa.Table) -> pa.Table:
        post, word = (pairs[name].combine_chunks().dictionary_encode(null_encoding="encode") for name in ("post_id", "word"))
        numbers = [post.indices.to_numpy(), word.indices.to_numpy(), pairs["times"].to_numpy()]
        return pa.table([pairs["block"][:1], *[pa.array([x.astype(np.int32).tobytes()]) for x in numbers],
                         pa.ListArray.from_arrays([0, len(word.dictionary)], word.dictionary)], ["block", "post", "word", "times", "words"])

    posts = _written(seen.withColumn("block", F.pmod(F.xxhash64("post_id"), F.lit(blocks))).groupBy("block").applyInArrow(
        packed, "block long, post binary, word binary, times binary, words array<string>"))
    vocabularies = posts.select(F.col("block").alias("block"), F.posexplode("words").alias("place", "word"))
    posts = posts.drop("words").repartition(blocks, "block").persist()

    def average(posts: pa.Table, near: pa.Table) -> pa.Table:
        post, word, times = (np.frombuffer(posts[name][0].as_py(), np.int32) for name in ("post", "word", "times"))
        near, times = near.sort_by("place"), times[:, None].astype(np.int64)
        means = _group_sums(_units(_columns(near, axes)[word] * times).astype(np.int64), post) / UNITS / _group_sums(times, post)
        sums = _group_sums(np.hstack([times, _units(means[post] * times).astype(np.int64)]), word)
        return pa.table([near["word"], *map(pa.array, sums.T)], ["word", "n", *axes])

    n = F.sum("n")
    for _ in range(rounds):
        # A merge join, because the vectors would otherwise pass through the driver in every round.
        near = vocabularies.join(vectors.hint("merge"), "word")
        sums = posts.groupBy("block").cogroup(near.groupBy("block")).applyInArrow(average, "word string, n long, " + ", ".join(f"{a} long" for a in axes))
        vectors = sums.groupBy("word").agg(n.alias("n"), *[(F.sum(a).cast("double") / F.lit(float(UNITS)) / (n + PRIOR_POSTS)).alias(a) for a in axes])
        vectors = _apart(_written(vectors), axes)
    posts.unpersist()
    return _written(vectors)


def word_vectors(model: DataFrame | None, spark: SparkSession) -> DataFrame:
    """(word, vector array<double>) for every learned word."""
    if model is None:
        return spark.createDataFrame([], "word string, vector array<double>")
    return model.select("word", F.array(*model.columns[1:]).alias("vector"))


def embed(rows: DataFrame, model: DataFrame | None, words: str = "words",
          out: str = "features", size: int = VECTOR_SIZE, key: tuple[str, ...] = ("post_id",)) -> DataFrame:
    """Add the averaged word vector of each row as an MLlib vector column.

    ``key`` names the columns that identify a row.
    """
    if model is None:
        zeros = array_to_vector(F.array(*[F.lit(0.0)] * size))
        return rows.withColumn(out, zeros)
    # A row travels once, with its first word; the other words carry only its key.
    each = rows.select(F.struct(*key).alias("_row"), F.struct(*rows.columns).alias("_own"), F.posexplode_outer(words).alias("_place", "word"))
    each = each.withColumn("_own", F.when(F.coalesce("_place", F.lit(0)) == 0, F.col("_own")))
    axes = model.columns[1:]
    vectors = model.select("word", *[F.round(F.col(a) * UNITS).cast("long").alias(a) for a in axes])
    if model.count() * len(axes) <= MAX_BROADCAST_NUMBERS:
        near = each.join(F.broadcast(vectors), "word", "left")
    else:
        # Common words meet their vectors where they are; only the rare ones are shuffled.
        uses = _written(each.where(F.col("word").isNotNull()).groupBy("word").count())
        total = uses.agg(F.sum("count")).first()[0] or 0
        common = uses.where(F.col("count") * COMMON_WORDS > total).join(vectors.hint("merge"), "word", "left")
        near = each.join(F.broadcast(common), "word", "left")
        rare = near.where(F.col("count").isNull()).select("word", "_row").join(vectors.hint("merge"), "word")
        near = near.select("_row", "_own", "_place", *axes).unionByName(rare.select("_row", *axes), allowMissingColumns=True)
    n = F.greatest(F.count("_place"), F.lit(1))
    found = near.groupBy("_row").agg(
        F.first("_own", ignorenulls=True).alias("_own"),
        F.array(*[F.coalesce(F.sum(a).cast("double") / F.lit(float(UNITS)), F.lit(0.0)) / n for a in axes]).alias("_mean"))
    return found.select("_own.*", array_to_vector("_mean").alias(out))


def split_of(key: Column | str, seed: int = SPLIT_SEED, train_fraction: float = 0.7) -> Column:
    """'train' with probability ``train_fraction``, else 'test', from a seeded
    hash of the row key: independent of data layout, label and time."""
    k = F.col(key) if isinstance(key, str) else key
    scale = 1 << 40
    u = F.pmod(F.xxhash64(F.lit(seed), k), F.lit(scale)) / F.lit(float(scale))
    return F.when(u < F.lit(train_fraction), F.lit("train")).otherwise(F.lit("test"))


def fit_classifier(df: DataFrame, max_iter: int = 1000, features: str = "features",
                   label: str = "label", penalty: float = 0.0) -> LogisticRegressionModel:
    """Logistic regression with intercept, features standardised while fitting
    (weights are reported on the original scale), with a ``penalty`` on the
    squared weights."""
    lr = LogisticRegression(maxIter=max_iter, regParam=penalty, elasticNetParam=0.0,
                            standardization=True, fitIntercept=True,
                            featuresCol=features, labelCol=label)
    return lr.fit(sized_for_iterations(df.withColumn(label, F.col(label).cast("double"))))


ROWS_PER_PARTITION = 500_000


def sized_for_iterations(df: DataFrame) -> DataFrame:
    """Cached input with about ``ROWS_PER_PARTITION`` rows per partition.

    Each solver iteration is one Spark job over every partition, so a small
    training set in many partitions pays task overhead hundreds of times;
    a large one keeps (at least) its current parallelism.
    """
    n = df.count()
    current = df.rdd.getNumPartitions()
    wanted = max(1, min(current, -(-n // ROWS_PER_PARTITION)))
    return df.coalesce(wanted) if wanted < current else df


def classifier_terms(model: LogisticRegressionModel, spark: SparkSession) -> DataFrame:
    """(term, weight): 'intercept', then 'f0', 'f1', ... for each feature."""
    rows = [("intercept", float(model.intercept))]
    rows += [(f"f{i}", float(w)) for i, w in enumerate(model.coefficients.toArray())]
    return spark.createDataFrame(rows, "term string, weight double")


def predict(df: DataFrame, model: LogisticRegressionModel, features: str = "features",
            out: str = "prediction", probability: str | None = None) -> DataFrame:
    """Hard prediction as a boolean: true when P(label 1) > 0.5.

    With ``probability``, P(label 1) is kept in that column as well.
    """
    m = model.copy().setFeaturesCol(features).setPredictionCol("_pred") \
        .setProbabilityCol("_prob").setRawPredictionCol("_raw")
    scored = m.transform(df).withColumn(out, F.col("_pred") > 0.5)
    if probability:
        scored = scored.withColumn(probability, vector_to_array("_prob")[1])
    return scored.drop("_pred", "_prob", "_raw")


def probability_auc(df: DataFrame, label: str = "label", probability: str = "probability") -> float | None:
    """Area under the ROC curve of a probability score (MLlib's evaluator,
    which sorts scores in a distributed way); None when a label is absent."""
    counts = df.agg(F.count(F.when(F.col(label) == 1, 1)).alias("p"),
                    F.count(F.when(F.col(label) == 0, 1)).alias("n")).first()
    if not counts["p"] or not counts["n"]:
        return None
    ev = BinaryClassificationEvaluator(rawPredictionCol=probability, labelCol=label,
                                       metricName="areaUnderROC")
    return float(ev.evaluate(df.select(F.col(probability).cast("double"), F.col(label).cast("double"))))


def save_models(spark: SparkSession, root: str, vectors: DataFrame,
                classifier: LogisticRegressionModel) -> str:
    """Save both models as a new version under ``root``; the newest version is
    the one loaded, so this replaces older models without deleting them."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    staging = f"{root}/_staging-{uuid.uuid4().hex}"
    vectors.write.parquet(f"{staging}/word_vectors")
    classifier.save(f"{staging}/classifier")
    target = f"{root}/{VERSION_PREFIX}{stamp}"
    if not fs.rename(spark, staging, target):
        raise RuntimeError(f"model version {target} already exists")
    return target


def latest_version(spark: SparkSession, root: str) -> str | None:
    versions = [n for n in fs.list_dir_names(spark, root) if n.startswith(VERSION_PREFIX)]
    return f"{root}/{max(versions)}" if versions else None


def load_models(spark: SparkSession, root: str):
    """(word vectors, classifier) of the newest version, or None when there is
    none.  A version that exists but cannot be read raises."""
    version = latest_version(spark, root)
    if version is None:
        return None
    return spark.read.parquet(f"{version}/word_vectors"), LogisticRegressionModel.load(f"{version}/classifier")


def score(df: DataFrame, vectors: DataFrame, classifier: LogisticRegressionModel,
          words: str = "words", key: tuple[str, ...] = ("post_id",)) -> DataFrame:
    """Add a boolean ``prediction`` from a words column; ``key`` identifies a row."""
    return predict(embed(df, vectors, words, "_features", key=key), classifier, "_features").drop("_features")
