"""Text jobs: tokens, content words and stems of stored and feed posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.text import ENGLISH_STOP_WORDS, content_words, model_words, tokens
from tidemark.operators.decode import POST_COLUMNS, parse_posts, valid_rows
from tidemark.operators.labels import label_posts
from tidemark.plans.common import feed, table
from tidemark.plans.trend import current_trend_rows
from tidemark.session import cut_lineage


def post_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased tokens of every stored post, split at ASCII white space."""
    return table(spark, tables_dir, "posts").select("post_id", tokens(F.col("text")).alias("tokens"))


_TOKENS_SQL = r"list_filter(regexp_split_to_array(lower(coalesce(text, '')), '[ \t\n\x0B\f\r]'), lambda x: x <> '')"

POST_TOKENS_SQL = f"SELECT post_id, {_TOKENS_SQL} AS tokens FROM posts"


def post_content_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every stored post without English stop words."""
    return table(spark, tables_dir, "posts").select("post_id", content_words(F.col("text")).alias("words"))


_STOP_LIST = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS) + "]"

POST_CONTENT_WORDS_SQL = (
    f"SELECT post_id, list_filter({_TOKENS_SQL}, lambda w: NOT list_contains({_STOP_LIST}, w)) AS words FROM posts"
)


def post_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stemmed content words each stored post contributes to the model."""
    return table(spark, tables_dir, "posts").select("post_id", model_words(F.col("text")).alias("words"))


def labelled_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled stored posts (caught-up trend) with their model words."""
    labelled = label_posts(table(spark, tables_dir, "posts"), current_trend_rows(spark, tables_dir),
                           keep=("post_id", "ts", "text"))
    return labelled.select("post_id", "ts", model_words(F.col("text")).alias("words"), "label")


def training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``labelled_words``, materialised once in post_id order so every model step sees one snapshot."""
    return cut_lineage(labelled_words(spark, tables_dir).orderBy("post_id"))


def word_counts(rows: DataFrame) -> DataFrame:
    """Per distinct word: occurrences and number of rows containing it.

    One explode and one aggregation: a word's first position in its row marks
    the row once.
    """
    exploded = rows.select(F.posexplode("words").alias("pos", "word"), "words")
    first = F.array_position("words", F.col("word")) == F.col("pos") + 1
    return exploded.groupBy("word").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count(F.when(first, 1)).alias("posts"),
    )


def embedding_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vocabulary the word vectors learn, with occurrence and post counts."""
    return word_counts(labelled_words(spark, tables_dir))


def feed_post_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model words of every valid backlog post, prepared as for training."""
    posts = valid_rows(parse_posts(feed(spark, tables_dir, "post_feed")), POST_COLUMNS)
    return posts.select("feed_part", "feed_offset", model_words(F.col("text")).alias("words"))
