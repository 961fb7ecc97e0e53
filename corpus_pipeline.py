"""Prepare a document table for language-model training, stage by stage.

Every stage takes (spark, docs, tables_dir), works on all documents that the
stage before kept, and returns documents again; the last returns them encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import bpe, decontaminate, jaccard_join, language, substring_dedup
from tidemark.llm.components import stored
from tidemark.llm.jobs import tokenizer_json

#: From this confidence on, a text's language is taken from the text and not from its label.
CLEAR = 0.5


def _with_text(docs: DataFrame, text: str) -> DataFrame:
    """Documents with column ``text`` as their text; those left without any word go."""
    docs = docs.withColumn("text", F.col(text)).withColumn("n_chars", F.length("text").cast("long"))
    return docs.where(F.col("text").rlike(r"[^\x00-\x20]"))


def keep_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep documents whose language is known, and give each the ``lang`` that its text is in.

    The labelled documents teach the languages.  A text that clearly reads as another
    language than its label, or has none, is relabelled.  Documents go if they have no
    letter, or if the text neither confirms the label nor tells a language clearly.
    Without any label in the corpus, all documents with a letter stay as they are.
    """
    found = language.identify(F.col("text"), language.fit(docs, "text", "lang"))
    # The generator keeps Spark from identifying every text twice, for the filter and for the result.
    docs = docs.where(F.col("text").rlike(r"\p{L}")).select("*", F.explode(F.array(found)).alias("found"))
    unlearned = F.col("found.lang") == language.UNDETERMINED
    known = unlearned | (F.col("found.score") >= CLEAR) | F.equal_null("found.lang", "lang")
    return docs.where(known).withColumn("lang", F.when(unlearned, F.col("lang")).otherwise(F.col("found.lang"))).drop("found")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group that shares at least 80 % of its 5-word shingles."""
    return jaccard_join.one_of_each(docs, size=5, percent=80).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Remove passages of 13 words or more that earlier documents have."""
    cut = substring_dedup.remove_repeats(docs)
    text = F.when(F.col("deduplicated.n_removed") > 0, F.col("deduplicated.text")).otherwise(F.col("text"))
    return _with_text(cut.withColumn("kept", text), "kept").select(docs.columns)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Remove passages of benchmark items: 10 words or more, or a whole shorter item."""
    items = spark.read.parquet(f"{tables}/benchmark.parquet")
    return _with_text(docs.withColumn("kept", decontaminate.without_leaks(F.col("text"), items, "item_id", "text")), "kept").select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Encode every text, and decode it again to show that nothing is lost."""
    tokenizer = tokenizer_json()
    encoded = docs.select("doc_id", "lang", "source", "text", bpe.encode_and_decode(F.col("text"), spark, tokenizer).alias("both"))
    return encoded.select("doc_id", "lang", "source", F.col("both.ids").alias("tokens"), (F.octet_length("both.ids") / 4).cast("long").alias("n_tokens"),
                          (F.col("both.text") == F.col("text")).alias("lossless"))


STAGES = [
    ("language", keep_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_passages", cut_benchmark_passages),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents table, each written as Parquet and read again."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name)
    return docs
