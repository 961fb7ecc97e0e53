"""Named jobs of this package over a tables folder: functions (spark, tables_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import bpe, decontaminate, fill_in_middle, jaccard_join, language, licenses, substring_dedup, token_counts, toxicity, urls, vector_join

#: Which hosts and paths are settled without a model.
URL_RULES = [
    urls.Rule("com", "/", True),
    urls.Rule("example.com", "/en/", False),
    urls.Rule("www.example.com", "/en/", True),
    urls.Rule("net", "/es/", False),
    urls.Rule("net", "/fr/", False),
]


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """A third of the ids, on which nothing is learned, for measuring accuracy."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def tokenizer_json(folder: str | None = None) -> str:
    """The byte-level BPE tokenizer in ``folder`` (default: what TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learned from the documents that are not held out."""
    docs = _table(spark, tables, "documents")
    model = language.fit(docs.where(~held_out(F.col("doc_id"))), "text", "lang")
    found = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language.identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def document_toxicity(spark: SparkSession, tables: str, sample: int = 20_000) -> DataFrame:
    """Toxicity of every document, learned from about ``sample`` labelled ones that are not held out."""
    docs, labels = _table(spark, tables, "documents"), _table(spark, tables, "labels")
    labels = labels.where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    labels = labels.where(F.rand(7) < sample / max(1, labels.count()))
    # The sample bounds what is broadcast; the documents stay where they are.
    model = toxicity.fit(docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id"), "text", "toxic")
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def page_url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Allow or block every page by its url."""
    pages = _table(spark, tables, "pages").select("page_id", "url")
    return urls.judge(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "score")


def benchmark_leaks(spark: SparkSession, tables: str, window: int = 10) -> DataFrame:
    """How many words of every document stand in benchmark passages, and in which items."""
    leaks = decontaminate.leaks_in(F.col("text"), _table(spark, tables, "benchmark"), "item_id", "text", window)
    found = _table(spark, tables, "documents").select("doc_id", leaks.alias("found"))
    n_hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])
    items = F.array_sort("found.items")
    return found.select("doc_id", F.col("found.n_words").alias("n_words"), n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def repeated_passages(spark: SparkSession, tables: str, window: int = 13) -> DataFrame:
    """Every document without the passages that earlier documents have, as counts and a digest."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    kept = substring_dedup.remove_repeats(docs, window=window).select("doc_id", "deduplicated.*")
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose 4-word shingles are at least 85 % alike."""
    return jaccard_join.similar_documents(_table(spark, tables, "documents"), size=4, percent=85).select("doc_id", "n_shingles", "component_id", "n_links")


def encoded_documents(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded and decoded again, as a count and digests."""
    tokenizer = tokenizer_json(tokenizer_dir)
    both = _table(spark, tables, "documents").select("doc_id", bpe.encode_and_decode(F.col("text"), spark, tokenizer).alias("both"))
    return both.select("doc_id", "both.ids", F.col("both.text").alias("decoded")).select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Words and unigram tokens of every document."""
    scores = token_counts.piece_scores(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = _table(spark, tables, "documents").select("doc_id", token_counts.token_count(F.col("text"), spark, scores).alias("n"))
    return docs.select("doc_id", "n.*")


def near_duplicate_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of embeddings of one label whose cosine is at least 0.98."""
    return vector_join.similar_vectors(_table(spark, tables, "embeddings"), cosine=0.98)


def fill_in_middle_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its middle moved to the end, as counts and digests of the result and of the text rebuilt from it."""
    cut = fill_in_middle.rearranged(F.col("text"), F.col("doc_id"))
    made = _table(spark, tables, "documents").select("doc_id", cut.alias("made")).select("doc_id", "made.*")
    back = fill_in_middle.restored(F.col("output"), F.col("form"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
                       F.sha2(back.cast("binary"), 256).alias("restored_sha256"))


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licenses that every document names or quotes."""
    found = licenses.find_notices(_table(spark, tables, "documents").select("doc_id", "text"))
    phrases = F.filter("spans", lambda s: s["phrase"])

    def labels(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    first = F.transform(phrases, lambda s: s["first"].cast("long"))
    return found.select("doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"), F.array_min(first).alias("first_word"), F.array_max(first).alias("last_word"),
                        labels(phrases).alias("base_labels"), labels(F.col("spans")).alias("labels"),
                        F.coalesce(F.array_max(F.transform("spans", lambda s: s["share"])), F.lit(0.0)).alias("score"))
