"""URL verdicts: listed rules first, boosted trees on lexical features for the rest.

Everything runs as Spark SQL expressions and MLlib, without Python in tasks.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FEATURES = ["length", "host_length", "path_length", "depth", "labels", "digits", "entropy", "parameters", "hyphens", "suffix_rate"]


class Rule(NamedTuple):
    """A host (all its subdomains included) and the beginning of a path."""

    host: str
    path: str
    allow: bool


def host_of(url: Column) -> Column:
    """From the first ``://`` to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, to ``?``, ``#`` or the end; empty for a null url or one without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """(rule, allow) of the longest rule that fits, or null.  Of equally long ones, the first listed wins."""
    ordered = sorted(rules, key=lambda r: -len(r.host + r.path))
    fits = [((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path) for r in ordered]
    found = [F.when(fit, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.allow).alias("allow"))) for fit, r in zip(fits, ordered, strict=True)]
    return F.coalesce(*found, F.lit(None).cast("struct<rule:string,allow:boolean>"))


def _count(text: Column, of: str) -> Column:
    return F.length(text) - F.length(F.translate(text, of, ""))


def with_features(urls: DataFrame) -> DataFrame:
    """Add the lexical features of columns url, host and path (all but the suffix's rate)."""
    url = F.coalesce("url", F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    chars = F.array_distinct(F.split(url, ""))
    entropy = F.aggregate(chars, F.lit(0.0), lambda sum_, c: sum_ + F.when(c == "", 0.0).otherwise(
        -(size - F.length(F.replace(url, c, F.lit("")))) / size * F.log2((size - F.length(F.replace(url, c, F.lit("")))) / size)))
    query = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)
    return urls.withColumns({
        "length": F.length(url), "host_length": F.length("host"), "path_length": F.length("path"),
        "depth": F.size(F.filter(F.split("path", "/"), lambda x: x != "")), "labels": _count(F.col("host"), "."),
        "digits": _count(url, "0123456789") / size, "entropy": entropy,
        "parameters": F.size(F.filter(F.split(query, "[&;]"), lambda x: x != "")), "hyphens": _count(F.col("host"), "-"),
        "suffix": F.substring_index("host", ".", -1)})


def judge(urls: DataFrame, rules: list[Rule], url: str = "url", sample: int = 20_000, trees: int = 10) -> DataFrame:
    """Add columns host, path, rule and verdict (``allow`` or ``block``), and score, the chance of a block.

    Urls under a rule get its verdict and are the labelled urls: boosted trees
    learn from about ``sample`` of them how allowed and blocked urls are written,
    and judge the others.  A suffix's rate is the smoothed share of blocked urls
    among all labelled ones under that last label of the host.  Without labelled
    urls of both kinds, the others are allowed.  A null url has an empty host and
    path.  Input columns of the added names are replaced.
    """
    added = ["host", "path", "rule", "verdict", "score"]
    rest = [c for c in urls.columns if c.lower() not in added]
    parsed = urls.select(F.struct(*rest).alias("row"), F.col(url).alias("url"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    parsed = with_features(parsed.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules)))
    block = F.when(F.col("found.allow"), 0.0).when(~F.col("found.allow"), 1.0)
    labelled = parsed.where("found is not null").withColumn("label", block)
    total = labelled.agg(F.count("*").alias("n"), F.sum("label").alias("blocked")).first()
    blocked = F.when(F.col("score") >= 0.5, "block").otherwise("allow")
    if total["n"] and 0 < total["blocked"] < total["n"]:
        mean = total["blocked"] / total["n"]
        rates = labelled.groupBy("suffix").agg(((F.sum("label") + 20 * mean) / (F.count("*") + 20)).alias("suffix_rate"))

        def rated(rows: DataFrame) -> DataFrame:
            return rows.join(rates, "suffix", "left").fillna(mean, ["suffix_rate"])

        picked = labelled.where(F.rand(7) < sample / total["n"])
        assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
        model = GBTClassifier(maxIter=trees, maxDepth=4, seed=7).fit(assembler.transform(rated(picked)).select("features", "label"))
        scored = PipelineModel([assembler, model]).transform(rated(parsed)).withColumn("score", vector_to_array("probability")[1])
    else:
        scored = parsed.withColumn("score", F.lit(0.0))
    verdict = F.when(F.col("found.allow"), "allow").when(~F.col("found.allow"), "block").otherwise(blocked)
    return scored.select("row.*", "host", "path", F.col("found.rule").alias("rule"), verdict.alias("verdict"), "score")
