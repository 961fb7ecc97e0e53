"""Find license notices in texts by diagonal voting.

Every k consecutive words of every text are hashed and joined with the places
where the same words stand in a notice.  Each match votes for the offset between
text and notice, its diagonal.  A notice that was copied whole gathers all its
votes on one diagonal; a word put in or left out moves the rest to a neighbour.
Neighbouring diagonals are therefore merged, and a merged span counts if enough
of the notice's word sequences stand in it.

Short phrases are notices too; they count only where they stand word for word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_small
from .components import stored
from .words import LETTERS_DIGITS, hash_words, sequences, text_runs


class Notice(NamedTuple):
    label: str
    text: str
    share: float = 0.8  #: how much of it must stand in a text; 1 for a phrase that must stand word for word


#: Phrases that name a license, and the usual opening words of license notices.
NOTICES = [
    Notice("mit", "MIT License", 1),
    Notice("apache", "Apache License", 1),
    Notice("gpl", "General Public License", 1),
    Notice("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    Notice("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    Notice("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    Notice("lgpl", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    Notice("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    Notice("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    Notice("cc-by", "licensed under CC BY 4.0"),
    Notice("cc-by-sa", "licensed under CC BY-SA 4.0"),
    Notice("cc-by-nc", "licensed under CC BY-NC 4.0"),
    Notice("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
]

_GRAMS = pa.schema([("doc", pa.int64()), ("mark", pa.int64()), ("place", pa.int32()), ("gram", pa.int64())])
GRAMS = "doc long, mark long, place int, gram long"
SPANS = "array<struct<label:string,phrase:boolean,first:int,last:int,share:double>>"


def notice_places(spark: SparkSession, notices: list[Notice], k: int) -> DataFrame:
    """Columns (gram, notice, at, grams, label, share): every k consecutive words of every notice."""
    rows = []
    for i, notice in enumerate(notices):
        _, data, offsets = next(text_runs(pa.array([notice.text])))
        grams = sequences(hash_words(data, offsets, LETTERS_DIGITS).hashes, k).astype(np.int64)
        if not len(grams):
            raise ValueError(f"notice {notice.text!r} has fewer than {k} words")
        rows += [(g, i, at, len(grams), notice.label, float(notice.share)) for at, g in enumerate(grams.tolist())]
    return spark.createDataFrame(rows, "gram long, notice int, at int, grams int, label string, share double")


def text_grams(k: int):
    """Task function: every k consecutive words of (doc, mark, text) rows, and per row one without a gram that holds the number of words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_runs(batch.column(2)):
                words = hash_words(data, offsets, LETTERS_DIGITS)
                counts = np.diff(words.first)
                grams = sequences(words.hashes, k).astype(np.int64)
                owner = np.repeat(np.arange(len(counts)), counts)
                at = np.flatnonzero(owner[: len(grams)] == owner[k - 1 :]) if len(grams) else np.zeros(0, np.int64)
                own = pa.array(row + np.concatenate([np.arange(len(counts)), owner[at]]))
                place = np.concatenate([counts, at - words.first[owner[at]]]).astype(np.int32)
                gram = pa.concat_arrays([pa.nulls(len(counts), pa.int64()), pa.array(grams[at])])
                yield pa.RecordBatch.from_arrays([batch.column(0).take(own), batch.column(1).take(own), pa.array(place), gram], schema=_GRAMS)

    return run


def find_notices(docs: DataFrame, notices: list[Notice] = NOTICES, doc_id: str = "doc_id", text: str = "text", k: int = 2, drift: int = 4) -> DataFrame:
    """Columns (doc_id, n_words, spans), one row per input row.

    A span (label, phrase, first, last, share) covers the words ``first`` to
    ``last - 1``, counted from 0, of which ``share`` of the notice stand there;
    ``phrase`` tells notices that must stand word for word.  Words are letters,
    digits and all characters beyond ASCII, with A-Z read as a-z.  Diagonals at
    most ``drift`` words apart are merged.  A null or empty text has no words and no
    spans.  Rows without an id, and rows of equal id, are each searched by
    themselves.
    """
    spark = docs.sparkSession
    body = F.coalesce(F.col(text), F.lit(""))
    grams = docs.select(F.col(doc_id).cast("long").alias("doc"), F.xxhash64(body).alias("mark"), body.alias("text")).mapInArrow(text_grams(k), GRAMS)
    places = broadcast_if_small(notice_places(spark, notices, k))
    # Few words stand in a notice, so what is left of the join is small and kept for both uses below.
    votes = stored(grams.join(places, "gram", "left").where(F.col("gram").isNull() | F.col("notice").isNotNull()).drop("gram"), "license-votes")

    key = ["doc", "mark"]
    of_notice = [*key, "notice", "label", "grams", "share"]
    diagonals = votes.where(F.col("notice").isNotNull()).groupBy(*of_notice, (F.col("place") - F.col("at")).alias("diagonal")).agg(
        F.collect_set("at").alias("ats"), F.min("place").alias("first"), (F.max("place") + k).alias("last"))
    # One vote alone is as a rule a pair of common words.
    diagonals = diagonals.where(F.when(F.col("share") < 1, F.size("ats") >= F.least(F.lit(2), "grams")).otherwise(F.size("ats") == F.col("grams")))
    order = Window.partitionBy(*key, "notice").orderBy("diagonal")
    apart = (F.col("share") >= 1) | F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > drift, F.lit(True))
    spans = diagonals.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(order)).groupBy(*of_notice, "span").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("ats")))).alias("found"), F.min("first").alias("first"), F.max("last").alias("last"))
    spans = spans.withColumn("found", F.col("found") / F.col("grams")).where("found >= share")
    spans = spans.groupBy(*key).agg(F.array_sort(F.collect_list(F.struct(
        "label", (F.col("share") >= 1).alias("phrase"), "first", "last", F.col("found").alias("share")))).alias("spans"))

    rows = votes.where(F.col("notice").isNull()).groupBy(*key).agg(F.max("place").alias("n_words"), F.count("*").alias("rows"))
    spans = spans.select(F.col("doc").alias("_doc"), F.col("mark").alias("_mark"), "spans")
    found = rows.join(spans, F.col("doc").eqNullSafe(F.col("_doc")) & (F.col("mark") == F.col("_mark")), "left")
    each = F.explode(F.array_repeat(F.coalesce("spans", F.array().cast(SPANS)), F.col("rows").cast("int")))
    return found.select(F.col("doc").alias("doc_id"), F.col("n_words").cast("long").alias("n_words"), each.alias("spans"))
