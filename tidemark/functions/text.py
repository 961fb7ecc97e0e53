"""Text preparation expressions: tokens, stop-word removal and Porter stems.

Tokens and stop words are native Spark expressions (whole-stage codegen).
Stemming is the one Python step: an Arrow ``pandas_udf`` over whole token
arrays, with a per-worker cache so each distinct word is stemmed once per
Python worker.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import porter
from tidemark.functions.porter import stem

# Ship the stemmer with the UDF itself, so Python workers need not have this
# package installed.
cloudpickle.register_pickle_by_value(porter)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Split points: the six ASCII white-space characters (space, tab, line feed,
# vertical tab, form feed, carriage return), as in Java's ``\s``.
ASCII_WHITESPACE = r"[ \t\n\x0B\f\r]"

# MLlib's default English stop-word list (StopWordsRemover, "english"), 181 words.
ENGLISH_STOP_WORDS = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your",
    "yours", "yourself", "yourselves", "he", "him", "his", "himself", "she", "her",
    "hers", "herself", "it", "its", "itself", "they", "them", "their", "theirs",
    "themselves", "what", "which", "who", "whom", "this", "that", "these", "those",
    "am", "is", "are", "was", "were", "be", "been", "being", "have", "has", "had",
    "having", "do", "does", "did", "doing", "a", "an", "the", "and", "but", "if",
    "or", "because", "as", "until", "while", "of", "at", "by", "for", "with",
    "about", "against", "between", "into", "through", "during", "before", "after",
    "above", "below", "to", "from", "up", "down", "in", "out", "on", "off", "over",
    "under", "again", "further", "then", "once", "here", "there", "when", "where",
    "why", "how", "all", "any", "both", "each", "few", "more", "most", "other",
    "some", "such", "no", "nor", "not", "only", "own", "same", "so", "than", "too",
    "very", "s", "t", "can", "will", "just", "don", "should", "now", "i'll",
    "you'll", "he'll", "she'll", "we'll", "they'll", "i'd", "you'd", "he'd",
    "she'd", "we'd", "they'd", "i'm", "you're", "he's", "she's", "it's", "we're",
    "they're", "i've", "we've", "you've", "they've", "isn't", "aren't", "wasn't",
    "weren't", "haven't", "hasn't", "hadn't", "don't", "doesn't", "didn't",
    "won't", "wouldn't", "shan't", "shouldn't", "mustn't", "can't", "couldn't",
    "cannot", "could", "here's", "how's", "let's", "ought", "that's", "there's",
    "what's", "when's", "where's", "who's", "why's", "would",
)


def tokens(text: Column) -> Column:
    """Lower-case, split at ASCII white space, drop empty pieces; null text gives []."""
    pieces = F.split(F.lower(F.coalesce(text, F.lit(""))), ASCII_WHITESPACE)
    return F.filter(pieces, lambda t: t != F.lit(""))


def without_stop_words(words: Column, stop_words=ENGLISH_STOP_WORDS) -> Column:
    """Drop tokens equal to a stop word; order and repeats are kept."""
    listed = list(stop_words)
    return F.filter(words, lambda t: ~t.isin(listed))


CACHED_STEMS = 200_000


def _stem_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    # One cache per task, emptied when it holds CACHED_STEMS words.
    cache: dict[str, str] = {}

    def one(word: str) -> str:
        s = cache.get(word)
        if s is None:
            if len(cache) >= CACHED_STEMS:
                cache.clear()
            s = cache[word] = stem(word)
        return s

    for batch in batches:
        yield batch.map(lambda ws: None if ws is None else [one(w) for w in ws])


stem_words = F.pandas_udf(_stem_batches, T.ArrayType(T.StringType()))
stem_words.__doc__ = "Porter-stem every word of an array<string> column (Arrow batches)."


def content_words(text: Column) -> Column:
    """Tokens without stop words."""
    return without_stop_words(tokens(text))


def model_words(text: Column) -> Column:
    """The words a post contributes to the model: stemmed content words."""
    return stem_words(content_words(text))
