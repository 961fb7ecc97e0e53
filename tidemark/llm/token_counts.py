"""Token counts under a unigram vocabulary, sharing work between words.

A word's best segmentation maximises the sum of its pieces' log-probabilities.
The scores of a word's prefixes do not depend on what follows, so the distinct
words of a batch are taken as a trie: in sorted order, each word reuses the
scores of the prefix that it shares with the one before and computes only the
rest.  The count at a word's end is kept for all its occurrences.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

CACHED = 400_000
UNKNOWN = 10.0  #: how much less likely an unknown character is than the rarest piece


def ranked_scores(pieces: Iterable[str]) -> dict[str, float]:
    """Log-probabilities of pieces listed from the most to the least frequent, by Zipf's law."""
    pieces = list(pieces)
    total = math.log(sum(1 / (i + 1) for i in range(len(pieces))))
    return {piece: -math.log(i + 1) - total for i, piece in enumerate(pieces)}


def piece_scores(model_file: str) -> dict[str, float]:
    """Scores for the pieces of a SentencePiece file; its order of merges stands for frequency."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return ranked_scores(model.id_to_piece(i) for i in sorted(ids, key=model.get_score, reverse=True))


def piece_endings(scores: dict[str, float]) -> dict:
    """Pieces as a trie read from their last character; key None holds a piece's score."""
    root: dict = {}
    for piece, score in scores.items():
        node = root
        for char in reversed(piece):
            node = node.setdefault(char, {})
        node[None] = score
    return root


def count_tokens(words: Iterable[str], endings: dict, unknown: float) -> dict[str, int]:
    """Tokens in the best segmentation of each distinct word.

    A character that no piece covers scores ``unknown`` and counts as one token
    per UTF-8 byte.  Of equally good segmentations, the one with the longer last
    piece counts.
    """
    best, count, before, counts = [0.0], [0], "", {}
    for word in sorted(words):
        shared = 0
        for a, b in zip(word, before):
            if a != b:
                break
            shared += 1
        del best[shared + 1 :], count[shared + 1 :]
        for end in range(shared, len(word)):
            top, tokens, start = -math.inf, 0, end
            node = endings.get(word[end])
            if node is None or None not in node:
                top, tokens = best[end] + unknown, count[end] + len(word[end].encode())
            while node is not None:
                if None in node and best[start] + node[None] >= top:
                    top, tokens = best[start] + node[None], count[start] + 1
                start -= 1
                if start < 0:
                    break
                node = node.get(word[start])
            best.append(top)
            count.append(tokens)
        counts[word], before = count[-1], word
    return counts


def token_count(text: Column, spark: SparkSession, scores: dict[str, float], mark: str = "▁") -> Column:
    """(n_words, n_tokens) of ``text``; words are separated by white space and begin with ``mark``.

    A null or blank text has no words and no tokens.
    """
    shared = spark.sparkContext.broadcast(scores)

    @F.arrow_udf("struct<n_words:bigint,n_tokens:bigint>")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[str, int] = {}
        endings, unknown = piece_endings(shared.value), min(shared.value.values()) - UNKNOWN
        for texts in batches:
            n_words, n_tokens, run, size = [], [], [], 0
            for i, text in enumerate(texts, 1):
                run.append((text.as_py() or "").split())
                size += len(run[-1])
                if size > 400_000 or i == len(texts):
                    if len(known) > CACHED:
                        known = {}
                    new = set().union(*run).difference(known)
                    found = count_tokens([mark + w for w in new], endings, unknown)
                    known.update((w[len(mark) :], n) for w, n in found.items())
                    n_words += [len(words) for words in run]
                    n_tokens += [sum(map(known.__getitem__, words)) for words in run]
                    run, size = [], 0
            yield pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), pa.array(n_tokens, pa.int64())], ["n_words", "n_tokens"])

    return count(text)
