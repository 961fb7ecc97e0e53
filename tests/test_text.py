"""Text preparation: tokens, stop words and Porter stems."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import functions as F

from tidemark.functions.porter import stem
from tidemark.functions.text import ENGLISH_STOP_WORDS, content_words, model_words, tokens


def run(spark, expr, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    return [r[0] for r in df.select(expr(F.col("text"))).collect()]


def test_tokens(spark):
    got = run(spark, tokens, ["The  Coin, is\tUP up! ", "x y", "", "   ", None, "a\x0bb\x0cc\rd\ne"])
    assert got == [["the", "coin,", "is", "up", "up!"], ["x y"], [], [], [], ["a", "b", "c", "d", "e"]]


def test_content_words(spark):
    got = run(spark, content_words, ["The  Coin, is\tUP up! ", "moon moon", "the is", "the! coin,"])
    assert got == [["coin,", "up!"], ["moon", "moon"], [], ["the!", "coin,"]]


def test_stop_words_are_mllib_english(spark):
    assert list(ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")


def test_published_stems():
    cases = {"caresses": "caress", "ponies": "poni", "cats": "cat", "feed": "feed", "plastered": "plaster",
             "motoring": "motor", "hopping": "hop", "filing": "file", "happy": "happi", "sky": "sky",
             "generalizations": "gener", "oscillators": "oscil", "conformabli": "conform",
             "archaeology": "archaeolog", "is": "is", "a": "a"}
    assert {w: stem(w) for w in cases} == cases


def test_model_words_in_spark(spark):
    got = run(spark, model_words, ["Ponies are HOPPING, ponies hopping", "", None])
    assert got == [["poni", "hopping,", "poni", "hop"], [], []]


def test_random_texts_tokenize_like_the_rule(spark):
    import random
    import re

    rnd = random.Random(5)
    alphabet = ["a", "B", "z", " ", "\t", "\n", "\x0b", "\x0c", "\r", "\xa0", "É", "ß", "💎", ".", "#", "$", "'", "Ü"]
    texts = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 30))) for _ in range(2000)]
    got = run(spark, tokens, texts)
    want = [[w for w in re.split(r"[ \t\n\x0b\x0c\r]", t.lower()) if w] for t in texts]
    assert got == want


def test_long_runs_of_y_are_stemmed():
    assert stem("he" + "y" * 5000 + "ed").startswith("hey")
