"""Stages of the corpus pipeline on small made-up documents."""

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_documents_without_any_language_label_stay(spark):
    texts = ["the cat and the dog", "Привет", "猫", "123 !?", "", None]
    docs = spark.createDataFrame([(i, t, None, "web", len(t or "")) for i, t in enumerate(texts)], SCHEMA)
    assert {r.doc_id for r in corpus_pipeline.keep_languages(spark, docs, "").collect()} == {0, 1, 2}


def test_missing_languages_are_filled_in(spark):
    texts = [("the cat and the dog", "en"), ("der Hund und die Katze", "de"), ("the dog and the cat", None), ("die Katze und der Hund", None), ("...", None)]
    docs = spark.createDataFrame([(i, t, lang, "web", len(t)) for i, (t, lang) in enumerate(texts)], SCHEMA)
    got = corpus_pipeline.keep_languages(spark, docs, "")
    assert got.columns == docs.columns
    assert {r.doc_id: r.lang for r in got.collect()} == {0: "en", 1: "de", 2: "en", 3: "de"}


def test_the_text_decides_its_language(spark):
    # Made-up documents: one German text is labelled as English, and "Qx" could be any language.
    known = [("the cat and the dog were in the house with the other dog", "en"), ("der Hund und die Katze waren in dem Haus mit dem anderen Hund", "de"),
             ("le chien et le chat sont dans la maison avec les autres", "fr"), ("el perro y el gato estaban en la casa con los otros", "es")] * 20
    texts = [*known, (known[1][0], "en"), ("Qx", None), *[("Qx", lang) for lang in ("en", "de", "fr", "es")]]
    docs = spark.createDataFrame([(i, t, lang, "web", len(t)) for i, (t, lang) in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r.lang for r in corpus_pipeline.keep_languages(spark, docs, "").collect()}
    assert {i: got.get(i) for i in range(82)} == {i: lang for i, (_, lang) in enumerate(known)} | {80: "de", 81: None}
    assert 81 not in got and len(got) <= 82
