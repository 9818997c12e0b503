"""Language prediction: counts against plain Python, and accuracy on texts held out."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from hornero.llm import language
from hornero.llm.tables import read_table

SCHEMA = "doc_id long, text string, lang string, score string"


def slow_counts(text):
    points = [ord(c) if c.isalpha() else 0 for c in text.lower()]
    points = [0, *points, 0]
    found = Counter()
    for i, last in enumerate(points):
        if last:
            found[last] += 1
        if i and (last or points[i - 1]):
            found[points[i - 1] << 21 | last] += 1
        if i > 1 and points[i - 1]:
            found[points[i - 2] << 42 | points[i - 1] << 21 | last] += 1
    return found


def test_counts(monkeypatch):
    for block in (1 << 18, 5, 7):
        monkeypatch.setattr(language, "BLOCK", block)
        for text in ("Été à la, mer 12 x", "a", "ab cd", "\U00010400b  c", "abcdefghijklmnopqrst uvw"):
            grams, counts = language.count_ngrams(text)
            assert dict(zip(grams.tolist(), counts.tolist())) == slow_counts(text)


def test_held_out_accuracy(spark, medium):
    truth = read_table(spark, medium, "documents").select("doc_id", "lang").dropna()
    found = language.document_languages(spark, medium)
    right = found.where("held_out").join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.95


def test_odd_rows(spark):
    rows = [(1, "the cat and the hat", "en", "x"), (2, "el gato y el perro", "es", "x"), (3, None, "en", "x"),
            (4, "12 !?", None, "x"), (5, "", "es", "x"), (6, "the the", None, "x"), (6, "the the", None, "x")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = language.predict_languages(docs, language.fit_profiles(docs)).collect()
    assert sorted((r.doc_id, r.lang_pred) for r in found) == [
        (1, "en"), (2, "es"), (3, "und"), (4, "und"), (5, "und"), (6, "en"), (6, "en")
    ]
    assert all(0 <= r.score <= 1 for r in found)
    none = docs.where("false")
    assert language.predict_languages(docs, language.fit_profiles(none)).where("lang_pred = 'und'").count() == 7
    assert language.predict_languages(none, language.fit_profiles(docs)).count() == 0


def test_large_ids_stay_exact_beside_a_null(spark):
    docs = spark.createDataFrame([(2**53 + 1, "a b"), (None, None)], "doc_id long, text string").coalesce(1)
    found = language.predict_languages(docs, language.Profiles({})).collect()
    assert {row.doc_id for row in found} == {2**53 + 1, None}
