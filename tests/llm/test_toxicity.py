"""Toxicity scores against labels they never see, and the grammar on single clauses."""

from __future__ import annotations

from pyspark.sql import functions as F

from hornero.llm import toxicity
from hornero.llm.tables import read_table


def test_agrees_with_held_out_labels(spark, medium):
    labels = read_table(spark, medium, "labels").select("doc_id", "toxic")
    scored = toxicity.document_toxicity(spark, medium)
    assert scored.columns == ["doc_id", "held_out", "score", "predicted"]
    assert scored.count() == read_table(spark, medium, "documents").count()
    found = scored.where("held_out").join(labels, "doc_id").groupBy("toxic").agg(F.avg("predicted").alias("share"))
    shares = {row.toxic: row.share for row in found.collect()}
    assert shares[1] > 0.7 and shares[0] < 0.01


def test_agrees_with_held_out_labels_where_there_are_many(spark):
    # Made-up texts: insults from two invented stems, in a few of very many labelled texts.
    clean = [f"Item {i} is a table for {i % 17}." for i in range(600)]
    toxic = [f"Item {i} is a {'grom' if i % 2 else 'zilp'}{chr(97 + i % 20)}o for {i % 13}." for i in range(90)]
    rows = [(text, int(i >= 600)) for i, text in enumerate([*clean, *toxic])]
    labelled = spark.createDataFrame(rows, "text string, toxic int")
    model = toxicity.fit_toxicity(spark, labelled)
    assert {"grom", "zilp"} <= model.insults
    unseen = spark.createDataFrame([("The grommer is late.",), ("A zilpux!",), ("The door is late.",)], "text string")
    assert [row.s > 0.7 for row in unseen.select(model.score(F.col("text")).alias("s")).collect()] == [True, True, False]


def clauses(text):
    counts = toxicity.ClauseReader(frozenset(toxicity.INSULTS.split())).read(text)
    return {name: n for name, n in zip(toxicity.CLAUSES, counts) if n}


def test_clauses():
    # Made-up insults and threats, one for each rule of the grammar.
    assert clauses("What an idiot.") == {"I": 1}
    assert clauses("You are an idiot!") == {"D": 1}
    assert clauses("You there. Idiot!") == {"I": 1}
    assert clauses("You are not an idiot.") == {"N": 1}
    assert clauses("He said that you are an idiot.") == {"R": 1}
    assert clauses("I will kill you.") == {"V": 1, "T": 1}
    assert clauses("The idiots, morons and losers; stupid stupid.") == {"I": 3}
    assert clauses("A fine day for you") == clauses("") == clauses(None) == {}


def test_starts_of_invented_insults():
    # Made-up counts: words from one stem, a single word and its beginnings.
    counts = {"gro": 9, "grom": 9, "groma": 3, "gromi": 3, "gromo": 3, "zil": 5, "zilp": 5, "zilpa": 5}
    assert toxicity.pick_starts(counts) == {"grom", "zilpa"}
    shared = frozenset({"grom", "zilpa", "common", "rare"})
    found = [(shared, 0, 50), (frozenset({"grom"}), 1, 40), (frozenset({"zilpa"}), 0, 9), (frozenset({"rare"}), 2, 9)]
    assert toxicity.cover_texts(found, 3) == {"grom", "zilpa"}


def test_odd_rows(spark):
    # Made-up texts, nulls, repeated rows and repeated labels.
    clean = ["A quiet walk by the river number %d." % i for i in range(30)]
    toxic = ["A quiet walk, you gromling%s, by the river." % c for c in "abcdefgh"]
    rows = [(i, text) for i, text in enumerate([*clean, *toxic, None, "", "word " * 50_000])] + [(None, "x"), (0, clean[0])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("toxic", F.lit("x"))
    marks = [(i, int(i >= 30)) for i in range(38)] + [(30, 0), (None, 1), (39, None), (99, 1)]
    labels = spark.createDataFrame(marks, "doc_id long, toxic int")
    model = toxicity.fit_toxicity(spark, toxicity.label_documents(docs, labels))
    scores = {row.doc_id: row.score for row in docs.select("doc_id", model.score(F.col("text")).alias("score")).collect()}
    assert all((scores[i] > 0.7) == (30 <= i < 38) for i in range(41)) and scores[None] < 0.7
    untaught = toxicity.fit_toxicity(spark, toxicity.label_documents(docs, labels.where("doc_id < 0")))
    assert untaught.insults == frozenset(toxicity.INSULTS.split())
    assert docs.where("doc_id < 0").select(untaught.score(F.col("text"))).count() == 0
