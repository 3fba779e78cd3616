"""Toxicity by held-out accuracy, and the sentences that it points to."""

import random

from pyspark.sql import functions as F

from dockflow.llm import toxicity

SCHEMA = "doc_id bigint, text string, score string"


def test_offending_sentences_of_unseen_documents(spark):
    maker, rows = random.Random(0), []
    for k in range(600):  # made-up words; a sentence with a form of "grutz" is the insult
        sentences = [" ".join("".join(maker.choice(["ka", "ro", "mi", "té", "so"]) for _ in range(3)) for _ in range(6))
                     for _ in range(maker.randrange(2, 9))]
        if k % 3 == 0:
            sentences.insert(maker.randrange(len(sentences)), "Karoso grutz" + maker.choice(["en", "a", "ol"]) + " mimika")
        rows.append((k, ". ".join(sentences) + ".", "0"))
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = docs.select("doc_id", (F.col("doc_id") % 3 == 0).cast("int").alias("label"))
    weights = toxicity.train(docs, labels.where("doc_id < 450").unionByName(labels.where("doc_id = 3")))
    odd = spark.createDataFrame([(900, None, ""), (903, "", ""), (906, " .!? \n", ""), (909, "karoso mimika. " * 30_000 + "So grutzen!", "")], SCHEMA)
    asked = docs.where("doc_id >= 450").unionByName(odd)
    found = {r.doc_id: r for r in asked.select("doc_id", "text", toxicity.score(weights, F.col("text"), docs).alias("x")).collect()}
    assert sum((found[k].x.score >= 0.5) == (k % 3 == 0) for k in range(450, 600)) >= 145
    spans = [found[k].text[s.start:s.end] for k in range(450, 600, 3) for s in found[k].x.sentences]
    assert len(spans) >= 45 and sum("grutz" in s and s.count(".") <= 1 for s in spans) >= len(spans) - 3
    assert [(found[k].x.score, found[k].x.sentences) for k in (900, 903, 906)] == [(0.0, [])] * 3
    assert "grutzen" in "".join(found[909].text[s.start:s.end] for s in found[909].x.sentences)


def test_without_examples(spark):
    docs = spark.createDataFrame([(1, "Any text.", "")], SCHEMA)
    weights = toxicity.train(docs, docs.where("false").select("doc_id", F.lit(1).alias("label")))
    assert docs.select(toxicity.score(weights, F.col("text"), docs).alias("x")).first().x.score < 0.5
