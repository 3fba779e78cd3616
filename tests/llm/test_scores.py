"""Classifiers by held-out accuracy, and the licence scan by brute force."""

import random
import re

import pytest
from pyspark.sql import functions as F

from dockflow.llm import language, licenses, quality, samples

#: Made-up syllables for three invented languages.
SYLLABLES = {"xa": "ka ro mi te so".split(), "xb": "ülp grö schn urt ekk".split(), "xc": "ção nha lhe est uma".split()}


def sentence(maker, syllables, count=40):
    return " ".join("".join(maker.choice(syllables) for _ in range(maker.randrange(1, 4))) for _ in range(count))


@pytest.fixture(scope="module")
def docs(spark):
    maker = random.Random(0)
    rows = [(k, sentence(maker, SYLLABLES[lang]), lang) for k in range(240) for lang in [("xa", "xb", "xc")[k % 3]]]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string")


def test_language_of_unseen_documents(spark, docs):
    model = language.train(docs.where("doc_id < 180"))
    odd = spark.createDataFrame([(900, None, None), (901, "", None), (902, "12 !?", None), (904, "½ ² ①", None), (903, "ka" * 40_000, "xa")],
                                docs.schema)
    asked = docs.where("doc_id >= 180").unionByName(odd)
    rows = {r.doc_id: r for r in asked.withColumn("found", language.identify(model, F.col("text"), docs)).collect()}
    right = [rows[k].found.lang == rows[k].lang for k in range(180, 240)]
    assert sum(right) >= 58
    assert [(rows[k].found.lang, rows[k].found.score) for k in (900, 901, 902, 904)] == [("und", 0.0)] * 4
    assert rows[903].found.lang == "xa" and all(0 <= r.found.score <= 1 for r in rows.values())


def test_rare_language_with_long_texts_is_learned(spark, docs, monkeypatch):
    monkeypatch.setattr(samples, "SAMPLE_DOCUMENTS", 90)
    maker = random.Random(1)
    rare = [(1000 + k, sentence(maker, ["zuv", "wyx", "qij"], 12_000), "xd") for k in range(12)]
    both = docs.unionByName(spark.createDataFrame(rare, docs.schema))
    model = language.train(both)
    assert model.languages == ["xa", "xb", "xc", "xd"]
    assert model.predict(sentence(maker, ["zuv", "wyx", "qij"]))[0] == "xd"
    chosen = samples.of_each_label(both.select("doc_id", F.col("lang").alias("label")))
    assert {r.label: r["count"] for r in chosen.groupBy("label").count().collect()} == {"xa": 32, "xb": 32, "xc": 32, "xd": 12}


def test_long_documents_teach_with_their_ends(spark, docs):
    maker = random.Random(2)
    long = [(k, "0 " * 40_000 + sentence(maker, SYLLABLES[("xa", "xb")[k % 2]]), None) for k in range(80)]
    both = spark.createDataFrame(long, docs.schema)
    weights = quality.train(both, both.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("label")))
    scored = docs.where("lang != 'xc'").withColumn("score", quality.score(weights, F.col("text"), docs)).collect()
    assert sum((r.score >= 0.5) == (r.lang == "xb") for r in scored) >= 0.9 * len(scored)
    model = language.train(both.withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "xa").otherwise("xb")))
    assert [model.predict(sentence(maker, SYLLABLES[x]))[0] for x in ("xa", "xb")] == ["xa", "xb"]


def test_language_without_examples(spark, docs):
    model = language.train(docs.where("false"))
    found = docs.select(language.identify(model, F.col("text"), docs).alias("x")).distinct().collect()
    assert [(r.x.lang, r.x.score) for r in found] == [("und", 0.0)]


def test_quality_of_unseen_documents(spark, docs):
    noisy = docs.withColumn("text", F.when(F.col("doc_id") % 2 == 0, F.regexp_replace("text", " ", "%% ")).otherwise(F.col("text")))
    labels = noisy.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("label"))
    weights = quality.train(noisy, labels.where("doc_id < 180"))
    odd = spark.createDataFrame([(901, None, None), (903, "", None)], docs.schema)
    scored = noisy.where("doc_id >= 180").unionByName(odd).withColumn("score", quality.score(weights, F.col("text"), docs))
    rows = scored.collect()
    assert sum((r.score >= 0.5) == r.doc_id % 2 for r in rows if r.doc_id < 900) >= 58
    assert all(0 <= r.score <= 1 for r in rows)


def test_quality_without_examples(spark, docs):
    weights = quality.train(docs, docs.where("false").select("doc_id", F.lit(1).alias("label")))
    assert docs.select(quality.score(weights, F.col("text"), docs).alias("s")).distinct().collect()[0].s == 0.5


def test_license_marks_by_brute_force(spark):
    random.seed(2)
    pool = "cc by general public license all rights reserved the nc mit under licensed Öl x1".split()
    texts = [None, "", "--", "CC-BY", "All Rights Reserved.", "Released under the MIT License.", "all rights rights reserved",
             "Licensed under the Apache License, Version 2.0.", "all rights reserved " * 3000]
    texts += [random.choice([" ", "-", ". "]).join(random.choices(pool, k=60)) for _ in range(200)]
    docs = spark.createDataFrame([(k, t, "own") for k, t in enumerate(texts)], "doc_id bigint, text string, words string")
    rows = {r.doc_id: r for r in licenses.scan(docs).collect()}
    marks = {"cc-by": ["cc", "by"], "gpl": ["general", "public", "license"], "reserved": ["all", "rights", "reserved"]}
    for k, text in enumerate(texts):
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        at = sorted((i, label) for label, mark in marks.items() for i in range(len(found)) if found[i:i + len(mark)] == mark)
        labels = {label for _, label in at}
        row = rows[k]
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == (
            len(found), len(at), at[0][0] if at else None, at[-1][0] if at else None, ",".join(sorted(labels)))
        assert labels <= set(row.labels.split(",")) | {""} and 0 <= row.score <= 1
    assert (rows[5].labels, rows[5].score, rows[7].labels) == ("mit", 1.0, "apache-2.0")


def test_license_texts_are_found_whole_and_in_part(spark):
    texts = [t for _, t, _ in licenses.LICENSES]
    half = " ".join(texts[0].split()[:40])
    rows = [(k, f"Some words before. {t} And after.") for k, t in enumerate(texts)] + [(98, half), (98, half), (99, "free software")]
    found = licenses.scan(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    by_id = {r.doc_id: r for r in found}
    assert len(found) == len(rows)
    for k, (label, _, _) in enumerate(licenses.LICENSES):
        assert label in by_id[k].labels.split(",") and by_id[k].score == 1.0
    assert by_id[98].labels == "mit" and 0.1 < by_id[98].score < 0.5
    assert (by_id[99].labels, by_id[99].score) == ("", 0.0)


def test_more_licenses_do_not_lengthen_the_plan(spark):
    docs = spark.createDataFrame([(1, "made up terms 7 apply")], "doc_id bigint, text string")
    more = [licenses.Template(f"own-{k}", f"made up terms {k} apply", f"terms {k}") for k in range(40)]
    plans = [licenses.scan(docs, templates) for templates in (licenses.TEMPLATES, licenses.TEMPLATES + more)]
    lines = [len(p._jdf.queryExecution().optimizedPlan().toString().splitlines()) for p in plans]
    assert lines[0] == lines[1] and plans[1].first().labels == "own-7"
