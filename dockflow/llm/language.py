"""Language identification from character n-grams.

A multinomial logistic regression on TF-IDF weighted runs of one to three
characters, hashed to a fixed number of features. It is trained with
follow-the-regularised-leader updates under elastic-net penalties, which leave
most weights at zero; a temperature fitted on examples kept from training then
makes its probabilities honest. Document frequencies are counted over all
labelled documents; the weights are fitted on a bounded number of documents of each
language. Texts of any length are read whole, in training too. Repeated rows are
scored alike, and each counts in training.

Defined results: a text that is null or has no letter is ``und`` with score 0,
and so is every text if no labelled document has letters.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.llm import ftrl
from dockflow.llm.samples import sample

UNKNOWN = "und"
FEATURE_BITS = 16
NOT_LETTERS = re.compile(r"[\W\d_]+")
#: Odd multipliers of a run's characters, one set for each run length.
RUN_CODES = [(0x9E3779B97F4A7C15,), (0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9),
             (0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB)]


def run_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Features of a text's character runs and how often each occurs."""
    letters = NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    if not any(map(str.isalpha, letters)):  # numerals such as a raised 2 are left, too
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    points = np.frombuffer(f" {letters} ".encode("utf-32-le"), np.uint32).astype(np.uint64)
    found = []
    for codes in RUN_CODES:
        size = len(points) - len(codes) + 1
        sums = sum(points[k:k + size] * np.uint64(code) for k, code in enumerate(codes))
        found.append((sums ^ (sums >> np.uint64(29))) * np.uint64(0x9FB21C651E98DF25) >> np.uint64(64 - FEATURE_BITS))
    counts = np.bincount(np.concatenate(found).astype(np.int64), minlength=1 << FEATURE_BITS)
    rows = np.flatnonzero(counts)
    return rows, counts[rows]


def inverse_frequencies(docs: DataFrame) -> np.ndarray:
    """IDF of every feature over all ``docs``; each task adds up its own counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((1 << FEATURE_BITS) + 1, np.int64)  # the last one counts documents
        for batch in batches:
            for text in batch.column(0).to_pylist():
                held[run_counts(text)[0]] += 1
            held[-1] += batch.num_rows
        rows = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(held[rows])], ["feature", "docs"])

    rows = (docs.select("text").mapInArrow(count, "feature bigint, docs bigint")
            .groupBy("feature").agg(F.sum("docs").alias("docs")).toArrow())
    held = np.zeros((1 << FEATURE_BITS) + 1)
    held[rows["feature"].to_numpy()] = rows["docs"].to_numpy()
    return (np.log((1 + held[-1]) / (1 + held[:-1])) + 1).astype(np.float32)


def weighted(text: str | None, idf: np.ndarray) -> ftrl.Sparse:
    """The TF-IDF vector of a text, of length 1."""
    rows, counts = run_counts(text)
    values = counts * idf[rows]
    return rows, values / max(np.linalg.norm(values), 1e-9)


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        rows, values = weighted(text, self.idf)
        if not len(rows) or not self.languages:
            return UNKNOWN, 0.0
        chances = ftrl.probabilities(np.append(values @ self.weights[rows] / self.temperature, -np.inf))
        best = int(np.argmax(chances))
        return self.languages[best], float(chances[best])


def fit_temperature(scores: np.ndarray, right: np.ndarray) -> float:
    """The divisor of scores under which the right classes are likeliest."""
    tried = np.geomspace(0.05, 20, 200)
    losses = [-np.log(ftrl.probabilities(scores / t)[np.arange(len(right)), right] + 1e-12).mean() for t in tried]
    return float(tried[int(np.argmin(losses))])


def train(docs: DataFrame) -> LanguageModel:
    """Learn from ``doc_id``, ``text`` and ``lang`` of all ``docs`` with a language."""
    docs = docs.where("lang is not null and text is not null")
    idf = inverse_frequencies(docs)
    shared = docs.sparkSession.sparkContext.broadcast(idf)
    examples, labels = sample(docs, docs.select("doc_id", F.col("lang").alias("label")),
                              lambda text: weighted(text, shared.value), by_label=True)
    kept = [k for k, (rows, _) in enumerate(examples) if len(rows)]
    examples, labels = [examples[k] for k in kept], [labels[k] for k in kept]
    languages = sorted(set(labels))
    if len(languages) < 2:
        return LanguageModel(languages, idf, np.zeros((len(idf), len(languages))), 1.0)
    right = np.searchsorted(languages, labels)
    tenth = np.arange(len(labels)) % 10 == 0
    fold = lambda chosen: [examples[k] for k in np.flatnonzero(chosen)]
    weights = ftrl.train(fold(~tenth), np.eye(len(languages))[right[~tenth]], len(idf), rate=2.0, l1=0.05, l2=0.01)
    scores = np.array([values @ weights[rows] for rows, values in fold(tenth)])
    return LanguageModel(languages, idf, weights, fit_temperature(scores, right[tenth]))


def identify(model: LanguageModel, text: Column, docs: DataFrame) -> Column:
    """``struct<lang, score>`` of each text of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang:string,score:double>")
    def language_of(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(t) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays([pa.array([x[0] for x in found], pa.string()),
                                           pa.array([x[1] for x in found], pa.float64())], ["lang", "score"])

    return language_of(text)
