"""Text quality scores from hashed word n-grams.

A logistic regression on single words and word pairs, hashed to a fixed number
of features and trained with follow-the-regularised-leader updates. Runs of
punctuation are words too, and a word that repeats the one before it reads as
one special word, so symbol noise and stuttering text show whatever the words.

Defined results: texts that are null or empty have no features and get the
score of the model's constant; with no labelled documents every score is 0.5. Texts of
any length are read whole, in training too. Repeated rows are scored alike, and each
counts in training.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.llm import ftrl
from dockflow.llm.hashing import mix, span_hashes
from dockflow.llm.samples import sample

FEATURE_BITS = 20
AGAIN = np.uint64(1)

#: Classes of bytes: 0 white space and control characters, 1 letters, digits and
#: all bytes of other scripts, 2 punctuation.
BYTE_CLASS = np.array([0 if b <= 32 or b == 127 else 1 if b > 127 or chr(b).isalnum() else 2 for b in range(256)],
                      np.uint8)


def word_features(text: str | None) -> ftrl.Sparse:
    """Feature 0 is the constant; the others share a length of 1."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    kind = BYTE_CLASS[data]
    starts = np.append(True, kind[1:] != kind[:-1]) & (kind > 0) if len(data) else kind.astype(bool)
    inside = kind > 0
    words = span_hashes(data[inside], np.flatnonzero(starts[inside]))
    same = np.append(False, words[1:] == words[:-1])
    words = np.where(same, AGAIN, words)
    pairs = mix(words[:-1] * np.uint64(3) + words[1:])
    hashes = np.concatenate([words, pairs]) >> np.uint64(64 - FEATURE_BITS) if len(words) else words
    rows, counts = np.unique(hashes.astype(np.int64), return_counts=True)
    values = np.log1p(counts)
    return np.append(0, rows + 1), np.append(0.1, values / max(np.linalg.norm(values), 1e-9))


def train(docs: DataFrame, labelled: DataFrame) -> np.ndarray:
    """Weights from ``labelled`` (``doc_id``, ``label`` 0 or 1), on a bounded sample."""
    examples, labels = sample(docs, labelled, word_features)
    return ftrl.train(examples, np.array(labels, float).reshape(-1, 1), (1 << FEATURE_BITS) + 1)[:, 0]


def score(weights: np.ndarray, text: Column, docs: DataFrame) -> Column:
    """``double``: the probability that a text of ``docs`` has label 1."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def chance(texts: pa.Array) -> pa.Array:
        found = (word_features(t) for t in texts.to_pylist())
        sums = np.array([values @ shared.value[rows] for rows, values in found], float)
        return pa.array(ftrl.probabilities(sums.reshape(-1, 1))[:, 0])

    return chance(text)
