"""Toxicity of texts, and the sentences that cause it.

Labels say whether a whole document is toxic, not where. So the model scores
single sentences and learns from documents: a text is toxic unless all of its
sentences are harmless, which is the noisy-or of their chances. Under that rule a
harmless document teaches every sentence it has, and a toxic one mostly the
sentences that look worst already (multiple-instance learning). A sentence's
score is a constant plus the weights of its words and of their beginnings, which
inflected forms share. Features are hashed; those that few training documents have
stay without weight.

Sentences end at ``.``, ``!``, ``?`` or a line break. Texts of any length are read
whole, in training too; a bounded number of documents is trained on.

Defined results: texts that are null or have no words have no sentences and
score 0; without labelled documents no sentence is toxic; repeated rows are
scored alike, and each counts in training.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.llm.hashing import BYTE_CODES, PLACE_CODES, flags, mix, spaced_words
from dockflow.llm.samples import sample

FEATURE_BITS = 20
#: Bytes of a word that count as its beginnings; the last stands for the whole word.
BEGINNINGS = (4, 5, 6, 7, 64)
#: Training documents that a feature with a weight occurs in, at least.
LEAST_DOCUMENTS = 5
#: Score of a sentence without known words, before training.
HARMLESS = -5.0
#: Chance from which a sentence of its own counts as offending.
OFFENDING = 0.5
SENTENCE_ENDS = flags(b".!?\n")
#: Bytes between words: all but digits, letters and those of other scripts.
BETWEEN = flags(bytes(b for b in range(128) if not chr(b).isalnum()))


def sentence_words(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The features of every word of a text and the number of its sentence, ascending."""
    data = (text or "").encode()
    letters, starts, places = spaced_words(data.lower(), BETWEEN)
    ends = np.flatnonzero(SENTENCE_ENDS[np.frombuffer(data, np.uint8)])
    sizes = np.diff(np.append(starts, len(letters)))
    inside = np.arange(len(letters)) - np.repeat(starts, sizes)
    sums = np.append(np.uint64(0), np.cumsum(BYTE_CODES[letters] * PLACE_CODES[inside & 0xFFFF]))
    found = [mix(sums[starts + np.minimum(sizes, size)] - sums[starts] + np.uint64(size)) for size in BEGINNINGS]
    features = np.stack(found, axis=1).ravel() >> np.uint64(64 - FEATURE_BITS)
    return features.astype(np.int64), np.repeat(np.searchsorted(ends, places), len(BEGINNINGS))


def sentence_scores(words: np.ndarray, sentences: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The log-odds of each sentence with words, and where its features begin."""
    starts = np.flatnonzero(np.append(True, sentences[1:] != sentences[:-1]))
    return weights[-1] + np.add.reduceat(weights[words], starts), starts


def chances(scores: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(scores.astype(float), -500, 500)))


def harm(scores: np.ndarray) -> float:
    """Minus the logarithm of the chance that all sentences are harmless."""
    return float(np.logaddexp(0, scores).sum())


def fit(examples: list[tuple[np.ndarray, np.ndarray]], labels: list[int], rate: float = 0.5, l1: float = 3.0,
        updates: int = 24_000) -> np.ndarray:
    """Weights of the features and, last, the constant, from documents' features.

    Each update follows the gradient of a document's log-likelihood
    (follow-the-regularised-leader). The penalty ``l1`` leaves without weight what
    doesn't blame or clear sentences again and again. Small samples are gone through
    more often, up to 16 times."""
    spread = np.zeros(1 << FEATURE_BITS, np.int32)
    for words, _ in examples:
        spread[np.unique(words)] += 1
    sums, squares = np.zeros((2, (1 << FEATURE_BITS) + 1))

    def weights(rows) -> np.ndarray:
        shrunk = np.sign(sums[rows]) * np.maximum(np.abs(sums[rows]) - l1, 0)
        return -shrunk / ((1 + np.sqrt(squares[rows])) / rate)

    constant, order = HARMLESS, np.random.default_rng(0)
    for _ in range(min(16, -(-updates // max(len(examples), 1)))):
        for k in order.permutation(len(examples)):
            words, sentences = (x[spread[examples[k][0]] >= LEAST_DOCUMENTS] for x in examples[k])
            if not len(words):
                continue
            rows, where = np.unique(words, return_inverse=True)
            now = weights(rows)
            scores, starts = sentence_scores(where, sentences, np.append(now, constant))
            blame = chances(scores)
            if labels[k]:
                blame = -blame / np.expm1(np.clip(harm(scores), 1e-9, 500))
            slope = np.bincount(where, np.repeat(blame, np.diff(np.append(starts, len(words)))))
            more = squares[rows] + slope ** 2
            sums[rows] += slope - (np.sqrt(more) - np.sqrt(squares[rows])) / rate * now
            squares[rows] = more
            squares[-1] += blame.sum() ** 2
            constant -= 0.1 * blame.sum() / np.sqrt(1 + squares[-1])
    return np.append(weights(slice(0, -1)), constant).astype(np.float32)


def train(docs: DataFrame, labelled: DataFrame) -> np.ndarray:
    """Weights from ``labelled`` (``doc_id``, ``label`` 0 or 1) on a bounded sample of
    each label of ``docs`` (``doc_id``, ``text``)."""
    return fit(*sample(docs, labelled, sentence_words, by_label=True))


def assess(text: str | None, weights: np.ndarray) -> tuple[float, list[dict]]:
    """The chance that a text is toxic and its offending sentences, as character
    spans. A toxic text without one that offends by itself has its worst sentence."""
    words, sentences = sentence_words(text)
    if not len(words):
        return 0.0, []
    scores, starts = sentence_scores(words, sentences, weights)
    chance = -np.expm1(-harm(scores))
    odds = chances(scores)
    found = np.flatnonzero(odds >= OFFENDING)
    if not len(found) and chance >= 0.5:
        found = [int(np.argmax(odds))]
    if not len(found):
        return float(chance), []
    data = np.frombuffer(text.encode(), np.uint8)
    ends = np.flatnonzero(SENTENCE_ENDS[data])
    edges = np.concatenate([[0], ends + 1, [len(data)]])
    places = np.append(0, np.cumsum(data & 0xC0 != 0x80))  # characters before each byte
    return float(chance), [{"start": int(places[edges[n]]), "end": int(places[edges[min(n + 1, len(edges) - 1)]]),
                            "score": float(odds[k])} for k in found for n in [sentences[starts[k]]]]


def score(weights: np.ndarray, text: Column, docs: DataFrame) -> Column:
    """``struct<score, sentences>`` of each text of ``docs``: its chance of being toxic
    and its offending sentences (``start`` and ``end`` in characters, ``score``)."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    spans = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32(), "score": pa.float64()}))

    @F.arrow_udf("struct<score:double,sentences:array<struct<start:int,end:int,score:double>>>")
    def toxic(texts: pa.Array) -> pa.Array:
        found = [assess(t, shared.value) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays([pa.array([x[0] for x in found], pa.float64()),
                                           pa.array([x[1] for x in found], spans)], ["score", "sentences"])

    return toxic(text)
