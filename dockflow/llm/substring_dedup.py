"""Removal of passages that repeat across documents.

Texts are cut into chunks of a few words by content: a gear hash rolls over the
last 16 bytes that aren't white space, and a chunk begins at each word before
which the hash's two top bits are zero. Cuts depend on nearby text alone, so
equal passages have equal chunks wherever they stand, and an insertion only
changes the chunks around it.

Chunks are too short to compare one by one: most short ones occur somewhere. So
whole sequences of at least ``MIN_WORDS`` words are compared, by one digest each:
from every chunk the shortest one that begins with it and the shortest one that
ends with it. Together they cover any longer passage up to both its ends.
Sequences with equal digests are copies of the first one by (``doc_id``, place).
Copies are removed; the first one stays. Where a text repeats itself without a break,
a copy is removed from where the first occurrence ends.

A passage loses a few words at each end to chunks that reach beyond it; so a
repeated passage of 50 words is found if they are at most 34 in all.

Defined results: null and empty texts stay as they are; rows that repeat a
``doc_id`` count as one document and keep their own texts' passages unless an
earlier document has them; documents of white space only have no chunks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm.hashing import BYTE_CODES, WHITE_SPACE, mix, span_hashes, spaced_words
from dockflow.llm.tables import stored

#: Shortest repeated sequence of chunks that is removed, in words.
MIN_WORDS = 16
#: One word in this many begins a chunk, on average.
CHUNK_WORDS = 4

GEAR = (BYTE_CODES >> np.uint64(48)).astype(np.uint16)
#: The base of the sequences' rolling hash, and its inverse modulo 2^64.
BASE = 0x9E3779B97F4A7C13
INVERSE = pow(BASE, -1, 1 << 64)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The 16-bit gear hash after each byte: h = 2 h + gear[byte], modulo 2^16.

    Bytes more than 16 places back have been shifted out, so the sum is built by
    doubling the window: 1, 2, 4, 8, 16 bytes."""
    sums = GEAR[data]
    for width in (1, 2, 4, 8):
        wider = sums.copy()
        wider[width:] += sums[:-width] << np.uint16(width)
        sums = wider
    return sums


def chunks(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Digests of the text's chunks, their number of words, and the byte where
    each begins in the UTF-8 text."""
    data, starts, at = spaced_words((text or "").encode(), WHITE_SPACE)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    cut = np.append(True, gear_hashes(data)[starts[1:] - 1] < (1 << 16) // CHUNK_WORDS)
    words = np.diff(np.append(np.flatnonzero(cut), len(starts)))
    return span_hashes(data, starts[cut]), words, at[cut]


def sequences(digests: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sequences of chunks to compare, in the order of their places: the first
    chunk of each, the one after its last, and its digest."""
    count, totals = len(words), np.append(0, np.cumsum(words))
    if totals[-1] < MIN_WORDS:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    first = np.flatnonzero(totals + MIN_WORDS <= totals[-1])
    last = np.flatnonzero(totals >= MIN_WORDS)
    ends = np.searchsorted(totals, totals[first] + MIN_WORDS)
    begins = np.searchsorted(totals, totals[last] - MIN_WORDS, side="right") - 1
    both = np.unique(np.concatenate([first * (count + 1) + ends, begins * (count + 1) + last]))
    begins, ends = both // (count + 1), both % (count + 1)
    powers, inverses = (np.cumprod(np.append(np.uint64(1), np.full(count - 1, base, np.uint64))) for base in (BASE, INVERSE))
    sums = np.append(np.uint64(0), np.cumsum(digests * powers))
    return begins, ends, mix((sums[ends] - sums[begins]) * inverses[begins])


def _sequence_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [sequences(*chunks(text)[:2])[2] for text in batch.column(1).to_pylist()]
        sizes = np.array([len(x) for x in found], np.int64)
        if not sizes.sum():
            continue
        rows = pa.array(np.repeat(np.arange(len(sizes)), sizes))
        places = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(rows), pa.array(places.astype(np.int32)),
             pa.array(np.concatenate(found).view(np.int64))], ["doc_id", "place", "digest"])


def repeated_sequences(docs: DataFrame) -> DataFrame:
    """The sequences that an earlier place has too: ``doc_id``, ``place`` (their
    number in the text), ``digest``."""
    rows = docs.select("doc_id", "text").mapInArrow(_sequence_rows, "doc_id bigint, place int, digest bigint")
    rows = rows.repartition("digest")  # shuffled once for both uses below
    first = (rows.groupBy("digest").agg(F.min(F.struct("doc_id", "place")).alias("first"), F.count("*").alias("n"))
             .where("n > 1").select("digest", "first"))
    return rows.join(first, "digest").where("struct(doc_id, place) != first").select("doc_id", "place", "digest")


def _without_copies(text: str | None, places: list[int], digests: list[int]) -> tuple[str | None, list[dict]]:
    """The text without its repeated sequences, and the removed spans."""
    own, words, at = chunks(text)
    begins, ends, made = sequences(own, words)
    copies = [p for p, d in zip(places, digests) if p < len(made) and int(made[p].view(np.int64)) == d]
    if not copies:
        return text, []
    # A copy may overlap the first occurrence in the same text, which stays whole.
    _, firsts, which = np.unique(made, return_index=True, return_inverse=True)
    first = firsts[which[copies]]
    starts = np.where(np.isin(first, copies), begins[copies], np.maximum(begins[copies], ends[first]))
    steps = np.zeros(len(own) + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, ends[copies], -1)
    repeated = np.concatenate([[False], np.cumsum(steps) > 0])
    edges = np.flatnonzero(repeated[1:] != repeated[:-1])
    data = (text or "").encode()
    at, totals = np.append(at, len(data)), np.append(0, np.cumsum(words))
    kept, done, removed = [], 0, []
    for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
        kept.append(data[done:at[a]])
        done = int(at[b])
        removed.append({"words": int(totals[b] - totals[a]), "text": data[at[a]:done].decode()})
    return b"".join([*kept, data[done:]]).decode(), removed


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from ``text`` and a column ``removed``
    that lists them (words and text). All other columns stay; a column named
    ``removed`` is replaced."""
    runs = (repeated_sequences(docs).groupBy("doc_id")
            .agg(F.collect_list(F.struct("place", "digest")).alias("copies")))  # at most the sequences of one text
    runs = stored(runs, "repeated-sequences").withColumnRenamed("doc_id", "named")

    @F.arrow_udf("struct<text:string,removed:array<struct<words:int,text:string>>>")
    def cut(texts: pa.Array, copies: pa.Array) -> pa.Array:
        out = [_without_copies(text, [c["place"] for c in found], [c["digest"] for c in found]) if found else (text, [])
               for text, found in zip(texts.to_pylist(), copies.to_pylist())]
        return pa.array([{"text": text, "removed": removed} for text, removed in out],
                        pa.struct([("text", pa.string()), ("removed", pa.list_(pa.struct(
                            [("words", pa.int32()), ("text", pa.string())])))]))

    source = docs.drop("removed")
    joined = source.join(runs, source["doc_id"].eqNullSafe(runs["named"]), "left")
    done = joined.withColumn("_cut", cut("text", "copies"))
    return done.select(*[F.col("_cut.text").alias("text") if c == "text" else source[c] for c in source.columns],
                       F.col("_cut.removed").alias("removed"))
