"""Exact deduplication of a new batch of documents against earlier snapshots.

Texts are equal when they are identical without their ASCII white space. A
snapshot is immutable: the classes of equal texts of its documents, one row
each, and a static binary-fuse filter for each bucket of their digests. The
digests of a new batch are first grouped among themselves, so copies within the
batch meet no snapshot. The filters screen one digest per class; only positives
join the snapshot's exact buckets, where the bytes of both texts are compared.

Of equal texts the longest original stays, then the smallest ``doc_id``.

Defined results: a null text counts as empty, and empty texts equal each other;
rows that repeat a ``doc_id`` are documents of their own and share one answer
per text; a null ``doc_id`` stays only if its class has no other longest row.
Digests move between tasks, not texts, except for the byte checks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.llm.fuse_filter import FuseFilter
from dockflow.llm.tables import stored

#: Classes of equal texts in one bucket of a snapshot, on average.
BUCKET_CLASSES = 50_000
#: Up to so many classes are sent to the texts when bytes are compared. More of them
#: would strain a task's memory, and texts travel instead.
SENT_CLASSES = 1_000_000


def without_blanks(text: str = "text") -> Column:
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", "")


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id``, code points of the text and SHA-256 of its normal form."""
    return docs.select("doc_id", F.char_length(F.coalesce("text", F.lit(""))).alias("chars"),
                       F.unhex(F.sha2(F.encode(without_blanks(), "UTF-8"), 256)).alias("digest"))


def classes(prints: DataFrame) -> DataFrame:
    """One row per digest: the row that stays, its length and the group's size."""
    # A plain minimum: longest first, then the smallest id, nulls last.
    best = F.min(F.struct((-F.col("chars")).alias("order"), F.col("doc_id").isNull().alias("unnamed"), "doc_id"))
    return (prints.groupBy("digest").agg(best.alias("best"), F.count("*").alias("group_size"))
            .select("digest", "best", "group_size"))


@dataclass
class Snapshot:
    """Documents that were deduplicated before: their texts (``doc_id``,
    ``text``), the stored classes and one filter per bucket of classes."""

    docs: DataFrame
    classes: DataFrame
    filters: DataFrame
    buckets: int


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(buckets)).cast("int")


def _keys(digests: pa.ChunkedArray) -> np.ndarray:
    joined = b"".join(x[:8] for x in digests.to_pylist())
    return np.frombuffer(joined, np.uint64)


def take_snapshot(docs: DataFrame, prints: DataFrame) -> Snapshot:
    """Group ``prints``, the fingerprints of ``docs``, and build their filters."""
    held = stored(classes(prints), "snapshot-classes")
    buckets = -(-held.count() // BUCKET_CLASSES) or 1

    def build(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        made = FuseFilter.build(_keys(rows["digest"]))
        return pa.table({"bucket": pa.array([key[0].as_py()], pa.int32()), "seed": pa.array([made.seed], pa.int32()),
                         "segment": pa.array([made.segment], pa.int32()),
                         "segments": pa.array([made.segments], pa.int32()), "prints": [made.prints.tobytes()]})

    filters = (held.select(_bucket(buckets).alias("bucket"), "digest").groupBy("bucket")
               .applyInArrow(build, "bucket int, seed int, segment int, segments int, prints binary"))
    return Snapshot(docs, held, stored(filters, "snapshot-filters"), buckets)


def screen(batch: DataFrame, snapshot: Snapshot) -> DataFrame:
    """The digests of ``batch`` (distinct) that the snapshot's filters may hold."""

    def test(digests: pa.Table, filters: pa.Table) -> pa.Table:
        hits = np.zeros(len(digests), bool)
        for row in filters.to_pylist() if len(digests) else []:
            made = FuseFilter(row["seed"], row["segment"], row["segments"], np.frombuffer(row["prints"], np.uint8))
            hits |= made.may_hold(_keys(digests["digest"]))
        return digests.select(["digest"]).filter(pa.array(hits))

    asked = batch.select(_bucket(snapshot.buckets).alias("bucket"), "digest").groupBy("bucket")
    return asked.cogroup(snapshot.filters.groupBy("bucket")).applyInArrow(test, "digest binary")


def _checked(pairs: DataFrame, snapshot: Snapshot, docs: DataFrame) -> DataFrame:
    """The pairs of equal digests whose texts are equal byte by byte. Each side
    is one text per class, so no group of copies is gathered, and only these texts
    leave their tasks unless there are very many classes."""
    sent = F.broadcast if pairs.count() <= SENT_CLASSES else lambda asked: asked
    texts = [side.select(F.col("doc_id").alias("named"), without_blanks().alias("bytes"))
             for side in (snapshot.docs, docs)]
    # Rows that repeat an id may hold other texts; those have another digest.
    own = F.unhex(F.sha2(F.encode("bytes", "UTF-8"), 256)) == F.col("digest")
    sides = [side.join(sent(pairs.select("digest", F.col(f"{name}.doc_id").alias("wanted"))),
                       F.col("wanted").eqNullSafe(F.col("named"))).where(own)
             for name, side in zip(("earlier", "best"), texts)]
    same = (sides[0].unionByName(sides[1]).groupBy("digest")
            .agg(F.min("bytes").alias("low"), F.max("bytes").alias("high")).where("low = high"))
    return pairs.join(same.select("digest"), "digest", "left_semi")


def deduplicate(docs: DataFrame, prints: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Classes of equal texts over the snapshot and the new batch ``docs`` with
    its ``prints``: ``digest``, ``keep_id`` and ``group_size``."""
    batch = stored(classes(prints), "batch-classes")
    earlier = snapshot.classes.select("digest", F.col("best").alias("earlier"), F.col("group_size").alias("held"))
    exact = batch.join(screen(batch, snapshot), "digest", "left_semi").join(earlier, "digest")
    positives = stored(_checked(stored(exact, "positives"), snapshot, docs), "checked")
    # A class of both sides keeps the better of the two rows; all other classes stay as they are.
    merged = positives.select("digest", F.least("best", "earlier").alias("best"),
                              (F.col("group_size") + F.col("held")).alias("group_size"))
    alone = [side.join(positives.select("digest"), "digest", "left_anti") for side in (batch, snapshot.classes)]
    return (merged.unionByName(alone[0]).unionByName(alone[1])
            .select("digest", F.col("best.doc_id").alias("keep_id"), F.col("group_size").alias("group_size")))


def label_copies(docs: DataFrame) -> DataFrame:
    """Deduplicate a whole table in two batches: one half of its documents forms
    the snapshot, the other half is screened against it.

    One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` of the text without white space."""
    docs = docs.select("doc_id", "text")
    half = F.pmod(F.xxhash64("doc_id"), F.lit(2))
    prints = stored(fingerprints(docs), "fingerprints")
    snapshot = take_snapshot(docs.where(half == 0), prints.where(half == 0))
    found = deduplicate(docs.where(half == 1), prints.where(half == 1), snapshot)
    return prints.join(found, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
