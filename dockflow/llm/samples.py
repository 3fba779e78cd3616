"""Bounded samples of labelled documents, with their features, for training."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockflow.llm.tables import stored

#: Labelled documents that a model is trained on, at most.
SAMPLE_DOCUMENTS = 8192
#: Documents of each label that a sample drawn by label has at least, if there are
#: as many, however many labels share ``SAMPLE_DOCUMENTS``.
LABEL_DOCUMENTS = 32


def of_each_label(labelled: DataFrame) -> DataFrame:
    """Rows of ``labelled`` (``doc_id``, ``label``), up to the same number for each
    label: the largest with which all labels together keep to ``SAMPLE_DOCUMENTS``,
    or ``LABEL_DOCUMENTS`` if that is more. The smallest id hashes are taken."""
    counts = stored(labelled.groupBy("label").agg(F.count("*").alias("n")), "label-counts")
    held, left, most = sorted(r.n for r in counts.select("n").collect()), SAMPLE_DOCUMENTS, 0
    for k, n in enumerate(held):  # rare labels leave their share to the others
        most = min(n, max(left // (len(held) - k), 0))
        left -= most
    most = max(most, LABEL_DOCUMENTS)
    # Few rows besides the wanted ones pass the first bound, so no label is ever sorted whole.
    key = F.xxhash64("doc_id")
    near = (labelled.join(F.broadcast(counts), "label")
            .where((key / F.lit(2.0 ** 64) + 0.5) * F.col("n") <= 1.5 * most + 100))
    place = F.row_number().over(Window.partitionBy("label").orderBy(key, "doc_id"))
    return near.withColumn("place", place).where(F.col("place") <= most).select("doc_id", "label")


def sample(docs: DataFrame, labelled: DataFrame, features: Callable, size: int = SAMPLE_DOCUMENTS, by_label: bool = False):
    """Features and labels of up to ``size`` documents, or with ``by_label`` of those
    that ``of_each_label`` takes.

    ``labelled`` has ``doc_id`` and ``label``, never null; the documents with the
    smallest id hashes are taken, so the sample is spread evenly and repeatable.
    ``features`` turns a text of any length into feature numbers and values, on the
    tasks; only these reach the Spark driver."""
    labelled = labelled.select("doc_id", "label")
    chosen = (of_each_label(labelled) if by_label
              else labelled.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(size))

    @F.arrow_udf("struct<rows:array<int>,values:array<float>>")
    def extract(texts: pa.Array) -> pa.Array:
        found = [features(text) for text in texts.to_pylist()]
        ends = pa.array(np.cumsum([0, *(len(rows) for rows, _ in found)]), pa.int32())
        flat = [np.concatenate([x[k] for x in found]) for k in (0, 1)]
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(ends, pa.array(flat[0].astype(np.int32))),
                                           pa.ListArray.from_arrays(ends, pa.array(flat[1].astype(np.float32)))],
                                          ["rows", "values"])

    rows = (docs.select("doc_id", "text")
            .join(F.broadcast(chosen), "doc_id")  # bounded above
            .select("doc_id", "label", extract("text").alias("x")).toArrow())
    # Views of the received batches, in the order of their ids; nothing is copied.
    found = [(doc, label, x["rows"].values.to_numpy(), x["values"].values.to_numpy())
             for batch in rows.to_batches() for doc, label, x in zip(
                 batch["doc_id"].to_pylist(), batch["label"].to_pylist(), batch["x"])]
    found.sort(key=lambda row: (row[0], str(row[1])))
    return [row[2:] for row in found], [row[1] for row in found]
