"""Packing documents into fixed-length training sequences.

Every document is cut into pieces of at most ``capacity`` tokens; only longer
documents are cut. Pieces go to sequences by the sum-of-squares rule: each goes
where the sum of the squared numbers of open sequences per remaining gap becomes
smallest. That keeps gaps of all sizes at hand and leaves few unfilled ones.

Pieces are dealt evenly to groups of bounded size, which are packed side by
side, longest piece first; the key plays no part, so a hot one loads no task.
Each group leaves a few unfilled sequences, a few in a thousand overall.

Defined results: an empty or null list of ids has no piece; equal documents are
packed separately; rows with equal ids stay separate pieces.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.llm.tables import stored

CAPACITY = 4096
#: Pieces that are packed together, on average.
GROUP_PIECES = 16_384


def cut(ids: Column, capacity: int = CAPACITY) -> Column:
    """The pieces of a list of ids: number, first id's place, length and checksum."""

    @F.arrow_udf("array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint>>")
    def pieces_of(lists: pa.Array) -> pa.Array:
        sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        flat = lists.flatten().to_numpy().astype("<u4")
        counts = -(-sizes // capacity)
        ends = np.cumsum(counts)
        piece = np.arange(counts.sum()) - np.repeat(ends - counts, counts)
        start = piece * capacity
        length = np.minimum(np.repeat(sizes, counts) - start, capacity)
        first = np.repeat(np.cumsum(sizes) - sizes, counts) + start
        checks = [zlib.crc32(flat[a:b]) for a, b in zip(first.tolist(), (first + length).tolist())]
        rows = pa.StructArray.from_arrays(
            [pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(checks, pa.int64())],
            ["piece", "start", "length", "ids_crc32"])
        return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), rows)

    return pieces_of(ids)


def sum_of_squares(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, placed in the given order."""
    open_at: list[list[int]] = [[] for _ in range(capacity + 1)]  # sequences by remaining gap
    count = np.zeros(capacity + 1)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    used = 0
    for k, size in enumerate(lengths.tolist()):
        # Half the change of the sum of squares when gap g becomes gap g - size;
        # full sequences have no gap and don't count.
        change = count[:capacity - size] - count[size:capacity] + 1
        if len(change):
            change[0] = 0.5 - count[size]
            change[count[size:capacity] == 0] = np.inf
        best = int(np.argmin(change)) if len(change) else -1
        if best >= 0 and change[best] <= (count[capacity - size] + 0.5 if size < capacity else 0):
            gap = best + size
            bin_id = open_at[gap].pop()
            count[gap] -= 1
        else:
            gap, bin_id = capacity, used
            used += 1
        sequence[k], offset[k] = bin_id, capacity - gap
        if gap > size:
            open_at[gap - size].append(bin_id)
            count[gap - size] += 1
    return sequence, offset


def pack(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    ``pieces`` should be a stored table: it is read once to count it and once to
    place its rows. The two new columns replace any of the same name.
    """
    pieces = pieces.drop("sequence_id", "offset")
    row = F.monotonically_increasing_id()
    full = pieces.where(F.col("length") == capacity).select("*", (-1 - row).alias("sequence_id"),
                                                            F.lit(0).cast("bigint").alias("offset"))
    rest = pieces.where(F.col("length") < capacity)
    groups = -(-rest.count() // group_pieces) or 1

    def place(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        lengths = rows["length"].to_numpy()
        order = np.argsort(-lengths, kind="stable")
        sequence, offset = sum_of_squares(lengths[order], capacity)
        return (rows.take(pa.array(order)).drop_columns("_group")
                .append_column("sequence_id", pa.array((key[0].as_py() << 32) + sequence))
                .append_column("offset", pa.array(offset)))

    placed = (rest.withColumn("_group", F.pmod(F.xxhash64(row), F.lit(groups)))
              .groupBy("_group").applyInArrow(place, full.schema))
    return full.unionByName(placed)


def pack_documents(docs: DataFrame, ids: Column, capacity: int = CAPACITY) -> DataFrame:
    """Pack ``docs`` (``doc_id`` and what ``ids`` reads) into sequences: one row
    per piece with ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``."""
    pieces = docs.select("doc_id", F.explode(cut(ids, capacity)).alias("cut")).select("doc_id", "cut.*")
    return pack(stored(pieces, "pieces"), capacity)
