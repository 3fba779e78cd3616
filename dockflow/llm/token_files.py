"""Token-id files with random access to every token.

Ids are stored as directly addressable codes. Level 0 holds the lowest byte of
every id and a bitmap that says which ids go on; level 1 holds the next byte of
those, and so on. The rank directory counts the set bits before each block of
512, so the place of a token's next byte is one directory entry plus the set
bits of part of a block: any token is read without decoding its neighbours.

A table of such files has one Parquet row per segment of whole documents, in
ascending order of ``doc_id``, rows with equal ids in the order of their text;
null ids come first. Documents without ids take up no tokens but are listed.
Spark's writer commits the files, so a lost executor leaves no half-written one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Tokens after which a segment ends; a longer document has a segment of its own.
SEGMENT_TOKENS = 1_000_000
BLOCK_BITS = 512

SEGMENT_SCHEMA = ("part int, before bigint, n_tokens bigint, doc_ids array<bigint>, doc_ends array<bigint>, "
                  "levels array<binary>, bitmaps array<binary>, ranks array<binary>")


class DirectCodes:
    """Non-negative ids as levels of bytes with continuation bitmaps."""

    def __init__(self, levels: list[bytes], bitmaps: list[bytes], ranks: list[bytes]):
        self.levels = [np.frombuffer(x, np.uint8) for x in levels]
        self.bitmaps = [np.frombuffer(x, np.uint8) for x in bitmaps]
        self.ranks = [np.frombuffer(x, "<u4") for x in ranks]

    @staticmethod
    def pack(ids: np.ndarray) -> tuple[list[bytes], list[bytes], list[bytes]]:
        levels, bitmaps, ranks = [], [], []
        rest = ids.astype(np.uint32)
        while len(rest) or not levels:
            more = rest > 0xFF
            levels.append((rest & 0xFF).astype(np.uint8).tobytes())
            bits = np.packbits(more, bitorder="little")
            bitmaps.append(bits.tobytes())
            blocks = np.add.reduceat(more, np.arange(0, len(more), BLOCK_BITS), dtype=np.int64) if len(more) else []
            ranks.append(np.cumsum([0, *blocks])[:-1].astype("<u4").tobytes())
            rest = rest[more] >> 8
        return levels, bitmaps, ranks

    def token(self, place: int) -> int:
        """The id at ``place``, read through the rank directories."""
        value = 0
        for k, level in enumerate(self.levels):
            value |= int(level[place]) << (8 * k)
            bitmap = self.bitmaps[k]
            if not bitmap[place // 8] >> (place % 8) & 1:
                break
            block = place // BLOCK_BITS
            bits = np.unpackbits(bitmap[block * BLOCK_BITS // 8:place // 8 + 1], bitorder="little")
            place = int(self.ranks[k][block]) + int(bits[:place - block * BLOCK_BITS].sum())
        return value

    def all(self) -> np.ndarray:
        """Every id, in order."""
        ids = np.zeros(0, np.uint32)
        for level, bitmap in zip(self.levels[::-1], self.bitmaps[::-1]):
            low = level.astype(np.uint32)
            more = np.unpackbits(bitmap, count=len(level), bitorder="little").view(bool)
            low[more] |= ids << np.uint32(8)
            ids = low
        return ids


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack the ordered documents of one task into segments."""
    part, before = TaskContext.get().partitionId(), 0
    docs, sizes, pieces, held = [], [], [], 0

    def segment() -> pa.RecordBatch:
        levels, bitmaps, ranks = DirectCodes.pack(np.concatenate(pieces))
        return pa.RecordBatch.from_pydict(
            {"part": pa.array([part], pa.int32()), "before": [before], "n_tokens": [held],
             "doc_ids": pa.array([docs], pa.list_(pa.int64())),
             "doc_ends": pa.array([np.cumsum(sizes)], pa.list_(pa.int64())),
             "levels": pa.array([levels], pa.list_(pa.binary())), "bitmaps": pa.array([bitmaps], pa.list_(pa.binary())),
             "ranks": pa.array([ranks], pa.list_(pa.binary()))})

    for batch in batches:
        lists = batch.column(1)
        lengths = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        flat, ends = lists.flatten().to_numpy(), np.cumsum(lengths)
        for doc, end, size in zip(batch.column(0).to_pylist(), ends.tolist(), lengths.tolist()):
            docs.append(doc)
            sizes.append(size)
            pieces.append(flat[end - size:end])
            held += size
            if held >= SEGMENT_TOKENS:
                yield segment()
                before += held
                docs, sizes, pieces, held = [], [], [], 0
    if docs:
        yield segment()


def write_token_files(docs: DataFrame, ids: Column, path: str) -> None:
    """Write the ids of all documents to ``path`` in ascending ``doc_id`` order.

    ``docs`` has ``doc_id`` and ``text``; ``ids`` makes the ids from them. It is
    evaluated after the rows are in order, so texts are encoded only once.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.select("doc_id", ids.alias("ids")).mapInArrow(_segments, SEGMENT_SCHEMA).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """One row per stored document: ``doc_id``, ``start`` (tokens before it in
    all files), ``n_tokens``, ``ids_crc32`` of its ids as little-endian 32-bit
    integers and, unless left out, ``ids``."""
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    parts = segments.groupBy("part").agg(F.sum("n_tokens").alias("held"))  # one row per file
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = parts.select("part", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("base"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                x = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                ids = DirectCodes(x["levels"], x["bitmaps"], x["ranks"]).all()
                ends = np.array(x["doc_ends"], np.int64)
                starts = np.append(0, ends[:-1])
                words = ids.astype("<u4")
                columns = {
                    "doc_id": pa.array(x["doc_ids"], pa.int64()), "start": x["base"] + x["before"] + starts,
                    "n_tokens": ends - starts,
                    "ids_crc32": pa.array([zlib.crc32(words[a:b]) for a, b in zip(starts, ends)], pa.int64())}
                if with_ids:
                    columns["ids"] = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()),
                                                              pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint" + ", ids array<int>" * with_ids
    return segments.join(bases, "part").mapInArrow(unpack, schema)
