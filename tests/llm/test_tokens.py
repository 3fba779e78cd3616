"""Encoding, token files and packing, compared with the tokenizers library."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dockflow.llm import packing, token_files
from dockflow.llm.bpe import Bpe, BpeCodec, default_tokenizer_path

SCHEMA = "doc_id bigint, text string, ids string"

#: Made-up texts for the test, with odd characters, contractions and special tokens.
TEXTS = [None, "", " \n\t", "Hello, world! It's 12 o'clock.", "we're don't 's's ''s 'll", "a" * 5000, "abc" * 400,
         "x<|endoftext|>y <|startoftext|>", "<|", "İstanbul ΑΣ ẞß é Å", "日本語 😀👍🏽 ½²٣", "!?!?..--__ _a_b_",
         "the same", "the same"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_tokenizer_path())


@pytest.fixture(scope="module")
def docs(spark):
    # ``ids`` clashes with the name of the operators' own column.
    return spark.createDataFrame([(3 * k, text, "own") for k, text in enumerate(TEXTS)], SCHEMA)


def expected(library, text, end=()):
    return library.encode(text or "", add_special_tokens=False).ids + list(end)


def test_codec_equals_library_on_random_texts(library):
    letters = "abcdefghij'' '  \n\tréÉçß12٣!?.<|>stmdlv日😀́İΣ"
    random.seed(1)
    texts = TEXTS + ["".join(random.choice(letters) for _ in range(random.randrange(60))) for _ in range(2000)]
    codec = BpeCodec(open(default_tokenizer_path(), encoding="utf-8").read())
    ids, counts = codec.encode(texts)
    ends = np.cumsum([0, *counts])
    found = [ids[a:b].tolist() for a, b in zip(ends, ends[1:])]
    assert found == [expected(library, t) for t in texts]
    decoded = codec.decode(pa.array(found, pa.list_(pa.int32()))).to_pylist()
    assert decoded == [library.decode(x, skip_special_tokens=False) for x in found]


def test_unknown_ids_are_skipped_when_decoding():
    codec = BpeCodec(open(default_tokenizer_path(), encoding="utf-8").read())
    lists = pa.array([[320, 10**6, -1, 320], [], None], pa.list_(pa.int32()))
    assert codec.decode(lists).to_pylist()[:2] == ["a</w> a</w>", ""]


def test_columns_encode_and_decode(spark, docs, library):
    bpe = Bpe(spark)
    rows = (docs.withColumn("ids", bpe.encode(F.col("text"))).withColumn("back", bpe.decode(F.col("ids")))
            .orderBy("doc_id").collect())
    assert [r.ids for r in rows] == [expected(library, t) for t in TEXTS]
    assert [r.back for r in rows] == [library.decode(r.ids, skip_special_tokens=False) for r in rows]


def test_direct_codes_give_every_token():
    ids = np.random.default_rng(0).choice([0, 1, 255, 256, 49407, 70000, 2**24], 3000)
    codes = token_files.DirectCodes(*token_files.DirectCodes.pack(ids))
    assert codes.all().tolist() == ids.tolist()
    assert [codes.token(k) for k in range(0, 3000, 7)] == ids[::7].tolist()
    assert token_files.DirectCodes(*token_files.DirectCodes.pack(ids[:0])).all().tolist() == []


def test_token_files_round_trip(spark, docs, library, scratch):
    path = f"{scratch}/tokens"
    token_files.write_token_files(docs, Bpe(spark).encode(F.col("text"), 1), path)
    rows = token_files.read_token_files(spark, path).orderBy("doc_id").collect()
    before = 0
    for row, text in zip(rows, TEXTS, strict=True):
        ids = expected(library, text, [1])
        check = zlib.crc32(np.array(ids, "<u4").tobytes())
        assert (row.start, row.n_tokens, row.ids_crc32, row.ids) == (before, len(ids), check, ids)
        before += len(ids)


def test_packing_keeps_every_token_once(spark, docs, library):
    rows = packing.pack_documents(docs, Bpe(spark).encode(F.col("text"), 1), capacity=64).collect()
    for k, text in enumerate(TEXTS):
        pieces = sorted((r.piece, r.start, r.length) for r in rows if r.doc_id == 3 * k)
        size = len(expected(library, text, [1]))
        assert pieces == [(p, 64 * p, min(64, size - 64 * p)) for p in range(-(-size // 64))]
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 64


def test_sum_of_squares_leaves_little_room():
    # Document lengths are skewed: many short ones, few near the capacity.
    lengths = np.random.default_rng(0).lognormal(6, 1, 16_000).astype(int) % 4095 + 1
    lengths = np.sort(lengths)[::-1]
    sequence, offset = packing.sum_of_squares(lengths)
    assert sequence.max() + 1 <= 1.01 * lengths.sum() / packing.CAPACITY
    assert (offset + lengths).max() <= packing.CAPACITY


def test_empty_table(spark, scratch):
    empty = spark.createDataFrame([], SCHEMA)
    bpe = Bpe(spark)
    assert packing.pack_documents(empty, bpe.encode(F.col("text"), 1)).count() == 0
    token_files.write_token_files(empty, bpe.encode(F.col("text"), 1), f"{scratch}/none")
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0
