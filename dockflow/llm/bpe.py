"""Byte-pair encoding and decoding of text columns.

The tokenizer is a public JSON file with word-end BPE: text is normalised, cut
into words (letter runs, single digits, punctuation runs, English
contractions), and every word is merged on its own. ``encode`` returns exactly
the ids that the ``tokenizers`` library returns for the same file without added
special tokens, and ``decode`` the text its ``decode`` returns.

A batch of texts becomes one array of code points, so words are found with a
few array operations. Each distinct word is merged once and remembered: the symbols
of all new words lie in one flat array, and every round looks up the
adjacent pairs by binary search over the sorted pair keys and merges the
lowest-ranked pair of each word.

Defined results: null and empty texts have no ids; ids that the tokenizer does
not know are skipped when decoding. Texts of any length are cut at white space
into bounded slices, so memory follows the longest unbroken word.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Characters that are turned into words together.
SLICE_CHARS = 4_000_000
#: Merged words that a Python worker remembers before it starts afresh.
KNOWN_WORDS = 400_000
NO_PAIR = np.int64(1 << 40)
LETTER, DIGIT, SPACE, OTHER = 1, 2, 3, 4


def default_tokenizer_path() -> str:
    """The word-end BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level BPE:
    printable Latin-1 bytes stand for themselves, the others follow from 256."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class BpeCodec:
    """Encodes and decodes lists of texts with one tokenizer file."""

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        model = (parsed := json.loads(spec))["model"]
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        library = Tokenizer.from_str(spec)
        self._normalizer, self._splitter = library.normalizer, library.pre_tokenizer
        characters = byte_characters()
        self.inner = np.array([vocab[c] for c in characters], np.int64)
        self.final = np.array([vocab[c + end] for c in characters], np.int64)
        self.specials = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self._special_pattern = re.compile("(" + "|".join(map(re.escape, self.specials)) + ")")

        names = {i: t for t, i in {**vocab, **self.specials}.items()}
        self.size = max(names) + 1
        self.names = pa.array([names.get(i) for i in range(self.size)], pa.string())

        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        left, right = (np.array([vocab[p[k]] for p in pairs], np.int64) for k in (0, 1))
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        keys = left * self.size + right
        order = np.argsort(keys)
        self._keys, self._ranks = keys[order], order.astype(np.int64)
        # A merge may be applied to all its places in a word at once unless its
        # product also takes part in an earlier merge.
        first_use = np.full(self.size, NO_PAIR)
        np.minimum.at(first_use, np.concatenate([left, right]), np.tile(np.arange(len(pairs)), 2))
        self._one_by_one = first_use[self.merged] < np.arange(len(pairs))

        self._lower = np.arange(0x110000, dtype=np.uint32)
        self._kind = np.zeros(0x110000, np.uint8)
        self._forget()

    # -- words ---------------------------------------------------------------
    def _learn_characters(self, points: np.ndarray) -> None:
        """Class and lower case of characters not met before, as the library sees them."""
        for point in np.unique(points[self._kind[points] == 0]).tolist():
            lower = self._normalizer.normalize_str(chr(point))
            spans = [span for _, span in self._splitter.pre_tokenize_str(lower * 2 + "a")]
            self._lower[point] = ord(lower[0])
            self._kind[point] = (LETTER if spans == [(0, 3)] else DIGIT if len(spans) == 3
                                 else SPACE if spans == [(2, 3)] else OTHER)

    def _words(self, texts: list[str]) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray, np.ndarray]:
        """All words of the texts as dictionary codes, the number of words in
        each text, and the places and ids of special tokens among the words."""
        parts, lengths, special_at, special_ids, at = [], [], [], [], 0
        for text in texts:
            if not text.isascii():
                text = unicodedata.normalize("NFC", text).replace("İ", "i̇")
            if "<|" in text:
                pieces = self._special_pattern.split(text)
                start = at
                for k, piece in enumerate(pieces):
                    if k % 2:
                        special_at.append(start + 1)
                        special_ids.append(self.specials[piece])
                        pieces[k] = "\n-\n"
                    start += len(pieces[k])
                text = "".join(pieces)
            parts.append(text)
            lengths.append(len(text) + 1)
            at += len(text) + 1
        points = np.frombuffer(("\n".join(parts) + "\n\n\n\n").encode("utf-32-le"), np.uint32)
        self._learn_characters(points)
        kind = self._kind[points]
        points = self._lower[points]

        starts = (kind != SPACE) & (kind == DIGIT)
        starts[0] = kind[0] != SPACE
        starts[1:] |= (kind[1:] != SPACE) & (kind[1:] != kind[:-1])
        quotes = np.flatnonzero((points == ord("'")) & starts)
        if len(quotes):
            one, two = points[quotes + 1], points[quotes + 2]
            short = np.isin(one, [ord(c) for c in "stmd"])
            long = np.zeros(len(quotes), bool)
            for a, b in ("re", "ve", "ll"):
                long |= (one == ord(a)) & (two == ord(b))
            for found, size in ((quotes[short], 2), (quotes[long], 3)):
                starts[found + 1] = False
                after = found + size
                starts[after] |= kind[after] == LETTER

        word_at = np.flatnonzero(starts)
        kept = kind != SPACE
        points, first = points[kept], np.flatnonzero(starts[kept])
        data = points.tobytes().decode("utf-32-le").encode()
        if len(data) > len(points):
            width = 1 + (points > 0x7F) + (points > 0x7FF).astype(np.int64) + (points > 0xFFFF)
            first = (np.cumsum(width) - width)[first]
        offsets = np.append(first, len(data)).astype(np.int32)
        words = pa.StringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(data))
        bounds = np.searchsorted(word_at, np.cumsum([0, *lengths]))
        return (words.dictionary_encode(), np.diff(bounds),
                np.searchsorted(word_at, np.array(special_at, np.int64)), np.array(special_ids, np.int64))

    # -- merges --------------------------------------------------------------
    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self.size + right
        found = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[found] == keys, self._ranks[found], NO_PAIR)

    def _merge(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words whose bytes lie in ``data`` between ``offsets``, and
        the number of ids of each word."""
        lengths = np.diff(offsets)
        symbols = self.inner[data]
        symbols[offsets[1:] - 1] = self.final[data[offsets[1:] - 1]]
        word = np.repeat(np.arange(len(lengths)), lengths)
        ranks = np.full(len(symbols), NO_PAIR)  # of each symbol with the next one
        inside = np.flatnonzero(word[:-1] == word[1:])
        ranks[inside] = self._pair_ranks(symbols[inside], symbols[inside + 1])
        done = []
        while len(word):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            sizes = np.diff(np.append(starts, len(word)))
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), sizes)
            live = lowest < NO_PAIR
            if not live.all():
                done.append((word[~live], symbols[~live]))
                symbols, word, ranks, lowest = symbols[live], word[live], ranks[live], lowest[live]
                if not len(word):
                    break
            at = np.flatnonzero(ranks == lowest)
            again = np.append(False, word[at[1:]] == word[at[:-1]])
            if again.any():
                run = np.append(True, np.diff(at) != 1)  # a pair that overlaps the one before it waits
                place = np.arange(len(at))
                odd = (place - np.maximum.accumulate(np.where(run, place, 0))) % 2 == 1
                at = at[~(odd | (again & self._one_by_one[ranks[at]]))]
            symbols[at] = self.merged[ranks[at]]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            symbols, word, ranks = symbols[keep], word[keep], ranks[keep]
            at -= np.arange(len(at))
            stale = np.zeros(len(symbols), bool)
            stale[at] = stale[at[at > 0] - 1] = True
            changed = np.flatnonzero(stale)
            ranks[changed] = NO_PAIR
            changed = changed[changed < len(word) - 1]
            changed = changed[word[changed] == word[changed + 1]]
            ranks[changed] = self._pair_ranks(symbols[changed], symbols[changed + 1])
        if not done:
            return np.zeros(0, np.int64), lengths
        word, symbols = (np.concatenate(x) for x in zip(*done))
        return symbols[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(lengths))

    def _known_codes(self, words: pa.StringArray) -> np.ndarray:
        """Places of the words among those merged so far; merges the new ones."""
        if len(self._known) > KNOWN_WORDS:
            self._forget()
        codes = pc.fill_null(pc.index_in(words, value_set=self._known), -1).to_numpy().astype(np.int64)
        if len(new := np.flatnonzero(codes < 0)):
            codes[new] = len(self._known) + np.arange(len(new))
            fresh = words.take(pa.array(new))
            offsets = np.frombuffer(fresh.buffers()[1], np.int32)[:len(fresh) + 1]
            ids, sizes = self._merge(np.frombuffer(fresh.buffers()[2], np.uint8)[:offsets[-1]], offsets)
            self._known = pa.concat_arrays([self._known, fresh])
            self._ids, self._sizes = np.append(self._ids, ids), np.append(self._sizes, sizes)
        return codes

    def _forget(self) -> None:
        self._known = pa.array([], pa.string())
        self._ids, self._sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _encode_slice(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        words, counts, special_at, special_ids = self._words(texts)
        if not len(words):
            return np.zeros(0, np.int32), counts
        codes = self._known_codes(words.dictionary)[words.indices.to_numpy()]
        codes[special_at] = len(self._sizes) + np.arange(len(special_at))
        ids = np.append(self._ids, special_ids).astype(np.int32)
        sizes = np.append(self._sizes, np.ones(len(special_at), np.int64))
        lengths, firsts = sizes[codes], (np.cumsum(sizes) - sizes)[codes]
        ends = np.cumsum(lengths)
        places = np.repeat(firsts - ends + lengths, lengths)
        places += np.arange(len(places))
        text_ends = np.append(0, ends)[np.cumsum(counts)]
        return ids[places], np.diff(np.append(0, text_ends))

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one flat array, and the number of ids of each text."""
        flat, totals = [np.zeros(0, np.int32)], np.zeros(len(texts), np.int64)
        for owners, parts in _slices(texts):
            ids, counts = self._encode_slice(parts)
            flat.append(ids)
            np.add.at(totals, owners, counts)
        return np.concatenate(flat), totals

    # -- decoding ------------------------------------------------------------
    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Each list's tokens joined by blanks, as the library's ``decode`` writes them."""
        flat = ids.flatten()
        known = pc.and_(pc.greater_equal(flat, 0), pc.less(flat, self.size))
        names = pc.take(self.names, pc.if_else(known, flat, None))
        offsets = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)))
        if names.null_count:
            there = pc.is_valid(names).to_numpy(zero_copy_only=False)
            offsets, names = np.append(0, np.cumsum(there))[offsets], names.drop_null()
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), names), " ")


def _slices(texts: list[str | None]) -> Iterator[tuple[list[int], list[str]]]:
    """Texts in groups of about SLICE_CHARS characters; longer texts are cut at white space."""
    owners, parts, size = [], [], 0
    for k, text in enumerate(texts):
        at, text = 0, text or ""
        while at < len(text):
            end = at + SLICE_CHARS
            if end < len(text):
                gap = re.compile(r"[ \n\t\r]").search(text, end)
                end = gap.start() if gap else len(text)
            owners.append(k)
            parts.append(text[at:end])
            size += len(parts[-1])
            at = end
            if size >= SLICE_CHARS:
                yield owners, parts
                owners, parts, size = [], [], 0
    if parts:
        yield owners, parts


_CODECS: dict[int, BpeCodec] = {}


def codec_of(spec) -> BpeCodec:
    """The codec of a broadcast tokenizer file, built once per Python worker."""
    if spec.value[0] not in _CODECS:
        _CODECS.clear()
        _CODECS[spec.value[0]] = BpeCodec(spec.value[1])
    return _CODECS[spec.value[0]]


class Bpe:
    """Column functions of one tokenizer file. The Spark driver reads the file
    and broadcasts it, so executors need no access to its path."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        with open(path or default_tokenizer_path(), encoding="utf-8") as file:
            text = file.read()
        self.spec = spark.sparkContext.broadcast((hash(text), text))

    def encode(self, text: Column, end_id: int | None = None) -> Column:
        """``array<int>``: the ids of each text, then ``end_id`` if given."""
        spec = self.spec

        @F.arrow_udf("array<int>")
        def ids_of(texts: pa.Array) -> pa.Array:
            ids, counts = codec_of(spec).encode(texts.to_pylist())
            ends = np.cumsum(counts)
            if end_id is not None:
                ids = np.insert(ids, ends, end_id)
                ends = ends + np.arange(1, len(ends) + 1)
            return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids, pa.int32()))

        return ids_of(text)

    def decode(self, ids: Column) -> Column:
        """``string``: the text of each list of ids."""
        spec = self.spec

        @F.arrow_udf("string")
        def text_of(lists: pa.Array) -> pa.Array:
            return codec_of(spec).decode(lists)

        return text_of(ids)
