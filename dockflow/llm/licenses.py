"""Licence texts in documents, found through a positional rare-word index.

Each template is a licence text or notice with a mandatory key phrase. Of a key phrase's
words, the two that the fewest documents hold are its entries in an index from words to
(template, position). A document's index words are looked up there, the places that both
imply for a template's key phrase are intersected, and the phrase is verified. The score is
the largest share of a found template's words that stand in place.

All of it runs as built-in column functions on one row at a time, without a join or
shuffle; only the document frequencies of the templates' words are gathered. The index is
data, so more licences don't make the plan longer.

Defined results: null and empty texts have no words, no places and score 0. Repeated rows
each get the same result. Texts of any length are read whole.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.llm.license_texts import LICENSES

#: Characters between words: ASCII except letters and digits. A-Z are lower-cased first.
GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    label: str
    text: str
    key: str

    @cached_property
    def words(self) -> list[str]:
        return re.sub(GAPS, " ", self.text.lower()).split()

    @cached_property
    def key_words(self) -> list[str]:
        return re.sub(GAPS, " ", self.key.lower()).split()

    @cached_property
    def key_at(self) -> int:
        """Where the key phrase begins in the text, in words."""
        size = len(self.key_words)
        return next(k for k in range(len(self.words)) if self.words[k:k + size] == self.key_words)


#: Phrases that are licence marks wherever they stand.
MARKS = [Template(label, phrase, phrase) for label, phrase in (
    ("cc-by", "cc by"), ("gpl", "general public license"), ("reserved", "all rights reserved"))]
TEMPLATES = MARKS + [Template(*license) for license in LICENSES]


def words_of(text: str = "text") -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), GAPS), "")


def _literals(words: list[str]) -> Column:
    return F.array(*map(F.lit, words))


def document_frequencies(words: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """How many rows of ``words`` hold each word of a small vocabulary."""
    held = words.select(F.explode(F.array_intersect("words", _literals(vocabulary))).alias("word"))
    return {row["word"]: row["n"] for row in held.groupBy("word").agg(F.count("*").alias("n")).collect()}


def _index_words(template: Template, frequencies: dict[str, int]) -> list[str]:
    """The key phrase's rarest two words that stand in it once."""
    once = [w for w in template.key_words if template.key_words.count(w) == 1]
    return sorted(once, key=lambda w: (frequencies.get(w, 0), w))[:2]


def _index(templates: list[Template], words: list[str]) -> Column:
    """Map from each word to the templates it stands for and its place in their key phrases."""
    entries: dict[str, list[Column]] = {}
    for number, (template, word) in enumerate(zip(templates, words)):
        entries.setdefault(word, []).append(F.struct(F.lit(number).alias("template"),
                                                     F.lit(template.key_words.index(word)).alias("at")))
    return F.create_map(*[part for word, found in entries.items() for part in (F.lit(word), F.array(*found))])


def _implied(index: Column, count: int) -> Column:
    """Places that index words imply for key phrases. Template ``t`` at word ``w`` is the
    number ``w * count + t``."""
    known = F.filter("hits", lambda h: F.map_contains_key(index, h["word"]))
    return F.flatten(F.transform(known, lambda h: F.transform(
        index[h["word"]], lambda e: (h["at"] - e["at"]).cast("bigint") * count + e["template"])))


def scan(docs: DataFrame, templates: list[Template] = TEMPLATES) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, the number of licence marks
    ``n_base`` with the smallest and largest word they start at, ``base_labels``,
    ``labels`` (licence texts too) and ``score``. ``templates`` must begin with ``MARKS``."""
    words = docs.select("doc_id", words_of().alias("words"))
    frequencies = document_frequencies(words, sorted({w for t in templates for w in t.key_words}))
    chosen = [_index_words(t, frequencies) for t in templates]
    wanted = _literals(sorted({w for pair in chosen for w in pair}))
    numbered = F.transform("words", lambda w, k: F.when(F.array_contains(wanted, w), F.struct(
        w.alias("word"), k.alias("at"))))
    hits = F.when(F.arrays_overlap("words", wanted), F.filter(numbered, lambda h: h.isNotNull())).otherwise(
        F.filter(F.array(F.struct(F.lit("").alias("word"), F.lit(0).alias("at"))), lambda h: F.lit(False)))

    count = len(templates)
    keys, texts = (F.array(*map(_literals, lists)) for lists in ([t.key_words for t in templates], [t.words for t in templates]))
    labels, key_at = _literals([t.label for t in templates]), F.array(*[F.lit(t.key_at) for t in templates])
    template = lambda place: (place % count).cast("int")
    start = lambda place: F.floor(place / count).cast("int")

    def stands(place: Column) -> Column:
        key = F.get(keys, template(place))
        return (place >= 0) & (F.slice("words", F.greatest(start(place), F.lit(0)) + 1, F.size(key)) == key)

    def share(place: Column) -> Column:
        text, begin = F.get(texts, template(place)), start(place) - F.get(key_at, template(place))
        return F.size(F.filter(text, lambda w, k: F.get("words", begin + k).eqNullSafe(w))) / F.size(text)

    found = words.select("doc_id", "words", hits.alias("hits"))
    both = F.array_intersect(*[_implied(_index(templates, [pair[k] for pair in chosen]), count) for k in (0, -1)])
    found = found.select("doc_id", "words", both.alias("implied"))
    found = found.select("doc_id", "words", F.filter("implied", stands).alias("places"))
    found = found.select("doc_id", "words", "places", F.filter("places", lambda p: template(p) < len(MARKS)).alias("marks"))
    named = lambda places: F.concat_ws(",", F.array_sort(F.array_distinct(F.transform(
        places, lambda p: F.get(labels, template(p))))))
    return found.select(
        "doc_id", F.size("words").cast("bigint").alias("n_words"), F.size("marks").cast("bigint").alias("n_base"),
        start(F.array_min("marks")).cast("bigint").alias("first_word"),
        start(F.array_max("marks")).cast("bigint").alias("last_word"),
        named("marks").alias("base_labels"), named("places").alias("labels"),
        F.coalesce(F.array_max(F.transform("places", share)), F.lit(0.0)).alias("score"))
