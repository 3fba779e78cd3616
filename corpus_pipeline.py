"""From raw documents to packed training sequences.

``STAGES`` lists the stages in order. Each takes the documents that the one
before it kept and returns those it keeps itself, with the same columns; the
last one returns packed pieces. ``run`` applies them to the documents of a data
folder and stores the result of every stage, so none is ever repeated.

A stage stores steps of its own. They are deleted when the next stage begins, which
reads nothing but the stored result of the one before it.

Empty tables pass through all stages. Rows with a null ``doc_id`` or text are
described with each stage. Rows that share a ``doc_id`` are documents of their own.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm import exact_dedup, language, ngram_join, packing, substring_dedup
from dockflow.llm.bpe import Bpe
from dockflow.llm.queries import END_ID
from dockflow.llm.tables import recorded, removed, stored
from dockflow.sources.tables import read_table

#: Least probability of the likeliest language for a document to stay.
LEAST_LANGUAGE_SCORE = 0.4


_steps: list[str] = []


def stage(work: Callable[[SparkSession, DataFrame, str], DataFrame]):
    """Let a stage delete the steps of the one before it, and record its own."""

    @wraps(work)
    def begun(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        removed(spark, _steps)
        with recorded() as folders:
            try:
                return work(spark, docs, sf_dir)
            finally:
                _steps.extend(folders)

    return begun


@stage
def in_a_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach. Texts that are null,
    have no letters or look like no language in particular go."""
    model = language.train(docs)
    found = docs.withColumn("_found", language.identify(model, F.col("text"), docs))
    sure = (F.col("_found.lang") != language.UNKNOWN) & (F.col("_found.score") >= LEAST_LANGUAGE_SCORE)
    return found.where(sure).select(*[docs[c] for c in docs.columns])


def _kept(docs: DataFrame, choose: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The documents whose row ``choose`` keeps. It gets the number of each row as
    ``doc_id``, since ids may repeat or be null."""
    numbered = docs.withColumn("_row", F.monotonically_increasing_id())
    kept = choose(numbered.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"))
    return numbered.join(kept, "_row", "left_semi").select(*docs.columns)


@stage
def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose texts are equal but for white space."""
    return _kept(docs, lambda rows: exact_dedup.label_copies(rows).where("kept"))


@stage
def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 per cent of its five-word shingles."""
    return _kept(docs, lambda rows: ngram_join.label_similar(rows, size=5, percent=80).where("component_id = doc_id"))


@stage
def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that an earlier one has too."""
    done = substring_dedup.remove_repeats(docs)
    if "n_chars" in docs.columns:
        done = done.withColumn("n_chars", F.when(F.size("removed") > 0, F.char_length("text").cast("bigint"))
                               .otherwise(F.col("n_chars")))
    return done.select(*docs.columns)


@stage
def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The tokens of all documents in sequences of at most 4,096; a null text has
    only the end token."""
    return packing.pack_documents(docs, Bpe(spark).encode(F.col("text"), END_ID))


STAGES = [
    ("language", in_a_language),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("repeated passages", without_repeats),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, work in STAGES:
        docs = stored(work(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
