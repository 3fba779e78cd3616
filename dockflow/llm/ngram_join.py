"""Similarity join of documents on the Jaccard similarity of their word shingles.

Two documents link when their shingle sets share at least ``percent`` per cent of
their union. Sets that similar share a shingle within their prefixes, the first
few shingles in one common order. In that order rare shingles come first, so
common passages, licence lines and phrases rarely make candidates. How often a
shingle occurs is read from a table of hashed counters of fixed size.

The join runs on groups, not on documents:

1. Documents with equal sets form a class, classes with equal prefix and size a group.
2. Each group is paired with the smallest group that shares a prefix shingle, its
   pivot, if they have enough of them in common, and each class with the smallest
   one of its group. These pairs form families. Groups that share enough shingles
   with several pivots of another family then join the two families.
3. Within a family, all sets are compared in blocks, each in a task of its own. No
   pairs leave a block, only the number of links of each set and one link for it.
4. Groups that share too few shingles with all other families together are done.
   Pairs of the others, from different families with a common prefix shingle, are
   filtered by size and common shingles, expanded to classes and verified.

Every two similar sets meet once, in step 3 or in step 4, so all links are counted.
Shingles are compared as 64-bit hashes.

Defined results: null or blank texts have no shingles and link with nothing;
a text shorter than a shingle is one shingle; equal texts link; rows with a null
``doc_id`` link with nothing; rows that repeat a ``doc_id`` are one document
whose texts may each make links, and each row counts as a link of the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.llm.components import connected_components, lowest_reachable
from dockflow.llm.hashing import mix, shingle_set
from dockflow.llm.tables import stored

#: Counters of shingles: two to this power, in that many parts when they are added up.
COUNTER_BITS, PART_BITS = 22, 8
#: Frequencies are told apart by steps of an eighth of a doubling.
STEPS = 8
#: Groups that share one in this many of their prefix shingles with a pivot join its family.
FAMILY_ONE_IN = 4
#: Sets that are compared with each other at once.
BLOCK_SETS = 1024
#: Ids up to which the wanted documents are looked up by a broadcast join.
BROADCAST_IDS = 100_000


def _longs(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def counter_of(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def frequency_levels(docs: DataFrame, size: int) -> np.ndarray:
    """How often the shingles of each counter occur in all documents, as one byte each.

    Every task adds up its own counters and sends them in parts, as bytes where their
    values allow it; each part is summed in one task. Only the levels, whose size
    doesn't depend on the documents, reach the Spark driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                held[counter_of(shingle_set(text, size))] += 1
        parts = [(part, x) for part, x in enumerate(held.reshape(1 << PART_BITS, -1)) if x.any()]
        packed = [x.astype(np.uint8 if x.max() < 256 else np.int64).tobytes() for _, x in parts]
        yield pa.RecordBatch.from_arrays([pa.array([part for part, _ in parts], pa.int32()), pa.array(packed, pa.binary())],
                                         ["part", "counters"])

    def add(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(1 << (COUNTER_BITS - PART_BITS), np.int64)
        for batch in batches:
            for packed in batch["counters"].to_pylist():
                held += np.frombuffer(packed, np.uint8 if len(packed) == len(held) else np.int64)
        levels = np.minimum(STEPS * np.log2(1 + held), 255).astype(np.uint8)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([levels.tobytes()])],
                                         ["part", "levels"])

    rows = (docs.select("text").mapInArrow(count, "part int, counters binary").groupBy("part")
            .applyInArrow(add, "part int, levels binary").collect())
    levels = np.zeros((1 << PART_BITS, 1 << (COUNTER_BITS - PART_BITS)), np.uint8)
    for row in rows:
        levels[row["part"]] = np.frombuffer(row["levels"], np.uint8)
    return levels.ravel()


def signatures(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document: set size ``n``, a 128-bit digest of the set, and its prefix."""
    levels = docs.sparkSession.sparkContext.broadcast(frequency_levels(docs, size))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, prefixes = [], [], []
            for text in batch.column(1).to_pylist():
                own = shingle_set(text, size)
                length = len(own) - -(-percent * len(own) // 100) + 1 if len(own) else 0
                sizes.append(len(own))
                digests.append((np.add.reduce(own), np.add.reduce(mix(own))))
                rare_first = np.argsort(levels.value[counter_of(own)], kind="stable")
                prefixes.append(own[rare_first[:length]])
            ends = np.cumsum([0, *map(len, prefixes)])
            digests = np.array(digests, np.uint64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), _longs(digests[:, 0].copy()), _longs(digests[:, 1].copy()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), _longs(np.concatenate(prefixes)))],
                ["doc_id", "n", "low", "high", "prefix"])

    return docs.select("doc_id", "text").mapInArrow(
        sign, "doc_id bigint, n bigint, low bigint, high bigint, prefix array<bigint>")


def _may_link(common: Column, n: Column, m: Column, percent: int) -> Column:
    """Whether sets of ``n`` and ``m`` shingles with ``common`` ones in both
    prefixes can be similar enough: beyond its prefix, the set whose prefix ends
    first has fewer than ``percent`` per cent of its shingles left."""
    needed = F.ceil(percent * (n + m) / F.lit(100 + percent) - 1e-9)
    return common + F.ceil(percent * F.greatest(n, m) / F.lit(100)) - 1 >= needed


def _same_family(common: Column, n: Column, percent: int) -> Column:
    """Whether a set of ``n`` shingles has enough of its prefix in common. Families
    only decide where sets are compared, so this bound costs no link."""
    return FAMILY_ONE_IN * common >= n - F.ceil(percent * n / F.lit(100)) + 1


def _near_sizes(n: Column, m: Column, percent: int) -> Column:
    return 100 * F.least(n, m) >= percent * F.greatest(n, m)


def shingle_sets(ids: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """``class``, ``digest`` and packed ``set`` of every document in ``ids``
    (``a``, ``b``). A document with several rows has one set for each."""

    @F.arrow_udf("struct<digest:bigint,set:binary>")
    def packed(texts: pa.Array) -> pa.Array:
        sets = [shingle_set(t, size) for t in texts.to_pylist()]
        return pa.StructArray.from_arrays([_longs(np.array([np.add.reduce(x) for x in sets], np.uint64)),
                                           pa.array([x.tobytes() for x in sets], pa.binary())], ["digest", "set"])

    wanted = stored(ids.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "wanted-documents")
    few = wanted.count() <= BROADCAST_IDS
    texts = docs.select("doc_id", "text").join(F.broadcast(wanted) if few else wanted.hint("merge"), "doc_id")
    return stored(texts.select(F.col("doc_id").alias("class"), packed("text").alias("x")).select("class", "x.*"),
                  "candidate-sets")


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sets are similar enough, each once. ``pairs`` names them by
    ``a`` and ``digest_a``, ``b`` and ``digest_b``."""

    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(left.to_pylist(), right.to_pylist()):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            both = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * both >= percent * (len(x) + len(y) - both))
        return pa.array(out, pa.bool_())

    sides = [sets.toDF(name, f"digest_{name}", f"set_{name}") for name in "ab"]
    return (pairs.join(sides[0], ["a", "digest_a"]).join(sides[1], ["b", "digest_b"])
            .where(similar("set_a", "set_b")).select(*pairs.columns).distinct())


def common_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many shingles each left set shares with each right one."""
    shared = np.intersect1d(np.concatenate(left), np.concatenate(right))
    counts = np.zeros((len(left), len(right)), np.float32)
    for at in range(0, len(shared), 4096):  # columns of one product
        columns = shared[at:at + 4096]
        sides = []
        for sets in (left, right):
            flat, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(x) for x in sets])
            place = np.minimum(np.searchsorted(columns, flat), len(columns) - 1)
            held = columns[place] == flat
            side = np.zeros((len(sets), len(columns)), np.float32)
            side[owner[held], place[held]] = 1
            sides.append(side)
        counts += sides[0] @ sides[1].T
    return counts.astype(np.int64)


def links_within_families(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between the sets of a family. ``placed`` has ``class``, ``digest``,
    ``copies`` and ``family``; for each set and block that it links with, the
    result has ``class``, ``digest``, ``links`` (documents with a similar set) and
    ``reach`` (the smallest class that links in the block lead to)."""
    several = (placed.groupBy("family").agg(F.count("*").alias("n")).where("n > 1")
               .select("family", F.ceil(F.col("n") / BLOCK_SETS).cast("int").alias("blocks")))
    block = F.pmod(F.xxhash64("class", "digest"), F.col("blocks")).cast("int")
    rows = (placed.join(several, "family").select("class", "digest", "copies", "family", block.alias("block"), F.explode(
        F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).join(sets, ["class", "digest"]))

    def compare(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        names = np.stack([rows[name].to_numpy() for name in ("class", "digest")])
        rows = rows.take(pa.array(np.unique(names, axis=1, return_index=True)[1]))  # in order, each set once
        ids, digests, copies, block = (rows[name].to_numpy() for name in ("class", "digest", "copies", "block"))
        sets = [np.frombuffer(x, np.uint64) for x in rows["set"].to_pylist()]
        left, right = (np.flatnonzero(block == key[k].as_py()) for k in (1, 2))
        links, reach = np.zeros(len(ids), np.int64), ids
        if len(left) and len(right):
            both = common_counts([sets[k] for k in left], [sets[k] for k in right])
            sizes = np.array([len(x) for x in sets])
            linked = 100 * both >= percent * (sizes[left][:, None] + sizes[right][None, :] - both)
            if key[1] == key[2]:
                np.fill_diagonal(linked, False)
            links[left] = linked @ copies[right]
            if key[1] != key[2]:
                links[right] = linked.T @ copies[left]
            a, b = np.nonzero(linked)
            reach = ids[lowest_reachable(len(ids), left[a], right[b])]
        some = links > 0
        return pa.table({"class": ids[some], "digest": digests[some], "links": links[some], "reach": reach[some]})

    return (rows.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other")
            .groupBy("family", "low", "high").applyInArrow(compare, "class bigint, digest bigint, links bigint, reach bigint"))


def joined_families(shared: DataFrame, families: DataFrame, percent: int) -> DataFrame:
    """``class`` and ``family`` after joining families that a group ties together:
    those of pivots with which, taken together, it has enough shingles in common."""
    of = lambda group, family: families.select(F.col("id").alias(group), F.col("component_id").alias(family))
    sides = (shared.select("group", "n", F.col("pivot.group").alias("partner")).where("group != partner")
             .join(of("group", "own"), "group", "left").join(of("partner", "other"), "partner", "left")
             .select("group", "n", F.coalesce("own", "group").alias("a"), F.coalesce("other", "partner").alias("b")))
    ties = (sides.where("a != b").groupBy("group", "n", "a", "b").agg(F.count("*").alias("common"))
            .where(_same_family(F.col("common"), F.col("n"), percent)).select("a", "b"))
    return connected_components(of("a", "b").unionByName(ties)).toDF("class", "family")


def able_to_cross(spread: DataFrame, percent: int) -> DataFrame:
    """Shingles of the groups that can link with one of another family. What a
    group has in common with any of them is at most its number of rows here, and
    the least number needed is that for the smallest or the largest of them."""
    sizes = spread.groupBy("shingle").agg(F.min("n").alias("low"), F.max("n").alias("high"))
    found = (spread.join(sizes, "shingle").groupBy("group", "n")
             .agg((F.count("*") + 1).alias("common"), F.min("low").alias("low"), F.max("high").alias("high")))
    smallest = F.greatest("low", F.ceil(percent * F.col("n") / F.lit(100)))
    largest = F.least("high", F.floor(100 * F.col("n") / F.lit(percent)))
    able = found.where(_may_link(F.col("common"), F.col("n"), smallest, percent)
                       | _may_link(F.col("common"), F.col("n"), largest, percent))
    return spread.join(able.select("group"), "group")


def label_similar(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest ``doc_id`` that links lead to) and ``n_links`` (other documents it
    links with)."""
    signed = stored(signatures(docs, size, percent), "signatures")
    key = ["n", "low", "high"]
    filled = signed.where("n > 0 and doc_id is not null").withColumn("mark", F.xxhash64("prefix"))
    classes = stored(filled.groupBy(*key, "mark").agg(F.min("doc_id").alias("class"), F.count("*").alias("copies")),
                     "classes")
    heads = classes.groupBy("n", "mark").agg(F.min("class").alias("group"))
    members = stored(classes.join(heads, ["n", "mark"]).select("class", F.col("low").alias("digest"), "copies", "group"),
                     "members")
    groups = filled.groupBy("n", "mark").agg(F.min("doc_id").alias("group"), F.first("prefix").alias("prefix"))

    # Prefix shingles that at least two groups share.
    postings = groups.select("group", "n", F.explode("prefix").alias("shingle")).repartition("shingle")
    pivots = (postings.groupBy("shingle").agg(F.min(F.struct("group", "n")).alias("pivot"), F.count("*").alias("held"))
              .where("held > 1").select("shingle", "pivot"))
    shared = stored(postings.join(pivots, "shingle"), "shared-shingles")

    # Step 2: one partner for each group and class.
    near = (shared.where("group != pivot.group").groupBy("group", "n", "pivot").agg(F.count("*").alias("common"))
            .where(_near_sizes(F.col("n"), F.col("pivot.n"), percent) & _same_family(F.col("common"), F.col("n"), percent)))
    first = stored(near.select(F.col("group").alias("a"), F.col("pivot.group").alias("b"))
                   .unionByName(members.where("class != group").select(F.col("class").alias("a"), F.col("group").alias("b"))),
                   "first-pairs")
    families = joined_families(shared, connected_components(first), percent)
    sets = shingle_sets(families.toDF("a", "b"), docs, size)
    placed = stored(members.join(families, "class", "left")
                    .withColumn("family", F.coalesce("family", "class")), "placed-members")

    # Step 3, then step 4 on the shingles that several families share.
    inside = links_within_families(placed, sets, percent)
    spread = shared.select("shingle", "group", "n").join(
        placed.where("class = group").select("group", "family").distinct(), "group")
    several = (spread.groupBy("shingle").agg(F.min("family").alias("low"), F.max("family").alias("high"))
               .where("low != high").select("shingle"))
    spread = stored(able_to_cross(spread.join(several, "shingle"), percent), "open-shingles")
    heads = spread.select("shingle", "family").distinct()
    crossing = heads.join(heads.withColumnRenamed("family", "other"), "shingle").where("family < other")
    # Two families can link only if they share as many shingles as their closest sizes need.
    sizes = spread.groupBy("family").agg(F.min("n").alias("low"), F.max("n").alias("high"))
    able = (crossing.groupBy("family", "other").agg((F.count("*") + 1).alias("common")).join(sizes, "family")
            .join(sizes.select(F.col("family").alias("other"), F.col("low").alias("lower"), F.col("high").alias("higher")),
                  "other")
            .where(_may_link(F.col("common"), F.least("low", "lower"), F.greatest("high", "higher"), percent)))
    crossing = crossing.join(able.select("family", "other"), ["family", "other"])
    left = spread.select("shingle", "family", F.col("group").alias("g"), "n")
    right = spread.select("shingle", F.col("family").alias("other"), F.col("group").alias("h"), F.col("n").alias("m"))
    pairs = (crossing.join(left, ["shingle", "family"]).join(right, ["shingle", "other"])
             .where(_near_sizes(F.col("n"), F.col("m"), percent))
             .groupBy("g", "h", "n", "m").agg(F.count("*").alias("common"))
             .where(_may_link(F.col("common"), F.col("n"), F.col("m"), percent)).select("g", "h"))
    side = lambda group, name: members.select(F.col("group").alias(group), F.col("class").alias(name), F.col(
        "digest").alias(f"digest_{name}"), F.col("copies").alias(f"copies_{name}"))
    rest = stored(pairs.join(side("g", "a"), "g").join(side("h", "b"), "h").drop("g", "h"), "last-pairs")
    last = stored(verified(rest, shingle_sets(rest, docs, size), percent), "last-links")
    across = [last.select(F.col(a).alias("class"), F.col(f"digest_{a}").alias("digest"), F.col(f"copies_{b}").alias("links"),
                          F.col(b).alias("reach")) for a, b in ("ab", "ba")]
    links = stored(inside.unionByName(across[0]).unionByName(across[1]), "set-links")

    final = connected_components(links.select(F.col("class").alias("a"), F.col("reach").alias("b")))
    counts = links.groupBy("class", F.col("digest").alias("low")).agg(F.sum("links").alias("links"))
    labels = (classes.join(final.withColumnRenamed("id", "class"), "class", "left").join(counts, ["class", "low"], "left")
              .select(*key, F.coalesce("component_id", "class").alias("component_id"),
                      (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    found = signed.join(labels, key, "left")
    named = F.col("doc_id").isNotNull()
    return found.select("doc_id", F.col("n").alias("n_shingles"),
                        F.when(named, F.coalesce("component_id", "doc_id")).alias("component_id"),
                        F.when(named, F.coalesce("n_links", F.lit(0))).otherwise(0).alias("n_links"))
