"""Near-duplicate vectors by Euclidean locality-sensitive hashing.

Vectors are scaled to length 1, so a cosine of at least ``MIN_COSINE`` is a
distance of at most 0.374. Each of ``TABLES`` tables projects them on a few
random directions and cuts each projection into steps of ``STEP``: close vectors
mostly fall into the same steps. All vectors of a bucket are compared by exact
cosine in double precision, and a pair that meets in several tables counts in
the first one only. About 99 in 100 links at the limit itself are found, and
more of closer ones.

Equal vectors are compared as one. Buckets of any size are compared in blocks,
dealt over calls of about ``CALL_ROWS`` rows; only counts and one link for each
vector leave a block.

Defined results: vectors link only under the same non-null label and length;
vectors that are null, empty, zero or hold null or non-finite components link
with nothing; a null ``vec_id`` links with nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm.components import connected_components, lowest_reachable
from dockflow.llm.hashing import mix
from dockflow.llm.tables import stored

MIN_COSINE = 0.93
TABLES, DIRECTIONS, STEP = 12, 5, 1.5
#: Vectors of a bucket that are compared with each other at once.
BLOCK_VECTORS = 1024
#: Rows that one call compares, on average: many small buckets, or a part of a large one.
CALL_ROWS = 20_000


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Rows of length 1, in double precision."""
    rows = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def bucket_codes(rows: np.ndarray) -> np.ndarray:
    """The bucket of each row in each table, as 64-bit codes."""
    random = np.random.default_rng(rows.shape[1])
    directions = random.standard_normal((rows.shape[1], TABLES * DIRECTIONS))
    steps = np.floor((rows @ directions + random.uniform(0, STEP, TABLES * DIRECTIONS)) / STEP).astype(np.int64)
    codes = np.zeros((len(rows), TABLES), np.uint64)
    for k in range(DIRECTIONS):
        codes = mix(codes + steps[:, k::DIRECTIONS].view(np.uint64) + np.uint64(k + 1))
    return codes.view(np.int64)


def _links(ids: np.ndarray, copies: np.ndarray, block: np.ndarray, vectors: np.ndarray, codes: np.ndarray,
           table: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within a block of a bucket, or between two blocks, given in the order
    of ``ids``: how many vectors each one links with, and the smallest it reaches."""
    left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
    linked = vectors[left] @ vectors[right].T >= MIN_COSINE
    if low == high:
        np.fill_diagonal(linked, False)
    links = np.zeros(len(ids), np.int64)
    if not linked.any():
        return links, ids
    a, b = np.nonzero(linked)
    again = (codes[left[a], :table] == codes[right[b], :table]).any(axis=1)
    linked[a[again], b[again]] = False
    a, b = left[a[~again]], right[b[~again]]
    links[left] = linked @ copies[right]
    if low != high:
        links[right] += linked.T @ copies[left]
    return links, ids[lowest_reachable(len(ids), a, b)]


def _compare(rows: pa.Table) -> pa.Table:
    """Compare the vectors of many buckets or pairs of blocks, one after another."""
    bucket = ["kind", "table", "code", "low", "high"]
    rows = rows.sort_by([(name, "ascending") for name in [*bucket, "class"]]).combine_chunks()
    keys = [rows[name].to_numpy() for name in bucket]
    new = np.append(True, np.any([k[1:] != k[:-1] for k in keys], axis=0))
    bounds = np.append(np.flatnonzero(new), len(rows))
    bounds = [(a, b) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()) if b - a > 1]
    ids, copies, block = (rows[name].to_numpy() for name in ("class", "copies", "block"))
    codes = rows["codes"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    embeddings, out = rows["embedding"].combine_chunks(), []
    for a, b in bounds:
        links, reach = _links(ids[a:b], copies[a:b], block[a:b], _matrix(embeddings.slice(a, b - a)), codes[a:b],
                              int(keys[1][a]), int(keys[3][a]), int(keys[4][a]))
        some = links > 0
        out.append((ids[a:b][some], links[some], reach[some]))
    ids, links, reach = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (zip(*out) if out else ((), (), ())))
    return pa.table({"class": ids, "links": links, "reach": reach})


def label_close(vectors: DataFrame) -> DataFrame:
    """One row per vector of ``vec_id``, ``embedding`` and ``label``: ``vec_id``,
    ``n_links`` (other vectors it links with), ``component_id`` (the smallest
    ``vec_id`` that links lead to) and ``kept`` (it is that one)."""
    vectors = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite
                           & F.exists("embedding", lambda x: x != 0))
    classes = stored(usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("class"),
                                                              F.count("*").alias("copies")), "vector-classes")

    @F.arrow_udf("array<bigint>")
    def codes(embeddings: pa.Array) -> pa.Array:
        sizes = embeddings.value_lengths().to_numpy()
        out = np.zeros((len(embeddings), TABLES), np.int64)
        for size in np.unique(sizes):
            same = np.flatnonzero(sizes == size)
            out[same] = bucket_codes(_matrix(embeddings.take(pa.array(same))))
        return pa.ListArray.from_arrays(pa.array(np.arange(0, out.size + 1, TABLES), pa.int32()), pa.array(out.ravel()))

    coded = stored(classes.withColumn("codes", codes("embedding")), "coded-vectors")
    bucket = ["label", "size", "table", "code"]
    placed = coded.select("class", "label", F.size("embedding").alias("size"), F.posexplode("codes").alias("table", "code"))
    blocks = stored(placed.groupBy(*bucket).agg(F.count("*").alias("held")).where("held > 1").select(
        *bucket, "held", F.ceil(F.col("held") / BLOCK_VECTORS).cast("int").alias("blocks")), "vector-buckets")
    own = F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int")
    met = (placed.join(blocks, bucket).select("class", *bucket, own.alias("block"), F.explode(
        F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).join(coded.drop("label"), "class"))
    met = met.select("class", "copies", "embedding", "codes", "block", F.xxhash64("label", "size").alias("kind"), "code",
                     "table", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    repeated = blocks.agg(F.sum(F.col("held") * F.col("blocks"))).first()[0] or 0  # the rows of ``met``
    calls = -(-repeated // CALL_ROWS) or 1
    call = F.pmod(F.xxhash64("kind", "table", "code", "low", "high"), F.lit(calls))
    found = stored(met.groupBy(call.alias("call")).applyInArrow(
        _compare, "class bigint, links bigint, reach bigint"), "vector-links")

    groups = connected_components(found.select(F.col("class").alias("a"), F.col("reach").alias("b")))
    labels = (classes.join(found.groupBy("class").agg(F.sum("links").alias("links")), "class", "left")
              .join(groups.withColumnRenamed("id", "class"), "class", "left")
              .select("label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component_id", "class").alias("component_id")))
    linked = F.col("vec_id").isNotNull()
    return (vectors.join(labels, ["label", "embedding"], "left")
            .select("vec_id", F.when(linked, F.coalesce("n_links", F.lit(0))).otherwise(0).alias("n_links"),
                    F.when(linked, F.coalesce("component_id", "vec_id")).alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
