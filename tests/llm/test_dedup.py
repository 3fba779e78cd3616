"""Deduplication operators, compared with brute force on small made-up texts."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from dockflow.llm import exact_dedup, ngram_join, substring_dedup, vector_dedup
from dockflow.llm.components import connected_components
from dockflow.llm.fuse_filter import FuseFilter

SCHEMA = "doc_id bigint, text string, digest string, class string, n int"


def words(seed, count):
    maker = random.Random(seed)
    return ["".join(maker.choice("abcdefgh") for _ in range(6)) for _ in range(count)]


def table(spark, texts):
    # The last columns clash with names that the operators use themselves.
    return spark.createDataFrame([(k, t, "x", "y", 1) for k, t in enumerate(texts)], SCHEMA).repartition(3)


def reachable(size, links):
    low = list(range(size))
    for _ in range(size):
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    return low


def test_fuse_filter_holds_its_keys():
    for size in (0, 1, 2, 100, 20_000):
        keys = np.random.default_rng(size).integers(0, 2**63, size).astype(np.uint64)
        made = FuseFilter.build(keys)
        assert made.may_hold(keys).all()
        others = np.random.default_rng(99).integers(0, 2**63, 20_000).astype(np.uint64)
        assert made.may_hold(others).mean() < 0.01


def test_connected_components(spark):
    random.seed(3)
    links = [(random.randrange(300), random.randrange(300)) for _ in range(200)] + [(k, k + 1) for k in range(300, 360)]
    found = {r.id: r.component_id for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    low = reachable(361, links)
    assert [found.get(k, k) for k in range(361)] == low


def test_exact_copies(spark):
    texts = [None, "", " \t", "a b", "ab", "a  b ", " ", "long " * 5000, "long" * 5000] + ["same text"] * 40
    rows = {r.doc_id: r for r in exact_dedup.label_copies(table(spark, texts)).collect()}
    plain = [re.sub(r"[\x20\x09-\x0D]", "", t or "") for t in texts]
    for k, own in enumerate(plain):
        group = [j for j, other in enumerate(plain) if other == own]
        keep = min(group, key=lambda j: (-len(texts[j] or ""), j))
        assert (rows[k].keep_id, rows[k].group_size, rows[k].kept) == (keep, len(group), keep == k)
    assert len(rows) == len(texts)


@pytest.mark.parametrize("most", [0, 1_000_000])
def test_only_texts_to_compare_are_moved(spark, monkeypatch, most):
    monkeypatch.setattr(exact_dedup, "SENT_CLASSES", most)
    # Too small a limit for Spark to send the classes unasked, as for large tables.
    saved = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        docs = table(spark, ["a b", "c", "ab", "d"])
        prints = exact_dedup.fingerprints(docs)
        low, high = docs.where("doc_id < 2"), docs.where("doc_id >= 2")
        snapshot = exact_dedup.take_snapshot(low, prints.where("doc_id < 2"))
        pairs = (exact_dedup.classes(prints.where("doc_id >= 2"))
                 .join(snapshot.classes.select("digest", F.col("best").alias("earlier")), "digest"))
        same = exact_dedup._checked(pairs, snapshot, high)
        assert [(r.best.doc_id, r.earlier.doc_id) for r in same.collect()] == [(2, 0)]
        joins = same._jdf.queryExecution().sparkPlan().toString().count("BroadcastHashJoin")
        assert joins == (2 if most else 0)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", saved)


@pytest.mark.parametrize("size,percent", [(5, 80), (4, 85)])
def test_similar_documents(spark, size, percent):
    random.seed(size)
    texts = [None, "", " ", "one two", "ONE two", "one two three"]
    for group in range(12):
        base = words(group, 60)
        for _ in range(12):
            copy = list(base)
            for _ in range(random.randrange(5)):
                copy[random.randrange(60)] = random.choice("xyz") * 3
            texts.append(" ".join(copy))
    base = words(99, 120)  # copies that are about as similar as a link asks for
    for _ in range(150):
        copy = base[random.randrange(4):120 - random.randrange(4)]
        for _ in range(random.randrange(2, 7)):
            copy[random.randrange(len(copy))] = f"edit{random.random()}"
        texts.append(" ".join(copy))
    sets = [{tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if (w := (t or "").lower().split()) else set()
            for t in texts]
    links = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    rows = {r.doc_id: r for r in ngram_join.label_similar(table(spark, texts), size, percent).collect()}
    assert [rows[k].n_shingles for k in range(len(texts))] == [len(s) for s in sets]
    assert [rows[k].component_id for k in range(len(texts))] == reachable(len(texts), links)
    assert [rows[k].n_links for k in range(len(texts))] == np.bincount(np.ravel(links), minlength=len(texts)).tolist()


def test_links_of_documents_in_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", 7)
    base = words(3, 80)
    texts = [" ".join([*base, f"end{k % 40}"]) for k in range(60)]  # 20 of them twice
    texts += [" ".join(words(4, 30))]
    docs = table(spark, texts).unionByName(table(spark, texts[:1]))  # document 0 has two rows
    rows = ngram_join.label_similar(docs).collect()
    assert sorted((r.doc_id, r.component_id, r.n_links) for r in rows) == [
        (0, 0, 60), *((k, 0, 60) for k in range(60)), (60, 60, 0)]


def test_repeated_passages(spark):
    passage = " ".join(words(1, 70))
    texts = [" ".join(words(10, 90)), " ".join(words(11, 40)) + " " + passage + " " + " ".join(words(12, 40)),
             " ".join(words(13, 31)) + "\n" + passage + "\n" + " ".join(words(14, 30)), None, "", "  ", "short text",
             "short text"]
    out = {r.doc_id: r for r in substring_dedup.remove_repeats(table(spark, texts)).collect()}
    assert [out[k].text for k in (0, 1, 3, 4, 5, 6, 7)] == [texts[k] for k in (0, 1, 3, 4, 5, 6, 7)]
    left = out[2].text.split()
    assert set(words(13, 31) + words(14, 30)) <= set(left) and len(left) < 61 + 35
    assert out[2].removed[0].words == 131 - len(left) and out[2].digest == "x"


def test_first_copy_of_a_repeated_menu_stays_whole(spark):
    # Each of these has a word at which a chunk begins.
    menus = [" ".join(words(seed, size)) for seed, size in ((71, 10), (74, 10), (72, 17), (73, 40))]
    texts = [" ".join([menu] * 12) for menu in menus]
    for r in substring_dedup.remove_repeats(table(spark, texts)).collect():
        assert r.text.startswith(menus[r.doc_id]) and r.removed
        assert len(r.text.split()) < 2 * len(menus[r.doc_id].split()) + 2 * substring_dedup.MIN_WORDS


def test_text_made_of_known_chunks_stays(spark):
    known = [" ".join(words(seed, 60)) for seed in range(40, 60)]
    digests = {d for text in known for d in substring_dedup.chunks(text)[0].tolist()}
    mixed = ""
    for text in known:  # one short chunk of each, such that all chunks of the mixture are known
        _, counts, at = substring_dedup.chunks(text)
        pieces = [text[at[k]:at[k + 1]] for k in range(len(at) - 1) if 2 < counts[k] < 8]
        mixed = next((mixed + x for x in pieces if digests.issuperset(substring_dedup.chunks(mixed + x)[0].tolist())), mixed)
    assert len(mixed.split()) > 2 * substring_dedup.MIN_WORDS
    out = {r.doc_id: r for r in substring_dedup.remove_repeats(table(spark, [*known, mixed])).collect()}
    assert out[20].text == mixed and not out[20].removed


def test_sequences_reach_both_ends_of_a_passage():
    maker = np.random.default_rng(4)
    for _ in range(200):
        counts = maker.integers(1, 12, 30)
        digests = maker.integers(0, 2**63, 30).astype(np.uint64)
        begins, ends, made = substring_dedup.sequences(digests, counts)
        a, b = sorted(maker.choice(31, 2, replace=False))
        inside = (begins >= a) & (ends <= b)
        covered = {k for x, y in zip(begins[inside], ends[inside]) for k in range(x, y)}
        assert covered == (set(range(a, b)) if counts[a:b].sum() >= substring_dedup.MIN_WORDS else set())
        alone = substring_dedup.sequences(digests[a:b], counts[a:b])[2]
        assert alone.tolist() == made[inside].tolist()


def test_close_vectors(spark):
    random_state = np.random.default_rng(0)
    centres = random_state.standard_normal((30, 16))
    rows = [(k, (centres[k % 30] + 0.09 * random_state.standard_normal(16)).astype(np.float32).tolist(), k % 3 or None)
            for k in range(300)]
    rows += [(300 + k, rows[1][1], 1) for k in range(20)]
    rows += [(400, None, 1), (401, [0.0] * 16, 1), (402, [float("nan")] * 16, 1), (403, [None] * 16, 1), (404, [], 1)]
    found = {r.vec_id: r for r in vector_dedup.label_close(spark.createDataFrame(
        rows, "vec_id bigint, embedding array<float>, label int")).collect()}
    links = []
    for a, x, label in rows[:320]:
        for b, y, other in rows[:a]:
            if label is not None and label == other:
                cosine = np.dot(np.float64(x), np.float64(y)) / np.linalg.norm(np.float64(x)) / np.linalg.norm(np.float64(y))
                if cosine >= 0.93:
                    links.append((a, b))
    degree = np.bincount(np.array(links).ravel(), minlength=405)
    counts = np.array([found[k].n_links if k in found else 0 for k in range(405)])
    assert (counts <= degree).all() and counts.sum() >= 0.97 * degree.sum()
    low = reachable(405, links)
    assert np.mean([found[k].component_id == low[k] for k, *_ in rows]) > 0.97


def test_calls_stay_small_when_vectors_share_buckets(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK_VECTORS", 50)
    monkeypatch.setattr(vector_dedup, "CALL_ROWS", 2000)
    compare = vector_dedup._compare

    def bounded(rows):
        assert rows.num_rows <= 6000
        return compare(rows)

    monkeypatch.setattr(vector_dedup, "_compare", bounded)
    random_state = np.random.default_rng(1)
    rows = [(k, (np.ones(16) + 0.001 * random_state.standard_normal(16)).tolist(), 1) for k in range(600)]
    found = vector_dedup.label_close(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int"))
    assert {(r.component_id, r.n_links) for r in found.collect()} == {(0, 599)}


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.label_copies(none).count() == 0
    assert ngram_join.label_similar(none).count() == 0
    assert substring_dedup.remove_repeats(none).count() == 0
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")
    assert vector_dedup.label_close(vectors).count() == 0


def test_null_and_repeated_ids(spark):
    text = " ".join(words(5, 50))
    rows = [(None, text), (1, text), (1, text), (None, None), (2, " ".join(words(6, 50)))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert exact_dedup.label_copies(docs).count() == 5
    assert substring_dedup.remove_repeats(docs).count() == 5
    found = ngram_join.label_similar(docs).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 0), (1, 1), (1, 1), (2, 2)]
