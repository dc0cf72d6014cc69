"""Operators that compare documents with each other, against brute force."""

import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from culturelake.llm import jaccard_join
from culturelake.llm.graphs import components
from culturelake.llm.jaccard_join import keep_one_of_each, similar_documents
from culturelake.llm.substrings import remove_repeats


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents with copies, near copies, shared passages, repeats, nulls and repeated rows."""
    random = np.random.default_rng(5)
    prose = lambda n: list(random.choice([f"word{i}" for i in range(500)], n))
    passage, base, rows = prose(60), prose(200), []
    for i in range(300):
        kind = i % 6
        words = prose(int(random.integers(0, 120)))
        if kind == 1:
            words = [*words, *passage, *prose(20)]
        elif kind == 2:
            words = list(base)
            words[int(random.integers(200))] = "changed"
        elif kind == 3:
            words = base
        elif kind == 4:
            words = prose(3) * 30
        rows.append((i, " ".join(words), "clash"))
    rows += [(None, " ".join(passage), None), (7, None, "x"), (8, "", "x"), rows[5], rows[5], (5, "other text", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string")


def rank(key):
    return (key is not None, key or 0)


def test_substrings_equal_brute_force(docs):
    rows = [(r.doc_id, re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in docs.collect()]
    first = {}
    for key, words in rows:
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            first[window] = min(first.get(window, ((True, 1e9), 0)), (rank(key), at))
    want = []
    for key, words in rows:
        gone = set()
        for at in range(len(words) - 19):
            if first[tuple(words[at : at + 20])] < (rank(key), at):
                gone.update(range(at, at + 20))
        want.append((rank(key), len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    got = [(rank(r.doc_id), r.n_words, r.n_removed, " ".join((r.text or "").split())) for r in remove_repeats(docs).collect()]
    assert sorted(got) == sorted(want)
    assert remove_repeats(docs.limit(0)).count() == 0


def brute_force_classes(docs):
    """Ranked key, lowest ranked key of the linked group and number of similar documents, per document."""
    rows = [(r.doc_id, re.findall(r"[a-z0-9]+", (r.text or "").lower())) for r in docs.collect()]
    sets = [(k, {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()) for k, w in rows]
    group, links = list(range(len(sets))), [0] * len(sets)
    for a, b in combinations(range(len(sets)), 2):
        x, y = sets[a][1], sets[b][1]
        if x and y and len(x & y) >= 0.8 * len(x | y):
            links[a], links[b] = links[a] + 1, links[b] + 1
            if group[a] != group[b]:
                group = [group[a] if g == group[b] else g for g in group]
    lowest = {g: min(rank(sets[i][0]) for i in range(len(sets)) if group[i] == g) for g in group}
    return sorted((rank(k), lowest[g], n) for (k, _), g, n in zip(sets, group, links))


def test_families_near_the_threshold_stay_linked(spark):
    """Made-up families whose members are about as similar as the threshold."""
    random, rows = np.random.default_rng(11), []
    for family in range(40):
        base = random.integers(0, 5000, 300)
        for _ in range(int(random.choice([2, 5, 20]))):
            words, edits = base.copy(), int(random.integers(3, 9))
            words[random.integers(0, 300, edits)] = random.integers(5000, 9000, edits)
            rows.append((len(rows), " ".join(f"w{w}" for w in words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = similar_documents(docs).collect()
    assert sorted((rank(r.doc_id), rank(r.class_id), r.n_links) for r in got) == brute_force_classes(docs)


def test_pairs_in_a_large_related_family_are_found(spark):
    """Made-up texts that all share most of their words, in pairs that are similar enough."""
    random, rows = np.random.default_rng(3), []
    shared = [f"w{w}" for w in random.integers(0, 5000, 240)]
    for pair in range(700):
        own = [f"p{pair}x{i}" for i in range(60)]
        rows += [(2 * pair + i, " ".join([*shared, *own[: 60 - 20 * i], *[f"q{pair}"] * i])) for i in range(2)]
    got = similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.class_id, r.n_links) for r in got) == [(i, i - i % 2, 1) for i in range(1400)]


def test_buckets_of_common_words_are_split_until_small(spark, monkeypatch):
    """Made-up texts that share half of their words; every third has a near copy, and some are nothing but the shared words."""
    monkeypatch.setattr(jaccard_join, "LARGE", 100)
    random, rows = np.random.default_rng(4), []
    shared = [f"w{w}" for w in random.integers(0, 5000, 150)]
    for text in range(450):
        own = [f"p{text}x{i}" for i in range(150)] if text % 30 else [f"p{text}"] * (text % 7)
        rows += [(len(rows), " ".join([*shared, *own]))]
        if text % 3 == 0:
            rows += [(len(rows), " ".join([*shared, *own[:140], "changed"]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = similar_documents(docs).collect()
    assert sorted((rank(r.doc_id), rank(r.class_id), r.n_links) for r in got) == brute_force_classes(docs)
    sets = jaccard_join.document_sets(docs, "doc_id", "text", 5, 0.8, 0.9999)
    classes = sets.dropDuplicates(["class"]).withColumn("copies", F.lit(1))
    places = jaccard_join.buckets(classes, 0.9999).select(F.explode("places").alias("place")).select("place.*")
    assert places.where(F.col("path") >= jaccard_join.TOGETHER).agg(F.max("size")).first()[0] <= 100


def test_similar_documents_equal_brute_force(docs):
    known = docs.where("doc_id is null or doc_id <> 5")
    got = similar_documents(known).collect()
    assert sorted((rank(r.doc_id), rank(r.class_id), r.n_links) for r in got) == brute_force_classes(known)
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns and kept.where("doc_id % 6 = 3").count() == 0
    assert similar_documents(docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(8, 40)] + [(3, 2), (2, 3), (50, 50)]
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 141)} | {i: 7 for i in range(7, 40)} | {2: 2, 3: 2}


def test_pipeline_keeps_columns_and_packs(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    packed = corpus_pipeline.run(spark, small_dir)
    kept = {r.doc_id for r in packed.select("doc_id").collect()}
    assert kept < {r.doc_id for r in docs.select("doc_id").collect()} and len(kept) > docs.count() // 2
