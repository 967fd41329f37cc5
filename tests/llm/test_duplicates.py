"""Repeated lines, similar documents and near vectors equal brute-force versions."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from streamlens.llm import embedding_dedup, line_dedup, ngram_join
from tests.llm.rows import no_documents, odd_documents, plain, words


def without_repeats(docs: dict, min_words: int) -> dict:
    """Every line run in order of documents and places; a later copy of enough words goes."""
    seen, out = set(), {}
    for key, text in sorted(docs.items()):
        lines = [(i, x) for i, x in enumerate((text or "").split("\n")) if x.strip()]
        gone = set()
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                run = tuple(x for _, x in lines[a:b])
                if run in seen and sum(len(x.split()) for x in run) >= min_words:
                    gone.update(i for i, _ in lines[a:b])
                seen.add(run)
        for (i, _), (j, _) in zip(lines, lines[1:]):
            if i in gone and j in gone:
                gone.update(range(i, j))
        out[key] = None if text is None else "\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone)
    return out


def test_repeated_line_runs(spark):
    rng = random.Random(5)
    pool = ["a b c", "d", "e f", "g h i j k", "", "  ", "\t", "\r", "x y"]
    docs = {i: "\n".join(rng.choice(pool) if rng.random() < 0.8 else f"only {i} {j}" for j in range(rng.randrange(14))) for i in range(60)}
    docs |= {61: None, 62: docs[3], 63: docs[3]}
    frame = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    for least in (4, 9):
        assert {r.doc_id: r.text for r in line_dedup.dedup_lines(frame, least).collect()} == without_repeats(docs, least)
    assert line_dedup.dedup_lines(odd_documents(spark)).count() == odd_documents(spark).count()
    assert line_dedup.dedup_lines(no_documents(spark)).count() == 0


def groups(rows: list) -> list:
    sets = []
    for _, text in rows:
        own = words(text, "[^\x20\x09-\x0D]+")
        sets.append({tuple(own[j : j + 5]) for j in range(max(1, len(own) - 4))} if own else set())
    parent = list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                parent[root(i)] = root(j)
    least: dict = {}
    for i, (key, _) in enumerate(rows):
        if key is not None:
            least[root(i)] = min(least.get(root(i), key), key)
    return [(key, len(sets[i]), least.get(root(i)) if sets[i] else key) for i, (key, _) in enumerate(rows)]


def test_similar_documents(spark):
    rng, rows = random.Random(7), [(None, "a b"), (3, "a b"), (1, None), (2, ""), (4, " \n ")]
    vocabulary = [f"w{i}" for i in range(400)]
    for _ in range(40):
        base = rng.choices(vocabulary, k=rng.choice([1, 3, 5, 7, 8, 9, 12, 20, 40, 80, 300, 1500]))
        for _ in range(rng.choice([1, 2, 5, 12])):
            own = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 3, len(base) // 30])):
                own[rng.randrange(len(own))] = rng.choice(vocabulary)
            rows.append((len(rows) + 5, rng.choice([" ", "\n"]).join(own)))
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert plain(ngram_join.near_duplicates(frame), "doc_id", "n_shingles", "component_id") == sorted(map(str, groups(rows)))
    assert ngram_join.near_duplicates(no_documents(spark)).count() == 0


def test_few_texts_are_sent_to_find_the_chosen_ones(spark):
    docs = spark.range(4000).select(F.xxhash64("id").alias("own"), F.col("id").cast("string").alias("text"))
    chosen = docs.where("cast(text as int) % 10 = 0").select("own")
    found = {int(r.text) for r in ngram_join.mostly_among(docs, chosen, 400).collect()}
    assert set(range(0, 4000, 10)) <= found and len(found) < 800
    assert ngram_join.mostly_among(docs, chosen.limit(0), 0).count() == 0


def test_different_texts_under_one_id_stay(spark):
    import corpus_pipeline  # needs a session

    several = [(key, f"{word} {key} words") for key in (1, None) for word in ("some", "other", "more")]
    rows = [*several, several[0], (2, several[1][1]), (3, several[4][1]), (4, None), (None, None)]
    kept = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert plain(kept, "doc_id", "text") == sorted(map(str, [*several, (4, None), (None, None)]))


def test_near_vectors(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(60, 16))
    vectors = np.concatenate([base, *(base[:20] + rng.normal(scale=0.1, size=(20, 16)) for _ in range(4)), base[:5]]).astype(np.float32)
    rows = [(i, v.tolist(), int(i % 2)) for i, v in enumerate(vectors)]
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    label = np.arange(len(rows)) % 2
    links = (unit @ unit.T >= 0.93) & (label[:, None] == label) & ~np.eye(len(rows), dtype=bool)
    least = embedding_dedup.grouped(links)
    expected = [(i, int(links[i].sum()), int(least[i]), bool(least[i] == i)) for i in range(len(rows))]
    odd = [(1000, None, 1), (1001, [0.0] * 16, 1), (1002, [1.0, None], 1), (1003, [float("nan"), 1.0], 1), (1004, rows[0][1], None), (1005, [], 1)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    got = embedding_dedup.near_vectors(frame)
    assert plain(got, "vec_id", "n_links", "component_id", "kept") == sorted(map(str, expected + [(i, 0, i, True) for i, _, _ in odd]))
    assert embedding_dedup.near_vectors(frame.limit(0)).count() == 0


def test_near_vectors_in_cut_trees(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(150, 64))
    vectors = np.concatenate([base, *(base[:100] + rng.normal(scale=0.15, size=(100, 64)) for _ in range(4))]).astype(np.float32)
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.93) & ~np.eye(len(unit), dtype=bool)
    frame = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, label int")
    got = embedding_dedup.near_vectors(frame, in_leaf=40).orderBy("vec_id").collect()  # four cuts deep
    found = np.array([r.n_links for r in got])
    assert (found <= links.sum(axis=1)).all() and found.sum() >= 0.99 * links.sum()
    assert [r.component_id for r in got] == embedding_dedup.grouped(links).tolist()
