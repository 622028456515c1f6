"""Centroid and retrieval laws on the sf0.001 tables, checked against a brute-force search."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from crowdlabel.functions.text import word_count
from crowdlabel.plans import vectors as PV
from crowdlabel.sources.tables import Tables


@pytest.fixture(scope="module")
def d(data_root):
    return os.path.join(data_root, "sf0.001")


def test_centroid_laws(spark, d):
    cents = {(r["top_label"], r["replicate"]): r for r in PV.class_centroids(spark, d).collect()}
    sizes = {r["top_label"]: r["n"] for r in PV.labelled_vectors(spark, d).groupBy("top_label")
             .agg(F.count(F.lit(1)).alias("n")).collect()}
    for label, n in sizes.items():
        reps = [np.array(cents[(label, r)]["centroid"]) for r in range(1, 6)]
        assert np.allclose(np.array(cents[(label, 0)]["centroid"]), np.mean(reps, axis=0))
        assert all(cents[(label, r)]["n_used"] == min(38, n) for r in range(0, 6))


def test_centroid_retrieval_is_exact_top_k(spark, d):
    hits = PV.centroid_retrieval(spark, d).collect()
    cents = {(r["top_label"], r["replicate"]): np.array(r["centroid"]) for r in PV.class_centroids(spark, d).collect()}
    corpus = Tables(spark, d).search_corpus.filter(F.col("vector").isNotNull()) \
        .filter(word_count(F.col("text")).between(4, 15)).select("corpus_id", "vector").collect()
    ids = np.array([r["corpus_id"] for r in corpus])
    mat = np.array([r["vector"] for r in corpus], dtype=float)
    norms = np.linalg.norm(mat, axis=1)
    keep = norms > 0
    ids, mat, norms = ids[keep], mat[keep], norms[keep]
    got = {}
    for h in hits:
        got.setdefault((h["category"], h["replicate"]), []).append((h["rank"], h["corpus_id"], h["similarity"]))
    assert set(got) == set(cents)
    for key, c in cents.items():
        sims = np.round(mat @ c / (norms * np.linalg.norm(c)), 6)
        order = sorted(range(len(ids)), key=lambda i: (-sims[i], ids[i]))[:10]
        assert sorted(got[key]) == [(r + 1, int(ids[i]), float(sims[i])) for r, i in enumerate(order)]


def test_seed_coverage_counts_skipped_queries(spark, d):
    cov = PV.seed_query_coverage(spark, d).first()
    searched = PV.sentence_similarity_search(spark, d).select("sentence_id").distinct().count()
    skipped = cov["n_without_vector"] + cov["n_null_vector"] + cov["n_zero_vector"]
    assert searched > 0 and cov["n_seeds"] - skipped == searched
