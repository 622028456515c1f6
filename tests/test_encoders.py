"""Text vectors from supplied encoders, and what is computed from them, against plain versions."""

import os
import re
import unicodedata

import numpy as np
import pytest

from crowdlabel.operators import encoders as N
from crowdlabel.plans import vectors as VX
from crowdlabel.plans.curation import consensus
from tests.test_text_oracle import folder


def plain_words(text):
    words = (text or "").lower().split()
    edge = [[unicodedata.category(c)[0] in "PS" for c in w] for w in words]
    return [w[e.index(False):len(w) - e[::-1].index(False)] for w, e in zip(words, edge) if not all(e)]


def plain_vector(texts, table):
    found = [table[w] for t in texts for w in plain_words(t) if w in table]
    return np.mean(found, axis=0) if found else None


def word_table(spark, d):
    return {r.word: np.array(r.vector) for r in spark.read.parquet(f"{d}/word_vectors.parquet").collect() if r.vector is not None and any(r.vector)}


def test_words_are_pooled_by_hand(spark):
    table = spark.createDataFrame([("good", [1.0, 0.0]), ("don't", [0.0, 4.0]), ("zero", [0.0, 0.0]), ("none", None)], "word string, vector array<float>")
    docs = spark.createDataFrame([(1, "Good, GOOD... (don't) zero none what"), (2, "zero none"), (3, None), (4, "!! 🙂"), (5, "good"), (5, "don't")], "id int, text string")
    got = {r.id: (r.vector, r.n_words) for r in N.pool_words(docs, table, ["id"]).collect()}
    assert got == {1: ([pytest.approx(2 / 3), pytest.approx(4 / 3)], 3), 5: ([0.5, 2.0], 2)}


def test_supplied_model_encodes_batches(spark, sf0001):
    def load():
        # A toy encoder: a text's length and its number of blanks.
        return lambda texts: np.array([[len(t), t.count(" ")] for t in texts], np.float32)

    texts = {r.sentence_id: r.text for r in spark.read.parquet(f"{sf0001}/sentences.parquet").collect()}
    got = {r.sentence_id: r.vector for r in VX.embed_corpus(spark, sf0001, load).collect()}
    assert got == {i: [len(t), t.count(" ")] for i, t in texts.items()}


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_sentences_get_the_mean_of_their_words(spark, data_root, where):
    d = folder(data_root, where)
    table, texts = word_table(spark, d), {}
    for r in spark.read.parquet(f"{d}/sentences.parquet").collect():
        texts.setdefault(r.sentence_id, []).append(r.text)
    got = VX.embed_corpus(spark, d).collect()
    assert sorted(r.sentence_id for r in got) == sorted(texts)
    for r in got:
        want = plain_vector(texts[r.sentence_id], table)
        assert (r.vector is None) == (want is None) and (want is None or np.allclose(r.vector, want, atol=1e-6))


def test_composite_queries_find_the_nearest_texts(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    table, members = word_table(spark, d), {}
    for r in consensus(spark, d).select("top_label", "text").collect():
        members.setdefault(r.top_label, []).append(r.text)
    ids, vectors = [], []
    for r in spark.read.parquet(f"{d}/search_corpus.parquet").select("corpus_id", "text").collect():
        if 4 <= len(re.split(r"\s+", r.text.strip())) <= 15 and (v := plain_vector([r.text], table)) is not None and v.any():
            ids.append(r.corpus_id)
            vectors.append(v / np.linalg.norm(v))
    found = VX.composite_query_retrieval(spark, d)
    got = {}
    for r in found.where("replicate = 0").orderBy("rank").collect():
        got.setdefault(r.category, []).append((r.corpus_id, r.similarity))
    assert set(got) == {f"All {label}" for label in members}
    for label, texts in members.items():
        v = plain_vector(texts, table)
        scores = np.round(np.array(vectors) @ (v / np.linalg.norm(v)), 6)
        best = sorted(zip(-scores, ids))[:10]
        assert np.allclose([s for _, s in got[f"All {label}"]], [-s for s, _ in best], atol=2e-6)
    assert found.groupBy("category", "replicate").count().where("count <> 10").count() == 0
    assert found.select("replicate").distinct().count() == 6


def test_corpus_vectors_move_no_sums(spark, sf0001):
    plan = VX.embed_corpus(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    # The texts are gathered by sentence, so the counts of its words needn't be.
    assert "REPARTITION_BY_COL" in plan and not re.search(r"hashpartitioning\(sentence_id#\w+, word#", plan)
