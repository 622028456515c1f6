"""Sparse features against a dense computation, and the saved text classifier."""

import math
import os
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F
from crowdlabel.operators import models as M
from crowdlabel.operators.ensemble import KernelSvm, SoftVoteEnsemble
from crowdlabel.operators import text as X
from crowdlabel.operators.model_selection import kernel_matrix
from crowdlabel.operators.text_model import TextFeatures
from crowdlabel.plans import models as PM
from crowdlabel.plans import text as TX


@pytest.fixture(scope="module")
def d(data_root):
    return os.path.join(data_root, "sf0.01")


def test_features_are_vector_then_tfidf_in_term_order(spark, d):
    tokens = {r.sentence_id: Counter(r.tokens) for r in TX.tokenize_corpus(spark, d).collect()}
    split = {r.sentence_id: r.split for r in PM.run_rows(spark, d).collect() if r.sentence_id in tokens}
    train = [tokens[i] for i, s in split.items() if s == "train"]
    df, total = Counter(t for c in train for t in c), sum(train, Counter())
    terms = sorted(sorted((t for t, n in df.items() if 2 <= n <= 0.95 * len(train)), key=lambda t: (-total[t], t))[:5000])
    vectors = {r.sentence_id: r.vector for r in TX.Tables(spark, d).sentence_vectors.collect()}
    for r in PM.assemble_features(spark, d).collect():
        raw = np.array([tokens[r.sentence_id][t] * (math.log((1 + len(train)) / (1 + df[t])) + 1) for t in terms])
        want = np.concatenate([vectors.get(r.sentence_id) or [0.0] * 32, raw / (np.linalg.norm(raw) or 1)])
        assert r.split == split[r.sentence_id] and np.allclose(r.features, want, atol=1e-9)


def test_fit_splits_each_text_once(spark, monkeypatch):
    split = spark.sparkContext.accumulator(0)

    @F.udf("array<string>")
    def tokens(text):
        split.add(1)
        return text.split()

    monkeypatch.setattr(TextFeatures, "tokens", staticmethod(lambda *_: tokens("text")))
    docs = spark.createDataFrame([(i, f"tired word{i % 3}") for i in range(12)], "sentence_id long, text string")
    TextFeatures.fit(docs, [])
    assert split.value == 12


def test_words_are_looked_up_in_hashed_lists(spark):
    # Made up: a lexicon with a null lemma, words of other scripts, and words that are in no list.
    lexicon = {f"word{i}": f"lemma{i % 7}" for i in range(40)} | {"naïve": "naïf", "語": None}
    words = [*lexicon, "other", "", "word"]
    df = spark.createDataFrame([(words,)], "words array<string>")
    row = df.select(X.lemmatize(F.col("words"), lexicon).alias("lemmas"), X.lemmatize(F.col("words"), {}).alias("none"),
                    X.drop_words(F.col("words"), words[:30]).alias("kept"), X.drop_words(F.col("words"), []).alias("all")).first()
    assert row.lemmas == [*lexicon.values()] and row.none == [] and row.kept == words[30:] and row.all == words
    plan = df.select(X.drop_words(F.col("words"), words[:30]))._jdf.queryExecution().optimizedPlan().toString()
    assert "INSET" in plan and "array_contains" not in plan


def test_reloaded_text_model_scores_alike(spark, d, tmp_path):
    rows = PM.classical_model_reload(spark, d, str(tmp_path / "model")).collect()
    truth = {r.sentence_id: r for r in PM.run_rows(spark, d).where("true_label is not null").collect()}
    assert {r.sentence_id for r in rows} == {i for i, r in truth.items() if r.split == "test"}
    assert all(r.is_same == 1 and r.predicted_label == r.memory_label and abs(sum(r.scores) - 1) < 1e-6 for r in rows)
    most = Counter(r.true_label for r in truth.values() if r.split == "train").most_common(1)[0][1] / sum(r.split == "train" for r in truth.values())
    assert sum(truth[r.sentence_id].true_label == r.predicted_label for r in rows) / len(rows) > most


def test_ensemble_is_the_mean_of_its_models(spark):
    # Made up: three classes around their own centres.
    rng = np.random.default_rng(4)
    rows = [(i, float(i % 3), Vectors.dense((rng.normal(size=4) + i % 3).tolist())) for i in range(120)]
    train = spark.createDataFrame(rows, ["sentence_id", "label", "features"]).cache()
    both = SoftVoteEnsemble.fit(spark, train, 1, n_trees=5, rounds=3)

    def scores(df):
        return {r.sentence_id: np.array(r.scores) for r in df.collect()}

    kernel = scores(KernelSvm.fit(spark, train, 1).scores(spark, train))
    forest = scores(M.forest_scores(M.fit_forest(train, 1, n_trees=5), train.repartition(3)))
    boosted = scores(M.boosted_scores(M.fit_boosted(train, 3, seed=1), train))
    for i, x in scores(both.scores(spark, train)).items():
        assert np.allclose(x, (kernel[i] + forest[i] + boosted[i] / boosted[i].sum()) / 3, atol=1e-9)
