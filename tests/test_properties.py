"""Properties on the sf0.01 tables: weights, split routing, train-only vocabularies, partitioning independence."""

import os

import pytest
from pyspark.sql import functions as F

from crowdlabel.operators import consensus as C
from crowdlabel.operators import text as X
from crowdlabel.plans import consensus as PC
from crowdlabel.plans import curation as PU
from crowdlabel.plans import text as PT
from crowdlabel.sources.tables import Tables


@pytest.fixture(scope="module")
def d(data_root):
    return os.path.join(data_root, "sf0.01")


def test_points_sum_to_twice_the_voters(spark, d):
    rows = PC.label_weights(spark, d)
    per = rows.groupBy("hit_id").agg(F.sum("points").alias("p"), F.max("n_voters").alias("n"))
    assert per.filter(F.col("p") != 2 * F.col("n")).count() == 0


def test_seeds_always_train(spark, d):
    split = PU.seed_aware_split(spark, d)
    seeds = Tables(spark, d).sentences.filter("is_seed = 1").select("sentence_id")
    assert split.join(seeds, "sentence_id").filter("split = 'test'").count() == 0


def test_tfidf_vocabulary_sees_only_train_rows(spark, d):
    w = PT.tfidf_features(spark, d)
    docs = Tables(spark, d).sentences.join(PU.run_split(spark, d), "sentence_id") \
        .select("sentence_id", "split", PT.tokens_column(spark, d).alias("tokens"))
    train_df = docs.filter("split = 'train'").select("sentence_id", F.explode(F.array_distinct("tokens")).alias("term")) \
        .groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    vocab = w.select("term").distinct()
    assert vocab.join(train_df.filter("df >= 2"), "term", "left_anti").count() == 0
    assert w.filter("split = 'test'").count() > 0


def test_consensus_ignores_partitioning(spark, d):
    t = Tables(spark, d)
    a = C.sentence_consensus(t.judgements, t.sentences).collect()
    b = C.sentence_consensus(t.judgements.repartition(13, "worker_id"), t.sentences.repartition(5)).collect()
    assert sorted(map(str, a)) == sorted(map(str, b))


def test_letter_tokens_drop_long_runs(spark):
    # Made-up text: accents, an emoji, digits and a run of 16 letters.
    df = spark.createDataFrame([("Café 4u \U0001F600 naïve abcdefghijklmnop ok",)], "text string")
    assert df.select(X.letter_tokens(F.col("text")).alias("t")).first()["t"] == ["cafe", "naive", "ok"]
