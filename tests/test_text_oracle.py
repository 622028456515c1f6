"""Text and retrieval jobs against their reference SQL on the sf0.01 and odd tables."""

import os

import pytest
from pyspark.sql import functions as F

from crowdlabel.plans import text as TX
from crowdlabel.plans import text_sql as S
from crowdlabel.plans import vectors as VX
from tests.oracle import assert_same, duck

CASES = [
    ("tokenize_corpus", TX.tokenize_corpus, S.TOKENIZE_CORPUS_SQL),
    ("lemmatize_corpus", TX.lemmatize_corpus, S.LEMMATIZE_CORPUS_SQL),
    ("bag_of_words", TX.bag_of_words, S.BAG_OF_WORDS_SQL),
    ("clean_corpus", TX.clean_corpus, S.CLEAN_CORPUS_SQL),
    ("seed_queries", TX.seed_queries, S.SEED_QUERIES_SQL),
    ("percentile_interval", TX.percentile_interval, S.PERCENTILE_INTERVAL_SQL),
    ("retrieval_shard_merge", VX.retrieval_shard_merge, S.RETRIEVAL_SHARD_MERGE_SQL),
    ("retrieval_hit_quality", VX.retrieval_hit_quality, S.RETRIEVAL_HIT_QUALITY_SQL),
    ("combine_datasets", VX.combine_datasets, S.COMBINE_DATASETS_SQL),
    ("sentence_similarity_search", VX.sentence_similarity_search, S.SENTENCE_SIMILARITY_SEARCH_SQL),
]


def folder(data_root, name):
    d = os.path.join(data_root, name)
    return d if os.path.isdir(d) else os.path.join(os.path.dirname(data_root.rstrip("/")), name)


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, fn, sql, where):
    d = folder(data_root, where)
    assert_same(fn(spark, d), duck(d), sql, digits=6)


def test_sequences_number_every_training_token(spark, sf0001, tmp_path):
    # Made up: each sentence has five common tokens and 2,000 words of its own.
    own = "array_join(transform(sequence(1, 2000), i -> concat('w', hex(xxhash64(sentence_id)), 'x', i)), ' ')"
    rows = spark.read.parquet(f"{sf0001}/sentences.parquet").withColumn("text", F.expr(f"concat('Été 2020, мир 東京 ', {own})"))
    rows.write.parquet(f"{tmp_path}/sentences.parquet")
    spark.read.parquet(f"{sf0001}/model_scores.parquet").write.parquet(f"{tmp_path}/model_scores.parquet")
    found = TX.encode_sequences(spark, str(tmp_path)).where("split = 'train'").collect()
    ids = [list(r.input_ids) for r in found]
    assert len(ids) * 2000 > 30000 and all(len(x) == 32 and set(x[1:6]) == {4, 5, 6, 7, 8} for x in ids)
    assert len({i for x in ids for i in x[6:31]}) == 25 * len(ids) and not any(1 in x for x in ids)
