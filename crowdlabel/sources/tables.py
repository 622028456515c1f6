"""Explicit schemas of the workload's tables and a reader for a folder of Parquet tables.

Reading with a declared schema skips inference, keeps types stable across
files and lets Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "sentences": T.StructType([
        T.StructField("sentence_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("author_label", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("is_seed", T.IntegerType()),
    ]),
    "judgements": T.StructType([
        T.StructField("judgement_id", T.LongType()),
        T.StructField("hit_id", T.LongType()),
        T.StructField("worker_id", T.StringType()),
        T.StructField("vote_seq", T.IntegerType()),
        T.StructField("text", T.StringType()),
        T.StructField("answer", T.StringType()),
        T.StructField("severity", T.IntegerType()),
        T.StructField("is_stress", T.IntegerType()),
        T.StructField("is_covid", T.IntegerType()),
        T.StructField("batch", T.StringType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]),
    "submissions": T.StructType([
        T.StructField("submission_id", T.LongType()),
        T.StructField("worker_id", T.StringType()),
        T.StructField("batch", T.StringType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("stressor", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("severity", T.IntegerType()),
    ]),
    "sentence_vectors": T.StructType([
        T.StructField("sentence_id", T.LongType()),
        T.StructField("encoder", T.StringType()),
        T.StructField("vector", T.ArrayType(T.FloatType())),
    ]),
    "search_corpus": T.StructType([
        T.StructField("corpus_id", T.LongType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("vector", T.ArrayType(T.FloatType())),
    ]),
    "retrieval_hits": T.StructType([
        T.StructField("shard", T.StringType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("query", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("similarity", T.StringType()),
    ]),
    "model_scores": T.StructType([
        T.StructField("run_id", T.StringType()),
        T.StructField("trial", T.IntegerType()),
        T.StructField("sentence_id", T.LongType()),
        T.StructField("split", T.StringType()),
        T.StructField("true_label", T.StringType()),
        T.StructField("target_weights", T.ArrayType(T.DoubleType())),
        T.StructField("scores", T.ArrayType(T.DoubleType())),
    ]),
    "lexicon": T.StructType([
        T.StructField("token", T.StringType()),
        T.StructField("lemma", T.StringType()),
        T.StructField("pos", T.StringType()),
    ]),
    "stop_words": T.StructType([
        T.StructField("word", T.StringType()),
        T.StructField("list_name", T.StringType()),
    ]),
    "word_vectors": T.StructType([
        T.StructField("word", T.StringType()),
        T.StructField("vector", T.ArrayType(T.FloatType())),
    ]),
    "codebook": T.StructType([
        T.StructField("label", T.StringType()),
        T.StructField("model_code", T.IntegerType()),
        T.StructField("curation_code", T.IntegerType()),
    ]),
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan with fewer partitions than the cluster's default parallelism.

    A small table stored as one file (one row group) scans as one partition,
    which would leave the row-level work before the first shuffle on one core.
    A scan that already has enough partitions is returned unchanged, so large
    inputs never pay the extra exchange.
    """
    want = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(want) if df.rdd.getNumPartitions() < want else df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema, spread over the cluster's cores."""
    return spread(spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name)))


class Tables:
    """Lazy accessor: ``Tables(spark, data_dir).judgements``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
