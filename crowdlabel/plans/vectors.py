"""Vector profiling and retrieval jobs over a folder of tables."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crowdlabel.functions.hashing import salt_for
from crowdlabel.functions.text import word_count
from crowdlabel.labels import STRESS_LABELS
from crowdlabel.operators import encoders as N
from crowdlabel.operators import sampling as S
from crowdlabel.operators import vectors as V
from crowdlabel.operators.grouped_search import nearest_in_groups
from crowdlabel.plans.curation import consensus
from crowdlabel.session import checkpoint_dir
from crowdlabel.sources.files import parse_similarity, shard_quality
from crowdlabel.sources.sinks import write_json
from crowdlabel.sources.tables import Tables


def labelled_vectors(spark: SparkSession, data_dir: str, skip_zero: bool = False) -> DataFrame:
    """Consensus sentences (sentence_id, top_label, text, is_covid) that have a non-null vector."""
    vec = Tables(spark, data_dir).sentence_vectors.filter(F.col("vector").isNotNull())
    if skip_zero:
        vec = vec.filter(V.usable(F.col("vector")))
    return consensus(spark, data_dir).select("sentence_id", "top_label", "text", "is_covid") \
        .join(vec.select("sentence_id", "vector"), "sentence_id")


def _samples(spark: SparkSession, data_dir: str, n: int, replicates: int, seed: int,
             skip_zero: bool = False) -> DataFrame:
    rows = labelled_vectors(spark, data_dir, skip_zero)
    return S.replicate_sample(rows, ["top_label"], n, replicates, salt_for("centroid", seed), "sentence_id")


def class_centroids(spark: SparkSession, data_dir: str, n: int = 38, replicates: int = 5, seed: int = 0) -> DataFrame:
    """Mean vector of sampled sentences per class and replicate, plus their mean as replicate 0."""
    s = _samples(spark, data_dir, n, replicates, seed)
    per = V.elementwise_mean(s, ["top_label", "replicate"], "vector")
    mean_of_means = V.elementwise_mean(per, ["top_label"], "centroid").withColumn("replicate", F.lit(0))
    used = per.groupBy("top_label").agg(F.max("n").alias("n_used"))
    reps = per.select("top_label", "replicate", F.col("n").alias("n_used"), "centroid")
    zero = mean_of_means.join(used, "top_label").select("top_label", "replicate", "n_used", "centroid")
    return reps.unionByName(zero).select("top_label", F.col("replicate").cast("int"),
                                         F.col("n_used").cast("int"), "centroid")


def global_centroid(spark: SparkSession, data_dir: str, n: int = 10, replicates: int = 5, seed: int = 0) -> DataFrame:
    """Mean vector of a class-balanced sample per replicate, and the mean of those as replicate 0."""
    s = _samples(spark, data_dir, n, replicates, seed)
    per = V.elementwise_mean(s, ["replicate"], "vector")
    per = per.join(s.groupBy("replicate").agg(F.count(F.lit(1)).alias("n_used")), "replicate")
    zero = V.elementwise_mean(per.withColumn("_g", F.lit(0)), ["_g"], "centroid") \
        .select(F.lit(0).alias("replicate"), "centroid")
    zero = zero.join(per.groupBy().agg(F.max("n_used").alias("n_used")).withColumn("replicate", F.lit(0)), "replicate")
    return per.select("replicate", "n_used", "centroid").unionByName(zero.select("replicate", "n_used", "centroid")) \
        .select(F.col("replicate").cast("int"), F.col("n_used").cast("int"), "centroid")


def embedding_dispersion(spark: SparkSession, data_dir: str, n: int = 38, replicates: int = 5, seed: int = 0) -> DataFrame:
    """Spread of each class's vectors in sampled sentences and its stability across samples."""
    s = _samples(spark, data_dir, n, replicates, seed)
    d = V.dispersion(s, ["top_label", "replicate"], "vector")
    return d.groupBy("top_label").agg(F.avg("dispersion").alias("mean_dispersion"),
                                      F.stddev_pop("dispersion").alias("sd_dispersion"))


def embedding_coherence(spark: SparkSession, data_dir: str, n: int = 38, replicates: int = 5, seed: int = 0) -> DataFrame:
    """Mean pairwise cosine of sampled sentences per class, its spread and standard error."""
    s = _samples(spark, data_dir, n, replicates, seed, skip_zero=True)
    c = V.mean_pairwise_cosine(s, ["top_label", "replicate"], "vector")
    return c.groupBy("top_label").agg(F.max("m").cast("int").alias("sample_size"),
                                      F.avg("coherence").alias("mean_coherence"),
                                      F.stddev_pop("coherence").alias("sd_coherence")) \
        .withColumn("se", F.col("sd_coherence") / F.sqrt("sample_size"))


def embedding_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two principal-component coordinates of every sentence vector."""
    v = Tables(spark, data_dir).sentence_vectors.filter(F.col("vector").isNotNull())
    return V.project_2d(v, "sentence_id", "vector")


def centroid_similarity(spark: SparkSession, data_dir: str, labels: Sequence[str] = STRESS_LABELS) -> DataFrame:
    """Cosine similarity between every two class centroids (replicate 0)."""
    c = class_centroids(spark, data_dir).filter(F.col("replicate") == 0).select("top_label", "centroid")
    a = c.select(F.col("top_label").alias("label_a"), F.col("centroid").alias("ca"),
                 F.explode(F.array(*[F.lit(x) for x in labels])).alias("label_b"))
    b = c.select(F.col("top_label").alias("label_b"), F.col("centroid").alias("cb"))
    j = a.join(b, "label_b")
    dot = F.aggregate(F.zip_with("ca", "cb", lambda x, y: x * y), F.lit(0.0), lambda s, t: s + t)
    na = F.sqrt(F.aggregate("ca", F.lit(0.0), lambda s, x: s + x * x))
    nb = F.sqrt(F.aggregate("cb", F.lit(0.0), lambda s, x: s + x * x))
    return j.select("label_a", "label_b", F.when((na > 0) & (nb > 0), dot / (na * nb)).alias("cosine"))


def search_corpus(spark: SparkSession, data_dir: str, min_words: int, max_words: int) -> DataFrame:
    """Corpus rows with a usable vector and min_words..max_words words."""
    c = Tables(spark, data_dir).search_corpus
    wc = word_count(F.col("text"))
    return c.filter(V.usable(F.col("vector")) & (wc >= min_words) & (wc <= max_words))


def seed_query_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many seed sentences can be searched: seeds, seeds without a vector row, with a null and with an all-zero
    vector. Seeds in the last three groups are skipped by the search."""
    t = Tables(spark, data_dir)
    seeds = t.sentences.filter(F.col("is_seed") == 1).select("sentence_id")
    j = seeds.join(t.sentence_vectors.select("sentence_id", "vector", F.lit(1).alias("_has")), "sentence_id", "left")
    return j.agg(F.count(F.lit(1)).alias("n_seeds"),
                 F.count_if(F.col("_has").isNull()).alias("n_without_vector"),
                 F.count_if(F.col("_has").isNotNull() & F.col("vector").isNull()).alias("n_null_vector"),
                 F.count_if(F.col("vector").isNotNull() & ~V.usable(F.col("vector"))).alias("n_zero_vector"))


def sentence_similarity_search(spark: SparkSession, data_dir: str, k: int = 10, min_words: int = 4,
                               max_words: int = 30) -> DataFrame:
    """For each seed sentence, the k most similar corpus sentences by cosine of their vectors."""
    t = Tables(spark, data_dir)
    seeds = t.sentences.filter(F.col("is_seed") == 1).select("sentence_id") \
        .join(t.sentence_vectors.filter(V.usable(F.col("vector"))).select("sentence_id", "vector"), "sentence_id")
    q = seeds.select(F.col("sentence_id").alias("query_id"), "vector")
    hits = nearest_in_groups(spark, q, search_corpus(spark, data_dir, min_words, max_words), k)
    return hits.select(F.col("query_id").alias("sentence_id"), "rank", "corpus_id", "similarity")


def _centroid_queries(cents: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Number the rows of a small query table (one row per class and replicate) and checkpoint it.

    The checkpoint in the shared checkpoint folder cuts the sampling plan
    behind the table, so the search and the join back to the query labels
    read the same rows without recomputing them.
    """
    spark = cents.sparkSession
    checkpoint_dir(spark)
    # The table has one row per class and replicate, so one ordering over it numbers the queries.
    w = Window.partitionBy(F.lit(0)).orderBy(*keys)
    return cents.withColumn("query_id", F.row_number().over(w).cast("bigint")).checkpoint()


def centroid_retrieval(spark: SparkSession, data_dir: str, k: int = 10, min_words: int = 4,
                       max_words: int = 15) -> DataFrame:
    """The corpus sentences closest to each class centroid (every replicate)."""
    cents = _centroid_queries(class_centroids(spark, data_dir), ["top_label", "replicate"])
    hits = V.top_k_similar(spark, cents.select("query_id", F.col("centroid").alias("vector")),
                           search_corpus(spark, data_dir, min_words, max_words), k)
    return hits.join(cents.select("query_id", "top_label", "replicate"), "query_id") \
        .select(F.col("top_label").alias("category"), "replicate", "rank", "corpus_id", "similarity")


def global_centroid_retrieval(spark: SparkSession, data_dir: str, k: int = 300, min_words: int = 4,
                              max_words: int = 20) -> DataFrame:
    """The k corpus sentences closest to the global centroid, per replicate."""
    cents = _centroid_queries(global_centroid(spark, data_dir), ["replicate"]) \
        .withColumn("query_id", F.col("replicate").cast("bigint"))
    hits = V.top_k_similar(spark, cents.select("query_id", F.col("centroid").alias("vector")),
                           search_corpus(spark, data_dir, min_words, max_words), k)
    return hits.select(F.lit("Global").alias("category"), F.col("query_id").cast("int").alias("replicate"),
                       "rank", "corpus_id", "similarity")


def composite_query_retrieval(spark: SparkSession, data_dir: str, n: int = 38, replicates: int = 5, k: int = 10,
                              seed: int = 0, min_words: int = 4, max_words: int = 15) -> DataFrame:
    """Corpus sentences matching each composite query of sampled class sentences.

    Queries and corpus texts get their vectors from their words (``word_vectors``). A composite query joins the texts of a
    sample, or of the whole class for the 'All' query; its words are pooled from those texts, so the joined text is never built.
    """
    words = Tables(spark, data_dir).word_vectors
    rows = consensus(spark, data_dir).select("sentence_id", "top_label", "text")
    samples = S.replicate_sample(rows, ["top_label"], n, replicates, salt_for("replicate", seed), "sentence_id")
    pooled = N.pool_words(samples.unionByName(rows.withColumn("replicate", F.lit(0))), words, ["top_label", "replicate"])
    q = _centroid_queries(pooled.where(V.usable(F.col("vector"))), ["top_label", "replicate"])
    wc = word_count(F.col("text"))
    corpus = Tables(spark, data_dir).search_corpus.where((wc >= min_words) & (wc <= max_words))
    vectors = N.pool_words(corpus, words, ["corpus_id"]).where(V.usable(F.col("vector")))
    hits = V.top_k_similar(spark, q.select("query_id", "vector"), vectors, k)
    return hits.join(q.select("query_id", "top_label", "replicate"), "query_id").select(
        F.when(F.col("replicate") == 0, F.concat(F.lit("All "), F.col("top_label"))).otherwise(F.col("top_label"))
        .alias("category"), F.col("replicate").cast("int"), "rank", "corpus_id", "similarity")


def merge_hits(hits: DataFrame) -> DataFrame:
    """Fold 'All X' into X and keep the best hit per (category, text) with the number of hits merged.

    Best = highest similarity (nulls last), ties by shard, dataset, query.
    ``min_by`` is partially aggregated, so a text repeated across many shards
    costs one row per map task in the shuffle.
    """
    h = hits.filter(F.col("text").isNotNull()).withColumn("similarity", parse_similarity("similarity")) \
        .withColumn("category", F.when(F.col("category").startswith("All "), F.expr("substring(category, 5)"))
                    .otherwise(F.col("category")))
    order = F.struct(F.col("similarity").isNull().alias("a"), (-F.coalesce("similarity", F.lit(0.0))).alias("b"),
                     "shard", "dataset", "query")
    g = h.groupBy("category", "text").agg(
        F.min_by(F.struct("similarity", "shard", "dataset", "query"), order).alias("best"),
        F.count(F.lit(1)).alias("n_hits"))
    return g.select("category", "text", "best.similarity", "best.shard", "best.dataset", "best.query", "n_hits")


def retrieval_hit_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of raw retrieval hits: rows, unreadable rows, rows without text, unparseable similarities."""
    return shard_quality(Tables(spark, data_dir).retrieval_hits)


def retrieval_shard_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best hit per (category, text) from raw retrieval result shards."""
    return merge_hits(Tables(spark, data_dir).retrieval_hits)


def seed_retrieval_expansion(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """New seed-sentence hits merged with earlier hits: best per (category, text), new hits win ties.

    Written under ``out_dir`` (by default a new folder in the checkpoint folder): ``hits``, JSON lines in a folder per category,
    and ``coverage``, which counts the seeds that could not be searched. The hits are returned as read back.
    """
    out_dir = out_dir or os.path.join(checkpoint_dir(spark), f"expansion-{uuid.uuid4().hex}")
    new = sentence_similarity_search(spark, data_dir)
    cat = consensus(spark, data_dir).select("sentence_id", F.col("top_label").alias("category"))
    corpus = Tables(spark, data_dir).search_corpus.select("corpus_id", "text")
    new = new.join(cat, "sentence_id").join(corpus, "corpus_id") \
        .select("category", "text", "similarity", "corpus_id", F.lit(1).alias("is_new"))
    old = retrieval_shard_merge(spark, data_dir).select(
        "category", "text", "similarity", F.lit(None).cast("bigint").alias("corpus_id"), F.lit(0).alias("is_new"))
    both = new.unionByName(old)
    order = F.struct(F.col("similarity").isNull().alias("a"), (-F.coalesce("similarity", F.lit(0.0))).alias("b"),
                     (-F.col("is_new")).alias("c"), F.coalesce("corpus_id", F.lit(0)).alias("d"))
    g = both.groupBy("category", "text").agg(
        F.min_by(F.struct("similarity", "corpus_id", "is_new"), order).alias("best"))
    found = g.select("category", "text", "best.similarity", "best.corpus_id", "best.is_new")
    write_json(found, os.path.join(out_dir, "hits"), partition_by=["category"])
    write_json(seed_query_coverage(spark, data_dir), os.path.join(out_dir, "coverage"))
    return spark.read.schema(found.schema).json(os.path.join(out_dir, "hits")).select(found.columns)


def combine_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master rows plus merged retrieved hits, appended by column name, duplicates kept."""
    s = Tables(spark, data_dir).sentences.select("sentence_id", "text", F.col("author_label").alias("label"), "source")
    hits = retrieval_shard_merge(spark, data_dir).select(
        F.lit(None).cast("bigint").alias("sentence_id"), "text", F.col("category").alias("label"),
        F.lit("retrieved_hits").alias("source"))
    return s.unionByName(hits)


def embed_corpus(spark: SparkSession, data_dir: str,
                 load_encoder: Callable[[], Callable[[np.ndarray], np.ndarray]] | None = None) -> DataFrame:
    """A vector for each master sentence from a supplied text encoder.

    By default that is the table ``word_vectors``: the mean vector of a sentence's words, null with ``n_words`` 0 if none is known.
    With ``load_encoder`` a model encodes the texts in batches (see ``operators.encoders.encode_texts``).
    """
    t = Tables(spark, data_dir)
    if load_encoder is not None:
        return t.sentences.select("sentence_id", N.encode_texts(F.col("text"), load_encoder).alias("vector"), word_count(F.col("text")).alias("n_words"))
    # Gathered by sentence first, no sums of vectors have to move.
    pooled = N.pool_words(t.sentences.repartition("sentence_id"), t.word_vectors, ["sentence_id"])
    return t.sentences.select("sentence_id").distinct().join(pooled, "sentence_id", "left").select(
        "sentence_id", "vector", F.coalesce("n_words", F.lit(0)).cast("int").alias("n_words"))
