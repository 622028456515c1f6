"""Text and corpus-statistics jobs over a folder of tables."""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crowdlabel.functions.hashing import salt_for
from crowdlabel.functions.text import split_words, word_count
from crowdlabel.labels import OTHER, STRESS_LABELS
from crowdlabel.operators import phrases as P
from crowdlabel.operators import sampling as S
from crowdlabel.operators import sequences as Q
from crowdlabel.operators import text as X
from crowdlabel.plans.curation import consensus, run_split
from crowdlabel.session import checkpoint_dir
from crowdlabel.sources.files import parse_similarity
from crowdlabel.sources.tables import Tables


def stop_list(spark: SparkSession, data_dir: str, lists: Sequence[str] | None = None) -> list[str]:
    sw = Tables(spark, data_dir).stop_words
    if lists is not None:
        sw = sw.filter(F.col("list_name").isin(list(lists)))
    return [r["word"] for r in X.bounded_lookup(sw.select("word"))]


def lemma_table(spark: SparkSession, data_dir: str, pos: Sequence[str] | None = None) -> dict:
    lex = Tables(spark, data_dir).lexicon
    if pos is not None:
        lex = lex.filter(F.col("pos").isin(list(pos)))
    return {r["token"]: r["lemma"] for r in X.bounded_lookup(lex.select("token", "lemma"))}


def tokens_column(spark: SparkSession, data_dir: str, keep_stop_words: bool = False) -> Column:
    toks = X.letter_tokens(F.col("text"))
    return toks if keep_stop_words else X.drop_words(toks, stop_list(spark, data_dir))


def tokenize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase, accent-free alphabetic tokens of 2 to 15 letters without stop words, per master sentence."""
    s = Tables(spark, data_dir).sentences
    return s.select("sentence_id", tokens_column(spark, data_dir).alias("tokens"))


def clean_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned text for the classical classifier: stop words dropped as written, punctuation stripped, lemmas."""
    s = Tables(spark, data_dir).sentences
    toks = X.clean_tokens(F.col("text"), stop_list(spark, data_dir, ["core"]), lemma_table(spark, data_dir))
    return s.select("sentence_id", F.array_join(toks, " ").alias("clean_text"))


def lemmatize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content-word lemmas of each sentence's tokens, from the supplied lexicon."""
    s = Tables(spark, data_dir).sentences
    lemmas = X.lemmatize(tokens_column(spark, data_dir), lemma_table(spark, data_dir, X.CONTENT_POS))
    return s.select("sentence_id", lemmas.alias("lemmas"))


def mine_phrases(spark: SparkSession, data_dir: str, min_count: int = 5, threshold: float = 10.0) -> DataFrame:
    """Adjacent word pairs frequent enough to be treated as one phrase."""
    s = Tables(spark, data_dir).sentences.select(tokens_column(spark, data_dir, keep_stop_words=True).alias("tokens"))
    return X.phrase_scores(s, "tokens", min_count, threshold)


def phrase_corpus(spark: SparkSession, data_dir: str, min_count: int = 5, threshold: float = 10.0) -> DataFrame:
    """Each sentence's tokens without stop words, phrases of two to four words merged into one token.

    Pairs are mined from the sentences with their stop words, merged there, and mined again, which finds pairs of phrases;
    both sets are then merged in turn. Splitting the tokens at '_' gives back the unmerged ones.
    """
    checkpoint_dir(spark)
    learned = Tables(spark, data_dir).sentences.select(tokens_column(spark, data_dir, keep_stop_words=True).alias("tokens"))
    docs = tokenize_corpus(spark, data_dir)
    for _ in range(2):
        pairs = X.phrase_scores(learned, "tokens", min_count, threshold).checkpoint()
        learned = P.merge_phrases(learned, pairs).checkpoint()
        docs = P.merge_phrases(docs, pairs)
    return docs


def bag_of_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term counts per sentence with document frequency and total count per term."""
    return X.bag_of_words(lemmatize_corpus(spark, data_dir), "sentence_id", "lemmas")


def _run_documents(spark: SparkSession, data_dir: str, run_id: str, trial: int) -> DataFrame:
    s = Tables(spark, data_dir).sentences
    docs = s.join(run_split(spark, data_dir, run_id, trial), "sentence_id")
    return docs.select("sentence_id", "split", tokens_column(spark, data_dir).alias("tokens"))


def tfidf_model(spark: SparkSession, data_dir: str, run_id: str = "soft-head", trial: int = 0,
                max_terms: int = 5000) -> tuple[DataFrame, DataFrame]:
    """(per-document TF-IDF rows, vocabulary), the vocabulary fitted on training documents only."""
    docs = _run_documents(spark, data_dir, run_id, trial)
    counts = docs.select("sentence_id", "split", F.explode("tokens").alias("term")) \
        .groupBy("sentence_id", "split", "term").agg(F.count(F.lit(1)).alias("count"))
    n_train = docs.filter(F.col("split") == "train").count()
    vocab = X.tfidf_vocabulary(counts.filter(F.col("split") == "train"), n_train, max_terms=max_terms)
    weights = X.tfidf_weights(counts, vocab, "sentence_id")
    return weights.join(docs.select("sentence_id", "split"), "sentence_id"), vocab


def tfidf_features(spark: SparkSession, data_dir: str, run_id: str = "soft-head", trial: int = 0) -> DataFrame:
    """TF-IDF weights per (sentence, term), vocabulary and document frequencies from training rows only."""
    w, _ = tfidf_model(spark, data_dir, run_id, trial)
    return w.select("sentence_id", "split", "term", "tfidf")


def encode_sequences(spark: SparkSession, data_dir: str, run_id: str = "soft-head", trial: int = 0,
                     max_len: int = 32) -> DataFrame:
    """Fixed-length token ids, mask and segment ids with soft label targets, for a transformer head.

    Ids: 0 padding, 1 unknown, 2 [CLS], 3 [SEP], then the training vocabulary
    by frequency (ties by term) from 4. Tokens are words and numbers of any
    script and single punctuation marks; only those that no training sentence
    has are unknown.
    """
    ms = Tables(spark, data_dir).model_scores.filter((F.col("run_id") == run_id) & (F.col("trial") == trial))
    s = Tables(spark, data_dir).sentences.join(ms.select("sentence_id", "split", "target_weights"), "sentence_id")
    docs = s.select("sentence_id", "split", "target_weights",
                    X.all_tokens(F.col("text")).alias("tokens"))
    # Ids 0 to 3 are taken, so the vocabulary's first is 4.
    vocabulary = Q.number_terms(docs.filter(F.col("split") == "train").select(F.explode("tokens").alias("term"))) \
        .withColumn("id", F.col("id") + 3)
    cut = docs.select("sentence_id", F.slice("tokens", 1, max_len - 2).alias("tokens"))
    out = docs.join(Q.encode_tokens(cut, vocabulary, "sentence_id", "tokens", unknown=1), "sentence_id", "left")
    body = F.concat(F.array(F.lit(2)), F.coalesce("ids", F.array().cast("array<int>")), F.array(F.lit(3)))
    return out.select("sentence_id", "split", Q.filled(body, max_len).alias("input_ids"),
                      Q.filled(F.transform(body, lambda i: F.lit(1)), max_len).alias("input_mask"),
                      F.array_repeat(F.lit(0), max_len).alias("segment_ids"),
                      F.col("target_weights").alias("label_weights"))


def sentence_pair_encoding(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each retrieved sentence with the query that found it as fixed-length token arrays, to train a relevance model.

    One row per distinct query and text, with the pair's highest similarity as ``target`` (null if none can be read). The table
    is written to ``out_dir``, by default a new folder in the checkpoint folder, and read back.
    """
    out_dir = out_dir or os.path.join(checkpoint_dir(spark), f"sentence-pairs-{uuid.uuid4().hex}")
    hits = Tables(spark, data_dir).retrieval_hits.where("text is not null")
    pairs = hits.groupBy("query", "text").agg(F.max(parse_similarity("similarity")).alias("target"))
    encoded = Q.encode_pairs(pairs, "query", "text")
    encoded.select("query", "text", "tokens", "input_ids", "input_mask", "segment_ids", "target").write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir)


def seed_queries(spark: SparkSession, data_dir: str, classes: Sequence[str] | None = None,
                 keyword: str = "stress") -> DataFrame:
    """One retrieval query per consensus sentence of the chosen classes: label, keyword, text."""
    classes = [c for c in STRESS_LABELS if c != OTHER] if classes is None else classes
    c = consensus(spark, data_dir).filter(F.col("top_label").isin(list(classes)))
    q = F.concat(F.lower(F.regexp_replace("top_label", "_", " ")), F.lit(f" {keyword} "), F.lower("text"))
    return c.select("sentence_id", F.col("top_label").alias("category"), q.alias("query"))


def composite_queries(spark: SparkSession, data_dir: str, n: int = 38, replicates: int = 5, seed: int = 0) -> DataFrame:
    """Sampled sentences of each class joined into long queries, plus one 'All' query per class.

    The per-sample queries are bounded by n; the whole-class query is one value
    per class by definition and grows with the class.
    """
    c = consensus(spark, data_dir).select("sentence_id", "top_label", "text")
    samples = S.replicate_sample(c, ["top_label"], n, replicates, salt_for("replicate", seed), "sentence_id")
    whole = c.withColumn("replicate", F.lit(0))
    rows = samples.unionByName(whole)
    g = rows.groupBy("top_label", "replicate").agg(
        F.sort_array(F.collect_list(F.struct("sentence_id", F.lower("text").alias("t")))).alias("parts"))
    return g.select("top_label", F.col("replicate").cast("int"),
                    F.when(F.col("replicate") == 0, F.concat(F.lit("All "), F.col("top_label")))
                    .otherwise(F.col("top_label")).alias("category"),
                    F.size("parts").cast("int").alias("n_sentences"),
                    F.array_join(F.transform("parts", lambda p: p["t"]), " ").alias("query"))


def discrete_percentiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float]) -> DataFrame:
    """Exact linearly interpolated percentiles (position p*(n-1)) of an integer-valued column.

    Values are counted per (keys, value) -- a table bounded by the number of
    distinct values -- and order statistics are read from running counts, so no
    group's values are ever held together.
    """
    keys = list(keys)
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.withColumn("_cum", F.sum("_c").over(w)).withColumn("_n", F.sum("_c").over(Window.partitionBy(*keys)))
    aggs = [F.max("_n").alias("n")]
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("_n") - 1)
        k0 = F.floor(pos)
        k1 = F.ceil(pos)
        aggs += [F.min(F.when(F.col("_cum") > k0, F.col(value))).alias(f"_v0_{i}"),
                 F.min(F.when(F.col("_cum") > k1, F.col(value))).alias(f"_v1_{i}"),
                 F.max(pos - k0).alias(f"_f_{i}")]
    out = cum.groupBy(*keys).agg(*aggs)
    cols = [F.col(f"_v0_{i}") + F.col(f"_f_{i}") * (F.col(f"_v1_{i}") - F.col(f"_v0_{i}")) for i in range(len(probs))]
    return out.select(*keys, "n", *[c.cast("double").alias(f"q{i}") for i, c in enumerate(cols)])


def percentile_interval(spark: SparkSession, data_dir: str, level: float = 0.95) -> DataFrame:
    """Central interval of sentence length in words per winning label (linear interpolation)."""
    c = consensus(spark, data_dir).select("top_label", word_count(F.col("text")).alias("words"))
    lo, hi = (1 - level) / 2, 1 - (1 - level) / 2
    q = discrete_percentiles(c, ["top_label"], "words", [lo, hi])
    return q.select("top_label", "n", F.col("q0").alias("lo"), F.col("q1").alias("hi"))


def lexical_diversity(spark: SparkSession, data_dir: str, n: int = 38, replicates: int = 50, seed: int = 0) -> DataFrame:
    """Distinct lowercased words in repeated fixed-size samples of each class, with spread and interval."""
    c = consensus(spark, data_dir).select("sentence_id", "top_label", "text")
    samples = S.replicate_sample(c, ["top_label"], n, replicates, salt_for("replicate", seed), "sentence_id")
    # A sentence without words counts in its sample's size.
    per = samples.select("top_label", "replicate", "sentence_id", F.explode_outer(split_words(F.lower("text"))).alias("w")) \
        .groupBy("top_label", "replicate").agg(F.count_distinct("w").alias("distinct"),
                                               F.count_distinct("sentence_id").alias("size"))
    per = per.withColumn("per_sentence", F.col("distinct") / F.col("size"))
    stats = per.groupBy("top_label").agg(
        F.max("size").cast("int").alias("sample_size"), F.avg("distinct").alias("mean_distinct"),
        F.stddev_pop("distinct").alias("sd_distinct"), F.avg("per_sentence").alias("mean_per_sentence"),
        F.stddev_pop("per_sentence").alias("sd_per_sentence"),
        F.percentile("distinct", 0.025).alias("lo"), F.percentile("distinct", 0.975).alias("hi"))
    return stats
