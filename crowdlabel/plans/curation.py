"""Dataset curation jobs: filters, caps, splits, codes, samples and set operations.

Each function takes ``(spark, data_dir)`` plus keyword parameters and returns a
lazy DataFrame. Inputs built from consensus use ``sentence_consensus``.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crowdlabel.functions.hashing import salt_for
from crowdlabel.labels import ALL_SOURCES, CROWD_SOURCES, LIVE_SOURCES, OTHER, RETRIEVED_SOURCES, STRESS_LABELS
from crowdlabel.operators import consensus as C
from crowdlabel.operators import curation as U
from crowdlabel.operators import sampling as S
from crowdlabel.session import checkpoint_dir
from crowdlabel.sources.sinks import read_dataset, write_dataset
from crowdlabel.sources.tables import Tables

DEFAULT_EXCLUDED = {"top_label": [OTHER], "source": list(LIVE_SOURCES), "is_seed": []}
DEFAULT_CAPS = {"Work": 400, "Emotional Turmoil": 300}


def consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return C.sentence_consensus(t.judgements, t.sentences)


def run_split(spark: SparkSession, data_dir: str, run_id: str = "soft-head", trial: int = 0) -> DataFrame:
    """sentence_id -> split of one stored model run and trial."""
    ms = Tables(spark, data_dir).model_scores
    return ms.filter((F.col("run_id") == run_id) & (F.col("trial") == trial)).select("sentence_id", "split")


def _codebook(spark: SparkSession, data_dir: str) -> DataFrame:
    # The codebook is a fixed nine-row table: broadcasting it is size-bounded.
    return F.broadcast(Tables(spark, data_dir).codebook)


# ------------------------------------------------------------------ filters and sets


def exclude_values(spark: SparkSession, data_dir: str, excluded: Mapping[str, Sequence] | None = None) -> DataFrame:
    """Consensus rows surviving the deselected label, source and seed values (nulls survive)."""
    ex = DEFAULT_EXCLUDED if excluded is None else excluded
    return U.exclude_values(consensus(spark, data_dir), ex).select("sentence_id", "top_label", "source", "is_seed")


def keep_values(spark: SparkSession, data_dir: str, allowed: Mapping[str, Sequence] | None = None) -> DataFrame:
    """Master rows passing every equality and membership test."""
    allowed = {"source": list(CROWD_SOURCES), "is_seed": [0]} if allowed is None else allowed
    return U.keep_values(Tables(spark, data_dir).sentences, allowed)


def dedupe_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """One master row per exact text, the smallest id, with the number of copies."""
    return U.dedupe_first(Tables(spark, data_dir).sentences, "text", "sentence_id") \
        .select("sentence_id", "text", "author_label", "source", "is_seed", "n_copies")


def subtract_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Master sentences with no usable (non-null) vector yet."""
    t = Tables(spark, data_dir)
    have = t.sentence_vectors.filter(F.col("vector").isNotNull()).select("sentence_id")
    return t.sentences.join(have, "sentence_id", "left_anti").select("sentence_id", "text")


# ------------------------------------------------------------------ distributions


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentences per winning label, share and rank (largest first, ties by label)."""
    counts = consensus(spark, data_dir).groupBy("top_label").agg(F.count(F.lit(1)).alias("n"))
    everything = Window.partitionBy(F.lit(0))
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("n").desc(), F.col("top_label").asc())
    return counts.select("top_label", "n", (F.col("n") / F.sum("n").over(everything)).alias("share"),
                         F.row_number().over(order).cast("int").alias("rank"))


def label_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(winner, runner-up) counts, 'none' for no runner-up, with a subtotal row per winner."""
    c = consensus(spark, data_dir).withColumn("second", F.coalesce(F.col("second_label"), F.lit("none")))
    g = (c.rollup("top_label", "second").agg(F.count(F.lit(1)).alias("n"), F.grouping("top_label").alias("gt"),
                                              F.grouping("second").alias("gs"))
         .filter(F.col("gt") == 0))
    pairs = Window.partitionBy("top_label", "gs").orderBy(F.col("n").desc(), F.col("second").asc())
    per_top = Window.partitionBy("top_label")
    subtotal = F.max(F.when(F.col("gs") == 1, F.col("n"))).over(per_top)
    return g.select("top_label", F.col("second").alias("second_label"), F.col("gs").cast("int").alias("is_total"),
                    "n", F.when(F.col("gs") == 0, F.row_number().over(pairs)).cast("int").alias("rank_in_top"),
                    (F.col("n") / subtotal).alias("share_in_top"))


def class_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each consensus sentence with the size of its winning label's class."""
    return U.class_sizes(consensus(spark, data_dir).select("sentence_id", "top_label")) \
        .select("sentence_id", "top_label", "class_size")


def label_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model and curation codes of the winning label and curation code of the author label."""
    cb = _codebook(spark, data_dir)
    c = consensus(spark, data_dir).select("sentence_id", "top_label", "original_label")
    top = cb.select(F.col("label").alias("top_label"), F.col("model_code").alias("top_model_code"),
                    F.col("curation_code").alias("top_curation_code"))
    orig = cb.select(F.col("label").alias("original_label"), F.col("curation_code").alias("original_curation_code"))
    j = c.join(top, "top_label", "left").join(orig, "original_label", "left")
    err = (F.col("top_model_code").isNull()
           | (F.col("original_label").isNotNull() & F.col("original_curation_code").isNull()))
    return j.select("sentence_id", "top_model_code", "top_curation_code", "original_curation_code",
                    F.when(err, 1).otherwise(0).alias("code_error"))


def label_factorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer code per author label in order of first appearance by sentence_id."""
    s = Tables(spark, data_dir).sentences
    return U.factorize(s, "author_label", "sentence_id").select("author_label", "code", "first_id", "n")


# ------------------------------------------------------------------ ordering, caps, splits


def shuffle_order(spark: SparkSession, data_dir: str, seed: int = 0, shuffle: bool = True) -> DataFrame:
    """A reproducible permutation (position 1..n) of the master list; id order when shuffling is off."""
    s = Tables(spark, data_dir).sentences.select("sentence_id")
    if shuffle:
        r = S.hash_rank(s, [], salt_for("shuffle", seed), "sentence_id", rank_col="position")
    else:
        r = rank_by_numeric(s, "sentence_id", "position")
    return r.select("sentence_id", F.col("position").cast("bigint"))


def rank_by_numeric(df: DataFrame, key: str, rank_col: str, n_buckets: int = 1024) -> DataFrame:
    """Dense 1..n rank by a numeric key, spread over range buckets from approximate quantiles.

    Only the bucket boundaries (at most n_buckets numbers) reach the driver.
    """
    probs = [i / n_buckets for i in range(1, n_buckets)]
    bounds = sorted(set(df.approxQuantile(key, probs, 0.001)))
    splits = [-float("inf")] + [float(b) + 0.5 for b in bounds] + [float("inf")]
    splits = sorted(set(splits))
    b = Bucketizer(splits=splits, inputCol="_kd", outputCol="_kb", handleInvalid="keep")
    bucketed = b.transform(df.withColumn("_kd", F.col(key).cast("double")))
    return S.ranked_by_key(bucketed, [], F.col(key), F.col("_kb"), key, rank_col=rank_col).drop("_kd", "_kb",
                                                                                              "stratum_size")


def cap_per_label(spark: SparkSession, data_dir: str, caps: Mapping[str, int] | None = None, seed: int = 0) -> DataFrame:
    """At most caps[label] consensus sentences per winning label (default Work 400, Emotional Turmoil 300)."""
    caps = DEFAULT_CAPS if caps is None else caps
    return U.cap_per_label(consensus(spark, data_dir).select("sentence_id", "top_label"), caps, seed)


def stratified_split(spark: SparkSession, data_dir: str, p: float = 0.2, rule: str = "floor_plus_one",
                     seed: int = 0) -> DataFrame:
    """Test rows per winning label under one of the three quota rules."""
    c = consensus(spark, data_dir).select("sentence_id", "top_label")
    return U.stratified_split(c, p, rule, seed).select("sentence_id", "top_label", "split")


def source_holdout_split(spark: SparkSession, data_dir: str,
                         train_sources: Sequence[str] = CROWD_SOURCES + RETRIEVED_SOURCES,
                         test_sources: Sequence[str] = LIVE_SOURCES) -> DataFrame:
    """Train on some sources, test on others, disjoint."""
    c = consensus(spark, data_dir).select("sentence_id", "source")
    return U.source_holdout_split(c, train_sources, test_sources).select("sentence_id", "source", "split")


def mixed_source_split(spark: SparkSession, data_dir: str, share: float = 0.5, seed: int = 0,
                       live_sources: Sequence[str] = LIVE_SOURCES,
                       crowd_sources: Sequence[str] | None = None) -> DataFrame:
    """Test holds a share of live rows and as many crowd rows stratified by label."""
    crowd_sources = [s for s in ALL_SOURCES if s not in live_sources] if crowd_sources is None else crowd_sources
    c = consensus(spark, data_dir).select("sentence_id", "source", "top_label")
    return U.mixed_source_split(c, live_sources, crowd_sources, share, seed) \
        .select("sentence_id", "source", "top_label", "split")


def seed_aware_split(spark: SparkSession, data_dir: str, train_sources: Sequence[str] = RETRIEVED_SOURCES,
                     test_sources: Sequence[str] = LIVE_SOURCES, p: float = 0.15, seed: int = 0) -> DataFrame:
    """Seeds train, listed sources go to their side, the rest is stratified by label."""
    c = consensus(spark, data_dir).select("sentence_id", "source", "is_seed", "top_label")
    return U.seed_aware_split(c, train_sources, test_sources, p, seed) \
        .select("sentence_id", "source", "is_seed", "top_label", "split")


def curated_rows(spark: SparkSession, data_dir: str, excluded: Mapping[str, Sequence] | None = None,
                 caps: Mapping[str, int] | None = None, p: float = 0.2, seed: int = 0,
                 strata: Sequence[str] = ("top_label",)) -> DataFrame:
    """Consensus -> exclude -> cap -> stratified split -> codes and one-hot, as one lazy plan."""
    ex = DEFAULT_EXCLUDED if excluded is None else excluded
    c = U.exclude_values(consensus(spark, data_dir), ex)
    c = U.cap_per_label(c, caps or {}, seed)
    c = U.stratified_split(c, p, "floor_plus_one", seed, strata)
    cb = _codebook(spark, data_dir)
    top = cb.select(F.col("label").alias("top_label"), F.col("curation_code").alias("multi_class"))
    orig = cb.select(F.col("label").alias("original_label"), F.col("curation_code").alias("original_multi_class"))
    return (c.join(top, "top_label", "left").join(orig, "original_label", "left")
            .withColumn("one_hot", U.one_hot(F.col("top_label"))))


def curated_dataset(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    excluded: Mapping[str, Sequence] | None = None, caps: Mapping[str, int] | None = None, p: float = 0.2,
                    seed: int = 0) -> DataFrame:
    """The training dataset: filtered, capped, split per label, encoded and one-hot.

    Train rows, test rows and the settings are written to ``out_dir`` (by default a new folder in the checkpoint folder) as one
    run, which ``sources.sinks.read_dataset`` finds; its rows are returned.
    """
    out_dir = out_dir or os.path.join(checkpoint_dir(spark), f"dataset-{uuid.uuid4().hex}")
    excluded = DEFAULT_EXCLUDED if excluded is None else excluded
    rows = curated_rows(spark, data_dir, excluded, caps, p, seed).select(
        "sentence_id", "text", "top_label", "split", F.col("multi_class").cast("int"),
        F.col("original_multi_class").cast("int"), "one_hot").persist()
    settings = {"excluded": {c: list(v) for c, v in excluded.items()}, "caps": dict(caps or {}), "p": p, "seed": seed, "quota": "floor_plus_one"}
    run = write_dataset(rows, out_dir, settings)
    rows.unpersist()
    return read_dataset(spark, out_dir, run)[0]


def curated_dataset_by_source(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    """The curated dataset with the test quota per (label, source) cell."""
    return curated_rows(spark, data_dir, strata=("top_label", "source"), **kw).select(
        "sentence_id", "top_label", "source", "split", F.col("multi_class").cast("int"))


# ------------------------------------------------------------------ samples


def fraction_per_label_sample(spark: SparkSession, data_dir: str, frac: float = 0.10, seed: int = 0) -> DataFrame:
    """Exactly round_half_even(n * frac) rows of each winning label."""
    c = consensus(spark, data_dir).select("sentence_id", "top_label")
    r = S.hash_rank(c, ["top_label"], salt_for("fraction", seed), "sentence_id")
    return r.filter(F.col("rank") <= S.quota_round_half_even(F.col("stratum_size"), frac)) \
        .select("sentence_id", "top_label")


def replicate_samples(spark: SparkSession, data_dir: str, n: int = 38, replicates: int = 5,
                      seed: int = 0) -> DataFrame:
    """R independent samples of min(n, class size) sentences per winning label."""
    c = consensus(spark, data_dir).select("sentence_id", "top_label")
    s = S.replicate_sample(c, ["top_label"], n, replicates, salt_for("replicate", seed), "sentence_id")
    size = F.count(F.lit(1)).over(Window.partitionBy("replicate", "top_label"))
    return s.select(F.col("replicate").cast("int"), "top_label", "sentence_id", size.cast("int").alias("sample_size"))


def downsample_majority(spark: SparkSession, data_dir: str, run_id: str = "soft-head", trial: int = 0,
                        cutoff: int = 108, keep: int = 107, protected: Sequence[str] = LIVE_SOURCES,
                        seed: int = 0) -> DataFrame:
    """Large classes of a run's train rows shrink to ``keep`` unprotected rows plus all protected rows."""
    rows = consensus(spark, data_dir).select("sentence_id", "top_label", "source") \
        .join(run_split(spark, data_dir, run_id, trial).filter(F.col("split") == "train"), "sentence_id") \
        .drop("split")
    rows = U.class_sizes(rows)
    prot = F.coalesce(F.col("source").isin(list(protected)), F.lit(False))
    whole = rows.filter((F.col("class_size") <= cutoff) | prot)
    ranked = S.hash_rank(rows.filter((F.col("class_size") > cutoff) & ~prot), ["top_label"],
                         salt_for("downsample", seed), "sentence_id")
    cols = ["sentence_id", "top_label", "source"]
    return whole.select(*cols).unionByName(ranked.filter(F.col("rank") <= keep).select(*cols))


def _frequency_table(rows: DataFrame, protected: Sequence[str], cutoff: int) -> DataFrame:
    """Per row: class size ``freq``, the largest class size ``_max``, whether the row is kept whole, and
    ``_nk`` the number of rows kept whole. Computed on the small (label, protected) count table and
    joined back by label, so no scalar needs a cross join."""
    rows = rows.withColumn("_prot", F.coalesce(F.col("source").isin(list(protected)), F.lit(False)))
    sizes = rows.groupBy("top_label", "_prot").agg(F.count(F.lit(1)).alias("_n"))
    everything = Window.partitionBy(F.lit(0))
    sizes = (sizes.withColumn("freq", F.sum("_n").over(Window.partitionBy("top_label")))
             .withColumn("_max", F.max("freq").over(everything))
             .withColumn("_whole", F.col("_prot") | (F.col("freq") <= cutoff))
             .withColumn("_nk", F.sum(F.when(F.col("_whole"), F.col("_n")).otherwise(0)).over(everything))
             .drop("_n"))
    return rows.join(sizes, ["top_label", "_prot"])


def _weighted_top(rows: DataFrame, weight, m: int, salt: str) -> DataFrame:
    """The m rows with the smallest Efraimidis-Spirakis keys, with their order ``_r`` (1..m).

    ``orderBy().limit(m)`` keeps only m candidates per task before the final
    merge, so the sample size bounds the work, not the data.
    """
    cand = (rows.withColumn("_key", S.weighted_sample_key(weight, salt, "sentence_id"))
            .orderBy("_key", "sentence_id").limit(int(m)))
    order = Window.partitionBy(F.lit(0)).orderBy("_key", "sentence_id")
    return cand.withColumn("_r", F.row_number().over(order))


def inverse_frequency_sample(spark: SparkSession, data_dir: str, total: int = 1501, cutoff: int = 100,
                             power: float = 1.0, protected: Sequence[str] = LIVE_SOURCES, seed: int = 0) -> DataFrame:
    """Keep protected rows and small classes; fill up to ``total`` rows by weighted draws without replacement.

    Weights are (max_freq / freq)^power with class sizes over all consensus
    rows; the draw keeps the smallest Efraimidis-Spirakis keys.
    """
    rows = _frequency_table(consensus(spark, data_dir).select("sentence_id", "top_label", "source"),
                            protected, cutoff)
    w = F.pow(F.col("_max") / F.col("freq"), F.lit(float(power)))
    drawn = _weighted_top(rows.filter(~F.col("_whole")), w, total, salt_for("inverse-frequency", seed))
    drawn = drawn.filter(F.col("_r") <= F.lit(int(total)) - F.col("_nk"))
    return (rows.filter(F.col("_whole")).select("sentence_id", "top_label", F.lit(1).alias("kept_whole"))
            .unionByName(drawn.select("sentence_id", "top_label", F.lit(0).alias("kept_whole"))))


def rebalance_test(spark: SparkSession, data_dir: str, run_id: str = "soft-head", trial: int = 0, n: int = 600,
                   cutoff: int = 100, power: float = 1.0, seed: int = 0) -> DataFrame:
    """Keep a weighted sample of n large-class test rows in test; other large-class test rows move to train."""
    rows = consensus(spark, data_dir).select("sentence_id", "top_label", "source") \
        .join(run_split(spark, data_dir, run_id, trial), "sentence_id")
    rows = _frequency_table(rows, [], cutoff)
    large_test = (F.col("split") == "test") & (F.col("freq") > cutoff)
    w = F.pow(F.col("_max") / F.col("freq"), F.lit(float(power)))
    stay = _weighted_top(rows.filter(large_test), w, n, salt_for("rebalance", seed)).select("sentence_id",
                                                                                           F.lit(1).alias("_stay"))
    out = rows.join(stay, "sentence_id", "left")
    split = F.when(large_test & F.col("_stay").isNull(), "train").otherwise(F.col("split"))
    return out.select("sentence_id", "top_label", split.alias("split"))


def _label_pairs(labels: Sequence[str]) -> list[tuple[str, str]]:
    return [(a, b) for a in labels for b in labels if a != b]


def missing_label_pairs(spark: SparkSession, data_dir: str, run_id: str = "soft-head", trial: int = 0,
                        symmetric: bool = False, labels: Sequence[str] = STRESS_LABELS) -> DataFrame:
    """Ordered (winner, runner-up) label pairs never seen in the run's test set, with train counts."""
    rows = consensus(spark, data_dir).select("sentence_id", "top_label", "second_label", "is_seed") \
        .join(run_split(spark, data_dir, run_id, trial), "sentence_id")
    cand = spark.createDataFrame(_label_pairs(labels), "top_label string, second_label string")
    seen = rows.filter(F.col("split") == "test").select("top_label", "second_label").distinct()
    missing = cand.join(seen, ["top_label", "second_label"], "left_anti")
    if symmetric:
        rev = seen.select(F.col("second_label").alias("top_label"), F.col("top_label").alias("second_label"))
        missing = missing.join(rev, ["top_label", "second_label"], "left_anti")
    train = rows.filter(F.col("split") == "train").groupBy("top_label", "second_label") \
        .agg(F.count(F.lit(1)).alias("n_train"))
    return missing.join(train, ["top_label", "second_label"], "left") \
        .select("top_label", "second_label", F.coalesce(F.col("n_train"), F.lit(0)).cast("bigint").alias("n_train"))


def fill_missing_pairs(spark: SparkSession, data_dir: str, run_id: str = "soft-head", trial: int = 0,
                       labels: Sequence[str] = STRESS_LABELS) -> DataFrame:
    """Move the smallest-id non-seed train row of each missing pair into test."""
    rows = consensus(spark, data_dir).select("sentence_id", "top_label", "second_label", "is_seed") \
        .join(run_split(spark, data_dir, run_id, trial), "sentence_id")
    missing = missing_label_pairs(spark, data_dir, run_id, trial, False, labels).select("top_label", "second_label")
    donors = (rows.filter((F.col("split") == "train") & (F.col("is_seed") != 1))
              .join(missing, ["top_label", "second_label"], "left_semi")
              .groupBy("top_label", "second_label").agg(F.min("sentence_id").alias("sentence_id"))
              .select("sentence_id", F.lit(1).alias("moved")))
    out = rows.join(donors, "sentence_id", "left")
    moved = F.coalesce(F.col("moved"), F.lit(0))
    return out.select("sentence_id", F.when(moved == 1, "test").otherwise(F.col("split")).alias("split"),
                      moved.cast("int").alias("moved"))
