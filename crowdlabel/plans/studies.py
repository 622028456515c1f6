"""Jobs that fit the single-label head on different training rows: data studies, and labels for the search corpus."""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdlabel.functions.hashing import salt_for
from crowdlabel.labels import CROWD_SOURCES, LIVE_SOURCES, RETRIEVED_SOURCES, STRESS_LABELS, column_suffix
from crowdlabel.operators import curation as CU
from crowdlabel.operators import evaluation as E
from crowdlabel.operators import heads as H
from crowdlabel.operators import sampling as S
from crowdlabel.operators.text_model import DIM
from crowdlabel.plans.curation import consensus
from crowdlabel.plans.exports import consensus_export_table
from crowdlabel.session import checkpoint_dir
from crowdlabel.sources.sinks import write_csv, write_json, write_parquet
from crowdlabel.sources.tables import Tables

TRAIN_SHARES = (0.125, 0.25, 0.5, 1.0)
SOURCE_MIXES = {"crowd": CROWD_SOURCES[:1], "all_crowd": CROWD_SOURCES, "with_retrieved": CROWD_SOURCES + RETRIEVED_SOURCES}


def _doubles(vector: str) -> Column:
    return F.transform(vector, lambda x: x.cast("double"))


def _labelled_rows(spark: SparkSession, data_dir: str, only_stressors: bool) -> DataFrame:
    """Consensus sentences with one of the nine labels and a vector, and their ``targets``."""
    rows = consensus(spark, data_dir).where(F.col("top_label").isin(*STRESS_LABELS))
    if only_stressors:
        rows = rows.where("is_stressor = 1")
    vectors = Tables(spark, data_dir).sentence_vectors.where("vector is not null").select("sentence_id", _doubles("vector").alias("features_arr"))
    targets = F.transform(E.label_array(), lambda label: (label == F.col("top_label")).cast("double"))
    return rows.select("sentence_id", "top_label", "source").join(vectors, "sentence_id").withColumn("targets", targets)


def _numbers_where(conditions: Sequence[Column]) -> Column:
    """The places of the conditions that hold."""
    return F.array_compact(F.array(*(F.when(c, F.lit(i)) for i, c in enumerate(conditions)))).cast("array<int>")


def _compare_training_sets(rows: DataFrame, names: DataFrame, out_dir: str) -> DataFrame:
    """Fit one head per training set, all in shared passes, and report how each labels the same test rows.

    ``rows`` has ``is_test`` and ``held_out``, the numbers of the sets that a row isn't part of; ``names`` has each set's
    number as ``trial`` and its other columns. Test predictions are written to ``out_dir``/predictions. Every label has a row,
    seen or not; a set without rows, and any set if there are no test rows, has none.
    """
    spark, sets = rows.sparkSession, names.count()
    checkpoint_dir(spark)
    rows = rows.checkpoint()
    coef = H.fit_heads(spark, rows, sets, len(STRESS_LABELS), DIM)
    test = E.with_top_two(H.score_heads(spark, rows.where("is_test"), coef, ("sentence_id", "top_label")))
    predictions = os.path.join(out_dir, "predictions")
    write_parquet(test.select("trial", "sentence_id", F.col("top_label").alias("true_label"), "predicted_label", "scores")
                  .join(F.broadcast(names), "trial"), predictions)
    report = E.classification_report(spark.read.parquet(predictions), ["trial"], STRESS_LABELS)
    everything = F.sequence(F.lit(0), F.lit(sets - 1))
    used = rows.select("top_label", F.explode(F.array_except(everything, "held_out")).alias("trial")) \
        .groupBy("trial", F.col("top_label").alias("class")).agg(F.count(F.lit(1)).alias("n"))
    total = used.groupBy("trial").agg(F.sum("n").alias("total"))
    n_train = F.when(F.col("class").isin(*STRESS_LABELS), F.coalesce("n", F.lit(0))).otherwise(F.col("total")).alias("n_train")
    return report.join(used, ["trial", "class"], "left").join(total, "trial").join(F.broadcast(names), "trial") \
        .select(*(c for c in names.columns if c != "trial"), "class", "precision", "recall", "f1", "support", n_train)


def learning_curve(spark: SparkSession, data_dir: str, out_dir: str | None = None, shares: Sequence[float] = TRAIN_SHARES, seed: int = 0) -> DataFrame:
    """How well each label is recognised when the head learns from a growing share of its training sentences.

    A fifth of each label's sentences is for testing. Of the others the first ceil(share * n) in a seeded order are used, so a
    smaller training set is part of every larger one.
    """
    out_dir = out_dir or os.path.join(checkpoint_dir(spark), f"learning-curve-{uuid.uuid4().hex}")
    split = CU.stratified_split(_labelled_rows(spark, data_dir, False), 0.2, "floor_plus_one", seed)
    ranked = S.hash_rank(split, ["top_label", "split"], salt_for("learning-curve", seed), "sentence_id")
    is_test = F.col("split") == "test"
    unused = _numbers_where([is_test | (F.col("rank") > S.quota_ceil(F.col("stratum_size"), share)) for share in shares])
    rows = ranked.select("sentence_id", "top_label", "features_arr", "targets", is_test.alias("is_test"), unused.alias("held_out"))
    names = spark.createDataFrame(list(enumerate(map(float, shares))), "trial int, train_share double")
    return _compare_training_sets(rows, names, out_dir)


def source_mix_study(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     mixes: dict[str, Sequence[str]] = SOURCE_MIXES, test_sources: Sequence[str] = LIVE_SOURCES) -> DataFrame:
    """How well the head labels live sentences when it learns from crowd sentences only, from more of them, and from retrieved ones too.

    Predictions, metrics and the sources of each mix are written under ``out_dir``.
    """
    out_dir = out_dir or os.path.join(checkpoint_dir(spark), f"source-mix-{uuid.uuid4().hex}")
    is_test = F.col("source").isin(*test_sources)
    used = sorted({s for sources in mixes.values() for s in sources} | set(test_sources))
    unused = _numbers_where([is_test | ~F.col("source").isin(*sources) for sources in mixes.values()])
    rows = _labelled_rows(spark, data_dir, True).where(F.col("source").isin(*used)) \
        .select("sentence_id", "top_label", "features_arr", "targets", is_test.alias("is_test"), unused.alias("held_out"))
    names = spark.createDataFrame(list(enumerate(mixes)), "trial int, mix string")
    metrics = os.path.join(out_dir, "metrics")
    write_parquet(_compare_training_sets(rows, names, out_dir), metrics)
    write_json(spark.createDataFrame([(m, list(s), json.dumps({"test": list(test_sources)})) for m, s in mixes.items()],
                                     "mix string, sources array<string>, settings string"), os.path.join(out_dir, "settings"))
    return spark.read.parquet(metrics)


def corpus_labelling(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Label every sentence of the search corpus with a head fitted on all annotated stressors; ``ambiguous`` marks several likely labels.

    A sentence without a vector has nulls. The rows are also written to ``out_dir``/export as CSV in the columns of the consensus
    export, with the scores as label weights and nulls for what only annotators can tell.
    """
    out_dir = out_dir or os.path.join(checkpoint_dir(spark), f"corpus-labels-{uuid.uuid4().hex}")
    checkpoint_dir(spark)
    train = _labelled_rows(spark, data_dir, True).select("features_arr", "targets", F.array().cast("array<int>").alias("held_out")).checkpoint()
    coef = H.fit_heads(spark, train, 1, len(STRESS_LABELS), DIM)
    if not coef:
        raise ValueError("no annotated stressor has a vector to learn from")
    corpus = Tables(spark, data_dir).search_corpus.select(
        "corpus_id", "text", F.col("vector").isNotNull().alias("known"), F.array(F.lit(0)).alias("held_out"),
        F.coalesce(_doubles("vector"), F.array_repeat(F.lit(0.0), DIM)).alias("features_arr"))
    scored = H.score_heads(spark, corpus, coef, ("corpus_id", "text", "known")).withColumn("scores", F.when(F.col("known"), F.col("scores")))
    scored = E.with_sample_sd(E.with_top_two(scored), "scores", "_sd")
    labelled = os.path.join(out_dir, "labelled")
    sd, n_above, ambiguous = (F.when(F.col("known"), c) for c in E.ambiguity(F.col("scores"), F.col("_sd")))
    write_parquet(scored.select("corpus_id", "text", "scores", F.col("predicted_label").alias("top_label"), "second_label",
                                sd.alias("sd"), n_above.alias("n_above"), ambiguous.alias("ambiguous")), labelled)
    out = spark.read.parquet(labelled)
    given = {"sentence_id": F.col("corpus_id"), "text": F.col("text"), "top_label": F.col("top_label"), "second_label": F.col("second_label"),
             **{f"w_{column_suffix(label)}": F.get("scores", F.lit(i)) for i, label in enumerate(STRESS_LABELS)}}
    columns = consensus_export_table(spark, data_dir).schema
    write_csv(out.select(*(given.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in columns)), os.path.join(out_dir, "export"))
    return out
