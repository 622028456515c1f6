"""Evaluation and profiling jobs over stored model runs (``model_scores``).

Each function takes ``(spark, data_dir)`` plus keyword parameters.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crowdlabel.functions.arrays import arr_sd
from crowdlabel.labels import OTHER
from crowdlabel.operators import evaluation as E
from crowdlabel.session import checkpoint_dir
from crowdlabel.sources.sinks import write_csv, write_json, write_parquet
from crowdlabel.sources.tables import Tables

KEYS = list(E.RUN_KEYS)


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).model_scores


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.scored_test_rows(_scores(spark, data_dir))


def _run(spark: SparkSession, data_dir: str, run_id: str, trial: int) -> DataFrame:
    s = _scores(spark, data_dir)
    return s.filter((F.col("run_id") == run_id) & (F.col("trial") == trial))


def score_top_two(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted label and runner-up of every stored score array."""
    return E.with_top_two(_scores(spark, data_dir)).select(
        *KEYS, "sentence_id", "predicted_label", "second_label", "top_score", "second_score")


def misclassified_rows(spark: SparkSession, data_dir: str, kind: str = "all") -> DataFrame:
    """Test predictions that disagree with the truth (or false negatives only)."""
    return E.misclassified(_scored(spark, data_dir), kind).select(
        *KEYS, "sentence_id", "true_label", "predicted_label", "top_score")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows per (run, trial, actual, predicted), raw and as a share of the actual label."""
    return E.confusion(_scored(spark, data_dir)).select(*KEYS, "true_label", "predicted_label", "n", "row_share")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1, support, accuracy and averages per run and trial."""
    return E.classification_report(_scored(spark, data_dir))


def binary_metrics(spark: SparkSession, data_dir: str, negative: str = OTHER, threshold: float | None = None) -> DataFrame:
    """Stressor-versus-other counts and rates per run and trial."""
    return E.binary_counts(_scored(spark, data_dir), negative, threshold)


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label, precision and recall at every score threshold and the average precision."""
    return E.precision_recall(_scored(spark, data_dir))


def per_label_auc(spark: SparkSession, data_dir: str, positive_at: float = 1.0) -> DataFrame:
    """ROC AUC per label on test rows, positives where the vote weight reaches ``positive_at``."""
    test = _scores(spark, data_dir).filter(F.col("split") == "test")
    return E.roc_auc(test, positive_at)


def soft_label_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cross-entropy and cosine distance between test scores and vote weights."""
    return E.soft_losses(_scores(spark, data_dir).filter(F.col("split") == "test"))


def ambiguity_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose scores, or vote weights, have more than one clear leader."""
    s = E.with_sample_sd(E.with_sample_sd(_scores(spark, data_dir), "scores", "_ssd"), "target_weights", "_wsd")
    ssd, sn, sa = E.ambiguity(F.col("scores"), F.col("_ssd"))
    wsd, wn, wa = E.ambiguity(F.col("target_weights"), F.col("_wsd"))
    return s.select(*KEYS, "sentence_id", ssd.alias("score_sd"), sn.alias("score_n_above"),
                    sa.alias("score_ambiguous"), wsd.alias("weight_sd"), wn.alias("weight_n_above"),
                    wa.alias("weight_ambiguous"))


def _with_sds(df: DataFrame) -> DataFrame:
    return df.select("*", arr_sd(F.col("scores"), 0).alias("_sd_s"), arr_sd(F.col("target_weights"), 0).alias("_sd_w"))


def multi_hot(spark: SparkSession, data_dir: str, t: float = 1.0) -> DataFrame:
    """Multi-label sets from scores and weights: on where a value exceeds t standard deviations."""
    s = _with_sds(_scores(spark, data_dir))
    return s.select(*KEYS, "sentence_id", E.multi_hot(F.col("scores"), t, F.col("_sd_s")).alias("pred_hot"),
                    E.multi_hot(F.col("target_weights"), t, F.col("_sd_w")).alias("true_hot"))


def multilabel_metrics(spark: SparkSession, data_dir: str, t: float = 1.0) -> DataFrame:
    """Exact match, weighted F1 and Hamming loss of multi-label test predictions."""
    test = multi_hot(spark, data_dir, t).join(
        _scores(spark, data_dir).filter(F.col("split") == "test").select(*KEYS, "sentence_id"),
        KEYS + ["sentence_id"], "left_semi")
    return E.multilabel_scores(test, KEYS).select(*KEYS, "n", "exact_match", "weighted_f1", "hamming_loss",
                                                  "hamming_score")


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-label metrics for t = 0.5, 0.6, ..., 3.9 applied to truth and prediction."""
    test = _scores(spark, data_dir).filter(F.col("split") == "test")
    ts = F.transform(F.sequence(F.lit(5), F.lit(39)), lambda k: k / 10.0)
    rows = _with_sds(test).select(*KEYS, "sentence_id", "scores", "target_weights", "_sd_s", "_sd_w",
                                  F.explode(ts).alias("t"))
    hot = rows.select(*KEYS, "t", E.multi_hot(F.col("scores"), F.col("t"), F.col("_sd_s")).alias("pred_hot"),
                      E.multi_hot(F.col("target_weights"), F.col("t"), F.col("_sd_w")).alias("true_hot"))
    return E.multilabel_scores(hot, KEYS + ["t"]).select(*KEYS, "t", "exact_match", "weighted_f1",
                                                         "hamming_loss", "hamming_score")


def label_source_counts(spark: SparkSession, data_dir: str, run_id: str = "soft-head", trial: int = 0) -> DataFrame:
    """Rows per split, true label and source with every subtotal (all eight groupings)."""
    r = _run(spark, data_dir, run_id, trial).select("sentence_id", "split", "true_label")
    src = Tables(spark, data_dir).sentences.select("sentence_id", "source")
    j = r.join(src, "sentence_id", "left")
    return j.cube("split", "true_label", "source").agg(
        F.grouping("split").cast("int").alias("g_split"), F.grouping("true_label").cast("int").alias("g_label"),
        F.grouping("source").cast("int").alias("g_source"), F.count(F.lit(1)).alias("n")) \
        .select("split", "true_label", "source", "g_split", "g_label", "g_source", "n")


def split_drift(spark: SparkSession, data_dir: str, run_id: str = "soft-head", trial: int = 0) -> DataFrame:
    """Train share minus test share of each true label, in percentage points."""
    r = _run(spark, data_dir, run_id, trial)
    c = r.groupBy("true_label").agg(F.count_if(F.col("split") == "train").alias("n_tr"),
                                    F.count_if(F.col("split") == "test").alias("n_te"))
    everything = Window.partitionBy(F.lit(0))
    tr = F.when(F.col("n_tr") > 0, 100.0 * F.col("n_tr") / F.sum("n_tr").over(everything))
    te = F.when(F.col("n_te") > 0, 100.0 * F.col("n_te") / F.sum("n_te").over(everything))
    out = c.select("true_label", tr.alias("_tr"), te.alias("_te"))
    # The difference is null if either share is.
    return out.select("true_label", F.col("_tr").alias("train_share"), F.col("_te").alias("test_share"),
                      (F.col("_tr") - F.col("_te")).alias("drift"))


def ambiguity_rate(spark: SparkSession, data_dir: str, run_id: str = "soft-head", trial: int = 0) -> DataFrame:
    """Ambiguous vote-weight rows per split and overall."""
    r = E.with_sample_sd(_run(spark, data_dir, run_id, trial), "target_weights", "_wsd")
    _, _, amb = E.ambiguity(F.col("target_weights"), F.col("_wsd"))
    g = r.select("split", amb.alias("amb")).rollup("split").agg(
        F.grouping("split").cast("int").alias("is_total"), F.count(F.lit(1)).alias("n_rows"),
        F.sum("amb").cast("bigint").alias("n_ambiguous"))
    return g.select("split", "is_total", "n_rows", "n_ambiguous",
                    (F.col("n_rows") - F.col("n_ambiguous")).alias("n_clear"),
                    (F.col("n_ambiguous") / F.col("n_rows")).alias("ambiguous_rate"))


def balanced_class_weights(spark: SparkSession, data_dir: str, run_id: str = "soft-head", trial: int = 0) -> DataFrame:
    """Row weight N / (C * class size) over a run's labelled training rows."""
    r = _run(spark, data_dir, run_id, trial).filter((F.col("split") == "train") & F.col("true_label").isNotNull())
    sizes = r.groupBy("true_label").agg(F.count(F.lit(1)).alias("_size"))
    everything = Window.partitionBy(F.lit(0))
    sizes = sizes.withColumn("_n", F.sum("_size").over(everything)).withColumn("_c", F.count(F.lit(1)).over(everything))
    return r.join(sizes, "true_label").select(
        "sentence_id", "true_label", (F.col("_n") / (F.col("_c") * F.col("_size"))).alias("weight"))


def experiment_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run's per-trial metrics as one long table (class, metric, value)."""
    rep = classification_report(spark, data_dir)
    long = rep.select(*KEYS, "class", F.explode(F.array(
        F.struct(F.lit("precision").alias("metric"), F.col("precision").alias("value")),
        F.struct(F.lit("recall").alias("metric"), F.col("recall").alias("value")),
        F.struct(F.lit("f1").alias("metric"), F.col("f1").alias("value")),
        F.struct(F.lit("support").alias("metric"), F.col("support").cast("double").alias("value")))).alias("e")) \
        .select(*KEYS, "class", "e.metric", "e.value")
    ml = multilabel_metrics(spark, data_dir).select(*KEYS, F.explode(F.array(
        F.struct(F.lit("exact_match").alias("metric"), F.col("exact_match").alias("value")),
        F.struct(F.lit("hamming_loss").alias("metric"), F.col("hamming_loss").alias("value")))).alias("e")) \
        .select(*KEYS, F.lit(None).cast("string").alias("class"), "e.metric", "e.value")
    return long.unionByName(ml)


def run_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of every two model runs labels unseen sentences better, per label and overall, with a 95% interval."""
    return E.compare_runs(_scored(spark, data_dir)).select("run_a", "run_b", "class", "n_items", "accuracy_a", "accuracy_b", "difference", "low", "high")


def label_error_candidates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sentences whose stored label is probably wrong by the models that tested them, never trained on them.

    Their texts are written to ``out_dir``/posting as CSV with a column ``text``, for a new vote; sentences without a text are
    left out there.
    """
    out_dir = out_dir or os.path.join(checkpoint_dir(spark), f"label-errors-{uuid.uuid4().hex}")
    checkpoint_dir(spark)
    tested = _scores(spark, data_dir).filter((F.col("split") == "test") & F.col("true_label").isNotNull())
    texts = Tables(spark, data_dir).sentences.groupBy("sentence_id").agg(F.min("text").alias("text"))
    found = E.label_errors(E.mean_scores(tested).checkpoint()).join(texts, "sentence_id", "left").select(
        "sentence_id", "true_label", "text", "suggested_label", "suggested_score", "own_score", "n_tests").checkpoint()
    write_csv(found.select("text").where("text is not null").distinct(), os.path.join(out_dir, "posting"), sort_by=["text"])
    return found


def write_experiment(spark: SparkSession, data_dir: str, out_dir: str, settings: dict | None = None) -> dict[str, str]:
    """Write the long metrics table partitioned by run and trial, with the settings as JSON beside it.

    Dynamic partition overwrite replaces a rerun (run, trial) instead of
    appending to it; other runs' partitions are left as they are.
    """
    metrics = os.path.join(out_dir, "metrics")
    write_parquet(experiment_store(spark, data_dir), metrics, partition_by=["run_id", "trial"], only_new=True)
    runs = _scores(spark, data_dir).select("run_id", "trial").distinct()
    settings_path = os.path.join(out_dir, "settings")
    write_json(runs.withColumn("settings", F.lit(json.dumps(settings or {}, sort_keys=True))), settings_path,
               partition_by=["run_id", "trial"], only_new=True)
    return {"metrics": metrics, "settings": settings_path}
