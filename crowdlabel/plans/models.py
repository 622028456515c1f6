"""Feature assembly, classifier and evaluation-loop jobs over a folder of tables.

Split and targets come from a stored model run (``model_scores``); features
are the sentence vector, TF-IDF weights fitted on training rows, or both.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crowdlabel.labels import STRESS_LABELS
from crowdlabel.operators import heads as H
from crowdlabel.operators.ensemble import KernelSvm, SoftVoteEnsemble
from crowdlabel.operators import evaluation as E
from crowdlabel.operators import model_selection as MS
from crowdlabel.operators import models as M
from crowdlabel.operators.text_model import DIM, TextClassifier, TextFeatures
from crowdlabel.plans.curation import consensus
from crowdlabel.plans.text import lemma_table, stop_list
from crowdlabel.session import checkpoint_dir
from crowdlabel.sources.sinks import write_json, write_parquet
from crowdlabel.sources.tables import Tables


def _vector_or_zeros(spark: SparkSession, data_dir: str) -> DataFrame:
    v = Tables(spark, data_dir).sentence_vectors.select(
        "sentence_id", F.transform("vector", lambda x: x.cast("double")).alias("vec"))
    return v


def _zeros_if_missing(col: str = "vec") -> F.Column:
    return F.coalesce(F.col(col), F.array_repeat(F.lit(0.0), DIM))


def run_rows(spark: SparkSession, data_dir: str, run_id: str = "soft-head", trial: int = 0) -> DataFrame:
    """Sentences of a stored run with split, true label (may be null) and vote weights."""
    ms = Tables(spark, data_dir).model_scores.filter((F.col("run_id") == run_id) & (F.col("trial") == trial))
    return ms.select("sentence_id", "split", "true_label", "target_weights")


def _documents(spark: SparkSession, data_dir: str, run_id: str = "soft-head", trial: int = 0) -> DataFrame:
    """A run's sentences with split, targets, text and vector (null if missing)."""
    t = Tables(spark, data_dir)
    return run_rows(spark, data_dir, run_id, trial).join(t.sentences.select("sentence_id", "text"), "sentence_id") \
        .join(t.sentence_vectors.select("sentence_id", "vector"), "sentence_id", "left")


def assemble_features(spark: SparkSession, data_dir: str, mode: str = "both", run_id: str = "soft-head",
                      trial: int = 0) -> DataFrame:
    """One feature array per run sentence: its vector ('embedding'), its TF-IDF weights in term order ('tfidf'), or both.

    The arrays are as wide as the vocabulary, for export; the classifiers keep the sparse vectors they are made from.
    """
    docs = _documents(spark, data_dir, run_id, trial)
    if mode == "embedding":
        vec = F.transform("vector", lambda x: x.cast("double"))
        return docs.select("sentence_id", "split", vec.alias("vec")).select("sentence_id", "split", _zeros_if_missing().alias("features"))
    features = TextFeatures.fit(docs.filter(F.col("split") == "train"), stop_list(spark, data_dir)).transform(docs)
    return features.select("sentence_id", "split", vector_to_array("tfidf" if mode == "tfidf" else "features").alias("features"))


def _cut(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder, so iterative fits reread it instead of its lineage."""
    checkpoint_dir(spark)
    return df.checkpoint()


def _for_passes(spark: SparkSession, df: DataFrame) -> DataFrame:
    """``df`` materialized for a fit of many passes, in partitions of equal size: most of a pass over a few sparse rows is task start-up."""
    rows = _cut(spark, df)
    return _cut(spark, rows.repartition(M.pass_partitions(rows)))


def _labelled(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Train and test rows with a true label: ``sentence_id``, ``label`` (its code) and sparse ``features``."""
    docs = _documents(spark, data_dir)
    rows = TextFeatures.fit(docs.filter(F.col("split") == "train"), stop_list(spark, data_dir)).transform(docs)
    return _labelled_rows(_for_passes(spark, rows.select("sentence_id", "split", "true_label", "features")))


def _labelled_rows(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    rows = rows.filter(F.col("true_label").isNotNull()).withColumn("label", M.label_index(F.col("true_label")))
    return rows.filter(F.col("split") == "train"), rows.filter(F.col("split") == "test")


def _predictions(df: DataFrame) -> DataFrame:
    return df.select("sentence_id", M.argmax_label(F.col("scores")).alias("predicted_label"), "scores")


def linear_svm_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-versus-rest linear SVM on vector + TF-IDF features; decision values and predicted label per test row."""
    train, test = _labelled(spark, data_dir)
    return _predictions(M.linear_svm(train, test))


def kernel_svm_classifier(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Class-balanced RBF-kernel SVM with probability outputs on test rows."""
    train, test = _labelled(spark, data_dir)
    return _predictions(KernelSvm.fit(spark, train, seed).scores(spark, test))


def random_forest_classifier(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Class-balanced random forest with class probabilities on test rows."""
    train, test = _labelled(spark, data_dir)
    return _predictions(M.forest_scores(M.fit_forest(train, seed), test))


def boosted_stumps_classifier(spark: SparkSession, data_dir: str, rounds: int = 100) -> DataFrame:
    """Per-label boosted depth-one trees (learning rate 1) with per-label probabilities on test rows."""
    train, test = _labelled(spark, data_dir)
    return _predictions(M.boosted_scores(M.fit_boosted(train, rounds), test))


def soft_vote_ensemble(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Mean probability of the kernel SVM, forest and boosted models; the most probable label."""
    train, test = _labelled(spark, data_dir)
    return _predictions(SoftVoteEnsemble.fit(spark, train, seed).scores(spark, test))


def _fit_classical(spark: SparkSession, docs: DataFrame, data_dir: str, seed: int) -> TextClassifier:
    """Features of the cleaned text and the soft-vote ensemble, both fitted on the training rows of ``docs``."""
    features = TextFeatures.fit(docs.filter(F.col("split") == "train"), stop_list(spark, data_dir), stop_list(spark, data_dir, ["core"]),
                                lemma_table(spark, data_dir))
    train, _ = _labelled_rows(_for_passes(spark, features.transform(docs.filter(F.col("split") == "train"))))
    return TextClassifier(features, SoftVoteEnsemble.fit(spark, train, seed))


def classical_text_classifier(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              seed: int = 0) -> DataFrame:
    """Whole classical job: cleaned text, TF-IDF (fitted on train rows) + vector features, soft-vote ensemble.

    The fitted model is saved whole under ``out_dir/model``; test rows are
    scored from their raw text by the reloaded copy. Per-row predictions, the
    confusion matrix and the report are written under ``out_dir``; the report
    is returned.
    """
    out_dir = out_dir or os.path.join(checkpoint_dir(spark), f"classical-{uuid.uuid4().hex}")
    docs = _cut(spark, _documents(spark, data_dir))
    _fit_classical(spark, docs, data_dir, seed).save(spark, os.path.join(out_dir, "model"))
    test = docs.filter((F.col("split") == "test") & F.col("true_label").isNotNull())
    scores = TextClassifier.load(spark, os.path.join(out_dir, "model")).scores(spark, test)
    scored = _predictions(scores).join(test.select("sentence_id", "true_label"), "sentence_id") \
        .select(F.lit("classical").alias("run_id"), F.lit(0).alias("trial"), "sentence_id", "true_label",
                "predicted_label", "scores")
    scored.write.mode("overwrite").parquet(os.path.join(out_dir, "predictions"))
    scored = spark.read.parquet(os.path.join(out_dir, "predictions"))
    E.confusion(scored).write.mode("overwrite").parquet(os.path.join(out_dir, "confusion"))
    report = E.classification_report(scored)
    report.write.mode("overwrite").parquet(os.path.join(out_dir, "report"))
    return spark.read.parquet(os.path.join(out_dir, "report"))


def classical_model_reload(spark: SparkSession, data_dir: str, model_path: str | None = None, seed: int = 0) -> DataFrame:
    """Test predictions of the classical model after saving and loading it, beside those before; ``is_same`` tells if they agree.

    The loaded copy gets raw sentences and vectors only, so a word list, weight or model that was not saved would show.
    """
    path = model_path or os.path.join(checkpoint_dir(spark), "models", f"classical-{uuid.uuid4().hex}")
    docs = _cut(spark, _documents(spark, data_dir))
    test = docs.filter((F.col("split") == "test") & F.col("true_label").isNotNull()).select("sentence_id", "text", "vector")
    model = _fit_classical(spark, docs, data_dir, seed)
    before = _cut(spark, _predictions(model.scores(spark, test)))
    model.save(spark, path)
    after = _predictions(TextClassifier.load(spark, path).scores(spark, test))
    both = after.join(before.select("sentence_id", F.col("predicted_label").alias("memory_label"), F.col("scores").alias("memory_scores")), "sentence_id")
    near = F.forall(F.zip_with("scores", "memory_scores", lambda x, y: F.abs(x - y) <= 1e-9), lambda same: same)
    return both.withColumn("is_same", (near & (F.col("predicted_label") == F.col("memory_label"))).cast("int"))


# ----------------------------------------------------------------- vector heads


def _vector_rows(spark: SparkSession, data_dir: str, run_id: str = "soft-head", trial: int = 0) -> DataFrame:
    rows = run_rows(spark, data_dir, run_id, trial).join(_vector_or_zeros(spark, data_dir), "sentence_id", "left")
    return _cut(spark, rows.withColumn("features_arr", _zeros_if_missing()))


def _one_hot_targets(label_col: str = "true_label") -> F.Column:
    return F.transform(F.array(*[F.lit(x) for x in STRESS_LABELS]),
                       lambda lab: F.when(F.col(label_col) == lab, 1.0).otherwise(0.0))


def single_label_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Independent sigmoid per label on the one-hot winner over sentence vectors; test scores."""
    rows = _vector_rows(spark, data_dir).filter(F.col("true_label").isNotNull()).withColumn("y", _one_hot_targets())
    model = M.fit_label_sigmoids(rows.filter(F.col("split") == "train"), "y", DIM)
    test = rows.filter(F.col("split") == "test").withColumn("scores", M.sigmoid_scores(model, DIM))
    return _predictions(test)


def soft_label_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-label sigmoids fitted to fractional vote weights; test scores."""
    rows = _vector_rows(spark, data_dir)
    model = M.fit_label_sigmoids(rows.filter(F.col("split") == "train"), "target_weights", DIM)
    test = rows.filter(F.col("split") == "test").withColumn("scores", M.sigmoid_scores(model, DIM))
    return _predictions(test)


def covid_flag_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-class softmax model of the consensus COVID flag from sentence vectors (class-balanced)."""
    rows = _vector_rows(spark, data_dir).join(
        consensus(spark, data_dir).select("sentence_id", F.col("is_covid").cast("double").alias("label")),
        "sentence_id").filter(F.col("label").isNotNull())
    # Class sizes, fit and scores read the rows again, so the consensus is stored with them.
    rows = _cut(spark, rows.select("sentence_id", "split", "label", array_to_vector("features_arr").alias("features")))
    train = M.balanced_weights(rows.filter(F.col("split") == "train"))
    lr = LogisticRegression(family="multinomial", weightCol="weight", maxIter=200, regParam=1e-4,
                            probabilityCol="_p", rawPredictionCol="_r", predictionCol="_pr")
    model = lr.fit(train)
    out = model.transform(rows.filter(F.col("split") == "test"))
    p = vector_to_array("_p")
    return out.select("sentence_id", F.get(p, 1).alias("p_covid"),
                      F.when(F.get(p, 1) >= 0.5, 1).otherwise(0).alias("predicted"))


def model_round_trip(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Fit the single-label head, save it, reload it and score every sentence with a vector.

    The reloaded coefficients are checked against the fitted ones before
    scoring, so the batch scores are those of the in-memory model.
    """
    rows = _vector_rows(spark, data_dir).filter(F.col("true_label").isNotNull()).withColumn("y", _one_hot_targets())
    model = M.fit_label_sigmoids(rows.filter(F.col("split") == "train"), "y", DIM)
    path = model_path or os.path.join(checkpoint_dir(spark), "models", f"single-label-head-{uuid.uuid4().hex}")
    model.write().overwrite().save(path)
    loaded = LogisticRegressionModel.load(path)
    if list(loaded.coefficients.toArray()) != list(model.coefficients.toArray()):
        raise RuntimeError(f"reloaded model at {path} differs from the fitted one")
    vecs = Tables(spark, data_dir).sentence_vectors.filter(F.col("vector").isNotNull()).select(
        "sentence_id", F.transform("vector", lambda x: x.cast("double")).alias("features_arr"))
    scored = vecs.withColumn("scores", M.sigmoid_scores(loaded, DIM))
    return _predictions(scored)


# ----------------------------------------------------------------- repeated evaluation


def _consensus_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    c = consensus(spark, data_dir).select("sentence_id", "top_label", "weights")
    v = Tables(spark, data_dir).sentence_vectors.filter(F.col("vector").isNotNull()).select(
        "sentence_id", F.transform("vector", lambda x: x.cast("double")).alias("features_arr"))
    weights = F.transform(F.array(*[F.lit(x) for x in STRESS_LABELS]),
                          lambda lab: F.coalesce(F.try_element_at(F.col("weights"), lab), F.lit(0.0)))
    return c.join(v, "sentence_id").select("sentence_id", "top_label", "features_arr", weights.alias("target_weights"))


def holdout_rows(spark: SparkSession, data_dir: str, trials: int, p: float = 0.2) -> DataFrame:
    """Consensus sentences with a vector and the trials that hold them out, checkpointed once for all trials.

    Splits of all trials come from one ranking pass (stratified by label,
    rule floor_plus_one, seed = trial), the same splits as one stratified
    split per trial.
    """
    return _cut(spark, H.held_out_trials(_cut(spark, _consensus_vectors(spark, data_dir)), trials, p))


def _write_trials(spark: SparkSession, table: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Write a table partitioned by trial under ``out_dir`` and return the rows read back, in the table's column order."""
    path = os.path.join(out_dir, name)
    write_parquet(table, path, partition_by=["trial"])
    return spark.read.schema(table.schema).parquet(path).select(table.columns)


def _write_settings(spark: SparkSession, out_dir: str, **settings) -> None:
    write_json(spark.createDataFrame([(experiment_settings(**settings),)], "settings string"), os.path.join(out_dir, "settings"))


def repeated_holdout_evaluation(spark: SparkSession, data_dir: str, trials: int = 20,
                                out_dir: str | None = None) -> DataFrame:
    """Twenty seeded stratified splits, each fitting the single-label head; per-class report per trial.

    All trials' heads are fitted together (``operators.heads``): a few passes
    over the rows instead of one iterative fit per trial. ``scores``,
    ``metrics`` (both by trial) and ``settings`` are written under ``out_dir``.
    """
    out_dir = out_dir or os.path.join(checkpoint_dir(spark), f"holdout-{uuid.uuid4().hex}")
    rows = holdout_rows(spark, data_dir, trials).withColumn("targets", _one_hot_targets("top_label"))
    coef = H.fit_heads(spark, rows, trials, len(STRESS_LABELS), DIM)
    test = H.score_heads(spark, rows, coef, ("sentence_id", "top_label"))
    scored = test.select(F.lit("holdout").alias("run_id"), "trial", "sentence_id",
                         F.col("top_label").alias("true_label"), M.argmax_label(F.col("scores")).alias("predicted_label"),
                         "scores")
    back = _write_trials(spark, scored, out_dir, "scores")
    _write_settings(spark, out_dir, head="single-label", trials=trials, p=0.2, quota="floor_plus_one")
    return _write_trials(spark, E.classification_report(back), out_dir, "metrics")


def soft_label_holdout(spark: SparkSession, data_dir: str, trials: int = 20, out_dir: str | None = None) -> DataFrame:
    """Twenty seeded splits fitting the soft-label head; per-label AUC and the trial's mean cross-entropy.

    Writes the same three tables under ``out_dir`` as ``repeated_holdout_evaluation``.
    """
    out_dir = out_dir or os.path.join(checkpoint_dir(spark), f"soft-holdout-{uuid.uuid4().hex}")
    rows = holdout_rows(spark, data_dir, trials).withColumn("targets", F.col("target_weights"))
    coef = H.fit_heads(spark, rows, trials, len(STRESS_LABELS), DIM)
    test = H.score_heads(spark, rows, coef, ("sentence_id", "target_weights"))
    back = _write_trials(spark, test.select(F.lit("soft").alias("run_id"), "trial", "sentence_id", "scores", "target_weights"), out_dir, "scores")
    _write_settings(spark, out_dir, head="soft-label", trials=trials, p=0.2, quota="floor_plus_one")
    metrics = E.roc_auc(back, 1.0).join(E.soft_losses(back), ["run_id", "trial"]).select("trial", "label", "auc", "mean_bce")
    return _write_trials(spark, metrics, out_dir, "metrics")


def grid_search(spark: SparkSession, data_dir: str, folds: int = 5, seed: int = 0,
                kernels: Sequence[str] = ("linear", "rbf", "poly", "sigmoid"),
                cs: Sequence[float] = (1.0, 10.0, 100.0, 1000.0), gammas: Sequence[float] = (0.001, 0.0001)) -> DataFrame:
    """Five-fold cross-validated macro F1 of every (kernel, C, gamma) setting on a run's training rows.

    Folds are stratified by label and fixed by ``seed``; test rows are never
    read. Each setting is a one-versus-rest least-squares SVM on a kernel map
    against shared landmark rows (gamma is ignored by the linear kernel), so
    the whole grid costs two passes over the rows. ``best`` marks the highest
    mean F1, ties to the first setting in grid order.
    """
    train, _ = _labelled(spark, data_dir)
    rows = MS.stratified_folds(train.select("sentence_id", F.col("label").cast("int").alias("label"), "features"),
                               "label", "sentence_id", folds, seed)
    settings = [(k, float(c), float(g)) for k in kernels for c in cs for g in gammas]
    scores = MS.grid_scores(spark, rows, settings, len(STRESS_LABELS), folds, seed=seed)
    # The grid is a short list of settings: one ordering over it picks the best.
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("mean_f1").desc(), F.col("setting"))
    return scores.withColumn("best", (F.row_number().over(order) == 1).cast("int")) \
        .select("kernel", "c", "gamma", "mean_f1", "best")


def experiment_settings(**kw) -> str:
    return json.dumps(kw, sort_keys=True)
