"""Classifiers over sentence features, built on MLlib estimators.

Labels are integer codes (position in the label list). Per-label sigmoid
heads are fitted as one MLlib ``LogisticRegression`` over block-diagonal
features: label j's copy of a row carries the row's features in block j and
zeros elsewhere, with a per-block constant instead of a shared intercept.
The loss is then a sum of independent per-label losses, so one distributed
fit gives the same optimum as nine separate fits. Fractional targets (vote
weights) enter as a positive copy with weight w and a negative copy with
weight 1 - w.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import (LinearSVC, LogisticRegression, LogisticRegressionModel, OneVsRest, OneVsRestModel,
                                       RandomForestClassificationModel, RandomForestClassifier)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdlabel.labels import STRESS_LABELS
from crowdlabel.operators.stumps import BoostedStumps


FIT_TASK_ROWS = 5_000


def pass_partitions(rows: DataFrame) -> int:
    """How many tasks each of hundreds of short passes gets: from a dozen on their number grows slowly, as every task sends sums as wide as the features."""
    n = rows.count()
    return min(1 + n // FIT_TASK_ROWS, 12 + n // 200_000)


def label_index(col: Column, labels: Sequence[str] = STRESS_LABELS) -> Column:
    return (F.array_position(F.array(*[F.lit(x) for x in labels]), col) - 1).cast("double")


def argmax_label(scores: Column, labels: Sequence[str] = STRESS_LABELS) -> Column:
    """Label of the highest score; ties go to the lowest code."""
    return F.get(F.array(*[F.lit(x) for x in labels]), F.array_position(scores, F.array_max(scores)).cast("int") - 1)


def balanced_weights(df: DataFrame, label_col: str = "label", out: str = "weight") -> DataFrame:
    """Row weight N / (C * class size), computed on the small per-class count table."""
    sizes = df.groupBy(label_col).agg(F.count(F.lit(1)).alias("_size"))
    everything = Window.partitionBy(F.lit(0))
    sizes = sizes.withColumn("_n", F.sum("_size").over(everything)).withColumn("_c", F.count(F.lit(1)).over(everything))
    return df.join(sizes, label_col).withColumn(out, F.col("_n") / (F.col("_c") * F.col("_size"))) \
        .drop("_size", "_n", "_c")


def softmax(x: Column) -> Column:
    m = F.array_max(x)
    e = F.transform(x, lambda v: F.exp(v - m))
    s = F.aggregate(e, F.lit(0.0), lambda a, v: a + v)
    return F.transform(e, lambda v: v / s)


def fit_each_label(train: DataFrame, classifier) -> OneVsRestModel:
    """One-versus-rest fit, all labels at once."""
    # OneVsRestModel reads each sub-model's raw column under its own column
    # name, so both keep Spark's default names.
    return OneVsRest(classifier=classifier, featuresCol="features", labelCol="label", parallelism=len(STRESS_LABELS)).fit(train)


def margins(model: OneVsRestModel, df: DataFrame, n_labels: int = len(STRESS_LABELS)) -> DataFrame:
    """``df`` with ``margins``, the raw score of each label; labels after the last one seen in training get minus infinity."""
    out = model.transform(df).withColumn("_m", vector_to_array("rawPrediction"))
    pad = F.array_repeat(F.lit(float("-inf")), F.lit(n_labels) - F.size("_m"))
    return out.withColumn("margins", F.concat("_m", pad)).drop("rawPrediction", "prediction", "_m")


def linear_svm(train: DataFrame, test: DataFrame) -> DataFrame:
    """One-versus-rest linear SVM; scores are the per-label decision values."""
    return margins(fit_each_label(train, LinearSVC(maxIter=100, regParam=0.001)), test).withColumn("scores", F.col("margins"))


def fit_forest(train: DataFrame, seed: int = 0, n_trees: int = 100, max_depth: int = 10) -> RandomForestClassificationModel:
    """Class-balanced random forest, the same one for the same rows under any partitioning."""
    rf = RandomForestClassifier(featuresCol="features", labelCol="label", weightCol="weight", numTrees=n_trees,
                                maxDepth=max_depth, seed=seed, probabilityCol="_p", rawPredictionCol="_r",
                                predictionCol="_pr")
    # Trees draw their rows by partition and position, so both are fixed before the fit.
    content = F.xxhash64(F.unwrap_udt("features"), "label")
    rows = balanced_weights(train).repartition(pass_partitions(train), content)
    return rf.fit(rows.sortWithinPartitions(content))


def forest_scores(model: RandomForestClassificationModel, df: DataFrame) -> DataFrame:
    """``df`` with ``scores``, the forest's class probabilities."""
    out = model.transform(df).withColumn("_pa", vector_to_array("_p"))
    pad = F.array_repeat(F.lit(0.0), F.lit(len(STRESS_LABELS)) - F.size("_pa"))
    return out.withColumn("scores", F.concat("_pa", pad)).drop("_p", "_r", "_pr", "_pa")


def fit_boosted(train: DataFrame, rounds: int = 100, step: float = 1.0, seed: int = 0) -> BoostedStumps:
    """Per label, gradient-boosted depth-one trees."""
    return BoostedStumps.fit(train, pass_partitions(train), rounds, step, seed)


def boosted_scores(model: BoostedStumps, df: DataFrame) -> DataFrame:
    """``df`` with ``scores``, the per-label probabilities sigmoid(2 F(x)); labels after the last one seen in training get 0."""
    out = df.withColumn("margins", model.margins())
    seen = F.transform("margins", lambda m: 1 / (1 + F.exp(-2 * m)))
    return out.withColumn("scores", F.concat(seen, F.array_repeat(F.lit(0.0), len(STRESS_LABELS) - model.n_labels)))


# ----------------------------------------------------------------- per-label sigmoid heads


def _block_rows(df: DataFrame, n_labels: int, dim: int, targets: str) -> DataFrame:
    """Label copies of each row: features in block j (plus a block constant), target y, weight."""
    width = n_labels * (dim + 1)
    j = F.col("_j")

    def block(x):
        return F.transform(F.sequence(F.lit(0), F.lit(width - 1)), lambda i: F.when(
            F.floor(i / (dim + 1)) == j,
            F.when(i % (dim + 1) == dim, F.lit(1.0)).otherwise(F.get(x, (i % (dim + 1)).cast("int")))
        ).otherwise(F.lit(0.0)))

    rows = df.select("features_arr", targets, F.explode(F.sequence(F.lit(0), F.lit(n_labels - 1))).alias("_j"))
    rows = rows.withColumn("_w", F.get(F.col(targets), F.col("_j")).cast("double"))
    both = rows.select("*", F.explode(F.array(F.lit(1.0), F.lit(0.0))).alias("label"))
    both = both.withColumn("weight", F.when(F.col("label") == 1.0, F.col("_w")).otherwise(1 - F.col("_w"))) \
        .filter(F.col("weight") > 0)
    return both.select(array_to_vector(block(F.col("features_arr"))).alias("features"), "label", "weight")


def fit_label_sigmoids(train: DataFrame, targets: str, dim: int, n_labels: int = len(STRESS_LABELS),
                       reg: float = 1e-4, max_iter: int = 100) -> LogisticRegressionModel:
    """One logistic model over block-diagonal label copies; ``targets`` holds n_labels values in [0, 1]."""
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", fitIntercept=False,
                            regParam=reg, maxIter=max_iter, standardization=False, family="binomial")
    return lr.fit(_block_rows(train, n_labels, dim, targets))


def sigmoid_scores(model: LogisticRegressionModel, dim: int, n_labels: int = len(STRESS_LABELS),
                   features: str = "features_arr") -> Column:
    """Per-label sigmoid outputs of a block model, as built-in array expressions over the features."""
    coef = np.array(model.coefficients.toArray()).reshape(n_labels, dim + 1)
    outs = []
    for j in range(n_labels):
        w = F.array(*[F.lit(float(v)) for v in coef[j, :dim]])
        z = F.aggregate(F.zip_with(F.col(features), w, lambda x, y: x * y), F.lit(float(coef[j, dim])),
                        lambda a, v: a + v)
        outs.append(1 / (1 + F.exp(-z)))
    return F.array(*outs)
