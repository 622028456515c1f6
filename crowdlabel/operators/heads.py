"""Many small logistic heads fitted together: every trial and label of a repeated evaluation in shared passes.

A head is a logistic model of one label's target (a 0/1 winner or a
fractional vote weight) on a row's fixed vector plus a constant, fitted by
minimizing (1 / (L n)) sum_i cross_entropy(sigmoid(x_i b), y_i) + (reg / 2) |b|^2
over the n training rows of its trial (L labels): the same objective as one
logistic fit over block-diagonal label copies. Newton's method needs, per
head, the gradient and the Hessian sums, which one ``mapInPandas`` pass
computes for all heads at once: a head's Hessian is a weighted sum of the
products of a row's values, so one matrix product of these products with all
heads' weights gives every Hessian. The sums are tree-summed and each head's
small system is solved on the driver (heads x (dim + 1)^2 numbers, not rows).
A few passes replace thousands of iteration jobs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdlabel.functions.hashing import HASH_BITS, seeded_hash
from crowdlabel.operators import sampling as S
from crowdlabel.operators.model_selection import SUMS_SCHEMA, tree_sum

CHUNK_ROWS = 2_000  # rows whose products of values are held at once


def held_out_trials(base: DataFrame, trials: int, p: float, label: str = "top_label",
                    id_col: str = "sentence_id") -> DataFrame:
    """``base`` with ``held_out``, the trials that test on the row; all others train on it.

    Per (trial, label) the floor(n p) + 1 rows of smallest seeded hash (salt
    'split:<trial>') are test, as a stratified split with seed = trial marks
    them. Only ids and labels are ranked for each trial; the rows themselves
    are kept once.
    """
    t = base.select(id_col, label, F.explode(F.sequence(F.lit(0), F.lit(int(trials) - 1))).alias("trial"))
    h = seeded_hash(F.concat(F.lit("split:"), F.col("trial").cast("string")), F.col(id_col))
    ranked = S.ranked_by_key(t, ["trial", label], h, F.shiftright(h, HASH_BITS - S.BUCKET_BITS), id_col)
    tests = ranked.filter(F.col("rank") <= S.quota_floor_plus_one(F.col("stratum_size"), p)) \
        .groupBy(id_col).agg(F.sort_array(F.collect_set("trial")).alias("held_out"))
    return base.join(tests, id_col, "left").withColumn("held_out", F.coalesce("held_out", F.array().cast("array<int>")))


def _held_out(pdf: pd.DataFrame, trials: int) -> np.ndarray:
    """Which rows (first axis) each trial tests on."""
    out = np.zeros((len(pdf), trials), bool)
    for i, found in enumerate(pdf["held_out"]):
        out[i, found] = True
    return out


def _design(pdf: pd.DataFrame) -> np.ndarray:
    x = np.stack(pdf["features_arr"].to_numpy()).astype(np.float64)
    return np.hstack([x, np.ones((x.shape[0], 1))])


def fit_heads(spark: SparkSession, rows: DataFrame, trials: int, n_labels: int, dim: int, reg: float = 1e-4,
              max_iter: int = 30, tol: float = 1e-10) -> dict[int, np.ndarray]:
    """Per trial, a (dim + 1) x n_labels coefficient matrix fitted by Newton's method to the rows it doesn't hold out.

    ``rows`` holds ``features_arr`` (dim values), ``targets`` (n_labels values in [0, 1]) and ``held_out``.
    """
    everything = rows.count()
    tests = {r["trial"]: r["n"] for r in rows.select(F.explode("held_out").alias("trial")).groupBy("trial").agg(F.count(F.lit(1)).alias("n")).collect()}
    counts = {t: everything - tests.get(t, 0) for t in range(trials) if everything > tests.get(t, 0)}
    m = dim + 1
    coef = {t: np.zeros((m, n_labels)) for t in counts}
    # The Hessians are symmetric: each pair of values counts once.
    first, second = np.triu_indices(m)
    rows = rows.select("features_arr", "targets", "held_out")
    for _ in range(max_iter if coef else 0):
        block = spark.sparkContext.broadcast(coef)

        def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            fitted = list(block.value)
            b = np.hstack([block.value[t] for t in fitted])
            hess, grad = np.zeros((len(first), b.shape[1])), np.zeros(b.shape)
            for pdf in batches:
                for a in range(0, len(pdf), CHUNK_ROWS):
                    part = pdf.iloc[a:a + CHUNK_ROWS]
                    x, y = _design(part), np.stack(part["targets"].to_numpy()).astype(np.float64)
                    used = np.repeat(~_held_out(part, trials)[:, fitted], n_labels, axis=1)
                    prob = 1.0 / (1.0 + np.exp(-(x @ b)))
                    grad += x.T @ ((prob - np.tile(y, len(fitted))) * used)
                    hess += (x[:, first] * x[:, second]).T @ (prob * (1 - prob) * used)
            by_trial = [(s.T.reshape(len(fitted), -1)) for s in (hess, grad)]
            yield pd.DataFrame({"map": fitted, "fold": 0, "zz": list(by_trial[0]), "zy": list(by_trial[1])})

        totals = tree_sum(rows.mapInPandas(sums, SUMS_SCHEMA)).collect()
        block.unpersist()
        step = 0.0
        new = {t: c.copy() for t, c in coef.items()}
        for r in totals:
            t = r["map"]
            scale = 1.0 / (n_labels * counts[t])
            for j, (pairs, grad) in enumerate(zip(np.reshape(r["zz"], (n_labels, -1)), np.reshape(r["zy"], (n_labels, m)))):
                beta = coef[t][:, j]
                h = np.zeros((m, m))
                h[first, second] = h[second, first] = pairs * scale
                delta = np.linalg.solve(h + reg * np.eye(m), grad * scale + reg * beta)
                new[t][:, j] = beta - delta
                step = max(step, float(np.max(np.abs(delta))))
        coef = new
        if step < tol:
            break
    return coef


def score_heads(spark: SparkSession, rows: DataFrame, coef: dict[int, np.ndarray], keep: tuple[str, ...]) -> DataFrame:
    """``trial``, the ``keep`` columns and ``scores`` (sigmoid outputs per label), a row for each trial that holds a row out."""
    block = spark.sparkContext.broadcast(coef)
    in_types = dict(rows.dtypes)
    out_schema = "trial int, " + ", ".join(f"`{c}` {in_types[c]}" for c in keep) + ", scores array<double>"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        b = block.value
        for pdf in batches:
            if pdf.empty:
                continue
            design, tests = _design(pdf), _held_out(pdf, max(b, default=-1) + 1)
            for t in b:
                out = pdf.loc[tests[:, t], list(keep)]
                out.insert(0, "trial", t)
                out["scores"] = list(1.0 / (1.0 + np.exp(-(design[tests[:, t]] @ b[t]))))
                yield out

    return rows.filter(F.size("held_out") > 0).select(*keep, "features_arr", "held_out").mapInPandas(run, out_schema)
