"""Boosted depth-one trees, fitted for all labels in shared passes over sparse rows.

A label's model is a sum of stumps that tell it from the other labels, fitted by gradient boosting on the log loss
2 log(1 + exp(-2 y F)) with y = 1 or -1 (Friedman 2001): the first stump fits y, each later one the residuals
4 y / (1 + exp(2 y F)). Rows are stored in blocks, as the bins of their stored values. A pass adds up the residuals by bin in every task,
the best split of each block of features is found where those sums meet, and only the splits reach the driver. So a pass costs as
much as the stored values, whatever the size of the vocabulary, and nothing has to be kept for a row between passes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdlabel.functions.hashing import seeded_hash
from crowdlabel.functions.sparse import CHUNK, SparseRows, vector_values
from crowdlabel.session import checkpoint_dir

MAX_BINS = 32
THRESHOLD_ROWS = 10_000  # thresholds are placed by so many rows; all rows count in the choice among them
BLOCK = 512  # features whose splits are compared in one task
BLOCKS_SCHEMA = "labels binary, sizes binary, bins binary"  # a batch of rows: their labels, numbers of stored values, and those values' bins
NEAR = 1 + 1e-9  # gains that differ by less are ties, which go to the first feature and threshold
STUMPS_SCHEMA = "label int, round int, feature int, threshold double, below double, above double"


def thresholds(values: np.ndarray, n: int, max_bins: int = MAX_BINS) -> list[float]:
    """Midpoints between a feature's values that part ``n`` rows as evenly as they can; rows without one of ``values`` are zero."""
    distinct, counts = np.unique(np.concatenate([values, np.zeros(n - len(values))]), return_counts=True)
    middle = (distinct[:-1] + distinct[1:]) / 2
    if len(middle) < max_bins:
        return middle.tolist()
    stride, below, out = n / max_bins, np.cumsum(counts).tolist(), []
    for i, m in enumerate(middle.tolist()):
        target = stride * (len(out) + 1)
        if abs(below[i] - target) < abs(below[i + 1] - target):
            out.append(m)
    return out


class Bins:
    """Numbers the ranges between each feature's thresholds, ``width`` numbers a feature; a value equal to a threshold is below it."""

    def __init__(self, cuts: Sequence[Sequence[float]]):
        self.width = 1 + max([1, *map(len, cuts)])
        self.cuts = np.full((len(cuts), self.width - 1), np.inf)
        for row, found in zip(self.cuts, cuts):
            row[:len(found)] = found
        self.zero = (self.cuts < 0).sum(axis=1)

    def find(self, at: np.ndarray, values: np.ndarray) -> np.ndarray:
        out = at * self.width
        for a in range(0, len(at), CHUNK):
            part = slice(a, a + CHUNK)
            out[part] += (values[part, None] > self.cuts[at[part]]).sum(axis=1)
        return out

    def tables(self, stumps: Sequence[tuple], n_labels: int) -> tuple[np.ndarray, np.ndarray]:
        """Each label's sum of stumps for a row of zeros, and what a value in each bin adds to it.

        ``stumps`` holds label, feature, number of the threshold, and the values below and above it.
        """
        table = np.zeros((n_labels, *self.cuts.shape[:1], self.width))
        for label, feature, cut, below, above in stumps:
            table[label, feature, :cut + 1] += below
            table[label, feature, cut + 1:] += above
        zero = table[:, np.arange(len(self.zero)), self.zero]
        return zero.sum(axis=1), (table - zero[:, :, None]).reshape(n_labels, -1)


def _margins(base: np.ndarray, table: np.ndarray, row: np.ndarray, bins: np.ndarray, n: int) -> np.ndarray:
    """Per label (first axis), the sum of its stumps on each of ``n`` rows, whose stored values are in ``bins``."""
    return np.stack([b + np.bincount(row, t.take(bins), n) for b, t in zip(base, table)])


def _fit_bins(train: DataFrame, seed: int) -> Bins:
    width = train.select("features").first()["features"].size
    order = seeded_hash(f"thresholds:{seed}", F.col("sentence_id")).alias("_r")
    some = train.select(*vector_values("features"), order, "sentence_id").orderBy("_r", "sentence_id").limit(THRESHOLD_ROWS).toPandas()
    rows = SparseRows(some)
    order = np.argsort(rows.at, kind="stable")
    by_feature = np.split(rows.values[order], np.searchsorted(rows.at[order], np.arange(1, width)))
    return Bins([thresholds(v, len(some), min(MAX_BINS, len(some))) for v in by_feature])


def _best_splits(sums: np.ndarray, overall: np.ndarray, zero: np.ndarray) -> Iterator[tuple[int, float, int, int, float, float]]:
    """Per label its number, the best split's gain, feature and threshold number, and the mean residual below and above.

    ``sums`` has the residuals by label, feature and bin, and last the rows; ``overall`` has the same of all rows.
    """
    sums[:, np.arange(len(zero)), zero] += overall[:, None] - sums.sum(axis=2)
    below = sums.cumsum(axis=2)[:, :, :-1]
    n_below, n = np.round(below[-1]), overall[-1]
    parts = (n_below > 0) & (n_below < n)
    n_below = np.where(parts, n_below, 1)
    n_above = np.where(parts, n - n_below, 1)
    for label, (s, total) in enumerate(zip(below[:-1], overall[:-1])):
        gain = np.where(parts, s ** 2 / n_below + (total - s) ** 2 / n_above - total ** 2 / n, 0)
        i = np.unravel_index(np.argmax(gain * NEAR >= gain.max()), gain.shape)
        means = (s[i] / n_below[i], (total - s[i]) / n_above[i]) if gain[i] > 0 else (total / n, total / n)
        yield label, float(gain[i]), int(i[0]), int(i[1]), *map(float, means)


class BoostedStumps:
    """Per label, a sum of depth-one trees; ``stumps`` has the rows of ``STUMPS_SCHEMA``."""

    def __init__(self, stumps: Sequence[tuple]):
        self.stumps = sorted(tuple(s) for s in stumps)
        self.n_labels = 1 + self.stumps[-1][0]

    @classmethod
    def fit(cls, train: DataFrame, partitions: int, rounds: int = 100, step: float = 1.0, seed: int = 0) -> BoostedStumps:
        """``train`` holds ``sentence_id``, ``label`` (from 0) and the vector ``features``; passes run in ``partitions`` tasks."""
        spark = train.sparkSession
        checkpoint_dir(spark)
        n_labels = 1 + int(train.agg(F.max("label")).first()[0])
        layout = spark.sparkContext.broadcast(_fit_bins(train, seed))

        def to_bins(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for pdf in batches:
                rows = SparseRows(pdf)
                found = layout.value.find(rows.at, rows.values)
                yield pd.DataFrame({k: [np.asarray(v, np.int32).tobytes()] for k, v in (("labels", pdf["label"]), ("sizes", rows.sizes), ("bins", found))})

        rows = train.select(*vector_values("features"), "label").repartition(partitions) \
            .mapInPandas(to_bins, BLOCKS_SCHEMA).checkpoint()
        chosen, stumps = [], []
        for number in range(rounds):
            best = {}
            for r in sorted(_round(rows, layout, chosen, n_labels).collect()):
                if r.label not in best or r.gain > best[r.label].gain * NEAR:
                    best[r.label] = r
            for label, r in best.items():
                below, above = (x * (step if number else 1.0) for x in (r.below, r.above))
                chosen.append((label, r.feature, r.cut, below, above))
                stumps.append((label, number, r.feature, float(layout.value.cuts[r.feature, r.cut]), below, above))
        return cls(stumps)

    def margins(self, features: str = "features") -> Column:
        """The labels' sums of stumps on a vector column."""
        cuts = [set() for _ in range(1 + max(s[2] for s in self.stumps))]
        for s in self.stumps:
            cuts[s[2]].add(s[3])
        cuts = [sorted(c) for c in cuts]
        bins = Bins(cuts)
        tables = bins.tables([(s[0], s[2], cuts[s[2]].index(s[3]), *s[4:]) for s in self.stumps], self.n_labels)
        model = SparkSession.active().sparkContext.broadcast((bins, *tables))

        def run(at: pd.Series, values: pd.Series) -> pd.Series:
            found, base, table = model.value
            rows = SparseRows(pd.DataFrame({"at": at, "values": values}))
            row, known = np.repeat(np.arange(len(at)), rows.sizes), rows.at < len(found.cuts)
            return pd.Series(list(_margins(base, table, row[known], found.find(rows.at[known], rows.values[known]), len(at)).T))

        return F.pandas_udf(run, "array<double>")(*vector_values(features))

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame(self.stumps, STUMPS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedStumps:
        return cls(spark.read.schema(STUMPS_SCHEMA).parquet(path).collect())


def _integers(stored: bytes) -> np.ndarray:
    # In NumPy's own width for positions, which it would otherwise convert them to for every label.
    return np.frombuffer(stored, np.int32).astype(np.intp)


def _round(rows: DataFrame, layout, chosen: Sequence[tuple], n_labels: int) -> DataFrame:
    """The best next split of each label and block of features, after the stumps ``chosen`` so far."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = layout.value
        base, table = found.tables(chosen, n_labels)
        total, overall = np.zeros((n_labels + 1, table.shape[1])), np.zeros(n_labels + 1)
        for labels, sizes, bins in (map(_integers, block.values()) for batch in batches for block in batch.to_pylist()):
            n, row = len(labels), np.repeat(np.arange(len(labels)), sizes)
            y = np.where(labels == np.arange(n_labels)[:, None], 1.0, -1.0)
            if chosen:
                y = 4 * y / (1 + np.exp(np.minimum(2 * y * _margins(base, table, row, bins, n), 700)))
            for i, residuals in enumerate([*y, np.ones(n)]):
                total[i] += np.bincount(bins, np.repeat(residuals, sizes), total.shape[1])
                overall[i] += residuals.sum()
        if overall[-1]:
            parts = range(0, total.shape[1], BLOCK * found.width)
            yield pa.RecordBatch.from_pydict({
                "block": pa.array(range(len(parts)), pa.int32()), "overall": pa.array([overall] * len(parts), pa.list_(pa.float64())),
                "sums": pa.array([total[:, a:a + BLOCK * found.width].ravel() for a in parts], pa.list_(pa.float64()))})

    def best(pdf: pd.DataFrame) -> pd.DataFrame:
        # Added in the order of the tasks, so that the same rows give the same stumps.
        pdf, found, first = pdf.sort_values("task"), layout.value, int(pdf["block"].iloc[0]) * BLOCK
        splits = _best_splits(sum(pdf["sums"]).reshape(n_labels + 1, -1, found.width), sum(pdf["overall"]), found.zero[first:first + BLOCK])
        return pd.DataFrame([(label, first + feature, gain, cut, below, above) for label, gain, feature, cut, below, above in splits],
                            columns=["label", "feature", "gain", "cut", "below", "above"])

    partial = rows.mapInArrow(sums, "block int, overall array<double>, sums array<double>").withColumn("task", F.spark_partition_id())
    return partial.groupBy("block").applyInPandas(best, "label int, feature int, gain double, cut int, below double, above double")
