"""Select documents by an ordinal quality model: one score from hashed text, ordered thresholds between grades.

The model is a cumulative-link regression on graded ratings 0 to K: P(grade > k) = sigmoid(w . x - t_k) with weights
``w`` shared by all grades and thresholds t_0 < t_1 < ... It gives each text an expected grade and the probability that
its grade is high enough. Features are hashed words (present or not) and a few shares of the text: upper case, symbols,
digits, words that repeat the word before or any earlier one, and the words' length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from crowdlabel.llm.common import IS_WORD, _bytes_of, mix, read, slices, word_hashes

BITS = 18
RATED_SAMPLE = 8_000
STEPS = 1000
ADDED = 200
PENALTY = 1.6
TAIL = 0.8
SHARES = 6
_CODES = np.arange(256)
_UPPER = (_CODES >= 65) & (_CODES <= 90)
_DIGIT = (_CODES >= 48) & (_CODES <= 57)
_SYMBOL = np.isin(_CODES, np.frombuffer(b"!#$%&*+/<=>@[\\]^_`{|}~", np.uint8))


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed words of all texts, where each text's begin, and the shares, one row a text."""
    words, at = word_hashes(texts)
    data, byte_at = _bytes_of(texts)
    n, n_words = np.maximum(np.diff(byte_at), 1), np.maximum(np.diff(at), 1)
    share = lambda hit, at, n: np.diff(np.concatenate([[0], np.cumsum(hit)])[at]) / n
    repeats = np.concatenate([[False], words[1:] == words[:-1]])[:len(words)]
    shares = [share(table[data], byte_at, n) for table in (_UPPER, _DIGIT, _SYMBOL)]
    shares += [share(repeats, at, n_words), np.minimum(share(IS_WORD[data], byte_at, n_words) / 40, 1)]
    tokens, starts = [], [0]
    for a, b in zip(at, at[1:]):
        tokens.append(np.unique(words[a:b] >> np.uint64(64 - BITS)).astype(np.int32))
        starts.append(starts[-1] + len(tokens[-1]))
    shares.append((np.diff(at) - np.diff(starts)) / n_words)
    return np.concatenate(tokens), np.array(starts), np.minimum(np.stack(shares, axis=1) * 10, 3)


@dataclass
class OrdinalModel:
    weights: np.ndarray
    shares: np.ndarray
    thresholds: np.ndarray

    def tails(self, texts: pa.Array) -> np.ndarray:
        """P(grade > k) per text and threshold k."""
        tokens, at, shares = features(texts)
        score = np.diff(np.concatenate([[0], np.cumsum(self.weights[tokens], dtype=float)])[at]) + shares @ self.shares
        return _sigmoid(score[:, None] - self.thresholds)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit(texts: pa.Array, grades: np.ndarray, steps: int = STEPS, penalty: float = PENALTY) -> OrdinalModel:
    """Maximize the cumulative-link likelihood; the L1 ``penalty`` on the whole (not the mean) likelihood drops chance words.

    Words come in by the size of their gradient, ``ADDED`` at a time, and all weights are fitted again by ``steps``
    accelerated proximal steps at most, until no word is left that would get a weight.
    """
    tokens, at, shares = features(texts)
    n, k = len(grades), int(grades.max(initial=0))
    rows, each = np.repeat(np.arange(n), np.diff(at)), np.arange(n)
    tails = np.array([(grades > j).mean() for j in range(k)]).clip(1e-3, 1 - 1e-3)
    start = np.log(1 / tails - 1)
    # Weights of the shares, first threshold, gaps between thresholds.
    rest = np.concatenate([np.zeros(SHARES), start[:1], np.diff(start).clip(0.05)])
    weights, words = np.zeros(1 << BITS), np.zeros(0, int)

    def pulls(score: np.ndarray, gaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradient by each text's score and by the first threshold and the gaps."""
        cuts = np.concatenate([[-np.inf], np.cumsum(gaps), [np.inf]])
        above = np.where(np.isinf(cuts), np.where(cuts < 0, 1.0, 0.0), _sigmoid(score[:, None] - cuts))
        p, slope = np.maximum(above[each, grades] - above[each, grades + 1], 1e-12) * n, above * (1 - above)
        low, high = slope[each, grades] / p, slope[each, grades + 1] / p
        at_cut = np.bincount(grades, low, k + 2) - np.bincount(grades + 1, high, k + 2)
        return high - low, np.cumsum(at_cut[1:-1][::-1])[::-1]

    while True:
        place = np.full(1 << BITS, -1)
        place[words] = np.arange(len(words))
        hit = place[tokens] >= 0
        r, c, size = rows[hit], place[tokens[hit]], len(words)
        # A diagonal bound on the curvature gives each parameter its own step.
        load = np.bincount(r, minlength=n) + shares.sum(axis=1) + k
        step = 2 * n / np.concatenate([np.bincount(c, load[r], size), load @ shares + 1e-3 * n, np.full(k, load.sum())])
        shrink = np.concatenate([np.full(size, penalty / n), np.zeros(SHARES + k)])
        w = np.concatenate([weights[words], rest])
        y, t = w.copy(), 1.0
        for _ in range(steps):
            pull, cut = pulls(np.bincount(r, y[c], n) + shares @ y[size:size + SHARES], y[size + SHARES:])
            new = y - step * np.concatenate([np.bincount(c, pull[r], size), pull @ shares, cut])
            new = np.sign(new) * np.maximum(np.abs(new) - step * shrink, 0)
            new[size + SHARES + 1:] = new[size + SHARES + 1:].clip(0.05)
            if ((y - new) / step) @ (new - w) > 0:  # the momentum points uphill
                t = 1.0
            t, before = (1 + (1 + 4 * t * t) ** 0.5) / 2, t
            moved = np.abs(new - w).max()
            y, w = new + (before - 1) / t * (new - w), new
            y[size + SHARES + 1:] = y[size + SHARES + 1:].clip(0.05)
            if moved < 1e-3:
                break
        weights[words], rest = w[:size], w[size:]
        pull, _ = pulls(np.bincount(r, w[c], n) + shares @ rest[:SHARES], rest[SHARES:])
        gradient = np.abs(np.bincount(tokens, pull[rows], 1 << BITS))
        gradient[words] = 0
        new = np.argsort(-gradient, kind="stable")[:ADDED]
        new = new[gradient[new] > 1.01 * penalty / n]
        if not len(new):
            return OrdinalModel(weights.astype(np.float32), rest[:SHARES], np.cumsum(rest[SHARES:]))
        words = np.concatenate([words, new])


def train(docs: DataFrame, ratings: DataFrame, sample: int = RATED_SAMPLE) -> OrdinalModel | None:
    """Fit on ``sample`` rated documents at most, chosen by a hash of ``doc_id``; None if there is none.

    ``ratings`` has ``doc_id`` and an integer ``grade`` from 0; of repeated ratings the lowest counts.
    """
    rated = ratings.where("doc_id is not null and grade is not null").groupBy("doc_id").agg(F.min("grade").alias("grade"))
    chosen = rated.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)  # bounded, so it may be broadcast

    def fitted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches), pa.schema([("text", pa.string()), ("grade", pa.int32())]))
        if table.num_rows:
            model = fit(table["text"].combine_chunks(), table["grade"].to_numpy().astype(int))
            parts = model.weights, model.shares, model.thresholds
            yield pa.RecordBatch.from_arrays([pa.array([p.tobytes()]) for p in parts], ["weights", "shares", "thresholds"])

    # One row per id, however often it is repeated: the smallest text.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "grade").agg(F.min("text").alias("text"))
    rows = (texts.select("text", F.col("grade").cast("int")).orderBy(F.xxhash64("text"), "text")
            .coalesce(1).mapInArrow(fitted, "weights binary, shares binary, thresholds binary").collect())
    if not rows:
        return None
    return OrdinalModel(np.frombuffer(rows[0][0], np.float32), np.frombuffer(rows[0][1]), np.frombuffer(rows[0][2]))


def grade(docs: DataFrame, model: OrdinalModel | None, tail: float = TAIL) -> DataFrame:
    """``docs`` with ``expected_grade``, ``tail_probability`` of the highest grade, and ``kept``, whether it reaches ``tail``.

    A text without words (null, empty or blank) has grade and probability 0. Without a model, or with one that knows
    a single grade, the numbers are null and every row is kept. Columns of those names are replaced.
    """
    added = StructType.fromDDL("expected_grade double, tail_probability double, kept boolean")
    docs = docs.drop(*added.names)
    if model is None or not len(model.thresholds):
        return docs.selectExpr("*", "double(null) expected_grade", "double(null) tail_probability", "true kept")

    def graded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = part.column(part.schema.get_field_index("text"))
            tails = model.tails(texts) * (np.diff(word_hashes(texts)[1]) > 0)[:, None]
            new = [pa.array(tails.sum(axis=1)), pa.array(tails[:, -1]), pa.array(tails[:, -1] >= tail)]
            yield pa.RecordBatch.from_arrays([*part.columns, *new], [*part.schema.names, *added.names])

    return docs.mapInArrow(graded, StructType([*docs.schema, *added]))


def graded_ratings(labels: DataFrame) -> DataFrame:
    """Grades from two yes/no ratings: 0 for a text of low quality, 1 for a good but toxic one, 2 for a good clean one."""
    return labels.select("doc_id", F.expr("case when quality = 0 then 0 when toxic = 1 then 1 when quality = 1 then 2 end").alias("grade"))


def graded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's expected grade, its probability of the highest grade, and whether it is kept."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return grade(docs, train(docs, graded_ratings(read(spark, data_dir, "labels")))).drop("text")
