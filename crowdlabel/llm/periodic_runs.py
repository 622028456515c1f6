"""Finds stretches of words that repeat periodically, and cuts each down to its first period.

A run repeats a sequence of q words at least ``REPEATS`` times, so shifted by q words it overlaps itself over (REPEATS - 1) * q
words. Grams of that guaranteed length, for periods from a power of two up to the next, are seeds: two neighbouring
occurrences of a gram lie on the diagonal of their distance and are extended there as far as the words agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdlabel.llm.common import slices

REPEATS = 4
MIN_WORDS = 6
SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _names(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number equal grams alike from 0 on; also their positions, equal grams together and in order."""
    order = np.argsort(grams, kind="stable")
    names = np.empty(len(grams), np.int64)
    names[order] = np.cumsum(np.diff(grams[order], prepend=grams[order[:1]]) != 0)
    return names, order


def _seeds(words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of grams and the distances to their next occurrences, for one range of periods after another.

    Only neighbouring occurrences are needed: a gram is at least as long as the periods it serves, so one that came again
    sooner inside a run would give the run a smaller period.
    """
    n, low = len(words), 1
    grams, order = _names(words)
    for _ in range(REPEATS - 2):  # from single words to grams of the least overlap
        grams, order = _names(grams[:-1] * n + words[n - len(grams) + 1:])
    while len(grams) > low:
        again = np.flatnonzero(np.diff(grams[order]) == 0)
        if not len(again):
            return  # no gram occurs twice, so no longer one does
        at, apart = order[again], order[again + 1] - order[again]
        fits = (apart >= low) & (apart < 2 * low)
        yield at[fits], apart[fits]
        size = low * (REPEATS - 1)
        low *= 2
        if len(grams) <= size:
            return
        grams, order = _names(grams[:-size] * n + grams[size:])


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run of at least ``REPEATS`` periods and ``MIN_WORDS`` words, in order.

    ``words`` holds numbers from 0 up to its own length, equal for equal words. A run is as long as its period lasts.
    """
    found, n = [], len(words)
    if n < MIN_WORDS:
        return found
    for at, apart in _seeds(words):
        covered: dict[int, int] = {}  # how far each diagonal has been extended
        order = np.argsort(at)
        known = words.tolist() if len(at) else []
        for start, period in zip(at[order].tolist(), apart[order].tolist()):
            if start < covered.get(period, 0):
                continue
            end = start + period
            while end < n and known[end] == known[end - period]:
                end += 1
            while start and known[start - 1] == known[start - 1 + period]:
                start -= 1
            covered[period] = end - period
            if end - start >= max(MIN_WORDS, REPEATS * period):
                found.append((start, end - start, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _collapse(text: str | None) -> tuple[int, list[tuple[int, int, int]], str]:
    words = (text or "").encode().split()  # bytes split at ASCII white space only
    n, last = len(words), {word: i for i, word in enumerate(words)}
    runs = find_runs(np.fromiter(map(last.__getitem__, words), np.int64, n))
    if runs:
        dropped = np.zeros(n + 1, np.int64)
        for start, length, period in runs:
            dropped[start + period] += 1
            dropped[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(dropped[:-1]) == 0)]
    return n, runs, b" ".join(words).decode()


def collapse_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of each whole text, and the text without their repeats.

    Returns ``doc_id``, ``n_words``, ``runs`` (start and length in words, from 0, and smallest period; by start, then period) and
    ``collapsed``: the words that no run holds after its first period, joined by one space. Words are separated by ASCII white
    space and compared exactly. A null or blank text has no words and no runs. Every row is answered, repeated ones and
    those without an id too; other columns are ignored.
    """
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            n_words, runs, texts = zip(*map(_collapse, batch.column("text").to_pylist()))
            runs = [[dict(zip(("start", "length", "period"), run)) for run in found] for found in runs]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(runs, _RUNS), pa.array(texts, pa.string())],
                                             ["doc_id", "n_words", "runs", "collapsed"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(collapse, SCHEMA)


def run_report(collapsed: DataFrame) -> DataFrame:
    """One line for each result of ``collapse_runs``: the strongest run and digests of all runs and of the collapsed text.

    The strongest run has the greatest exact ratio of length to period (ties: smallest start, then period); its four columns are
    null where there is no run. ``runs_sha256`` covers ``start,length,period`` and a line feed for every run.
    """
    best = F.aggregate("runs", F.get("runs", F.lit(0)), lambda a, r: F.when(r["length"] * a["period"] > a["length"] * r["period"], r).otherwise(a))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period"))), F.lit("\n")))
    return collapsed.select("doc_id", F.size("runs").cast("long").alias("n_runs"), F.when(F.size("runs") > 0, best).alias("best"),
                            F.sha2(F.concat_ws("", lines).cast("binary"), 256).alias("runs_sha256"),
                            F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256")).select(
        "doc_id", "n_runs", "best.start", "best.length", "best.period", F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        "runs_sha256", "collapsed_sha256")
