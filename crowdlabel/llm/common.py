"""Helpers shared by the operators: tables, Arrow slices of bounded size, and vectorized word hashes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from crowdlabel.session import checkpoint_dir
from crowdlabel.sources.tables import table_path

SLICE_BYTES = 2_000_000
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD1342543DE82EF95  # odd, so it has an inverse modulo 2^64
LARGE = partial(pa.scalar, type=pa.large_string())
_powers: dict[str, np.ndarray] = {}


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so that lost executors don't cost the work before it."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each slice holds about ``size`` bytes of text; a longer text stays whole, alone."""
    for batch in batches:
        if batch.num_rows:
            ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
            cuts = np.flatnonzero(np.diff(ends // size)) + 1
            for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
                yield batch.slice(a, b - a)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(name: str, base: int, n: int) -> np.ndarray:
    known = _powers.get(name)
    if known is None or len(known) < n:
        known = np.full(max(n, SLICE_BYTES * 2), base, np.uint64)
        known[0] = 1
        _powers[name] = known = np.multiply.accumulate(known)
    return known[:n]


_BYTES = np.arange(256, dtype=np.uint8)
IS_WORD = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES)
_EXACT = mix((_BYTES.astype(np.uint64) + np.uint64(1)) * GOLDEN)
_VALUES = _EXACT[_LOWER]


def _ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = _VALUES) -> np.ndarray:
    """A 64-bit hash of each byte range, from one running sum of byte values times powers of an odd base."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * _power("base", _BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power("inverse", pow(_BASE, -1, 2 ** 64), len(data) + 1)[starts])


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes, each text followed by a line feed, and where each begins."""
    joined = pc.binary_join_element_wise(pc.fill_null(column.cast(pa.large_string()), ""), *map(LARGE, ("", "\n")))
    at = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset:joined.offset + len(joined) + 1]
    return np.frombuffer(joined.buffers()[2], np.uint8)[at[0]:at[-1]], at - at[0]


def word_hashes(column: pa.Array, fold: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (runs of bytes other than white space), and each text's first word's position.

    A-Z count as a-z unless ``fold`` is false. The second array has one more entry than there are texts; a null text has no words.
    """
    data, at = _bytes_of(column)
    inside = np.concatenate([[False], IS_WORD[data]])
    starts = np.flatnonzero(inside[1:] & ~inside[:-1])
    ends = np.flatnonzero(~inside[1:] & inside[:-1])
    return _ranges(data, starts, ends, _VALUES if fold else _EXACT), np.searchsorted(starts, at)


def line_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all lines by their words, each line's number of words, and each text's first line's position.

    Lines that differ only in white space or in the case of A-Z are equal. A line without words has hash 0.
    """
    data, at = _bytes_of(column)
    breaks = np.flatnonzero(data == 10)
    words, _ = word_hashes(column)
    inside = np.concatenate([[False], IS_WORD[data]])
    first = np.searchsorted(np.flatnonzero(inside[1:] & ~inside[:-1]), np.concatenate([[0], breaks + 1]))
    place = np.arange(len(words)) - np.repeat(first[:-1], np.diff(first))
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(mix(words + place.astype(np.uint64) * GOLDEN), out=sums[1:])
    counts = np.diff(first)
    hashes = np.where(counts > 0, mix(sums[first[1:]] - sums[first[:-1]]), np.uint64(0))
    return hashes, counts, np.searchsorted(breaks, at)


def shingle_sets(column: pa.Array, width: int) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of ``width`` words; a shorter text is one run, none if empty."""
    words, at = word_hashes(column)
    runs = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        runs = mix(runs + GOLDEN) + words[k:k + len(runs)]
    runs, out = mix(runs), []
    for a, b in zip(at[:-1], at[1:]):
        if b - a >= width:
            out.append(np.unique(runs[a:b - width + 1]))
        else:
            h = np.array([b - a], np.uint64)
            for w in words[a:b]:
                h = mix(h * GOLDEN + w)
            out.append(h[:int(b > a)])
    return out
