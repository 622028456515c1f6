"""Fingerprints of texts that tell which passages differ between two versions.

A text is cut into passages at line ends and after about every fourth word, where the word's hash says so, so an edit
changes only the passages around it. The passages' digests go into an invertible Bloom lookup table: each digest is
added to three cells, which hold a count, a sum of digests and a sum of checks. Two tables subtract cell by cell; what
both texts have cancels, and cells with one digest left are peeled off until all differing digests are known. Tables of
different size can be compared, as a larger one folds into a smaller one. If cells remain, larger tables are subtracted.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdlabel.llm.common import GOLDEN, _bytes_of, mix, read, slices, word_hashes

CELLS = 24
ROOM = 1.4  # cells for each digest; peeling mostly succeeds from 1.3
ONE, MINUS = np.uint64(1), np.uint64(2 ** 64 - 1)
_TABLES = np.arange(3, dtype=np.uint64) * GOLDEN
_CHECK = np.uint64(0x5851F42D4C957F2D)
_NONE = np.zeros(0, np.uint64)


def passage_digests(texts: pa.Array) -> list[np.ndarray]:
    """Per text, the sorted distinct digests of its passages; none for a text without words."""
    words, at = word_hashes(texts, fold=False)
    data, byte_at = _bytes_of(texts)
    inside = np.concatenate([[False], (data != 32) & ((data < 9) | (data > 13))])
    starts = np.flatnonzero(inside[1:] & ~inside[:-1])
    cut = np.zeros(len(words) + 1, bool)
    cut[1:] = words % np.uint64(4) == 0
    cut[np.searchsorted(starts, np.flatnonzero(data == 10))] = True
    cut[at] = True
    first = np.flatnonzero(cut[:-1])
    place = (np.arange(len(words)) - np.repeat(first, np.diff([*first, len(words)]))).astype(np.uint64) if len(words) else _NONE
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(mix(words + place * GOLDEN), out=sums[1:])
    digests = mix(sums[np.append(first[1:], len(words))] - sums[first]) if len(words) else _NONE
    return [np.unique(digests[a:b]) for a, b in zip(*(np.searchsorted(first, x) for x in (at[:-1], at[1:])))]


def tables(digests: np.ndarray, owners: np.ndarray, signs: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """The tables of many texts side by side: rows of counts, sums of digests and sums of checks, modulo 2^64.

    Digest ``i`` belongs to text ``owners[i]`` and is added (sign 1) or subtracted (2^64 - 1); text ``k`` has
    ``cells[k]`` cells, a multiple of 3.
    """
    third, first = cells // 3, np.cumsum(cells) - cells
    out, own = np.zeros((3, int(cells.sum())), np.uint64), third[owners]
    for j in range(3):
        place = (mix(digests + _TABLES[j]) % own.astype(np.uint64)).astype(np.int64) + first[owners] + j * own
        for row, values in zip(out, (signs, digests * signs, mix(digests ^ _CHECK) * signs)):
            np.add.at(row, place, values)
    return out


def peel(left: np.ndarray, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Recover digests from subtracted tables: digests, owners, signs, and which owners have cells left."""
    left, owner_of, found = left.copy(), np.repeat(np.arange(len(cells)), cells), []
    while True:
        at = np.flatnonzero((left[0] == ONE) | (left[0] == MINUS))
        signs = left[0, at]
        digests = left[1, at] * signs
        pure = mix(digests ^ _CHECK) == left[2, at] * signs
        order = np.lexsort((digests[pure], owner_of[at[pure]]))
        digests, owners, signs = digests[pure][order], owner_of[at[pure]][order], signs[pure][order]
        new = np.append(True, (digests[1:] != digests[:-1]) | (owners[1:] != owners[:-1]))[:len(digests)]
        if not new.any():
            break
        found.append((digests[new], owners[new], signs[new]))
        left -= tables(*found[-1], cells)
    parts = zip(*found) if found else ([_NONE], [np.zeros(0, np.int64)], [_NONE])
    return *map(np.concatenate, parts), np.bincount(owner_of[left.any(axis=0)], minlength=len(cells)) > 0


def _joined(digests: list[np.ndarray], cells: np.ndarray) -> np.ndarray:
    flat = np.concatenate([_NONE, *digests])
    return tables(flat, np.repeat(np.arange(len(digests)), list(map(len, digests))), np.full(len(flat), ONE), cells)


def _each(values: np.ndarray, owners: np.ndarray, n: int) -> list[np.ndarray]:
    """The values of each of ``n`` owners."""
    order = np.argsort(owners, kind="stable")
    return np.split(values[order], np.searchsorted(owners[order], np.arange(1, n)))


def fingerprints(digests: list[np.ndarray]) -> list[np.ndarray]:
    """Each text's table: the smallest of ``CELLS`` times a power of two cells from which all its digests can be peeled."""
    need = np.array([max(1.0, len(d) * ROOM / CELLS) for d in digests])
    cells, out, todo = CELLS * 2 ** np.ceil(np.log2(need)).astype(np.int64), [_NONE] * len(digests), np.arange(len(digests))
    while len(todo):
        made = _joined([digests[i] for i in todo], cells[todo])
        failed = peel(made, cells[todo])[3]
        for i, table in zip(todo, np.split(made, np.cumsum(cells[todo])[:-1], axis=1)):
            out[i] = table
        todo = todo[failed]
        cells[todo] *= 2
    return out


def folded(prints: list[np.ndarray], cells: np.ndarray) -> np.ndarray:
    """The tables side by side, each as if made with ``cells[k]`` cells: cells that fall together there are added."""
    joined, sizes = np.concatenate(prints, axis=1), np.array([t.shape[1] for t in prints])
    if (sizes == cells).all():
        return joined
    owner, own, new = np.repeat(np.arange(len(sizes)), sizes), np.repeat(sizes // 3, sizes), np.repeat(cells // 3, sizes)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    place, out = np.repeat(np.cumsum(cells) - cells, sizes) + at // own * new + at % own % new, np.zeros((3, int(cells.sum())), np.uint64)
    for row, values in zip(out, joined):
        np.add.at(row, place, values)
    return out


def differing(a: list[np.ndarray], b: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per pair of fingerprints, the digests that only ``a`` and only ``b`` has.

    The tables are folded to a quarter of the smaller one's size and subtracted; where peeling fails, they are subtracted at
    its full size. If too much differs even for that, each table is peeled alone, which always succeeds.
    """
    out, todo = [(_NONE, _NONE)] * len(a), np.arange(len(a))
    common = np.array([min(x.shape[1], y.shape[1]) for x, y in zip(a, b)], np.int64)
    for size in (np.maximum(common // 4, CELLS), common):
        if len(todo):
            left = folded([a[i] for i in todo], size[todo]) - folded([b[i] for i in todo], size[todo])
            digests, owner, signs, failed = peel(left, size[todo])
            for i, f, d, s in zip(todo, failed, *(_each(x, owner, len(todo)) for x in (digests, signs))):
                if not f:
                    out[i] = d[s == ONE], d[s == MINUS]
            todo = todo[failed]
    if len(todo):
        whole = []
        for prints in (a, b):
            cells = np.array([prints[i].shape[1] for i in todo])
            digests, owner, _, _ = peel(np.concatenate([prints[i] for i in todo], axis=1), cells)
            whole.append(_each(digests, owner, len(todo)))
        for i, x, y in zip(todo, *whole):
            out[i] = np.setdiff1d(x, y, True), np.setdiff1d(y, x, True)
    return out


def likeness(a: list[np.ndarray], b: list[np.ndarray]) -> list[float]:
    """Per pair of fingerprints, shared passages over all passages; 1 if neither has any."""
    sizes = [(int(x[0].sum() + y[0].sum()) // 3, len(only) + len(other)) for x, y, (only, other) in zip(a, b, differing(a, b))]
    return [(both - many) / (both + many) if both else 1.0 for both, many in sizes]


def as_text(prints: list[np.ndarray]) -> list[str]:
    """Fingerprints in base64: the cells' counts, a byte each, then their sums of digests and of checks."""
    return [base64.b64encode(t[0].astype(np.uint8).tobytes() + t[1:].astype("<u8").tobytes()).decode() for t in prints]


def from_text(texts: Iterable[str]) -> list[np.ndarray]:
    """The fingerprints that ``as_text`` wrote."""
    data = [base64.b64decode(t) for t in texts]
    return [np.vstack([np.frombuffer(d, np.uint8, len(d) // 17).astype(np.uint64), np.frombuffer(d, "<u8", offset=len(d) // 17).reshape(2, -1)]) for d in data]


def stored_likeness(a: str, b: str) -> Column:
    """How alike the texts of two fingerprint columns are, from the fingerprints alone; null if either is null."""
    @F.pandas_udf("double")
    def compared(x: pd.Series, y: pd.Series) -> pd.Series:
        known = x.notna() & y.notna()
        return pd.Series(likeness(from_text(x[known]), from_text(y[known])), x.index[known], float).reindex(x.index)

    return compared(a, b)


def with_next(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``next_text``, the text after it in descending ``doc_id`` order; the last has the first's.

    Equal ids are ordered by text and rows without an id come last; null texts are empty. The table is dealt out by
    ranges of ids in one shuffle, and the first row of each range is also sent to the range before it.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    many = int(spark.conf.get("spark.sql.shuffle.partitions")) * 2
    cuts = docs.agg(F.percentile_approx("doc_id", [k / many for k in range(1, many)], 20 * many)).head()[0] or []
    cuts = F.array(*(F.lit(c).cast("long") for c in sorted(set(cuts)))) if cuts else F.expr("array(bigint(0))")
    ranged = docs.withColumn("range", F.size(F.filter(cuts, lambda c: c < F.col("doc_id"))))
    tops = sorted((tuple(r) for r in ranged.where("doc_id is not null").groupBy("range").agg(F.max("doc_id")).collect()), reverse=True)
    # One id for each range: its first row follows the last row of the range above.
    above = {top: tops[i - 1][0] for i, (_, top) in enumerate(tops)}
    if above:
        pairs = F.create_map(*(F.lit(x) for pair in above.items() for x in pair))
        heads = docs.where(F.col("doc_id").isin(list(above))).groupBy("doc_id").agg(F.min("text").alias("text"))
        ranged = (ranged.withColumn("head", F.lit(False))
                  .unionByName(heads.select("doc_id", "text", pairs[F.col("doc_id")].cast("int").alias("range"), F.lit(True).alias("head"))))
    else:
        ranged = ranged.withColumn("head", F.lit(False))

    def paired(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for part in slices(batches):
            out = []
            for row in zip(*(c.to_pylist() for c in part.columns)):
                if last and not last[3]:
                    out.append((last[0], last[1], row[1] if row[2] == last[2] else ""))
                last = row
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)
        if last and not last[3]:
            yield pa.RecordBatch.from_arrays([pa.array([c], k) for c, k in zip((last[0], last[1], ""), kinds)], names)

    kinds, names = (pa.int64(), pa.string(), pa.string()), ["doc_id", "text", "next_text"]
    dealt = ranged.repartition(many, "range").sortWithinPartitions("range", "head", F.desc_nulls_last("doc_id"), "text")
    return dealt.select("doc_id", "text", "range", "head").mapInArrow(paired, "doc_id long, text string, next_text string")


def compare_edits(pairs: DataFrame) -> DataFrame:
    """Fingerprint each text and an edited version, whose last third is the beginning of ``next_text``, and compare.

    ``near_edited`` and ``near_next`` are the likeness of the text's fingerprint to those of its edited version and of ``next_text``.
    """
    def compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts, following = part.column(1).to_pylist(), part.column(2).to_pylist()
            edited = [t[:len(t) - len(t) // 3] + n[:len(t) // 3] for t, n in zip(texts, following)]
            own, new = (fingerprints(passage_digests(pa.array(x, pa.string()))) for x in (texts, edited))
            apart = [k for k, (a, b) in enumerate(zip(following, [*texts[1:], None])) if a != b]
            after = [*own[1:], None]
            for k, table in zip(apart, fingerprints(passage_digests(pa.array([following[k] for k in apart], pa.string())))):
                after[k] = table
            columns = (part.column(0), pa.array(map(len, texts), pa.int64()), [hashlib.sha256(t.encode()).hexdigest() for t in edited],
                       as_text(own), as_text(new), likeness(own, new), likeness(own, after))
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)

    schema = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")
    names = [c.split()[0] for c in schema.split(", ")]
    return pairs.mapInArrow(compared, schema)


def fingerprinted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of an edited version of each, with how alike they are."""
    return compare_edits(with_next(read(spark, data_dir, "documents")))
