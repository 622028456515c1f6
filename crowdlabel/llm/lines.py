"""Delete passages of lines that an earlier document already has.

Documents that share a line are found by its hash: each is compared with the earliest document that has the line, so a
line in a million documents gives a million pairs, not all of them. The same is done with the shortest runs of lines that
are long enough to be deleted, one from each line on and one up to it: every repeated passage is covered by such runs, so
it is found even if each of its lines occurred earlier elsewhere. Two documents are aligned by patience diff: lines
unique in both are anchors, the longest chain of anchors in the same order is kept and grown over equal neighbours, and
what is left is aligned again, so moved passages are found too. Aligned blocks go from the later document. The
earliest document with a line never loses it.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdlabel.llm.common import GOLDEN, _ranges, line_hashes, mix, read, saved, slices

MIN_WORDS = 10


def _keys(lines: list[int], left: list[int], unique: bool) -> dict[tuple[int, int], int]:
    """Positions of lines by hash and how often it came before; only lines that occur once if ``unique``."""
    many, seen, out = Counter(lines[i] for i in left), Counter(), {}
    for i in left:
        if not unique or many[lines[i]] == 1:
            out[lines[i], seen[lines[i]]] = i
            seen[lines[i]] += 1
    return out


def _chain(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest chain of pairs that ascends on both sides, by patience sorting."""
    tops, ends, back = [], [], []
    for k, (_, j) in enumerate(pairs):
        pile = bisect_left(tops, j)
        back.append(ends[pile - 1] if pile else -1)
        tops[pile:pile + 1], ends[pile:pile + 1] = [j], [k]
    out, k = [], ends[-1] if ends else -1
    while k >= 0:
        out.append(pairs[k])
        k = back[k]
    return out[::-1]


def align(later: list[int], earlier: list[int]) -> dict[int, int]:
    """Which line of ``earlier`` each line of ``later`` is aligned with; blank lines (hash 0) only between others."""
    matched, taken, unique = {}, set(), True
    while True:
        a, b = (_keys(x, [i for i in range(len(x)) if x[i] and i not in used], unique) for x, used in ((later, matched), (earlier, taken)))
        chain = _chain(sorted((i, b[key]) for key, i in a.items() if key in b))
        if not chain and not unique:
            return matched
        unique = unique and bool(chain)
        for i, j in chain:
            if i in matched or j in taken:  # grown over from the anchor before it
                continue
            matched[i] = j
            taken.add(j)
            for step in (1, -1):
                x, y = i + step, j + step
                while 0 <= x < len(later) and 0 <= y < len(earlier) and later[x] == earlier[y] and x not in matched and y not in taken:
                    matched[x] = y
                    taken.add(y)
                    x, y = x + step, y + step


def common_blocks(later: list[int], words: list[int], earlier: list[int], min_words: int = MIN_WORDS) -> list[int]:
    """The lines of ``later`` in aligned blocks of at least ``min_words`` words."""
    matched, out, block = align(later, earlier), [], []
    for i in [*sorted(matched), None]:
        if block and (i is None or i != block[-1] + 1 or matched[i] != matched[block[-1]] + 1):
            if sum(words[k] for k in block) >= min_words:
                out += block
            block = []
        if i is not None:
            block.append(i)
    return out


def _shared_keys(hashes: np.ndarray, words: np.ndarray, at: np.ndarray, min_words: int) -> pa.ListArray:
    """Per text, hashes of its lines and of its shortest runs of several lines with ``min_words`` words; 0 for blank lines."""
    before, text = np.concatenate([[0], np.cumsum(words)]), np.repeat(np.arange(len(at) - 1), np.diff(at))
    filled = np.flatnonzero(words)
    starts = np.concatenate([filled, np.searchsorted(before, before[filled + 1] - min_words, "right") - 1])
    ends = np.concatenate([np.searchsorted(before, before[filled] + min_words), filled + 1])
    inside = (starts >= at[text[np.tile(filled, 2)]]) & (ends <= at[text[np.tile(filled, 2)] + 1]) & (ends - starts > 1)
    starts, ends = starts[inside], ends[inside]
    runs = _ranges(np.arange(len(hashes)), starts, ends, mix(hashes + GOLDEN))
    owner = np.concatenate([text, text[starts]])
    order = np.argsort(owner, kind="stable")
    offsets = np.searchsorted(owner[order], np.arange(len(at)))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([hashes, runs])[order].view(np.int64)))


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id``, ``text_hash`` and the ascending line numbers (from 0) that an earlier document has, where there are any."""
    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            hashes, words, at = line_hashes(part.column(2))
            lists = [pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(x)) for x in (hashes.view(np.int64), words.astype(np.int32))]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), *lists, _shared_keys(hashes, words, at, min_words)], ["doc_id", "text_hash", "lines", "words", "keys"])

    def compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut = [common_blocks(*row, min_words) for row in zip(*(c.to_pylist() for c in batch.columns[1:]))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cut, pa.list_(pa.int32()))], ["doc", "cut"])

    # Rows equal in id and text are one document; rows that share only the id are ordered by the text's hash.
    texts = docs.where("text is not null").select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    stored = saved(texts.mapInArrow(hashed, "doc_id long, text_hash long, lines array<long>, words array<int>, keys array<long>")
                   .select(F.struct("doc_id", "text_hash").alias("doc"), "lines", "words", "keys"))
    single = stored.select("doc", F.explode(F.array_distinct("keys")).alias("key")).where("key <> 0")
    firsts = single.groupBy("key").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last").drop("last")
    pairs = single.join(firsts, "key").where("doc > first").select("doc", "first").distinct()
    lines = stored.drop("keys").dropDuplicates(["doc"])
    rows = (pairs.join(lines, "doc").join(lines.select(F.col("doc").alias("first"), F.col("lines").alias("earlier")), "first")
            .select("doc", "lines", "words", "earlier"))
    cuts = rows.mapInArrow(compared, "doc struct<doc_id: long, text_hash: long>, cut array<int>").where("size(cut) > 0")
    return cuts.select("doc", F.explode("cut").alias("line")).groupBy("doc").agg(F.sort_array(F.collect_set("line")).alias("removed")).select("doc.*", "removed")


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with passages deleted from ``text`` and their line numbers in ``removed`` (an empty list if none).

    Blocks of fewer than ``min_words`` words stay: headings and short phrases recur in unrelated texts. Lines are equal
    if their words are, whatever the white space and the case of A-Z. "Later" is by ``doc_id``, null first. A text whose
    other lines are blank becomes empty. Null and empty texts stay as they are.
    """
    found = repeated_lines(docs, min_words).select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "removed")
    docs = docs.drop("removed")
    joined = docs.join(found, F.col("doc_id").eqNullSafe(found["_id"]) & (F.xxhash64("text") == found["_hash"]), "left").drop(found["_id"], found["_hash"])
    left = F.array_join(F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("removed", i)), "\n")
    text = F.when(F.col("removed").isNull(), F.col("text")).when(left.rlike(r"[^\x20\x09-\x0D]"), left).otherwise("")
    return joined.withColumn("text", text).withColumn("removed", F.coalesce("removed", F.array().cast("array<int>")))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages that an earlier document has."""
    return drop_repeated_lines(read(spark, data_dir, "documents").select("doc_id", "text"))
