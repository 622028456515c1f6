"""Groups spelling variants: words one edit apart, the rare one led back to the common one.

Every word's possible edits are generated and looked up in Bloom filters of the vocabulary, one for each word length. Only
the few edits that a filter lets through are joined with the vocabulary itself, which removes the filters' false hits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdlabel.llm.common import GOLDEN, mix, saved

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ALPHABET = LOWER + "".join(map(chr, range(0xC0, 0x100)))
MIN_LENGTH, MIN_COUNT, RATIO = 6, 5, 5

WORD_BITS = 24  # filter bits for each word
HASHES = 3
MAX_BLOCKS = 2 ** 20  # of 512 bits: 64 MB; a larger vocabulary gets more false hits, not more memory
CHUNK = 4_000  # words whose edits are hashed at once
BLOCK_COLUMNS = [f"b{i}" for i in range(8)]
_BASE = 0xD1342543DE82EF95  # odd, so it has an inverse modulo 2^64
_INVERSE = np.uint64(pow(_BASE, -1, 2 ** 64))


def corpus_words(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word``, a row for each run of Latin letters in the whole texts, with A-Z in lower case.

    A null, empty or letterless text gives no rows. Repeated rows count as often as they occur.
    """
    runs = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(f"[a-z{ALPHABET[26]}-{ALPHABET[-1]}]+"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def vocabulary(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and its occurrences ``n``, for words of at least that many letters and occurrences."""
    counts = words.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= min_count)


def _codes(words: np.ndarray, length: int) -> np.ndarray:
    return words.astype(f"<U{length}").view(np.uint32).reshape(len(words), length)


def _values(codes: np.ndarray) -> np.ndarray:
    return mix((codes.astype(np.uint64) + np.uint64(1)) * GOLDEN)


def _powers(length: int) -> np.ndarray:
    powers = np.full(length, _BASE, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Lengths, the batch's words of each in chunks, and their counts."""
    words, counts = batch.column("word").to_numpy(zero_copy_only=False), batch.column("n").to_numpy()
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        for part in np.array_split(rows, -(-len(rows) // CHUNK)):
            yield int(length), words[part], counts[part]


class Filters:
    """Blocked Bloom filters, one for each word length: all bits of a word lie in one block of 512."""

    def __init__(self, words_of_length: dict[int, int]):
        wanted = {length: -(-n * WORD_BITS // 512) for length, n in sorted(words_of_length.items())}
        share = min(1, MAX_BLOCKS / max(1, sum(wanted.values())))
        self.blocks = {length: max(1, int(n * share)) for length, n in wanted.items()}
        self.first = dict(zip(self.blocks, np.cumsum([0, *self.blocks.values()]).tolist()))
        self.bits = np.zeros(0, np.uint64)

    def place(self, hashes: np.ndarray, length: int) -> np.ndarray:
        """The block of each hash."""
        return self.first[length] + ((hashes >> np.uint64(32)) * np.uint64(self.blocks[length]) >> np.uint64(32)).astype(np.int64)

    def fill(self, rows: Iterable) -> None:
        self.bits = np.zeros((sum(self.blocks.values()), 8), np.uint64)
        for block, *parts in rows:
            self.bits[block] = np.array(parts, np.int64).view(np.uint64)
        self.bits = self.bits.ravel()

    def hits(self, hashes: np.ndarray, length: int) -> np.ndarray:
        """Positions of the hashes that may belong to a word of this length; most others fail at their first bit."""
        if length not in self.blocks:
            return np.zeros(0, np.int64)
        left, start = None, self.place(hashes, length) * 8
        for j in range(HASHES):
            bit = hashes >> np.uint64(9 * j) & np.uint64(511)
            found = np.flatnonzero(self.bits[start + (bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)) & np.uint64(1))
            left, hashes, start = found if left is None else left[found], hashes[found], start[found]
        return left


def _set_bits(filters: Filters):
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, words, _ in _by_length(batch):
                hashes = mix((_values(_codes(words, length)) * _powers(length)).sum(1))
                places, at = np.unique(filters.place(hashes, length), return_inverse=True)
                bits = np.zeros((len(places), 8), np.uint64)
                for j in range(HASHES):
                    bit = hashes >> np.uint64(9 * j) & np.uint64(511)
                    np.bitwise_or.at(bits, (at, (bit >> np.uint64(6)).astype(np.int64)), np.uint64(1) << (bit & np.uint64(63)))
                yield pa.RecordBatch.from_arrays([pa.array(places), *map(pa.array, bits.view(np.int64).T)], ["block", *BLOCK_COLUMNS])
    return blocks


def build_filters(words: DataFrame) -> Filters:
    """The filters of a vocabulary; tasks set the bits, and the driver receives at most ``MAX_BLOCKS`` blocks."""
    filters = Filters({r[0]: r[1] for r in words.groupBy(F.length("word")).count().collect()})
    schema = "block long, " + ", ".join(f"{c} long" for c in BLOCK_COLUMNS)
    blocks = words.select("word", "n").mapInArrow(_set_bits(filters), schema)
    filters.fill(blocks.groupBy("block").agg(*(F.bit_or(c).alias(c) for c in BLOCK_COLUMNS)).toLocalIterator())
    return filters


def _edits(codes: np.ndarray, alphabet: np.ndarray, filters: Filters) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of words, and their edits that the filters let through.

    Two words that differ by a letter more are found from the longer one, by deleting. Two that differ in one letter are
    found once too: each letter is replaced only by those on the half circle of the alphabet after it.
    """
    n, length = codes.shape
    powers, values = _powers(length), _values(codes)
    terms = values * powers
    whole, before = terms.sum(1), np.zeros(n, np.uint64)
    index, letters = np.searchsorted(alphabet, codes), len(alphabet)
    steps = np.arange(1, letters // 2 + 1)
    # Row a holds the values of the letters that may replace letter a.
    after = (np.arange(letters)[:, None] + steps) % letters
    after_values = _values(alphabet)[after]
    for i in range(length):
        hashes = mix(((after_values[index[:, i]] - values[:, i, None]) * powers[i] + whole[:, None]).ravel())
        rows, step = np.divmod(filters.hits(hashes, length), len(steps))
        once = (2 * steps[step] < letters) | (index[rows, i] < letters // 2)
        rows, step = rows[once], step[once]
        edited = codes[rows]
        edited[:, i] = alphabet[after[index[rows, i], step]]
        yield rows, edited
        if length > 1:
            shorter = mix(before + (whole - before - terms[:, i]) * _INVERSE)
            rows = filters.hits(shorter, length - 1)
            if i:  # deleting any letter of "ll" gives the same word
                rows = rows[codes[rows, i] != codes[rows, i - 1]]
            yield rows, np.delete(codes[rows], i, axis=1)
        before = before + terms[:, i]


def near_words(words: DataFrame, alphabet: str = ALPHABET) -> DataFrame:
    """Pairs of distinct words that differ by exactly one inserted, deleted or replaced letter, each pair once.

    ``words`` holds ``word``, unique and made of letters of ``alphabet``, and ``n``. Returns ``word``, ``n``, ``near``, ``near_n``.
    """
    filters = words.sparkSession.sparkContext.broadcast(build_filters(words))
    letters = np.array(sorted(map(ord, alphabet)), np.uint32)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, known, counts in _by_length(batch):
                for rows, edited in _edits(_codes(known, length), letters, filters.value):
                    if len(rows):
                        near = np.ascontiguousarray(edited).view(f"<U{edited.shape[1]}").ravel()
                        yield pa.RecordBatch.from_arrays([pa.array(known[rows], pa.string()), pa.array(counts[rows]),
                                                          pa.array(near.tolist(), pa.string())], ["word", "n", "near"])

    likely = words.select("word", "n").mapInArrow(probe, "word string, n long, near string")
    return likely.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near").select("word", "n", "near", "near_n")


def _last(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms; each pass doubles the steps taken."""
    ends = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = ends.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        moved = saved(ends.join(onward, "root", "left"))
        ends = moved.select("word", F.coalesce("onward", "root").alias("root"))
        if moved.where("onward is not null").isEmpty():
            return ends


def _best(near: Column, near_n: Column) -> Column:
    return F.min(F.when(near.isNotNull(), F.struct((-near_n).alias("n"), near.alias("word"))))


def spelling_variants(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT, ratio: int = RATIO,
                      alphabet: str = ALPHABET) -> DataFrame:
    """Each word of the vocabulary with the more common word that it is probably a variant of.

    ``words`` has a row for each occurrence in column ``word``; nulls and other columns are ignored. A word's ``form`` is its
    most frequent near word (ties: the smallest in code-point order), if that occurs at least ``ratio`` times as often, else
    null; ``root`` is the last word on its chain of forms, itself if it has none. Also returned: occurrences ``n``, the number of
    near words ``n_near`` and the form's occurrences ``form_n``. No words give no rows.
    """
    known = saved(vocabulary(words, min_length, min_count))
    pairs = saved(near_words(known, alphabet))
    back = pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    alone = known.select("word", "n", F.lit(None).cast("string").alias("near"), F.lit(None).cast("long").alias("near_n"))
    grouped = pairs.unionByName(back).unionByName(alone).groupBy("word", "n").agg(
        F.count("near").alias("n_near"), _best(F.col("near"), F.col("near_n")).alias("best"))
    is_variant = -F.col("best.n") >= ratio * F.col("n")
    found = saved(grouped.select("word", F.when(is_variant, F.col("best.word")).alias("form"), "n", "n_near",
                                 F.when(is_variant, -F.col("best.n")).alias("form_n")))
    roots = _last(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
