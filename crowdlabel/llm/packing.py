"""Pack tokenized documents into fixed-length training sequences of balanced attention cost.

A piece of ``n`` tokens costs ``linear * n + quadratic * n^2``: attention sees only its own document, so a sequence
of many short documents is cheaper than one long document. Documents are taken in descending length and each goes to
the cheapest sequence that still has room for it; one that fits nowhere is cut to fill the roomiest sequence. The
sequences of a window together hold exactly its tokens, so nothing is padded: all are ``length`` long but the last
few, whose lengths are powers of two.

Windows are consecutive documents of one input partition with at least ``window_tokens`` tokens together. They need
no shuffle, one window is all that a task holds, and a repeated task gives the same sequences. To mix documents
across the table, shuffle its rows first.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from crowdlabel.llm.common import read, slices
from crowdlabel.llm.token_ids import encoder, vocabulary_path

LENGTH = 2048
WINDOW_TOKENS = 1_000_000
LINEAR, QUADRATIC = 1.0, 1.0 / 2048
SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
          "sequence_length long")


def sequence_rooms(total: int, length: int = LENGTH) -> np.ndarray:
    """Lengths of the sequences that hold ``total`` tokens: full ones, then the rest as descending powers of two."""
    rest = total % length
    return np.array([length] * (total // length) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1], np.int64)


def assign(sizes: list[int], length: int = LENGTH, linear: float = LINEAR,
           quadratic: float = QUADRATIC) -> list[tuple[int, int, int, int, int]]:
    """Place documents of ``sizes`` tokens: (document, start in it, tokens, sequence, offset in it) per piece."""
    rooms = sequence_rooms(sum(sizes), length)
    full, cost, pieces = rooms.copy(), np.zeros(len(rooms)), []
    todo, by_size = [], [[] for _ in range(length + 1)]
    for i, n in enumerate(sizes):
        by_size[min(n, length)].append((i, 0, n))
    for size in range(length, 0, -1):
        todo = by_size[size]
        while todo:
            i, start, n = todo.pop()
            fits = rooms >= min(n, length)
            s = int(np.where(fits, cost, np.inf).argmin()) if fits.any() else int(rooms.argmax())
            take = int(min(n, rooms[s]))
            pieces.append((i, start, take, s, int(full[s] - rooms[s])))
            rooms[s] -= take
            cost[s] += linear * take + quadratic * take * take
            if n > take:
                by_size[min(n - take, length)].append((i, start + take, n - take))
    return pieces


def pack(docs: DataFrame, vocabulary: str | None = None, length: int = LENGTH, window_tokens: int = WINDOW_TOKENS,
         linear: float = LINEAR, quadratic: float = QUADRATIC) -> DataFrame:
    """One row per piece of a document: where it begins in the document and in its sequence, and a check sum of its ids.

    Takes ``doc_id`` and ``text``; a null text is empty and has only its end id. Repeated rows are packed as often as
    they occur. An empty table gives no sequences. ``sequence_id`` numbers a partition's sequences from a multiple
    of 2^33.
    """
    path = vocabulary_path(vocabulary)

    def windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, first = encoder(path).encode, TaskContext.get().partitionId() << 33
        ids, texts, tokens = [], [], 0

        def packed() -> pa.RecordBatch:
            nonlocal first
            rows = [(ids[i], start, n, zlib.crc32(texts[i][start:start + n]), len(texts[i]), first + s, at)
                    for i, start, n, s, at in assign([len(t) for t in texts], length, linear, quadratic)]
            rooms = sequence_rooms(tokens, length)
            columns = [*map(list, zip(*rows)), [int(rooms[r[5] - first]) for r in rows]]
            first += len(rooms)
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

        for part in slices(batches):
            for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                ids.append(doc_id)
                texts.append(encode(text))
                tokens += len(texts[-1])
                if tokens >= window_tokens:
                    yield packed()
                    ids, texts, tokens = [], [], 0
        if ids:
            yield packed()

    names = [c.split()[0] for c in SCHEMA.split(", ")]
    return docs.select(docs["doc_id"].cast("long"), "text").mapInArrow(windows, SCHEMA)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2,048 tokens."""
    return pack(read(spark, data_dir, "documents"))
