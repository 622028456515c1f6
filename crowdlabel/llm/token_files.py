"""Token ids as compressed binary planes, with an index for random access.

The ids of whole documents, in ascending ``doc_id`` order, are cut into blocks of ``block`` ids. A block's 32-bit ids
are transposed into four planes of equal bytes (or 32 planes of equal bits), since the high planes of small ids hardly
vary, and each plane is compressed with zstandard. A row of the dataset is a segment: the planes of its blocks one
after another, ``plane_ends`` that says where each ends, and the documents it holds with their lengths. A reader needs
only the planes of the blocks that a document touches. Spark's Parquet writer commits the rows, so the dataset can lie
in any store that Spark writes and a lost task leaves nothing behind.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crowdlabel.llm.common import read, slices
from crowdlabel.llm.token_ids import encoder, vocabulary_path
from crowdlabel.session import checkpoint_dir

BLOCK = 1 << 14
SEGMENT = 1 << 20
LEVEL = 3
SCHEMA = ("part long, segment long, n_ids long, doc_ids array<long>, lengths array<long>, block int, bits boolean, "
          "plane_ends array<long>, planes binary")
READ_SCHEMA = "part long, segment long, place long, doc_id long, n_tokens long, ids_crc32 long"


def to_planes(ids: np.ndarray, block: int = BLOCK, bits: bool = False, level: int = LEVEL) -> tuple[bytes, list[int]]:
    """The compressed planes of all blocks of ``ids`` and where each ends."""
    import zstandard

    compress, planes = zstandard.ZstdCompressor(level=level).compress, []
    for a in range(0, len(ids), block):
        table = ids[a:a + block].astype("<u4").view(np.uint8).reshape(-1, 4)
        if bits:
            table = np.unpackbits(table, axis=1)
        planes += [compress((np.packbits(p) if bits else p).tobytes()) for p in table.T]
    return b"".join(planes), np.cumsum([len(p) for p in planes]).tolist()


def from_planes(planes: bytes, ends: list[int], n_ids: int, block: int = BLOCK, bits: bool = False,
                start: int = 0, stop: int | None = None) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a segment; decompresses only the blocks that hold them."""
    import zstandard

    stop, many = n_ids if stop is None else stop, 32 if bits else 4
    decompress, out = zstandard.ZstdDecompressor().decompress, [np.zeros(0, np.uint32)]
    for k in range(start // block, -(-stop // block)):
        at = [0, *ends][k * many:(k + 1) * many + 1]
        table = np.stack([np.frombuffer(decompress(planes[a:b]), np.uint8) for a, b in zip(at, at[1:])], axis=1)
        if bits:
            table = np.packbits(np.unpackbits(table, axis=0)[:min(block, n_ids - k * block)], axis=1)
        out.append(np.ascontiguousarray(table).view("<u4").ravel())
    first = start // block * block
    return np.concatenate(out)[start - first:stop - first]


def write_token_ids(docs: DataFrame, path: str, vocabulary: str | None = None, block: int = BLOCK,
                    segment: int = SEGMENT, bits: bool = False) -> None:
    """Encode ``text`` by ``doc_id`` order and write the segments to ``path``, which must not exist.

    A null text is empty: it has only its end id. Rows that share a ``doc_id`` are ordered by text, null first, and
    rows without one come first. An empty table gives a dataset without rows.
    """
    vocabulary = vocabulary_path(vocabulary)

    def segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, number = encoder(vocabulary).encode, TaskContext.get().partitionId(), 0
        doc_ids, texts, n = [], [], 0

        def row() -> pa.RecordBatch:
            planes, ends = to_planes(np.concatenate(texts), block, bits)
            values = part, number, n, doc_ids, [len(t) for t in texts], block, bits, ends, planes
            return pa.RecordBatch.from_arrays([pa.array([v], kind) for v, kind in zip(values, types)], names)

        for piece in slices(batches):
            for doc_id, text in zip(piece.column(0).to_pylist(), piece.column(1).to_pylist()):
                doc_ids.append(doc_id)
                texts.append(encode(text))
                n += len(texts[-1])
                if n >= segment:
                    yield row()
                    doc_ids, texts, n, number = [], [], 0, number + 1
        if doc_ids:
            yield row()

    names = [c.split()[0] for c in SCHEMA.split(", ")]
    longs = pa.list_(pa.int64())
    types = pa.int64(), pa.int64(), pa.int64(), longs, longs, pa.int32(), pa.bool_(), longs, pa.binary()
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(segments, SCHEMA).write.option("compression", "none").parquet(path)


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """Read the segments back: per document where its ids start among all ids, how many there are and their check sum."""
    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                ids = from_planes(row["planes"], row["plane_ends"], row["n_ids"], row["block"], row["bits"])
                at = np.cumsum([0, *row["lengths"]])
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(at, at[1:])]
                many = len(sums)
                columns = [row["part"]] * many, [row["segment"]] * many, at[:-1], row["doc_ids"], row["lengths"], sums
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    names = [c.split()[0] for c in READ_SCHEMA.split(", ")]
    stored = spark.read.schema(SCHEMA).parquet(path)
    # Parts have some 2^20 ids a segment, so a part's segments are few; parts are as many as the writing tasks.
    within = Window.partitionBy("part").orderBy("segment")
    parts = stored.groupBy("part").agg(F.sum("n_ids").alias("ids"))
    before = parts.select("part", (F.sum("ids").over(Window.orderBy("part")) - F.col("ids")).alias("part_start"))
    starts = stored.select("part", "segment", (F.sum("n_ids").over(within) - F.col("n_ids")).alias("segment_start"))
    return (stored.mapInArrow(documents, READ_SCHEMA).join(starts, ["part", "segment"]).join(before, "part")
            .select("doc_id", (F.col("part_start") + F.col("segment_start") + F.col("place")).alias("start"),
                    "n_tokens", "ids_crc32"))


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents' ids written as binary planes to the shared checkpoint folder and read back."""
    path = f"{checkpoint_dir(spark)}/token-ids-{uuid4().hex}"
    write_token_ids(read(spark, data_dir, "documents"), path)
    return read_token_ids(spark, path)
