"""Predict the language of texts by how well each language's byte statistics compress them.

The model is prediction by partial matching with frozen statistics: per language a tree of byte contexts of up to three
bytes. A byte seen after a context has its share of the context's count; an unseen one costs an escape and is looked up
in the next shorter context, without the bytes already ruled out, down to equal odds for all 256. The sum over a text is
its exact code length in bits, and the language with the shortest code wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crowdlabel.llm.common import _bytes_of, read, slices

TEXTS_PER_LANGUAGE = 1_000
CONTEXTS = 8_192
UNKNOWN = "und"
_LETTER = re.compile(r"[^\W\d_]")


@dataclass
class ContextTrees:
    """Frozen statistics: ``classes`` maps bytes to symbols, ``nodes`` the last three symbols to the longest known
    context, and ``bits[l, node * symbols + symbol]`` is the code length of a symbol there in language ``l``."""

    languages: list[str]
    classes: np.ndarray
    nodes: np.ndarray
    bits: np.ndarray

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Bits per text and language; each text is followed by a line feed and begins after one."""
        data, at = _bytes_of(texts)
        size = self.nodes.shape[0]
        symbols = self.classes[data].astype(np.int32)
        before = np.concatenate([np.full(3, self.classes[10], np.int32), symbols])
        key = (before[:-3] * size + before[1:-2]) * size + before[2:-1]
        for k in range(3):  # a text's first bytes don't follow the text before it
            line = int(self.classes[10])
            place = at[:-1] + k
            place = place[place < at[1:]]
            history = [line] * (3 - k) + [symbols[place - k + j] for j in range(k)]
            key[place] = (history[0] * size + history[1]) * size + history[2]
        entry = self.nodes.ravel()[key] * size + symbols
        return np.stack([np.add.reduceat(bits[entry], at[:-1], dtype=float) for bits in self.bits], axis=1)


def freeze(counts: pd.DataFrame, contexts: int = CONTEXTS) -> ContextTrees:
    """Build the trees from ``lang``, ``gram`` (four bytes as an integer) and ``n``; keeps the most frequent ``contexts``."""
    languages = sorted(counts["lang"].unique())
    lang = counts["lang"].map({v: i for i, v in enumerate(languages)}).to_numpy()
    n, gram = counts["n"].to_numpy(dtype=float), counts["gram"].to_numpy()
    grams = np.stack([gram >> s & 255 for s in (24, 16, 8, 0)])
    seen = np.union1d(grams.ravel(), [10])
    classes = np.zeros(256, np.uint8 if len(seen) < 256 else np.int32)
    classes[seen] = np.arange(len(seen)) + (len(seen) < 256)  # symbol 0 stands for the bytes never seen
    size = len(seen) + (len(seen) < 256)
    a, b, c, d = classes[grams].astype(np.int64)
    unseen = 256 - len(seen)
    share = np.full(size, 1 / 256)
    nodes, tables = np.zeros((size, size, size), np.int32), []
    for order, context in enumerate((np.zeros_like(d), c, b * size + c, (a * size + b) * size + c)):
        keys, place = np.unique(context, return_inverse=True)
        if order == 3 and len(keys) > contexts:
            keys = np.sort(keys[np.argsort(-np.bincount(place, n), kind="stable")[:contexts]])
        at = np.searchsorted(keys, context).clip(max=len(keys) - 1)
        known = keys[at] == context
        hits = np.zeros((len(languages), len(keys), size))
        np.add.at(hits, (lang[known], at[known], d[known]), n[known])
        if order == 0:
            parent = np.broadcast_to(share, hits.shape)
        else:
            shorter = nodes[keys // size ** 2 % size * (order > 2), keys // size % size * (order > 1), keys % size]
            parent = np.concatenate(tables, axis=1)[:, shorter]
        many = np.where(np.arange(size) == 0, max(unseen, 1), 1)  # bytes that a symbol stands for
        total, kinds = hits.sum(axis=2, keepdims=True), (hits > 0).sum(axis=2, keepdims=True)
        free = np.where(hits > 0, 0, parent * many).sum(axis=2, keepdims=True)
        escape = np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1) / np.maximum(free, 1e-12)
        first = sum(t.shape[1] for t in tables)
        tables.append(np.where(hits > 0, hits / np.maximum(total + kinds, 1), parent * escape))
        index = first + np.arange(len(keys), dtype=np.int32)
        if order == 0:
            nodes[:] = 0
        elif order == 1:
            nodes[:, :, keys] = index
        elif order == 2:
            nodes[:, keys // size, keys % size] = index
        else:
            nodes[keys // size ** 2, keys // size % size, keys % size] = index
    bits = -np.log2(np.concatenate(tables, axis=1)).astype(np.float32)
    return ContextTrees(languages, classes, nodes, bits.reshape(len(languages), -1))


def train(docs: DataFrame, texts: int = TEXTS_PER_LANGUAGE, contexts: int = CONTEXTS) -> ContextTrees | None:
    """Learn from ``text`` and ``lang``: ``texts`` different whole texts of each language at most, chosen by a hash.

    Rows where either is null, and empty texts, teach nothing; None if no row is left. The longest languages' names
    and the counts of their four-byte runs are all that reaches the driver.
    """
    labelled = docs.where("lang is not null and text <> ''").select("lang", "text", F.xxhash64("text").alias("h"))
    ranked = labelled.select("lang", "h").distinct().withColumn("k", F.row_number().over(Window.partitionBy("lang").orderBy("h")))
    chosen = ranked.where(F.col("k") <= texts).groupBy("lang").agg(F.max("h").alias("last"))

    def grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            langs = part.column(0).to_pylist()
            for name in set(langs):
                data, at = _bytes_of(part.column(1).filter(pc.equal(part.column(0), name)))
                data = np.concatenate([np.full(3, 10, np.uint8), data]).astype(np.int64)
                keys, n = np.unique(data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(keys)), pa.array(keys), pa.array(n)], ["lang", "gram", "n"])

    sample = labelled.join(F.broadcast(chosen), "lang").where("h <= last").dropDuplicates(["lang", "h"]).select("lang", "text")
    counts = sample.mapInArrow(grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    return freeze(counts.sort_values(["lang", "gram"]), contexts) if len(counts) else None


def predict(docs: DataFrame, model: ContextTrees | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the language's share of the probability, and without ``text``.

    A text that is null or has no letter is ``und`` with score 0; so is every text where nothing was learnt. Equal
    code lengths go to the first language by name.
    """
    def predicted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            place = part.schema.get_field_index("text")
            texts = part.column(place)
            langs, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
            if model:
                bits = model.code_lengths(texts)
                best = bits.argmin(axis=1)
                share = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
                for i, text in enumerate(texts.to_pylist()):
                    if text and (_LETTER.search(text) and any(map(str.isalpha, text))):
                        langs[i], scores[i] = model.languages[best[i]], share[i]
            kept = [i for i in range(part.num_columns) if i != place]
            yield pa.RecordBatch.from_arrays([*(part.column(i) for i in kept), pa.array(langs), pa.array(scores)],
                                             [*(part.schema.names[i] for i in kept), "lang_pred", "score"])

    docs = docs.drop("lang_pred", "score")
    fields = "".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}, " for f in docs.schema if f.name != "text")
    return docs.mapInArrow(predicted, f"{fields}lang_pred string, score double")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's predicted language, learnt from the documents outside a held-out quarter."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = read(spark, data_dir, "documents").select("doc_id", held_out.alias("held_out"), "text", "lang")
    return predict(docs.drop("lang"), train(docs.where("not held_out").select("text", "lang")))
