"""Exact top-k search by inner product over vectors that are stored in parts, with a uniform threshold.

A vector's components are cut into parts, and each part is scored by itself in blocks of bounded size. First every part names
its best rows for a query; the k-th best full score among these is a safe cutoff. A row can only reach the cutoff if one of
its parts reaches an equal share of it, so every part then names the rows that do, and only their full scores are computed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crowdlabel.llm.common import read, saved

PARTS = 2
BLOCK = 8_192  # rows of a block; a task scores one block of rows against one of queries
FIRST_DEPTH = 5  # rows that a part names first, as a multiple of k: more give a higher cutoff
STEP = 256  # queries scored at once
SCALE = 64


def integer_vectors(rows: DataFrame, vector: str, scale: int = SCALE) -> Column:
    """``floor(scale * x)`` of every component; null for a null vector or one with a null, non-finite or over 64-bit component."""
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) * scale < 2.0 ** 63, F.lit(False)))
    return F.when(F.col(vector).isNotNull() & finite, scaled)


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    flat = column.combine_chunks()
    return (flat if isinstance(flat, pa.ListArray) else pa.concat_arrays(flat.chunks)).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _scores(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products: in floating point where that can't round, else in 64-bit integers."""
    largest = float(np.abs(queries.astype(float)).max(initial=0)) * float(np.abs(rows.astype(float)).max(initial=0)) * rows.shape[1]
    if largest < 2 ** 53:
        return (queries.astype(float) @ rows.T.astype(float)).astype(np.int64)
    return queries @ rows.T


def _spread(rows: DataFrame, own: str, other: str, blocks: int) -> DataFrame:
    """Each row once for every block of the other side."""
    return rows.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))


class Search:
    """Vectors and queries in parts and blocks; ``vectors`` and ``queries`` hold ``id`` and ``vector``."""

    def __init__(self, vectors: DataFrame, queries: DataFrame, k: int, parts: int):
        widest, n = vectors.agg(F.max(F.size("vector")), F.count(F.lit(1))).first()
        asked = queries.count()
        self.k, self.width = k, max(1, -(-(widest or 0) // parts))
        self.n_parts, self.row_blocks, self.query_blocks = parts, max(1, -(-n // BLOCK)), max(1, -(-asked // BLOCK))
        self.rows = vectors.select("id", self._block(self.row_blocks).alias("rows"), *self._parts())
        self.queries = queries.select("id", self._block(self.query_blocks).alias("queries"), *self._parts())

    @staticmethod
    def _block(blocks: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")

    def _parts(self) -> list[Column]:
        full = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(self.n_parts * self.width) - F.size("vector")))
        return [F.posexplode(F.array(*(F.slice(full, 1 + p * self.width, self.width) for p in range(self.n_parts)))).alias("part", "values")]

    def _cells(self, queries: DataFrame, score, schema: str) -> DataFrame:
        """Apply ``score`` to every block of rows with every block of queries, part by part."""
        cell = ["part", "rows", "queries"]
        rows = _spread(self.rows, "rows", "queries", self.query_blocks)
        queries = queries.toDF(*queries.columns)  # both sides stem from the same table: new columns tell them apart
        return rows.groupBy(cell).cogroup(queries.groupBy(cell)).applyInArrow(score, schema)

    def named(self, cutoffs: DataFrame | None = None) -> DataFrame:
        """``query``, ``rows`` (a block) and ``ids``: what each part names, by rank at first, then by its share of the cutoff."""
        width, depth, by_rank = self.width, self.k * FIRST_DEPTH, cutoffs is None
        queries = self.queries.withColumn("share", F.lit(None).cast("double"))
        if not by_rank:
            share = cutoffs.select(F.col("query").alias("id"), (F.col("cutoff") / self.n_parts).alias("share"))
            queries = self.queries.join(share, "id", "left")

        def name(rows: pa.Table, asked: pa.Table) -> pa.Table:
            out = []
            if rows.num_rows and asked.num_rows:
                ids, values = rows["id"].to_numpy(), _matrix(rows["values"], width)
                query_ids, query_values = asked["id"].to_numpy(), _matrix(asked["values"], width)
                # No cutoff (too few rows to fill a list) lets every row through. A share is rounded down to stay safe.
                share = np.floor(np.nan_to_num(asked["share"].to_numpy(zero_copy_only=False).astype(float), nan=-np.inf))
                for a in range(0, len(query_ids), STEP):
                    scores = _scores(query_values[a:a + STEP], values)
                    if by_rank:
                        best = np.argpartition(-scores, min(depth, len(ids) - 1), axis=1)[:, :depth]
                        out += [(q, ids[b[ids[b] != q]]) for q, b in zip(query_ids[a:a + STEP], best)]
                    else:
                        enough = scores >= share[a:a + STEP, None]
                        out += [(q, ids[e & (ids != q)]) for q, e in zip(query_ids[a:a + STEP], enough)]
            block = rows["rows"][0].as_py() if rows.num_rows else None
            out = [(q, block, found) for q, found in out if len(found)]
            return pa.table([pa.array(list(c), t) for c, t in zip(zip(*out) if out else [[], [], []], [pa.int64(), pa.int32(), pa.list_(pa.int64())])],
                            ["query", "rows", "ids"])

        return self._cells(_spread(queries, "queries", "rows", self.row_blocks), name, "query long, rows int, ids array<long>")

    def full_scores(self, named: DataFrame) -> DataFrame:
        """``query``, ``id`` and ``score`` of the best k of the named rows in each block: every part adds its share of the score."""
        width, k = self.width, self.k
        wanted = named.groupBy("query", "rows").agg(F.array_distinct(F.flatten(F.collect_list("ids"))).alias("ids"))
        queries = self.queries.join(wanted.withColumnRenamed("query", "id"), "id")

        def add(rows: pa.Table, asked: pa.Table) -> pa.Table:
            out = []
            if rows.num_rows:
                ids, values = rows["id"].to_numpy(), _matrix(rows["values"], width)
                order = np.argsort(ids)
                for q, vector, found in zip(asked["id"].to_pylist(), _matrix(asked["values"], width) if asked.num_rows else [], asked["ids"]):
                    found = found.values.to_numpy()
                    out.append((q, rows["rows"][0].as_py(), found, _scores(vector[None], values[order[np.searchsorted(ids, found, sorter=order)]])[0]))
            types = [pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64())]
            return pa.table([pa.array(list(c), t) for c, t in zip(zip(*out) if out else [[]] * 4, types)], ["query", "rows", "ids", "scores"])

        partial = self._cells(queries, add, "query long, rows int, ids array<long>, scores array<long>")
        # All parts list a query's rows in one order, so their scores add up place by place.
        total = F.aggregate(F.slice("parts", 2, self.n_parts), F.col("parts")[0], lambda s, p: F.zip_with(s, p, lambda x, y: x + y))
        summed = partial.groupBy("query", "rows").agg(F.first("ids").alias("ids"), F.collect_list("scores").alias("parts")).select(
            "query", F.arrays_zip("ids", total.alias("scores")).alias("found"))
        best = F.slice(F.array_sort(F.transform("found", lambda x: F.struct((-x["scores"]).alias("less"), x["ids"].alias("id")))), 1, k)
        return summed.select("query", F.explode(best).alias("x")).select("query", F.col("x.id").alias("id"), (-F.col("x.less")).alias("score"))


def _ranked(scores: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 20, parts: int = PARTS) -> DataFrame:
    """The ``k`` rows of highest inner product for each row that ``is_query`` picks, itself left out.

    ``vectors`` holds ``id`` (long) and ``vector`` (array of long). Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``;
    ties go to the smaller id, and fewer rows than ``k`` are all returned. Rows with a null id or vector take no part, a shorter
    vector counts as filled up with zeros, and of rows that share an id only the smallest vector is searched. Scores must
    fit in 64 bits.
    """
    usable = saved(vectors.where("id is not null and vector is not null").groupBy("id").agg(F.min("vector").alias("vector")))
    # Of equal vectors only the k + 1 smallest ids can be among a query's best, so a vector repeated at will costs no more.
    copies = Window.partitionBy("vector").orderBy("id")
    candidates = saved(usable.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy"))
    search = Search(candidates, usable.where(is_query), k, parts)
    first = _ranked(search.full_scores(search.named()), k)
    cutoffs = saved(first.groupBy("query").agg(F.when(F.count(F.lit(1)) == k, F.min("score")).alias("cutoff")))
    found = _ranked(search.full_scores(search.named(cutoffs)), k)
    return found.select(F.col("query").alias("query_id"), F.col("rank").cast("int").alias("rank"), F.col("id").alias("vec_id"), "score")


def top_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest integer inner products for every twentieth row of ``embeddings``, against all rows."""
    rows = read(spark, data_dir, "embeddings")
    return top_inner_products(rows.select(F.col("vec_id").alias("id"), integer_vectors(rows, "embedding").alias("vector")), F.col("id") % 20 == 0)
