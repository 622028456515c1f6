"""Approximate nearest neighbours by cosine: a neighbour graph built by NN-descent and searched greedily.

NN-descent rests on neighbours of neighbours being likely neighbours. Each vector starts with the nearest ones among
those that share a pivot with it. In every round it brings its neighbours, and some of those that have it as theirs,
together; each of them learns of the others that are nearer than its own. A query then walks the graph: it holds its
``beam`` best vectors so far and looks at the neighbours of each new one until none gets in. All queries take a step
together, as one join of their new vectors with the graph. Compressed vectors of a byte a component serve the search;
the results' scores come from the original ones in double precision.

Equal vectors are one node of the graph, so thousands of copies don't crowd out other neighbours.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crowdlabel.llm.common import read, saved

NEIGHBOURS = 24
ROUNDS = 3
BEAM = 256
PIVOTS = 4096  # at most, with 250 vectors each until then
SHARED = 4
BLOCK = 1000
LEARNT = 6
REVERSE = 8
QUERY_EVERY = 50


def _codes(column: pa.Array) -> np.ndarray:
    """Unit vectors from an array of equally long byte codes."""
    if not len(column):
        return np.zeros((0, 1), np.float32)
    x = np.frombuffer(b"".join(column.to_pylist()), np.int8).reshape(len(column), -1).astype(np.float32)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _best(edges: DataFrame, many: int) -> DataFrame:
    """Per ``node``, its ``many`` nearest as ``near``: an array of similarity and node, best first."""
    single = edges.repartition("node").groupBy("node", "other").agg(F.max("s").alias("s"))
    return single.groupBy("node").agg(F.slice(F.sort_array(F.collect_list(F.struct("s", "other")), asc=False), 1, many).alias("near"))


def _first_edges(nodes: DataFrame, many: int) -> DataFrame:
    """Nearest vectors among those that have a pivot in common, in blocks of bounded size."""
    count = nodes.count()
    chosen = nodes.orderBy(F.xxhash64("node"), "node").limit(min(PIVOTS, max(1, count // 250))).select("code").toArrow()
    pivots = _codes(chosen["code"].combine_chunks())
    shared = min(SHARED, len(pivots))

    def assigned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                part = batch.slice(start, 2000)
                near = np.argpartition(-(_codes(part.column(1)) @ pivots.T), shared - 1, axis=1)[:, :shared]
                rows = pa.array(np.repeat(np.arange(len(near)), shared))
                yield pa.RecordBatch.from_arrays([pa.array(near.ravel()), *(c.take(rows) for c in part.columns)], ["pivot", "node", "code"])

    def compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members in batch.column(0):
                ids, x = members.values.field(0).to_numpy(), _codes(members.values.field(1))
                for at in np.array_split(np.arange(len(ids)), -(-len(ids) // (2 * BLOCK))):
                    k = min(many, len(at) - 1)
                    if k > 0:
                        s = x[at] @ x[at].T
                        np.fill_diagonal(s, -2)
                        top = np.argpartition(-s, k - 1, axis=1)[:, :k]
                        columns = np.repeat(ids[at], k), ids[at][top].ravel(), np.take_along_axis(s, top, 1).ravel()
                        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["node", "other", "s"])

    placed = saved(nodes.select("node", "code").mapInArrow(assigned, "pivot long, node long, code binary"))
    sizes = placed.groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))  # one row a pivot
    part = F.pmod(F.xxhash64("node", "pivot"), F.col("parts"))  # another split for each pivot
    blocks = placed.join(F.broadcast(sizes), "pivot").groupBy("pivot", part.alias("part")).agg(F.collect_list(F.struct("node", "code")).alias("members"))
    return blocks.select("members").mapInArrow(compared, "node long, other long, s float")


def neighbour_graph(nodes: DataFrame, many: int = NEIGHBOURS, rounds: int = ROUNDS) -> DataFrame:
    """``node`` and ``near``, its nearest nodes found, for rows of ``node`` and ``code``."""
    def introduced(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [[], [], []]
            for members in batch.column(0):
                ids, worst = (members.values.field(k).to_numpy() for k in (0, 2))
                x = _codes(members.values.field(1))
                s = x @ x.T
                s[ids[:, None] == ids] = -2
                k = min(LEARNT, len(ids))
                top = np.argpartition(-s, k - 1, axis=1)[:, :k]
                near = np.take_along_axis(s, top, 1)
                row, column = np.nonzero(near > np.maximum(worst[:, None], -1.5))
                for o, values in zip(out, (ids[row], ids[top[row, column]], near[row, column])):
                    o.append(values)
            if out[0]:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(o)) for o in out], ["node", "other", "s"])

    graph = saved(_best(_first_edges(nodes, many), many))
    for _ in range(rounds):
        edges = graph.select("node", F.explode("near").alias("e")).select("node", F.col("e.other").alias("other"), F.col("e.s").alias("s"))
        back = edges.select(F.col("other").alias("node"), F.col("node").alias("other"))
        order = F.row_number().over(Window.partitionBy("node").orderBy(F.xxhash64("node", "other")))
        back = back.withColumn("k", order).where(F.col("k") <= many).drop("k")
        met = edges.select("node", "other").unionByName(back).unionByName(nodes.select("node", F.col("node").alias("other"))).distinct()
        worst = F.when(F.size("near") == many, F.element_at("near", -1)["s"]).otherwise(F.lit(-1.0)).cast("float")
        known = nodes.join(graph.select("node", worst.alias("worst")), "node", "left").select(F.col("node").alias("other"), "code", F.coalesce("worst", F.lit(-1.0).cast("float")).alias("worst"))
        groups = met.join(known, "other").groupBy("node").agg(F.collect_list(F.struct("other", "code", "worst")).alias("members"))
        graph = saved(_best(edges.unionByName(groups.select("members").mapInArrow(introduced, "node long, other long, s float")), many))
    return graph


def search(nodes: DataFrame, graph: DataFrame, queries: DataFrame, beam: int = BEAM) -> DataFrame:
    """``node`` and ``found``, the ``beam`` nearest nodes met, for rows of ``node`` and ``code`` that are in the graph."""
    def looked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [[], [], []]
            own = _codes(batch.column(1))
            for query, q, least, others in zip(batch.column(0).to_pylist(), own, batch.column(2).to_pylist(), batch.column(3)):
                s = np.round(_codes(others.values.field(1)) @ q, 5)
                good = s > least
                for o, values in zip(out, (np.full(good.sum(), query), others.values.field(0).to_numpy()[good], s[good])):
                    o.append(values)
            if out[0]:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(o)) for o in out], ["node", "other", "s"])

    def merged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, fresh = [], []
            for old, new in zip(batch.column(2).to_pylist(), batch.column(3)):
                pool = {n: s for s, n in zip(new.values.field(0).to_pylist(), new.values.field(1).to_pylist())} if new.is_valid else {}
                known = {e["other"]: e["s"] for e in old}
                pool = sorted((pool | known).items(), key=lambda e: (-e[1], e[0]))[:beam]
                found.append([{"s": s, "other": n} for n, s in pool])
                fresh.append([n for n, _ in pool if n not in known])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pool_type), pa.array(fresh, pa.list_(pa.int64()))], ["node", "code", "found", "fresh"])

    pool_type = pa.list_(pa.struct([("s", pa.float32()), ("other", pa.int64())]))
    schema = "node long, code binary, found array<struct<s: float, other: long>>, fresh array<long>"
    edges = graph.select("node", F.explode("near").alias("e")).select("node", F.col("e.other").alias("other"), F.col("e.s").alias("s"))
    back = edges.select(F.col("other").alias("node"), F.col("node").alias("other"), "s")
    order = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("s"), "other"))
    both = edges.drop("s").unionByName(back.withColumn("k", order).where(F.col("k") <= REVERSE).drop("k", "s")).distinct()
    # Dealt out by node once: each step then moves the queries' new nodes only.
    near = both.join(nodes.select(F.col("node").alias("other"), "code"), "other").groupBy("node").agg(F.collect_list(F.struct("other", "code")).alias("others"))
    near = saved(near.withColumnRenamed("node", "at"))
    state = saved(queries.select("node", "code", F.array(F.struct(F.lit(1.0).cast("float").alias("s"), F.col("node").alias("other"))).alias("found"), F.array("node").alias("fresh")))
    while not state.where("size(fresh) > 0").isEmpty():
        least = F.when(F.size("found") == beam, F.element_at("found", -1)["s"]).otherwise(F.lit(-2.0)).cast("float")
        steps = state.select("node", "code", least.alias("least"), F.explode("fresh").alias("at")).join(near, "at")
        seen = steps.select("node", "code", "least", "others").mapInArrow(looked, "node long, other long, s float").distinct()
        new = seen.groupBy("node").agg(F.collect_list(F.struct("s", "other")).alias("new"))
        state = saved(state.join(new, "node", "left").select("node", "code", "found", "new").mapInArrow(merged, schema))
    return state.select("node", "found")


def nearest(vectors: DataFrame, is_query: str, k: int = 5, many: int = NEIGHBOURS, rounds: int = ROUNDS, beam: int = BEAM) -> DataFrame:
    """Each query's ``k`` nearest other rows found: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.

    ``vectors`` has ``vec_id`` and ``embedding``; the SQL condition ``is_query`` marks the queries among them. ``score`` is
    the cosine in double precision, and of equal scores the smaller ``vec_id`` comes first. Vectors that are null, empty
    or zero or hold null or non-finite components take no part, nor do rows without ``vec_id``. All vectors need the
    same length. Rows that share a ``vec_id`` and its vector are one row.
    """
    def coded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                codes = np.rint(x / np.abs(x).max(axis=1, keepdims=True) * 127).astype(np.int8)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([c.tobytes() for c in codes], pa.binary()), batch.column(1), batch.column(2)], ["node", "code", "vector", "ids"])

    whole = "vec_id is not null and size(vector) > 0 and forall(vector, x -> x is not null and abs(x) < double('infinity')) and exists(vector, x -> x <> 0)"
    rows = saved(vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector")).where(whole).distinct())
    # A copy needs at most the k + 1 smallest ids of its vector, one of which may be its own.
    by_vector = rows.withColumn("k", F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))).where(F.col("k") <= k + 1)
    classes = by_vector.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    nodes = saved(classes.select(F.col("ids")[0].alias("node"), "vector", "ids").mapInArrow(coded, "node long, code binary, vector array<double>, ids array<long>"))
    queries = rows.where(is_query).join(nodes.select("node", "code", "vector"), "vector").select("vec_id", "node", "code", "vector")
    found = search(nodes, neighbour_graph(nodes, many, rounds), queries.select("node", "code").distinct(), beam)
    # The codes' order is nearly the true one: eight times k of them are scored exactly.
    close = found.select("node", F.explode(F.slice("found", 1, 8 * k + 1)).alias("e")).select("node", F.col("e.other").alias("other"))
    dot = lambda a, b: F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    others = nodes.select(F.col("node").alias("other"), F.col("vector").alias("near"), "ids")
    scored = (queries.select("vec_id", "node", "vector").join(close, "node").join(others, "other")
              .select(F.col("vec_id").alias("query_id"), (dot("vector", "near") / F.sqrt(dot("vector", "vector")) / F.sqrt(dot("near", "near"))).alias("score"), F.explode("ids").alias("vec_id"))
              .where("vec_id <> query_id"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth one."""
    return nearest(read(spark, data_dir, "embeddings"), f"vec_id % {QUERY_EVERY} = 0")
