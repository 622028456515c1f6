"""Group near-duplicate documents: SetSketch registers find candidates, whole shingle sets decide.

A document is its set of distinct shingles (runs of ``width`` words). Every shingle throws points on a line, a Poisson
process with a register drawn for each point, and a register keeps the logarithm of its first point. Registers of a union
are the minima of its parts' registers, and two documents agree in a register about as often as their sets are alike.

1. Documents with equal sets form a class, and one sketch stands for it.
2. Registers are cut into bands of four; classes that agree in a whole band meet in a bucket. Sets with similarity 0.8
   miss each other in all 32 bands once in 20 million times.
3. A bucket of thousands isn't expanded into pairs. First every class is compared with the centres of its buckets, the
   classes whose buckets are fullest. Only classes of a bucket that are still
   in different groups are then compared with each other, all of them, so no link between groups is lost: first by
   registers in each bucket, then by shingle sets, which move once for a whole cluster of similar classes.
4. A pair's registers give the likelihood of its similarity. Pairs that can't reach the threshold go, and for the
   others the shingle sets are made from the texts and compared exactly.
5. Links become groups by alternating large-star and small-star steps.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdlabel.llm.common import GOLDEN, mix, read, saved, shingle_sets, slices

WIDTH = 5
PERCENT = 80
BANDS, ROWS = 32, 4
REGISTERS = BANDS * ROWS
BASE = 1.001  # two unrelated sets agree in a register once in 4,000 times, and in a band hardly ever at any number of documents
LOWEST = -21_000  # registers fill two bytes: first points from e^-21, the smallest of a billion, up to e^44
BLOCK, BLOCK_SHINGLES = 1000, 1_000_000
MARGIN = 0.18  # five standard errors of a similarity of 0.8 estimated from 128 registers
_SCALE = np.log(BASE)


def set_sketch(sets: list[np.ndarray], reach: float = 12.0) -> np.ndarray:
    """One row of registers a set, none of them empty sets: rounded logarithms of each register's smallest point.

    Points beyond ``reach`` over a set's size are not made, as they are hardly ever the first of a register; for the
    sets where one still lacks its first point, more are made.
    """
    sizes = np.array([len(s) for s in sets])
    owner, h = np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets)
    first = np.full(len(sets) * REGISTERS, np.inf)
    x, limit, drawn = np.zeros(len(h)), (reach / sizes)[owner], 0
    while len(h):
        width = 1 if drawn < 8 else 32
        draws = mix(h[:, None] + np.arange(drawn + 1, drawn + width + 1, dtype=np.uint64) * GOLDEN)
        gaps = -np.log(((draws >> np.uint64(11)).astype(float) + 0.5) * 2.0 ** -53) / REGISTERS
        points = x[:, None] + np.cumsum(gaps, axis=1)
        near = points <= limit[:, None]
        register = owner[:, None] * REGISTERS + (draws & np.uint64(REGISTERS - 1)).astype(np.int64)
        np.minimum.at(first, register[near], points[near])
        go = near[:, -1]
        h, owner, limit, x, drawn = h[go], owner[go], limit[go], points[go, -1], drawn + width
    first = first.reshape(len(sets), REGISTERS)
    if len(short := np.flatnonzero(np.isinf(first).any(axis=1))):
        return_rows = set_sketch([sets[i] for i in short], reach * 3)
    registers = np.clip(np.floor(np.log(np.where(np.isinf(first), 1, first)) / _SCALE) - LOWEST, 0, 65_535).astype(np.uint16)
    if len(short):
        registers[short] = return_rows
    return registers


def likely_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """The similarity of greatest likelihood for pairs of register rows and set sizes, by golden-section steps.

    A register of ``a`` is the lower one if a shingle that only ``a`` has came first, and by how much doesn't matter.
    """
    u, v = size_a / (size_a + size_b), size_b / (size_a + size_b)
    lower, higher = (a < b).sum(axis=1), (a > b).sum(axis=1)
    equal = a.shape[1] - lower - higher
    odds = lambda x: -np.log1p(-np.clip(x, 1e-12, 1) * (BASE - 1) / BASE) / _SCALE

    def likelihood(j: np.ndarray) -> np.ndarray:
        p, q = odds(u - v * j), odds(v - u * j)
        return lower * np.log(p) + higher * np.log(q) + equal * np.log(np.maximum(1 - p - q, 1e-12))

    low, high, g = np.zeros(len(a)), np.minimum(size_a, size_b) / np.maximum(size_a, size_b), (5 ** 0.5 - 1) / 2
    for _ in range(25):
        x, y = high - g * (high - low), low + g * (high - low)
        left = likelihood(x) > likelihood(y)
        low, high = np.where(left, low, x), np.where(left, y, high)
    return (low + high) / 2


def _sketched(docs: DataFrame, width: int) -> DataFrame:
    def sketched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sets = shingle_sets(part.column(1), width)
            sizes = np.array([len(s) for s in sets])
            full = np.flatnonzero(sizes)
            registers = np.zeros((len(sets), REGISTERS), np.uint16)
            if len(full):
                registers[full] = set_sketch([sets[i] for i in full])
            digests = [[int(mix(s ^ np.uint64(k)).sum(dtype=np.uint64).view(np.int64)) for s in sets] for k in (1, 2)]
            bands = pa.FixedSizeListArray.from_arrays(pa.array(registers.view(np.int64).ravel()), BANDS).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sizes), *map(pa.array, digests), bands], names)

    names = ["doc_id", "n_shingles", "digest", "digest2", "bands"]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketched, "doc_id long, n_shingles long, digest long, digest2 long, bands array<long>")


def groups(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node it is linked with over any number of ``a``, ``b`` links, for all linked nodes."""
    links, before = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()), None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = saved(small.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct())
        state = tuple(links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).head())
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("low"))
        before = state


def _linked(pairs: DataFrame, classes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose shingle sets reach ``percent``."""
    def likely(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (batch.column(k).flatten().to_numpy(zero_copy_only=False).view(np.uint16).reshape(-1, REGISTERS) for k in (2, 3))
                n, m = (batch.column(k).to_numpy().astype(float) for k in (4, 5))
                found = likely_similarity(a, b, n, m) >= percent / 100 - MARGIN
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(found))

    def exact(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for x, y in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                shared = len(x) + len(y) - len(np.union1d(x, y))
                found.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(found, pa.bool_()))

    side = lambda df, name, value: df.select(F.col("node").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in value))
    # The larger set times the threshold can't exceed the smaller one.
    rows = (pairs.join(side(classes, "a", ("bands", "n_shingles")), "a").join(side(classes, "b", ("bands", "n_shingles")), "b")
            .where(f"100 * least(n_shingles_a, n_shingles_b) >= {percent} * greatest(n_shingles_a, n_shingles_b)"))
    near = rows.select("a", "b", "bands_a", "bands_b", "n_shingles_a", "n_shingles_b").mapInArrow(likely, "a long, b long")
    rows = near.join(side(sets, "a", ("shingles",)), "a").join(side(sets, "b", ("shingles",)), "b")
    return rows.select("a", "b", "shingles_a", "shingles_b").mapInArrow(exact, "a long, b long")


def _joined(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest of the places 0 to ``n`` - 1 that each of them reaches over the links ``a``, ``b``."""
    label = np.arange(n)
    while True:
        low, before = np.minimum(label[a], label[b]), label.copy()
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        label = label[label]
        if (label == before).all():
            return label


def _alike(members: pa.StructArray, apart: bool, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of members in different groups (and parts, if ``apart``) whose registers allow a similarity of ``percent``."""
    part, group, sizes = (members.field(c).to_numpy() for c in ("part", "group_node", "n_shingles"))
    registers = members.field("bands").flatten().to_numpy().view(np.uint16).reshape(-1, REGISTERS)
    n, places = len(part), np.arange(len(part))
    step = max(1, 30_000 // n)
    for at in range(0, n, step):
        i = places[at:at + step, None]
        ok = (i < places) & (group[i] != group) & (100 * np.minimum(sizes[i], sizes) >= percent * np.maximum(sizes[i], sizes))
        i, j = np.nonzero(ok & (part[i] != part) if apart else ok)
        i += at
        near = (registers[i] == registers[j]).sum(axis=1) >= (percent / 100 - MARGIN) * REGISTERS
        if near.any():
            yield i[near], j[near]


def _shared(sets: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many shingles the sets at ``a`` and ``b`` share; ``a`` ascends."""
    ends = np.cumsum([len(s) for s in sets])
    numbers = np.split(np.unique(np.concatenate(sets), return_inverse=True)[1], ends[:-1])
    marked, out = np.zeros(ends[-1], np.int32), []
    for i, others in zip(np.unique(a), np.split(b, np.flatnonzero(np.diff(a)) + 1)):
        marked[numbers[i]] = 1
        starts = np.cumsum([0, *(len(numbers[j]) for j in others[:-1])])
        out.append(np.add.reduceat(marked[np.concatenate([numbers[j] for j in others])], starts))
        marked[numbers[i]] = 0
    return np.concatenate(out)


def _across(met: DataFrame, classes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between groups: all classes that meet in a ``bucket`` and differ in ``group_node`` are compared inside tasks.

    Registers tell which classes of a bucket are similar, and classes connected by that form a cluster. The shingle sets
    are then compared within clusters. Large buckets and clusters are cut into parts, and each two parts are one task's
    row. A row gives links that connect what belongs together, not every pair.
    """
    def linked(exactly: bool):
        def links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = []
                for apart, members in zip(batch.column(0).to_pylist(), batch.column(1)):
                    members = members.values
                    node, pairs = members.field("node").to_numpy(), []
                    if exactly:
                        sizes = members.field("n_shingles").to_numpy()
                        shingles = [np.frombuffer(x.as_py(), np.uint64) for x in members.field("shingles")]
                    for i, j in _alike(members, apart, percent):
                        if exactly:
                            both = _shared(shingles, i, j)
                            near = 100 * both >= percent * (sizes[i] + sizes[j] - both)
                            i, j = i[near], j[near]
                        pairs.append((i, j))
                    if pairs:
                        low = _joined(len(node), *map(np.concatenate, zip(*pairs)))
                        own = low != np.arange(len(node))
                        found.append((node[own], node[low[own]]))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["a", "b"])
        return links

    def compared(members: DataFrame, key: str, exactly: bool) -> DataFrame:
        """Members have ``parts``, the number of parts that their bucket or cluster is cut into."""
        part = F.pmod(F.xxhash64("node"), F.col("parts"))
        cells = members.withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        member = F.struct("part", "node", "group_node", "n_shingles", "bands", *["shingles"] * exactly)
        cells = cells.groupBy(key, F.least("part", "other").alias("x"), F.greatest("part", "other").alias("y")).agg(F.collect_list(member).alias("members"))
        return cells.where("size(members) > 1").select(F.expr("x <> y").alias("apart"), "members").mapInArrow(linked(exactly), "a long, b long")

    sketches = classes.select("node", "n_shingles", "bands")
    mixed = (met.groupBy("bucket").agg(F.min("group_node").alias("x"), F.max("group_node").alias("y"), F.ceil(F.count("*") / BLOCK).alias("parts"))
             .where("x < y").select("bucket", "parts"))
    similar = groups(compared(met.join(mixed, "bucket").join(sketches, "node"), "bucket", False))
    similar = similar.unionByName(similar.select(F.col("low").alias("node"), "low")).distinct()
    members = similar.join(sketches, "node").join(met.select("node", "group_node").distinct(), "node")
    parts = F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES)).alias("parts")
    return compared(members.join(members.groupBy("low").agg(parts), "low").join(sets, "node"), "low", True)


def near_duplicates(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``doc_id`` and ``text``.

    Documents are linked if their shingle sets share at least ``percent`` percent of their union. ``component_id`` is the
    smallest ``doc_id`` reachable over links, and the document that has it is ``kept``. Words are runs of characters other
    than ASCII white space, with A-Z as a-z; a text of fewer than ``width`` words is one shingle, and one without words
    (null, empty or blank) is linked with nothing. Rows that share a ``doc_id`` are one document: links of any of them
    count for all. A row without ``doc_id`` is linked with nothing and kept.
    """
    def shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array([s.tobytes() for s in shingle_sets(part.column(1), width)], pa.binary())], ["node", "shingles"])

    sketches = saved(_sketched(docs, width))
    digest = ["digest", "digest2", "n_shingles"]
    usable = sketches.where("n_shingles > 0 and doc_id is not null")
    classes = usable.groupBy(*digest).agg(F.min("doc_id").alias("node"), F.min_by("bands", "doc_id").alias("bands"))
    classes = saved(classes.select("node", "n_shingles", "bands", "digest", "digest2"))
    met = classes.select("node", F.posexplode("bands").alias("band", "value")).select("node", F.xxhash64("band", "value").alias("bucket"))
    full = met.groupBy("bucket").agg(F.count(F.lit(1)).alias("many")).where("many > 1")
    met = saved(met.join(full, "bucket").distinct())
    central = met.groupBy("node").agg(F.sum("many").alias("central"))
    met = saved(met.join(central, "node").select("node", "bucket", F.struct("central", (-F.col("node")).alias("minus")).alias("rank")))
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text").join(central.select("node"), "node", "left_semi")
    sets = saved(texts.dropDuplicates(["node"]).mapInArrow(shingles, "node long, shingles binary"))
    by_node = classes.dropDuplicates(["node"])

    centres = met.groupBy("bucket").agg((-F.max("rank")["minus"]).alias("b"))
    others = saved(met.join(centres, "bucket").where("node <> b").select("node", "bucket", "b"))
    links = saved(_linked(others.select(F.col("node").alias("a"), "b").distinct(), by_node, sets, percent))
    group = groups(links)
    others = others.select("node", "bucket").join(group, "node", "left").select("node", "bucket", F.coalesce("low", "node").alias("group_node"))
    # All have been compared with the centres of their buckets.
    links = links.unionByName(_across(others, by_node, sets, percent))

    copies = usable.join(classes.select(*digest, "node"), digest).where("doc_id <> node").select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    shared = groups(links.unionByName(copies.distinct()))
    component = F.coalesce("low", "doc_id")
    return (sketches.join(shared, sketches["doc_id"] == shared["node"], "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")))


def grouped_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents' groups of near duplicates: four-word shingles, at least 80% in common."""
    return near_duplicates(read(spark, data_dir, "documents"), width=4)
