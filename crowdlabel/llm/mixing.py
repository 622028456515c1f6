"""Mix sources to target weights: how many words of each source, and how many copies of each document.

Entropy balancing: among all document rates from 0 to ``most`` that take each source's target number of words, choose
those nearest to taking every document ``most / 2`` times, in binary entropy weighted by ``size + mean size``. The
solution tilts the odds of a document exponentially, rate = most * sigmoid(tilt * size / (size + mean)), and the tilts
are the minimum of a convex dual, found by Newton steps. Rates depend only on a document's source and size, so the steps
run over a table of counts by source and size, and all is DataFrame work.

Rates become copies by systematic rounding along each source's sizes: the copies of any range of sizes differ from its
sum of rates by less than one. What a source's long documents then lack or have too much is spread over its short
ones, so its words come near the target. Which of the equal-sized documents get
the extra copy is decided by a hash of their ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crowdlabel.llm.common import read, saved

WEIGHTS = (5.0, 2.0, 1.0)
TOTAL = 1.5
MOST = 2
TOLERANCE = 1e-7
STEPS = 60


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, total: float = TOTAL, most: int = MOST) -> DataFrame:
    """``source``, ``source_size``, ``mean_size`` and ``target``, for rows of ``source``, ``size`` and a count ``n``.

    Sources by code point, null last, weigh ``weights`` in turn and share ``total`` times all words; a target stops at
    ``most`` times its source's words and the others share what is over.
    """
    sources = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"),
                                          (F.sum(F.col("size") * F.col("n")) / F.sum("n")).alias("mean_size"))
    # One row a source from here on. The sources that reach their limit are those with the lowest limit per weight.
    by_name, every = Window.orderBy(F.col("source").asc_nulls_last()), Window.partitionBy()
    turn = F.array(*map(F.lit, weights))[((F.row_number().over(by_name) - 1) % len(weights)).cast("int")]
    limit = F.col("source_size") * F.lit(float(most))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0.0)
    level = ((F.sum("source_size").over(every) * total - F.coalesce(F.sum("limit").over(before), zero))
             / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), zero)))
    first = F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct("place", "level"))).over(every)
    return (sources.withColumn("weight", turn).withColumn("limit", limit).withColumn("level", level)
            .withColumn("place", F.row_number().over(by_limit)).withColumn("shared", first["level"])
            .withColumn("target", F.least("limit", F.coalesce(F.col("shared") * F.col("weight"), F.col("limit"))))
            .select("source", "source_size", "mean_size", "target"))


def _rate(tilt: Column, most: int) -> Column:
    share = F.col("size") / (F.col("size") + F.col("mean_size"))
    return F.when(F.col("size") > 0, most / (1 + F.exp(-tilt * share))).otherwise(F.lit(most / 2))


def tilts(cells: DataFrame, targets: DataFrame, most: int = MOST, tolerance: float = TOLERANCE) -> DataFrame:
    """``targets`` with each source's ``tilt``; Newton steps, halving an interval where a step would leave it.

    ``cells`` counts documents by source and size. The steps end when every source is within ``tolerance`` of its
    target. Sources whose target is all or none of what can be taken have an infinite tilt.
    """
    odds = F.log(F.col("target") / (F.col("source_size") * most - F.col("target")))
    state = saved(targets.select("*", F.when(F.col("target") <= 0, F.lit(float("-inf")))
                                 .when(F.col("target") >= F.col("source_size") * most * (1 - 1e-9), F.lit(float("inf")))
                                 .otherwise(odds).alias("tilt"), F.lit(-1e9).alias("low"), F.lit(1e9).alias("high")).coalesce(1))  # one row a source
    cells = cells.where("size > 0").withColumnRenamed("source", "cell_source")
    for _ in range(STEPS):
        share, words = F.col("size") / (F.col("size") + F.col("mean_size")), F.col("size") * F.col("n")
        rate = _rate(F.col("tilt"), most)
        sums = (state.where("abs(tilt) < double('infinity')").join(cells, F.col("source").eqNullSafe(F.col("cell_source")))
                .groupBy("source").agg(F.sum(words * rate).alias("taken"), F.sum(words * rate * (1 - rate / most) * share).alias("slope")))
        gap = F.col("taken") - F.col("target")
        low = F.when(gap < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(gap > 0, F.col("tilt")).otherwise(F.col("high"))
        step = F.col("tilt") - gap / F.col("slope")
        done = gap.isNull() | (F.abs(gap) <= tolerance * F.col("target"))
        state = saved(state.join(sums.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")), "left")
                      .withColumns({"low": low, "high": high, "step": step, "done": done})
                      .withColumn("tilt", F.when(F.col("done"), F.col("tilt")).when((F.col("step") > F.col("low")) & (F.col("step") < F.col("high")), F.col("step"))
                                  .when(F.abs("low") == 1e9, F.col("high") - 2 * F.greatest(F.abs("high"), F.lit(1.0)))
                                  .when(F.abs("high") == 1e9, F.col("low") + 2 * F.greatest(F.abs("low"), F.lit(1.0)))
                                  .otherwise((F.col("low") + F.col("high")) / 2))
                      .select(*targets.columns, "tilt", "low", "high", "done").coalesce(1))
        if state.agg(F.coalesce(F.every("done"), F.lit(True))).head()[0]:
            break
    return state.select(*targets.columns, F.round("tilt", 9).alias("tilt"))


def _nearer(planned: DataFrame, most: int) -> DataFrame:
    """Spread what a source lacks or has over its documents of at most a quarter of that, which leaves far less."""
    source, upto = Window.partitionBy("source"), Window.partitionBy("source").orderBy("size")
    gap = F.max("target").over(source) - F.sum(F.col("size") * F.col("given")).over(source)
    room = F.when((F.col("size") == 0) | (F.col("size") * 4 > F.abs("gap")), 0).when(F.col("gap") > 0, most * F.col("n") - F.col("given")).otherwise(F.col("given"))
    part = F.least(F.lit(1.0), F.abs("gap") / F.sum(F.col("size") * F.col("room")).over(source))
    change = F.floor("due") - F.coalesce(F.lag(F.floor("due")).over(upto), F.lit(0))
    return (planned.withColumn("gap", gap).withColumn("room", room).withColumn("part", F.when(F.col("room") > 0, part).otherwise(0.0))
            .withColumn("due", F.sum(F.col("part") * F.col("room")).over(upto) + 0.5)
            .withColumn("given", F.col("given") + F.signum("gap").cast("long") * change).drop("gap", "room", "part", "due"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, total: float = TOTAL, most: int = MOST) -> DataFrame:
    """``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` (0 to ``most``) for each row.

    ``size`` is the number of words (runs of characters other than ASCII white space) of ``text``, 0 for a null. A null
    source is a source of its own. A text without words is taken ``most / 2`` times. Repeated rows are documents of
    their own. An empty table gives an empty one.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sizes = saved(docs.select("doc_id", "source", size.alias("size")))
    cells = saved(sizes.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")))
    tilted = tilts(cells, source_targets(cells, weights, total, most), most)
    upto = Window.partitionBy("source").orderBy("size")
    planned = (cells.withColumnRenamed("source", "cell_source").join(tilted, F.col("source").eqNullSafe(F.col("cell_source")))
               .withColumn("due", F.sum(F.col("n") * _rate(F.col("tilt"), most)).over(upto) + 0.5)
               .withColumn("given", F.floor("due") - F.coalesce(F.lag(F.floor("due")).over(upto), F.lit(0)))
               .select("source", "size", "n", "source_size", "target", "given"))
    planned = _nearer(_nearer(planned, most), most).withColumnsRenamed({"source": "s", "size": "z"})
    # Ranks in two levels: a source and size may hold a third of all rows, so each of its sqrt(n) groups is ranked alone.
    group = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.ceil(F.sqrt("n")))
    placed = sizes.join(planned, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z"))).drop("s", "z").withColumn("group", group)
    cell = ["source", "size", "group"]
    before = Window.partitionBy("source", "size").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    groups = placed.where("given % n > 0").groupBy(*cell).agg(F.count(F.lit(1)).alias("many"))
    groups = groups.select(F.col("source").alias("s"), F.col("size").alias("z"), F.col("group").alias("g"), F.coalesce(F.sum("many").over(before), F.lit(0)).alias("before"))
    rank = F.row_number().over(Window.partitionBy(*cell).orderBy(F.xxhash64("doc_id"), "doc_id"))
    extra = placed.where("given % n > 0").withColumn("rank", rank)
    extra = extra.join(groups, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z")) & (F.col("group") == F.col("g")))
    columns = ["doc_id", "source", "size", "source_size", "target"]
    whole = F.expr("given div n")
    return (extra.select(*columns, (whole + (F.col("before") + F.col("rank") <= F.col("given") % F.col("n")).cast("long")).alias("copies"))
            .unionByName(placed.where("given % n = 0").select(*columns, whole.alias("copies"))))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with their source's target and the words that the mix takes of them."""
    mixed = mix_sources(read(spark, data_dir, "documents"))
    return mixed.select("doc_id", "source", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
