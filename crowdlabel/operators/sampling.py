"""Reproducible ranking, quotas and samples that do not depend on partitioning.

Every random choice comes from ``seeded_hash(salt, id)``. Ranks inside a
stratum are computed in two levels so that a stratum holding a large share of
the rows is never ranked in a single task:

1. the hash's top bits give a bucket; rows are counted per (stratum, bucket),
   a table of at most ``strata x 2^bits`` rows;
2. a running sum over that small table gives each bucket's offset;
3. rows are ranked only inside their (stratum, bucket), which spreads the
   window over up to 2^bits tasks per stratum; rank = offset + local rank.

Because the bucket is a prefix of the sort key, the result is exactly the
rank by (hash, id) within the stratum.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdlabel.functions.hashing import HASH_BITS, seeded_hash, seeded_uniform

BUCKET_BITS = 10


def ranked_by_key(df: DataFrame, strata: Sequence[str], sort_key: Column, bucket: Column,
                  tie: str, rank_col: str = "rank", size_col: str = "stratum_size") -> DataFrame:
    """Adds ``rank`` (1..n within each stratum, by sort_key then ``tie``) and ``stratum_size``.

    ``bucket`` must be non-decreasing in ``sort_key``; it only spreads the work.
    """
    strata = list(strata)
    base = df.withColumn("_sk", sort_key).withColumn("_bk", bucket)
    counts = base.groupBy(*strata, "_bk").agg(F.count(F.lit(1)).alias("_nb"))
    before = Window.partitionBy(*strata).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*strata)
    offsets = counts.select(*strata, "_bk",
                            F.coalesce(F.sum("_nb").over(before), F.lit(0)).alias("_off"),
                            F.sum("_nb").over(whole).alias(size_col))
    keys = strata + ["_bk"]
    cond = reduce(lambda a, b: a & b, [base[k].eqNullSafe(offsets[k]) for k in keys])
    joined = base.join(offsets, cond).select(base["*"], offsets["_off"], offsets[size_col])
    local = Window.partitionBy(*strata, "_bk").orderBy("_sk", tie)
    return (joined.withColumn(rank_col, F.col("_off") + F.row_number().over(local))
            .drop("_sk", "_bk", "_off"))


def hash_rank(df: DataFrame, strata: Sequence[str], salt: str, id_col: str,
              rank_col: str = "rank", size_col: str = "stratum_size", bits: int = BUCKET_BITS) -> DataFrame:
    """Rank rows within each stratum by (seeded_hash(salt, id), id): a reproducible random order."""
    h = seeded_hash(salt, F.col(id_col))
    return ranked_by_key(df, strata, h, F.shiftright(h, HASH_BITS - bits), id_col, rank_col, size_col)


def exact_decimal(x) -> Column:
    """A fraction as an exact decimal literal (no binary floating point)."""
    return F.lit(Decimal(str(x))).cast("decimal(20,10)")


def quota_floor_plus_one(n: Column, p) -> Column:
    """min(n, floor(n * p) + 1) in exact decimal arithmetic."""
    return F.least(n, F.floor(n.cast("decimal(20,0)") * exact_decimal(p)).cast("bigint") + 1)


def quota_ceil(n: Column, p) -> Column:
    """min(n, ceil(n * p)) in exact decimal arithmetic."""
    return F.least(n, F.ceil(n.cast("decimal(20,0)") * exact_decimal(p)).cast("bigint"))


def quota_round_half_even(n: Column, frac) -> Column:
    """round_half_even(n * frac) in exact decimal arithmetic."""
    return F.bround(n.cast("decimal(20,0)") * exact_decimal(frac), 0).cast("bigint")


def largest_remainder(sizes: DataFrame, label_col: str, numer: Column, denom: Column, total: Column) -> DataFrame:
    """Shares ``total`` among strata in proportion numer/denom by largest remainder.

    ``sizes`` is the small per-stratum table. Each stratum first gets
    floor(numer / denom); the remaining units go one each to the strata with the
    largest remainders, ties by label ascending. Exact decimal arithmetic throughout.
    Adds ``quota``.
    """
    numer, denom = numer.cast("decimal(38,0)"), denom.cast("decimal(19,0)")
    s = sizes.withColumn("_rem", numer % denom) \
             .withColumn("_base", ((numer - F.col("_rem")) / denom).cast("bigint")) \
             .withColumn("_total", total)
    w_all = Window.partitionBy(F.lit(0))
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("_rem").desc(), F.col(label_col).asc())
    s = s.withColumn("_left", F.col("_total") - F.sum("_base").over(w_all)) \
         .withColumn("_pos", F.row_number().over(order))
    return s.withColumn("quota", F.col("_base") + F.when(F.col("_pos") <= F.col("_left"), 1).otherwise(0)) \
            .drop("_base", "_rem", "_total", "_left", "_pos")


def replicate_sample(df: DataFrame, strata: Sequence[str], n: int, replicates: int, salt: str,
                     id_col: str) -> DataFrame:
    """R independent samples of min(n, stratum size) rows per stratum, without replacement.

    Rows are replicated per replicate and ranked by an independent hash; the
    literal bound lets Spark keep only n rows per group in each map task before
    the exchange, so the shuffle is bounded by n x strata x R per task.
    Adds ``replicate``.
    """
    reps = df.withColumn("replicate", F.explode(F.sequence(F.lit(1), F.lit(int(replicates)))))
    h = seeded_hash(F.concat(F.lit(salt + ":"), F.col("replicate").cast("string")), F.col(id_col))
    w = Window.partitionBy("replicate", *strata).orderBy("_h", id_col)
    return (reps.withColumn("_h", h).withColumn("_r", F.row_number().over(w))
            .filter(F.col("_r") <= int(n)).drop("_h", "_r"))


def weighted_sample_key(weight: Column, salt: str, id_col: str) -> Column:
    """Efraimidis-Spirakis key -ln(u)/w: the m smallest keys are a weighted sample without replacement."""
    return -F.log(seeded_uniform(salt, F.col(id_col))) / weight
