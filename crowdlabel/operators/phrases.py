"""Merges frequent word pairs into single tokens, so that topic models see 'new_york' instead of two words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdlabel.operators.text import adjacent_pairs

JOINER = "_"


def _first_of_each(at: Column) -> Column:
    """Of sorted positions where a pair starts, those that a left-to-right reader merges: a merged pair uses up two tokens."""
    return F.aggregate(at, F.array().cast("array<int>"), lambda kept, p: F.when(
        (F.size(kept) == 0) | (p > F.element_at(kept, -1) + 1), F.concat(kept, F.array(p))).otherwise(kept))


def _joined(tokens: Column, at: Column) -> Column:
    """``tokens`` with those at each position of ``at`` and after it joined into one."""
    def piece(p: Column, i: Column) -> Column:
        start = F.when(i == 0, 0).otherwise(F.get(at, i - 1) + 2)
        pair = F.concat(F.get(tokens, p), F.lit(JOINER), F.get(tokens, p + 1))
        return F.concat(F.slice(tokens, start + 1, p - start), F.array(pair))

    rest = F.element_at(at, -1) + 2
    return F.concat(F.flatten(F.transform(at, piece)), F.slice(tokens, rest + 1, F.size(tokens) - rest))


def merge_phrases(docs: DataFrame, pairs: DataFrame, tokens: str = "tokens") -> DataFrame:
    """``docs`` with each token list read from left to right and every pair of ``pairs`` put together as 'a_b'.

    ``pairs`` holds ``token_a`` and ``token_b``. A token belongs to one pair at most: with (a, b) and (b, c), a b c gives a_b c.
    Equal token lists are merged once; only lists that hold a pair take part in the join.
    """
    keyed = docs.withColumn("_list", F.md5(F.array_join(tokens, " ").cast("binary")))
    lists = keyed.where(F.size(tokens) > 1).groupBy("_list").agg(F.first(tokens).alias("_tokens"))
    starts = lists.select("_list", F.posexplode(adjacent_pairs(F.col("_tokens"))).alias("_at", "_pair"))
    known = pairs.select(F.col("token_a").alias("_a"), F.col("token_b").alias("_b")).distinct()
    found = starts.join(known, (F.col("_pair.a") == F.col("_a")) & (F.col("_pair.b") == F.col("_b"))) \
        .groupBy("_list").agg(_first_of_each(F.sort_array(F.collect_list("_at"))).alias("_at"))
    merged = keyed.join(found, "_list", "left")
    return merged.withColumn(tokens, F.when(F.col("_at").isNull(), F.col(tokens)).otherwise(_joined(F.col(tokens), F.col("_at")))) \
        .select(docs.columns)
