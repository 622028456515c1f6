"""Expressions over fixed-length numeric arrays (scores, weights, vectors).

All are built-in higher-order functions, evaluated in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def arr_sum(x: Column) -> Column:
    return F.aggregate(x, F.lit(0.0), lambda acc, v: acc + v.cast("double"))


def arr_mean(x: Column) -> Column:
    return arr_sum(x) / F.size(x)


def arr_sd(x: Column, ddof: int = 0) -> Column:
    """Population (ddof=0) or sample (ddof=1) standard deviation of the array's values."""
    mean = arr_mean(x)
    ss = F.aggregate(x, F.lit(0.0), lambda acc, v: acc + (v - mean) * (v - mean))
    return F.sqrt(ss / (F.size(x) - F.lit(ddof)))


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")),
                       F.lit(0.0), lambda acc, v: acc + v)


def norm(a: Column) -> Column:
    return F.sqrt(dot(a, a))


def cosine(a: Column, b: Column) -> Column:
    """Cosine similarity; null when either array is all zeros."""
    d = norm(a) * norm(b)
    return F.when(d > 0, dot(a, b) / d)


def argmax_lowest(x: Column) -> Column:
    """0-based index of the largest value; ties go to the lowest index."""
    m = F.array_max(x)
    return F.array_position(x, m) - 1


def is_zero_vector(x: Column) -> Column:
    return F.forall(x, lambda v: v == 0)
