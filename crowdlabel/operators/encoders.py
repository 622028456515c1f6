"""Text vectors from a supplied encoder: a table of word vectors, or a model that maps batches of texts to vectors."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.ml.functions import array_to_vector, predict_batch_udf, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from crowdlabel.functions.arrays import is_zero_vector
from crowdlabel.functions.text import split_words

EDGES = r"^[\p{P}\p{S}]+|[\p{P}\p{S}]+$"


def encoder_words(text: Column) -> Column:
    """Lowercase words between white space, without punctuation and symbols at their ends."""
    return F.filter(F.transform(split_words(F.lower(text)), lambda w: F.regexp_replace(w, EDGES, "")), lambda w: w != "")


def usable_word_vectors(words: DataFrame) -> DataFrame:
    """``word`` and ``vector`` of the words that have one; an all-zero vector says nothing about a word and counts as none."""
    return words.where(F.col("vector").isNotNull() & ~is_zero_vector(F.col("vector"))).select("word", "vector")


def pool_words(docs: DataFrame, words: DataFrame, keys: Sequence[str], text: str = "text") -> DataFrame:
    """Per ``keys``: ``vector``, the mean vector of all words of its texts, and ``n_words``, how many words that covers.

    Each occurrence of a word counts. Keys without a known word have no row. Words are counted before they meet their
    vectors, and sums are partial, so one key may hold any number of texts.
    """
    counts = docs.select(*keys, F.explode(encoder_words(F.col(text))).alias("word")).groupBy(*keys, "word").agg(F.count(F.lit(1)).alias("n"))
    known = usable_word_vectors(words).select("word", array_to_vector(F.transform("vector", lambda x: x.cast("double"))).alias("v"))
    pooled = counts.join(known, "word").groupBy(*keys).agg(
        Summarizer.mean(F.col("v"), F.col("n").cast("double")).alias("mean"), F.sum("n").alias("n_words"))
    return pooled.select(*keys, vector_to_array("mean").alias("vector"), "n_words")


def encode_texts(text: Column, load_encoder: Callable[[], Callable[[np.ndarray], np.ndarray]], batch_size: int = 256) -> Column:
    """The vectors that a supplied model gives for ``text``.

    ``load_encoder`` runs once in each Python worker and returns the function from an array of texts to a matrix with one row each.
    """
    return predict_batch_udf(load_encoder, return_type=ArrayType(FloatType()), batch_size=batch_size)(F.coalesce(text, F.lit("")))
