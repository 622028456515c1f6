"""Fixed-length token id arrays for transformer heads: numbering a vocabulary and encoding single texts and pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdlabel.operators.sampling import ranked_by_key

CLS, SEP = "[CLS]", "[SEP]"
FEW = 64


def pair_tokens(text: Column) -> Column:
    """Lowercase runs of letters or decimal digits of any script, and every other visible character by itself."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"(?U)[\p{L}\p{Nd}]+|[^\s\x{1c}-\x{1f}]"), F.lit(0))


def number_terms(terms: DataFrame) -> DataFrame:
    """``term`` and its ``id`` from 1 on, the most frequent first, ties by term; ``terms`` has a row for each occurrence.

    Terms are ranked inside small buckets of similar frequency and first letters, so no task orders the whole vocabulary.
    """
    counts = terms.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    few = F.col("n") < FEW
    # Common terms are few: they share a bucket with those of the same power of two.
    bucket = F.struct(F.when(few, -F.col("n")).otherwise(-F.lit(FEW) * F.floor(F.log2("n"))), F.when(few, F.substring("term", 1, 2)).otherwise(""))
    ranked = ranked_by_key(counts, [], F.struct(-F.col("n"), F.col("term")), bucket, "term")
    return ranked.select("term", F.col("rank").cast("int").alias("id"))


def encode_tokens(docs: DataFrame, vocabulary: DataFrame, key: str, tokens: str, unknown: int | None = None) -> DataFrame:
    """``key`` and ``ids``: each token list as ids of ``vocabulary``, in order; a list without tokens has no row.

    Tokens outside the vocabulary become ``unknown``, which is needed only where there are such tokens. ``key`` must be unique.
    """
    placed = docs.select(key, F.posexplode(tokens).alias("_at", "term")).join(vocabulary, "term", "left")
    each = F.struct("_at", F.coalesce("id", F.lit(unknown)).alias("id"))
    return placed.groupBy(key).agg(F.sort_array(F.collect_list(each)).alias("_ids")).select(key, F.col("_ids.id").alias("ids"))


def cut_pair(first: Column, second: Column, room: int) -> tuple[Column, Column]:
    """Both token lists cut to ``room`` tokens together, as if the longer one (the second of equal ones) lost its last token again and again.

    Each side may keep half of the room, the first one more if it is odd, and what the other leaves free.
    """
    half = room // 2
    return (F.slice(first, 1, F.greatest(F.lit(room - half), room - F.size(second))),
            F.slice(second, 1, F.greatest(F.lit(half), room - F.size(first))))


def filled(values: Column, length: int) -> Column:
    """``values`` filled up with zeros to ``length``."""
    return F.concat(values, F.array_repeat(F.lit(0), F.lit(length) - F.size(values)))


def encode_pairs(pairs: DataFrame, first: str, second: str, length: int = 32) -> DataFrame:
    """``pairs``, one row per distinct pair of texts, with ``tokens``, ``input_ids``, ``input_mask`` and ``segment_ids``.

    Tokens are [CLS], the first text, [SEP], the second text, [SEP]; without a second text its [SEP] is left out. Segment ids
    are 1 from the second text on. Ids number all tokens found, the marks included, so none is unknown.
    """
    a, b = cut_pair(pair_tokens(F.col(first)), pair_tokens(F.col(second)), length - 3)
    sides = pairs.withColumn("_a", a).withColumn("_b", b)
    sep = F.array(F.lit(SEP))
    tokens = F.concat(F.array(F.lit(CLS)), "_a", sep, F.when(F.size("_b") > 0, F.concat("_b", sep)).otherwise(F.array().cast("array<string>")))
    key = F.md5(F.to_json(F.struct(first, second), {"ignoreNullFields": "false"}).cast("binary"))
    rows = sides.select(*pairs.columns, key.alias("_key"), tokens.alias("tokens"), (F.size("_a") + 2).alias("_first")).checkpoint()
    ids = encode_tokens(rows, number_terms(rows.select(F.explode("tokens").alias("term"))), "_key", "tokens")
    mask, segments = F.transform("tokens", lambda t: F.lit(1)), F.transform("tokens", lambda t, i: (i >= F.col("_first")).cast("int"))
    return rows.join(ids, "_key").select(*pairs.columns, "tokens", filled(F.col("ids"), length).alias("input_ids"),
                                         filled(mask, length).alias("input_mask"), filled(segments, length).alias("segment_ids"))
