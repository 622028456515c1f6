"""Corpus jobs: tokenizing, cleaning, lemmatizing, phrases, bags of words, TF-IDF and sequence encoding.

Token lists are ``array<string>`` columns transformed with built-in
higher-order functions, so per-row work stays in the JVM. Small fixed
dictionaries (stop words, lexicon) are read once through
``bounded_lookup``, which refuses tables above a row bound, and applied as
literals; corpus-wide statistics (document frequencies, phrase counts) are
grouped aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence
from zlib import crc32

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdlabel.functions.text import split_words, strip_accents, strip_ascii_punctuation

CONTENT_POS = ("NOUN", "ADJ", "VERB", "ADV")
MAX_LOOKUP_ROWS = 100_000


def bounded_lookup(df: DataFrame, max_rows: int = MAX_LOOKUP_ROWS) -> list:
    """Rows of a small dictionary table, refusing tables above ``max_rows``.

    Only fixed-size parameter tables go through here; data tables never do.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"lookup table exceeds {max_rows} rows; join it instead")
    return rows


def string_map(pairs: dict) -> Column:
    if not pairs:
        return F.create_map().cast("map<string,string>")
    return F.create_map(*[x for k, v in sorted(pairs.items()) for x in (F.lit(k), F.lit(v))])


def letter_tokens(text: Column, min_len: int = 2, max_len: int = 15) -> Column:
    """Lowercase, accent-free runs of letters a-z of min_len..max_len letters (longer runs are dropped)."""
    runs = F.regexp_extract_all(strip_accents(F.lower(F.coalesce(text, F.lit("")))), F.lit("([a-z]+)"), 1)
    return F.filter(runs, lambda t: (F.length(t) >= min_len) & (F.length(t) <= max_len))


def all_tokens(text: Column) -> Column:
    """Lowercase, accent-free words and numbers of any script, and each other visible character by itself."""
    pattern = r"([\p{L}\p{M}\p{N}]+|[^\s\p{Z}\p{C}\p{L}\p{M}\p{N}])"
    return F.regexp_extract_all(strip_accents(F.lower(F.coalesce(text, F.lit("")))), F.lit(pattern), 1)


def drop_words(tokens: Column, stop: Sequence[str]) -> Column:
    # Spark looks a word up in a hashed set here; array_contains would compare it with every stop word.
    return F.filter(tokens, lambda t: ~t.isin(*sorted(set(stop)))) if stop else tokens


def looked_up(word: Column, pairs: dict) -> Column:
    """The value of ``word`` in ``pairs``, null if it has none.

    Spark searches a map from its first key on, so the pairs are dealt over small maps by the key's checksum.
    """
    maps = [{} for _ in range(1 + len(pairs) // 4)]
    for k, v in pairs.items():
        maps[crc32(k.encode()) % len(maps)][k] = v
    at = F.crc32(word.cast("binary")) % len(maps)
    return F.try_element_at(F.get(F.array(*[string_map(m).cast("map<string,string>") for m in maps]), at.cast("int")), word)


def clean_tokens(text: Column, stop: Sequence[str], lemma_of: dict) -> Column:
    """Whitespace tokens; drop stop words as written; strip ASCII punctuation; drop empties; lemmatize."""
    words = drop_words(split_words(text), stop)
    stripped = F.filter(F.transform(words, strip_ascii_punctuation), lambda t: t != F.lit(""))
    return F.transform(stripped, lambda t: F.coalesce(looked_up(t, lemma_of), t))


def lemmatize(tokens: Column, lemma_of: dict) -> Column:
    """Replace tokens found in the (content-word) lexicon by their lemma; drop all others."""
    return F.transform(F.filter(tokens, lambda t: t.isin(*sorted(lemma_of))), lambda t: looked_up(t, lemma_of))


def adjacent_pairs(tokens: Column) -> Column:
    n = F.size(tokens)
    return F.arrays_zip(F.slice(tokens, 1, F.greatest(n - 1, F.lit(0))).alias("a"),
                        F.slice(tokens, 2, F.greatest(n - 1, F.lit(0))).alias("b"))


def phrase_scores(docs: DataFrame, tokens: str = "tokens", min_count: int = 5, threshold: float = 10.0) -> DataFrame:
    """Adjacent word pairs scored (n_ab - min_count) * V / (n_a * n_b); V = distinct tokens + distinct pairs."""
    uni = docs.select(F.explode(tokens).alias("t")).groupBy("t").agg(F.count(F.lit(1)).alias("n"))
    pairs = (docs.select(F.explode(adjacent_pairs(F.col(tokens))).alias("p"))
             .groupBy(F.col("p.a").alias("token_a"), F.col("p.b").alias("token_b")).agg(F.count(F.lit(1)).alias("n_ab")))
    # V is one number; it is computed by its own aggregate and passed as a literal.
    v = uni.count() + pairs.count()
    a = uni.select(F.col("t").alias("token_a"), F.col("n").alias("n_a"))
    b = uni.select(F.col("t").alias("token_b"), F.col("n").alias("n_b"))
    scored = (pairs.filter(F.col("n_ab") >= min_count).join(a, "token_a").join(b, "token_b")
              .withColumn("score", (F.col("n_ab") - min_count) * F.lit(float(v)) / (F.col("n_a") * F.col("n_b"))))
    return scored.filter(F.col("score") > threshold).select("token_a", "token_b", "n_ab", "score")


def bag_of_words(docs: DataFrame, id_col: str, tokens: str) -> DataFrame:
    """One row per (document, term) with count, plus the term's document frequency and total count."""
    counts = docs.select(id_col, F.explode(tokens).alias("term")).groupBy(id_col, "term") \
        .agg(F.count(F.lit(1)).alias("count"))
    stats = counts.groupBy("term").agg(F.count(F.lit(1)).alias("doc_freq"), F.sum("count").alias("total"))
    return counts.join(stats, "term").select(id_col, "term", "count", "doc_freq", "total")


def tfidf_vocabulary(train_counts: DataFrame, n_docs: int, min_df: int = 2, max_df: float = 0.95,
                     max_terms: int = 5000) -> DataFrame:
    """Vocabulary fitted on training documents: df in [min_df, max_df * N], top max_terms by total count.

    Adds idf = ln((1 + N) / (1 + df)) + 1 and the term's 0-based ``index`` in term order.
    ``orderBy().limit(max_terms)`` keeps only max_terms candidates per task.
    """
    stats = train_counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("count").alias("tot"))
    kept = (stats.filter((F.col("df") >= min_df) & (F.col("df") <= F.lit(max_df * n_docs)))
            .orderBy(F.col("tot").desc(), F.col("term").asc()).limit(max_terms))
    idf = F.log((F.lit(1.0 + n_docs)) / (1 + F.col("df"))) + 1
    order = Window.partitionBy(F.lit(0)).orderBy("term")
    return kept.select("term", "df", idf.alias("idf"), (F.row_number().over(order) - 1).cast("int").alias("index"))


def tfidf_weights(counts: DataFrame, vocab: DataFrame, id_col: str) -> DataFrame:
    """count * idf over vocabulary terms, divided by the document's L2 norm; positive weights only."""
    w = counts.join(F.broadcast(vocab.select("term", "idf", "index")), "term") \
        .withColumn("raw", F.col("count") * F.col("idf"))
    norms = w.groupBy(id_col).agg(F.sqrt(F.sum(F.col("raw") * F.col("raw"))).alias("norm"))
    return w.join(norms, id_col).select(id_col, "term", "index", (F.col("raw") / F.col("norm")).alias("tfidf")) \
        .filter(F.col("tfidf") > 0)
