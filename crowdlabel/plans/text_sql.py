"""Reference SQL (DuckDB dialect) stating what the deterministic text and retrieval jobs return."""

from crowdlabel.plans.consensus_sql import FIRST_VOTES_CTE
from crowdlabel.plans.ingest_sql import NON_SPACE_RUN

# Lowercase, accent-free runs of a-z of 2 to 15 letters, in text order.
TOKENS_EXPR = ("list_filter(regexp_extract_all(strip_accents(lower(coalesce(text, ''))), '[a-z]+'), "
               "lambda t: length(t) BETWEEN 2 AND 15)")

TOKENIZE_CORPUS_SQL = f"""
WITH sw AS (SELECT list(word) AS words FROM stop_words)
SELECT sentence_id, list_filter({TOKENS_EXPR}, lambda t: NOT list_contains(sw.words, t)) AS tokens
FROM sentences, sw"""

LEMMATIZE_CORPUS_SQL = f"""
WITH sw AS (SELECT list(word) AS words FROM stop_words),
toks AS (SELECT sentence_id, list_filter({TOKENS_EXPR}, lambda t: NOT list_contains(sw.words, t)) AS tokens
         FROM sentences, sw),
lex AS (SELECT map_from_entries(list({{'k': token, 'v': lemma}})) AS m FROM lexicon
        WHERE pos IN ('NOUN', 'ADJ', 'VERB', 'ADV'))
SELECT sentence_id,
       list_transform(list_filter(tokens, lambda t: lex.m[t] IS NOT NULL), lambda t: lex.m[t]) AS lemmas
FROM toks, lex"""

BAG_OF_WORDS_SQL = f"""
WITH lem AS ({LEMMATIZE_CORPUS_SQL}),
per AS (SELECT sentence_id, term, count(*) AS count FROM (SELECT sentence_id, unnest(lemmas) AS term FROM lem)
        GROUP BY ALL)
SELECT sentence_id, term, count, count(*) OVER (PARTITION BY term) AS doc_freq,
       sum(count) OVER (PARTITION BY term)::BIGINT AS total
FROM per"""

CLEAN_CORPUS_SQL = f"""
WITH sw AS (SELECT list(word) AS stops FROM stop_words WHERE list_name = 'core'),
lex AS (SELECT map_from_entries(list({{'k': token, 'v': lemma}})) AS m FROM lexicon),
w AS (SELECT sentence_id, coalesce(regexp_extract_all(text, '{NON_SPACE_RUN}'), []) AS words FROM sentences),
kept AS (SELECT sentence_id,
           list_filter(list_transform(list_filter(words, lambda t: NOT list_contains(sw.stops, t)),
                                      lambda t: regexp_replace(t, '[!-/:-@\\[-`{{-~]', '', 'g')),
                       lambda t: t <> '') AS toks
         FROM w, sw)
SELECT sentence_id, array_to_string(list_transform(toks, lambda t: coalesce(lex.m[t], t)), ' ') AS clean_text
FROM kept, lex"""

SEED_QUERIES_SQL = FIRST_VOTES_CTE + """
SELECT sentence_id, top_label AS category,
       lower(replace(top_label, '_', ' ')) || ' stress ' || lower(text) AS query
FROM consensus WHERE top_label <> 'Other'"""

PERCENTILE_INTERVAL_SQL = FIRST_VOTES_CTE + f"""
SELECT top_label, count(*) AS n, quantile_cont(words, 0.025)::DOUBLE AS lo, quantile_cont(words, 0.975)::DOUBLE AS hi
FROM (SELECT top_label, coalesce(len(regexp_extract_all(text, '{NON_SPACE_RUN}')), 0) AS words FROM consensus)
GROUP BY top_label"""

RETRIEVAL_SHARD_MERGE_SQL = """
WITH h AS (
  SELECT shard, dataset, query, text,
         CASE WHEN category LIKE 'All %' THEN substr(category, 5) ELSE category END AS category,
         CASE WHEN isnan(TRY_CAST(trim(similarity) AS DOUBLE)) THEN NULL
              ELSE TRY_CAST(trim(similarity) AS DOUBLE) END AS similarity
  FROM retrieval_hits WHERE text IS NOT NULL)
SELECT category, text, similarity, shard, dataset, query, count(*) OVER (PARTITION BY category, text) AS n_hits
FROM h
QUALIFY row_number() OVER (PARTITION BY category, text
                           ORDER BY similarity DESC NULLS LAST, shard, dataset, query) = 1"""

COMBINE_DATASETS_SQL = f"""
WITH merged AS ({RETRIEVAL_SHARD_MERGE_SQL})
SELECT sentence_id, text, author_label AS label, source FROM sentences
UNION ALL
SELECT NULL::BIGINT, text, category, 'retrieved_hits' FROM merged"""

SENTENCE_SIMILARITY_SEARCH_SQL = f"""
WITH q AS (
  SELECT s.sentence_id, v.vector FROM sentences s JOIN sentence_vectors v USING (sentence_id)
  WHERE s.is_seed = 1 AND v.vector IS NOT NULL AND list_bool_or(list_transform(v.vector, lambda x: x <> 0))),
c AS (
  SELECT corpus_id, vector FROM search_corpus
  WHERE vector IS NOT NULL AND list_bool_or(list_transform(vector, lambda x: x <> 0))
    AND len(regexp_extract_all(text, '{NON_SPACE_RUN}')) BETWEEN 4 AND 30),
s AS (
  SELECT q.sentence_id, c.corpus_id,
         round_even(list_cosine_similarity(q.vector::DOUBLE[], c.vector::DOUBLE[]), 6) AS similarity
  FROM q, c)
SELECT sentence_id, rank::INTEGER AS rank, corpus_id, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY sentence_id ORDER BY similarity DESC, corpus_id) AS rank FROM s)
WHERE rank <= 10"""

RETRIEVAL_HIT_QUALITY_SQL = """
SELECT count(*) AS n_rows, 0::BIGINT AS n_unreadable,
       count(*) FILTER (WHERE text IS NULL) AS n_without_text,
       count(*) FILTER (WHERE similarity IS NOT NULL AND (TRY_CAST(trim(similarity) AS DOUBLE) IS NULL
                                                         OR isnan(TRY_CAST(trim(similarity) AS DOUBLE))))
         AS n_unparseable_similarity
FROM retrieval_hits"""
