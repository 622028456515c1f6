"""Reference SQL (DuckDB) of the annotation jobs, forming every pair of votes."""

from crowdlabel.plans.consensus_sql import ANSWER_NORMALIZATION_SQL, FLAG_MAJORITY_SQL, JUDGEMENT_AUDIT_SQL, TOP_TWO_LABELS_SQL
from crowdlabel.plans.ingest_sql import SUBMISSION_INTAKE_SQL

_VOTES = f"""
judgement AS (SELECT DISTINCT judgement_id, hit_id, worker_id, text, severity, is_stress, is_covid FROM judgements),
vote AS (SELECT j.*, a.reject_reason, n.labels FROM judgement j JOIN ({JUDGEMENT_AUDIT_SQL}) a USING (judgement_id)
         LEFT JOIN ({ANSWER_NORMALIZATION_SQL}) n USING (judgement_id)),
valid AS (SELECT * FROM vote WHERE reject_reason IS NULL)"""

ANNOTATOR_QUALITY_SQL = f"""
WITH {_VOTES},
pair AS (SELECT a.worker_id, list_has_any(a.labels, b.labels) AS agrees, a.severity - b.severity AS bias
         FROM valid a JOIN valid b ON a.hit_id = b.hit_id AND a.worker_id <> b.worker_id),
paired AS (SELECT worker_id, count(*) AS n, avg(agrees::INT) AS agreement, avg(bias) AS bias FROM pair GROUP BY worker_id)
SELECT worker_id, count(*) AS n_judgements, count(*) FILTER (reject_reason IS NULL) AS n_valid, coalesce(any_value(p.n), 0) AS n_pairs,
       any_value(p.agreement) AS agreement, any_value(p.bias) AS severity_bias
FROM vote LEFT JOIN paired p USING (worker_id) GROUP BY worker_id"""

VOTE_RELIABILITY_SQL = f"""
WITH {_VOTES},
answer AS (
  SELECT 'label' AS question, hit_id, judgement_id, labels[1] AS value, NULL AS x FROM valid
  UNION ALL SELECT 'is_stress', hit_id, judgement_id, is_stress::VARCHAR, NULL FROM valid
  UNION ALL SELECT 'is_covid', hit_id, judgement_id, is_covid::VARCHAR, NULL FROM valid
  UNION ALL SELECT 'severity', hit_id, judgement_id, severity::VARCHAR, severity FROM valid),
kept AS (SELECT *, count(*) OVER (PARTITION BY question, hit_id) AS n FROM answer WHERE value IS NOT NULL QUALIFY n > 1),
within AS (
  SELECT a.question, sum(coalesce((a.x - b.x) ** 2, (a.value <> b.value)::INT) / (a.n - 1)) AS d
  FROM kept a JOIN kept b ON a.question = b.question AND a.hit_id = b.hit_id AND a.judgement_id <> b.judgement_id GROUP BY a.question),
value AS (SELECT question, value, x, count(*) AS c FROM kept GROUP BY ALL),
overall AS (
  SELECT a.question, sum(a.c * b.c * coalesce((a.x - b.x) ** 2, (a.value <> b.value)::INT)) AS d
  FROM value a JOIN value b ON a.question = b.question GROUP BY a.question),
total AS (SELECT question, count(DISTINCT hit_id) AS n_tasks, count(*) AS n_values FROM kept GROUP BY question)
SELECT question, coalesce(n_tasks, 0) AS n_tasks, coalesce(n_values, 0) AS n_values, w.d / n_values AS observed,
       o.d / (n_values * (n_values - 1)) AS expected, CASE WHEN o.d > 0 THEN 1 - (w.d / n_values) / (o.d / (n_values * (n_values - 1))) END AS alpha
FROM (VALUES ('label'), ('is_stress'), ('is_covid'), ('severity')) q(question)
LEFT JOIN total USING (question) LEFT JOIN within w USING (question) LEFT JOIN overall o USING (question)"""

_STRIP = r"regexp_replace({}, '^[\s\x1c-\x1f\x85\p{{Z}}]+|[\s\x1c-\x1f\x85\p{{Z}}]+$', '', 'g')"

ANNOTATION_BACKLOG_SQL = f"""
WITH {_VOTES},
candidate AS (
  SELECT {_STRIP.format('text')} AS text, 1 AS origin FROM sentences
  UNION ALL SELECT {_STRIP.format('text')}, 2 FROM ({SUBMISSION_INTAKE_SQL})
  UNION ALL SELECT {_STRIP.format('text')}, 3 FROM retrieval_hits WHERE text IS NOT NULL),
posted AS (SELECT {_STRIP.format('text')} AS text, count(DISTINCT hit_id) AS n_tasks,
                  count(DISTINCT judgement_id) FILTER (reject_reason IS NULL) AS n_valid FROM vote GROUP BY 1)
SELECT text, ['master', 'submission', 'retrieved'][min(origin)] AS origin, coalesce(any_value(n_tasks), 0) AS n_tasks,
       coalesce(any_value(n_valid), 0) AS n_valid, (5 - coalesce(any_value(n_valid), 0))::INT AS votes_needed
FROM candidate LEFT JOIN posted USING (text) WHERE text <> '' GROUP BY text HAVING coalesce(any_value(n_valid), 0) < 5"""

RETRIEVAL_YIELD_SQL = f"""
WITH hit AS (
  SELECT DISTINCT string_split(shard, '_')[1] AS method, regexp_replace(category, '^All ', '') AS category, {_STRIP.format('text')} AS text
  FROM retrieval_hits WHERE text IS NOT NULL),
decision AS (
  SELECT {_STRIP.format('j.text')} AS text, hit_id, top_label, is_stressor FROM (SELECT DISTINCT hit_id, text FROM judgements) j
  JOIN ({TOP_TWO_LABELS_SQL}) t USING (hit_id) JOIN ({FLAG_MAJORITY_SQL}) f USING (hit_id)
  QUALIFY row_number() OVER (PARTITION BY {_STRIP.format('j.text')} ORDER BY hit_id) = 1),
counted AS (
  SELECT method, category, count(*) AS n_texts, count(hit_id) AS n_voted, count(*) FILTER (is_stressor = 1) AS n_stressor,
         CASE WHEN category IS DISTINCT FROM 'Global' THEN count(*) FILTER (is_stressor = 1 AND top_label = category) END AS n_confirmed
  FROM hit LEFT JOIN decision USING (text) WHERE text <> '' GROUP BY method, category)
SELECT *, CASE WHEN n_voted > 0 THEN n_confirmed / n_voted END AS share_confirmed FROM counted"""
