"""Reference SQL (DuckDB dialect) stating what the consensus jobs return.

Each constant is a complete query over tables registered under their own
names (judgements, sentences, ...). They are written row-by-row and plainly,
as an independent statement of the rules, and the test suite compares the
Spark jobs with them.
"""

# Valid first-five votes per task, with normalized labels and vote rank.
FIRST_VOTES_CTE = """
WITH j AS (SELECT DISTINCT * FROM judgements),
a AS (SELECT *, list_transform(string_split(answer, '|'), lambda x: trim(x)) AS pieces FROM j),
audit AS (
  SELECT *, CASE
    WHEN answer IS NOT NULL AND len(pieces) > 2 THEN 'too_many_labels'
    WHEN answer IS NULL OR list_bool_or(list_transform(pieces, lambda p: p = '')) OR severity IS NULL
         OR severity = -1 OR is_stress IS NULL THEN 'unanswered'
    WHEN is_stress = 1 AND pieces[1] = 'Not Stressful' THEN 'stress_but_not_stressful'
    WHEN is_stress = 0 AND pieces[1] <> 'Not Stressful' THEN 'not_stress_but_label'
    WHEN pieces[1] = 'Not Stressful' AND severity <> 0 THEN 'not_stressful_with_severity'
    WHEN pieces[1] <> 'Not Stressful' AND severity = 0 THEN 'label_with_zero_severity'
  END AS reject_reason
  FROM a),
v AS (
  SELECT *, CASE
    WHEN len(pieces) = 1 AND pieces[1] = 'Not Stressful' THEN ['Other']
    WHEN len(pieces) = 2 AND pieces[1] = 'Not Stressful' AND pieces[2] = 'Other' THEN ['Other']
    WHEN len(pieces) = 2 AND pieces[1] = 'Not Stressful' THEN ['Other', pieces[2]]
    ELSE pieces END AS labels
  FROM audit WHERE reject_reason IS NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY hit_id ORDER BY vote_seq, submitted_at, judgement_id) AS rank
      FROM v),
f AS (SELECT * FROM r WHERE rank <= 5),
mention AS (
  SELECT f.hit_id, f.rank, CASE WHEN len(f.labels) = 1 THEN 2 ELSE 1 END AS pts,
         f.labels[t.i + 1] AS label, t.i AS pos
  FROM f, range(len(f.labels)) t(i)),
voters AS (SELECT hit_id, count(*) AS n_voters, sum(len(labels)) AS n_ticked,
                  count(is_stress) AS n_s, sum(is_stress) AS y_s,
                  count(is_covid) AS n_c, sum(is_covid) AS y_c,
                  avg(severity) AS avg_severity, median(severity) AS median_severity,
                  round_even(stddev_pop(severity), 2) AS sd_severity, min(text) AS text
           FROM f GROUP BY hit_id),
lw AS (
  SELECT m.hit_id, m.label, sum(m.pts) AS points, min(m.rank * 100 + m.pos) AS fkey
  FROM mention m GROUP BY m.hit_id, m.label),
lw2 AS (
  SELECT lw.hit_id, lw.label, lw.points, voters.n_voters,
         round_even(lw.points / (2.0 * voters.n_voters), 2) AS weight,
         (lw.fkey // 100) AS first_seen, (lw.fkey % 100) AS position,
         row_number() OVER (PARTITION BY lw.hit_id ORDER BY lw.points DESC, lw.fkey) AS win_rank,
         row_number() OVER (PARTITION BY lw.hit_id ORDER BY lw.points DESC, lw.fkey DESC) AS run_rank,
         count(*) OVER (PARTITION BY lw.hit_id) AS n_labels
  FROM lw JOIN voters USING (hit_id)),
tops AS (
  SELECT hit_id,
    max(CASE WHEN win_rank = 1 THEN label END) AS top_label,
    max(CASE WHEN run_rank = 1 THEN label END) AS run1,
    max(CASE WHEN run_rank = 2 THEN label END) AS run2,
    max(n_labels) AS n_labels,
    map_from_entries(list({'k': label, 'v': weight} ORDER BY label)) AS weights
  FROM lw2 GROUP BY hit_id),
task AS (
  SELECT t.hit_id, v.text, t.top_label,
    CASE WHEN t.n_labels > 1 THEN CASE WHEN t.run2 = t.top_label THEN t.run1 ELSE t.run2 END END AS second_label,
    t.weights, v.n_ticked, v.n_voters,
    CASE WHEN v.n_s > 0 THEN CASE WHEN 2 * v.y_s >= v.n_s THEN 1 ELSE 0 END END AS is_stressor,
    CASE WHEN v.n_s > 0 THEN CASE WHEN 2 * v.y_s >= v.n_s THEN 100.0 * v.y_s / v.n_s
         ELSE 100.0 * round_even((v.n_s - v.y_s) / v.n_s, 2) END END AS is_stressor_conf,
    CASE WHEN v.n_c > 0 THEN CASE WHEN 2 * v.y_c >= v.n_c THEN 1 ELSE 0 END END AS is_covid,
    CASE WHEN v.n_c > 0 THEN CASE WHEN 2 * v.y_c >= v.n_c THEN 100.0 * v.y_c / v.n_c
         ELSE 100.0 * round_even((v.n_c - v.y_c) / v.n_c, 2) END END AS is_covid_conf,
    v.avg_severity, v.median_severity::DOUBLE AS median_severity, v.sd_severity
  FROM tops t JOIN voters v USING (hit_id)),
master AS (
  SELECT text, sentence_id, source, is_seed, author_label, count(*) OVER (PARTITION BY text) AS n_master
  FROM sentences QUALIFY row_number() OVER (PARTITION BY text ORDER BY sentence_id) = 1),
prov AS (
  SELECT text, sentence_id, source, is_seed,
         CASE WHEN author_label = 'Unknown' THEN 'Other' ELSE author_label END AS original_label, n_master
  FROM master),
first_task AS (
  SELECT * FROM task QUALIFY row_number() OVER (PARTITION BY text ORDER BY hit_id) = 1),
consensus AS (
  SELECT p.sentence_id, t.hit_id, t.text, p.source, p.is_seed, p.original_label, t.top_label, t.second_label,
         t.weights, t.n_ticked, t.is_stressor, t.is_stressor_conf, t.is_covid, t.is_covid_conf,
         t.avg_severity, t.median_severity, t.sd_severity
  FROM first_task t JOIN prov p USING (text))
"""

SENTENCE_CONSENSUS_SQL = FIRST_VOTES_CTE + "SELECT * FROM consensus"

FIRST_K_JUDGEMENTS_SQL = FIRST_VOTES_CTE + "SELECT hit_id, rank::INTEGER AS rank, judgement_id FROM f"

LABEL_WEIGHTS_SQL = FIRST_VOTES_CTE + """
SELECT hit_id, label, points::BIGINT AS points, n_voters, weight, first_seen::INTEGER AS first_seen,
       position::INTEGER AS position FROM lw2"""

TOP_TWO_LABELS_SQL = FIRST_VOTES_CTE + "SELECT hit_id, top_label, second_label, n_ticked FROM task"

FLAG_MAJORITY_SQL = FIRST_VOTES_CTE + """
SELECT hit_id, is_stressor, is_stressor_conf, is_covid, is_covid_conf FROM task"""

SEVERITY_STATS_SQL = FIRST_VOTES_CTE + """
SELECT hit_id, avg_severity, median_severity, sd_severity FROM task"""

CONFIDENCE_SUMMARY_SQL = FIRST_VOTES_CTE + """
, long AS (
  SELECT 'is_stressor' AS flag, is_stressor_conf AS conf FROM task
  UNION ALL SELECT 'is_covid', is_covid_conf FROM task)
SELECT flag, count(*) AS n, avg(conf) AS mean_conf, median(conf) AS median_conf, stddev_pop(conf) AS sd_conf
FROM long WHERE conf IS NOT NULL GROUP BY flag"""

PLURALITY_LABEL_SQL = FIRST_VOTES_CTE + """
, ans AS (SELECT hit_id, rank, array_to_string(labels, '|') AS answer FROM f),
per AS (SELECT hit_id, answer, count(*) AS n_answer, min(rank) AS first FROM ans GROUP BY ALL),
tot AS (SELECT hit_id, count(*) AS n_votes FROM f GROUP BY hit_id)
SELECT p.hit_id, p.answer, p.n_answer, t.n_votes, p.n_answer / t.n_votes AS share
FROM per p JOIN tot t USING (hit_id)
QUALIFY row_number() OVER (PARTITION BY p.hit_id ORDER BY p.n_answer DESC, p.first) = 1"""

LABEL_WEIGHT_MATRIX_SQL = FIRST_VOTES_CTE + """
SELECT hit_id,
  coalesce(max(weight) FILTER (WHERE label = 'Other'), 0.0) AS w_other,
  coalesce(max(weight) FILTER (WHERE label = 'Everyday Decision Making'), 0.0) AS w_everyday_decision_making,
  coalesce(max(weight) FILTER (WHERE label = 'Work'), 0.0) AS w_work,
  coalesce(max(weight) FILTER (WHERE label = 'Social Relationships'), 0.0) AS w_social_relationships,
  coalesce(max(weight) FILTER (WHERE label = 'Financial Problem'), 0.0) AS w_financial_problem,
  coalesce(max(weight) FILTER (WHERE label = 'Emotional Turmoil'), 0.0) AS w_emotional_turmoil,
  coalesce(max(weight) FILTER (WHERE label = 'Health, Fatigue, or Physical Pain'), 0.0)
    AS w_health_fatigue_or_physical_pain,
  coalesce(max(weight) FILTER (WHERE label = 'School'), 0.0) AS w_school,
  coalesce(max(weight) FILTER (WHERE label = 'Family Issues'), 0.0) AS w_family_issues,
  coalesce(max(weight) FILTER (WHERE label = 'Not Stressful'), 0.0) AS w_not_stressful
FROM lw2 GROUP BY hit_id"""

PROVENANCE_JOIN_SQL = FIRST_VOTES_CTE + """
SELECT text, sentence_id, source, is_seed, original_label, n_master FROM prov
WHERE text IN (SELECT text FROM judgements)"""

JUDGEMENT_AUDIT_SQL = FIRST_VOTES_CTE + "SELECT judgement_id, hit_id, reject_reason FROM audit"

ANSWER_NORMALIZATION_SQL = """
WITH j AS (SELECT DISTINCT judgement_id, answer FROM judgements WHERE answer IS NOT NULL),
a AS (SELECT *, list_transform(string_split(answer, '|'), lambda x: trim(x)) AS pieces FROM j)
SELECT judgement_id, CASE
    WHEN len(pieces) = 1 AND pieces[1] = 'Not Stressful' THEN ['Other']
    WHEN len(pieces) = 2 AND pieces[1] = 'Not Stressful' AND pieces[2] = 'Other' THEN ['Other']
    WHEN len(pieces) = 2 AND pieces[1] = 'Not Stressful' THEN ['Other', pieces[2]]
    ELSE pieces END AS labels
FROM a"""

VOTES_PER_TASK_SQL = FIRST_VOTES_CTE + """
SELECT hit_id, count(*) AS n_judgements, count(*) FILTER (WHERE reject_reason IS NULL) AS n_valid,
       count(DISTINCT worker_id) AS n_workers
FROM audit GROUP BY hit_id"""

SEVERITY_BANDS_SQL = """
SELECT DISTINCT judgement_id, severity, CASE
  WHEN severity = 0 THEN 'None' WHEN severity BETWEEN 1 AND 3 THEN 'Mild'
  WHEN severity BETWEEN 4 AND 6 THEN 'Moderate' WHEN severity BETWEEN 7 AND 9 THEN 'Severe'
  WHEN severity = 10 THEN 'Extreme' END AS band
FROM judgements"""

JUDGEMENT_INGEST_SQL = FIRST_VOTES_CTE + """
SELECT judgement_id, hit_id, worker_id, vote_seq, text, labels, severity, is_stress, is_covid, batch,
       submitted_at, loaded_at FROM v"""

# Per task: the batch consensus over every valid vote, plus the number of distinct valid judgements.
STREAMING_CONSENSUS_SQL = FIRST_VOTES_CTE + """
, nv AS (SELECT hit_id, count(DISTINCT judgement_id) AS n_valid FROM v GROUP BY hit_id)
SELECT t.hit_id, t.top_label, t.second_label, t.n_ticked, t.is_stressor, nv.n_valid
FROM task t JOIN nv USING (hit_id)"""

# Per task after merging every batch: the k = 5 consensus and the greatest batch among its valid votes.
CONSENSUS_UPSERT_SQL = FIRST_VOTES_CTE + """
, lb AS (SELECT hit_id, max(batch) AS last_batch FROM v GROUP BY hit_id)
SELECT t.hit_id, t.top_label, t.second_label, t.is_stressor, t.avg_severity, lb.last_batch
FROM task t JOIN lb USING (hit_id)"""
