"""Reference SQL (DuckDB dialect) stating what the evaluation jobs return over ``model_scores``."""

# Label names in model-code order.
LABELS_LIST = ("['Other', 'Everyday Decision Making', 'Work', 'Social Relationships', 'Financial Problem', "
               "'Emotional Turmoil', 'Health, Fatigue, or Physical Pain', 'School', 'Family Issues']")

TOP_TWO_CTE = f"""
WITH s AS (SELECT *, list_position(scores, list_max(scores)) AS i1 FROM model_scores),
s2 AS (SELECT *, list_transform(scores, lambda v, i: CASE WHEN i = i1 THEN -1e308 ELSE v END) AS masked FROM s),
top2 AS (
  SELECT run_id, trial, sentence_id, split, true_label, target_weights, scores,
         {LABELS_LIST}[i1] AS predicted_label,
         {LABELS_LIST}[list_position(masked, list_max(masked))] AS second_label,
         scores[i1] AS top_score, scores[list_position(masked, list_max(masked))] AS second_score
  FROM s2),
scored AS (SELECT * FROM top2 WHERE split = 'test' AND true_label IS NOT NULL)
"""

SCORE_TOP_TWO_SQL = TOP_TWO_CTE + """
SELECT run_id, trial, sentence_id, predicted_label, second_label, top_score, second_score FROM top2"""

MISCLASSIFIED_ROWS_SQL = TOP_TWO_CTE + """
SELECT run_id, trial, sentence_id, true_label, predicted_label, top_score FROM scored
WHERE predicted_label <> true_label"""

CONFUSION_MATRIX_SQL = TOP_TWO_CTE + """
SELECT run_id, trial, true_label, predicted_label, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY run_id, trial, true_label) AS row_share
FROM scored GROUP BY run_id, trial, true_label, predicted_label"""

CLASSIFICATION_REPORT_SQL = TOP_TWO_CTE + """
, classes AS (SELECT DISTINCT run_id, trial, true_label AS class FROM scored
              UNION SELECT DISTINCT run_id, trial, predicted_label FROM scored),
per AS (
  SELECT c.run_id, c.trial, c.class,
         (SELECT count(*) FROM scored s WHERE s.run_id = c.run_id AND s.trial = c.trial AND s.true_label = c.class
            AND s.predicted_label = c.class) AS tp,
         (SELECT count(*) FROM scored s WHERE s.run_id = c.run_id AND s.trial = c.trial AND s.true_label = c.class)
            AS actual,
         (SELECT count(*) FROM scored s WHERE s.run_id = c.run_id AND s.trial = c.trial
            AND s.predicted_label = c.class) AS pred
  FROM classes c),
m AS (
  SELECT *, CASE WHEN pred > 0 THEN tp / pred ELSE 0.0 END AS precision,
            CASE WHEN actual > 0 THEN tp / actual ELSE 0.0 END AS recall FROM per),
m2 AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END
              AS f1 FROM m),
tot AS (SELECT run_id, trial, sum(tp) AS tp, sum(actual) AS rows, sum(pred) AS pred,
               avg(precision) AS mp, avg(recall) AS mr, avg(f1) AS mf,
               sum(precision * actual) / sum(actual) AS wp, sum(recall * actual) / sum(actual) AS wr,
               sum(f1 * actual) / sum(actual) AS wf
        FROM m2 GROUP BY ALL)
SELECT run_id, trial, class, precision, recall, f1, actual AS support FROM m2
UNION ALL SELECT run_id, trial, 'accuracy', tp / rows, tp / rows, tp / rows, rows FROM tot
UNION ALL SELECT run_id, trial, 'macro avg', mp, mr, mf, rows FROM tot
UNION ALL SELECT run_id, trial, 'weighted avg', wp, wr, wf, rows FROM tot
UNION ALL SELECT run_id, trial, 'micro avg', tp / pred, tp / rows,
  CASE WHEN tp > 0 THEN 2 * (tp / pred) * (tp / rows) / ((tp / pred) + (tp / rows)) ELSE 0.0 END, rows FROM tot"""

BINARY_METRICS_SQL = TOP_TWO_CTE + """
, c AS (SELECT run_id, trial,
          count(*) FILTER (WHERE true_label <> 'Other' AND predicted_label <> 'Other') AS tp,
          count(*) FILTER (WHERE true_label = 'Other' AND predicted_label = 'Other') AS tn,
          count(*) FILTER (WHERE true_label = 'Other' AND predicted_label <> 'Other') AS fp,
          count(*) FILTER (WHERE true_label <> 'Other' AND predicted_label = 'Other') AS fn
        FROM scored GROUP BY ALL)
SELECT run_id, trial, tp, tn, fp, fn,
  CASE WHEN tp + tn + fp + fn > 0 THEN (tp + tn) / (tp + tn + fp + fn) ELSE 0.0 END AS accuracy,
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall
FROM c"""

PRECISION_RECALL_CURVE_SQL = TOP_TWO_CTE + f"""
, long AS (SELECT run_id, trial, {LABELS_LIST}[j + 1] AS label, scores[j + 1] AS score,
                  true_label = {LABELS_LIST}[j + 1] AS is_pos
           FROM scored, range(9) t(j)),
th AS (SELECT DISTINCT run_id, trial, label, score AS threshold FROM long),
pts AS (
  SELECT th.run_id, th.trial, th.label, th.threshold,
    (SELECT count(*) FROM long l WHERE l.run_id = th.run_id AND l.trial = th.trial AND l.label = th.label
       AND l.score >= th.threshold AND l.is_pos) AS tp,
    (SELECT count(*) FROM long l WHERE l.run_id = th.run_id AND l.trial = th.trial AND l.label = th.label
       AND l.score >= th.threshold) AS npred,
    (SELECT count(*) FROM long l WHERE l.run_id = th.run_id AND l.trial = th.trial AND l.label = th.label
       AND l.is_pos) AS total_pos
  FROM th),
curve AS (
  SELECT *, tp / npred AS precision, CASE WHEN total_pos > 0 THEN tp / total_pos END AS recall,
         coalesce(lag(CASE WHEN total_pos > 0 THEN tp / total_pos END)
           OVER (PARTITION BY run_id, trial, label ORDER BY threshold DESC), 0) AS recall_prev
  FROM pts)
SELECT run_id, trial, label, threshold, precision, recall,
  CASE WHEN total_pos > 0 THEN sum((recall - recall_prev) * precision) OVER (PARTITION BY run_id, trial, label) END
    AS ap
FROM curve"""

PER_LABEL_AUC_SQL = f"""
WITH long AS (SELECT run_id, trial, {LABELS_LIST}[j + 1] AS label, scores[j + 1] AS score,
                     target_weights[j + 1] >= 1.0 AS is_pos
              FROM model_scores, range(9) t(j) WHERE split = 'test'),
pairs AS (
  SELECT p.run_id, p.trial, p.label,
         sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END) AS u
  FROM long p JOIN long n ON p.run_id = n.run_id AND p.trial = n.trial AND p.label = n.label
  WHERE p.is_pos AND NOT n.is_pos GROUP BY ALL),
cnt AS (SELECT run_id, trial, label, count(*) FILTER (WHERE is_pos) AS n_pos,
               count(*) FILTER (WHERE NOT is_pos) AS n_neg FROM long GROUP BY ALL)
SELECT c.run_id, c.trial, c.label, c.n_pos, c.n_neg,
       CASE WHEN c.n_pos > 0 AND c.n_neg > 0 THEN p.u / (c.n_pos * c.n_neg) END AS auc
FROM cnt c LEFT JOIN pairs p USING (run_id, trial, label)"""

SOFT_LABEL_LOSSES_SQL = """
WITH r AS (
  SELECT run_id, trial,
    list_sum(list_transform(list_zip(scores, target_weights), lambda z:
      -(z[2] * ln(least(greatest(z[1], 1e-7), 1 - 1e-7)) + (1 - z[2]) * ln(1 - least(greatest(z[1], 1e-7), 1 - 1e-7)))))
      / len(scores) AS bce,
    CASE WHEN list_sum(list_transform(scores, lambda v: v * v)) > 0
          AND list_sum(list_transform(target_weights, lambda v: v * v)) > 0
      THEN 1 - list_sum(list_transform(list_zip(scores, target_weights), lambda z: z[1] * z[2]))
           / (sqrt(list_sum(list_transform(scores, lambda v: v * v)))
              * sqrt(list_sum(list_transform(target_weights, lambda v: v * v)))) END AS cos_dist
  FROM model_scores WHERE split = 'test')
SELECT run_id, trial, count(*) AS n, avg(bce) AS mean_bce, avg(cos_dist) AS mean_cos_dist FROM r GROUP BY ALL"""

AMBIGUITY_CTE = """
WITH a AS (
  SELECT *,
    CASE WHEN len(scores) > 1 AND list_min(scores) = list_max(scores) THEN 0.0 ELSE
    sqrt(list_sum(list_transform(scores, lambda v: (v - list_sum(scores) / len(scores)) ** 2)) / (len(scores) - 1))
      END AS score_sd,
    CASE WHEN len(target_weights) > 1 AND list_min(target_weights) = list_max(target_weights) THEN 0.0 ELSE
    sqrt(list_sum(list_transform(target_weights,
      lambda v: (v - list_sum(target_weights) / len(target_weights)) ** 2)) / (len(target_weights) - 1)) END AS weight_sd
  FROM model_scores),
b AS (
  SELECT *,
    len(list_filter(scores, lambda v: v > list_max(scores) - 2 * score_sd)) AS score_n_above,
    len(list_filter(target_weights, lambda v: v > list_max(target_weights) - 2 * weight_sd)) AS weight_n_above
  FROM a)
"""

AMBIGUITY_FLAG_SQL = AMBIGUITY_CTE + """
SELECT run_id, trial, sentence_id, score_sd, score_n_above::INTEGER AS score_n_above,
       CASE WHEN score_n_above > 1 THEN 1 ELSE 0 END AS score_ambiguous,
       weight_sd, weight_n_above::INTEGER AS weight_n_above,
       CASE WHEN weight_n_above > 1 THEN 1 ELSE 0 END AS weight_ambiguous
FROM b"""

AMBIGUITY_RATE_SQL = AMBIGUITY_CTE + """
, r AS (SELECT split, CASE WHEN weight_n_above > 1 THEN 1 ELSE 0 END AS amb FROM b
        WHERE run_id = 'soft-head' AND trial = 0)
SELECT split, 0 AS is_total, count(*) AS n_rows, sum(amb)::BIGINT AS n_ambiguous, count(*) - sum(amb) AS n_clear,
       sum(amb) / count(*) AS ambiguous_rate FROM r GROUP BY split
UNION ALL
SELECT NULL, 1, count(*), sum(amb)::BIGINT, count(*) - sum(amb), sum(amb) / count(*) FROM r"""

MULTI_HOT_CTE = """
WITH params AS (SELECT unnest(range(5, 40)) / 10.0 AS t),
h AS (
  SELECT m.run_id, m.trial, m.sentence_id, m.split, p.t,
    list_transform(m.scores, lambda v: CASE WHEN v > p.t * sqrt(list_sum(list_transform(m.scores,
      lambda u: (u - list_sum(m.scores) / len(m.scores)) ** 2)) / len(m.scores)) THEN 1 ELSE 0 END) AS pred_hot,
    list_transform(m.target_weights, lambda v: CASE WHEN v > p.t * sqrt(list_sum(list_transform(m.target_weights,
      lambda u: (u - list_sum(m.target_weights) / len(m.target_weights)) ** 2)) / len(m.target_weights))
      THEN 1 ELSE 0 END) AS true_hot
  FROM model_scores m, params p),
cells AS (
  SELECT run_id, trial, t, sentence_id, j, pred_hot[j + 1] AS p, true_hot[j + 1] AS y,
         pred_hot = true_hot AS em
  FROM h, range(9) r(j) WHERE split = 'test'),
lab AS (
  SELECT run_id, trial, t, j,
         count(*) FILTER (WHERE p = 1 AND y = 1) AS tp, count(*) FILTER (WHERE p = 1 AND y = 0) AS fp,
         count(*) FILTER (WHERE p = 0 AND y = 1) AS fn
  FROM cells GROUP BY ALL),
f AS (SELECT *, CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1,
             tp + fn AS support FROM lab),
wf AS (SELECT run_id, trial, t,
              CASE WHEN sum(support) > 0 THEN sum(f1 * support) / sum(support) ELSE 0.0 END AS weighted_f1
       FROM f GROUP BY ALL),
rowm AS (SELECT run_id, trial, t, count(DISTINCT sentence_id) AS n,
                count(DISTINCT sentence_id) FILTER (WHERE em) AS n_em,
                count(*) FILTER (WHERE p <> y) AS diff, count(*) AS ncells
         FROM cells GROUP BY ALL),
ml AS (SELECT r.run_id, r.trial, r.t, r.n, r.n_em / r.n AS exact_match, w.weighted_f1,
              r.diff / r.ncells AS hamming_loss, 1 - r.diff / r.ncells AS hamming_score
       FROM rowm r JOIN wf w USING (run_id, trial, t))
"""

MULTI_HOT_SQL = MULTI_HOT_CTE + """
SELECT run_id, trial, sentence_id, pred_hot, true_hot FROM h WHERE t = 1.0"""

MULTILABEL_METRICS_SQL = MULTI_HOT_CTE + """
SELECT run_id, trial, n, exact_match, weighted_f1, hamming_loss, hamming_score FROM ml WHERE t = 1.0"""

THRESHOLD_SWEEP_SQL = MULTI_HOT_CTE + """
SELECT run_id, trial, t::DOUBLE AS t, exact_match, weighted_f1, hamming_loss, hamming_score FROM ml"""

LABEL_SOURCE_COUNTS_SQL = """
WITH r AS (SELECT m.split, m.true_label, s.source FROM model_scores m LEFT JOIN sentences s USING (sentence_id)
           WHERE m.run_id = 'soft-head' AND m.trial = 0)
SELECT split, true_label, source, grouping(split)::INTEGER AS g_split, grouping(true_label)::INTEGER AS g_label,
       grouping(source)::INTEGER AS g_source, count(*) AS n
FROM r GROUP BY CUBE (split, true_label, source)"""

SPLIT_DRIFT_SQL = """
WITH r AS (SELECT * FROM model_scores WHERE run_id = 'soft-head' AND trial = 0),
c AS (SELECT true_label, count(*) FILTER (WHERE split = 'train') AS n_tr,
             count(*) FILTER (WHERE split = 'test') AS n_te FROM r GROUP BY true_label),
s AS (SELECT true_label, 100.0 * n_tr / sum(n_tr) OVER () AS tr, 100.0 * n_te / sum(n_te) OVER () AS te,
             n_tr, n_te FROM c)
SELECT true_label, CASE WHEN n_tr > 0 THEN tr END AS train_share, CASE WHEN n_te > 0 THEN te END AS test_share,
       CASE WHEN n_tr > 0 AND n_te > 0 THEN tr - te END AS drift
FROM s"""

BALANCED_CLASS_WEIGHTS_SQL = """
WITH r AS (SELECT * FROM model_scores WHERE run_id = 'soft-head' AND trial = 0 AND split = 'train'
           AND true_label IS NOT NULL),
sz AS (SELECT true_label, count(*) AS size FROM r GROUP BY true_label),
k AS (SELECT sum(size) AS n, count(*) AS c FROM sz)
SELECT r.sentence_id, r.true_label, k.n / (k.c * sz.size) AS weight FROM r JOIN sz USING (true_label), k"""

RUN_COMPARISON_SQL = TOP_TWO_CTE + """
, item AS (SELECT run_id, sentence_id, true_label, avg((predicted_label = true_label)::INT) AS rate FROM scored GROUP BY ALL),
pair AS (SELECT a.run_id AS run_a, b.run_id AS run_b, a.true_label AS class, a.rate AS a, b.rate AS b
         FROM item a JOIN item b ON a.sentence_id = b.sentence_id AND a.true_label = b.true_label AND a.run_id < b.run_id),
both_ways AS (SELECT * FROM pair UNION ALL SELECT run_a, run_b, 'all classes', a, b FROM pair)
SELECT run_a, run_b, class, count(*) AS n_items, avg(a) AS accuracy_a, avg(b) AS accuracy_b, avg(a - b) AS difference,
       avg(a - b) - 1.96 * stddev_samp(a - b) / sqrt(count(*)) AS low, avg(a - b) + 1.96 * stddev_samp(a - b) / sqrt(count(*)) AS high
FROM both_ways GROUP BY run_a, run_b, class"""

# One row per item and label; the sentence's text is its smallest where the id is repeated.
LABEL_ERROR_CANDIDATES_SQL = f"""
WITH label AS (SELECT unnest({LABELS_LIST}) AS label, unnest(range(1, 10)) AS code),
test AS (SELECT * FROM model_scores WHERE split = 'test' AND true_label IS NOT NULL),
item AS (SELECT sentence_id, true_label, label, code, avg(scores[code]) AS score, count(*) AS n_tests FROM test, label GROUP BY ALL),
usual AS (SELECT label, avg(score) AS threshold FROM item WHERE label = true_label GROUP BY label),
likely AS (SELECT item.*, max(score) OVER (PARTITION BY sentence_id, true_label) AS best FROM item JOIN usual USING (label) WHERE score >= threshold - 1e-9),
suggested AS (SELECT * FROM likely WHERE score >= best - 1e-9 QUALIFY row_number() OVER (PARTITION BY sentence_id, true_label ORDER BY code) = 1)
SELECT s.sentence_id, s.true_label, t.text, s.label AS suggested_label, s.score AS suggested_score, o.score AS own_score, s.n_tests
FROM suggested s LEFT JOIN item o ON o.sentence_id = s.sentence_id AND o.true_label = s.true_label AND o.label = s.true_label
LEFT JOIN (SELECT sentence_id, min(text) AS text FROM sentences GROUP BY sentence_id) t ON t.sentence_id = s.sentence_id
WHERE s.label <> s.true_label"""
