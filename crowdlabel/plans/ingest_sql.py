"""Reference SQL (DuckDB dialect) stating what the submission jobs return."""

# Runs of characters other than Unicode white space (as Python's str.split sees it, no-break space included).
NON_SPACE_RUN = (r"[^\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}"
                 r"\x{205f}\x{3000}]+")

SUBMISSION_AUDIT_CTE = f"""
WITH s AS (
  SELECT *, length(stressor)::INTEGER AS n_chars,
         coalesce(len(regexp_extract_all(stressor, '{NON_SPACE_RUN}')), 0)::INTEGER AS n_words,
         coalesce(len(list_filter(string_split(label, '|'), lambda p: trim(p) <> '')), 0)::INTEGER AS n_labels
  FROM submissions),
audit AS (
  SELECT *, CASE
      WHEN stressor IS NULL OR n_words = 0 THEN 'empty_text'
      WHEN n_chars > 88 THEN 'too_long'
      WHEN n_labels = 0 THEN 'no_label'
      WHEN n_labels > 2 THEN 'too_many_labels'
      WHEN severity IS NULL OR severity <= 0 THEN 'no_severity'
    END AS reject_reason,
    CASE WHEN n_words < 4 OR n_words > 15 THEN 1 ELSE 0 END AS word_advice
  FROM s)
"""

SUBMISSION_AUDIT_SQL = SUBMISSION_AUDIT_CTE + """
SELECT submission_id, n_chars, n_words, n_labels, reject_reason, word_advice FROM audit"""

SUBMISSION_INTAKE_SQL = SUBMISSION_AUDIT_CTE + """
, ok AS (SELECT *, count(*) OVER (PARTITION BY stressor) AS n_copies FROM audit WHERE reject_reason IS NULL)
SELECT submission_id, worker_id, stressor AS text,
       list_transform(string_split(trim(label, ' '), '|'), lambda p: trim(p, ' ')) AS labels, severity, n_copies
FROM ok QUALIFY row_number() OVER (PARTITION BY stressor ORDER BY submission_id) = 1"""
