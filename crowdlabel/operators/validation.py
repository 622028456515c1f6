"""Vote-form and collection-form rules, applied as table audits.

Every rule is a ``when`` chain over built-in expressions, so audits run inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdlabel.functions.text import split_pipe, word_count
from crowdlabel.labels import NOT_STRESSFUL, OTHER

# Reasons a vote is rejected, in the order the form checks them.
VOTE_RULES = (
    "too_many_labels",
    "unanswered",
    "stress_but_not_stressful",
    "not_stress_but_label",
    "not_stressful_with_severity",
    "label_with_zero_severity",
)

# Reasons a submission is rejected, in the order the form checks them.
SUBMISSION_RULES = ("empty_text", "too_long", "no_label", "too_many_labels", "no_severity")

MAX_SUBMISSION_CHARS = 88


def dedupe_judgements(votes: DataFrame) -> DataFrame:
    """Collapse exact repeated export rows to one row per judgement.

    Repeated rows share their ``hit_id``, so deduplicating on (hit_id,
    judgement_id) is satisfied by a partitioning on hit_id alone and the
    consensus stages downstream reuse the same exchange.
    """
    return votes.dropDuplicates(["hit_id", "judgement_id"])


def vote_reject_reason(answer: Column, severity: Column, is_stress: Column,
                       not_stressful: str = NOT_STRESSFUL, pieces: Column | None = None) -> Column:
    """The first vote-form rule an answer breaks, or null. ``pieces`` may pass the split answer."""
    pieces = split_pipe(answer) if pieces is None else pieces
    first = pieces[0]
    return (
        F.when(answer.isNotNull() & (F.size(pieces) > 2), F.lit("too_many_labels"))
        .when(answer.isNull() | F.array_contains(pieces, "") | severity.isNull()
              | (severity == -1) | is_stress.isNull(), F.lit("unanswered"))
        .when((is_stress == 1) & (first == not_stressful), F.lit("stress_but_not_stressful"))
        .when((is_stress == 0) & (first != not_stressful), F.lit("not_stress_but_label"))
        .when((first == not_stressful) & (severity != 0), F.lit("not_stressful_with_severity"))
        .when((first != not_stressful) & (severity == 0), F.lit("label_with_zero_severity"))
    )


def audit_judgements(votes: DataFrame) -> DataFrame:
    """Adds ``reject_reason`` (null for a valid vote)."""
    staged = votes.withColumn("_pieces", split_pipe(F.col("answer")))
    return staged.withColumn(
        "reject_reason", vote_reject_reason(F.col("answer"), F.col("severity"), F.col("is_stress"),
                                            pieces=F.col("_pieces"))).drop("_pieces")


def normalized_labels(answer: Column, not_stressful: str = NOT_STRESSFUL, other: str = OTHER,
                      pieces: Column | None = None) -> Column:
    """The answer's label list with Not Stressful folded into Other.

    One piece 'Not Stressful' -> [Other]; a pair led by 'Not Stressful' has it
    replaced by Other, and Other+Other collapses to [Other]. Everything else is
    kept as split (trimmed), in order.
    """
    pieces = split_pipe(answer) if pieces is None else pieces
    first = pieces[0]
    return (
        F.when(answer.isNull(), F.lit(None).cast("array<string>"))
        .when((F.size(pieces) == 1) & (first == not_stressful), F.array(F.lit(other)))
        .when((F.size(pieces) == 2) & (first == not_stressful) & (pieces[1] == other), F.array(F.lit(other)))
        .when((F.size(pieces) == 2) & (first == not_stressful), F.array(F.lit(other), pieces[1]))
        .otherwise(pieces)
    )


def severity_band(severity: Column) -> Column:
    """The vote form's caption for a severity value; null outside 0..10."""
    return (F.when(severity == 0, F.lit("None"))
            .when(severity.between(1, 3), F.lit("Mild"))
            .when(severity.between(4, 6), F.lit("Moderate"))
            .when(severity.between(7, 9), F.lit("Severe"))
            .when(severity == 10, F.lit("Extreme")))


def audit_submissions(subs: DataFrame, max_chars: int = MAX_SUBMISSION_CHARS) -> DataFrame:
    """Adds n_chars, n_words, n_labels, reject_reason and word_advice to submissions."""
    stressor = F.col("stressor")
    n_words = word_count(stressor)
    pieces = F.filter(F.split(F.col("label"), "[|]"), lambda p: F.trim(p) != F.lit(""))
    n_labels = F.coalesce(F.size(pieces), F.lit(0))
    severity = F.col("severity")
    out = subs.select(
        "*",
        F.length(stressor).alias("n_chars"),
        n_words.alias("n_words"),
        n_labels.cast("int").alias("n_labels"),
    )
    reason = (F.when(stressor.isNull() | (F.col("n_words") == 0), F.lit("empty_text"))
              .when(F.col("n_chars") > max_chars, F.lit("too_long"))
              .when(F.col("n_labels") == 0, F.lit("no_label"))
              .when(F.col("n_labels") > 2, F.lit("too_many_labels"))
              .when(severity.isNull() | (severity <= 0), F.lit("no_severity")))
    return out.withColumn("reject_reason", reason).withColumn(
        "word_advice", F.when((F.col("n_words") < 4) | (F.col("n_words") > 15), 1).otherwise(0))
