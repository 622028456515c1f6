"""Evaluation jobs against their reference SQL on the sf0.01 and odd tables."""

import os

import pytest

from crowdlabel.plans import evaluation as P
from crowdlabel.plans import evaluation_sql as S
from tests.oracle import assert_same, duck

CASES = [
    ("score_top_two", S.SCORE_TOP_TWO_SQL),
    ("misclassified_rows", S.MISCLASSIFIED_ROWS_SQL),
    ("confusion_matrix", S.CONFUSION_MATRIX_SQL),
    ("classification_report", S.CLASSIFICATION_REPORT_SQL),
    ("binary_metrics", S.BINARY_METRICS_SQL),
    ("precision_recall_curve", S.PRECISION_RECALL_CURVE_SQL),
    ("per_label_auc", S.PER_LABEL_AUC_SQL),
    ("soft_label_losses", S.SOFT_LABEL_LOSSES_SQL),
    ("ambiguity_flag", S.AMBIGUITY_FLAG_SQL),
    ("ambiguity_rate", S.AMBIGUITY_RATE_SQL),
    ("multi_hot", S.MULTI_HOT_SQL),
    ("multilabel_metrics", S.MULTILABEL_METRICS_SQL),
    ("threshold_sweep", S.THRESHOLD_SWEEP_SQL),
    ("label_source_counts", S.LABEL_SOURCE_COUNTS_SQL),
    ("split_drift", S.SPLIT_DRIFT_SQL),
    ("balanced_class_weights", S.BALANCED_CLASS_WEIGHTS_SQL),
]


def folder(data_root, name):
    d = os.path.join(data_root, name)
    if os.path.isdir(d):
        return d
    return os.path.join(os.path.dirname(data_root.rstrip("/")), name)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("where", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, name, sql, where):
    d = folder(data_root, where)
    assert_same(getattr(P, name)(spark, d), duck(d), sql, digits=6)
