"""Consensus jobs against their reference SQL on the sf0.01 and odd tables."""

import pytest

from crowdlabel.plans import consensus as P
from crowdlabel.plans import consensus_sql as S
from tests.oracle import assert_same, duck

CASES = [
    ("sentence_consensus", S.SENTENCE_CONSENSUS_SQL),
    ("first_k_judgements", S.FIRST_K_JUDGEMENTS_SQL),
    ("label_weights", S.LABEL_WEIGHTS_SQL),
    ("top_two_labels", S.TOP_TWO_LABELS_SQL),
    ("flag_majority", S.FLAG_MAJORITY_SQL),
    ("severity_stats", S.SEVERITY_STATS_SQL),
    ("confidence_summary", S.CONFIDENCE_SUMMARY_SQL),
    ("plurality_label", S.PLURALITY_LABEL_SQL),
    ("label_weight_matrix", S.LABEL_WEIGHT_MATRIX_SQL),
    ("provenance_join", S.PROVENANCE_JOIN_SQL),
    ("judgement_audit", S.JUDGEMENT_AUDIT_SQL),
    ("answer_normalization", S.ANSWER_NORMALIZATION_SQL),
    ("votes_per_task", S.VOTES_PER_TASK_SQL),
    ("severity_bands", S.SEVERITY_BANDS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, sql, folder):
    import os
    d = os.path.join(data_root, folder) if folder != "odd" else os.path.join(os.path.dirname(data_root.rstrip("/")), "odd")
    if folder == "odd" and not os.path.isdir(d):
        d = os.path.join(data_root, "odd")
    assert_same(getattr(P, name)(spark, d), duck(d), sql, digits=6)
