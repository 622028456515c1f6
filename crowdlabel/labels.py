"""Label presets.

The label set is a parameter of every operator; these are the presets for the
nine-class stress workload.
"""

# The nine stress labels in model-code order (position j = model code j).
STRESS_LABELS = (
    "Other",
    "Everyday Decision Making",
    "Work",
    "Social Relationships",
    "Financial Problem",
    "Emotional Turmoil",
    "Health, Fatigue, or Physical Pain",
    "School",
    "Family Issues",
)

# Curation-tool codes of the same nine labels, in the same order as STRESS_LABELS.
CURATION_CODES = (7, 5, 3, 0, 8, 2, 1, 6, 4)

# The vote form's "no stressor" answer; folded into "Other" for consensus.
NOT_STRESSFUL = "Not Stressful"
OTHER = "Other"

# Sources of the master list.
CROWD_SOURCES = ("crowd", "crowd_b", "crowd_c")
RETRIEVED_SOURCES = ("retrieved", "retrieved_composite")
LIVE_SOURCES = ("live",)
ALL_SOURCES = CROWD_SOURCES + RETRIEVED_SOURCES + LIVE_SOURCES


def column_suffix(label: str) -> str:
    """Lower-case, underscore-joined name for a label, e.g. 'Health, Fatigue, ...' -> 'health_fatigue_...'."""
    out = []
    for ch in label.lower():
        out.append(ch if ch.isalnum() else " ")
    return "_".join("".join(out).split())
