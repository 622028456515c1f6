"""Reducing crowd votes to per-task consensus.

Plan shape: valid votes are exchanged once by task (``hit_id``); a ranking
window with a literal bound (which Spark turns into a per-partition group
limit ahead of the exchange) keeps each task's first k votes; one aggregate
gathers those k votes into a small array per task. Every statistic -- label
points and weights, winner and runner-up, majority flags, severity
statistics, the older plurality rule, and every smaller vote budget (a
``slice`` of the same array) -- is then an expression over that bounded
array. The reduction therefore costs a single shuffle of the vote table,
whatever the number of budgets or outputs, and no task ever holds more than k
votes in memory, however many votes a task received.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdlabel.functions.text import split_pipe
from crowdlabel.labels import NOT_STRESSFUL, OTHER, STRESS_LABELS, column_suffix
from crowdlabel.operators.validation import normalized_labels, vote_reject_reason

TASK = "hit_id"
VOTE_ORDER = ("vote_seq", "submitted_at", "judgement_id")
VOTE_FIELDS = ("rank", "judgement_id", "labels", "severity", "is_stress", "is_covid", "batch")


# --------------------------------------------------------------------------- votes


def valid_vote_rows(judgements: DataFrame) -> DataFrame:
    """Row-level part of vote cleaning: keep votes passing every form rule, add normalized ``labels``.

    Exact repeated rows are not removed here; they carry equal sort keys and
    are collapsed after ranking (see ``task_votes``), which saves a separate
    deduplicating aggregate.
    """
    pieces = F.col("_pieces")
    return (judgements.withColumn("_pieces", split_pipe(F.col("answer")))
            .filter(vote_reject_reason(F.col("answer"), F.col("severity"), F.col("is_stress"), pieces=pieces).isNull())
            .withColumn("labels", normalized_labels(F.col("answer"), pieces=pieces))
            .drop("_pieces"))


def task_votes(judgements: DataFrame, k: int = 5, extra: Sequence[str] = ()) -> DataFrame:
    """One row per task with valid votes: ``text`` and ``votes``, its first k distinct valid votes.

    ``votes`` is an array of structs (rank, judgement_id, labels, severity,
    is_stress, is_covid, batch) in vote order with rank 1..min(k, n). Copies of
    a judgement tie on every sort key, so ``dense_rank`` gives them one rank
    and ``array_distinct`` drops them; the window keeps at most k ranks
    per task before the aggregate.
    """
    cols = ["judgement_id", TASK, "vote_seq", "submitted_at", "text", "answer", "severity",
            "is_stress", "is_covid", "batch", *extra]
    v = valid_vote_rows(judgements.select(*dict.fromkeys(cols)))
    w = Window.partitionBy(TASK).orderBy(*VOTE_ORDER)
    ranked = v.withColumn("rank", F.dense_rank().over(w)).filter(F.col("rank") <= k)
    entry = F.struct(*[F.col(c) for c in VOTE_FIELDS])
    return (ranked.groupBy(TASK)
            .agg(F.min("text").alias("text"), F.array_distinct(F.sort_array(F.collect_list(entry))).alias("votes")))


def cut_votes(votes: Column, k) -> Column:
    """The first k votes of a task's vote array (all of them when it has fewer)."""
    return F.slice(votes, 1, k if isinstance(k, Column) else F.lit(int(k)))


# ------------------------------------------------------------------- label points


def _entries(votes: Column) -> Column:
    """Every label mention: struct(label, rank, pos, pts); a lone label earns 2 points, a pair 1 each."""
    return F.flatten(F.transform(votes, lambda v: F.transform(
        v["labels"], lambda lab, i: F.struct(
            lab.alias("label"), v["rank"].alias("rank"), i.alias("pos"),
            F.when(F.size(v["labels"]) == 1, 2).otherwise(1).alias("pts")))))


def label_stats(votes: Column) -> Column:
    """Per distinct label of the votes: struct(label, points, first_seen, position)."""
    ents = _entries(votes)
    names = F.array_distinct(F.transform(ents, lambda e: e["label"]))

    def stat(lab):
        mine = F.filter(ents, lambda e: e["label"] == lab)
        first = F.array_min(F.transform(mine, lambda e: F.struct(e["rank"].alias("r"), e["pos"].alias("p"))))
        return F.struct(lab.alias("label"),
                        F.aggregate(mine, F.lit(0).cast("bigint"), lambda a, e: a + e["pts"]).alias("points"),
                        first["r"].alias("first_seen"), first["p"].alias("position"))

    return F.transform(names, stat)


def n_ticked(votes: Column) -> Column:
    return F.aggregate(votes, F.lit(0).cast("bigint"), lambda a, v: a + F.size(v["labels"]))


def weights_map(votes: Column) -> Column:
    """label -> points / (2 * voters), rounded half to even to 2 decimals; entries sorted by label."""
    n = F.size(votes)
    return F.map_from_entries(F.sort_array(F.transform(
        label_stats(votes), lambda s: F.struct(s["label"].alias("label"),
                                               F.bround(s["points"] / (2 * n), 2).alias("weight")))))


def top_label(stats: Column) -> Column:
    """Most points; ties go to the label that appeared first."""
    srt = F.sort_array(F.transform(stats, lambda s: F.struct(
        (-s["points"]).alias("a"), s["first_seen"].alias("b"), s["position"].alias("c"), s["label"].alias("label"))))
    return srt[0]["label"]


def second_label(stats: Column) -> Column:
    """Runner-up: by points descending then appearance descending; the second entry,
    or the first when the second is the winner. Null for a single label."""
    srt = F.sort_array(F.transform(stats, lambda s: F.struct(
        (-s["points"]).alias("a"), (-s["first_seen"]).alias("b"), (-s["position"]).alias("c"),
        s["label"].alias("label"))))
    top = top_label(stats)
    return F.when(F.size(stats) > 1,
                  F.when(srt[1]["label"] == top, srt[0]["label"]).otherwise(srt[1]["label"]))


# ------------------------------------------------------------------- flags, severity


def majority_flag(n: Column, y: Column) -> tuple[Column, Column]:
    """(flag, confidence) of a yes/no majority with ties going to yes.

    A yes confidence is 100*y/n unrounded; a no confidence is 100 times the
    no-share rounded half-to-even to 2 decimals. Both are null when n = 0.
    """
    flag = F.when(n > 0, F.when(2 * y >= n, 1).otherwise(0))
    conf = F.when(n > 0, F.when(2 * y >= n, F.lit(100.0) * y / n)
                  .otherwise(F.lit(100.0) * F.bround((n - y) / n, 2)))
    return flag, conf


def flag_of(votes: Column, field: str) -> tuple[Column, Column]:
    vals = F.filter(F.transform(votes, lambda v: v[field]), lambda x: x.isNotNull())
    n = F.size(vals)
    y = F.aggregate(vals, F.lit(0).cast("bigint"), lambda a, x: a + x)
    return majority_flag(n, y)


def severity_mean(votes: Column) -> Column:
    sev = F.transform(votes, lambda v: v["severity"])
    return F.aggregate(sev, F.lit(0).cast("bigint"), lambda a, x: a + x) / F.size(sev)


def severity_median(votes: Column) -> Column:
    s = F.sort_array(F.transform(votes, lambda v: v["severity"].cast("double")))
    n = F.size(s)
    mid = F.floor(n / 2).cast("int")
    return F.when(n % 2 == 1, F.get(s, mid)).otherwise((F.get(s, mid - 1) + F.get(s, mid)) / 2)


def severity_sd(votes: Column) -> Column:
    """Population standard deviation, rounded half to even to 2 decimals."""
    mean = severity_mean(votes)
    ss = F.aggregate(votes, F.lit(0.0), lambda a, v: a + (v["severity"] - mean) * (v["severity"] - mean))
    return F.bround(F.sqrt(ss / F.size(votes)), 2)


def plurality(votes: Column) -> Column:
    """Commonest whole answer (labels joined by '|'); ties go to the answer seen first.
    struct(answer, n_answer)."""
    answers = F.transform(votes, lambda v: F.struct(v["rank"].alias("rank"),
                                                    F.array_join(v["labels"], "|").alias("answer")))
    names = F.array_distinct(F.transform(answers, lambda a: a["answer"]))
    scored = F.transform(names, lambda nm: F.struct(
        (-F.size(F.filter(answers, lambda a: a["answer"] == nm))).alias("neg_n"),
        F.array_min(F.transform(F.filter(answers, lambda a: a["answer"] == nm), lambda a: a["rank"])).alias("first"),
        nm.alias("answer")))
    best = F.sort_array(scored)[0]
    return F.struct(best["answer"].alias("answer"), (-best["neg_n"]).cast("bigint").alias("n_answer"))


# ------------------------------------------------------------------- assembled rows


CONSENSUS_FIELDS = ("top_label", "second_label", "weights", "n_ticked", "n_voters", "is_stressor",
                    "is_stressor_conf", "is_covid", "is_covid_conf", "avg_severity", "median_severity",
                    "sd_severity")


def with_consensus(df: DataFrame, votes: Column, keep: Sequence[str]) -> DataFrame:
    """Adds the consensus columns computed from ``votes``, keeping the columns ``keep``.

    The label statistics and the two orderings are materialized as columns in
    successive projections; the optimizer keeps them separate because they
    are referenced more than once, so each is evaluated once per row.
    """
    keep = list(keep)
    v = df.select(*keep, votes.alias("_v"))
    v = v.select(*keep, "_v", label_stats(F.col("_v")).alias("_s"), F.size("_v").alias("_n"))
    win = F.sort_array(F.transform(F.col("_s"), lambda s: F.struct(
        (-s["points"]).alias("a"), s["first_seen"].alias("b"), s["position"].alias("c"), s["label"].alias("label"))))
    run = F.sort_array(F.transform(F.col("_s"), lambda s: F.struct(
        (-s["points"]).alias("a"), (-s["first_seen"]).alias("b"), (-s["position"]).alias("c"),
        s["label"].alias("label"))))
    v = v.select("*", win[0]["label"].alias("top_label"), run.alias("_run"))
    second = F.when(F.size("_s") > 1, F.when(F.col("_run")[1]["label"] == F.col("top_label"), F.col("_run")[0]["label"])
                    .otherwise(F.col("_run")[1]["label"]))
    wmap = F.map_from_entries(F.sort_array(F.transform(
        F.col("_s"), lambda s: F.struct(s["label"].alias("label"), F.bround(s["points"] / (2 * F.col("_n")), 2)
                                         .alias("weight")))))
    st, stc = flag_of(F.col("_v"), "is_stress")
    cv, cvc = flag_of(F.col("_v"), "is_covid")
    v = v.select(*keep, "_v", "top_label", second.alias("second_label"), wmap.alias("weights"),
                 n_ticked(F.col("_v")).alias("n_ticked"), F.col("_n").cast("bigint").alias("n_voters"),
                 st.alias("is_stressor"), stc.alias("is_stressor_conf"), cv.alias("is_covid"),
                 cvc.alias("is_covid_conf"), severity_mean(F.col("_v")).alias("_mean"))
    sev = F.sort_array(F.transform(F.col("_v"), lambda x: x["severity"].cast("double")))
    mid = F.floor(F.col("_n") / 2).cast("int")
    median = F.when(F.col("_n") % 2 == 1, F.get(F.col("_srt"), mid)).otherwise(
        (F.get(F.col("_srt"), mid - 1) + F.get(F.col("_srt"), mid)) / 2)
    ss = F.aggregate(F.col("_v"), F.lit(0.0),
                     lambda a, x: a + (x["severity"] - F.col("_mean")) * (x["severity"] - F.col("_mean")))
    v = v.select("*", sev.alias("_srt"), F.size("_v").alias("_n"))
    return v.select(*keep, *CONSENSUS_FIELDS[:9], F.col("_mean").alias("avg_severity"),
                    median.alias("median_severity"), F.bround(F.sqrt(ss / F.col("_n")), 2).alias("sd_severity"))


def task_consensus(tasks: DataFrame, k: int | None = None) -> DataFrame:
    """Adds the consensus columns to ``task_votes`` rows, optionally cutting to budget k first."""
    votes = F.col("votes") if k is None else cut_votes(F.col("votes"), k)
    return with_consensus(tasks, votes, [c for c in tasks.columns if c != "votes"])


def label_weight_rows(tasks: DataFrame) -> DataFrame:
    """One row per (task, label): points, voters, weight, first_seen and position."""
    n = F.size("votes")
    return (tasks.select(TASK, n.cast("bigint").alias("n_voters"), F.explode(label_stats(F.col("votes"))).alias("s"))
            .select(TASK, F.col("s.label").alias("label"), F.col("s.points").alias("points"), "n_voters",
                    F.bround(F.col("s.points") / (2 * F.col("n_voters")), 2).alias("weight"),
                    F.col("s.first_seen").cast("int").alias("first_seen"),
                    F.col("s.position").cast("int").alias("position")))


def weight_matrix(tasks: DataFrame, labels: Sequence[str] = STRESS_LABELS + (NOT_STRESSFUL,)) -> DataFrame:
    """One zero-filled weight column per label (``w_<label>``); labels outside the list are left out."""
    w = weights_map(F.col("votes"))
    cols = [F.coalesce(F.try_element_at(w, F.lit(lab)), F.lit(0.0)).alias("w_" + column_suffix(lab))
            for lab in labels]
    return tasks.select(TASK, *cols)


# ------------------------------------------------------------------- provenance


def provenance(sentences: DataFrame) -> DataFrame:
    """Per distinct master text: the smallest-id row's id, source, seed flag and author label.

    The author label 'Unknown' becomes 'Other'. ``n_master`` counts master rows
    with the text. ``min_by`` is partially aggregated before the exchange, so a
    text repeated many times costs one row per map task.
    """
    agg = sentences.groupBy("text").agg(
        F.min_by(F.struct("sentence_id", "source", "is_seed", "author_label"), F.col("sentence_id")).alias("m"),
        F.count(F.lit(1)).alias("n_master"))
    return agg.select(
        "text",
        F.col("m.sentence_id").alias("sentence_id"),
        F.col("m.source").alias("source"),
        F.col("m.is_seed").alias("is_seed"),
        F.when(F.col("m.author_label") == "Unknown", F.lit(OTHER)).otherwise(F.col("m.author_label"))
        .alias("original_label"),
        "n_master",
    )


def first_task_per_text(tasks: DataFrame) -> DataFrame:
    """Keeps, per text, the row of the smallest hit_id (partially aggregated before the exchange)."""
    other = [c for c in tasks.columns if c != "text"]
    return (tasks.groupBy("text")
            .agg(F.min_by(F.struct(*other), F.col(TASK)).alias("r"))
            .select("text", "r.*"))


CONSENSUS_COLUMNS = (
    "sentence_id", "hit_id", "text", "source", "is_seed", "original_label", "top_label", "second_label",
    "weights", "n_ticked", "is_stressor", "is_stressor_conf", "is_covid", "is_covid_conf",
    "avg_severity", "median_severity", "sd_severity",
)


def sentence_consensus(judgements: DataFrame, sentences: DataFrame, k: int = 5) -> DataFrame:
    """Flagship: per master sentence, the consensus of its task's first k valid votes and its provenance."""
    per_task = task_consensus(task_votes(judgements, k))
    per_text = first_task_per_text(per_task)
    return per_text.join(provenance(sentences), "text").select(*CONSENSUS_COLUMNS)


def budget_consensus(judgements: DataFrame, sentences: DataFrame,
                     budgets: Sequence[int] = (1, 2, 3, 4, 5)) -> DataFrame:
    """Consensus recomputed for each vote budget k; one row per (k, sentence).

    The votes are gathered once at the largest budget; each smaller budget is
    a slice of the same array, so all budgets share one scan and one exchange.
    """
    tasks = task_votes(judgements, max(budgets))
    kept = first_task_per_text(tasks).join(provenance(sentences).select("text", "sentence_id"), "text")
    ks = F.array(*[F.lit(int(b)) for b in budgets])
    per_k = kept.select("sentence_id", TASK, F.explode(ks).alias("k"), "votes")
    return with_consensus(per_k, cut_votes(F.col("votes"), F.col("k")), ["k", "sentence_id", TASK])
