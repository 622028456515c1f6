"""Evaluating stored or fresh predictions: per-row scoring and distributed metrics.

Score tables hold ``scores`` (one value per label, in label-code order) and
optionally ``target_weights`` (the annotators' vote weights). Per-row work is
built-in array expressions; metrics are grouped aggregates. Curves (precision
-recall, ROC) need running sums over score order; those are computed in two
levels (per-bucket totals on a small table, then a window within each bucket)
so one (run, label) group is never ordered inside a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdlabel.functions.arrays import arr_sd
from crowdlabel.labels import OTHER, STRESS_LABELS

RUN_KEYS = ("run_id", "trial")
SCORE_BUCKETS = 1024


def label_array(labels: Sequence[str] = STRESS_LABELS) -> Column:
    return F.array(*[F.lit(x) for x in labels])


def argmax_lowest(x: Column) -> Column:
    """0-based index of the largest value; ties go to the lowest index."""
    return F.array_position(x, F.array_max(x)).cast("int") - 1


def argmax_excluding(x: Column, skip: Column) -> Column:
    """0-based index of the largest value other than position ``skip``; ties to the lowest index."""
    masked = F.transform(x, lambda v, i: F.when(i == skip, F.lit(float("-inf"))).otherwise(v.cast("double")))
    return F.array_position(masked, F.array_max(masked)).cast("int") - 1


def with_top_two(df: DataFrame, scores: str = "scores", labels: Sequence[str] = STRESS_LABELS) -> DataFrame:
    """Adds predicted_label, second_label, top_score and second_score from a score array."""
    labs = label_array(labels)
    staged = df.withColumn("_i1", argmax_lowest(F.col(scores)))
    staged = staged.withColumn("_i2", argmax_excluding(F.col(scores), F.col("_i1")))
    return (staged.withColumn("predicted_label", F.get(labs, F.col("_i1")))
            .withColumn("second_label", F.get(labs, F.col("_i2")))
            .withColumn("top_score", F.get(F.col(scores), F.col("_i1")).cast("double"))
            .withColumn("second_score", F.get(F.col(scores), F.col("_i2")).cast("double"))
            .drop("_i1", "_i2"))


def scored_test_rows(scores: DataFrame, labels: Sequence[str] = STRESS_LABELS) -> DataFrame:
    """Test rows with a known truth, with their predicted label."""
    return with_top_two(scores.filter((F.col("split") == "test") & F.col("true_label").isNotNull()), "scores", labels)


def misclassified(scored: DataFrame, kind: str = "all", negative: str = OTHER) -> DataFrame:
    """Wrong predictions ('all'), or stressors predicted as the negative label ('false_negative')."""
    if kind == "all":
        return scored.filter(F.col("predicted_label") != F.col("true_label"))
    if kind == "false_negative":
        return scored.filter((F.col("true_label") != negative) & (F.col("predicted_label") == negative))
    raise ValueError(kind)


def confusion(scored: DataFrame, keys: Sequence[str] = RUN_KEYS) -> DataFrame:
    """Counts per (keys, true_label, predicted_label) and the share of the true label's rows."""
    keys = list(keys)
    c = scored.groupBy(*keys, "true_label", "predicted_label").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(*keys, "true_label")
    return c.withColumn("row_share", F.col("n") / F.sum("n").over(w))


def _safe_div(a: Column, b: Column) -> Column:
    return F.when(b != 0, a / b).otherwise(F.lit(0.0))


def classification_report(scored: DataFrame, keys: Sequence[str] = RUN_KEYS, labels: Sequence[str] = ()) -> DataFrame:
    """Precision, recall, F1 and support per class plus accuracy and macro, weighted and micro averages.

    Works on the small confusion table, so its cost after the first aggregate
    is independent of the row count. ``labels`` are classes even where no row has them.
    """
    keys = list(keys)
    cm = scored.groupBy(*keys, "true_label", "predicted_label").agg(F.count(F.lit(1)).alias("n"))
    parts = cm.select(*keys, F.explode(F.array(
        F.struct(F.col("true_label").alias("class"), F.col("n").alias("actual"), F.lit(0).cast("bigint").alias("pred"),
                 F.when(F.col("true_label") == F.col("predicted_label"), F.col("n")).otherwise(0).alias("tp")),
        F.struct(F.col("predicted_label").alias("class"), F.lit(0).cast("bigint").alias("actual"),
                 F.col("n").alias("pred"), F.lit(0).cast("bigint").alias("tp")))).alias("e")).select(*keys, "e.*")
    if labels:
        zero = F.lit(0).cast("bigint")
        parts = parts.unionByName(cm.select(*keys).distinct().select(
            *keys, F.explode(label_array(labels)).alias("class"), zero.alias("actual"), zero.alias("pred"), zero.alias("tp")))
    per = parts.groupBy(*keys, "class").agg(F.sum("actual").alias("actual"), F.sum("pred").alias("pred"),
                                            F.sum("tp").alias("tp"))
    p = _safe_div(F.col("tp"), F.col("pred"))
    r = _safe_div(F.col("tp"), F.col("actual"))
    per = per.select(*keys, "class", p.alias("precision"), r.alias("recall"), "tp", "actual", "pred")
    per = per.withColumn("f1", _safe_div(2 * F.col("precision") * F.col("recall"),
                                         F.col("precision") + F.col("recall")))
    tot = per.groupBy(*keys).agg(
        F.sum("tp").alias("tp"), F.sum("actual").alias("rows"), F.sum("pred").alias("pred"),
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        (F.sum(F.col("precision") * F.col("actual")) / F.sum("actual")).alias("wp"),
        (F.sum(F.col("recall") * F.col("actual")) / F.sum("actual")).alias("wr"),
        (F.sum(F.col("f1") * F.col("actual")) / F.sum("actual")).alias("wf"))
    acc = _safe_div(F.col("tp"), F.col("rows"))
    mip = _safe_div(F.col("tp"), F.col("pred"))
    mir = _safe_div(F.col("tp"), F.col("rows"))
    mif = _safe_div(2 * mip * mir, mip + mir)
    extra = tot.select(*keys, F.explode(F.array(
        F.struct(F.lit("accuracy").alias("class"), acc.alias("precision"), acc.alias("recall"), acc.alias("f1")),
        F.struct(F.lit("macro avg").alias("class"), F.col("mp").alias("precision"), F.col("mr").alias("recall"),
                 F.col("mf").alias("f1")),
        F.struct(F.lit("weighted avg").alias("class"), F.col("wp").alias("precision"), F.col("wr").alias("recall"),
                 F.col("wf").alias("f1")),
        F.struct(F.lit("micro avg").alias("class"), mip.alias("precision"), mir.alias("recall"), mif.alias("f1")),
    )).alias("e"), F.col("rows").alias("support")).select(*keys, "e.*", "support")
    return per.select(*keys, "class", "precision", "recall", "f1", F.col("actual").alias("support")) \
        .unionByName(extra)


def binary_counts(scored: DataFrame, negative: str = OTHER, threshold: float | None = None,
                  keys: Sequence[str] = RUN_KEYS) -> DataFrame:
    """TP, TN, FP, FN, accuracy, precision and recall of 'not the negative label'."""
    actual = F.col("true_label") != negative
    pred = F.col("predicted_label") != negative
    if threshold is not None:
        pred = pred & (F.col("top_score") >= threshold)
    c = scored.groupBy(*keys).agg(
        F.count_if(actual & pred).alias("tp"), F.count_if(~actual & ~pred).alias("tn"),
        F.count_if(~actual & pred).alias("fp"), F.count_if(actual & ~pred).alias("fn"))
    n = F.col("tp") + F.col("tn") + F.col("fp") + F.col("fn")
    return c.select(*keys, "tp", "tn", "fp", "fn", _safe_div(F.col("tp") + F.col("tn"), n).alias("accuracy"),
                    _safe_div(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
                    _safe_div(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"))


def per_label_scores(df: DataFrame, keys: Sequence[str], positive: Column,
                     labels: Sequence[str] = STRESS_LABELS) -> DataFrame:
    """One row per (row, label j): label, score = scores[j], is_pos from ``positive`` (a function of j)."""
    labs = label_array(labels)
    idx = F.sequence(F.lit(0), F.lit(len(labels) - 1))
    return df.select(*keys, F.explode(F.transform(idx, lambda j: F.struct(
        F.get(labs, j).alias("label"), F.get(F.col("scores"), j).cast("double").alias("score"),
        positive(j).alias("is_pos")))).alias("e")).select(*keys, "e.*")


def cumulative_by_score(counts: DataFrame, keys: Sequence[str], descending: bool,
                        value_cols: Sequence[str], buckets: int = SCORE_BUCKETS) -> DataFrame:
    """Running sums of ``value_cols`` over score order within ``keys`` (inclusive of the current score).

    ``counts`` has one row per (keys, score). Scores in [0, 1] fall in range
    buckets; bucket totals are summed on the small (keys, bucket) table and
    added to a running sum inside each bucket.
    """
    keys = list(keys)
    b = F.least(F.greatest(F.floor(F.col("score") * buckets), F.lit(0)), F.lit(buckets)).cast("int")
    if descending:
        b = F.lit(buckets) - b
    c = counts.withColumn("_b", b)
    tot = c.groupBy(*keys, "_b").agg(*[F.sum(v).alias("_t_" + v) for v in value_cols])
    before = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offs = tot.select(*keys, "_b", *[F.coalesce(F.sum("_t_" + v).over(before), F.lit(0)).alias("_o_" + v)
                                     for v in value_cols])
    j = c.join(offs, keys + ["_b"])
    order = F.col("score").desc() if descending else F.col("score").asc()
    inside = Window.partitionBy(*keys, "_b").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return j.select(*counts.columns, *[(F.col("_o_" + v) + F.sum(v).over(inside)).alias("cum_" + v)
                                       for v in value_cols])


def precision_recall(scored: DataFrame, keys: Sequence[str] = RUN_KEYS,
                     labels: Sequence[str] = STRESS_LABELS) -> DataFrame:
    """Per (keys, label, threshold): precision and recall of 'score >= threshold', plus average precision."""
    keys = list(keys)
    labs = label_array(labels)
    long = per_label_scores(scored, keys + ["true_label"], lambda j: F.col("true_label") == F.get(labs, j), labels)
    counts = long.groupBy(*keys, "label", "score").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("is_pos")).alias("npos"))
    cum = cumulative_by_score(counts, keys + ["label"], True, ["n", "npos"])
    totals = counts.groupBy(*keys, "label").agg(F.sum("npos").alias("total_pos"))
    cum = cum.join(totals, keys + ["label"])
    precision = F.col("cum_npos") / F.col("cum_n")
    recall = F.when(F.col("total_pos") > 0, F.col("cum_npos") / F.col("total_pos"))
    cum = cum.select(*keys, "label", F.col("score").alias("threshold"), precision.alias("precision"),
                     recall.alias("recall"), (F.try_divide(F.col("npos"), F.col("total_pos")) * precision).alias("_ap_part"),
                     "total_pos")
    ap = cum.groupBy(*keys, "label").agg(F.sum("_ap_part").alias("ap"))
    return cum.join(ap, keys + ["label"]).select(
        *keys, "label", "threshold", "precision", "recall",
        F.when(F.col("total_pos") > 0, F.col("ap")).alias("ap"))


def roc_auc(df: DataFrame, positive_at: float = 1.0, keys: Sequence[str] = RUN_KEYS,
            labels: Sequence[str] = STRESS_LABELS) -> DataFrame:
    """Per (keys, label): n_pos, n_neg and the ROC AUC with ties counted one half (midrank statistic)."""
    keys = list(keys)
    long = per_label_scores(df, keys, lambda j: F.get(F.col("target_weights"), j) >= positive_at, labels)
    counts = long.groupBy(*keys, "label", "score").agg(
        F.count_if(F.col("is_pos")).alias("npos"), F.count_if(~F.col("is_pos")).alias("nneg"))
    cum = cumulative_by_score(counts, keys + ["label"], False, ["nneg"])
    part = F.col("npos") * (F.col("cum_nneg") - F.col("nneg") + 0.5 * F.col("nneg"))
    agg = cum.groupBy(*keys, "label").agg(F.sum("npos").alias("n_pos"), F.sum("nneg").alias("n_neg"),
                                          F.sum(part).alias("_u"))
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0), F.col("_u") / (F.col("n_pos") * F.col("n_neg")))
    return agg.select(*keys, "label", F.col("n_pos").cast("bigint"), F.col("n_neg").cast("bigint"), auc.alias("auc"))


def soft_losses(df: DataFrame, keys: Sequence[str] = RUN_KEYS, eps: float = 1e-7) -> DataFrame:
    """Mean sigmoid cross-entropy (clipped scores) and mean cosine distance between scores and weights."""
    s, w = F.col("scores"), F.col("target_weights")
    bce = F.aggregate(F.arrays_zip(s.alias("s"), w.alias("w")), F.lit(0.0), lambda a, z: a - (
        z["w"] * F.log(F.least(F.greatest(z["s"], F.lit(eps)), F.lit(1 - eps)))
        + (1 - z["w"]) * F.log(1 - F.least(F.greatest(z["s"], F.lit(eps)), F.lit(1 - eps))))) / F.size(s)
    dot = F.aggregate(F.zip_with(s, w, lambda a, b: a * b), F.lit(0.0), lambda a, v: a + v)
    ns = F.sqrt(F.aggregate(s, F.lit(0.0), lambda a, v: a + v * v))
    nw = F.sqrt(F.aggregate(w, F.lit(0.0), lambda a, v: a + v * v))
    cos_dist = F.when((ns > 0) & (nw > 0), 1 - dot / (ns * nw))
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg(bce).alias("mean_bce"),
                                 F.avg(cos_dist).alias("mean_cos_dist"))


def ambiguity(x: Column, sd: Column | None = None) -> tuple[Column, Column, Column]:
    """(sample sd, count strictly above max - 2 sd, ambiguous flag) of a score array.

    Pass ``sd`` as a column staged in an earlier projection (``with_sample_sd``)
    so it is computed once per row rather than once per element.
    """
    sd = arr_sd(x, ddof=1) if sd is None else sd
    thr = F.array_max(x) - 2 * sd
    # A null sd makes every comparison null, so nothing counts as above it.
    n_above = F.when(sd.isNull(), F.lit(0)).otherwise(F.size(F.filter(x, lambda v: v > thr)))
    return sd, n_above, F.when(n_above > 1, 1).otherwise(0)


def with_sample_sd(df: DataFrame, col: str, out: str) -> DataFrame:
    """Adds the sample standard deviation of array column ``col`` as ``out``.

    The expressions using it (``ambiguity``) refer to it inside and outside
    array lambdas, so the optimizer keeps it as its own projection instead of
    inlining it into every element's evaluation.
    """
    equal = (F.size(col) > 1) & (F.array_min(col) == F.array_max(col))  # the rounded mean may differ from its values
    return df.withColumn(out, F.when(equal, 0.0).otherwise(arr_sd(F.col(col), ddof=1)))


def multi_hot(x: Column, t, sd: Column | None = None) -> Column:
    """1 where a value exceeds t times the array's population standard deviation.

    Pass ``sd`` as an already computed column to avoid re-evaluating it inside the lambda; it is also
    referenced outside the lambda, which keeps the optimizer from inlining it back.
    """
    sd = arr_sd(x, ddof=0) if sd is None else sd
    tt = t if isinstance(t, Column) else F.lit(float(t))
    hot = F.transform(x, lambda v: F.when(v > tt * sd, 1).otherwise(0))
    return F.when(sd.isNull(), F.transform(x, lambda v: F.lit(0))).otherwise(hot)


def multilabel_scores(df: DataFrame, keys: Sequence[str], n_labels: int = len(STRESS_LABELS)) -> DataFrame:
    """Exact match, support-weighted F1 and Hamming loss from ``pred_hot`` and ``true_hot`` arrays."""
    keys = list(keys)
    per_row = df.select(*keys, (F.col("pred_hot") == F.col("true_hot")).cast("int").alias("_em"),
                        F.posexplode(F.arrays_zip(F.col("pred_hot").alias("p"), F.col("true_hot").alias("t")))
                        .alias("j", "z"))
    lab = per_row.groupBy(*keys, "j").agg(
        F.count_if((F.col("z.p") == 1) & (F.col("z.t") == 1)).alias("tp"),
        F.count_if((F.col("z.p") == 1) & (F.col("z.t") == 0)).alias("fp"),
        F.count_if((F.col("z.p") == 0) & (F.col("z.t") == 1)).alias("fn"),
        F.count_if(F.col("z.p") != F.col("z.t")).alias("diff"),
        F.count(F.lit(1)).alias("cells"), F.sum("_em").alias("_em_sum"))
    f1 = _safe_div(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn"))
    support = F.col("tp") + F.col("fn")
    out = lab.groupBy(*keys).agg(
        (F.max("cells")).alias("n"),
        (F.max("_em_sum") / F.max("cells")).alias("exact_match"),
        _safe_div(F.sum(f1 * support), F.sum(support).cast("double")).alias("weighted_f1"),
        (F.sum("diff") / F.sum("cells")).alias("hamming_loss"))
    return out.withColumn("hamming_score", 1 - F.col("hamming_loss"))


ALL_CLASSES = "all classes"
TIE = 1e-9


def compare_runs(scored: DataFrame) -> DataFrame:
    """For every two runs and class, how often each labels the same items right, and a 95% interval of the difference.

    An item is a sentence with its true label; its rate in a run is the share of its rows there that are labelled right, over
    all trials. A row per pair comes only from items that both runs scored. ``low`` and ``high`` are null for one item.
    """
    rates = scored.groupBy("sentence_id", "true_label", "run_id").agg(F.avg((F.col("predicted_label") == F.col("true_label")).cast("double")).alias("rate"))
    items = rates.groupBy("sentence_id", "true_label").agg(F.array_sort(F.collect_list(F.struct("run_id", "rate"))).alias("runs"))
    later = lambda i: F.slice("runs", i + 2, F.size("runs"))
    pairs = F.flatten(F.transform("runs", lambda a, i: F.transform(later(i), lambda b: F.struct(a.alias("a"), b.alias("b")))))
    rows = items.select("true_label", F.explode(pairs).alias("p")).select(
        F.col("p.a.run_id").alias("run_a"), F.col("p.b.run_id").alias("run_b"), F.col("p.a.rate").alias("a"), F.col("p.b.rate").alias("b"),
        F.explode(F.array("true_label", F.lit(ALL_CLASSES))).alias("class"))
    apart = F.col("a") - F.col("b")
    out = rows.groupBy("run_a", "run_b", "class").agg(F.count(F.lit(1)).alias("n_items"), F.avg("a").alias("accuracy_a"), F.avg("b").alias("accuracy_b"),
                                                      F.avg(apart).alias("difference"), F.stddev_samp(apart).alias("s"))
    reach = 1.96 * F.col("s") / F.sqrt("n_items")
    return out.select("*", (F.col("difference") - reach).alias("low"), (F.col("difference") + reach).alias("high")).drop("s")


def mean_scores(test: DataFrame, labels: Sequence[str] = STRESS_LABELS) -> DataFrame:
    """Each sentence's mean score per label over all runs that tested it, for every true label it was stored with."""
    means = F.array(*(F.avg(F.get("scores", F.lit(j))) for j in range(len(labels))))
    return test.groupBy("sentence_id", "true_label").agg(means.alias("scores"), F.count(F.lit(1)).alias("n_tests"))


def label_errors(items: DataFrame, labels: Sequence[str] = STRESS_LABELS) -> DataFrame:
    """Items of ``mean_scores`` that probably belong to another label: ``suggested_label`` with its score and that of the true label.

    A label is likely for an item if its score reaches the label's mean score among the items that have it; the likely label of
    highest score is suggested. Read twice, so materialize ``items`` before.
    """
    own = F.get("scores", F.array_position(label_array(labels), F.col("true_label")).cast("int") - 1)
    items = items.withColumn("own_score", own)
    # One number per label.
    usual = {r["true_label"]: r["t"] for r in items.where(F.col("true_label").isin(*labels)).groupBy("true_label").agg(F.avg("own_score").alias("t")).collect()}
    thresholds = F.array(*(F.lit(usual.get(label)).cast("double") for label in labels))
    likely = items.withColumn("likely", F.zip_with("scores", thresholds, lambda s, t: F.when(s >= t - TIE, s))).withColumn("best", F.array_max("likely"))
    at = F.array_position(F.transform("likely", lambda s: F.coalesce(s >= F.col("best") - TIE, F.lit(False))), F.lit(True)).cast("int") - 1
    return likely.where("best is not null").withColumn("at", at).select(
        "sentence_id", "true_label", F.get(label_array(labels), F.col("at")).alias("suggested_label"), F.get("scores", F.col("at")).alias("suggested_score"),
        "own_score", "n_tests").where("suggested_label <> true_label")
