"""How far annotators agree, computed from counts: no pair of votes is ever formed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUESTIONS = ("label", "is_stress", "is_covid", "severity")


def _label_keys(labels: Column) -> Column:
    """What a vote has to share with another one: a label, counted once if it shares both.

    Votes that share a label with {a, b} number n(a) + n(b) - n(a and b), so the pair itself is a key that counts negatively.
    """
    names = F.array_sort(F.array_distinct(labels))
    single = F.transform(names, lambda x: F.struct(F.array(x).alias("key"), F.lit(1).alias("sign")))
    return F.when(F.size(names) == 2, F.concat(single, F.array(F.struct(names.alias("key"), F.lit(-1).alias("sign"))))).otherwise(single)


def annotator_agreement(votes: DataFrame) -> DataFrame:
    """Per worker: judgements, valid ones, pairs with other workers' votes on the same task, share that agrees, and severity bias.

    ``votes`` holds one row per judgement: ``hit_id``, ``worker_id``, ``severity`` and ``labels`` (one or two; null for an invalid vote).
    Two votes agree if they share a label. The bias is the mean of the worker's severity minus the other vote's. The last two
    are null without pairs. All windows share one exchange by task, and those
    over a task and over a worker's part of it share one order; a worker with many votes is summed partially before the last.
    """
    valid = F.col("labels").isNotNull()

    def by_worker(*group: str) -> Window:
        """All rows of a group, in the order that a window over each of its workers needs too: they are sorted once for both."""
        return Window.partitionBy(*group).orderBy("worker_id").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    task, own = by_worker("hit_id"), Window.partitionBy("hit_id", "worker_id")
    severity = F.when(valid, F.col("severity").cast("double"))
    counted = votes.select("hit_id", "worker_id", "labels", valid.cast("long").alias("valid"),
                           (F.count_if(valid).over(task) - F.count_if(valid).over(own)).alias("others"),
                           severity.alias("severity"),
                           (F.coalesce(F.sum(severity).over(task), F.lit(0.0)) - F.coalesce(F.sum(severity).over(own), F.lit(0.0))).alias("others_severity"))
    # Each vote once for every key; its own figures count in the first of these rows.
    keyed = counted.select("*", F.posexplode_outer(F.when(valid, _label_keys(F.col("labels")))).alias("at", "k")).select("*", "k.key").drop("labels")
    sharing = F.count("key").over(by_worker("hit_id", "key")) - F.count("key").over(Window.partitionBy("hit_id", "key", "worker_id"))
    rows = keyed.withColumn("sharing", F.coalesce(F.col("k.sign") * sharing, F.lit(0))).withColumn("first", F.coalesce("at", F.lit(0)) == 0)

    def once(value: Column) -> Column:
        return F.sum(F.when(F.col("first"), value).otherwise(0))

    pairs = F.when(F.col("valid") == 1, F.col("others")).otherwise(0)
    bias = F.when(F.col("valid") == 1, F.col("others") * F.col("severity") - F.col("others_severity")).otherwise(0.0)
    total = rows.groupBy("worker_id").agg(once(F.lit(1)).alias("n_judgements"), once(F.col("valid")).alias("n_valid"), once(pairs).alias("n_pairs"),
                                          F.sum("sharing").alias("agreeing"), once(bias).alias("bias"))
    some = F.col("n_pairs") > 0
    return total.select("worker_id", "n_judgements", "n_valid", "n_pairs", F.when(some, F.col("agreeing") / F.col("n_pairs")).alias("agreement"),
                        F.when(some, F.col("bias") / F.col("n_pairs")).alias("severity_bias"))


def krippendorff_alpha(answers: DataFrame) -> DataFrame:
    """Krippendorff's alpha per question of ``QUESTIONS``; ``answers`` holds ``hit_id`` and a column for each (null: no answer).

    Differing answers are at distance 1, severities at their squared difference. Tasks with fewer than two answers don't count.
    ``observed`` is the mean distance within tasks, ``expected`` that over all answers; a question without answers has nulls.
    """
    entries = F.array(*(F.struct(F.lit(q).alias("question"), F.col(q).cast("string").alias("value")) for q in QUESTIONS))
    counts = answers.select("hit_id", F.inline(entries)).where("value is not null").groupBy("question", "hit_id", "value").agg(F.count(F.lit(1)).alias("c"))
    number = F.when(F.col("question") == "severity", F.col("value").cast("double"))
    counts = counts.withColumn("n", F.sum("c").over(Window.partitionBy("question", "hit_id"))).where("n > 1").withColumn("x", number)

    def distances(n: Column) -> Column:
        """The sum of distances over all ordered pairs of a group's n answers, from their counts."""
        apart = 2 * (n * F.sum(F.col("c") * F.col("x") * F.col("x")) - F.sum(F.col("c") * F.col("x")) ** 2)
        return F.coalesce(apart, n * n - F.sum(F.col("c") * F.col("c"))).cast("double")

    tasks = counts.groupBy("question", "hit_id", "n").agg(distances(F.col("n")).alias("d")) \
        .groupBy("question").agg(F.count(F.lit(1)).alias("n_tasks"), F.sum("n").alias("n_values"), F.sum(F.col("d") / (F.col("n") - 1)).alias("d"))
    # At most one row per question and distinct answer.
    overall = counts.groupBy("question", "value", "x").agg(F.sum("c").alias("c")).groupBy("question").agg(distances(F.sum("c")).alias("all"))
    questions = reduce(DataFrame.unionByName, (answers.sparkSession.range(1).select(F.lit(q).alias("question")) for q in QUESTIONS))
    n = F.col("n_values")
    out = questions.join(tasks, "question", "left").join(overall, "question", "left").select(
        "question", F.coalesce("n_tasks", F.lit(0)).alias("n_tasks"), F.coalesce("n_values", F.lit(0)).alias("n_values"),
        (F.col("d") / n).alias("observed"), (F.col("all") / (n * (n - 1))).alias("expected"))
    return out.withColumn("alpha", F.when(F.col("expected") > 0, 1 - F.col("observed") / F.col("expected")))
