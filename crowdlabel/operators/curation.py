"""Filtering, capping, splitting and encoding consensus rows into training datasets.

Quotas are exact and membership depends only on the seed and the rows: every
choice is a seeded hash rank (``sampling.hash_rank``) compared with a quota
computed on the small per-stratum count table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdlabel.functions.hashing import salt_for
from crowdlabel.labels import CURATION_CODES, STRESS_LABELS
from crowdlabel.operators import sampling as S

QUOTA_RULES = ("floor_plus_one", "ceil", "proportional")


def exclude_values(df: DataFrame, excluded: Mapping[str, Sequence]) -> DataFrame:
    """Drops rows whose column equals an excluded value of that column; nulls never drop a row."""
    conds = [F.col(c).isNull() | ~F.col(c).isin(list(v)) for c, v in excluded.items() if len(v)]
    return df.filter(reduce(lambda a, b: a & b, conds)) if conds else df


def keep_values(df: DataFrame, allowed: Mapping[str, Sequence]) -> DataFrame:
    """Keeps rows whose every listed column holds one of its allowed values (null never matches)."""
    conds = [F.coalesce(F.col(c).isin(list(v)), F.lit(False)) for c, v in allowed.items()]
    return df.filter(reduce(lambda a, b: a & b, conds)) if conds else df


def dedupe_first(df: DataFrame, key: str, order: str, count_col: str = "n_copies") -> DataFrame:
    """One row per exact ``key`` value: the row with the smallest ``order``, plus the copy count.

    ``min_by`` is partially aggregated map-side, so a hot key costs one row
    per map task in the shuffle.
    """
    others = [c for c in df.columns if c != key]
    return (df.groupBy(key)
            .agg(F.min_by(F.struct(*others), F.col(order)).alias("_r"), F.count(F.lit(1)).alias(count_col))
            .select(*[F.col(f"_r.{c}").alias(c) if c != key else F.col(key) for c in df.columns], count_col))


def cap_per_label(df: DataFrame, caps: Mapping[str, int], seed, label_col: str = "top_label",
                  id_col: str = "sentence_id") -> DataFrame:
    """At most caps[label] rows per label, chosen by seeded hash rank; labels without a cap keep all rows."""
    if not caps:
        return df
    cap_map = F.create_map(*[x for k, v in caps.items() for x in (F.lit(k), F.lit(int(v)))])
    ranked = S.hash_rank(df, [label_col], salt_for("cap", seed), id_col)
    cap = F.try_element_at(cap_map, F.col(label_col))
    return ranked.filter(cap.isNull() | (F.col("rank") <= cap)).drop("rank", "stratum_size")


def _test_quota(n: Column, p, rule: str) -> Column:
    if rule == "floor_plus_one":
        return S.quota_floor_plus_one(n, p)
    if rule == "ceil":
        return S.quota_ceil(n, p)
    raise ValueError(rule)


def stratified_split(df: DataFrame, p=0.2, rule: str = "floor_plus_one", seed=0,
                     strata: Sequence[str] = ("top_label",), id_col: str = "sentence_id",
                     salt: str = "split") -> DataFrame:
    """Adds ``split`` ('test' or 'train') with an exact per-stratum test quota.

    Rules for a stratum of n rows: ``floor_plus_one`` min(n, floor(np) + 1);
    ``ceil`` ceil(np); ``proportional`` T = ceil(Np) over all N rows shared by
    largest remainder (ties by stratum ascending).
    """
    strata = list(strata)
    ranked = S.hash_rank(df, strata, salt_for(salt, seed), id_col)
    if rule == "proportional":
        sizes = df.groupBy(*strata).agg(F.count(F.lit(1)).alias("_n"))
        total_n = F.sum("_n").over(Window.partitionBy(F.lit(0)))
        t_total = F.ceil(total_n.cast("decimal(20,0)") * S.exact_decimal(p)).cast("bigint")
        # Column names are case-insensitive, so the totals get names distinct from "_n".
        sizes = sizes.withColumn("_rows", total_n).withColumn("_test_total", t_total)
        quotas = S.largest_remainder(sizes, strata[0], F.col("_n").cast("decimal(18,0)") * F.col("_test_total").cast("decimal(19,0)"), F.col("_rows"),
                                     F.col("_test_total"))
        ranked = ranked.join(F.broadcast(quotas.select(*strata, "quota")), strata, "left")
        quota = F.coalesce(F.col("quota"), F.lit(0))
    else:
        quota = _test_quota(F.col("stratum_size"), p, rule)
    out = ranked.withColumn("split", F.when(F.col("rank") <= quota, "test").otherwise("train"))
    return out.drop("rank", "stratum_size", "quota")


def source_holdout_split(df: DataFrame, train_sources: Sequence[str], test_sources: Sequence[str],
                         source_col: str = "source") -> DataFrame:
    """Train on some sources, test on others; a source in both lists is test; others are dropped."""
    src = F.col(source_col)
    split = F.when(src.isin(list(test_sources)), "test").when(src.isin(list(train_sources)), "train")
    return df.withColumn("split", split).filter(F.col("split").isNotNull())


def mixed_source_split(df: DataFrame, live_sources: Sequence[str], crowd_sources: Sequence[str],
                       share=0.5, seed=0, label_col: str = "top_label", id_col: str = "sentence_id") -> DataFrame:
    """Test = t = floor(share * n_live) live rows plus t crowd rows stratified by label.

    A label with n crowd rows gets floor(n t / n_crowd) test rows; the rest of
    the t go one each by largest remainder (ties by label). Exact integer
    arithmetic on the small (group, label) count table; membership by seeded
    hash rank. Rows of other sources are dropped.
    """
    src = F.col("source")
    rows = (df.filter(src.isin(list(live_sources)) | src.isin(list(crowd_sources)))
            .withColumn("_grp", F.when(src.isin(list(live_sources)), "live").otherwise("crowd")))
    everything = Window.partitionBy(F.lit(0))
    sizes = rows.groupBy("_grp", label_col).agg(F.count(F.lit(1)).alias("_n"))
    sizes = (sizes.withColumn("_nl", F.coalesce(F.sum(F.when(F.col("_grp") == "live", F.col("_n"))).over(everything), F.lit(0)))
             .withColumn("_nc", F.coalesce(F.sum(F.when(F.col("_grp") == "crowd", F.col("_n"))).over(everything), F.lit(0)))
             .withColumn("_t", F.floor(F.col("_nl").cast("decimal(20,0)") * S.exact_decimal(share)).cast("bigint")))
    t_eff = F.least(F.col("_t"), F.col("_nc"))
    crowd_q = S.largest_remainder(sizes.filter(F.col("_grp") == "crowd"), label_col,
                                  F.col("_n").cast("decimal(18,0)") * t_eff.cast("decimal(19,0)"), F.col("_nc"), t_eff)
    live_t = sizes.filter(F.col("_grp") == "live").select("_grp", F.col("_t").alias("quota")).distinct()
    live = S.hash_rank(rows.filter(F.col("_grp") == "live"), [], salt_for("mixed-live", seed), id_col) \
        .join(F.broadcast(live_t), "_grp")
    crowd = S.hash_rank(rows.filter(F.col("_grp") == "crowd"), [label_col], salt_for("mixed-crowd", seed), id_col) \
        .join(F.broadcast(crowd_q.select(label_col, "quota")), label_col)
    cols = list(df.columns) + ["split"]
    mark = F.when(F.col("rank") <= F.col("quota"), "test").otherwise("train").alias("split")
    return live.select(*df.columns, mark).unionByName(crowd.select(*df.columns, mark)).select(*cols)


def seed_aware_split(df: DataFrame, train_sources: Sequence[str], test_sources: Sequence[str], p=0.15,
                     seed=0, label_col: str = "top_label", id_col: str = "sentence_id") -> DataFrame:
    """Seeds always train; a source listed on one side only goes there; the rest is stratified."""
    train_only = [s for s in train_sources if s not in test_sources]
    test_only = [s for s in test_sources if s not in train_sources]
    src = F.col("source")
    route = (F.when(F.col("is_seed") == 1, "train")
             .when(src.isin(train_only), "train")
             .when(src.isin(test_only), "test"))
    routed = df.withColumn("_route", route)
    fixed = routed.filter(F.col("_route").isNotNull()).withColumn("split", F.col("_route")).drop("_route")
    rest = stratified_split(routed.filter(F.col("_route").isNull()).drop("_route"), p, "floor_plus_one",
                            seed, [label_col], id_col, salt="seed-aware")
    return fixed.unionByName(rest)


def codes_map(labels: Sequence[str], codes: Sequence[int]) -> Column:
    return F.create_map(*[x for lab, c in zip(labels, codes) for x in (F.lit(lab), F.lit(int(c)))])


def label_code(col: Column, labels: Sequence[str] = STRESS_LABELS, codes: Sequence[int] | None = None) -> Column:
    """The label's integer code (its model code by default); null for a label outside the codebook."""
    codes = list(range(len(labels))) if codes is None else codes
    return F.try_element_at(codes_map(labels, codes), col)


def curation_code(col: Column) -> Column:
    return label_code(col, STRESS_LABELS, CURATION_CODES)


def one_hot(col: Column, labels: Sequence[str] = STRESS_LABELS) -> Column:
    """0/1 per label in label order, 1 at the row's label."""
    return F.array(*[F.when(col == lab, 1).otherwise(0) for lab in labels])


def factorize(df: DataFrame, col: str, order: str) -> DataFrame:
    """Integer code per distinct non-null value in order of first appearance (by ``order``).

    The per-value aggregate is partial map-side; only the small table of
    distinct values is ranked.
    """
    firsts = (df.filter(F.col(col).isNotNull()).groupBy(col)
              .agg(F.min(order).alias("first_id"), F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy(F.lit(0)).orderBy("first_id")
    return firsts.select(col, (F.row_number().over(w) - 1).cast("int").alias("code"), "first_id", "n")


def class_sizes(df: DataFrame, label_col: str = "top_label", size_col: str = "class_size") -> DataFrame:
    """Attaches each row's class size: a partial aggregate joined back (broadcast when small)."""
    sizes = df.groupBy(label_col).agg(F.count(F.lit(1)).alias(size_col))
    return df.join(sizes, label_col)


def training_rows(df: DataFrame, label_col: str = "top_label", excluded: Sequence[str] = (),
                  positive_only: bool = False, flag_col: str = "is_stressor", text_col: str = "text",
                  missing_text: str = "") -> DataFrame:
    """Rows fit for training: a non-null label outside ``excluded``, optionally stressors only, text never null."""
    lab = F.col(label_col)
    out = df.filter(lab.isNotNull() & ~lab.isin(list(excluded))) if excluded else df.filter(lab.isNotNull())
    if positive_only:
        out = out.filter(F.col(flag_col) == 1)
    return out.withColumn(text_col, F.coalesce(F.col(text_col), F.lit(missing_text)))


def conform_columns(df: DataFrame, layout: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Rename, order and type columns by ``layout`` (source name, output name, type); drop the rest.

    A source column absent from ``df`` becomes a typed null, so tables from
    different exports line up by name before a union.
    """
    have = set(df.columns)
    cols = [(F.col(f"`{src}`") if src in have else F.lit(None)).cast(typ).alias(dst) for src, dst, typ in layout]
    return df.select(*cols)
