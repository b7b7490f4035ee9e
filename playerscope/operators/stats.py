"""Descriptive statistics of the model table.

Each statistic over many features is one aggregate pass with conditional
aggregates (one column per feature and class), reshaped to rows afterwards;
no per-feature filter or rescan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import written_once
from .evaluation import score_counts


def _stack(df: DataFrame, features: list[str], fields: list[str], name: str = "feature") -> DataFrame:
    """Reshape one wide row of ``<field>__<feature>`` columns into one row
    per feature."""
    structs = [F.struct(F.lit(f).alias(name), *[F.col(f"{fld}__{f}").alias(fld) for fld in fields])
               for f in features]
    return df.select(F.inline(F.array(*structs)))


def class_means(df: DataFrame, features: list[str], label: str = "churn") -> DataFrame:
    """Per feature: mean over all rows, over label 1 and over label 0."""
    aggs = []
    for f in features:
        x = F.col(f).cast("double")
        aggs += [F.avg(x).alias(f"overall_mean__{f}"),
                 F.avg(F.when(F.col(label) == 1, x)).alias(f"churner_mean__{f}"),
                 F.avg(F.when(F.col(label) == 0, x)).alias(f"retained_mean__{f}")]
    return _stack(df.agg(*aggs), features, ["overall_mean", "churner_mean", "retained_mean"])


def segment_means(df: DataFrame, features: list[str], by: str = "player_type", label: str = "churn") -> DataFrame:
    """Feature means per ``by`` value for all rows ('all'), label 1
    ('churned') and label 0 ('retained'), in one grouping-sets aggregate."""
    feats = [f for f in features if f != by]
    grouped = df.groupingSets([[F.col(by)], [F.col(by), F.col(label)]], by, label).agg(
        F.grouping(label).alias("_all"), F.count(F.lit(1)).alias("players"),
        *[F.avg(F.col(f).cast("double")).alias(f"mean__{f}") for f in feats])
    named = grouped.withColumn(
        "group_name", F.when(F.col("_all") == 1, F.lit("all"))
        .when(F.col(label) == 1, F.lit("churned")).when(F.col(label) == 0, F.lit("retained")))
    structs = [F.struct(F.lit(f).alias("feature"), F.col(f"mean__{f}").alias("mean")) for f in feats]
    return (named.where(F.col("group_name").isNotNull())
            .select(by, "group_name", "players", F.inline(F.array(*structs)))
            .select(by, "group_name", "feature", "players", "mean"))


def _student_t_two_sided(t, df):
    """Two-sided Student-t tail, I_{df/(df+t^2)}(df/2, 1/2), evaluated in the
    plan through the regularized incomplete beta function of the Commons Math
    library that ships with Spark."""
    x = df / (df + t * t)
    return F.reflect(F.lit("org.apache.commons.math3.special.Beta"), F.lit("regularizedBeta"),
                     x.cast("double"), (df / 2.0).cast("double"), F.lit(0.5)).cast("double")


def welch_ttests(df: DataFrame, features: list[str], label: str = "churn") -> DataFrame:
    """Per feature, label 1 against label 0: counts, means, Welch t, its
    degrees of freedom and the two-sided p-value. Null t, df and p when a
    class has fewer than two rows or both variances are zero."""
    aggs = []
    for f in features:
        x = F.col(f).cast("double")
        for cls in (1, 0):
            v = F.when(F.col(label) == cls, x)
            aggs += [F.count(v).alias(f"n{cls}__{f}"), F.avg(v).alias(f"mean{cls}__{f}"),
                     F.var_samp(v).alias(f"var{cls}__{f}")]
    rows = _stack(df.agg(*aggs), features, ["n1", "mean1", "var1", "n0", "mean0", "var0"])
    a = F.col("var1") / F.col("n1")
    b = F.col("var0") / F.col("n0")
    valid = (F.col("n1") >= 2) & (F.col("n0") >= 2) & ((F.col("var1") > 0) | (F.col("var0") > 0))
    t = F.when(valid, (F.col("mean1") - F.col("mean0")) / F.sqrt(a + b))
    dof = F.when(valid, (a + b) * (a + b) / (a * a / (F.col("n1") - 1) + b * b / (F.col("n0") - 1)))
    out = rows.withColumns({"t": t, "df": dof})
    return out.select("feature", F.col("n1").cast("bigint"), F.col("n0").cast("bigint"), "mean1", "mean0",
                      "t", "df", F.when(F.col("t").isNotNull(), _student_t_two_sided(F.col("t"), F.col("df")))
                      .alias("p_value"))


# Partial results that one task merges, for up to the third power of it tasks.
_MERGED = 100


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of ``columns`` over the rows
    with no missing value, diagonal included; null when either column is
    constant or there are fewer than two rows. The result has columns^2 rows."""
    pairs = grouped_correlations(df.select(*columns, F.lit(0).alias("_every")), columns, "_every")
    # No rows leave no group, but there are pairs all the same.
    names = df.sparkSession.createDataFrame([(a, b) for a in columns for b in columns], "column_a string, column_b string")
    return names.join(pairs, ["column_a", "column_b"], "left").select("column_a", "column_b", "correlation")


def grouped_correlations(df: DataFrame, columns: list[str], by: str) -> DataFrame:
    """:func:`correlation_matrix` within each value of ``by`` (for example
    the train and test parts of a split): columns ``by``, column_a,
    column_b, correlation.

    Every task reduces its rows to one (n, means, co-moments) per group it
    holds. These are merged exactly (pairwise update of Chan, Golub and
    LeVeque) over levels of tasks: first those of a few tasks each, then the
    results of that, so that no task receives more than ``_MERGED`` of them
    from a million tasks. The driver receives nothing."""
    import numpy as np

    cols = list(columns)
    k = len(cols)

    def merge(n, mean, m2, bn, bmean, bm2):
        delta = bmean - mean
        tot = n + bn
        return tot, mean + delta * bn / tot, m2 + bm2 + np.outer(delta, delta) * n * bn / tot

    def per_partition(batches):
        import pandas as pd
        acc = {}
        for pdf in batches:
            for g, part in pdf.groupby("_g", dropna=True, sort=False):
                x = part[cols].to_numpy(dtype=float)
                x = x[~np.isnan(x).any(axis=1)]
                if len(x) == 0:
                    continue
                c = x - x.mean(axis=0)
                n, mean, m2, low, high = acc.get(g, (0, np.zeros(k), np.zeros((k, k)), np.inf, -np.inf))
                acc[g] = (*merge(n, mean, m2, len(x), x.mean(axis=0), c.T @ c),
                          np.minimum(low, x.min(axis=0)), np.maximum(high, x.max(axis=0)))
        yield pd.DataFrame({"_g": list(acc), "n": [v[0] for v in acc.values()],
                            "mean": [v[1].tolist() for v in acc.values()],
                            "m2": [v[2].ravel().tolist() for v in acc.values()],
                            "low": [v[3].tolist() for v in acc.values()],
                            "high": [v[4].tolist() for v in acc.values()]},
                           columns=["_g", "n", "mean", "m2", "low", "high"])

    def merged(pdf):
        n, mean, m2 = 0, np.zeros(k), np.zeros((k, k))
        for r in pdf.itertuples(index=False):
            n, mean, m2 = merge(n, mean, m2, r.n, np.array(r.mean), np.array(r.m2).reshape(k, k))
        return n, mean, m2, np.min(np.stack(pdf["low"]), axis=0), np.max(np.stack(pdf["high"]), axis=0)

    def merge_level(pdf):
        import pandas as pd
        n, mean, m2, low, high = merged(pdf)
        return pd.DataFrame({"_g": [pdf["_g"].iloc[0]], "_part": [pdf["_part"].iloc[0]], "n": [n],
                             "mean": [mean.tolist()], "m2": [m2.ravel().tolist()], "low": [low.tolist()],
                             "high": [high.tolist()]})

    def correlate(pdf):
        import math

        import pandas as pd
        n, _, m2, low, high = merged(pdf)
        # Columns with one value co-vary with nothing; rounding leaves a trace.
        m2[low == high] = 0.0
        m2[:, low == high] = 0.0
        rows = []
        for i, a in enumerate(cols):
            for j, b in enumerate(cols):
                sa, sb = m2[i, i], m2[j, j]
                if n < 2 or sa <= 0 or sb <= 0:
                    value = None
                elif i == j:
                    value = 1.0
                else:
                    value = float(m2[i, j] / math.sqrt(sa * sb))
                rows.append((pdf["_g"].iloc[0], a, b, value))
        return pd.DataFrame(rows, columns=["_g", "column_a", "column_b", "correlation"])

    group_type = df.schema[by].dataType.simpleString()
    # Columns go to the tasks as they are (numpy converts them to float);
    # rows without a group value are skipped there.
    sums = "n long, mean array<double>, m2 array<double>, low array<double>, high array<double>"
    partials = (df.select(F.col(by).alias("_g"), *cols).mapInPandas(per_partition, f"_g {group_type}, {sums}")
                .withColumn("_part", F.spark_partition_id()))
    for parts in (_MERGED ** 2, _MERGED):
        partials = partials.withColumn("_part", F.col("_part") % parts).groupBy("_g", "_part").applyInPandas(
            merge_level, f"_g {group_type}, _part int, {sums}")
    out = partials.groupBy("_g").applyInPandas(
        correlate, f"_g {group_type}, column_a string, column_b string, correlation double")
    return out.withColumnRenamed("_g", by)


def feature_drift(features: DataFrame, next_features: DataFrame, columns: list[str]) -> DataFrame:
    """How far each feature's distribution has moved from one season to the
    next: rows and mean of both, and the largest distance between the two
    cumulative distributions (0: equal, 1: apart; values rounded to 3 places).
    Mean and shift are null for a season without rows."""
    both = written_once(features.withColumn("_first", F.lit(1)).unionByName(next_features.withColumn("_first", F.lit(0)))
                        .select("_first", *(F.col(c).cast("double").alias(c) for c in columns))
                        .unpivot(["_first"], columns, "feature", "_value"))
    counts = score_counts(both.withColumn("_value", F.round("_value", 3)), ["feature"], "_first", "_value")
    at_most = [F.try_divide((F.col(f"{c}_before") + F.col(c)).cast("double"), F.col(f"{c}_all").cast("double"))
               for c in ("_pos", "_neg")]
    # Class sizes come from the sums per feature, not from a window over its values.
    sizes = counts.groupBy("feature").agg(F.sum("_pos").alias("_pos_all"), F.sum("_neg").alias("_neg_all"))
    shifts = counts.join(F.broadcast(sizes), "feature").groupBy("feature").agg(
        F.max(F.abs(at_most[0] - at_most[1])).alias("shift"))
    first = F.col("_first") == 1
    means = both.groupBy("feature").agg(
        F.count_if(first).alias("players"), F.count_if(~first).alias("next_players"),
        F.avg(F.when(first, F.col("_value"))).alias("mean"), F.avg(F.when(~first, F.col("_value"))).alias("next_mean"))
    names = features.sparkSession.createDataFrame([(c,) for c in columns], "feature string")
    return (names.join(means, "feature", "left").join(shifts, "feature", "left")
            .na.fill(0, ["players", "next_players"]))
