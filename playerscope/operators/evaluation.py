"""Evaluation of churn scores: confusion counts, rates, ROC, AUC, cutoff
sweeps, costs, outcome tags, deciles and lift.

Every function takes a scored table with a key, a 0/1 label and a score, so
it works on any classifier's output.

Scale notes: a cutoff sweep is one pass that files every row under the
highest grid cutoff below its score, then cumulates over the (at most one
hundred) grid cells; the ROC curve and exact AUC run over the distinct
scores with banded running totals, so no step sorts all rows in one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import percent
from ..session import written_once
from .ordering import global_positions, running_totals

CUTOFF_SCALE = 100
ACCURACY_CUTOFFS = list(range(10, 81, 5))     # 0.10, 0.15, ..., 0.80
COST_CUTOFFS = list(range(1, 99))             # 0.01 .. 0.98
COST_FALSE_POSITIVE = 2.99
COST_FALSE_NEGATIVE = 7.0


def classify(score: Column | str, cutoff: float | Column, inclusive: bool = False) -> Column:
    """Predicted class: 1 when the score is above the cutoff (or equal, with
    ``inclusive``)."""
    s = F.col(score) if isinstance(score, str) else score
    c = cutoff if isinstance(cutoff, Column) else F.lit(float(cutoff))
    return (s >= c if inclusive else s > c).cast("int")


def _counts(scored: DataFrame, predicted: Column, label: str, by: list[str]) -> DataFrame:
    y = F.col(label)
    g = scored.withColumn("_pred", predicted).groupBy(*by)
    return g.agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if((y == 1) & (F.col("_pred") == 1)).alias("tp"),
                 F.count_if((y == 0) & (F.col("_pred") == 1)).alias("fp"),
                 F.count_if((y == 0) & (F.col("_pred") == 0)).alias("tn"),
                 F.count_if((y == 1) & (F.col("_pred") == 0)).alias("fn"))


def confusion_matrix(scored: DataFrame, cutoff: float = 0.5, label: str = "churn",
                     score: str = "score") -> DataFrame:
    """Actual x predicted counts, always four rows (empty cells count 0)."""
    c = _counts(scored, classify(score, cutoff), label, [])
    cells = [F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(n).alias("players"))
             for a, p, n in [(0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp")]]
    return c.select(F.inline(F.array(*cells)))


def _rates(c: DataFrame) -> dict:
    tp, fp, tn, fn = (F.col(x) for x in ("tp", "fp", "tn", "fn"))
    return {
        "accuracy": percent(tp + tn, F.col("rows")),
        "precision": F.when(tp + fp == 0, F.lit(0.0)).otherwise(percent(tp, tp + fp)),
        "sensitivity": percent(tp, tp + fn),
        "specificity": percent(tn, tn + fp),
    }


def score_counts(scored: DataFrame, by: list[str] | None = None, label: str = "churn",
                 score: str = "score") -> DataFrame:
    """Rows, positives and negatives at every distinct score of a group of
    ``by``, with the group's positives and negatives at all lower scores.

    Rates, ROC curve and AUC follow from this table, so the scored rows are
    read once however many of them are asked for. Null scores come first.
    """
    keys = list(by or [])
    y = F.col(label)
    per = scored.groupBy(*keys, F.col(score).alias("_score")).agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(y == 1).alias("_pos"), F.count_if(y == 0).alias("_neg"))
    ranked = running_totals(per, [F.col(k).asc_nulls_first() for k in [*keys, "_score"]], ["_pos", "_neg"])
    if not keys:
        return ranked
    # Running totals go on from group to group: take off what earlier groups hold.
    group = F.struct(*keys)
    start = ranked.groupBy(group.alias("_group")).agg(F.min("_pos_before").alias("_pos_start"),
                                                      F.min("_neg_before").alias("_neg_start"))
    return (ranked.join(start, group.eqNullSafe(F.col("_group")))
            .withColumns({f"{v}_before": F.col(f"{v}_before") - F.col(f"{v}_start") for v in ("_pos", "_neg")})
            .drop("_group", "_pos_start", "_neg_start"))


def _auc(pairs: str = "_pairs2") -> Column:
    """AUC from twice the number of rightly ordered pairs; null when a class
    is empty."""
    positives, negatives = F.col("positives").cast("double"), F.col("negatives").cast("double")
    return F.when((positives > 0) & (negatives > 0), F.col(pairs).cast("double") / (positives * negatives * 2.0))


def _summed_counts(counts: DataFrame, keys: list[str], cutoff: float = 0.5) -> DataFrame:
    """Confusion counts at ``cutoff``, class sizes and AUC per group, in one
    aggregate over the counts per score."""
    above = F.coalesce(classify("_score", cutoff), F.lit(-1))

    def total(value: str, predicted: int | None = None) -> Column:
        kept = F.col(value) if predicted is None else F.when(above == predicted, F.col(value))
        return F.coalesce(F.sum(kept), F.lit(0)).cast("bigint")

    pairs = F.col("_pos").cast("decimal(38,0)") * (F.col("_neg_before") * 2 + F.col("_neg")).cast("decimal(38,0)")
    return counts.groupBy(*keys).agg(
        total("_rows").alias("rows"), total("_pos", 1).alias("tp"), total("_neg", 1).alias("fp"),
        total("_neg", 0).alias("tn"), total("_pos", 0).alias("fn"), total("_pos").alias("positives"),
        total("_neg").alias("negatives"), F.sum(pairs).alias("_pairs2")).withColumn("auc", _auc())


def roc_auc(scored: DataFrame, by: list[str] | None = None, label: str = "churn",
            score: str = "score") -> DataFrame:
    """Exact AUC: the share of (positive, negative) pairs where the positive
    scores higher, ties counting one half, with class counts. Null when a
    class is empty. The pairs are summed exactly in decimal arithmetic."""
    keys = list(by or [])
    return _summed_counts(score_counts(scored, keys, label, score), keys).select(
        *keys, "positives", "negatives", "auc")


def roc_auc_binned(scored: DataFrame, bins: int = 1000, label: str = "churn", score: str = "score",
                   accuracy: int = 10000) -> DataFrame:
    """AUC from a histogram of about ``2 * bins`` cells.

    One sketch pass gives quantiles of the negatives' scores. Each quantile is
    a cell of its own, so a value that many rows share is never mixed with its
    neighbours, and so is each gap between two of them. Pairs in one cell count
    one half, as ties do in the exact AUC. A gap holds at most 1 / ``bins`` of
    the negatives plus the sketch's error (2 / ``accuracy``), so the AUC is off
    by at most half of that, wherever the scores gather and however rare a
    class is. Null scores count as lowest."""
    from pyspark.ml.feature import Bucketizer

    lowest = float("-inf")
    rows = scored.select(F.coalesce(F.col(score).cast("double"), F.lit(lowest)).alias("_s"), F.col(label).alias("_y"))
    probs = [i / bins for i in range(bins + 1)]
    edges = rows.where("_y = 0").agg(F.percentile_approx("_s", probs, accuracy)).first()[0] or []
    splits = sorted({lowest, *edges, float("inf")})
    cell = Bucketizer(splits=splits, inputCol="_s", outputCol="_b").transform(rows)
    beyond = F.col("_s") > F.get(F.lit(splits), F.col("_b").cast("int"))
    per = cell.groupBy("_b", beyond.alias("_beyond")).agg(F.count_if(F.col("_y") == 1).alias("_pos"),
                                                          F.count_if(F.col("_y") == 0).alias("_neg"))
    below = Window.orderBy("_b", "_beyond").rowsBetween(Window.unboundedPreceding, -1)
    per = per.withColumn("_neg_before", F.coalesce(F.sum("_neg").over(below), F.lit(0))).withColumn("_rows", F.lit(0))
    return _summed_counts(per.withColumn("_score", F.col("_b")), []).select("positives", "negatives", "auc")


def roc_curve(scored: DataFrame, label: str = "churn", score: str = "score") -> DataFrame:
    """True and false positive rate with every distinct score as threshold
    (score >= threshold), plus the origin with a null threshold. No rows
    when a class is empty."""
    counts = score_counts(scored.where(F.col(score).isNotNull()), None, label, score)
    totals = counts.agg(F.sum("_pos").alias("p"), F.sum("_neg").alias("n")).select(F.struct("p", "n")).scalar()
    p_all, n_all = totals.getField("p"), totals.getField("n")
    curve = counts.select(F.col("_score").alias("threshold"), ((n_all - F.col("_neg_before")) / n_all).alias("fpr"),
                          ((p_all - F.col("_pos_before")) / p_all).alias("tpr"))
    origin = scored.sparkSession.range(1).select(F.lit(None).cast("double").alias("threshold"),
                                                  F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    both = (p_all > 0) & (n_all > 0)
    return origin.where(both).unionByName(curve.where(both))


def _cutoff_cell(score: Column, scale: int, low: int, high: int) -> Column:
    """The largest grid index k in [low - 1, high] with k / scale < score,
    computed exactly against the double value of each grid cutoff."""
    j = F.floor(score * F.lit(float(scale))).cast("bigint")
    k = (F.when(score > (j + 1) / F.lit(scale), j + 1)
         .when(score > j / F.lit(scale), j).otherwise(j - 1))
    return F.when(score.isNull(), F.lit(low - 1)).otherwise(F.least(F.greatest(k, F.lit(low - 1)), F.lit(high)))


def cutoff_sweep(scored: DataFrame, cutoffs: list[int], scale: int = CUTOFF_SCALE, by: list[str] | None = None,
                 label: str = "churn", score: str = "score") -> DataFrame:
    """Confusion counts (prediction: score > k / scale) at every grid index
    in ``cutoffs``, per group of ``by``, from one aggregate pass.

    Each row is filed under the highest grid index below its score; the
    positives predicted at index k are then a suffix sum over cells, taken
    over a table of at most (high - low + 2) cells per group.
    """
    keys = list(by or [])
    low, high = min(cutoffs), max(cutoffs)
    y = F.col(label)
    cells = scored.groupBy(*keys, _cutoff_cell(F.col(score), scale, low, high).alias("_k")).agg(
        F.count_if(y == 1).alias("_pos"), F.count_if(y == 0).alias("_neg"))
    spark = scored.sparkSession
    grid = spark.range(low - 1, high + 1).select(F.col("id").alias("_k"))
    if keys:
        # One grid per group observed in the data (a small table).
        grid = cells.select(*keys).distinct().withColumn(
            "_k", F.explode(F.sequence(F.lit(low - 1), F.lit(high)).cast("array<bigint>")))
    full = grid.join(cells, keys + ["_k"], "left").na.fill(0, ["_pos", "_neg"])
    at_or_above = Window.partitionBy(*keys).orderBy(F.col("_k").desc()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = Window.partitionBy(*keys)
    swept = full.select(
        *keys, "_k",
        F.sum("_pos").over(at_or_above).alias("tp"), F.sum("_neg").over(at_or_above).alias("fp"),
        F.sum("_pos").over(totals).alias("_p"), F.sum("_neg").over(totals).alias("_n"))
    return swept.where(F.col("_k").isin(cutoffs)).select(
        *keys, (F.col("_k") / F.lit(scale)).alias("cutoff"),
        (F.col("_p") + F.col("_n")).cast("bigint").alias("rows"),
        F.col("tp").cast("bigint").alias("tp"), F.col("fp").cast("bigint").alias("fp"),
        (F.col("_n") - F.col("fp")).cast("bigint").alias("tn"),
        (F.col("_p") - F.col("tp")).cast("bigint").alias("fn"))


def accuracy_by_cutoff(scored: DataFrame, split: str = "split", parts: tuple = ("train", "validation"),
                       cutoffs: list[int] = ACCURACY_CUTOFFS, label: str = "churn", score: str = "score") -> DataFrame:
    """Accuracy (a fraction) of each part at every cutoff; null for an empty
    part."""
    swept = cutoff_sweep(scored, cutoffs, by=[split], label=label, score=score)
    acc = swept.select(split, "cutoff", F.try_divide((F.col("tp") + F.col("tn")).cast("double"),
                                                     F.col("rows").cast("double")).alias("acc"))
    wide = acc.groupBy("cutoff").pivot(split, list(parts)).agg(F.first("acc"))
    base = scored.sparkSession.createDataFrame([(k / CUTOFF_SCALE,) for k in cutoffs], "cutoff double")
    out = base.join(wide, "cutoff", "left")
    return out.select("cutoff", *[F.col(p).alias(f"{p}_accuracy") for p in parts]).orderBy("cutoff")


def cost_by_cutoff(scored: DataFrame, cost_fp: float = COST_FALSE_POSITIVE, cost_fn: float = COST_FALSE_NEGATIVE,
                   cutoffs: list[int] = COST_CUTOFFS, label: str = "churn", score: str = "score") -> DataFrame:
    """False positives, false negatives and their cost at every cutoff; the
    cost is summed in exact decimals."""
    swept = cutoff_sweep(scored, cutoffs, label=label, score=score)
    cost = (F.lit(Decimal(str(cost_fp))) * F.col("fp").cast("decimal(20,0)")
            + F.lit(Decimal(str(cost_fn))) * F.col("fn").cast("decimal(20,0)"))
    return swept.select("cutoff", F.col("fp").alias("false_positives"), F.col("fn").alias("false_negatives"),
                        cost.alias("_cost")).select("*", F.col("_cost").cast("double").alias("cost"))


def optimal_cutoff(costs: DataFrame) -> DataFrame:
    """The cheapest cutoff; among equal costs the lowest cutoff."""
    order = [F.col("_cost").asc(), F.col("cutoff").asc()] if "_cost" in costs.columns else \
        [F.col("cost").asc(), F.col("cutoff").asc()]
    return costs.orderBy(*order).limit(1).select("cutoff", "false_positives", "false_negatives", "cost")


def classification_metrics(scored: DataFrame, cutoff: float = 0.5, by: list[str] | None = None,
                           label: str = "churn", score: str = "score") -> DataFrame:
    """Rows, accuracy, AUC, precision, sensitivity and specificity (as
    percentages, 2 places) per group of ``by``."""
    keys = list(by or [])
    found = _summed_counts(score_counts(scored, keys, label, score), keys, cutoff)
    rates = _rates(found)
    return found.select(*keys, "rows", rates["accuracy"].alias("accuracy"),
                        percent(F.col("auc"), F.lit(1.0)).alias("auc"), rates["precision"].alias("precision"),
                        rates["sensitivity"].alias("sensitivity"), rates["specificity"].alias("specificity"))


def outcome_tags(scored: DataFrame, cutoff: float = 0.5, key: str = "player_id", label: str = "churn",
                 score: str = "score") -> DataFrame:
    """TP / FP / FN / TN per row, counting a score equal to the cutoff as
    positive."""
    pred = classify(score, cutoff, inclusive=True)
    y = F.col(label)
    tag = (F.when((y == 1) & (pred == 1), "TP").when((y == 0) & (pred == 1), "FP")
           .when((y == 1) & (pred == 0), "FN").when((y == 0) & (pred == 0), "TN"))
    return scored.select(key, label, score, pred.alias("predicted"), tag.alias("outcome"))


def metrics_at_optimal_cutoff(scored: DataFrame, cost_fp: float = COST_FALSE_POSITIVE,
                              cost_fn: float = COST_FALSE_NEGATIVE, label: str = "churn",
                              score: str = "score") -> DataFrame:
    """Rates (score > c) and outcome-tag counts (score >= c) at the cheapest
    cutoff c; c enters the plan as a scalar subquery."""
    # Four aggregates read the scored rows: write them once.
    scored = written_once(scored.select(label, score))
    best = optimal_cutoff(cost_by_cutoff(scored, cost_fp, cost_fn, label=label, score=score))
    c = best.select("cutoff").scalar()
    strict = _counts(scored, classify(score, c), label, [])
    tags = _counts(scored, classify(score, c, inclusive=True), label, []).select(
        F.struct("tp", "fp", "fn", "tn").alias("t")).scalar()
    auc = roc_auc(scored, None, label, score).select(percent(F.col("auc"), F.lit(1.0))).scalar()
    rates = _rates(strict)
    return strict.select(c.alias("cutoff"), rates["accuracy"].alias("accuracy"), auc.alias("auc"),
                         rates["precision"].alias("precision"), rates["sensitivity"].alias("sensitivity"),
                         rates["specificity"].alias("specificity"),
                         *[tags.getField(x).alias(x) for x in ("tp", "fp", "fn", "tn")])


def score_rank(scored: DataFrame, key: str = "player_id", label: str = "churn", score: str = "score") -> DataFrame:
    """0-based position of every row by descending score, ties by ascending
    key."""
    ranked = global_positions(scored.select(key, score, label), [F.col(score).desc_nulls_last(), F.col(key).asc()])
    return ranked.select(key, score, label, "position")


def score_buckets(ranked: DataFrame, groups: int = 10, key: str = "player_id",
                  keep: tuple = ()) -> DataFrame:
    """Equal-frequency buckets on the position: bucket = max(1, ceil(groups *
    position / (n - 1))), 1 when n = 1; bucket 1 holds the top scores."""
    n = ranked.select(F.count(F.lit(1))).scalar()
    pos = F.col("position")
    bucket = F.when(n <= 1, F.lit(1)).otherwise(
        F.greatest(F.lit(1), F.ceil(pos * groups / (n - 1)))).cast("int")
    return ranked.select(key, "position", bucket.alias("bucket"), *keep)


def lift_table(bucketed: DataFrame, groups: int = 10, label: str = "churn") -> DataFrame:
    """Per bucket: players, churners, running churners, cumulative gain (%)
    and cumulative lift. The running sums are over at most ``groups`` rows."""
    per = bucketed.groupBy("bucket").agg(F.count(F.lit(1)).alias("players"),
                                          F.sum(label).cast("bigint").alias("churners"))
    upto = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everyone = Window.partitionBy()
    out = per.select("bucket", "players", "churners",
                     F.sum("churners").over(upto).cast("bigint").alias("cum_churners"),
                     F.sum("churners").over(everyone).alias("_all"))
    gain = F.try_divide(F.col("cum_churners") * 100.0, F.col("_all").cast("double"))
    return out.select("bucket", "players", "churners", "cum_churners", gain.alias("gain_pct"),
                      (gain / (F.col("bucket") * (100.0 / groups))).alias("cum_lift"))
