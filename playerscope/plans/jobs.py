"""End-to-end jobs that read the raw tables and write their results.

Every job writes into a fresh run folder below ``output_root`` (by default
the shared checkpoint folder of the session), so a rerun never appends to
or edits an earlier run: it produces a complete new set of tables, and the
job returns them read back from storage. Intermediate tables that several
later steps share are written once, which also cuts their lineage so a lost
executor recomputes from the written table instead of from the raw inputs.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import FALL_AS_OF
from ..operators import (churn, cohorts, evaluation, findings, lifecycle, logistic, rfm, sampling, segments, stats,
                         value)
from ..session import checkpoint_root
from ..sources import ingest
from ..sources.tables import CsvTables, load_tables


def run_folder(spark: SparkSession, job: str, output_root: str | None = None) -> str:
    """A new folder for one run of ``job``."""
    root = (output_root or f"{checkpoint_root(spark)}/playerscope").rstrip("/")
    return f"{root}/{job}/run-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new ``path`` and return it read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


VALUE_TABLE_COLUMNS = ["player_id", "frequency", "spend", "recency_days", *value.SEGMENTS, *value.VALUE_COLUMNS]


def player_value_job(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Build the per-payer value table (RFM, segments, lifetime value) from
    players and summer payments read with declared schemas, write it as
    Parquet and return it read back."""
    t = load_tables(spark, data_dir, strict=True)
    table = value.player_value_table(rfm.payment_rfm(t.players, t.summer_payments)).select(*VALUE_TABLE_COLUMNS)
    return write_table(table, f"{run_folder(spark, 'player_value', output_root)}/player_value")


def churn_base_job(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Label every summer payer churned or retained from fall spend and write
    the churn base."""
    t = load_tables(spark, data_dir, strict=True)
    base = churn.churn_base(t.summer_payments, t.fall_payments)
    return write_table(base, f"{run_folder(spark, 'churn_base', output_root)}/churn_base")


def class_means_job(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Feature means overall and per churn class, written as a table with
    its feature column."""
    t = load_tables(spark, data_dir, strict=True)
    features = churn.churn_features(t.players, t.summer_sessions, t.summer_payments, t.fall_payments)
    return write_table(stats.class_means(features, churn.FEATURES),
                       f"{run_folder(spark, 'class_means', output_root)}/class_means")


def segment_report_job(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Write every segment distribution, share table, lifecycle grid and grid
    mix of both bases; returns one row per written report with its row
    count. The segmented bases are written once and every report reads
    them."""
    folder = run_folder(spark, "segment_report", output_root)
    t = load_tables(spark, data_dir, strict=True)
    segmented = write_table(
        lifecycle.segmented_bases(rfm.session_rfm(t.players, t.summer_sessions),
                                  rfm.payment_rfm(t.players, t.summer_payments)),
        f"{folder}/segmented_bases")
    payment_segmented = segmented.where(F.col("base") == "payment")
    reports = {
        "segment_counts": lifecycle.segment_counts(segmented),
        "segment_shares": lifecycle.segment_shares(segmented),
        "seniority_by_type": lifecycle.seniority_by_type(segmented),
        "lifecycle_grid": lifecycle.lifecycle_grid(segmented),
        "lifecycle_grid_by_gender": lifecycle.lifecycle_grid_by(segmented, "gender_label"),
        "lifecycle_grid_by_type": lifecycle.lifecycle_grid_by(segmented, "player_type_label"),
        "lifecycle_grid_by_type_seniority": lifecycle.lifecycle_grid_by(segmented, "player_type_label",
                                                                         "seniority_segment"),
        "payment_grid_by_type_income": lifecycle.payment_grid_by_type_income(payment_segmented),
        "lifecycle_grid_mix_type": lifecycle.lifecycle_grid_mix(segmented, "player_type_label"),
        "lifecycle_grid_mix_seniority": lifecycle.lifecycle_grid_mix(segmented, "seniority_segment"),
    }
    written = [write_table(df, f"{folder}/{name}").select(F.lit(name).alias("report"),
                                                           F.lit(f"{folder}/{name}").alias("path"))
               .groupBy("report", "path").agg(F.count(F.lit(1)).alias("rows"))
               for name, df in reports.items()]
    return reduce(DataFrame.unionByName, written)


def churn_model_job(spark: SparkSession, data_dir: str, output_root: str | None = None,
                    cost_fp: float = evaluation.COST_FALSE_POSITIVE,
                    cost_fn: float = evaluation.COST_FALSE_NEGATIVE) -> DataFrame:
    """Label churn, build the model table, split it 70/30, select predictors
    stepwise on the train part, score both parts, evaluate the held-out part,
    pick the cost-optimal cutoff on it and write the lift table. Returns the
    evaluation summary (one row per part)."""
    folder = run_folder(spark, "churn_model", output_root)
    t = load_tables(spark, data_dir, strict=True)
    features = write_table(
        churn.churn_features(t.players, t.summer_sessions, t.summer_payments, t.fall_payments),
        f"{folder}/model_table")
    split = sampling.stratified_split(features)
    design = write_table(churn.design_matrix(features).join(split, "player_id"), f"{folder}/design")
    train = design.where(F.col("split") == "train").persist(StorageLevel.MEMORY_AND_DISK)
    selection = logistic.stepwise_select(train, churn.PREDICTORS)
    write_table(logistic.fit_table(spark, selection.fit, selection.terms), f"{folder}/coefficients")
    if selection.fit is None:
        raise RuntimeError("the churn model did not converge")
    scored = write_table(design.select("player_id", "split", "churn",
                                       logistic.churn_probability(selection.fit).alias("score")),
                         f"{folder}/scores")
    test = scored.where(F.col("split") == "test")
    costs = write_table(evaluation.cost_by_cutoff(test, cost_fp, cost_fn).drop("_cost"), f"{folder}/costs")
    best = evaluation.optimal_cutoff(costs)
    write_table(best, f"{folder}/optimal_cutoff")
    lift = write_table(evaluation.lift_table(evaluation.score_buckets(evaluation.score_rank(test), keep=("churn",))),
                       f"{folder}/lift_table")
    metrics = evaluation.classification_metrics(scored, 0.5, by=["split"])
    cutoff = best.select("cutoff").scalar()
    return write_table(metrics.withColumns({
        "optimal_cutoff": cutoff,
        "terms": F.lit(",".join(selection.terms)),
        "lift_top_decile": lift.where(F.col("bucket") == 1).select("cum_lift").scalar(),
    }), f"{folder}/evaluation")


def heldout_evaluation_job(spark: SparkSession, data_dir: str, output_root: str | None = None,
                           cost_fp: float = evaluation.COST_FALSE_POSITIVE,
                           cost_fn: float = evaluation.COST_FALSE_NEGATIVE) -> DataFrame:
    """Select and fit the churn model on the train part and evaluate its scores
    fully on the players held out.

    Writes the metrics and the accuracy sweep of both parts and, for the
    held-out one, the ROC curve, the costs per cutoff, the metrics at the
    cheapest cutoff and the lift table. Costs are also counted with the mean
    lifetime value of a payer as the price of a missed churner. Returns every
    held-out player's score, both cutoffs and the outcome at the first."""
    folder = run_folder(spark, "heldout_evaluation", output_root)
    t = load_tables(spark, data_dir, strict=True)
    features = write_table(
        churn.churn_features(t.players, t.summer_sessions, t.summer_payments, t.fall_payments),
        f"{folder}/model_table")
    split = sampling.stratified_split(features, test_name="validation")
    design = write_table(churn.design_matrix(features).join(split, "player_id"), f"{folder}/design")
    fit = logistic.stepwise_select(design.where(F.col("split") == "train"), churn.PREDICTORS).fit
    scored = write_table(design.select("player_id", "split", "churn", logistic.churn_probability(fit).alias("score")),
                         f"{folder}/scores")
    test = scored.where(F.col("split") == "validation").drop("split")

    mean_clv = value.player_value(rfm.payment_rfm(t.players, t.summer_payments)).agg(F.avg("clv")).first()[0]
    cutoffs = {}
    for name, price in (("cost_by_cutoff", cost_fn), ("cost_by_cutoff_at_mean_clv", mean_clv)):
        if price is not None:
            costs = write_table(evaluation.cost_by_cutoff(test, cost_fp, price), f"{folder}/{name}")
            cutoffs[name] = evaluation.optimal_cutoff(costs).first()["cutoff"]
    reports = {
        "classification_metrics": evaluation.classification_metrics(scored, 0.5, by=["split"]),
        "accuracy_by_cutoff": evaluation.accuracy_by_cutoff(scored),
        "roc_curve": evaluation.roc_curve(test),
        "metrics_at_optimal_cutoff": evaluation.metrics_at_optimal_cutoff(test, cost_fp, cost_fn),
        "lift_table": evaluation.lift_table(evaluation.score_buckets(evaluation.score_rank(test), keep=("churn",))),
    }
    for name, report in reports.items():
        write_table(report, f"{folder}/{name}")
    cutoff = cutoffs["cost_by_cutoff"]
    return write_table(evaluation.outcome_tags(test, cutoff).select(
        "player_id", "churn", "score", F.lit(cutoff).alias("cutoff"),
        F.lit(cutoffs.get("cost_by_cutoff_at_mean_clv")).cast("double").alias("value_cutoff"), "outcome"),
        f"{folder}/outcomes")


def retention_campaign_job(spark: SparkSession, data_dir: str, output_root: str | None = None,
                           discount_cost: float = evaluation.COST_FALSE_POSITIVE) -> DataFrame:
    """Score the payers of the season just ended with the churn model learnt
    from the one before, and write the list of those worth a discount.

    A discount is worth it where the lifetime value at risk exceeds the
    expected cost of a discount for a player who would have stayed. Returns
    every scored payer; scores are null if the model has no finite fit."""
    folder = run_folder(spark, "retention_campaign", output_root)
    t = load_tables(spark, data_dir, strict=True)
    known = write_table(churn.design_matrix(
        churn.churn_features(t.players, t.summer_sessions, t.summer_payments, t.fall_payments)), f"{folder}/design")
    fit, _ = logistic.logistic_fit(known, churn.PREDICTORS)
    # What these players will spend next is not known yet.
    unknown = t.fall_payments.where(F.lit(False))
    season = churn.design_matrix(churn.churn_features(t.players, t.fall_sessions, t.fall_payments, unknown, FALL_AS_OF))
    clv = value.player_value(rfm.payment_rfm(t.players, t.fall_payments, FALL_AS_OF)).select("player_id", "clv")
    score = F.col("score")
    payers = write_table(
        season.select("player_id", logistic.churn_probability(fit).alias("score")).join(clv, "player_id", "left")
        .withColumns({"missed_cost": score * F.col("clv"), "discount_cost": (1 - score) * F.lit(discount_cost)})
        .withColumn("offer", F.coalesce((F.col("missed_cost") > F.col("discount_cost")).cast("int"), F.lit(0))),
        f"{folder}/scored_payers")
    write_table(payers.where(F.col("offer") == 1), f"{folder}/offers")
    return payers


def bonus_effect_job(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Estimate what the fall bonus itself changes, by comparing only players
    who are otherwise alike, and write the figures."""
    t = load_tables(spark, data_dir, strict=True)
    features = churn.churn_features(t.players, t.summer_sessions, t.summer_payments, t.fall_payments)
    return write_table(cohorts.bonus_effect(features, t.fall_payments),
                       f"{run_folder(spark, 'bonus_effect', output_root)}/bonus_effect")


def clv_backtest_job(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Hold the revenue that the lifetime value assumes for fall against what
    summer payers then spent. Writes both for every payer and returns one row
    per decile of the forecast."""
    t = load_tables(spark, data_dir, strict=True)
    payers = write_table(value.forecast_by_rank(rfm.payment_rfm(t.players, t.summer_payments), t.fall_payments),
                         f"{run_folder(spark, 'clv_backtest', output_root)}/forecasts")
    return payers.groupBy("decile").agg(
        F.count(F.lit(1)).alias("payers"), F.count_if(F.col("actual") > 0).alias("returned"),
        F.avg("forecast").alias("mean_forecast"), F.avg("actual").alias("mean_actual"))


def campaign_audiences_job(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Write one list of players for each marketing campaign: rewards for the
    best players, a discount for the highly engaged, a free campaign for
    catchers and walkers, group events for social players and a starter bundle
    for new ones. Returns all lists as player_id and campaign."""
    t = load_tables(spark, data_dir, strict=True)
    sessions = segments.session_segments(rfm.session_rfm(t.players, t.summer_sessions), band=False)
    spend = segments.payment_segments(rfm.payment_rfm(t.players, t.summer_payments)).select("player_id", "spend_band")
    known = t.players.select("player_id").distinct()
    frequent, kind = F.col("frequency_segment") == ">11", F.col("player_type_label")
    audiences = {
        "champion_reward": frequent & (F.col("recency_segment") == "0-21d") & (F.col("spend_band") == "High"),
        "loyalty_discount": frequent,
        "free_campaign": kind.isin("Catcher", "Walker"),
        "group_event": kind == "Social",
        "starter_bundle": F.col("seniority_segment") == "0-1 years",
    }
    lists = (sessions.join(known, "player_id", "left_semi").join(spend, "player_id", "left")
             .select("player_id", F.explode(F.array(*(F.when(chosen, F.lit(name)) for name, chosen in audiences.items())))
                     .alias("campaign")).where("campaign IS NOT NULL"))
    path = f"{run_folder(spark, 'campaign_audiences', output_root)}/audiences"
    lists.write.partitionBy("campaign").parquet(path)
    return spark.read.schema("player_id bigint, campaign string").parquet(path)


def publish_run(spark: SparkSession, folder: str) -> None:
    """Record a finished run, so that :func:`current_run` finds it."""
    job = folder.rsplit("/", 1)[0]
    (spark.createDataFrame([(folder,)], "folder string").withColumn("finished_at", F.current_timestamp())
     .coalesce(1).write.mode("append").parquet(f"{job}/published"))


def current_run(spark: SparkSession, job: str, output_root: str | None = None) -> str:
    """The folder of the last finished run of ``job``."""
    root = (output_root or f"{checkpoint_root(spark)}/playerscope").rstrip("/")
    return spark.read.parquet(f"{root}/{job}/published").agg(F.max_by("folder", "finished_at")).first()[0]


def raw_ingest_validation(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Validate and clean the five raw inputs; see
    :func:`playerscope.sources.ingest.validate_inputs`. A finished rerun takes
    the place of the run before it: readers open ``current_run(spark, "ingest")``."""
    folder = run_folder(spark, "ingest", output_root)
    counts = ingest.validate_inputs(spark, data_dir, folder)
    publish_run(spark, folder)
    return counts


def findings_from_csv_job(spark: SparkSession, csv_dir: str, output_root: str | None = None) -> DataFrame:
    """From the raw tables as CSV files to the headline figures on players,
    spending, lifetime value and churn, written as a table and returned.

    Records that do not fit the declared types are left out and written to a
    table of their own beside the figures (malformed_records).
    """
    folder = run_folder(spark, "findings", output_root)
    t = CsvTables(spark, csv_dir)
    write_table(t.malformed(["players", "summer_sessions", "summer_payments", "fall_payments"]),
                f"{folder}/malformed_records")
    # The three groups of figures start from the same tables per player. They are
    # kept on disk for the job: Spark reads them wherever their plan occurs below,
    # so that each file is parsed once for all figures.
    shared = [df.persist(StorageLevel.DISK_ONLY) for df in (
        rfm.player_attributes(t.players), rfm.session_aggregate(t.summer_sessions),
        rfm.payment_aggregate(t.summer_payments))]
    try:
        figures = findings.summary_findings(
            rfm.session_rfm(t.players, t.summer_sessions),
            value.player_value_table(rfm.payment_rfm(t.players, t.summer_payments), band=False),
            churn.churn_features(t.players, t.summer_sessions, t.summer_payments, t.fall_payments))
        return write_table(figures, f"{folder}/findings")
    finally:
        for df in shared:
            df.unpersist()
