"""Named reports over a folder of the game's Parquet tables.

Each function takes a session and the folder holding ``players``,
``summer_sessions``, ``fall_sessions``, ``summer_payments`` and
``fall_payments`` and returns a DataFrame. Only the tables that a report reads
must be there. Reports that need an exact quantile, a global order or a fitted
model run those passes, and write the copies they read, when called.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import FALL_AS_OF
from ..operators import (activity, churn, cohorts, evaluation, lifecycle, logistic, profile, rfm, sampling, segments,
                         stats)
from ..session import written_once
from ..sources.tables import load_tables


def session_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session RFM base of the summer season."""
    t = load_tables(spark, data_dir)
    return rfm.session_rfm(t.players, t.summer_sessions)


def payment_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment RFM base of the summer season."""
    t = load_tables(spark, data_dir)
    return rfm.payment_rfm(t.players, t.summer_payments)


def outcome_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fall-season spend per player."""
    t = load_tables(spark, data_dir)
    return rfm.outcome_spend(t.fall_payments)


def sessions_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct summer sessions with player attributes."""
    t = load_tables(spark, data_dir)
    return rfm.sessions_enriched(t.players, t.summer_sessions)


def value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact value-band edges of both bases."""
    t = load_tables(spark, data_dir)
    return segments.value_quantiles(rfm.session_rfm(t.players, t.summer_sessions),
                                    rfm.payment_rfm(t.players, t.summer_payments))


def value_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based value-band edges of both bases."""
    t = load_tables(spark, data_dir)
    return segments.value_quantiles(rfm.session_rfm(t.players, t.summer_sessions),
                                    rfm.payment_rfm(t.players, t.summer_payments), exact=False)


def session_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments of the summer session base."""
    t = load_tables(spark, data_dir)
    return segments.session_segments(rfm.session_rfm(t.players, t.summer_sessions))


def payment_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments of the summer payment base."""
    t = load_tables(spark, data_dir)
    return segments.payment_segments(rfm.payment_rfm(t.players, t.summer_payments))


# --- both seasons -----------------------------------------------------------

def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, active players, their 30-day reach, payers and revenue per
    day of both seasons."""
    t = load_tables(spark, data_dir)
    return activity.daily_activity(t.summer_sessions.unionByName(t.fall_sessions),
                                   t.summer_payments.unionByName(t.fall_payments))


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players of each sign-up month who still play and pay in later months."""
    t = load_tables(spark, data_dir)
    return cohorts.retention_cohorts(t.players, t.summer_sessions.unionByName(t.fall_sessions),
                                     t.summer_payments.unionByName(t.fall_payments))


def repeat_purchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """How soon payers buy again, per player type and first price."""
    t = load_tables(spark, data_dir)
    return cohorts.repeat_purchase_curve(t.players, t.summer_payments.unionByName(t.fall_payments))


def season_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which features of the churn model have moved from summer to fall."""
    t = load_tables(spark, data_dir)
    # The features do not depend on what players spend later.
    unknown = t.fall_payments.where(F.lit(False))
    fall = churn.churn_features(t.players, t.fall_sessions, t.fall_payments, unknown, FALL_AS_OF)
    return stats.feature_drift(_features(spark, data_dir), fall, churn.FEATURES).select(
        "feature", F.col("players").alias("summer_players"), F.col("next_players").alias("fall_players"),
        F.col("mean").alias("summer_mean"), F.col("next_mean").alias("fall_mean"), "shift")


def lifecycle_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players who move from each summer lifecycle cell to each fall one."""
    t = load_tables(spark, data_dir)
    return activity.lifecycle_migration(t.summer_sessions, t.fall_sessions)


def nonpayer_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per segment, the players who played in summer without paying and how
    many of them paid in fall."""
    t = load_tables(spark, data_dir)
    segmented = segments.session_segments(rfm.session_rfm(t.players, t.summer_sessions), keep=("fall_bonus",))
    return activity.nonpayer_conversion(segmented, t.summer_payments, t.fall_payments)


# --- distributions and lifecycle grids -----------------------------------

def _segmented(spark: SparkSession, data_dir: str, bands: bool = False) -> DataFrame:
    t = load_tables(spark, data_dir)
    return lifecycle.segmented_bases(rfm.session_rfm(t.players, t.summer_sessions),
                                     rfm.payment_rfm(t.players, t.summer_payments), bands=bands)


def segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players per value of each segment dimension of both bases."""
    return lifecycle.segment_counts(_segmented(spark, data_dir))


def segment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of players per value of every reported distribution."""
    return lifecycle.segment_shares(_segmented(spark, data_dir, bands=True))


def seniority_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players per seniority segment and player type, per base."""
    return lifecycle.seniority_by_type(_segmented(spark, data_dir))


def lifecycle_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players per frequency x recency cell of each base."""
    return lifecycle.lifecycle_grid(_segmented(spark, data_dir))


def lifecycle_grid_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifecycle grid of each base split by gender."""
    return lifecycle.lifecycle_grid_by(_segmented(spark, data_dir), "gender_label")


def lifecycle_grid_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifecycle grid of each base split by player type."""
    return lifecycle.lifecycle_grid_by(_segmented(spark, data_dir), "player_type_label")


def lifecycle_grid_by_type_seniority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifecycle grid of each base split by player type and seniority."""
    return lifecycle.lifecycle_grid_by(_segmented(spark, data_dir), "player_type_label", "seniority_segment")


def payment_grid_by_type_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment lifecycle grid split by player type and income."""
    t = load_tables(spark, data_dir)
    return lifecycle.payment_grid_by_type_income(
        segments.payment_segments(rfm.payment_rfm(t.players, t.summer_payments), band=False))


def lifecycle_grid_mix_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player-type mix within each lifecycle cell."""
    return lifecycle.lifecycle_grid_mix(_segmented(spark, data_dir), "player_type_label")


def lifecycle_grid_mix_seniority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seniority mix within each lifecycle cell."""
    return lifecycle.lifecycle_grid_mix(_segmented(spark, data_dir), "seniority_segment")


# --- value ----------------------------------------------------------------


# --- churn ----------------------------------------------------------------

def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return churn.churn_features(t.players, t.summer_sessions, t.summer_payments, t.fall_payments)


def churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline churn of summer payers."""
    t = load_tables(spark, data_dir)
    return churn.churn_rate(churn.churn_base(t.summer_payments, t.fall_payments), t.players)


def churn_by_lifecycle_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate per payment lifecycle cell."""
    t = load_tables(spark, data_dir)
    return churn.churn_by_lifecycle_cell(churn.churn_base(t.summer_payments, t.fall_payments),
                                         segments.payment_segments(rfm.payment_rfm(t.players, t.summer_payments),
                                                                   band=False))


def churn_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn rate per value of each payment-base segment dimension."""
    t = load_tables(spark, data_dir)
    return churn.churn_by_segment(churn.churn_base(t.summer_payments, t.fall_payments),
                                  segments.payment_segments(rfm.payment_rfm(t.players, t.summer_payments)))


def churn_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model table."""
    return _features(spark, data_dir)


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric design matrix of the churn model."""
    return churn.design_matrix(_features(spark, data_dir))


def churn_rate_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn of model players per bonus flag and per player type."""
    return churn.churn_rate_by(_features(spark, data_dir))


def segment_means_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature means per player type and churn group."""
    return stats.segment_means(_features(spark, data_dir), churn.FEATURES, "player_type")


def welch_ttests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch t-test of every feature between churners and the others."""
    return stats.welch_ttests(_features(spark, data_dir), churn.FEATURES)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations among the features and the label."""
    return stats.correlation_matrix(_features(spark, data_dir), churn.FEATURES + ["churn"])


def feature_correlations_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations among the features and the label within the
    train part and within the test part of the seeded split."""
    features = written_once(_features(spark, data_dir))
    parts = features.join(sampling.stratified_split(features), "player_id")
    return stats.grouped_correlations(parts, churn.FEATURES + ["churn"], "split")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 70/30 train/test split of the model table."""
    return sampling.stratified_split(_features(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn share of the train and test parts."""
    features = written_once(_features(spark, data_dir))
    split = sampling.stratified_split(features)
    return sampling.class_balance(features.select("player_id", "churn").join(split, "player_id"))


# --- churn model ------------------------------------------------------------

def logistic_fit_bonus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed-form one-factor churn model on the fall bonus."""
    return logistic.one_factor_fit(_features(spark, data_dir), "fall_bonus")


def logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic churn model on all 22 predictors."""
    design = churn.design_matrix(_features(spark, data_dir))
    return logistic.logistic_fit(design, churn.PREDICTORS)[1]


def stepwise_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bidirectional stepwise selection of churn predictors; the final
    model's coefficients with the step at which each term entered."""
    design = churn.design_matrix(_features(spark, data_dir))
    result = logistic.stepwise_select(design, churn.PREDICTORS)
    table = logistic.fit_table(spark, result.fit, result.terms)
    entered = {}
    for step, action, term, _, _ in result.trace:
        if action == "add":
            entered[term] = step
        else:
            entered.pop(term, None)
    steps = spark.createDataFrame([(t, s) for t, s in entered.items()] or [("", 0)],
                                  "term string, entered_at_step int")
    return table.join(steps, "term", "left")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictors ranked by absolute coefficient."""
    return logistic.feature_importance(logistic_fit(spark, data_dir))


def churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn probability of every model player under the full model; null
    where that model has no finite fit, for example on separated data."""
    # Fitted and scored from one copy.
    design = written_once(churn.design_matrix(_features(spark, data_dir)))
    fit, _ = logistic.logistic_fit(design, churn.PREDICTORS)
    return design.select("player_id", "churn", logistic.churn_probability(fit).alias("score"))


def churn_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and fit a logistic model on the train part (stepwise, so it
    stays estimable on small or separable data) and report the AUC of the
    train part and of the held-out test part."""
    # The model table feeds the split, the fit and the scoring: write it once.
    features = written_once(_features(spark, data_dir))
    design = churn.design_matrix(features).join(sampling.stratified_split(features), "player_id")
    train = design.where(F.col("split") == "train")
    fit = logistic.stepwise_select(train, churn.PREDICTORS).fit
    scored = design.select("split", "churn", logistic.churn_probability(fit).alias("score"))
    return evaluation.roc_auc(scored, ["split"]).select(
        "split", (F.col("positives") + F.col("negatives")).alias("players"), "auc")


# --- profiling ----------------------------------------------------------------

INPUTS = ["players", "summer_sessions", "fall_sessions", "summer_payments", "fall_payments"]


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, filled count and row count of every input column."""
    t = load_tables(spark, data_dir)
    parts = [profile.schema_profile(t.table(name), name) for name in INPUTS]
    return reduce(DataFrame.unionByName, parts)


def fall_season_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the fall sessions, the one input only profiled."""
    t = load_tables(spark, data_dir)
    return profile.schema_profile(t.fall_sessions)


def missingness_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per null pattern of every input and of both bases."""
    t = load_tables(spark, data_dir)
    parts = [profile.missingness(t.table(name), name) for name in INPUTS]
    parts.append(profile.missingness(rfm.session_rfm(t.players, t.summer_sessions), "session_base"))
    parts.append(profile.missingness(rfm.payment_rfm(t.players, t.summer_payments), "payment_base"))
    return reduce(DataFrame.unionByName, parts)
