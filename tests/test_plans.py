"""Physical plans: no row-at-a-time Python, and scans read only what they use."""

from __future__ import annotations

import pytest

from playerscope.plans import queries as q
from playerscope.sources.tables import distinct_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["session_rfm", "payment_rfm", "sessions_enriched", "session_segments",
                                  "segment_shares", "lifecycle_grid", "churn_features",
                                  "welch_ttests", "churn_rate", "missingness_patterns"])
def test_no_python_row_functions(spark, sf001, name):
    plan = _plan(getattr(q, name)(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_session_scan_is_pruned(spark, sf001):
    plan = _plan(q.session_rfm(spark, sf001))
    session_scans = [line for line in plan.splitlines() if "summer_sessions" in line and "ReadSchema" in line]
    assert session_scans
    assert all("received_at" not in line for line in session_scans)


def test_player_aggregates_join_without_reshuffle(spark, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(q.churn_features(spark, sf001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", str(10 * 1024 * 1024))
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # Four per-player inputs (sessions, payments, fall payments, players),
    # each shuffled once to dedupe and once to aggregate (players once): the
    # joins between them add no exchange of their own.
    assert plan.count("Exchange hashpartitioning") == 7


@pytest.mark.parametrize("name", ["churn_by_lifecycle_cell", "churn_by_segment", "class_balance"])
def test_written_inputs_rejoin_their_source_without_adaptive_execution(spark, sf001, name):
    # A checkpointed base joined with another branch of the same scan must
    # resolve also when adaptive execution is off.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert getattr(q, name)(spark, sf001).count() > 0
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_ingest_rules_reach_the_scan_before_the_dedup(spark, sf001):
    from pyspark.sql import functions as F

    from playerscope.sources.ingest import bad_row
    from playerscope.sources.tables import TABLES, read_table, table_path
    schema, _ = TABLES["summer_sessions"]
    raw = read_table(spark, table_path(sf001, "summer_sessions"), schema, strict=True)
    flagged = raw.dropDuplicates().withColumn("_bad", bad_row("summer_sessions"))
    for branch in (flagged.where(~F.col("_bad")), flagged.where(F.col("_bad"))):
        plan = _plan(branch)
        assert plan.count("Exchange") == 1
        scan = [line for line in plan.splitlines() if "FileScan" in line][0]
        assert "PushedFilters: []" not in scan


def test_collapsing_copies_shuffles_each_value_alone(spark):
    # Made-up rows: some come several times, with missing values and without a key.
    rows = [(2.5, 1, 7), (None, 2, 8), (float("nan"), 3, None), (1.0, None, 9)]
    events = spark.createDataFrame(rows + rows[1:] + rows[2:], "distance double, id long, stops long")
    copies = distinct_rows(events, "id")
    assert copies.columns == events.columns
    assert sorted(map(str, copies.collect())) == sorted(map(str, events.distinct().collect()))
    assert distinct_rows(events.select("id"), "id").count() == len(rows)
    # What the tasks send on is the result of the lower of the two aggregates.
    partial = copies._jdf.queryExecution().sparkPlan().children().head()
    assert partial.output().size() == len(events.columns)
