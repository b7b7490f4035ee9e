"""End-to-end jobs and raw ingest validation."""

from __future__ import annotations

import tempfile

import pytest
from conftest import duck_for
from pyspark.sql import functions as F

from playerscope.operators import lifecycle, rfm
from playerscope.plans import jobs
from playerscope.sources.tables import SchemaMismatch, load_tables


def test_ingest_counts_and_quarantine(spark, data_root):
    data_dir = f"{data_root}/odd"
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/ingest"
    from playerscope.sources.ingest import validate_inputs
    counts = {r.source: r for r in validate_inputs(spark, data_dir, out).collect()}
    con = duck_for(data_dir)
    rules = {
        "players": "NOT ((gender IS NULL OR gender IN (0, 1)) AND (player_type IS NULL OR player_type IN (0, 1, 2, 3)) "
                   "AND (income IS NULL OR income IN (0, 1, 2)) AND (fall_bonus IS NULL OR fall_bonus IN (0, 1)) "
                   "AND (age IS NULL OR age BETWEEN 1 AND 120))",
        "summer_sessions": "duration IS NULL OR duration < 0", "fall_sessions": "duration IS NULL OR duration < 0",
        "summer_payments": "amount IS NULL", "fall_payments": "amount IS NULL",
    }
    for name, rule in rules.items():
        n, d, q = con.execute(f"SELECT (SELECT count(*) FROM {name}), (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})),"
                              f" (SELECT count(*) FROM (SELECT DISTINCT * FROM {name}) WHERE {rule})").fetchone()
        r = counts[name]
        assert (r.rows_read, r.distinct_rows, r.quarantined, r.clean) == (n, d, q, d - q)
        assert spark.read.parquet(f"{out}/clean/{name}").count() == d - q
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert quarantine.groupBy("source").count().count() >= 1
    assert quarantine.count() == sum(r.quarantined for r in counts.values())


def test_declared_schema_mismatch_fails(spark, data_root):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ["players", "summer_sessions", "fall_sessions", "summer_payments", "fall_payments"]:
        df = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
        if name == "players":
            df = df.withColumn("age", F.col("age").cast("string"))
        df.write.parquet(f"{folder}/{name}.parquet")
    with pytest.raises(SchemaMismatch):
        load_tables(spark, folder, strict=True).table("players")


def test_segment_report_job(spark, sf001):
    out = {r.report: r.rows for r in jobs.segment_report_job(spark, sf001, tempfile.mkdtemp(prefix="run-", dir="/tmp")).collect()}
    t = load_tables(spark, sf001)
    segmented = lifecycle.segmented_bases(rfm.session_rfm(t.players, t.summer_sessions),
                                          rfm.payment_rfm(t.players, t.summer_payments))
    assert len(out) == 10
    assert out["lifecycle_grid"] == lifecycle.lifecycle_grid(segmented).count()
    assert out["segment_shares"] == lifecycle.segment_shares(segmented).count()


def test_churn_model_job(spark, data_root):
    out = jobs.churn_model_job(spark, f"{data_root}/sf0.1", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    rows = {r.split: r for r in out.collect()}
    assert set(rows) == {"train", "test"}
    assert rows["test"].rows >= 1000 and rows["test"].auc >= 58.0
    assert "fall_bonus" in rows["test"].terms and "player_type_2" in rows["test"].terms
