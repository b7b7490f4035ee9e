"""Streaming RFM: resends count once, late rows count, restarts lose nothing."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from conftest import assert_same_rows

from playerscope.operators import rfm
from playerscope.sources.tables import PAYMENTS_SCHEMA, PLAYERS_SCHEMA, SESSIONS_SCHEMA
from playerscope.streaming import rfm_stream

D = dt.date


def _ts(day, hour=0):
    return dt.datetime(2022, 8, day, hour)


def test_payment_stream_with_resends_late_rows_and_restart(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source, result, ckpt = f"{base}/source", f"{base}/result", f"{base}/ckpt"
    # Made-up payments for the test, arriving in two waves.
    wave1 = [(1, 10, D(2022, 8, 1), Decimal("0.99"), _ts(1)), (2, 10, D(2022, 8, 3), Decimal("4.99"), _ts(3)),
             (3, 11, D(2022, 8, 2), None, _ts(2)), (1, 10, D(2022, 8, 1), Decimal("0.99"), _ts(1))]
    wave2 = [(1, 10, D(2022, 8, 1), Decimal("0.99"), _ts(1)),          # resent in a later file
             (4, 11, D(2022, 6, 1), Decimal("-2.99"), _ts(20)),        # very late arrival
             (5, 12, D(2022, 8, 31), Decimal("9.99"), _ts(31))]        # after the analysis date
    spark.createDataFrame(wave1, PAYMENTS_SCHEMA).repartition(2).write.mode("append").parquet(source)
    rfm_stream.payment_rfm_stream(spark, source, result, ckpt, max_files_per_trigger=1)
    first = {r.player_id: r.frequency for r in rfm_stream.read_result(spark, result).collect()}
    assert first == {10: 2, 11: 1}
    # Restart with nothing new: the result does not change.
    rfm_stream.payment_rfm_stream(spark, source, result, ckpt)
    assert {r.player_id: r.frequency for r in rfm_stream.read_result(spark, result).collect()} == first
    spark.createDataFrame(wave2, PAYMENTS_SCHEMA).write.mode("append").parquet(source)
    rfm_stream.payment_rfm_stream(spark, source, result, ckpt, max_files_per_trigger=1)
    got = rfm_stream.read_result(spark, result).select(*rfm_stream.PAYMENT_COLUMNS).collect()
    players = spark.createDataFrame([], PLAYERS_SCHEMA)
    batch = rfm.payment_rfm(players, spark.createDataFrame(wave1 + wave2, PAYMENTS_SCHEMA))
    assert_same_rows([tuple(r) for r in got], [tuple(r) for r in batch.select(*rfm_stream.PAYMENT_COLUMNS).collect()])


def test_session_stream_matches_batch(spark, data_root):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source, result, ckpt = f"{base}/source", f"{base}/result", f"{base}/ckpt"
    sessions = spark.read.parquet(f"{data_root}/odd/summer_sessions.parquet")
    cut = dt.datetime(2022, 7, 20)
    sessions.where(sessions.received_at <= cut).write.mode("append").parquet(source)
    rfm_stream.session_rfm_stream(spark, source, result, ckpt, max_files_per_trigger=2)
    sessions.where(sessions.received_at > cut).repartition(3).write.mode("append").parquet(source)
    rfm_stream.session_rfm_stream(spark, source, result, ckpt, max_files_per_trigger=2)
    got = rfm_stream.read_result(spark, result).select(*rfm_stream.SESSION_COLUMNS).collect()
    players = spark.read.parquet(f"{data_root}/odd/players.parquet")
    batch = rfm.session_rfm(players, sessions).select(*rfm_stream.SESSION_COLUMNS).collect()
    assert_same_rows([tuple(r) for r in got], [tuple(r) for r in batch])
    assert SESSIONS_SCHEMA.fieldNames()[0] == "session_id"


def test_payment_stream_on_rocksdb_state_matches_batch(spark, data_root):
    from playerscope.session import DEFAULT_CONF
    key = "spark.sql.streaming.stateStore.providerClass"
    changelog = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, DEFAULT_CONF[key])
    spark.conf.set(changelog, DEFAULT_CONF[changelog])
    try:
        base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        source, result, ckpt = f"{base}/source", f"{base}/result", f"{base}/ckpt"
        payments = spark.read.parquet(f"{data_root}/odd/summer_payments.parquet")
        cut = dt.datetime(2022, 7, 20)
        payments.where(payments.received_at <= cut).write.mode("append").parquet(source)
        rfm_stream.payment_rfm_stream(spark, source, result, ckpt)
        payments.where(payments.received_at > cut).repartition(3).write.mode("append").parquet(source)
        rfm_stream.payment_rfm_stream(spark, source, result, ckpt, max_files_per_trigger=2)
        got = rfm_stream.read_result(spark, result).select(*rfm_stream.PAYMENT_COLUMNS).collect()
        players = spark.read.parquet(f"{data_root}/odd/players.parquet")
        batch = rfm.payment_rfm(players, payments).select(*rfm_stream.PAYMENT_COLUMNS).collect()
        assert_same_rows([tuple(r) for r in got], [tuple(r) for r in batch])
    finally:
        spark.conf.set(key, before)
        spark.conf.unset(changelog)
