"""Reports over both seasons, on small made-up rows and on the real tables."""

from __future__ import annotations

import datetime as dt
import random
import tempfile
from decimal import Decimal

from playerscope.operators import activity
from playerscope.plans import jobs
from playerscope.sources.tables import PAYMENTS_SCHEMA, SESSIONS_SCHEMA

START = dt.date(2022, 6, 1)


def sessions(spark, rows):
    """(session_id, player_id, day) as sessions without any activity."""
    return spark.createDataFrame([(s, p, d, 1, 0, 0, 0, 0, 0, 0.0, 0, None) for s, p, d in rows], SESSIONS_SCHEMA)


def payments(spark, rows):
    return spark.createDataFrame([(i, p, d, a, None) for i, p, d, a in rows], PAYMENTS_SCHEMA)


def test_daily_activity_equals_a_plain_count(spark):
    rng = random.Random(7)
    played = [(i, rng.randint(1, 12), START + dt.timedelta(rng.randint(0, 150))) for i in range(60)]
    paid = [(i, rng.randint(1, 12), START + dt.timedelta(rng.randint(0, 150)),
             rng.choice([None, Decimal("4.99"), Decimal("-4.99"), Decimal("0.00")])) for i in range(30)]
    got = activity.daily_activity(sessions(spark, played + played[:9]), payments(spark, paid + paid[:4])).collect()
    days = {d for _, _, d in played} | {d for _, _, d, _ in paid}
    assert sorted(r.activity_date for r in got) == sorted(days)
    for r in got:
        day = r.activity_date
        active = {p for _, p, d in played if d == day}
        reach = {p for _, p, d in played if 0 <= (day - d).days < 30}
        revenue = sum((a for _, _, d, a in paid if d == day and a is not None), Decimal(0))
        assert (r.sessions, r.active_players, r.active_30d) == (sum(d == day for *_, d in played), len(active), len(reach))
        assert r.stickiness == (len(active) / len(reach) if reach else None)
        assert (r.payers, r.revenue) == (len({p for _, p, d, a in paid if d == day and a and a > 0}), revenue)
        assert r.revenue_per_active == (float(revenue) / len(active) if active else None)


def test_lifecycle_migration(spark):
    summer = sessions(spark, [(1, 1, dt.date(2022, 8, 30)), (2, 2, dt.date(2022, 8, 29)), (3, 3, dt.date(2022, 8, 31))])
    fall = sessions(spark, [(4, 1, dt.date(2022, 11, 30)), (5, 4, dt.date(2022, 10, 1)), (5, 4, dt.date(2022, 10, 1))])
    got = sorted(tuple(r) for r in activity.lifecycle_migration(summer, fall).collect())
    assert got == [("1-3", "0-21d", "1-3", "0-21d", 1, 50.0), ("1-3", "0-21d", "none", "none", 1, 50.0),
                   ("1-3", "other", "none", "none", 1, 100.0), ("none", "none", "1-3", "43-63d", 1, 100.0)]


def test_nonpayer_conversion(spark):
    day = dt.date(2022, 9, 9)
    segmented = spark.createDataFrame([(1, "a", 1), (2, "a", 0), (3, "a", None), (4, None, 1)],
                                      "player_id long, gender_label string, fall_bonus int")
    bought = payments(spark, [(1, 3, day, None)])
    later = payments(spark, [(2, 1, day, Decimal("2.00")), (3, 1, day, Decimal("1.00")), (4, 2, day, Decimal("5.00")),
                             (5, 2, day, Decimal("-5.00")), (6, 3, day, Decimal("9.00"))])
    got = sorted(tuple(r) for r in activity.nonpayer_conversion(
        segmented, bought, later, ["gender_label", "fall_bonus"]).collect())
    assert got == [("fall_bonus", "0", 1, 0, 0.0, None), ("fall_bonus", "1", 2, 1, 50.0, 3.0),
                   ("gender_label", "a", 2, 1, 50.0, 3.0)]


def test_heldout_evaluation_job(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = jobs.heldout_evaluation_job(spark, sf001, out).collect()
    assert rows and len({(r.cutoff, r.value_cutoff) for r in rows}) == 1
    cutoff = rows[0].cutoff
    assert all(r.outcome == ("T" if (r.score >= cutoff) == (r.churn == 1) else "F") + ("P" if r.score >= cutoff else "N")
               for r in rows)

    def cost(k):
        return sum(299 * (r.churn == 0 and r.score > k / 100) + 700 * (r.churn == 1 and r.score <= k / 100) for r in rows)
    assert cutoff == min(range(1, 99), key=lambda k: (cost(k), k)) / 100


def test_retention_campaign_job(spark, sf001):
    rows = jobs.retention_campaign_job(spark, sf001, tempfile.mkdtemp(prefix="run-", dir="/tmp")).collect()
    assert rows and len({r.player_id for r in rows}) == len(rows)
    for r in rows:
        worth = r.score is not None and r.clv is not None and r.score * r.clv > (1 - r.score) * 2.99
        assert r.offer == int(worth)


def test_a_finished_ingest_takes_the_place_of_the_last(spark, data_root):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    seen = []
    for _ in range(2):
        jobs.raw_ingest_validation(spark, f"{data_root}/odd", out)
        seen.append(jobs.current_run(spark, "ingest", out))
    assert seen[0] != seen[1]
    assert spark.read.parquet(f"{seen[1]}/clean/players").count() > 0
