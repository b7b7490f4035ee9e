"""CSV inputs with declared types, and the headline figures computed from them."""

from __future__ import annotations

import math

import pytest

from playerscope.operators.findings import summary_findings
from playerscope.plans import jobs
from playerscope.plans import queries as q
from playerscope.sources.tables import CsvTables, load_tables

INPUTS = ["players", "summer_sessions", "summer_payments", "fall_payments"]


def write_csv(spark, data_dir, folder):
    for name in INPUTS:
        spark.read.parquet(f"{data_dir}/{name}.parquet").write.options(
            header=True, timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS").csv(f"{folder}/{name}.csv")


@pytest.mark.parametrize("source", ["sf0.001", "odd"])
def test_csv_tables_equal_parquet_tables(spark, data_root, tmp_path, source):
    write_csv(spark, f"{data_root}/{source}", tmp_path)
    csv, parquet = CsvTables(spark, str(tmp_path)), load_tables(spark, f"{data_root}/{source}")
    for name in INPUTS:
        assert csv.table(name).dtypes == parquet.table(name).dtypes
        assert sorted(map(str, csv.table(name).collect())) == sorted(map(str, parquet.table(name).collect()))
    assert csv.malformed(INPUTS).count() == 0


def test_malformed_records_are_listed_and_left_out(spark, tmp_path):
    (tmp_path / "players.csv").write_text(
        "player_id,registration_date,gender,age,income,player_type,fall_bonus\n"
        "1,2022-01-05,0,30,1,2,1\n2,no date,0,30,1,2,1\n3,2022-01-05,0\n4,,,,,0,\n")
    t = CsvTables(spark, str(tmp_path))
    assert sorted(r.player_id for r in t.players.collect()) == [1, 4]
    # Reading fewer columns does not change which records count.
    assert t.players.select("player_id").count() == t.players.count() == 2
    assert sorted(map(tuple, t.malformed(["players"]).collect())) == [("players", "2,no date,0,30,1,2,1"),
                                                                      ("players", "3,2022-01-05,0")]


def test_findings_parse_each_file_once(spark, data_root, tmp_path, monkeypatch):
    write_csv(spark, f"{data_root}/sf0.001", tmp_path / "in")
    files, write_table = {}, jobs.write_table

    def write_and_note(df, path):
        # In the plan as it runs, a table kept for the job stands in place of the file it comes from.
        leaves = df._jdf.queryExecution().withCachedData().collectLeaves().mkString("\n")
        files[path.rsplit("/", 1)[1]] = leaves.count("] csv")
        return write_table(df, path)

    monkeypatch.setattr(jobs, "write_table", write_and_note)
    kept = set(spark.sparkContext._jsc.getPersistentRDDs())
    jobs.findings_from_csv_job(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    # Fall payments are used by one figure, all other files by several.
    assert files == {"malformed_records": len(INPUTS), "findings": 1}
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= kept
