"""The command line lists the jobs and runs one."""

from tokodata.__main__ import jobs, main


def test_jobs_cover_the_plans():
    names = set(jobs())
    assert {"sales_kpis", "apply_change_log", "ingest_sales_feed", "stream_change_log"} <= names


def test_run_writes_result(spark, sf0001, tmp_path, capsys):
    out = str(tmp_path / "kpis")
    assert main(["sales_kpis", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 1
