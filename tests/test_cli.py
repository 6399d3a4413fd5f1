"""The command line lists the jobs and runs one to a Parquet folder."""

from __future__ import annotations

from sessionworks.__main__ import available_jobs, main
from sessionworks.session import run_folder


def test_lists_every_job(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    names = [line.split()[0] for line in lines]
    assert names == sorted(available_jobs())
    described = dict(line.split(None, 1) for line in lines if len(line.split(None, 1)) == 2)
    assert "distinct users" in described["monthly_active_users"]
    assert "payments_backfill" in described


def test_runs_a_job_to_parquet(spark, data_root):
    out = run_folder(spark, "cli") + "/mau"
    assert main(["run", "monthly_active_users", "--tables", f"{data_root}/sf0.001", "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["month", "mau"] and written.count() > 0


def test_scheduled_rebuild_replaces_the_same_table(spark, data_root):
    import uuid

    from sessionworks import jobs

    namespace = f"scheduled_{uuid.uuid4().hex[:8]}"
    d = f"{data_root}/sf0.001"
    first = sorted(map(tuple, jobs.channel_summary_rebuild(spark, d, namespace=namespace).collect()), key=repr)
    second = sorted(map(tuple, jobs.channel_summary_rebuild(spark, d, namespace=namespace).collect()), key=repr)
    assert first == second
    assert spark.catalog.tableExists(f"{namespace}.channel_summary")
    daily = jobs.payments_daily_incremental(spark, d, namespace=namespace)
    again = jobs.payments_daily_incremental(spark, d, namespace=namespace)
    assert sorted(map(tuple, daily.collect()), key=repr) == sorted(map(tuple, again.collect()), key=repr)
