"""The command line lists jobs and runs one into an output folder."""

from __future__ import annotations

from flyby import cli
from flyby.config import new_work_dir, shared_root


def test_lists_every_job(capsys):
    assert cli.main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert {"bronze_ingest", "monthly_risk_summary", "incremental_bronze_append"} <= set(names)


def test_runs_a_job_to_a_folder(spark, small_dir):
    out = new_work_dir(spark, "cli")
    assert cli.main(["daily_report", small_dir, "--out", out, "--format", "csv"]) == 0
    back = spark.read.option("header", "true").csv(out)
    assert back.columns == ["close_approach_date", "object_count"] and back.count() > 0


def test_shared_root_is_the_checkpoint_folder(spark):
    root = shared_root(spark)
    assert spark.sparkContext.getCheckpointDir() is not None
    assert new_work_dir(spark, "x").startswith(root + "/x-")
    assert new_work_dir(spark, "x") != new_work_dir(spark, "x")
