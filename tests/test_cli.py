"""The command line lists runnable plans and runs one by name."""

from blockwise.__main__ import available, main
from tests.conftest import data_dir


def test_lists_runnable_plans_only():
    plans = available()
    for name in ("block_stats", "daily_load", "daily_alerts", "merge_sink", "site_freshness"):
        assert name in plans
    assert "open_target" not in plans and "workspace" not in plans


def test_runs_a_plan_and_writes_parquet(spark, tmp_path):
    out = str(tmp_path / "coverage")
    assert main(["daily_coverage", data_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
