"""The command-line runner."""

from __future__ import annotations

from frames import sf_dir
from storefold.__main__ import main
from storefold.session import new_location


def test_runs_a_job_and_writes_its_result(spark, capsys):
    main(["metrics.daily_revenue", "--source", sf_dir("sf0.001")])
    printed = int(capsys.readouterr().out.strip().splitlines()[-1])
    out = new_location(spark, "cli_daily_revenue")
    main(["metrics.daily_revenue", "--source", sf_dir("sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() == printed > 0


def test_passes_keyword_parameters(spark):
    out = new_location(spark, "cli_freshness")
    main(["audit.source_freshness", "--source", sf_dir("sf0.001"), "--param", "as_of=2025-07-05 00:00:00",
          "--out", out])
    assert {r.status for r in spark.read.parquet(out).collect()} == {"error"}


def test_numbers_arrive_as_numbers(spark):
    out = new_location(spark, "cli_dev_window")
    main(["staging.stage_shop_customers", "--source", sf_dir("sf0.001"), "--param", "dev_days=3", "--param", "run_date=2025-07-01", "--out", out])
    whole = new_location(spark, "cli_customers")
    main(["staging.stage_shop_customers", "--source", sf_dir("sf0.001"), "--out", whole])
    assert spark.read.parquet(out).count() < spark.read.parquet(whole).count()
