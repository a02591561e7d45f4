"""The command line lists the jobs and runs one into a new folder."""

from __future__ import annotations

import os

from swaplens.__main__ import available_jobs, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out
    for name in ("partner_daily_metrics", "missing_coins_refresh", "stream_market_share"):
        assert name in available_jobs() and name in listed


def test_runs_a_job(spark, data_root, tmp_dir):
    out = os.path.join(tmp_dir, "top_partners")
    assert main(["top_partners", os.path.join(data_root, "sf0.001"), out]) == 0
    assert spark.read.parquet(out).count() == 20
