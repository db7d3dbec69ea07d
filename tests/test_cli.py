"""The command-line runner lists every job and runs one over a snapshot."""

import os

from haulage.__main__ import main


def test_runs_a_report_into_a_folder(spark, sf001, workdir):
    out = os.path.join(workdir, "scorecard")
    assert main(["driver_scorecard", sf001, "--out", out, "--master", "local[2]"]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(os.path.join(sf001, "drivers.parquet")).count()
