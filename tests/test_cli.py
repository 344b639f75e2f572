"""The command-line runner writes a job's result as Parquet."""

from __future__ import annotations

from spokewise.__main__ import main
from spokewise.jobs import JOBS
from spokewise.plans import riders


def test_runner_writes_the_job_result(spark, sf0001, tmp_path):
    out = tmp_path / "homes"
    assert main(["home_location", sf0001, str(out)]) == 0
    written = spark.read.parquet(str(out))
    want = riders.home_location(spark, sf0001)
    assert written.columns == want.columns
    assert sorted(written.collect()) == sorted(want.collect())


def test_every_job_takes_spark_and_a_folder():
    import inspect

    for name, job in JOBS.items():
        params = list(inspect.signature(job).parameters)
        assert len(params) == 2, name
