"""The command line lists the jobs and writes a job's result as Parquet."""

import pytest

from linkwise.__main__ import JOBS, main


def test_list(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "pair_features:" in out and len(out.strip().splitlines()) == len(JOBS)


def test_run_job_writes_parquet(spark, data_root, scratch):
    out = f"{scratch}/validated"
    assert main(["validate_papers", str(data_root / "sf0.001"), out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["paper_id", "year_missing", "year_out_of_range", "title_missing", "abstract_missing"]
    with pytest.raises(Exception):
        main(["validate_papers", str(data_root / "sf0.001"), out])
