"""The batch command line lists every job and stores a job's result."""

from __future__ import annotations

from contrail.__main__ import batch_jobs, main


def test_lists_jobs(capsys):
    main(["--list"])
    listed = capsys.readouterr().out.splitlines()
    assert len(listed) == len(batch_jobs()) >= 50
    assert any(line.startswith("two_leg_itineraries: ") for line in listed)


def test_writes_result(spark, small_dir, tmp_path):
    out = str(tmp_path / "routes")
    main(["busiest_routes", "--tables", small_dir, "--out", out])
    assert spark.read.parquet(out).count() == 10
