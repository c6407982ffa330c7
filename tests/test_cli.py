"""The command line finds every job and runs one."""

from giftmart.__main__ import main


def test_run_a_job(spark, sf001, tmp_path, capsys):
    assert main(["run", "sales_by_country", "--data", sf001, "--save", str(tmp_path / "s")]) == 0
    assert spark.read.parquet(str(tmp_path / "s")).count() > 0
