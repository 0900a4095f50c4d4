import os

from meteoflow.__main__ import _jobs, main


def test_list_names_every_job(capsys):
    main(["list"])
    out = capsys.readouterr().out
    names = [line.split()[0] for line in out.splitlines()]
    assert "climate.yearly_highs" in names and "forecast.batch_forecast" in names
    assert len(names) == len(dict(_jobs()))


def test_run_writes_result(spark, data_dir, scratch):
    out = os.path.join(scratch, "highs")
    main(["run", "climate.yearly_highs", f"{data_dir}/sf0.001", "--out", out])
    assert spark.read.parquet(out).columns == ["year", "station", "max_temp"]
