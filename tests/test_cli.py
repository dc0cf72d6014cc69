from culturelake.__main__ import jobs, main


def test_every_job_is_listed():
    names = jobs()
    for expected in ("tpu_daily_density", "density_trend", "build_marts", "ingest_particle_files", "quality_gate"):
        assert expected in names


def test_runs_a_job_and_writes_parquet(spark, small_dir, tmp_path):
    out = tmp_path / "out"
    assert main(["tpu_daily_density", "--tables", small_dir, "--output", str(out)]) == 0
    assert spark.read.parquet(str(out)).count() > 0
    assert main(["density_trend", "--tables", small_dir, "--param", "days=10", "--rows", "2"]) == 0
