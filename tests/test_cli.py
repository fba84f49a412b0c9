from kwledger import jobs
from kwledger.__main__ import main


def test_cli_runs_a_job_with_parameters(spark, sf_small, tmp_path):
    out = str(tmp_path / "out")
    main(["keyword_search", sf_small, "--arg", "term=loan", "--out", out])
    written = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    direct = sorted(tuple(r) for r in jobs.keyword_search(spark, sf_small, term="loan").collect())
    assert written == direct and len(direct) > 0
