"""The command-line runner writes a job's result where asked."""

import os

from tests.conftest import data_dir
from vellum.__main__ import main


def test_runner_writes_job_result(spark, tmp_out):
    out = os.path.join(tmp_out, "latest")
    main(["versions.latest_version", "--root", data_dir("sf0.001"), "--out", out, "--format", "json",
          "--master", "local[2]"])
    back = spark.read.json(out)
    expected = spark.read.parquet(os.path.join(data_dir("sf0.001"), "question_docs.parquet")) \
        .where("oldQuestionId IS NOT NULL").select("oldQuestionId").distinct().count()
    assert back.count() == expected
