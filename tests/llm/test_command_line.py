"""Tests for the command-line interface of the corpus operators."""

from claimsieve.llm import queries
from claimsieve.llm.__main__ import main
from tests.support import assert_same_rows


def test_job_writes_query_result(spark, tiny_dir, tmp_path):
    main(["page_texts", "--parquet", tiny_dir, "--out", str(tmp_path)])
    assert_same_rows(
        spark.read.parquet(str(tmp_path)), queries.page_texts(spark, tiny_dir)
    )
