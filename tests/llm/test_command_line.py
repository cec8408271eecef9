"""Tests for running individual corpus operators from the CLI."""

import pytest
from pyspark.errors import AnalysisException

from farelake.llm import queries
from farelake.llm.__main__ import main
from tests.support import collect_sorted_tuples


def test_operator_applies_options_and_does_not_overwrite_output(
    spark, sample_dir, tmp_path
):
    output_path = str(tmp_path / "shards")
    main(["document_shards", sample_dir, output_path, "--shards", "3"])
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(["document_shards", sample_dir, output_path])
    assert collect_sorted_tuples(
        spark.read.parquet(output_path)
    ) == collect_sorted_tuples(queries.document_shards(spark, sample_dir, shards=3))


@pytest.mark.parametrize(
    "command_line",
    [[], ["unknown", "in", "out"], ["page_texts", "in", "out", "--shards", "3"]],
)
def test_rejects_invalid_arguments(command_line):
    with pytest.raises(SystemExit, match="2"):
        main(command_line)
