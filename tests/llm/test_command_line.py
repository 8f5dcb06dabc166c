"""Tests for the command-line interface of the corpus jobs."""

import pytest

from tallywatch.llm.__main__ import main


def test_job_writes_output(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.001"
    output_dir = str(tmp_path / "result")
    main(["embedding_dedup", "--data", str(data_dir), "--output", output_dir])
    embeddings = spark.read.parquet(str(data_dir / "embeddings.parquet"))
    assert spark.read.parquet(output_dir).count() == embeddings.count()


def test_help_lists_job_descriptions(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["--help"])
    assert "line_dedup          Every document without" in capsys.readouterr().out
