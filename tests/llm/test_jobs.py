"""Test the CLI and operator workspace directories."""

import pytest

from cabinpulse.llm import queries
from cabinpulse.llm.__main__ import main
from cabinpulse.llm.workspace import Workspace
from cabinpulse.sources.releases import Releases
from tests.llm.corpora import read_input_rows


def test_job_publishes_result(spark, tables, tmp_path):
    main(["formatted_conversations", tables("sf0.001"), str(tmp_path)])
    result_df = Releases(spark, tmp_path).read("result")
    assert result_df.columns == ["conv_id", "formatted", "loss_mask"]
    assert result_df.count() == len(
        set(read_input_rows(tables("sf0.001"), "conversations", ["conv_id"]))
    )


def test_failed_operator_cleans_up_only_its_own_workspace(spark, own_scratch):
    original_conf = spark.conf.getAll
    with Workspace(spark, "outer") as outer:
        stored_df = outer.store(spark.range(5))
        with pytest.raises(Exception, match="made-up"), Workspace(
            spark, "inner"
        ) as inner:
            inner.store(stored_df)
            assert list(own_scratch.glob("*/inner-*"))
            inner.store(
                stored_df.selectExpr("string(raise_error('made-up failure')) AS text")
            )
        assert not list(own_scratch.glob("*/inner-*"))
        assert stored_df.count() == 5
    assert spark.conf.getAll == original_conf


def test_missing_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    assert queries.tokenizer_path("a.json", "given") == "given/a.json"
    with pytest.raises(RuntimeError, match="TOKENIZER_DIR"):
        queries.tokenizer_path("a.json")
