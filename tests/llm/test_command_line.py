import pytest

from tallymill import cli
from tallymill.llm import jobs
from tallymill.llm.__main__ import JOBS
from tallymill.sources.warehouse import Outputs
from tests.support import assert_data_equal


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"], JOBS)
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in JOBS)


def test_writes_result_to_table_named_after_job(
    spark, tiny_sample, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "get_session", lambda name: spark)
    cli.main(
        ["quality_scores", "--input-dir", tiny_sample, "--output-dir", str(tmp_path)],
        JOBS,
    )
    assert_data_equal(
        Outputs(spark, tmp_path).table("quality_scores").read(),
        jobs.quality_scores(spark, tiny_sample),
    )
