from datetime import date

import pytest

from tallymill import cli
from tallymill.functions.dates import DateRange
from tallymill.sources.warehouse import Outputs
from tests.support import assert_data_equal

JANUARY = DateRange(date(2022, 1, 1), date(2022, 1, 31))


@pytest.fixture
def run(spark, tiny_sample, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda name: spark)
    return lambda job, *options: cli.main(
        [job, "--input-dir", tiny_sample, *map(str, options)]
    )


def test_prints_result_without_output_dir(run, capsys):
    run("unlabelled_objectives")
    assert "CONVERSIONS" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("job", "options", "arguments"),
    [
        (
            "rolling_risk",
            "--months 3 --benchmark IDX_TECH",
            {"months": 3, "benchmark": "IDX_TECH"},
        ),
        (
            "snapshot_increments",
            "--direction forward --excluded-days",
            {"direction": "forward", "excluded_days": []},
        ),
        ("backfill_rank_impact", "--days 2022-01-01..2022-01-31", {"days": JANUARY}),
        (
            "hot_product_rank",
            "--run-date 2021-03-09 --corrected",
            {"run_date": date(2021, 3, 9), "corrected": True},
        ),
    ],
)
def test_passes_options_to_job_and_writes_result(
    spark, tiny_sample, tmp_path, run, job, options, arguments
):
    run(job, "--output-dir", tmp_path, *options.split())
    assert_data_equal(
        Outputs(spark, tmp_path).table(job).read(),
        cli.JOBS[job](spark, tiny_sample, **arguments),
    )


def test_run_date_is_required(run, capsys):
    with pytest.raises(SystemExit):
        run("marketplace_refresh")
    assert "--run-date" in capsys.readouterr().err
