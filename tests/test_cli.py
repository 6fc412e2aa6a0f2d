"""Tests for the command-line interface."""

import json

import pyarrow.parquet as pq
import pytest

from pricedesk import cli
from tests import builders as b
from tests.comparing import collect_sorted_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_job_loads_rules_file_and_saves_result(tables, tmp_path, out_dir):
    rules_path = tmp_path / "toluene.json"
    rules_path.write_text(json.dumps({"heading": "Toluene (Gulf basis)"}))
    data_dir = tables(**b.complete_run(b.run(1)))
    cli.main(
        [
            "daily_prices",
            "--data-dir",
            data_dir,
            "--rules",
            str(rules_path),
            "--save",
            out_dir,
        ]
    )
    assert collect_sorted_rows(pq.read_table(out_dir), "tenor", "value") == [
        (0, 1.5),
        (1, None),
        (2, None),
    ]


def test_prints_result_by_default(tables, capsys):
    cli.main(["run_calendar", "--data-dir", tables(runs=[b.run(1)])])
    assert "20240105" in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments",
    [["price_summary"], ["resume_backfill", "--data-dir", "x", "--first", "soon"]],
)
def test_rejects_missing_or_invalid_options(arguments):
    with pytest.raises(SystemExit):
        cli.main(arguments)
