from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pytest

from shopgauge import __main__ as command_line
from shopgauge.sources.stored import load


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda master: spark)
    return lambda *args: command_line.main([str(arg) for arg in args])


def test_help_describes_every_plan(capsys):
    with pytest.raises(SystemExit):
        command_line.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and plan.__doc__
        for name, plan in command_line.all_plans().items()
    )


def test_parses_date_and_timestamp_arguments():
    parse = command_line.build_parser().parse_args
    assert parse(["customer_lifecycle", "shop", "--as-of", "2024-03-01"]).as_of == date(
        2024, 3, 1
    )
    refresh_args = parse(
        ["refresh_daily_metrics", "shop", "--first-build-until", "2024-03-01T06:00"]
    )
    assert refresh_args.first_build_until == datetime(2024, 3, 1, 6)


def test_parses_list_arguments():
    parse = command_line.build_parser().parse_args
    assert parse(["funnel", "shop", "--steps", "search", "buy"]).steps == [
        "search",
        "buy",
    ]
    assert parse(["retention", "shop", "--days", "3", "30"]).days == [3, 30]


def test_readme_lists_every_plan():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [
        name for name in command_line.all_plans() if f"`{name}`" not in readme
    ] == []


def test_applies_plan_argument_and_saves_result(spark, run, awkward_shop, tmp_path):
    run(
        "users_above_spend",
        awkward_shop,
        "--threshold",
        "300.01",
        "--save",
        tmp_path / "result",
    )
    totals = [
        row.total_amount
        for row in spark.read.parquet(str(tmp_path / "result")).collect()
    ]
    assert totals and min(totals) > 300.01


def test_job_writes_tables_to_output_folder(spark, run, awkward_shop, tmp_path, capsys):
    run("validate_source_tables", awkward_shop, "--output", tmp_path)
    assert "unknown_user" in capsys.readouterr().out
    assert load(spark, f"{tmp_path}/checks").count() == 19
