"""Tests for the command-line interface."""

from datetime import UTC, datetime

import pytest

from fleetlens import cli
from fleetlens.sources.tables import Fleet
from tests.compare import assert_job_result


def parse_options(*args: str) -> dict:
    return vars(cli.build_parser().parse_args([*args, "--data", "in"]))


def test_job_writes_tables_and_saves_result(spark, dirty_fleet, tmp_path, out):
    cli.main(
        [
            "capacity_report",
            "--data",
            dirty_fleet,
            "--out",
            out,
            "--save",
            f"{tmp_path}/result",
        ]
    )
    saved_df = spark.read.parquet(f"{tmp_path}/result")
    assert_job_result("capacity_report", saved_df.dtypes, saved_df, dirty_fleet)
    assert Fleet(spark, out).table("capacity_log").count() == saved_df.count()


def test_prints_result_without_save_option(spark, empty_fleet, capsys):
    cli.main(["resource_totals", "--data", empty_fleet])
    assert "unallocated" in capsys.readouterr().out


def test_options_are_parsed_by_parameter_type():
    search_options = parse_options(
        "log_search", "--after", "2024-01-02", "--before", ""
    )
    assert (search_options["after"], search_options["before"]) == (
        datetime(2024, 1, 2, tzinfo=UTC),
        None,
    )
    listing_options = parse_options(
        "node_listing_page",
        "--where",
        '{"online": null}',
        "--order=-ip",
        "--order",
        "name",
        "--page",
        "2",
        "--natural",
    )
    assert [
        listing_options[name] for name in ("where", "order", "page", "natural")
    ] == [
        {"online": None},
        ["-ip", "name"],
        2,
        True,
    ]


@pytest.mark.parametrize("name", ["--help", *cli.jobs()])
def test_every_command_has_help(capsys, name):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([name, "--help"])
    assert exc_info.value.code == 0 and "usage" in capsys.readouterr().out
