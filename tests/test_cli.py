"""Tests for the CLI, from file ingestion to chart output."""

from __future__ import annotations

import inspect

import pytest

from statcube import cli
from tests.support.compare import assert_same_rows
from tests.support.documents import make_dataset_feed, make_catalog, make_cube
from tests.support.queries import compute_expected_rows
from tests.support.tables import write_files


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_required_parameter_has_an_option(command):
    parameters = inspect.signature(cli.COMMANDS[command]).parameters.values()
    required = {
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    }
    assert required - {"self"} <= cli.OPTIONS.keys()


def test_end_to_end_from_ingestion_to_chart(spark, tmp_path, capsys):
    files = {
        "catalog/all.json": make_catalog(HLTH_A="2024-06-01", HLTH_B="2024-06-01"),
        "feeds/news/1.xml": make_dataset_feed("HLTH_A"),
        "cubes/run_1/HLTH_A.json": make_cube(
            {"1": 41, "7": 43.5}, updated="2024-06-01"
        ),
        "cubes/run_1/HLTH_B.json": make_cube({"0": 1}),
    }
    root = write_files(tmp_path, files)

    def run_cli(command: str) -> str:
        cli.main(command.replace("./", f"{root}/").split())
        return capsys.readouterr().out

    run_cli("topics-from-catalog --warehouse ./store --catalog-files ./catalog")
    refresh_output = run_cli(
        "refresh-announced --warehouse ./store --run-id r1 --polls ./feeds --downloads ./cubes"
        " --catalog-files ./catalog --topic-lines ./store/topics_csv"
    )
    assert "UP_TO_DATE" in refresh_output
    assert "43.5" in run_cli("preview --warehouse ./store --name mart_hlth_a")
    assert "42.25" in run_cli("chart --raw ./store --dataset-id HLTH_A")
    assert "42.25" not in run_cli("chart --raw ./store --period 2020")
    assert "42.25" in run_cli("chart-model --warehouse ./store --name hlth_a")
    assert "Hlth A" in run_cli("list-marts --warehouse ./store")
    search_output = run_cli(
        "search-datasets --details ./store/tracked_datasets_csv --listing ./store"
        " --page 2 --page-size 1"
    )
    assert (
        "HLTH_B" in search_output
        and "false" in search_output
        and "HLTH_A" not in search_output
    )
    assert "HLTH_A" not in run_cli(
        "profile --warehouse ./store --downloads ./cubes --files *_B.json"
    )

    with pytest.raises(SystemExit, match="hlth_b"):
        run_cli("preview --warehouse ./store --name hlth_b")
    run_cli("stream-cubes --warehouse ./store --downloads ./cubes")
    assert "Name of AA" in run_cli("preview --warehouse ./store --name hlth_b")


def test_saves_query_result_as_parquet(spark, odd_dir, tmp_path):
    output_path = str(tmp_path / "result")
    cli.main(
        [
            "--save",
            output_path,
            "query",
            "--query",
            "check_recency",
            "--data-dir",
            odd_dir,
        ]
    )
    assert_same_rows(
        spark.read.parquet(output_path), compute_expected_rows("check_recency", odd_dir)
    )
