"""Test the command-line interface. All file contents are synthetic."""

import pytest

from tests.comparing import read_csv_parts
from tests.made_up import write_zone_file
from zonelake.catalogue import all_queries
from zonelake.cli import main


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(all_queries())


def test_unknown_query_error_includes_query_name():
    with pytest.raises(SystemExit, match="no query 'nothing'"):
        main(["query", "nothing", "anywhere"])


def test_query_writes_result_to_output_path(spark, data_root, tmp_path):
    main(
        [
            "query",
            "top_orders",
            f"{data_root}/sf0.001",
            "--output",
            str(tmp_path / "top"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "top")).count() == 5


@pytest.mark.usefixtures("spark")
def test_all_zones_supports_shared_root_directory(tmp_path, capsys):
    write_zone_file(
        tmp_path, "in/raw_feriado_estadual.csv", "23/04/2024,Dia de Jorge,ESTADUAL,,RJ,"
    )
    for _ in range(2):
        main(
            ["all-zones", *[str(tmp_path)] * 3, "--raw-prefix", "in/", "--state", "RJ"]
        )
    assert "trusted_feriado_estadual.csv" in capsys.readouterr().out
    ((_, row),) = read_csv_parts(tmp_path / "client/client_feriados_rj.csv")
    assert row == ["2024-04-23", "Jorge", "ESTADUAL", "", "RJ", "", "4"]
