"""Tests for the command-line interface and the catalog of named queries."""

import gzip

import pyarrow.parquet as pq
import pytest

from stationlake.catalog import get_named_queries
from stationlake.cli import BATCH_JOBS, STREAMING_JOBS, main
from stationlake.sources.publish import ProvenanceMismatchError
from tests.support import assert_same_rows, run_reference_query


@pytest.fixture
def delivery(tmp_path):
    delivery_dir = tmp_path / "delivery"
    delivery_dir.mkdir()
    (delivery_dir / "a.csv.gz").write_bytes(
        gzip.compress(b"A,20240301,TMAX,125\nA,20240301,TMIN,-5\n")
    )
    return str(delivery_dir)


def test_list_prints_every_query_with_description(capsys):
    main(["list"])

    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(get_named_queries())


@pytest.mark.parametrize("command", ["query", *BATCH_JOBS, *STREAMING_JOBS])
def test_every_command_has_help(capsys, command):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])

    assert f"usage: stationlake {command}" in capsys.readouterr().out


def test_query_writes_full_result_and_rejects_provenance_mismatch(
    spark, tmp_path, awkward_dir
):
    main(
        [
            "--rows",
            "1",
            "query",
            "monthly_means",
            awkward_dir,
            "--output",
            f"{tmp_path}/m",
        ],
        spark,
    )

    assert_same_rows(
        pq.read_table(tmp_path / "m"), run_reference_query(awkward_dir, "monthly_means")
    )
    with pytest.raises(ProvenanceMismatchError):
        main(
            ["query", "cleaning_counts", awkward_dir, "--output", f"{tmp_path}/m"],
            spark,
        )


def test_batch_job_prints_result(spark, tmp_path, delivery, capsys):
    main(
        ["load-and-summarise", delivery, f"{tmp_path}/archive", f"{tmp_path}/means"],
        spark,
    )

    assert "|3|1|12.5|-0.5|" in capsys.readouterr().out.replace(" ", "")


def test_streaming_job_processes_available_files_and_terminates(
    spark, tmp_path, delivery
):
    main(["stream-csv", delivery, f"{tmp_path}/archive"], spark)

    assert spark.read.parquet(f"{tmp_path}/archive").count() == 2
