"""Tests for path-based batch jobs: stored outputs, idempotency and recovery after interruption."""

import gzip

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from stationlake.crosscheck import get_sql
from stationlake.operators.least_squares import LinearModel
from stationlake.plans.dependency.report import write_dependency_report
from stationlake.plans.models.rainfall import write_rainfall_report
from stationlake.plans.quality.screening import write_screened_analysis
from stationlake.plans.storage import deliveries, ingest
from stationlake.sources.publish import ProvenanceMismatchError
from stationlake.sources.schemas import OBSERVATIONS
from tests.support import (
    to_arrow_table,
    assert_same_rows,
    run_reference_query,
    get_file_mtimes,
    readings,
    run_sql,
    tuples,
    write_tables,
)


@pytest.fixture
def delivery(tmp_path, awkward_dir):
    """Write the edge-case lines to one gzip file per file name and return the directory."""
    delivery_dir = tmp_path / "delivery"
    delivery_dir.mkdir()
    lines = pq.read_table(f"{awkward_dir}/observation_lines.parquet").to_pandas()
    for file_name, file_lines in lines.groupby("file_name").line:
        (delivery_dir / file_name).write_bytes(
            gzip.compress("\n".join(file_lines).encode())
        )
    return str(delivery_dir)


def test_format_conversions_are_lossless_and_idempotent(
    spark, tmp_path, delivery, awkward_dir
):
    parquet_path = str(tmp_path / "parquet")
    orc_path = str(tmp_path / "orc")
    ingest.load_csv(spark, delivery, parquet_path)
    ingest.copy_to_orc(spark, parquet_path, orc_path)
    mtimes_before = get_file_mtimes(tmp_path)

    expected = run_reference_query(awkward_dir, "ingest_csv_to_parquet")
    assert_same_rows(ingest.load_csv(spark, f"{delivery}/*.gz", parquet_path), expected)
    assert_same_rows(ingest.copy_to_orc(spark, parquet_path, orc_path), expected)
    assert get_file_mtimes(tmp_path) == mtimes_before
    with pytest.raises(FileNotFoundError):
        ingest.load_csv(spark, f"{delivery}/absent", parquet_path)


def test_load_csv_fails_on_empty_directory_and_writes_nothing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        ingest.load_csv(spark, str(tmp_path), str(tmp_path / "archive"))

    assert list(tmp_path.iterdir()) == []


@pytest.mark.parametrize(
    "job", [ingest.copy_to_orc, write_dependency_report, write_rainfall_report]
)
def test_job_fails_on_missing_input_and_writes_nothing(spark, tmp_path, job):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        job(spark, str(tmp_path / "absent"), str(tmp_path / "output"))

    assert list(tmp_path.iterdir()) == []


def test_format_benchmark_reads_each_format_from_its_own_path(
    spark, tmp_path, delivery
):
    orc_df = spark.createDataFrame(
        to_arrow_table([("A", "x", "TMAX", 15)], OBSERVATIONS)
    )
    orc_df.write.orc(str(tmp_path / "orc"))

    csv, parquet, orc = ingest.time_formats(
        spark, delivery, str(tmp_path / "parquet"), str(tmp_path / "orc")
    ).collect()

    assert csv.pivot_rows == parquet.pivot_rows > 1
    assert orc[:4] == ("orc", 1, 1.5, None)
    assert csv.speedup == 1 and orc.speedup == pytest.approx(csv.seconds / orc.seconds)


@pytest.mark.parametrize("step", ["archive", "means"])
def test_load_and_summarise_resumes_after_interruption(
    spark, tmp_path, delivery, awkward_dir, stop_before, step
):
    paths = delivery, str(tmp_path / "archive"), str(tmp_path / "means")
    with stop_before(step):
        ingest.load_and_summarise(spark, *paths)
    mtimes_before = get_file_mtimes(tmp_path)

    means_df = ingest.load_and_summarise(spark, *paths)

    assert_same_rows(means_df, run_reference_query(awkward_dir, "csv_to_monthly_means"))
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    stored_months = pq.read_table(tmp_path / "means")["month"].to_pylist()
    assert stored_months == sorted(stored_months)


def test_dependency_report_writes_all_chart_data(
    spark, tmp_path, awkward_dir, stop_before
):
    source_path = f"{awkward_dir}/observations.parquet"
    with stop_before("tmax_histogram"):
        write_dependency_report(spark, source_path, str(tmp_path))

    write_dependency_report(spark, source_path, str(tmp_path))

    for subdir, query_name in {
        "pearson": "pearson_matrix",
        "spearman": "spearman_matrix",
        "scatter_sample": "scatter_sample",
        "tmax_histogram": "tmax_histogram",
        "monthly_means": "monthly_means",
        "findings": "temperature_dependency_report",
    }.items():
        assert_same_rows(
            pq.read_table(tmp_path / subdir),
            run_reference_query(awkward_dir, query_name),
        )
    assert pq.read_table(tmp_path / "monthly_means")["month"].to_pylist() == list(
        range(1, 13)
    )


def test_rainfall_report_writes_output_of_every_step(spark, tmp_path, awkward_dir):
    write_rainfall_report(spark, f"{awkward_dir}/daily_weather.parquet", str(tmp_path))

    for subdir, query_name in {
        "cleaning_counts": "cleaning_counts",
        "statistics": "describe_daily",
        "holdout": "rainfall_prediction_summary",
        "predictions": "rainfall_regression",
    }.items():
        assert_same_rows(
            pq.read_table(tmp_path / subdir),
            run_reference_query(awkward_dir, query_name),
        )
    model = LinearModel.load(spark, str(tmp_path / "model"))
    estimates = pq.read_table(tmp_path / "coefficients")["estimate"].to_pylist()
    assert estimates == [*model.coefficients, model.intercept]


def test_rainfall_report_does_not_require_row_ids(spark, tmp_path, awkward_dir):
    records = pq.read_table(f"{awkward_dir}/daily_weather.parquet")
    pq.write_table(
        records.drop_columns(["row_id", "station_id", "obs_date"]), tmp_path / "daily"
    )

    scored_df = write_rainfall_report(
        spark, str(tmp_path / "daily"), str(tmp_path / "out")
    )

    assert scored_df.count() == run_reference_query(awkward_dir, "clean_daily").num_rows
    assert (
        0.12
        < scored_df.where("split = 'test' AND test_rmse > 0").count()
        / scored_df.count()
        < 0.28
    )


def test_every_line_is_skipped_accepted_or_quarantined(spark, tmp_path, awkward_dir):
    lines_path = f"{awkward_dir}/observation_lines.parquet"

    deliveries.quarantine(spark, lines_path, str(tmp_path / "out"))

    accepted_sql = f"""
        SELECT {", ".join(OBSERVATIONS.names)}
        FROM ({get_sql("delivered_fields")})
        ANTI JOIN ({get_sql("quarantine_bad_lines")}) USING (line_id)
    """
    for verdict, expected in {
        "accepted": run_sql(awkward_dir, accepted_sql),
        "quarantined": run_reference_query(awkward_dir, "quarantine_bad_lines"),
    }.items():
        actual = pq.read_table(
            tmp_path / "out" / f"verdict={verdict}", columns=expected.column_names
        )
        assert_same_rows(actual, expected)


def test_quarantine_flags_control_characters_and_rejects_provenance_mismatch(
    spark, tmp_path
):
    # Synthetic, deliberately corrupted lines.
    corrupt_lines = [
        (1, "a", "\0\0\0"),
        (2, "a", "\x1a"),
        (3, "a", "\t"),
        (4, "a", "  "),
    ]
    first_path, second_path = (
        f"{write_tables(tmp_path / name, observation_lines=lines)}/observation_lines.parquet"
        for name, lines in (("first", corrupt_lines), ("second", corrupt_lines[:1]))
    )

    for _ in range(2):
        quarantined_df = deliveries.quarantine(spark, first_path, str(tmp_path / "out"))
        assert tuples(quarantined_df) == [
            (*line, "field_count") for line in corrupt_lines[:3]
        ]
    with pytest.raises(ProvenanceMismatchError):
        deliveries.quarantine(spark, second_path, str(tmp_path / "out"))


def test_screening_quarantines_failed_days_resumes_and_rejects_provenance_mismatch(
    spark, tmp_path, stop_before
):
    rows = readings("A", [100, 400, 100, 10, 350], [0, 1, 2, 20, 3])
    rows += readings("B", [1, 2, 3, 4, 5])
    catalog = [("TMAX", "high", "degC", 10, None, 350)]
    input_dir = write_tables(
        tmp_path / "data", observations=rows, element_catalog=catalog
    )
    paths = (
        f"{input_dir}/observations.parquet",
        f"{input_dir}/element_catalog.parquet",
        f"{tmp_path}/out",
    )
    with stop_before("passed"):
        write_screened_analysis(spark, *paths)

    stages_df = write_screened_analysis(spark, *paths)

    expected_counts = {"raw": 10, "range": 9, "inverted": 8, "spike": 8, "stuck": 3}
    assert dict(tuples(stages_df.select("stage", "station_days"))) == expected_counts
    passed_rows = tuples(pq.read_table(f"{tmp_path}/out/passed", columns=["tmax"]))
    assert passed_rows == [(10,), (10,), (35,)]
    failed_checks = pq.read_table(f"{tmp_path}/out/quarantined")[
        "failed_checks"
    ].to_pylist()
    assert sorted(failed_checks) == [["inverted"], ["range", "spike"], *[["stuck"]] * 5]
    assert_same_rows(
        pq.read_table(f"{tmp_path}/out/monthly_means"), [(1, 3, 55 / 3, 0.5 / 3)]
    )
    with pytest.raises(ProvenanceMismatchError):
        write_dependency_report(spark, paths[0], paths[2])
    write_tables(input_dir, observations=rows[1:], element_catalog=catalog)
    with pytest.raises(ProvenanceMismatchError):
        write_screened_analysis(spark, *paths)
