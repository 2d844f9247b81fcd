"""Test idempotency and incremental reads and writes of jobs that update or derive from an archive."""

import gzip
import re
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stationlake.plans.dependency.report import write_dependency_report
from stationlake.plans.preparation.station_days import build_station_days
from stationlake.plans.storage.archive import (
    commit_with_corrections,
    merge_feed,
    partition_by_month,
    get_latest_messages,
)
from stationlake.plans.storage.deliveries import reconcile
from stationlake.plans.storage.ingest import copy_to_orc, load_csv
from stationlake.plans.storage.nightly import set_aside, update_archive
from stationlake.plans.storage.refresh import refresh_days, open_station_days_table
from stationlake.sources import versioned
from stationlake.sources.archives import open_monthly_archive, scan_archive, scan_months
from stationlake.sources.schemas import (
    OBSERVATION_FEED,
    OBSERVATION_LINES,
    OBSERVATIONS,
)
from stationlake.streaming.ingest import start_archiving
from stationlake.streaming.runner import watch_csv
from tests.support import (
    to_arrow_table,
    assert_same_rows,
    get_executed_plan,
    run_reference_query,
    get_file_mtimes,
    count_shuffled_rows,
    tuples,
    write_tables,
)


def day(date_int, high, station="A"):
    return [(station, date_int, "TMAX", high), (station, date_int, "TMIN", 0)]


QUARTER_READINGS = [
    *day("20240115", 10),
    *day("20240215", 20),
    *day("20240315", 30),
    *day("20240230", 99),
]


def make_message(sequence_number, date_int, high):
    """Build a feed message that upserts station A's TMAX, or deletes it if `high` is None."""
    return (
        sequence_number,
        datetime(2025, 1, 1),
        high is None,
        "A",
        date_int,
        "TMAX",
        high,
    )


@pytest.fixture
def stored(tmp_path):
    """Return a function that writes rows to a Parquet file and returns its path."""

    def write_parquet(name, rows, schema=OBSERVATIONS):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        pq.write_table(to_arrow_table(rows, schema), tmp_path / name)
        return str(tmp_path / name)

    return write_parquet


@pytest.fixture
def by_month(spark, tmp_path, stored):
    partition_by_month(
        spark, stored("quarter", QUARTER_READINGS), str(tmp_path / "by_month")
    )
    return str(tmp_path / "by_month")


def collect_highs(readings_df):
    return sorted(
        value
        for (value,) in tuples(readings_df.filter("element = 'TMAX'").select("value"))
    )


def list_written_months(table_path, commit_number):
    return sorted(
        partition.name
        for partition in Path(table_path).glob(f"commit={commit_number}/year=*/month=*")
    )


def corrupt_month(table_path, month):
    """Deliberately corrupt a month's partition so that any job that reads it fails."""
    for file in Path(table_path).glob(f"commit=*/year=*/month={month}/*.parquet"):
        file.write_text("unreadable")


def test_partition_by_month_is_idempotent(spark, tmp_path, awkward_dir):
    source = f"{awkward_dir}/observations.parquet"
    target = str(tmp_path / "archive")
    partition_by_month(spark, source, target)
    mtimes = get_file_mtimes(target)

    archive_df = partition_by_month(spark, source, target)

    assert_same_rows(archive_df.select(*OBSERVATIONS.names), pq.read_table(source))
    assert get_file_mtimes(target) == mtimes


def test_month_overwrite_quarantines_invalid_dates_and_late_rows(
    spark, tmp_path, stored, by_month
):
    march_path = stored(
        "march", [*day("20240316", 31), *day("20240332", 32), *day("20240229", 33)]
    )
    mtimes = get_file_mtimes(by_month)
    expected_errors = {
        None: "name those",
        "2024-04": "no readings",
        "March": "Expected",
    }
    for months, error_pattern in expected_errors.items():
        with pytest.raises(ValueError, match=error_pattern):
            partition_by_month(spark, march_path, by_month, months)

    partition_by_month(spark, march_path, by_month, "2024-03")

    assert collect_highs(copy_to_orc(spark, by_month, str(tmp_path / "orc"))) == [
        10,
        20,
        31,
        99,
    ]
    assert collect_highs(spark.read.parquet(f"{by_month}/commit=1/_strays")) == [32, 33]
    assert mtimes.items() <= get_file_mtimes(by_month).items()


def test_plain_archive_rejects_in_place_merge(spark, stored):
    plain_dir = str(Path(stored("plain/all.parquet", QUARTER_READINGS)).parent)

    with pytest.raises(ValueError, match="holds a plain archive"):
        merge_feed(spark, plain_dir, stored("feed", [], OBSERVATION_FEED), plain_dir)
    assert "GreaterThanOrEqual(date_int,20240201)" in get_executed_plan(
        scan_months(spark, plain_dir, {(2024, 2)})
    )


def test_merge_is_atomic_and_idempotent(
    spark, tmp_path, awkward_dir, empty_dir, stop_before
):
    source = f"{awkward_dir}/observations.parquet"
    feed = f"{awkward_dir}/observation_feed.parquet"
    target = str(tmp_path)
    input_mtimes = get_file_mtimes(awkward_dir)
    merge_feed(spark, source, f"{empty_dir}/observation_feed.parquet", target)

    with stop_before("commit=1"):
        merge_feed(spark, source, feed, target)
    assert_same_rows(scan_archive(spark, target), pq.read_table(source))

    merge_feed(spark, source, feed, target)
    rerun_df = merge_feed(spark, target, feed, target)

    assert_same_rows(
        rerun_df, run_reference_query(awkward_dir, "merge_feed_into_archive")
    )
    assert get_file_mtimes(awkward_dir) == input_mtimes


def test_incremental_refresh_matches_full_rebuild_after_feed_growth_and_crash(
    spark, tmp_path, awkward_dir, stop_before
):
    source = f"{awkward_dir}/observations.parquet"
    feed = f"{awkward_dir}/observation_feed.parquet"
    target = str(tmp_path / "days")
    pq.write_table(pq.read_table(feed).slice(0, 300), tmp_path / "early")
    refresh_days(spark, source, str(tmp_path / "early"), target)
    with stop_before("commit=2"):
        refresh_days(spark, source, feed, target)

    changes = tuples(refresh_days(spark, source, feed, target))
    mtimes = get_file_mtimes(target)

    assert tuples(refresh_days(spark, source, feed, target)) == changes != []
    assert get_file_mtimes(target) == mtimes
    merged_df = spark.createDataFrame(
        run_reference_query(awkward_dir, "merge_feed_into_archive")
    )
    assert_same_rows(
        open_station_days_table(spark, target).read().drop("year"),
        build_station_days(merged_df),
    )


def test_refresh_picks_up_added_and_rewritten_files(spark, tmp_path, stored):
    plain_dir = str(Path(stored("plain/old.parquet", QUARTER_READINGS)).parent)
    days_dir = str(tmp_path / "days")
    feed = stored(
        "feed",
        [make_message(1, "20240115", 11), make_message(2, "20240215", None)],
        OBSERVATION_FEED,
    )

    assert tuples(refresh_days(spark, plain_dir, feed, days_dir)) == [
        ("A", date(2024, 1, 15), "update", 1.0, 0.0, 1.1, 0.0),
        ("A", date(2024, 2, 15), "delete", 2.0, 0.0, None, None),
    ]
    stored("plain/new.parquet", day("20241215", 120))
    expected_insert = ("A", date(2024, 12, 15), "insert", None, None, 12.0, 0.0)
    assert tuples(refresh_days(spark, plain_dir, feed, days_dir)) == [expected_insert]
    assert list_written_months(days_dir, 2) == ["month=12"]
    stored("plain/old.parquet", QUARTER_READINGS[:2])
    refresh_days(spark, plain_dir, feed, days_dir)
    assert tuples(open_station_days_table(spark, days_dir).read().select("tmax")) == [
        (1.1,),
        (12.0,),
    ]


def test_unaffected_partitions_are_not_read_or_written(
    spark, tmp_path, stored, by_month, as_if_large
):
    days_dir = str(tmp_path / "days")
    feed = stored("feed", [make_message(1, "20240215", 21)], OBSERVATION_FEED)
    csv_lines = [
        "A,20240215,TMAX,21,,,,",
        "A,20240215,TMIN,0,,X,,",
        "B,20240215,TMAX,1",
        ",,",
        "",
    ]
    lines_path = stored(
        "lines",
        [(n, "f", text) for n, text in enumerate(csv_lines * 2)],
        OBSERVATION_LINES,
    )
    refresh_days(spark, by_month, None, days_dir)
    corrupt_month(by_month, 1)
    corrupt_month(days_dir, 1)

    partition_by_month(spark, stored("march", day("20240315", 31)), by_month, "2024-03")
    merge_feed(spark, by_month, feed, by_month)
    changes_df = refresh_days(spark, by_month, feed, days_dir)

    assert tuples(changes_df.select("old_tmax", "new_tmax")) == [(2.0, 2.1), (3.0, 3.1)]
    assert list_written_months(by_month, 2) == ["month=2"]
    assert list_written_months(days_dir, 1) == ["month=2", "month=3"]
    assert tuples(reconcile(spark, lines_path, by_month)) == [("f", 2, 2, 2, 2)]


def test_readings_are_processed_exactly_once_from_ingest_to_report(
    spark, tmp_path, stored
):
    plain_dir, monthly_dir, days_dir = (
        str(tmp_path / name) for name in ("plain", "monthly", "days")
    )

    def write_gzipped_csv(landing_dir, date_int, high):
        text = "\n".join(",".join(map(str, reading)) for reading in day(date_int, high))
        (tmp_path / landing_dir).mkdir(exist_ok=True)
        (tmp_path / landing_dir / f"{date_int}.csv.gz").write_bytes(
            gzip.compress(text.encode())
        )
        return str(tmp_path / landing_dir)

    def run_stream_with_replay(landing_dir, target):
        for _ in range(2):
            # Simulate a crash after the batch is written but before the checkpoint commit.
            for commit_file in Path(target).glob("_checkpoint/commits/*0*"):
                commit_file.unlink()
            start_archiving(watch_csv(spark, landing_dir), target).awaitTermination()

    load_csv(spark, write_gzipped_csv("bulk", "20240115", 10), plain_dir)
    run_stream_with_replay(write_gzipped_csv("early", "20240215", 20), plain_dir)
    assert collect_highs(spark.read.parquet(plain_dir)) == [10, 20]
    partition_by_month(spark, plain_dir, monthly_dir)
    refresh_days(spark, monthly_dir, None, days_dir)
    run_stream_with_replay(write_gzipped_csv("late", "20240216", 21), monthly_dir)
    merge_feed(
        spark,
        monthly_dir,
        stored("feed", [make_message(1, "20240115", 11)], OBSERVATION_FEED),
        monthly_dir,
    )
    refresh_days(spark, monthly_dir, None, days_dir)

    assert collect_highs(scan_archive(spark, monthly_dir)) == [11, 20, 21]
    daily_highs = tuples(open_station_days_table(spark, days_dir).read().select("tmax"))
    assert daily_highs == [(1.1,), (2.0,), (2.1,)]
    assert (
        write_dependency_report(spark, monthly_dir, f"{tmp_path}/report")
        .first()
        .station_days
        == 3
    )


def test_stream_rejects_target_whose_existing_rows_would_be_hidden(
    spark, tmp_path, stored
):
    stored("year=2024/all.parquet", QUARTER_READINGS)

    with pytest.raises(ValueError, match="neither"):
        start_archiving(watch_csv(spark, str(tmp_path / "year=2024")), str(tmp_path))


def test_nightly_update_ingests_only_complete_files_and_resumes_after_crash(
    spark, tmp_path, stop_before
):
    archive = str(tmp_path / "archive")
    report = str(tmp_path / "report")
    complete_file_lines = [
        "A,20240115,TMAX,10,,,,",
        "A,20240115,TMAX,30,,,,",
        "A,20240115,TMAX,30,,,,",
        "A,cut",
        " ",
    ]
    lines = [(n, "whole", text) for n, text in enumerate(complete_file_lines)]
    lines += [
        (8, "slow", "B,20240315,TMAX,50,,,,"),
        (9, "slow", "B,20240315,TMIN,0,,,,"),
    ]
    deliveries = [
        (name, datetime(2025, 1, 1), count)
        for name, count in (("whole", 5), ("slow", 2))
    ]
    data_dir = write_tables(
        tmp_path / "data",
        observations=QUARTER_READINGS,
        observation_lines=lines[:-1],
        deliveries=deliveries,
    )
    january_stats = (2024, 1, 3, 1, 2.0, 0.0)
    undated_stats = (None, None, 2, 0, None, None)

    monthly_stats_df = update_archive(spark, data_dir, archive, report)

    assert tuples(monthly_stats_df) == [
        undated_stats,
        january_stats,
        (2024, 2, 2, 1, 2.0, 0.0),
        (2024, 3, 2, 1, 3.0, 0.0),
    ]
    quarantined_rows = tuples(set_aside(spark, report).read()["line_id", "reason"])
    assert quarantined_rows == [(3, "field_count"), (8, "short")]

    feed = [make_message(1, "20240215", None)]
    write_tables(
        data_dir, observation_lines=lines, deliveries=deliveries, observation_feed=feed
    )
    corrupt_month(archive, 1)
    with stop_before("station_days/commit=1"):
        update_archive(spark, data_dir, archive, report)
    monthly_stats_df = update_archive(spark, data_dir, archive, report)

    assert tuples(monthly_stats_df) == [
        undated_stats,
        january_stats,
        (2024, 2, 1, 0, None, None),
        (2024, 3, 4, 2, 4.0, 0.0),
    ]
    assert set_aside(spark, report).read().count() == 1
    assert open_monthly_archive(spark, archive).version().number == 1
    assert list_written_months(archive, 1) == ["month=2", "month=3"]


BULK_READINGS = [
    reading for i in range(5000) for reading in day("20240115", 50, f"S{i}")
]


@pytest.fixture
def shuffled(monkeypatch):
    """Record the number of rows shuffled by each table's last commit, keyed by table directory name."""
    counts = {}
    original_write = versioned.write_if_absent

    def count_and_write(df, path, *options):
        counts[Path(path).parent.name] = count_shuffled_rows(df)
        return original_write(df, path, *options)

    monkeypatch.setattr(versioned, "write_if_absent", count_and_write)
    return counts


def test_nightly_update_shuffles_only_readings_that_may_change(
    spark, tmp_path, as_if_large, shuffled
):
    archive = str(tmp_path / "archive")
    report = str(tmp_path / "report")
    data_dir = write_tables(
        tmp_path / "data",
        observations=[*BULK_READINGS, *day("20240215", 20)],
        observation_lines=[
            (1, "f", "S1,20240115,TMAX,50,,,,"),
            (2, "f", "B,20240115,PRCP,1,,,,"),
        ],
        deliveries=[("f", datetime(2025, 1, 1), 2), ("lost", datetime(2025, 1, 1), 9)],
        observation_feed=[make_message(1, "20240215", 21)],
    )
    original_conf = spark.conf.getAll

    monthly_stats_df = update_archive(spark, data_dir, archive, report)

    assert tuples(monthly_stats_df) == [
        (2024, 1, 10001, 5000, 5.0, 0.0),
        (2024, 2, 2, 1, 2.1, 0.0),
    ]
    assert tuples(set_aside(spark, report).read()) == [(None, "lost", None, "missing")]
    assert 0 < shuffled["archive"] < 100
    assert spark.conf.getAll == original_conf


def test_merge_shuffles_only_readings_that_may_match_the_feed(
    spark, tmp_path, stored, as_if_large, shuffled
):
    archive = stored("archive", [*BULK_READINGS, *day("20240215", 20) * 2])
    feed = stored("feed", [make_message(1, "20240215", 21)], OBSERVATION_FEED)

    merged_df = merge_feed(spark, archive, feed, str(tmp_path / "merged"))

    assert collect_highs(merged_df) == [21] + [50] * 5000 and merged_df.count() == 10003
    assert 0 < shuffled["merged"] < 100


def test_merge_repartitions_mixed_months_into_one_file_per_month(
    spark, tmp_path, stored
):
    dates = [
        f"{year}{month:02}15" for year in range(2019, 2025) for month in range(1, 13)
    ]
    archive = stored(
        "archive", [reading for date_int in dates for reading in day(date_int, 50)]
    )
    feed = stored("feed", [make_message(1, "20240215", 21)], OBSERVATION_FEED)

    merged_df = merge_feed(spark, archive, feed, str(tmp_path / "merged"))

    assert collect_highs(merged_df) == [21] + [50] * 71
    assert len(merged_df.inputFiles()) == 72


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the executed plan of every DataFrame that is written, including intermediate ones."""
    dataframe_cls = type(spark.range(0))
    plans, get_writer = [], dataframe_cls.write.fget

    def record_plan_and_get_writer(df):
        plans.append(get_executed_plan(df))
        return get_writer(df)

    monkeypatch.setattr(dataframe_cls, "write", property(record_plan_and_get_writer))
    return plans


def test_nightly_update_rewrites_edge_case_readings_in_one_pass(
    spark, tmp_path, written_plans
):
    archive = str(tmp_path / "archive")
    report = str(tmp_path / "report")
    edge_cases = [
        (None, "20240115", "TMAX", 1),
        ("A", None, "TMAX", 2),
        ("A", "soon", None, None),
    ] * 2
    # Synthetic lines: five already archived readings, a new one sent twice, and three malformed lines.
    csv_lines = [
        ",20240115,TMAX,1,,,,",
        "A,,TMAX,2,,,,",
        "A,soon,,,,,,",
        "A,20240115,TMIN,0,,,,",
    ]
    csv_lines += [
        "A,20240215,TMAX,20,,,,",
        "A,,TMAX,3,,,,",
        "A,,TMAX,3,,,,",
        "A,cut",
        "",
        None,
    ]
    lines = [
        *((n, "f", text) for n, text in enumerate(csv_lines)),
        (20, "unasked", "A,cut"),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        observations=[*QUARTER_READINGS, *day("20240215", 20), *edge_cases],
        observation_lines=lines,
        deliveries=[("f", datetime(2025, 1, 1), len(csv_lines))],
        observation_feed=[make_message(1, "20240215", 21)] * 2
        + [make_message(2, None, None)],
    )

    update_archive(spark, data_dir, archive, report)

    scanned_tables = re.findall(r"FileScan .*/(\w+)\.parquet", "\n".join(written_plans))
    assert (
        scanned_tables.count("observations"),
        scanned_tables.count("observation_lines"),
    ) == (1, 3)
    february_rows = [*day("20240215", 21), ("A", "20240215", "TMIN", 0)]
    expected = [
        *QUARTER_READINGS[:2],
        *february_rows,
        *QUARTER_READINGS[4:],
        *edge_cases,
        ("A", None, "TMAX", 3),
    ]
    assert_same_rows(
        scan_archive(spark, archive), to_arrow_table(expected, OBSERVATIONS)
    )
    quarantined_rows = tuples(set_aside(spark, report).read()["line_id", "reason"])
    assert quarantined_rows == [(7, "field_count"), (20, "unannounced")]


def test_additions_callback_receives_only_added_months_and_crash_leaves_no_staging_files(
    spark, tmp_path, stored, stop_before
):
    target, seen_highs = tmp_path / "archive", []
    feed_df = spark.read.parquet(
        stored("feed", [make_message(1, "20240215", 21)], OBSERVATION_FEED)
    )

    def record_existing_highs(existing_df):
        seen_highs.extend(collect_highs(existing_df))
        return existing_df.limit(0)

    with stop_before("commit=0"):
        commit_with_corrections(
            open_monthly_archive(spark, str(target)),
            scan_months(spark, stored("quarter", QUARTER_READINGS)),
            get_latest_messages(feed_df),
            replacing=(),
            notes={},
            additions=record_existing_highs,
            added_months={(2024, 2), (None, None)},
        )

    assert seen_highs == [20, 99]
    assert list(target.iterdir()) == []
