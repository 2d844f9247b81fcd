"""Test that streaming results match batch regardless of order, batching, restarts and crashes."""

import gzip
import random
from datetime import date, datetime, timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from stationlake.operators.least_squares import LinearModel, predict
from stationlake.plans.preparation.daily_records import PREDICTORS, read_clean_records
from stationlake.sources.folders import Folder
from stationlake.sources.schemas import DAILY_WEATHER, OBSERVATION_FEED
from stationlake.streaming import (
    feed_health,
    latest_readings,
    monthly_means,
    record_alerts,
)
from stationlake.streaming.ingest import start_archiving
from stationlake.streaming.rainfall_scoring import start_rainfall_scoring
from stationlake.streaming.runner import watch_csv, watch_parquet
from stationlake.streaming.station_days import live_days, start_station_days
from tests.awkward_tables import INT_MAX, generate_edge_case_tables
from tests.support import (
    to_arrow_table,
    assert_same_rows,
    run_reference_query,
    readings,
    tuples,
    write_tables,
)

NOON = datetime(2025, 1, 10, 12)

# The start function and output table of each feed job, keyed by its reference SQL query name.
FEED_JOBS = {
    "stream_station_days": (start_station_days, live_days),
    "stream_monthly_means": (
        monthly_means.start_monthly_means,
        monthly_means.live_months,
    ),
    "stream_latest_readings": (
        latest_readings.start_latest_readings,
        latest_readings.current_conditions,
    ),
    "stream_hourly_quality": (
        feed_health.start_hourly_quality,
        feed_health.hourly_counts,
    ),
    "stream_reporting_sessions": (
        feed_health.start_reporting_sessions,
        feed_health.reporting_sessions,
    ),
    "stream_late_messages": (
        feed_health.start_late_messages,
        feed_health.late_message_log,
    ),
    "stream_record_alerts": (
        record_alerts.start_record_alerts,
        record_alerts.alert_log,
    ),
}


class FeedJobHarness:
    """Run a feed job against an input directory, restarting from its checkpoint on each run."""

    def __init__(self, spark, folder, name, **job_kwargs):
        self._spark, self._arguments = spark, job_kwargs
        self._start, self._table = FEED_JOBS[name]
        self._inbox = folder / "inbox"
        self._target = str(folder / "target")
        self._numbers = count()
        self._inbox.mkdir()

    def deliver(self, messages):
        staging_path = self._inbox / "_arriving"
        pq.write_table(to_arrow_table(messages, OBSERVATION_FEED), staging_path)
        staging_path.rename(self._inbox / f"{next(self._numbers)}.parquet")
        return self

    def start(self, **options):
        feed = watch_parquet(
            self._spark, str(self._inbox), OBSERVATION_FEED, batch_bytes=1
        )
        return self._start(feed, target=self._target, **self._arguments, **options)

    def run(self):
        self.start().awaitTermination()
        return self.result()

    def result(self):
        return self._table(self._spark, self._target).read()


def make_message(
    message_id, element, value, day="20250110", hours=0, withdrawn=False, flag=None
):
    return (
        message_id,
        NOON + timedelta(hours=hours),
        withdrawn,
        "A",
        day,
        element,
        value,
        None,
        flag,
    )


@pytest.fixture(autouse=True)
def few_state_partitions(settings):
    settings({"spark.sql.shuffle.partitions": "2"})


@pytest.mark.parametrize("name", FEED_JOBS)
def test_feed_job_matches_batch_result_after_restarts_and_crash(
    spark, tmp_path, awkward_dir, monkeypatch, name
):
    messages = generate_edge_case_tables()["observation_feed"]
    random.Random(1).shuffle(messages)
    job_kwargs = (
        {"archive": f"{awkward_dir}/observations.parquet"} if "alerts" in name else {}
    )
    job = FeedJobHarness(spark, tmp_path, name, **job_kwargs)
    job.deliver(messages[:200]).run()

    original_rename = Folder.rename_to

    def crash_after_committing(self, target):
        original_rename(self, target)
        raise InterruptedError("crashed before the checkpoint")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crashed"
    ):
        patch.setattr(Folder, "rename_to", crash_after_committing)
        job.deliver(messages[200:600]).run()

    result = job.deliver(messages[600:] + messages[:50]).run()

    expected = run_reference_query(awkward_dir, name)
    assert expected.num_rows > 0
    assert_same_rows(result.select(*expected.column_names), expected)


def test_running_job_inserts_updates_and_deletes_station_day(spark, tmp_path):
    job = FeedJobHarness(spark, tmp_path, "stream_station_days")
    steps = [
        ([make_message(1, "TMAX", 100)], []),
        ([make_message(2, "TMIN", 10)], [(10.0, 1.0)]),
        ([make_message(3, "TMAX", 120, hours=1)], [(12.0, 1.0)]),
        ([make_message(4, "TMIN", None, hours=2, withdrawn=True)], []),
        ([make_message(5, "TMIN", 20, hours=1)], []),
    ]
    query = job.start(interval="0 seconds")
    try:
        for messages, expected in steps:
            job.deliver(messages)
            query.processAllAvailable()
            assert tuples(job.result().select("tmax", "tmin")) == expected
    finally:
        query.stop()


def test_superseded_reading_is_fully_retracted_from_monthly_stats(spark, tmp_path):
    job = FeedJobHarness(spark, tmp_path, "stream_monthly_means")
    days = {
        "20250101": (INT_MAX, 1),
        "20250102": (7, 2),
        "20250103": (7, 6),
        "20250201": (1, 1),
    }
    initial_messages = [
        make_message(2 * day_index + element_index, element, values[element_index], day)
        for day_index, (day, values) in enumerate(days.items())
        for element_index, element in enumerate(["TMAX", "TMIN"])
    ]
    assert job.deliver(initial_messages).run().count() == 2

    corrections = [
        make_message(10, "TMAX", 7, "20250101"),
        make_message(11, "TMIN", 1, "20250201", flag="X"),
    ]
    stats = job.deliver(corrections).run().select(*monthly_means.MONTHLY_STATS_COLUMNS)

    assert tuples(stats) == [(2025, 1, 3, 0.7, 0.3, None)]


def test_current_conditions_fall_back_to_latest_remaining_reading(spark, tmp_path):
    job = FeedJobHarness(spark, tmp_path, "stream_latest_readings")
    job.deliver(
        [make_message(day, "TMAX", day, f"2025010{day}") for day in (1, 2, 3)]
    ).run()

    corrected = job.deliver([make_message(4, "TMAX", 11, "20250101")]).run()
    assert tuples(corrected) == [("A", "TMAX", date(2025, 1, 3), 3, 3)]

    job.deliver(
        [
            make_message(3 + day, "TMAX", 0, f"2025010{day}", withdrawn=True)
            for day in (2, 3)
        ]
    )
    assert tuples(job.run()) == [("A", "TMAX", date(2025, 1, 1), 11, 4)]

    assert tuples(job.deliver([make_message(7, "TMAX", None, "20250101")]).run()) == []


def test_current_conditions_fall_back_across_many_months(spark, tmp_path):
    job = FeedJobHarness(spark, tmp_path, "stream_latest_readings")
    tmin_messages = [
        make_message(month, "TMIN", 0, f"20240{month}01") for month in range(3, 8)
    ]
    job.deliver(
        [
            make_message(1, "TMAX", 1, "20200101"),
            make_message(2, "TMAX", 2),
            *tmin_messages,
        ]
    ).run()

    latest_tmax = (
        job.deliver([make_message(9, "TMAX", None)]).run().filter("element = 'TMAX'")
    )

    assert tuples(latest_tmax) == [("A", "TMAX", date(2020, 1, 1), 1, 1)]


def test_late_message_merges_two_sessions(spark, tmp_path):
    job = FeedJobHarness(spark, tmp_path, "stream_reporting_sessions")
    sessions = job.deliver(
        [make_message(1, "TMAX", 1), make_message(2, "TMAX", 1, hours=96)]
    ).run()
    assert sessions.count() == 2

    merged = job.deliver(
        [make_message(3, None, None, hours=48), make_message(1, "TMAX", 1)]
    ).run()

    assert tuples(merged) == [("A", NOON, NOON + timedelta(hours=96), 3)]


def test_lateness_depends_on_message_id_order_not_file_order(spark, tmp_path):
    job = FeedJobHarness(spark, tmp_path, "stream_late_messages")
    first, second, third, fourth = (
        make_message(n, "TMAX", 1, hours=h) for n, h in enumerate([9, 5, 4, 3])
    )

    def after_noon(hours):
        return NOON + timedelta(hours=hours)

    assert tuples(job.deliver([second, third, fourth]).run()) == [
        (3, "A", after_noon(3), after_noon(5))
    ]
    assert tuples(job.deliver([first, fourth]).run()) == [
        (message_id, "A", after_noon(sent_hour), after_noon(9))
        for message_id, sent_hour in [(1, 5), (2, 4), (3, 3)]
    ]


def test_alert_requires_valid_reading_strictly_beyond_monthly_record(spark, tmp_path):
    folder = write_tables(
        tmp_path / "data", observations=readings("A", [100, 120], [-50, 0])
    )
    job = FeedJobHarness(
        spark,
        tmp_path,
        "stream_record_alerts",
        archive=f"{folder}/observations.parquet",
    )
    alerting = [
        make_message(1, "TMAX", 130),
        make_message(2, "TMAX", 121),
        make_message(3, "TMIN", -51),
    ]
    non_alerting = [
        make_message(4, "TMAX", 120),
        make_message(5, "TMAX", 999, "20250201"),
    ]
    non_alerting += [
        make_message(6, "TMAX", 999, flag="X"),
        make_message(7, "TMAX", 999, withdrawn=True),
    ]

    alerts = (
        job.deliver(alerting * 2 + non_alerting).run().drop("station_id", "obs_date")
    )

    assert tuples(alerts) == [
        (1, "TMAX", 13, 12),
        (2, "TMAX", 12.1, 12),
        (3, "TMIN", -5.1, -5),
    ]


def test_watermark_bounds_state_and_still_deduplicates_messages(spark, tmp_path):
    job = FeedJobHarness(spark, tmp_path, "stream_hourly_quality", horizon="1 day")
    old = make_message(1, "TMAX", 1)
    new = make_message(2, "TMAX", 1, hours=100)
    job.deliver([old, old, new]).run()

    query = job.deliver([old, new, make_message(3, "TMAX", 1, hours=99)]).start()
    query.awaitTermination()

    assert tuples(job.result().select("messages")) == [(1,)] * 3
    assert [state.numRowsTotal for state in query.lastProgress.stateOperators] == [2]


def test_csv_files_are_archived_exactly_once_across_restarts_and_crash(
    spark, tmp_path, awkward_dir
):
    lines = [line for *_, line in generate_edge_case_tables()["observation_lines"]]
    input_dir = tmp_path / "inbox"
    target = tmp_path / "archive"
    input_dir.mkdir()

    for part in range(3):
        (input_dir / f"{part}.csv.gz").write_bytes(
            gzip.compress("\n".join(lines[part::3]).encode())
        )
        start_archiving(
            watch_csv(spark, str(input_dir)), str(target)
        ).awaitTermination()
        if part == 1:
            # Simulate a crash after writing the batch but before committing it to the checkpoint.
            for commit_file in ("1", ".1.crc"):
                (target / "_checkpoint" / "commits" / commit_file).unlink(
                    missing_ok=True
                )

    archived = spark.read.parquet(str(target))
    assert_same_rows(
        archived, run_reference_query(awkward_dir, "ingest_csv_to_parquet")
    )


def test_records_are_scored_exactly_once_across_restarts(spark, tmp_path, awkward_dir):
    model = LinearModel(PREDICTORS, [0.1, 0.2, -0.3], -9.0)
    model_path = str(tmp_path / "model")
    model.save(spark, model_path)
    records = generate_edge_case_tables()["daily_weather"]
    input_dir = tmp_path / "inbox"
    target = tmp_path / "out"
    input_dir.mkdir()

    for part in range(2):
        pq.write_table(
            to_arrow_table(records[part::2], DAILY_WEATHER),
            input_dir / f"{part}.parquet",
        )
        stream_df = watch_parquet(spark, str(input_dir), DAILY_WEATHER)
        start_rainfall_scoring(stream_df, model_path, str(target)).awaitTermination()

    scored = spark.read.parquet(str(target))
    assert_same_rows(
        scored, predict(read_clean_records(spark, awkward_dir), model)[scored.columns]
    )


def test_uses_rocksdb_state_store_without_changing_session_config(spark, tmp_path):
    job = FeedJobHarness(spark, tmp_path, "stream_station_days")

    query = job.deliver([make_message(1, "TMAX", 1)]).start()
    query.awaitTermination()

    assert "rocksdbGetCount" in query.lastProgress.stateOperators[0].customMetrics
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
