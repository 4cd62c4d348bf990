"""Tests for streaming job restarts, failures and state. Subscribers and messages are synthetic."""

import json
from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from offerlake.plans.gold import run_daily_gold
from offerlake.plans.profiles import ProfileTable
from offerlake.plans.vouchers import append_voucher_log
from offerlake.sources.increments import open_voucher_log
from offerlake.sources.lake import append_rows, copy_tables, read_table, table_path
from offerlake.streaming import (
    controls_sql,
    dashboards_sql,
    monitors_sql,
    voucher_service_sql,
)
from offerlake.streaming.controls import (
    FrequencyCap,
    GeofenceEntries,
    EventDeduplicator,
)
from offerlake.streaming.dashboards import HourlyVouchers, LiveTopDomains
from offerlake.streaming.job import TableReplaySource
from offerlake.streaming.live import follow_events
from offerlake.streaming.monitors import LiveSessions, TrafficWindows
from offerlake.streaming.voucher_service import VoucherService, serve_vouchers
from offerlake.targeting.inputs import read_rulebook
from tests.support import (
    assert_matches_sql,
    at,
    run_sql,
    to_sorted_tuples,
    write_tables,
)

EVENT_SOURCE = ("dpi_events", "received_at")


def voucher_service(spark, tables, folder):
    return VoucherService(
        spark, read_rulebook(spark, tables), ProfileTable(spark, tables), folder
    )


def geofence(spark, tables, folder):
    return GeofenceEntries(spark, read_table(spark, tables, "ads_config"), folder)


def plain(job_cls):
    return lambda spark, tables, folder: job_cls(spark, folder)


# Job name -> (job factory, source table, ordering column, SQL for the expected result).
JOBS = {
    "service": (
        voucher_service,
        "dpi_messages",
        "message_id",
        voucher_service_sql.STREAM_VOUCHERS,
    ),
    "resends": (
        plain(EventDeduplicator),
        *EVENT_SOURCE,
        controls_sql.STREAM_DROP_RESENT_EVENTS,
    ),
    "cap": (
        plain(FrequencyCap),
        "log_voucher",
        "created_at",
        controls_sql.STREAM_FREQUENCY_CAP,
    ),
    "geofence": (geofence, *EVENT_SOURCE, controls_sql.STREAM_GEOFENCE_ENTRIES),
    "hourly": (
        plain(HourlyVouchers),
        "log_voucher",
        "id",
        dashboards_sql.STREAM_VOUCHER_DASHBOARD,
    ),
    "ranking": (
        plain(LiveTopDomains),
        "log_voucher",
        "id",
        dashboards_sql.STREAM_TOP_DOMAINS,
    ),
    "windows": (
        plain(TrafficWindows),
        *EVENT_SOURCE,
        monitors_sql.STREAM_TRAFFIC_WINDOWS,
    ),
    "sessions": (
        plain(LiveSessions),
        *EVENT_SOURCE,
        monitors_sql.STREAM_BROWSING_SESSIONS,
    ),
}


def create_table(spark, folder, name, rows):
    return read_table(spark, write_tables(folder / "tables", **{name: rows}), name)


def run_single_row_batches(job, df, id_col):
    """Restart the job for each row and yield its output. IDs must be consecutive from 0."""
    source = TableReplaySource(df, job.folder)
    for row_id in range(df.count()):
        source.deliver(col(id_col) == row_id)
        job.run(source.stream())
        yield job.read()


def crash_after_batch(job, failing_batch_id):
    """Make the job fail after writing the given batch but before committing its checkpoint."""
    original_write_batch = job.write_batch

    def write_then_crash(batch_df, batch_id):
        original_write_batch(batch_df, batch_id)
        if batch_id == failing_batch_id:
            raise OSError("power cut")

    job.write_batch = write_then_crash


@pytest.mark.parametrize("name", JOBS)
def test_job_recovers_from_crash_and_processes_new_rows(spark, awkward, tmp_path, name):
    build_job, source_table, order_col, expected_sql = JOBS[name]
    source_df = read_table(spark, awkward, source_table)
    order_values = to_sorted_tuples(source_df, order_col)
    initial_df = source_df.filter(
        col(order_col) < order_values[len(order_values) * 4 // 5][0]
    )
    failing_job = build_job(spark, awkward, str(tmp_path))
    crash_after_batch(failing_job, 1)
    with pytest.raises(StreamingQueryException, match="power cut"):
        failing_job.replay(initial_df, order_col, increments=2)
    result_df = build_job(spark, awkward, str(tmp_path)).replay(
        source_df, order_col, increments=1
    )
    assert_matches_sql(
        result_df.select(*run_sql(expected_sql, awkward).column_names),
        expected_sql,
        awkward,
    )


@pytest.mark.parametrize(
    "name, table", [("service", "log_voucher"), ("resends", "dpi_events")]
)
def test_retried_batch_exposes_no_new_files_downstream(
    spark, awkward, tmp_path, name, table
):
    build_job, source_table, order_col, _ = JOBS[name]
    files_per_run = []
    for _ in range(2):
        job = build_job(spark, awkward, str(tmp_path))
        crash_after_batch(job, 0)
        with pytest.raises(StreamingQueryException, match="power cut"):
            job.replay(
                read_table(spark, awkward, source_table), order_col, increments=1
            )
        files_per_run.append(set(read_table(spark, str(tmp_path), table).inputFiles()))
    assert files_per_run[0] == files_per_run[1] != set()


def test_database_mirror_receives_each_voucher_exactly_once(
    spark, awkward, database, tmp_path
):
    def build_service():
        rules = read_rulebook(spark, awkward)
        profiles = ProfileTable(spark, awkward)
        return VoucherService(spark, rules, profiles, str(tmp_path), mirror=database)

    messages_df = read_table(spark, awkward, "dpi_messages")
    failing_service = build_service()
    crash_after_batch(failing_service, 0)
    with pytest.raises(StreamingQueryException, match="power cut"):
        failing_service.replay(messages_df, "message_id", increments=2)
    build_service().replay(messages_df, "message_id", increments=2)
    mirrored_df = open_voucher_log(spark, database.url)
    assert_matches_sql(mirrored_df, voucher_service_sql.STREAM_VOUCHERS, awkward)


def test_follow_events_processes_only_new_files(spark, awkward, tmp_path):
    copy_tables(spark, awkward, str(tmp_path), "ads_config")
    events_df = read_table(spark, awkward, "dpi_events")
    is_early = col("received_at") < at(15, hours=1)
    for predicate in (is_early, ~is_early):
        append_rows(
            events_df.filter(predicate), table_path(str(tmp_path), "dpi_events")
        )
        entries_df = follow_events(
            spark, "geofences", str(tmp_path), str(tmp_path / "view")
        )
    assert_matches_sql(entries_df, controls_sql.STREAM_GEOFENCE_ENTRIES, awkward)


def test_service_quarantines_invalid_input_and_keeps_campaign_snapshot(spark, tmp_path):
    def to_payload(msisdn, latitude):
        return json.dumps({"msisdn": msisdn, "latitude": latitude, "longitude": 0})

    payloads = [
        to_payload("01", 0),
        "{cut",
        to_payload("01", "N/A"),
        to_payload("02", ""),
        to_payload("01", 0),
    ]
    tables = {
        "dpi_messages": [
            {"message_id": n, "received_at": at(), "payload": payload}
            for n, payload in enumerate(payloads)
        ],
        "crm_data": [{"msisdn": "01", "age": 30}, {"msisdn": "02"}],
    }
    campaign = {"store_id": 7, "min_age": 18, "max_age": 60}
    folder = write_tables(tmp_path / "tables", **tables, ads_config=[campaign])
    service = voucher_service(spark, folder, str(tmp_path))
    assert (tmp_path / "log_voucher.parquet").exists()
    write_tables(
        tmp_path / "tables", **tables, ads_config=[{**campaign, "store_id": 1}]
    )

    log_df = service.replay(
        read_table(spark, folder, "dpi_messages"), "message_id", increments=2
    )
    assert to_sorted_tuples(log_df, "id", "store_id") == [(0, 7), (4, 7)]
    assert to_sorted_tuples(
        service.quarantine.history(), "event_id", "reason", "payload", "latitude"
    ) == [
        (1, "bad_json", "{cut", None),
        (2, "unreadable_coordinate", None, "N/A"),
    ]


def test_duplicates_extend_deduplication_window_and_old_state_expires(spark, tmp_path):
    delay_seconds = [0, 3600, 7200, 10_801, 100_000]
    rows = [
        {"event_id": n, "event_time": at(), "received_at": at(seconds=delay)}
        for n, delay in enumerate(delay_seconds)
    ]
    job = EventDeduplicator(spark, str(tmp_path))
    *_, deduped_df = run_single_row_batches(
        job, create_table(spark, tmp_path, "dpi_events", rows), "event_id"
    )
    assert to_sorted_tuples(deduped_df, "event_id") == [(0,), (3,), (4,)]
    last_event_window_count = 2
    state_df = spark.read.format("statestore").load(str(tmp_path / "progress"))
    assert state_df.count() == last_event_window_count


def test_blocked_vouchers_do_not_extend_cooldown(spark, tmp_path):
    vouchers = [("01", 0), ("01", 23), ("01", 24), ("02", 48)]
    rows = [
        {"id": n, "msisdn": msisdn, "store_id": 1, "created_at": at(hours=hours)}
        for n, (msisdn, hours) in enumerate(vouchers)
    ]
    job = FrequencyCap(spark, str(tmp_path))
    *_, decisions_df = run_single_row_batches(
        job, create_table(spark, tmp_path, "log_voucher", rows), "id"
    )
    assert to_sorted_tuples(decisions_df, "id", "blocked_by") == [
        (0, None),
        (1, 0),
        (2, None),
        (3, None),
    ]
    assert to_sorted_tuples(job.blocking.left_by(3), "id") == [(3,)]


def test_geofence_reentry_requires_exit(spark, tmp_path):
    positions = [("01", "0"), ("01", "N/A"), ("01", "0.001"), ("01", "5"), ("01", "0")]
    folder = write_tables(
        tmp_path / "tables",
        dpi_events=[
            {
                "event_id": n,
                "msisdn": msisdn,
                "latitude": lat,
                "longitude": "0",
                "received_at": at(),
            }
            for n, (msisdn, lat) in enumerate(positions)
        ],
        ads_config=[{"store_id": 1, "latitude": 0, "longitude": 0, "target_radius": 1}],
    )
    job = geofence(spark, folder, str(tmp_path))
    *_, entries_df = run_single_row_batches(
        job, read_table(spark, folder, "dpi_events"), "event_id"
    )
    assert to_sorted_tuples(entries_df, "event_id") == [(0,), (4,)]


def create_late_events(spark, folder, minute_offsets):
    """Create events for one subscriber from (event time, arrival time) offsets in minutes."""
    rows = [
        {
            "event_id": n,
            "msisdn": "01",
            "event_time": at(minutes=a),
            "received_at": at(minutes=b),
        }
        for n, (a, b) in enumerate(minute_offsets)
    ]
    return create_table(spark, folder, "dpi_events", rows)


def test_late_event_merges_two_sessions(spark, tmp_path):
    events_df = create_late_events(
        spark, tmp_path, [(0, 0), (60, 149), (1, 150), (30, 150), (900, 900)]
    )
    job = LiveSessions(spark, str(tmp_path))
    session_sizes_per_batch = [
        [count for _, count in to_sorted_tuples(sessions_df, "session_start", "events")]
        for sessions_df in run_single_row_batches(job, events_df, "event_id")
    ]
    assert session_sizes_per_batch == [[1], [1, 1], [1, 1], [3], [3, 1]]
    assert to_sorted_tuples(job.closed.history(), "events") == [(3,)]
    assert to_sorted_tuples(job.set_aside.read(), "event_id") == [(2,)]


@pytest.mark.parametrize("view", [EventDeduplicator, TrafficWindows])
def test_events_beyond_out_of_order_tolerance_are_quarantined(spark, tmp_path, view):
    job = view(spark, str(tmp_path), timedelta(hours=8))
    events_df = create_late_events(
        spark, tmp_path, [(9000, 9000), (8520, 8520), (8519, 8519)]
    )
    *_, result_df = run_single_row_batches(job, events_df, "event_id")
    assert result_df.count() == (2 if view is EventDeduplicator else 8)
    assert to_sorted_tuples(job.set_aside.read(), "event_id", "reason") == [
        (2, "out_of_order")
    ]


def test_event_filter_scans_in_order_batch_once(spark, tmp_path):
    event_filter = EventDeduplicator(spark, str(tmp_path)).set_aside
    events_df = create_late_events(spark, tmp_path, [(0, 0), (1, 1), (2, 2)])
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    event_filter.write_batch(events_df.filter("event_id = 0"), 0)
    event_filter.write_batch(
        events_df.filter("event_id > 0").mapInArrow(count_rows, events_df.schema), 1
    )
    assert rows_read.value == 2
    assert to_sorted_tuples(event_filter.admitted.history(), "event_id") == [
        (0,),
        (1,),
        (2,),
    ]
    assert to_sorted_tuples(event_filter.newest.left_by(1)) == [(at(minutes=2),)]


def test_only_accepted_events_advance_arrival_watermark(spark, tmp_path):
    rows = [
        {"event_id": 0, "event_time": at(hours=1), "received_at": at(hours=1)},
        {"event_id": 1, "received_at": at(hours=9)},
        {"event_id": 2, "event_time": at()},
        *[{"event_id": 3, "event_time": at(), "received_at": at(minutes=50)}] * 2,
        *[{"event_id": 4, "event_time": at(), "received_at": at(minutes=49)}] * 2,
    ]
    events_df = create_table(spark, tmp_path, "dpi_events", rows)
    event_filter = TrafficWindows(spark, str(tmp_path)).set_aside
    for batch_id, event_ids in enumerate([[], [0], [1], [2], [], [3, 4]]):
        event_filter.write_batch(
            events_df.filter(col("event_id").isin(event_ids)), batch_id
        )
    assert to_sorted_tuples(event_filter.admitted.history(), "event_id") == [
        (0,),
        (2,),
        (3,),
        (3,),
    ]
    expected_rejected = [
        (1, "missing_event_time"),
        (4, "out_of_order"),
        (4, "out_of_order"),
    ]
    assert (
        to_sorted_tuples(event_filter.read(), "event_id", "reason") == expected_rejected
    )
    assert to_sorted_tuples(event_filter.newest.left_by(5)) == [(at(hours=1),)]


def test_event_filter_completes_partially_written_batch_on_retry(spark, tmp_path):
    def fail_write(df, version):
        raise OSError("power cut")

    events_df = create_late_events(spark, tmp_path, [(0, 0), (0, 500)])
    failing_filter = TrafficWindows(spark, str(tmp_path)).set_aside
    failing_filter.refused.write = fail_write
    with pytest.raises(OSError, match="power cut"):
        failing_filter.write_batch(events_df, 0)
    event_filter = TrafficWindows(spark, str(tmp_path)).set_aside
    event_filter.write_batch(events_df, 0)
    assert to_sorted_tuples(event_filter.admitted.history(), "event_id") == [(0,)]
    assert to_sorted_tuples(event_filter.read(), "event_id") == [(1,)]
    assert to_sorted_tuples(event_filter.newest.left_by(0)) == [(at(),)]


@pytest.fixture
def one_store(tmp_path):
    """Write six messages and two events, all voucher-eligible, and a log with IDs 2 and 9."""
    visit = {"msisdn": "01", "latitude": "0", "longitude": "0", "domain": "a.example"}
    base_record = {"received_at": at(), "payload": json.dumps(visit), **visit}
    return write_tables(
        tmp_path / "tables",
        dpi_messages=[{"message_id": n, **base_record} for n in (1, 2, 3, 10, 11, 50)],
        dpi_events=[{"event_id": n, **base_record} for n in (1, 2)],
        log_voucher=[
            {"id": n, "domain": "a.example", "created_at": at()} for n in (2, 9)
        ],
        crm_data=[{"msisdn": "01", "age": 30}],
        ads_config=[{"store_id": 7, "min_age": 18, "max_age": 60}],
    )


def test_existing_streaming_and_batch_vouchers_share_log_with_unique_ids(
    spark, one_store, tmp_path
):
    lake_dir = str(tmp_path / "lake")
    messages_df = read_table(spark, one_store, "dpi_messages")
    copy_tables(spark, one_store, lake_dir, "log_voucher")
    initial_df = messages_df.filter("message_id < 4")
    voucher_service(spark, one_store, lake_dir).replay(initial_df, "message_id", 1)
    assert to_sorted_tuples(append_voucher_log(spark, one_store, lake_dir), "id") == [
        (11,),
        (12,),
    ]
    service = voucher_service(spark, one_store, lake_dir)
    log_df = service.replay(messages_df, "message_id", 1)
    assert to_sorted_tuples(log_df, "id") == [
        (id,) for id in (1, 2, 3, 9, 10, 11, 12, 50, 51, 52)
    ]
    voucher_id_by_message = dict(
        to_sorted_tuples(service.read_with_origin(), "message_id", "id")
    )
    assert voucher_id_by_message == {1: 1, 2: 10, 3: 3, 10: 51, 11: 52, 50: 50}
    assert spark.read.parquet(service.log.path).count() == 10
    gold_df = run_daily_gold(spark, service.log.path, lake_dir, date(2024, 1, 1))
    assert to_sorted_tuples(gold_df, "access_count") == [(10,)]


def test_backlog_is_processed_in_multiple_micro_batches(spark, one_store, tmp_path):
    topic_dir = str(tmp_path / "topic")
    service_dir = tmp_path / "service"
    append_rows(read_table(spark, one_store, "dpi_messages").repartition(3), topic_dir)
    serve_vouchers(spark, topic_dir, one_store, str(service_dir), batch_messages=2)
    assert len(list((service_dir / "progress" / "commits").glob("[0-9]"))) == 3
    assert read_table(spark, str(service_dir), "log_voucher").count() == 6


def test_frequency_cap_keeps_spark_job_count_low_for_hot_key(
    spark, large_scale, tmp_path
):
    rows = [
        {"id": n, "msisdn": "01", "store_id": 1, "created_at": at(hours=10 * n)}
        for n in range(3000)
    ]
    job = FrequencyCap(spark, str(tmp_path))
    spark.sparkContext.setJobGroup(str(tmp_path), "frequency cap")
    job.write_batch(create_table(spark, tmp_path, "log_voucher", rows), 0)
    assert (
        len(spark.sparkContext.statusTracker().getJobIdsForGroup(str(tmp_path))) < 200
    )
    assert to_sorted_tuples(job.read().filter("delivered"), "id") == [
        (n,) for n in range(0, 3000, 3)
    ]


def test_clock_skew_does_not_mark_valid_events_as_late(spark, tmp_path):
    events_df = create_late_events(
        spark, tmp_path, [(0, 0), (240, 120), (9999, 120), (0, 120)]
    )
    job = TrafficWindows(spark, str(tmp_path))
    *_, windows_df = run_single_row_batches(job, events_df, "event_id")
    assert (
        to_sorted_tuples(windows_df, "events", "subscribers")
        == [(1, 1)] * 4 + [(2, 1)] * 4
    )
    assert to_sorted_tuples(job.set_aside.read(), "event_id") == [(2,)]
