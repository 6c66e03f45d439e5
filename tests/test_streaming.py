"""Tests for streaming jobs, including failure recovery, restarts and late-arriving data."""

import json
import random
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from decimal import Decimal
from functools import partial
from itertools import count
from pathlib import Path

import pytest

from tests.builders import event, item, order, reading
from tests.support import collect_by_key, rows, task_totals, write_feed, write_files
from trayline.facts.devices import HOURLY_PEAKS, RUNNING_PEAKS, read_hourly_peaks
from trayline.session import materialize
from trayline.sources import accumulated, bucketed
from trayline.sources.bucketed import BucketedTable
from trayline.sources.files import FileStore
from trayline.sources.warehouse import TableSpec
from trayline.staging.ingest import BAD_ORDER_FILES
from trayline.staging.orders import STAGING_TABLES
from trayline.streaming import loads, runner
from trayline.streaming.landed_files import follow_landed_files
from trayline.streaming.order_timings import (
    ORDER_TIMINGS,
    TIMING_PARTS,
    follow_order_timings,
    read_order_timings,
)
from trayline.streaming.runner import get_checkpoint_folder, read_inbox

ORDER_ID_COLUMN = "transactionheaderid"


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that writes rows to a new file in a feed's input directory and returns that directory."""
    file_counter = count()

    def write_input_file(feed, *records):
        temp_path = tmp_path / feed / ".incomplete"
        write_feed(feed, list(records), temp_path)
        temp_path.rename(temp_path.with_name(f"{next(file_counter)}.parquet"))
        return str(tmp_path / feed)

    return write_input_file


@pytest.fixture
def scratch(monkeypatch):
    """Track the temporary folders created during the test."""
    folders = []
    original_make_folder = FileStore.make_temporary_folder

    def make_tracked_folder(file_store, name):
        folder = original_make_folder(file_store, name)
        folders.append(Path(folder.removeprefix("file:")))
        return folder

    monkeypatch.setattr(FileStore, "make_temporary_folder", make_tracked_folder)
    return folders


def test_failed_order_batch_is_retried_without_duplicates(
    spark, deliver, warehouse, stop_before
):
    input_dir = deliver("order_docs", order("a", orderitems=[item("1"), item("2")]))
    stop_before(
        STAGING_TABLES["item"].name,
        lambda: loads.follow_order_entities(spark, input_dir, warehouse.folder),
    )
    deliver(
        "order_docs",
        order("a", "03/09/00", total="99"),
        order("old", "03/09/00", orderdate="2025-01-01T00:00:00Z"),
    )
    staged_df = loads.follow_order_entities(spark, input_dir, warehouse.folder)
    assert collect_by_key(
        staged_df, ORDER_ID_COLUMN, "headers", "payments", "order_items", "amount"
    ) == {"a": (1, 1, 2, 10), "old": (1, 1, 0, 10)}


def test_resumed_stream_skips_processed_files_and_drops_only_duplicates(
    spark, deliver, warehouse, tmp_path
):
    future_event = event("A/future", id="1", eventinstant="2099-01-01T00:00:00Z")
    input_dir = deliver(
        "device_events",
        future_event,
        event("A/resent", id="2"),
        event("A/unreadable", id="3", eventinstant=None),
    )
    loads.follow_distinct_events(spark, input_dir, warehouse.folder)

    # Corrupt the processed file, so rereading it would fail the stream.
    (tmp_path / "device_events/0.parquet").write_text("no longer Parquet")
    late_kwargs = {"hour": "03/16/00"}
    deliver(
        "device_events",
        event("A/resent", **late_kwargs),
        event("A/unreadable", eventinstant=None, **late_kwargs),
        event("A/late", id="4", **late_kwargs),
    )
    deduped_df = loads.follow_distinct_events(spark, input_dir, warehouse.folder)
    assert collect_by_key(deduped_df, "eventtype", "id") == {
        "future": "1",
        "resent": "2",
        "unreadable": "3",
        "late": "4",
    }


def test_hourly_peaks_handle_empty_input_and_late_readings(
    spark, deliver, warehouse, tmp_path
):
    input_dir = tmp_path / "device_readings"
    input_dir.mkdir()
    assert loads.follow_hourly_peaks(spark, str(input_dir), warehouse.folder).isEmpty()
    for batch in (
        [("40", "02 10:30"), ("1", "09 10:00")],
        [("40.0", "02 10:10"), ("9", "02 10:50"), ("1.5", "09 10:05")],
    ):
        deliver(
            "device_readings",
            *(
                reading("cpu", value, timestamp, locationid=None)
                for value, timestamp in batch
            ),
        )
        peaks = loads.follow_hourly_peaks(spark, str(input_dir), warehouse.folder)
    assert collect_by_key(
        peaks, "day(hour_start)", "peak_value", "minute(peak_time)"
    ) == {2: (40, 30), 9: (Decimal("1.5"), 5)}


def test_out_of_order_session_events_merge_into_one_row(spark, deliver, warehouse):
    for session_event in (
        event("Session/Closed", "17:02:00", device=None),
        event("Session/Started", "17:00:00", device=None),
    ):
        funnels = loads.follow_session_funnel(
            spark, deliver("device_events", session_event), warehouse.folder
        )
    assert rows(funnels, "starttocheckout", "totalordertime") == [(0, 120)]


def test_orders_and_events_join_regardless_of_arrival_order(spark, deliver, warehouse):
    def process_batch(orders, events):
        input_dirs = deliver("order_docs", *orders), deliver("device_events", *events)
        return collect_by_key(
            follow_order_timings(spark, *input_dirs, warehouse.folder),
            ORDER_ID_COLUMN,
            "ordertotal",
            "totalordertime",
        )

    early_events = [
        event("Session/Started", "17:00:30"),
        event("Session/Started", token="s-b"),
        event("Session/Closed", "17:00:05", "s-b"),
    ]
    assert process_batch([order("a")], early_events) == {"a": (10, None)}
    late_events = [
        event("Session/Started", "17:00:00"),
        event("Order/Closed", "17:01:00"),
    ]
    assert process_batch(
        [order("a", "03/09/00", total="99"), order("b", "03/09/00")], late_events
    ) == {"a": (10, 60), "b": (10, 5)}


@contextmanager
def running(spark, follow, *arguments):
    """Run a streaming job in the background until the block exits, yielding a polling helper and the job's future."""

    def wait_until(condition):
        deadline = time.monotonic() + 120
        while not condition():
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(follow, spark, *arguments, "1 second")
        try:
            yield wait_until, future
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()


def test_stream_with_trigger_interval_merges_until_stopped(spark, deliver, warehouse):
    def peak_equals(value):
        return lambda: warehouse[HOURLY_PEAKS].exists and rows(
            read_hourly_peaks(warehouse), "peak_value"
        ) == [value]

    input_dir = deliver("device_readings", reading("cpu", "1", "02 10:00"))
    with running(spark, loads.follow_hourly_peaks, input_dir, warehouse.folder) as (
        wait_until,
        future,
    ):
        wait_until(peak_equals(1))
        deliver("device_readings", reading("cpu", "2", "02 10:01"))
        wait_until(peak_equals(2))
    assert rows(future.result(), "peak_value") == [2]


def test_stream_join_completes_order_timings_before_final_merge(
    spark, deliver, warehouse
):
    def total_time_equals(seconds):
        tables_exist = (
            warehouse[ORDER_TIMINGS].exists and warehouse[TIMING_PARTS].exists
        )
        return tables_exist and rows(
            read_order_timings(warehouse), "totalordertime"
        ) == [seconds]

    input_dirs = deliver("order_docs", order("a")), deliver(
        "device_events", event("Session/Started")
    )
    with running(spark, follow_order_timings, *input_dirs, warehouse.folder) as (
        wait_until,
        future,
    ):
        wait_until(partial(total_time_equals, None))
        deliver("device_events", event("Session/Closed", "17:00:40"))
        wait_until(partial(total_time_equals, 40))
        assert rows(warehouse[ORDER_TIMINGS].read(), "totalordertime") == [None]
    future.result()
    assert rows(warehouse[ORDER_TIMINGS].read(), "totalordertime") == [40]


def test_events_outside_join_window_still_complete_order_timings(
    spark, deliver, warehouse
):
    def process_batch(orders, events):
        time.sleep(2)
        input_dirs = deliver("order_docs", *orders), deliver("device_events", *events)
        return follow_order_timings(
            spark, *input_dirs, warehouse.folder, state_seconds=1
        )

    def make_session_events(token, end_time):
        return [
            event("Session/Started", token=token),
            event("Session/Closed", end_time, token),
        ]

    process_batch([order("a")], make_session_events("s-b", "17:00:05"))
    assert collect_by_key(
        process_batch([order("b")], make_session_events("s-a", "17:00:09")),
        ORDER_ID_COLUMN,
        "totalordertime",
    ) == {"a": 9, "b": 5}


@pytest.mark.parametrize(
    "state_seconds, checked_last", [(3600, ["3"]), (1, ["1", "3"])]
)
def test_duplicate_is_checked_against_table_only_after_state_expires(
    spark, deliver, warehouse, monkeypatch, state_seconds, checked_last
):
    checked_batches = []
    original_insert_first = BucketedTable.insert_first

    def spy_insert_first(table, deliveries, precedence):
        checked_batches.append(rows(deliveries, "eventtype"))
        original_insert_first(table, deliveries, precedence)

    monkeypatch.setattr(BucketedTable, "insert_first", spy_insert_first)
    for event_types in ("1", "2", "2", "13"):
        time.sleep(3 * (state_seconds == 1))
        input_dir = deliver(
            "device_events", *(event(f"A/{event_type}") for event_type in event_types)
        )
        deduped_df = loads.follow_distinct_events(
            spark, input_dir, warehouse.folder, state_seconds=state_seconds
        )
    assert checked_batches == [["1"], ["2"], checked_last]
    assert rows(deduped_df, "eventtype") == ["1", "2", "3"]


def test_hot_key_duplicates_are_not_shuffled_to_state_store(
    spark, deliver, warehouse, tmp_path
):
    input_dir = deliver(
        "device_events", *[event("A/stuck", id="1")] * 5000, event("A/other", id="2")
    )
    with task_totals(spark, tmp_path / "log") as metrics:
        deduped_df = loads.follow_distinct_events(spark, input_dir, warehouse.folder)
    assert rows(deduped_df, "id") == ["1", "2"] and metrics["shuffled_rows"] < 20


def test_event_payloads_are_shuffled_only_once(spark, deliver, warehouse, tmp_path):
    payloads = [random.Random(seed).randbytes(2000).hex() for seed in range(300)]
    input_dir = deliver(
        "device_events",
        *(event(f"A/{i}", summary=payload) for i, payload in enumerate(payloads)),
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with task_totals(spark, tmp_path / "log") as metrics:
            deduped_df = loads.follow_distinct_events(
                spark, input_dir, warehouse.folder
            )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert deduped_df.count() == len(payloads) and metrics[
        "shuffled_bytes"
    ] < 1.5 * sum(map(len, payloads))


def test_stream_compacts_small_files_in_bucketed_table(
    spark, deliver, warehouse, monkeypatch
):
    monkeypatch.setattr(bucketed, "MOST_SMALL_FILES_PER_BUCKET", 2)
    for start in (0, 20, 40):
        input_dir = deliver(
            "device_events",
            *(event(f"A/{event_type}") for event_type in range(start, start + 40)),
        )
        deduped_df = loads.follow_distinct_events(spark, input_dir, warehouse.folder)
    assert (
        rows(deduped_df, "int(eventtype)") == list(range(80))
        and len(deduped_df.inputFiles()) == 3
    )


def test_batch_writes_only_changed_peaks_and_state_stays_bounded(
    spark, deliver, warehouse, monkeypatch
):
    def process_batch(*readings):
        time.sleep(1)
        peaks = loads.follow_hourly_peaks(
            spark, deliver("device_readings", *readings), warehouse.folder, None, 1
        )
        return rows(peaks, "peak_value")

    monkeypatch.setattr(accumulated, "BATCHES_PER_FOLD", 2)
    process_batch(
        *(reading("cpu", "1", "02 10:00", deviceid=f"ksk-{i}") for i in range(50))
    )
    initial_files = warehouse[HOURLY_PEAKS].read().inputFiles()
    assert process_batch(reading("cpu", "7", "02 10:30")) == [1] * 49 + [7]
    assert (
        warehouse[HOURLY_PEAKS].read().inputFiles() == initial_files
        and warehouse[RUNNING_PEAKS.parts].read().count() == 1
    )
    assert process_batch(reading("cpu", "3", "02 10:40")) == [1] * 49 + [7]
    assert warehouse[RUNNING_PEAKS.parts].read().isEmpty()
    assert (
        spark.read.format("statestore")
        .load(get_checkpoint_folder(warehouse, HOURLY_PEAKS))
        .count()
        <= 2
    )


def test_long_running_stream_cleans_up_temp_folders_and_bounds_file_count(
    spark, deliver, warehouse, scratch
):
    def write_batch(target_warehouse, batch_df, batch_id):
        assert sum(folder.exists() for folder in scratch) == 1
        target_warehouse[table_spec].append(
            batch_df if batch_id % 10 else materialize(batch_df)
        )

    for value in range(100):
        input_dir = deliver("device_readings", reading("cpu", str(value), "02 10:00"))
    table_spec = TableSpec("readings")
    readings = read_inbox(spark, "device_readings", input_dir, max_batch_bytes=1)
    runner.run_stream(
        readings.select("readingvalue"), warehouse, table_spec, write_batch
    )
    assert len(scratch) == 100 and len(warehouse[table_spec].read().inputFiles()) <= 16
    assert rows(warehouse[table_spec].read(), "int(readingvalue)") == list(range(100))


def test_restarted_file_stream_stages_exactly_once_and_cleans_up_temp_folders(
    spark, tmp_path, warehouse, stop_before, scratch
):
    def make_json(doc_id, doc_type="order-placed", **fields):
        return json.dumps({"id": doc_id, "type": doc_type, **fields})

    # The truncated, empty and unreadable files are synthetic test data.
    orders_dir = tmp_path / "orders/raw/2026/03/16"
    events_dir = tmp_path / "events/raw/2026/03/16"
    write_files(
        orders_dir,
        {
            "01/m.json": make_json("a", items=[{}, {}]),
            "01/cut.json": "{",
            "01/empty.json": "",
        },
    )
    write_files(
        orders_dir,
        {
            "01/note.json": make_json("b", "order-status"),
            "09/again.json": make_json("a"),
        },
    )
    write_files(
        events_dir,
        {
            "01/tap.json": make_json(
                "1", application="NGE", module="kiosk", location="loc-1"
            )
        },
    )
    run_file_stream = partial(
        follow_landed_files, spark, str(tmp_path), warehouse.folder
    )
    stop_before(STAGING_TABLES["item"].name, run_file_stream)

    write_files(
        orders_dir,
        {
            "01/before.json": make_json("a"),
            "01/refund.json": make_json("a", "order-refund-amount"),
        },
    )
    write_files(orders_dir, {"01/z.json": make_json("b")})
    write_files(events_dir, {"02/x.json": b"\xff"})
    assert collect_by_key(
        run_file_stream(),
        "substring_index(file_path, '/', -1)",
        "outcome",
        "target",
        "staged_rows",
    ) == {
        "m.json": ("staged", "order", 4),
        "z.json": ("staged", "order", 2),
        "refund.json": ("staged", "refund", 1),
        "tap.json": ("staged", "kiosk", 1),
        "note.json": ("ignored", None, 0),
        **dict.fromkeys(["again.json", "before.json"], ("duplicate", "order", 0)),
        **dict.fromkeys(["cut.json", "empty.json", "x.json"], ("bad", None, 0)),
    }
    assert rows(warehouse[BAD_ORDER_FILES].read(), "body") == ["", "{"]
    assert scratch and not any(folder.exists() for folder in scratch)


def test_file_stream_starts_on_empty_folder(spark, tmp_path, warehouse):
    assert follow_landed_files(
        spark, str(tmp_path / "nothing yet"), warehouse.folder
    ).isEmpty()
