"""Tests comparing multi-table loads with the per-table reference SQL applied to each run's input."""

from collections import Counter

import pytest

from tests.builders import (
    event,
    item,
    make_listing,
    order,
    make_order_with_prompt,
    refund,
    make_org_unit,
)
from tests.support import (
    to_multiset,
    collect_by_key,
    connect_duckdb,
    rows,
    run_reference_sql,
)
from trayline.facts.lines import LINES
from trayline.facts.orders import ORDERS
from trayline.facts.payments import PAYMENTS
from trayline.facts.upsells import OFFERS
from trayline.features.menu import weekly_item_share
from trayline.plans.events import load_event_warehouse, load_events
from trayline.plans.exports import DATASETS, export_training_sets, read_training_set
from trayline.plans.features import TRANSACTIONS, refresh_feature_tables
from trayline.plans.orders import (
    load_order_warehouse,
    load_orders,
    order_summary,
    validate_orders,
)
from trayline.plans.upsells import load_upsell_warehouse
from trayline.plans.watermarks import delta_spec, load_deltas
from trayline.quality.validation import IntegrityError
from trayline.reports.operations import kiosk_reliability
from trayline.reports.sales import location_sales
from trayline.reports.upsells import offer_conversion
from trayline.sources.bookkeeping import LOAD_WATERMARKS, get_watermark
from trayline.star import StarSchema

BEFORE_CUTOFF_FILTER = "right(bronze_folderpath, 13) < '2026/03/09/00'"
FIRST_RUN_FILTERS = {
    "order_docs": BEFORE_CUTOFF_FILTER,
    "device_events": BEFORE_CUTOFF_FILTER,
    "device_readings": "inserttime < '2026-03-09'",
    "weather_days": "apicalldate < '2026-03-09'",
}
SECOND_RUN_FILTERS = {
    feed: f"({condition}) IS NOT TRUE" for feed, condition in FIRST_RUN_FILTERS.items()
}


@pytest.fixture
def sample(data_dir):
    return str(data_dir / "sf0.01")


def get_expected_orders_after_two_runs(sample_dir):
    """Return each order as first loaded, with session timestamps filled in by either run."""
    expected_orders = {}
    for run_number, run_filters, cumulative_filters in (
        (1, FIRST_RUN_FILTERS, FIRST_RUN_FILTERS),
        (2, SECOND_RUN_FILTERS, {}),
    ):
        connection = connect_duckdb(sample_dir, **run_filters)
        child_tables = ("fact_order_lines", "fact_line_modifiers", "fact_payments")
        child_counts = [
            Counter(row[:2] for row in run_reference_sql(connection, table))
            for table in child_tables
        ]
        for (header,) in run_reference_sql(
            connection, "fact_orders", "SELECT stated FROM stated"
        ):
            key = header["locationid"], header["transactionheaderid"]
            extra_fields = {
                "run": run_number,
                "times": (None, None),
                "children": [counts[key] for counts in child_counts],
            }
            expected_orders.setdefault(key, header | extra_fields)

        session_times_sql = "SELECT locationid, ordersessionid, orderstarttime, sessionendtime FROM stated"
        times_by_session = {
            row[:2]: row[2:]
            for row in run_reference_sql(
                connect_duckdb(sample_dir, **cumulative_filters),
                "session_pages",
                session_times_sql,
            )
        }
        for header in expected_orders.values():
            session_times = times_by_session.get(
                (header["locationid"], header["ordersessionid"]), (None, None)
            )
            header["times"] = [
                old or new for old, new in zip(header["times"], session_times)
            ]
    return expected_orders


def test_order_load_matches_reference_sql_per_run_and_is_idempotent(
    spark, sample, warehouse, stored_files
):
    expected_orders = get_expected_orders_after_two_runs(sample)
    paid_order_keys = {
        (header["locationid"], header["orderid"])
        for header in expected_orders.values()
        if header["numberofpayments"]
    }
    refund_status_sql = "SELECT locationid, orderid, order_paymentstatus FROM stated"
    refund_statuses = {
        row[:2]: row[2]
        for row in run_reference_sql(
            connect_duckdb(sample), "refund_documents", refund_status_sql
        )
        if row[:2] in paid_order_keys
    }
    expected = []
    for key, header in expected_orders.items():
        status = refund_statuses.get(
            (header["locationid"], header["orderid"]), header["paymentstatus"]
        )
        values = (header["run"], header["dateid"], header["ordertotal"], status)
        expected.append((*key, *values, *header["times"], *header["children"]))
    assert to_multiset(
        load_order_warehouse(spark, sample, warehouse.folder).collect()
    ) == to_multiset(expected)

    files_before = stored_files()
    load_orders(spark, sample, warehouse.folder)
    assert stored_files() == files_before


def test_interrupted_order_load_resumes_from_stored_documents(
    spark, run, warehouse, stop_before
):
    initial_docs = [
        order("a", orderitems=[item("1")]),
        refund("r", of="b", kind="fullrefund"),
    ]
    stop_before(
        LINES.name,
        lambda: run(
            load_orders,
            order_docs=initial_docs,
            device_events=[event("Session/Started")],
        ),
    )

    updated_order = order(
        "a", "03/02/18", total="99", orderitems=[item("1"), item("2")], syscosmosts=300
    )
    late_events = [
        event("Session/Started", "16:00:00", hour="03/02/18"),
        event("Session/Closed", "18:00:00", hour="03/02/18"),
    ]
    run(
        load_orders,
        order_docs=[
            *initial_docs,
            updated_order,
            order("b", "03/02/18", syscosmosts=200),
        ],
        device_events=late_events,
    )

    columns = (
        "ordertotal",
        "paymentstatus",
        "hour(orderstarttime)",
        "hour(sessionendtime)",
        "line_count",
        "payment_count",
    )
    assert collect_by_key(
        order_summary(warehouse), "transactionheaderid", *columns
    ) == {
        "a": (10, "paid", 17, 18, 1, 1),
        "b": (10, "Fully refunded", None, None, 0, 1),
    }
    assert get_watermark(warehouse, PAYMENTS.name) == 200
    assert rows(run(location_sales), "order_count", "sales_total") == [(2, 20)]

    warehouse[LINES].append(
        warehouse[LINES].read().replace("a", "stray", "transactionheaderid")
    )
    with pytest.raises(IntegrityError, match="without a parent"):
        validate_orders(warehouse, warehouse[ORDERS].read())


def test_event_load_deduplicates_keys_across_runs(
    spark, sample, warehouse, stored_files
):
    event_key = "locationid, eventtoken, eventcategory, eventtype, eventinstant"
    keys_by_table = {
        "fact_events": event_key,
        "clickstream": event_key,
        "session_funnel": "locationid, eventtoken, deviceid",
        "abandoned_orders": "locationid, ordersessionid",
        "fact_checkins": "locationid, orderid",
        "order_failure_incidents": "locationid, incidentid, eventtoken",
        "device_state": "locationid, deviceid, lasteventtime",
        "device_telemetry": "locationid, deviceid, dateid",
    }
    expected = []
    for table, key in keys_by_table.items():
        first_run_keys, second_run_keys = (
            set(
                run_reference_sql(
                    connect_duckdb(sample, **filters),
                    table,
                    f"SELECT {key} FROM stated",
                )
            )
            for filters in (FIRST_RUN_FILTERS, SECOND_RUN_FILTERS)
        )
        first_run_counts, final_counts = Counter(
            row[0] for row in first_run_keys
        ), Counter(row[0] for row in first_run_keys | second_run_keys)
        expected += [
            (table, location, first_run_counts[location], count)
            for location, count in final_counts.items()
        ]
    assert to_multiset(
        load_event_warehouse(spark, sample, warehouse.folder).collect()
    ) == to_multiset(expected)

    files_before = stored_files()
    load_events(spark, sample, warehouse.folder)
    assert stored_files() == files_before

    reliability_df = kiosk_reliability(spark, sample, warehouse.folder)
    assert not any("device_readings" in path for path in reliability_df.inputFiles())
    assert to_multiset(reliability_df.collect()) == to_multiset(
        run_reference_sql(connect_duckdb(sample), "kiosk_reliability")
    )


def test_offer_report_includes_conversion_from_redelivered_order(run, stop_before):
    docs = [
        make_order_with_prompt("a", ["itm-1"], []),
        make_order_with_prompt("b", ["itm-1"], []),
        make_order_with_prompt("a", ["itm-1"], ["itm-1"], hour="03/02/18"),
    ]
    run(load_upsell_warehouse, order_docs=docs, before="2026/03/02/18")
    assert rows(run(offer_conversion), "times_offered", "times_selected") == [(2, 0)]
    stop_before(OFFERS.name, lambda: run(load_upsell_warehouse, order_docs=docs))
    run(load_upsell_warehouse, order_docs=docs)
    assert rows(run(offer_conversion), "times_offered", "times_selected") == [(2, 1)]


def test_feature_refresh_overwrites_only_latest_dates(spark, sample):
    date_columns = {"hourly_weather": "weatherdate"}
    date_columns |= {
        f"{kind}_features": "businessdate"
        for kind in ("transaction", "upsell", "impression", "interaction")
    }
    expected = []
    for table, column in date_columns.items():
        counts_sql = f"SELECT {column}, count(*) FROM stated GROUP BY ALL"
        first_run_counts, final_counts = (
            run_reference_sql(connect_duckdb(sample, **filters), table, counts_sql)
            for filters in (FIRST_RUN_FILTERS, {})
        )
        latest_date = max(day for day, _ in first_run_counts if day)
        expected += [
            (table, day, count, 1)
            for day, count in first_run_counts
            if not day or day < latest_date
        ]
        expected += [
            (table, day, count, 2)
            for day, count in final_counts
            if day and day >= latest_date
        ]
    assert to_multiset(refresh_feature_tables(spark, sample).collect()) == to_multiset(
        expected
    )


def test_incremental_refresh_populates_empty_table_and_deletes_stale_date(
    spark, make_feeds, warehouse
):
    def refresh(run_number, *days):
        docs = [
            order(day, orderdate=f"2026-03-{day}T17:00:00Z", orderitems=[item("1")])
            for day in days
        ]
        star = StarSchema(
            spark,
            make_feeds(order_docs=docs, org_feed=[make_org_unit()]).folder,
            warehouse.folder,
        )
        return collect_by_key(
            TRANSACTIONS.refresh(star, "incremental", run_number),
            "dd",
            "written_in_run",
        )

    assert refresh(1, "02", "03") == {2: 1, 3: 1}
    assert refresh(2, "01", "04") == {2: 1, 4: 2}


def test_export_manifest_counts_each_row_in_one_partition(spark, sample):
    sources = {
        "frequentcustomers": ("customer_profiles", "NULL", None),
        "location": ("location_statistics", "locationid", None),
        "master-items": ("master_items", "locationid", None),
        "data": ("transaction_features", "locationid", "businessdate"),
        "upsell-analysis": ("upsell_features", "locationid", "businessdate"),
        "modifier-interactions": ("interaction_features", "locationid", "businessdate"),
        "modifier-impressions": ("impression_features", "locationid", "businessdate"),
        "weather": ("hourly_weather", "locationid", "weatherdate"),
        "menu-entities": ("weekly_item_share", "locationid", "week_start"),
        "item-modifiergroup-modifier-mapping": (
            "modifier_affinity",
            "locationid",
            "week_start",
        ),
    }
    expected = []
    for dataset, (query_name, location_expr, date_column) in sources.items():
        week_expr, date_filter = (
            (f"right(strftime({date_column}, '%G%V'), 4)", f"{date_column} IS NOT NULL")
            if date_column
            else ("NULL", "true")
        )
        partition_counts_sql = f"""SELECT '{dataset}', organizationid, {location_expr}, {week_expr}, count(*) FROM stated
            WHERE organizationid IS NOT NULL AND {date_filter} GROUP BY ALL"""
        expected += run_reference_sql(
            connect_duckdb(sample), query_name, partition_counts_sql
        )
    assert to_multiset(export_training_sets(spark, sample).collect()) == to_multiset(
        expected
    )


def test_filtered_export_overwrites_only_matching_partitions(
    spark, make_feeds, warehouse
):
    def export(dataset, quantity, tenant=None, week=None):
        docs = [
            order(
                f"{location}{day}",
                locationid=location,
                businessdate=day,
                orderitems=[item("1", quantity=quantity)],
            )
            for location in ("loc-1", "loc-2")
            for day in ("2025-12-30", "2026-03-02")
        ]
        feeds = make_feeds(
            order_docs=docs, org_feed=[make_org_unit(), make_org_unit("loc-2")]
        )
        return dataset.export(
            StarSchema(spark, feeds.folder, warehouse.folder), tenant, week
        )

    lines_dataset, *_, customers_dataset = DATASETS
    export(lines_dataset, 1)
    assert (
        export(lines_dataset, 1).count()
        == spark.read.parquet(lines_dataset.folder(warehouse)).count()
        == 4
    )

    assert rows(
        export(lines_dataset, 2, "loc-2", "2601"), "locationid", "yyww", "itemquantity"
    ) == [("loc-2", "2601", 2)]
    revisions_df = (
        warehouse[lines_dataset.slices]
        .read()
        .selectExpr("location", "int(week) AS week", "revision")
    )
    assert rows(
        spark.read.parquet(lines_dataset.folder(warehouse)).join(
            revisions_df, revisions_df.columns
        ),
        "itemquantity",
    ) == [1, 1, 1, 2]
    assert rows(
        read_training_set(spark, warehouse.folder, lines_dataset.name, week="2601"),
        "itemquantity",
    ) == [1, 2]
    partition_df = spark.read.parquet(
        f"{lines_dataset.folder(warehouse)}/organization=org-1/location=loc-1/week=2610"
    )
    assert rows(partition_df, "locationid", "yyww", "kioskid", "paymentstatus") == [
        ("loc-1", "2610", "ksk-1", "paid")
    ]

    assert lines_dataset.export(
        StarSchema(spark, make_feeds().folder, warehouse.folder), "loc-1", None
    ).isEmpty()
    assert rows(warehouse[lines_dataset.slices].read(), "location") == [
        "loc-2",
        "loc-2",
    ]
    assert export(customers_dataset, 1, "loc-2").isEmpty()


def test_export_writes_one_file_per_partition_without_driver_file_listing(
    spark, make_feeds, warehouse, stored_files
):
    docs = [
        order(day, businessdate=day, orderitems=[item("1")])
        for day in ("2025-12-30", "2026-03-02")
    ]
    star = StarSchema(
        spark,
        make_feeds(order_docs=docs, org_feed=[make_org_unit()]).folder,
        warehouse.folder,
    )
    exported_df = DATASETS[0].export(star, None, None)
    assert rows(exported_df, "yyww") == ["2601", "2610"]
    assert (
        sum(path.is_file() and "training" in path.parts for path in stored_files()) == 2
    )
    assert not any("/training/" in path for path in exported_df.inputFiles())


def test_item_share_rerun_for_one_week_preserves_other_weeks(run):
    def make_orders(line_count):
        lines = [item(str(i), categoryId="cat-1") for i in range(line_count)]
        return [
            order(day, businessdate=day, orderitems=lines)
            for day in ("2026-03-01", "2026-03-02")
        ]

    dimension_feeds = {
        "org_feed": [make_org_unit()],
        "menu_feed": [make_listing("itm-1")],
    }
    run(weekly_item_share, order_docs=make_orders(1), **dimension_feeds)
    shares_df = run(
        weekly_item_share,
        week_of="2026-03-08",
        order_docs=make_orders(2),
        **dimension_feeds,
    )
    assert collect_by_key(shares_df, "string(week_start)", "loc_count") == {
        "2026-02-23": 1,
        "2026-03-02": 2,
    }


def test_watermark_advances_after_write_and_late_rows_are_counted(
    make_feeds, warehouse, stop_before
):
    def load(**versions):
        feeds = make_feeds(
            order_docs=[
                order(order_id, syscosmosts=version)
                for order_id, version in versions.items()
            ]
        )
        load_stats_df = load_deltas(warehouse, {"orders": feeds.order_docs})
        return rows(
            load_stats_df, "mark_before", "mark_after", "keys_inserted", "keys_missed"
        )

    stop_before(LOAD_WATERMARKS.name, lambda: load(a=1000))
    assert load(a=1000) == [(None, 1000, 0, 0)]
    assert load(a=1, late=400, close=401) == [(1000, 1000, 1, 1)]
    assert rows(warehouse[delta_spec("orders")].read(), "id") == ["a", "close"]
