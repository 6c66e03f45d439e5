"""Tests for incremental loads with late-arriving, duplicate and out-of-order input."""

from tests.builders import (
    make_survey_response,
    event,
    impression,
    item,
    make_listing,
    option,
    order,
    make_config_doc,
    make_survey_sent_event,
    make_org_unit,
)
from tests.support import (
    to_multiset,
    collect_by_key,
    connect_duckdb,
    rows,
    run_reference_sql,
)
from trayline.dimensions.menu import MENU_ITEMS
from trayline.facts.clicks import CLICKS
from trayline.facts.lines import LINES
from trayline.facts.modifiers import IMPRESSIONS, INTERACTIONS
from trayline.facts.orders import ORDERS
from trayline.plans.events import load_events
from trayline.plans.orders import complete_order_facts, load_orders
from trayline.plans.surveys import (
    AWAITING_SURVEY,
    load_survey_warehouse,
    load_surveys,
    read_stored_surveys,
)
from trayline.plans.upsells import load_upsell_warehouse
from trayline.sources.bookkeeping import get_watermark
from trayline.sources.warehouse import Warehouse
from trayline.staging.events import IS_KIOSK_EVENT

NEXT_HOUR, SPLIT = "03/02/18", "2026/03/02/18"
BEFORE_CUTOFF_FILTER = "right(bronze_folderpath, 13) < '2026/03/09/00'"


def test_clicks_join_to_orders_before_since_cutoff(run, warehouse):
    click = event("insight/tap", hour=NEXT_HOUR, payload={"view": "Menu"})
    docs = [
        order("a", ordertype="dine"),
        order("0", kiosksessionid="s-a", ordertype="moved away"),
        order("0", NEXT_HOUR),
    ]
    run(
        load_events,
        since=SPLIT,
        order_docs=docs,
        device_events=[click],
        org_feed=[make_org_unit()],
    )
    assert rows(warehouse[CLICKS].read(), "ordertypeid") == ["dine"]


def test_incremental_upsell_loads_match_full_load(
    spark, make_feeds, warehouse, stop_before
):
    def make_order_version(order_id, hour, position, actions, **fields):
        upsell_info = {
            "modifierImpressions": [impression(("m", position, True))],
            "modifierInteractions": actions,
        }
        return order(
            order_id,
            hour,
            upsellinformation=upsell_info,
            orderitems=[item("1", options=[option("m")])],
            **fields,
        )

    add_actions = [
        {
            "itemId": "itm-1",
            "modifierId": "m",
            "modifierGroupId": "grp-1",
            "action": "added",
        }
    ]
    docs = [
        make_order_version("a", "03/02/17", 1, []),
        make_order_version("a", NEXT_HOUR, 2, add_actions),
    ]
    docs += [
        make_order_version("b", "03/02/17", 1, []),
        make_order_version("b", NEXT_HOUR, 2, add_actions, syscosmosts=1),
    ]
    source = make_feeds(order_docs=docs).folder
    full_load_warehouse = Warehouse(spark)
    load_upsell_warehouse(spark, source, warehouse.folder, before=SPLIT)
    stop_before(
        INTERACTIONS.name,
        lambda: load_upsell_warehouse(spark, source, warehouse.folder),
    )
    for target in (warehouse, full_load_warehouse):
        load_upsell_warehouse(spark, source, target.folder)
    assert collect_by_key(
        warehouse[INTERACTIONS].read(), "transactionheaderid", "sourceid"
    ) == {"a": 5, "b": 6}
    assert collect_by_key(
        warehouse[IMPRESSIONS].read(), "transactionheaderid", "shown_position"
    ) == {"a": 2, "b": 1}
    for spec in (IMPRESSIONS, INTERACTIONS):
        assert rows(warehouse[spec].read()) == rows(full_load_warehouse[spec].read())


def test_late_events_backfill_stored_orders_until_finalized(
    run, warehouse, stop_before
):
    def make_ab_assignment(ab_test_id, token, hour="03/02/17"):
        return event(
            "ABTest/Assigned", token=token, hour=hour, payload={"abTestId": ab_test_id}
        )

    dine_in_fields = {
        "orderitems": [item("1", upsellSource={"upsellPromptItemId": ""})],
        "ordertype": "dine",
    }
    # The customer name is synthetic test data.
    docs = [
        order("open", orderidentity={"name": "Kit"}, **dine_in_fields),
        order("settled", **dine_in_fields),
    ]
    docs += [
        order(
            "late", NEXT_HOUR, ordertypelabel="Here", syscosmosts=200, **dine_in_fields
        ),
        order("bare", NEXT_HOUR, ordertype="away"),
    ]
    events = [
        event("insight/RegularItemSelected", token=f"s-{order_id}")
        for order_id in ("open", "settled", "late")
    ]
    events += [
        event("insight/AddToCartClicked", "17:00:05", "s-settled"),
        make_ab_assignment(1, "s-settled"),
        make_ab_assignment(3, "s-late"),
    ]
    for token in ("s-open", "s-settled"):
        late_fields = {"token": token, "hour": NEXT_HOUR}
        events += [
            event("insight/AddToCartClicked", "17:00:09", **late_fields),
            event("insight/ItemCustomizeClicked", **late_fields),
        ]
        events.append(make_ab_assignment(2, **late_fields))

    feeds = {"order_docs": docs, "device_events": events}
    run(load_orders, before=SPLIT, **feeds)
    stop_before(LINES.name, lambda: run(load_orders, **feeds))
    lines_df = run(complete_order_facts, split_at=SPLIT, **feeds)
    columns = (
        "loaded_in_run",
        "customize",
        "totaltime",
        "abtestid",
        "customername",
        "ordertype_key",
        "ordertypelabel",
    )
    assert collect_by_key(lines_df, "transactionheaderid", *columns) == {
        "open": (1, True, 9, 2, "Kit", 1, "Here"),
        "settled": (1, False, 5, 1, None, 1, "Here"),
        "late": (2, False, 0, 3, None, 1, "Here"),
    }
    assert set(rows(lines_df, "upsellpromptitemid")) == {""}
    assert rows(
        warehouse[ORDERS].read().filter("transactionheaderid = 'bare'"), "ordertype_key"
    ) == [2]


def test_survey_rows_are_deferred_until_order_invitation_and_definition_arrive(
    run, warehouse, stop_before, stored_files
):
    late_version = 1_772_474_400
    feeds = {
        "order_docs": [order("a"), order("late", NEXT_HOUR)],
        "device_events": [
            make_survey_sent_event("a", "itm-1,itm-2", "srv-1,srv-2"),
            make_survey_sent_event("late", "itm-1"),
            make_survey_sent_event("a", "itm-3", hour=NEXT_HOUR),
            event("Survey/SurveySkipped", token="s-late"),
        ],
        "survey_responses": [
            make_survey_response("first", "itm-1", "2"),
            make_survey_response("first", "itm-1", "9", version=late_version),
            make_survey_response("slow", "itm-2", version=late_version),
            make_survey_response("early", "itm-1", of="late"),
            make_survey_response("visit", of="late"),
        ],
        "org_feed": [make_org_unit()],
        "menu_feed": [make_listing("itm-1")],
    }
    definitions = [
        make_config_doc("survey", {}, "org-1", survey_id)
        for survey_id in ("srv-1", "srv-2")
    ]
    run(load_surveys, before=SPLIT, config_feed=definitions[:1], **feeds)
    stop_before(
        MENU_ITEMS.table.name,
        lambda: run(load_surveys, config_feed=definitions, **feeds),
    )
    run(load_surveys, config_feed=definitions, **feeds)

    columns = (
        "kind",
        "transactionheaderid",
        "surveyid",
        "itemid",
        "rating",
        "loaded_in_run",
        "answered_in_run",
    )
    assert rows(read_stored_surveys(warehouse), *columns) == [
        ("item", "a", "srv-1", "itm-1", "2", 1, 1),
        ("item", "a", "srv-1", "itm-2", "5", 1, 2),
        ("item", "a", "srv-2", "itm-1", None, 2, None),
        ("item", "a", "srv-2", "itm-2", None, 2, None),
        ("item", "late", "srv-1", "itm-1", "5", 2, 2),
        ("skip", "late", None, None, None, 2, None),
        ("visit", "late", "srv-1", None, "5", 2, 2),
    ]
    assert rows(
        warehouse[MENU_ITEMS.table].read(), "rating_count", "double(average_rating)"
    ) == [(3, 3.5)]
    assert warehouse[AWAITING_SURVEY].read().isEmpty()
    assert get_watermark(warehouse, "stg_survey_answers") == late_version
    files_before_rerun = stored_files()
    run(load_surveys, config_feed=definitions, **feeds)
    assert stored_files() == files_before_rerun


def test_survey_load_matches_reference_sql_on_cumulative_input_of_each_run(
    spark, data_dir
):
    sample_dir = data_dir / "sf0.01"
    sent_filter = (
        f"eventcategory = 'Survey' AND eventtype = 'Sent' AND {IS_KIOSK_EVENT}"
    )
    early_sessions_sql = f"SELECT (locationid, token) FROM '{sample_dir}/device_events.parquet' WHERE {sent_filter} AND {BEFORE_CUTOFF_FILTER}"
    connections_by_run = {
        1: connect_duckdb(
            sample_dir,
            order_docs=BEFORE_CUTOFF_FILTER,
            device_events=BEFORE_CUTOFF_FILTER,
            survey_responses="syscosmosts < 1773014400",
        ),
        2: connect_duckdb(
            sample_dir,
            device_events=f"{BEFORE_CUTOFF_FILTER} OR ({sent_filter} AND (locationid, token) IN ({early_sessions_sql})) IS NOT TRUE",
        ),
    }
    key_columns = "locationid, transactionheaderid, surveyid"
    item_columns = (
        f"'item', {key_columns}, itemid, surveytransid, itemrating, is_responded"
    )
    visit_columns = f"if(sourceid = 1, 'visit', 'skip'), {key_columns}, NULL, surveytransid, surveyrating, NULL"
    expected = {}
    for run_number, connection in connections_by_run.items():
        for query_name, columns, key_length in (
            ("item_survey_responses", item_columns, 5),
            ("visit_surveys", visit_columns, 6),
        ):
            for row in run_reference_sql(
                connection,
                query_name,
                f"SELECT {columns}, completed_at, dateid FROM stated",
            ):
                answered_in_run = run_number if row[5] else None
                existing_row = expected.setdefault(
                    row[:key_length], (*row, run_number, answered_in_run)
                )
                if answered_in_run and not existing_row[-1]:
                    expected[row[:key_length]] = (
                        *row,
                        existing_row[-2],
                        answered_in_run,
                    )
    assert to_multiset(
        load_survey_warehouse(spark, str(sample_dir)).collect()
    ) == to_multiset(expected.values())
