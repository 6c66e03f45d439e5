"""Tests that compare approximate reports with exact results and evaluate models on the holdout period."""

import math
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest

from tests.builders import item, make_listing, order, make_order_with_prompt
from tests.support import collect_by_key, connect_duckdb, rows, run_reference_sql
from trayline.models.acceptance import modifier_selection_model, upsell_acceptance_model
from trayline.models.ranking import personal_menu_ranking
from trayline.reports.estimates import (
    TIMED_PAGES,
    approx_active_sessions,
    approx_order_time_percentiles,
)

HOLDOUT_START_DATE = date(2026, 3, 9)


@pytest.fixture
def sample(data_dir):
    return str(data_dir / "sf0.1")


def test_approx_session_counts_are_within_tolerance(spark, sample):
    exact_sql = """SELECT locationid, instant::date, count(*), count(DISTINCT (locationid, token)) FILTER (token <> ''),
        count(DISTINCT nullif(device, '')) FROM stated WHERE instant IS NOT NULL GROUP BY CUBE (1, 2)"""
    expected = {
        row[:2]: row[2:]
        for row in run_reference_sql(connect_duckdb(sample), "kiosk_events", exact_sql)
    }
    actual = approx_active_sessions(spark, sample).collect()
    assert len(actual) == len(expected)
    for grain, location, day, event_count, *estimates in actual:
        dimensions = [
            name
            for name, value in (("location", location), ("day", day))
            if value is not None
        ]
        assert grain == ("_".join(dimensions) or "all")
        assert event_count == expected[location, day][0]
        assert estimates == pytest.approx(expected[location, day][1:], rel=0.03)


def test_approx_percentile_rank_error_is_within_one_percent(spark, sample):
    durations_by_group = defaultdict(list)
    timings = run_reference_sql(
        connect_duckdb(sample),
        "order_page_timings",
        f"SELECT locationid, {', '.join(TIMED_PAGES)} FROM stated",
    )
    for location, *durations in timings:
        for metric, seconds in zip(TIMED_PAGES, durations):
            if seconds is not None and seconds >= 0:
                durations_by_group[metric, location].append(seconds)
                durations_by_group[metric, None].append(seconds)
    actual = approx_order_time_percentiles(spark, sample).collect()
    assert len(actual) == len(durations_by_group)
    for metric, location, count, *estimates in actual:
        sorted_durations = sorted(durations_by_group[metric, location])
        assert count == len(sorted_durations)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            low = max(1, math.floor((quantile - 0.01) * count))
            high = min(count, math.ceil((quantile + 0.01) * count))
            assert sorted_durations[low - 1] <= estimate <= sorted_durations[high - 1]


@pytest.mark.parametrize(
    ("model", "label", "least_area"),
    [
        (upsell_acceptance_model, "accepted", 0.6),
        (modifier_selection_model, "selected", 0.68),
    ],
)
@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_models_outperform_constant_baseline_on_holdout(
    spark, data_dir, size, model, label, least_area
):
    y_true, y_prob = map(
        np.array, zip(*rows(model(spark, str(data_dir / size)), label, "probability"))
    )
    positives = y_true.sum()
    negatives = (~y_true).sum()
    roc_auc = (
        pd.Series(y_prob).rank()[y_true].sum() - positives * (positives + 1) / 2
    ) / (positives * negatives)

    def log_loss(predicted):
        return -np.log(np.where(y_true, predicted, 1 - predicted)).mean()

    assert roc_auc >= least_area
    assert log_loss(y_prob) < log_loss(y_true.mean())


def test_upsell_scores_have_no_label_leakage(spark, make_feeds):
    train_orders = [
        make_order_with_prompt(f"past-{n}", ["itm-1", "itm-2"], ["itm-1"])
        for n in range(20)
    ]
    holdout_fields = {"businessdate": "2026-03-10"}
    holdout_orders = [
        make_order_with_prompt("taken", ["itm-1"], ["itm-1"], **holdout_fields),
        make_order_with_prompt("refused", ["itm-1"], [], total="99", **holdout_fields),
        make_order_with_prompt(
            "unseen",
            ["itm-9"],
            [],
            level=None,
            locationid="loc-9",
            orderdate=None,
            **holdout_fields,
        ),
    ]
    probabilities = collect_by_key(
        upsell_acceptance_model(
            spark, make_feeds(order_docs=train_orders + holdout_orders).folder
        ),
        "transactionheaderid",
        "probability",
    )
    assert (
        probabilities["taken"] == probabilities["refused"] > probabilities["unseen"] > 0
    )

    cold_start_df = upsell_acceptance_model(
        spark, make_feeds(order_docs=holdout_orders).folder
    )
    assert rows(cold_start_df, "probability") == [0.5] * 3


def split_train_holdout_purchases(connection):
    """Split (customer, location, item) purchases into training and holdout lists by business date."""
    headers_sql = "SELECT locationid, transactionheaderid, frequentcustomerid, businessdate FROM stated"
    orders = {
        row[:2]: row[2:]
        for row in run_reference_sql(connection, "fact_orders", headers_sql)
    }
    lines_sql = "SELECT locationid, transactionheaderid, menuitemid FROM stated WHERE itemtype = 'item'"
    train, holdout = [], []
    for location, header_id, item_id in run_reference_sql(
        connection, "fact_order_lines", lines_sql
    ):
        customer_id, day = orders[location, header_id]
        if item_id is not None and day is not None:
            (train if day < HOLDOUT_START_DATE else holdout).append(
                (customer_id, location, item_id)
            )
    return train, holdout


def rank_menus_by_popularity(connection, purchases):
    active_items_sql = "SELECT menuitemid FROM stated WHERE entitytype = 'Item' AND is_item_active AND NOT is_item_deleted"
    active_item_ids = {
        item_id
        for (item_id,) in run_reference_sql(connection, "menu_items", active_items_sql)
    }
    sales_counts = Counter(row[1:] for row in purchases)
    menus = defaultdict(list)
    listings = run_reference_sql(
        connection, "listings", "SELECT DISTINCT locationid, menuitemid FROM stated"
    )
    for location, item_id in sorted(
        listings, key=lambda listing: (-sales_counts[listing], listing)
    ):
        if item_id in active_item_ids:
            menus[location].append(item_id)
    return menus


def test_personalized_ranking_has_higher_recall_than_popularity_baseline(spark, sample):
    connection = connect_duckdb(sample)
    train, holdout = split_train_holdout_purchases(connection)
    menus = rank_menus_by_popularity(connection, train)
    customer_locations = {
        (customer_id, location)
        for customer_id, location, _ in train
        if customer_id is not None
    }

    rankings = defaultdict(list)
    for customer_id, location, rank, item_id, _ in rows(
        personal_menu_ranking(spark, sample)
    ):
        assert (
            item_id in menus[location]
            and item_id not in rankings[customer_id, location]
        )
        rankings[customer_id, location].append(item_id)
        assert rank == len(rankings[customer_id, location])
    assert rankings.keys() <= customer_locations
    assert all(
        len(rankings[customer_id, location]) == len(menus[location][:10])
        for customer_id, location in customer_locations
    )

    ground_truth = {
        purchase for purchase in holdout if purchase[:2] in customer_locations
    }
    personalized_hits = sum(
        item_id in rankings[customer_id, location]
        for customer_id, location, item_id in ground_truth
    )
    baseline_hits = sum(
        item_id in menus[location][:10] for _, location, item_id in ground_truth
    )
    assert personalized_hits > baseline_hits


def test_ranking_boosts_customer_purchases_and_ignores_holdout(run):
    def make_purchase(order_id, item_id, **fields):
        return order(order_id, orderitems=[item("1", item_id)], **fields)

    loyalty_fields = {"loyaltyuser": {"id": "c"}}
    docs = [
        make_purchase(f"{item_id}{n}", item_id)
        for item_id in ("itm-1", "itm-2", "itm-3")
        for n in range(10)
    ]
    docs += [
        make_purchase("crowd", "itm-2"),
        make_purchase("own", "itm-3", **loyalty_fields),
        make_purchase("future", "itm-1", businessdate="2026-03-09", **loyalty_fields),
    ]
    ranked_df = run(
        personal_menu_ranking,
        top=2,
        order_docs=docs,
        menu_feed=[make_listing(f"itm-{n}") for n in (1, 2, 3)],
    )
    assert collect_by_key(ranked_df, "item_rank", "menuitemid") == {
        1: "itm-3",
        2: "itm-2",
    }
