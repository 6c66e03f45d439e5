"""Tests that hot keys are spread across tasks even when no lookup table is small enough to broadcast."""

import hashlib
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.builders import event, item, order, make_org_unit
from tests.support import to_multiset, get_physical_plan, write_feed
from trayline.facts.lines import order_lines, session_behaviour, with_behaviour
from trayline.facts.orders import get_orders_from_feeds, kept_documents
from trayline.facts.timings import session_pages, with_page_timings
from trayline.operators.similarity import jaccard_join
from trayline.operators.skew import salted_join
from trayline.sources.feeds import Feeds

FILES, ORDERS_PER_FILE = 6, 600


def make_incompressible_value(*parts):
    """Return a hash of the parts. Skew detection uses compressed size, so hot-key rows must not compress well."""
    return hashlib.sha512(repr(parts).encode()).hexdigest()


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory):
    """Return feeds with half of all orders in one location and session, with AQE skew thresholds lowered to 1 KB."""
    folder = tmp_path_factory.mktemp("skewed")
    location_ids = [0 if i % 2 else i for i in range(ORDERS_PER_FILE)]
    common_fields = {"kiosksessionid": "s-a", "orderitems": [item("1")]}
    for file_index in range(FILES):
        docs = [
            order(
                make_incompressible_value(file_index, i),
                locationid=f"loc-{location_id}",
                **common_fields,
            )
            for i, location_id in enumerate(location_ids)
        ]
        write_feed(
            "order_docs", docs, folder / f"order_docs.parquet/{file_index}.parquet"
        )
    event_types = ("Session/Started", "insight/AddToCartClicked")
    events = [
        event(event_type, locationid=f"loc-{location_id}")
        for event_type in event_types
        for location_id in location_ids
    ]
    write_feed("device_events", events, folder / "device_events.parquet")
    write_feed(
        "org_feed",
        [make_org_unit(f"loc-{location_id}") for location_id in location_ids],
        folder / "org_feed.parquet",
    )

    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "24")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    return Feeds(session, str(folder))


def assert_no_skew(df):
    rows_with_partition = df.select(
        "transactionheaderid", F.spark_partition_id()
    ).collect()
    partition_sizes = Counter(
        partition_id for _, partition_id in rows_with_partition
    ).values()
    assert sum(partition_sizes) == FILES * ORDERS_PER_FILE
    assert max(partition_sizes) < sum(partition_sizes) / 5


def test_time_zone_lookup_splits_skewed_location(feeds):
    assert_no_skew(get_orders_from_feeds(feeds))
    assert_no_skew(order_lines(get_orders_from_feeds(feeds)))


def test_event_lookup_splits_skewed_session(feeds):
    orders_df = kept_documents(feeds.order_docs)
    assert_no_skew(
        with_page_timings(orders_df, session_pages(feeds.device_events)).filter(
            "orderstarttime IS NOT NULL"
        )
    )
    assert_no_skew(
        with_behaviour(
            order_lines(orders_df), session_behaviour(feeds.device_events)
        ).filter("asis")
    )


def test_salted_join_spreads_high_fanout_key_and_matches_plain_join(feeds):
    locations_df = feeds.spark.range(300).selectExpr(
        "id AS location", "if(id < 200, 0, id) AS catalog"
    )
    items_df = feeds.spark.range(3000).selectExpr("id AS item", "id DIV 10 AS catalog")
    joined_df = salted_join(locations_df, items_df, ["catalog"], rows_per_salt=4)
    rows_with_partition = joined_df.select(
        "location", "item", F.spark_partition_id()
    ).collect()
    assert to_multiset(row[:2] for row in rows_with_partition) == to_multiset(
        locations_df.join(items_df, "catalog").select("location", "item").collect()
    )
    assert (
        max(Counter(row[2] for row in rows_with_partition).values())
        < len(rows_with_partition) / 5
    )


def test_jaccard_join_salts_hot_tokens_without_dropping_pairs(feeds):
    def make_names_df(count, word):
        return feeds.spark.range(count).selectExpr(
            "0 AS block", f"concat('large burger {word}', id) AS text"
        )

    pairs_df = jaccard_join(
        make_names_df(1000, "left"),
        make_names_df(20, "right"),
        lambda text: F.split(text, " "),
        0.5,
    )
    assert re.search(
        r"hashpartitioning\(token#\d+, block#\d+, _salt", get_physical_plan(pairs_df)
    )
    assert pairs_df.count() == 1000 * 20
