"""Incremental load of upsell prompt, offer, impression and interaction facts from order documents."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.dimensions.menu import LISTINGS
from trayline.dimensions.modifiers import GROUP_MODIFIERS, MODIFIER_GROUPS
from trayline.dimensions.organizations import locations
from trayline.dimensions.settings import get_upsell_groups
from trayline.facts import modifiers
from trayline.facts.modifiers import IMPRESSIONS, INTERACTIONS, MODIFIER_SESSIONS
from trayline.facts.orders import (
    get_order_deliveries,
    build_placed_orders,
    track_latest_documents,
)
from trayline.facts.upsells import OFFERS, PROMPTS, load_prompts, rebuild_offers
from trayline.jobs import job
from trayline.operators.probing import BatchKeys
from trayline.operators.reshape import union_all, union_labelled
from trayline.session import map_concurrently, materialize, run_concurrently
from trayline.sources.bookkeeping import FolderRegistry, advance_watermarks
from trayline.sources.feeds import Feeds
from trayline.sources.warehouse import TableSpec, Warehouse
from trayline.staging.entities import ORDER_KEY
from trayline.star import UPSELL_LOAD

LATEST_DOCUMENTS = TableSpec(
    "upsell_documents", ORDER_KEY, partition_by=("received_date",)
)

_VERSIONED_TABLES = (PROMPTS, IMPRESSIONS, MODIFIER_SESSIONS, INTERACTIONS)


def _load_offers(warehouse: Warehouse, feeds: Feeds, docs: DataFrame) -> None:
    """Load prompts and rebuild offers for every order in the batch, since a redelivery can convert a stored prompt."""
    load_prompts(warehouse, docs)
    listings = LISTINGS.current(feeds.menu_feed)
    upsell_groups = get_upsell_groups(feeds.config_feed)
    rebuild_offers(warehouse, get_order_deliveries(docs), listings, upsell_groups)


def _load_modifier_facts(warehouse: Warehouse, feeds: Feeds, docs: DataFrame) -> None:
    """Replace the modifier facts of orders whose latest document is in ``docs``. Older versions are ignored."""
    latest_versions = track_latest_documents(warehouse[LATEST_DOCUMENTS], docs)
    latest_versions = latest_versions.selectExpr(
        "locationid", "transactionheaderid AS id", "version.bronze_folderpath"
    )
    orders = materialize(
        build_placed_orders(
            docs.join(latest_versions, latest_versions.columns, "left_semi"),
            locations(feeds.org_feed),
        )
    )
    modifier_dims = GROUP_MODIFIERS.current(
        feeds.modifier_feed
    ), MODIFIER_GROUPS.current(feeds.modifier_feed)
    interactions = [
        modifiers.extract_recorded_interactions(orders),
        modifiers.infer_interactions(orders, *modifier_dims),
    ]
    facts = {
        IMPRESSIONS: modifiers.extract_modifier_impressions(orders),
        MODIFIER_SESSIONS: modifiers.get_recommendation_sessions(orders),
        INTERACTIONS: union_all(interactions),
    }
    changed_keys = BatchKeys(orders, ORDER_KEY)
    map_concurrently(
        warehouse.spark,
        lambda spec: warehouse[spec].replace_keys(changed_keys, facts[spec]),
        facts,
    )


def _load(warehouse: Warehouse, feeds: Feeds, docs: DataFrame) -> None:
    tasks = (
        partial(loader, warehouse, feeds, docs)
        for loader in (_load_offers, _load_modifier_facts)
    )
    run_concurrently(warehouse.spark, tasks)
    advance_watermarks(warehouse, _VERSIONED_TABLES)


@job
def load_upsell_warehouse(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    before: str | None = None,
    since: str | None = None,
) -> DataFrame:
    """Load upsell and modifier facts from pending order folders, optionally limited to a range of hours.

    As with the order load, a rerun resumes an interrupted load, and hourly runs produce the same result
    as a single run over all hours. Returns row counts per table and location.
    """
    feeds = Feeds(spark, source_dir, before, since)
    warehouse = Warehouse(spark, warehouse_dir)
    registry = FolderRegistry(warehouse, UPSELL_LOAD)
    registry.load_pending(
        partial(_load, warehouse, feeds), feeds.deliveries("order_docs")
    )
    table_dfs = {
        spec.name: warehouse[spec].read().select("locationid")
        for spec in (*_VERSIONED_TABLES, OFFERS)
    }
    return (
        union_labelled(table_dfs, "table_name")
        .groupBy("table_name", "locationid")
        .agg(F.count("*").alias("row_count"))
    )
