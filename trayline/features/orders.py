"""Contextual features for order lines and upsell offers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.dimensions.organizations import (
    filter_owned_locations,
    with_organization_id,
)
from trayline.facts.lines import LINE_KEY
from trayline.facts.orders import ORDER_TYPES
from trayline.facts.upsells import PROMPT_KEY
from trayline.functions.times import date_parts
from trayline.jobs import job
from trayline.staging.entities import ORDER_KEY
from trayline.star import StarSchema

TIME_PARTS = ("yyyy", "mm", "dd", "ww", "hh")
# Additional order-level columns included in the stored and exported training data.
STORED_CONTEXT_COLUMNS = (
    "kioskid",
    "ordersessionid",
    "paymentstatus",
    "ordersubtotal",
    "ordertax",
    "ordertip",
)


def _with_time_parts(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {**date_parts("businessdate"), "hh": F.hour("orderdatelocal")}
    )


def transaction_rows(star: StarSchema) -> DataFrame:
    """Return order lines at owned locations, joined to weather on location, business date and local order hour."""
    weather_cols = ("humidity", "weather_condition", "temperature_c")
    weather = star.weather.selectExpr(
        "locationid", "weatherdate AS businessdate", "hh", *weather_cols
    )
    return (
        _with_time_parts(filter_owned_locations(star.lines, star.sites))
        .fillna({"upselllevel": ""})
        .join(
            star.menu_items.select("menuitemid", "item_class_type"),
            "menuitemid",
            "left",
        )
        .join(star.categories, ["locationid", "categoryid"], "left")
        .join(star.order_types, list(ORDER_TYPES.keys), "left")
        .join(weather, ["locationid", "businessdate", "hh"], "left")
        .selectExpr(
            *LINE_KEY,
            "organizationid",
            "menuitemid",
            "itemquantity",
            "itemunitprice",
            "upselllevel",
            "frequentcustomerid",
            "ordertotal",
            "businessdate",
            "item_class_type",
            "categoryname",
            "ordertypelabel",
            *TIME_PARTS,
            *weather_cols,
            *STORED_CONTEXT_COLUMNS,
        )
    )


def upsell_rows(star: StarSchema) -> DataFrame:
    """Return deduplicated offers with order context. Category offers use the class of the selected item."""
    offer_cols = (*PROMPT_KEY, "offereditem", "selecteditem", "upselltype", "quantity")
    order_context = star.orders.select(
        *ORDER_KEY, "frequentcustomerid", "businessdate", "orderdatelocal"
    )
    offers = (
        star.offers.select(*offer_cols)
        .distinct()
        .join(order_context, list(ORDER_KEY), "left")
    )
    return (
        _with_time_parts(with_organization_id(offers, star.sites))
        .selectExpr(
            "*",
            "if(startswith(offereditem, 'cat-'), selecteditem, offereditem) AS menuitemid",
        )
        .join(
            star.menu_items.select("menuitemid", "item_class_type"),
            "menuitemid",
            "left",
        )
        .selectExpr(
            *offer_cols,
            "organizationid",
            "frequentcustomerid",
            "item_class_type",
            "businessdate",
            *TIME_PARTS,
        )
    )


@job
def transaction_features(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build item class, category, order type, time and weather features per order line, for demand models."""
    return transaction_rows(StarSchema(spark, source_dir, warehouse_dir)).drop(
        *STORED_CONTEXT_COLUMNS
    )


@job
def upsell_features(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build item class, customer and time features per upsell offer, for offer selection models."""
    return upsell_rows(StarSchema(spark, source_dir, warehouse_dir))
