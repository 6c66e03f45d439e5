"""Modifier features: catalog options, impressions and purchases."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trayline.dimensions.menu import get_location_catalogs
from trayline.dimensions.modifiers import ITEM_MODIFIER_BRIDGE, RULE_KEY, item_modifiers
from trayline.dimensions.organizations import (
    filter_owned_locations,
    build_tenant_filter,
)
from trayline.facts.lines import LINE_MODIFIER_KEY
from trayline.facts.modifiers import IMPRESSION_KEY, with_inferred_action
from trayline.functions.times import date_parts, week_start
from trayline.jobs import job
from trayline.operators.skew import salted_join
from trayline.sources.warehouse import TableSpec
from trayline.star import StarSchema

CATALOG_FEATURES = TableSpec(
    "modifier_catalog_features", ("locationid", "menuitemid", *RULE_KEY)
)


def get_tenant_catalogs(star: StarSchema, tenant: str | None = None) -> DataFrame:
    """Return each owned location's catalogs and organisation, optionally filtered to one tenant."""
    return filter_owned_locations(
        get_location_catalogs(star.listings), star.sites
    ).filter(build_tenant_filter(tenant))


def build_catalog_rows(catalogs: DataFrame, bridge: DataFrame) -> DataFrame:
    """Expand each location's ``catalogs`` to their item, modifier group and modifier combinations."""
    return salted_join(catalogs, bridge, ["catalogid"]).select(
        *CATALOG_FEATURES.keys,
        "organizationid",
        "catalogid",
        "item_min_selection",
        "item_max_selection",
        "modifiergroupname",
        "min_selection",
        "max_selection",
        "modifiername",
        "price",
        "is_default",
        "is_modifier_active",
        "is_modifier_deleted",
    )


def join_known_menu(df: DataFrame, star: StarSchema) -> DataFrame:
    """Keep rows at owned locations with a known item and a modifier in one of the location's catalogs.

    Adds ``organizationid``, ``catalogid``, and the ``menu_item`` and ``menu_modifier`` structs.
    """
    items = star.menu_items.selectExpr(
        "menuitemid", "struct(menuitemname, item_class_type) AS menu_item"
    )
    modifiers = star.modifiers.selectExpr(
        "modifierid",
        "catalogid",
        "struct(modifiername, classification, price) AS menu_modifier",
    )
    enriched = df.join(items, "menuitemid").join(modifiers, "modifierid")
    return enriched.join(get_tenant_catalogs(star), ["locationid", "catalogid"])


def impression_rows(star: StarSchema) -> DataFrame:
    """Return impressions that match a known menu, with the modifier's class and list price."""
    return (
        join_known_menu(star.impressions, star)
        .withColumns(date_parts("businessdate"))
        .selectExpr(
            *IMPRESSION_KEY,
            "organizationid",
            "catalogid",
            "menu_modifier.modifiername",
            "menu_modifier.classification AS modifier_class_type",
            "menu_modifier.price AS modifierprice",
            "menu_item.*",
            "selection_type",
            "strategy",
            "score",
            "selected",
            "pre_selected",
            "frequentcustomerid",
            "businessdate",
            "yyyy",
            "ww",
        )
    )


def interaction_rows(star: StarSchema) -> DataFrame:
    """Return modifier purchases that match a known menu, labelled with the action inferred from its rules."""
    purchases = join_known_menu(star.line_modifiers, star)
    labelled = with_inferred_action(
        purchases, star.group_modifiers, star.modifier_groups
    )
    return labelled.withColumns(date_parts("businessdate")).selectExpr(
        *LINE_MODIFIER_KEY,
        "organizationid",
        "menuitemid",
        "modifierquantity",
        "modifierprice",
        "businessdate",
        "frequentcustomerid",
        "menu_item.item_class_type",
        "menu_modifier.classification AS modifier_class_type",
        "is_default",
        "min_selection",
        "max_selection",
        "selection_type",
        "modifier_action",
        "yyyy",
        "ww",
    )


def _with_share_and_rank(
    counts: DataFrame, partition_cols: Sequence[str], prefix: str
) -> DataFrame:
    """Add each item's share and rank. A window partition has one row per item, regardless of sales volume."""
    window = Window.partitionBy(*partition_cols)
    count_col = f"{prefix}_count"
    share = F.call_function(
        "div", F.col(count_col) * 100, F.sum(count_col).over(window)
    ).cast("int")
    rank = F.row_number().over(window.orderBy(F.desc(count_col), "menuitemid"))
    return counts.withColumns({f"{prefix}_pct": share, f"{prefix}_rank": rank})


def compute_modifier_affinity(line_modifiers: DataFrame, sites: DataFrame) -> DataFrame:
    """Rank the items purchased with each modifier per week, by location and by organisation."""
    modifier_week_key = ["week_start", "modifierid"]
    pair_key = [*modifier_week_key, "menuitemid"]
    purchases = line_modifiers.filter(
        "menuitemid IS NOT NULL AND businessdate IS NOT NULL"
    )
    weekly_groups = purchases.withColumn(
        "week_start", week_start("businessdate")
    ).groupBy("locationid", *pair_key)
    by_location = filter_owned_locations(
        weekly_groups.agg(F.count("*").alias("loc_count")), sites
    )
    by_organization = by_location.groupBy("organizationid", *pair_key).agg(
        F.sum("loc_count").alias("org_count")
    )
    by_location = _with_share_and_rank(
        by_location, ["locationid", *modifier_week_key], "loc"
    )
    by_organization = _with_share_and_rank(
        by_organization, ["organizationid", *modifier_week_key], "org"
    )
    return by_location.join(by_organization, ["organizationid", *pair_key]).select(
        "locationid",
        *pair_key,
        "organizationid",
        "loc_count",
        "loc_pct",
        "loc_rank",
        "org_count",
        "org_pct",
        "org_rank",
    )


@job
def modifier_catalog_features(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    tenant: str | None = None,
) -> DataFrame:
    """Rebuild the item-modifier bridge, then the catalog features for one organisation or location, or for all."""
    star = StarSchema(spark, source_dir, warehouse_dir)
    bridge = star.warehouse[ITEM_MODIFIER_BRIDGE].replace(
        item_modifiers(star.menu_items, star.modifier_rules)
    )
    table = star.warehouse[CATALOG_FEATURES]
    table.replace_where(
        build_tenant_filter(tenant),
        build_catalog_rows(get_tenant_catalogs(star, tenant), bridge),
    )
    return table.read()


@job
def impression_features(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build features and outcomes for each modifier recommendation impression, for ranking models."""
    return impression_rows(StarSchema(spark, source_dir, warehouse_dir))


@job
def interaction_features(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Label purchased modifiers as added, selected, kept or removed, to distinguish explicit choices from defaults."""
    return interaction_rows(StarSchema(spark, source_dir, warehouse_dir))


@job
def modifier_affinity(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rank the items purchased with each modifier per week, to target modifier recommendations."""
    star = StarSchema(spark, source_dir, warehouse_dir)
    return compute_modifier_affinity(star.line_modifiers, star.sites)
