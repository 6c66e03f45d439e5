"""Organisation and location dimensions, including each location's time zone."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.dimensions.settings import get_kiosk_configuration
from trayline.jobs import job
from trayline.operators.ranking import latest_per_key
from trayline.operators.skew import as_lookup, distinct_keys
from trayline.session import run_concurrently
from trayline.sources.feeds import Feeds
from trayline.sources.warehouse import TableSpec, Warehouse

ORGANIZATIONS = TableSpec("dim_organization", ("id",))
ORG_LOCATIONS = TableSpec("dim_org_location", ("organizationid", "locationid"))
LOCATIONS = TableSpec("dim_location", ("locationid",))

OWNER = 0
LIVE_STATUS = 2
UNIT_STATUSES = {0: "Draft", 1: "Onboarding", 2: "Live", 3: "Cancelled"}

# Feature flags, each enabled by an 'ost-<feature>' setting.
FEATURES = (
    "ecm",
    "cep",
    "concessionaire",
    "smart_upsells",
    "feedback_survey",
    "digital_menu_board",
    "digital_menu_default_format",
)


def get_current_org_units(org_feed_df: DataFrame) -> DataFrame:
    """Return the latest row for each organisation and location."""
    return as_lookup(
        latest_per_key(org_feed_df, ["id"], ["sysinserttime", "modifiedon"]), ["id"]
    )


def _get_supported_timezones(spark: SparkSession) -> Column:
    """Return the IANA time zone ids this JVM supports. Converting to any other id would fail the whole job."""
    java = spark._jvm.java
    available_zones = java.lang.String.join(
        ",", java.time.ZoneId.getAvailableZoneIds()
    ).split(",")
    supported_zones = [
        zone for zone in available_zones if not zone.startswith("SystemV/")
    ] + ["EST", "HST", "MST"]
    return F.split(F.lit(",".join(sorted(supported_zones))), ",")


def locations(org_feed_df: DataFrame) -> DataFrame:
    """Return one lookup row per org unit, with its owning ``organizationid`` and ``zone`` (null if unsupported)."""
    owners_expr = f"filter(parents, parent -> parent.organizationtype = {OWNER})"
    is_supported_zone = F.array_contains(
        _get_supported_timezones(org_feed_df.sparkSession), F.expr("timezone")
    )
    return (
        get_current_org_units(org_feed_df)
        .withColumn("zone", F.when(is_supported_zone, F.expr("timezone")))
        .selectExpr(
            "id AS locationid",
            "unitname AS locationname",
            f"array_min({owners_expr}.organizationid) AS organizationid",
            "zone",
            "unitstatus",
            f"(active AND unitstatus = {LIVE_STATUS}) IS TRUE AS is_trading",
        )
    )


def tenant_links(org_feed_df: DataFrame) -> DataFrame:
    """Return one row per location and parent (owner, reseller or itself), with the minimum ``organizationtype``."""
    links_df = get_current_org_units(org_feed_df).selectExpr(
        "id AS locationid", "inline(parents)"
    )
    grouped_links = links_df.filter("organizationid IS NOT NULL").groupBy(
        *ORG_LOCATIONS.keys
    )
    return as_lookup(
        grouped_links.agg(F.min("organizationtype").alias("organizationtype")),
        ORG_LOCATIONS.keys,
    )


def with_timezone(df: DataFrame, locations_df: DataFrame) -> DataFrame:
    """Add the ``zone`` of each row's location from the :func:`locations` lookup."""
    return df.join(locations_df.select("locationid", "zone"), "locationid", "left")


def with_organization_id(df: DataFrame, locations_df: DataFrame) -> DataFrame:
    """Add the ``organizationid`` that owns each row's location, or null if it has no owner."""
    return df.join(
        locations_df.select("locationid", "organizationid"), "locationid", "left"
    )


def filter_owned_locations(df: DataFrame, locations_df: DataFrame) -> DataFrame:
    """Keep rows whose location has an owner and add the owner's ``organizationid``."""
    return df.join(
        locations_df.filter("organizationid IS NOT NULL").select(
            "locationid", "organizationid"
        ),
        "locationid",
    )


def build_tenant_filter(
    tenant_id: str | None,
    organization: str = "organizationid",
    location: str = "locationid",
) -> Column:
    """Build a predicate matching one location ('loc-...') or organisation, or all rows if ``tenant_id`` is None."""
    if tenant_id is None:
        return F.lit(True)
    return (
        F.col(location if tenant_id.startswith("loc-") else organization) == tenant_id
    )


def is_feature_enabled(feature: str) -> Column:
    """Return a boolean column indicating whether an org unit's own settings enable the feature."""
    return F.expr(
        f"exists(settings, s -> s.settingid = 'ost-{feature}' AND s.booleanvalue) IS TRUE"
    )


def build_organization_rows(
    org_feed_df: DataFrame, config_feed_df: DataFrame
) -> DataFrame:
    """Return each org unit with its charity round-up setting and feature flags."""
    charity_df = get_kiosk_configuration(config_feed_df).selectExpr(
        "locationid AS id", "roundupforcharity"
    )
    feature_flags = [
        is_feature_enabled(feature).alias(f"is_{feature}_enabled")
        for feature in FEATURES
    ]
    passthrough_cols = (
        "id",
        "unitname",
        "unitstatus",
        "active",
        "isdeleted",
        "timezone",
        "cep_subscriptions",
    )
    return (
        get_current_org_units(org_feed_df)
        .join(charity_df, "id", "left")
        .select(*passthrough_cols, "roundupforcharity", *feature_flags)
    )


def build_location_rows(org_feed_df: DataFrame) -> DataFrame:
    """Return each org unit's name, city and time zone, with its '(lat,lon)' coordinates split into string columns."""
    coordinates_expr = "translate(coordinates, '()', '')"
    return get_current_org_units(org_feed_df).selectExpr(
        "id AS locationid",
        "unitname AS locationname",
        "city",
        "timezone",
        f"trim(split_part({coordinates_expr}, ',', 1)) AS latitude",
        f"trim(split_part({coordinates_expr}, ',', 2)) AS longitude",
    )


def build_org_location_bridge(
    org_feed_df: DataFrame, config_feed_df: DataFrame
) -> DataFrame:
    """Build the organisation-location bridge. An organisation rounds up for charity if any of its locations does."""
    links_df = tenant_links(org_feed_df)
    org_names_df = get_current_org_units(org_feed_df).selectExpr(
        "id AS organizationid", "unitname AS organizationname"
    )
    charity_links_df = links_df.join(
        get_kiosk_configuration(config_feed_df).filter("roundupforcharity"),
        "locationid",
    )
    charity_orgs_df = distinct_keys(
        charity_links_df, ["organizationid", "roundupforcharity"]
    )
    locations_df = build_location_rows(org_feed_df)
    return (
        links_df.join(locations_df, "locationid")
        .join(org_names_df, "organizationid", "left")
        .join(charity_orgs_df, "organizationid", "left")
        .fillna({"roundupforcharity": False})
        .select(
            *links_df.columns,
            "organizationname",
            *locations_df.columns[1:],
            "roundupforcharity",
        )
    )


@job
def dim_organization(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert organisations and locations with their feature flags. Rows are never deleted."""
    feeds = Feeds(spark, source_dir)
    table = Warehouse(spark, warehouse_dir)[ORGANIZATIONS]
    table.upsert(build_organization_rows(feeds.org_feed, feeds.config_feed))
    return table.read()


@job
def dim_location(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert one row per owned location with its geographic attributes and owner, for maps and weather API calls."""
    feeds = Feeds(spark, source_dir)
    table = Warehouse(spark, warehouse_dir)[LOCATIONS]
    table.upsert(
        filter_owned_locations(
            build_location_rows(feeds.org_feed), locations(feeds.org_feed)
        )
    )
    return table.read()


@job
def dim_org_location(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the location dimension and the bridge mapping organisations to the locations they can access."""
    feeds = Feeds(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    bridge_table = warehouse[ORG_LOCATIONS]
    run_concurrently(
        spark,
        [
            lambda: bridge_table.upsert(
                build_org_location_bridge(feeds.org_feed, feeds.config_feed)
            ),
            lambda: dim_location(spark, source_dir, warehouse.folder),
        ],
    )
    return bridge_table.read()
