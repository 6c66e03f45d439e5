"""Parse settings documents: per-location kiosk settings, survey definitions and upsell groups."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.dimensions.members import upsert_members
from trayline.functions.payloads import extract_field, parse_payload
from trayline.functions.text import join_distinct_values
from trayline.functions.times import parse_iso_timestamp
from trayline.jobs import job
from trayline.operators.ranking import latest_per_key
from trayline.operators.skew import as_lookup
from trayline.sources.feeds import Feeds
from trayline.sources.warehouse import TableSpec, Warehouse

KIOSK_DETAILS = TableSpec("dim_kiosk_details", ("locationid",))
SURVEYS = TableSpec("dim_survey", ("organizationid", "surveyid"))

# Maps each provider feed to the prefix stripped from its provider ids.
PROVIDER_PREFIXES = {
    "pos_provider": "pid-",
    "payment_provider": "payment-integration-",
    "loyalty_provider": "",
}


def get_latest_settings(
    config_feed_df: DataFrame, feed_name: str, body_schema: str
) -> DataFrame:
    """Return each owner's latest document in the given feed, as ``locationid`` and a parsed ``body``."""
    documents_df = config_feed_df.filter(
        f"feed = '{feed_name}' AND ownerid IS NOT NULL"
    )
    latest_df = latest_per_key(documents_df, ["ownerid"], ["syscosmosts", "docid"])
    return latest_df.withColumn("body", parse_payload("body", body_schema)).selectExpr(
        "ownerid AS locationid", "body"
    )


def get_kiosk_lists(config_feed_df: DataFrame) -> DataFrame:
    """Return each location's ``kiosks`` as a map from kiosk id to kiosk JSON."""
    return get_latest_settings(
        config_feed_df, "kiosks", "map<string,string>"
    ).withColumnRenamed("body", "kiosks")


def get_kiosk_configuration(config_feed_df: DataFrame) -> DataFrame:
    """Return each owner's charity, tipping and order type settings."""
    body_schema = """struct<roundUpForCharity string, tipsSettings struct<enableTips string>,
        orderTypes struct<options map<string,string>>>"""
    options = F.map_values("body.orderTypes.options")
    labels = F.transform(
        options, lambda option: parse_payload(option, "struct<label string>")["label"]
    )
    return get_latest_settings(config_feed_df, "kiosk_config", body_schema).select(
        "locationid",
        extract_field("body.roundUpForCharity", "boolean").alias("roundupforcharity"),
        extract_field("body.tipsSettings.enableTips", "boolean").alias("tips_enabled"),
        join_distinct_values(labels).alias("order_type_labels"),
    )


def _collect_providers(feed_name: str, prefix: str) -> Column:
    provider_name = F.regexp_replace("body.provider", f"(?i)^{prefix}", "")
    return join_distinct_values(
        F.collect_set(F.when(F.expr(f"feed = '{feed_name}'"), provider_name))
    ).alias(f"{feed_name}s")


def build_location_settings(config_feed_df: DataFrame) -> DataFrame:
    """Return the ``kiosks``, configuration, languages and providers of each location that has a kiosk list."""
    appearance_schema = "struct<textOverrides struct<strings map<string,string>>>"
    languages_df = get_latest_settings(
        config_feed_df, "kiosk_appearance", appearance_schema
    ).select(
        "locationid",
        join_distinct_values(F.map_keys("body.textOverrides.strings")).alias(
            "languages"
        ),
    )
    providers_df = (
        config_feed_df.filter(F.col("feed").isin(*PROVIDER_PREFIXES))
        .withColumn("body", parse_payload("body", "struct<provider string>"))
        .groupBy(F.col("ownerid").alias("locationid"))
        .agg(
            *(
                _collect_providers(feed_name, prefix)
                for feed_name, prefix in PROVIDER_PREFIXES.items()
            )
        )
    )
    return (
        get_kiosk_lists(config_feed_df)
        .selectExpr("*", "array_size(map_keys(kiosks)) AS kiosk_count")
        .join(get_kiosk_configuration(config_feed_df), "locationid", "left")
        .join(languages_df, "locationid", "left")
        .join(providers_df, "locationid", "left")
    )


def get_survey_definitions(config_feed_df: DataFrame) -> DataFrame:
    """Return the most recently modified version of each organisation's surveys."""
    body_schema = (
        "struct<name string, surveyType string, isDeleted string, modifiedOn string>"
    )
    versions_df = (
        config_feed_df.filter("feed = 'survey' AND ownerid IS NOT NULL")
        .withColumn("body", parse_payload("body", body_schema))
        .selectExpr(
            "ownerid AS organizationid",
            "docid AS surveyid",
            "body.name AS surveyname",
            "body",
            "syscosmosts",
        )
        .withColumns(
            {
                "surveytype": extract_field("body.surveyType", "int"),
                "is_deleted": extract_field("body.isDeleted", "boolean"),
                "modified_on": parse_iso_timestamp("body.modifiedOn"),
            }
        )
    )
    latest_df = latest_per_key(
        versions_df, SURVEYS.keys, ["modified_on", "syscosmosts"]
    )
    return as_lookup(latest_df.drop("body", "syscosmosts"), SURVEYS.keys)


def get_upsell_groups(config_feed_df: DataFrame) -> DataFrame:
    """Return the current name of each upsell group."""
    latest_df = latest_per_key(
        config_feed_df.filter("feed = 'upsell_group'"),
        ["docid"],
        ["syscosmosts", "ownerid"],
    )
    parsed_df = as_lookup(latest_df, ["docid"]).withColumn(
        "body", parse_payload("body", "struct<name string>")
    )
    return parsed_df.selectExpr(
        "docid AS upsellgroupid", "body.name AS upsellgroupname"
    )


@job
def kiosk_details(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert one settings row per location, so consumers do not have to parse six JSON feeds."""
    table = Warehouse(spark, warehouse_dir)[KIOSK_DETAILS]
    table.upsert(
        build_location_settings(Feeds(spark, source_dir).config_feed).drop("kiosks")
    )
    return table.read()


@job
def dim_survey(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert survey definitions with stable surrogate keys, retaining deleted surveys for historical responses."""
    surveys_df = get_survey_definitions(Feeds(spark, source_dir).config_feed)
    members_df = upsert_members(
        Warehouse(spark, warehouse_dir)[SURVEYS], surveys_df, "surveykey"
    )
    return members_df.select(
        *SURVEYS.keys,
        "surveykey",
        "surveyname",
        "surveytype",
        "is_deleted",
        "modified_on",
    )
