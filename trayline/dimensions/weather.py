"""Hourly weather at each location."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.dimensions.organizations import locations, with_organization_id
from trayline.functions.payloads import (
    extract_field,
    parse_payload,
    with_parsed_payload,
)
from trayline.functions.times import parse_iso_date
from trayline.jobs import job
from trayline.operators.ranking import latest_per_key
from trayline.sources.feeds import Feeds

WEATHER_KEY = ("locationid", "weatherdate", "hh")

# Measures used by models, as output column -> (JSON key, data type).
MEASURES = {
    "humidity": ("Humidity", "int"),
    "weather_condition": ("Condition", "string"),
    "temperature_c": ("TemperatureInCelcius", "decimal(8,2)"),
    "rain_mm": ("RainMm", "decimal(8,2)"),
    "wind_speed_kmh": ("WindSpeedKmh", "decimal(8,2)"),
    "is_raining": ("IsRaining", "boolean"),
    "is_hot": ("IsHot", "boolean"),
    "is_daytime": ("IsDaytime", "boolean"),
}

# The provider's remaining hourly JSON keys, grouped by data type.
EXTRA_MEASURE_KEYS = {
    "boolean": """IsFreezing IsCold IsCool IsMild IsWarm IsVeryHot IsUnseasonablyCold IsUnseasonablyHot
        FeelsColder FeelsHotter IsSunny IsCloudy IsOvercast IsNighttime IsCalm IsWindy IsVeryWindy
        IsPrecipitating IsLightRain IsHeavyRain IsSnowing""",
    "decimal(8,2)": """ApparentTemperatureCelsius CloudCoverPercent PrecipitationMm PrecipitationProbability
        PressureHpa SnowfallMm VisibilityMeters WindGustKmh""",
    "int": "ComfortScore OutdoorDiningScore WeatherCode WindDirectionDegrees",
    "string": "ComfortBucket ConditionBucket HumidityBucket TempBucket WindBucket DrinkWeather FoodWeather",
}
ALL_MEASURES = MEASURES | {
    re.sub(r"(?<=.)(?=[A-Z])", "_", key).lower(): (key, data_type)
    for data_type, keys in EXTRA_MEASURE_KEYS.items()
    for key in keys.split()
}


def _get_latest_daily_reports(
    daily_weather_df: DataFrame, entry_schema: str
) -> DataFrame:
    """Return the latest valid API response per location and ``weatherdate``, with hourly ``entries`` sorted by key."""
    # Extract the date from the start of the raw JSON so that date filters can be pushed below the parsing.
    weather_date = parse_iso_date(
        F.regexp_extract("weatherinfo", r'^\{"Date":\s*"([^"]*)"', 1)
    )
    responses_df = daily_weather_df.withColumn("weatherdate", weather_date).filter(
        "weatherdate IS NOT NULL"
    )
    # Repartition before parsing: the documents compress so well that one input split takes minutes to parse.
    responses_df = responses_df.repartition("locationid", "weatherdate")
    responses_df = with_parsed_payload(
        responses_df,
        "weatherinfo",
        f"struct<Date string, Hours map<string,{entry_schema}>>",
        "report",
    )
    # A single non-object entry nulls the whole typed map. Fall back to per-entry parsing only in that case.
    raw_hours = parse_payload("weatherinfo", "struct<Hours map<string,string>>")[
        "Hours"
    ]
    hours = F.coalesce(
        "report.Hours",
        F.transform_values(
            raw_hours, lambda _, entry_json: parse_payload(entry_json, entry_schema)
        ),
    )
    reports_df = responses_df.filter("report.Date IS NOT NULL").withColumn(
        "entries", F.sort_array(F.map_entries(hours))["value"]
    )
    return latest_per_key(reports_df, ["locationid", "weatherdate"], ["apicalldate"])


def build_hourly_weather(
    daily_weather_df: DataFrame,
    locations_df: DataFrame,
    measures: Mapping[str, tuple[str, str]] = MEASURES,
) -> DataFrame:
    """Return one typed row per location, date and local hour. For duplicate hours, keep the entry with the lowest key."""
    entry_schema = f"struct<Hour string, {', '.join(f'{key} string' for key, _ in measures.values())}>"
    return (
        with_organization_id(
            _get_latest_daily_reports(daily_weather_df, entry_schema), locations_df
        )
        .selectExpr(
            "*", "transform(entries, entry -> try_cast(entry.Hour AS int)) AS hours"
        )
        .selectExpr("*", "posexplode(entries) AS (position, entry)")
        .selectExpr(
            "*",
            "hours[position] AS hh",
            "year(weatherdate) AS yyyy",
            "weekofyear(weatherdate) AS ww",
        )
        .filter("array_position(hours, hh) = position + 1")
        .withColumns(
            {
                name: extract_field(f"entry.{key}", data_type)
                for name, (key, data_type) in measures.items()
            }
        )
        .selectExpr(*WEATHER_KEY, "organizationid", "yyyy", "ww", *measures)
    )


@job
def hourly_weather(
    spark: SparkSession, source_dir: str, all_measures: bool = False
) -> DataFrame:
    """Explode daily weather documents into hourly rows that can be joined to orders."""
    feeds = Feeds(spark, source_dir)
    return build_hourly_weather(
        feeds.weather_days,
        locations(feeds.org_feed),
        ALL_MEASURES if all_measures else MEASURES,
    )
