"""Hourly calendar dimension."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.functions.times import Dayparts, dateid
from trayline.sources.warehouse import TableSpec

CALENDAR = TableSpec("dim_calendar", ("dateid",))

# Weeks are numbered in 52-week cycles starting on this Sunday, so weekdays align year over year.
FIRST_DAY = date(2023, 1, 1)
CALENDAR_DAYPARTS = Dayparts({"Breakfast": (3, 11), "Lunch": (12, 16)}, rest="Dinner")


def build_hourly_calendar(
    spark: SparkSession, last_day: date, first_day: date = FIRST_DAY
) -> DataFrame:
    """Generate 24 rows per day from ``first_day`` to ``last_day`` inclusive, ignoring daylight saving time."""
    hours = spark.range(((last_day - first_day).days + 1) * 24, numPartitions=1)
    return hours.selectExpr(
        f"timestampadd(HOUR, id, TIMESTAMP_NTZ '{first_day}') AS hour_start", "id"
    ).select(
        dateid("hour_start").alias("dateid"),
        "hour_start",
        F.expr("year(hour_start) AS yearval"),
        F.expr("quarter(hour_start) AS quarterval"),
        F.expr("month(hour_start) AS monthval"),
        F.expr("CAST(id DIV (7 * 24) % 52 + 1 AS int) AS weekval"),
        F.expr("dayofweek(hour_start) - 1 AS daynum"),
        F.expr("hour(hour_start) AS hourofday"),
        CALENDAR_DAYPARTS.of(F.hour("hour_start")).alias("daypart"),
    )


def map_prior_year_hours(calendar: DataFrame, year: int) -> DataFrame:
    """Map each hour of ``year`` to the ``prior_dateid`` of the same week, weekday and hour in the prior year."""
    join_keys = ["weekval", "daynum", "hourofday"]
    prior_year_df = calendar.filter(F.col("yearval") == year - 1).selectExpr(
        *join_keys, "dateid AS prior_dateid"
    )
    return calendar.filter(F.col("yearval") == year).join(prior_year_df, join_keys)
