"""Time-of-day and year-over-year sales reports."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.dimensions.calendar import (
    CALENDAR,
    build_hourly_calendar,
    map_prior_year_hours,
)
from trayline.functions.numbers import money_sum, fill_nulls_with_zero
from trayline.functions.times import Dayparts, in_date_range
from trayline.jobs import job
from trayline.operators.reshape import union_all
from trayline.star import StarSchema

REPORT_DAYPARTS = Dayparts(
    {
        "Overnight_0_5": (0, 5),
        "Breakfast_6_9": (6, 9),
        "Lunch_10_13": (10, 13),
        "Afternoon_Snack_14_15": (14, 15),
        "Dinner_16_21": (16, 21),
    },
    rest="Late_Night_22_23",
)

_TIMESTAMP_COLUMNS = {"local": "orderdatelocal", "utc": "orderdateutc"}


def _build_time_buckets(dayparts: Dayparts) -> Column:
    """Build a map column from each time grain to the order's bucket at that grain."""
    buckets = {"business_day": F.expr("string(businessdate)")}
    for zone, timestamp_col in _TIMESTAMP_COLUMNS.items():
        buckets[f"{zone}_hour"] = F.expr(f"lpad(hour({timestamp_col}), 2, '0')")
        buckets[f"{zone}_daypart"] = dayparts.of(F.hour(timestamp_col))
    return F.map_from_arrays(F.lit(list(buckets)), F.array(*buckets.values()))


def compute_time_breakdown(
    orders: DataFrame, dayparts: Dayparts = REPORT_DAYPARTS
) -> DataFrame:
    """Aggregate orders, locations and sales by business day and by local and UTC hour and daypart, in one pass."""
    bucketed = orders.select(
        "locationid",
        "ordertotal",
        F.explode(_build_time_buckets(dayparts)).alias("grain", "bucket"),
    )
    hour_spine = orders.sparkSession.range(24, numPartitions=1).select(
        F.explode(F.lit([f"{zone}_hour" for zone in _TIMESTAMP_COLUMNS])).alias(
            "grain"
        ),
        F.expr("lpad(id, 2, '0') AS bucket"),
    )
    return (
        union_all([bucketed.fillna({"bucket": "unknown"}), hour_spine])
        .groupBy("grain", "bucket")
        .agg(
            F.count("locationid").alias("total_orders"),
            F.count_distinct("locationid").alias("locations"),
            money_sum("ordertotal").alias("total_sales"),
        )
        .withColumns(fill_nulls_with_zero("total_sales"))
    )


def compare_year_over_year(
    orders: DataFrame, calendar: DataFrame, year: int
) -> DataFrame:
    """Compare sales for each local hour of ``year`` with the same week, weekday and hour of the prior year."""
    hourly_sales = orders.groupBy("dateid").agg(
        F.count("*").alias("order_count"), money_sum("ordertotal").alias("sales_total")
    )
    measures = ("order_count", "sales_total", "prior_order_count", "prior_sales_total")
    return (
        map_prior_year_hours(calendar, year)
        .join(hourly_sales, "dateid", "left")
        .join(
            hourly_sales.toDF("prior_dateid", "prior_order_count", "prior_sales_total"),
            "prior_dateid",
            "left",
        )
        .withColumns(fill_nulls_with_zero(*measures))
        .select("dateid", "prior_dateid", "weekval", "daynum", "daypart", *measures)
    )


@job
def sales_by_time(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    first_day: str | None = None,
    last_day: str | None = None,
) -> DataFrame:
    """Break sales down by hour, daypart and business day: local time for staffing, UTC for maintenance."""
    orders = StarSchema(spark, source_dir, warehouse_dir).orders
    return compute_time_breakdown(
        orders.filter(in_date_range("businessdate", first_day, last_day))
    )


@job
def prior_year_sales(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    year: int = 2026,
) -> DataFrame:
    """Rebuild the calendar dimension and compare hourly sales with the prior year, aligned by weekday."""
    star = StarSchema(spark, source_dir, warehouse_dir)
    calendar = star.warehouse[CALENDAR].replace(
        build_hourly_calendar(spark, last_day=date(year, 12, 31))
    )
    return compare_year_over_year(star.orders, calendar, year)
