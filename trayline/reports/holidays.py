"""Impact of holidays on sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.functions.numbers import money_sum, fill_nulls_with_zero
from trayline.jobs import job
from trayline.operators.skew import as_lookup
from trayline.star import StarSchema


def _with_holidays(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add the ``general`` (all-location) and ``local`` holidays to each (locationid, day) row, or null if none."""
    holiday_dates = holidays.withColumnRenamed("celebrated_date", "day")
    summary = F.expr(
        "struct(collect_set(holiday_name) AS names, bool_or(is_public) AS is_public)"
    )
    general = (
        holiday_dates.filter("locationid IS NULL")
        .groupBy("day")
        .agg(summary.alias("general"))
    )
    local = holiday_dates.groupBy("locationid", "day").agg(summary.alias("local"))
    return df.join(local, ["locationid", "day"], "left").join(
        as_lookup(general, ["day"]), "day", "left"
    )


def compare_holiday_sales(
    orders: DataFrame, holidays: DataFrame, days_around: int
) -> DataFrame:
    """Compare each location's holiday sales with its non-holiday trading days within ``days_around`` days.

    A holiday is only included if the location has orders in that window. Orders are aggregated by day, then
    each day is exploded to the surrounding dates, which avoids cross joining general holidays with locations.
    """
    is_holiday = F.expr("general IS NOT NULL OR local IS NOT NULL")
    daily_sales = orders.groupBy("locationid", F.col("businessdate").alias("day"))
    daily_sales = daily_sales.agg(
        F.count("*").alias("orders"), money_sum("ordertotal").alias("sales")
    )
    is_same_day = F.col("distance") == 0
    is_baseline_day = F.col("is_ordinary")
    measures = {
        "order_count": F.sum(F.when(is_same_day, F.col("orders"))),
        "sales_total": money_sum(F.when(is_same_day, F.col("sales"))),
        "ordinary_days": F.count_if(is_baseline_day),
        "ordinary_orders": F.sum(F.when(is_baseline_day, F.col("orders"))),
        "ordinary_sales": money_sum(F.when(is_baseline_day, F.col("sales"))),
    }
    window_totals = (
        _with_holidays(daily_sales, holidays)
        .withColumn("is_ordinary", ~is_holiday)
        .withColumn(
            "distance", F.explode(F.sequence(F.lit(-days_around), F.lit(days_around)))
        )
        .groupBy("locationid", F.date_add("day", "distance").alias("day"))
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .withColumns(fill_nulls_with_zero(*measures))
    )
    names_expr = (
        "array_union(coalesce(general.names, array()), coalesce(local.names, array()))"
    )
    return (
        _with_holidays(window_totals, holidays)
        .filter(is_holiday)
        .selectExpr(
            "locationid",
            "day AS holiday_date",
            f"array_join(sort_array({names_expr}), '; ') AS holiday_names",
            "(general.is_public OR local.is_public) IS TRUE AS is_public",
            *measures,
            "try_divide(double(sales_total), try_divide(double(ordinary_sales), ordinary_days)) AS sales_ratio",
        )
    )


@job
def holiday_sales(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    days_around: int = 7,
) -> DataFrame:
    """Compare each location's holiday sales with its average on nearby non-holidays, to plan staffing and stock."""
    star = StarSchema(spark, source_dir, warehouse_dir)
    return compare_holiday_sales(star.orders, star.feeds.holidays, days_around)
