"""Update the menu item dimension with ratings from guest surveys or imported files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.dimensions.menu import MENU_ITEMS
from trayline.functions.numbers import rounded_ratio
from trayline.jobs import job
from trayline.operators.ranking import latest_per_key
from trayline.session import materialize
from trayline.sources.feeds import Feeds
from trayline.sources.landing import LandingZone
from trayline.sources.warehouse import TableSpec, Warehouse
from trayline.star import StarSchema

REJECTED_RATINGS = TableSpec("rejected_ratings")

_FILE_RATING_TYPE = "decimal(3,2)"


def aggregate_survey_ratings(item_surveys: DataFrame) -> DataFrame:
    """Return each item's survey invitation count, response count and average of its whole-number ratings."""
    rating = F.expr(
        r"if(trim(itemrating) RLIKE r'^[0-9]{1,9}\z', bigint(trim(itemrating)), NULL)"
    )
    return (
        item_surveys.filter("itemid IS NOT NULL")
        .groupBy(F.col("itemid").alias("menuitemid"))
        .agg(
            F.count("*").alias("rating_count"),
            F.count_if("is_responded").alias("answered_count"),
            rounded_ratio(F.sum(rating), F.nullifzero(F.count(rating)), 12, 2).alias(
                "average_rating"
            ),
        )
    )


def with_rejection_reason(records: DataFrame) -> DataFrame:
    """Add a ``rejection`` column with the reason a rating record failed validation, or null if it is valid."""
    reason_expr = f"""CASE WHEN malformed IS NOT NULL THEN 'not five fields'
        WHEN menuitemid IS NULL THEN 'no menu item id'
        WHEN average_rating IS NOT NULL AND try_cast(average_rating AS {_FILE_RATING_TYPE}) IS NULL THEN 'unfit rating'
        WHEN rating_count IS NOT NULL AND try_cast(rating_count AS int) IS NULL THEN 'unfit count' END"""
    return records.selectExpr("*", f"{reason_expr} AS rejection")


def select_most_voted_ratings(checked_ratings: DataFrame) -> DataFrame:
    """Return the valid record with the highest ``rating_count`` for each item."""
    valid_ratings = checked_ratings.filter("rejection IS NULL").selectExpr(
        "menuitemid",
        "try_cast(rating_count AS bigint) AS rating_count",
        "try_cast(average_rating AS decimal(12,2)) AS average_rating",
    )
    return latest_per_key(
        valid_ratings, ["menuitemid"], ["rating_count", "average_rating"]
    )


def update_menu_ratings(
    warehouse: Warehouse, feeds: Feeds, ratings: DataFrame, origin: str
) -> DataFrame:
    """Upsert the menu feed into the menu item dimension, then overwrite the ratings of matching items.

    Returns all menu items, with ``is_rated`` set to true for those present in ``ratings``.
    """
    MENU_ITEMS.merge(warehouse, feeds.menu_feed)
    table = warehouse[MENU_ITEMS.table]
    ratings = materialize(ratings)
    table.update(ratings.withColumn("rating_origin", F.lit(origin)))
    rated_items = ratings.selectExpr("menuitemid", "true AS is_rated")
    return (
        table.read().join(rated_items, "menuitemid", "left").fillna({"is_rated": False})
    )


@job
def item_ratings(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update menu item ratings from guest surveys.

    ``rating_count`` counts survey invitations and ``answered_count`` counts responses.
    """
    star = StarSchema(spark, source_dir, warehouse_dir)
    rated_items = update_menu_ratings(
        star.warehouse,
        star.feeds,
        aggregate_survey_ratings(star.item_surveys),
        "guests",
    ).filter("is_rated")
    return rated_items.select(
        "menuitemid", "menuitemname", "rating_count", "answered_count", "average_rating"
    )


@job
def import_ratings(
    spark: SparkSession,
    source_dir: str,
    landing_dir: str,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Import menu item ratings from CSV files in the landing zone, for brands that collect ratings externally.

    Invalid records are quarantined with a rejection reason. Returns every menu item with its imported rating, if any.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    checked_ratings = materialize(
        with_rejection_reason(LandingZone(spark, landing_dir).read_ratings())
    )
    warehouse[REJECTED_RATINGS].replace(checked_ratings.filter("rejection IS NOT NULL"))
    return update_menu_ratings(
        warehouse,
        Feeds(spark, source_dir),
        select_most_voted_ratings(checked_ratings),
        "file",
    ).selectExpr(
        "menuitemid",
        "menuitemname",
        "is_rated AS imported",
        f"try_cast(if(is_rated, average_rating, NULL) AS {_FILE_RATING_TYPE}) AS average_rating",
        "try_cast(if(is_rated, rating_count, NULL) AS int) AS rating_count",
    )
