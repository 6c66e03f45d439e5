"""Top-selling products by daypart, per location and per loyalty customer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.dimensions.organizations import filter_owned_locations
from trayline.functions.times import Dayparts
from trayline.jobs import job
from trayline.operators.ranking import top_k_per_key
from trayline.sources.warehouse import TableSpec
from trayline.star import StarSchema

LOCATION_PREFERENCES = TableSpec(
    "location_preferences", ("locationid", "daypart", "productid")
)
CUSTOMER_PREFERENCES = TableSpec(
    "customer_preferences", ("frequentcustomerid", *LOCATION_PREFERENCES.keys)
)

MEAL_DAYPARTS = Dayparts(
    {
        "Breakfast": (6, 10),
        "Lunch": (11, 13),
        "Afternoon/Snack": (14, 16),
        "Dinner": (17, 20),
    },
    rest="Late Night",
)

_RANKING_COLUMNS = ("organizationid", "itemtype", "selection_count", "item_rank")


def get_top_products(
    lines: DataFrame,
    group_keys: Sequence[str],
    top: int,
    dayparts: Dayparts = MEAL_DAYPARTS,
) -> DataFrame:
    """Return each group's ``top`` products by line count, per daypart and for 'All Day'.

    A combo line and each of its component lines count towards the combo.
    """
    daypart_labels = F.array(dayparts.of(F.hour("orderdatelocal")), F.lit("All Day"))
    counts = (
        lines.withColumn(
            "productid", F.expr("if(itemtype = 'item', menuitemid, comboid)")
        )
        .withColumn("daypart", F.explode(daypart_labels))
        .filter("productid IS NOT NULL AND daypart IS NOT NULL")
        .groupBy(*group_keys, "daypart", "productid")
        .agg(
            F.expr("if(bool_and(itemtype = 'item'), 'item', 'combo') AS itemtype"),
            F.count("*").alias("selection_count"),
        )
    )
    return top_k_per_key(
        counts,
        [*group_keys, "daypart"],
        [F.desc("selection_count"), "productid"],
        top,
        "item_rank",
    )


@job
def location_preferences(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    top: int = 10,
) -> DataFrame:
    """Rank each location's best sellers by daypart, so that kiosks can display them first."""
    star = StarSchema(spark, source_dir, warehouse_dir)
    ranked = filter_owned_locations(
        get_top_products(star.lines, ["locationid"], top), star.sites
    )
    return star.warehouse[LOCATION_PREFERENCES].replace(
        ranked.select(*LOCATION_PREFERENCES.keys, *_RANKING_COLUMNS)
    )


@job
def customer_preferences(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    top: int = 10,
) -> DataFrame:
    """Rank each loyalty customer's most ordered products by location and daypart, to recommend at sign-in."""
    star = StarSchema(spark, source_dir, warehouse_dir)
    top_products = get_top_products(
        star.lines, ["frequentcustomerid", "locationid"], top
    )
    ranked = top_products.join(star.customers, "frequentcustomerid")
    return star.warehouse[CUSTOMER_PREFERENCES].replace(
        ranked.select(*CUSTOMER_PREFERENCES.keys, *_RANKING_COLUMNS)
    )
