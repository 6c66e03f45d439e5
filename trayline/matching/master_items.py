"""Master IDs for items that are listed more than once on a menu."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.dimensions.menu import LISTING_KEY
from trayline.dimensions.organizations import with_organization_id
from trayline.functions.names import uuid5
from trayline.jobs import job
from trayline.operators.skew import as_lookup
from trayline.sources.warehouse import TableSpec
from trayline.star import StarSchema

MASTER_ITEMS = TableSpec("master_items", LISTING_KEY)


def find_duplicate_listings(
    listings: DataFrame, order_lines: DataFrame, sites: DataFrame
) -> DataFrame:
    """Return listings that share a location and name, with a stable master ID derived from both."""
    name_keys = ["locationid", "name_key"]
    item_keys = ["locationid", "menuitemid"]
    normalized = listings.selectExpr(
        *LISTING_KEY, "lower(trim(menuitemname)) AS name_key"
    )
    duplicate_names = as_lookup(
        normalized.groupBy(*name_keys).count().filter("count > 1"), name_keys
    )
    master_id = F.concat(
        F.lit("mstritm-"), uuid5(uuid.NAMESPACE_DNS, F.concat_ws(":", *name_keys))
    )
    sales = order_lines.groupBy(*item_keys).agg(F.count("*").alias("instance_count"))
    duplicates = normalized.join(
        duplicate_names.withColumn("masteritemid", master_id), name_keys
    ).join(sales, item_keys, "left")
    return with_organization_id(duplicates, sites).select(
        *LISTING_KEY, "organizationid", "name_key", "masteritemid", "instance_count"
    )


@job
def master_items(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the master IDs of duplicate listings so that an item's sales are not split across IDs."""
    star = StarSchema(spark, source_dir, warehouse_dir)
    return star.warehouse[MASTER_ITEMS].replace(
        find_duplicate_listings(star.listings, star.lines, star.sites)
    )
