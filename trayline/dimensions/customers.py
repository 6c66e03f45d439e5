"""Customer dimension built from loyalty accounts."""

from pyspark.sql import DataFrame, SparkSession

from trayline.dimensions.members import FeedDimension
from trayline.jobs import job
from trayline.sources.feeds import Feeds
from trayline.sources.warehouse import TableSpec, Warehouse

CUSTOMERS = FeedDimension(
    TableSpec("dim_customer", ("frequentcustomerid",)),
    feed="customer_feed",
    attributes=(
        "organizationid",
        "firstname",
        "lastname",
        "email",
        "phone",
        "loyaltysource",
        "ordercount",
    ),
    version=("syscosmosts",),
    surrogate="customerkey",
)


@job
def dim_customer(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert loyalty accounts in load order, assigning stable, gapless surrogate keys and marking changed rows."""
    return CUSTOMERS.refresh(Warehouse(spark, warehouse_dir), Feeds(spark, source_dir))
