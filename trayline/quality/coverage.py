"""Detection of missing hourly partitions and out-of-order data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.functions.numbers import rounded_ratio
from trayline.functions.times import dateid, folder_hour, extract_hour_suffix
from trayline.jobs import job
from trayline.operators.reshape import union_labelled
from trayline.session import materialize
from trayline.sources.bookkeeping import OPEN_HOURS
from trayline.sources.feeds import Feeds


def _aggregate_hourly_arrivals(sources: Mapping[str, DataFrame]) -> DataFrame:
    projected_dfs = {
        entity: df.select("bronze_folderpath", "id", "syscosmosts")
        for entity, df in sources.items()
    }
    return (
        union_labelled(projected_dfs, "entity")
        .groupBy("entity", extract_hour_suffix("bronze_folderpath").alias("folder"))
        .agg(
            F.count_distinct("id").alias("file_count"),
            F.min("syscosmosts").alias("min_version"),
            F.max("syscosmosts").alias("max_version"),
        )
        .withColumn("hour", folder_hour("folder"))
    )


def _build_expected_hours(
    hourly_arrivals: DataFrame, entities: Sequence[str]
) -> DataFrame:
    """Build one row per entity and hour from the first arrival to the last, with ``age`` in hours before the last."""
    return (
        hourly_arrivals.selectExpr(
            "max(hour) AS last_hour", "bigint(max(hour) - min(hour)) DIV 3600 AS span"
        )
        .selectExpr("last_hour", "explode(sequence(0, span)) AS age")
        .selectExpr("age", "timestampadd(HOUR, -age, last_hour) AS hour")
        .withColumn("entity", F.explode(F.lit(list(entities))))
    )


def compute_hourly_coverage(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per entity and expected hour.

    A negative ``gap_minutes`` indicates versions older than the latest version in the previous non-empty hour.
    """
    # A single scan reduces the input to one row per entity and hour, regardless of data volume.
    hourly_arrivals = materialize(_aggregate_hourly_arrivals(sources))
    status_expr = f"CASE WHEN age < {OPEN_HOURS} THEN 'open' WHEN file_count > 0 THEN 'completed' ELSE 'not found' END"
    return (
        _build_expected_hours(hourly_arrivals, list(sources))
        .join(hourly_arrivals, ["entity", "hour"], "left")
        .withColumn("dateid", dateid("hour"))
        .selectExpr(
            "entity",
            "dateid",
            f"{status_expr} AS hour_status",
            "coalesce(file_count, 0) AS file_count",
            "min_version",
            "max_version",
            "lag(max_version) IGNORE NULLS OVER (PARTITION BY entity ORDER BY hour) AS previous_max_version",
        )
        .withColumn(
            "gap_minutes",
            rounded_ratio(
                F.expr("min_version - previous_max_version"), F.lit(60), 20, 2
            ),
        )
    )


@job
def partition_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare expected and received order and event partitions to detect outages and late data."""
    feeds = Feeds(spark, source_dir)
    return compute_hourly_coverage(
        {"orders": feeds.order_docs, "events": feeds.device_events}
    )
