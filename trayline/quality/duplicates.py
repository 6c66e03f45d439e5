"""Deduplication of stored survey answer and abandoned order histories."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.facts.abandoned import read_abandoned_orders
from trayline.facts.lines import LINES, PLACEHOLDER
from trayline.facts.orders import ORDERS
from trayline.facts.timings import SESSION_KEY
from trayline.jobs import job
from trayline.operators.probing import BatchKeys
from trayline.operators.reshape import union_labelled
from trayline.operators.skew import broadcast_if_few
from trayline.quality.validation import (
    find_duplicate_hashes,
    require_parents,
    require_unique,
)
from trayline.session import map_concurrently, materialize
from trayline.sources.feeds import Feeds
from trayline.sources.warehouse import TableSpec, Warehouse
from trayline.staging.entities import ORDER_KEY

ANSWER_KEY = ("locationid", "orderid", "surveyid", "surveytransid", "itemid")
SURVEY_HISTORIES = {
    kind: TableSpec(f"{kind}_survey_history", ANSWER_KEY) for kind in ("visit", "item")
}


def deduplicate(
    df: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``version_columns``, with the number of dropped duplicates in ``removed``.

    Key hashes identify candidate duplicates, and only those rows are grouped. The latest row and the
    count come from a single aggregation, so duplicates are combined map-side before the shuffle.
    """
    duplicate_hashes = broadcast_if_few(materialize(find_duplicate_hashes(df, keys)))
    hashed_df = df.drop("removed").withColumn("key_hash", F.xxhash64(*keys))
    unique_df, candidates_df = (
        hashed_df.join(duplicate_hashes, "key_hash", how).drop("key_hash")
        for how in ("left_anti", "left_semi")
    )
    value_columns = [
        name for name in candidates_df.columns if name not in (*keys, *version_columns)
    ]
    latest_df = candidates_df.groupBy(*keys).agg(
        F.max(F.struct(*version_columns, *value_columns)).alias("survivor"),
        F.expr("count(*) - 1 AS removed"),
    )
    return unique_df.withColumn("removed", F.lit(0)).unionByName(
        latest_df.select(*keys, "survivor.*", "removed")
    )


def deduplicate_answers(
    warehouse: Warehouse, spec: TableSpec, history: DataFrame
) -> DataFrame:
    """Overwrite the table ``spec`` with the latest version of each answer in ``history`` and return the result."""
    deduplicated = warehouse[spec].replace(
        deduplicate(history, ANSWER_KEY, ["syscosmosts"])
    )
    require_unique(deduplicated, ANSWER_KEY, spec.name)
    return deduplicated


@job
def dedup_survey_history(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store only the latest version of each visit and item answer, and return them with their duplicate counts."""
    responses = Feeds(spark, source_dir).survey_responses
    warehouse = Warehouse(spark, warehouse_dir)
    histories = {
        "visit": responses.filter("itemid IS NULL"),
        "item": responses.filter("itemid IS NOT NULL"),
    }

    def deduplicate_table(kind: str) -> DataFrame:
        deduplicated = deduplicate_answers(
            warehouse, SURVEY_HISTORIES[kind], histories[kind]
        )
        return deduplicated.select(
            *ANSWER_KEY, "rating", "surveytransstatus", "syscosmosts", "removed"
        )

    return union_labelled(
        dict(zip(histories, map_concurrently(spark, deduplicate_table, histories))),
        "table_name",
    )


@job
def remove_repeated_abandonments(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Keep one abandoned order header per session to avoid double counting, preferring one with a real order id.

    Placed orders are never modified. Lines are deleted before their headers, so an interrupted run leaves no
    orphaned lines and a rerun completes the cleanup. Returns the retained headers with their ``removed`` counts.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    abandoned = read_abandoned_orders(warehouse)
    preferred_header_id = F.expr(
        "max(struct(orderid <> 'ord-', transactionheaderid)).transactionheaderid AS survivor"
    )
    sessions = abandoned.groupBy(*SESSION_KEY).agg(
        preferred_header_id, F.expr("count(*) - 1 AS removed")
    )
    duplicated_sessions = materialize(sessions.filter("removed > 0"))
    duplicates = abandoned.join(duplicated_sessions, list(SESSION_KEY)).filter(
        "transactionheaderid <> survivor"
    )
    duplicates = duplicates.withColumn("itemtype", F.lit(PLACEHOLDER))
    for spec, type_column in ((LINES, "itemtype"), (ORDERS, "sourceid")):
        warehouse[spec].replace_keys(
            BatchKeys(duplicates, (*ORDER_KEY, type_column)),
            warehouse[spec].read().limit(0),
        )

    retained_headers = read_abandoned_orders(warehouse)
    require_unique(retained_headers, SESSION_KEY, ORDERS.name)
    require_parents(
        warehouse[LINES].read(), warehouse[ORDERS].read(), ORDER_KEY, LINES.name
    )
    return retained_headers.join(
        duplicated_sessions, list(SESSION_KEY), "left"
    ).selectExpr(
        *SESSION_KEY,
        "transactionheaderid",
        "orderid",
        "orderstatus",
        "orderdateutc",
        "coalesce(removed, 0) AS removed",
    )
