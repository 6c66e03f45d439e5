"""Incremental load of sent surveys, invitations with their answers, visit answers and skips.

A survey row depends on several inputs that can arrive in any order. Each input is therefore staged on
arrival, and a run uses all staged data to derive rows for only the orders affected by new input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.dimensions.organizations import locations, with_organization_id
from trayline.dimensions.settings import SURVEYS, get_survey_definitions
from trayline.facts import surveys
from trayline.facts.orders import FROM_DOCUMENTS, track_latest_documents
from trayline.facts.surveys import (
    FIRST_ANSWER_ONLY,
    INVITATIONS,
    SENT_SURVEYS,
    VISIT_SURVEYS,
)
from trayline.facts.timings import SESSION_KEY
from trayline.functions.times import epoch_to_date, epoch_to_timestamp
from trayline.jobs import job
from trayline.operators.probing import BatchKeys, concerning
from trayline.operators.reshape import union_all
from trayline.reports.ratings import update_menu_ratings, aggregate_survey_ratings
from trayline.session import materialize, materialize_all, run_concurrently
from trayline.sources.bookkeeping import (
    Deliveries,
    FolderRegistry,
    advance_watermarks,
    with_arrival_folder,
)
from trayline.sources.feeds import Feeds
from trayline.sources.warehouse import TableSpec, Warehouse
from trayline.staging.entities import ORDER_KEY
from trayline.star import SURVEY_LOAD

_DAILY_PARTITIONING = {
    "partition_by": ("received_date",),
    "key_dates": ("received_date",),
}

STAGED_ORDERS = TableSpec(
    "stg_survey_orders",
    ORDER_KEY,
    partition_by=("received_date",),
    mark="version.syscosmosts",
)
STAGED_ANSWERS = TableSpec(
    "stg_survey_answers",
    ("surveytransid", "itemid", "syscosmosts"),
    **_DAILY_PARTITIONING,
)
STAGED_SKIPS = TableSpec(
    "stg_survey_skips", ("id", "bronze_folderpath"), **_DAILY_PARTITIONING
)
# Orders that reference a survey their organization has not defined yet.
AWAITING_SURVEY = TableSpec("stg_awaiting_survey", (*ORDER_KEY, "surveyid"))


def _stage_inputs(
    warehouse: Warehouse, docs: DataFrame, events: DataFrame, answers: DataFrame
) -> DataFrame:
    """Stage the incoming records and return the keys of the affected orders."""
    partition_columns = {"received_date": epoch_to_date("syscosmosts")}
    sent, skips = materialize_all(
        surveys.get_latest_sent_surveys(events),
        surveys.get_skip_events(events).drop("eventdata").distinct(),
    )
    warehouse.insert_new(
        {
            SENT_SURVEYS: sent,
            STAGED_SKIPS: skips.withColumns(partition_columns),
            STAGED_ANSWERS: answers.distinct().withColumns(partition_columns),
        }
    )
    latest_docs = track_latest_documents(warehouse[STAGED_ORDERS], docs)
    sessions = skips.withColumnRenamed("token", "ordersessionid")
    orders_with_skips = concerning(
        warehouse[STAGED_ORDERS].read(), sessions, SESSION_KEY
    )
    affected_answers = concerning(
        warehouse[STAGED_ANSWERS].read(), answers, ["surveytransid"]
    )
    return union_all(
        df.select(*ORDER_KEY)
        for df in (
            sent,
            latest_docs,
            orders_with_skips,
            _with_order_key(affected_answers),
        )
    )


def _with_order_key(answers: DataFrame) -> DataFrame:
    return answers.withColumnRenamed("orderid", "transactionheaderid")


def _read_staged_for_orders(
    warehouse: Warehouse, order_keys: DataFrame
) -> list[DataFrame]:
    """Read the staged orders, sent surveys, answers and skips for ``order_keys``.

    All versions of each answer are included, because an edit can reassign it to another order.
    """
    batch_keys = BatchKeys(order_keys, ORDER_KEY)
    all_answers = warehouse[STAGED_ANSWERS].read()
    orders, sent = (
        batch_keys.among(warehouse[spec].read())
        for spec in (STAGED_ORDERS, SENT_SURVEYS)
    )
    answers = concerning(
        all_answers, batch_keys.among(_with_order_key(all_answers)), ["surveytransid"]
    )
    sessions = orders.withColumnRenamed("ordersessionid", "token")
    skips = concerning(
        warehouse[STAGED_SKIPS].read(), sessions, ["locationid", "token"]
    )
    return materialize_all(orders, sent, answers, skips)


def _load_survey_tables(
    warehouse: Warehouse, feeds: Feeds, run_number: int, *arrivals: DataFrame
) -> None:
    locations_df, definitions = materialize_all(
        locations(feeds.org_feed), get_survey_definitions(feeds.config_feed)
    )
    run_col = F.lit(run_number)
    invitations_table = warehouse[INVITATIONS]
    pending_table = warehouse[AWAITING_SURVEY]
    affected_keys = _stage_inputs(warehouse, *arrivals)
    pending_orders = with_organization_id(
        pending_table.read_or(affected_keys.selectExpr("*", "'' AS surveyid")),
        locations_df,
    )
    resolved_keys = BatchKeys(
        pending_orders.join(definitions, list(SURVEYS.keys), "left_semi"),
        AWAITING_SURVEY.keys,
    )
    orders, sent, answers, skips = _read_staged_for_orders(
        warehouse, affected_keys.union(resolved_keys.rows.drop("surveyid"))
    )

    def load_item_surveys() -> None:
        invitations = surveys.build_invitations(sent, orders, locations_df).join(
            definitions, list(SURVEYS.keys), "left_semi"
        )
        invitations = materialize(invitations.withColumn("loaded_in_run", run_col))
        invitations_table.insert_new(invitations)
        first_answers = surveys.get_first_item_answers(answers, locations_df).join(
            orders, list(ORDER_KEY), "left_semi"
        )
        invitations_table.update(
            first_answers.withColumn("answered_in_run", run_col),
            policy=FIRST_ANSWER_ONLY,
        )
        update_menu_ratings(
            warehouse,
            feeds,
            aggregate_survey_ratings(
                concerning(invitations_table.read(), invitations, ["itemid"])
            ),
            "guests",
        )

    def load_visit_surveys() -> None:
        visits = surveys.visit_survey_rows(
            answers, skips, orders, locations_df, definitions
        )
        warehouse[VISIT_SURVEYS].insert_new(visits.withColumn("loaded_in_run", run_col))

    def stage_undefined_surveys() -> None:
        survey_refs = union_all(
            [
                sent.withColumn("surveyid", F.explode("surveyids")),
                _with_order_key(answers),
            ]
        )
        unmatched_refs = with_organization_id(survey_refs, locations_df).join(
            definitions, list(SURVEYS.keys), "left_anti"
        )
        pending_table.insert_new(
            unmatched_refs.select(*AWAITING_SURVEY.keys).distinct()
        )

    run_concurrently(
        warehouse.spark,
        [load_item_surveys, load_visit_surveys, stage_undefined_surveys],
    )
    pending_table.replace_keys(resolved_keys, resolved_keys.rows.limit(0))
    advance_watermarks(
        warehouse,
        [
            SENT_SURVEYS,
            INVITATIONS,
            VISIT_SURVEYS,
            STAGED_ORDERS,
            STAGED_ANSWERS,
            STAGED_SKIPS,
        ],
    )


def read_stored_surveys(warehouse: Warehouse) -> DataFrame:
    """Return all stored invitations, visit answers and skips, with the runs in which each was loaded and answered."""
    items = (
        warehouse[INVITATIONS]
        .read()
        .selectExpr("*", "'item' AS kind", "itemrating AS rating")
    )
    visits = (
        warehouse[VISIT_SURVEYS]
        .read()
        .selectExpr(
            "*",
            f"if(sourceid = {FROM_DOCUMENTS}, 'visit', 'skip') AS kind",
            "surveyrating AS rating",
            "nvl2(surveytransid, loaded_in_run, NULL) AS answered_in_run",
        )
    )
    return union_all([items, visits]).select(
        "kind",
        *INVITATIONS.keys,
        "surveytransid",
        "rating",
        "is_responded",
        "completed_at",
        "dateid",
        "loaded_in_run",
        "answered_in_run",
    )


@job
def load_surveys(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str,
    before: str | None = None,
    since: str | None = None,
) -> None:
    """Load surveys from pending orders, events and answers, optionally only those before an hour (``yyyy/MM/dd/HH``).

    Rows stay staged until late-arriving orders, invitations and survey definitions are available. Stored
    rows are immutable, except that an unanswered invitation is updated with its first answer. Menu ratings
    are refreshed for the affected items. Rerun the job to resume an interrupted load.
    ``since`` excludes history before that hour from the scan for pending folders.
    """
    feeds = Feeds(spark, source_dir, before, since)
    warehouse = Warehouse(spark, warehouse_dir)
    registry = FolderRegistry(warehouse, SURVEY_LOAD)
    answers = with_arrival_folder(
        feeds.survey_responses, "answers", epoch_to_timestamp("syscosmosts")
    )
    load_batch = partial(_load_survey_tables, warehouse, feeds, registry.run_number)
    registry.load_pending(
        load_batch,
        feeds.deliveries("order_docs"),
        feeds.deliveries("device_events"),
        Deliveries(answers),
    )


@job
def load_survey_warehouse(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    split_at: str = "2026/03/09/00",
) -> DataFrame:
    """Backfill the survey facts up to the hour ``split_at``, load the rest incrementally, and return the stored rows."""
    warehouse = Warehouse(spark, warehouse_dir)
    load_surveys(spark, source_dir, warehouse.folder, before=split_at)
    load_surveys(spark, source_dir, warehouse.folder)
    return read_stored_surveys(warehouse)
