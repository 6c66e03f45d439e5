"""Guest surveys: invitations to rate items, their answers, and answers about the whole visit."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.dimensions.organizations import locations, with_timezone
from trayline.dimensions.settings import SURVEYS, get_survey_definitions
from trayline.facts.orders import (
    FROM_DOCUMENTS,
    FROM_EVENTS,
    kept_documents,
    get_order_deliveries,
)
from trayline.facts.timings import SESSION_KEY
from trayline.functions.payloads import parse_payload
from trayline.functions.text import join_distinct_values
from trayline.functions.times import (
    dateid,
    epoch_to_date,
    epoch_to_timestamp,
    parse_iso_timestamp,
    to_local_time,
)
from trayline.jobs import job
from trayline.operators.merge import MergePolicy, update
from trayline.operators.ranking import first_per_key, latest_per_key
from trayline.operators.reshape import union_all
from trayline.operators.skew import as_lookup
from trayline.session import cached
from trayline.sources.feeds import Feeds
from trayline.sources.warehouse import TableSpec, Warehouse
from trayline.staging.entities import ORDER_KEY
from trayline.staging.events import EVENT_VERSION, kiosk_events

INVITATION_KEY = (*ORDER_KEY, "surveyid", "itemid")

SENT_SURVEYS = TableSpec(
    "fact_sent_surveys", SESSION_KEY, partition_by=("received_date",)
)
INVITATIONS = TableSpec(
    "fact_survey_invitations", INVITATION_KEY, partition_by=("received_date",)
)
VISIT_SURVEYS = TableSpec(
    "fact_visit_surveys",
    ("sourceid", *ORDER_KEY, "surveytransid"),
    partition_by=("received_date",),
)

FIRST_ANSWER_ONLY = MergePolicy(frozen="surveytransid IS NOT NULL")

_SENT_SURVEY_SCHEMA = "struct<orderId string, surveyIds string, itemId string>"


def _parse_id_list(column: str) -> Column:
    """Parse a JSON array or comma-separated string into an array of distinct, non-blank ids."""
    json_array = F.when(
        F.trim(column).startswith("["), F.from_json(column, "array<string>")
    )
    ids = F.transform(
        F.coalesce(json_array, F.split(column, ",")), lambda value: F.trim(value)
    )
    return F.array_distinct(F.filter(ids, lambda value: value != ""))


def _parse_completion_time(column: str) -> Column:
    return F.coalesce(parse_iso_timestamp(column), epoch_to_timestamp("syscosmosts"))


def get_latest_sent_surveys(events: DataFrame) -> DataFrame:
    """Return the latest survey sent in each session, with its ``surveyids`` and ``itemids`` arrays."""
    sent_events = kiosk_events(
        events, "eventcategory = 'Survey' AND eventtype = 'Sent' AND token <> ''"
    )
    return (
        latest_per_key(sent_events, ["locationid", "token"], EVENT_VERSION)
        .withColumn(
            "payload",
            parse_payload(
                "eventdata", _SENT_SURVEY_SCHEMA, nested=("surveyIds", "itemId")
            ),
        )
        .select(
            "locationid",
            F.col("token").alias("ordersessionid"),
            F.col("payload.orderId").alias("transactionheaderid"),
            _parse_id_list("payload.surveyIds").alias("surveyids"),
            _parse_id_list("payload.itemId").alias("itemids"),
            parse_iso_timestamp("eventinstant").alias("issued_at"),
            F.expr("false AS is_responded"),
            epoch_to_date("syscosmosts").alias("received_date"),
            *EVENT_VERSION,
        )
    )


def build_invitations(
    sent_surveys_df: DataFrame, orders: DataFrame, locations_df: DataFrame
) -> DataFrame:
    """Build one unanswered row per known order, survey and item. A survey sent without items has a null ``itemid``."""
    exploded = (
        sent_surveys_df.withColumn("surveyid", F.explode("surveyids"))
        .withColumn("itemid", F.explode_outer("itemids"))
        .join(orders.select(*ORDER_KEY).distinct(), list(ORDER_KEY), "left_semi")
    )
    return (
        latest_per_key(exploded, INVITATION_KEY, EVENT_VERSION)
        .join(locations_df, "locationid", "left")
        .withColumn("issued_local", to_local_time("issued_at"))
        .withColumn("dateid", dateid("issued_local"))
        .selectExpr(
            *INVITATION_KEY,
            "ordersessionid",
            "organizationid",
            "issued_at",
            "string(NULL) AS surveytransid",
            "is_responded",
            "dateid",
            "received_date",
            "syscosmosts",
        )
    )


def get_first_item_answers(responses: DataFrame, locations_df: DataFrame) -> DataFrame:
    """Deduplicate item answers to their latest version, then return the first answer per invitation."""
    latest_responses = latest_per_key(
        responses.filter("itemid IS NOT NULL"),
        ["surveytransid", "itemid"],
        ["syscosmosts"],
    )
    answers = latest_responses.withColumnsRenamed(
        {"orderid": "transactionheaderid", "rating": "itemrating"}
    )
    return (
        with_timezone(
            first_per_key(answers, INVITATION_KEY, ["syscosmosts", "surveytransid"]),
            locations_df,
        )
        .withColumn("completed_at", _parse_completion_time("surveycompletedtimestamp"))
        .withColumn("completed_local", to_local_time("completed_at"))
        .withColumn("dateid", dateid("completed_local"))
        .selectExpr(
            *INVITATION_KEY,
            "surveytransid",
            "itemrating",
            "surveytransstatus <=> '2' AS is_responded",
            "completed_at",
            "dateid",
        )
    )


def apply_answers_to_invitations(
    invitations: DataFrame, answers: DataFrame, surveys: DataFrame
) -> DataFrame:
    """Filter invitations to known surveys and merge answers into those that are still unanswered."""
    valid_invitations = invitations.join(surveys, list(SURVEYS.keys), "left_semi")
    return update(valid_invitations, answers, INVITATION_KEY, FIRST_ANSWER_ONLY)


def get_skip_events(events: DataFrame) -> DataFrame:
    """Return the ``SurveySkipped`` events that have a session token, including redeliveries."""
    skip_condition = "eventmodule = 'kiosk' AND eventcategory = 'Survey' AND eventtype = 'SurveySkipped' AND token <> ''"
    return kiosk_events(events, skip_condition)


def visit_survey_rows(
    responses: DataFrame,
    events: DataFrame,
    orders: DataFrame,
    locations_df: DataFrame,
    surveys: DataFrame,
) -> DataFrame:
    """Union visit-level answers for known orders and surveys with a row per order whose session skipped the survey."""
    answers = (
        latest_per_key(
            responses.filter("itemid IS NULL"), ["surveytransid"], ["syscosmosts"]
        )
        .selectExpr(
            f"{FROM_DOCUMENTS} AS sourceid",
            "locationid",
            "orderid AS transactionheaderid",
            "surveytransid",
            "surveyid",
            "rating AS surveyrating",
            r"coalesce(surveytype, if(rating RLIKE r'^[0-9]+\z', 1, 2)) AS surveytype",
            "surveycompletedtimestamp AS completed_text",
            "syscosmosts",
        )
        .join(orders.select(*ORDER_KEY), list(ORDER_KEY), "left_semi")
    )
    event_session_key = ["locationid", "token"]
    skips = (
        as_lookup(
            latest_per_key(get_skip_events(events), event_session_key, EVENT_VERSION),
            event_session_key,
        )
        .selectExpr(
            f"{FROM_EVENTS} AS sourceid",
            "locationid",
            "token AS ordersessionid",
            "eventinstant AS completed_text",
            "syscosmosts",
        )
        .join(orders.select(*SESSION_KEY, "transactionheaderid"), list(SESSION_KEY))
    )
    return (
        union_all([answers, skips])
        .join(locations_df, "locationid", "left")
        .join(
            surveys.selectExpr(*SURVEYS.keys, "true AS is_known"),
            list(SURVEYS.keys),
            "left",
        )
        .filter(f"is_known OR sourceid = {FROM_EVENTS}")
        .withColumn("completed_at", _parse_completion_time("completed_text"))
        .withColumn("completed_local", to_local_time("completed_at"))
        .withColumns(
            {
                "dateid": dateid("completed_local"),
                "received_date": epoch_to_date("syscosmosts"),
            }
        )
        .selectExpr(
            *VISIT_SURVEYS.keys,
            "surveyid",
            "organizationid",
            "surveyrating",
            "surveytype",
            "completed_at",
            "completed_local",
            "dateid",
            "received_date",
            "syscosmosts",
        )
    )


def load_invitations(warehouse: Warehouse, feeds: Feeds) -> None:
    """Insert new sent surveys and new invitations."""
    orders = get_order_deliveries(feeds.order_docs)
    locations_df = locations(feeds.org_feed)
    with cached(get_latest_sent_surveys(feeds.device_events)) as sent_surveys_df:
        warehouse[SENT_SURVEYS].insert_new(sent_surveys_df)
        warehouse[INVITATIONS].insert_new(
            build_invitations(sent_surveys_df, orders, locations_df)
        )


def load_item_answers(
    warehouse: Warehouse, answers: DataFrame, surveys: DataFrame
) -> None:
    """Rewrite partitions with a pending answer or an unknown survey using :func:`apply_answers_to_invitations`."""

    def find_affected_rows(stored: DataFrame) -> DataFrame:
        newly_answered = stored.filter("surveytransid IS NULL").join(
            answers, list(INVITATION_KEY), "left_semi"
        )
        return newly_answered.unionByName(
            stored.join(surveys, list(SURVEYS.keys), "left_anti")
        )

    with cached(answers):
        warehouse[INVITATIONS].rewrite(
            find_affected_rows,
            lambda stored: apply_answers_to_invitations(stored, answers, surveys),
        )


@job
def sent_surveys(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store the survey sent in each session, even if its order is unknown, so that lost invitations can be traced."""
    table = Warehouse(spark, warehouse_dir)[SENT_SURVEYS]
    table.insert_new(get_latest_sent_surveys(Feeds(spark, source_dir).device_events))
    id_list_columns = [
        join_distinct_values(name).alias(name) for name in ("surveyids", "itemids")
    ]
    return table.read().select(
        *SESSION_KEY, "transactionheaderid", *id_list_columns, "issued_at"
    )


@job
def survey_invitations(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store one invitation per order, survey and item, so that response rates have a denominator."""
    warehouse = Warehouse(spark, warehouse_dir)
    load_invitations(warehouse, Feeds(spark, source_dir))
    return (
        warehouse[INVITATIONS]
        .read()
        .select(*INVITATION_KEY, "ordersessionid", "organizationid", "issued_at")
    )


@job
def item_survey_responses(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update each invitation with its first answer, and drop invitations to surveys that do not exist."""
    feeds = Feeds(spark, source_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    load_invitations(warehouse, feeds)
    answers = get_first_item_answers(feeds.survey_responses, locations(feeds.org_feed))
    load_item_answers(warehouse, answers, get_survey_definitions(feeds.config_feed))
    return warehouse[INVITATIONS].read().select(*answers.columns)


@job
def visit_surveys(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert new visit-level answers and skipped surveys, so that both can be counted by local hour."""
    feeds = Feeds(spark, source_dir)
    table = Warehouse(spark, warehouse_dir)[VISIT_SURVEYS]
    orders = kept_documents(feeds.order_docs)
    locations_df = locations(feeds.org_feed)
    surveys = get_survey_definitions(feeds.config_feed)
    table.insert_new(
        visit_survey_rows(
            feeds.survey_responses, feeds.device_events, orders, locations_df, surveys
        )
    )
    return table.read().drop("received_date", "syscosmosts", "loaded_in_run")
