"""Identity resolution: find loyalty accounts that belong to the same person."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.jobs import job
from trayline.operators.graph import connected_components
from trayline.operators.skew import as_lookup
from trayline.session import materialize
from trayline.star import StarSchema

# Staff enter a number with this suffix when a guest does not provide a phone number.
PLACEHOLDER_PHONE_SUFFIX = "0000000"


def build_shared_contact_edges(accounts: DataFrame) -> DataFrame:
    """Build edges from each account to the lowest-id account in its organisation with the same phone or email.

    A contact shared by n accounts therefore produces n edges rather than n squared.
    """
    contacts = (
        accounts.filter("organizationid IS NOT NULL")
        .selectExpr(
            "frequentcustomerid AS node",
            "organizationid",
            "stack(2, 'phone', regexp_replace(phone, '[^0-9]', ''), 'email', lower(trim(email))) AS (kind, contact)",
        )
        .filter(
            f"contact <> '' AND NOT (kind = 'phone' AND endswith(contact, '{PLACEHOLDER_PHONE_SUFFIX}'))"
        )
    )
    join_keys = ["organizationid", "kind", "contact"]
    contact_stats = contacts.groupBy(*join_keys).agg(
        F.min("node").alias("other"), F.count("*").alias("holders")
    )
    return contacts.join(
        as_lookup(contact_stats.filter("holders > 1"), join_keys), join_keys
    ).select("node", "other")


def cluster_accounts(accounts: DataFrame) -> DataFrame:
    """Return each account with its cluster's id (the minimum account id), size and total order count."""
    accounts = materialize(
        accounts.select(
            "frequentcustomerid", "organizationid", "phone", "email", "ordercount"
        )
    )
    components = connected_components(
        build_shared_contact_edges(accounts)
    ).withColumnRenamed("node", "frequentcustomerid")
    labelled = accounts.join(components, "frequentcustomerid", "left").selectExpr(
        "frequentcustomerid",
        "organizationid",
        "coalesce(component, frequentcustomerid) AS cluster_id",
        "ordercount",
    )
    totals = labelled.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size"),
        F.sum("ordercount").alias("cluster_ordercount"),
    )
    with_totals = labelled.join(as_lookup(totals, ["cluster_id"]), "cluster_id")
    return with_totals.select("frequentcustomerid", "organizationid", *totals.columns)


@job
def customer_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster accounts transitively linked by shared phones or emails, so that each person counts as one customer."""
    return cluster_accounts(StarSchema(spark, source_dir).customers)
