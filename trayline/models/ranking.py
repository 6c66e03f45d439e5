"""Personalized menu ranking per loyalty customer and location."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.dimensions.menu import IS_SELLABLE
from trayline.jobs import job
from trayline.models.logistic import SCORE_FROM
from trayline.operators.ranking import top_k_per_key
from trayline.operators.skew import as_lookup
from trayline.session import materialize
from trayline.star import StarSchema

# Weight of the location's popularity prior, as an equivalent number of the customer's own purchases.
POPULARITY_WEIGHT = 10

_CUSTOMER_LOCATION_KEY = ["frequentcustomerid", "locationid"]
_LOCATION_ITEM_KEY = ["locationid", "menuitemid"]


def rank_menus(purchases: DataFrame, candidates: DataFrame, top: int) -> DataFrame:
    """Return the ``top`` items from a location's ``candidates`` for each customer with ``purchases`` there.

    An item's score is the customer's purchase count at the location plus ``POPULARITY_WEIGHT`` times
    its share of the location's sales: an unnormalized Dirichlet-multinomial posterior. An item the
    customer never bought can only rank if it is among the location's ``top``, so only those and the
    customer's purchased items are scored, avoiding a customer-item cross join.
    """
    purchase_counts = materialize(
        purchases.groupBy(*_CUSTOMER_LOCATION_KEY, "menuitemid").agg(
            F.count("*").alias("purchases")
        )
    )
    item_sales = purchase_counts.groupBy(*_LOCATION_ITEM_KEY).agg(
        F.sum("purchases").alias("sold")
    )
    smoothed = candidates.join(item_sales, _LOCATION_ITEM_KEY, "left").selectExpr(
        *_LOCATION_ITEM_KEY, "coalesce(sold, 0) + 1 AS sold"
    )
    totals = as_lookup(
        smoothed.groupBy("locationid").agg(F.sum("sold").alias("total")), ["locationid"]
    )
    popularity = smoothed.join(totals, "locationid").selectExpr(
        *_LOCATION_ITEM_KEY, f"{POPULARITY_WEIGHT} * sold / total AS crowd_score"
    )
    customer_purchases = purchase_counts.filter("frequentcustomerid IS NOT NULL")
    customer_locations = customer_purchases.select(*_CUSTOMER_LOCATION_KEY).distinct()

    best_sellers = top_k_per_key(
        popularity,
        ["locationid"],
        [F.desc("crowd_score"), "menuitemid"],
        top,
        "crowd_rank",
    )
    baseline_scores = customer_locations.join(
        as_lookup(best_sellers, ["locationid"]), "locationid"
    ).selectExpr(*_CUSTOMER_LOCATION_KEY, "menuitemid", "crowd_score AS score")
    personal_scores = customer_purchases.join(
        popularity, _LOCATION_ITEM_KEY
    ).selectExpr(
        *_CUSTOMER_LOCATION_KEY, "menuitemid", "purchases + crowd_score AS score"
    )
    scores = (
        baseline_scores.union(personal_scores)
        .groupBy(*_CUSTOMER_LOCATION_KEY, "menuitemid")
        .agg(F.max("score").alias("score"))
    )
    ranked = top_k_per_key(
        scores,
        _CUSTOMER_LOCATION_KEY,
        [F.desc("score"), "menuitemid"],
        top,
        "item_rank",
    )
    return ranked.select(*_CUSTOMER_LOCATION_KEY, "item_rank", "menuitemid", "score")


@job
def personal_menu_ranking(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: str = SCORE_FROM,
    top: int = 10,
) -> DataFrame:
    """Rank the top menu items for each loyalty customer and location, using purchases before ``as_of``."""
    star = StarSchema(spark, source_dir, warehouse_dir)
    purchases = star.lines.filter(
        "itemtype = 'item' AND menuitemid IS NOT NULL"
    ).filter(F.col("businessdate") < as_of)
    sellable = star.menu_items.filter(f"entitytype = 'Item' AND {IS_SELLABLE}")
    candidates = (
        star.listings.select(*_LOCATION_ITEM_KEY)
        .distinct()
        .join(sellable, "menuitemid", "left_semi")
    )
    return rank_menus(purchases, candidates, top)
