"""Acceptance models for upsell offers and recommended modifiers.

To avoid leakage, features use only data available to the kiosk when it shows the recommendation.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.facts.modifiers import IMPRESSION_KEY
from trayline.facts.upsells import PROMPT_KEY, match_offers_to_selections
from trayline.jobs import job
from trayline.models.logistic import SCORE_FROM, fit_and_score_holdout
from trayline.staging.entities import ORDER_KEY
from trayline.star import StarSchema

OFFER_KEY = (*PROMPT_KEY, "offereditem")

_OFFER_CLASS = "concat_ws('/', left(offereditem, 3), item_class_type)"
OFFER_FEATURES = {
    "position": "string(offer_position)",
    "level": "offered_level",
    "item": "offereditem",
    "item_class": _OFFER_CLASS,
    "class_in_heat": f"concat({_OFFER_CLASS}, '/', is_hot)",
    "class_by_time": f"concat({_OFFER_CLASS}, '/', hh DIV 4)",
    "log_price": "log1p(greatest(itemunitprice, 0))",
    "is_member": "frequentcustomerid IS NOT NULL",
    "location": "locationid",
}
IMPRESSION_FEATURES = {
    "position": "string(shown_position)",
    # Scores are in [0, 1]. Scale them up so the shared L2 prior does not over-penalize their weight.
    "ranker_score": "4 * double(score)",
    "is_unscored": "score IS NULL",
    "preset": "pre_selected",
    "kind": "selection_type",
    "ranker": "strategy",
    "modifier": "modifierid",
    "modifier_class": "string(classification)",
    "log_price": "log1p(greatest(price, 0))",
}


def _feature_columns(features: Mapping[str, str]) -> list[Column]:
    return [F.expr(sql).alias(name) for name, sql in features.items()]


def build_offer_examples(star: StarSchema) -> DataFrame:
    """Build one example per prompt and offered item or category, at its first position, with label ``accepted``."""
    offers = (
        match_offers_to_selections(star.prompts, star.listings)
        .groupBy(*OFFER_KEY)
        .agg(
            F.expr("count(selecteditem) > 0 AS accepted"),
            F.min("offer_position").alias("offer_position"),
            F.expr("min_by(offered_level, offer_position) AS offered_level"),
        )
    )
    order_context = star.orders.selectExpr(
        *ORDER_KEY, "frequentcustomerid", "businessdate", "hour(orderdatelocal) AS hh"
    )
    items = star.menu_items.selectExpr(
        "menuitemid AS offereditem", "item_class_type", "itemunitprice"
    )
    weather = star.weather.selectExpr(
        "locationid", "weatherdate AS businessdate", "hh", "is_hot"
    )
    return (
        offers.join(order_context, list(ORDER_KEY))
        .join(items, "offereditem", "left")
        .join(weather, ["locationid", "businessdate", "hh"], "left")
        .select(
            *OFFER_KEY, "accepted", "businessdate", *_feature_columns(OFFER_FEATURES)
        )
    )


def build_impression_examples(star: StarSchema) -> DataFrame:
    """Build one example per modifier impression with a non-null ``selected`` label."""
    modifiers = star.modifiers.select("modifierid", "classification", "price")
    return (
        star.impressions.filter("selected IS NOT NULL")
        .join(modifiers, "modifierid", "left")
        .select(
            *IMPRESSION_KEY,
            "selected",
            "businessdate",
            *_feature_columns(IMPRESSION_FEATURES),
        )
    )


@job
def upsell_acceptance_model(
    spark: SparkSession, source_dir: str, score_from: str = SCORE_FROM
) -> DataFrame:
    """Train an acceptance model on offers before ``score_from`` and score offers on or after that date."""
    examples = build_offer_examples(StarSchema(spark, source_dir))
    scored = fit_and_score_holdout(
        examples, "accepted", list(OFFER_FEATURES), score_from
    )
    return scored.select(*OFFER_KEY, "accepted", "probability")


@job
def modifier_selection_model(
    spark: SparkSession, source_dir: str, score_from: str = SCORE_FROM
) -> DataFrame:
    """Train a selection model on modifier impressions before ``score_from`` and score those on or after that date."""
    examples = build_impression_examples(StarSchema(spark, source_dir))
    scored = fit_and_score_holdout(
        examples, "selected", list(IMPRESSION_FEATURES), score_from
    )
    return scored.select(*IMPRESSION_KEY, "selected", "probability")
