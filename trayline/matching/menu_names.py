"""Fuzzy name matching of modifiers to the menu items they duplicate."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.dimensions.modifiers import IS_OFFERED, get_item_modifier_groups
from trayline.dimensions.organizations import build_tenant_filter
from trayline.features.modifiers import get_tenant_catalogs
from trayline.functions.names import normalize_name, sort_words, trigrams
from trayline.functions.numbers import rounded_ratio
from trayline.jobs import job
from trayline.operators.ranking import top_k_per_key
from trayline.operators.reshape import union_labelled
from trayline.operators.similarity import jaccard_join
from trayline.operators.skew import as_lookup, distinct_keys, salted_join
from trayline.session import materialize_all
from trayline.sources.warehouse import TableSpec
from trayline.star import StarSchema

MODIFIER_MATCHES = TableSpec(
    "modifier_item_matches", ("locationid", "catalogid", "modifierid")
)

MIN_SIMILARITY = 0.4
MIN_SCORE = 70.0
MAX_CANDIDATES = 10

# Keywords that identify instruction (non-food) groups, and size or flavor variants of an item.
INSTRUCTION_GROUPS = ("level", "change", "sauce choice")
SIZE_WORDS = ("small", "regular", "large")
FLAVOR_WORDS = (
    "vanilla",
    "chocolate",
    "strawberry",
    "blueberry",
    "cucumber",
    "hibiscus",
    "lavender",
)


def with_name_keys(df: DataFrame, name_col: str, prefix: str) -> DataFrame:
    """Add the normalized name as ``<prefix>_text`` and its word-sorted form as ``<prefix>_key``."""
    normalized = df.withColumn(f"{prefix}_text", normalize_name(name_col))
    return normalized.withColumn(f"{prefix}_key", sort_words(f"{prefix}_text"))


def find_similar_items(
    rules: DataFrame, menu_items: DataFrame, min_similarity: float, top: int
) -> DataFrame:
    """Return each modifier's ``top`` non-deleted items in the same catalog, ranked by trigram name similarity.

    Names are compared once per distinct key. Items that share a key tie and are ordered by ascending ID,
    so only the first ``top`` per key can rank and the rest are pruned before the join.
    """
    modifiers = rules.select(
        "catalogid", "modifierid", "modifiername", "price"
    ).distinct()
    items = menu_items.filter("NOT is_item_deleted").select(
        "catalogid", "menuitemid", "menuitemname", "itemunitprice"
    )
    modifiers = with_name_keys(modifiers, "modifiername", "modifier")
    items = with_name_keys(items, "menuitemname", "item")
    items = top_k_per_key(
        items, ["catalogid", "item_key"], ["menuitemid"], top, "namesake"
    )
    modifiers, items = materialize_all(modifiers, items)

    pairs = jaccard_join(
        modifiers.selectExpr("catalogid AS block", "modifier_key AS text"),
        items.selectExpr("catalogid AS block", "item_key AS text"),
        trigrams,
        min_similarity,
    ).toDF("catalogid", "modifier_key", "item_key", "similarity")
    join_keys = ["catalogid", "modifier_key"]
    candidates = pairs.join(items, ["catalogid", "item_key"])
    ranked = top_k_per_key(
        candidates, join_keys, [F.desc("similarity"), "menuitemid"], top, "match_rank"
    )
    return modifiers.join(as_lookup(ranked, join_keys), join_keys)


def _only_modifier_has(words: Sequence[str]) -> Column:
    in_modifier, in_item = (
        F.arrays_overlap(F.split(key, " "), F.lit(list(words)))
        for key in ("modifier_key", "item_key")
    )
    return in_modifier & ~in_item


def select_best_matches(candidates: DataFrame, min_score: float) -> DataFrame:
    """Return each modifier's best match with an edit-distance score of at least ``min_score``.

    ``candidates`` is the output of :func:`find_similar_items`.
    """
    total_length = F.length("modifier_key") + F.length("item_key")
    direction = (
        F.when(
            F.expr("contains(item_text, modifier_text) AND item_text <> modifier_text"),
            "item_extends_modifier",
        )
        .when(_only_modifier_has(SIZE_WORDS), "modifier_adds_size")
        .when(_only_modifier_has(FLAVOR_WORDS), "modifier_adds_flavor")
        .otherwise("near_equal")
    )
    scored = candidates.withColumns(
        {
            "score": rounded_ratio(
                (total_length - F.levenshtein("modifier_key", "item_key")) * 100,
                total_length,
                5,
                2,
            ),
            "direction": direction,
            "adds_size": _only_modifier_has(SIZE_WORDS),
        }
    )
    tier_sql = "CASE WHEN score >= 90 THEN 'high' WHEN score >= 75 THEN 'medium' ELSE 'review' END"
    match_sql = f"""struct(-score AS order, menuitemid AS matched_menuitemid, score, {tier_sql} AS tier, direction,
        itemunitprice - price AS price_delta)"""
    return (
        scored.filter(F.col("score") >= min_score)
        .groupBy("catalogid", "modifierid")
        .agg(
            F.expr(f"sort_array(collect_list({match_sql})) AS matches"),
            F.bool_or("adds_size").alias("is_size_variant"),
        )
        .withColumns(
            {
                "best": F.get("matches", 0),
                "all_matches": F.array_join("matches.matched_menuitemid", ","),
            }
        )
        .select("catalogid", "modifierid", "best.*", "is_size_variant", "all_matches")
        .drop("order")
    )


def filter_food_modifiers(rules: DataFrame, menu_items: DataFrame) -> DataFrame:
    """Return rules for offered modifiers in groups linked to an item, excluding instructions such as 'No onions'."""
    in_instruction_group = F.lower("modifiergroupname").rlike(
        "|".join(INSTRUCTION_GROUPS)
    )
    is_instruction = in_instruction_group | F.lower("modifiername").startswith("no ")
    linked_groups = distinct_keys(
        get_item_modifier_groups(menu_items), ["catalogid", "modifiergroupid"]
    )
    return (
        rules.filter(IS_OFFERED)
        .filter(~is_instruction)
        .join(linked_groups, ["catalogid", "modifiergroupid"])
    )


@job
def menu_name_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the match key of each item and modifier, for debugging unexpected or missing matches."""
    star = StarSchema(spark, source_dir)
    names_by_kind = {
        "item": star.menu_items.selectExpr(
            "catalogid", "menuitemid AS id", "menuitemname AS name"
        ),
        "modifier": star.modifiers.selectExpr(
            "catalogid", "modifierid AS id", "modifiername AS name"
        ),
    }
    return with_name_keys(union_labelled(names_by_kind, "kind"), "name", "name")


@job
def similar_menu_names(
    spark: SparkSession,
    source_dir: str,
    min_similarity: float = MIN_SIMILARITY,
    top: int = MAX_CANDIDATES,
) -> DataFrame:
    """List the most similarly named menu items for each modifier, ignoring case, punctuation and word order."""
    star = StarSchema(spark, source_dir)
    return find_similar_items(
        star.modifier_rules, star.menu_items, min_similarity, top
    ).select(
        "catalogid",
        "modifierid",
        "menuitemid",
        "modifier_key",
        "item_key",
        "similarity",
        "match_rank",
    )


@job
def match_modifiers_to_items(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    tenant: str | None = None,
    min_score: float = MIN_SCORE,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Match modifiers to the items they duplicate, so that a guest who added fries is not offered fries.

    Matching runs once per catalog. If ``tenant`` is set, only that tenant's stored matches are replaced.
    """
    star = StarSchema(spark, source_dir, warehouse_dir)
    catalogs = get_tenant_catalogs(star, tenant)
    menu_items = star.menu_items
    if tenant:
        menu_items = menu_items.join(
            distinct_keys(catalogs, ["catalogid"]), "catalogid"
        )
    candidates = find_similar_items(
        filter_food_modifiers(star.modifier_rules, menu_items),
        menu_items,
        min_similarity,
        MAX_CANDIDATES,
    )
    matches = select_best_matches(candidates, min_score)
    table = star.warehouse[MODIFIER_MATCHES]
    table.replace_where(
        build_tenant_filter(tenant), salted_join(catalogs, matches, ["catalogid"])
    )
    return table.read().select("locationid", *matches.columns)
