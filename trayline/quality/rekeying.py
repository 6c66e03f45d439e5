"""Deduplicate a dimension and remap the foreign keys in its fact table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trayline.facts.clicks import CLICKS, ELEMENTS
from trayline.functions.numbers import fill_nulls_with_zero
from trayline.jobs import job
from trayline.operators.merge import left_join
from trayline.operators.numbering import number_rows
from trayline.operators.skew import broadcast_if_few
from trayline.quality.validation import require_parents
from trayline.session import materialize
from trayline.sources.warehouse import Table, TableSpec, Warehouse


def build_key_mapping(
    dimension_df: DataFrame, natural_key: Sequence[str], surrogate_key: str
) -> DataFrame:
    """Map each dimension row's ``old_id`` to its ``new_id``.

    The row with the lowest id per natural key survives. Survivors are renumbered in their original order.
    """
    old_keys = dimension_df.selectExpr(f"{surrogate_key} AS old_id", *natural_key)
    survivors = number_rows(
        old_keys.groupBy(*natural_key).agg(F.min("old_id").alias("least_id")),
        ["least_id"],
        "new_id",
    )
    return left_join(old_keys, survivors, natural_key).selectExpr(
        *old_keys.columns, "old_id = least_id AS is_survivor", "new_id"
    )


def _remap_surrogate_keys(
    df: DataFrame, mapping: DataFrame, surrogate_key: str, how: str
) -> DataFrame:
    joined = df.join(
        broadcast_if_few(mapping.selectExpr(f"old_id AS {surrogate_key}", "new_id")),
        surrogate_key,
        how,
    )
    return joined.withColumn(surrogate_key, F.col("new_id")).selectExpr(*df.columns)


def _validate_and_count_references(
    facts: Table, dimension_df: DataFrame, surrogate_key: str
) -> DataFrame:
    """Count fact rows per surrogate key and validate referential integrity in a single scan of the key column."""
    reference_counts = materialize(
        facts.read().dropna(subset=surrogate_key).groupBy(surrogate_key).count()
    )
    require_parents(reference_counts, dimension_df, [surrogate_key], facts.spec.name)
    return reference_counts


def rekey_dimension(
    warehouse: Warehouse,
    dimension_spec: TableSpec,
    fact_spec: TableSpec,
    surrogate_key: str,
) -> DataFrame:
    """Deduplicate a dimension, assign consecutive surrogate keys and rewrite its fact table to match.

    Returns the key mapping with each dimension row's ``facts_before`` and ``facts_after`` counts. The mapping
    is written first, with the table versions it applies to, so that if a run fails between the two rewrites,
    the next run can resume without losing the old ids.
    """
    dimension = warehouse[dimension_spec]
    facts = warehouse[fact_spec]
    mapping_table = warehouse[
        TableSpec(f"{dimension_spec.name}_renumbering", ("old_id",))
    ]
    last_run = mapping_table.read().first() if mapping_table.exists else None
    is_resuming = (
        last_run
        and last_run.fact_version == facts.version
        and last_run.dimension_version < dimension.version
    )
    old_dimension_df = (
        mapping_table.read().withColumnRenamed("old_id", surrogate_key)
        if is_resuming
        else dimension.read()
    )
    counts_before = _validate_and_count_references(
        facts, old_dimension_df, surrogate_key
    )
    if not is_resuming:
        versions = {
            "dimension_version": F.lit(dimension.version),
            "fact_version": F.lit(facts.version),
        }
        mapping_table.replace(
            build_key_mapping(
                old_dimension_df, dimension_spec.keys, surrogate_key
            ).withColumns(versions)
        )
        dimension.replace(
            _remap_surrogate_keys(
                old_dimension_df,
                mapping_table.read().filter("is_survivor"),
                surrogate_key,
                "inner",
            )
        )
    mapping = mapping_table.read().drop("dimension_version", "fact_version")
    facts.replace(_remap_surrogate_keys(facts.read(), mapping, surrogate_key, "left"))
    counts_after = _validate_and_count_references(
        facts, dimension.read(), surrogate_key
    )
    return (
        mapping.join(counts_before.toDF("old_id", "facts_before"), "old_id", "left")
        .join(counts_after.toDF("new_id", "facts_after"), "new_id", "left")
        .withColumns(fill_nulls_with_zero("facts_before", "facts_after"))
        .select(*mapping.columns, "facts_before", "facts_after")
    )


@job
def rekey_elements(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Deduplicate screen elements and remap the clicks' foreign keys. Returns the key mapping with click counts."""
    mapping = rekey_dimension(
        Warehouse(spark, warehouse_dir), ELEMENTS, CLICKS, "element_key"
    )
    return mapping.withColumnsRenamed(
        {"facts_before": "clicks_before", "facts_after": "clicks_after"}
    )
