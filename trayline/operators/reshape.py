"""Helpers for creating and unioning DataFrames and exploding arrays."""

from collections.abc import Iterable, Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def create_literal_df(
    spark: SparkSession, schema_ddl: str, records: Iterable[tuple]
) -> DataFrame:
    """Create a small DataFrame through Arrow so that its tasks need no Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    record_dicts = [dict(zip(schema.names, record)) for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(record_dicts, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_labelled(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Apply :func:`union_all`, prepending ``label_col`` with the name of each row's source DataFrame."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def unnest(df: DataFrame, array_sql: str, alias: str) -> DataFrame:
    """Explode ``array_sql`` into one row per non-null element, as ``alias`` and a zero-based ``<alias>_position``."""
    return df.selectExpr(
        "*", f"posexplode({array_sql}) AS ({alias}_position, {alias})"
    ).where(f"{alias} IS NOT NULL")
