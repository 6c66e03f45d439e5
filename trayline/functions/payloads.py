"""Lenient parsing of JSON string columns.

Payloads are parsed once with every leaf declared as a string, then each leaf is cast separately.
This accepts quoted numbers, and an invalid value nulls only its own field.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructType

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _to_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def wrap_in_json_array(text: Column | str) -> Column:
    """Wrap JSON text in brackets, so that it parses as a one-element array only if it has no trailing content.

    Spark's parsers stop after the first value. Text that closes the bracket itself would bypass
    this check, so any text that might do so must also parse when wrapped in an object.
    """
    text = _to_column(text)
    object_keys = F.json_object_keys(F.concat(F.lit('{"value":'), text, F.lit("}")))
    may_close_array = text.contains("]") & text.rlike(r"\}\s*\]")
    return F.when(
        ~may_close_array | object_keys.isNotNull(),
        F.concat(F.lit("["), text, F.lit("]")),
    )


def _nullify_non_scalar_leaves(
    value: Column, variant: Column, data_type: DataType, nested: Collection[str]
) -> Column:
    """Nullify string leaves that were JSON objects or arrays. ``variant`` is evaluated only if a leaf looks nested."""
    if isinstance(data_type, StructType):
        fields = {name: value[name] for name in data_type.names}
        for name in fields.keys() - nested:
            field_variant = F.try_variant_get(variant, f"$.{name}", "variant")
            fields[name] = _nullify_non_scalar_leaves(
                fields[name], field_variant, data_type[name].dataType, nested
            )
        return F.when(
            value.isNotNull(),
            F.struct(*(field.alias(name) for name, field in fields.items())),
        )
    if isinstance(data_type, ArrayType):
        items, item_type = variant.try_cast("array<variant>"), data_type.elementType
        return F.transform(
            value,
            lambda item, i: _nullify_non_scalar_leaves(
                item, F.get(items, i), item_type, nested
            ),
        )
    if isinstance(data_type, MapType):
        entries, item_type = (
            variant.try_cast("map<string,variant>"),
            data_type.valueType,
        )
        if item_type == StringType():
            return value
        return F.transform_values(
            value,
            lambda k, v: _nullify_non_scalar_leaves(v, entries[k], item_type, nested),
        )
    looks_nested = value.startswith("{") | value.startswith("[")
    return F.when(~looks_nested, value).when(
        F.schema_of_variant(variant) == "STRING", value
    )


def _parse_json_values(text: Column | str, schema: str) -> Column:
    return F.from_json(
        wrap_in_json_array(text), f"array<{schema}>", STRICT_JSON_OPTIONS
    )


def _extract_single_value(
    values: Column, text: Column | str, schema: str, nested: Collection[str]
) -> Column:
    value = _nullify_non_scalar_leaves(
        F.get(values, 0), F.try_parse_json(text), DataType.fromDDL(schema), nested
    )
    return F.when(F.size(values) == 1, value)


def parse_payload(
    text: Column | str, schema: str, nested: Collection[str] = ()
) -> Column:
    """Parse JSON text with a struct or map ``schema``; null unless the text is exactly one valid value.

    Leaves that hold an object or array become null. Fields named in ``nested``, and the values of
    a map of strings, keep such content as JSON text instead.
    """
    parsed_once = F.array(_parse_json_values(text, schema))
    return F.transform(
        parsed_once, lambda values: _extract_single_value(values, text, schema, nested)
    )[0]


def extract_field(path: str, data_type: str) -> Column:
    """Cast the string leaf at ``path`` to ``data_type``; null if the cast fails."""
    if data_type == "boolean":
        return F.expr(f"CASE {path} WHEN 'true' THEN true WHEN 'false' THEN false END")
    return F.expr(f"try_cast({path} AS {data_type})")


def with_parsed_payload(
    df: DataFrame, text: Column | str, schema: str, output_col: str = "payload"
) -> DataFrame:
    """Add the result of :func:`parse_payload` as a column that downstream filters can use without reparsing.

    Predicate pushdown through a projection duplicates the parse in each filter; a generator blocks the pushdown.
    """
    parsed = df.withColumn(
        output_col, F.explode(F.array(_parse_json_values(text, schema)))
    )
    return parsed.withColumn(
        output_col, _extract_single_value(F.col(output_col), text, schema, ())
    )
