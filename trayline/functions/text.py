"""String helpers. *Empty* means null or '', and *blank* means empty after trimming spaces."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_if_empty(text: Column | str) -> Column:
    """Return the text, or null if it is empty."""
    return F.nullif(text, F.lit(""))


def null_if_blank(text: Column | str) -> Column:
    """Return the trimmed text, or null if it is blank."""
    return null_if_empty(F.trim(text))


def decode(code: Column | str, labels: Mapping) -> Column:
    """Map ``code`` to its label; null for an unmapped code."""
    return F.try_element_at(
        F.create_map(*(F.lit(part) for pair in labels.items() for part in pair)), code
    )


def join_distinct_values(values: Column | str) -> Column:
    """Sort an array's distinct non-empty values and join them with commas; null if there are none."""
    distinct_values = F.array_remove(F.array_distinct(values), "")
    return null_if_empty(F.array_join(F.sort_array(distinct_values), ","))


def format_records(records: Column | str, *fields: str) -> Column:
    """Format an array of structs as 'a:b,a:b', preserving order; null if the array is empty."""
    entries = F.transform(
        records, lambda record: F.concat_ws(":", *(record[name] for name in fields))
    )
    return null_if_empty(F.array_join(entries, ","))
