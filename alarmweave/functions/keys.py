"""Expressions for element keys, equipment keys and delimited alarm code lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_SEPARATOR = "_"
LIST_SEPARATOR = "+"


def element_key() -> Column:
    """Build the composite key of an alarm's network element; null if its id or class is null."""
    return F.concat("int_id", F.lit(KEY_SEPARATOR), "object_class")


def equipment_key() -> Column:
    """Build the composite key of an alarm's equipment; null if its id or class is null."""
    return F.concat("eqp_id", F.lit(KEY_SEPARATOR), "eqp_object_class")


def element_number(element: Column) -> Column:
    """Convert an element key to an integer (``12_706`` becomes 12706); null if non-numeric or over 18 digits."""
    digits = F.replace(element, F.lit(KEY_SEPARATOR), F.lit(""))
    return F.when(digits.rlike(r"^-?\d{1,18}\z"), digits.try_cast("long"))


def null_if_empty(col_name: str) -> Column:
    """Return the column ``col_name`` with empty strings replaced by null."""
    return F.when(F.col(col_name) != "", F.col(col_name))


def join_sorted(values: Column) -> Column:
    """Sort an array of strings and join it with ``+``; null if the array is empty."""
    return F.when(
        F.size(values) > 0, F.array_join(F.sort_array(values), LIST_SEPARATOR)
    )
