"""Expressions for array columns such as tags, topics and terms."""

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    coalesce,
    concat,
    from_json,
    greatest,
    lit,
    size,
    transform,
    when,
)


def empty_string_array() -> Column:
    """Return an empty ``array<string>`` column."""
    return array().cast("array<string>")


def or_empty_array(labels: Column) -> Column:
    """Coalesce null to an empty array."""
    return coalesce(labels, empty_string_array())


def labels_where(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in input order."""
    # concat supports whole-stage codegen; filtering an array with a lambda does not.
    empty = empty_string_array()
    label_arrays = [
        when(condition, array(lit(label))).otherwise(empty)
        for label, condition in conditions.items()
    ]
    return concat(empty, *label_arrays)


def join_labels(labels: Column) -> Column:
    """Join labels with commas for tools that cannot display arrays."""
    return array_join(labels, ",")


def adjacent_pairs(items: Column) -> Column:
    """Return consecutive element pairs as an array of ``(first, second)`` structs."""
    pair_count = greatest(size(items) - 1, lit(0))
    return arrays_zip(
        F.slice(items, 1, pair_count).alias("first"),
        F.slice(items, 2, pair_count).alias("second"),
    )


def array_literal(values: Sequence, array_type: str) -> Column:
    """Build a large array from one JSON literal, since ``lit`` would create an expression per element."""
    return from_json(lit(json.dumps(values)), array_type)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once instead of once per element of an inner loop."""
    return transform(array(value), func)[0]
