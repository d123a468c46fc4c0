"""Content fingerprints for detecting changes in posts and settings between runs."""

import hashlib
from collections.abc import Mapping, Set
from dataclasses import fields, is_dataclass
from decimal import Decimal
from functools import partial
from types import BuiltinFunctionType, CodeType, FunctionType, MethodType, ModuleType
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, to_json, xxhash64
from pyspark.sql.types import ArrayType, MapType, StructType

from postlens.functions.files import EXPORT_NAMING
from postlens.operators.history import union_tables
from postlens.operators.items import quote_identifier
from postlens.sources.store import MAX_BRANDS
from postlens.sources.tables import collect_settings

_MICROSECONDS = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_EXACT_JSON = {
    "timestampFormat": _MICROSECONDS,
    "timestampNTZFormat": _MICROSECONDS,
    "timeZone": "UTC",
}


class BrandContent(NamedTuple):
    """A brand's post count and an order-independent checksum over all columns."""

    posts: int
    checksum: Decimal


def compute_brand_checksums(raw_posts: DataFrame) -> dict[str, BrandContent]:
    """Compute the post count and checksum per brand in a single scan that shuffles only partial aggregates."""
    totals = raw_posts.groupBy(EXPORT_NAMING.brand(col("file_name"))).agg(
        count("*"), checksum(raw_posts)
    )
    return {
        brand: BrandContent(*stats)
        for brand, *stats in collect_settings(totals, "brand", MAX_BRANDS)
    }


def checksum(df: DataFrame) -> Column:
    """Return an aggregate that sums row hashes. It is sensitive to duplicates but not to row or column order."""
    hash_inputs = []
    for field in sorted(df.schema, key=lambda field: field.name):
        value = col(quote_identifier(field.name))
        is_nested = isinstance(field.dataType, ArrayType | MapType | StructType)
        # xxhash64 skips nulls, so encode them explicitly to detect a value moving to an adjacent column or element.
        hash_inputs += [
            value.isNull(),
            to_json(value, _EXACT_JSON) if is_nested else value,
        ]
    return F.sum(xxhash64(*hash_inputs).cast("decimal(28)"))


def fingerprint(settings: object) -> str:
    """Return a SHA-256 digest of nested settings.

    DataFrames are hashed by their rows, objects by their attributes, and functions by their code and closure values.
    Files, packages and globals that a function reads are not tracked, so a model or loader that depends on them should
    expose a ``version`` attribute that changes with them. The version is then hashed in place of its content. An
    opaque object without a version raises ``ValueError``.
    """
    dfs = []
    canonical = _canonicalize(settings, dfs, ())
    checksum_dfs = [
        df.agg(lit(index).alias("table"), checksum(df).alias("sum"))
        for index, df in enumerate(dfs)
    ]
    checksums = sorted(map(tuple, union_tables(*checksum_dfs).collect())) if dfs else []
    return hashlib.sha256(repr((canonical, checksums)).encode()).hexdigest()


def _canonicalize(
    value: object, dfs: list[DataFrame], ancestor_ids: tuple[int, ...]
) -> object:
    """Convert a value to nested lists of primitives, appending DataFrames to ``dfs`` to checksum them in one job."""
    if id(value) in ancestor_ids:
        return "itself"
    if isinstance(value, DataFrame):
        dfs.append(value)
        return "table"
    if isinstance(value, np.ndarray) and value.dtype != object:
        return (
            str(value.dtype),
            value.shape,
            hashlib.sha256(value.tobytes()).hexdigest(),
        )
    parts = _parts(value)
    if parts is not None:
        return [_canonicalize(part, dfs, (*ancestor_ids, id(value))) for part in parts]
    if not isinstance(value, str | bytes) and " at 0x" in repr(value):
        raise ValueError(
            f"Cannot tell whether a {type(value).__name__} has changed; give its model a version"
        )
    return repr(value)


def _parts(value: object) -> list | None:
    """Return the components of a composite value, or None for a leaf value."""
    name = getattr(value, "__qualname__", type(value).__qualname__)
    version = getattr(value, "version", None)
    if isinstance(value, type | ModuleType):
        return [value.__name__]
    if is_dataclass(value):
        field_values = [getattr(value, field.name) for field in fields(value)]
        return [
            name,
            *(part for part in field_values if not (version and callable(part))),
        ]
    if isinstance(version, str | int):
        return [name, version]
    if isinstance(value, list | tuple | np.ndarray):
        return list(value)
    if isinstance(value, Set):
        return sorted(value, key=repr)
    if isinstance(value, Mapping):
        return sorted(value.items(), key=lambda item: repr(item[0]))
    if isinstance(value, partial):
        return [value.func, value.args, value.keywords]
    if isinstance(value, MethodType | BuiltinFunctionType):
        return [name, getattr(value, "__func__", None), value.__self__]
    if isinstance(value, FunctionType):
        closure_values = [cell.cell_contents for cell in value.__closure__ or ()]
        return [
            name,
            value.__code__,
            value.__defaults__,
            value.__kwdefaults__,
            closure_values,
        ]
    if isinstance(value, CodeType):
        return [value.co_code, value.co_consts, value.co_names]
    return [name, vars(value)] if hasattr(value, "__dict__") else None
