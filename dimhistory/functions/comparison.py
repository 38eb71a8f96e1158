"""Row equality helpers: direct comparison for any column type, and hash fingerprints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StructType,
    TimestampType,
)

from dimhistory.functions.columns import column

# Placeholder that plain_fingerprint hashes when given no columns.
_EMPTY_FINGERPRINT_INPUT = "1"


def contains_map(data_type: DataType) -> bool:
    """Return whether the type is or contains a map, which Spark cannot compare or sort."""
    if isinstance(data_type, StructType):
        return any(contains_map(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return contains_map(data_type.elementType)
    return isinstance(data_type, MapType)


def to_comparable(value: Column, data_type: DataType) -> Column:
    """Make ``value`` comparable by recursively replacing maps with their sorted entries."""
    if not contains_map(data_type):
        return value
    if isinstance(data_type, MapType):
        return F.sort_array(
            to_comparable(F.map_entries(value), ArrayType(_entry_type(data_type)))
        )
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda item: to_comparable(item, data_type.elementType)
        )
    fields = [to_comparable(value[f.name], f.dataType).alias(f.name) for f in data_type]
    return F.when(value.isNotNull(), F.struct(*fields))


def plain_fingerprint(values: Sequence[Column]) -> Column:
    """Return the MD5 of the concatenated non-null values, or a constant if ``values`` is empty.

    Many existing loads store this format. It cannot distinguish ``("ab", "c")`` from
    ``("a", "bc")``, or null from an empty string.
    """
    return F.md5(
        F.concat_ws("", *values) if values else F.lit(_EMPTY_FINGERPRINT_INPUT)
    )


def safe_fingerprint(df: DataFrame, names: Sequence[str]) -> Column:
    """Return the SHA-256 of the named columns. Hashes match only if every column matches."""
    return F.sha2(serialize_columns(df, names), 256)


def serialize_columns(df: DataFrame, names: Sequence[str]) -> Column:
    """Serialize the named columns into one string of length-prefixed values and null markers."""
    return F.concat(
        F.lit(""),
        *(_encode_length_prefixed(column(n), df.schema[n].dataType) for n in names),
    )


def _entry_type(map_type: MapType) -> StructType:
    return StructType().add("key", map_type.keyType).add("value", map_type.valueType)


def _encode_length_prefixed(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        text = F.concat(
            *(
                _encode_length_prefixed(value[field.name], field.dataType)
                for field in data_type
            )
        )
    elif isinstance(data_type, ArrayType):
        items = F.transform(
            value, lambda item: _encode_length_prefixed(item, data_type.elementType)
        )
        text = F.array_join(items, "")
    elif isinstance(data_type, MapType):
        entries = F.transform(
            F.map_entries(value),
            lambda e: _encode_length_prefixed(e, _entry_type(data_type)),
        )
        text = F.array_join(F.sort_array(entries), "")
    elif isinstance(data_type, BinaryType):
        text = F.hex(value)
    elif isinstance(data_type, TimestampType):
        text = F.unix_micros(value).cast("string")
    else:
        text = value.cast("string")
    return F.when(value.isNull(), "-").otherwise(
        F.concat_ws(":", F.octet_length(text), text)
    )
