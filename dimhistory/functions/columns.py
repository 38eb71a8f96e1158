"""Helpers for naming, casting and aligning columns."""

from __future__ import annotations

import json
import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    StringType,
    StructType,
)

from dimhistory.errors import SchemaMismatch


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str, *fields: str) -> Column:
    """Reference a column or nested field by its literal name, which may contain dots or spaces."""
    return F.expr(".".join(map(quoted, (name, *fields))))


def columns(names: Iterable[str]) -> list[Column]:
    """Reference columns by their literal names."""
    return [column(name) for name in names]


def alias_columns(names: Iterable[str], aliases: Iterable[str]) -> list[Column]:
    """Return the named columns with their corresponding aliases."""
    return [
        column(name).alias(alias) for name, alias in zip(names, aliases, strict=True)
    ]


def null_like(value: Column) -> Column:
    """Return a null with the same type as ``value``."""
    return F.when(F.lit(False), value)


def constant_array(values: Iterable[str | float], element_type: str) -> Column:
    """Build an array literal from JSON, avoiding the JVM call per element that ``F.lit`` makes."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def pack_struct(names: Iterable[str]) -> Column:
    """Pack the named columns into a non-null struct."""
    return F.expr(f"struct({', '.join(map(quoted, names))})")


def any_null(names: Iterable[str]) -> Column:
    """Return a condition that is true if any of the named columns is null."""
    return F.expr(" OR ".join(f"{quoted(name)} IS NULL" for name in names))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND. Evaluates to true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def estimate_variable_width_bytes(schema: StructType, *path: str) -> Column:
    """Estimate the byte size of the variable-width values in a row, or the struct at ``path``."""
    total = F.lit(0).cast("long")
    for field in schema:
        if isinstance(field.dataType, StructType):
            total += estimate_variable_width_bytes(field.dataType, *path, field.name)
        elif isinstance(field.dataType, StringType | BinaryType | ArrayType | MapType):
            total += F.zeroifnull(
                F.octet_length(column(*path, field.name).cast("string"))
            )
    return total


def cast_columns(
    df: DataFrame, types: Mapping[str, str], strict: bool = True
) -> DataFrame:
    """Cast the named columns. A malformed value fails the job if ``strict``, else becomes null.

    The behavior is the same with or without ANSI mode.
    """

    def cast_column(name: str, target_type: str) -> Column:
        value = column(name)
        converted = value.try_cast(target_type)
        if not strict:
            return converted
        error_message = F.concat(
            F.lit(f"{name} is not a valid {target_type}: "), value.cast("string")
        )
        return F.when(
            value.isNotNull(), F.coalesce(converted, F.raise_error(error_message))
        )

    return df.withColumns(
        {name: cast_column(name, target_type) for name, target_type in types.items()}
    )


def add_suffix(df: DataFrame, suffix: str) -> DataFrame:
    """Append ``suffix`` to every column name."""
    return df.toDF(*(name + suffix for name in df.columns))


def strip_suffix(df: DataFrame, suffix: str) -> DataFrame:
    """Remove a trailing ``suffix`` from column names, leaving other occurrences unchanged."""
    return df.toDF(*(name.removesuffix(suffix) for name in df.columns))


def project_like(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Select the same columns as ``reference_df``, in the same order."""
    return df.select(columns(reference_df.columns))


def empty_like(df: DataFrame) -> DataFrame:
    """Return an empty DataFrame with the schema of ``df``, without scanning it."""
    return df.where("false")


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def require_same_columns(df: DataFrame, target_df: DataFrame) -> None:
    """Raise ``SchemaMismatch``, listing the differing columns, if the schemas are incompatible."""
    actual = {field.name: field.dataType for field in df.schema}
    expected = {field.name: field.dataType for field in target_df.schema}
    differences = {
        "missing": [name for name in expected if name not in actual],
        "unexpected": [name for name in actual if name not in expected],
        "of another type": [
            n
            for n in expected
            if n in actual and not _types_compatible(actual[n], expected[n])
        ],
    }
    if any(differences.values()):
        details = "; ".join(
            f"{kind}: {names}" for kind, names in differences.items() if names
        )
        raise SchemaMismatch(
            f"the columns differ from those of the stored history ({details})"
        )


def _types_compatible(left: DataType, right: DataType) -> bool:
    # Databases may return different numeric widths, and narrower types widen losslessly.
    families = (IntegralType, FloatType | DoubleType)
    same_family = any(
        isinstance(left, family) and isinstance(right, family) for family in families
    )
    return same_family or left.simpleString() == right.simpleString()
