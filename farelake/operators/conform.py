"""Handle schema drift by conforming column names and types to a declared target schema."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

INT_MIN, INT_MAX = -(2**31), 2**31 - 1

_INTEGRAL_TYPES = ("tinyint", "smallint", "int", "bigint")
_FRACTIONAL_TYPES = ("float", "double", "decimal")


class SchemaMismatch(ValueError):
    """Raised when a required source column is missing or a mapped column is ambiguous."""


@dataclass(frozen=True)
class Field:
    """A target column and its source mapping.

    `source` is the source column name, if different; matching is case-insensitive. `unknown` is a sentinel for
    missing data and is converted to null. A field that is not `required` is null if its column is absent.
    """

    name: str
    data_type: str
    source: str | None = None
    required: bool = True
    unknown: int | None = None

    @property
    def key(self) -> str:
        return (self.source or self.name).lower()


def fields_to_ddl(fields: Iterable[Field]) -> str:
    """Format the fields as a DDL schema string."""
    return ", ".join(f"{field.name} {field.data_type}" for field in fields)


def find_schema_error(columns: Iterable[str], fields: Sequence[Field]) -> str | None:
    """Return an error message if these source columns cannot be conformed, otherwise None."""
    occurrences = Counter(column.lower() for column in columns)
    if missing := [
        field.key for field in fields if field.required and not occurrences[field.key]
    ]:
        return f"missing required columns: {', '.join(missing)}"
    if ambiguous := [field.key for field in fields if occurrences[field.key] > 1]:
        return f"ambiguous columns: {', '.join(ambiguous)}"
    return None


def conform_to_schema(
    df: DataFrame, fields: Sequence[Field], carry: Sequence[str] = ()
) -> DataFrame:
    """Select, rename and cast the fields, followed by the pass-through SQL expressions in `carry`.

    Fractional values cast to an integer type are rounded half to even. Overflow fails the job; use
    `find_overflow_rows` to detect it beforehand.
    """
    source_columns = _origins(df, fields)
    cast_exprs = [
        f"CAST({_build_field_sql(field, source_columns)} AS {field.data_type}) AS `{field.name}`"
        for field in fields
    ]
    return df.selectExpr(*cast_exprs, *carry)


def find_overflow_rows(
    df: DataFrame, fields: Sequence[Field], carry: Sequence[str] = ()
) -> DataFrame:
    """Find rows that would overflow a 32-bit integer field, reporting the first such column as `column_name`.

    The predicate compares stored columns with constants, so Parquet statistics can prune nearly every row
    group without reading it.
    """
    source_columns = _origins(df, fields)
    int_sources = [
        source_columns[field.key]
        for field in fields
        if field.data_type == "int" and field.key in source_columns
    ]
    predicates = {
        name: f"(`{name}` < {INT_MIN} OR `{name}` > {INT_MAX})"
        for name, data_type in int_sources
        if data_type.startswith(("bigint", *_FRACTIONAL_TYPES))
    }
    coalesce_args = "".join(
        f"if({predicate}, '{name}', NULL), " for name, predicate in predicates.items()
    )
    overflow_rows = df.filter(" OR ".join(predicates.values()) or "false")
    return overflow_rows.selectExpr(
        *carry, f"coalesce({coalesce_args}CAST(NULL AS STRING)) AS column_name"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def _origins(df: DataFrame, fields: Sequence[Field]) -> dict[str, tuple[str, str]]:
    if error := find_schema_error(df.columns, fields):
        raise SchemaMismatch(error)
    return {name.lower(): (name, data_type) for name, data_type in df.dtypes}


def _build_field_sql(field: Field, source_columns: dict[str, tuple[str, str]]) -> str:
    if field.key not in source_columns:
        return "NULL"
    name, source_type = source_columns[field.key]
    expr = f"`{name}`"
    if field.unknown is not None:
        expr = f"nullif({expr}, {field.unknown})"
    if field.data_type in _INTEGRAL_TYPES and source_type.startswith(_FRACTIONAL_TYPES):
        return f"rint({expr})"
    if (source_type, field.data_type) == ("timestamp", "timestamp_ntz"):
        # A plain cast would shift the stored wall-clock time by the session time zone offset.
        return f"timestampadd(MICROSECOND, unix_micros({expr}), TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    return expr
