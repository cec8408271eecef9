"""Profile every column of a DataFrame in a single scan and aggregation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, TimestampNTZType

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

# The relative rank error of a quartile is at most 1 / QUARTILE_ACCURACY.
QUARTILE_ACCURACY = 1000

# 2^14 HyperLogLog registers give distinct counts with about 0.8% error.
DISTINCT_SKETCH_BITS = 14

# Limit the task count: each task emits one set of sketches per group, however many splits it reads.
TASKS_PER_CORE = 2


def summarize(
    df: DataFrame,
    by: Sequence[str] = (),
    domains: Mapping[str, Sequence[int]] | None = None,
) -> DataFrame:
    """Return one row per group and non-key column: type, null rate, range, mean, sample stddev, cardinality, quartiles.

    Unlike `DataFrame.summary`, this also covers timestamps and booleans, which get `min_text` and `max_text`. Distinct
    counts and quartiles are estimated from fixed-size sketches. If `domains` maps lowercase column names to allowed
    codes, `unlisted_codes` counts the values in those columns that do not round to an allowed code.
    """
    fields = [field for field in df.schema if field.name not in by]
    # Use positional aliases, since column names may contain dots or collide with a statistic's name.
    aliases = {field.name: f"_{position}" for position, field in enumerate(fields)}
    profile_exprs = []
    for field in fields:
        stat_exprs = _build_stat_expressions(aliases[field.name], field.dataType)
        if domains is not None:
            allowed_codes = ", ".join(map(str, domains.get(field.name.lower(), ())))
            unlisted_count_expr = (
                f"count_if(rint({aliases[field.name]}) NOT IN ({allowed_codes}))"
            )
            stat_exprs["unlisted_codes"] = (
                unlisted_count_expr if allowed_codes else "bigint(NULL)"
            )
        profile_exprs.append(
            f"struct({', '.join(f'{expr} AS {name}' for name, expr in stat_exprs.items())})"
        )

    num_partitions = TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    grouped = (
        df.toDF(*(aliases.get(name, name) for name in df.columns))
        .coalesce(num_partitions)
        .groupBy(*by)
    )
    profiled = grouped.agg(F.expr(f"array({', '.join(profile_exprs)}) AS profiles"))
    return profiled.select(
        *by, F.posexplode("profiles").alias("position", "profile")
    ).select(
        *by,
        F.lit(list(aliases))[F.col("position")].alias("column_name"),
        F.lit([field.dataType.simpleString() for field in fields])[
            F.col("position")
        ].alias("column_type"),
        "profile.*",
    )


def _build_stat_expressions(column: str, data_type: DataType) -> dict[str, str]:
    """Build the SQL expression for each statistic. Spark computes aggregates shared between them only once."""
    is_numeric = isinstance(data_type, NumericType)

    def numeric_or_null(expr: str) -> str:
        return expr if is_numeric else "double(NULL)"

    def text_or_null(expr: str) -> str:
        if isinstance(data_type, TimestampNTZType):
            return f"rpad(string({expr}), 26, if(length(string({expr})) > 19, '0', '.000000'))"
        return "string(NULL)" if is_numeric else f"string({expr})"

    value = f"double({column})"
    levels = ", ".join(f"{level}D" for level in QUARTILES.values())
    quartiles = f"percentile_approx({value}, array({levels}), {QUARTILE_ACCURACY})"
    sketch = f"hll_sketch_agg(nvl2({column}, xxhash64({column}), NULL), {DISTINCT_SKETCH_BITS})"
    return {
        "row_count": "count(*)",
        "null_pct": f"try_divide((count(*) - count({column})) * 100D, count(*))",
        "min_number": numeric_or_null(f"min({value})"),
        "max_number": numeric_or_null(f"max({value})"),
        "min_text": text_or_null(f"min({column})"),
        "max_text": text_or_null(f"max({column})"),
        "mean": numeric_or_null(f"avg({value})"),
        "stddev": numeric_or_null(f"stddev_samp({value})"),
        "approx_distinct": f"hll_sketch_estimate({sketch})",
        **{
            name: numeric_or_null(f"{quartiles}[{index}]")
            for index, name in enumerate(QUARTILES)
        },
    }
