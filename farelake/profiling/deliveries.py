"""Data quality profiling of raw source rows, before any rules are applied."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.hashing import row_hash
from farelake.functions.money import (
    cents,
    exact_sum,
    from_cents,
    percent,
    sum_cents,
    sum_or_zero,
)
from farelake.functions.periods import PERIOD_COLUMNS
from farelake.operators.bags import compare_multisets, count_row_occurrences
from farelake.operators.joins import (
    broadcast_if_small,
    join_null_safe,
    prefilter_by_hash,
)
from farelake.sources.workspace import materialize
from farelake.trips.rules import IN_FILE_MONTH_SQL, QualityRule, build_suspect_sql
from farelake.trips.schema import DROPOFF, FILE_MONTH_SQL, FILE_PERIOD_SQL, PICKUP

# Maps each null count alias to a source column that flex fare trips do not populate.
NULL_COUNT_COLUMNS = {
    "null_passengers": "passenger_count",
    "null_ratecodes": "RatecodeID",
    "null_flags": "store_and_fwd_flag",
    "null_surcharges": "congestion_surcharge",
    "null_airport_fees": "airport_fee",
}

CODED_COLUMNS = ("VendorID", "RatecodeID", "payment_type")

# Natural key: source rows that match on these columns represent the same trip.
TRIP_KEY_COLUMNS = [PICKUP, DROPOFF, "PULocationID", "DOLocationID", "total_amount"]


def count_rule_hits(raw: DataFrame, rules: Sequence[QualityRule]) -> DataFrame:
    """Count the rows matching each rule per file, evaluating all rules in a single pass."""
    rule_aggs = ", ".join(
        f"named_struct('rule', '{rule.name}', 'decision', '{rule.decision}', 'hits', count_if({rule.condition}))"
        for rule in rules
    )
    counts = raw.groupBy("source_file").agg(
        F.count("*").alias("file_rows"), F.expr(f"array({rule_aggs}) AS tallies")
    )
    hits = counts.select("source_file", "file_rows", F.inline("tallies"))
    return hits.withColumn("hit_pct", percent(F.col("hits"), F.col("file_rows"))).drop(
        "file_rows"
    )


def compute_rule_impact(raw: DataFrame, rules: Sequence[QualityRule]) -> DataFrame:
    """Compute the rows, revenue and miles matched by each rule per file year, and their share of the yearly total.

    Shares are reported against all raw rows and, as `valid_..._pct`, against the valid trips used by the
    reports. The latter shows how much the reported figures would drop if the matching trips were excluded.

    Rows are pre-aggregated by combination of matched rules, so only the aggregates are unpivoted per rule.
    """
    file_year = F.expr(f"year({FILE_MONTH_SQL}) AS year")
    metrics = {
        "hits": F.count("*"),
        "revenue": sum_cents("total_amount"),
        "miles": sum_cents("trip_distance"),
    }
    is_valid = F.expr(f"{IN_FILE_MONTH_SQL} AND NOT {build_suspect_sql()} AS valid")
    grouped = raw.groupBy(
        file_year,
        is_valid,
        *(F.expr(rule.condition).alias(rule.name) for rule in rules),
    )
    stack_args = ", ".join(
        f"'{rule.name}', '{rule.decision}', {rule.name}" for rule in rules
    )
    rule_results = grouped.agg(
        *(expr.alias(name) for name, expr in metrics.items())
    ).selectExpr(
        "year",
        "valid",
        *metrics,
        f"stack({len(rules)}, {stack_args}) AS (rule, decision, hit)",
    )
    hit_sums, valid_hit_sums, valid_sums = (
        {name: sum_or_zero(F.when(F.expr(condition), F.col(name))) for name in metrics}
        for condition in ("hit", "hit AND valid", "valid")
    )
    return rule_results.groupBy("year", "rule", "decision").agg(
        hit_sums["hits"].alias("hits"),
        from_cents(hit_sums["revenue"]).alias("revenue"),
        from_cents(hit_sums["miles"]).alias("miles"),
        *(
            percent(subtotal, F.sum(name)).alias(f"{name}_pct")
            for name, subtotal in hit_sums.items()
        ),
        *(
            percent(subtotal, valid_sums[name]).alias(f"valid_{name}_pct")
            for name, subtotal in valid_hit_sums.items()
        ),
    )


def profile_completeness(raw: DataFrame, max_shift: float) -> DataFrame:
    """Compute the null count and null rate per column and month.

    `shifted` flags a change of more than `max_shift` percentage points from the previous file. Parquet footers
    show when a column is added; this shows when it starts or stops being populated.
    """
    columns = [column for column in raw.columns if column != "source_file"]
    null_counts = [
        F.expr(f"count_if(`{column}` IS NULL) AS `{column}`") for column in columns
    ]
    file_stats = raw.groupBy("source_file").agg(
        F.count("*").alias("row_count"), *null_counts
    )
    column_stats = file_stats.unpivot(
        ["source_file", "row_count"], columns, "column_name", "null_rows"
    )
    previous_null_pct = F.lag("null_pct").over(
        Window.partitionBy("column_name").orderBy(PERIOD_COLUMNS)
    )
    shift = F.abs(F.col("null_pct") - F.col("previous_null_pct"))
    return (
        column_stats.selectExpr(
            *FILE_PERIOD_SQL, "column_name", "row_count", "null_rows"
        )
        .withColumn("null_pct", percent(F.col("null_rows"), F.col("row_count")))
        .withColumn("previous_null_pct", previous_null_pct)
        .withColumn("shifted", F.coalesce(shift > max_shift, F.lit(False)))
    )


def count_out_of_period_pickups(raw: DataFrame) -> DataFrame:
    """Count out-of-month and null pickups per file, and report the earliest and latest pickup times."""
    return raw.groupBy("source_file").agg(
        F.count("*").alias("row_count"),
        F.expr(f"count_if(NOT ({IN_FILE_MONTH_SQL})) AS out_of_period"),
        F.expr(f"count_if({PICKUP} IS NULL) AS null_pickups"),
        F.min(PICKUP).alias("earliest_pickup"),
        F.max(PICKUP).alias("latest_pickup"),
    )


def count_nulls_by(raw: DataFrame, group_col: str) -> DataFrame:
    """Count nulls grouped by `group_col`. Nulls concentrated in one group are structural rather than bad data."""
    null_counts = [
        F.expr(f"count_if({column} IS NULL) AS {name}")
        for name, column in NULL_COUNT_COLUMNS.items()
    ]
    all_null = " AND ".join(
        f"{column} IS NULL" for column in NULL_COUNT_COLUMNS.values()
    )
    report = raw.groupBy(group_col).agg(
        F.count("*").alias("row_count"),
        *null_counts,
        F.expr(f"count_if({all_null}) AS all_five_null"),
    )
    return report.orderBy(F.asc_nulls_last(group_col))


def summarize_negative_totals_by(raw: DataFrame, group_col: str) -> DataFrame:
    """Count and sum negative total amounts grouped by `group_col`."""
    report = (
        raw.filter("total_amount < 0")
        .groupBy(group_col)
        .agg(
            F.count("*").alias("negative_rows"),
            exact_sum("total_amount").alias("negative_amount"),
        )
    )
    return report.orderBy(F.asc_nulls_last(group_col))


def check_code_domains(
    raw: DataFrame, code_labels: DataFrame, columns: Sequence[str] = CODED_COLUMNS
) -> DataFrame:
    """Validate codes against the lookup table, returning a row count and status for each observed or defined code."""
    combinations = raw.groupBy(
        *(F.rint(column).cast("bigint").alias(column) for column in columns)
    ).count()
    observed_codes = combinations.unpivot("count", list(columns), "field_name", "code")
    defined_codes = code_labels.filter(F.col("field_name").isin(*columns)).select(
        "field_name", "code", "code_label"
    )
    codes = (
        observed_codes.unionByName(defined_codes, allowMissingColumns=True)
        .groupBy("field_name", "code")
        .agg(
            F.max("code_label").alias("code_label"),
            sum_or_zero("count").alias("row_count"),
        )
    )
    status = (
        F.when(F.col("code").isNull(), "missing")
        .when(F.col("code_label").isNull(), "unlisted")
        .when(F.col("row_count") == 0, "unused")
        .otherwise("valid")
    )
    return codes.withColumn("status", status)


def count_duplicates(raw: DataFrame) -> DataFrame:
    """Count exact duplicate rows per file and sum the revenue they add.

    For most rows only a hash is shuffled. Full rows are compared only when a hash repeats, keeping the result exact.
    """
    hashes = raw.select(row_hash(raw.columns).alias("hash"))
    candidates = prefilter_by_hash(
        raw,
        row_hash(raw.columns),
        count_row_occurrences(hashes).filter("copies > 1").drop("copies"),
    )
    duplicate_count = F.col("copies") - 1
    duplicates = (
        count_row_occurrences(candidates)
        .groupBy("source_file")
        .agg(
            F.sum(duplicate_count).alias("surplus_rows"),
            F.max("copies").alias("most_copies"),
            from_cents(sum_or_zero(duplicate_count * cents("total_amount"))).alias(
                "surplus_revenue"
            ),
        )
    )
    file_stats = (
        raw.groupBy("source_file")
        .agg(F.count("*").alias("row_count"))
        .join(duplicates, "source_file", "left")
    )
    return (
        file_stats.fillna(1, "most_copies")
        .fillna(0)
        .selectExpr(
            "source_file",
            "row_count",
            "row_count - surplus_rows AS distinct_rows",
            *duplicates.columns[1:],
        )
    )


def compare_file_versions(old_version: DataFrame, new_version: DataFrame) -> DataFrame:
    """Count unchanged, added and removed rows between two versions of each file, ignoring row order."""
    file_stats = (
        compare_multisets(old_version, new_version)
        .groupBy("source_file")
        .agg(
            F.sum("copies_before").alias("rows_before"),
            F.sum("copies_after").alias("rows_after"),
            F.sum(F.least("copies_before", "copies_after")).alias("rows_kept"),
        )
    )
    return file_stats.selectExpr(
        "*",
        "rows_after - rows_kept AS rows_added",
        "rows_before - rows_kept AS rows_removed",
        "greatest(rows_before, rows_after) > rows_kept AS changed",
    )


def find_discarded_rows(raw: DataFrame) -> DataFrame:
    """Return rows discarded at ingest, with the reason and whether the same trip is in its pickup month's file.

    There are usually few discarded rows, so their keys are broadcast to avoid shuffling the retained rows.
    """
    discarded = materialize(
        raw.filter(f"({IN_FILE_MONTH_SQL}) IS NOT TRUE").selectExpr(
            "source_file",
            *TRIP_KEY_COLUMNS,
            f"(year({PICKUP}) - year({FILE_MONTH_SQL})) * 12 + month({PICKUP}) - month({FILE_MONTH_SQL}) AS months_off",
        )
    )
    discarded_keys = broadcast_if_small(
        discarded.filter("months_off IS NOT NULL").select(TRIP_KEY_COLUMNS).distinct()
    )
    retained_keys = raw.filter(IN_FILE_MONTH_SQL).select(TRIP_KEY_COLUMNS)
    matched_keys = (
        join_null_safe(retained_keys, discarded_keys, TRIP_KEY_COLUMNS, "left_semi")
        .distinct()
        .withColumn("in_lake", F.lit(True))
    )
    month_offset = F.col("months_off")
    reason = (
        F.when(month_offset < 0, "before_month")
        .when(month_offset > 0, "after_month")
        .otherwise("null_pickup")
    )
    return (
        join_null_safe(discarded, matched_keys, TRIP_KEY_COLUMNS, "left")
        .select(
            "source_file",
            PICKUP,
            "total_amount",
            reason.alias("reason"),
            "months_off",
            "in_lake",
        )
        .fillna(False, "in_lake")
    )
