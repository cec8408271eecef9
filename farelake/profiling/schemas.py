"""Schema drift across source files. `fields` has one row per node of each file's Parquet schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.trips.schema import RAW_FIELDS, TRIP_FIELDS

VARIANT_KEYS = ["field_name", "physical_type"]
REQUIRED_NAMES = [field.key for field in TRIP_FIELDS if field.required]
KNOWN_NAMES = [field.key for field in RAW_FIELDS]


def filter_leaf_columns(fields: DataFrame) -> DataFrame:
    """Keep only leaf columns, excluding the root and group nodes."""
    return fields.filter("num_children IS NULL")


def count_matching_columns(fields: DataFrame) -> DataFrame:
    """List each file's columns, row count and size, with the number of files sharing each column's name and type."""
    variant_counts_df = fields.groupBy(VARIANT_KEYS).agg(
        F.count_distinct("file_path").alias("files_alike")
    )
    return fields.join(variant_counts_df, VARIANT_KEYS).select(
        "file_name",
        "field_position",
        *VARIANT_KEYS,
        "num_rows",
        "files_alike",
        "size_bytes",
    )


def summarize_schema_drift(fields: DataFrame) -> DataFrame:
    """Count files and feeds per case-sensitive name and physical type, flagging columns with multiple variants."""
    feed_counts_df = (
        filter_leaf_columns(fields)
        .groupBy("feed", *VARIANT_KEYS)
        .agg(F.count_distinct("file_path").alias("files"))
    )
    variants_df = feed_counts_df.groupBy(VARIANT_KEYS).agg(
        F.sum("files").alias("files"), F.count("feed").alias("feeds")
    )
    has_drift = F.count("*").over(Window.partitionBy(F.lower("field_name"))) > 1
    return variants_df.withColumn("drifting", has_drift).orderBy(
        "field_name", F.desc("files"), "physical_type"
    )


def drift_boundaries(fields: DataFrame) -> DataFrame:
    """Return the first and last file of each column variant per feed, and whether the range is contiguous.

    A feed's files are numbered in name order, and a variant is `clean` when its file numbers have no gaps.
    """
    files_df = (
        filter_leaf_columns(fields)
        .groupBy("feed", "file_name")
        .agg(F.collect_set(F.struct(*VARIANT_KEYS)).alias("variants"))
    )
    file_number = F.row_number().over(Window.partitionBy("feed").orderBy("file_name"))
    occurrences_df = files_df.withColumn("number", file_number).select(
        "feed", "file_name", "number", F.inline("variants")
    )
    return occurrences_df.groupBy("feed", *VARIANT_KEYS).agg(
        F.min("file_name").alias("first_file"),
        F.max("file_name").alias("last_file"),
        F.count("*").alias("files"),
        F.expr("max(number) - min(number) + 1 = count(*) AS clean"),
    )


def classify_column_change(
    old_name: str, old_type: str, new_name: str, new_type: str
) -> Column:
    """Classify how a column changed between two schemas. A null name means it is absent from that schema."""
    name_changed = F.col(old_name) != F.col(new_name)
    type_changed = ~F.col(old_type).eqNullSafe(F.col(new_type))
    return (
        F.when(F.isnull(old_name), "added")
        .when(F.isnull(new_name), "removed")
        .when(name_changed & type_changed, "renamed_retyped")
        .when(name_changed, "renamed")
        .when(type_changed, "retyped")
        .otherwise("same")
    )


def compare_file_schemas(fields: DataFrame, old_file: str, new_file: str) -> DataFrame:
    """Compare the schemas of two files column by column, for every feed that has both files."""

    def get_first_field(file_name: str) -> Column:
        return F.min(
            F.when(
                F.col("file_name") == file_name,
                F.struct("field_position", *VARIANT_KEYS),
            )
        )

    column_pairs_df = (
        filter_leaf_columns(fields)
        .filter(F.col("file_name").isin(old_file, new_file))
        .groupBy("feed", F.lower("field_name").alias("column_key"))
        .agg(
            get_first_field(old_file).alias("old"),
            get_first_field(new_file).alias("new"),
        )
    )
    feed_window = Window.partitionBy("feed")
    has_both = (F.count("old").over(feed_window) > 0) & (
        F.count("new").over(feed_window) > 0
    )
    comparable_df = column_pairs_df.withColumn("has_both", has_both).filter("has_both")
    change = classify_column_change(
        "old.field_name", "old.physical_type", "new.field_name", "new.physical_type"
    )
    return comparable_df.withColumn("change", change).selectExpr(
        "feed",
        "column_key",
        "old.field_name AS old_name",
        "new.field_name AS new_name",
        "old.physical_type AS old_type",
        "new.physical_type AS new_type",
        "change",
    )


def check_columns(fields: DataFrame) -> DataFrame:
    """Report each file's missing required columns, columns unknown to any schema version, and duplicate columns.

    Names are compared in lowercase and returned as sorted, comma-separated strings.
    """
    leaf_name = F.when(F.col("num_children").isNull(), F.lower("field_name"))
    files_df = fields.groupBy("file_path").agg(
        F.sort_array(F.collect_list(leaf_name)).alias("names")
    )
    duplicate_names = F.filter(
        "names", lambda name, index: name == F.get("names", index - 1)
    )

    def format_names(names: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(names)), ",")

    missing_names = F.array_except(F.lit(REQUIRED_NAMES), "names")
    return files_df.select(
        "file_path",
        format_names(missing_names).alias("missing_columns"),
        format_names(F.array_except("names", F.lit(KNOWN_NAMES))).alias(
            "unknown_columns"
        ),
        format_names(duplicate_names).alias("ambiguous_columns"),
        F.array_contains("names", "cbd_congestion_fee").alias("has_cbd_fee"),
        (F.size(missing_names) == 0).alias("complete"),
    )
