"""Named queries for data profiling and audits.

Archive queries read the `footer_files`, `footer_fields` and `footer_chunks` tables in `data_dir`. The
other queries read its raw source rows, or its trips where noted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.periods import Period
from farelake.operators.conform import union_all
from farelake.operators.summary import summarize
from farelake.profiling import archive, audits, deliveries, layout, schemas
from farelake.profiling.folders import REPORT_SCANS
from farelake.sources.parquet import read_table
from farelake.trips.datasets import RawTables, open_delivery, open_resent, open_trips
from farelake.trips.rules import build_quality_rules
from farelake.trips.schema import (
    FIRST_PERIOD,
    LAST_PERIOD,
    PICKUP,
    format_source_file_name,
)


def source_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files, bytes and rows delivered by each feed in the archive."""
    return archive.volume(read_table(spark, data_dir, "footer_files"))


def ingest_backlog(
    spark: SparkSession,
    data_dir: str,
    first: Period = FIRST_PERIOD,
    last: Period = LAST_PERIOD,
    part_prefix: str = "",
) -> DataFrame:
    """Report whether the source file for each feed and month is missing, unreadable, already loaded or pending.

    A loaded month is expected to be a single trips.parquet file. For lakes written by Spark, set `part_prefix` to 'part-'.
    """
    files, chunks = (
        read_table(spark, data_dir, name) for name in ("footer_files", "footer_chunks")
    )
    return archive.compute_ingest_backlog(
        files, chunks, first.through(last), part_prefix
    )


def footer_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile source and lake row counts for each feed and month in the archive."""
    files, chunks = (
        read_table(spark, data_dir, name) for name in ("footer_files", "footer_chunks")
    )
    return archive.reconcile_counts(files, chunks)


def compare_era_schemas(
    spark: SparkSession,
    data_dir: str,
    old: Period = Period(2019, 1),
    new: Period = Period(2025, 1),
) -> DataFrame:
    """Which columns each feed added, removed, renamed or retyped between two months."""
    fields = read_table(spark, data_dir, "footer_fields")
    return schemas.compare_file_schemas(
        fields, format_source_file_name(old), format_source_file_name(new)
    )


def schema_drift_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files and feeds that use each name and type variant of each source column."""
    return schemas.summarize_schema_drift(read_table(spark, data_dir, "footer_fields"))


def drift_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last file of each column variant per feed, and whether the range is contiguous."""
    return schemas.drift_boundaries(read_table(spark, data_dir, "footer_fields"))


def required_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each source file in the archive has the columns required for ingestion."""
    return schemas.check_columns(read_table(spark, data_dir, "footer_fields"))


def row_group_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the row groups of each lake file in the archive and flag compaction candidates."""
    return layout.file_layout(read_table(spark, data_dir, "footer_chunks"))


def column_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the compressed size of each column across all lakes in the archive."""
    return layout.column_storage(read_table(spark, data_dir, "footer_chunks"))


def scan_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the billable storage reads of each standard report in each feed's lake."""
    return layout.estimate_scan_cost(
        read_table(spark, data_dir, "footer_chunks"), REPORT_SCANS
    )


def row_group_skipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate row group pruning in each lake file for a query on a single pickup date."""
    pruning_df = layout.estimate_daily_row_group_pruning(
        read_table(spark, data_dir, "footer_chunks"), PICKUP
    )
    return pruning_df.withColumnRenamed("day", "pickup_date")


def summarize_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the range, spread, quartiles, cardinality and nulls of each column per raw table or monthly file."""
    delivery = open_delivery(spark, data_dir)
    if not isinstance(delivery, RawTables):
        file_stats_df = union_all(
            summarize(df, ["source_file"]) for df in delivery.sources()
        )
        return file_stats_df.withColumnRenamed("source_file", "table_name")
    return union_all(
        summarize(df.drop("source_file")).select(F.lit(name).alias("table_name"), "*")
        for name, df in delivery.tables().items()
    )


def profile_raw_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each data quality rule per source file, with the action taken during ingestion."""
    return deliveries.count_rule_hits(
        open_delivery(spark, data_dir).raw_rows(), build_quality_rules()
    )


def quality_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how dropping the rows that violate each quality rule would change yearly rows, revenue and miles."""
    return deliveries.compute_rule_impact(
        open_delivery(spark, data_dir).raw_rows(), build_quality_rules()
    )


def column_completeness(
    spark: SparkSession, data_dir: str, max_shift: float = 20.0
) -> DataFrame:
    """Compute the monthly null rate of each source column, flagging months in which it shifts sharply."""
    return deliveries.profile_completeness(
        open_delivery(spark, data_dir).raw_rows(), max_shift
    )


def out_of_period_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pickups outside each source file's month, and report the file's earliest and latest pickup."""
    return deliveries.count_out_of_period_pickups(
        open_delivery(spark, data_dir).raw_rows()
    )


def nulls_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per payment type, to distinguish systematically missing values from random corruption."""
    return deliveries.count_nulls_by(
        open_delivery(spark, data_dir).raw_rows(), "payment_type"
    )


def negatives_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sum the negative totals per payment type."""
    return deliveries.summarize_negative_totals_by(
        open_delivery(spark, data_dir).raw_rows(), "payment_type"
    )


def code_domain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the observed vendor, rate and payment codes against the official code lists."""
    delivery = open_delivery(spark, data_dir)
    return deliveries.check_code_domains(delivery.raw_rows(), delivery.code_labels())


def repeated_trip_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicates per source file and how much they inflate revenue, as ingestion does not deduplicate."""
    return deliveries.count_duplicates(open_delivery(spark, data_dir).raw_rows())


def resent_file_diff(
    spark: SparkSession, data_dir: str, earlier_table: str = "raw_trips_v1"
) -> DataFrame:
    """Diff each resent file against its previous version to find the months that need a rebuild."""
    resent = open_resent(spark, data_dir)
    previous_df = RawTables(spark, data_dir, [earlier_table]).raw_rows(resent.periods())
    return deliveries.compare_file_versions(previous_df, resent.raw_rows())


def discarded_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each discarded source row as a late-arriving duplicate or a trip missing from the lake."""
    return deliveries.find_discarded_rows(open_delivery(spark, data_dir).raw_rows())


def suspect_trips(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Return the most extreme flagged trips of each month, as a starting point for investigation."""
    source = open_trips(spark, data_dir)
    return audits.get_top_suspect_trips(source.trips(), top, source.limits())


def special_zone_usage(
    spark: SparkSession, data_dir: str, first_id: int = 263
) -> DataFrame:
    """Count the trips for each zone from `first_id` onward, which includes the unknown and out-of-town zones."""
    source = open_trips(spark, data_dir)
    return audits.count_zone_usage(source.trips(), source.zones(), first_id)


def unmatched_zone_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zone IDs of valid trips that are missing from the zone lookup, and their impact on zone-level reports."""
    source = open_trips(spark, data_dir)
    return audits.find_unmatched_zones(source.valid_trips(), source.zones())


def charge_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize trips whose fees, tips or totals violate the data dictionary, per year and rule."""
    delivery = open_delivery(spark, data_dir)
    return audits.summarize_charge_violations(
        delivery.trips(extra=audits.MINOR_CHARGES), delivery.zones()
    )


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each negative total reverses a charge for the same trip."""
    return audits.match_refunds(open_trips(spark, data_dir).trips())
