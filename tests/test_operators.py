"""Tests for the generic operators against brute-force results on random rows with ties, nulls and key skew."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, time, timedelta
from fractions import Fraction
from itertools import pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from farelake.operators.bags import compare_multisets, anti_join_rows
from farelake.operators.conform import (
    Field,
    SchemaMismatch,
    conform_to_schema,
    find_overflow_rows,
)
from farelake.operators.intervals import compute_daily_peak_overlap, merge_intervals
from farelake.operators.ordering import count_sort_violations_by_file, file_id
from farelake.operators.quantiles import compute_exact_quantiles
from farelake.operators.subtotals import compute_subtotals
from farelake.operators.summary import summarize
from farelake.session import create_isolated_session
from farelake.sources.workspace import create_local_dataframe
from tests.support import at, collect_sorted_tuples, collect_tuples

# The evening before a DST transition in the session time zone.
EVENING = at("2024-03-09 22:00")
FIELDS = [
    Field("zone", "int", source="ZoneID"),
    Field("riders", "int", unknown=0),
    Field("fee", "double", required=False),
]


@pytest.fixture
def pick():
    return random.Random(11)


def generate_random_intervals(rng, count, steps, lengths):
    starts = [
        EVENING + timedelta(minutes=5 * rng.randrange(steps)) for _ in range(count)
    ]
    return [(start, start + timedelta(minutes=rng.choice(lengths))) for start in starts]


def test_conform_to_schema_renames_rounds_half_even_and_adds_optional_columns(spark):
    source_df = create_local_dataframe(
        spark,
        [(1, 0.0), (2, 0.4), (3, 2.5), (None, 3.5)],
        "ZONEID bigint, Riders double",
    )
    assert collect_tuples(conform_to_schema(source_df, FIELDS)) == [
        (1, None, None),
        (2, 0, None),
        (3, 2, None),
        (None, 4, None),
    ]


@pytest.mark.parametrize(
    ("columns", "problem"),
    [
        (["zoneid"], "missing.*riders"),
        (["zoneid", "riders", "RIDERS"], "ambiguous.*riders"),
    ],
)
def test_conform_to_schema_rejects_missing_and_ambiguous_columns(
    spark, columns, problem
):
    with pytest.raises(SchemaMismatch, match=problem):
        conform_to_schema(
            spark.range(1).select(*(F.col("id").alias(name) for name in columns)),
            FIELDS,
        )


def test_detects_int32_overflow_at_boundaries(spark):
    rows = [(2**31 - 1, -(2.0**31)), (2**31, 1.0), (1, -(2.0**31) - 1), (None, None)]
    source_df = create_local_dataframe(spark, rows, "ZoneID bigint, riders double")
    assert collect_tuples(find_overflow_rows(source_df, FIELDS)) == [
        ("ZoneID",),
        ("riders",),
    ]


def test_quantiles_match_nearest_rank_method(spark, pick):
    rows = [
        (
            pick.choice([0] * 20 + [None, *range(40)]),
            pick.choice([None, *range(-5, 25)]),
        )
        for _ in range(600)
    ]
    levels = {"low": Fraction(1, 100), "median": Fraction(1, 2), "top": Fraction(1)}
    groups = defaultdict(list)
    for key, value in rows:
        groups[key] += [] if value is None else [value]
    quantiles_df = compute_exact_quantiles(
        create_local_dataframe(spark, rows, "key int, value int"),
        ["key"],
        "value",
        levels,
        count_as="n",
    )
    assert set(collect_tuples(quantiles_df)) == {
        (
            key,
            len(values),
            *(
                sorted(values)[math.ceil(level * len(values)) - 1]
                for level in levels.values()
            ),
        )
        for key, values in groups.items()
        if values
    }


def test_daily_peak_overlap_matches_brute_force(spark, pick):
    intervals = generate_random_intervals(
        pick, 150, steps=900, lengths=[-5, 0, 5, 10, 120, 3000]
    )
    midnights = [
        datetime.combine(EVENING.date() + timedelta(days), time()) for days in range(8)
    ]
    peaks = {}
    for timestamp in sorted([start for start, _ in intervals] + midnights):
        active_count = sum(start <= timestamp < end for start, end in intervals)
        if active_count > peaks.get(timestamp.date(), (0,))[0]:
            peaks[timestamp.date()] = (active_count, timestamp)
    intervals_df = create_local_dataframe(
        spark, [*intervals, (EVENING, None)], "start timestamp_ntz, end timestamp_ntz"
    )
    assert collect_sorted_tuples(
        compute_daily_peak_overlap(intervals_df, "start", "end")
    ) == [(day, *peak) for day, peak in sorted(peaks.items())]


def test_incremental_interval_merge_matches_full_merge(spark, pick):
    rows = [
        (pick.choice([1, 1, 2]), *interval, 1)
        for interval in generate_random_intervals(pick, 120, 1200, [0, 5, 90])
    ]
    expected = []
    for key, start, end, _ in sorted(rows):
        if (
            expected
            and expected[-1][0] == key
            and start <= expected[-1][2] + timedelta(minutes=30)
        ):
            _, start, previous_end, member_count = expected.pop()
            expected.append((key, start, max(previous_end, end), member_count + 1))
        else:
            expected.append((key, start, end, 1))

    def merge(intervals_df):
        return merge_intervals(intervals_df, ["key"], "first", "last", 30, ["members"])

    schema = "key int, first timestamp_ntz, last timestamp_ntz, members bigint"
    first_batch = create_local_dataframe(spark, rows[:60], schema)
    second_batch = create_local_dataframe(spark, rows[60:], schema)
    assert (
        collect_sorted_tuples(merge(first_batch.union(second_batch)))
        == collect_sorted_tuples(merge(merge(first_batch).union(second_batch)))
        == expected
    )


def test_sort_violations_are_counted_across_batches_row_groups_and_splits(
    spark, pick, tmp_path
):
    values_by_file = {
        "rising": list(range(300)),
        "falling": list(range(300, 0, -1)),
        "single": [5],
    }
    values_by_file["mixed"] = [pick.choice([None, *range(9)]) for _ in range(300)]
    for name, values in values_by_file.items():
        pq.write_table(
            pa.table({"name": [name] * len(values), "value": values}),
            tmp_path / name,
            row_group_size=40,
        )
    expected = [
        (name, sum(None not in pair and pair[1] < pair[0] for pair in pairwise(values)))
        for name, values in sorted(values_by_file.items())
    ]
    for split_bytes, batch_rows in (("1k", "7"), ("1g", "10000")):
        conf = {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.minPartitionNum": "1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows,
        }
        df = create_isolated_session(spark, conf).read.parquet(str(tmp_path))
        file_names_df = df.select(file_id(), "name").distinct()
        assert (
            collect_sorted_tuples(
                count_sort_violations_by_file(df, "value").join(file_names_df, "file"),
                "name",
                "descents",
            )
            == expected
        )


def test_multiset_operators_count_duplicates_and_are_null_safe(spark, pick):
    before, after = (
        [
            (pick.choice([None, *range(4)]), pick.choice([None, "", "a"]))
            for _ in range(20)
        ]
        for _ in "12"
    )
    before_df, after_df = (
        create_local_dataframe(spark, rows, "number int, text string")
        for rows in (before, after)
    )
    expected_counts = {
        (*row, before.count(row), after.count(row)) for row in before + after
    }
    assert (
        set(collect_tuples(compare_multisets(before_df, after_df))) == expected_counts
    )
    assert Counter(collect_tuples(anti_join_rows(after_df, before_df))) == Counter(
        row for row in after if row not in before
    )


def test_subtotals_distinguish_null_key_from_grand_total_and_handle_empty_input(spark):
    summary_df = create_local_dataframe(spark, [(1, 2), (None, 3)], "key int, n int")
    grouping_sets = {"key": ["key"], "all": []}
    assert collect_sorted_tuples(
        compute_subtotals(summary_df, grouping_sets, n=F.sum("n"))
    ) == [("all", None, 5), ("key", None, 3), ("key", 1, 2)]
    assert collect_sorted_tuples(
        compute_subtotals(summary_df.filter("n < 0"), grouping_sets, n=F.count("n"))
    ) == [("all", None, 0)]


@pytest.mark.parametrize(
    ("column", "extremes"), [("id", (2.0, None)), ("id > 0", (None, "true"))]
)
def test_summarize_handles_single_column_type(spark, column, extremes):
    assert collect_tuples(
        summarize(spark.range(3).selectExpr(column)), "max_number", "max_text"
    ) == [extremes]
