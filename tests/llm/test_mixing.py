"""Tests comparing source mixing with an iterative reference implementation of budget allocation."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from farelake.llm import mixing
from farelake.sources.workspace import create_local_dataframe
from tests.support import collect_sorted_tuples, collect_tuples

DOCS_SCHEMA = "doc_id bigint, text string, source string"


def allocate_budget(sizes, weights, budget):
    targets, remaining_budget = {}, budget * sum(sizes.values())
    while True:
        active_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
        allocations = {
            source: remaining_budget * weight / sum(active_weights.values())
            for source, weight in active_weights.items()
        }
        capped_targets = {
            source: 2 * sizes[source]
            for source in active_weights
            if allocations[source] > 2 * sizes[source]
        }
        if not capped_targets:
            return targets | allocations
        targets, remaining_budget = targets | capped_targets, remaining_budget - sum(
            capped_targets.values()
        )


def test_samples_are_nested_and_within_half_a_document_of_targets(spark):
    rng = random.Random(1)
    weights = {"B": 5, "a": 2, "b": 1, "z": 5, "é": 2, None: 1}
    sources = rng.choices(list(weights), [1, 60, 10, 12, 4, 13], k=30_000)
    rows = [
        (doc_id, source, rng.randrange(41)) for doc_id, source in enumerate(sources)
    ]
    sizes = {
        source: sum(row[2] for row in rows if row[1] == source) for source in weights
    }
    docs_df = create_local_dataframe(
        spark, rows, "doc_id bigint, source string, tokens bigint"
    )
    budgets = [0.0, 0.2, 1.5, 2.5]
    previous_counts = Counter()
    measured_df = mixing.measure_documents(docs_df, F.col("tokens"))
    plan_df = mixing.plan_mix(
        measured_df, mixing.cyclic_weights([5, 2, 1]), budgets, max_passes=2
    )
    for budget in budgets:
        targets = allocate_budget(sizes, weights, budget)
        assert dict(
            collect_tuples(
                plan_df.filter(F.col("budget") == budget), "source", "target"
            )
        ) == pytest.approx(targets)
        sample_counts = Counter(
            collect_tuples(mixing.sample_mix(docs_df, plan_df, budget))
        )
        for source, target in targets.items():
            assert (
                abs(
                    sum(row[2] for row in sample_counts.elements() if row[1] == source)
                    - target
                )
                <= 20
            )
        assert (
            previous_counts <= sample_counts
            and max(sample_counts.values(), default=0) <= 2
        )
        previous_counts = sample_counts


def test_handles_edge_cases_and_column_name_collisions_without_udfs_or_sorting(spark):
    rows = [
        (1, None, "mute"),
        (2, " \t", "mute"),
        (3, "w " * 500_000, "other"),
        *[(None, "a\xa0b\vc", None)] * 2,
    ]
    docs_df = create_local_dataframe(spark, rows, DOCS_SCHEMA).selectExpr(
        "*", "1 AS mix", "2 AS copy", "3 AS size", "4 AS budget"
    )
    measured_df = mixing.measure_documents(docs_df)
    plan_df = mixing.plan_mix(
        measured_df, mixing.weights_by_source({None: 1, "mute": 1}), [1], max_passes=2
    )
    assert collect_sorted_tuples(plan_df, "source", "source_size", "target") == [
        (None, 4, 8.0),
        ("mute", 0, 0.0),
        ("other", 500_000, 0.0),
    ]
    sampled_df = mixing.sample_mix(docs_df, plan_df, 1)
    assert collect_sorted_tuples(sampled_df) == [(*rows[-1], 1, 2, 3, 4)] * 4
    physical_plan = sampled_df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        operator in physical_plan
        for operator in ("Python", "InArrow", "Sort", "hashpartitioning")
    )


def test_empty_input_returns_empty_sample(spark):
    docs_df = create_local_dataframe(spark, [], DOCS_SCHEMA)
    plan_df = mixing.plan_mix(
        mixing.measure_documents(docs_df), mixing.cyclic_weights([1]), [1], max_passes=2
    )
    assert collect_sorted_tuples(mixing.sample_mix(docs_df, plan_df, 1)) == []
