"""Sample sources to target weights with hash thresholds, using only DataFrame operations and no document sort.

Each document has a deterministic hash. A source reaches its target with a number of full passes over its documents,
plus a partial pass over those whose hash is below a threshold. The threshold is found from a histogram of document
sizes by hash prefix, refining only the boundary bucket that contains the target. Samples for different budgets are
nested: a larger budget includes everything that a smaller one does.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.llm.columns import unique_column_name
from farelake.operators.joins import broadcast_if_small, join_null_safe
from farelake.sources.workspace import store

# Four levels of 4,096 buckets are enough to isolate a single document in a source of many billions.
BUCKET_BITS = 12
LEVELS = 4


def word_count(text_column: str = "text") -> Column:
    """Count the words separated by ASCII whitespace. Null text counts as 0."""
    return F.coalesce(
        F.regexp_count(text_column, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)
    ).cast("long")


def weights_by_source(weights: Mapping[str | None, float]) -> Column:
    """Look up each source's weight by name. None matches the null source, and unlisted sources get weight 0."""
    cases = (
        F.when(F.col("source").eqNullSafe(F.lit(name)), float(weight))
        for name, weight in weights.items()
    )
    return F.coalesce(*cases, F.lit(0.0))


def cyclic_weights(weights: Sequence[float]) -> Column:
    """Assign `weights` round-robin to the sources, sorted by code point with nulls last."""
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return F.lit([float(weight) for weight in weights])[position % len(weights)]


def measure_documents(
    docs: DataFrame,
    size: Column | None = None,
    *,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Materialise each row's `doc_id`, `source` and `size`, so that the text is scanned only once.

    The size defaults to the word count of `text`. Null and negative sizes count as 0.
    """
    size = F.greatest((word_count() if size is None else size).cast("long"), F.lit(0))
    source = F.col(source_column).cast("string")
    return store(
        docs.select(
            F.col(id_column).alias("doc_id"), source.alias("source"), size.alias("size")
        )
    )


def plan_mix(
    doc_sizes: DataFrame,
    weight: Column,
    budgets: Sequence[float],
    max_passes: float,
    seed: int = 0,
) -> DataFrame:
    """Build a sampling plan with `source_size`, `target`, `passes` and `threshold` for each `budget` and `source`.

    A budget is a multiple of the total corpus size. It is allocated to sources by `weight`, an expression over
    `source` and `source_size`. Each target is capped at `max_passes` times the source size. The excess is
    redistributed by weight, and left unused once every source is capped. Documents are never split, so a source
    misses its target by at most half a document.

    Null is treated as its own source. Rows with the same id, including null, all count and are sampled together.
    A source of size 0 has target 0, and empty input gives an empty plan.
    """
    docs = doc_sizes.filter("size > 0").select(
        "source", "size", _hash_position("doc_id", F.lit(seed)).alias("position")
    )
    sources = (
        doc_sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", weight)
    )
    passes = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    # Each level appends the boundary bucket's bits to `threshold`. `wanted` is the size still needed from that bucket.
    plan = _allocate_targets(sources, budgets, max_passes).withColumns(
        {
            "seed": F.lit(seed),
            "passes": passes,
            "threshold": F.lit(0).cast("long"),
            "wanted": F.col("target") - passes * F.col("source_size"),
            "boundary_size": F.col("source_size"),
        }
    )
    for level in range(LEVELS):
        plan = _refine_boundary_buckets(
            docs,
            broadcast_if_small(plan),
            finer_bits=(LEVELS - 1 - level) * BUCKET_BITS,
        )
    include_boundary = (F.col("boundary_size") > 0) & (
        2 * F.col("wanted") >= F.col("boundary_size")
    )
    plan = plan.withColumn(
        "threshold", F.col("threshold") + include_boundary.cast("long")
    )
    return store(plan.drop("wanted", "boundary_size"))


def count_copies(
    docs: DataFrame,
    plan: DataFrame,
    budget: float,
    *,
    id_column: str = "doc_id",
    source_column: str = "source",
    result_column: str = "mix",
) -> DataFrame:
    """Add a struct with the `source_size`, source `target` and `copies` of each document for a budget in `plan`.

    Any existing column named `result_column` is replaced. Sources missing from the plan get 0 copies.
    """
    rule_col = unique_column_name(docs, f"{result_column}_rule")
    rules = broadcast_if_small(
        plan.filter(F.col("budget") == budget).select(F.struct("*").alias(rule_col))
    )
    joined = docs.join(
        rules,
        F.col(source_column).cast("string").eqNullSafe(F.col(rule_col).source),
        "left",
    )
    below_threshold = (
        _hash_position(id_column, F.col(rule_col).seed) < F.col(rule_col).threshold
    )
    copies = F.coalesce(
        F.col(rule_col).passes + below_threshold.cast("long"), F.lit(0)
    ).alias("copies")
    result = F.struct(
        F.col(f"{rule_col}.source_size"), F.col(f"{rule_col}.target"), copies
    )
    return joined.withColumn(result_column, result).drop(rule_col)


def sample_mix(
    docs: DataFrame,
    plan: DataFrame,
    budget: float,
    *,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Return each row of `docs`, unchanged, repeated as many times as the plan specifies for `budget`."""
    mix_col = unique_column_name(docs, "mix")
    copy_col = unique_column_name(docs, "copy")
    counted = count_copies(
        docs,
        plan,
        budget,
        id_column=id_column,
        source_column=source_column,
        result_column=mix_col,
    )
    return counted.withColumn(
        copy_col, F.explode(F.array_repeat(F.lit(0), F.col(mix_col).copies.cast("int")))
    ).drop(mix_col, copy_col)


def _hash_position(id_column: str, seed: Column) -> Column:
    id_hash = F.xxhash64(F.lit("mix"), seed, F.col(id_column).cast("string"))
    return F.shiftrightunsigned(id_hash, 64 - LEVELS * BUCKET_BITS)


def _allocate_targets(
    sources: DataFrame, budgets: Sequence[float], max_passes: float
) -> DataFrame:
    """Allocate each budget by weight, up to each source's cap (water-filling). The windows have one row per source.

    Sources saturate in order of cap / weight. Treating any prefix of that order as saturated gives a candidate size
    per unit of weight for the remaining sources, and the largest candidate is the correct one.
    """
    shares = sources.withColumn(
        "budget", F.explode(F.lit(sorted({float(budget) for budget in budgets})))
    )
    has_weight = F.col("weight") > 0
    weight = F.when(has_weight, F.col("weight")).otherwise(0.0)
    cap = F.when(has_weight, F.col("source_size") * float(max_passes)).otherwise(0.0)
    budget_window = Window.partitionBy("budget")
    saturation_point = F.try_divide(cap, weight)
    saturated_size = (
        F.sum(cap).over(budget_window.orderBy(saturation_point, "source")) - cap
    )
    remaining_weight = F.sum(weight).over(
        budget_window.orderBy(saturation_point.desc(), F.desc("source"))
    )
    remaining_budget = (
        F.col("budget") * F.sum("source_size").over(budget_window) - saturated_size
    )
    shares = shares.withColumn(
        "per_weight",
        F.coalesce(F.try_divide(remaining_budget, remaining_weight), F.lit(0.0)),
    )
    target = F.least(cap, weight * F.max("per_weight").over(budget_window))
    return shares.select("budget", "source", "source_size", target.alias("target"))


def _refine_boundary_buckets(
    docs: DataFrame, plan: DataFrame, finer_bits: int
) -> DataFrame:
    """Narrow each boundary bucket to the sub-bucket in which the cumulative size reaches `wanted`."""
    rules = plan.select(F.struct("*").alias("rule"))
    in_boundary = F.shiftright("position", finer_bits + BUCKET_BITS) == F.col(
        "rule.threshold"
    )
    boundary_docs = docs.join(
        rules, F.col("source").eqNullSafe(F.col("rule.source")) & in_boundary
    )
    bucket = F.shiftright("position", finer_bits).alias("bucket")
    histogram = boundary_docs.groupBy(
        "rule.budget", "source", "rule.wanted", bucket
    ).agg(F.sum("size").alias("size"))
    preceding_size = F.sum("size").over(
        Window.partitionBy("budget", "source").orderBy("bucket")
    ) - F.col("size")
    candidates = histogram.withColumn("rest", F.col("wanted") - preceding_size).filter(
        "rest >= 0"
    )
    boundaries = candidates.groupBy("budget", "source").agg(
        F.max(F.struct("bucket", "rest", "size")).alias("boundary")
    )
    return (
        join_null_safe(plan, boundaries, ["budget", "source"], "left")
        .withColumns(
            {
                "threshold": F.coalesce("boundary.bucket", F.lit(0)),
                "wanted": F.coalesce("boundary.rest", F.lit(0.0)),
                "boundary_size": F.coalesce("boundary.size", F.lit(0)),
            }
        )
        .drop("boundary")
    )
