"""Detect cliques of near-duplicates without pairwise comparisons.

By the triangle inequality, two items are linked if both lie within half the distance threshold of the same centre.
Items under a hot anchor are mostly variants of one original, so a one-block sample is enough to estimate a centre.
Comparing each member with that centre then replaces all pairwise comparisons among the members close to it. A poor
centre does not affect correctness; it only leaves more pairs for the tiled comparison.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.tasks import Columns, map_groups, map_slices
from farelake.operators.joins import broadcast_if_small
from farelake.sources.workspace import create_local_dataframe, store

LINK_SCHEMA = "id bigint, links bigint, reached bigint"

# For anchors with up to this many blocks, tiled pairwise comparison costs no more than clique detection.
_HOT_ANCHOR_THRESHOLD_BLOCKS = 2

# Maximum number of salt values per anchor when joining members to their centre.
_NUM_SALTS = 1 << 16


class Metric(Protocol):
    """Optional interface for similarity joins whose distance satisfies the triangle inequality."""

    def centre(self, contents: pa.Array) -> bytes:
        """Return a point close to most values in `contents`. It need not be one of them."""

    def close_to(self, centres: pa.Array, contents: pa.Array) -> list[bool]:
        """Return whether each value is less than half the distance threshold from its corresponding centre."""


def compute_clique_links(
    items: DataFrame, fetch_contents: Callable[[DataFrame], DataFrame], metric: Metric
) -> DataFrame:
    """Return each hot-anchor clique member's `id`, in-clique link count (`links`) and minimum clique id (`reached`).

    `items` has the columns `id`, `anchor`, `load` and `copies`. `fetch_contents` returns the `id` and `content` of a
    subset of those items.
    """
    anchor_sizes = items.groupBy("anchor").agg(F.ceil(F.sum("load")).alias("blocks"))
    hot_anchors = broadcast_if_small(
        anchor_sizes.filter(F.col("blocks") > _HOT_ANCHOR_THRESHOLD_BLOCKS)
    )
    if hot_anchors.isEmpty():
        return create_local_dataframe(items.sparkSession, [], LINK_SCHEMA)
    hot_items = items.join(hot_anchors, "anchor")
    n_salts = F.least("blocks", F.lit(_NUM_SALTS))
    is_sampled = F.pmod(F.xxhash64("id"), "blocks") == 0
    salt = F.pmod(F.xxhash64("id"), n_salts)
    salted_items = hot_items.select(
        "id", "anchor", "copies", is_sampled.alias("drawn"), salt.alias("salt")
    )
    members = store(salted_items.join(fetch_contents(hot_items), "id"))

    centres = map_groups(
        members.filter("drawn"),
        ["anchor"],
        partial(_compute_centre, metric),
        "anchor bigint, centre binary",
    )
    salted_centres = centres.join(hot_anchors, "anchor").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    candidates = members.join(salted_centres, ["anchor", "salt"]).select(
        "id", "anchor", "copies", "centre", "content"
    )
    close_members = store(
        map_slices(
            candidates,
            partial(_filter_close_members, metric),
            "id bigint, anchor bigint, copies bigint",
        )
    )
    cliques = close_members.groupBy("anchor").agg(
        F.sum("copies").alias("size"), F.min("id").alias("reached")
    )
    return close_members.join(broadcast_if_small(cliques), "anchor").selectExpr(
        "id", "size - copies AS links", "reached"
    )


def _compute_centre(metric: Metric, block: pa.Table) -> Columns:
    return [block["anchor"][:1], [metric.centre(block["content"].combine_chunks())]]


def _filter_close_members(
    metric: Metric, slices: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in slices:
        is_close = pa.array(metric.close_to(batch["centre"], batch["content"]))
        yield batch.select(["id", "anchor", "copies"]).filter(is_close).columns
