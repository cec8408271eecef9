"""Framework for similarity self-joins that count every link without materialising the list of pairs.

1. Compute a compact sketch for each row and collapse exact duplicates into one item.
2. The similarity method assigns each item to a logical partition, keyed by an `anchor` id, and lists the partitions
   that may contain its matches.
3. Split partitions into blocks of bounded load. A pair of blocks forms a tile, so each item pair belongs to exactly
   one tile, and a skewed partition with a third of all rows becomes many small tasks. Pairs within a partition's
   clique need no tile.
4. Screen each tile using sketches. Full content is sent to the tile only for items that still have a candidate.
5. Verify each tile's candidates and return one row per item with its link count and the minimum id reachable within
   the tile.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.cliques import LINK_SCHEMA, Metric, compute_clique_links
from farelake.llm.components import find_connected_components
from farelake.llm.tasks import Columns, map_groups, map_slices
from farelake.operators.joins import broadcast_if_small
from farelake.sources.workspace import create_local_dataframe, store

_TILE_KEYS = ("left_anchor", "left_block", "right_anchor", "right_block")
_TILE_SCHEMA = ", ".join(f"{key} bigint" for key in _TILE_KEYS)
_FINGERPRINT_COLUMNS = ("hash_1", "hash_2")


class Similarity(Protocol):
    """Interface for a similarity method. Pair matrices have one row per left item and one column per right item."""

    def sketch(self, contents: pa.Array) -> Columns:
        """Return each content's sketch as bytes (None if it cannot match) and its load as a fraction of a block."""

    def visits(self, items: DataFrame) -> DataFrame:
        """Return items that may have matches, with their `anchor`, once per `visited` anchor (including their own)."""

    def screen(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the matrix of candidate pairs, given sketches as rows of bytes."""

    def verify(self, contents: pa.Array, candidates: np.ndarray) -> np.ndarray:
        """Return the matrix of confirmed links, given a square candidate matrix over `contents`."""


def fingerprint(scope: Column, content: Column) -> dict[str, Column]:
    """Return two 64-bit hash expressions that identify exact duplicates, keyed by column name."""
    return {
        name: F.xxhash64(F.lit(name), scope, content) for name in _FINGERPRINT_COLUMNS
    }


def link_similar(
    rows: DataFrame, method: Similarity, metric: Metric | None = None
) -> DataFrame:
    """Self-join rows of `id`, `scope` and `content` by similarity, returning `id`, `n_links` and `component`.

    `component` is the minimum id in the connected component. Rows with the same scope and content are exact
    duplicates. Rows with a null id are dropped. If rows share an id, the one with the smallest `fingerprint` is used.
    Passing a `metric` reduces the number of comparisons without changing the result.
    """
    rows = rows.filter("id IS NOT NULL").withColumns(
        fingerprint(F.col("scope"), F.col("content"))
    )
    sketch_schema = "id bigint, hash_1 bigint, hash_2 bigint, scope string, sketch binary, load double"
    sketches = map_slices(rows, partial(_sketch_rows, method), sketch_schema)
    deduplicated = sketches.groupBy("id").agg(
        F.min(F.struct(*sketches.columns[1:])).alias("row")
    )
    records = store(deduplicated.select("id", "row.*"))

    by_fingerprint = records.filter("sketch IS NOT NULL").groupBy(*_FINGERPRINT_COLUMNS)
    first_values = (
        F.first(column).alias(column) for column in ("scope", "sketch", "load")
    )
    items = store(
        by_fingerprint.agg(
            F.min("id").alias("id"), F.count("*").alias("copies"), *first_values
        )
    )

    visits = store(method.visits(items))
    lookup_contents = partial(_lookup_contents, rows)
    if metric:
        cliques = compute_clique_links(
            visits.filter("anchor = visited"), lookup_contents, metric
        )
    else:
        cliques = create_local_dataframe(rows.sparkSession, [], LINK_SCHEMA)

    screen_schema = (
        f"{_TILE_SCHEMA}, id bigint, hash_1 bigint, copies bigint, candidates binary"
    )
    screened = store(
        map_groups(
            _seats(visits, cliques),
            _TILE_KEYS,
            partial(_screen_tile, method),
            screen_schema,
        )
    )
    candidates = screened.join(lookup_contents(screened), "id")
    verified = store(
        map_groups(
            candidates, _TILE_KEYS, partial(_verify_tile, method), LINK_SCHEMA
        ).union(cliques)
    )

    link_counts = verified.groupBy("id").agg(F.sum("links").alias("links"))
    components = find_connected_components(
        verified.filter("reached < id").selectExpr("id AS high", "reached AS low")
    )
    item_results = (
        items.join(link_counts, "id", "left")
        .join(components, "id", "left")
        .selectExpr(
            *_FINGERPRINT_COLUMNS,
            "copies - 1 + coalesce(links, 0) AS n_links",
            "coalesce(component, id) AS component",
        )
    )
    results = records.join(
        item_results.filter("n_links > 0"), list(_FINGERPRINT_COLUMNS), "left"
    )
    return results.selectExpr(
        "id", "coalesce(n_links, 0) AS n_links", "coalesce(component, id) AS component"
    )


def _sketch_rows(
    method: Similarity, slices: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in slices:
        yield [
            *batch.select(["id", *_FINGERPRINT_COLUMNS, "scope"]).columns,
            *method.sketch(batch["content"]),
        ]


def _lookup_contents(rows: DataFrame, items: DataFrame) -> DataFrame:
    """Return the `id` and `content` of the given items, deduplicated by id."""
    join_keys = broadcast_if_small(items.select("id", "hash_1").distinct())
    return (
        rows.join(join_keys, ["id", "hash_1"], "semi")
        .select("id", "content")
        .dropDuplicates(["id"])
    )


def _seats(visits: DataFrame, cliques: DataFrame) -> DataFrame:
    """Assign items to tiles, returning one row per item and tile. Clique blocks have negative indices."""
    visits = visits.join(cliques.select("id", "reached"), "id", "left")
    in_clique = F.col("reached").isNotNull()
    block_counts = (
        visits.filter("anchor = visited")
        .groupBy("anchor")
        .agg(
            F.greatest(
                F.ceil(F.sum(F.when(~in_clique, F.col("load")))), F.lit(1)
            ).alias("blocks"),
            F.ceil(F.sum(F.when(in_clique, F.col("load")).otherwise(0))).alias(
                "clique_blocks"
            ),
        )
    )
    block_counts = broadcast_if_small(block_counts)
    block_ranges = block_counts.selectExpr(
        "anchor AS visited", "-clique_blocks AS first_block", "blocks - 1 AS last_block"
    )
    with_ranges = visits.join(block_counts, "anchor").join(block_ranges, "visited")
    first_block = F.when(
        in_clique & (F.col("anchor") == F.col("visited")), 0
    ).otherwise(F.col("first_block"))
    assignments = with_ranges.withColumn(
        "visited_block", F.explode(F.sequence(first_block, "last_block"))
    )
    id_hash = F.xxhash64("id")
    block = F.when(in_clique, -1 - F.pmod(id_hash, "clique_blocks")).otherwise(
        F.pmod(id_hash, "blocks")
    )
    source = F.struct("anchor", block.alias("block"))
    target = F.struct(
        F.col("visited").alias("anchor"), F.col("visited_block").alias("block")
    )
    key_exprs = (
        side[field]
        for side in (F.least(source, target), F.greatest(source, target))
        for field in ("anchor", "block")
    )
    tile_keys = (expr.alias(key) for expr, key in zip(key_exprs, _TILE_KEYS))
    side_flags = (source <= target).alias("is_left"), (source >= target).alias(
        "is_right"
    )
    return assignments.select(
        *tile_keys, *side_flags, "id", "hash_1", "copies", "sketch"
    )


def _screen_tile(method: Similarity, tile: pa.Table) -> Columns:
    """Return the items that still have a candidate, each with a candidate bitmap over those items in id order."""
    tile = tile.take(np.argsort(tile["id"].to_numpy()))
    left, right = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("is_left", "is_right")
    )
    if not len(left) or not len(right):
        return []
    sketches = np.frombuffer(b"".join(tile["sketch"].to_pylist()), np.uint8).reshape(
        len(tile), -1
    )
    candidates = np.zeros((len(tile), len(tile)), bool)
    candidates[np.ix_(left, right)] = method.screen(sketches[left], sketches[right])
    candidates = np.triu(candidates | candidates.T, 1)
    indices = np.flatnonzero(candidates.any(axis=0) | candidates.any(axis=1))
    bitmaps = np.packbits(candidates[np.ix_(indices, indices)], axis=1)
    return [
        *tile.select([*_TILE_KEYS, "id", "hash_1", "copies"]).take(indices).columns,
        [row.tobytes() for row in bitmaps],
    ]


def _verify_tile(method: Similarity, tile: pa.Table) -> Columns:
    tile = tile.take(np.argsort(tile["id"].to_numpy()))
    ids = tile["id"].to_numpy()
    copy_counts = tile["copies"].to_numpy()
    bitmaps = np.frombuffer(b"".join(tile["candidates"].to_pylist()), np.uint8).reshape(
        len(tile), -1
    )
    adjacency = method.verify(
        tile["content"].combine_chunks(),
        np.unpackbits(bitmaps, axis=1, count=len(tile)).view(bool),
    )
    adjacency |= adjacency.T
    link_counts = np.array([copy_counts[neighbours].sum() for neighbours in adjacency])
    return [
        column[link_counts > 0]
        for column in (ids, link_counts, ids[_label_components(adjacency)])
    ]


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the lowest node index in its connected component."""
    labels = np.full(len(adjacency), -1)
    for node in range(len(adjacency)):
        frontier = [node] if labels[node] < 0 else []
        while len(frontier):
            labels[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels
