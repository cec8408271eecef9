"""Approximate nearest neighbour search by Euclidean distance, over learned partitions.

Each vector is assigned to its most probable partition. A query probes its most probable partitions and reranks their
vectors by exact distance. The number of probes is calibrated against brute-force search, so the recall holds on any
data: well clustered vectors need only a few partitions, while unstructured vectors need most of them.

Vectors of different dimensions are not comparable, so each dimension has its own partitions, router and probe count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelake.functions.vectors import array_sql
from farelake.llm.routing import Router, train_router
from farelake.llm.tasks import Columns, map_groups, map_slices
from farelake.llm.vectors import is_valid_vector, to_matrix
from farelake.sources.workspace import create_local_dataframe, store

RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"

# The sample is collected and broadcast, so cap its total number of values (64 MB) as well as its row count.
MAX_SAMPLE_VALUES = 8 << 20

# A task holds one block of vectors and one block of queries, each with about this many values (16 MB).
VALUES_PER_BLOCK = 2 << 20

_PAIR_SCHEMA = "query_id bigint, vec_id bigint, score double"
_SAMPLE_ROWS_PER_PART = 64
_DISTANCE_BATCH_SIZE = 2 << 20


@dataclass(frozen=True)
class NeighbourIndex:
    """A vector index: the materialised `rows` (id, vector, part), the partition `sizes` and the query routing.

    `routers` has one router per vector dimension, and partitions are numbered consecutively in router order. `probes`
    is a probe count per router, or one count for all. `recall` is the recall of held-out vectors at that probe
    count, for the worst-performing dimension. An empty index has no routers.
    """

    rows: DataFrame
    routers: Mapping[int, Router]
    sizes: np.ndarray
    probes: np.ndarray | int
    recall: float


def build_index(
    embeddings: DataFrame,
    *,
    k: int = 10,
    target_recall: float = 0.97,
    sample_rows: int = 16_384,
    held_out_rows: int = 400,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> NeighbourIndex:
    """Index all valid vectors, learning partitions from at most `sample_rows` per dimension, sampled by id hash.

    Up to `held_out_rows` of each sample are excluded from training. Their `k` true neighbours among all vectors of
    that dimension are found by brute force, and the probe count is set to the smallest that reaches `target_recall`.

    Vectors are skipped if they are null, empty or zero, or have a null or non-finite component or a null id. Other
    columns are ignored.
    """
    vectors = _select_valid_vectors(embeddings, id_column, vector_column)
    dim_counts = sorted(vectors.groupBy(F.size("vector")).count().collect())
    if not dim_counts:
        return NeighbourIndex(
            vectors.withColumn("part", F.lit(0)), {}, np.empty(0, int), 0, 1.0
        )

    routers, held_out = {}, {}
    for dim, count in dim_counts:
        if count < 2 * _SAMPLE_ROWS_PER_PART:
            # Too few vectors for two partitions, so skip training.
            routers[dim] = Router(np.zeros(dim), 1.0, np.zeros((dim + 1, 1)))
            continue
        sample_size = max(min(sample_rows, MAX_SAMPLE_VALUES // dim), 1)
        ids, sample = _draw_sample(
            _filter_by_dimensions(vectors, dim), count, sample_size
        )
        num_held_out = min(held_out_rows, len(sample) // 4)
        held_out[dim], train_set = (
            ids[:num_held_out],
            sample[:num_held_out].copy(),
        ), sample[num_held_out:]
        num_partitions = max(
            min(math.isqrt(count) // 2, len(train_set) // _SAMPLE_ROWS_PER_PART), 1
        )
        routers[dim] = train_router(
            train_set,
            _build_neighbour_graph(vectors.sparkSession, train_set, k),
            num_partitions,
        )
    partition_ids = _global_partition_ids(routers)

    def assign_partitions(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for dim, batch in _group_by_dimension(batches):
            yield [
                *batch.columns,
                partition_ids[dim][
                    routers[dim].logits(to_matrix(batch["vector"])).argmax(axis=1)
                ],
            ]

    rows = store(
        map_slices(vectors, assign_partitions, _extend_schema(vectors, "part int"))
    )
    probes, recall = dict.fromkeys(routers, 1), 1.0
    for dim, (ids, sample) in held_out.items():
        dim_rows = _filter_by_dimensions(rows, dim).withColumn(
            "part", F.col("part") - int(partition_ids[dim][0])
        )
        recalls = _recall_by_probes(dim_rows, routers[dim], ids, sample, k)
        probes[dim] = min(
            int(np.searchsorted(recalls, target_recall)) + 1, len(recalls)
        )
        recall = min(recall, float(recalls[probes[dim] - 1]))
    sizes = _count_partition_rows(
        rows, sum(router.parts for router in routers.values())
    )
    return NeighbourIndex(rows, routers, sizes, np.array(list(probes.values())), recall)


def search(
    index: NeighbourIndex,
    queries: DataFrame,
    k: int = 10,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_values: int = VALUES_PER_BLOCK,
) -> DataFrame:
    """Return each query's `k` approximate nearest neighbours as `RESULT_SCHEMA`.

    `score` is the exact distance in double precision. A query never matches its own id. It probes extra partitions
    until they contain `k` other vectors, so it returns all vectors if there are fewer. Ties are broken by the smaller
    id. A duplicate id is returned once, with its minimum distance. A query is compared only with vectors of the same
    dimension, and returns no rows if there are none or if it is not itself valid for indexing.

    No broadcast grows with the number of queries: they are compared with a partition in blocks of `block_values`.
    """
    if not index.routers:
        return create_local_dataframe(queries.sparkSession, [], RESULT_SCHEMA)
    routers = index.routers
    sizes = index.sizes
    partition_ids = _global_partition_ids(index.routers)
    probes = dict(zip(routers, np.broadcast_to(index.probes, len(routers))))
    valid_queries = _filter_by_dimensions(
        _select_valid_vectors(queries, id_column, vector_column), *routers
    )

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for dim, batch in _group_by_dimension(batches):
            ranking = partition_ids[dim][
                routers[dim].ranking(to_matrix(batch["vector"]))
            ]
            probe_counts = np.maximum(
                (sizes[ranking].cumsum(axis=1) <= k).sum(axis=1) + 1, probes[dim]
            )
            yield [
                *batch.columns,
                [
                    partitions[:count]
                    for partitions, count in zip(ranking, probe_counts)
                ],
            ]

    routed_queries = store(
        map_slices(
            valid_queries,
            route_queries,
            _extend_schema(valid_queries, "parts array<int>"),
        )
    )
    probe_rows = routed_queries.select("id", "vector", F.explode("parts").alias("part"))
    partition_dims = np.repeat(
        list(routers), [router.parts for router in routers.values()]
    )
    rows_per_block = np.maximum(block_values // partition_dims, 1)
    row_blocks, query_blocks = (
        _blocks(counts, rows_per_block)
        for counts in (sizes, _count_partition_rows(probe_rows, len(sizes)))
    )
    candidates = _replicate_across_blocks(index.rows, row_blocks, query_blocks).toDF(
        "id", "vector", "part", "row_block", "query_block"
    )
    query_rows = _replicate_across_blocks(probe_rows, query_blocks, row_blocks).toDF(
        "id", "vector", "part", "query_block", "row_block"
    )
    cells = candidates.withColumn("is_query", F.lit(False)).unionByName(
        query_rows.withColumn("is_query", F.lit(True))
    )
    return _select_top_k(
        map_groups(
            cells,
            ["part", "row_block", "query_block"],
            partial(_rerank, k),
            _PAIR_SCHEMA,
        ),
        k,
    )


def find_exact_neighbours(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run exact k-NN search in memory, excluding self-matches. Return query indices, neighbour indices and distances.

    A matrix product shortlists the candidates, with a tolerance for its rounding error. Exact distances are then
    computed component by component for those candidates only.
    """
    results = []
    squared_norms = (vectors**2).sum(axis=1)
    rel_error = 4 * (vectors.shape[1] + 2) * np.finfo(float).eps
    batch_size = max(_DISTANCE_BATCH_SIZE // len(vectors), 1)
    for start in range(0, len(queries), batch_size):
        for query_idx, dot_products in enumerate(
            queries[start : start + batch_size] @ vectors.T, start
        ):
            query = queries[query_idx]
            not_self = ids != query_ids[query_idx]
            approx_scores = squared_norms - 2 * dot_products
            tolerance = rel_error * (squared_norms + query @ query)
            upper_bounds = (approx_scores + tolerance)[not_self]
            cutoff = (
                np.partition(upper_bounds, k - 1)[k - 1]
                if len(upper_bounds) > k
                else np.inf
            )
            shortlist = np.flatnonzero(not_self & ~(approx_scores - tolerance > cutoff))
            distances = np.sqrt(((vectors[shortlist] - query) ** 2).sum(axis=1))
            top_k = np.lexsort((ids[shortlist], distances))[:k]
            results.append(
                (np.full(len(top_k), query_idx), shortlist[top_k], distances[top_k])
            )
    return tuple(np.concatenate(column) for column in zip(*results))


def _select_valid_vectors(
    rows: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors = rows.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")
    )
    return vectors.filter(F.col("id").isNotNull() & is_valid_vector("vector"))


def _filter_by_dimensions(rows: DataFrame, *dims: int) -> DataFrame:
    return rows.filter(F.size("vector").isin(*dims))


def _group_by_dimension(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split each batch by vector dimension, yielding (dimension, rows) pairs."""
    for batch in batches:
        dims = pc.list_value_length(batch["vector"])
        for dim in dims.unique():
            yield dim.as_py(), batch.filter(pc.equal(dims, dim))


def _global_partition_ids(routers: Mapping[int, Router]) -> dict[int, np.ndarray]:
    """Map each dimension to the index-wide ids of its router's partitions."""
    end_offsets = np.cumsum([router.parts for router in routers.values()])
    return {
        dim: np.arange(end - router.parts, end)
        for (dim, router), end in zip(routers.items(), end_offsets)
    }


def _extend_schema(rows: DataFrame, column_ddl: str) -> StructType:
    return StructType([*rows.schema, *StructType.fromDDL(column_ddl)])


def _deduplicate_rows(rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return ids and vectors without duplicate rows, which would displace other candidates from the top k."""
    ids = rows["id"].to_numpy()
    vectors = to_matrix(rows["vector"])
    if len(np.unique(ids)) == len(ids):
        return ids, vectors
    _, first_idx = np.unique(
        np.column_stack([ids, vectors.view(np.int64)]), axis=0, return_index=True
    )
    return ids[first_idx], vectors[first_idx]


def _draw_sample(
    vectors: DataFrame, row_count: int, sample_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the rows with the smallest id hashes. A loose prefilter avoids every task sending a full sample."""
    id_hash = F.shiftrightunsigned(F.xxhash64("id"), 11) / 2.0**53
    sample = (
        vectors.filter(id_hash < (2 * sample_size + 100) / row_count)
        .orderBy(id_hash, "id")
        .limit(sample_size)
        .toArrow()
    )
    if not len(sample):
        sample = vectors.orderBy(id_hash, "id").limit(sample_size).toArrow()
    return sample["id"].to_numpy(), to_matrix(sample["vector"])


def _build_neighbour_graph(
    spark: SparkSession, sample: np.ndarray, k: int
) -> np.ndarray:
    """Build the k-NN graph of the sample, distributing its rows across tasks."""
    broadcast_sample = spark.sparkContext.broadcast(sample)

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            nodes = batch["id"].to_numpy()
            points = broadcast_sample.value
            query_idx, neighbours, _ = find_exact_neighbours(
                nodes, points[nodes], np.arange(len(points)), points, k
            )
            yield [nodes[query_idx], neighbours]

    edges = map_slices(
        spark.range(len(sample)), find_edges, "node int, neighbour int"
    ).toArrow()
    broadcast_sample.unpersist()
    return (
        edges.sort_by("node")["neighbour"]
        .to_numpy()
        .reshape(len(sample), min(k, len(sample) - 1))
    )


def _recall_by_probes(
    rows: DataFrame, router: Router, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> np.ndarray:
    """Return the queries' recall@k for each probe count, starting from one."""
    broadcast_queries = rows.sparkSession.sparkContext.broadcast(queries)

    def brute_force_search(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        probe_ranks = np.argsort(router.ranking(broadcast_queries.value), axis=1)
        for batch in batches if len(query_ids) else ():
            vec_ids = batch["id"].to_numpy()
            query_idx, vec_idx, distances = find_exact_neighbours(
                query_ids,
                broadcast_queries.value,
                vec_ids,
                to_matrix(batch["vector"]),
                k,
            )
            yield [
                query_ids[query_idx],
                vec_ids[vec_idx],
                distances,
                probe_ranks[query_idx, batch["part"].to_numpy()[vec_idx]],
            ]

    ground_truth = _rank_pairs(
        map_slices(rows, brute_force_search, f"{_PAIR_SCHEMA}, part int"), k
    )
    cumulative_hits = _count_partition_rows(ground_truth, router.parts).cumsum()
    broadcast_queries.unpersist()
    return (
        cumulative_hits / cumulative_hits[-1]
        if cumulative_hits[-1]
        else np.append(np.zeros(router.parts - 1), 1)
    )


def _count_partition_rows(rows: DataFrame, num_partitions: int) -> np.ndarray:
    sizes = np.zeros(num_partitions, int)
    for partition, count in rows.groupBy("part").count().collect():
        sizes[partition] = count
    return sizes


def _blocks(sizes: np.ndarray, rows_per_block: np.ndarray) -> Column:
    """Return the number of blocks that each row's partition is split into."""
    return F.expr(array_sql(np.maximum(-(-sizes // rows_per_block), 1)))[F.col("part")]


def _replicate_across_blocks(
    rows: DataFrame, num_blocks: Column, num_other_blocks: Column
) -> DataFrame:
    """Assign each row to a block by id hash, and replicate it for every block on the other side of the join."""
    block_id = F.pmod(F.xxhash64("id"), num_blocks).cast("int")
    return rows.select(
        "id",
        "vector",
        "part",
        block_id,
        F.explode(F.sequence(F.lit(0), num_other_blocks - 1)),
    )


def _rerank(k: int, cell: pa.Table) -> Columns:
    sides = cell.filter(cell["is_query"]), cell.filter(pc.invert(cell["is_query"]))
    if not all(map(len, sides)):
        return []
    (query_ids, queries), (ids, vectors) = map(_deduplicate_rows, sides)
    query_idx, vec_idx, distances = find_exact_neighbours(
        query_ids, queries, ids, vectors, k
    )
    return [query_ids[query_idx], ids[vec_idx], distances]


def _rank_pairs(pairs: DataFrame, k: int) -> DataFrame:
    """Rank each query's pairs by distance and keep the top `k` ranks. Duplicate pairs share a rank.

    Spark applies the limit within each task first, so few of the pairs are shuffled.
    """
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return pairs.withColumn("rank", rank).filter(F.col("rank") <= k)


def _select_top_k(pairs: DataFrame, k: int) -> DataFrame:
    unique_pairs = (
        _rank_pairs(pairs, k)
        .groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
    )
    return _rank_pairs(unique_pairs, k).select("query_id", "rank", "vec_id", "score")
