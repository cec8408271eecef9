"""Join documents on the Jaccard similarity of their word n-grams, with Bayesian pruning of candidates.

Documents that match in an LSH band of MinHash values become candidate pairs. Their signatures are then compared
incrementally, and a pair is pruned once the posterior probability that it meets the threshold is negligible
(BayesLSH-Lite, Satuluri and Parthasarathy, 2012). The remaining pairs are verified on their full n-gram sets.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.llm.columns import unique_column_name
from farelake.llm.hashing import count_distinct_values, hash_windows, hash_words
from farelake.llm.linking import fingerprint, link_similar
from farelake.llm.tasks import Columns, columns_of, iter_texts, to_utf8_bytes
from farelake.operators.joins import broadcast_if_small
from farelake.sources.workspace import store

MINHASHES_PER_BAND = 5
MINHASHES_PER_STEP = 32

# A document with more shingles than this counts as proportionally more rows when sizing blocks.
_TYPICAL_SHINGLE_COUNT = 4096

# Shingles are hashed and intersected in batches to bound memory usage on long documents.
_SHINGLE_BATCH_SIZE = 4096

# Any two documents can be linked, so they all share one scope.
_SCOPE = ""


@dataclass(frozen=True)
class ShingleJaccard:
    """Parameters and stages of the Jaccard similarity join.

    A shingle is a sequence of `words` lowercased words, split on ASCII whitespace. A pair exactly at `threshold` is
    missed by candidate generation with probability below `tolerance`, and a candidate is pruned when its posterior
    falls below `tolerance`. Pairs below the threshold are never linked. Each task compares two blocks of about
    `block_rows` documents.
    """

    threshold: float = 0.8
    words: int = 5
    tolerance: float = 1e-6
    block_rows: int = 256

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.tolerance < 1 and self.words > 0):
            raise ValueError(
                "threshold and tolerance must lie between 0 and 1, and a shingle needs a word"
            )

    @cached_property
    def bands(self) -> int:
        band_miss_prob = 1 - self.threshold**MINHASHES_PER_BAND
        return (
            math.ceil(math.log(self.tolerance, band_miss_prob)) if band_miss_prob else 1
        )

    @cached_property
    def least_matches(self) -> dict[int, int]:
        """Minimum matches needed to remain a candidate, keyed by the number of MinHash values compared so far.

        With a uniform prior, m matches out of n give a Beta(m + 1, n - m + 1) posterior for the similarity. Its mass
        above the threshold equals the CDF of Binomial(n + 1, threshold) at m.
        """
        num_hashes = self.bands * MINHASHES_PER_BAND
        min_matches = {}
        bernoulli_pmf = np.array([1 - self.threshold, self.threshold])
        pmf = bernoulli_pmf
        for num_compared in range(1, num_hashes + 1):
            pmf = np.convolve(pmf, bernoulli_pmf)
            if num_compared % MINHASHES_PER_STEP == 0 or num_compared == num_hashes:
                min_matches[num_compared] = sum(
                    posterior < self.tolerance for posterior in accumulate(pmf.tolist())
                )
        return min_matches

    @cached_property
    def _multipliers(self) -> np.ndarray:
        """One odd multiplier per MinHash value. Multiplying by an odd number permutes the shingle hashes."""
        return hash_words(
            [b"%d" % seed for seed in range(self.bands * MINHASHES_PER_BAND)]
        ) | np.uint64(1)

    def shingles(self, text: str) -> np.ndarray:
        """Return the text's 64-bit shingle hashes. If there are too few words, they form a single shingle."""
        tokens = hash_words(text.lower().encode().split())
        return (
            hash_windows(tokens, min(self.words, len(tokens)))
            if len(tokens)
            else tokens
        )

    def sketch(self, contents: pa.Array) -> Columns:
        return columns_of(
            (
                self._signature(shingles),
                max(1, len(shingles) / _TYPICAL_SHINGLE_COUNT) / self.block_rows,
            )
            for shingles in map(self.shingles, iter_texts(contents))
        )

    def visits(self, items: DataFrame) -> DataFrame:
        """Anchor each document at the minimum id in its LSH buckets, so near-duplicates usually share a partition."""
        width = 2 * MINHASHES_PER_BAND
        bands = (
            F.xxhash64(F.lit(band), F.substring("sketch", band * width + 1, width))
            for band in range(self.bands)
        )
        postings = items.select("id", F.explode(F.array(*bands)).alias("bucket"))
        buckets = postings.groupBy("bucket").agg(
            F.min("id").alias("least"), F.count("*").alias("members")
        )
        collisions = store(
            postings.join(buckets.filter("members > 1").drop("members"), "bucket")
        )
        anchored = store(
            collisions.join(
                collisions.groupBy("id").agg(F.min("least").alias("anchor")), "id"
            )
        )
        bucket_anchors = anchored.selectExpr("bucket", "anchor AS visited").distinct()
        return (
            anchored.join(bucket_anchors, "bucket")
            .select("id", "anchor", "visited")
            .distinct()
            .join(items, "id")
        )

    def screen(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        left = left.view(np.uint16)
        right = right.view(np.uint16)
        candidates = (self._band_keys(left)[:, None] == self._band_keys(right)).any(
            axis=2
        )
        rows, columns = candidates.nonzero()
        matches, start = np.zeros(len(rows), int), 0
        for end, min_matches in self.least_matches.items():
            matches += (left[rows, start:end] == right[columns, start:end]).sum(axis=1)
            keep_mask = matches >= min_matches
            candidates[rows[~keep_mask], columns[~keep_mask]] = False
            rows = rows[keep_mask]
            columns = columns[keep_mask]
            matches = matches[keep_mask]
            start = end
        return candidates

    def verify(self, contents: pa.Array, candidates: np.ndarray) -> np.ndarray:
        sets = self._shingle_sets(contents)
        sizes = np.array([len(shingles) for shingles in sets])
        intersections = _intersection_sizes(sets)
        return candidates & (
            intersections / (sizes[:, None] + sizes - intersections) >= self.threshold
        )

    def centre(self, contents: pa.Array) -> bytes:
        """Return the shingles that occur in more than half of the texts."""
        shingles, doc_freqs = count_distinct_values(
            np.concatenate(self._shingle_sets(contents))
        )
        return shingles[2 * doc_freqs > len(contents)].tobytes()

    def close_to(self, centres: pa.Array, contents: pa.Array) -> list[bool]:
        """Check whether each text's Jaccard distance to its centre is below half of `1 - threshold`.

        Jaccard distance is a metric, so any two texts this close to the same centre meet the threshold.
        """
        pairs = zip(
            (np.frombuffer(centre, np.uint64) for centre in centres.to_pylist()),
            self._shingle_sets(contents),
        )
        return [
            _jaccard_similarity(centre, shingles) > (1 + self.threshold) / 2
            for centre, shingles in pairs
        ]

    def _shingle_sets(self, contents: pa.Array) -> list[np.ndarray]:
        return [
            count_distinct_values(self.shingles(text))[0]
            for text in iter_texts(contents)
        ]

    def _signature(self, shingles: np.ndarray) -> bytes | None:
        """Compute the MinHash signature, XOR-folding each value to 16 bits. Collisions can only delay pruning."""
        if not len(shingles):
            return None
        hashes = (shingles >> np.uint64(32)).astype(np.uint32)
        multipliers = self._multipliers.astype(np.uint32)
        minhashes = np.full(len(multipliers), np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            permuted = np.multiply.outer(
                multipliers, hashes[start : start + _SHINGLE_BATCH_SIZE]
            )
            np.minimum(minhashes, permuted.min(axis=1), out=minhashes)
        return (minhashes ^ (minhashes >> np.uint32(16))).astype(np.uint16).tobytes()

    def _band_keys(self, signatures: np.ndarray) -> np.ndarray:
        return (
            signatures.reshape(len(signatures), self.bands, MINHASHES_PER_BAND)
            @ self._multipliers[:MINHASHES_PER_BAND]
        )


def find_jaccard_clusters(
    docs: DataFrame,
    method: ShingleJaccard = ShingleJaccard(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Cluster near-duplicates and return each document's integer id, `class_id`, `n_links` and `kept`.

    `n_links` counts the other documents whose full-text similarity is greater than or equal to the threshold.
    `class_id` is the minimum id in the connected component, and `kept` is true for the document with that id.

    Null, empty and blank texts are never linked. Texts shorter than a shingle are linked only if their words are
    identical. Rows with the same id count as one document, rows with a null id are dropped, and other columns are
    ignored. Empty input produces an empty result.

    Exact duplicates need no comparisons, and lightly edited copies of one original need one each, regardless of
    group size. Only the less similar members of a group are compared with all the others, in tiles distributed
    across many tasks.
    """
    rows = docs.select(
        F.col(id_column).cast("long").alias("id"),
        F.lit(_SCOPE).alias("scope"),
        to_utf8_bytes(text_column).alias("content"),
    )
    return link_similar(rows, method, metric=method).select(
        F.col("id").alias(id_column),
        F.col("component").alias("class_id"),
        "n_links",
        (F.col("id") == F.col("component")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    method: ShingleJaccard = ShingleJaccard(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate `docs`, keeping one unmodified row with the minimum id per `find_jaccard_clusters` cluster.

    If several rows have that id, the one whose text was compared is kept. Ties between identical texts are broken by
    a hash of the full row, so the result is independent of row order. Rows with a null id are dropped.

    The ids to remove are broadcast if the set is small. In that case only rows with a duplicate id are shuffled, and
    only the top-ranked row per id from each task.
    """
    doc_id = F.col(id_column).cast("long")
    key_column = unique_column_name(docs, "key")
    rank_column = unique_column_name(docs, "place")
    clusters = find_jaccard_clusters(
        docs, method, id_column=id_column, text_column=text_column
    )
    dropped_ids = store(clusters.filter("NOT kept").select(doc_id.alias(key_column)))
    valid_docs = docs.filter(doc_id.isNotNull())
    duplicate_ids = store(
        valid_docs.groupBy(doc_id.alias(key_column))
        .count()
        .filter("count > 1")
        .select(key_column)
    )

    unique_docs = valid_docs.join(
        broadcast_if_small(dropped_ids.union(duplicate_ids)),
        doc_id == F.col(key_column),
        "anti",
    )
    duplicate_id_docs = valid_docs.join(
        broadcast_if_small(duplicate_ids.join(dropped_ids, key_column, "anti")),
        doc_id == F.col(key_column),
        "semi",
    )
    sort_keys = [
        *fingerprint(F.lit(_SCOPE), to_utf8_bytes(text_column)).values(),
        F.xxhash64(F.struct("*").cast("string")),
    ]
    window = Window.partitionBy(doc_id).orderBy(key_column)
    ranked = duplicate_id_docs.withColumn(key_column, F.array(*sort_keys)).withColumn(
        rank_column, F.row_number().over(window)
    )
    return unique_docs.union(
        ranked.filter(F.col(rank_column) == 1).drop(key_column, rank_column)
    )


def _jaccard_similarity(left: np.ndarray, right: np.ndarray) -> float:
    intersection_size = len(np.intersect1d(left, right, assume_unique=True))
    return intersection_size / (len(left) + len(right) - intersection_size)


def _intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes from incidence matrix products. Only off-diagonal entries are valid."""
    all_shingles = np.concatenate(sets)
    order = np.argsort(all_shingles)
    set_indices = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])[
        order
    ]
    _, doc_freqs = count_distinct_values(all_shingles)
    set_indices = set_indices[np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    intersections = np.zeros((len(sets), len(sets)))
    offset = 0
    for start in range(0, len(doc_freqs), _SHINGLE_BATCH_SIZE):
        counts = doc_freqs[start : start + _SHINGLE_BATCH_SIZE]
        columns = np.repeat(np.arange(len(counts)), counts)
        incidence = np.zeros((len(sets), len(counts)), np.float32)
        incidence[set_indices[offset : offset + len(columns)], columns] = 1
        intersections += incidence @ incidence.T
        offset += len(columns)
    return intersections
