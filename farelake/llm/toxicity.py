"""A linear toxicity classifier over character n-grams scaled by naive Bayes log-count ratios.

The scaling (Wang and Manning, 2012) gives the regularised linear model a prior on which n-grams are discriminative,
so it needs few labels. Character n-grams handle inflected, compound and misspelt words in any language.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelake.llm.hashing import to_code_points, hash_ngrams, count_distinct_values
from farelake.llm.jaccard import find_jaccard_clusters
from farelake.llm.tasks import Columns, map_slices, map_texts, iter_texts, to_utf8_bytes
from farelake.operators.joins import broadcast_if_small
from farelake.sources.workspace import store

NGRAM_ORDERS = (3, 4, 5, 6)
HASH_BITS = 22

# G-test critical value: an n-gram that is independent of the label reaches it with probability 1 in 10,000.
_SIGNIFICANCE_THRESHOLD = 15.1

# Frequencies are per 1,000 characters. Smoothing the length stops one match in a short text from being overweighted.
_NORMALISATION_CHARS = 1000
_SMOOTHING_CHARS = 300


@dataclass(frozen=True)
class ToxicityModel:
    """The hash buckets of the selected n-grams, their log-count ratios, and the linear model's coefficients."""

    buckets: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    intercept: float

    @cached_property
    def _feature_numbers(self) -> np.ndarray:
        """Lookup table from hash bucket to 1-based feature index, with 0 for unselected buckets."""
        lookup = np.zeros(1 << HASH_BITS, np.min_scalar_type(len(self.buckets)))
        lookup[self.buckets] = np.arange(1, len(self.buckets) + 1)
        return lookup

    def features(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return a text's sparse feature indices and values, where each value is sqrt(frequency) * log-count ratio."""
        feature_ids = self._feature_numbers.take(_extract_ngrams(text))
        indices, counts = count_distinct_values(
            feature_ids[feature_ids > 0].astype(np.int32) - 1
        )
        return (
            indices,
            np.sqrt(counts * _NORMALISATION_CHARS / (len(text) + _SMOOTHING_CHARS))
            * self.ratios[indices],
        )

    def score(self, text: str) -> float:
        indices, values = self.features(text)
        return 0.5 + 0.5 * math.tanh(
            (self.weights[indices] @ values + self.intercept) / 2
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 50_000,
    penalty: float = 3.0,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Fit the classifier on the full text of the documents labelled 1 (toxic) or 0 in `labels`.

    Samples at most `max_examples` documents by id hash and selects every n-gram significantly associated with the
    label. `penalty` is the L2 strength: it multiplies half the sum of squared weights, added to the total log loss.

    Null labels and ids are ignored, and null text is treated as empty. Duplicate rows and identical texts count
    once, as toxic if any of their labels is 1. Near-duplicates are reduced to one example per cluster and label.
    If there is no signal (e.g. a single class or no rows), the model predicts the fraction of toxic examples for
    every text, or 0 if there are none.
    """
    examples = store(
        _sample_examples(
            docs, labels, max_examples, id_column, text_column, label_column
        )
    )
    (toxic_rate,) = examples.agg(F.coalesce(F.avg("label"), F.lit(0.0))).first()
    if toxic_rate in (0, 1):
        return ToxicityModel(
            np.empty(0, int),
            np.empty(0),
            np.empty(0),
            math.inf if toxic_rate else -math.inf,
        )
    examples = store(_deduplicate_examples(examples))
    num_examples, toxic_rate = examples.agg(F.count("*"), F.avg("label")).first()
    buckets, ratios = _log_count_ratios(examples)
    model = ToxicityModel(
        buckets, ratios, np.zeros(len(buckets)), math.log(toxic_rate / (1 - toxic_rate))
    )
    if not len(buckets):
        return model
    # Standardising the features would undo the log-count ratio scaling.
    estimator = LogisticRegression(
        regParam=penalty / num_examples, standardization=False, maxIter=40, tol=1e-4
    )
    fitted = estimator.fit(store(_build_features(examples, model)))
    return replace(
        model, weights=fitted.coefficients.toArray(), intercept=fitted.intercept
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    text_column: str = "text",
    score_column: str = "score",
) -> DataFrame:
    """Add the toxicity probability of each document's full text as `score_column`, replacing it if it exists.

    Requires no shuffle and preserves all rows, including duplicates. Null and empty texts score the same as a text
    with no selected n-grams. Memory use is proportional to text length.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    score = map_texts(
        docs.sparkSession,
        lambda text: broadcast_model.value.score(text),
        text_column,
        "double",
    )
    return docs.withColumn(score_column, score)


def _extract_ngrams(text: str) -> np.ndarray:
    # Map line breaks and other control characters to spaces so they act as word boundaries.
    return hash_ngrams(
        np.maximum(to_code_points(f" {text.casefold()} "), ord(" ")),
        NGRAM_ORDERS,
        HASH_BITS,
    )


def _sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int,
    id_column: str,
    text_column: str,
    label_column: str,
) -> DataFrame:
    """Sample labelled examples by id first, so that only the sampled texts are shuffled."""
    texts = docs.select(
        F.col(id_column).alias("id"), to_utf8_bytes(text_column).alias("text")
    )
    doc_labels = labels.select(
        F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")
    )
    doc_labels = (
        doc_labels.filter(F.col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    sampled = (
        doc_labels.join(texts.select("id"), "id", "semi")
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_examples)
    )
    return (
        texts.join(broadcast_if_small(sampled), "id")
        .groupBy("text")
        .agg(F.max("label").alias("label"))
    )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Keep one text per label in each near-duplicate cluster, since a small edit can make a text toxic."""
    keyed = examples.withColumn("key", F.xxhash64("text"))
    clusters = find_jaccard_clusters(keyed, id_column="key").join(
        keyed.select("key", "label"), "key"
    )
    representative_keys = (
        clusters.groupBy("class_id", "label")
        .agg(F.min("key").alias("key"))
        .select("key")
    )
    return keyed.join(broadcast_if_small(representative_keys), "key", "semi").drop(
        "key"
    )


def _count_ngrams(slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Compute the clean and toxic document frequencies of each hash bucket within a partition."""
    counts = np.zeros((2, 1 << HASH_BITS), np.int32)
    for batch in slices:
        for text, label in zip(iter_texts(batch["text"]), batch["label"].to_pylist()):
            # NumPy increments a repeated index only once, so each text counts once per bucket.
            counts[label][_extract_ngrams(text)] += 1
    nonempty_buckets = np.flatnonzero(counts.any(axis=0))
    yield [nonempty_buckets, *counts[:, nonempty_buckets]]


def _log_count_ratios(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    partial_counts = map_slices(
        examples, _count_ngrams, "bucket int, clean int, toxic int"
    )
    counts = store(
        partial_counts.groupBy("bucket").agg(
            F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
        )
    )
    total_clean, total_toxic = counts.agg(F.sum("clean"), F.sum("toxic")).first()
    if not total_clean or not total_toxic:
        return np.empty(0, int), np.empty(0)
    toxic_rate = total_toxic / (total_clean + total_toxic)
    clean, toxic = F.col("clean"), F.col("toxic")
    g_statistic = sum(
        F.when(
            observed > 0,
            2 * observed * F.log(observed / ((clean + toxic) * expected_rate)),
        ).otherwise(0)
        for observed, expected_rate in ((clean, 1 - toxic_rate), (toxic, toxic_rate))
    )
    # Two pseudocounts, split in proportion to the class totals, shrink the log ratio of rare n-grams towards zero.
    ratio = F.log((toxic + 2 * toxic_rate) / total_toxic) - F.log(
        (clean + 2 * (1 - toxic_rate)) / total_clean
    )
    selected = (
        counts.filter(g_statistic > _SIGNIFICANCE_THRESHOLD)
        .select("bucket", ratio.alias("ratio"))
        .toArrow()
        .sort_by("bucket")
    )
    return selected["bucket"].to_numpy(), selected["ratio"].to_numpy()


def _build_features(examples: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the `label` and sparse `features` vector of each example."""

    def vectorise(slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slices:
            vectors = (
                SparseVector(len(model.buckets), *model.features(text))
                for text in iter_texts(batch["text"])
            )
            yield [
                batch["label"],
                [VectorUDT().serialize(vector) for vector in vectors],
            ]

    return map_slices(
        examples,
        vectorise,
        StructType().add("label", "integer").add("features", VectorUDT()),
    )
