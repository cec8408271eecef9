"""Language identification with support for multilingual documents.

A document is modelled as a bag of character n-grams, each drawn from one language's distribution. Expectation-
maximisation (EM) estimates the mixture weights, and a language is added only if its likelihood gain exceeds a
penalty (following Lui, Lau and Baldwin, 2014). A uniform component can be added under the same criterion to account
for text in languages the model was not trained on.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.hashing import to_code_points, hash_ngrams, count_distinct_values
from farelake.llm.tasks import Columns, map_slices, map_texts, iter_texts, to_utf8_bytes
from farelake.sources.workspace import store

UNDETERMINED = "und"

NGRAM_ORDERS = (1, 3)
HASH_BITS = 17

# The model is broadcast and takes 0.5 MB per language, so training raises an error above this limit.
MAX_LANGUAGES = 512

RESULT_TYPE = "struct<lang string, score double, mixture array<struct<lang string, share double>>, confidence double>"

# Smooth each language towards the mean of all languages so that a name or loanword cannot rule it out.
_SMOOTHING_WEIGHT = 0.01

# Fraction of a known language's n-grams assumed to follow the uniform distribution used for unknown languages.
_UNIFORM_WEIGHT = 1e-3

# EM stops when an iteration improves the log-likelihood by less than this.
_CONVERGENCE_TOLERANCE = 0.5


@dataclass(frozen=True)
class LanguageModel:
    """Character n-gram likelihoods for a set of languages.

    `languages` is sorted by code point. `likelihoods` has one row per n-gram bucket and one column per language.
    Rows are normalised to a mean of 1, which affects neither mixture weights nor log-likelihood differences.
    `unknown` holds each bucket's likelihood under the uniform distribution, on the same scale.
    """

    languages: tuple[str, ...]
    likelihoods: np.ndarray
    unknown: np.ndarray

    def identify(
        self, text: str, penalty: float
    ) -> tuple[str, float, list[tuple[str, float]], float]:
        """Identify the languages in `text` and return a tuple matching `RESULT_TYPE`."""
        buckets, counts = count_distinct_values(_extract_ngrams(text))
        if not len(buckets) or not self.languages:
            return UNDETERMINED, 0.0, [], 0.0
        likelihoods = self.likelihoods.take(buckets, axis=0)
        counts = counts.astype(np.float32)
        language_logliks = counts @ np.log(likelihoods)
        min_gain = penalty * math.log(1 + counts.sum())
        selected, shares = _select_languages(
            likelihoods, counts, language_logliks, min_gain
        )
        known_share = _estimate_known_share(
            likelihoods[:, selected] @ shares,
            self.unknown.take(buckets),
            counts,
            min_gain,
        )
        mixture = sorted(
            zip(selected, shares.tolist()),
            key=lambda component: (-component[1], component[0]),
        )
        top_language, top_share = mixture[0]
        # A short text may fit another language nearly as well. Scale down the log-likelihoods because each character
        # is counted in several overlapping n-grams.
        posterior = (
            1
            / np.exp(
                (language_logliks - language_logliks[top_language]) / sum(NGRAM_ORDERS)
            ).sum()
            if len(selected) == 1
            else 1
        )
        language_shares = [
            (self.languages[language], share * known_share)
            for language, share in mixture
        ]
        confidence = min(known_share * float(posterior), 1.0)
        return (
            self.languages[top_language],
            top_share * confidence,
            language_shares,
            confidence,
        )


def train_language_model(
    docs: DataFrame, *, text_column: str = "text", language_column: str = "lang"
) -> LanguageModel:
    """Train a model from per-language n-gram counts over the full texts.

    Counts are pre-aggregated within each task, so no text is shuffled. Rows with a null language or no letters are
    ignored, and duplicate rows are counted each time.
    """
    labelled = docs.select(
        F.col(language_column).cast("string").alias("lang"),
        to_utf8_bytes(text_column).alias("text"),
    )
    labelled = labelled.filter(F.col("lang").isNotNull())
    if labelled.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"{language_column} has more than {MAX_LANGUAGES} values")
    partial_counts = map_slices(
        labelled, _count_ngrams, "lang string, bucket int, count bigint"
    )
    counts = store(
        partial_counts.groupBy("lang", "bucket").agg(F.sum("count").alias("count"))
    )
    per_language = counts.groupBy("lang").agg(
        F.collect_list(F.struct("bucket", "count")).alias("counts")
    )
    counts_table = per_language.toArrow().sort_by("lang")
    frequencies = np.zeros((1 << HASH_BITS, len(counts_table)), np.float32)
    if not len(counts_table):
        return LanguageModel((), frequencies, np.ones(len(frequencies), np.float32))
    for column, entries in enumerate(counts_table["counts"]):
        buckets, bucket_counts = (
            field.to_numpy() for field in entries.values.flatten()
        )
        frequencies[buckets, column] = bucket_counts / bucket_counts.sum()
    mean = frequencies.mean(axis=1, keepdims=True)
    normalised = np.divide(
        frequencies, mean, out=np.ones_like(frequencies), where=mean > 0
    )
    unknown = 1 / (mean.ravel() * len(mean) + _UNIFORM_WEIGHT)
    return LanguageModel(
        tuple(counts_table["lang"].to_pylist()),
        (1 - _SMOOTHING_WEIGHT) * normalised + _SMOOTHING_WEIGHT,
        unknown,
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    penalty: float = 4.0,
    text_column: str = "text",
    result_column: str = "language",
) -> DataFrame:
    """Add or replace `result_column` with a `RESULT_TYPE` struct describing the languages of each full text.

    `mixture` lists the detected languages by descending share, and `lang` is the first of them. If the shares sum to
    less than 1, the remainder is in an unknown language. `score` is the top share and `confidence` is the sum of all
    shares; if only one language is detected, both are multiplied by the probability that it is correct. Each
    additional language must improve the log-likelihood by `penalty` times the log of the n-gram count.

    Ties are broken by language sort order. The result is `und` with score and confidence 0 if the text is null or
    has no letters, or if the model is empty. All rows are preserved, including duplicates, and there is no shuffle.
    Memory usage is proportional to text length.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    result = map_texts(
        docs.sparkSession,
        lambda text: broadcast_model.value.identify(text, penalty),
        text_column,
        RESULT_TYPE,
    )
    return docs.withColumn(result_column, result)


def fit_proportions(
    likelihoods: np.ndarray, counts: np.ndarray, initial_shares: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit the columns' mixture weights to the n-gram counts using EM, and return them with the log-likelihood."""
    shares = (initial_shares / initial_shares.sum()).astype(likelihoods.dtype)
    loglik = -math.inf
    while True:
        mixture_likelihoods = likelihoods @ shares
        previous_loglik = loglik
        loglik = float(counts @ np.log(mixture_likelihoods))
        if loglik - previous_loglik < _CONVERGENCE_TOLERANCE:
            return shares, loglik
        shares = shares * ((counts / mixture_likelihoods) @ likelihoods)
        shares /= shares.sum()


def _select_languages(
    likelihoods: np.ndarray,
    counts: np.ndarray,
    language_logliks: np.ndarray,
    min_gain: float,
) -> tuple[list[int], np.ndarray]:
    """Start with the best single language and greedily add others, by descending share in the full mixture."""
    best = int(language_logliks.argmax())
    selected = [best]
    shares = np.ones(1)
    loglik = float(language_logliks[best])
    initial_shares = np.full(len(language_logliks), 0.02 / len(language_logliks))
    initial_shares[best] = 1
    all_shares, max_loglik = fit_proportions(likelihoods, counts, initial_shares)
    for language in np.argsort(-all_shares, kind="stable").tolist():
        if max_loglik - loglik <= min_gain:
            break
        if language != best:
            trial = [*selected, language]
            trial_shares, trial_loglik = fit_proportions(
                likelihoods[:, trial], counts, all_shares[trial] + 0.001
            )
            if trial_loglik - loglik > min_gain:
                selected = trial
                shares = trial_shares
                loglik = trial_loglik
    return selected, shares


def _estimate_known_share(
    known: np.ndarray, unknown: np.ndarray, counts: np.ndarray, min_gain: float
) -> float:
    """Estimate the selected languages' total share. Return 1 if an unknown component gains at most `min_gain`."""
    likelihood_ratios = np.column_stack([np.ones_like(known), unknown / known])
    shares, gain = fit_proportions(likelihood_ratios, counts, np.array([0.99, 0.01]))
    return float(shares[0]) if gain > min_gain else 1.0


@cache
def _build_letter_lookup() -> np.ndarray:
    """Build a code point lookup table that maps letters to themselves and everything else to a space."""
    code_points = np.arange(0x110000, dtype=np.uint32)
    return np.where(
        np.char.isalpha(code_points.view("U1")), code_points, np.uint32(ord(" "))
    )


def _extract_ngrams(text: str) -> np.ndarray:
    """Return hashed n-grams of the case-folded text, collapsing each run of non-letters to a single space."""
    if not any(map(str.isalpha, text)):
        return to_code_points("")
    characters = _build_letter_lookup().take(to_code_points(f" {text.casefold()} "))
    is_letter = characters != ord(" ")
    keep_mask = np.ones(len(characters), bool)
    np.logical_or(is_letter[1:], is_letter[:-1], out=keep_mask[1:])
    return hash_ngrams(characters[keep_mask], NGRAM_ORDERS, HASH_BITS)


def _count_ngrams(slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    counts = defaultdict(lambda: np.zeros(1 << HASH_BITS, np.int64))
    for batch in slices:
        for language, text in zip(batch["lang"].to_pylist(), iter_texts(batch["text"])):
            np.add.at(counts[language], _extract_ngrams(text).astype(np.intp), 1)
    for language, bucket_counts in counts.items():
        buckets = np.flatnonzero(bucket_counts)
        yield [[language] * len(buckets), buckets, bucket_counts[buckets]]
