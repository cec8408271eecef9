"""Production settings shared by the corpus queries and the corpus pipeline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm import mixing
from farelake.llm.language import LanguageModel, train_language_model
from farelake.llm.toxicity import ToxicityModel, train_toxicity

TOXICITY_THRESHOLD = 0.3

# The detected languages must cover most of a document and be more likely correct than not.
MIN_LANGUAGE_CONFIDENCE = 0.5

MIX_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MIX_MAX_PASSES = 2

VOCABULARY_FILE = "word_bpe_49k.json"


def is_held_out() -> Column:
    """Flag a deterministic 25% of documents that are excluded from all training and reserved for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def fit_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    return train_toxicity(docs, labels.filter(~is_held_out()))


def fit_language_model(docs: DataFrame) -> LanguageModel:
    return train_language_model(docs.filter(~is_held_out()))


def plan_training_mix(doc_sizes: DataFrame) -> DataFrame:
    return mixing.plan_mix(
        doc_sizes, mixing.cyclic_weights(MIX_WEIGHTS), [MIX_BUDGET], MIX_MAX_PASSES
    )
