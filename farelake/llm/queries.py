"""Queries that run the corpus operators with their production settings on a directory of tables.

The directory contains `documents` (doc_id, text, lang, source), `labels` (doc_id, toxic), `pages` (page_id, url, html)
and `embeddings` (vec_id, embedding, label), each as NAME.parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm import bpe, mixing, neighbours, recipe, sharding
from farelake.llm.embedding_dedup import find_embedding_components
from farelake.llm.jaccard import ShingleJaccard, find_jaccard_clusters
from farelake.llm.language import identify_languages
from farelake.llm.main_text import extract_main_text
from farelake.llm.tasks import to_utf8_bytes
from farelake.llm.toxicity import score_toxicity
from farelake.sources.parquet import read_table

# A shard record consists of its text and a 64-bit id.
_ID_BYTES = 8


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = recipe.TOXICITY_THRESHOLD
) -> DataFrame:
    """Return each document's toxicity probability and whether it was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(
        docs, recipe.fit_toxicity_model(docs, read_table(spark, data_dir, "labels"))
    )
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", recipe.is_held_out().alias("held_out"), "score", predicted
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and decoded text."""
    vocabulary_path = bpe.get_vocabulary_path(recipe.VOCABULARY_FILE, tokenizer_dir)
    return bpe.encode_texts(
        read_table(spark, data_dir, "documents"), vocabulary_path, decode=True
    ).select(
        "doc_id",
        bpe.token_count().alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's primary language, its language mixture and whether it was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    return identify_languages(docs, recipe.fit_language_model(docs)).select(
        "doc_id",
        recipe.is_held_out().alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        "language.score",
        "language.mixture",
        "language.confidence",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def embedding_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.93
) -> DataFrame:
    """Group near-duplicate embeddings within each label and identify the representative kept from each group."""
    return find_embedding_components(
        read_table(spark, data_dir, "embeddings"), threshold
    )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, every: int = 100, top: int = 10
) -> DataFrame:
    """Search all embeddings for the `top` nearest neighbours of each one whose id is divisible by `every`."""
    embeddings = read_table(spark, data_dir, "embeddings")
    index = neighbours.build_index(embeddings, k=top)
    return neighbours.search(
        index, embeddings.filter(F.col("vec_id") % every == 0), top
    )


def similar_documents(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Return each document's cluster and edge count, based on the Jaccard similarity of five-word shingles."""
    return find_jaccard_clusters(
        read_table(spark, data_dir, "documents"), ShingleJaccard(threshold)
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Return each document's size, checksum, shard and slot, and its shard after one more shard is added."""
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(to_utf8_bytes("text")).cast("long") + _ID_BYTES).alias("size"),
        F.crc32(to_utf8_bytes("text")).alias("text_crc32"),
    )
    shard_after_resize = sharding.shard_for_key(spark, "doc_id", shards + 1).alias(
        "grown_shard"
    )
    sharded = sharding.assign_shards(records, shards)
    return sharded.select(
        *records.columns, F.lit("key").alias("law"), "shard", "slot", shard_after_resize
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    doc_sizes = mixing.measure_documents(read_table(spark, data_dir, "documents"))
    counted = mixing.count_copies(
        doc_sizes, recipe.plan_training_mix(doc_sizes), recipe.MIX_BUDGET
    )
    return counted.selectExpr(
        "doc_id", "size", "mix.source_size", "mix.target", "size * mix.copies AS taken"
    )
