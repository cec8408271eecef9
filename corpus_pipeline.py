"""Five-stage pipeline that turns raw documents into a tokenised training mix.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py TABLE_FOLDER OUTPUT_FOLDER

Each stage takes the previous stage's output and the table directory. All stages except the last return input rows
unmodified, preserving any extra columns regardless of their names. Empty input produces empty output, and texts
are never truncated.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm import bpe, mixing, recipe
from farelake.llm.columns import unique_column_name
from farelake.llm.jaccard import drop_near_duplicates
from farelake.llm.language import identify_languages
from farelake.llm.toxicity import score_toxicity
from farelake.session import build_session
from farelake.sources.parquet import read_table
from farelake.sources.workspace import IterationCheckpointer


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the `labels` table and drop documents that score at or above the threshold.

    Null and empty texts are scored normally, and duplicate rows are kept or dropped together. If there are no
    labels, all documents are kept.
    """
    model = recipe.fit_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    score_col = unique_column_name(docs, "score")
    return (
        score_toxicity(docs, model, score_column=score_col)
        .filter(F.col(score_col) < recipe.TOXICITY_THRESHOLD)
        .drop(score_col)
    )


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on `lang` and keep documents likely to be mostly in the trained languages.

    Documents that mix trained languages are kept, and the confidence threshold is inclusive. Texts that are null,
    contain no letters or use an unseen script are dropped. Documents with a null `lang` are classified by their
    text, and duplicate rows are kept or dropped together. If the model has no languages, every document that
    contains a letter is kept.
    """
    model = recipe.fit_language_model(docs)
    language_col = unique_column_name(docs, "language")
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    classified_df = identify_languages(docs, model, result_column=language_col)
    return classified_df.filter(
        F.col(language_col).confidence >= recipe.MIN_LANGUAGE_CONFIDENCE
    ).drop(language_col)


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each cluster of exact and near duplicates.

    Identical rows are reduced to one. Texts without words never match other documents, and rows with a null id
    are dropped.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target share of words by dropping documents or including them twice.

    A null source forms its own group, null texts count as zero words, and rows with the same id are sampled together.
    """
    return mixing.sample_mix(
        docs,
        recipe.plan_training_mix(mixing.measure_documents(docs)),
        recipe.MIX_BUDGET,
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's packed token `ids`, token count, and SHA-256 hashes of the ids and the decoded text.

    A null text has no tokens. A document that was sampled twice produces two rows.
    """
    vocab_path = bpe.get_vocabulary_path(recipe.VOCABULARY_FILE)
    encoded_df = bpe.encode_texts(
        docs, vocab_path, keep=("doc_id", "lang", "source"), decode=True
    )
    digests = {
        "ids_sha256": F.sha2("ids", 256),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return encoded_df.withColumns({"n_tokens": bpe.token_count(), **digests}).drop(
        "decoded"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unidentified),
    ("near_duplicates", keep_one_per_class),
    ("source_mix", mix_sources),
    ("bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table.

    Each stage's output is checkpointed as Parquet in the shared directory, so losing an executor only reruns tasks
    from the current stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer()
    for _, stage in STAGES:
        docs = checkpointer.store(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and tokenise a table of documents."
    )
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the tokenised mix")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output, compression="zstd")


if __name__ == "__main__":
    main()
