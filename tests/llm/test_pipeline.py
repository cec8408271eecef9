"""Tests for each stage of the corpus pipeline. All texts and insults are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from farelake.llm import bpe, recipe
from farelake.sources.workspace import create_local_dataframe, store
from tests.llm.support import SYLLABLES, prose
from tests.support import collect_sorted_tuples, collect_tuples

DOCS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
CONFLICTING_COLUMNS = [
    "score",
    "language",
    "kept",
    "kept_id",
    "mix",
    "copy",
    "size",
    "ids",
]
CLEAN, TOXIC = range(120), range(200, 240)


def write_tables(spark, output_dir, docs, labels):
    extra_columns = (f"'mine' AS {column}" for column in CONFLICTING_COLUMNS)
    create_local_dataframe(spark, docs, DOCS_SCHEMA).selectExpr(
        "*", *extra_columns
    ).coalesce(1).write.parquet(f"{output_dir}/documents.parquet")
    create_local_dataframe(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the pipeline and return each stage's output as an Arrow table, keyed by stage name."""
    rng = random.Random(1)

    def make_document(doc_id, suffix=""):
        language = ("aa", "bb")[doc_id % 2]
        return (
            doc_id,
            prose(rng, 100, language) + suffix,
            language,
            ("x", "y", None)[doc_id % 3],
            None,
        )

    docs = [
        *map(make_document, CLEAN),
        *(make_document(doc_id, " grobb snivv grobb") for doc_id in TOXIC),
    ]
    non_alphabetic_docs = [
        (doc_id, text, "aa", "x", 0)
        for doc_id, text in enumerate([None, "", "1 2 3"], 300)
    ]
    duplicates = [
        docs[0],
        (400, *docs[1][1:]),
        (401, f"{docs[2][1]} kalo", *docs[2][2:]),
        (None, *docs[3][1:]),
    ]
    docs += [
        *non_alphabetic_docs,
        *duplicates,
        (500, prose(rng, 30_000), None, None, None),
    ]
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in (*CLEAN, *TOXIC)]
    data_dir = write_tables(spark, tmp_path_factory.mktemp("corpus"), docs, labels)
    df = spark.read.parquet(f"{data_dir}/documents.parquet")
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        df = store(stage(spark, df, data_dir))
        stage_outputs[name] = df.toArrow()
    return stage_outputs


def test_each_filter_drops_only_expected_documents(results):
    id_counts = {
        name: Counter(table["doc_id"].to_pylist()) for name, table in results.items()
    }
    assert id_counts["toxicity"] == Counter(
        [*CLEAN, 500, 0, 400, 401, None, 300, 301, 302]
    )
    assert id_counts["language_id"] == Counter([*CLEAN, 500, 0, 400, 401, None])
    assert id_counts["near_duplicates"] == Counter([*CLEAN, 500])


def test_stages_preserve_row_values_and_upsample_small_high_weight_sources(results):
    *stage_outputs, _ = results.values()
    for before, after in zip(stage_outputs, stage_outputs[1:]):
        assert after.column_names == [
            "doc_id",
            "text",
            "lang",
            "source",
            "n_chars",
            *CONFLICTING_COLUMNS,
        ]
        assert set(collect_tuples(after)) <= set(collect_tuples(before))
    copy_counts = Counter(collect_tuples(results["source_mix"], "source", "doc_id"))
    assert [copy_counts["x", doc_id] for doc_id in CLEAN[::3]] == [2] * 40 and set(
        copy_counts.values()
    ) == {1, 2}


def test_every_source_mix_row_is_tokenised(results):
    reference_tokenizer = Tokenizer.from_file(
        bpe.get_vocabulary_path(recipe.VOCABULARY_FILE)
    )
    expected = [
        (doc_id, reference_tokenizer.encode(text).ids)
        for doc_id, text in collect_sorted_tuples(
            results["source_mix"], "doc_id", "text"
        )
    ]
    actual = collect_sorted_tuples(results["bpe"], "doc_id", "n_tokens", "ids")
    assert actual == [
        (doc_id, len(token_ids), np.array(token_ids, bpe.ID_TYPE).tobytes())
        for doc_id, token_ids in expected
    ]


def test_language_filter_keeps_mixed_known_languages_and_drops_unseen_script(spark):
    rng = random.Random(2)
    rows = [
        (doc_id, prose(rng, 300, language), language)
        for doc_id, language in enumerate(list(SYLLABLES) * 5)
    ]
    rows += [
        (15, " ".join(prose(rng, 50, language) for language in SYLLABLES), None),
        (16, "καλο μιτυ " * 40, None),
    ]
    docs_df = create_local_dataframe(
        spark, rows, "doc_id bigint, text string, lang string"
    )
    assert collect_sorted_tuples(
        corpus_pipeline.drop_unidentified(spark, docs_df, ""), "doc_id"
    ) == [(doc_id,) for doc_id in range(16)]


def test_language_filter_without_labels_drops_only_non_alphabetic_documents(spark):
    docs_df = create_local_dataframe(
        spark, [(1, "kalo", None, None, None), (2, "42", None, None, None)], DOCS_SCHEMA
    )
    assert collect_sorted_tuples(
        corpus_pipeline.drop_unidentified(spark, docs_df, ""), "doc_id"
    ) == [(1,)]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).count() == 0
    )
