"""Tests for the corpus queries on the sample tables, checked against SQL, held-out labels and brute force."""

import hashlib
import html
import os
import re
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from farelake.catalog import get_equivalent_sql
from farelake.llm import bpe, queries, recipe
from farelake.llm.main_text import extract_main_text
from tests.support import assert_same_table, run_sql

LARGER_DIR = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def join_with_source_table(result_df, data_dir, table_name):
    return (
        result_df.toArrow()
        .to_pandas()
        .merge(pd.read_parquet(f"{data_dir}/{table_name}.parquet"))
    )


def article_of(page):
    fragments = re.split(
        "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    )
    return "\n".join(
        filter(
            None, (" ".join(html.unescape(fragment).split()) for fragment in fragments)
        )
    )


@pytest.mark.parametrize(
    "query", [queries.similar_documents, queries.embedding_duplicates]
)
def test_similarity_joins_match_equivalent_sql(spark, sample_dir, query):
    assert_same_table(
        query(spark, sample_dir), run_sql(get_equivalent_sql(query), sample_dir)
    )


def test_held_out_toxic_documents_are_detected(spark):
    scored = join_with_source_table(
        queries.toxicity_scores(spark, LARGER_DIR), LARGER_DIR, "labels"
    )
    assert scored.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in scored.doc_id
    ]
    positive_rate_by_label = scored[scored.held_out].groupby("toxic").predicted.mean()
    assert positive_rate_by_label[0] < 0.005 and positive_rate_by_label[1] > 0.92


def test_held_out_languages_are_identified(spark, sample_dir):
    held_out = join_with_source_table(
        queries.document_languages(spark, sample_dir), sample_dir, "documents"
    ).query("held_out")
    assert (
        held_out.lang_pred == held_out.lang
    ).mean() > 0.99 and held_out.score.between(0, 1).all()


def test_token_digests_match_reference_tokenizer(spark, sample_dir):
    reference_tokenizer = Tokenizer.from_file(
        bpe.get_vocabulary_path(recipe.VOCABULARY_FILE)
    )
    for row in join_with_source_table(
        queries.token_digests(spark, sample_dir), sample_dir, "documents"
    ).itertuples():
        token_ids = reference_tokenizer.encode(row.text, add_special_tokens=False).ids
        payloads = (
            np.array(token_ids, "<u4").tobytes(),
            reference_tokenizer.decode(token_ids, skip_special_tokens=False).encode(),
        )
        assert row[2:5] == (
            len(token_ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )


def test_page_texts_match_article_content(spark, sample_dir):
    pages = join_with_source_table(
        queries.page_texts(spark, sample_dir), sample_dir, "pages"
    )
    assert pages.text.tolist() == [article_of(page) for page in pages.html]
    assert pages.n_chars.tolist() == [len(text) for text in pages.text]


def test_repeated_boilerplate_is_removed_from_large_host_without_semantic_tags(spark):
    generic_html = F.regexp_replace(
        "html", '<(/?)(nav|article|footer|div class="ad")>', "<$1div>"
    )
    pages_df = spark.read.parquet(f"{LARGER_DIR}/pages.parquet")
    single_host_html = F.regexp_replace(
        generic_html, r"&copy; \S+", "&copy; all.example"
    )
    single_host_df = pages_df.withColumns(
        {"html": single_host_html, "url": F.lit("http://all.example")}
    )
    extracted = join_with_source_table(
        extract_main_text(single_host_df).drop("url"), LARGER_DIR, "pages"
    )
    assert (extracted.text == extracted.html.map(article_of)).mean() > 0.97


def test_nearest_embeddings_meet_recall_target(spark, sample_dir):
    vectors = np.stack(
        pd.read_parquet(f"{sample_dir}/embeddings.parquet")
        .sort_values("vec_id")
        .embedding
    )
    neighbours = queries.nearest_embeddings(spark, sample_dir).toArrow().to_pandas()
    distances = np.linalg.norm(
        vectors[neighbours.query_id, None].astype(float) - vectors, axis=2
    )
    assert neighbours.score.to_numpy() == pytest.approx(
        distances[neighbours.index, neighbours.vec_id], rel=1e-14
    )
    assert (neighbours.score <= np.sort(distances)[:, 10] + 1e-12).mean() >= 0.9


def test_shard_record_metadata_and_resharding(spark, sample_dir):
    docs = join_with_source_table(
        queries.document_shards(spark, sample_dir), sample_dir, "documents"
    )
    assert list(zip(docs["size"], docs.text_crc32)) == [
        (len(t) + 8, zlib.crc32(t)) for t in map(str.encode, docs.text)
    ]
    assert set(docs.shard) == set(range(24)) and set(
        docs.query("shard != grown_shard").grown_shard
    ) == {24}


def test_source_mix_samples_whole_documents_to_approximate_each_target(
    spark, sample_dir
):
    docs = join_with_source_table(
        queries.source_mix(spark, sample_dir), sample_dir, "documents"
    )
    assert docs["size"].tolist() == [len(text.encode().split()) for text in docs.text]
    assert set(docs.taken / docs["size"]) == {0, 1, 2}
    source_stats = docs.groupby("source").agg(
        {"target": "first", "taken": "sum", "size": "max"}
    )
    assert source_stats.target.sum() == pytest.approx(1.5 * docs["size"].sum())
    assert (
        (source_stats.taken - source_stats.target).abs() <= source_stats["size"] / 2
    ).all()
