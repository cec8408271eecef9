"""Tests for the Jaccard and cosine similarity joins, checked against brute force. All texts are synthetic."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from farelake.llm import linking
from farelake.llm.components import find_connected_components
from farelake.llm.embedding_dedup import find_embedding_components, quantise
from farelake.llm.jaccard import (
    ShingleJaccard,
    drop_near_duplicates,
    find_jaccard_clusters,
)
from farelake.sources.workspace import create_local_dataframe
from tests.llm.support import classes_of, prose, words
from tests.support import collect_sorted_tuples

DOCS = "doc_id bigint, text string"
VECTORS = "vec_id bigint, embedding array<double>, label int"


def shingle_set(text):
    tokens = (text or "").lower().split()
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))} - {()}


def replace_random_words(rng, base_words, num_edits):
    positions = rng.sample(range(len(base_words)), num_edits)
    return " ".join(
        f"x{rng.random()}" if i in positions else word
        for i, word in enumerate(base_words)
    )


def build_jaccard_adjacency(texts):
    shingle_sets = [shingle_set(text) for text in texts]
    overlaps = np.array(
        [[len(left & right) for right in shingle_sets] for left in shingle_sets]
    )
    return (overlaps > 0) & (
        5 * overlaps
        >= 4 * (np.add.outer(overlaps.diagonal(), overlaps.diagonal()) - overlaps)
    )


def test_connected_components_of_long_chain_and_star_graph(spark):
    chain = random.Random(1).sample(range(-20, 20), 40)
    pairs = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(100, 400)),
        (900, 100),
    ]
    edges_df = create_local_dataframe(
        spark, [(max(pair), min(pair)) for pair in pairs], "high bigint, low bigint"
    )
    expected = [(node, -20) for node in range(-19, 20)] + [
        (node, 100) for node in [*range(101, 400), 900]
    ]
    assert collect_sorted_tuples(find_connected_components(edges_df)) == expected


def test_jaccard_clusters_match_brute_force(spark):
    rng = random.Random(2)
    shared_words = words(rng, 150)
    long_doc_words = words(rng, 30_000)
    numbered_words = [f"w{i}" for i in range(15)]
    texts = [
        replace_random_words(rng, shared_words, rng.randrange(5)) for _ in range(150)
    ]
    texts += [
        replace_random_words(rng, base_words, num_edits)
        for base_words in (words(rng, 90) for _ in range(20))
        for num_edits in (0, 1, 2, 9)
    ]
    texts += [f"{' '.join(shared_words[:60])} {prose(rng, 30)}" for _ in range(40)]
    texts += [
        replace_random_words(rng, long_doc_words, 100),
        replace_random_words(rng, long_doc_words, 50),
        " ".join(long_doc_words[:15_000] + words(rng, 15_000)),
    ]
    texts += [" ".join(numbered_words[:length]) for length in (11, 12, 14)]
    texts += [None, None, "", "", " \n", "Two words", "two\tWORDS", "two words more"]
    ids = rng.sample(range(-50, 10**12), len(texts))

    rows = [*zip(ids, texts), (ids[0], texts[0]), (None, texts[1])]
    docs_df = create_local_dataframe(spark, rows, DOCS).selectExpr(
        "*", "1 AS id", "2 AS content", "3 AS kept", "4 AS n_links"
    )
    result_df = find_jaccard_clusters(docs_df, ShingleJaccard(block_rows=16))
    assert collect_sorted_tuples(
        result_df, "doc_id", "n_links", "class_id", "kept"
    ) == classes_of(ids, build_jaccard_adjacency(texts))


def test_texts_close_to_cluster_centre_form_a_clique():
    rng, method = random.Random(7), ShingleJaccard()
    base_words = words(rng, 400)
    texts = np.array(
        [replace_random_words(rng, base_words, rng.randint(1, 9)) for _ in range(200)]
    )
    encoded_texts = pa.array([text.encode() for text in texts])
    centre = method.centre(encoded_texts)
    assert centre == np.unique(method.shingles(" ".join(base_words))).tobytes()
    is_close = method.close_to(pa.repeat(centre, len(texts)), encoded_texts)
    assert (
        sum(is_close) > 50
        and build_jaccard_adjacency(texts[is_close]).all()
        and not build_jaccard_adjacency(texts).all()
    )
    assert not any(method.close_to(pa.repeat(b"", len(texts)), encoded_texts))


def test_large_near_duplicate_cluster_is_linked_without_pairwise_comparison(
    spark, monkeypatch
):
    rng = random.Random(8)
    assignment_counts = []
    original_assign = linking._seats
    base_words = words(rng, 150)
    texts = [replace_random_words(rng, base_words, 1) for _ in range(600)] + [
        replace_random_words(rng, base_words, 3) for _ in range(10)
    ]
    texts += texts[:20] + texts[-2:]

    def spy_on_assignments(visits, cliques):
        assignment_counts.append(original_assign(visits, cliques).count())
        return original_assign(visits, cliques)

    monkeypatch.setattr(linking, "_seats", spy_on_assignments)
    result_df = find_jaccard_clusters(
        create_local_dataframe(spark, enumerate(texts), DOCS),
        ShingleJaccard(block_rows=16),
    )
    assert collect_sorted_tuples(
        result_df, "doc_id", "n_links", "class_id", "kept"
    ) == classes_of(range(len(texts)), build_jaccard_adjacency(texts))
    assert assignment_counts[0] < 2 * len(texts)


def test_duplicate_ids_retain_the_compared_row_regardless_of_input_order(spark):
    rng = random.Random(5)
    shared_text = prose(rng, 40)
    docs = [
        (doc_id, text)
        for doc_id in range(1, 13)
        for text in (shared_text, prose(rng, 40))
    ]
    rows = [
        (*doc, source)
        for doc in [(0, shared_text), *docs, (50, None), (None, "no id")]
        for source in "ab"
    ]
    results = []
    for ordered_rows in (rows, rows[::-1]):
        docs_df = create_local_dataframe(
            spark,
            [*ordered_rows, (60, prose(random.Random(6), 40), "a")],
            f"{DOCS}, key string",
        )
        deduplicated_df = drop_near_duplicates(
            docs_df.coalesce(1).selectExpr("*", "1 AS place", "map(1, 2) AS count")
        )
        assert deduplicated_df.columns == ["doc_id", "text", "key", "place", "count"]
        results.append(collect_sorted_tuples(deduplicated_df, "doc_id", "text", "key"))
    ids = [doc_id for doc_id, _, _ in results[0]]
    assert [doc_id for doc_id, text, _ in results[0] if text == shared_text] == [0]
    assert results[0] == results[1] and ids == sorted({*ids, 0, 50, 60})


def test_candidates_are_pruned_exactly_when_posterior_is_below_tolerance():
    method = ShingleJaccard()
    similarities = np.linspace(0, 1, 100_001)

    def compute_posterior(num_matches, num_compared):
        density = similarities**num_matches * (1 - similarities) ** (
            num_compared - num_matches
        )
        return density[similarities >= method.threshold].sum() / density.sum()

    for num_compared, min_matches in method.least_matches.items():
        assert (
            compute_posterior(min_matches - 1, num_compared)
            < method.tolerance
            <= compute_posterior(min_matches, num_compared)
        )

    signature = np.arange(5 * method.bands, dtype=np.uint16)
    candidates = np.stack([signature] * 3)
    candidates[0, method.least_matches[32] - 1 : 32] = candidates[
        1, method.least_matches[32] : 32
    ] = candidates[2, ::5] = 999
    assert method.screen(
        signature[None].view(np.uint8), candidates.view(np.uint8)
    ).tolist() == [[False, True, False]]


@pytest.mark.parametrize("length", [1, 8, 2000])
def test_cosine_estimates_are_within_quantisation_error_bound(length):
    vectors = np.random.default_rng(3).standard_cauchy((100, length))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    codes, scales, errors = quantise(vectors)
    estimates = codes.astype(int) @ codes.T * np.outer(scales, scales)
    assert codes.dtype == np.int8
    assert (
        np.abs(unit_vectors @ unit_vectors.T - estimates)
        <= np.outer(1 + errors, 1 + errors) - 1
    ).all()


def test_embedding_components_match_brute_force(spark):
    rng = np.random.default_rng(4)
    plane_basis = np.linalg.qr(rng.normal(size=(16, 2)))[0].T
    near_threshold = [
        [cosine, sign * math.sqrt(1 - cosine**2)]
        for cosine, sign in ((0.93 + 1e-9, 1), (0.93 - 1e-9, -1))
    ]
    clustered = rng.normal(size=(6, 16))[rng.integers(6, size=300)] + 0.3 * rng.normal(
        size=(300, 16)
    )
    vectors = np.vstack(
        [
            np.array([[1, 0], *near_threshold]) @ plane_basis,
            clustered,
            np.repeat(clustered[:1], 150, axis=0),
        ]
    )
    labels = np.append([0, 0, 0], rng.integers(2, size=450))
    ids = rng.permutation(453).tolist()
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = classes_of(
        ids, (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    )

    rows = list(zip(ids, vectors.tolist(), labels.tolist()))
    invalid_rows = [
        (vector, 0)
        for vector in (None, [], [0.0], [1.0, None], [math.nan], [-math.inf])
    ] + [([1.0], None)]
    rows += [(1000 + i, *row) for i, row in enumerate(invalid_rows * 2)]
    rows += [
        (2000, [1e200, 1e200], 0),
        (2001, [1e-200, 1e-200], 0),
        (None, [1.0, 1.0], 0),
        rows[0],
    ]
    expected += [(vec_id, 0, vec_id, True) for vec_id in range(1000, 1014)]
    vectors_df = create_local_dataframe(spark, rows, VECTORS).selectExpr(
        "*", "1 AS id", "2 AS scope", "3 AS kept"
    )
    assert collect_sorted_tuples(
        find_embedding_components(vectors_df, block_rows=40)
    ) == [*expected, (2000, 1, 2000, True), (2001, 1, 2000, False)]


def test_empty_inputs_return_empty_results(spark):
    assert (
        collect_sorted_tuples(
            find_jaccard_clusters(create_local_dataframe(spark, [], DOCS))
        )
        == []
    )
    assert (
        collect_sorted_tuples(
            find_embedding_components(create_local_dataframe(spark, [], VECTORS))
        )
        == []
    )
