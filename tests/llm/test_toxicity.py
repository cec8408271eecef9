"""Tests for the toxicity classifier. All texts and insults are synthetic."""

import random
from string import ascii_lowercase

import numpy as np
import pytest

from farelake.llm.toxicity import score_toxicity, train_toxicity
from farelake.sources.workspace import create_local_dataframe
from tests.llm.support import prose, words
from tests.support import collect_sorted_tuples

DOCS = "doc_id bigint, text string"
LABELS = "doc_id bigint, toxic int"


def insulting(pick, count):
    tokens = words(pick, count)
    for position in pick.sample(range(count), count // 30 + 2):
        tokens[position] = pick.choice(["grobb", "Snivv"]) + tokens[position]
    return " ".join(tokens)


def generate_random_words(pick, count):
    return ["".join(pick.choices(ascii_lowercase, k=7)) for _ in range(count)]


def train_toxicity_model(spark, clean_texts, toxic_texts):
    labels = enumerate([0] * len(clean_texts) + [1] * len(toxic_texts))
    return train_toxicity(
        create_local_dataframe(spark, enumerate(clean_texts + toxic_texts), DOCS),
        create_local_dataframe(spark, labels, LABELS),
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    docs = [
        (doc_id, (prose if doc_id % 5 else insulting)(rng, rng.randint(20, 200)))
        for doc_id in range(400)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    edge_case_docs = [(400, None), (None, "x"), docs[0]]
    edge_case_labels = [(400, 0), (None, 1), (3, None), (999, 1), labels[0]]
    return train_toxicity(
        create_local_dataframe(spark, docs + edge_case_docs, DOCS),
        create_local_dataframe(spark, labels + edge_case_labels, LABELS),
    )


def test_unseen_texts_are_classified(spark, model):
    rng = random.Random(2)
    docs = [
        (doc_id, (prose if doc_id % 2 else insulting)(rng, rng.randint(10, 900)))
        for doc_id in range(200)
    ]
    scores = collect_sorted_tuples(
        score_toxicity(create_local_dataframe(spark, docs, DOCS), model),
        "doc_id",
        "score",
    )
    assert [score >= 0.3 for _, score in scores] == [
        doc_id % 2 == 0 for doc_id in range(200)
    ]


def test_features_are_scaled_by_log_count_ratios(model):
    indices, values = model.features("grobb")
    assert len(indices) > 5 and (model.ratios[indices] > 1).all()
    assert np.allclose(values, model.ratios[indices] * np.sqrt(1000 / 305))


def test_scoring_handles_edge_cases_and_does_not_truncate_long_texts(spark, model):
    rng = random.Random(3)
    clean_prefix = prose(rng, 100_000)
    rows = [
        (1, None),
        (2, ""),
        (2, ""),
        (3, clean_prefix),
        (None, f"{clean_prefix} {insulting(rng, 100_000)}"),
    ]
    scored_df = score_toxicity(
        create_local_dataframe(spark, rows, DOCS).selectExpr(
            "*", "'old' AS score", "1 AS label"
        ),
        model,
    )
    assert scored_df.columns == ["doc_id", "text", "score", "label"]
    toxic_score, *clean_scores = (
        score for _, score in collect_sorted_tuples(scored_df, "doc_id", "score")
    )
    assert (
        0.3 < toxic_score <= 1
        and all(0 <= score < 0.3 for score in clean_scores)
        and len(set(clean_scores[:3])) == 1
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.0), ([(1, 1)], 1.0), ([(1, 1), (2, 0)], 0.5)]
)
def test_score_falls_back_to_class_prior_without_informative_features(
    spark, labels, score
):
    docs_df = create_local_dataframe(spark, [(1, "one"), (2, "two")], DOCS)
    model = train_toxicity(docs_df, create_local_dataframe(spark, labels, LABELS))
    assert collect_sorted_tuples(score_toxicity(docs_df, model), "score") == [
        (score,),
        (score,),
    ]
    assert collect_sorted_tuples(score_toxicity(docs_df.limit(0), model)) == []


def test_rare_insult_is_learned_despite_many_near_duplicates_of_a_long_text(spark):
    rng = random.Random(4)
    clean_texts = [prose(rng, 80) for _ in range(300)]
    long_toxic_text = " ".join(generate_random_words(rng, 1000))
    # The insult occurs only in near-duplicates of clean texts, so deduplication must not merge across labels.
    toxic_texts = [f"{text} grobbsnivv" for text in clean_texts[:15]] + [
        f"{long_toxic_text} {i}" for i in range(150)
    ]
    model = train_toxicity_model(spark, clean_texts, toxic_texts)
    unseen_texts = [prose(rng, 80) for _ in range(20)]
    assert all(
        model.score(text) < 0.3 <= model.score(f"{text} grobbsnivv")
        for text in unseen_texts
    )
    assert len(model.buckets) < 1000


def test_number_of_informative_ngrams_is_not_capped(spark):
    rng = random.Random(5)
    clean_vocab = generate_random_words(rng, 800)
    toxic_vocab = generate_random_words(rng, 800)
    clean_texts, toxic_texts = (
        [" ".join(rng.sample(vocab, len(vocab))) for _ in range(30)]
        for vocab in (clean_vocab, toxic_vocab)
    )
    model = train_toxicity_model(
        spark,
        clean_texts,
        [f"{text} grobbsnivv" for text in toxic_texts[:15]] + toxic_texts[15:],
    )
    assert len(model.buckets) > 20_000 and len(model.features("grobbsnivv")[0]) > 25
