"""Tests for language identification, using synthetic languages."""

import random

import numpy as np
import pytest

from farelake.llm.language import (
    fit_proportions,
    identify_languages,
    train_language_model,
)
from farelake.sources.workspace import create_local_dataframe
from tests.llm.support import SYLLABLES, prose

DOCS_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (prose(rng, 100, language), language)
        for language in ["aa", "aa", "aa", "bb", "cc"] * 10
    ]
    return train_language_model(
        create_local_dataframe(
            spark,
            [*rows, rows[0], (None, "aa"), ("123", "dd"), ("kalo", None)],
            DOCS_SCHEMA,
        )
    )


def predict_languages(spark, model, texts):
    docs_df = create_local_dataframe(
        spark, [(text, "wrong") for text in texts], DOCS_SCHEMA
    ).selectExpr("*", "0 AS language")
    return [
        row.language
        for row in identify_languages(docs_df, model).select("language").collect()
    ]


def test_detects_single_language_in_unseen_monolingual_text(spark, model):
    rng = random.Random(2)
    languages = list(SYLLABLES) * 40
    results = predict_languages(
        spark,
        model,
        [prose(rng, rng.randint(4, 400), language).title() for language in languages],
    )
    assert model.languages == ("aa", "bb", "cc")
    assert [(result.lang, len(result.mixture)) for result in results] == [
        (language, 1) for language in languages
    ]
    assert all(0.9 < result.score <= 1 for result in results)


@pytest.mark.parametrize("scale", [1, 3000])
def test_estimates_language_proportions_over_entire_multilingual_text(
    spark, model, scale
):
    rng = random.Random(3)
    parts = {
        language: prose(rng, count * scale, language)
        for language, count in (("cc", 15), ("aa", 35), ("bb", 70))
    }
    text = "\n".join(parts.values())
    (result,) = predict_languages(spark, model, [text])
    assert dict(result.mixture) == pytest.approx(
        {language: len(part) / len(text) for language, part in parts.items()}, abs=0.04
    )
    assert (result.lang, result.score) == tuple(result.mixture[0])


def test_expectation_maximisation_matches_grid_search():
    rng = np.random.default_rng(4)
    likelihoods = rng.dirichlet(np.full(60, 0.3), 2).T
    counts = rng.multinomial(5000, likelihoods @ [0.3, 0.7]).astype(float)
    grid_log_likelihood = max(
        counts @ np.log(likelihoods @ [p, 1 - p]) for p in np.linspace(0.01, 0.99, 99)
    )
    proportions, log_likelihood = fit_proportions(
        likelihoods, counts, np.array([0.99, 0.01])
    )
    assert log_likelihood > grid_log_likelihood - 0.5 and proportions[
        0
    ] == pytest.approx(0.3, abs=0.03)


def test_text_without_letters_is_undetermined_and_unknown_script_scores_low(
    spark, model
):
    *non_alpha_results, unknown_script_result = predict_languages(
        spark, model, [None, "", "", " 12 … ²½ 🙂", "言語"]
    )
    assert [tuple(result) for result in non_alpha_results] == [
        ("und", 0.0, [], 0.0)
    ] * 4
    assert (
        unknown_script_result.lang in model.languages
        and unknown_script_result.score < 0.5
    )


def test_unknown_language_text_lowers_confidence(spark, model):
    rng = random.Random(5)
    known_text = prose(rng, 300)
    unknown_text = prose(rng, 100).translate(
        str.maketrans("kalomiturens", "καλομιτυρενσ")
    )
    mixed_text = " ".join(prose(rng, 100, language) for language in SYLLABLES)
    unknown_result, partly_known_result, mixed_result = predict_languages(
        spark, model, [unknown_text, f"{known_text} {unknown_text}", mixed_text]
    )
    assert (
        unknown_result.lang in model.languages
        and unknown_result.score <= unknown_result.confidence < 0.2
    )
    assert (
        partly_known_result.lang == "aa"
        and partly_known_result.confidence == pytest.approx(0.75, abs=0.05)
    )
    assert mixed_result.score < 0.5 and mixed_result.confidence == 1


def test_breaks_ties_alphabetically_and_handles_empty_input(spark):
    tied_model = train_language_model(
        create_local_dataframe(spark, [("kalo", "y"), ("kalo", "x")], DOCS_SCHEMA)
    )
    assert predict_languages(spark, tied_model, ["kalo"])[0][:2] == ("x", 0.5)
    assert (
        predict_languages(
            spark,
            train_language_model(create_local_dataframe(spark, [], DOCS_SCHEMA)),
            ["kalo"],
        )[0].lang
        == "und"
    )
    assert predict_languages(spark, tied_model, []) == []
