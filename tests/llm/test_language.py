"""Tests for language identification."""

from __future__ import annotations

from random import Random

import pyarrow as pa
import pytest

from ebbflow.llm.language import LanguageModel
from tests.llm.corpus import SYLLABLES, documents, prose, with_clashing_columns


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    random = Random(1)
    rows = [
        (id_, prose(random, 80, language), language)
        for id_, language in enumerate(list(SYLLABLES) * 20)
    ]
    rows += [
        rows[0],
        (None, None, "south"),
        (90, "", "unseen"),
        (91, "unlabelled", None),
    ]
    return LanguageModel.fit(
        with_clashing_columns(documents(spark, rows, "lang string"))
    )


def identified(model: LanguageModel, texts: list[str]) -> list[dict]:
    return model.mixtures(pa.array(texts, pa.string())).to_pylist(
        maps_as_pydicts="strict"
    )


def test_identifies_unseen_monolingual_texts(model):
    random = Random(2)
    languages = list(SYLLABLES) * 30
    predictions = identified(
        model,
        [
            prose(random, random.randint(3, 200), language).title()
            for language in languages
        ],
    )
    assert model.languages == sorted(SYLLABLES)
    assert [prediction["shares"] for prediction in predictions] == [
        {language: 1.0} for language in languages
    ]
    assert min(prediction["score"] for prediction in predictions) > 0.99


def test_estimates_language_shares_in_multilingual_text(model):
    random = Random(3)
    parts = {
        language: prose(random, count, language)
        for language, count in zip(SYLLABLES, (100, 900, 200))
    }
    text = " ".join(parts.values())
    (prediction,) = identified(model, [text])
    shares = {
        language: len(part.encode()) / len(text.encode())
        for language, part in parts.items()
    }
    assert prediction["shares"] == pytest.approx(shares, abs=0.01)
    assert (prediction["lang"], prediction["score"]) == (
        "south",
        pytest.approx(shares["south"], abs=0.01),
    )


def test_high_penalty_suppresses_secondary_language(model):
    text = f"{prose(Random(4), 300)} {prose(Random(4), 8, 'south')}"
    high_penalty_model = LanguageModel(
        model.languages, model.log_likelihoods, penalty=200
    )
    assert identified(model, [text])[0]["shares"].keys() == {"north", "south"}
    assert identified(high_penalty_model, [text])[0]["shares"] == {"north": 1.0}


def test_unknown_script_returns_known_language_with_zero_score(model):
    (prediction,) = identified(model, ["αυτό δεν το έμαθε ποτέ " * 5])
    assert prediction["lang"] in SYLLABLES and (
        prediction["score"],
        prediction["shares"],
    ) == (0, {"und": 1.0})


def test_handles_edge_cases_and_extra_columns(spark, model):
    random = Random(5)
    long_mixed_text = f"{prose(random, 100_000)} {prose(random, 200_000, 'south')}"
    cases = [
        (None, "und"),
        ("", "und"),
        ("12 + 3 = €", "und"),
        ("ж", "east"),
        ("ж", "east"),
        (long_mixed_text, "south"),
    ]
    docs = with_clashing_columns(documents(spark, [(None, text) for text, _ in cases]))
    predictions = [row[0] for row in docs.select(model.identify("text")).collect()]
    assert [prediction.lang for prediction in predictions] == [
        language for _, language in cases
    ]
    assert [0 < prediction.score <= 1 for prediction in predictions] == [
        language != "und" for _, language in cases
    ]


def test_handles_empty_input(spark):
    untrained = LanguageModel.fit(documents(spark, [], "lang string"))
    assert identified(untrained, ["words"]) == [
        {"lang": "und", "score": 0, "shares": {"und": 1.0}}
    ]
    assert documents(spark, []).select(untrained.identify("text")).collect() == []
