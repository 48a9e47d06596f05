"""Tests for the toxicity and quality classifiers and training data sampling."""

from __future__ import annotations

from collections.abc import Callable
from math import log
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from ebbflow.llm import quality
from ebbflow.llm.arrays import SlidingWindows, lengths_to_offsets
from ebbflow.llm.learning import TrainingSample, sample_by_label, sigmoid
from ebbflow.llm.quality import QualityModel
from ebbflow.llm.toxicity import ToxicityModel
from tests.llm.corpus import documents, prose, with_clashing_columns

# Synthetic placeholders for real insults.
INSULTS = ["grumblot", "grumblix", "grumblar", "zapfwit", "zapfwux"]


def insulting(random: Random, count: int) -> str:
    tokens = prose(random, count).split()
    for _ in range(2):
        tokens.insert(random.randrange(count), random.choice(INSULTS))
    return " ".join(tokens)


def junk(random: Random, count: int) -> str:
    """Generate deliberately corrupted, low-quality text."""
    tokens = prose(random, count).split()
    return random.choice(
        [" | ".join(tokens), "### ".join(tokens), "!! ".join(tokens).upper()]
    )


def stuttering(random: Random, count: int) -> str:
    """Generate text in which each word appears twice in a row."""
    return " ".join(f"{word} {word}" for word in prose(random, count // 2).split())


def make_sample(
    seed: int, make_negative: Callable, make_positive: Callable, count: int = 160
) -> TrainingSample:
    random = Random(seed)
    texts = [
        (make_positive if i % 2 else make_negative)(random, random.randint(10, 300))
        for i in range(count)
    ]
    return TrainingSample(pa.array(texts), np.arange(count, dtype=np.float32) % 2)


@pytest.fixture(scope="module")
def toxicity() -> ToxicityModel:
    return ToxicityModel.fit(make_sample(1, prose, insulting), steps=40)


@pytest.fixture(scope="module")
def goodness() -> QualityModel:
    return QualityModel.fit(make_sample(1, junk, prose), steps=100)


def test_both_models_classify_unseen_texts(toxicity, goodness):
    for model, test_set in (
        (toxicity, make_sample(2, prose, insulting)),
        (goodness, make_sample(2, junk, prose)),
    ):
        assert (
            np.mean(
                (model.probabilities(test_set.texts).to_numpy() >= 0.3)
                == test_set.labels
            )
            >= 0.97
        )


def test_detects_insults_at_any_position_and_in_unseen_forms(toxicity):
    clean = prose(Random(3), 5000).split()
    texts = [
        " ".join([*clean[:index], "GRUMBLOT, zapfwit!", *clean[index:]])
        for index in (0, 63, 2500, 5000)
    ]
    *toxic_scores, clean_score = toxicity.probabilities(
        pa.array([*texts, "ska grumblotting vik", " ".join(clean)])
    ).to_pylist()
    assert min(toxic_scores) > 0.5 > clean_score


def test_toxicity_score_is_independent_of_batching(toxicity):
    texts = make_sample(6, prose, insulting).texts
    unbatched_scores = [
        toxicity.probabilities(texts[i : i + 1])[0].as_py()
        for i in range(0, len(texts), 4)
    ]
    assert toxicity.probabilities(texts).to_pylist()[::4] == pytest.approx(
        unbatched_scores, rel=1e-9
    )


def test_worst_passage_score_matches_document_score(spark, toxicity):
    text = f"{prose(Random(8), 900)} GRUMBLOT, zapfwit! {prose(Random(9), 900)}"
    docs = documents(spark, list(enumerate([text, "Ska,\nvik!", "...", None])))
    passage, *other_passages = (
        row[0] for row in docs.select(toxicity.worst_passage("text")).collect()
    )
    assert (
        other_passages == ["ska vik", "", ""]
        and "grumblot" in passage
        and len(passage.split(" ")) == 64
    )
    doc_score, passage_score = toxicity.probabilities(
        pa.array([text, passage])
    ).to_pylist()
    assert doc_score == pytest.approx(passage_score)


def test_quality_score_reflects_text_after_clean_prefix(goodness):
    random = Random(4)
    prefix = prose(random, 1000)
    prose_score, junk_score = goodness.probabilities(
        pa.array([f"{prefix} {make_text(random, 9000)}" for make_text in (prose, junk)])
    )
    assert prose_score.as_py() > 0.5 > junk_score.as_py()


def test_quality_model_detects_repeated_words():
    model = QualityModel.fit(make_sample(1, stuttering, prose), steps=60)
    test_set = make_sample(2, stuttering, prose)
    assert (
        np.mean(
            (model.probabilities(test_set.texts).to_numpy() >= 0.3) == test_set.labels
        )
        >= 0.97
    )


def test_masks_only_consecutive_repeats_within_a_text():
    data, offsets = quality.mask_repeated_words(
        pa.array(["øy øy\nøy la", "la lab la", None, ""])
    )
    decoded = [
        bytes(text).replace(b"\xff", b'"').decode()
        for text in np.split(data, offsets[1:-1])
    ]
    assert decoded == [' øy """\n""" la ', " la lab la ", "  ", "  "]


def test_windows_overlap_and_cover_every_item():
    lengths = [0, 1, 8, 9, 14, 15, 100]
    windows = SlidingWindows.over(lengths_to_offsets(lengths), width=8, overlap=2)
    contents = windows.contents(
        np.arange(sum(lengths)), slice(None), padding=-1
    ).T.tolist()
    for i, (start, length) in enumerate(zip(lengths_to_offsets(lengths), lengths)):
        item_sets = [
            set(window) - {-1}
            for window in contents[windows.offsets[i] : windows.offsets[i + 1]]
        ]
        assert set.union(*item_sets) == set(range(start, start + length))
        assert all(
            any({item, item + 2} <= window for window in item_sets)
            for item in range(start, start + length - 2)
        )


@pytest.mark.parametrize("name", ["toxicity", "goodness"])
def test_gradients_match_finite_differences(request, name):
    random = np.random.default_rng(5)
    trained = request.getfixturevalue(name)
    weights = {
        key: random.normal(0, 0.3, values.shape)
        for key, values in trained.weights.items()
    }
    texts = pa.array([insulting(Random(5), 50), prose(Random(6), 9), ""])
    labels = np.array([1.0, 0.0, 1.0])
    if name == "toxicity":
        model = ToxicityModel(trained.vocabularies, weights)
        gradients = model.gradients(texts, labels)
    else:
        model = QualityModel(weights)
        forward_pass = quality.ForwardPass(weights, texts, learning=True)
        gradients = forward_pass.gradients(
            (sigmoid(forward_pass.logits) - labels) / len(labels)
        )

    assert gradients.keys() == weights.keys()
    for key, values in weights.items():
        delta = random.normal(0, 1e-7, values.shape)
        losses = []
        for step in (delta, -2 * delta, delta):
            values += step
            losses.append(
                -np.log(
                    np.abs(1 - labels - model.probabilities(texts).to_numpy())
                ).mean()
            )
        assert (losses[0] - losses[1]) / 2 == pytest.approx(
            (gradients[key] * delta).sum(), rel=1e-3, abs=1e-14
        ), key


@pytest.mark.parametrize("name", ["toxicity", "goodness"])
def test_handles_edge_cases_and_extra_columns(spark, request, name):
    texts = [
        None,
        "",
        "ska vik",
        "ska vik",
        "...",
        "字" * 3000,
        prose(Random(7), 250_000),
    ]
    docs = with_clashing_columns(documents(spark, [(None, text) for text in texts]))
    scores = [
        row[0]
        for row in docs.select(request.getfixturevalue(name).score("text")).collect()
    ]
    assert len(scores) == len(texts) and all(0 <= score <= 1 for score in scores)
    assert scores[0] == pytest.approx(scores[1]) and scores[2] == pytest.approx(
        scores[3]
    )


def test_sampling_is_bounded_and_deterministic_without_truncating_texts(spark):
    rows = [(id_, f"text {id_:05}", int(id_ < 5)) for id_ in range(205)]
    rows += [
        rows[0],
        (300, None, 1),
        (301, "no label", None),
        (302, "odd label", 2),
        (None, "no id", 1),
    ]
    examples = with_clashing_columns(documents(spark, rows, "label int"))
    sample = sample_by_label(examples, texts_per_label=20)
    assert np.bincount(sample.labels.astype(int)).tolist() == [20, 6]
    assert sample.odds_shift == pytest.approx(log(21 / 201))
    assert (
        sample_by_label(examples.repartition(5), texts_per_label=20).texts
        == sample.texts
    )
    byte_limited_sample = sample_by_label(
        examples.where("label = 0"), texts_per_label=20, bytes_per_label=35
    )
    assert [len(text) for text in byte_limited_sample.texts.to_pylist()] == [10, 10, 10]


@pytest.mark.parametrize("network", [ToxicityModel, QualityModel])
def test_fit_handles_empty_and_single_class_samples(spark, network):
    untrained = network.fit(sample_by_label(documents(spark, [], "label int")))
    assert untrained.probabilities(pa.array(["ska", None])).to_pylist() == [0.5, 0.5]
    single_class_model = network.fit(
        TrainingSample(pa.array(["", "ska vik"]), np.zeros(2, np.float32)), steps=20
    )
    assert single_class_model.probabilities(pa.array(["ska"]))[0].as_py() < 0.3
