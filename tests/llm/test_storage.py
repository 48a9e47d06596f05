"""Tests for model persistence and step checkpointing."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException, PySparkException

from ebbflow.llm.language import LanguageModel
from ebbflow.llm.learning import TrainingSample
from ebbflow.llm.quality import QualityModel
from ebbflow.llm.storage import load_model, save_model, load_or_compute
from ebbflow.llm.toxicity import ToxicityModel
from tests.comparing import to_multiset
from tests.llm.corpus import documents, prose

LANGUAGES = ["north", "south"] * 10
TEXTS = [prose(Random(seed), 30, language) for seed, language in enumerate(LANGUAGES)]


@pytest.mark.parametrize("network", [ToxicityModel, QualityModel])
def test_loaded_network_preserves_scores_regardless_of_row_order(
    spark, tmp_path, network
):
    model = network.fit(
        TrainingSample(pa.array(TEXTS), np.arange(len(TEXTS), dtype=np.float32) % 2),
        steps=5,
    )
    saved_path = str(tmp_path / "saved")
    reordered_path = str(tmp_path / "reordered")
    save_model(spark, model, saved_path)
    spark.read.parquet(saved_path).coalesce(1).sortWithinPartitions(
        "name"
    ).write.parquet(reordered_path)
    assert load_model(spark, network, reordered_path).probabilities(
        pa.array(TEXTS)
    ) == model.probabilities(pa.array(TEXTS))


def test_language_model_round_trips_and_rejects_overwrite_and_type_mismatch(
    spark, tmp_path
):
    path = str(tmp_path / "model")
    model = LanguageModel.fit(
        documents(spark, [(None, *row) for row in zip(TEXTS, LANGUAGES)], "lang string")
    )
    save_model(spark, model, path)
    assert load_model(spark, LanguageModel, path).mixtures(
        pa.array(TEXTS)
    ) == model.mixtures(pa.array(TEXTS))
    with pytest.raises(AnalysisException, match="already exists"):
        save_model(spark, model, path)
    with pytest.raises(ValueError, match="holds a LanguageModel"):
        load_model(spark, QualityModel, path)


def test_load_or_compute_recomputes_only_after_failure(spark, tmp_path):
    with pytest.raises(PySparkException):
        load_or_compute(
            spark,
            str(tmp_path),
            lambda: spark.range(9).where("assert_true(id < 8) IS NULL"),
        )
    for num_rows in (2, 5):
        assert to_multiset(
            load_or_compute(spark, str(tmp_path), lambda: spark.range(num_rows))
        ) == {(0,): 1, (1,): 1}
