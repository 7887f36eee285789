"""Tests for model training, saving and loading. Training is random, so tests check invariants."""

import logging
import math
import random
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from sensorlake.sources import models
from tests.building import make_reading, silver, write_capture

NORMAL_READINGS = [make_reading(-1 - step, 23 + step / 247.5) for step in range(990)]
OUTLIER_READINGS = [make_reading(-1 - step, 100 + step) for step in range(10)]


def as_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def assert_calibrated(scored_pdf: pd.DataFrame) -> None:
    assert scored_pdf.score.between(0, 1).all()
    assert scored_pdf.threshold.unique() == pytest.approx(
        [scored_pdf.score.quantile(0.95)], abs=1e-12
    )
    assert scored_pdf.is_outlier.equals(scored_pdf.score > scored_pdf.threshold)
    assert 0 < scored_pdf.is_outlier.sum() <= math.ceil(0.05 * len(scored_pdf))


def test_load_model_skips_incomplete_versions(spark, odd_fleet, at):
    assert models.save_model(models.load_model(spark, odd_fleet), at("model")) == 1
    Path(at("model"), "v2", models.NODES).mkdir(parents=True)
    assert models.load_model(spark, at("model")).trees == 3

    assert (
        models.save_model(
            models.load_model(spark, write_capture(at("new"))), at("model")
        )
        == 3
    )
    assert models.load_model(spark, at("model")).trees == 1
    assert models.load_model(spark, at("model"), version=1).trees == 3
