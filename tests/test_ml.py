"""The hazard classifier ranks held-out approaches far better than chance."""

from __future__ import annotations

from flyby.operators import ml
from flyby.plans import jobs


def test_held_out_quality(spark, small_dir):
    quality = ml.held_out_quality(jobs._current(spark, small_dir))
    assert quality["n_test"] > 100
    assert quality["auc"] > 0.75


def test_every_current_approach_is_scored(spark, small_dir):
    scored = jobs.hazard_classifier(spark, small_dir)
    current = jobs._current(spark, small_dir)
    assert scored.count() == current.count()
    assert scored.where("hazard_probability IS NULL OR hazard_probability < 0 "
                        "OR hazard_probability > 1").count() == 0
