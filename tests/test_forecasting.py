"""The boosted forecaster: its splits, stopping and saving, and the jobs built on it at full settings."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
import pytest
from turnstile.operators import model_table as mt
from turnstile.plans import forecast


@pytest.fixture(scope="module")
def rows(spark):
    # Made-up sales: group 3 follows the others, group 4 is their opposite.
    draw = np.random.default_rng(5)
    x = draw.integers(0, 30, (600, 3)).astype(float)
    group = draw.integers(1, 5, 600)
    y = np.where(group == 4, -1, 1) * (10.0 * (x[:, 0] > 12) + x[:, 1]) + draw.normal(0, 0.1, 600)
    data = [(int(g), float(t), *map(float, v)) for g, t, v in zip(group, y, x)]
    return spark.createDataFrame(data, "festival_year int, tickets_sold double, a double, b double, c double").repartition(3)


FEATURES = ("a", "b", "c")


@pytest.fixture(scope="module")
def folder(data_dir):
    # The smallest tables have too few days per edition for any tree to help on the stopping edition.
    return os.path.join(data_dir, "sf0.01")


def test_train_forecaster_beats_the_mean_and_matches_its_curve(spark, folder):
    found = forecast.train_forecaster(spark, folder).collect()
    model_rows = forecast.model_feature_table(spark, folder).select("festival_year", "tickets_sold").collect()
    mean = np.mean([r.tickets_sold for r in model_rows if r.festival_year in forecast.TRAIN_EDITIONS])
    assert len(found) == sum(r.festival_year == forecast.STOP_EDITION for r in model_rows) > 0
    assert all(math.isfinite(r.prediction) for r in found)
    error = np.mean([abs(r.actual - r.prediction) for r in found])
    assert error < np.mean([abs(r.actual - mean) for r in found])
    curve = sorted(forecast.forecaster_validation_curve(spark, folder).collect())
    (best,) = [r for r in curve if r.is_best]
    assert best.trees == found[0].best_iteration and best.mae == pytest.approx(error) and best.mae == min(r.mae for r in curve)
    assert [r.trees for r in curve] == list(range(1, min(best.trees + 100, 1000) + 1))


def test_fold_jobs_at_full_settings(spark, folder):
    folds = forecast.leave_one_edition_out(spark, folder).collect()
    assert sorted(r.held_out_edition for r in folds) == forecast.VALIDATION_EDITIONS
    assert all(1 <= r.best_iteration <= 1000 and math.isfinite(r.mae) for r in folds)
    ranked = forecast.feature_importance(spark, folder).collect()
    assert {r.feature for r in ranked} == set(mt.FINAL_FEATURES) and sorted(r.rank for r in ranked) == list(range(1, 13))
    assert sum(r.mean_importance for r in ranked) == pytest.approx(1.0)
    forecasts = forecast.refit_and_forecast(spark, folder)
    assert [r[0] for r in forecasts.select("festival_year").distinct().collect()] == [forecast.TEST_EDITION]


def test_the_saved_forecaster_serves_partners_and_the_last_thirty_days(spark, folder):
    one_day = {(r.series_id, r.sale_date): r for r in forecast.refit_and_forecast(spark, folder).collect()}
    ahead = forecast.forecast_until_event(spark, folder).collect()
    first = [r for r in ahead if r.days_to_event == 29]
    assert first and len(ahead) == 30 * len(first) and all(math.isfinite(r.prediction) for r in ahead)
    assert [r.prediction for r in first] == [one_day[r.series_id, r.sale_date].prediction for r in first]
    assert all(r.actual == one_day[r.series_id, r.sale_date].actual for r in ahead)

    partners = forecast.forecast_partner_sales(spark, folder).collect()
    assert partners and all(math.isfinite(r.prediction) for r in partners)
    spans = {}
    for r in partners:
        spans.setdefault((r.series_id, r.festival_year), []).append(r.sale_date)
    assert all((max(days) - min(days)).days + 1 == len(days) == len(set(days)) for days in spans.values())


def test_comparisons_at_full_settings(spark, folder):
    sets = {r.feature_set: r for r in forecast.compare_feature_sets(spark, folder).collect()}
    assert {name: r.features for name, r in sets.items()} == {"baseline": 8, "final": 12}
    modes = {r.target_mode: r for r in forecast.compare_target_modes(spark, folder).collect()}
    assert set(modes) == {"normal", "log"} and modes["normal"].test_rows == modes["log"].test_rows == sets["final"].test_rows > 0
    # The same fit, and both modes are scored in tickets.
    assert modes["normal"].mae == pytest.approx(sets["final"].mae)
    assert 0.5 < modes["log"].mae / modes["normal"].mae < 2
