"""Quantiles, correlations, sketches and calibration curves checked against NumPy and pandas reference results."""

import numpy as np
import pandas as pd
import pytest

from redtag.learning.calibration import fit_sigmoids
from redtag.operators.distributions import summarise
from redtag.operators.frames import local_table
from redtag.plans import calibration, profiles
from redtag.plans.shared_sql import DECIDED_SCORES
from redtag.schema import CHARTED_VITALS, CLASSES, COST_MATRIX, PROBABILITIES
from tests.support import run_sql, write_tables


def test_quantiles_are_exact_for_edge_case_distributions(spark):
    rng = np.random.default_rng(1)
    groups = {
        "single": np.array([0.1]),
        "even": np.array([1.0, 2.0, 4.0, 9.0]),
        "constant": np.full(301, 0.1),
        "one_hot_value": np.r_[np.full(900, 98.6), rng.normal(98.6, 1e-3, 600)],
        "tiny": rng.normal(0, 1e-200, 500),
        "neighbours": 1 + np.arange(500) * np.finfo(float).eps,
        "huge": np.r_[rng.lognormal(20, 8, 700), -rng.lognormal(20, 8, 300), 1e100],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in values.tolist()
    ]
    df = local_table(
        spark, [*rows, ("even", None), ("void", None)], "name string, value double"
    )
    summary = {row.name: row for row in summarise(df, ["name"]).collect()}
    for name, values in groups.items():
        row = summary[name]
        assert [row.q25, row.q50, row.q75] == pytest.approx(
            np.quantile(values, [0.25, 0.5, 0.75]), rel=1e-15, abs=0
        )
        assert (row.n_values, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert (row.mean_value, row.squared_error) == pytest.approx(
            (values.mean(), values.var() * len(values))
        )
    assert (summary["constant"].mean_value, summary["constant"].squared_error) == (
        0.1,
        0,
    )
    assert (summary["even"].n_rows, summary["void"].n_values, summary["void"].q50) == (
        5,
        0,
        None,
    )


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir", "empty_dir"])
def test_approx_distinct_counts_are_within_five_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    tables = {
        name: run_sql(f"FROM {name}", data_dir)
        for name in ("train_encounters", "vital_readings")
    }
    estimates = profiles.approx_distinct_profile(spark, data_dir).collect()
    assert len(estimates) == sum(table.num_columns for table in tables.values())
    for row in estimates:
        non_null_values = (
            tables[row.table_name][row.column_name].drop_null().to_pylist()
        )
        valid_values = [
            value
            for value in non_null_values
            if not isinstance(value, float) or np.isfinite(value)
        ]
        assert row.n_present == len(valid_values)
        assert row.approx_distinct == pytest.approx(
            len(set(valid_values)), rel=0.05, abs=2 if valid_values else 0
        )


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir", "empty_dir"])
def test_approx_quartiles_are_within_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    readings = run_sql("SELECT DISTINCT * FROM vital_readings", data_dir).to_pandas()
    estimates = {
        row.vital: row
        for row in profiles.approx_numeric_quartiles(spark, data_dir).collect()
    }
    for vital in CHARTED_VITALS:
        row, values = estimates[vital], readings[vital][np.isfinite(readings[vital])]
        assert row.n_values == len(values)
        if values.empty:
            assert row[2:] == (None,) * 5
            continue
        assert (
            values.min()
            == row.min_value
            <= row.q25
            <= row.q50
            <= row.q75
            <= row.max_value
            == values.max()
        )
        for q, estimate in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
            assert (values < estimate).sum() <= (q + 0.001) * len(values) + 1
            assert (values <= estimate).sum() >= (q - 0.001) * len(values) - 1


def assert_loss_minimized(curve, scores, is_positive):
    """Assert that the gradient is near zero, which proves a minimum because the loss is convex."""
    assert (curve.n_positive, curve.n_negative) == (
        is_positive.sum(),
        (~is_positive).sum(),
    )
    targets = np.where(
        is_positive,
        (curve.n_positive + 1) / (curve.n_positive + 2),
        1 / (curve.n_negative + 2),
    )
    errors = (
        np.exp(-np.logaddexp(0, -(curve.slope * scores + curve.intercept))) - targets
    )
    standardised = (scores - scores.mean()) / (np.ptp(scores) or 1)
    assert (errors.mean(), (errors * standardised).mean()) == pytest.approx(
        (0, 0), abs=1e-8
    )


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_calibration_curves_minimise_cross_entropy(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    labelled_pdf = run_sql(
        f"FROM {DECIDED_SCORES} WHERE actual_triage IS NOT NULL", data_dir
    ).to_pandas()
    curves = calibration.sigmoid_calibration_fit(spark, data_dir).collect()
    assert len(curves) == 4 * labelled_pdf.model_name.nunique()
    for curve in curves:
        model_pdf = labelled_pdf[labelled_pdf.model_name == curve.model_name]
        scores = model_pdf[f"{curve.triage_class.lower()}_probability"].to_numpy()
        assert_loss_minimized(
            curve, scores, (model_pdf.actual_triage == curve.triage_class).to_numpy()
        )


def test_calibration_handles_degenerate_scores(spark):
    rng = np.random.default_rng(3)
    base_scores = rng.random(400)
    label_noise = rng.random(400)
    groups = {
        "separable": (base_scores, base_scores > 0.5),
        "within_one_bin": (0.3 + base_scores * 1e-7, label_noise < base_scores),
        "outlier": (np.r_[base_scores[:-1], 1e6], label_noise < base_scores),
        "flat_score": (np.full(400, 0.1), label_noise < 0.3),
        "flat_target": (base_scores, base_scores > 2),
    }
    rows = [
        (name, *sample)
        for name, (x, y) in groups.items()
        for sample in zip(x.tolist(), y.tolist())
    ]
    curves = fit_sigmoids(
        local_table(spark, rows, "name string, score double, positive boolean"),
        ["name"],
    )
    for name, (scores, is_positive) in groups.items():
        assert_loss_minimized(curves[(name,)], scores, is_positive)
    assert curves[("flat_score",)].slope == curves[("flat_target",)].slope == 0


def test_calibration_lowers_held_out_cost_of_underconfident_model(spark, tmp_path):
    rng = np.random.default_rng(4)
    actual = rng.integers(4, size=2000)
    predicted = np.where(rng.random(2000) < 0.9, actual, rng.integers(4, size=2000))
    probabilities = 0.2 + 0.2 * np.eye(4)[predicted]
    scores = [
        {
            "score_id": i,
            "model_name": "timid",
            "case_id": i,
            "start_category": CLASSES[actual[i]],
        }
        | dict(zip(PROBABILITIES, probabilities[i]))
        for i in range(2000)
    ]
    edge_cases = [
        scores[0] | {"score_id": -1, "model_name": "lonely"},
        scores[1] | {"score_id": -2, "red_probability": None},
    ]
    data_dir = write_tables(tmp_path, model_scores=scores + edge_cases)
    effects = {
        row.model_name: row
        for row in calibration.calibration_effect(spark, data_dir).collect()
    }
    underconfident = effects["timid"]
    single_sample = effects["lonely"]
    costs = np.array(COST_MATRIX)
    assert underconfident.brier_before == pytest.approx(
        np.square(probabilities - np.eye(4)[actual]).sum(axis=1).mean()
    )
    assert (
        underconfident.cost_before
        == costs[actual, (probabilities @ costs).round(9).argmin(axis=1)].sum()
    )
    assert (
        underconfident.cost_after
        == costs[actual, predicted].sum()
        < underconfident.cost_before
    )
    assert underconfident.brier_after < underconfident.brier_before / 2
    assert (single_sample.n_changed, single_sample.brier_after) == (
        0,
        single_sample.brier_before,
    )
