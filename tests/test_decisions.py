"""Tests for cost-sensitive decisions, the linear scorer and metrics, using hand-computed cases."""

import pytest

from redtag.errors import InvalidInputError, MissingInputError
from redtag.operators import metrics
from redtag.operators.decisions import with_decision
from redtag.operators.frames import local_table
from redtag.operators.scoring import LinearScorer, assess
from redtag.operators.standardise import standardise, with_default_note, with_notes
from redtag.plans import decisions
from redtag.schema import EXPECTED_COSTS, PROBABILITIES, TABLES, ddl
from redtag.sources.documents import load_document
from redtag.sources.storage import read_published
from redtag.sources.tables import read_table
from tests.support import get_physical_plan, collect_sorted_tuples


@pytest.mark.parametrize(
    ("chances", "costs", "decision"),
    [
        ((1.0, 0.0, 0.0, 0.0), (0, 5, 10, 5), "RED"),
        ((0.0, 1.0, 0.0, 0.0), (2, 0, 3, 2), "YELLOW"),
        ((0.0, 0.0, 1.0, 0.0), (1, 1, 0, 1), "GREEN"),
        ((0.0, 0.0, 0.0, 1.0), (2, 2, 2, 0), "BLACK"),
        ((0.5, 0.5, 0.0, 0.0), (1, 2.5, 6.5, 3.5), "RED"),
        ((0.2, 0.2, 0.6, 0.0), (1, 1.6, 2.6, 2), "RED"),
        ((0.1968, 0.7435, 0.0484, 0.0113), (1.558, 1.055, 4.2211, 2.5194), "YELLOW"),
        ((0.1557, 0.2471, 0.5895, 0.0077), (1.0991, 1.3834, 2.3137, 1.8622), "RED"),
        ((0.2, 0.5, 0.3, 0.0), (1.3, 1.3, 3.5, 2.3), "RED"),
    ],
)
def test_decision_minimises_expected_cost_and_breaks_ties_by_class_order(
    spark, chances, costs, decision
):
    row = with_decision(
        local_table(spark, [chances], ddl(dict.fromkeys(PROBABILITIES, "double")))
    ).first()
    assert [row[name] for name in EXPECTED_COSTS] == pytest.approx(costs)
    assert row.predicted_triage == decision


def test_metrics_from_small_confusion_matrix(spark):
    pairs = [
        ("RED", "GREEN"),
        ("RED", "RED"),
        ("YELLOW", "YELLOW"),
        ("GREEN", "GREEN"),
        (None, "BLACK"),
        ("RED", "?"),
    ]
    pairs_df = local_table(
        spark, pairs, "actual_triage string, predicted_triage string"
    )
    scores = metrics.with_scores(metrics.aggregate_confusion(pairs_df)).first()
    assert (scores.n_rows, scores.total_cost, scores.accuracy, scores.red_recall) == (
        4,
        10,
        0.75,
        0.5,
    )
    assert scores.all_decided == [1, 1, 2, 1]
    assert scores.f1_scores == pytest.approx([2 / 3, 1, 2 / 3, 0])
    assert (scores.macro_f1, scores.weighted_f1) == pytest.approx((7 / 12, 0.75))


def test_linear_scorer_handles_extreme_values_and_imputes_missing_features(spark):
    scorer = LinearScorer(
        {"sbp": 0.0, "dbp": 0.0},
        {"sbp": (1.0, 0.0, 0.0, -1.0), "dbp": (1.0, 2.0, 3.0, 4.0)},
    )
    patients_df = local_table(
        spark, [(1e9,), (-1e9,), (float("inf"),), (None,)], "sbp double"
    )
    probabilities = [
        tuple(row) for row in scorer.score(patients_df).select(*PROBABILITIES).collect()
    ]
    assert probabilities == [(1, 0, 0, 0), (0, 0, 0, 1), (0.25,) * 4, (0.25,) * 4]


def test_filter_on_decision_does_not_recompute_scores(spark, small_dir):
    scorer = LinearScorer.from_table(read_table(spark, small_dir, "model_weights"))
    urgent_df = assess(read_table(spark, small_dir, "test_encounters"), scorer).filter(
        "predicted_triage = 'RED'"
    )
    assert get_physical_plan(urgent_df.select("encounter_id")).count("EXP(") == 4


@pytest.mark.parametrize(
    ("features", "error"),
    [
        ([], MissingInputError),
        (["age"], InvalidInputError),
        (["sbp"] * 2, InvalidInputError),
    ],
)
def test_linear_scorer_rejects_invalid_weights_table(spark, features, error):
    weights_df = local_table(
        spark, [(name, *[0.0] * 5) for name in features], ddl(TABLES["model_weights"])
    )
    with pytest.raises(error):
        LinearScorer.from_table(weights_df)


def test_standardise_prefers_canonical_column_then_first_alias(spark):
    cohort_df = local_table(
        spark,
        [(70, 130, "36", None, 90.0, " Pain")],
        "hr int, pulse int, rr string, sbp double, systolic double, avpu string",
    )
    row = standardise(cohort_df).first()
    assert (row.heartrate, row.vs_heartrate_mean, row.resprate, row.sbp, row.o2sat) == (
        130,
        130,
        36,
        None,
        None,
    )
    assert (row.avpu, row.avpu_ordinal, row.follows_commands, row.bp_unobtainable) == (
        "P",
        2,
        0,
        1,
    )
    hr_only_row = standardise(cohort_df.select("hr")).first()
    assert (
        hr_only_row.avpu_ordinal,
        hr_only_row.follows_commands,
        hr_only_row.bp_unobtainable,
    ) == (None, None, 0)


def test_notes_are_generated_only_when_cohort_has_none(spark):
    def collect_notes(*texts):
        return collect_sorted_tuples(
            with_notes(
                standardise(local_table(spark, zip(texts), "description string"))
            ),
            "description",
        )

    assert collect_notes(None, "typed") == [(None,), ("typed",)]
    assert (
        collect_notes(None, "\xa0")
        == [("Patient presented for emergency triage evaluation.",)] * 2
    )


def test_default_note_falls_back_to_chief_complaint(spark):
    visits_df = local_table(
        spark, [(1, "FALL"), (2, None)], "n int, chiefcomplaint string"
    )
    assert collect_sorted_tuples(with_default_note(visits_df), "n", "description") == [
        (1, "FALL"),
        (2, ""),
    ]
    assert collect_sorted_tuples(with_default_note(visits_df.select("n"))) == [
        (1, ""),
        (2, ""),
    ]


def test_every_score_is_decided_or_reported_as_undecided(spark, awkward_dir, out):
    decided_df = decisions.expected_cost_decision(spark, awkward_dir, out)
    undecided_df = read_published(spark, f"{out}/undecided_scores")
    assert (
        0
        < undecided_df.count()
        == read_table(spark, awkward_dir, "model_scores").count() - decided_df.count()
    )
    assert load_document(spark, f"{out}/cost_matrix")["RED"] == {
        "RED": 0,
        "YELLOW": 5,
        "GREEN": 10,
        "BLACK": 5,
    }


def test_saved_metrics_is_empty_until_metrics_are_written(spark, awkward_dir, out):
    assert decisions.saved_metrics(spark, out).count() == 0
    decisions.best_model_metrics_json(spark, awkward_dir, out)
    assert decisions.saved_metrics(spark, out).count() == 4
    document = load_document(spark, f"{out}/metrics")
    assert document["model"] == "a"
    assert set(document["per_class"]["BLACK"]) == {
        "precision",
        "recall",
        "f1",
        "support",
    }
